"""A copy of the readings laid out for looking up one engine.

Engines are spread over buckets, each a folder of its own, and files hold the
rows in order of engine, split and cycle.  A lookup lists only its engine's
folder, and Parquet's statistics skip the row groups outside the split and
cycles asked for.  An engine with very many readings is cut by cycle into several
files.  The folder's name says which version of the raw table the copy was made
from and how many buckets it has, so readers need no other record.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.config import READINGS_SCHEMA
from fleetlife.sources.warehouse import Warehouse

BY_ENGINE = "readings_by_engine"
#: The number of buckets follows the table, but a small table still gets a few.
ROWS_PER_BUCKET, LEAST_BUCKETS = 2_000_000, 16
_ORDER = ("bucket", "engine_id", "dataset_split", "cycle")
_LAYOUT = re.compile(r"^raw_(\d+)_buckets_(\d+)$")


def store_by_engine(warehouse: Warehouse, readings: DataFrame, raw_version: int = 0,
                    rows_per_bucket: int = ROWS_PER_BUCKET) -> None:
    """Write the copy; ``raw_version`` is the version of the raw table that the readings are."""
    buckets = max(LEAST_BUCKETS, -(-readings.count() // rows_per_bucket))
    target = warehouse.next_version_path(BY_ENGINE)
    bucket = F.coalesce(F.pmod("engine_id", F.lit(buckets)), F.lit(0)).cast("int")
    (readings.withColumn("bucket", bucket).repartitionByRange(buckets, *_ORDER).sortWithinPartitions(*_ORDER)
     .write.partitionBy("bucket").parquet(f"{target}/raw_{raw_version}_buckets_{buckets}"))
    warehouse.mark_committed(target)


def engine_rows(warehouse: Warehouse, engine_id: int, raw_version: int = 0) -> DataFrame | None:
    """Readings of the engine's bucket, or None if no copy of this version of the raw table exists."""
    current = warehouse.current_path(BY_ENGINE)
    layouts = [] if current is None else [m for name in warehouse.folders(current) if (m := _LAYOUT.match(name))]
    if not layouts or int(layouts[0][1]) != raw_version:
        return None
    held = f"{current}/{layouts[0][0]}/bucket={engine_id % int(layouts[0][2])}"
    if not warehouse.exists(held):
        return warehouse.spark.createDataFrame([], READINGS_SCHEMA)
    return warehouse.spark.read.schema(READINGS_SCHEMA).parquet(held)

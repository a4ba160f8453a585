"""Versioned Parquet tables: write a new version, then switch to it.

Parquet has no MERGE and a job cannot overwrite a path it is reading, so
every rewrite of a table goes to a fresh ``version_NNNNNN`` folder.  Spark's
committer writes ``_SUCCESS`` only after all task output is committed, so the
current version is the highest one that carries the marker.  A job that dies
mid-write leaves a version without the marker, which readers never see and
the next writer skips over.  A single writer per table is assumed.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlife.config import READINGS_SCHEMA
from fleetlife.session import warehouse_dir
from fleetlife.sources import tables

_VERSION = re.compile(r"^version_(\d{6,})$")
_GENERATION = re.compile(r"^generation_(\d{6,})$")
_BUCKET_DIR = re.compile(r"^([A-Za-z_][A-Za-z0-9_]*)=(-?\d+)$")


class Warehouse:
    """Tables, models and append-only logs under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(conf)

    # -- paths ---------------------------------------------------------
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def folders(self, path: str) -> list[str]:
        """Names of the folders in a folder."""
        return [st.getPath().getName() for st in self._fs.listStatus(self._Path(path)) if st.isDirectory()]

    def _versions(self, name: str) -> list[tuple[int, bool]]:
        table = self._Path(self.path(name))
        if not self._fs.exists(table):
            return []
        found = []
        for status in self._fs.listStatus(table):
            match = _VERSION.match(status.getPath().getName())
            if match and status.isDirectory():
                done = self._fs.exists(self._Path(status.getPath(), "_SUCCESS"))
                found.append((int(match.group(1)), done))
        return sorted(found)

    def current_version(self, name: str) -> int | None:
        committed = [v for v, done in self._versions(name) if done]
        return committed[-1] if committed else None

    def version_path(self, name: str, version: int) -> str:
        return self.path(name, f"version_{version:06d}")

    # -- tables --------------------------------------------------------
    def read(self, name: str, schema=None, version: int | None = None) -> DataFrame | None:
        """The current (or given) version of a table, or None when it has none."""
        version = version or self.current_version(name)
        if version is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.version_path(name, version))

    def next_version_path(self, name: str) -> str:
        """Folder for the next version: one past every existing folder, committed or not."""
        versions = self._versions(name)
        return self.version_path(name, (versions[-1][0] + 1) if versions else 1)

    def mark_committed(self, path: str) -> None:
        """Mark a version written by a writer that leaves no ``_SUCCESS`` of its own."""
        self._fs.create(self._Path(path, "_SUCCESS"), False).close()

    def current_path(self, name: str) -> str | None:
        version = self.current_version(name)
        return None if version is None else self.version_path(name, version)

    def commit(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
               options: dict[str, str] | None = None) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return it as read back."""
        target = self.next_version_path(name)
        writer = df.write.mode("errorifexists").options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return self.spark.read.schema(df.schema).parquet(target) if not partition_by else \
            self.spark.read.parquet(target)

    def materialize(self, df: DataFrame, name: str, kind: str = "table") -> DataFrame:
        """Publish a result as a temp ``view``, keep it ``ephemeral`` (inlined), or write a ``table``."""
        if kind == "view":
            df.createOrReplaceTempView(name)
            return df
        if kind == "ephemeral":
            return df
        if kind == "table":
            return self.commit(name, df)
        raise ValueError(f"unknown materialization {kind!r}")

    # -- bucketed tables updated by generation ---------------------------
    def generations(self, name: str) -> list[int]:
        """Numbers of the committed generations, oldest first."""
        root = self._Path(self.path(name))
        if not self._fs.exists(root):
            return []
        found = []
        for status in self._fs.listStatus(root):
            match = _GENERATION.match(status.getPath().getName())
            if match and self._fs.exists(self._Path(status.getPath(), "_SUCCESS")):
                found.append(int(match.group(1)))
        return sorted(found)

    def write_generation(self, name: str, df: DataFrame, bucket: str) -> int:
        """Write rows of some buckets as a new generation; they replace those buckets.

        Nothing is overwritten or removed: a bucket's rows are read from the
        latest committed generation that holds it.  Spark splits a bucket that is
        larger than others between several tasks.
        """
        root = self._Path(self.path(name))
        taken = []
        if self._fs.exists(root):
            taken = [int(m.group(1)) for st in self._fs.listStatus(root)
                     if (m := _GENERATION.match(st.getPath().getName()))]
        gen = (max(taken) + 1) if taken else 1
        df.hint("rebalance", bucket).write.mode("errorifexists").partitionBy(bucket).parquet(
            self.path(name, f"generation_{gen:06d}"))
        return gen

    def bucket_generations(self, name: str) -> dict[int, int]:
        """For each bucket, the latest committed generation holding it."""
        return {b: gen for gen in self.generations(name) for b in self.generation_buckets(name, gen)}

    def generation_buckets(self, name: str, generation: int) -> list[int]:
        """The buckets that one generation holds rows of."""
        folders = self.folders(self.path(name, f"generation_{generation:06d}"))
        return sorted(int(match.group(2)) for f in folders if (match := _BUCKET_DIR.match(f)))

    def read_generation(self, name: str, generation: int) -> DataFrame:
        return self.spark.read.parquet(self.path(name, f"generation_{generation:06d}"))

    def read_buckets(self, name: str, bucket: str, buckets: list[int] | None = None,
                     schema=None) -> DataFrame | None:
        """The current rows of a generation table (optionally of some buckets only)."""
        latest = self.bucket_generations(name)
        if buckets is not None:
            latest = {b: g for b, g in latest.items() if b in set(buckets)}
        by_gen: dict[int, list[int]] = {}
        for b, g in latest.items():
            by_gen.setdefault(g, []).append(b)
        parts = []
        for gen, held in sorted(by_gen.items()):
            reader = self.spark.read if schema is None else self.spark.read.schema(schema)
            df = reader.parquet(self.path(name, f"generation_{gen:06d}"))
            parts.append(df.where(F.col(bucket).isin(sorted(held))))
        if not parts:
            return None
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    # -- tables in parts that are replaced one by one --------------------
    def replace_parts(self, name: str, df: DataFrame, part: str) -> None:
        """Write the rows of some parts, named by the string column ``part``; other parts stay as they are.

        As with buckets, nothing is overwritten: a part is read from the latest
        committed write that holds it.  Spark splits large parts between tasks.
        """
        root = self._Path(self.path(name))
        taken = [int(m.group(1)) for st in (self._fs.listStatus(root) if self._fs.exists(root) else [])
                 if (m := _GENERATION.match(st.getPath().getName()))]
        df.hint("rebalance", part).write.mode("errorifexists").partitionBy(part).parquet(
            self.path(name, f"generation_{max(taken, default=0) + 1:06d}"))

    def read_parts(self, name: str, part: str, schema: StructType, only: str | None = None) -> DataFrame:
        """The current rows of all parts, or of one."""
        latest: dict[str, str] = {}
        for gen in self.generations(name):
            for status in self._fs.listStatus(self._Path(self.path(name, f"generation_{gen:06d}"))):
                folder = status.getPath().getName()
                if folder.startswith(f"{part}="):
                    latest[unquote(folder.removeprefix(f"{part}="))] = status.getPath().toString()
        columns = [c for c in schema.fieldNames() if c != part]
        rows = self.spark.createDataFrame([], schema)
        for value, folder in latest.items():
            if only is None or value == only:
                held = self.spark.read.schema(StructType([schema[c] for c in columns])).parquet(folder)
                rows = rows.unionByName(held.withColumn(part, F.lit(value)))
        return rows

    # -- append-only logs ---------------------------------------------
    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(name, "log"))

    def read_log(self, name: str, schema) -> DataFrame | None:
        target = self.path(name, "log")
        if not self.exists(target):
            return None
        return self.spark.read.schema(schema).parquet(target)

    # -- models --------------------------------------------------------
    def save_model(self, version: str, model) -> str:
        """Save a Spark ML model as the next version of ``models/<version>``."""
        target = self.next_version_path(f"models/{version}")
        model.write().save(target)
        self.mark_committed(target)
        return target

    def model_path(self, version: str) -> str | None:
        return self.current_path(f"models/{version}")


def current_readings(spark: SparkSession, data_dir: str,
                     warehouse: Warehouse | None = None) -> DataFrame:
    """The raw table as the latest load left it, or the delivered readings before the first load."""
    loaded = (warehouse or Warehouse(spark, warehouse_dir(spark))).read("sensor_readings", READINGS_SCHEMA)
    return tables.readings(spark, data_dir) if loaded is None else loaded


def no_dictionary(columns) -> dict[str, str]:
    """Parquet writer options that skip dictionary encoding for the given columns.

    Rolling statistics have about one distinct value per row, so building a
    dictionary for them only costs time before the writer falls back.
    """
    return {f"parquet.enable.dictionary#{c}": "false" for c in columns}

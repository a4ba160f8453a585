"""Join events to the last mark at or before their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_before(events: DataFrame, at: str, marks: DataFrame, since: str, mark: str) -> DataFrame:
    """Add to each event the ``mark`` with the latest ``since`` not after the event's time ``at``.

    Of marks with equal times the greatest counts; an event before all marks gets
    NULL.  Time is cut into slots, about as many as there are marks, and each slot
    also gets the mark that is valid when it begins.  So events are ordered within
    slots only.  Marks and events without a time are left out.  There should be far
    fewer marks than events, since the marks are put in one order.
    """
    known = marks.where(F.col(since).isNotNull()).select(
        F.unix_micros(since).alias("_at"), F.col(mark).alias("_mark"))
    first, last, count = known.agg(F.min("_at"), F.max("_at"), F.count("*")).first()
    timed = events.where(F.col(at).isNotNull()).withColumn("_at", F.unix_micros(at))
    if not count:
        return timed.withColumn(mark, F.lit(None).cast(marks.schema[mark].dataType)).drop("_at")
    width = (last - first) // count + 1

    def slot(time: F.Column) -> F.Column:
        inside = F.least(F.greatest(time, F.lit(first)), F.lit(last))
        return F.floor((inside - first) / F.lit(width))

    following = F.lead("_at", 1, last).over(Window.orderBy("_at", "_mark"))
    spread = known.withColumn("_next", following).withColumn(
        "_slot", F.explode(F.sequence(slot(F.col("_at")), slot(F.col("_next")))))
    # in later slots the mark comes before everything else
    begun = F.when(F.col("_slot") == slot(F.col("_at")), F.col("_at")).otherwise(F.lit(first) - 1)
    marked = spread.select("_slot", begun.alias("_at"), F.col("_at").alias("_since"), "_mark",
                           F.lit(None).cast(timed.drop("_at").schema).alias("_event"))
    held = timed.select(slot(F.col("_at")).alias("_slot"), "_at", F.lit(None).cast("long").alias("_since"),
                        F.lit(None).cast(marks.schema[mark].dataType).alias("_mark"),
                        F.struct(*events.columns).alias("_event"))
    order = Window.partitionBy("_slot").orderBy("_at", F.col("_event").isNotNull(), "_since", "_mark").rowsBetween(
        Window.unboundedPreceding, 0)
    return marked.unionByName(held).withColumn("_found", F.last("_mark", ignorenulls=True).over(order)).where(
        F.col("_event").isNotNull()).select("_event.*", F.col("_found").alias(mark))

"""Global 1-based positions over a sorted result of any size.

A window ordered over the whole table runs in a single task. Here the sort is
range-partitioned across tasks instead, and the sorted, numbered rows are
stored once: two runs of the same sort may split the rows differently. Each
row's index inside its partition comes from `monotonically_increasing_id` (partition id in the high
bits, running index in the low 33 bits), and each partition's starting offset
comes from a tiny per-partition count table that is broadcast back. Ties must
be broken by the order (end it with a unique key) for positions to be stable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.sources.storage import cut_lineage

_LOW_BITS = 33


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """`df` with a long column `name`: the row's 1-based position in `order`."""
    tagged = cut_lineage(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_part", F.shiftrightunsigned("_mid", _LOW_BITS)).withColumn(
        "_idx", F.col("_mid") - F.shiftleft(F.col("_part"), _LOW_BITS)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = tagged.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (F.col("_offset") + F.col("_idx") + 1).cast("long")).drop("_mid", "_part", "_idx", "_offset")


def rank_within(df: DataFrame, key: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """`df` with a long column `name`: the row's 1-based rank inside its `key` group by `order`.

    The rank is the row's global position in (key, order) minus the group's
    first position, so a group holding a large share of the rows is spread
    over many tasks by the range-partitioned sort instead of one window task.
    `order` must end with a unique column.
    """
    full = [F.col(k).asc() for k in key] + list(order)
    positioned = global_position(df, full, "_gpos")
    first = positioned.groupBy(*key).agg(F.min("_gpos").alias("_first"))
    out = positioned.join(first, key)
    return out.withColumn(name, F.col("_gpos") - F.col("_first") + 1).drop("_gpos", "_first")

"""Cut a corpus into contiguous shards of nearly equal size in bytes.

The documents are put in order of their ids once, over many partitions. The
partitions' totals give the bytes before each partition, and a running sum
within each gives the bytes before each document. The whole range of bytes is
then cut at equal distances, so a shard is a run of neighbouring ids, and its
size is off by at most the document at either end.

Only sizes are summed; no text moves again after the first ordering. What is
broadcast has one row per partition and one more per shard.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.corpus import read, stored

# What a document takes up in a shard besides its text.
OVERHEAD_BYTES = 8
SHARDS = 24
# monotonically_increasing_id() has the partition above this many bits, and the row in the partition below.
ROW_BITS = 33


def stored_size(text: Column) -> Column:
    """Bytes of a text in UTF-8, none for null, and the overhead of a document."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + OVERHEAD_BYTES).cast("long")


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """`docs` with size, shard (from 0) and slot, the row's place in its shard (from 0).

    Shards follow the order of doc_id, rows without one first. Repeated ids
    follow the hash of their text, and repeated rows the order in which they
    are read. A document belongs where its middle byte lies, so one larger than
    a whole shard can leave a neighbouring shard empty. All other columns stay;
    those named size, shard or slot are replaced.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("size", "shard", "slot")]
    rows = docs.select(
        F.struct(*others).alias("row"),
        stored_size(F.col("text")).alias("size"),
        F.col("doc_id").alias("id"),
        F.xxhash64("text").alias("digest"),
        F.monotonically_increasing_id().alias("nth"),
    )
    order = ["id", "digest", "nth"]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("row", "size", F.monotonically_increasing_id().alias("place"))
    part = F.shiftright("place", ROW_BITS).alias("part")
    ordered = stored(ordered, "ordered-documents")

    sizes = ordered.select(part, "place", "size")
    totals = sizes.groupBy("part").agg(F.sum("size").alias("bytes"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select("part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("before"), F.sum("bytes").over(everything).alias("total"))
    end = F.col("before") + F.sum("size").over(Window.partitionBy("part").orderBy("place"))
    # Twice the middle byte over twice the total, to stay with whole numbers.
    shard = F.expr(f"(2 * end - size) * {int(shards)} div (2 * total)").cast("int")
    cut = sizes.join(F.broadcast(offsets), "part").withColumn("end", end).select("part", "place", shard.alias("shard"))

    runs = cut.groupBy("part", "shard").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.withColumn("slot", F.coalesce(before, F.lit(0)))
    by_part = runs.groupBy("part").agg(F.array_sort(F.collect_list(F.struct("first", "shard", "slot"))).alias("runs"))
    run = F.element_at(F.filter("runs", lambda r: r["first"] <= F.col("place")), -1)
    placed = ordered.withColumn("part", part).join(F.broadcast(by_part), "part").withColumn("run", run)
    return placed.select("row.*", "size", F.col("run.shard").alias("shard"), (F.col("run.slot") + F.col("place") - F.col("run.first")).alias("slot"))


def write_shards(docs: DataFrame, shards: int, folder: str) -> DataFrame:
    """Write `docs` to `folder` as Parquet, one folder `shard=N` per shard, and return the files' rows."""
    placed = assign_shards(docs, shards)
    placed.write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(placed.schema).parquet(folder)


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """In which of 24 shards of equal size each document lies, with its checksum."""
    placed = assign_shards(read(spark, root, "documents"), SHARDS)
    return placed.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

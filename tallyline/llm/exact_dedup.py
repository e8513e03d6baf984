"""Exact deduplication by progressive refinement.

Documents are compared by the length of their text first, then by a hash of
its first characters, and only those that still share both are compared by a
hash of the whole text. Most documents leave at the first two, cheap, steps.
No text is shuffled: each step scans the documents and keeps short keys.

Texts are equal when they are identical after every run of white space
(space, tab, line feed, vertical tab, form feed, carriage return) is replaced
by one space. A null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.corpus import read
from tallyline.sources.storage import cut_lineage
from tallyline.sources.tables import bounded_broadcast

PREFIX_CHARS = 256
# Keys of 24 bytes: at most 24 MB are broadcast.
BROADCAST_KEYS = 1_000_000


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text in UTF-8, in lower-case hex."""
    return F.sha2(normalised(text).cast("binary"), 256)


def repeated_texts(docs: DataFrame) -> DataFrame:
    """(text_sha256, keep_id, group_size) of every text that two or more rows hold.

    keep_id is the smallest doc_id that holds the text, null if none of the
    rows has an id; group_size counts rows, repeated ids included.
    """
    body = docs.select("doc_id", normalised(F.col("text")).alias("body"))
    sized = body.withColumn("length", F.length("body"))
    lengths = cut_lineage(sized.groupBy("length").count().where("count > 1").select("length"))

    # n different lengths need n * n / 2 characters of text, so this table stays far smaller than the documents.
    same_length = sized.join(bounded_broadcast(lengths, BROADCAST_KEYS), "length")
    prefixed = same_length.withColumn("prefix", F.xxhash64(F.substring("body", 1, PREFIX_CHARS)))
    keys = cut_lineage(prefixed.groupBy("length", "prefix").count().where("count > 1").select("length", "prefix"))

    whole = F.sha2(F.col("body").cast("binary"), 256).alias("text_sha256")
    if keys.limit(BROADCAST_KEYS + 1).count() <= BROADCAST_KEYS:
        hashed = prefixed.join(F.broadcast(keys), ["length", "prefix"]).select("doc_id", whole)
    else:
        # Too many keys to broadcast: hash before the join, so that it moves hashes instead of texts.
        hashed = prefixed.select("doc_id", "length", "prefix", whole).join(keys, ["length", "prefix"])
    groups = hashed.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return groups.where("group_size > 1")


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of `docs`: doc_id, keep_id, group_size, kept and text_sha256.

    Of equal texts the row with the smallest doc_id is kept. Rows that repeat
    both that id and the text are all marked as kept, since nothing tells them
    apart; `drop_duplicates` leaves one of them. A row without an id is kept
    only if no row with the same text has one.
    """
    rows = docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256"))
    marked = rows.join(repeated_texts(docs), "text_sha256", "left")
    single = F.col("group_size").isNull()
    return marked.select(
        "doc_id",
        F.when(single, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (single | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """`docs` with one row of each text, that with the smallest doc_id; all columns stay."""
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), text_digest(F.col("text")).alias("digest"))
    dropped = mark_duplicates(docs).where("not kept").select(F.col("text_sha256").alias("digest"), F.col("doc_id").alias("drop_id")).distinct()
    same = (rows["digest"] == dropped["digest"]) & rows["id"].eqNullSafe(dropped["drop_id"])
    repeat = Window.partitionBy("digest", "id").orderBy("id")
    left = rows.join(dropped, same, "left_anti").withColumn("nth", F.row_number().over(repeat))
    return left.where("nth = 1").select("row.*")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat another one's text, and which row of each text stays."""
    return mark_duplicates(read(spark, root, "documents"))


EXACT_DUPLICATES_SQL = r"""
with texts as (
    select doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) as text_sha256
    from documents
)
select doc_id,
       min(doc_id) over same as keep_id,
       count(*) over same as group_size,
       doc_id = min(doc_id) over same as kept,
       text_sha256
from texts
window same as (partition by text_sha256)
"""

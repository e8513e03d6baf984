"""Helpers that the text operators share: table reads, ids, labelled samples and row removal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.sources.storage import run_folder
from tallyline.sources.tables import table_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table `name` under `root`, with whatever columns it has."""
    return spark.read.parquet(table_path(root, name))


def id_bucket(doc_id: Column, buckets: int) -> Column:
    """A stable bucket of an id, used to set rows aside; a null id has bucket -1."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % buckets, F.lit(-1))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(doc_id, text, label) for at most `rows` labelled documents, the same ones on every run.

    `rows` bounds both the broadcast of the chosen labels and what a model is
    fitted on. Documents without a label, and labels without a document, are
    left out.
    """
    chosen = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where("doc_id is not null and label is not null")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(rows)
    )
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")


def drop_ids(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """`docs` without the rows whose doc_id is in `dropped`; all columns stay as they are.

    Rows without a doc_id can't be named by a decision, so they stay.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"))
    return rows.join(dropped.select(F.col("doc_id").alias("id")), "id", "left_anti").select("row.*")


def stored(df: DataFrame, job: str, partition_by: str | None = None) -> DataFrame:
    """`df` written as Parquet to a new run folder and read back.

    Later steps, and tasks that repeat after an executor is lost, start from
    these files instead of from the source.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)

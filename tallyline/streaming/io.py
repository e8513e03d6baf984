"""Stream sources and sinks shared by the streaming jobs.

Sources are file streams with a declared schema. Sinks are `foreachBatch`
writers into a folder of Parquet files: appends are made idempotent by an
anti-join against what the sink already holds, and update-mode results are
written per batch and read back as the latest row per key. Every query keeps
its offsets and state in a checkpoint folder, so a restarted query resumes
where it stopped.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream with a declared schema.

    `path` is a folder of Parquet files (searched recursively; new files are
    new micro-batches), or a single file (then its folder is watched for that
    file name).
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        reader = reader.option("pathGlobFilter", posixpath.basename(path.rstrip("/")))
        path = posixpath.dirname(path.rstrip("/"))
    else:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_sink(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows written to a sink folder so far (empty when nothing was written)."""
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


# Stored rows are dealt to folders by ranges of so many ids.
ID_RANGE = 100_000


def with_history(batch: DataFrame, path: str, key: list[str], id_column: str) -> DataFrame:
    """Add `batch` to the rows stored at `path`; return all rows stored so far with a key that the batch has.

    Rows lie in folders by range of `id_column`, one of the key's columns, and
    only the folders of the batch's ranges are read. Rows without an id are
    left out. A batch that runs again after a failure is stored twice, so
    callers must drop repeated rows.
    """
    spark = batch.sparkSession
    ranged = batch.filter(F.col(id_column).isNotNull()).withColumn("id_range", F.floor(F.col(id_column) / ID_RANGE).cast("long"))
    ranged.write.mode("append").partitionBy("id_range").parquet(path)
    ranges = [r["id_range"] for r in ranged.select("id_range").distinct().collect()]
    seen = spark.read.schema(ranged.schema).parquet(path).filter(F.col("id_range").isin(ranges))
    return seen.join(ranged.select(*key).distinct(), key, "left_semi").select(*batch.columns)


def read_current(spark: SparkSession, path: str, schema: T.StructType, key: list[str]) -> DataFrame:
    """The newest version of each row that `versioned_upsert` wrote with a `withdrawn` flag, withdrawn ones left out."""
    versions = T.StructType([*schema, T.StructField("withdrawn", T.BooleanType()), T.StructField("_batch", T.LongType())])
    rest = [name for name in schema.names if name not in key]
    latest = read_sink(spark, path, versions).groupBy(*key).agg(F.max(F.struct("_batch", "withdrawn", *rest)).alias("v"))
    return latest.filter(~F.col("v.withdrawn")).select(*key, *(f"v.{c}" for c in rest)).select(*schema.names)


def idempotent_append(path: str, key: list[str]) -> Callable[[DataFrame, int], None]:
    """A `foreachBatch` writer appending only rows whose key the sink lacks.

    A batch replayed after a failure finds its rows already present and adds
    nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        held = read_sink(spark, path, batch.schema).select(*key)
        fresh = batch.join(held, key, "left_anti")
        fresh.write.mode("append").parquet(path)

    return write


def versioned_upsert(path: str) -> Callable[[DataFrame, int], None]:
    """A `foreachBatch` writer for update-mode output: each batch's rows are
    stored with their batch id; `read_latest` returns the newest row per key."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("append").partitionBy("_batch").parquet(path)

    return write


def read_latest(spark: SparkSession, path: str, key: list[str]) -> DataFrame:
    """Newest row per key across the batches written by `versioned_upsert`."""
    rows = spark.read.parquet(path)
    newest = Window.partitionBy(*key).orderBy(F.col("_batch").desc())
    return rows.withColumn("_rn", F.row_number().over(newest)).filter(F.col("_rn") == 1).drop("_rn", "_batch")


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from `checkpoint`)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def interval_micros(spark: SparkSession, interval: str) -> int:
    """Length of a Spark interval literal such as '2 days', in microseconds."""
    row = spark.sql(f"SELECT unix_micros(timestamp'2000-01-01 00:00:00' + interval {interval}) - "
                    "unix_micros(timestamp'2000-01-01 00:00:00')").first()
    return int(row[0])

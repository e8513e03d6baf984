"""Table snapshots as JSON records, their restore, and the raw-row archive.

Export writes each table as JSON records in its own folder and a row-count
manifest last, so a failed export leaves nothing that reads as complete.
Restore reads every value as text and coerces it to the declared column
type itself (lenient booleans, unparsable numbers as 0), drops unknown
columns, nulls dangling tariff references and upserts by primary key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline.sources.schemas import SCHEMAS
from tallyline.sources.storage import write_counted

TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TRUE_WORDS = ("true", "1", "yes", "on")


def _export_column(name: str, dtype: T.DataType) -> Column:
    c = F.col(name)
    if isinstance(dtype, T.TimestampType):
        return F.date_format(c, TS_FORMAT).alias(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        bad = F.isnan(c) | (c == float("inf")) | (c == float("-inf"))
        return F.when(bad, F.lit(0.0)).otherwise(c).alias(name)
    if isinstance(dtype, (T.MapType, T.ArrayType, T.StructType)):
        return F.to_json(c).alias(name)
    return c.alias(name)


def export_records(df: DataFrame) -> DataFrame:
    """Rows as JSON-ready values: ISO UTC timestamps, finite doubles, nested values as JSON text."""
    return df.select(*[_export_column(f.name, f.dataType) for f in df.schema.fields])


def export_snapshot(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write every table as JSON records under `folder/<name>`, then the manifest.

    Returns the manifest: (table_name, row_count) with every row counted.
    """
    spark = next(iter(tables.values())).sparkSession
    counts = []
    for name, df in tables.items():
        write = lambda writer, path=f"{folder}/{name}": writer.option("ignoreNullFields", "false").json(path)
        counts.append((name, write_counted(export_records(df), write)))
    manifest = spark.createDataFrame(counts, "table_name string, row_count long")
    manifest.coalesce(1).write.mode("error").json(f"{folder}/_manifest")
    return spark.read.schema("table_name string, row_count long").json(f"{folder}/_manifest")


def _coerce(name: str, dtype: T.DataType) -> Column:
    text = F.col(name)
    if isinstance(dtype, T.BooleanType):
        return F.when(text.isNull(), F.lit(None)).otherwise(F.lower(F.trim(text)).isin(*TRUE_WORDS)).alias(name)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.DoubleType)):
        parsed = F.trim(text).try_cast(dtype)
        return F.when(text.isNull(), F.lit(None).cast(dtype)).otherwise(F.coalesce(parsed, F.lit(0).cast(dtype))).alias(name)
    if isinstance(dtype, T.TimestampType):
        return text.try_cast("timestamp").alias(name)
    if isinstance(dtype, T.DateType):
        return text.try_cast("date").alias(name)
    if isinstance(dtype, (T.MapType, T.ArrayType, T.StructType)):
        return F.from_json(text, dtype).alias(name)
    return text.cast(dtype).alias(name)


def read_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read one exported table as text and coerce it to `schema`; unknown columns drop."""
    as_text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = spark.read.schema(as_text).option("primitivesAsString", "true").json(path)
    return raw.select(*[_coerce(f.name, f.dataType) for f in schema.fields])


def upsert_by_id(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming rows win on `id`; current rows with other ids are kept."""
    return incoming.unionByName(current.join(incoming.select("id"), "id", "left_anti"))


def restore_snapshot(
    spark: SparkSession, folder: str, current: dict[str, DataFrame]
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Restore the tables of an export over `current` (missing tables start empty).

    Returns (per-table row counts after restore with the manifest's count and
    a mismatch flag, restored tables).
    """
    manifest = {r["table_name"]: r["row_count"] for r in spark.read.schema(
        "table_name string, row_count long").json(f"{folder}/_manifest").collect()}
    restored = {}
    for name in manifest:
        schema = SCHEMAS[name]
        incoming = read_export(spark, f"{folder}/{name}", schema)
        base = current.get(name)
        if base is None:
            base = spark.createDataFrame([], schema)
        restored[name] = upsert_by_id(base, incoming) if "id" in schema.fieldNames() else incoming.unionByName(base)
    if "subscriptions" in restored and "tariffs" in restored:
        known = restored["tariffs"].select(F.col("id").alias("_tid"), F.lit(True).alias("_known"))
        subs = restored["subscriptions"].join(known, restored["subscriptions"].tariff_id == known._tid, "left")
        restored["subscriptions"] = subs.withColumn(
            "tariff_id", F.when(F.col("_known"), F.col("tariff_id"))
        ).select(*SCHEMAS["subscriptions"].fieldNames())
    report = None
    for name, df in restored.items():
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(manifest[name]).cast("long").alias("exported")
        )
        report = part if report is None else report.unionByName(part)
    return report.withColumn("mismatch", F.col("row_count") != F.col("exported")), restored


def archive_raw_rows(tables: dict[str, DataFrame], source_db: str = "main", key: str = "id") -> DataFrame:
    """Rows of any set of tables as (source_db, source_table, source_pk, row_data).

    `row_data` is the whole row as a JSON object: timestamps as ISO-8601 UTC,
    maps and structs as objects, lists as arrays, nulls kept as null.
    """
    out = None
    opts = {"ignoreNullFields": "false", "timestampFormat": TS_FORMAT}
    for name, df in tables.items():
        part = df.select(
            F.lit(source_db).alias("source_db"),
            F.lit(name).alias("source_table"),
            F.col(key).cast("string").alias("source_pk"),
            F.to_json(F.struct(*[F.col(c) for c in df.columns]), opts).alias("row_data"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def append_archive(archive: DataFrame | None, rows: DataFrame) -> DataFrame:
    """The archive after appending `rows`; rows with an existing key replace it."""
    if archive is None:
        return rows
    keep = archive.join(rows.select("source_db", "source_table", "source_pk"),
                        ["source_db", "source_table", "source_pk"], "left_anti")
    return keep.unionByName(rows)



# The export's manifest and the restore's report: every row of each exported table.
EXPORTED_TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}"
    for t in ("accounts", "subscriptions", "ledger", "tariffs", "promo_groups", "campaigns", "campaign_signups",
              "referral_earnings")
)

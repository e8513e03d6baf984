"""Typed scans of the business tables.

`load_table` reads one table from a root folder holding `<name>.parquet`
(a file or a folder of part files) with its declared schema. Dimension tables
are small by construction; `dimension` wraps them in a broadcast hint only
after checking their row count against a bound, so a dimension that grew
unexpectedly falls back to a shuffle join instead of flooding executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.sources.schemas import SCHEMAS

# Largest row count a table may have to be broadcast as a dimension.
BROADCAST_ROW_LIMIT = 100_000


def use_utc(spark: SparkSession) -> None:
    """All day buckets and timestamp text in this library are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a business table with its declared schema (no inference)."""
    use_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast `df` if it has at most `limit` rows, else leave it to the planner.

    The count runs on the (small) dimension only; it is the size check that
    makes a broadcast safe when the table is not ours to bound.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


class Tables:
    """Lazy accessor for the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, self.root, name)
        return self._cache[name]

    def dimension(self, name: str) -> DataFrame:
        """A fixed-size table, broadcast behind a row-count check."""
        return bounded_broadcast(getattr(self, name))

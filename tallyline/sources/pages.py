"""Deep pages of long lists: a sorted, numbered copy whose blocks hold equally many rows.

Where a row lies follows from its position alone, so any page is read from the
one or two blocks that hold it, however deep it is. Blocks are folders, and the
rows in them are sorted, so Parquet skips most of a block too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline.functions.ranking import global_position
from tallyline.sources.storage import write_counted

BLOCK_ROWS = 1_000_000


def write_sorted_list(rows: DataFrame, order: list[Column], path: str, block_rows: int = BLOCK_ROWS) -> int:
    """Store `rows` in `order` in a new folder `path` and return how many there are; `order` must end with a unique column."""
    placed = global_position(rows, order).withColumn("block", F.floor((F.col("position") - 1) / block_rows).cast("long"))
    return write_counted(placed, lambda writer: writer.partitionBy("block").parquet(path))


def read_list_page(
    spark: SparkSession, path: str, schema: T.StructType, total: int, offset: int, limit: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """The rows at positions `offset + 1` to `offset + limit` of a stored list of `total` rows, with their `position`.

    `schema` is that of the rows as given to `write_sorted_list`, and
    `block_rows` must be the same. A page past the end is empty.
    """
    numbered = T.StructType([*schema, T.StructField("position", T.LongType())])
    last = min(offset + limit, total)
    if last <= offset:
        return spark.createDataFrame([], numbered)
    blocks = range(offset // block_rows, (last - 1) // block_rows + 1)
    rows = spark.read.schema(numbered).parquet(*[f"{path}/block={block}" for block in blocks])
    return rows.filter(F.col("position").between(offset + 1, last))

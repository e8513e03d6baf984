"""Text search: a stored index of three-character pieces, and a plain scan for small tables.

The index holds a row for every position of every searched text: the three
characters that start there (fewer at the end), and where they start. A text
contains a query exactly if the query's pieces start at the right distances
from each other, so a search never goes back to the texts. The rows are dealt
to folders by first character and sorted by piece, so a search reads only the
folders and row groups that can hold its pieces.

Letter case and outer spaces of a query don't matter. An empty query and null
texts match nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PIECE = 3
# Folders of an index; first characters share them by their code.
FOLDERS = 256
INDEX = T.StructType([
    T.StructField("piece", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("text_hash", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("folder", T.IntegerType()),
])


def text_pieces(rows: DataFrame, fields: list[str]) -> DataFrame:
    """The index rows of the texts in `fields`; `rows` has a long `id`."""
    texts = rows.select("id", F.explode(F.array_distinct(F.array(*[F.lower(F.col(c)) for c in fields]))).alias("text"))
    chars = texts.filter(F.col("text") != "").select("id", F.xxhash64("text").alias("text_hash"), F.split("text", "").alias("chars"))
    placed = chars.select("id", "text_hash", "chars", F.posexplode("chars").alias("position", "char"))
    following = [F.get("chars", F.col("position") + i) for i in range(1, PIECE)]
    return placed.select(
        F.concat_ws("", "char", *following).alias("piece"), "id", "text_hash", "position",
        F.pmod(F.ascii("char"), F.lit(FOLDERS)).cast("int").alias("folder"),
    )


def write_text_index(rows: DataFrame, fields: list[str], path: str) -> None:
    """Store the index of the texts in `fields` in a new folder `path`."""
    order = ["folder", "piece", "id"]
    text_pieces(rows, fields).repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("folder").parquet(path)


def _query_pieces(query: str) -> list[tuple[int, str]]:
    """(offset, piece) of the fewest pieces that cover every character of a query."""
    text = query.strip().lower()
    if len(text) <= PIECE:
        return [(0, text)] if text else []
    last = len(text) - PIECE
    return [(i, text[i:i + PIECE]) for i in [*range(0, last, PIECE), last]]


def search_text_index(spark: SparkSession, path: str, queries: list[str]) -> DataFrame:
    """(query, id) of every indexed text that contains a query."""
    cut = {query.strip(): _query_pieces(query) for query in queries}
    wanted = [(query, piece, offset, len(pieces)) for query, pieces in cut.items() for offset, piece in pieces]
    if not wanted:
        return spark.createDataFrame([], "query string, id long")
    rows = spark.read.schema(INDEX).parquet(path)
    here = F.lit(False)
    for piece in sorted({w[1] for w in wanted}):
        # A query shorter than a piece is the start of one.
        same = F.col("piece") == piece if len(piece) == PIECE else F.startswith("piece", F.lit(piece))
        here = here | ((F.col("folder") == ord(piece[0]) % FOLDERS) & same)
    asked = F.array(*[
        F.struct(F.lit(q).alias("query"), F.lit(p).alias("start"), F.lit(o).alias("offset"), F.lit(n).alias("parts")) for q, p, o, n in wanted
    ])
    hits = rows.filter(here).select("*", F.explode(F.filter(asked, lambda w: F.startswith("piece", w["start"]))).alias("w"))
    found = hits.groupBy("w.query", "id", "text_hash", (F.col("position") - F.col("w.offset")).alias("at"), "w.parts").agg(
        F.count_distinct("w.offset").alias("seen")
    )
    return found.filter(F.col("seen") == F.col("parts")).select("query", "id").distinct()


def scan_texts(rows: DataFrame, fields: list[str], queries: list[str]) -> DataFrame:
    """(query, id) like `search_text_index`, by reading every text; for tables too small for an index."""
    asked = F.array(*[F.lit(q) for q in sorted({q.strip() for q in queries} - {""})]).cast("array<string>")

    def holds(query: Column) -> Column:
        return F.greatest(F.lit(False), *[F.contains(F.lower(F.col(c)), F.lower(query)) for c in fields])

    return rows.select(F.explode(F.filter(asked, holds)).alias("query"), "id").distinct()


def search_numbers(rows: DataFrame, columns: list[str], queries: list[str]) -> DataFrame:
    """(query, id) of the rows that have a query of digits only as a number in one of `columns`."""
    out = rows.sparkSession.createDataFrame([], "query string, id long")
    for query in sorted({q.strip() for q in queries}):
        if query.isascii() and query.isdigit() and int(query) < 1 << 63:
            same = F.lit(False)
            for column in columns:
                same = same | (F.col(column) == int(query))
            out = out.unionByName(rows.filter(same).select(F.lit(query).alias("query"), "id"))
    return out


def search_network(members: DataFrame, campaigns: DataFrame, index: str, queries: list[str]) -> DataFrame:
    """Network members and campaigns that match any of `queries`: (query, kind, id).

    Members match by the texts stored in `index`, or by Telegram id or account
    id if the query is a number. Campaigns match by name or start parameter.
    """
    people = search_text_index(members.sparkSession, index, queries).unionByName(search_numbers(members, ["telegram_id", "id"], queries))
    found = people.distinct().select("query", F.lit("account").alias("kind"), "id")
    return found.unionByName(
        scan_texts(campaigns, ["name", "start_parameter"], queries).select("query", F.lit("campaign").alias("kind"), "id")
    )


SEARCH_NETWORK_SQL = """
WITH q AS (SELECT unnest(['mir', '17', 'CMP_', 'акция']) AS query),
m AS (
  SELECT * FROM accounts
  WHERE referred_by_id IS NOT NULL OR id IN (SELECT referred_by_id FROM accounts WHERE referred_by_id IS NOT NULL)
     OR id IN (SELECT user_id FROM campaign_signups)
)
SELECT query, 'account' AS kind, id FROM q, m
WHERE contains(lower(COALESCE(username, '')), lower(query)) OR contains(lower(COALESCE(email, '')), lower(query))
   OR telegram_id = TRY_CAST(query AS BIGINT) OR id = TRY_CAST(query AS BIGINT)
UNION ALL
SELECT query, 'campaign', id FROM q, campaigns
WHERE contains(lower(COALESCE(name, '')), lower(query)) OR contains(lower(COALESCE(start_parameter, '')), lower(query))
"""

"""Ranking over many partitions, merges that leave others alone, CSV cells that survive, archives that grow."""

from __future__ import annotations

import csv
import glob

from pyspark.sql import functions as F

from tallyline.functions.ranking import global_position
from tallyline.operators import maintenance
from tallyline.settings import DEFAULT_AS_OF
from tallyline.sources.snapshot import append_archive, archive_raw_rows
from tallyline.sources.storage import export_csv, run_folder
from tallyline.sources.tables import Tables


def test_positions_of_many_wide_rows(spark):
    n = 1_500_000
    rows = spark.range(n).select("id", F.xxhash64("id").alias("key"), F.repeat(F.sha2(F.col("id").cast("string"), 256), 3).alias("wide"))
    placed = global_position(rows, [F.col("key").asc(), F.col("id").asc()]).select("key", "position")
    found = placed.agg(F.count("*"), F.count_distinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(found) == (n, n, 1, n)
    step = placed.groupBy(F.floor(F.col("position") / 1000).alias("block")).agg(F.min("key").alias("low"), F.max("key").alias("high"))
    blocks = step.orderBy("block").collect()
    assert all(a["high"] <= b["low"] for a, b in zip(blocks, blocks[1:], strict=False))


def test_merge_leaves_other_accounts_alone(spark, sf001):
    t = Tables(spark, sf001)
    tables = {n: getattr(t, n) for n in ("accounts", "subscriptions", "ledger", "campaign_signups", "referral_earnings")}
    pairs = maintenance.duplicate_accounts(t.accounts).cache()
    _, after = maintenance.merge_accounts(tables, pairs, DEFAULT_AS_OF)
    merged = [i for r in pairs.select("primary_id", "secondary_id").collect() for i in r]
    assert merged
    for name, before in tables.items():
        columns = {"accounts": ["id", "referred_by_id"], "referral_earnings": ["user_id", "referral_id"]}.get(name, ["user_id"])
        outside = lambda df: df.where(~F.greatest(F.lit(False), *(F.coalesce(F.col(c).isin(merged), F.lit(False)) for c in columns)))
        plain = lambda df: outside(df).select(F.to_json(F.struct(*before.columns)).alias("row"))
        assert plain(before).exceptAll(plain(after[name])).count() == 0
        assert plain(before).count() == plain(after[name]).count()


def test_csv_cells_survive(spark):
    cells = ['x",=1+1,"y', "two\nlines", "a,b", " padded ", "plain", 'ends with "']
    path = f"{run_folder(spark, 'csv-test')}/cells.csv"
    again = export_csv(spark.createDataFrame(list(enumerate(cells)), "id int, cell string").coalesce(1), path)
    assert [r["cell"] for r in again.orderBy("id").collect()] == cells
    with open(glob.glob(f"{path.removeprefix('file:')}/part-*.csv")[0], newline="", encoding="utf-8") as file:
        assert [row[1] for row in csv.reader(file)] == ["cell", *cells]


def test_archive_replaces_rows_with_the_same_key(spark):
    first = archive_raw_rows({"t": spark.createDataFrame([(1, "old"), (2, "stays")], "id long, v string")})
    second = archive_raw_rows({"t": spark.createDataFrame([(1, "new"), (3, "added")], "id long, v string")})
    rows = {r["source_pk"]: r["row_data"] for r in append_archive(first, second).collect()}
    assert rows == {"1": '{"id":1,"v":"new"}', "2": '{"id":2,"v":"stays"}', "3": '{"id":3,"v":"added"}'}

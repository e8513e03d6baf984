import pytest
from pyspark.sql import functions as F
from tallyline.plans import sales as plans
from tallyline.sources.pages import read_list_page, write_sorted_list
from tests.oracle import assert_same, duck


def test_approx_daily_payers_within_five_percent(spark, sf001):
    got = {r["day"]: r["payers"] for r in plans.approx_daily_payers(spark, sf001).collect()}
    con = duck(sf001)
    exact = dict(
        con.execute(
            "SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE), COUNT(DISTINCT user_id) FROM ledger "
            "WHERE is_completed AND type IN ('deposit','subscription_payment') GROUP BY 1"
        ).fetchall()
    )
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


def test_ratio_half_even_ties(spark):
    from pyspark.sql import functions as F

    from tallyline.functions.exprs import ratio_half_even

    df = spark.createDataFrame([(1, 8), (3, 8), (1, 3), (0, 0), (-1, 8), (5, 40)], "a long, b long")
    got = [r[0] for r in df.select(ratio_half_even(F.col("a"), F.col("b"), 1)).collect()]
    # 12.5 and 37.5 are exact ties at one decimal: they stay, being already one decimal;
    # at zero decimals the tie goes to the even neighbour.
    assert got == [12.5, 37.5, 33.3, 0.0, -12.5, 12.5]
    got0 = [r[0] for r in df.select(ratio_half_even(F.col("a"), F.col("b"), 0)).collect()]
    assert got0 == [12.0, 38.0, 33.0, 0.0, -12.0, 12.0]


def test_any_page_reads_only_its_blocks(spark, tmp_path):
    path, rows = str(tmp_path / "list"), spark.range(1000).select(((F.col("id") * 7) % 1000).alias("n"))
    total = write_sorted_list(rows, [F.col("n").desc()], path, block_rows=100)
    assert total == 1000
    for offset, limit, blocks in ((0, 10, {"block=0"}), (95, 10, {"block=0", "block=1"}), (990, 50, {"block=9"}), (1000, 10, set())):
        page = read_list_page(spark, path, rows.schema, total, offset, limit, block_rows=100)
        assert {(r["position"], r["n"]) for r in page.collect()} == {(i + 1, 999 - i) for i in range(offset, min(offset + limit, 1000))}
        assert {file.split("/")[-2] for file in page.inputFiles()} == blocks

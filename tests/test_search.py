import re

import pytest
from pyspark.sql import functions as F

from tallyline.operators import search
from tallyline.plans import graph as plans
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_network_search_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(plans.search_network(spark, root), duck(root), search.SEARCH_NETWORK_SQL)


def test_index_finds_what_a_scan_finds(spark, tmp_path):
    # Made-up names: repeats inside a text, wildcards, Cyrillic, emoji, one and two letters, null and empty.
    rows = [
        (1, "Aabaabaab", None), (2, "aab", "baa"), (3, "100%_sure", ""), (4, "АКЦИЯ весна", "x"), (5, "😀😀ok😀", "a b  c"),
        (6, None, None), (7, "ab", "b"), (8, "abcXdefg", "abc defg"), (9, "abcdefg" * 700, "end"), (9, "abcdefg", None), (10, "abcd", "efg"),
    ]
    people = spark.createDataFrame(rows, "id long, username string, email string")
    queries = ["aab", "aabaab", "ab", "b", "%_s", "_", "акция", " ВЕСНА ", "😀ok", "😀", "abcdefg", "abcdefga", "a b  c", "zzz", "", "  ", "nothing at all"]
    path = str(tmp_path / "index")
    search.write_text_index(people, ["username", "email"], path)
    got = {tuple(r) for r in search.search_text_index(spark, path, queries).collect()}
    expected = {
        (q.strip(), i) for i, *texts in rows for q in queries for text in texts if text and q.strip() and q.strip().lower() in text.lower()
    }
    assert got == expected
    assert {tuple(r) for r in search.scan_texts(people, ["username", "email"], queries).collect()} == expected
    assert search.search_text_index(spark, path, [" "]).count() == 0


def test_search_reads_only_matching_parts(spark, tmp_path, capsys):
    path = str(tmp_path / "index")
    people = spark.range(2000).select("id", F.concat(F.lit("user"), F.col("id").cast("string")).alias("username"))
    search.write_text_index(people, ["username"], path)
    search.search_text_index(spark, path, ["user10", "7"]).explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: \[.*folder", plan)
    assert re.search(r"PushedFilters: \[.*piece", plan)

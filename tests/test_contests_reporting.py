import datetime as dt

import pytest

from tallyline.operators import contests, reporting
from tallyline.plans import contests as contest_plans
from tallyline.plans import operations
from tallyline.settings import DEFAULT_AS_OF
from tallyline.sources.tables import Tables
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_contest_entries_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    t = Tables(spark, root)
    got = contests.contest_entries(contests.monthly_contests(t.accounts, DEFAULT_AS_OF), t.accounts, t.ledger)
    assert_same(got, duck(root), contests.CONTEST_ENTRIES_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_contest_leaderboard_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(contest_plans.contest_leaderboard(spark, root), duck(root), contests.CONTEST_LEADERBOARD_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_period_report_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(operations.period_report(spark, root), duck(root), reporting.PERIOD_REPORT_SQL)


def test_moscow_bounds():
    start, end = reporting.report_bounds(DEFAULT_AS_OF, "daily")
    utc = dt.timezone.utc
    assert (start, end) == (dt.datetime(2026, 6, 29, 21, tzinfo=utc), dt.datetime(2026, 6, 30, 21, tzinfo=utc))
    assert reporting.report_bounds(DEFAULT_AS_OF, "weekly")[0] == dt.datetime(2026, 6, 23, 21, tzinfo=utc)


def test_contest_window_end_covers_last_day(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(dt.datetime(2026, 6, 30, tzinfo=dt.timezone.utc),)], "e timestamp")
    got = df.select(contests.window_end(F.col("e"))).collect()[0][0]
    assert (got.hour, got.minute, got.second, got.microsecond) == (23, 59, 59, 999999)


def test_reconcile_actions_cover_panel_users(spark, sf001):
    t = Tables(spark, sf001)
    out = operations.reconcile_panel(spark, sf001)
    acts = {r["action"] for r in out.select("action").distinct().collect()}
    assert acts <= {"create", "update", "deactivate", "keep"}
    tg = t.panel_polls.filter("telegram_id is not null").select("telegram_id").distinct().count()
    assert out.filter("action != 'deactivate'").count() == tg


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reconcile_matches_sql(spark, request, which):
    from tallyline.operators import reconcile

    root = request.getfixturevalue(which)
    assert_same(operations.reconcile_panel(spark, root), duck(root), reconcile.RECONCILE_PANEL_SQL)


def test_long_and_overlapping_contests_match_without_comparing_all_pairs(spark):
    # Made-up contests: two years long, one day, one microsecond short of a sign-up, and one that ends before it starts.
    day = lambda *a: dt.datetime(*a, tzinfo=dt.timezone.utc)
    windows = [(1, day(2025, 1, 1), day(2026, 12, 31)), (2, day(2026, 3, 5), day(2026, 3, 5)), (3, day(2026, 3, 1), day(2026, 3, 5, 11, 59, 59, 999999)), (4, day(2026, 4, 1), day(2026, 3, 1))]
    table = spark.createDataFrame(windows, "contest_id long, start_at timestamp, end_at timestamp")
    accounts = spark.createDataFrame([(1, None, day(2025, 1, 1)), (2, 1, day(2026, 3, 5, 12)), (3, 1, day(2027, 1, 1))], "id long, referred_by_id long, created_at timestamp")
    found = contests.contest_referrals(table, accounts)
    assert sorted((r["contest_id"], r["referral_id"]) for r in found.collect()) == [(1, 2), (2, 2)]
    plan = found._jdf.queryExecution().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan

"""Streams against their batch forms, over several file micro-batches with a restart."""

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyline.operators import payments, referrals
from tallyline.operators import usage as usage_ops
from tallyline.plans import streaming as plans
from tallyline.sources.tables import Tables, table_path
from tallyline.streaming import panel, usage
from tests.oracle import assert_same, duck, rows_of_spark


def split_into_files(df, folder: str, key: str, parts: int = 3) -> str:
    """Write `df` as `parts` separate Parquet folders-of-files, ordered by `key`."""
    os.makedirs(folder, exist_ok=True)
    bounds = df.select(F.percentile_approx(F.col(key).cast("double"), [i / parts for i in range(1, parts)])).collect()[0][0]
    edges = [None, *bounds, None]
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.filter(F.col(key).cast("double") > edges[i])
        if edges[i + 1] is not None:
            part = part.filter(F.col(key).cast("double") <= edges[i + 1])
        part.coalesce(1).write.parquet(f"{folder}/batch{i}")
    return folder


def same(a, b):
    assert sorted(rows_of_spark(a)) == sorted(rows_of_spark(b.select(*a.columns)))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_daily_violations_stream_equals_batch(spark, request, which):
    root = request.getfixturevalue(which)
    got = plans.daily_usage_violations(spark, root)
    assert_same(got, duck(root), usage_ops.DAILY_USAGE_VIOLATIONS_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_weekly_violations_match_sql_newest_file_first(spark, request, which):
    root = request.getfixturevalue(which)
    work = tempfile.mkdtemp(prefix="weekly-")
    days = Tables(spark, root).node_usage.withColumn("day", F.unix_date("usage_date"))
    src = split_into_files(days, f"{work}/src", "day")
    os.makedirs(f"{work}/live")
    for i in (2, 0, 1):
        os.rename(f"{src}/batch{i}", f"{work}/live/batch{i}")
        got = plans.run_weekly_usage_violations(spark, f"{work}/live", dt.date(2026, 6, 30), f"{work}/job", max_files_per_trigger=1)
    assert_same(got, duck(root), usage.WEEKLY_USAGE_VIOLATIONS_SQL)


def test_late_usage_joins_two_weekly_violations(spark):
    # Made-up usage in GiB: two heavy runs, of which a late day between them makes one.
    gib = 1 << 30
    day = dt.date(2026, 6, 1)
    schema = "user_uuid string, node_uuid string, usage_date date, total_bytes long"
    rows = [("u", "n", day, 100 * gib), ("u", "n", day + dt.timedelta(days=9), 100 * gib), ("v", "n", day, 99 * gib)]
    late = [("u", "m", day + dt.timedelta(days=5), 100 * gib), ("u", "m", day + dt.timedelta(days=5), 100 * gib)]
    work = tempfile.mkdtemp(prefix="weekly-late-")
    last = dt.date(2026, 6, 12)
    spark.createDataFrame(rows, schema).write.parquet(f"{work}/live/a")
    before = plans.run_weekly_usage_violations(spark, f"{work}/live", last, f"{work}/job")
    assert sorted((r["first_date"].day, r["last_date"].day) for r in before.collect()) == [(1, 7), (10, 12)]
    spark.createDataFrame(late, schema).write.parquet(f"{work}/live/b")
    after = plans.run_weekly_usage_violations(spark, f"{work}/live", last, f"{work}/job")
    assert [tuple(r) for r in after.collect()] == [("u", day, last, 200 * gib)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_spike_stream_matches_sql_and_batch(spark, request, which):
    root = request.getfixturevalue(which)
    got = plans.usage_spike_alerts(spark, root)
    assert_same(got, duck(root), usage.USAGE_SPIKE_ALERTS_SQL)
    same(got, usage.usage_spike_alerts_batch(Tables(spark, root).panel_polls))


def test_spike_rules(spark):
    gib = 1 << 30
    t0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    # Made-up counter readings: first poll, +6 GiB (fires), +6 GiB 10 min later (suppressed),
    # reset, +6 GiB after the hour (fires), then a 25-hour gap with +9 GiB (never fires).
    minutes = [0, 10, 20, 30, 80, 80 + 25 * 60]
    values = [10, 16, 22, 1, 7, 16]
    times = [t0 + dt.timedelta(minutes=m) for m in minutes]
    polls = spark.createDataFrame(
        [("u", t, v * gib, "n") for t, v in zip(times, values)], "uuid string, polled_at timestamp, used_traffic_bytes long, last_node_uuid string"
    )
    alerts = usage.usage_spike_alerts_batch(polls).select("polled_at", "delta_bytes")
    expected = spark.createDataFrame([(times[1], 6 * gib), (times[4], 6 * gib)], "polled_at timestamp, delta_bytes long")
    same(alerts, expected)


def test_spike_stream_corrects_alerts_for_late_polls(spark, sf001):
    polls = Tables(spark, sf001).panel_polls
    work = tempfile.mkdtemp(prefix="spikes-")
    # Files by a hash of the poll, so that each holds polls older and newer than those of the others.
    parts = polls.withColumn("part", F.pmod(F.xxhash64("uuid", "polled_at"), F.lit(3)))
    for i in range(3):
        parts.filter(F.col("part") == i).drop("part").coalesce(1).write.parquet(f"{work}/live/batch{i}")
        got = plans.run_usage_spike_alerts(spark, f"{work}/live", f"{work}/job", max_files_per_trigger=1)
        same(got, usage.usage_spike_alerts_batch(parts.filter(F.col("part") <= i)))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ingest_stream_matches_batch_and_restarts(spark, request, which):
    root = request.getfixturevalue(which)
    t = Tables(spark, root)
    batch = payments.ingest_payments(t.payment_callbacks, t.ledger)
    work = tempfile.mkdtemp(prefix="ingest-")
    src = split_into_files(t.payment_callbacks, f"{work}/src", "received_at")
    # One micro-batch per file, stopped after the first file and restarted from the checkpoint.
    job = f"{work}/job"
    os.makedirs(f"{work}/live")
    os.rename(f"{src}/batch0", f"{work}/live/batch0")
    first = plans.run_ingest_payment_callbacks(spark, f"{work}/live", t.ledger, job, max_files_per_trigger=1)
    assert first.count() <= batch.count()
    os.rename(f"{src}/batch1", f"{work}/live/batch1")
    os.rename(f"{src}/batch2", f"{work}/live/batch2")
    whole = plans.run_ingest_payment_callbacks(spark, f"{work}/live", t.ledger, job, max_files_per_trigger=1)
    again = plans.run_ingest_payment_callbacks(spark, f"{work}/live", t.ledger, job, max_files_per_trigger=1)
    assert again.count() == whole.count()
    # Payments paid in a later file than their first paid notice are appended once either way.
    assert whole.groupBy("provider", "local_id").count().filter("count > 1").count() == 0
    assert {(r[0], r[1]) for r in whole.select("provider", "local_id").collect()} == {
        (r[0], r[1]) for r in batch.select("provider", "local_id").collect()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_commissions_stream_matches_batch(spark, request, which):
    root = request.getfixturevalue(which)
    t = Tables(spark, root)
    batch = referrals.referral_commissions(t.ledger, t.accounts)
    got = plans.referral_commissions(spark, root)
    same(batch, got)
    assert_same(got, duck(root), referrals.REFERRAL_COMMISSIONS_SQL)


def test_commissions_stream_over_files_keeps_first_topup_state(spark, sf001):
    t = Tables(spark, sf001)
    work = tempfile.mkdtemp(prefix="comm-")
    src = split_into_files(t.ledger, f"{work}/src", "created_at")
    got = plans.run_referral_commissions(spark, src, t.accounts, f"{work}/job", max_files_per_trigger=1)
    firsts = got.filter(F.col("reason") == "referral_first_topup")
    assert firsts.groupBy("referral_id", "beneficiary_id").count().filter("count > 1").count() == 0
    same(referrals.referral_commissions(t.ledger, t.accounts), got)


def test_commissions_stream_moves_the_bonus_to_an_earlier_late_topup(spark, sf001):
    t = Tables(spark, sf001)
    work = tempfile.mkdtemp(prefix="comm-late-")
    # The newest top-ups arrive first.
    src = split_into_files(t.ledger.withColumn("back", -F.unix_micros("created_at")), f"{work}/src", "back")
    got = plans.run_referral_commissions(spark, src, t.accounts, f"{work}/job", max_files_per_trigger=1)
    same(referrals.referral_commissions(t.ledger, t.accounts), got)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_panel_event_stream_equals_batch(spark, request, which):
    root = request.getfixturevalue(which)
    t = Tables(spark, root)
    rows = panel.event_rows(t.panel_events.dropDuplicates(["event_id"]), t.subscriptions, t.tariffs)
    batch = panel.apply_panel_events_batch(rows)
    got = plans.apply_panel_events(spark, root)
    same(batch, got)
    assert_same(got, duck(root), panel.APPLY_PANEL_EVENTS_SQL)


def test_panel_event_stream_late_events_over_files(spark, sf001):
    t = Tables(spark, sf001)
    work = tempfile.mkdtemp(prefix="panel-")
    # Files split by arrival time, so late events (occurred long before arrival) land in later batches.
    src = split_into_files(t.panel_events, f"{work}/src", "received_at")
    got = plans.run_apply_panel_events(
        spark, src, t.subscriptions, t.tariffs, f"{work}/job", max_files_per_trigger=1
    )
    rows = panel.event_rows(t.panel_events.dropDuplicates(["event_id"]), t.subscriptions, t.tariffs)
    same(panel.apply_panel_events_batch(rows), got)


def test_panel_fold_rules():
    t0 = int(pd.Timestamp("2026-06-01", tz="UTC").value // 1000)
    day = 86_400_000_000
    gib = 1 << 30
    row = ["active", t0 + 10 * day, 100, 5.0, None, False]
    # Made-up event sequence: a disabled event 30 s after a stamped modification is skipped;
    # limited, then a traffic reset reactivates and zeroes usage; enabling an active row only stamps it.
    events = [
        (1, "user.modified", t0, "active", t0 + 20 * day, 50 * gib, gib),
        (2, "user.disabled", t0 + 30_000_000, None, None, None, None),
        (3, "user.limited", t0 + day, None, None, None, None),
        (4, "user.traffic_reset", t0 + 2 * day, None, None, None, None),
        (5, "user.enabled", t0 + 3 * day, None, None, None, None),
        (1, "user.modified", t0, "active", t0 + 20 * day, 50 * gib, gib),
    ]
    out = panel.fold_events(list(row), events)
    assert out[0] == "active" and out[2] == 50 and out[3] == 0.0
    assert out[1] == t0 + 20 * day and out[4] == t0 + 3 * day


def test_traffic_reset_clears_usage_of_an_active_row():
    row = ["active", 2_000, 100, 5.0, None, False]
    assert panel.apply_event(row, (1, "user.traffic_reset", 1_000, None, None, None, None)) == ["active", 2_000, 100, 0.0, 1_000, False]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_contest_entries_stream_equals_batch(spark, request, which):
    from tallyline.operators import contests
    from tallyline.plans import contests as contest_plans
    from tallyline.settings import DEFAULT_AS_OF

    root = request.getfixturevalue(which)
    t = Tables(spark, root)
    batch = contests.contest_entries(contests.monthly_contests(t.accounts, DEFAULT_AS_OF), t.accounts, t.ledger)
    work = tempfile.mkdtemp(prefix="contest-")
    split_into_files(t.ledger, f"{work}/ledger", "created_at")
    got = contest_plans.run_contest_entries(
        spark, table_path(root, "accounts"), f"{work}/ledger", t.accounts, f"{work}/job", max_files_per_trigger=1
    )
    same(batch, got)
    assert got.count() == got.select("contest_id", "referral_id").distinct().count()


def newest_first(df, work: str, at: str) -> str:
    """`df` in three files under `work`/src, the newest rows in the first one; only that one is in `work`/live yet."""
    src = split_into_files(df.withColumn("back", -F.unix_micros(at)), f"{work}/src", "back")
    os.makedirs(f"{work}/live")
    os.rename(f"{src}/batch0", f"{work}/live/batch0")
    return src


def test_ingest_stream_loses_no_late_notices(spark, sf001):
    t = Tables(spark, sf001)
    work = tempfile.mkdtemp(prefix="ingest-late-")
    src = newest_first(t.payment_callbacks, work, "received_at")
    run = lambda: plans.run_ingest_payment_callbacks(spark, f"{work}/live", t.ledger, f"{work}/job", max_files_per_trigger=1)
    assert 0 < run().count()
    for part in ("batch1", "batch2"):
        os.rename(f"{src}/{part}", f"{work}/live/{part}")
        got = run()
    same(payments.ingest_payments(t.payment_callbacks, t.ledger), got)


def test_panel_event_stream_loses_no_late_events(spark, sf001):
    t = Tables(spark, sf001)
    work = tempfile.mkdtemp(prefix="panel-late-")
    src = newest_first(t.panel_events, work, "occurred_at")
    run = lambda: plans.run_apply_panel_events(spark, f"{work}/live", t.subscriptions, t.tariffs, f"{work}/job", max_files_per_trigger=1)
    assert 0 < run().count()
    for part in ("batch1", "batch2"):
        os.rename(f"{src}/{part}", f"{work}/live/{part}")
        got = run()
    rows = panel.event_rows(t.panel_events.dropDuplicates(["event_id"]), t.subscriptions, t.tariffs)
    same(panel.apply_panel_events_batch(rows), got)

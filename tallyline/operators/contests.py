"""Referral contests: entries, leaderboards and recomputation.

A contest is a closed window (an end at exactly midnight extends to the end
of that day) over which referrers compete by the referrals they bring in.
Contests are a table (contest_id, start_at, end_at). Each is listed once for
every day it covers, and sign-ups are matched to it by their day, then by the
exact window. So a sign-up is compared only with the contests of its day,
however many there are and however long they run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline import settings
from tallyline.functions.exprs import completed_of, money
from tallyline.operators.referrals import linked_invitees
from tallyline.sources.tables import bounded_broadcast

def monthly_contests(accounts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One referral contest per calendar month, from the month of the first sign-up to `as_of`.

    A contest ends at midnight of the month's last day, which the window rule
    extends to the end of that day.
    """
    first = accounts.agg(F.min("created_at").alias("first")).select(F.date_trunc("month", "first").alias("m"))
    months = first.select(
        F.explode(F.sequence(F.col("m").cast("date"), F.lit(as_of.date()), F.expr("interval 1 month"))).alias("month")
    )
    return months.select(
        F.date_format("month", "yyyyMM").cast("long").alias("contest_id"),
        F.col("month").cast("timestamp").alias("start_at"),
        F.date_sub(F.add_months("month", 1), 1).cast("timestamp").alias("end_at"),
    )


def window_end(end: F.Column) -> F.Column:
    """A contest end at exactly midnight covers that whole day."""
    at_midnight = end == F.date_trunc("day", end)
    return F.when(at_midnight, end + F.expr("interval 1 day") - F.expr("interval 1 microsecond")).otherwise(end)


def contest_referrals(contests: DataFrame, accounts: DataFrame) -> DataFrame:
    """(contest_id, start_at, end_at, referrer_id, referral_id) of linked referrals who signed up within a contest."""
    windows = contests.select("contest_id", "start_at", window_end(F.col("end_at")).alias("end_at")).filter("start_at <= end_at")
    days = windows.withColumn("day", F.explode(F.sequence(F.to_date("start_at"), F.to_date("end_at"))))
    signed_up = linked_invitees(accounts).select(
        F.col("id").alias("referral_id"), "referrer_id", F.col("created_at").alias("signed_up_at"), F.to_date("created_at").alias("day")
    )
    matched = signed_up.join(bounded_broadcast(days), "day").filter(F.col("signed_up_at").between(F.col("start_at"), F.col("end_at")))
    return matched.select("contest_id", "start_at", "end_at", "referrer_id", "referral_id")


def contest_events(contests: DataFrame, accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Contest events: (referral_id, event_time, pay_id, amount) rows of linked
    referrals, matched to each contest whose window holds both the referral's
    sign-up and the event. Sign-ups are events with no payment."""
    t = events.join(contest_referrals(contests, accounts), "referral_id").filter(F.col("event_time").between(F.col("start_at"), F.col("end_at")))
    return t.select("contest_id", "referrer_id", "referral_id", "event_time", "pay_id", "amount")


def signup_events(accounts: DataFrame) -> DataFrame:
    return accounts.select(
        F.col("id").alias("referral_id"), F.col("created_at").alias("event_time"),
        F.lit(None).cast("long").alias("pay_id"), F.lit(None).cast("long").alias("amount"),
    )


def payment_events(ledger: DataFrame) -> DataFrame:
    """Completed deposits and subscription payments with a non-zero amount."""
    return ledger.filter(
        F.col("is_completed") & F.col("type").isin(settings.DEPOSIT, settings.SUBPAY) & (F.col("amount_kopeks") != 0)
    ).select(F.col("user_id").alias("referral_id"), F.col("created_at").alias("event_time"),
             F.col("id").alias("pay_id"), money().alias("amount"))


def entries_from_events(events: DataFrame) -> DataFrame:
    """One entry per (contest, referral): the first event fixes the time, the
    latest payment the amount (0 without payments). Works on a stream too."""
    last_pay = F.max(F.when(F.col("pay_id").isNotNull(), F.struct("event_time", "pay_id", "amount")))
    return events.groupBy("contest_id", "referrer_id", "referral_id").agg(
        F.min("event_time").alias("occurred_at"), last_pay.alias("last_pay")
    ).select(
        "contest_id", "referrer_id", "referral_id", "occurred_at",
        F.coalesce(F.col("last_pay.amount"), F.lit(0)).cast("long").alias("amount_kopeks"),
    )


def contest_entries(contests: DataFrame, accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """One entry per contest and referral who signed up inside the window.

    Events are the sign-up and the referral's non-zero payments inside the
    window: the first event fixes the entry's time and the latest payment its
    amount (0 when none).
    """
    events = signup_events(accounts).unionByName(payment_events(ledger))
    return entries_from_events(contest_events(contests, accounts, events))


def contest_leaderboard(entries: DataFrame, k: int = 10, seeded: DataFrame | None = None) -> DataFrame:
    """Per contest, the top `k` referrers by entries, then amount, then id.

    `seeded` rows (contest_id, referrer_id, referral_count, total_amount_kopeks)
    added by admins are merged in and stay flagged `is_virtual`.
    """
    board = entries.groupBy("contest_id", "referrer_id").agg(
        F.count(F.lit(1)).alias("referrals"), F.sum("amount_kopeks").alias("amount_kopeks")
    ).withColumn("is_virtual", F.lit(False))
    if seeded is not None:
        board = board.unionByName(
            seeded.select(
                "contest_id", "referrer_id", F.col("referral_count").cast("long").alias("referrals"),
                F.col("total_amount_kopeks").cast("long").alias("amount_kopeks"), F.lit(True).alias("is_virtual"),
            )
        )
    w = Window.partitionBy("contest_id").orderBy(
        F.col("referrals").desc(), F.col("amount_kopeks").desc(), F.col("referrer_id").asc(), F.col("is_virtual").asc()
    )
    return board.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "contest_id", F.col("rank").cast("int").alias("rank"), "referrer_id", "referrals", "amount_kopeks", "is_virtual"
    )


def recompute_contests(
    contests: DataFrame, recorded: DataFrame, accounts: DataFrame, ledger: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Recompute recorded entries (contest_id, referrer_id, referral_id, amount_kopeks).

    An entry is invalid when its referral signed up outside the contest
    window; a valid entry's amount is reset to the referral's subscription
    payments inside the window. Returns (entries with `valid`, old and new
    amounts; per-contest totals of paid and unpaid entries and of deposits
    and subscription payments inside the window).
    """
    c = bounded_broadcast(contests.select("contest_id", "start_at", window_end(F.col("end_at")).alias("end_at")))
    signup = accounts.select(F.col("id").alias("referral_id"), F.col("created_at").alias("signed_up_at"))
    t = recorded.join(c, "contest_id").join(signup, "referral_id", "left")
    t = t.withColumn("valid", F.coalesce(F.col("signed_up_at").between(F.col("start_at"), F.col("end_at")), F.lit(False)))
    pays = ledger.filter(completed_of((settings.DEPOSIT, settings.SUBPAY))).select(
        F.col("user_id").alias("referral_id"), "type", "created_at", money().alias("amt")
    )
    per = t.select("contest_id", "referral_id", "start_at", "end_at").distinct().join(pays, "referral_id").filter(
        F.col("created_at").between(F.col("start_at"), F.col("end_at"))
    ).groupBy("contest_id", "referral_id").agg(
        F.sum(F.when(F.col("type") == settings.SUBPAY, F.col("amt")).otherwise(0)).alias("sub_amt"),
        F.sum(F.when(F.col("type") == settings.DEPOSIT, F.col("amt")).otherwise(0)).alias("dep_amt"),
    )
    out = t.join(per, ["contest_id", "referral_id"], "left").select(
        "contest_id", "referrer_id", "referral_id", "valid",
        F.col("amount_kopeks").alias("old_amount_kopeks"),
        F.when(F.col("valid"), F.coalesce("sub_amt", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("amount_kopeks"),
        F.when(F.col("valid"), F.coalesce("dep_amt", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("deposit_kopeks"),
    )
    totals = out.groupBy("contest_id").agg(
        F.count_if(~F.col("valid")).alias("invalid"),
        F.count_if(F.col("valid") & (F.col("amount_kopeks") > 0)).alias("paid"),
        F.count_if(F.col("valid") & (F.col("amount_kopeks") == 0)).alias("unpaid"),
        F.sum("deposit_kopeks").alias("deposit_kopeks"),
        F.sum("amount_kopeks").alias("subscription_kopeks"),
    )
    return out, totals



_MONTHLY_CONTESTS_SQL = """
WITH c AS (
  SELECT CAST(strftime(m, '%Y%m') AS BIGINT) AS contest_id, CAST(m AS TIMESTAMP) AS s,
    CAST(m AS TIMESTAMP) + INTERVAL 1 MONTH - INTERVAL 1 MICROSECOND AS e
  FROM (SELECT UNNEST(generate_series(CAST(date_trunc('month', MIN(created_at AT TIME ZONE 'UTC')) AS DATE),
                                      DATE '2026-07-01', INTERVAL 1 MONTH)) AS m FROM accounts)
), inv AS (
  SELECT a.id AS rid, a.referred_by_id AS referrer_id, a.created_at AT TIME ZONE 'UTC' AS su
  FROM accounts a JOIN accounts r ON r.id = a.referred_by_id WHERE a.referred_by_id <> a.id
), ev AS (
  SELECT id AS rid, created_at AT TIME ZONE 'UTC' AS t, NULL::BIGINT AS pay_id, NULL::BIGINT AS amt FROM accounts
  UNION ALL
  SELECT user_id, created_at AT TIME ZONE 'UTC', id, ABS(amount_kopeks) FROM ledger
  WHERE is_completed AND type IN ('deposit', 'subscription_payment') AND amount_kopeks <> 0
), m AS (
  SELECT c.contest_id, inv.referrer_id, inv.rid, ev.t, ev.pay_id, ev.amt
  FROM inv JOIN c ON inv.su BETWEEN c.s AND c.e JOIN ev ON ev.rid = inv.rid AND ev.t BETWEEN c.s AND c.e
), entries AS (
  SELECT contest_id, referrer_id, rid AS referral_id, MIN(t) AS occurred_at,
    CAST(COALESCE(arg_max(amt, (t, pay_id)) FILTER (WHERE pay_id IS NOT NULL), 0) AS BIGINT) AS amount_kopeks
  FROM m GROUP BY 1, 2, 3
)
"""

CONTEST_ENTRIES_SQL = _MONTHLY_CONTESTS_SQL + "SELECT * FROM entries"

CONTEST_LEADERBOARD_SQL = _MONTHLY_CONTESTS_SQL + """
SELECT contest_id, rank, referrer_id, referrals, amount_kopeks, false AS is_virtual FROM (
  SELECT contest_id, referrer_id, COUNT(*) AS referrals, CAST(SUM(amount_kopeks) AS BIGINT) AS amount_kopeks,
    CAST(ROW_NUMBER() OVER (PARTITION BY contest_id ORDER BY COUNT(*) DESC, SUM(amount_kopeks) DESC, referrer_id) AS INTEGER) AS rank
  FROM entries GROUP BY 1, 2
) WHERE rank <= 10
"""

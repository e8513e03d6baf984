"""Referral programme analytics: summaries, series, rankings, fraud and payouts.

The referral graph is the `referred_by_id` parent pointer on accounts. A few
partner accounts refer a large share of all accounts, so every per-referrer
figure is a partial-then-final aggregate keyed by referrer (map-side combine
collapses a hot partner before the shuffle), and per-referrer top-k lists use
a window whose row limit Spark applies before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline import settings
from tallyline.functions.exprs import completed_of, floor_days, floor_div, in_window, is_live, lit_ts, ratio_half_even

DAY = dt.timedelta(days=1)
FIRST_TOPUP_REASON = "referral_first_topup"


def invitees(accounts: DataFrame) -> DataFrame:
    """(referrer_id, invitee) rows: accounts naming a referrer other than themselves."""
    return accounts.filter(
        F.col("referred_by_id").isNotNull() & (F.col("referred_by_id") != F.col("id"))
    ).withColumnRenamed("referred_by_id", "referrer_id")


def linked_invitees(accounts: DataFrame) -> DataFrame:
    """Invitees whose referrer is another existing account."""
    ids = accounts.select(F.col("id").alias("referrer_id"))
    return invitees(accounts).join(ids, "referrer_id", "left_semi")


def live_users(subs: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Accounts with at least one live subscription at `as_of`."""
    return subs.filter(is_live(as_of)).select("user_id").distinct().withColumn("is_live", F.lit(True))


def referrer_summary(
    accounts: DataFrame, subs: DataFrame, earnings: DataFrame, as_of: dt.datetime
) -> DataFrame:
    """Per referrer and overall (referrer_id null): invitees, paying and live
    invitees, conversion, and earnings all-time and in the last 30 days."""
    inv = invitees(accounts).select(
        "referrer_id", F.col("id").alias("user_id"), "has_made_first_topup"
    ).join(live_users(subs, as_of), "user_id", "left")
    by_inv = inv.groupBy("referrer_id").agg(
        F.count(F.lit(1)).alias("invitees"),
        F.count_if("has_made_first_topup").alias("paid_invitees"),
        F.count_if(F.coalesce("is_live", F.lit(False))).alias("live_invitees"),
    )
    by_earn = earnings.groupBy(F.col("user_id").alias("referrer_id")).agg(
        F.sum("amount_kopeks").alias("earned_kopeks"),
        F.sum(F.when(F.col("created_at") >= lit_ts(as_of - 30 * DAY), F.col("amount_kopeks")).otherwise(0)).alias(
            "earned_30d"
        ),
    )
    cols = ["invitees", "paid_invitees", "live_invitees", "earned_kopeks", "earned_30d"]
    per = by_inv.join(by_earn, "referrer_id", "full_outer").select(
        "referrer_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols]
    )
    overall = per.agg(*[F.sum(c).alias(c) for c in cols]).select(
        F.lit(None).cast("long").alias("referrer_id"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols]
    )
    out = per.unionByName(overall)
    return out.select(
        "referrer_id", "invitees", "paid_invitees", "live_invitees",
        ratio_half_even(F.col("paid_invitees"), F.col("invitees"), 2).alias("conversion"),
        "earned_kopeks", "earned_30d",
    )


REFERRER_SUMMARY_SQL = """
WITH live AS (SELECT DISTINCT user_id FROM subscriptions WHERE status IN ('active','trial') AND end_date > TIMESTAMPTZ '2026-07-01 00:00:00+00'),
i AS (
  SELECT referred_by_id AS referrer_id, COUNT(*) AS invitees, COUNT(*) FILTER (WHERE has_made_first_topup) AS paid_invitees,
    COUNT(*) FILTER (WHERE id IN (SELECT user_id FROM live)) AS live_invitees
  FROM accounts WHERE referred_by_id IS NOT NULL AND referred_by_id <> id GROUP BY 1
), e AS (
  SELECT user_id AS referrer_id, SUM(amount_kopeks) AS earned_kopeks,
    COALESCE(SUM(amount_kopeks) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00'), 0) AS earned_30d
  FROM referral_earnings GROUP BY 1
), p AS (
  SELECT COALESCE(i.referrer_id, e.referrer_id) AS referrer_id, COALESCE(invitees, 0) AS invitees, COALESCE(paid_invitees, 0) AS paid_invitees,
    COALESCE(live_invitees, 0) AS live_invitees, COALESCE(earned_kopeks, 0) AS earned_kopeks, COALESCE(earned_30d, 0) AS earned_30d
  FROM i FULL OUTER JOIN e ON i.referrer_id = e.referrer_id
), u AS (
  SELECT * FROM p UNION ALL
  SELECT NULL, SUM(invitees), SUM(paid_invitees), SUM(live_invitees), SUM(earned_kopeks), SUM(earned_30d) FROM p
)
SELECT referrer_id, CAST(invitees AS BIGINT) AS invitees, CAST(paid_invitees AS BIGINT) AS paid_invitees,
  CAST(live_invitees AS BIGINT) AS live_invitees,
  CASE WHEN invitees = 0 THEN 0.0 ELSE ROUND_EVEN(paid_invitees * 100.0 / invitees, 2) END AS conversion,
  CAST(earned_kopeks AS BIGINT) AS earned_kopeks, CAST(earned_30d AS BIGINT) AS earned_30d
FROM u
"""


def referral_daily(accounts: DataFrame, earnings: DataFrame, first_day: dt.date, days: int = 30) -> DataFrame:
    """Zero-filled daily new invitees and earnings per referrer and overall.

    Each referrer's day spine is exploded from its own row, so the output grows
    with referrers times days and no cross join is planned.
    """
    last_day = first_day + dt.timedelta(days=days - 1)
    inv = invitees(accounts).select("referrer_id", F.to_date("created_at").alias("day"))
    earn = earnings.select(F.col("user_id").alias("referrer_id"), F.to_date("created_at").alias("day"), "amount_kopeks")
    in_days = F.col("day").between(F.lit(first_day), F.lit(last_day))
    signups = inv.filter(in_days).groupBy("referrer_id", "day").agg(F.count(F.lit(1)).alias("signups"))
    earned = earn.filter(in_days).groupBy("referrer_id", "day").agg(F.sum("amount_kopeks").alias("earnings_kopeks"))
    referrers = inv.select("referrer_id").unionByName(earn.select("referrer_id")).distinct()
    seq = F.sequence(F.lit(first_day), F.lit(last_day), F.expr("interval 1 day"))
    spine = referrers.select("referrer_id", F.explode(seq).alias("day"))
    per = spine.join(signups, ["referrer_id", "day"], "left").join(earned, ["referrer_id", "day"], "left").select(
        "referrer_id", "day",
        F.coalesce("signups", F.lit(0)).cast("long").alias("signups"),
        F.coalesce("earnings_kopeks", F.lit(0)).cast("long").alias("earnings_kopeks"),
    )
    days_df = accounts.sparkSession.range(1).select(F.explode(seq).alias("day"))
    overall = days_df.join(
        signups.groupBy("day").agg(F.sum("signups").alias("signups")), "day", "left"
    ).join(earned.groupBy("day").agg(F.sum("earnings_kopeks").alias("earnings_kopeks")), "day", "left").select(
        F.lit(None).cast("long").alias("referrer_id"), "day",
        F.coalesce("signups", F.lit(0)).cast("long").alias("signups"),
        F.coalesce("earnings_kopeks", F.lit(0)).cast("long").alias("earnings_kopeks"),
    )
    return per.unionByName(overall)


REFERRAL_DAILY_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-06-01', DATE '2026-07-01', INTERVAL 1 DAY) t(d)),
inv AS (SELECT referred_by_id AS referrer_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day FROM accounts
        WHERE referred_by_id IS NOT NULL AND referred_by_id <> id),
earn AS (SELECT user_id AS referrer_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, amount_kopeks FROM referral_earnings),
refs AS (SELECT referrer_id FROM inv UNION SELECT referrer_id FROM earn),
s AS (SELECT referrer_id, day, COUNT(*) AS n FROM inv GROUP BY 1, 2),
e AS (SELECT referrer_id, day, SUM(amount_kopeks) AS amt FROM earn GROUP BY 1, 2),
per AS (
  SELECT r.referrer_id, d.day, COALESCE(s.n, 0) AS signups, COALESCE(e.amt, 0) AS earnings_kopeks
  FROM refs r CROSS JOIN days d LEFT JOIN s ON s.referrer_id = r.referrer_id AND s.day = d.day
  LEFT JOIN e ON e.referrer_id = r.referrer_id AND e.day = d.day
)
SELECT referrer_id, day, CAST(signups AS BIGINT) AS signups, CAST(earnings_kopeks AS BIGINT) AS earnings_kopeks FROM per
UNION ALL
SELECT NULL, day, CAST(SUM(signups) AS BIGINT), CAST(SUM(earnings_kopeks) AS BIGINT) FROM per GROUP BY day
"""


def referrer_totals(accounts: DataFrame, earnings: DataFrame) -> DataFrame:
    """Per referrer from either source: all-time earnings and invitee count."""
    inv = invitees(accounts).groupBy("referrer_id").agg(F.count(F.lit(1)).alias("invitees"))
    earn = earnings.groupBy(F.col("user_id").alias("referrer_id")).agg(F.sum("amount_kopeks").alias("earned_kopeks"))
    return inv.join(earn, "referrer_id", "full_outer").select(
        "referrer_id",
        F.coalesce("earned_kopeks", F.lit(0)).cast("long").alias("earned_kopeks"),
        F.coalesce("invitees", F.lit(0)).cast("long").alias("invitees"),
    )


def top_referrers(accounts: DataFrame, earnings: DataFrame, k: int = 20) -> DataFrame:
    """The `k` referrers with the most earnings, then most invitees, all-time."""
    order = [F.col("earned_kopeks").desc(), F.col("invitees").desc(), F.col("referrer_id").asc()]
    top = referrer_totals(accounts, earnings).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "referrer_id", "earned_kopeks", "invitees"
    )


TOP_REFERRERS_SQL = """
WITH i AS (SELECT referred_by_id AS referrer_id, COUNT(*) AS n FROM accounts WHERE referred_by_id IS NOT NULL AND referred_by_id <> id GROUP BY 1),
e AS (SELECT user_id AS referrer_id, SUM(amount_kopeks) AS amt FROM referral_earnings GROUP BY 1),
t AS (SELECT COALESCE(i.referrer_id, e.referrer_id) AS referrer_id, CAST(COALESCE(e.amt, 0) AS BIGINT) AS earned_kopeks,
        CAST(COALESCE(i.n, 0) AS BIGINT) AS invitees FROM i FULL OUTER JOIN e ON i.referrer_id = e.referrer_id)
SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY earned_kopeks DESC, invitees DESC, referrer_id) AS INTEGER) AS rank, referrer_id, earned_kopeks, invitees FROM t
) WHERE rank <= 20
"""


def earnings_by_pair(earnings: DataFrame) -> DataFrame:
    return earnings.groupBy(F.col("user_id").alias("referrer_id"), F.col("referral_id").alias("invitee_id")).agg(
        F.sum("amount_kopeks").alias("earned_kopeks")
    )


def top_invitees(
    accounts: DataFrame, earnings: DataFrame, subs: DataFrame, as_of: dt.datetime, k: int = 5
) -> DataFrame:
    """Per referrer, the `k` invitees who earned them most (zero earners included)."""
    inv = invitees(accounts).select("referrer_id", F.col("id").alias("invitee_id"))
    rows = inv.join(earnings_by_pair(earnings), ["referrer_id", "invitee_id"], "left").join(
        live_users(subs, as_of).withColumnRenamed("user_id", "invitee_id"), "invitee_id", "left"
    ).select(
        "referrer_id", "invitee_id",
        F.coalesce("earned_kopeks", F.lit(0)).cast("long").alias("earned_kopeks"),
        F.coalesce("is_live", F.lit(False)).alias("is_live"),
    )
    w = Window.partitionBy("referrer_id").orderBy(F.col("earned_kopeks").desc(), F.col("invitee_id").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("referrer_id", F.col("rank").cast("int").alias("rank"), "invitee_id", "earned_kopeks", "is_live")


TOP_INVITEES_SQL = """
WITH live AS (SELECT DISTINCT user_id FROM subscriptions WHERE status IN ('active','trial') AND end_date > TIMESTAMPTZ '2026-07-01 00:00:00+00'),
e AS (SELECT user_id AS referrer_id, referral_id AS invitee_id, SUM(amount_kopeks) AS amt FROM referral_earnings GROUP BY 1, 2),
r AS (
  SELECT a.referred_by_id AS referrer_id, a.id AS invitee_id, CAST(COALESCE(e.amt, 0) AS BIGINT) AS earned_kopeks,
    a.id IN (SELECT user_id FROM live) AS is_live
  FROM accounts a LEFT JOIN e ON e.referrer_id = a.referred_by_id AND e.invitee_id = a.id
  WHERE a.referred_by_id IS NOT NULL AND a.referred_by_id <> a.id
)
SELECT referrer_id, rank, invitee_id, earned_kopeks, is_live FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY referrer_id ORDER BY earned_kopeks DESC, invitee_id) AS INTEGER) AS rank FROM r
) WHERE rank <= 5
"""


def invitee_activity(accounts: DataFrame, earnings: DataFrame, ledger: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per referrer and invitee: earnings, top-ups, days since signup and activity."""
    topups = ledger.filter(completed_of(settings.DEPOSIT)).groupBy(F.col("user_id").alias("invitee_id")).agg(
        F.count(F.lit(1)).alias("topups")
    )
    inv = invitees(accounts).select(
        "referrer_id", F.col("id").alias("invitee_id"), "created_at", "last_activity"
    )
    rows = inv.join(earnings_by_pair(earnings), ["referrer_id", "invitee_id"], "left").join(topups, "invitee_id", "left")
    since_activity = floor_days(lit_ts(as_of), "last_activity")
    return rows.select(
        "referrer_id", "invitee_id",
        F.coalesce("earned_kopeks", F.lit(0)).cast("long").alias("earned_kopeks"),
        F.coalesce("topups", F.lit(0)).cast("long").alias("topups"),
        floor_days(lit_ts(as_of), "created_at").alias("days_since_signup"),
        since_activity.alias("days_since_activity"),
        F.coalesce(since_activity <= 30, F.lit(False)).alias("is_active"),
    )


INVITEE_ACTIVITY_SQL = """
WITH e AS (SELECT user_id AS referrer_id, referral_id AS invitee_id, SUM(amount_kopeks) AS amt FROM referral_earnings GROUP BY 1, 2),
t AS (SELECT user_id, COUNT(*) AS n FROM ledger WHERE is_completed AND type = 'deposit' GROUP BY 1)
SELECT a.referred_by_id AS referrer_id, a.id AS invitee_id, CAST(COALESCE(e.amt, 0) AS BIGINT) AS earned_kopeks,
  CAST(COALESCE(t.n, 0) AS BIGINT) AS topups,
  CAST(FLOOR((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(a.created_at)) / 86400000000.0) AS BIGINT) AS days_since_signup,
  CAST(FLOOR((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(a.last_activity)) / 86400000000.0) AS BIGINT) AS days_since_activity,
  COALESCE(FLOOR((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(a.last_activity)) / 86400000000.0) <= 30, false) AS is_active
FROM accounts a LEFT JOIN e ON e.referrer_id = a.referred_by_id AND e.invitee_id = a.id LEFT JOIN t ON t.user_id = a.id
WHERE a.referred_by_id IS NOT NULL AND a.referred_by_id <> a.id
"""


def commission_percent(accounts: DataFrame, default: int = settings.DEFAULT_COMMISSION_PERCENT) -> DataFrame:
    """Each account's referral commission percent as a referrer."""
    return accounts.select(
        F.col("id").alias("referrer_id"),
        F.coalesce("referral_commission_percent", F.lit(default)).cast("long").alias("pct"),
    )


def missing_referral_bonuses(accounts: DataFrame, ledger: DataFrame, earnings: DataFrame) -> DataFrame:
    """Referred accounts whose first deposit qualified for the first-top-up bonus
    but who have no such earning, with the amounts owed to each side."""
    first = ledger.filter(F.col("type") == settings.DEPOSIT).groupBy(F.col("user_id").alias("invitee_id")).agg(
        F.min(F.struct("created_at", "id", "amount_kopeks")).alias("f")
    )
    paid = earnings.filter(F.col("reason") == "referral_first_topup").select(
        F.col("user_id").alias("referrer_id"), F.col("referral_id").alias("invitee_id")
    )
    cand = linked_invitees(accounts).select("referrer_id", F.col("id").alias("invitee_id"))
    rows = (
        cand.join(first, "invitee_id")
        .filter(F.col("f.amount_kopeks") >= settings.FIRST_TOPUP_MIN_KOPEKS)
        .join(paid, ["referrer_id", "invitee_id"], "left_anti")
        .join(commission_percent(accounts), "referrer_id", "left")
    )
    amount = F.col("f.amount_kopeks")
    return rows.select(
        "invitee_id", "referrer_id",
        F.col("f.id").alias("first_deposit_id"),
        amount.alias("first_deposit_kopeks"),
        (F.lit(settings.FIRST_TOPUP_BONUS_REFERRER_KOPEKS) + floor_div(amount * F.col("pct"), F.lit(100))).alias(
            "referrer_owed"
        ),
        F.lit(settings.FIRST_TOPUP_BONUS_INVITEE_KOPEKS).cast("long").alias("invitee_owed"),
    )


MISSING_REFERRAL_BONUSES_SQL = """
WITH c AS (
  SELECT a.id AS invitee_id, a.referred_by_id AS referrer_id FROM accounts a
  WHERE a.referred_by_id IS NOT NULL AND a.referred_by_id <> a.id AND a.referred_by_id IN (SELECT id FROM accounts)
), f AS (
  SELECT user_id, arg_min(id, (created_at, id)) AS fid, arg_min(amount_kopeks, (created_at, id)) AS amt
  FROM ledger WHERE type = 'deposit' GROUP BY user_id
)
SELECT c.invitee_id, c.referrer_id, f.fid AS first_deposit_id, f.amt AS first_deposit_kopeks,
  CAST(10000 + FLOOR(f.amt * COALESCE(r.referral_commission_percent, 25) / 100) AS BIGINT) AS referrer_owed,
  CAST(10000 AS BIGINT) AS invitee_owed
FROM c JOIN f ON f.user_id = c.invitee_id JOIN accounts r ON r.id = c.referrer_id
WHERE f.amt >= 10000 AND NOT EXISTS (
  SELECT 1 FROM referral_earnings e WHERE e.user_id = c.referrer_id AND e.referral_id = c.invitee_id AND e.reason = 'referral_first_topup')
"""


def _own_money(ledger: DataFrame) -> DataFrame:
    """Per account: own deposits through any provider, and spending (payments and withdrawals)."""
    return ledger.filter(F.col("is_completed")).groupBy("user_id").agg(
        F.sum(
            F.when((F.col("type") == settings.DEPOSIT) & F.col("payment_method").isNotNull(), F.col("amount_kopeks"))
            .otherwise(0)
        ).alias("deposits"),
        F.abs(
            F.sum(
                F.when(F.col("type").isin(settings.SUBPAY, settings.WITHDRAWAL), F.col("amount_kopeks")).otherwise(0)
            )
        ).alias("spending"),
    )


def withdrawal_risk(accounts: DataFrame, earnings: DataFrame, ledger: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Additive fraud score (capped at 100), level and recommendation for every
    account holding referral earnings.

    Points: 40 for depositing without spending, else 25 for deposits above
    twice the spending; 50 for earnings without invitees; per invitee, 15 for
    more than 10 deposits and 10 for over 50000 deposited in the last 30 days;
    20 when a single invitee ever paid and earnings exceed 50000; 15 for more
    than 20 earnings in the last 7 days.
    """
    month = (F.col("created_at") >= lit_ts(as_of - 30 * DAY)) & (F.col("created_at") < lit_ts(as_of))
    real_dep = completed_of(settings.DEPOSIT) & F.col("payment_method").isNotNull()
    inv_dep = ledger.filter(real_dep).groupBy("user_id").agg(
        F.count_if(month).alias("n30"),
        F.sum(F.when(month, F.col("amount_kopeks")).otherwise(0)).alias("sum30"),
    )
    inv = invitees(accounts).select("referrer_id", F.col("id").alias("user_id")).join(inv_dep, "user_id", "left")
    per_ref = inv.groupBy("referrer_id").agg(
        F.count(F.lit(1)).alias("invitees"),
        F.sum(
            F.when(F.col("n30") > 10, 15).otherwise(0) + F.when(F.col("sum30") > 50_000, 10).otherwise(0)
        ).alias("invitee_points"),
        F.count_if(F.col("n30").isNotNull()).alias("paying_invitees"),
    )
    earned = earnings.groupBy(F.col("user_id").alias("referrer_id")).agg(
        F.sum("amount_kopeks").alias("earned"),
        F.count_if(F.col("created_at") >= lit_ts(as_of - 7 * DAY)).alias("recent"),
    )
    own = _own_money(ledger).withColumnRenamed("user_id", "referrer_id")
    t = earned.join(per_ref, "referrer_id", "left").join(own, "referrer_id", "left")
    d = F.coalesce("deposits", F.lit(0))
    s = F.coalesce("spending", F.lit(0))
    points = (
        F.when((d > 0) & (s == 0), 40).when(d > 2 * s, 25).otherwise(0)
        + F.when(F.coalesce("invitees", F.lit(0)) == 0, 50).otherwise(0)
        + F.coalesce("invitee_points", F.lit(0))
        + F.when((F.coalesce("paying_invitees", F.lit(0)) == 1) & (F.col("earned") > 50_000), 20).otherwise(0)
        + F.when(F.col("recent") > 20, 15).otherwise(0)
    )
    score = F.least(points, F.lit(100)).cast("int")
    out = t.select(F.col("referrer_id").alias("user_id"), score.alias("score"))
    level = (
        F.when(F.col("score") >= 70, "critical").when(F.col("score") >= 50, "high")
        .when(F.col("score") >= 30, "medium").otherwise("low")
    )
    rec = F.when(F.col("score") >= 70, "reject").when(F.col("score") >= 30, "review").otherwise("approve")
    return out.withColumn("level", level).withColumn("recommendation", rec)


WITHDRAWAL_RISK_SQL = """
WITH dep AS (
  SELECT user_id,
    COUNT(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00') AS n30,
    COALESCE(SUM(amount_kopeks) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'), 0) AS s30
  FROM ledger WHERE is_completed AND type = 'deposit' AND payment_method IS NOT NULL GROUP BY user_id
), inv AS (
  SELECT a.referred_by_id AS rid, COUNT(*) AS invitees,
    SUM(CASE WHEN dep.n30 > 10 THEN 15 ELSE 0 END + CASE WHEN dep.s30 > 50000 THEN 10 ELSE 0 END) AS ipts,
    COUNT(dep.user_id) AS paying
  FROM accounts a LEFT JOIN dep ON dep.user_id = a.id
  WHERE a.referred_by_id IS NOT NULL AND a.referred_by_id <> a.id GROUP BY 1
), own AS (
  SELECT user_id,
    COALESCE(SUM(amount_kopeks) FILTER (WHERE type = 'deposit' AND payment_method IS NOT NULL), 0) AS d,
    ABS(COALESCE(SUM(amount_kopeks) FILTER (WHERE type IN ('subscription_payment', 'withdrawal')), 0)) AS s
  FROM ledger WHERE is_completed GROUP BY user_id
), e AS (
  SELECT user_id, SUM(amount_kopeks) AS earned, COUNT(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-06-24 00:00:00+00') AS recent
  FROM referral_earnings GROUP BY user_id
), sc AS (
  SELECT e.user_id, CAST(LEAST(100,
      (CASE WHEN COALESCE(own.d, 0) > 0 AND COALESCE(own.s, 0) = 0 THEN 40 WHEN COALESCE(own.d, 0) > 2 * COALESCE(own.s, 0) THEN 25 ELSE 0 END)
    + (CASE WHEN COALESCE(inv.invitees, 0) = 0 THEN 50 ELSE 0 END)
    + COALESCE(inv.ipts, 0)
    + (CASE WHEN COALESCE(inv.paying, 0) = 1 AND e.earned > 50000 THEN 20 ELSE 0 END)
    + (CASE WHEN e.recent > 20 THEN 15 ELSE 0 END)) AS INTEGER) AS score
  FROM e LEFT JOIN inv ON inv.rid = e.user_id LEFT JOIN own ON own.user_id = e.user_id
)
SELECT user_id, score,
  CASE WHEN score >= 70 THEN 'critical' WHEN score >= 50 THEN 'high' WHEN score >= 30 THEN 'medium' ELSE 'low' END AS level,
  CASE WHEN score >= 70 THEN 'reject' WHEN score >= 30 THEN 'review' ELSE 'approve' END AS recommendation
FROM sc
"""


def referral_balance(
    accounts: DataFrame,
    earnings: DataFrame,
    ledger: DataFrame,
    as_of: dt.datetime,
    withdrawals: DataFrame | None = None,
    min_withdrawal_kopeks: int = 100_000,
    cooldown_days: int = 30,
) -> DataFrame:
    """Per referrer: earned, own deposits, spending (all, and since the first
    earning), withdrawn and pending amounts, available balance and eligibility.

    Withdrawal requests (user_id, amount_kopeks, status, created_at) are
    optional; approved and completed ones count as withdrawn, and no new one is
    allowed while one is pending or within `cooldown_days` of the last. Without
    them completed `withdrawal` ledger rows count as
    withdrawn and nothing is pending. Available is
    `min(wallet, max(0, earned - withdrawn - pending))`.
    """
    earned = earnings.groupBy("user_id").agg(
        F.sum("amount_kopeks").alias("earned_kopeks"), F.min("created_at").alias("first_earning_at")
    )
    led = ledger.filter(F.col("is_completed")).join(earned.select("user_id", "first_earning_at"), "user_id")
    spend_types = F.col("type").isin(settings.SUBPAY, settings.WITHDRAWAL)
    money_rows = led.groupBy("user_id").agg(
        F.sum(
            F.when((F.col("type") == settings.DEPOSIT) & F.col("payment_method").isNotNull(), F.col("amount_kopeks"))
            .otherwise(0)
        ).alias("own_deposits_kopeks"),
        F.abs(F.sum(F.when(spend_types, F.col("amount_kopeks")).otherwise(0))).alias("spending_kopeks"),
        F.abs(
            F.sum(F.when(spend_types & (F.col("created_at") >= F.col("first_earning_at")), F.col("amount_kopeks")).otherwise(0))
        ).alias("spending_since_first_earning_kopeks"),
        F.abs(F.sum(F.when(F.col("type") == settings.WITHDRAWAL, F.col("amount_kopeks")).otherwise(0))).alias(
            "ledger_withdrawn"
        ),
    )
    t = earned.join(money_rows, "user_id", "left").join(
        accounts.select(F.col("id").alias("user_id"), "balance_kopeks"), "user_id", "left"
    )
    if withdrawals is not None:
        req = withdrawals.groupBy("user_id").agg(
            F.sum(F.when(F.col("status").isin("approved", "completed"), F.col("amount_kopeks")).otherwise(0)).alias("withdrawn_kopeks"),
            F.sum(F.when(F.col("status") == "pending", F.col("amount_kopeks")).otherwise(0)).alias("pending_kopeks"),
            F.max(F.struct("created_at", "status")).alias("last_request"),
        )
        t = t.join(req, "user_id", "left")
    else:
        t = t.select(
            "*",
            F.col("ledger_withdrawn").alias("withdrawn_kopeks"),
            F.lit(0).cast("long").alias("pending_kopeks"),
            F.lit(None).cast("struct<created_at:timestamp,status:string>").alias("last_request"),
        )

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    available = F.least(
        z("balance_kopeks"), F.greatest(F.lit(0), z("earned_kopeks") - z("withdrawn_kopeks") - z("pending_kopeks"))
    )
    last_at = F.col("last_request.created_at")
    eligible = (
        (F.col("available_kopeks") >= min_withdrawal_kopeks)
        & (last_at.isNull() | (last_at <= lit_ts(as_of - cooldown_days * DAY)))
        & F.coalesce(F.col("last_request.status") != "pending", F.lit(True))
    )
    out = t.select(
        "user_id", z("earned_kopeks").alias("earned_kopeks"), z("own_deposits_kopeks").alias("own_deposits_kopeks"),
        z("spending_kopeks").alias("spending_kopeks"),
        z("spending_since_first_earning_kopeks").alias("spending_since_first_earning_kopeks"),
        z("withdrawn_kopeks").alias("withdrawn_kopeks"), z("pending_kopeks").alias("pending_kopeks"),
        available.alias("available_kopeks"), "last_request",
    )
    return out.withColumn("eligible", eligible).drop("last_request")


def referral_commissions(topups: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rewards owed for invitees' top-ups (batch form).

    Each completed deposit of a linked invitee pays the referrer
    `amount * pct // 100`; the invitee's earliest top-up of at least the
    threshold also pays both sides a fixed bonus. Zero amounts are omitted.
    """
    ref = linked_invitees(accounts).select(F.col("id").alias("user_id"), "referrer_id")
    rows = (
        topups.filter(completed_of(settings.DEPOSIT) & (F.col("amount_kopeks") > 0))
        .select(F.col("id").alias("ledger_id"), "user_id", "amount_kopeks", "created_at")
        .join(ref, "user_id")
        .join(commission_percent(accounts), "referrer_id", "left")
    )
    return commission_rows(rows, first_topups(rows))


def first_topups(rows: DataFrame) -> DataFrame:
    """Per invitee, the earliest qualifying top-up (by created_at, then id)."""
    return rows.filter(F.col("amount_kopeks") >= settings.FIRST_TOPUP_MIN_KOPEKS).groupBy("user_id").agg(
        F.min(F.struct("created_at", "ledger_id")).getField("ledger_id").alias("first_ledger_id")
    )


def commission_rows(rows: DataFrame, firsts: DataFrame) -> DataFrame:
    """Earnings for top-up rows (ledger_id, user_id, referrer_id, pct, amount, created_at)."""
    t = rows.join(firsts, "user_id", "left").withColumn("is_first", F.col("ledger_id") == F.col("first_ledger_id"))
    commission = floor_div(F.col("amount_kopeks") * F.col("pct"), F.lit(100))

    def earning(beneficiary: Column, amount: Column, reason: str) -> Column:
        return F.struct(
            beneficiary.alias("beneficiary_id"), F.lit(reason).alias("reason"), amount.cast("long").alias("amount_kopeks")
        )

    items = F.array(
        earning(F.col("referrer_id"), commission, "referral_commission_topup"),
        F.when(F.col("is_first"), earning(F.col("referrer_id"), F.lit(settings.FIRST_TOPUP_BONUS_REFERRER_KOPEKS),
                                          FIRST_TOPUP_REASON)),
        F.when(F.col("is_first"), earning(F.col("user_id"), F.lit(settings.FIRST_TOPUP_BONUS_INVITEE_KOPEKS),
                                          FIRST_TOPUP_REASON)),
    )
    out = t.select("ledger_id", F.col("user_id").alias("referral_id"), "created_at", F.explode(F.array_compact(items)).alias("e"))
    return out.select(
        "ledger_id", F.col("e.beneficiary_id").alias("beneficiary_id"), "referral_id",
        F.col("e.reason").alias("reason"), F.col("e.amount_kopeks").alias("amount_kopeks"), "created_at",
    ).filter(F.col("amount_kopeks") != 0)


REFERRAL_COMMISSIONS_SQL = """
WITH ref AS (
  SELECT a.id AS user_id, a.referred_by_id AS referrer_id, COALESCE(r.referral_commission_percent, 25) AS pct
  FROM accounts a JOIN accounts r ON r.id = a.referred_by_id WHERE a.referred_by_id <> a.id
), t AS (
  SELECT l.id AS ledger_id, l.user_id, l.amount_kopeks, l.created_at, ref.referrer_id, ref.pct
  FROM ledger l JOIN ref USING (user_id) WHERE l.is_completed AND l.type = 'deposit' AND l.amount_kopeks > 0
), f AS (SELECT user_id, arg_min(ledger_id, (created_at, ledger_id)) AS fid FROM t WHERE amount_kopeks >= 10000 GROUP BY user_id),
x AS (
  SELECT ledger_id, referrer_id AS beneficiary_id, user_id AS referral_id, 'referral_commission_topup' AS reason,
    CAST(FLOOR(amount_kopeks * pct / 100) AS BIGINT) AS amount_kopeks, created_at FROM t
  UNION ALL
  SELECT ledger_id, referrer_id, user_id, 'referral_first_topup', 10000, created_at FROM t WHERE ledger_id IN (SELECT fid FROM f)
  UNION ALL
  SELECT ledger_id, user_id, user_id, 'referral_first_topup', 10000, created_at FROM t WHERE ledger_id IN (SELECT fid FROM f)
)
SELECT * FROM x WHERE amount_kopeks <> 0
"""


REFERRAL_BALANCE_SQL = """
WITH e AS (SELECT user_id, SUM(amount_kopeks) AS earned, MIN(created_at) AS first_at FROM referral_earnings GROUP BY 1),
m AS (
  SELECT l.user_id,
    COALESCE(SUM(amount_kopeks) FILTER (WHERE type = 'deposit' AND payment_method IS NOT NULL), 0) AS deposits,
    ABS(COALESCE(SUM(amount_kopeks) FILTER (WHERE type IN ('subscription_payment', 'withdrawal')), 0)) AS spending,
    ABS(COALESCE(SUM(amount_kopeks) FILTER (WHERE type IN ('subscription_payment', 'withdrawal') AND l.created_at >= e.first_at), 0)) AS since_first,
    ABS(COALESCE(SUM(amount_kopeks) FILTER (WHERE type = 'withdrawal'), 0)) AS withdrawn
  FROM ledger l JOIN e USING (user_id) WHERE l.is_completed GROUP BY 1
), t AS (
  SELECT e.user_id, CAST(e.earned AS BIGINT) AS earned_kopeks, CAST(COALESCE(m.deposits, 0) AS BIGINT) AS own_deposits_kopeks,
    CAST(COALESCE(m.spending, 0) AS BIGINT) AS spending_kopeks, CAST(COALESCE(m.since_first, 0) AS BIGINT) AS spending_since_first_earning_kopeks,
    CAST(COALESCE(w.withdrawn, 0) AS BIGINT) AS withdrawn_kopeks, CAST(COALESCE(w.pending, 0) AS BIGINT) AS pending_kopeks,
    CAST(LEAST(COALESCE(a.balance_kopeks, 0), GREATEST(0, e.earned - COALESCE(w.withdrawn, 0) - COALESCE(w.pending, 0))) AS BIGINT) AS available_kopeks,
    w.last_at, w.last_state
  FROM e LEFT JOIN m USING (user_id) LEFT JOIN accounts a ON a.id = e.user_id LEFT JOIN (
    SELECT user_id, SUM(amount) FILTER (WHERE state IN ('approved', 'completed')) AS withdrawn, SUM(amount) FILTER (WHERE state = 'pending') AS pending,
      MAX(created_at) AS last_at, arg_max(state, (created_at, state)) AS last_state
    FROM account_records WHERE kind = 'withdrawal_request' GROUP BY 1
  ) w ON w.user_id = e.user_id
)
SELECT * EXCLUDE (last_at, last_state), available_kopeks >= 100000
  AND (last_at IS NULL OR (last_at <= TIMESTAMPTZ '2026-06-01 00:00:00+00' AND last_state <> 'pending')) AS eligible FROM t
"""


def top_referrers_by_period(accounts: DataFrame, earnings: DataFrame, as_of: dt.datetime, periods: dict[str, int], k: int = 20) -> DataFrame:
    """The `k` best referrers of each period (name to days before `as_of`), by earnings and by people invited.

    The other figure breaks ties, then the lower id. Referrers without
    earnings, or without invitees, in a period are not ranked by them.
    """
    longest = in_window("created_at", as_of - max(periods.values()) * DAY, as_of)
    inside = lambda days: F.col("created_at") >= lit_ts(as_of - days * DAY)
    invited = invitees(accounts).filter(longest).groupBy("referrer_id").agg(*(F.count_if(inside(d)).alias(f"i_{p}") for p, d in periods.items()))
    earned = earnings.filter(longest).groupBy(F.col("user_id").alias("referrer_id")).agg(
        *(F.sum(F.when(inside(d), F.col("amount_kopeks"))).alias(f"e_{p}") for p, d in periods.items())
    )
    both = invited.join(earned, "referrer_id", "full_outer").fillna(0)
    ranked = F.array(*(
        F.struct(F.lit(p).alias("period"), F.lit(by).alias("sort_by"), first.alias("first"), second.alias("second"), F.col(f"i_{p}").alias("invited"), F.col(f"e_{p}").alias("earnings_kopeks"))
        for p in periods
        for by, first, second in (("earnings", F.col(f"e_{p}"), F.col(f"i_{p}")), ("invited", F.col(f"i_{p}"), F.col(f"e_{p}")))
    ))
    order = Window.partitionBy("period", "sort_by").orderBy(F.desc("first"), F.desc("second"), "referrer_id")
    rows = both.select("referrer_id", F.explode(ranked).alias("r")).select("referrer_id", "r.*").filter(F.col("first") > 0)
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "period", "sort_by", "rank", "referrer_id", "invited", "earnings_kopeks"
    )


TOP_REFERRERS_BY_PERIOD_SQL = """
WITH p AS (SELECT 'week' AS period, TIMESTAMPTZ '2026-06-24 00:00:00+00' AS start UNION ALL SELECT 'month', TIMESTAMPTZ '2026-06-01 00:00:00+00'),
x AS (
  SELECT p.period, a.referred_by_id AS referrer_id, 1 AS invited, 0 AS amount FROM accounts a JOIN p ON a.created_at >= p.start
  WHERE a.referred_by_id <> a.id AND a.created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
  UNION ALL
  SELECT p.period, e.user_id, 0, e.amount_kopeks FROM referral_earnings e JOIN p ON e.created_at >= p.start WHERE e.created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
), s AS (SELECT period, referrer_id, CAST(SUM(invited) AS BIGINT) AS invited, CAST(SUM(amount) AS BIGINT) AS earnings_kopeks FROM x GROUP BY 1, 2)
SELECT period, 'earnings' AS sort_by, CAST(ROW_NUMBER() OVER w AS INTEGER) AS rank, referrer_id, invited, earnings_kopeks FROM s WHERE earnings_kopeks > 0
WINDOW w AS (PARTITION BY period ORDER BY earnings_kopeks DESC, invited DESC, referrer_id) QUALIFY rank <= 20
UNION ALL
SELECT period, 'invited', CAST(ROW_NUMBER() OVER w AS INTEGER) AS rank, referrer_id, invited, earnings_kopeks FROM s WHERE invited > 0
WINDOW w AS (PARTITION BY period ORDER BY invited DESC, earnings_kopeks DESC, referrer_id) QUALIFY rank <= 20
"""

"""Operations period report on Moscow-time bounds.

A daily, weekly or monthly report covers the half-open period ending at the
Moscow midnight on or before `as_of`; bounds are converted to UTC once, so
every table is filtered on its stored UTC timestamps and partition pruning
still applies.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline import settings
from tallyline.functions.exprs import in_window, is_live, money, real_method

REPORT_ZONE = ZoneInfo("Europe/Moscow")
KIND_DAYS = {"daily": 1, "weekly": 7, "monthly": 30}


def report_bounds(as_of: dt.datetime, kind: str) -> tuple[dt.datetime, dt.datetime]:
    """UTC bounds of the `kind` report ending at the Moscow midnight on or before `as_of`."""
    local = as_of.astimezone(REPORT_ZONE)
    end_local = local.replace(hour=0, minute=0, second=0, microsecond=0)
    start_local = end_local - dt.timedelta(days=KIND_DAYS[kind])
    return start_local.astimezone(settings.UTC), end_local.astimezone(settings.UTC)


def period_report(
    accounts: DataFrame, subs: DataFrame, ledger: DataFrame, as_of: dt.datetime, kind: str = "daily", top: int = 5
) -> DataFrame:
    """(section, name, value) rows: headline counts for the period, then the top inviters.

    Metrics: signups, trials started, paid subscriptions started, conversions
    (first paid subscription in the period after an earlier trial), completed
    payments and their amount, real-provider deposits that are not referral
    rewards, active payers (distinct payers in the period), live subscribers
    without any server.
    """
    start, end = report_bounds(as_of, kind)
    inside = in_window("created_at", start, end)
    acc = accounts.agg(F.count_if(inside).alias("signups"))
    sub = subs.agg(
        F.count_if(inside & F.col("is_trial")).alias("trials"),
        F.count_if(inside & ~F.col("is_trial")).alias("paid"),
        F.count_if(is_live(end) & F.coalesce(F.size("connected_squads") == 0, F.lit(True))).alias("no_servers"),
    )
    firsts = subs.groupBy("user_id").agg(
        F.min(F.when(~F.col("is_trial"), F.col("created_at"))).alias("first_paid"),
        F.min(F.when(F.col("is_trial"), F.col("created_at"))).alias("first_trial"),
    )
    conv = firsts.agg(
        F.count_if(in_window("first_paid", start, end) & (F.col("first_trial") < F.col("first_paid"))).alias(
            "conversions"
        )
    )
    led = ledger.filter(F.col("is_completed") & inside).agg(
        F.count_if(F.col("type") == settings.SUBPAY).alias("payments"),
        F.sum(F.when(F.col("type") == settings.SUBPAY, money()).otherwise(0)).alias("payments_kopeks"),
        F.sum(
            F.when((F.col("type") == settings.DEPOSIT) & real_method() & ~F.coalesce(F.lower("description"), F.lit("")).contains("реферал"),
                   money()).otherwise(0)
        ).alias("real_deposits_kopeks"),
        F.count_distinct(F.when(F.col("type").isin(settings.DEPOSIT, settings.SUBPAY), F.col("user_id"))).alias(
            "active_payers"
        ),
    )

    def metrics(row: DataFrame) -> DataFrame:
        return row.select(F.inline(F.array(*[
            F.struct(F.lit("metric").alias("section"), F.lit(c).alias("name"), F.col(c).cast("long").alias("value"))
            for c in row.columns
        ])))

    inviters = accounts.filter(
        inside & F.col("referred_by_id").isNotNull() & (F.col("referred_by_id") != F.col("id"))
    ).groupBy("referred_by_id").agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("referred_by_id").asc()]
    top_rows = inviters.orderBy(*order).limit(top).select(
        F.lit("top_inviter").alias("section"),
        F.concat(F.row_number().over(Window.orderBy(*order)).cast("string"), F.lit(":"),
                 F.col("referred_by_id").cast("string")).alias("name"),
        F.col("n").cast("long").alias("value"),
    )
    out = metrics(acc)
    for part in (sub, conv, led):
        out = out.unionByName(metrics(part))
    return out.unionByName(top_rows)


def _period_sql(kind: str, start: str, end: str) -> str:
    w = f"created_at >= TIMESTAMPTZ '{start}' AND created_at < TIMESTAMPTZ '{end}'"
    return f"""
SELECT '{kind}' AS kind, 'metric' AS section, name, CAST(value AS BIGINT) AS value FROM (
  SELECT 'signups' AS name, (SELECT COUNT(*) FROM accounts WHERE {w}) AS value
  UNION ALL SELECT 'trials', (SELECT COUNT(*) FROM subscriptions WHERE {w} AND is_trial)
  UNION ALL SELECT 'paid', (SELECT COUNT(*) FROM subscriptions WHERE {w} AND NOT is_trial)
  UNION ALL SELECT 'no_servers', (SELECT COUNT(*) FROM subscriptions WHERE status IN ('active','trial')
      AND end_date > TIMESTAMPTZ '{end}' AND COALESCE(len(connected_squads) = 0, true))
  UNION ALL SELECT 'conversions', (SELECT COUNT(*) FROM (
      SELECT MIN(created_at) FILTER (WHERE NOT is_trial) AS fp, MIN(created_at) FILTER (WHERE is_trial) AS ft
      FROM subscriptions GROUP BY user_id) WHERE fp >= TIMESTAMPTZ '{start}' AND fp < TIMESTAMPTZ '{end}' AND ft < fp)
  UNION ALL SELECT 'payments', (SELECT COUNT(*) FROM ledger WHERE is_completed AND {w} AND type = 'subscription_payment')
  UNION ALL SELECT 'payments_kopeks', (SELECT COALESCE(SUM(ABS(amount_kopeks)), 0) FROM ledger
      WHERE is_completed AND {w} AND type = 'subscription_payment')
  UNION ALL SELECT 'real_deposits_kopeks', (SELECT COALESCE(SUM(ABS(amount_kopeks)), 0) FROM ledger
      WHERE is_completed AND {w} AND type = 'deposit' AND payment_method IN ({SQL_REAL})
      AND NOT (lower(COALESCE(description, '')) LIKE '%реферал%'))
  UNION ALL SELECT 'active_payers', (SELECT COUNT(DISTINCT user_id) FROM ledger
      WHERE is_completed AND {w} AND type IN ('deposit', 'subscription_payment'))
)
UNION ALL
SELECT '{kind}', 'top_inviter', CAST(rn AS VARCHAR) || ':' || CAST(referred_by_id AS VARCHAR), CAST(n AS BIGINT) FROM (
  SELECT referred_by_id, COUNT(*) AS n, ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, referred_by_id) AS rn
  FROM accounts WHERE {w} AND referred_by_id IS NOT NULL AND referred_by_id <> id GROUP BY referred_by_id
) WHERE rn <= 5
"""


SQL_REAL = ", ".join(f"'{m}'" for m in settings.REAL_METHODS)
PERIOD_REPORT_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({_period_sql(k, *(b.strftime('%Y-%m-%d %H:%M:%S+00') for b in report_bounds(settings.DEFAULT_AS_OF, k)))})"
    for k in KIND_DAYS
)

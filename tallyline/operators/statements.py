"""Monthly wallet statements, worked back from today's balances."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline import settings
from tallyline.functions.exprs import lit_ts, money

CREDITS = (settings.DEPOSIT, "refund", "referral_reward", "poll_reward")
# Purchases move the wallet only if they were paid from it.
PURCHASES = (settings.SUBPAY, settings.GIFT)


def monthly_statements(accounts: DataFrame, ledger: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Opening balance, money in, money out and closing balance per account and month before `as_of`.

    Months run from the sign-up to the last one before `as_of` without gaps.
    The last closing balance is the account's balance; each opening balance is
    the closing balance of the month before. Movements before the sign-up count
    in the sign-up month. The ledger is summed by account and month before it
    meets the accounts, so a busy wallet weighs no more than a quiet one.
    """
    end = lit_ts(as_of)
    from_wallet = F.col("type").isin(*PURCHASES) & (F.coalesce("payment_method", F.lit("balance")) == "balance")
    is_credit, is_debit = F.col("type").isin(*CREDITS), (F.col("type") == settings.WITHDRAWAL) | from_wallet
    moves = ledger.filter(F.col("is_completed") & (F.col("created_at") < end) & (is_credit | is_debit))
    per_month = moves.groupBy("user_id", F.trunc("created_at", "month").alias("month")).agg(
        F.sum(F.when(is_credit, money()).otherwise(0)).alias("credits"), F.sum(F.when(is_credit, 0).otherwise(money())).alias("debits")
    )
    owners = accounts.filter(F.col("created_at") < end).select(
        F.col("id").alias("user_id"), "balance_kopeks", F.trunc("created_at", "month").alias("since")
    )
    last = F.trunc(end - F.expr("interval 1 microsecond"), "month")
    months = owners.select("user_id", F.explode(F.sequence("since", last, F.expr("interval 1 month"))).alias("month"), "balance_kopeks")
    moved = owners.join(per_month, "user_id").select("user_id", F.greatest("month", "since").alias("month"), "balance_kopeks", "credits", "debits")
    none = F.lit(0).cast("long")
    rows = months.withColumns({"credits": none, "debits": none}).unionByName(moved).groupBy("user_id", "month").agg(
        F.max("balance_kopeks").alias("balance"), F.sum("credits").alias("credits"), F.sum("debits").alias("debits")
    )
    later = Window.partitionBy("user_id").orderBy(F.col("month").desc()).rowsBetween(Window.unboundedPreceding, -1)
    net = F.col("credits") - F.col("debits")
    closed = rows.withColumn("closing", F.col("balance") - F.coalesce(F.sum(net).over(later), none))
    return closed.select("user_id", "month", (F.col("closing") - net).alias("opening"), "credits", "debits", "closing")


MONTHLY_STATEMENTS_SQL = """
WITH a AS (SELECT id, balance_kopeks, CAST(date_trunc('month', created_at) AS DATE) AS since FROM accounts WHERE created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'),
m AS (
  SELECT a.id, GREATEST(a.since, CAST(date_trunc('month', l.created_at) AS DATE)) AS month, ABS(amount_kopeks) AS amount,
    CASE WHEN type IN ('deposit', 'refund', 'referral_reward', 'poll_reward') THEN 1
         WHEN type = 'withdrawal' OR (type IN ('subscription_payment', 'gift_payment') AND (payment_method IS NULL OR payment_method = 'balance')) THEN -1
         ELSE 0 END AS way
  FROM ledger l JOIN a ON a.id = l.user_id WHERE is_completed AND l.created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
), s AS (SELECT id, balance_kopeks, CAST(unnest(generate_series(since, DATE '2026-06-01', INTERVAL 1 MONTH)) AS DATE) AS month FROM a)
SELECT s.id AS user_id, s.month,
  CAST(s.balance_kopeks - COALESCE(SUM(amount * way) FILTER (WHERE m.month >= s.month), 0) AS BIGINT) AS opening,
  CAST(COALESCE(SUM(amount) FILTER (WHERE m.month = s.month AND way = 1), 0) AS BIGINT) AS credits,
  CAST(COALESCE(SUM(amount) FILTER (WHERE m.month = s.month AND way = -1), 0) AS BIGINT) AS debits,
  CAST(s.balance_kopeks - COALESCE(SUM(amount * way) FILTER (WHERE m.month > s.month), 0) AS BIGINT) AS closing
FROM s LEFT JOIN m ON m.id = s.id GROUP BY s.id, s.month, s.balance_kopeks
"""

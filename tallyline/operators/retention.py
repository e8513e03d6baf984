"""How long subscribers stay: sign-up cohorts, growth of the subscriber base, and churn risk.

Money and subscriptions are reduced to one row per account and period before
anything else, so neither a busy account nor a long history meets a window or
a join row by row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline import settings
from tallyline.functions.exprs import completed_of, floor_div, lit_ts, micros_between, money

PERIOD_DAYS = 30
PERIOD_US = PERIOD_DAYS * 86_400_000_000


def _month(c: str) -> Column:
    return F.trunc(F.to_date(c), "month")


def _months(later: Column, earlier: Column) -> Column:
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def cohort_revenue(accounts: DataFrame, ledger: DataFrame, end: dt.datetime) -> DataFrame:
    """Per sign-up month and month since then, up to the one before `end`: payers and revenue.

    Payments from before the sign-up month count in month 0; payments of
    unknown accounts are left out.
    """
    known = accounts.filter(F.col("created_at") < lit_ts(end)).select(F.col("id").alias("user_id"), _month("created_at").alias("cohort"))
    paid = (
        ledger.filter(completed_of(settings.SUBPAY) & (F.col("created_at") < lit_ts(end)))
        .groupBy("user_id", _month("created_at").alias("month"))
        .agg(F.sum(money()).alias("amount"))
        .join(known, "user_id")
        .withColumn("month_number", F.greatest(F.lit(0), _months(F.col("month"), F.col("cohort"))))
        .groupBy("cohort", "month_number")
        .agg(F.count_distinct("user_id").alias("payers"), F.sum("amount").alias("revenue_kopeks"))
    )
    last = F.lit((end - dt.timedelta(microseconds=1)).date())
    cells = known.groupBy("cohort").agg(F.count(F.lit(1)).alias("accounts")).select(
        "cohort", "accounts", F.explode(F.sequence(F.lit(0), _months(last, F.col("cohort")))).alias("month_number")
    )
    so_far = Window.partitionBy("cohort").orderBy("month_number")
    return cells.join(paid, ["cohort", "month_number"], "left").select(
        "cohort", "month_number", "accounts",
        F.coalesce("payers", F.lit(0)).cast("long").alias("payers"),
        F.coalesce("revenue_kopeks", F.lit(0)).cast("long").alias("revenue_kopeks"),
        F.coalesce(F.sum("revenue_kopeks").over(so_far), F.lit(0)).cast("long").alias("cumulative_kopeks"),
    )


COHORT_REVENUE_SQL = """
WITH a AS (
  SELECT id, date_trunc('month', created_at AT TIME ZONE 'UTC') AS cohort FROM accounts WHERE created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
), cells AS (
  SELECT cohort, COUNT(*) AS accounts, UNNEST(range(0, date_diff('month', cohort, TIMESTAMP '2026-06-01') + 1)) AS n FROM a GROUP BY cohort
), p AS (
  SELECT a.cohort, GREATEST(0, date_diff('month', a.cohort, date_trunc('month', l.created_at AT TIME ZONE 'UTC'))) AS n,
    COUNT(DISTINCT a.id) AS payers, SUM(ABS(l.amount_kopeks)) AS revenue
  FROM ledger l JOIN a ON a.id = l.user_id
  WHERE l.is_completed AND l.type = 'subscription_payment' AND l.created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY 1, 2
)
SELECT CAST(c.cohort AS DATE) AS cohort, CAST(c.n AS INTEGER) AS month_number, c.accounts, COALESCE(p.payers, 0) AS payers,
  CAST(COALESCE(p.revenue, 0) AS BIGINT) AS revenue_kopeks,
  CAST(COALESCE(SUM(p.revenue) OVER (PARTITION BY c.cohort ORDER BY c.n), 0) AS BIGINT) AS cumulative_kopeks
FROM cells c LEFT JOIN p USING (cohort, n)
"""


def subscriber_growth(subs: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per UTC day and kind (trial or paid): subscriptions started, ended and running, and distinct subscribers.

    A subscription runs on the days from its start to the one before its end,
    so both counts are running totals of daily changes. For subscribers, each
    account's changes are added up first: it joins the subscribers when its own
    total leaves zero and quits them when it returns there.
    """
    rows = subs.filter((F.col("status") != "pending") & (F.col("end_date") >= F.col("start_date")))
    begins, ends = F.to_date("start_date"), F.to_date("end_date")
    changes = F.array(
        F.struct(begins.alias("day"), F.lit(1).alias("started"), F.lit(0).alias("ended")),
        F.struct(ends.alias("day"), F.lit(0).alias("started"), F.lit(1).alias("ended")),
    )
    per_user = (
        rows.select("user_id", "is_trial", F.explode(changes).alias("c"))
        .groupBy("user_id", "is_trial", "c.day")
        .agg(F.sum("c.started").alias("started"), F.sum("c.ended").alias("ended"))
    )
    own = Window.partitionBy("user_id", "is_trial").orderBy("day")
    running = F.sum(F.col("started") - F.col("ended")).over(own)
    moved = per_user.withColumn("running", running).withColumn("before", F.col("running") - F.col("started") + F.col("ended"))
    joined = (F.col("running") > 0).cast("int") - (F.col("before") > 0).cast("int")
    eve = first - dt.timedelta(days=1)  # gathers everything before the first day
    daily = moved.groupBy(F.greatest("day", F.lit(eve)).alias("day"), "is_trial").agg(
        F.sum("started").alias("started"), F.sum("ended").alias("ended"), F.sum(joined).alias("joined")
    )
    days = F.explode(F.sequence(F.lit(eve), F.lit(last), F.expr("interval 1 day"))).alias("day")
    spine = subs.sparkSession.range(2).select((F.col("id") == 1).alias("is_trial"), days)
    so_far = Window.partitionBy("is_trial").orderBy("day")
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("long")
    return spine.join(daily, ["day", "is_trial"], "left").select(
        "day", "is_trial",
        F.coalesce("started", F.lit(0)).cast("long").alias("started"), F.coalesce("ended", F.lit(0)).cast("long").alias("ended"),
        total(F.col("started") - F.col("ended")).alias("running"), total("joined").alias("subscribers"),
    ).filter(F.col("day") >= F.lit(first))


SUBSCRIBER_GROWTH_SQL = """
WITH s AS (
  SELECT user_id, is_trial, start_date AT TIME ZONE 'UTC' AS b, end_date AT TIME ZONE 'UTC' AS e
  FROM subscriptions WHERE status <> 'pending' AND end_date >= start_date
), d AS (
  SELECT CAST(x AS DATE) AS day, t.is_trial FROM range(DATE '2025-01-01', DATE '2026-07-01', INTERVAL 1 DAY) r(x), (VALUES (true), (false)) t(is_trial)
)
SELECT d.day, d.is_trial, COUNT(*) FILTER (WHERE CAST(s.b AS DATE) = d.day) AS started, COUNT(*) FILTER (WHERE CAST(s.e AS DATE) = d.day) AS ended,
  COUNT(*) FILTER (WHERE s.b < d.day + INTERVAL 1 DAY AND s.e >= d.day + INTERVAL 1 DAY) AS running,
  COUNT(DISTINCT s.user_id) FILTER (WHERE s.b < d.day + INTERVAL 1 DAY AND s.e >= d.day + INTERVAL 1 DAY) AS subscribers
FROM d LEFT JOIN s ON s.is_trial = d.is_trial GROUP BY 1, 2
"""

CHURN_FEATURES = ["payments", "amount", "last_age", "payments_1", "payments_2", "payments_5", "payments_all", "amount_all", "periods_active", "first_age"]


def payment_periods(ledger: DataFrame, as_of: dt.datetime) -> DataFrame:
    """A row per paying account and 30-day period before `as_of`: what was known at the period's end, and `churned`.

    Period 0 ends at `as_of`, period 1 thirty days earlier, and so on.
    `churned` says whether the next period has no payment; it is null for
    period 0, whose next period hasn't happened.
    """
    age = micros_between(lit_ts(as_of), "created_at")
    paid = ledger.filter(completed_of(settings.SUBPAY) & (F.col("created_at") < lit_ts(as_of)))
    # An age of exactly 30 days belongs to the period that begins then.
    paid = paid.select("user_id", money().alias("amount"), age.alias("age"), floor_div(age - 1, F.lit(PERIOD_US)).alias("period"))
    per = paid.groupBy("user_id", "period").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"), F.min("age").alias("newest"), F.max("age").alias("oldest")
    )
    past = Window.partitionBy("user_id").orderBy(F.col("period").desc())
    before = lambda n: Window.partitionBy("user_id").orderBy("period").rangeBetween(1, n)
    days = lambda micros: (micros - F.col("period") * PERIOD_US) / 86_400_000_000
    return per.select(
        "user_id", "period", "payments", "amount",
        days(F.col("newest")).alias("last_age"),
        *(F.coalesce(F.sum("payments").over(before(n)), F.lit(0)).alias(f"payments_{n}") for n in (1, 2, 5)),
        F.sum("payments").over(past).alias("payments_all"), F.sum("amount").over(past).alias("amount_all"),
        F.count(F.lit(1)).over(past).alias("periods_active"),
        days(F.max("oldest").over(past)).alias("first_age"),
        F.when(F.col("period") > 0, ~F.coalesce(F.lead("period").over(past) == F.col("period") - 1, F.lit(False))).alias("churned"),
    )


def fit_churn(periods: DataFrame, newest: int = 2, oldest: int = 13) -> PipelineModel:
    """Boosted trees that give the chance of churn, learned from periods `newest` to `oldest`."""
    rows = periods.filter(F.col("period").between(newest, oldest)).withColumn("label", F.col("churned").cast("double"))
    trees = GBTClassifier(maxDepth=3, maxIter=30, stepSize=0.1, subsamplingRate=0.8, seed=7)
    return Pipeline(stages=[VectorAssembler(inputCols=CHURN_FEATURES, outputCol="features"), trees]).fit(rows)


def score_churn(periods: DataFrame, model: PipelineModel) -> DataFrame:
    """(period, user_id, churned, churn_probability) per row of `periods`."""
    chance = vector_to_array("probability")[1]
    return model.transform(periods).select("period", "user_id", "churned", chance.alias("churn_probability"))

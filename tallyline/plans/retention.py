"""Bundled cohort, growth and churn jobs over the tables under `root`, as of the end of the data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import retention
from tallyline.settings import DEFAULT_AS_OF
from tallyline.sources.storage import cut_lineage, run_folder
from tallyline.sources.tables import Tables


def cohort_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Sign-up cohorts by month: payers and revenue in each later month."""
    t = Tables(spark, root)
    return retention.cohort_revenue(t.accounts, t.ledger, DEFAULT_AS_OF)


def subscriber_growth(spark: SparkSession, root: str) -> DataFrame:
    """Subscriptions started, ended and running per day since 2025, and their distinct owners."""
    return retention.subscriber_growth(Tables(spark, root).subscriptions, dt.date(2025, 1, 1), dt.date(2026, 6, 30))


def churn_risk(spark: SparkSession, root: str) -> DataFrame:
    """How likely each paying account is to stop, now and, as a test, a period ago.

    Saves the model and its error on the test rows beside that of always
    giving their churned share.
    """
    periods = cut_lineage(retention.payment_periods(Tables(spark, root).ledger, DEFAULT_AS_OF))
    model = retention.fit_churn(periods)
    folder = run_folder(spark, "churn_risk")
    model.write().save(f"{folder}/model")
    scored = cut_lineage(retention.score_churn(periods.filter("period < 2"), model))
    churned = F.col("churned").cast("double")
    error = scored.filter("period = 1").agg(
        F.count(F.lit(1)).alias("rows"), F.avg((F.col("churn_probability") - churned) ** 2).alias("error"), F.var_pop(churned).alias("constant_error")
    )
    error.write.parquet(f"{folder}/error")
    return scored.select(F.when(F.col("period") == 1, "test").otherwise("now").alias("split"), "user_id", "churned", "churn_probability")

"""Bundled operations jobs: control-plane reconciliation, period, survey and prize reports, and
the usage CSV export, over the tables under `root`."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import promotions, reconcile, reporting, usage
from tallyline.settings import DEFAULT_AS_OF
from tallyline.plans.usage import JUNE_FIRST, JUNE_LAST
from tallyline.sources.storage import export_csv, run_folder
from tallyline.sources.tables import Tables


def reconcile_panel(spark: SparkSession, root: str) -> DataFrame:
    """Create, update, deactivate or keep, per control-plane user."""
    t = Tables(spark, root)
    return reconcile.reconcile_panel(t.panel_polls, t.accounts, t.subscriptions, DEFAULT_AS_OF)


def period_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily, weekly and monthly operations reports ending at the last Moscow midnight."""
    t = Tables(spark, root)
    out = None
    for kind in reporting.KIND_DAYS:
        part = reporting.period_report(t.accounts, t.subscriptions, t.ledger, DEFAULT_AS_OF, kind).select(
            F.lit(kind).alias("kind"), "*"
        )
        out = part if out is None else out.unionByName(part)
    return out


def export_usage_csv(spark: SparkSession, root: str) -> DataFrame:
    """Wide June usage report per account, written as CSV and read back."""
    t = Tables(spark, root)
    nodes = usage.report_nodes(t.node_usage)
    report = usage.usage_report(t.node_usage, t.accounts, t.subscriptions, t.ledger, t.panel_polls, nodes, JUNE_FIRST, JUNE_LAST)
    return export_csv(report, f"{run_folder(spark, 'export_usage_csv')}/usage.csv")


def poll_results(spark: SparkSession, root: str) -> DataFrame:
    """Responses, completions and rewards of each survey, and votes per option, unchosen ones included."""
    t = Tables(spark, root)
    options = t.polls.select(F.col("id").alias("poll_id"), F.inline_outer("options"))
    responses = t.account_records.filter(F.col("kind") == "poll_response")
    return promotions.poll_results(
        options.select(F.col("question_id").alias("id"), "poll_id").distinct(),
        options.select(F.col("option_id").alias("id"), "question_id"),
        responses.select(
            "poll_id", F.when(F.col("state") == "completed", F.col("created_at")).alias("completed_at"),
            F.col("amount").alias("reward_amount_kopeks"),
        ),
        responses.select(F.explode("answers").alias("option_id")),
    )


def prize_payout_stats(spark: SparkSession, root: str) -> DataFrame:
    """Takings and payouts of the prize wheel over the last 30 days, and the top wins."""
    spins = Tables(spark, root).account_records.filter(F.col("kind") == "wheel_spin").select(
        "id", "user_id", "created_at", F.col("state").alias("payment_type"), F.col("amount").alias("payment_value_kopeks"),
        F.col("prize.name").alias("prize_display_name"), F.col("prize.value_kopeks").alias("prize_value_kopeks"),
    )
    return promotions.prize_payout_stats(spins, DEFAULT_AS_OF - dt.timedelta(days=30), DEFAULT_AS_OF)

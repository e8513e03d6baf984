"""Bundled traffic-usage jobs over the tables under `root`."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import usage
from tallyline.sources.tables import Tables

JUNE_FIRST = dt.date(2026, 6, 1)
JUNE_LAST = dt.date(2026, 6, 30)


def node_traffic_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and distinct users per node and day."""
    return usage.node_traffic_by_day(Tables(spark, root).node_usage)


def usage_by_node(spark: SparkSession, root: str) -> DataFrame:
    """June traffic per account and node, with per-account totals."""
    t = Tables(spark, root)
    return usage.usage_by_node(t.node_usage, t.accounts, JUNE_FIRST, JUNE_LAST)


def usage_risk(spark: SparkSession, root: str) -> DataFrame:
    """June traffic-abuse risk per control-plane user."""
    return usage.usage_risk(Tables(spark, root).node_usage, JUNE_FIRST, 30, 20.0, 10.0)


def usage_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Owner, spending, latest end and last node per control-plane user in usage."""
    t = Tables(spark, root)
    return usage.usage_enrichment(t.node_usage, t.accounts, t.subscriptions, t.ledger, t.panel_polls)


def normalize_panel_feed(spark: SparkSession, root: str) -> DataFrame:
    """Poll records with expiry and size text parsed."""
    return usage.normalize_panel_feed(Tables(spark, root).panel_polls)


def dedup_panel_users(spark: SparkSession, root: str) -> DataFrame:
    """One control-plane record per Telegram id."""
    return usage.dedup_panel_users(Tables(spark, root).panel_polls)


def server_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Live subscriptions and users per server group."""
    return usage.server_occupancy(Tables(spark, root).subscriptions)


def traffic_violations(spark: SparkSession, root: str) -> DataFrame:
    """Fast growth and heavy days; nodes 0 to 5 are ignored, and users of group f are exempt from the growth check."""
    t = Tables(spark, root)
    return usage.traffic_violations(t.panel_polls, t.node_usage, F.col("node_uuid").rlike("^[0-5]"), F.col("user_uuid").rlike("^[fF]"))

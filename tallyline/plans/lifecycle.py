"""Bundled subscription lifecycle jobs over the tables under `root`, as of the end of the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators import lifecycle
from tallyline.settings import DEFAULT_AS_OF
from tallyline.sources.tables import Tables


def subscription_state(spark: SparkSession, root: str) -> DataFrame:
    """Effective state of every subscription."""
    return lifecycle.subscription_state(Tables(spark, root).subscriptions, DEFAULT_AS_OF)


def current_subscription(spark: SparkSession, root: str) -> DataFrame:
    """One current subscription per account."""
    return lifecycle.current_subscription(Tables(spark, root).subscriptions)


def dedup_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """Single-tariff clean-up: newest subscription kept per account."""
    return lifecycle.dedup_subscriptions(Tables(spark, root).subscriptions)


def expiry_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Active subscriptions ending within three days or already ended."""
    t = Tables(spark, root)
    return lifecycle.expiry_candidates(t.subscriptions, t.accounts, t.dimension("tariffs"), DEFAULT_AS_OF, 3)


def autopay_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Subscriptions due for automatic renewal from the wallet."""
    t = Tables(spark, root)
    return lifecycle.autopay_candidates(t.subscriptions, t.dimension("tariffs"), DEFAULT_AS_OF)


def account_warnings(spark: SparkSession, root: str) -> DataFrame:
    """Usage and low-balance warnings."""
    t = Tables(spark, root)
    return lifecycle.account_warnings(t.subscriptions, t.accounts, DEFAULT_AS_OF)


def inactive_users(spark: SparkSession, root: str) -> DataFrame:
    """Active accounts idle for more than three months."""
    t = Tables(spark, root)
    return lifecycle.inactive_users(t.accounts, t.subscriptions, DEFAULT_AS_OF, 3)


def expiry_reminders(spark: SparkSession, root: str) -> DataFrame:
    """Expiry reminders to send (3-day and 1-day bands, 2-hour trial band)."""
    t = Tables(spark, root)
    return lifecycle.expiry_reminders(t.subscriptions, t.accounts, t.dimension("tariffs"), DEFAULT_AS_OF)


def winback_waves(spark: SparkSession, root: str) -> DataFrame:
    """Win-back messages for ended paid subscriptions."""
    t = Tables(spark, root)
    return lifecycle.winback_waves(t.subscriptions, t.dimension("tariffs"), DEFAULT_AS_OF)


def audience_segments(spark: SparkSession, root: str) -> DataFrame:
    """Broadcast audiences and their sizes."""
    t = Tables(spark, root)
    failures = t.account_records.filter("kind = 'subscription_event' and state = 'autopay_failed'")
    return lifecycle.audience_segments(t.accounts, t.subscriptions, t.panel_events, t.dimension("tariffs"), failures, DEFAULT_AS_OF)

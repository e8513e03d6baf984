"""Bundled profile-quality and search jobs over the tables under `root`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators import profiles
from tallyline.settings import DEFAULT_AS_OF
from tallyline.sources.tables import Tables


def profile_quality(spark: SparkSession, root: str) -> DataFrame:
    """Failure counts per contact-data rule."""
    return profiles.profile_quality(Tables(spark, root).accounts)


def disposable_email_flags(spark: SparkSession, root: str) -> DataFrame:
    """Accounts on disposable-mail domains."""
    return profiles.disposable_email_flags(Tables(spark, root).accounts)


def search_users(spark: SparkSession, root: str) -> DataFrame:
    """Admin search for 'mir' among active accounts with a live subscription."""
    t = Tables(spark, root)
    return profiles.search_users(t.accounts, t.subscriptions, t.ledger, DEFAULT_AS_OF, "mir")

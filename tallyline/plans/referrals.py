"""Bundled referral programme jobs over the tables under `root`, as of the end of the data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import referrals
from tallyline.settings import DEFAULT_AS_OF
from tallyline.sources.tables import Tables


def referrer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per referrer and overall: invitees, conversion and earnings."""
    t = Tables(spark, root)
    return referrals.referrer_summary(t.accounts, t.subscriptions, t.referral_earnings, DEFAULT_AS_OF)


def referral_daily(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled daily invitees and earnings for the 30 days before `as_of`."""
    t = Tables(spark, root)
    return referrals.referral_daily(t.accounts, t.referral_earnings, dt.date(2026, 6, 1), 30)


def top_referrers(spark: SparkSession, root: str) -> DataFrame:
    """The 20 referrers with the most earnings, then invitees."""
    t = Tables(spark, root)
    return referrals.top_referrers(t.accounts, t.referral_earnings, 20)


def top_invitees(spark: SparkSession, root: str) -> DataFrame:
    """Each referrer's five most lucrative invitees."""
    t = Tables(spark, root)
    return referrals.top_invitees(t.accounts, t.referral_earnings, t.subscriptions, DEFAULT_AS_OF, 5)


def invitee_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per referrer and invitee: earnings, top-ups and activity."""
    t = Tables(spark, root)
    return referrals.invitee_activity(t.accounts, t.referral_earnings, t.ledger, DEFAULT_AS_OF)


def missing_referral_bonuses(spark: SparkSession, root: str) -> DataFrame:
    """Qualifying first deposits that never paid the first-top-up bonus."""
    t = Tables(spark, root)
    return referrals.missing_referral_bonuses(t.accounts, t.ledger, t.referral_earnings)


def withdrawal_risk(spark: SparkSession, root: str) -> DataFrame:
    """Fraud score for every account holding referral earnings."""
    t = Tables(spark, root)
    return referrals.withdrawal_risk(t.accounts, t.referral_earnings, t.ledger, DEFAULT_AS_OF)


def referral_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per referrer: earned, spent, withdrawn, available and eligibility."""
    t = Tables(spark, root)
    requests = t.account_records.filter("kind = 'withdrawal_request'").select(
        "user_id", F.col("amount").alias("amount_kopeks"), F.col("state").alias("status"), "created_at"
    )
    return referrals.referral_balance(t.accounts, t.referral_earnings, t.ledger, DEFAULT_AS_OF, requests)


def top_referrers_by_period(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best referrers of the last week and month, by earnings and by people invited."""
    t = Tables(spark, root)
    return referrals.top_referrers_by_period(t.accounts, t.referral_earnings, DEFAULT_AS_OF, {"week": 7, "month": 30})

"""Bundled campaign jobs over the tables under `root`, as of the end of the data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators import campaigns
from tallyline.settings import DEFAULT_AS_OF
from tallyline.sources.tables import Tables


def campaign_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign and overall: registrations, trials, payers and deposits."""
    t = Tables(spark, root)
    return campaigns.campaign_funnel(t.dimension("campaigns"), t.campaign_signups, t.subscriptions, t.ledger, t.accounts)


def top_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """The ten campaigns whose registrants deposited most."""
    t = Tables(spark, root)
    return campaigns.top_campaigns(t.dimension("campaigns"), t.campaign_signups, t.ledger, 10)


def partner_campaign_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per partner campaign: referred registrations and earnings."""
    t = Tables(spark, root)
    return campaigns.partner_campaign_stats(
        t.dimension("campaigns"), t.campaign_signups, t.accounts, t.referral_earnings, DEFAULT_AS_OF
    )


def campaign_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign, a zero-filled June series of registrations and deposits."""
    t = Tables(spark, root)
    return campaigns.campaign_revenue(
        t.dimension("campaigns"), t.campaign_signups, t.ledger, dt.date(2026, 6, 1), 30
    )


def attribute_campaign(spark: SparkSession, root: str) -> DataFrame:
    """First- and last-touch campaign per signed-up account."""
    return campaigns.attribute_campaign(Tables(spark, root).campaign_signups)


def campaign_network_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign: registrants' invitees, spending and top referrer."""
    t = Tables(spark, root)
    return campaigns.campaign_network_stats(t.dimension("campaigns"), t.campaign_signups, t.accounts, t.ledger)


def campaign_week_report(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign: the last week against the week before, and the best depositors."""
    t = Tables(spark, root)
    return campaigns.campaign_week_report(t.dimension("campaigns"), t.campaign_signups, t.ledger, DEFAULT_AS_OF)

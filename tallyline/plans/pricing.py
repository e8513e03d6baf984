"""Bundled pricing jobs over the tables under `root`, as of the end of the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import pricing
from tallyline.settings import DEFAULT_AS_OF
from tallyline.sources.tables import Tables


def price_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Traffic price of every subscription at the standard packages."""
    return pricing.price_traffic(Tables(spark, root).subscriptions)


def quote_tariff_renewals(spark: SparkSession, root: str) -> DataFrame:
    """30-day renewal quotes for every subscription on a period-priced tariff."""
    t = Tables(spark, root)
    return pricing.quote_tariff_renewals(
        t.subscriptions, t.dimension("tariffs"), t.accounts, t.dimension("promo_groups"), DEFAULT_AS_OF, 30
    )


def quote_tariff_switches(spark: SparkSession, root: str) -> DataFrame:
    """Cost of moving each live paid subscription to every other active tariff."""
    t = Tables(spark, root)
    return pricing.quote_tariff_switches(t.subscriptions, t.dimension("tariffs"), DEFAULT_AS_OF)


def prorate_addons(spark: SparkSession, root: str) -> DataFrame:
    """Prorated price of one extra device per live subscription."""
    t = Tables(spark, root)
    return pricing.prorate_addons(t.subscriptions, t.dimension("tariffs"), DEFAULT_AS_OF, 30)


def assign_spend_tier(spark: SparkSession, root: str) -> DataFrame:
    """Automatically assigned promo group by subscription spending."""
    t = Tables(spark, root)
    return pricing.assign_spend_tier(t.accounts, t.ledger, t.dimension("promo_groups"))


def primary_promo_group(spark: SparkSession, root: str) -> DataFrame:
    """Governing promo group per account; memberships are the account's own
    group and the group its spending earns."""
    t = Tables(spark, root)
    groups = t.dimension("promo_groups")
    own = t.accounts.filter(F.col("promo_group_id").isNotNull()).select(F.col("id").alias("user_id"), "promo_group_id")
    earned = pricing.assign_spend_tier(t.accounts, t.ledger, groups).select(
        "user_id", F.col("group_id").alias("promo_group_id")
    )
    return pricing.primary_promo_group(t.accounts, own.unionByName(earned), groups)


def promo_group_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Members per promo group, by priority then name."""
    t = Tables(spark, root)
    return pricing.promo_group_sizes(t.promo_groups, t.accounts)


def quote_classic_renewals(spark: SparkSession, root: str) -> DataFrame:
    """30-day renewal quotes for classic per-server subscriptions."""
    t = Tables(spark, root)
    return pricing.quote_classic_renewals(t.subscriptions, t.accounts, t.dimension("promo_groups"), DEFAULT_AS_OF, 30, t.dimension("servers"))


def card_topups(spark: SparkSession, root: str) -> DataFrame:
    """Saved cards to charge for renewals that the wallet can't pay."""
    t = Tables(spark, root)
    cards = t.account_records.filter("kind = 'saved_card' and state = 'active'")
    return pricing.card_topups(t.subscriptions, t.dimension("tariffs"), t.accounts, t.dimension("promo_groups"), t.dimension("servers"), cards, DEFAULT_AS_OF)

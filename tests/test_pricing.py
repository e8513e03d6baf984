import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyline.operators import pricing as ops
from tallyline.plans import pricing as plans
from tests.oracle import assert_same, duck

CASES = [
    (plans.price_traffic, ops.PRICE_TRAFFIC_SQL),
    (plans.quote_tariff_renewals, ops.QUOTE_TARIFF_RENEWALS_SQL),
    (plans.quote_tariff_switches, ops.QUOTE_TARIFF_SWITCHES_SQL),
    (plans.prorate_addons, ops.PRORATE_ADDONS_SQL),
    (plans.assign_spend_tier, ops.ASSIGN_SPEND_TIER_SQL),
    (plans.promo_group_sizes, ops.PROMO_GROUP_SIZES_SQL),
    (plans.primary_promo_group, ops.PRIMARY_PROMO_GROUP_SQL),
    (plans.quote_classic_renewals, ops.QUOTE_CLASSIC_RENEWALS_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, plan, sql, which):
    root = request.getfixturevalue(which)
    assert_same(plan(spark, root), duck(root), sql)


def test_package_lookup_example(spark):
    # limit 125 with 100 purchased, packages 25: 3000 and 100: 8000 -> 3000 + 8000.
    df = spark.createDataFrame([(1, 125, 100), (2, 0, 0), (3, -5, 0), (4, 2000, 0)],
                               "id long, traffic_limit_gb int, purchased_traffic_gb int")
    got = {r["id"]: r["traffic_price"] for r in ops.price_traffic(df, ((25, 3000), (100, 8000)), 9000).collect()}
    assert got == {1: 11000, 2: 9000, 3: 0, 4: 9000}


def test_renewal_quote_example(spark):
    # 19000 base, 4 devices with 2 included at 5000 each, no discounts: 29000.
    as_of = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    subs = spark.createDataFrame([(1, 7, 1, 4)], "id long, user_id long, tariff_id long, device_limit int")
    tariffs = spark.createDataFrame(
        [(1, False, 2, 5000, {"30": 19000}, False, 0, 1, 365)],
        "id long, is_daily boolean, device_limit int, device_price_kopeks long, period_prices map<string,long>, "
        "custom_days_enabled boolean, price_per_day_kopeks long, min_days int, max_days int",
    )
    accounts = spark.createDataFrame([(7, None, 0, None)], "id long, promo_group_id long, "
                                     "promo_offer_discount_percent int, promo_offer_discount_expires_at timestamp")
    groups = spark.createDataFrame([(1, None, 0, 0, 0, False, True)], "id long, period_discounts map<string,long>, "
                                   "server_discount_percent int, traffic_discount_percent int, "
                                   "device_discount_percent int, apply_discounts_to_addons boolean, is_default boolean")
    row = ops.quote_tariff_renewals(subs, tariffs, accounts, groups, as_of).collect()[0]
    assert (row["base"], row["devices"], row["subtotal"], row["total"]) == (19000, 10000, 29000, 29000)


def test_classic_quotes_cover_classic_subscriptions(spark, sf001):
    df = plans.quote_classic_renewals(spark, sf001)
    con = duck(sf001)
    n = con.execute("SELECT COUNT(*) FROM subscriptions WHERE tariff_id IS NULL").fetchall()[0][0]
    assert df.count() == n
    assert df.filter(F.col("total") > F.col("subtotal")).count() == 0
    assert df.filter(F.col("period_part") <= 0).count() == 0


def test_primary_group_prefers_priority(spark, sf001):
    df = plans.primary_promo_group(spark, sf001)
    assert df.select("user_id").distinct().count() == df.count()

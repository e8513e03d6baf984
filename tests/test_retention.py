"""Cohorts, growth, churn risk, and the searches and rankings of support and partner teams."""

import pytest
from pyspark.sql import functions as F

from tallyline.operators import campaigns, legacy, payments, pricing, referrals, retention, usage
from tallyline.plans import campaigns as campaign_plans
from tallyline.plans import maintenance as maintenance_plans
from tallyline.plans import payments as payment_plans
from tallyline.plans import pricing as pricing_plans
from tallyline.plans import referrals as referral_plans
from tallyline.plans import retention as plans
from tallyline.plans import usage as usage_plans
from tallyline.settings import DEFAULT_AS_OF
from tallyline.sources.storage import cut_lineage
from tallyline.sources.tables import Tables
from tests.oracle import assert_same, duck

CASES = [
    (plans.cohort_revenue, retention.COHORT_REVENUE_SQL),
    (plans.subscriber_growth, retention.SUBSCRIBER_GROWTH_SQL),
    (payment_plans.search_payments, payments.SEARCH_PAYMENTS_SQL),
    (campaign_plans.campaign_week_report, campaigns.CAMPAIGN_WEEK_REPORT_SQL),
    (referral_plans.top_referrers_by_period, referrals.TOP_REFERRERS_BY_PERIOD_SQL),
    (usage_plans.traffic_violations, usage.TRAFFIC_VIOLATIONS_SQL),
    (pricing_plans.card_topups, pricing.CARD_TOPUPS_SQL),
    (maintenance_plans.import_legacy_subscriptions, legacy.IMPORT_LEGACY_SUBSCRIPTIONS_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, plan, sql, which):
    root = request.getfixturevalue(which)
    assert_same(plan(spark, root), duck(root), sql)


def test_churn_risk_beats_the_constant_share(spark, sf001):
    scored = plans.churn_risk(spark, sf001)
    assert scored.filter("churn_probability is null or churn_probability not between 0 and 1").isEmpty()
    assert scored.filter("(split = 'now') != (churned is null)").isEmpty()
    y = F.col("churned").cast("int")
    error, constant = scored.filter("split = 'test'").agg(F.avg((F.col("churn_probability") - y) ** 2), F.var_pop(y)).first()
    assert error < 0.98 * constant


def test_legacy_subscriptions_move_once(spark, sf001):
    t = Tables(spark, sf001)
    run = lambda subs, id_map: cut_lineage(
        legacy.import_legacy_subscriptions(t.legacy_subscriptions, t.accounts, subs, t.tariffs, DEFAULT_AS_OF, id_map)
    )
    first = run(t.subscriptions, None)
    inserted = first.filter("outcome = 'inserted'").count()
    after = legacy.legacy_subscription_outputs(first, t.legacy_subscriptions, t.subscriptions, DEFAULT_AS_OF)
    assert after["subscriptions"].count() == t.subscriptions.count() + inserted == after["subscriptions"].select("id").distinct().count()
    again = run(after["subscriptions"], after["id_map"])
    assert inserted > 0 and {r[0] for r in again.select("outcome").distinct().collect()} == {"mapped", "no_owner"}

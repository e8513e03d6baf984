import pytest

from tallyline.operators import campaigns as cops
from tallyline.operators import referrals as rops
from tallyline.plans import campaigns as cplans
from tallyline.plans import referrals as rplans
from tallyline.sources.tables import Tables
from tests.oracle import assert_same, duck

CASES = [
    (cplans.campaign_funnel, cops.CAMPAIGN_FUNNEL_SQL),
    (cplans.top_campaigns, cops.TOP_CAMPAIGNS_SQL),
    (cplans.partner_campaign_stats, cops.PARTNER_CAMPAIGN_STATS_SQL),
    (cplans.campaign_revenue, cops.CAMPAIGN_REVENUE_SQL),
    (cplans.attribute_campaign, cops.ATTRIBUTE_CAMPAIGN_SQL),
    (cplans.campaign_network_stats, cops.CAMPAIGN_NETWORK_STATS_SQL),
    (rplans.referrer_summary, rops.REFERRER_SUMMARY_SQL),
    (rplans.referral_daily, rops.REFERRAL_DAILY_SQL),
    (rplans.top_referrers, rops.TOP_REFERRERS_SQL),
    (rplans.top_invitees, rops.TOP_INVITEES_SQL),
    (rplans.invitee_activity, rops.INVITEE_ACTIVITY_SQL),
    (rplans.missing_referral_bonuses, rops.MISSING_REFERRAL_BONUSES_SQL),
    (rplans.withdrawal_risk, rops.WITHDRAWAL_RISK_SQL),
    (rplans.referral_balance, rops.REFERRAL_BALANCE_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, plan, sql, which):
    root = request.getfixturevalue(which)
    assert_same(plan(spark, root), duck(root), sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_commissions_batch_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    t = Tables(spark, root)
    assert_same(rops.referral_commissions(t.ledger, t.accounts), duck(root), rops.REFERRAL_COMMISSIONS_SQL)


def test_referral_balance_available_is_bounded(spark, sf001):
    rows = rplans.referral_balance(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r["available_kopeks"] <= max(0, r["earned_kopeks"] - r["withdrawn_kopeks"] - r["pending_kopeks"])

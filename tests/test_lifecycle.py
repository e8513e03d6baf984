import pytest

from tallyline.operators import lifecycle as ops
from tallyline.plans import lifecycle as plans
from tests.oracle import assert_same, duck

CASES = [
    (plans.subscription_state, ops.SUBSCRIPTION_STATE_SQL),
    (plans.current_subscription, ops.CURRENT_SUBSCRIPTION_SQL),
    (plans.dedup_subscriptions, ops.DEDUP_SUBSCRIPTIONS_SQL),
    (plans.expiry_candidates, ops.EXPIRY_CANDIDATES_SQL),
    (plans.autopay_candidates, ops.AUTOPAY_CANDIDATES_SQL),
    (plans.account_warnings, ops.ACCOUNT_WARNINGS_SQL),
    (plans.inactive_users, ops.INACTIVE_USERS_SQL),
    (plans.expiry_reminders, ops.EXPIRY_REMINDERS_SQL),
    (plans.winback_waves, ops.WINBACK_WAVES_SQL),
    (plans.audience_segments, ops.AUDIENCE_SEGMENTS_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, plan, sql, which):
    root = request.getfixturevalue(which)
    assert_same(plan(spark, root), duck(root), sql)


def test_segments_sizes_match_members(spark, sf001):
    df = plans.audience_segments(spark, sf001)
    members = df.filter("section = 'member'").groupBy("segment").count().collect()
    sizes = {r["segment"]: r["size"] for r in df.filter("section = 'size'").collect()}
    assert {r["segment"]: r["count"] for r in members} == sizes
    con = duck(sf001)
    n_active = con.execute("SELECT COUNT(*) FROM accounts WHERE status = 'active'").fetchall()[0][0]
    assert sizes["all"] == n_active
    assert sizes["referrals"] + sizes["direct"] == n_active

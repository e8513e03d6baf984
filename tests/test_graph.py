import pytest

from tallyline.operators import graph as ops
from tallyline.plans import graph as plans
from tallyline.sources.tables import Tables
from tests.oracle import assert_same, duck

CASES = [
    (plans.referral_closure, ops.REFERRAL_CLOSURE_SQL),
    (plans.partner_descendants, ops.PARTNER_DESCENDANTS_SQL),
    (plans.branch_rollup, ops.BRANCH_ROLLUP_SQL),
    (plans.referral_cycles, ops.REFERRAL_CYCLES_SQL),
    (plans.network_members, ops.NETWORK_MEMBERS_SQL),
    (plans.referral_network, ops.REFERRAL_NETWORK_SQL),
    (plans.referral_network_edges, ops.REFERRAL_NETWORK_EDGES_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, plan, sql, which):
    root = request.getfixturevalue(which)
    assert_same(plan(spark, root), duck(root), sql)


def brute_closure(parent: dict[int, int], depth: int = 50) -> dict[tuple[int, int], int]:
    out = {}
    for node in parent:
        cur, d = node, 0
        while cur in parent and d < depth:
            cur, d = parent[cur], d + 1
            if cur != node and (cur, node) not in out:
                out[(cur, node)] = d
    return out


def test_closure_against_brute_force_with_cycles(spark):
    # Small made-up forest: a chain 1<-2<-3<-4, a 3-cycle 10->11->12->10 with a tail 13->10,
    # a self-link 20, a dangling referrer 30->999, and a 60-long chain to test the depth cap.
    links = {2: 1, 3: 2, 4: 3, 10: 12, 11: 10, 12: 11, 13: 10, 20: 20, 30: 999}
    links.update({100 + i: 100 + i - 1 for i in range(1, 61)})
    ids = set(links) | {1, 100}
    rows = [(i, links.get(i)) for i in sorted(ids)]
    accounts = spark.createDataFrame(rows, "id long, referred_by_id long")
    got = {(r[0], r[1]): r[2] for r in ops.referral_closure(accounts).collect()}
    parent = {c: p for c, p in links.items() if p != c and p in ids}
    assert got == brute_closure(parent)
    cycles = {r[0]: (r[1], r[2]) for r in ops.referral_cycles(
        accounts, ops.ancestor_walks(ops.parent_links(accounts))).collect()}
    assert cycles == {10: (3, 10), 11: (3, 10), 12: (3, 10), 20: (1, 20)}


def test_scoped_network_covers_partner_descendants(spark, sf001):
    scoped = {r["user_id"] for r in plans.scoped_network(spark, sf001).select("user_id").collect()}
    t = Tables(spark, sf001)
    desc = {r["user_id"] for r in plans.partner_descendants(spark, sf001).select("user_id").collect()}
    assert desc <= scoped
    assert scoped <= {r["id"] for r in t.accounts.select("id").collect()}


def test_scoped_network_follows_applicants_both_ways(spark, sf001):
    rows = Tables(spark, sf001).accounts.select("id", "referred_by_id", "partner_status").collect()
    ids = {r["id"] for r in rows}
    closure = brute_closure({r["id"]: r["referred_by_id"] for r in rows if r["referred_by_id"] in ids - {r["id"]}})
    users = {r["id"] for r in rows if r["partner_status"] == "pending"}
    below = users | {desc for anc, desc in closure if anc in users}
    above = {anc for anc, desc in closure if desc in users}
    scoped = plans.scoped_network(spark, sf001).select("user_id", "reasons").collect()
    assert users and above
    assert {r["user_id"] for r in scoped if "user" in r["reasons"]} == below
    assert {r["user_id"] for r in scoped if "user_ancestor" in r["reasons"]} == above


def test_proposed_links(spark):
    # Made-up chain 1 <- 2 <- 3 (2 referred by 1, 3 by 2).
    accounts = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, None)], "id long, referred_by_id long")
    closure = ops.referral_closure(accounts)
    proposed = spark.createDataFrame([(1, 3), (1, 1), (3, 4), (2, 1)], "user_id long, new_referrer_id long")
    got = {(r[0], r[1]): r[2] for r in ops.proposed_link_cycles(proposed, closure).collect()}
    assert got == {(1, 3): True, (1, 1): True, (3, 4): False, (2, 1): False}


def test_reach_walks_only_from_the_starts_and_ends_in_cycles(spark):
    # Made-up links: a chain 1 to 5, a loop 10 to 12 that leads to 13, and a chain of 60 from 100.
    links = [(1, 2), (2, 3), (3, 4), (4, 5), (10, 11), (11, 12), (12, 10), (12, 13)] + [(i, i + 1) for i in range(100, 160)]
    starts = [("a", 2), ("a", 4), ("b", 1), ("c", 11), ("d", 100), ("d", 100)]
    found = ops.reach(spark.createDataFrame(links, "source long, target long"), spark.createDataFrame(starts, "start string, user_id long"))
    assert sorted(map(tuple, found.collect())) == sorted(
        [("a", 2, 0), ("a", 3, 1), ("a", 4, 0), ("a", 5, 1), ("b", 1, 0), ("b", 2, 1), ("b", 3, 2), ("b", 4, 3), ("b", 5, 4)]
        + [("c", 11, 0), ("c", 12, 1), ("c", 10, 2), ("c", 13, 2)] + [("d", 100 + i, i) for i in range(51)]
    )

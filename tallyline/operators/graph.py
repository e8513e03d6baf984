"""Referral graph: closure, descendants, branch rollups, cycles and network tables.

Every account has at most one referrer (`referred_by_id`), so the graph is a
forest of parent pointers, possibly with cycles. That shape lets the closure
be built bottom-up by pointer doubling instead of a frontier walk of up to 50
levels:

* `J_m` holds, for each account, its ancestor at exactly `m` steps (unique,
  because every account has one parent);
* `S_m` holds every (account, ancestor, depth) with depth <= m;
* one join `J_m . S_m` yields depths m+1 .. 2m, so `S_{2m} = S_m + J_m . S_m`.

The closure of everyone is only needed for whole-graph reports. What lies below
or above chosen accounts is found by walking from them, level by level (`reach`).

Depth 50 takes six rounds (1, 2, 4, 8, 16, 32), each a single shuffle join
whose result is checkpointed to the shared checkpoint folder so the plan does
not grow with the rounds. Rounds stop early once no account has an ancestor
at the current distance. Chains in a cycle keep going round it, which is why
the pairs are reduced to their shortest depth at the end; every account
contributes at most 50 walk rows, however the cycles are laid out. A hot
ancestor (a partner with many descendants) is a skewed key on the `J_m` side
only, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline import settings
from tallyline.operators.campaigns import invitee_counts, spending_by_user
from tallyline.operators.lifecycle import latest_end_subscription
from tallyline.sources.storage import cut_lineage
from tallyline.sources.tables import bounded_broadcast


def parent_links(accounts: DataFrame) -> DataFrame:
    """Edges child -> parent where the referrer exists and is another account."""
    ids = accounts.select(F.col("id").alias("anc"))
    links = accounts.filter(
        F.col("referred_by_id").isNotNull() & (F.col("referred_by_id") != F.col("id"))
    ).select(F.col("id").alias("desc"), F.col("referred_by_id").alias("anc"))
    return links.join(ids, "anc", "left_semi").select("desc", "anc", F.lit(1).alias("depth"))


def ancestor_walks(parents: DataFrame, max_depth: int = settings.MAX_REFERRAL_DEPTH) -> DataFrame:
    """Every (desc, anc, depth) with `anc` the ancestor of `desc` at exactly
    `depth` steps, 1 <= depth <= max_depth. In a cycle a pair repeats at each lap
    and an account is its own ancestor at multiples of the cycle length."""
    walks = cut_lineage(parents.select("desc", "anc", F.col("depth").cast("int")))
    m = 1
    while m < max_depth:
        jump = walks.filter(F.col("depth") == m).select(F.col("desc"), F.col("anc").alias("mid"))
        if jump.isEmpty():
            break
        upper = walks.filter(F.col("depth") <= max_depth - m).select(
            F.col("desc").alias("mid"), F.col("anc"), F.col("depth").alias("d2")
        )
        longer = jump.join(upper, "mid").select("desc", "anc", (F.lit(m) + F.col("d2")).cast("int").alias("depth"))
        walks = cut_lineage(walks.unionByName(longer))
        m *= 2
    return walks


def referral_closure(accounts: DataFrame, max_depth: int = settings.MAX_REFERRAL_DEPTH) -> DataFrame:
    """Every ancestor-descendant pair (distinct accounts) with its shortest depth."""
    walks = ancestor_walks(parent_links(accounts), max_depth)
    return closure_from_walks(walks)


def closure_from_walks(walks: DataFrame) -> DataFrame:
    return (
        walks.filter(F.col("anc") != F.col("desc"))
        .groupBy(F.col("anc").alias("ancestor_id"), F.col("desc").alias("descendant_id"))
        .agg(F.min("depth").cast("int").alias("depth"))
    )


def reach(links: DataFrame, starts: DataFrame, max_depth: int = settings.MAX_REFERRAL_DEPTH) -> DataFrame:
    """(start, user_id, depth): all accounts within `max_depth` links of those in `starts`.

    `links` (source, target) are followed from source to target. `starts` has
    (start, user_id); several accounts may share a start, and then depth is the
    fewest links from any of them. Accounts met before are not walked again, so
    cycles end, and each level joins only the accounts that the last one found.
    """
    level = cut_lineage(starts.select("start", "user_id", F.lit(0).alias("depth")).distinct())
    found = level
    for depth in range(1, max_depth + 1):
        step = links.join(bounded_broadcast(level), F.col("user_id") == F.col("source")).select("start", F.col("target").alias("user_id")).distinct()
        level = cut_lineage(step.join(found, ["start", "user_id"], "left_anti").withColumn("depth", F.lit(depth)))
        if level.isEmpty():
            break
        found = found.unionByName(level)
    return found


def downward(accounts: DataFrame) -> DataFrame:
    """Links from referrers to the accounts they brought, for `reach`."""
    return parent_links(accounts).select(F.col("anc").alias("source"), F.col("desc").alias("target"))


def upward(accounts: DataFrame) -> DataFrame:
    """Links from accounts to their referrers, for `reach`."""
    return parent_links(accounts).select(F.col("desc").alias("source"), F.col("anc").alias("target"))


def partner_descendants(accounts: DataFrame) -> DataFrame:
    """Everyone below each approved partner, the partner itself at depth 0."""
    roots = accounts.filter(F.col("partner_status") == "approved").select(F.col("id").alias("start"), F.col("id").alias("user_id"))
    return reach(cut_lineage(downward(accounts)), roots).withColumnRenamed("start", "root_id")


def branch_rollup(accounts: DataFrame, ledger: DataFrame, closure: DataFrame) -> DataFrame:
    """Per account: size and subscription spending of its whole subtree, itself excluded."""
    spent = spending_by_user(ledger).select(F.col("user_id").alias("descendant_id"), "spent_kopeks")
    per = closure.join(spent, "descendant_id", "left").groupBy(F.col("ancestor_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("branch_size"),
        F.sum(F.coalesce("spent_kopeks", F.lit(0))).alias("branch_spent_kopeks"),
    )
    return accounts.select(F.col("id").alias("user_id")).join(per, "user_id", "left").select(
        "user_id",
        F.coalesce("branch_size", F.lit(0)).cast("long").alias("branch_size"),
        F.coalesce("branch_spent_kopeks", F.lit(0)).cast("long").alias("branch_spent_kopeks"),
    )


def referral_cycles(accounts: DataFrame, walks: DataFrame) -> DataFrame:
    """Accounts on a referral cycle, its length and its smallest member.

    A self-link is a cycle of length 1. Otherwise an account is on a cycle when
    it is its own ancestor within the walk depth; the first return gives the
    length, and the ancestors met before it are the other members.
    """
    ids = accounts.select(F.col("id").alias("referred_by_id"))
    selfs = accounts.filter(F.col("referred_by_id") == F.col("id")).join(ids, "referred_by_id", "left_semi").select(
        F.col("id").alias("user_id"), F.lit(1).alias("cycle_length"), F.col("id").alias("cycle_min_id")
    )
    back = walks.filter(F.col("anc") == F.col("desc")).groupBy("desc").agg(F.min("depth").alias("length"))
    members = walks.join(back, "desc").filter(F.col("depth") < F.col("length")).groupBy("desc", "length").agg(
        F.min("anc").alias("min_anc")
    )
    on_cycle = back.join(members.select("desc", "min_anc"), "desc", "left").select(
        F.col("desc").alias("user_id"),
        F.col("length").cast("int").alias("cycle_length"),
        F.least(F.col("desc"), F.coalesce("min_anc", F.col("desc"))).alias("cycle_min_id"),
    )
    return on_cycle.unionByName(selfs.select("user_id", F.col("cycle_length").cast("int"), "cycle_min_id"))


def network_members(accounts: DataFrame, signups: DataFrame) -> DataFrame:
    """Accounts in the referral and campaign network, with their roles."""
    referrers = accounts.filter(F.col("referred_by_id").isNotNull()).select(
        F.col("referred_by_id").alias("user_id")
    ).distinct().withColumn("is_referrer", F.lit(True))
    registrants = signups.select("user_id").distinct().withColumn("is_registrant", F.lit(True))
    t = accounts.select(F.col("id").alias("user_id"), F.col("referred_by_id").isNotNull().alias("is_referred"))
    t = t.join(referrers, "user_id", "left").join(registrants, "user_id", "left").select(
        "user_id", "is_referred",
        F.coalesce("is_referrer", F.lit(False)).alias("is_referrer"),
        F.coalesce("is_registrant", F.lit(False)).alias("is_registrant"),
    )
    return t.filter(F.col("is_referred") | F.col("is_referrer") | F.col("is_registrant"))


NETWORK_MEMBERS_SQL = """
SELECT id AS user_id, referred_by_id IS NOT NULL AS is_referred,
  id IN (SELECT referred_by_id FROM accounts WHERE referred_by_id IS NOT NULL) AS is_referrer,
  id IN (SELECT user_id FROM campaign_signups) AS is_registrant
FROM accounts
WHERE referred_by_id IS NOT NULL OR id IN (SELECT referred_by_id FROM accounts WHERE referred_by_id IS NOT NULL)
   OR id IN (SELECT user_id FROM campaign_signups)
"""


def referral_network(
    accounts: DataFrame, signups: DataFrame, earnings: DataFrame, ledger: DataFrame, subs: DataFrame
) -> DataFrame:
    """Vertex table of the referral network: per member, direct invitees,
    earnings, own and direct-invitee spending (one level), first campaign and
    the status of its latest-ending subscription."""
    members = network_members(accounts, signups).select("user_id")
    spent = spending_by_user(ledger).select("user_id", "spent_kopeks")
    inv_spent = (
        accounts.filter(F.col("referred_by_id").isNotNull() & (F.col("referred_by_id") != F.col("id")))
        .select(F.col("id").alias("user_id"), F.col("referred_by_id").alias("referrer_id"))
        .join(spent, "user_id")
        .groupBy(F.col("referrer_id").alias("user_id"))
        .agg(F.sum("spent_kopeks").alias("invitees_spent_kopeks"))
    )
    earned = earnings.groupBy("user_id").agg(F.sum("amount_kopeks").alias("earned_kopeks"))
    first = signups.groupBy("user_id").agg(
        F.min(F.struct("created_at", "id", "campaign_id")).getField("campaign_id").alias("first_campaign_id")
    )
    latest = latest_end_subscription(subs).select("user_id", F.col("status").alias("subscription_status"))
    t = (
        members.join(invitee_counts(accounts), "user_id", "left")
        .join(earned, "user_id", "left")
        .join(spent, "user_id", "left")
        .join(inv_spent, "user_id", "left")
        .join(first, "user_id", "left")
        .join(latest, "user_id", "left")
    )
    return t.select(
        "user_id",
        F.coalesce("invitees", F.lit(0)).cast("long").alias("direct_invitees"),
        F.coalesce("earned_kopeks", F.lit(0)).cast("long").alias("earned_kopeks"),
        F.coalesce("spent_kopeks", F.lit(0)).cast("long").alias("spent_kopeks"),
        F.coalesce("invitees_spent_kopeks", F.lit(0)).cast("long").alias("invitees_spent_kopeks"),
        "first_campaign_id",
        "subscription_status",
    )


REFERRAL_NETWORK_SQL = """
WITH m AS (
  SELECT id AS user_id FROM accounts
  WHERE referred_by_id IS NOT NULL OR id IN (SELECT referred_by_id FROM accounts WHERE referred_by_id IS NOT NULL)
     OR id IN (SELECT user_id FROM campaign_signups)
), sp AS (SELECT user_id, SUM(ABS(amount_kopeks)) AS spent FROM ledger WHERE is_completed AND type = 'subscription_payment' GROUP BY 1),
inv AS (SELECT referred_by_id AS user_id, COUNT(*) AS n, SUM(COALESCE(sp.spent, 0)) AS ispent
        FROM accounts a LEFT JOIN sp ON sp.user_id = a.id WHERE referred_by_id IS NOT NULL AND referred_by_id <> a.id GROUP BY 1),
e AS (SELECT user_id, SUM(amount_kopeks) AS amt FROM referral_earnings GROUP BY 1),
f AS (SELECT user_id, arg_min(campaign_id, (created_at, id)) AS cid FROM campaign_signups GROUP BY 1),
s AS (SELECT user_id, arg_max(status, (end_date, id)) AS st FROM subscriptions GROUP BY 1)
SELECT m.user_id, CAST(COALESCE(inv.n, 0) AS BIGINT) AS direct_invitees, CAST(COALESCE(e.amt, 0) AS BIGINT) AS earned_kopeks,
  CAST(COALESCE(sp.spent, 0) AS BIGINT) AS spent_kopeks, CAST(COALESCE(inv.ispent, 0) AS BIGINT) AS invitees_spent_kopeks,
  f.cid AS first_campaign_id, s.st AS subscription_status
FROM m LEFT JOIN inv USING (user_id) LEFT JOIN e USING (user_id) LEFT JOIN sp USING (user_id)
LEFT JOIN f USING (user_id) LEFT JOIN s USING (user_id)
"""


def referral_network_edges(accounts: DataFrame, signups: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Referral, campaign-registration and partner-campaign edges between present vertices."""
    ids = accounts.select(F.col("id"))
    camp_ids = campaigns.select(F.col("id"))
    referral = parent_links(accounts).select(
        F.lit("referral").alias("edge_type"), F.col("anc").alias("source_id"), F.col("desc").alias("target_id")
    )
    registration = (
        signups.select(F.col("campaign_id").alias("source_id"), F.col("user_id").alias("target_id"))
        .distinct()
        .join(camp_ids.withColumnRenamed("id", "source_id"), "source_id", "left_semi")
        .join(ids.withColumnRenamed("id", "target_id"), "target_id", "left_semi")
        .select(F.lit("registration").alias("edge_type"), "source_id", "target_id")
    )
    partner = (
        campaigns.filter(F.col("partner_user_id").isNotNull())
        .select(F.col("partner_user_id").alias("source_id"), F.col("id").alias("target_id"))
        .join(ids.withColumnRenamed("id", "source_id"), "source_id", "left_semi")
        .select(F.lit("partner").alias("edge_type"), "source_id", "target_id")
    )
    return referral.unionByName(registration).unionByName(partner)


REFERRAL_NETWORK_EDGES_SQL = """
SELECT DISTINCT 'referral' AS edge_type, a.referred_by_id AS source_id, a.id AS target_id
FROM accounts a JOIN accounts r ON r.id = a.referred_by_id WHERE a.referred_by_id <> a.id
UNION ALL
SELECT DISTINCT 'registration', s.campaign_id, s.user_id FROM campaign_signups s
WHERE s.campaign_id IN (SELECT id FROM campaigns) AND s.user_id IN (SELECT id FROM accounts)
UNION ALL
SELECT DISTINCT 'partner', c.partner_user_id, c.id FROM campaigns c WHERE c.partner_user_id IN (SELECT id FROM accounts)
"""


def scoped_members(
    accounts: DataFrame,
    signups: DataFrame,
    campaigns: DataFrame,
    campaign_ids: DataFrame,
    partner_ids: DataFrame,
    user_ids: DataFrame,
) -> DataFrame:
    """Accounts in scope of chosen campaigns, partners and users, with the reason.

    Seeds are the registrants of the chosen campaigns, the chosen approved
    partners and the registrants of their campaigns, and the chosen users.
    Scope is each seed with its descendants, plus the ancestors of chosen
    users. Seed tables hold one `id` column each.
    """
    approved = accounts.filter(F.col("partner_status") == "approved").select("id")
    partners = partner_ids.join(approved, "id", "left_semi")
    partner_camps = campaigns.join(partners.withColumnRenamed("id", "partner_user_id"), "partner_user_id", "left_semi")
    chosen_camps = campaign_ids.select(F.col("id").alias("campaign_id")).unionByName(
        partner_camps.select(F.col("id").alias("campaign_id"))
    ).distinct()
    seeds = (
        signups.join(chosen_camps, "campaign_id", "left_semi").select("user_id", F.lit("campaign").alias("start"))
        .unionByName(partners.select(F.col("id").alias("user_id"), F.lit("partner").alias("start")))
        .unionByName(user_ids.select(F.col("id").alias("user_id"), F.lit("user").alias("start")))
    )
    down = reach(cut_lineage(downward(accounts)), seeds).select("user_id", F.col("start").alias("reason"))
    above = reach(cut_lineage(upward(accounts)), user_ids.select(F.col("id").alias("start"), F.col("id").alias("user_id"))).filter("depth > 0")
    up = above.select("user_id", F.lit("user_ancestor").alias("reason"))
    present = accounts.select(F.col("id").alias("user_id"))
    return down.unionByName(up).join(present, "user_id", "left_semi").groupBy("user_id").agg(
        F.array_sort(F.collect_set("reason")).alias("reasons")
    )


# Bounded walk up the parent links in SQL: the same pairs and depths as
# `ancestor_walks`, written as a recursive query.
_WALKS_SQL = """
WITH RECURSIVE p AS (
  SELECT a.id AS d, a.referred_by_id AS a FROM accounts a JOIN accounts r ON r.id = a.referred_by_id
  WHERE a.referred_by_id <> a.id
), w(d, a, depth) AS (
  SELECT d, a, 1 FROM p
  UNION ALL
  SELECT w.d, p.a, w.depth + 1 FROM w JOIN p ON p.d = w.a WHERE w.depth < 50
), c AS (SELECT a AS ancestor_id, d AS descendant_id, MIN(depth) AS depth FROM w WHERE a <> d GROUP BY 1, 2)
"""

REFERRAL_CLOSURE_SQL = _WALKS_SQL + """
SELECT ancestor_id, descendant_id, CAST(depth AS INTEGER) AS depth FROM c
"""

PARTNER_DESCENDANTS_SQL = _WALKS_SQL + """
SELECT id AS root_id, id AS user_id, 0 AS depth FROM accounts WHERE partner_status = 'approved'
UNION ALL
SELECT ancestor_id, descendant_id, CAST(depth AS INTEGER) FROM c
WHERE ancestor_id IN (SELECT id FROM accounts WHERE partner_status = 'approved')
"""

BRANCH_ROLLUP_SQL = _WALKS_SQL + """
, sp AS (SELECT user_id, SUM(ABS(amount_kopeks)) AS spent FROM ledger WHERE is_completed AND type = 'subscription_payment' GROUP BY 1)
SELECT acc.id AS user_id, CAST(COUNT(c.descendant_id) AS BIGINT) AS branch_size,
  CAST(COALESCE(SUM(sp.spent), 0) AS BIGINT) AS branch_spent_kopeks
FROM accounts acc LEFT JOIN c ON c.ancestor_id = acc.id LEFT JOIN sp ON sp.user_id = c.descendant_id
GROUP BY acc.id
"""

REFERRAL_CYCLES_SQL = """
WITH RECURSIVE p AS (
  SELECT a.id AS d, a.referred_by_id AS a FROM accounts a JOIN accounts r ON r.id = a.referred_by_id
), w(d, a, depth) AS (
  SELECT d, a, 1 FROM p
  UNION ALL
  SELECT w.d, p.a, w.depth + 1 FROM w JOIN p ON p.d = w.a WHERE w.depth < 50 AND w.a <> w.d
), back AS (SELECT d, MIN(depth) AS len FROM w WHERE a = d GROUP BY d)
SELECT back.d AS user_id, CAST(back.len AS INTEGER) AS cycle_length, LEAST(back.d, MIN(w.a)) AS cycle_min_id
FROM back JOIN w ON w.d = back.d AND w.depth <= back.len
GROUP BY back.d, back.len
"""


def proposed_link_cycles(proposed: DataFrame, closure: DataFrame) -> DataFrame:
    """Proposed referrer changes (user_id, new_referrer_id) with a `creates_cycle`
    flag: the link would close a cycle when the new referrer is the account
    itself or one of its descendants (within the closure's depth)."""
    below = closure.select(
        F.col("ancestor_id").alias("user_id"), F.col("descendant_id").alias("new_referrer_id"), F.lit(True).alias("_below")
    )
    t = proposed.join(below, ["user_id", "new_referrer_id"], "left")
    return t.select(
        "user_id", "new_referrer_id",
        ((F.col("user_id") == F.col("new_referrer_id")) | F.coalesce("_below", F.lit(False))).alias("creates_cycle"),
    )

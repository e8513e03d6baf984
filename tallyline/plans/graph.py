"""Bundled referral-graph jobs over the tables under `root`.

The closure jobs checkpoint each doubling round into the session's shared
checkpoint folder (`spark.checkpoint.dir`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import graph, search
from tallyline.sources.storage import run_folder
from tallyline.sources.tables import Tables

NETWORK_QUERIES = ["mir", "17", "CMP_", " акция "]


def referral_closure(spark: SparkSession, root: str) -> DataFrame:
    """Every ancestor-descendant pair up to 50 levels with its shortest depth."""
    return graph.referral_closure(Tables(spark, root).accounts)


def partner_descendants(spark: SparkSession, root: str) -> DataFrame:
    """Everyone below each approved partner, with minimum depth."""
    return graph.partner_descendants(Tables(spark, root).accounts)


def branch_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Size and subscription spending of each account's whole subtree."""
    t = Tables(spark, root)
    return graph.branch_rollup(t.accounts, t.ledger, graph.referral_closure(t.accounts))


def referral_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Accounts sitting on a referral cycle, with its length and smallest member."""
    accounts = Tables(spark, root).accounts
    return graph.referral_cycles(accounts, graph.ancestor_walks(graph.parent_links(accounts)))


def network_members(spark: SparkSession, root: str) -> DataFrame:
    """Accounts in the referral and campaign network, with their roles."""
    t = Tables(spark, root)
    return graph.network_members(t.accounts, t.campaign_signups)


def referral_network(spark: SparkSession, root: str) -> DataFrame:
    """Vertex table of the referral network."""
    t = Tables(spark, root)
    return graph.referral_network(t.accounts, t.campaign_signups, t.referral_earnings, t.ledger, t.subscriptions)


def referral_network_edges(spark: SparkSession, root: str) -> DataFrame:
    """Edge table of the referral network."""
    t = Tables(spark, root)
    return graph.referral_network_edges(t.accounts, t.campaign_signups, t.dimension("campaigns"))


def scoped_network(spark: SparkSession, root: str) -> DataFrame:
    """The network vertex table restricted to the scope of every partner
    campaign, every approved partner and every user who has applied to become
    one (partner status pending), with the reasons for inclusion."""
    t = Tables(spark, root)
    campaigns = t.dimension("campaigns")
    partner_camps = campaigns.filter(F.col("partner_user_id").isNotNull()).select("id")
    partners = t.accounts.filter(F.col("partner_status") == "approved").select("id")
    applicants = t.accounts.filter(F.col("partner_status") == "pending").select("id")
    scope = graph.scoped_members(t.accounts, t.campaign_signups, campaigns, partner_camps, partners, applicants)
    vertices = graph.referral_network(t.accounts, t.campaign_signups, t.referral_earnings, t.ledger, t.subscriptions)
    return scope.join(vertices, "user_id", "left")


def search_network(spark: SparkSession, root: str) -> DataFrame:
    """Several searches at once for members and campaigns of the network, through a new text index."""
    t = Tables(spark, root)
    ids = graph.network_members(t.accounts, t.campaign_signups).select(F.col("user_id").alias("id"))
    members = t.accounts.join(ids, "id", "left_semi")
    index = f"{run_folder(spark, 'search_network')}/index"
    search.write_text_index(members, ["username", "email"], index)
    return search.search_network(members, t.campaigns, index, NETWORK_QUERIES)

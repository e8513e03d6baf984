"""Promo-group memberships that follow spending.

Every account that reaches a spending tier belongs to that tier's group. The
run gives missing memberships, takes away outdated ones that a rule or a promo
code once gave, and leaves those that people assigned. It returns every
membership with what happened to it; the new tables are derived from that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.pricing import assign_spend_tier, primary_promo_group

# Who assigned the memberships that the run may take away.
REPLACEABLE = ("auto", "promocode")


def renew_memberships(memberships: DataFrame, accounts: DataFrame, ledger: DataFrame, groups: DataFrame) -> DataFrame:
    """(user_id, promo_group_id, assigned_by, change) of every membership before or after the run.

    `change` is `kept`, `removed` or `added`. Accounts below all tiers keep
    what they have. A second run over the result removes and adds nothing.
    """
    tiers = assign_spend_tier(accounts, ledger, groups).select("user_id", F.col("group_id").alias("tier"))
    held = memberships.select("user_id", "promo_group_id", "assigned_by").join(tiers, "user_id", "left")
    outdated = (F.col("promo_group_id") != F.col("tier")) & F.col("assigned_by").isin(*REPLACEABLE)
    before = held.select(
        "user_id", "promo_group_id", "assigned_by", F.when(outdated, F.lit("removed")).otherwise(F.lit("kept")).alias("change")
    )
    earned = tiers.select("user_id", F.col("tier").alias("promo_group_id"))
    added = earned.join(memberships.select("user_id", "promo_group_id"), ["user_id", "promo_group_id"], "left_anti")
    return before.unionByName(added.withColumns({"assigned_by": F.lit("auto"), "change": F.lit("added")}))


def memberships_after(changes: DataFrame) -> DataFrame:
    """The membership table after the run."""
    return changes.filter(F.col("change") != "removed").select("user_id", "promo_group_id", "assigned_by")


def regrouped_accounts(accounts: DataFrame, changes: DataFrame, groups: DataFrame) -> DataFrame:
    """`accounts` with the highest-priority group of each account whose memberships changed."""
    changed = changes.filter(F.col("change") != "kept").select("user_id").distinct()
    now = memberships_after(changes).join(changed, "user_id", "left_semi")
    touched = accounts.join(changed.withColumnRenamed("user_id", "id"), "id", "left_semi")
    best = primary_promo_group(touched, now, groups).select(F.col("user_id").alias("id"), "group_id")
    return accounts.join(best, "id", "left").withColumn("promo_group_id", F.coalesce("group_id", "promo_group_id")).select(*accounts.columns)

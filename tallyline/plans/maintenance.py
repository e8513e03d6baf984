"""Bundled table rewrites over the tables under `root`, as of the end of the data.

Each job writes the next snapshot of the tables it changes into a fresh run
folder under the session's checkpoint folder (manifest last) and returns its
report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import legacy, maintenance
from tallyline.settings import DEFAULT_AS_OF
from tallyline.sources.storage import cut_lineage, run_folder, write_snapshot
from tallyline.sources.tables import Tables


def repair_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """Nightly repair of subscriptions; writes the repaired snapshot and rule counts."""
    t = Tables(spark, root)
    report, nxt = maintenance.repair_subscriptions(t.subscriptions, t.dimension("tariffs"), DEFAULT_AS_OF)
    write_snapshot(
        {"subscriptions": nxt, "repair_counts": maintenance.repair_counts(report)},
        run_folder(spark, "repair_subscriptions"),
    )
    return report.drop(*[f"fix_{n}" for n in maintenance.REPAIR_RULES])


def extend_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """Seven goodwill days for every subscription of an active account."""
    t = Tables(spark, root)
    grants = maintenance.goodwill_grants(t.subscriptions, t.accounts, 7)
    report, nxt = maintenance.extend_subscriptions(t.subscriptions, grants, DEFAULT_AS_OF)
    write_snapshot({"subscriptions": nxt}, run_folder(spark, "extend_subscriptions"))
    return report


def migrate_server(spark: SparkSession, root: str) -> DataFrame:
    """Move live subscriptions from the first server group of tariff 1 to the
    last server group of tariff 8."""
    t = Tables(spark, root)
    tariffs = t.tariffs
    source = tariffs.filter(F.col("id") == 1).select(F.element_at("allowed_squads", 1)).scalar()
    target = tariffs.filter(F.col("id") == 8).select(F.element_at("allowed_squads", -1)).scalar()
    report, nxt, counts = maintenance.migrate_server(t.subscriptions, source, target)
    write_snapshot({"subscriptions": nxt, "moved_counts": counts}, run_folder(spark, "migrate_server"))
    return report


def apply_retention(spark: SparkSession, root: str) -> DataFrame:
    """30-day retention of control-plane events and unpaid ended trials."""
    t = Tables(spark, root)
    report, nxt = maintenance.apply_retention(t.panel_events, t.subscriptions, t.accounts, DEFAULT_AS_OF, 30)
    write_snapshot(nxt, run_folder(spark, "apply_retention"))
    return report


def erase_users(spark: SparkSession, root: str) -> DataFrame:
    """Erase deleted accounts and every row referring to them."""
    t = Tables(spark, root)
    tables = {n: getattr(t, n) for n in ("accounts", "subscriptions", "ledger", "campaign_signups", "referral_earnings")}
    erased = t.accounts.filter(F.col("status") == "deleted").select("id")
    report, nxt = maintenance.erase_users(tables, erased)
    write_snapshot(nxt, run_folder(spark, "erase_users"))
    return report


def daily_billing_run(spark: SparkSession, root: str) -> DataFrame:
    """Charge due daily-tariff subscriptions; writes ledger rows, balances and subscriptions."""
    t = Tables(spark, root)
    report = maintenance.daily_billing_run(
        t.subscriptions, t.dimension("tariffs"), t.accounts, t.dimension("promo_groups"), DEFAULT_AS_OF
    )
    folder = run_folder(spark, "daily_billing_run")
    report.write.mode("error").parquet(f"{folder}/report")
    stored = spark.read.parquet(f"{folder}/report")
    write_snapshot(maintenance.billing_outputs(stored, t.subscriptions, t.ledger, DEFAULT_AS_OF), f"{folder}/snapshot")
    return stored


def expire_entitlements(spark: SparkSession, root: str) -> DataFrame:
    """Take lapsed traffic packs off their subscriptions; end lapsed offers and personal discounts."""
    t = Tables(spark, root)
    packs = t.account_records.filter(F.col("kind") == "traffic_pack").select(
        "subscription_id", F.col("amount").alias("traffic_gb"), "expires_at"
    )
    changes, nxt = maintenance.expire_entitlements(t.subscriptions, t.accounts, DEFAULT_AS_OF, packs, t.account_records.filter("kind = 'discount_offer'"))
    write_snapshot(nxt, run_folder(spark, "expire_entitlements"))
    return changes


def merge_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Merge accounts that share a case-folded username into the oldest one."""
    t = Tables(spark, root)
    tables = {n: getattr(t, n) for n in ("accounts", "subscriptions", "ledger", "campaign_signups", "referral_earnings")}
    pairs = maintenance.duplicate_accounts(t.accounts)
    report, nxt = maintenance.merge_accounts(tables, pairs, DEFAULT_AS_OF)
    write_snapshot(nxt, run_folder(spark, "merge_accounts"))
    return report


def run_import_legacy_subscriptions(spark: SparkSession, root: str, folder: str, last: str | None = None) -> DataFrame:
    """Import the legacy subscriptions under `root` and write the next subscriptions and the id map to `folder`.

    `last` is the folder of the last import. Its subscriptions and id map are
    then the start, so that nothing is inserted twice.
    """
    t = Tables(spark, root)
    src = t.legacy_subscriptions
    subs, id_map = t.subscriptions, None
    if last:
        subs = spark.read.schema(subs.schema).parquet(f"{last}/subscriptions")
        id_map = spark.read.parquet(f"{last}/id_map")
    outcomes = cut_lineage(legacy.import_legacy_subscriptions(src, t.accounts, subs, t.dimension("tariffs"), DEFAULT_AS_OF, id_map))
    write_snapshot(legacy.legacy_subscription_outputs(outcomes, src, subs, DEFAULT_AS_OF), folder)
    return outcomes


def import_legacy_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """Move an older system's subscriptions over as expired ones; writes the next subscriptions and the id map."""
    return run_import_legacy_subscriptions(spark, root, run_folder(spark, "import_legacy_subscriptions"))

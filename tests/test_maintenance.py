import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyline.operators import maintenance as ops
from tallyline.plans import maintenance as plans
from tallyline.sources.storage import run_folder
from tallyline.sources.tables import Tables
from tests.oracle import assert_same, duck

AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
CASES = [
    (plans.repair_subscriptions, ops.REPAIR_SUBSCRIPTIONS_SQL),
    (plans.extend_subscriptions, ops.EXTEND_SUBSCRIPTIONS_SQL),
    (plans.migrate_server, ops.MIGRATE_SERVER_SQL),
    (plans.apply_retention, ops.APPLY_RETENTION_SQL),
    (plans.erase_users, ops.ERASE_USERS_SQL),
    (plans.daily_billing_run, ops.DAILY_BILLING_RUN_SQL),
    (plans.expire_entitlements, ops.EXPIRE_ENTITLEMENTS_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, plan, sql, which):
    root = request.getfixturevalue(which)
    assert_same(plan(spark, root), duck(root), sql)


def test_billing_fold_mixed_prices(spark):
    # Made-up wallet of 1000 with due subscriptions priced 600, 500, 300 (by id): 600 is charged, 500 no
    # longer fits, 300 still does; a wallet in debt pays nothing.
    subs = spark.createDataFrame(
        [(1, 9, 10, "active", False, None, AS_OF), (2, 9, 11, "active", False, None, AS_OF),
         (3, 9, 12, "active", False, None, AS_OF), (4, 8, 10, "active", False, None, AS_OF)],
        "id long, user_id long, tariff_id long, status string, is_daily_paused boolean, "
        "last_daily_charge_at timestamp, end_date timestamp",
    )
    tariffs = spark.createDataFrame([(10, True, 600), (11, True, 500), (12, True, 300)],
                                    "id long, is_daily boolean, daily_price_kopeks long")
    accounts = spark.createDataFrame(
        [(9, 1000, 1, 0, None), (8, -5, 1, 0, None)],
        "id long, balance_kopeks long, promo_group_id long, promo_offer_discount_percent int, "
        "promo_offer_discount_expires_at timestamp",
    )
    groups = spark.createDataFrame([(1, None, 0, 0, 0, False, True)], "id long, period_discounts map<string,long>, "
                                   "server_discount_percent int, traffic_discount_percent int, "
                                   "device_discount_percent int, apply_discounts_to_addons boolean, is_default boolean")
    report = ops.daily_billing_run(subs, tariffs, accounts, groups, AS_OF)
    got = {r["id"]: (r["action"], r["balance_after"]) for r in report.collect()}
    assert got == {1: ("charged", 100), 2: ("suspended", 100), 3: ("charged", 100), 4: ("suspended", -5)}


def test_merge_conserves_balance(spark, sf001):
    t = Tables(spark, sf001)
    tables = {n: getattr(t, n) for n in ("accounts", "subscriptions", "ledger", "campaign_signups", "referral_earnings")}
    pairs = ops.duplicate_accounts(t.accounts)
    assert pairs.count() > 0
    _, nxt = ops.merge_accounts(tables, pairs, AS_OF)
    before = t.accounts.agg(F.sum("balance_kopeks")).collect()[0][0]
    after = nxt["accounts"].agg(F.sum("balance_kopeks")).collect()[0][0]
    assert before == after
    assert nxt["accounts"].count() == t.accounts.count()
    secondaries = {r[0] for r in pairs.select("secondary_id").collect()}
    assert all(r["status"] == "deleted" for r in nxt["accounts"].filter(F.col("id").isin(*secondaries)).collect())
    assert nxt["ledger"].filter(F.col("user_id").isin(*secondaries)).count() == 0
    assert nxt["referral_earnings"].filter(F.col("user_id") == F.col("referral_id")).count() == 0


def test_merge_leaves_no_identity_with_two_accounts(spark, sf001):
    t = Tables(spark, sf001)
    tables = {n: getattr(t, n) for n in ("accounts", "subscriptions", "ledger", "campaign_signups", "referral_earnings")}
    _, nxt = ops.merge_accounts(tables, ops.duplicate_accounts(t.accounts), AS_OF)
    for name in ops.IDENTITIES:
        shared = lambda accounts: {r[0] for r in accounts.filter(F.col(name).isNotNull()).groupBy(name).count().filter("count > 1").collect()}
        assert shared(nxt["accounts"]) <= shared(t.accounts)
        known = lambda accounts: accounts.filter(F.col(name).isNotNull()).select(name).distinct().count()
        assert known(nxt["accounts"]) == known(t.accounts)


def test_entitlements_expire_once(spark, sf001):
    t = Tables(spark, sf001)
    packs = t.account_records.filter("kind = 'traffic_pack'").select("subscription_id", F.col("amount").alias("traffic_gb"), "expires_at")
    offers = t.account_records.filter("kind = 'discount_offer'")
    changes, nxt = ops.expire_entitlements(t.subscriptions, t.accounts, AS_OF, packs, offers)
    assert changes.filter("kind = 'traffic_pack'").count() > 0
    again, _ = ops.expire_entitlements(nxt["subscriptions"], nxt["accounts"], AS_OF, nxt["traffic_packs"], nxt["discount_offers"])
    assert again.isEmpty()


def test_rows_stamped_after_the_repair_time_stay(spark, sf001):
    t = Tables(spark, sf001)
    later = t.subscriptions.withColumn("last_webhook_update_at", F.lit(AS_OF + dt.timedelta(hours=1)))
    report, _ = ops.repair_subscriptions(later, t.tariffs, AS_OF)
    assert report.filter("fix_expired").isEmpty() and not report.isEmpty()


def test_second_import_of_legacy_subscriptions_inserts_nothing(spark, sf001):
    folder = run_folder(spark, "legacy-import")
    first = plans.run_import_legacy_subscriptions(spark, sf001, f"{folder}/1")
    second = plans.run_import_legacy_subscriptions(spark, sf001, f"{folder}/2", last=f"{folder}/1")
    assert first.filter("outcome = 'inserted'").count() > 0 == second.filter("outcome = 'inserted'").count()
    before, after = (spark.read.parquet(f"{folder}/{n}/subscriptions") for n in (1, 2))
    assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()


def test_expire_entitlements_resets_lapsed_offers(spark, sf001):
    t = Tables(spark, sf001)
    changes, nxt = ops.expire_entitlements(t.subscriptions, t.accounts, AS_OF)
    lapsed = {r["target_id"] for r in changes.collect()}
    rows = nxt["accounts"].filter(F.col("id").isin(*lapsed)).select("promo_offer_discount_percent").collect() if lapsed else []
    assert all(r[0] == 0 for r in rows)


def test_billing_appends_ledger_rows_with_unused_ids(spark, sf001):
    t = Tables(spark, sf001)
    report = ops.daily_billing_run(t.subscriptions, t.tariffs, t.accounts, t.promo_groups, AS_OF)
    rows = ops.billing_outputs(report, t.subscriptions, t.ledger, AS_OF)["ledger_rows"]
    assert rows.columns == t.ledger.columns
    assert rows.count() == report.filter("action = 'charged'").count() == rows.select("id").distinct().count() > 0
    assert rows.join(t.ledger, "id").isEmpty()

"""Import from a legacy billing system: users, payments and a reconciliation.

Source users are matched to existing accounts by an earlier mapping, then by
numeric Telegram id, then by lower-cased email; unmatched source rows are
matched against each other by the same keys and inserted once per group with
new ids that depend only on the source (existing maximum id plus the group's
position in legacy-id order), so a re-run maps everything through the id map
it produced and inserts nothing. Payments are re-keyed through the id map,
normalised and upserted on (external_id, method).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline import settings
from tallyline.functions.exprs import lit_ts
from tallyline.functions.ranking import global_position
from tallyline.sources.storage import cut_lineage

# Legacy payment words mapped to the ledger's vocabulary.
LEGACY_TYPES = {"topup": settings.DEPOSIT, "purchase": settings.SUBPAY, "withdraw": settings.WITHDRAWAL}
LEGACY_PAID = ("paid", "success", "succeeded", "completed", "done")
# Legacy provider spellings for the ledger's method names.
LEGACY_PROVIDERS = {"yoomoney": "yookassa", "stars": "telegram_stars", "crypto": "cryptobot"}

LEGACY_USERS = (
    "legacy_id long, telegram_id string, email string, username string, first_name string, "
    "balance decimal(18,2), is_blocked boolean, referrer_legacy_id long, created_at timestamp"
)
LEGACY_PAYMENTS = (
    "legacy_payment_id long, legacy_user_id long, amount decimal(18,2), status string, provider string, "
    "kind string, external_id string, created_at timestamp"
)
ID_MAP = "legacy_id long, user_id long, matched_by string"


def _email_key(c) -> F.Column:
    e = F.lower(F.trim(c))
    return F.when(e.contains("@"), e)


def _telegram_key(c) -> F.Column:
    t = F.trim(c)
    return F.when(t.rlike(r"^\d+$"), t.try_cast("long"))


def match_legacy_users(src: DataFrame, users: DataFrame, id_map: DataFrame) -> DataFrame:
    """(legacy_id, user_id, matched_by) for every source row."""
    rows = src.select(
        "legacy_id", _telegram_key(F.col("telegram_id")).alias("tg"), _email_key(F.col("email")).alias("em")
    )
    mapped = rows.join(id_map.select("legacy_id", "user_id"), "legacy_id").select(
        "legacy_id", "user_id", F.lit("mapping").alias("matched_by")
    )
    rest = rows.join(mapped.select("legacy_id"), "legacy_id", "left_anti")
    by_tg = users.filter(F.col("telegram_id").isNotNull()).groupBy(F.col("telegram_id").alias("tg")).agg(
        F.min("id").alias("user_id")
    )
    tg_hits = rest.join(by_tg, "tg").select("legacy_id", "user_id", F.lit("telegram_id").alias("matched_by"))
    rest = rest.join(tg_hits.select("legacy_id"), "legacy_id", "left_anti")
    by_em = users.select(_email_key(F.col("email")).alias("em"), "id").filter(F.col("em").isNotNull()).groupBy("em").agg(
        F.min("id").alias("user_id")
    )
    em_hits = rest.join(by_em, "em").select("legacy_id", "user_id", F.lit("email").alias("matched_by"))
    rest = rest.join(em_hits.select("legacy_id"), "legacy_id", "left_anti")
    group_key = F.coalesce(
        F.concat(F.lit("tg:"), F.col("tg").cast("string")), F.concat(F.lit("em:"), F.col("em")),
        F.concat(F.lit("id:"), F.col("legacy_id").cast("string")),
    )
    grouped = rest.withColumn("gk", group_key)
    heads = grouped.groupBy("gk").agg(F.min("legacy_id").alias("head"))
    base = users.agg(F.max("id")).scalar()
    numbered = global_position(heads, [F.col("head").asc()], "pos")
    new_ids = numbered.select("gk", (F.coalesce(base, F.lit(0)) + F.col("pos")).cast("long").alias("user_id"))
    inserts = grouped.join(new_ids, "gk").select("legacy_id", "user_id", F.lit("inserted").alias("matched_by"))
    return mapped.unionByName(tg_hits).unionByName(em_hits).unionByName(inserts)


def import_legacy_users(src: DataFrame, users: DataFrame, id_map: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Returns (id map for every source row, next users snapshot).

    Existing names and addresses win over source values; blocked is sticky.
    Balance and referrer come from the source, for accounts that existed too:
    the largest balance of the source rows, at least 0, and the referrer
    through the id map, never the account itself.
    """
    m = cut_lineage(match_legacy_users(src, users, id_map))
    s = src.join(m, "legacy_id").withColumn("balance_kopeks", F.greatest(F.lit(0), F.round(F.coalesce("balance", F.lit(0)) * 100).cast("long")))
    ref_map = m.select(F.col("legacy_id").alias("referrer_legacy_id"), F.col("user_id").alias("ref_user"))
    s = s.join(ref_map, "referrer_legacy_id", "left")
    per = s.groupBy("user_id").agg(
        F.first(_telegram_key(F.col("telegram_id")), ignorenulls=True).alias("s_tg"),
        F.first(F.trim("email"), ignorenulls=True).alias("s_email"),
        F.first("username", ignorenulls=True).alias("s_username"),
        F.first("first_name", ignorenulls=True).alias("s_first_name"),
        F.max("balance_kopeks").alias("s_balance"),
        F.bool_or(F.coalesce("is_blocked", F.lit(False))).alias("s_blocked"),
        F.min(F.when(F.col("ref_user") != F.col("user_id"), F.col("ref_user"))).alias("s_ref"),
        F.min("created_at").alias("s_created"),
        F.bool_or(F.col("matched_by") == "inserted").alias("is_new"),
    )
    existing = users.join(per.withColumnRenamed("user_id", "id"), "id", "left").withColumns({
        "telegram_id": F.coalesce("telegram_id", "s_tg"),
        "email": F.coalesce("email", "s_email"),
        "username": F.coalesce("username", "s_username"),
        "first_name": F.coalesce("first_name", "s_first_name"),
        "balance_kopeks": F.coalesce("s_balance", "balance_kopeks"),
        "referred_by_id": F.coalesce("s_ref", "referred_by_id"),
        "status": F.when(F.coalesce("s_blocked", F.lit(False)), F.lit("blocked")).otherwise(F.col("status")),
    }).select(*users.columns)
    new = per.filter("is_new").select(
        F.col("user_id").alias("id"), F.col("s_tg").alias("telegram_id"),
        F.lit("telegram").alias("auth_type"), F.col("s_username").alias("username"),
        F.col("s_first_name").alias("first_name"), F.lit(None).cast("string").alias("last_name"),
        F.col("s_email").alias("email"),
        F.when(F.col("s_blocked"), F.lit("blocked")).otherwise(F.lit("active")).alias("status"),
        F.coalesce("s_balance", F.lit(0)).alias("balance_kopeks"),
        F.lit(False).alias("has_had_paid_subscription"), F.lit(False).alias("has_made_first_topup"),
        F.col("s_ref").alias("referred_by_id"), F.lit(None).cast("string").alias("referral_code"),
        F.lit(None).cast("int").alias("referral_commission_percent"), F.lit("none").alias("partner_status"),
        F.lit(None).cast("long").alias("promo_group_id"), F.lit(0).alias("promo_offer_discount_percent"),
        F.lit(None).cast("timestamp").alias("promo_offer_discount_expires_at"),
        F.lit(None).cast("string").alias("panel_uuid"),
        F.lit(None).cast("struct<expiry_warnings:boolean,traffic_warning_percent:int,low_balance_warning:boolean,"
              "low_balance_threshold_kopeks:bigint>").alias("notification_settings"),
        F.col("s_created").alias("created_at"), F.lit(None).cast("timestamp").alias("last_activity"),
    )
    return m, existing.unionByName(new.select(*users.columns))


def normalize_legacy_payments(payments: DataFrame, id_map: DataFrame) -> DataFrame:
    """Legacy payments in ledger shape; rows of unmapped users are skipped."""
    kind = F.lower(F.trim("kind"))
    type_ = F.lit(None).cast("string")
    for k, t in LEGACY_TYPES.items():
        type_ = F.when(kind == k, F.lit(t)).otherwise(type_)
    provider = F.lower(F.trim("provider"))
    for alias, name in LEGACY_PROVIDERS.items():
        provider = F.when(provider == alias, F.lit(name)).otherwise(provider)
    kopeks = F.round(F.abs(F.col("amount")) * 100).cast("long")
    signed = F.when(type_ == settings.DEPOSIT, kopeks).otherwise(-kopeks)
    paid = F.lower(F.trim("status")).isin(*LEGACY_PAID)
    return payments.join(id_map.select(F.col("legacy_id").alias("legacy_user_id"), "user_id"), "legacy_user_id").select(
        "legacy_payment_id", "user_id", type_.alias("type"), signed.alias("amount_kopeks"),
        F.concat(F.lit("Imported payment "), F.col("legacy_payment_id").cast("string")).alias("description"),
        provider.alias("payment_method"), F.trim("external_id").alias("external_id"), paid.alias("is_completed"),
        "created_at", F.when(paid, F.col("created_at")).alias("completed_at"),
    ).filter(F.col("type").isNotNull())


def import_legacy_facts(payments: DataFrame, id_map: DataFrame, ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert legacy payments into the ledger on (external_id, method).

    Returns (per-payment outcome: inserted, updated or skipped; next ledger).
    An imported row replaces the ledger row with the same key and keeps its
    id; rows without an external id are keyed by the legacy payment id, so a
    re-run updates instead of duplicating. Of source payments with one key that
    with the lowest legacy id is imported; the others are `repeated`, with the
    id of its ledger row.
    """
    rows = cut_lineage(normalize_legacy_payments(payments, id_map)).withColumn(
        "external_id", F.coalesce("external_id", F.concat(F.lit("legacy:"), F.col("legacy_payment_id").cast("string")))
    )
    same_payment = Window.partitionBy("external_id", "payment_method").orderBy("legacy_payment_id", "created_at", "amount_kopeks", "type", "user_id", "is_completed")
    rows = rows.withColumn("nth", F.row_number().over(same_payment)).withColumn("first_id", F.first("legacy_payment_id").over(same_payment))
    repeats = rows.filter(F.col("legacy_payment_id") != F.col("first_id")).select("legacy_payment_id", "first_id").distinct()
    rows = rows.filter("nth = 1").drop("nth", "first_id")
    held = ledger.filter(F.col("external_id").isNotNull()).groupBy(
        F.col("external_id").alias("h_ext"), F.col("payment_method").alias("h_method")
    ).agg(F.min("id").alias("held_id"))
    same_key = (F.col("external_id") == F.col("h_ext")) & F.col("payment_method").eqNullSafe(F.col("h_method"))
    keyed = rows.join(held, same_key, "left").drop("h_ext", "h_method")
    base = ledger.agg(F.max("id")).scalar()
    fresh = global_position(keyed.filter(F.col("held_id").isNull()), [F.col("legacy_payment_id").asc()], "pos")
    fresh = fresh.withColumn("id", (F.coalesce(base, F.lit(0)) + F.col("pos")).cast("long")).drop("pos")
    updated = keyed.filter(F.col("held_id").isNotNull()).withColumn("id", F.col("held_id"))
    imported = fresh.unionByName(updated).select(*ledger.columns, "legacy_payment_id", "held_id")
    next_ledger = ledger.join(imported.select("id"), "id", "left_anti").unionByName(imported.select(*ledger.columns))
    skipped = payments.join(id_map.select(F.col("legacy_id").alias("legacy_user_id")), "legacy_user_id", "left_anti").dropDuplicates(["legacy_payment_id"])
    repeated = repeats.join(imported.select(F.col("legacy_payment_id").alias("first_id"), "id"), "first_id")
    outcomes = imported.select(
        "legacy_payment_id", "id", F.when(F.col("held_id").isNull(), "inserted").otherwise("updated").alias("outcome")
    ).unionByName(
        skipped.select("legacy_payment_id", F.lit(None).cast("long").alias("id"), F.lit("skipped").alias("outcome"))
    ).unionByName(repeated.select("legacy_payment_id", "id", F.lit("repeated").alias("outcome")))
    return outcomes, next_ledger


def import_reconciliation(src_users: DataFrame, id_map: DataFrame, src_payments: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per entity: source rows, rows mapped into the new tables, and the difference."""
    users = src_users.agg(F.count(F.lit(1)).alias("source_rows")).select(
        F.lit("users").alias("entity"), "source_rows",
        id_map.agg(F.count(F.lit(1))).scalar().alias("mapped_rows"),
    )
    pays = src_payments.agg(F.count(F.lit(1)).alias("source_rows")).select(
        F.lit("payments").alias("entity"), "source_rows",
        outcomes.filter(F.col("outcome") != "skipped").agg(F.count(F.lit(1))).scalar().alias("mapped_rows"),
    )
    out = users.unionByName(pays)
    return out.withColumn("missing_rows", F.col("source_rows") - F.col("mapped_rows"))


def import_legacy_subscriptions(
    src: DataFrame, accounts: DataFrame, subs: DataFrame, tariffs: DataFrame, as_of: dt.datetime, id_map: DataFrame | None = None
) -> DataFrame:
    """What becomes of each subscription of the older system.

    outcome is `no_owner`, `mapped` (target_id is the subscription it already
    has), `repeated` (target_id is the legacy row that moves in its place) or
    `inserted`, with the new row's values. `id_map` (legacy_id,
    subscription_id) lists earlier imports, which count as mapped; rows
    without a control-plane id are recognised by it alone.
    """
    owners = accounts.filter(F.col("telegram_id").isNotNull()).groupBy(F.col("telegram_id").alias("owner_telegram_id")).agg(F.min("id").alias("owner"))
    moved = subs.filter(F.col("panel_uuid") != "").groupBy("panel_uuid").agg(F.min("id").alias("held"))
    rows = src.join(owners, "owner_telegram_id", "left").join(moved, "panel_uuid", "left")
    if id_map is not None:
        earlier = id_map.groupBy(F.col("legacy_id").alias("id")).agg(F.min("subscription_id").alias("earlier"))
        rows = rows.join(earlier, "id", "left").withColumn("held", F.coalesce("earlier", "held"))
    since = F.coalesce("created_at", "updated_at")
    fresh = rows.filter(F.col("owner").isNotNull() & F.col("held").isNull() & (F.col("panel_uuid") != ""))
    firsts = fresh.groupBy("panel_uuid").agg(F.min(F.struct(since.isNull().alias("undated"), since.alias("at"), "id")).getField("id").alias("first"))
    name = lambda c: F.lower(F.trim(c))
    named = tariffs.groupBy(name("name").alias("tariff_key")).agg(F.min(F.struct("id", "traffic_limit_gb", "device_limit")).alias("tariff"))
    rows = rows.join(firsts, "panel_uuid", "left").join(named, name("tariff_name") == F.col("tariff_key"), "left")
    outcome = (
        F.when(F.col("owner").isNull(), "no_owner").when(F.col("held").isNotNull(), "mapped")
        .when(F.col("first") != F.col("id"), "repeated").otherwise("inserted")
    )
    start = F.coalesce(since, lit_ts(as_of))
    end = F.coalesce("updated_at", "created_at", lit_ts(as_of - dt.timedelta(days=1)))
    new = {
        "user_id": F.col("owner"), "tariff_id": F.col("tariff.id"),
        "traffic_limit_gb": F.coalesce("tariff.traffic_limit_gb", F.lit(0)), "device_limit": F.coalesce("tariff.device_limit", F.lit(1)),
        "start_date": start, "end_date": F.greatest(start, F.least(end, lit_ts(as_of - dt.timedelta(seconds=1)))),
    }
    target = F.when(F.col("outcome") == "mapped", F.col("held")).when(F.col("outcome") == "repeated", F.col("first"))
    return rows.withColumn("outcome", outcome).select(
        "id", "outcome", target.alias("target_id"), *(F.when(F.col("outcome") == "inserted", value).alias(c) for c, value in new.items())
    )


def legacy_subscription_outputs(outcomes: DataFrame, src: DataFrame, subs: DataFrame, as_of: dt.datetime) -> dict[str, DataFrame]:
    """The next subscriptions, with the inserted rows as expired ones under unused ids, and the id map."""
    last = subs.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    placed = global_position(outcomes.filter("outcome = 'inserted'"), [F.col("id")]).withColumn("subscription_id", F.col("position") + last)
    defaults = {
        "id": F.col("subscription_id"), "status": F.lit("expired"), "is_trial": F.lit(False), "traffic_used_gb": F.lit(0.0),
        "purchased_traffic_gb": F.lit(0), "autopay_enabled": F.lit(False), "autopay_days_before": F.lit(3), "is_daily_paused": F.lit(False),
        "connected_squads": F.array().cast("array<string>"), "created_at": F.col("start_date"), "updated_at": lit_ts(as_of),
    }
    rows = placed.join(src.select(F.col("id").alias("legacy_id"), "panel_uuid"), F.col("id") == F.col("legacy_id"))
    own = set(rows.columns)
    value = lambda f: defaults[f.name] if f.name in defaults else F.col(f.name) if f.name in own else F.lit(None)
    added = rows.select(*(value(f).cast(f.dataType).alias(f.name) for f in subs.schema))
    inserted = placed.select(F.col("id").alias("legacy_id"), "subscription_id")
    mapped = outcomes.filter("outcome = 'mapped'").select(F.col("id").alias("legacy_id"), F.col("target_id").alias("subscription_id"))
    repeated = outcomes.filter("outcome = 'repeated'").select("id", F.col("target_id").alias("legacy_id")).join(inserted, "legacy_id")
    id_map = inserted.unionByName(mapped).unionByName(repeated.select(F.col("id").alias("legacy_id"), "subscription_id"))
    return {"subscriptions": subs.unionByName(added), "id_map": id_map}


IMPORT_LEGACY_SUBSCRIPTIONS_SQL = """
WITH r AS (
  SELECT l.*, COALESCE(l.created_at, l.updated_at) AS since,
    (SELECT MIN(a.id) FROM accounts a WHERE a.telegram_id = l.owner_telegram_id) AS owner,
    (SELECT MIN(s.id) FROM subscriptions s WHERE s.panel_uuid = l.panel_uuid AND l.panel_uuid <> '') AS held,
    (SELECT MIN(t.id) FROM tariffs t WHERE lower(trim(t.name)) = lower(trim(l.tariff_name))) AS tariff
  FROM legacy_subscriptions l
), f AS (
  SELECT *, CASE WHEN panel_uuid <> '' AND owner IS NOT NULL AND held IS NULL THEN
    FIRST_VALUE(id) OVER (PARTITION BY panel_uuid, owner IS NOT NULL AND held IS NULL ORDER BY since NULLS LAST, id) END AS first FROM r
), o AS (
  SELECT *, CASE WHEN owner IS NULL THEN 'no_owner' WHEN held IS NOT NULL THEN 'mapped' WHEN first <> id THEN 'repeated' ELSE 'inserted' END AS outcome,
    COALESCE(since, TIMESTAMPTZ '2026-07-01 00:00:00+00') AS start FROM f
), i AS (SELECT o.id, owner, tariff, COALESCE(t.traffic_limit_gb, 0) AS gb, COALESCE(t.device_limit, 1) AS devices, start,
  GREATEST(start, LEAST(COALESCE(updated_at, created_at, TIMESTAMPTZ '2026-06-30 00:00:00+00'), TIMESTAMPTZ '2026-06-30 23:59:59+00')) AS finish
  FROM o LEFT JOIN tariffs t ON t.id = o.tariff WHERE outcome = 'inserted')
SELECT o.id, o.outcome, CASE o.outcome WHEN 'mapped' THEN held WHEN 'repeated' THEN first END AS target_id, i.owner AS user_id, i.tariff AS tariff_id,
  i.gb AS traffic_limit_gb, i.devices AS device_limit, i.start AS start_date, i.finish AS end_date
FROM o LEFT JOIN i ON i.id = o.id
"""

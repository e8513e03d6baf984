"""Bulk table rewrites: repair, extension, server migration, retention, erasure,
daily billing, entitlement expiry and account merging.

Each job returns its per-row report and the next snapshot of every table it
changes; the caller writes the snapshots (see `tallyline.sources.storage`).
Nothing is updated in place, so a failed run leaves the previous snapshot
intact and a re-run starts from the same input.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline import settings
from tallyline.functions.exprs import discount, floor_div, lit_ts
from tallyline.functions.ranking import global_position, rank_within
from tallyline.operators.lifecycle import running_daily, with_tariff_daily

DAY = dt.timedelta(days=1)
WEBHOOK_GUARD = dt.timedelta(seconds=60)
EXPIRY_BUFFER = dt.timedelta(minutes=5)


def recently_stamped(as_of: dt.datetime, col: str = "last_webhook_update_at") -> Column:
    """Stamped by a control-plane event within the guard window before `as_of`, or after it."""
    return F.coalesce(F.col(col) > lit_ts(as_of - WEBHOOK_GUARD), F.lit(False))


REPAIR_RULES = ("expired", "traffic_limit", "traffic_used", "device_limit", "squads")


def repair_subscriptions(subs: DataFrame, tariffs: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Nightly repair. Returns (changed rows with their fix count, next snapshot).

    Active rows that ended at least five minutes ago expire, unless a
    control-plane event stamped them within the last minute or they run on an
    unpaused daily tariff. Negative limits and usage become 0, a device limit
    under 1 becomes 1, and missing server lists become empty.
    """
    t = with_tariff_daily(subs, tariffs)
    expire = (
        (F.col("status") == "active") & (F.col("end_date") <= lit_ts(as_of - EXPIRY_BUFFER))
        & ~recently_stamped(as_of) & ~running_daily()
    )
    fixes = {
        "expired": expire,
        "traffic_limit": F.col("traffic_limit_gb") < 0,
        "traffic_used": F.coalesce(F.col("traffic_used_gb") < 0, F.lit(False)),
        "device_limit": F.col("device_limit") < 1,
        "squads": F.col("connected_squads").isNull(),
    }
    flagged = t.select("*", *[c.alias(f"fix_{n}") for n, c in fixes.items()])
    repaired = flagged.withColumns({
        "status": F.when(F.col("fix_expired"), F.lit("expired")).otherwise(F.col("status")),
        "traffic_limit_gb": F.when(F.col("fix_traffic_limit"), F.lit(0)).otherwise(F.col("traffic_limit_gb")),
        "traffic_used_gb": F.when(F.col("fix_traffic_used"), F.lit(0.0)).otherwise(F.col("traffic_used_gb")),
        "device_limit": F.when(F.col("fix_device_limit"), F.lit(1)).otherwise(F.col("device_limit")),
        "connected_squads": F.coalesce(F.col("connected_squads"), F.array().cast("array<string>")),
        "fixes": sum((F.col(f"fix_{n}").cast("int") for n in REPAIR_RULES), F.lit(0)).cast("int"),
    })
    report = repaired.filter(F.col("fixes") > 0).select(
        "id", "status", "traffic_limit_gb", "traffic_used_gb", "device_limit", "connected_squads", "fixes",
        *[f"fix_{n}" for n in REPAIR_RULES],
    )
    return report, repaired.select(*subs.columns)


def repair_counts(report: DataFrame) -> DataFrame:
    """Rows changed per repair rule."""
    return report.agg(*[F.count_if(f"fix_{n}").alias(n) for n in REPAIR_RULES]).select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("rows")) for n in REPAIR_RULES]))
    )


REPAIR_SUBSCRIPTIONS_SQL = """
WITH t AS (
  SELECT s.*, COALESCE(tr.is_daily, false) AND NOT s.is_daily_paused AS running_daily FROM subscriptions s
  LEFT JOIN tariffs tr ON tr.id = s.tariff_id
), f AS (
  SELECT *,
    status = 'active' AND end_date <= TIMESTAMPTZ '2026-06-30 23:55:00+00'
      AND NOT COALESCE(last_webhook_update_at > TIMESTAMPTZ '2026-06-30 23:59:00+00', false)
      AND NOT running_daily AS f1,
    traffic_limit_gb < 0 AS f2, COALESCE(traffic_used_gb < 0, false) AS f3, device_limit < 1 AS f4, connected_squads IS NULL AS f5
  FROM t
)
SELECT id, CASE WHEN f1 THEN 'expired' ELSE status END AS status,
  CAST(CASE WHEN f2 THEN 0 ELSE traffic_limit_gb END AS INTEGER) AS traffic_limit_gb,
  CASE WHEN f3 THEN 0.0 ELSE traffic_used_gb END AS traffic_used_gb,
  CAST(CASE WHEN f4 THEN 1 ELSE device_limit END AS INTEGER) AS device_limit,
  COALESCE(connected_squads, []::VARCHAR[]) AS connected_squads,
  CAST(f1::INT + f2::INT + f3::INT + f4::INT + f5::INT AS INTEGER) AS fixes
FROM f WHERE f1 OR f2 OR f3 OR f4 OR f5
"""


LAPSED_STATUSES = ("expired", "disabled", "limited", "trial")


def extend_subscriptions(subs: DataFrame, grants: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Apply day grants (subscription id, days). Returns (report, next snapshot).

    Positive days extend from the later of the current end and `as_of` and
    reactivate lapsed rows; negative days shorten the current end.
    """
    g = grants.groupBy(F.col("id")).agg(F.sum("days").alias("days"))
    t = subs.join(g, "id", "left")
    start = F.when(F.col("days") > 0, F.greatest(F.col("end_date"), lit_ts(as_of))).otherwise(F.col("end_date"))
    new_end = F.timestamp_add("DAY", F.col("days"), start)
    granted = F.col("days").isNotNull()
    reactivate = granted & (F.col("days") > 0) & F.col("status").isin(*LAPSED_STATUSES)
    nxt = t.withColumns({
        "old_end_date": F.col("end_date"),
        "end_date": F.when(granted, new_end).otherwise(F.col("end_date")),
        "status": F.when(reactivate, F.lit("active")).otherwise(F.col("status")),
    })
    report = nxt.filter(granted).select(
        "id", "old_end_date", F.col("end_date").alias("new_end_date"), F.col("status").alias("new_status")
    )
    return report, nxt.select(*subs.columns)


def goodwill_grants(subs: DataFrame, accounts: DataFrame, days: int) -> DataFrame:
    """A grant of `days` for every subscription of an active account."""
    active = accounts.filter(F.col("status") == "active").select(F.col("id").alias("user_id"))
    return subs.join(active, "user_id", "left_semi").select("id", F.lit(days).alias("days"))


EXTEND_SUBSCRIPTIONS_SQL = """
SELECT s.id, s.end_date AS old_end_date,
  GREATEST(s.end_date, TIMESTAMPTZ '2026-07-01 00:00:00+00') + INTERVAL 7 DAY AS new_end_date,
  CASE WHEN s.status IN ('expired','disabled','limited','trial') THEN 'active' ELSE s.status END AS new_status
FROM subscriptions s JOIN accounts a ON a.id = s.user_id AND a.status = 'active'
"""


def migrate_server(subs: DataFrame, source: Column, target: Column) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Move live subscriptions from server group `source` to `target` without
    duplicates. Returns (changed rows, next snapshot, moved counts per group)."""
    on_source = F.col("status").isin(*settings.LIVE_STATUSES) & F.coalesce(
        F.array_contains("connected_squads", source), F.lit(False)
    )
    kept = F.array_remove("connected_squads", source)
    moved = F.when(F.array_contains(kept, target), kept).otherwise(F.concat(kept, F.array(target)))
    nxt = subs.withColumns({
        "_moved": on_source,
        "connected_squads": F.when(on_source, moved).otherwise(F.col("connected_squads")),
    })
    report = nxt.filter("_moved").select("id", "connected_squads")
    counts = nxt.filter("_moved").agg(F.count(F.lit(1)).alias("n")).select(
        F.inline(F.array(
            F.struct(source.alias("squad_uuid"), (-F.col("n")).alias("change")),
            F.struct(target.alias("squad_uuid"), F.col("n").alias("change")),
        ))
    )
    return report, nxt.drop("_moved"), counts


MIGRATE_SERVER_SQL = """
WITH st AS (
  SELECT (SELECT allowed_squads[1] FROM tariffs WHERE id = 1) AS src,
         (SELECT allowed_squads[len(allowed_squads)] FROM tariffs WHERE id = 8) AS dst
), m AS (
  SELECT s.id, list_filter(s.connected_squads, lambda x: x <> st.src) AS kept, st.dst FROM subscriptions s, st
  WHERE s.status IN ('active','trial') AND list_contains(s.connected_squads, st.src)
)
SELECT id, CASE WHEN list_contains(kept, dst) THEN kept ELSE list_append(kept, dst) END AS connected_squads FROM m
"""


def apply_retention(
    events: DataFrame, subs: DataFrame, accounts: DataFrame, as_of: dt.datetime, days: int = 30
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Drop control-plane events older than `days` (0 drops all) and ended trials
    of accounts that never paid. Returns (per-table counts, next snapshots)."""
    old = F.lit(True) if days == 0 else F.col("occurred_at") < lit_ts(as_of - days * DAY)
    never_paid = accounts.filter(~F.col("has_had_paid_subscription")).select(F.col("id").alias("user_id"))
    ended_trial = subs.filter(F.col("is_trial") & (F.col("end_date") <= lit_ts(as_of)))
    dropped_subs = ended_trial.join(never_paid, "user_id", "left_semi").select("id")
    kept_events = events.filter(~old)
    kept_subs = subs.join(dropped_subs, "id", "left_anti")

    def counts(name: str, before: DataFrame, after_filter: Column) -> DataFrame:
        return before.agg(
            F.count_if(after_filter).alias("rows_removed"), F.count_if(~after_filter).alias("rows_kept")
        ).select(F.lit(name).alias("table_name"), "rows_removed", "rows_kept")

    flagged_subs = subs.join(dropped_subs.withColumn("_drop", F.lit(True)), "id", "left")
    report = counts("panel_events", events, old).unionByName(
        counts("subscriptions", flagged_subs, F.coalesce(F.col("_drop"), F.lit(False)))
    )
    return report, {"panel_events": kept_events, "subscriptions": kept_subs}


APPLY_RETENTION_SQL = """
SELECT 'panel_events' AS table_name, COUNT(*) FILTER (WHERE occurred_at < TIMESTAMPTZ '2026-06-01 00:00:00+00') AS rows_removed,
  COUNT(*) FILTER (WHERE NOT (occurred_at < TIMESTAMPTZ '2026-06-01 00:00:00+00')) AS rows_kept FROM panel_events
UNION ALL
SELECT 'subscriptions', COUNT(*) FILTER (WHERE d), COUNT(*) FILTER (WHERE NOT d) FROM (
  SELECT s.is_trial AND s.end_date <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
    AND s.user_id IN (SELECT id FROM accounts WHERE NOT has_had_paid_subscription) AS d FROM subscriptions s
)
"""


def erase_users(tables: dict[str, DataFrame], erased: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Remove the `erased` accounts (one `id` column) and every row referring to
    them; their invitees lose the referrer link. Returns (counts, next snapshots).

    `tables` holds accounts, subscriptions, ledger, campaign_signups and
    referral_earnings.
    """
    ids = erased.select(F.col("id").alias("_eid")).distinct().withColumn("_erased", F.lit(True))

    def flag(df: DataFrame, col: str, name: str) -> DataFrame:
        j = ids.withColumnRenamed("_eid", col).withColumnRenamed("_erased", name)
        return df.join(j, col, "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))

    acc = flag(tables["accounts"], "id", "_gone")
    acc = flag(acc, "referred_by_id", "_ref_gone")
    next_accounts = acc.filter(~F.col("_gone")).withColumn(
        "referred_by_id", F.when(F.col("_ref_gone"), F.lit(None).cast("long")).otherwise(F.col("referred_by_id"))
    )
    parts = [acc.agg(F.count_if("_gone").alias("n")).select(F.lit("accounts").alias("table_name"), F.col("n"))]
    nxt = {"accounts": next_accounts.select(*tables["accounts"].columns)}
    for name in ("subscriptions", "ledger", "campaign_signups"):
        f = flag(tables[name], "user_id", "_gone")
        parts.append(f.agg(F.count_if("_gone").alias("n")).select(F.lit(name).alias("table_name"), "n"))
        nxt[name] = f.filter(~F.col("_gone")).select(*tables[name].columns)
    e = flag(flag(tables["referral_earnings"], "user_id", "_g1"), "referral_id", "_g2")
    gone = F.col("_g1") | F.col("_g2")
    parts.append(e.agg(F.count_if(gone).alias("n")).select(F.lit("referral_earnings").alias("table_name"), "n"))
    nxt["referral_earnings"] = e.filter(~gone).select(*tables["referral_earnings"].columns)
    parts.append(
        acc.agg(F.count_if(~F.col("_gone") & F.col("_ref_gone")).alias("n")).select(
            F.lit("invitees_unlinked").alias("table_name"), "n"
        )
    )
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumnRenamed("n", "rows_removed"), nxt


ERASE_USERS_SQL = """
WITH e AS (SELECT id FROM accounts WHERE status = 'deleted')
SELECT 'accounts' AS table_name, COUNT(*) AS rows_removed FROM accounts WHERE id IN (SELECT id FROM e)
UNION ALL SELECT 'subscriptions', COUNT(*) FROM subscriptions WHERE user_id IN (SELECT id FROM e)
UNION ALL SELECT 'ledger', COUNT(*) FROM ledger WHERE user_id IN (SELECT id FROM e)
UNION ALL SELECT 'campaign_signups', COUNT(*) FROM campaign_signups WHERE user_id IN (SELECT id FROM e)
UNION ALL SELECT 'referral_earnings', COUNT(*) FROM referral_earnings WHERE user_id IN (SELECT id FROM e) OR referral_id IN (SELECT id FROM e)
UNION ALL SELECT 'invitees_unlinked', COUNT(*) FROM accounts WHERE id NOT IN (SELECT id FROM e) AND referred_by_id IN (SELECT id FROM e)
"""


def _charge_in_turn(rows: DataFrame) -> DataFrame:
    """(id, charged) for wallets whose due subscriptions differ in price.

    Each is charged, in order of id, if what is left covers its price. Tasks go
    through their wallets row by row and remember one balance, so a wallet may
    have any number of subscriptions.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        owner, left = None, 0
        for batch in batches:
            charged = []
            for user, balance, price in zip(batch["user_id"], batch["balance"], batch["price"], strict=True):
                if user != owner:
                    owner, left = user, balance
                charged.append(left >= price)
                left -= price if charged[-1] else 0
            yield pd.DataFrame({"id": batch["id"], "charged": charged})

    ordered = rows.select("user_id", "id", "balance", "price").repartition("user_id").sortWithinPartitions("user_id", "id")
    return ordered.mapInPandas(run, "id long, charged boolean")


def daily_billing_run(
    subs: DataFrame, tariffs: DataFrame, accounts: DataFrame, groups: DataFrame, as_of: dt.datetime
) -> DataFrame:
    """Charge every due daily-tariff subscription one day's discounted price.

    Due: active, unpaused, on a daily tariff, not charged in the last 24 hours.
    The price is the daily price less the one-day period discount of the
    account's own group. Per wallet, due subscriptions are visited by id and charged while
    the remaining balance covers the price; the rest are suspended. Returns
    the per-subscription report; `billing_outputs` derives the ledger rows,
    balances and next subscriptions from it.

    When all of a wallet's due subscriptions cost the same (one daily tariff,
    one group: the usual case, and the case of a reseller wallet holding a
    large share of them), the first `floor(balance / price)` by id are charged;
    each subscription's rank in its wallet comes from a range-partitioned
    global sort, so even a wallet with a large share of all subscriptions is
    ranked across many tasks. Only mixed-price wallets are charged row by row.
    """
    daily = tariffs.filter(F.col("is_daily")).select(F.col("id").alias("tariff_id"), "daily_price_kopeks")
    due = subs.filter(
        (F.col("status") == "active") & ~F.col("is_daily_paused")
        & (F.col("last_daily_charge_at").isNull() | (F.col("last_daily_charge_at") <= lit_ts(as_of - DAY)))
    ).join(daily, "tariff_id")
    wallet = accounts.select(F.col("id").alias("user_id"), F.col("balance_kopeks").alias("balance"))
    one_day = groups.select(F.col("id").alias("promo_group_id"), F.try_element_at("period_discounts", F.lit("1")).alias("p"))
    pricing = accounts.select(F.col("id").alias("user_id"), "promo_group_id").join(one_day, "promo_group_id").select("user_id", "p")
    rows = due.join(pricing, "user_id", "left").join(wallet, "user_id", "left").select(
        "id", "user_id", "end_date", F.coalesce("balance", F.lit(0)).alias("balance"),
        discount(F.col("daily_price_kopeks"), F.coalesce("p", F.lit(0))).alias("price"),
    )
    prices = rows.groupBy("user_id").agg(F.count_distinct("price").alias("n_prices"))
    rows = rows.join(prices, "user_id")
    single = rank_within(rows.filter(F.col("n_prices") == 1), ["user_id"], [F.col("id").asc()], "rank")
    affordable = F.when(F.col("price") <= 0, F.when(F.col("balance") >= 0, F.lit(2 ** 62)).otherwise(F.lit(0))).otherwise(
        F.greatest(F.lit(0), floor_div(F.col("balance"), F.col("price")))
    )
    single_done = single.withColumn("charged", F.col("rank") <= affordable).select("id", "charged")
    mixed_done = _charge_in_turn(rows.filter(F.col("n_prices") > 1))
    decided = rows.join(single_done.unionByName(mixed_done), "id")
    charge = F.when(F.col("charged"), F.col("price")).otherwise(F.lit(0)).cast("long")
    spent = decided.groupBy("user_id").agg(F.sum(charge).alias("spent"))
    report = decided.join(spent, "user_id").select(
        "id", "user_id",
        F.when(F.col("charged"), "charged").otherwise("suspended").alias("action"),
        charge.alias("charge_kopeks"),
        F.when(F.col("charged"), F.greatest(F.col("end_date"), lit_ts(as_of + DAY))).otherwise(F.col("end_date")).alias(
            "new_end_date"
        ),
        F.when(F.col("charged"), "active").otherwise("disabled").alias("new_status"),
        (F.col("balance") - F.col("spent")).alias("balance_after"),
    )
    return report


def billing_outputs(report: DataFrame, subs: DataFrame, ledger: DataFrame, as_of: dt.datetime) -> dict[str, DataFrame]:
    """Rows to append to the ledger, new balances and the next subscriptions snapshot from a billing report.

    The ledger rows have the ledger's columns and unused ids; the external id
    names the subscription and the day.
    """
    last = ledger.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    charged = global_position(report.filter(F.col("action") == "charged"), [F.col("id")])
    ledger_rows = charged.select(
        (F.col("position") + last).alias("id"), "user_id", F.lit(settings.SUBPAY).alias("type"), (-F.col("charge_kopeks")).alias("amount_kopeks"),
        F.lit("Daily charge").alias("description"), F.lit("balance").alias("payment_method"),
        F.concat(F.lit("daily:"), F.col("id").cast("string"), F.lit(f":{as_of:%Y-%m-%d}")).alias("external_id"),
        F.lit(True).alias("is_completed"), lit_ts(as_of).alias("created_at"), lit_ts(as_of).alias("completed_at"),
    ).select(*ledger.columns)
    balances = report.groupBy("user_id").agg(F.first("balance_after").alias("balance_kopeks"))
    changes = report.select("id", "new_end_date", "new_status", F.col("action"))
    next_subs = subs.join(changes, "id", "left").withColumns({
        "end_date": F.coalesce("new_end_date", "end_date"),
        "status": F.coalesce("new_status", "status"),
        "last_daily_charge_at": F.when(F.col("action") == "charged", lit_ts(as_of)).otherwise(F.col("last_daily_charge_at")),
    }).select(*subs.columns)
    return {"ledger_rows": ledger_rows, "balances": balances, "subscriptions": next_subs}


DAILY_BILLING_RUN_SQL = """
WITH RECURSIVE due AS (
  SELECT s.id, s.user_id, s.end_date, COALESCE(a.balance_kopeks, 0) AS balance,
    t.daily_price_kopeks - FLOOR(t.daily_price_kopeks * LEAST(GREATEST(COALESCE(g.period_discounts['1'], 0), 0), 100) / 100) AS price
  FROM subscriptions s JOIN tariffs t ON t.id = s.tariff_id AND t.is_daily
  LEFT JOIN accounts a ON a.id = s.user_id
  LEFT JOIN promo_groups g ON g.id = a.promo_group_id
  WHERE s.status = 'active' AND NOT s.is_daily_paused
    AND (s.last_daily_charge_at IS NULL OR s.last_daily_charge_at <= TIMESTAMPTZ '2026-06-30 00:00:00+00')
), seq AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY id) AS rn FROM due),
walk(user_id, rn, id, left_after, charged) AS (
  SELECT user_id, rn, id, CASE WHEN balance >= price THEN balance - price ELSE balance END, balance >= price FROM seq WHERE rn = 1
  UNION ALL
  SELECT s.user_id, s.rn, s.id, CASE WHEN w.left_after >= s.price THEN w.left_after - s.price ELSE w.left_after END, w.left_after >= s.price
  FROM walk w JOIN seq s ON s.user_id = w.user_id AND s.rn = w.rn + 1
), fin AS (SELECT user_id, arg_max(left_after, rn) AS bal FROM walk GROUP BY user_id)
SELECT seq.id, seq.user_id, CASE WHEN w.charged THEN 'charged' ELSE 'suspended' END AS action,
  CAST(CASE WHEN w.charged THEN seq.price ELSE 0 END AS BIGINT) AS charge_kopeks,
  CASE WHEN w.charged THEN GREATEST(seq.end_date, TIMESTAMPTZ '2026-07-02 00:00:00+00') ELSE seq.end_date END AS new_end_date,
  CASE WHEN w.charged THEN 'active' ELSE 'disabled' END AS new_status,
  CAST(fin.bal AS BIGINT) AS balance_after
FROM seq JOIN walk w ON w.id = seq.id JOIN fin ON fin.user_id = seq.user_id
"""


def expire_entitlements(
    subs: DataFrame, accounts: DataFrame, as_of: dt.datetime, packs: DataFrame | None = None, offers: DataFrame | None = None
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Expire lapsed traffic packs, discount offers and personal discounts.

    Packs (subscription_id, traffic_gb, expires_at) that lapsed by `as_of`
    come off the traffic limit (at most the purchased total, never below the
    base); the next reset is the earliest remaining expiry. Personal offers
    whose expiry passed are reset to 0. Returns (change list, next snapshots).
    The next snapshots hold the packs that remain, so that a later run doesn't
    take the lapsed ones off again.
    The change list has `kind` 'traffic_pack' (subscription id, GB removed,
    next reset), 'personal_discount' (account id, percent removed) or
    'discount_offer' (offer id, its percent). `offers` (id, state, amount,
    expires_at) that are still active after they lapsed become inactive.
    """
    if packs is not None:
        lapsed = F.col("expires_at") <= lit_ts(as_of)
        per = packs.groupBy(F.col("subscription_id").alias("id")).agg(
            F.sum(F.when(lapsed, F.col("traffic_gb")).otherwise(0)).alias("lapsed_gb"),
            F.min(F.when(~lapsed, F.col("expires_at"))).alias("next_reset"),
        )
        t = subs.join(per, "id", "left")
        removed = F.least(F.coalesce("lapsed_gb", F.lit(0)), F.col("purchased_traffic_gb")).cast("int")
        t = t.withColumn("_removed", removed)
        next_subs = t.withColumns({
            "traffic_limit_gb": F.greatest(F.lit(0), F.col("traffic_limit_gb") - F.col("_removed")).cast("int"),
            "purchased_traffic_gb": (F.col("purchased_traffic_gb") - F.col("_removed")).cast("int"),
        })
        sub_changes = next_subs.filter(F.col("_removed") > 0).select(
            F.lit("traffic_pack").alias("kind"), F.col("id").alias("target_id"),
            F.col("_removed").cast("long").alias("amount"), F.col("next_reset"),
        )
        next_subs = next_subs.select(*subs.columns)
        remaining = {"traffic_packs": packs.filter(~F.coalesce(lapsed, F.lit(False)))}
    else:
        remaining = {}
        next_subs = subs
        sub_changes = None
    lapsed_offer = (F.col("promo_offer_discount_percent") > 0) & F.coalesce(
        F.col("promo_offer_discount_expires_at") <= lit_ts(as_of), F.lit(False)
    )
    acc_changes = accounts.filter(lapsed_offer).select(
        F.lit("personal_discount").alias("kind"), F.col("id").alias("target_id"),
        F.col("promo_offer_discount_percent").cast("long").alias("amount"), F.lit(None).cast("timestamp").alias("next_reset"),
    )
    next_accounts = accounts.withColumns({
        "promo_offer_discount_percent": F.when(lapsed_offer, F.lit(0)).otherwise(F.col("promo_offer_discount_percent")),
        "promo_offer_discount_expires_at": F.when(lapsed_offer, F.lit(None).cast("timestamp")).otherwise(
            F.col("promo_offer_discount_expires_at")
        ),
    })
    changes = acc_changes if sub_changes is None else sub_changes.unionByName(acc_changes)
    nxt = {"subscriptions": next_subs, "accounts": next_accounts} | remaining
    if offers is not None:
        stale = (F.col("state") == "active") & F.coalesce(F.col("expires_at") <= lit_ts(as_of), F.lit(False))
        changes = changes.unionByName(offers.filter(stale).select(
            F.lit("discount_offer").alias("kind"), F.col("id").alias("target_id"), F.col("amount").cast("long").alias("amount"),
            F.lit(None).cast("timestamp").alias("next_reset"),
        ))
        nxt["discount_offers"] = offers.withColumn("state", F.when(stale, "inactive").otherwise(F.col("state")))
    return changes, nxt


# Partner status ranks: a merge keeps the stronger status of the two accounts.
PARTNER_RANK = {"approved": 3, "pending": 2, "rejected": 1, "none": 0}
# What tells an account from all others.
IDENTITIES = ("telegram_id", "email", "panel_uuid")


def duplicate_accounts(accounts: DataFrame) -> DataFrame:
    """Pairs (primary_id, secondary_id) of accounts sharing a case-folded
    username (padding and a leading '@' ignored); the oldest id is primary."""
    key = F.lower(F.regexp_replace(F.trim(F.col("username")), r"^@", ""))
    keyed = accounts.filter(F.col("username").isNotNull() & (F.col("status") != "deleted")).select(
        "id", key.alias("k")
    ).filter(F.col("k") != "")
    primary = keyed.groupBy("k").agg(F.min("id").alias("primary_id"))
    return keyed.join(primary, "k").filter(F.col("id") != F.col("primary_id")).select(
        "primary_id", F.col("id").alias("secondary_id")
    )


def merge_accounts(tables: dict[str, DataFrame], pairs: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Fold secondary accounts into primaries.

    `pairs` (primary_id, secondary_id) must map every secondary to a final
    primary (no chains; `duplicate_accounts` produces such pairs). An identity
    that the primary lacks moves to it from the secondary with the lowest id
    that has one, so that no two accounts share it. Balances add, flags OR, the stronger
    partner status wins. Child rows are rekeyed to the primary; a campaign
    sign-up that would repeat the primary's keeps the primary's row; links and
    earnings that would become self-referrals are dropped. On a tariff clash
    of live subscriptions the later end wins and the other expires. Rows of
    accounts outside `pairs` stay as they are, but for links to a secondary. The
    secondary is marked deleted. Returns (per-pair report, next snapshots).
    """
    acc = tables["accounts"]
    idmap = pairs.select(F.col("secondary_id").alias("_old"), F.col("primary_id").alias("_new"))

    def rekey(df: DataFrame, col: str) -> DataFrame:
        j = idmap.withColumnRenamed("_old", col)
        return df.join(j, col, "left").withColumn(col, F.coalesce(F.col("_new"), F.col(col))).drop("_new")

    sec = acc.join(pairs.select(F.col("secondary_id").alias("id"), "primary_id"), "id")
    rank = F.lit(0)
    for name, r in PARTNER_RANK.items():
        rank = F.when(F.col("partner_status") == name, F.lit(r)).otherwise(rank)
    folded = sec.groupBy("primary_id").agg(
        F.sum("balance_kopeks").alias("s_balance"),
        F.bool_or("has_had_paid_subscription").alias("s_paid"),
        F.bool_or("has_made_first_topup").alias("s_topup"),
        F.max(F.struct(rank.alias("r"), F.col("partner_status"))).getField("partner_status").alias("s_partner"),
        *(F.min(F.when(F.col(c).isNotNull(), F.struct("id", c))).alias(f"s_{c}") for c in IDENTITIES),
        F.count(F.lit(1)).alias("merged"),
    ).withColumnRenamed("primary_id", "id")
    p_rank = rank
    merged = acc.join(folded, "id", "left")
    s_rank = F.lit(0)
    for name, r in PARTNER_RANK.items():
        s_rank = F.when(F.col("s_partner") == name, F.lit(r)).otherwise(s_rank)
    is_primary = F.col("merged").isNotNull()
    givers = merged.filter(is_primary).select(
        F.col("id").alias("primary_id"), *(F.when(F.col(c).isNull(), F.col(f"s_{c}.id")).alias(f"_from_{c}") for c in IDENTITIES)
    )
    merged = merged.withColumns({
        "balance_kopeks": F.col("balance_kopeks") + F.coalesce("s_balance", F.lit(0)),
        "has_had_paid_subscription": F.col("has_had_paid_subscription") | F.coalesce("s_paid", F.lit(False)),
        "has_made_first_topup": F.col("has_made_first_topup") | F.coalesce("s_topup", F.lit(False)),
        "partner_status": F.when(is_primary & (s_rank > p_rank), F.col("s_partner")).otherwise(F.col("partner_status")),
        **{c: F.coalesce(c, f"s_{c}.{c}") for c in IDENTITIES},
    })
    secondary_ids = pairs.join(givers, "primary_id").select(
        F.col("secondary_id").alias("id"), F.lit(True).alias("_sec"), *((F.col("secondary_id") == F.col(f"_from_{c}")).alias(f"_gave_{c}") for c in IDENTITIES)
    )
    merged = merged.join(secondary_ids, "id", "left").withColumns({
        "status": F.when(F.col("_sec"), F.lit("deleted")).otherwise(F.col("status")),
        "balance_kopeks": F.when(F.col("_sec"), F.lit(0)).otherwise(F.col("balance_kopeks")),
        **{c: F.when(~F.coalesce(f"_gave_{c}", F.lit(False)), F.col(c)) for c in IDENTITIES},
    })
    merged = rekey(merged.withColumn("_referrer", F.col("referred_by_id")), "referred_by_id").withColumn(
        "referred_by_id",
        F.when((F.col("referred_by_id") == F.col("id")) & (F.col("_referrer") != F.col("id")), F.lit(None)).otherwise(
            F.col("referred_by_id")
        ),
    )
    next_accounts = merged.select(*acc.columns)

    subs = rekey(tables["subscriptions"], "user_id")
    live = F.col("status").isin(*settings.LIVE_STATUSES) & (F.col("end_date") > lit_ts(as_of))
    primaries = pairs.select(F.col("primary_id").alias("user_id")).distinct()
    clashing = subs.filter(live & F.col("tariff_id").isNotNull()).join(primaries, "user_id", "left_semi")
    best = clashing.groupBy("user_id", "tariff_id").agg(
        F.max(F.struct("end_date", "id")).getField("id").alias("_keep")
    )
    subs = subs.join(best, ["user_id", "tariff_id"], "left").withColumn(
        "status",
        F.when(live & F.col("_keep").isNotNull() & (F.col("id") != F.col("_keep")), F.lit("expired")).otherwise(
            F.col("status")
        ),
    ).select(*tables["subscriptions"].columns)
    ledger = rekey(tables["ledger"], "user_id")
    moved = tables["campaign_signups"].join(
        idmap.withColumnRenamed("_old", "user_id"), "user_id", "left"
    ).withColumn("_moved", F.col("_new").isNotNull()).drop("_new")
    signups = rekey(moved, "user_id")
    first_of_primary = Window.partitionBy("campaign_id", "user_id").orderBy("_moved", "created_at", "id")
    signups = signups.withColumn("_rn", F.row_number().over(first_of_primary)).filter((F.col("_rn") == 1) | ~F.col("_moved")).select(
        *tables["campaign_signups"].columns
    )
    earned = tables["referral_earnings"].withColumn("_own", F.col("user_id") == F.col("referral_id"))
    earnings = rekey(rekey(earned, "user_id"), "referral_id").filter(
        F.col("_own") | (F.col("user_id") != F.col("referral_id"))
    ).select(*tables["referral_earnings"].columns)
    report = pairs.join(
        next_accounts.select(F.col("id").alias("primary_id"), F.col("balance_kopeks").alias("primary_balance")), "primary_id"
    )
    return report, {
        "accounts": next_accounts, "subscriptions": subs, "ledger": ledger,
        "campaign_signups": signups, "referral_earnings": earnings,
    }


SUBSCRIPTION_ACTIONS = ("cancel", "activate", "change_tariff", "add_traffic", "set_devices", "delete")
ACCOUNT_ACTIONS = ("add_balance", "assign_group", "grant")
GRANT_DAYS = 30


def apply_adjustments(
    subs: DataFrame,
    accounts: DataFrame,
    tariffs: DataFrame,
    groups: DataFrame,
    actions: DataFrame,
    as_of: dt.datetime,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Apply a table of admin actions with a per-row outcome that doubles as a dry run.

    `actions` holds (action_id, action, target_id, value). Subscription
    actions: cancel (ends now), activate (30 more days from now if ended),
    change_tariff (value: tariff id; takes its traffic and device limits and
    servers, clears purchased traffic), add_traffic (value: GB; not on
    unlimited), set_devices (value: devices, at least 1), delete. Account
    actions: add_balance (value: kopeks), assign_group (value: group id), grant
    (value: tariff id; a new 30-day subscription). One action per target: the
    lowest action_id wins and the rest are skipped. Returns (outcomes, next
    snapshots of subscriptions and accounts); writing the snapshots is the
    caller's choice, so the outcomes alone are the dry run.
    """
    first = Window.partitionBy(F.col("action").isin(*ACCOUNT_ACTIONS), "target_id").orderBy("action_id")
    ranked = actions.withColumn("_rn", F.row_number().over(first))
    dup = ranked.filter(F.col("_rn") > 1).select(
        "action_id", "action", "target_id", F.lit("skipped").alias("outcome"), F.lit("another action on this target").alias("reason")
    )
    acts = ranked.filter(F.col("_rn") == 1).drop("_rn")
    unknown = acts.filter(~F.col("action").isin(*SUBSCRIPTION_ACTIONS, *ACCOUNT_ACTIONS)).select(
        "action_id", "action", "target_id", F.lit("skipped").alias("outcome"), F.lit("unknown action").alias("reason")
    )
    t = tariffs.select(
        F.col("id").alias("value"), F.col("traffic_limit_gb").alias("t_traffic"), F.col("device_limit").alias("t_devices"),
        F.col("allowed_squads").alias("t_squads"), F.lit(True).alias("t_known"),
    )
    sub_acts = acts.filter(F.col("action").isin(*SUBSCRIPTION_ACTIONS)).join(t, "value", "left")
    s = subs.join(sub_acts.withColumnRenamed("target_id", "id"), "id", "left")
    ended = (F.col("end_date") <= lit_ts(as_of)) | F.col("status").isin("expired", "disabled")
    live = F.col("status").isin(*settings.LIVE_STATUSES) & (F.col("end_date") > lit_ts(as_of))
    a = F.col("action")
    reason = (
        F.when((a == "cancel") & ~live, F.lit("not live"))
        .when((a == "activate") & ~ended, F.lit("not ended"))
        .when((a == "change_tariff") & F.col("t_known").isNull(), F.lit("unknown tariff"))
        .when((a == "add_traffic") & ((F.col("traffic_limit_gb") == 0) | (F.col("value") <= 0)), F.lit("unlimited or no traffic"))
        .when((a == "set_devices") & (F.col("value") < 1), F.lit("at least one device"))
    )
    s = s.withColumn("_reason", reason).withColumn("_apply", a.isNotNull() & F.col("_reason").isNull())

    def on(name: str):
        return F.col("_apply") & (a == name)

    s = s.withColumns({
        "status": F.when(on("cancel"), F.lit("expired")).when(on("activate"), F.lit("active")).otherwise(F.col("status")),
        "end_date": F.when(on("cancel"), lit_ts(as_of)).when(on("activate"), lit_ts(as_of + GRANT_DAYS * DAY)).otherwise(
            F.col("end_date")
        ),
        "traffic_limit_gb": F.when(on("change_tariff"), F.col("t_traffic")).when(
            on("add_traffic"), F.col("traffic_limit_gb") + F.col("value").cast("int")
        ).otherwise(F.col("traffic_limit_gb")),
        "purchased_traffic_gb": F.when(on("change_tariff"), F.lit(0)).when(
            on("add_traffic"), F.col("purchased_traffic_gb") + F.col("value").cast("int")
        ).otherwise(F.col("purchased_traffic_gb")),
        "device_limit": F.when(on("change_tariff"), F.col("t_devices")).when(
            on("set_devices"), F.col("value").cast("int")
        ).otherwise(F.col("device_limit")),
        "connected_squads": F.when(on("change_tariff"), F.col("t_squads")).otherwise(F.col("connected_squads")),
        "tariff_id": F.when(on("change_tariff"), F.col("value")).otherwise(F.col("tariff_id")),
    })
    sub_out = s.filter(a.isNotNull()).select(
        "action_id", "action", F.col("id").alias("target_id"),
        F.when(F.col("_apply"), F.lit("applied")).otherwise(F.lit("skipped")).alias("outcome"), F.col("_reason").alias("reason"),
    )
    missing_subs = sub_acts.join(subs.select(F.col("id").alias("target_id")), "target_id", "left_anti").select(
        "action_id", "action", "target_id", F.lit("skipped").alias("outcome"), F.lit("no such subscription").alias("reason")
    )
    next_subs = s.filter(~on("delete")).select(*subs.columns)

    g = groups.select(F.col("id").alias("value"), F.lit(True).alias("g_known"))
    acc_acts = acts.filter(F.col("action").isin(*ACCOUNT_ACTIONS)).join(t, "value", "left").join(
        g, "value", "left"
    )
    ac = accounts.join(acc_acts.withColumnRenamed("target_id", "id"), "id", "left")
    acc_reason = (
        F.when((a == "assign_group") & F.col("g_known").isNull(), F.lit("unknown group"))
        .when((a == "grant") & F.col("t_known").isNull(), F.lit("unknown tariff"))
        .when((a == "grant") & (F.col("status") != "active"), F.lit("account not active"))
    )
    ac = ac.withColumn("_reason", acc_reason).withColumn("_apply", a.isNotNull() & F.col("_reason").isNull())
    next_accounts = ac.withColumns({
        "balance_kopeks": F.when(on("add_balance"), F.col("balance_kopeks") + F.col("value")).otherwise(F.col("balance_kopeks")),
        "promo_group_id": F.when(on("assign_group"), F.col("value")).otherwise(F.col("promo_group_id")),
    })
    acc_out = ac.filter(a.isNotNull()).select(
        "action_id", "action", F.col("id").alias("target_id"),
        F.when(F.col("_apply"), F.lit("applied")).otherwise(F.lit("skipped")).alias("outcome"), F.col("_reason").alias("reason"),
    )
    missing_acc = acc_acts.join(accounts.select(F.col("id").alias("target_id")), "target_id", "left_anti").select(
        "action_id", "action", "target_id", F.lit("skipped").alias("outcome"), F.lit("no such account").alias("reason")
    )
    granted = global_position(ac.filter(on("grant")), [F.col("action_id").asc(), F.col("id").asc()], "_nth")
    next_id = F.coalesce(subs.agg(F.max("id")).scalar(), F.lit(0))
    grants = granted.select(
        (next_id + F.col("_nth")).alias("id"), F.col("id").alias("user_id"), F.col("value").alias("tariff_id"),
        F.lit("active").alias("status"), F.lit(False).alias("is_trial"), lit_ts(as_of).alias("start_date"),
        lit_ts(as_of + GRANT_DAYS * DAY).alias("end_date"), F.col("t_traffic").alias("traffic_limit_gb"),
        F.lit(0.0).alias("traffic_used_gb"), F.lit(0).alias("purchased_traffic_gb"), F.col("t_devices").alias("device_limit"),
        F.col("t_squads").alias("connected_squads"), F.lit(False).alias("autopay_enabled"), F.lit(3).alias("autopay_days_before"),
        F.lit(False).alias("is_daily_paused"), F.lit(None).cast("timestamp").alias("last_daily_charge_at"),
        F.lit(None).cast("timestamp").alias("last_webhook_update_at"), F.lit(None).cast("string").alias("panel_uuid"),
        lit_ts(as_of).alias("created_at"), lit_ts(as_of).alias("updated_at"),
    )
    outcomes = sub_out.unionByName(missing_subs).unionByName(acc_out).unionByName(missing_acc).unionByName(dup).unionByName(unknown)
    return outcomes, {
        "subscriptions": next_subs.unionByName(grants.select(*subs.columns)),
        "accounts": next_accounts.select(*accounts.columns),
    }


EXPIRE_ENTITLEMENTS_SQL = """
SELECT 'traffic_pack' AS kind, s.id AS target_id, CAST(LEAST(COALESCE(p.lapsed, 0), s.purchased_traffic_gb) AS BIGINT) AS amount, p.next_reset
FROM subscriptions s JOIN (
  SELECT subscription_id, SUM(amount) FILTER (WHERE expires_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00') AS lapsed,
    MIN(expires_at) FILTER (WHERE expires_at > TIMESTAMPTZ '2026-07-01 00:00:00+00') AS next_reset
  FROM account_records WHERE kind = 'traffic_pack' GROUP BY 1
) p ON p.subscription_id = s.id
WHERE LEAST(COALESCE(p.lapsed, 0), s.purchased_traffic_gb) > 0
UNION ALL
SELECT 'personal_discount' AS kind, id AS target_id, CAST(promo_offer_discount_percent AS BIGINT) AS amount,
  NULL::TIMESTAMPTZ AS next_reset
FROM accounts
WHERE promo_offer_discount_percent > 0 AND promo_offer_discount_expires_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
UNION ALL
SELECT 'discount_offer', id, amount, NULL::TIMESTAMPTZ FROM account_records
WHERE kind = 'discount_offer' AND state = 'active' AND expires_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
"""


MERGE_ACCOUNTS_SQL = """
WITH k AS (
  SELECT id, balance_kopeks, lower(regexp_replace(trim(username), '^@', '')) AS k FROM accounts
  WHERE username IS NOT NULL AND status <> 'deleted'
), g AS (SELECT k, MIN(id) AS primary_id, SUM(balance_kopeks) AS total FROM k WHERE k <> '' GROUP BY k)
SELECT g.primary_id, k.id AS secondary_id,
  CAST(a.balance_kopeks + (g.total - pb.balance_kopeks) AS BIGINT) AS primary_balance
FROM k JOIN g USING (k) JOIN accounts a ON a.id = g.primary_id JOIN k pb ON pb.id = g.primary_id
WHERE k.id <> g.primary_id
"""

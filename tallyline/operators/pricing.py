"""Bulk pricing: traffic packages, renewal and switch quotes, add-ons and spend tiers.

Price tables are small by construction (a handful of packages, tariffs and
promo groups). Range lookups against them ("the next larger package", "the
highest threshold reached") are a search in a sorted array held in one row:
either a literal or a scalar subquery over the dimension. The search runs
inside generated code per subscription, with no theta join and no cross join;
the array has the size of the dimension, which is checked when it is
broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline import settings
from tallyline.functions.exprs import MICROS_PER_DAY, completed_of, discount, floor_days, floor_div, is_live, lit_ts, money

# Standard traffic packages (GB, price in kopeks) and the unlimited price.
TRAFFIC_PACKAGES = ((5, 2000), (10, 3500), (25, 7000), (50, 11000), (100, 15000), (250, 17000), (500, 19000),
                    (1000, 19500))
UNLIMITED_TRAFFIC_PRICE = 20000

# Classic (per-server) mode defaults: period prices by days, extra device price,
# and the device count included in every subscription.
CLASSIC_PERIOD_PRICES = {14: 50000, 30: 99000, 60: 189000, 90: 269000, 180: 499000, 360: 899000}
PRICE_PER_DEVICE = 5000
DEFAULT_DEVICE_LIMIT = 1

# Least amount, in kopeks, that a saved card is charged.
MIN_TOPUP = 5000


def package_price(gb: Column, packages=TRAFFIC_PACKAGES, unlimited: int = UNLIMITED_TRAFFIC_PRICE) -> Column:
    """Price of `gb` gigabytes: the exact package, else the next larger; above the
    largest, the unlimited price; 0 for no traffic."""
    table = F.array(*[F.struct(F.lit(g).alias("gb"), F.lit(p).cast("long").alias("price")) for g, p in sorted(packages)])
    fits = F.filter(table, lambda x: x["gb"] >= gb)
    found = F.when(F.size(fits) > 0, F.element_at(fits, 1)["price"]).otherwise(F.lit(unlimited).cast("long"))
    return F.when(gb <= 0, F.lit(0).cast("long")).otherwise(found)


def price_traffic(subs: DataFrame, packages=TRAFFIC_PACKAGES, unlimited: int = UNLIMITED_TRAFFIC_PRICE) -> DataFrame:
    """Traffic price per subscription: base and purchased gigabytes priced
    separately; a limit of 0 (unlimited) takes the unlimited price."""
    base = (F.col("traffic_limit_gb") - F.col("purchased_traffic_gb")).cast("int")
    price = F.when(F.col("traffic_limit_gb") == 0, F.lit(unlimited).cast("long")).otherwise(
        package_price(base, packages, unlimited) + package_price(F.col("purchased_traffic_gb"), packages, unlimited)
    )
    return subs.select("id", base.alias("base_gb"), price.alias("traffic_price"))


def _price_case(expr: str, packages=TRAFFIC_PACKAGES, unlimited=UNLIMITED_TRAFFIC_PRICE) -> str:
    arms = " ".join(f"WHEN {expr} <= {g} THEN {p}" for g, p in sorted(packages))
    return f"(CASE WHEN {expr} <= 0 THEN 0 {arms} ELSE {unlimited} END)"


PRICE_TRAFFIC_SQL = f"""
SELECT id, CAST(traffic_limit_gb - purchased_traffic_gb AS INTEGER) AS base_gb,
  CAST(CASE WHEN traffic_limit_gb = 0 THEN {UNLIMITED_TRAFFIC_PRICE}
       ELSE {_price_case('(traffic_limit_gb - purchased_traffic_gb)')} + {_price_case('purchased_traffic_gb')} END AS BIGINT) AS traffic_price
FROM subscriptions
"""


def account_pricing(accounts: DataFrame, groups: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per account: its governing promo group's discounts and its live personal offer.

    The group is the account's own `promo_group_id`, else the default group;
    the personal offer counts only while `promo_offer_discount_expires_at > as_of`.
    """
    default_id = groups.filter(F.col("is_default")).agg(F.min("id")).scalar()
    g = groups.select(
        F.col("id").alias("group_id"), "period_discounts", "server_discount_percent",
        "traffic_discount_percent", "device_discount_percent", "apply_discounts_to_addons",
    )
    offer = F.when(
        F.col("promo_offer_discount_expires_at") > lit_ts(as_of), F.col("promo_offer_discount_percent")
    ).otherwise(F.lit(0))
    acc = accounts.select(
        F.col("id").alias("user_id"),
        F.coalesce(F.col("promo_group_id"), default_id).alias("group_id"),
        offer.alias("offer_percent"),
    )
    return acc.join(g, "group_id", "left")


def quote_tariff_renewals(
    subs: DataFrame, tariffs: DataFrame, accounts: DataFrame, groups: DataFrame, as_of: dt.datetime, days: int = 30
) -> DataFrame:
    """Renewal quotes for `days` on period-priced (non-daily) tariffs.

    base: the tariff's price for `days`, else its per-day price when custom
    lengths are allowed and `days` is in range. Extra devices beyond the
    tariff's allowance cost its device price. The group's period discount
    applies to the base, its device discount to the devices, and the
    account's live personal offer to the subtotal.
    """
    key = str(days)
    t = tariffs.filter(~F.col("is_daily")).select(
        F.col("id").alias("tariff_id"),
        F.col("device_limit").alias("tariff_devices"),
        "device_price_kopeks",
        F.coalesce(
            F.try_element_at("period_prices", F.lit(key)),
            F.when(
                F.col("custom_days_enabled") & (F.col("min_days") <= days) & (F.col("max_days") >= days),
                F.col("price_per_day_kopeks") * days,
            ),
        ).alias("base"),
    )
    rows = subs.join(t, "tariff_id").filter(F.col("base").isNotNull()).join(
        account_pricing(accounts, groups, as_of), "user_id", "left"
    )
    devices = F.greatest(F.lit(0), F.col("device_limit") - F.col("tariff_devices")) * F.coalesce(
        "device_price_kopeks", F.lit(0)
    )
    gp = F.coalesce(F.try_element_at("period_discounts", F.lit(key)), F.lit(0))
    out = rows.select(
        "id", F.col("base").cast("long").alias("base"), devices.cast("long").alias("devices"), gp.alias("gp"),
        F.coalesce("device_discount_percent", F.lit(0)).alias("gd"), F.coalesce("offer_percent", F.lit(0)).alias("offer"),
    )
    out = out.withColumn("subtotal", discount(F.col("base"), F.col("gp")) + discount(F.col("devices"), F.col("gd")))
    return out.select("id", "base", "devices", "subtotal", discount(F.col("subtotal"), F.col("offer")).alias("total"))


def _sql_disc(x: str, p: str) -> str:
    return f"({x} - FLOOR({x} * LEAST(GREATEST(COALESCE({p}, 0), 0), 100) / 100))"


QUOTE_TARIFF_RENEWALS_SQL = f"""
WITH dg AS (SELECT MIN(id) AS id FROM promo_groups WHERE is_default),
t AS (
  SELECT id AS tariff_id, device_limit AS tdev, device_price_kopeks,
    COALESCE(period_prices['30'], CASE WHEN custom_days_enabled AND min_days <= 30 AND max_days >= 30 THEN price_per_day_kopeks * 30 END) AS base
  FROM tariffs WHERE NOT is_daily
), r AS (
  SELECT s.id, t.base, GREATEST(0, s.device_limit - t.tdev) * COALESCE(t.device_price_kopeks, 0) AS devices,
    COALESCE(g.period_discounts['30'], 0) AS gp, COALESCE(g.device_discount_percent, 0) AS gd,
    COALESCE(CASE WHEN a.promo_offer_discount_expires_at > TIMESTAMPTZ '2026-07-01 00:00:00+00' THEN a.promo_offer_discount_percent ELSE 0 END, 0) AS offer
  FROM subscriptions s JOIN t ON t.tariff_id = s.tariff_id
  LEFT JOIN accounts a ON a.id = s.user_id
  LEFT JOIN promo_groups g ON g.id = COALESCE(a.promo_group_id, (SELECT id FROM dg))
  WHERE t.base IS NOT NULL
), q AS (SELECT id, base, devices, {_sql_disc('base', 'gp')} + {_sql_disc('devices', 'gd')} AS subtotal, offer FROM r)
SELECT id, CAST(base AS BIGINT) AS base, CAST(devices AS BIGINT) AS devices, CAST(subtotal AS BIGINT) AS subtotal,
  CAST({_sql_disc('subtotal', 'offer')} AS BIGINT) AS total
FROM q
"""


def shortest_period(prices: Column) -> Column:
    """(days, price) of the shortest period in a days-as-text price map."""
    entries = F.transform(
        F.map_entries(prices), lambda e: F.struct(e["key"].try_cast("int").alias("d"), e["value"].alias("p"))
    )
    return F.array_min(F.filter(entries, lambda e: e["d"].isNotNull()))


def quote_tariff_switches(subs: DataFrame, tariffs: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Cost of moving each live paid subscription to every other active tariff
    for its remaining days, before discounts.

    The target list is one array built by a scalar subquery over the tariff
    dimension and exploded per subscription, so the output has one row per
    (subscription, target) without a cross join.
    """
    candidates = tariffs.filter(F.col("is_active") & ~F.col("is_daily") & (F.size("period_prices") > 0)).select(
        F.col("id").alias("tid"), shortest_period(F.col("period_prices")).alias("sp")
    )
    targets = candidates.agg(F.collect_list(F.struct("tid", "sp")).alias("t")).scalar()
    cur = candidates.select(F.col("tid").alias("tariff_id"), F.col("sp").alias("cur"))
    rows = subs.filter(~F.col("is_trial") & (F.col("status") == "active") & (F.col("end_date") > lit_ts(as_of))).join(
        cur, "tariff_id"
    )
    rows = rows.select(
        "id", "tariff_id", "cur", floor_days("end_date", lit_ts(as_of)).alias("days_left"), targets.alias("targets")
    ).select(
        "id", "cur", "days_left",
        F.explode(F.filter("targets", lambda x: x["tid"] != F.col("tariff_id"))).alias("target"),
    )
    new_p, new_d = F.col("target.sp.p"), F.col("target.sp.d").cast("long")
    cur_p, cur_d = F.col("cur.p"), F.col("cur.d").cast("long")
    cost = F.greatest(
        F.lit(0), floor_div((new_p * cur_d - cur_p * new_d) * F.col("days_left"), new_d * cur_d)
    ).cast("long")
    return rows.select("id", F.col("target.tid").alias("target_tariff_id"), "days_left", cost.alias("cost"))


QUOTE_TARIFF_SWITCHES_SQL = """
WITH t AS (
  SELECT id, arg_min(CAST(e.value AS BIGINT), CAST(e.key AS INTEGER)) AS p, MIN(CAST(e.key AS INTEGER)) AS d
  FROM (SELECT id, UNNEST(map_entries(period_prices)) AS e FROM tariffs WHERE is_active AND NOT is_daily) GROUP BY id
), s AS (
  SELECT s.id, s.tariff_id, t.p AS cp, t.d AS cd,
    CAST(FLOOR((epoch_us(s.end_date) - epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00')) / 86400000000.0) AS BIGINT) AS days_left
  FROM subscriptions s JOIN t ON t.id = s.tariff_id
  WHERE NOT s.is_trial AND s.status = 'active' AND s.end_date > TIMESTAMPTZ '2026-07-01 00:00:00+00'
)
SELECT s.id, n.id AS target_tariff_id, s.days_left,
  CAST(GREATEST(0, FLOOR((n.p * s.cd - s.cp * n.d) * s.days_left / (n.d * s.cd))) AS BIGINT) AS cost
FROM s JOIN t n ON n.id <> s.tariff_id
"""


def prorate_addons(subs: DataFrame, tariffs: DataFrame, as_of: dt.datetime, min_days: int = 30) -> DataFrame:
    """Prorated price of one extra device for the rest of each live subscription:
    `monthly * max(min_days, days_left, 1) // 30`, at least 100 when positive."""
    t = tariffs.filter(F.col("device_price_kopeks").isNotNull()).select(
        F.col("id").alias("tariff_id"), F.col("device_price_kopeks").alias("monthly")
    )
    rows = subs.filter(is_live(as_of)).join(t, "tariff_id")
    days_left = floor_days("end_date", lit_ts(as_of))
    raw = floor_div(F.col("monthly") * F.greatest(F.lit(min_days), days_left, F.lit(1)), F.lit(30))
    price = F.when((raw > 0) & (raw < 100), F.lit(100).cast("long")).otherwise(raw)
    return rows.select("id", days_left.alias("days_left"), price.alias("price"))


PRORATE_ADDONS_SQL = """
WITH r AS (
  SELECT s.id, t.device_price_kopeks AS m,
    CAST(FLOOR((epoch_us(s.end_date) - epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00')) / 86400000000.0) AS BIGINT) AS days_left
  FROM subscriptions s JOIN tariffs t ON t.id = s.tariff_id
  WHERE s.status IN ('active','trial') AND s.end_date > TIMESTAMPTZ '2026-07-01 00:00:00+00' AND t.device_price_kopeks IS NOT NULL
), p AS (SELECT id, days_left, CAST(FLOOR(m * GREATEST(30, days_left, 1) / 30) AS BIGINT) AS raw FROM r)
SELECT id, days_left, CAST(CASE WHEN raw > 0 AND raw < 100 THEN 100 ELSE raw END AS BIGINT) AS price FROM p
"""


def assign_spend_tier(accounts: DataFrame, ledger: DataFrame, groups: DataFrame) -> DataFrame:
    """Per account, the auto-assigned group: the highest positive spending
    threshold its subscription spending reaches (ties to the larger id)."""
    tiers = groups.filter(F.col("auto_assign_total_spent_kopeks") > 0).select(
        F.col("auto_assign_total_spent_kopeks").alias("threshold"), F.col("id").alias("gid")
    )
    ladder = tiers.agg(F.sort_array(F.collect_list(F.struct("threshold", "gid")), asc=False).alias("l")).scalar()
    spent = ledger.filter(completed_of(settings.SUBPAY)).groupBy("user_id").agg(F.sum(money()).alias("spent_kopeks"))
    rows = accounts.select(F.col("id").alias("user_id"), "promo_group_id").join(spent, "user_id")
    rows = rows.withColumn("ladder", ladder)
    reached = F.filter("ladder", lambda x: x["threshold"] <= F.col("spent_kopeks"))
    out = rows.select(
        "user_id", "spent_kopeks", "promo_group_id", F.try_element_at(reached, F.lit(1))["gid"].alias("group_id")
    ).filter(F.col("group_id").isNotNull())
    return out.select(
        "user_id", "spent_kopeks", "group_id",
        (~F.col("group_id").eqNullSafe(F.col("promo_group_id"))).alias("changed"),
    )


ASSIGN_SPEND_TIER_SQL = """
WITH sp AS (SELECT user_id, SUM(ABS(amount_kopeks)) AS spent FROM ledger WHERE is_completed AND type = 'subscription_payment' GROUP BY 1),
m AS (
  SELECT a.id AS user_id, CAST(sp.spent AS BIGINT) AS spent_kopeks, a.promo_group_id,
    arg_max(g.id, (g.auto_assign_total_spent_kopeks, g.id)) AS group_id
  FROM accounts a JOIN sp ON sp.user_id = a.id
  JOIN promo_groups g ON g.auto_assign_total_spent_kopeks > 0 AND g.auto_assign_total_spent_kopeks <= sp.spent
  GROUP BY 1, 2, 3
)
SELECT user_id, spent_kopeks, group_id, promo_group_id IS DISTINCT FROM group_id AS changed FROM m
"""


def primary_promo_group(accounts: DataFrame, memberships: DataFrame, groups: DataFrame) -> DataFrame:
    """Each account's governing group: its highest-priority membership (then the
    highest group id), falling back to the account's own group.

    `memberships` holds (user_id, promo_group_id) rows.
    """
    ranked = memberships.join(
        groups.select(F.col("id").alias("promo_group_id"), "priority"), "promo_group_id"
    ).groupBy("user_id").agg(F.max(F.struct("priority", "promo_group_id")).getField("promo_group_id").alias("best"))
    return accounts.select(F.col("id").alias("user_id"), "promo_group_id").join(ranked, "user_id", "left").select(
        "user_id", F.coalesce("best", "promo_group_id").alias("group_id"),
        F.col("best").isNotNull().alias("from_membership"),
    )


def promo_group_sizes(groups: DataFrame, accounts: DataFrame) -> DataFrame:
    """Members per promo group, empty groups included, ordered by priority then name."""
    counts = accounts.groupBy(F.col("promo_group_id").alias("group_id")).agg(F.count(F.lit(1)).alias("members"))
    g = groups.select(F.col("id").alias("group_id"), "name", "priority").join(counts, "group_id", "left")
    order = Window.orderBy(F.col("priority").desc(), F.col("name").asc(), F.col("group_id").asc())
    return g.select(
        "group_id", "name", "priority", F.coalesce("members", F.lit(0)).alias("members"),
        F.row_number().over(order).cast("int").alias("position"),
    )


PROMO_GROUP_SIZES_SQL = """
SELECT g.id AS group_id, g.name, g.priority, COUNT(a.id) AS members,
  CAST(ROW_NUMBER() OVER (ORDER BY g.priority DESC, g.name, g.id) AS INTEGER) AS position
FROM promo_groups g LEFT JOIN accounts a ON a.promo_group_id = g.id
GROUP BY g.id, g.name, g.priority
"""


def quote_classic_renewals(
    subs: DataFrame,
    accounts: DataFrame,
    groups: DataFrame,
    as_of: dt.datetime,
    days: int = 30,
    servers: DataFrame | None = None,
    period_prices: dict[int, int] = CLASSIC_PERIOD_PRICES,
) -> DataFrame:
    """Renewal quotes for classic per-server subscriptions (no tariff).

    `disc(period price, group period discount)` plus months times the
    discounted monthly price of the connected servers, of the traffic limit
    (standard packages) and of devices beyond the included one; then the
    account's live personal offer. Servers come from an optional table
    (squad_uuid, price_kopeks); unknown servers cost 0. A renewal always has
    the group's discounts on servers, traffic and devices.
    """
    months = F.greatest(F.lit(1), F.bround(F.lit(days) / F.lit(30.0), 0).cast("long"))
    period_price = F.lit(period_prices.get(days, 0)).cast("long")
    rows = subs.filter(F.col("tariff_id").isNull()).select(
        "id", "user_id", "connected_squads", "traffic_limit_gb", "device_limit"
    )
    if servers is not None:
        squads = rows.select("id", F.explode_outer(F.array_distinct("connected_squads")).alias("squad_uuid"))
        srv = squads.join(servers.select("squad_uuid", "price_kopeks"), "squad_uuid", "left").groupBy("id").agg(
            F.sum(F.coalesce("price_kopeks", F.lit(0))).alias("servers_monthly")
        )
        rows = rows.join(srv, "id", "left")
    else:
        rows = rows.withColumn("servers_monthly", F.lit(0).cast("long"))
    rows = rows.join(account_pricing(accounts, groups, as_of), "user_id", "left")
    traffic = F.when(F.col("traffic_limit_gb") == 0, F.lit(UNLIMITED_TRAFFIC_PRICE).cast("long")).otherwise(
        package_price(F.col("traffic_limit_gb"))
    )
    devices = F.greatest(F.lit(0), F.col("device_limit") - DEFAULT_DEVICE_LIMIT).cast("long") * PRICE_PER_DEVICE

    out = rows.select(
        "id",
        discount(period_price, F.coalesce(F.try_element_at("period_discounts", F.lit(str(days))), F.lit(0))).alias(
            "period_part"
        ),
        (months * discount(F.coalesce("servers_monthly", F.lit(0)).cast("long"), F.col("server_discount_percent"))).alias(
            "servers_part"
        ),
        (months * discount(traffic, F.col("traffic_discount_percent"))).alias("traffic_part"),
        (months * discount(devices, F.col("device_discount_percent"))).alias("devices_part"),
        F.coalesce("offer_percent", F.lit(0)).alias("offer"),
    )
    subtotal = F.col("period_part") + F.col("servers_part") + F.col("traffic_part") + F.col("devices_part")
    out = out.withColumn("subtotal", subtotal)
    return out.withColumn("total", discount(F.col("subtotal"), F.col("offer"))).drop("offer")


PRIMARY_PROMO_GROUP_SQL = f"""
WITH tier AS ({ASSIGN_SPEND_TIER_SQL}),
mem AS (
  SELECT id AS user_id, promo_group_id AS gid FROM accounts WHERE promo_group_id IS NOT NULL
  UNION ALL SELECT user_id, group_id FROM tier
), best AS (
  SELECT m.user_id, arg_max(g.id, (g.priority, g.id)) AS best FROM mem m JOIN promo_groups g ON g.id = m.gid GROUP BY 1
)
SELECT a.id AS user_id, COALESCE(b.best, a.promo_group_id) AS group_id, b.best IS NOT NULL AS from_membership
FROM accounts a LEFT JOIN best b ON b.user_id = a.id
"""

QUOTE_CLASSIC_RENEWALS_SQL = f"""
WITH dg AS (SELECT MIN(id) AS id FROM promo_groups WHERE is_default),
r AS (
  SELECT s.id, s.traffic_limit_gb AS lim, s.device_limit AS dev,
    COALESCE(g.period_discounts['30'], 0) AS gp, g.server_discount_percent AS sp, g.traffic_discount_percent AS tp,
    g.device_discount_percent AS dp,
    (SELECT COALESCE(SUM(v.price_kopeks), 0) FROM servers v WHERE list_contains(s.connected_squads, v.squad_uuid)) AS srv,
    COALESCE(CASE WHEN a.promo_offer_discount_expires_at > TIMESTAMPTZ '2026-07-01 00:00:00+00' THEN a.promo_offer_discount_percent ELSE 0 END, 0) AS offer
  FROM subscriptions s LEFT JOIN accounts a ON a.id = s.user_id
  LEFT JOIN promo_groups g ON g.id = COALESCE(a.promo_group_id, (SELECT id FROM dg))
  WHERE s.tariff_id IS NULL
), p AS (
  SELECT id, offer, {_sql_disc(str(CLASSIC_PERIOD_PRICES[30]), 'gp')} AS period_part,
    {_sql_disc('srv', 'sp')} AS servers_part,
    CASE WHEN lim = 0 THEN {UNLIMITED_TRAFFIC_PRICE} ELSE {_price_case('lim')} END AS traffic,
    GREATEST(0, dev - {DEFAULT_DEVICE_LIMIT}) * {PRICE_PER_DEVICE} AS devices, tp, dp
  FROM r
), q AS (
  SELECT id, offer, period_part, servers_part,
    {_sql_disc('traffic', 'tp')} AS traffic_part,
    {_sql_disc('devices', 'dp')} AS devices_part
  FROM p
)
SELECT id, CAST(period_part AS BIGINT) AS period_part, CAST(servers_part AS BIGINT) AS servers_part,
  CAST(traffic_part AS BIGINT) AS traffic_part, CAST(devices_part AS BIGINT) AS devices_part,
  CAST(period_part + servers_part + traffic_part + devices_part AS BIGINT) AS subtotal,
  CAST({_sql_disc('(period_part + servers_part + traffic_part + devices_part)', 'offer')} AS BIGINT) AS total
FROM q
"""


def card_topups(
    subs: DataFrame, tariffs: DataFrame, accounts: DataFrame, groups: DataFrame, servers: DataFrame, cards: DataFrame, as_of: dt.datetime
) -> DataFrame:
    """Autopay subscriptions due for renewal whose wallet is short: the missing amount and the card to charge.

    Due are active subscriptions within their lead time of at most four days,
    and those expired for up to 48 hours. A renewal is for the tariff's
    shortest period, or for 30 days without a tariff. Banks refuse tiny
    charges, so a top-up is at least MIN_TOPUP. `cards` (id, user_id,
    created_at) are the usable cards; the newest one is charged.
    """
    lead = F.least(F.lit(4), F.when(F.col("autopay_days_before") > 0, F.col("autopay_days_before")).otherwise(3))
    soon = (F.col("status") == "active") & (F.unix_micros("end_date") <= F.unix_micros(lit_ts(as_of)) + lead * MICROS_PER_DAY)
    lapsed = (F.col("status") == "expired") & (F.col("end_date") >= lit_ts(as_of - dt.timedelta(hours=48)))
    due = subs.filter(F.col("autopay_enabled") & ~F.col("is_trial") & (soon | lapsed))

    classic = quote_classic_renewals(due, accounts, groups, as_of, 30, servers).select("id", F.col("total").alias("cost"))
    shortest = F.array_min(F.transform(F.map_keys("period_prices"), lambda days: days.cast("int"))).cast("string")
    priced = tariffs.filter(~F.col("is_daily")).withColumn("days", shortest).select(
        F.col("id").alias("tariff_id"), "days", F.try_element_at("period_prices", F.col("days")).alias("base"),
        F.col("device_limit").alias("included"), F.coalesce("device_price_kopeks", F.lit(0)).alias("device_price"),
    )
    offer = F.when(F.col("promo_offer_discount_expires_at") <= lit_ts(as_of), 0).otherwise(F.col("promo_offer_discount_percent"))
    wallets = accounts.select(F.col("id").alias("user_id"), "balance_kopeks", F.col("promo_group_id").alias("group_id"), offer.alias("offer"))
    own_group = groups.select(F.col("id").alias("group_id"), "period_discounts", "device_discount_percent")
    devices = F.greatest(F.lit(0), F.col("device_limit") - F.col("included")) * F.col("device_price")
    subtotal = discount(F.col("base"), F.try_element_at("period_discounts", F.col("days"))) + discount(devices, F.col("device_discount_percent"))
    by_tariff = due.join(priced, "tariff_id").join(wallets, "user_id").join(own_group, "group_id", "left").select("id", discount(subtotal, F.col("offer")).alias("cost"))

    newest = cards.groupBy("user_id").agg(F.max(F.struct("created_at", "id")).getField("id").alias("card_id"))
    short = due.select("id", "user_id").join(classic.unionByName(by_tariff), "id").join(wallets.select("user_id", "balance_kopeks"), "user_id")
    short = short.filter((F.col("cost") > 0) & (F.col("cost") > F.col("balance_kopeks"))).join(newest, "user_id", "left")
    missing = F.greatest(F.lit(MIN_TOPUP), F.col("cost") - F.col("balance_kopeks"))
    return short.select("id", "user_id", F.col("cost").alias("cost_kopeks"), missing.cast("long").alias("topup_kopeks"), "card_id")


CARD_TOPUPS_SQL = f"""
WITH classic AS ({QUOTE_CLASSIC_RENEWALS_SQL}), t AS (
  SELECT *, list_min(list_transform(map_keys(period_prices), lambda k: CAST(k AS INTEGER))) AS days FROM tariffs WHERE NOT is_daily
), r AS (
  SELECT s.id, s.user_id, a.balance_kopeks, s.tariff_id, t.period_prices[CAST(t.days AS VARCHAR)] AS base,
    GREATEST(0, s.device_limit - t.device_limit) * COALESCE(t.device_price_kopeks, 0) AS devices,
    g.period_discounts[CAST(t.days AS VARCHAR)] AS gp, g.device_discount_percent AS gd,
    CASE WHEN a.promo_offer_discount_expires_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' THEN 0 ELSE a.promo_offer_discount_percent END AS offer
  FROM subscriptions s JOIN accounts a ON a.id = s.user_id LEFT JOIN t ON t.id = s.tariff_id LEFT JOIN promo_groups g ON g.id = a.promo_group_id
  WHERE s.autopay_enabled AND NOT s.is_trial AND (
    s.status = 'active' AND s.end_date <= TIMESTAMPTZ '2026-07-01 00:00:00+00' + to_days(LEAST(4, CASE WHEN s.autopay_days_before > 0 THEN s.autopay_days_before ELSE 3 END))
    OR s.status = 'expired' AND s.end_date >= TIMESTAMPTZ '2026-06-29 00:00:00+00')
), q AS (SELECT *, {_sql_disc('base', 'gp')} + {_sql_disc('devices', 'gd')} AS subtotal FROM r), c AS (
  SELECT q.id, q.user_id, q.balance_kopeks, CASE WHEN q.tariff_id IS NULL THEN classic.total ELSE {_sql_disc('q.subtotal', 'q.offer')} END AS cost
  FROM q LEFT JOIN classic ON classic.id = q.id
), k AS (SELECT user_id, arg_max(id, (created_at, id)) AS card_id FROM account_records WHERE kind = 'saved_card' AND state = 'active' GROUP BY 1)
SELECT c.id, c.user_id, CAST(cost AS BIGINT) AS cost_kopeks, CAST(GREATEST(5000, cost - balance_kopeks) AS BIGINT) AS topup_kopeks, k.card_id
FROM c LEFT JOIN k ON k.user_id = c.user_id WHERE cost > 0 AND cost > balance_kopeks
"""

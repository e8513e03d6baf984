"""Traffic usage from the VPN control plane: daily per-node bytes and polls of
cumulative counters.

The daily feed repeats whole rows; a repeated (user, node, day) is a copy and
counts once. Deduplication is a map-side-combined aggregate, so a heavily
repeated key collapses before the shuffle. Per-user and per-node figures are
partial-then-final aggregates; nothing is collected per user.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline import settings
from tallyline.operators.campaigns import spending_by_user

GIB = settings.GIB
USAGE_KEY = ["user_uuid", "node_uuid", "usage_date"]

# Expiry text from the control plane: ISO seconds, optional fraction, then a
# UTC designator that may appear doubled.
EXPIRY_PATTERN = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|\+00:00|\+00:00\+00:00)$"
# Size text: a number with '.' or ',' as decimal mark and a binary unit.
SIZE_PATTERN = r"^\s*(\d+(?:[.,]\d+)?)\s*(B|KiB|MiB|GiB|TiB)\s*$"
UNIT_POWERS = {"B": 0, "KiB": 1, "MiB": 2, "GiB": 3, "TiB": 4}


def dedup_usage(usage: DataFrame) -> DataFrame:
    """One row per (user, node, day): repeated rows are copies of each other."""
    return usage.groupBy(*USAGE_KEY).agg(F.max("total_bytes").alias("total_bytes"))


def node_traffic_by_day(usage: DataFrame) -> DataFrame:
    """Total bytes and distinct users with traffic per node and day."""
    return dedup_usage(usage).groupBy("node_uuid", "usage_date").agg(
        F.sum("total_bytes").alias("total_bytes"),
        F.count_distinct(F.when(F.col("total_bytes") > 0, F.col("user_uuid"))).alias("users"),
    )


NODE_TRAFFIC_BY_DAY_SQL = """
SELECT node_uuid, usage_date, CAST(SUM(total_bytes) AS BIGINT) AS total_bytes,
  COUNT(DISTINCT user_uuid) FILTER (WHERE total_bytes > 0) AS users
FROM (SELECT DISTINCT * FROM node_usage) GROUP BY 1, 2
"""


def usage_by_node(usage: DataFrame, accounts: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Bytes per account and node in `[first, last]`, plus a per-account total
    (node_uuid null) that is 0 for known accounts without traffic."""
    rows = dedup_usage(usage).filter(
        F.col("usage_date").between(F.lit(first), F.lit(last)) & (F.col("total_bytes") > 0)
    )
    per_uuid = rows.groupBy("user_uuid", "node_uuid").agg(F.sum("total_bytes").alias("bytes"))
    known = accounts.filter(F.col("panel_uuid").isNotNull()).select(
        F.col("id").alias("user_id"), F.col("panel_uuid").alias("user_uuid")
    )
    per_node = known.join(per_uuid, "user_uuid").select("user_id", "node_uuid", "bytes")
    totals = per_node.groupBy("user_id").agg(F.sum("bytes").alias("bytes"))
    all_known = known.select("user_id").join(totals, "user_id", "left").select(
        "user_id", F.lit(None).cast("string").alias("node_uuid"), F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes")
    )
    return per_node.unionByName(all_known)


USAGE_BY_NODE_SQL = """
WITH u AS (
  SELECT user_uuid, node_uuid, SUM(total_bytes) AS b FROM (SELECT DISTINCT * FROM node_usage)
  WHERE usage_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30' AND total_bytes > 0 GROUP BY 1, 2
), k AS (SELECT id AS user_id, panel_uuid FROM accounts WHERE panel_uuid IS NOT NULL),
p AS (SELECT k.user_id, u.node_uuid, CAST(u.b AS BIGINT) AS bytes FROM k JOIN u ON u.user_uuid = k.panel_uuid)
SELECT * FROM p
UNION ALL
SELECT k.user_id, NULL, CAST(COALESCE((SELECT SUM(bytes) FROM p WHERE p.user_id = k.user_id), 0) AS BIGINT) FROM k
"""


def usage_risk(
    usage: DataFrame,
    first: dt.date,
    days: int = 30,
    total_limit_gb: float = 20.0,
    node_limit_gb: float = 10.0,
) -> DataFrame:
    """Traffic-abuse risk per control-plane user over `days` days from `first`.

    The ratio is the larger of total and worst-node gigabytes per day against
    their limits: under 0.5 low, under 0.8 medium, under 1.2 high, else critical.
    """
    last = first + dt.timedelta(days=days - 1)
    rows = dedup_usage(usage).filter(F.col("usage_date").between(F.lit(first), F.lit(last)))
    per_node = rows.groupBy("user_uuid", "node_uuid").agg(F.sum("total_bytes").alias("b"))
    per_user = per_node.groupBy("user_uuid").agg(F.sum("b").alias("total"), F.max("b").alias("worst")).filter(
        F.col("total") > 0
    )
    scale = float(GIB) * days
    out = per_user.select(
        "user_uuid",
        (F.col("total") / F.lit(scale)).alias("total_gb_day"),
        (F.col("worst") / F.lit(scale)).alias("node_gb_day"),
    ).withColumn(
        "ratio", F.greatest(F.col("total_gb_day") / total_limit_gb, F.col("node_gb_day") / node_limit_gb)
    )
    risk = (
        F.when(F.col("ratio") < 0.5, "low").when(F.col("ratio") < 0.8, "medium")
        .when(F.col("ratio") < 1.2, "high").otherwise("critical")
    )
    return out.withColumn("risk", risk)


USAGE_RISK_SQL = """
WITH n AS (
  SELECT user_uuid, node_uuid, SUM(total_bytes) AS b FROM (SELECT DISTINCT * FROM node_usage)
  WHERE usage_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30' GROUP BY 1, 2
), u AS (SELECT user_uuid, SUM(b) AS total, MAX(b) AS worst FROM n GROUP BY 1 HAVING SUM(b) > 0),
r AS (SELECT user_uuid, total / 1073741824.0 / 30 AS total_gb_day, worst / 1073741824.0 / 30 AS node_gb_day FROM u)
SELECT *, GREATEST(total_gb_day / 20, node_gb_day / 10) AS ratio,
  CASE WHEN GREATEST(total_gb_day / 20, node_gb_day / 10) < 0.5 THEN 'low'
       WHEN GREATEST(total_gb_day / 20, node_gb_day / 10) < 0.8 THEN 'medium'
       WHEN GREATEST(total_gb_day / 20, node_gb_day / 10) < 1.2 THEN 'high' ELSE 'critical' END AS risk
FROM r
"""


def daily_usage_violations(usage: DataFrame, threshold_bytes: int = 50 * GIB) -> DataFrame:
    """Users whose traffic over all nodes on one UTC day reaches the threshold (batch form)."""
    per_day = dedup_usage(usage).groupBy("user_uuid", "usage_date").agg(
        F.sum("total_bytes").alias("total_bytes"),
        F.count_distinct(F.when(F.col("total_bytes") > 0, F.col("node_uuid"))).alias("node_count"),
    )
    return per_day.filter(F.col("total_bytes") >= threshold_bytes)


DAILY_USAGE_VIOLATIONS_SQL = """
SELECT user_uuid, usage_date, CAST(SUM(total_bytes) AS BIGINT) AS total_bytes,
  COUNT(DISTINCT node_uuid) FILTER (WHERE total_bytes > 0) AS node_count
FROM (SELECT DISTINCT * FROM node_usage) GROUP BY 1, 2 HAVING SUM(total_bytes) >= 53687091200
"""


def usage_enrichment(
    usage: DataFrame, accounts: DataFrame, subs: DataFrame, ledger: DataFrame, polls: DataFrame
) -> DataFrame:
    """Per control-plane user seen in usage: owning account, its spending, latest
    subscription end and the last node the control plane reported.

    The owner is the account whose panel uuid matches, else the smallest
    account owning a subscription with that uuid.
    """
    uuids = usage.select("user_uuid").distinct()
    by_account = accounts.filter(F.col("panel_uuid").isNotNull()).groupBy(F.col("panel_uuid").alias("user_uuid")).agg(
        F.min("id").alias("acc_user")
    )
    by_sub = subs.filter(F.col("panel_uuid").isNotNull()).groupBy(F.col("panel_uuid").alias("user_uuid")).agg(
        F.min("user_id").alias("sub_user")
    )
    last_node = polls.filter(F.col("last_node_uuid").isNotNull()).groupBy(F.col("uuid").alias("user_uuid")).agg(
        F.max(F.struct("polled_at", "last_node_uuid")).getField("last_node_uuid").alias("last_node_uuid")
    )
    owners = uuids.join(by_account, "user_uuid", "left").join(by_sub, "user_uuid", "left").join(
        last_node, "user_uuid", "left"
    ).select("user_uuid", F.coalesce("acc_user", "sub_user").alias("user_id"), "last_node_uuid")
    spent = spending_by_user(ledger).select("user_id", "spent_kopeks")
    ends = subs.groupBy("user_id").agg(F.max("end_date").alias("end_date"))
    return owners.join(spent, "user_id", "left").join(ends, "user_id", "left").select(
        "user_uuid", "user_id", F.coalesce("spent_kopeks", F.lit(0)).cast("long").alias("spent_kopeks"),
        "end_date", "last_node_uuid",
    )


USAGE_ENRICHMENT_SQL = """
WITH u AS (SELECT DISTINCT user_uuid FROM node_usage),
a AS (SELECT panel_uuid, MIN(id) AS uid FROM accounts WHERE panel_uuid IS NOT NULL GROUP BY 1),
s AS (SELECT panel_uuid, MIN(user_id) AS uid FROM subscriptions WHERE panel_uuid IS NOT NULL GROUP BY 1),
o AS (SELECT u.user_uuid, COALESCE(a.uid, s.uid) AS user_id FROM u LEFT JOIN a ON a.panel_uuid = u.user_uuid LEFT JOIN s ON s.panel_uuid = u.user_uuid),
sp AS (SELECT user_id, SUM(ABS(amount_kopeks)) AS spent FROM ledger WHERE is_completed AND type = 'subscription_payment' GROUP BY 1),
e AS (SELECT user_id, MAX(end_date) AS end_date FROM subscriptions GROUP BY 1),
n AS (SELECT uuid, arg_max(last_node_uuid, polled_at) AS last_node_uuid FROM panel_polls WHERE last_node_uuid IS NOT NULL GROUP BY 1)
SELECT o.user_uuid, o.user_id, CAST(COALESCE(sp.spent, 0) AS BIGINT) AS spent_kopeks, e.end_date, n.last_node_uuid
FROM o LEFT JOIN sp USING (user_id) LEFT JOIN e USING (user_id) LEFT JOIN n ON n.uuid = o.user_uuid
"""


def parse_expiry(text_col: str = "expire_at"):
    """Control-plane expiry text to a UTC timestamp; other shapes give null."""
    text = F.col(text_col)
    base = F.regexp_extract(text, EXPIRY_PATTERN, 1)
    return F.when(text.rlike(EXPIRY_PATTERN), base.try_cast("timestamp"))


def parse_size_bytes(text_col: str = "traffic_limit"):
    """Size text such as '1,5 TiB' to bytes (base 1024, floored); unparseable is 0."""
    text = F.col(text_col)
    number = F.regexp_replace(F.regexp_extract(text, SIZE_PATTERN, 1), ",", ".").try_cast("decimal(30,6)")
    unit = F.regexp_extract(text, SIZE_PATTERN, 2)
    factor = F.lit(None).cast("decimal(20,0)")
    for name, power in UNIT_POWERS.items():
        factor = F.when(unit == name, F.lit(1024 ** power).cast("decimal(20,0)")).otherwise(factor)
    value = F.floor(number * factor).cast("long")
    return F.when(text.rlike(SIZE_PATTERN), F.coalesce(value, F.lit(0))).otherwise(F.lit(0)).cast("long")


def normalize_panel_feed(polls: DataFrame) -> DataFrame:
    """Poll records with expiry text parsed to UTC and size text to bytes."""
    return polls.select(
        "uuid", "polled_at", parse_expiry().alias("expire_at_ts"), parse_size_bytes().alias("traffic_limit_bytes")
    )


NORMALIZE_PANEL_FEED_SQL = r"""
SELECT uuid, polled_at,
  CASE WHEN regexp_matches(expire_at, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|\+00:00|\+00:00\+00:00)$')
       THEN CAST(regexp_extract(expire_at, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?)', 1) || '+00' AS TIMESTAMPTZ) END AS expire_at_ts,
  CAST(CASE WHEN regexp_matches(traffic_limit, '^\s*(\d+(?:[.,]\d+)?)\s*(B|KiB|MiB|GiB|TiB)\s*$')
       THEN FLOOR(CAST(replace(regexp_extract(traffic_limit, '^\s*(\d+(?:[.,]\d+)?)', 1), ',', '.') AS DECIMAL(30,6))
            * CASE regexp_extract(traffic_limit, '(B|KiB|MiB|GiB|TiB)\s*$', 1)
                WHEN 'B' THEN 1 WHEN 'KiB' THEN 1024 WHEN 'MiB' THEN 1048576 WHEN 'GiB' THEN 1073741824
                WHEN 'TiB' THEN 1099511627776 END)
       ELSE 0 END AS BIGINT) AS traffic_limit_bytes
FROM panel_polls
"""


def dedup_panel_users(polls: DataFrame) -> DataFrame:
    """One control-plane record per Telegram id: latest expiry (unknown lowest),
    then ACTIVE or TRIAL, then the earliest-seen uuid, then the uuid itself."""
    latest = polls.groupBy("uuid").agg(
        F.max(F.struct("polled_at", "telegram_id", "status", "expire_at")).alias("r"),
        F.min("polled_at").alias("first_seen"),
    )
    rows = latest.select(
        "uuid", "first_seen", F.col("r.telegram_id").alias("telegram_id"), F.col("r.status").alias("status"),
        F.col("r.expire_at").alias("expire_at"),
    ).filter(F.col("telegram_id").isNotNull())
    expiry = parse_expiry()
    key = F.struct(
        F.coalesce(-F.unix_micros(expiry), F.lit(2 ** 62)).alias("neg_expiry"),
        F.when(F.col("status").isin("ACTIVE", "TRIAL"), 0).otherwise(1).alias("status_rank"),
        F.col("first_seen"),
        F.col("uuid"),
    )
    return rows.groupBy("telegram_id").agg(
        F.min(key).getField("uuid").alias("uuid"), F.count(F.lit(1)).alias("duplicates")
    )


DEDUP_PANEL_USERS_SQL = r"""
WITH l AS (
  SELECT uuid, MIN(polled_at) AS first_seen, arg_max_null(telegram_id, polled_at) AS telegram_id,
    arg_max_null(status, polled_at) AS status, arg_max_null(expire_at, polled_at) AS expire_at
  FROM panel_polls GROUP BY uuid
), p AS (
  SELECT *, CASE WHEN regexp_matches(expire_at, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|\+00:00|\+00:00\+00:00)$')
       THEN CAST(regexp_extract(expire_at, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?)', 1) || '+00' AS TIMESTAMPTZ) END AS e
  FROM l WHERE telegram_id IS NOT NULL
)
SELECT telegram_id, arg_min(uuid, (COALESCE(-epoch_us(e), 4611686018427387904), CASE WHEN status IN ('ACTIVE','TRIAL') THEN 0 ELSE 1 END, first_seen, uuid)) AS uuid,
  COUNT(*) AS duplicates
FROM p GROUP BY telegram_id
"""


def server_occupancy(subs: DataFrame) -> DataFrame:
    """Active and trial subscriptions and distinct users per connected server group."""
    rows = subs.filter(F.col("status").isin(*settings.LIVE_STATUSES)).select(
        "user_id", F.explode(F.array_distinct("connected_squads")).alias("squad_uuid")
    ).filter(F.col("squad_uuid").isNotNull())
    return rows.groupBy("squad_uuid").agg(
        F.count(F.lit(1)).alias("subscriptions"), F.count_distinct("user_id").alias("users")
    )


SERVER_OCCUPANCY_SQL = """
WITH x AS (
  SELECT id, user_id, UNNEST(list_distinct(connected_squads)) AS squad_uuid FROM subscriptions
  WHERE status IN ('active','trial')
)
SELECT squad_uuid, COUNT(*) AS subscriptions, COUNT(DISTINCT user_id) AS users FROM x
WHERE squad_uuid IS NOT NULL GROUP BY 1
"""


# Most nodes that a usage report has columns for.
NODE_COLUMN_LIMIT = 1000


def report_nodes(usage: DataFrame, limit: int = NODE_COLUMN_LIMIT) -> list[str]:
    """The nodes that occur in `usage`, in order; more than `limit` are an error, since each becomes a column."""
    nodes = [r[0] for r in usage.select("node_uuid").distinct().limit(limit + 1).collect()]
    if len(nodes) > limit:
        raise ValueError(f"usage of more than {limit} nodes; filter it to the nodes to report")
    return sorted(nodes)


def usage_report(
    usage: DataFrame,
    accounts: DataFrame,
    subs: DataFrame,
    ledger: DataFrame,
    polls: DataFrame,
    nodes: list[str],
    first: dt.date,
    last: dt.date,
) -> DataFrame:
    """Wide per-account usage report: profile, spending, subscription dates, the
    highest device limit, the node last connected to, one byte column per node
    (in the given order), total, and risk over the period.

    The node list is the pivot's value list, so the pivot needs no extra pass
    to discover it.
    """
    days = (last - first).days + 1
    per = usage_by_node(usage, accounts, first, last)
    wide = per.filter(F.col("node_uuid").isNotNull()).groupBy("user_id").pivot("node_uuid", nodes).agg(F.sum("bytes"))
    totals = per.filter(F.col("node_uuid").isNull()).select("user_id", F.col("bytes").alias("total_bytes"))
    risk = usage_risk(usage, first, days).join(
        accounts.select(F.col("panel_uuid").alias("user_uuid"), F.col("id").alias("user_id")), "user_uuid"
    ).select("user_id", "ratio", "risk")
    spent = spending_by_user(ledger).select("user_id", "spent_kopeks")
    dates = subs.groupBy("user_id").agg(
        F.min("start_date").alias("first_start"), F.max("end_date").alias("last_end"), F.max("device_limit").alias("device_limit")
    )
    last_node = polls.filter(F.col("last_node_uuid").isNotNull()).join(
        accounts.select(F.col("panel_uuid").alias("uuid"), F.col("id").alias("user_id")), "uuid"
    ).groupBy("user_id").agg(F.max(F.struct("polled_at", "last_node_uuid")).getField("last_node_uuid").alias("last_node_uuid"))
    profile = accounts.select(
        F.col("id").alias("user_id"), "telegram_id", "username", "email", "status", "created_at"
    )
    out = totals.join(profile, "user_id", "left").join(spent, "user_id", "left").join(dates, "user_id", "left").join(
        wide, "user_id", "left"
    ).join(risk, "user_id", "left").join(last_node, "user_id", "left")
    node_cols = [F.coalesce(F.col(f"`{n}`"), F.lit(0)).cast("long").alias(f"node_{n}") for n in nodes]
    return out.select(
        "user_id", "telegram_id", "username", "email", "status", "created_at",
        F.coalesce("spent_kopeks", F.lit(0)).cast("long").alias("spent_kopeks"), "first_start", "last_end",
        "device_limit", "last_node_uuid", *node_cols, "total_bytes", "ratio", "risk",
    )


def traffic_violations(
    polls: DataFrame, node_usage: DataFrame, ignored_node: Column, excluded_user: Column,
    growth_bytes: int = 5 * settings.GIB, day_bytes: int = 50 * settings.GIB,
) -> DataFrame:
    """Fast counter growth between polls, and heavy days, of everyone not exempt.

    `ignored_node` is a condition on `node_uuid` and drops violations seen on
    such nodes; those without a node stay. `excluded_user` is a condition on
    `user_uuid` and exempts from the growth check only. A heavy day counts all
    nodes and is laid to the node of the user's latest poll.
    """
    own = Window.partitionBy("uuid").orderBy("polled_at")
    grown = F.col("used_traffic_bytes") - F.lag("used_traffic_bytes").over(own)
    gap = F.unix_micros("polled_at") - F.unix_micros(F.lag("polled_at").over(own))
    counted = polls.filter(F.col("used_traffic_bytes").isNotNull()).dropDuplicates(["uuid", "polled_at"])
    fast = counted.withColumn("bytes", grown).withColumn("gap", gap).filter((F.col("bytes") >= growth_bytes) & (F.col("gap") <= 86_400_000_000))
    fast = fast.select(
        F.lit("fast").alias("check_type"), F.col("uuid").alias("user_uuid"), F.col("polled_at").alias("observed_at"), "bytes", F.col("last_node_uuid").alias("node_uuid")
    ).filter(~excluded_user)
    heavy = (
        node_usage.dropDuplicates(["user_uuid", "node_uuid", "usage_date"])
        .groupBy("user_uuid", "usage_date").agg(F.sum("total_bytes").alias("bytes")).filter(F.col("bytes") >= day_bytes)
    )
    latest = polls.groupBy(F.col("uuid").alias("user_uuid")).agg(F.max(F.struct("polled_at", "last_node_uuid")).getField("last_node_uuid").alias("node_uuid"))
    daily = heavy.join(latest, "user_uuid", "left").select(
        F.lit("daily").alias("check_type"), "user_uuid", F.col("usage_date").cast("timestamp").alias("observed_at"), "bytes", "node_uuid"
    )
    return fast.unionByName(daily).filter(F.col("node_uuid").isNull() | ~ignored_node)


TRAFFIC_VIOLATIONS_SQL = """
WITH p AS (SELECT DISTINCT ON (uuid, polled_at) * FROM panel_polls WHERE used_traffic_bytes IS NOT NULL), g AS (
  SELECT uuid, polled_at, used_traffic_bytes - LAG(used_traffic_bytes) OVER w AS bytes, polled_at - LAG(polled_at) OVER w AS gap, last_node_uuid
  FROM p WINDOW w AS (PARTITION BY uuid ORDER BY polled_at)
), d AS (
  SELECT user_uuid, usage_date, SUM(total_bytes) AS bytes FROM (SELECT DISTINCT ON (user_uuid, node_uuid, usage_date) * FROM node_usage) GROUP BY 1, 2
), n AS (SELECT uuid, arg_max_null(last_node_uuid, polled_at) AS node FROM panel_polls GROUP BY 1), v AS (
  SELECT 'fast' AS check_type, uuid AS user_uuid, polled_at AS observed_at, bytes, last_node_uuid AS node_uuid FROM g
  WHERE bytes >= 5368709120 AND gap <= INTERVAL 24 HOUR AND lower(uuid[1]) <> 'f'
  UNION ALL
  SELECT 'daily', d.user_uuid, CAST(d.usage_date AS TIMESTAMPTZ), CAST(d.bytes AS BIGINT), n.node FROM d LEFT JOIN n ON n.uuid = d.user_uuid WHERE d.bytes >= 53687091200
)
SELECT * FROM v WHERE node_uuid IS NULL OR NOT regexp_matches(node_uuid, '^[0-5]')
"""

"""Reconciliation of the VPN control plane's user list with accounts and
subscriptions.

The control plane reports each user as polls; the latest record per
Telegram id (see `usage.dedup_panel_users`) is compared with the account and
its current subscription, and one action is decided per control-plane user:
create, update, deactivate or keep. Accounts holding a live subscription but
no control-plane uuid and no record are listed for deactivation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.exprs import lit_ts
from tallyline.operators.lifecycle import CURRENT_SUBSCRIPTION_SQL, current_subscription
from tallyline.operators.usage import DEDUP_PANEL_USERS_SQL, dedup_panel_users, parse_expiry

END_DRIFT_US = 60 * 1_000_000
USAGE_DRIFT_GB = 0.01
GUARD = dt.timedelta(seconds=60)


def latest_panel_users(polls: DataFrame) -> DataFrame:
    """One record per Telegram id: its latest-polled state, of the uuid ranked
    first by expiry, status and first sighting."""
    chosen = dedup_panel_users(polls).select("telegram_id", "uuid")
    latest = polls.groupBy("uuid").agg(
        F.max(F.struct("polled_at", "status", "expire_at", "used_traffic_bytes")).alias("r")
    )
    return chosen.join(latest, "uuid").select(
        "telegram_id", "uuid", F.col("r.status").alias("panel_status"),
        F.col("r.expire_at").alias("expire_at"), F.col("r.used_traffic_bytes").alias("used_bytes"),
    ).withColumn("panel_end", parse_expiry("expire_at"))


def reconcile_panel(polls: DataFrame, accounts: DataFrame, subs: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Decide create, update, deactivate or keep per control-plane user.

    The end date follows the control plane only when it reports ACTIVE and the
    two differ by more than a minute; usage follows when it differs by more
    than 0.01 GB; LIMITED and DISABLED statuses are copied, and an active row
    is never expired here. Rows stamped by a control-plane event within the
    last minute, or after `as_of`, are kept as they are.
    """
    panel = latest_panel_users(polls)
    acc = accounts.filter(F.col("telegram_id").isNotNull()).groupBy("telegram_id").agg(
        F.min(F.struct("id", "panel_uuid")).alias("a")
    ).select("telegram_id", F.col("a.id").alias("user_id"), F.col("a.panel_uuid").alias("account_uuid"))
    cur = current_subscription(subs).select("user_id", "subscription_id")
    sub_cols = subs.select(
        F.col("id").alias("subscription_id"), F.col("status").alias("sub_status"), "end_date", "traffic_used_gb",
        "last_webhook_update_at",
    )
    t = panel.join(acc, "telegram_id", "left").join(cur, "user_id", "left").join(sub_cols, "subscription_id", "left")
    used_gb = F.col("used_bytes") / F.lit(float(1 << 30))
    stamped = F.coalesce(F.col("last_webhook_update_at") > lit_ts(as_of - GUARD), F.lit(False))
    end_moves = (F.col("panel_status") == "ACTIVE") & F.col("panel_end").isNotNull() & (
        F.abs(F.unix_micros("panel_end") - F.unix_micros("end_date")) > END_DRIFT_US
    )
    usage_moves = F.coalesce(F.abs(used_gb - F.coalesce("traffic_used_gb", F.lit(0.0))) > USAGE_DRIFT_GB, F.lit(False))
    status_moves = F.col("panel_status").isin("LIMITED", "DISABLED") & (
        F.col("sub_status") != F.lower(F.col("panel_status"))
    )
    new_status = F.when(status_moves, F.lower(F.col("panel_status"))).otherwise(F.col("sub_status"))
    action = (
        F.when(F.col("user_id").isNull(), F.lit("create"))
        .when(F.col("subscription_id").isNull(), F.lit("create"))
        .when(stamped, F.lit("keep"))
        .when(end_moves | usage_moves | status_moves, F.lit("update"))
        .otherwise(F.lit("keep"))
    )
    decided = t.select(
        "uuid", "telegram_id", "user_id", "subscription_id", action.alias("action"),
        F.when(end_moves, F.col("panel_end")).otherwise(F.col("end_date")).alias("new_end_date"),
        F.when(usage_moves, used_gb).otherwise(F.col("traffic_used_gb")).alias("new_traffic_used_gb"),
        new_status.alias("new_status"),
    )
    seen = panel.select("telegram_id").distinct()
    live = subs.filter(F.col("status").isin("active", "trial") & (F.col("end_date") > lit_ts(as_of))).select(
        "user_id"
    ).distinct()
    orphans = (
        accounts.filter(F.col("panel_uuid").isNull())
        .join(seen, "telegram_id", "left_anti")
        .select(F.col("id").alias("user_id"), "telegram_id")
        .join(live, "user_id", "left_semi")
        .join(cur, "user_id", "left")
        .select(
            F.lit(None).cast("string").alias("uuid"), "telegram_id", "user_id", "subscription_id",
            F.lit("deactivate").alias("action"), F.lit(None).cast("timestamp").alias("new_end_date"),
            F.lit(None).cast("double").alias("new_traffic_used_gb"), F.lit("disabled").alias("new_status"),
        )
    )
    return decided.unionByName(orphans)


def _reconcile_sql() -> str:
    expiry = (
        r"CASE WHEN regexp_matches(expire_at, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|\+00:00|\+00:00\+00:00)$') "
        r"THEN CAST(regexp_extract(expire_at, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?)', 1) || '+00' AS TIMESTAMPTZ) END"
    )
    return f"""
WITH chosen AS ({DEDUP_PANEL_USERS_SQL}),
latest AS (
  SELECT uuid, arg_max_null(status, polled_at) AS panel_status, arg_max_null(expire_at, polled_at) AS expire_at,
    arg_max_null(used_traffic_bytes, polled_at) AS used_bytes
  FROM panel_polls GROUP BY uuid
), panel AS (
  SELECT c.telegram_id, c.uuid, l.panel_status, l.used_bytes, {expiry.replace('expire_at', 'l.expire_at')} AS panel_end
  FROM chosen c JOIN latest l USING (uuid)
), acc AS (SELECT telegram_id, MIN(id) AS user_id FROM accounts WHERE telegram_id IS NOT NULL GROUP BY 1),
cur AS ({CURRENT_SUBSCRIPTION_SQL}),
t AS (
  SELECT p.*, a.user_id, c.subscription_id, s.status AS sub_status, s.end_date, s.traffic_used_gb, s.last_webhook_update_at,
    p.used_bytes / 1073741824.0 AS used_gb
  FROM panel p LEFT JOIN acc a USING (telegram_id) LEFT JOIN cur c ON c.user_id = a.user_id
  LEFT JOIN subscriptions s ON s.id = c.subscription_id
), f AS (
  SELECT *,
    panel_status = 'ACTIVE' AND panel_end IS NOT NULL AND abs(epoch_us(panel_end) - epoch_us(end_date)) > 60000000 AS end_moves,
    COALESCE(abs(used_gb - COALESCE(traffic_used_gb, 0)) > 0.01, false) AS usage_moves,
    panel_status IN ('LIMITED', 'DISABLED') AND sub_status <> lower(panel_status) AS status_moves,
    COALESCE(last_webhook_update_at > TIMESTAMPTZ '2026-06-30 23:59:00+00', false) AS stamped
  FROM t
), live AS (
  SELECT DISTINCT user_id FROM subscriptions WHERE status IN ('active', 'trial') AND end_date > TIMESTAMPTZ '2026-07-01 00:00:00+00'
)
SELECT uuid, telegram_id, user_id, subscription_id,
  CASE WHEN user_id IS NULL OR subscription_id IS NULL THEN 'create' WHEN stamped THEN 'keep'
       WHEN end_moves OR usage_moves OR status_moves THEN 'update' ELSE 'keep' END AS action,
  CASE WHEN end_moves THEN panel_end ELSE end_date END AS new_end_date,
  CASE WHEN usage_moves THEN used_gb ELSE traffic_used_gb END AS new_traffic_used_gb,
  CASE WHEN status_moves THEN lower(panel_status) ELSE sub_status END AS new_status
FROM f
UNION ALL
SELECT NULL, a.telegram_id, a.id, c.subscription_id, 'deactivate', NULL, NULL, 'disabled'
FROM accounts a LEFT JOIN cur c ON c.user_id = a.id
WHERE a.panel_uuid IS NULL AND a.id IN (SELECT user_id FROM live)
  AND (a.telegram_id IS NULL OR a.telegram_id NOT IN (SELECT telegram_id FROM panel))
"""


RECONCILE_PANEL_SQL = _reconcile_sql()

"""Folding control-plane webhook events into subscription state.

Events are keyed by subscription and applied in (occurred_at, event_id)
order. The batch form hash-partitions events by subscription into a fixed
number of tasks, sorts within each task, and folds every subscription in one
pass of an Arrow-batched `mapInPandas` (many subscriptions per batch, none
gathered whole anywhere but its own task). The streaming form stores the events
and, in each micro-batch, folds the subscriptions with new ones again; the sink
keeps the newest row per subscription.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline.functions.exprs import json_long
from tallyline.sources.feeds import is_json_object
from tallyline.streaming.io import versioned_upsert, with_history

GIB = 1 << 30
GUARD_US = 60 * 1_000_000
# Control-plane events that change a subscription.
STATE_EVENTS = ("user.modified", "user.expired", "user.disabled", "user.enabled", "user.limited", "user.traffic_reset")
EVENT_COLS = ["event_id", "event_type", "t_us", "p_status", "p_expire_us", "p_limit", "p_used"]
BASE_COLS = ["s_status", "s_end_us", "s_limit", "s_used", "s_hook_us", "running_daily"]

SUB_STATE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("end_date", T.TimestampType()),
    T.StructField("traffic_limit_gb", T.IntegerType()),
    T.StructField("traffic_used_gb", T.DoubleType()),
    T.StructField("last_webhook_update_at", T.TimestampType()),
])


def event_rows(events: DataFrame, subs: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Applicable events joined to the subscription they change and its tariff's
    daily flag. Unknown types, unknown subscriptions and unparseable payloads
    drop here."""
    p = F.col("payload")
    parsed = events.filter(F.col("event_type").isin(*STATE_EVENTS) & is_json_object(p)).select(
        "event_id", "event_type", F.col("subscription_id").alias("id"),
        F.unix_micros("occurred_at").alias("t_us"), "occurred_at",
        F.lower(F.get_json_object(p, "$.data.status")).alias("p_status"),
        F.unix_micros(F.get_json_object(p, "$.data.expireAt").try_cast("timestamp")).alias("p_expire_us"),
        json_long(p, "$.data.trafficLimitBytes").alias("p_limit"),
        json_long(p, "$.data.usedTrafficBytes").alias("p_used"),
    )
    daily = tariffs.select(F.col("id").alias("tariff_id"), F.col("is_daily").alias("t_daily"))
    base = subs.join(daily, "tariff_id", "left").select(
        "id", F.col("status").alias("s_status"), F.unix_micros("end_date").alias("s_end_us"),
        F.col("traffic_limit_gb").alias("s_limit"), F.col("traffic_used_gb").alias("s_used"),
        F.unix_micros("last_webhook_update_at").alias("s_hook_us"),
        (F.coalesce("t_daily", F.lit(False)) & ~F.col("is_daily_paused")).alias("running_daily"),
    )
    return parsed.join(base, "id")


def _opt_int(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else int(v)


def _opt_float(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)


def initial_state(base: tuple) -> list:
    """[status, end_us, limit, used, hook_us, running_daily] from the subscription columns."""
    status, end_us, limit, used, hook_us, daily = base
    return [status, _opt_int(end_us), _opt_int(limit), _opt_float(used), _opt_int(hook_us), bool(daily)]


def apply_event(row: list, e: tuple) -> list:
    """One event (event_id, type, t_us, status, expire_us, limit, used) applied to a state."""
    _, kind, t, p_status, p_expire, p_limit, p_used = e
    t = int(t)
    status, end_us, _, _, hook_us, running_daily = row
    if kind == "user.expired" or kind == "user.disabled":
        skip = running_daily
        if kind == "user.disabled" and status == "active" and hook_us is not None:
            skip = skip or hook_us > t - GUARD_US
        if not skip:
            row[0] = "expired" if kind == "user.expired" else "disabled"
    elif kind == "user.limited":
        if status in ("active", "trial"):
            row[0] = "limited"
    elif kind == "user.enabled" or kind == "user.traffic_reset":
        if status in ("disabled", "limited") and end_us is not None and end_us > t:
            row[0] = "active"
        if kind == "user.traffic_reset":
            row[3] = 0.0
    elif kind == "user.modified":
        expire, limit, used = _opt_int(p_expire), _opt_int(p_limit), _opt_int(p_used)
        if expire is not None:
            row[1] = expire
        if limit is not None:
            row[2] = limit // GIB
        if used is not None:
            row[3] = used / GIB
        if isinstance(p_status, str):
            row[0] = p_status
    row[4] = t
    return row


def fold_events(row: list, events: list[tuple]) -> list:
    """Apply events in (occurred_at, event_id) order; repeated event ids count once."""
    seen = set()
    for e in sorted(events, key=lambda x: (int(x[2]), int(x[0]))):
        if e[0] in seen:
            continue
        seen.add(e[0])
        row = apply_event(row, e)
    return row


def _tuples(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return list(zip(*[pdf[c].tolist() for c in cols]))


def _output(ids: list[int], rows: list[list]) -> pd.DataFrame:
    def ts(values):
        return pd.to_datetime(pd.Series([None if v is None else v for v in values], dtype="float64"), unit="us")

    return pd.DataFrame({
        "id": pd.Series(ids, dtype="int64"),
        "status": pd.Series([r[0] for r in rows], dtype="object"),
        "end_date": ts([r[1] for r in rows]),
        "traffic_limit_gb": pd.array([r[2] for r in rows], dtype="Int32"),
        "traffic_used_gb": pd.Series([r[3] for r in rows], dtype="float64"),
        "last_webhook_update_at": ts([r[4] for r in rows]),
    })


def apply_panel_events_batch(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Batch form: every subscription's events folded in event-time order.

    Rows are hash-partitioned by subscription into `partitions` tasks (the
    session's shuffle partitions by default) and sorted within each task; the
    fold walks each task's rows once, one subscription after another.
    """
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = ["id", *EVENT_COLS, *BASE_COLS]
    ordered = rows.select(*cols).repartition(n, "id").sortWithinPartitions("id", "t_us", "event_id")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cur_id, cur_base, cur_events = None, None, []
        done_ids, done_rows = [], []
        for pdf in batches:
            for r in _tuples(pdf, cols):
                sub_id = r[0]
                if sub_id != cur_id:
                    if cur_id is not None:
                        done_ids.append(cur_id)
                        done_rows.append(fold_events(initial_state(cur_base), cur_events))
                    cur_id, cur_base, cur_events = sub_id, r[8:], []
                cur_events.append(r[1:8])
            if done_ids:
                yield _output(done_ids, done_rows)
                done_ids, done_rows = [], []
        if cur_id is not None:
            yield _output([cur_id], [fold_events(initial_state(cur_base), cur_events)])

    return ordered.mapInPandas(run, SUB_STATE)


def event_batch_writer(subs: DataFrame, tariffs: DataFrame, folder: str):
    """`foreachBatch` function writing the state of each subscription that a batch has events of.

    Every event is kept. The touched subscriptions are folded again from their
    original rows, so an event lands in its place in event time however late it
    arrives. Subscriptions without new events aren't looked at.
    """
    put = versioned_upsert(f"{folder}/states")

    def write(batch: DataFrame, batch_id: int) -> None:
        events = with_history(batch, f"{folder}/events", ["subscription_id"], "subscription_id").dropDuplicates(["event_id"])
        put(apply_panel_events_batch(event_rows(events, subs, tariffs)), batch_id)

    return write


# The same fold as a recursive query: each subscription's events in
# (occurred_at, event_id) order, one step per event.
APPLY_PANEL_EVENTS_SQL = r"""
WITH RECURSIVE ev AS (
  SELECT e.subscription_id AS id, e.event_id, e.event_type AS k, e.occurred_at AS t,
    lower(json_extract_string(e.payload, '$.data.status')) AS p_status,
    TRY_CAST(json_extract_string(e.payload, '$.data.expireAt') AS TIMESTAMPTZ) AS p_expire,
    CASE WHEN regexp_matches(json_extract_string(e.payload, '$.data.trafficLimitBytes'), '^-?[0-9]+$')
         THEN TRY_CAST(json_extract_string(e.payload, '$.data.trafficLimitBytes') AS BIGINT) END AS p_limit,
    CASE WHEN regexp_matches(json_extract_string(e.payload, '$.data.usedTrafficBytes'), '^-?[0-9]+$')
         THEN TRY_CAST(json_extract_string(e.payload, '$.data.usedTrafficBytes') AS BIGINT) END AS p_used,
    ROW_NUMBER() OVER (PARTITION BY e.subscription_id ORDER BY e.occurred_at, e.event_id) AS rn
  FROM (SELECT DISTINCT ON (event_id) * FROM panel_events) e
  WHERE e.event_type IN ('user.modified', 'user.expired', 'user.disabled', 'user.enabled', 'user.limited', 'user.traffic_reset')
    AND (CASE WHEN json_valid(e.payload) THEN json_type(e.payload) = 'OBJECT' ELSE false END)
    AND e.subscription_id IN (SELECT id FROM subscriptions)
), base AS (
  SELECT s.id, s.status, s.end_date, s.traffic_limit_gb AS lim, s.traffic_used_gb AS used, s.last_webhook_update_at AS hook,
    COALESCE(t.is_daily, false) AND NOT s.is_daily_paused AS daily
  FROM subscriptions s LEFT JOIN tariffs t ON t.id = s.tariff_id
  WHERE s.id IN (SELECT id FROM ev)
), walk(id, rn, status, end_date, lim, used, hook, daily) AS (
  SELECT id, 0, status, end_date, CAST(lim AS BIGINT), used, hook, daily FROM base
  UNION ALL
  SELECT id, rn, CASE WHEN NOT ok THEN status WHEN k = 'user.expired' THEN 'expired' WHEN k = 'user.disabled' THEN 'disabled'
           WHEN k = 'user.limited' THEN 'limited' WHEN k IN ('user.enabled', 'user.traffic_reset') THEN 'active'
           ELSE COALESCE(p_status, status) END,
    CASE WHEN ok AND k = 'user.modified' THEN COALESCE(p_expire, end_date) ELSE end_date END,
    CASE WHEN ok AND k = 'user.modified' THEN COALESCE(CAST(FLOOR(p_limit / 1073741824.0) AS BIGINT), lim) ELSE lim END,
    CASE WHEN k = 'user.traffic_reset' THEN 0.0
         WHEN ok AND k = 'user.modified' THEN COALESCE(p_used / 1073741824.0, used) ELSE used END,
    t,
    daily
  FROM (
    SELECT w.id, e.rn, w.status, w.end_date, w.lim, w.used, w.hook, w.daily, e.k, e.t, e.p_status, e.p_expire, e.p_limit, e.p_used,
      CASE
        WHEN e.k IN ('user.expired', 'user.disabled') THEN NOT (w.daily OR (e.k = 'user.disabled' AND w.status = 'active'
             AND w.hook IS NOT NULL AND w.hook > e.t - INTERVAL 60 SECOND))
        WHEN e.k = 'user.limited' THEN w.status IN ('active', 'trial')
        WHEN e.k IN ('user.enabled', 'user.traffic_reset') THEN COALESCE(w.status IN ('disabled', 'limited') AND w.end_date > e.t, false)
        ELSE true
      END AS ok
    FROM walk w JOIN ev e ON e.id = w.id AND e.rn = w.rn + 1
  )
)
SELECT id, status, end_date, CAST(lim AS INTEGER) AS traffic_limit_gb, used AS traffic_used_gb, hook AS last_webhook_update_at
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY rn DESC) AS r FROM walk) WHERE r = 1
"""

"""Subscription lifecycle: effective state, current subscription per account,
and the selections behind expiry, renewal, warning and win-back messages.

Per-account picks ("the current subscription", "the newest one") are arg-max
aggregates over a struct of the sort keys: they combine map-side, so an
account holding a large share of all subscriptions never lands whole in one
task, unlike a window partitioned by account. Small dimensions (tariffs) are
broadcast behind a size check by the caller.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline import settings
from tallyline.functions.exprs import clamp, days_between, floor_days, is_live, lit_ts

DAY = dt.timedelta(days=1)
HOUR = dt.timedelta(hours=1)


def with_tariff_daily(subs: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Subscriptions with their tariff's `is_daily` (null when no or unknown tariff)."""
    return subs.join(
        tariffs.select(F.col("id").alias("tariff_id"), F.col("is_daily").alias("tariff_is_daily")),
        "tariff_id",
        "left",
    )


def not_daily() -> Column:
    return ~F.coalesce(F.col("tariff_is_daily"), F.lit(False))


def running_daily() -> Column:
    """On a daily tariff that is not paused."""
    return F.coalesce(F.col("tariff_is_daily"), F.lit(False)) & ~F.col("is_daily_paused")


def subscription_state(subs: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Effective status, whole days left, used percent and a trial/paid label."""
    ended = F.col("status").isin(*settings.LIVE_STATUSES) & (F.col("end_date") <= lit_ts(as_of))
    effective = F.when(ended, F.lit("expired")).otherwise(F.col("status"))
    used = F.when(F.col("traffic_limit_gb") <= 0, F.lit(0.0)).otherwise(
        F.least(
            F.lit(100.0),
            F.coalesce(F.col("traffic_used_gb"), F.lit(0.0)) / F.col("traffic_limit_gb") * 100.0,
        )
    )
    label = F.concat(
        F.when(F.col("is_trial"), F.lit("trial_")).otherwise(F.lit("paid_")),
        F.when(effective.isin(*settings.LIVE_STATUSES), F.lit("active")).otherwise(F.lit("expired")),
    )
    return subs.select(
        "id",
        effective.alias("effective_status"),
        F.greatest(F.lit(0), floor_days("end_date", lit_ts(as_of))).cast("long").alias("days_left"),
        used.alias("used_percent"),
        label.alias("label"),
    )


SUBSCRIPTION_STATE_SQL = """
SELECT id,
  CASE WHEN status IN ('active','trial') AND end_date <= TIMESTAMPTZ '2026-07-01 00:00:00+00' THEN 'expired' ELSE status END AS effective_status,
  CAST(GREATEST(0, FLOOR((epoch_us(end_date) - epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00')) / 86400000000.0)) AS BIGINT) AS days_left,
  CASE WHEN traffic_limit_gb <= 0 THEN 0.0 ELSE LEAST(100.0, COALESCE(traffic_used_gb, 0) / traffic_limit_gb * 100.0) END AS used_percent,
  (CASE WHEN is_trial THEN 'trial_' ELSE 'paid_' END) ||
  (CASE WHEN status IN ('active','trial') AND end_date > TIMESTAMPTZ '2026-07-01 00:00:00+00' THEN 'active' ELSE 'expired' END) AS label
FROM subscriptions
"""


def current_subscription(subs: DataFrame) -> DataFrame:
    """One subscription per account: active first, then trial, then latest end, then id."""
    rank = F.when(F.col("status") == "active", 2).when(F.col("status") == "trial", 1).otherwise(0)
    best = F.max(F.struct(rank.alias("r"), F.col("end_date"), F.col("id"), F.col("status"), F.col("tariff_id")))
    return subs.groupBy("user_id").agg(best.alias("b")).select(
        "user_id",
        F.col("b.id").alias("subscription_id"),
        F.col("b.status").alias("status"),
        F.col("b.end_date").alias("end_date"),
        F.col("b.tariff_id").alias("tariff_id"),
    )


CURRENT_SUBSCRIPTION_SQL = """
SELECT user_id, id AS subscription_id, status, end_date, tariff_id FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY
    CASE WHEN status = 'active' THEN 0 WHEN status = 'trial' THEN 1 ELSE 2 END, end_date DESC, id DESC) AS rn
  FROM subscriptions
) WHERE rn = 1
"""


def latest_end_subscription(subs: DataFrame) -> DataFrame:
    """Per account, the subscription with the latest end (ties to the larger id)."""
    best = F.max(F.struct(F.col("end_date"), F.col("id"), F.col("status")))
    return subs.groupBy("user_id").agg(best.alias("b")).select(
        "user_id", F.col("b.id").alias("subscription_id"), F.col("b.status").alias("status"),
        F.col("b.end_date").alias("end_date"),
    )


def dedup_subscriptions(subs: DataFrame) -> DataFrame:
    """Keep each account's newest subscription (greatest created_at, id); list the rest."""
    newest = subs.groupBy("user_id").agg(F.max(F.struct("created_at", "id")).getField("id").alias("kept_id"))
    return subs.select("id", "user_id").join(newest, "user_id").select(
        "id", "user_id", (F.col("id") == F.col("kept_id")).alias("keep"), "kept_id"
    )


DEDUP_SUBSCRIPTIONS_SQL = """
SELECT id, user_id, id = kept_id AS keep, kept_id FROM (
  SELECT id, user_id, FIRST_VALUE(id) OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) AS kept_id
  FROM subscriptions
)
"""


def expiry_candidates(
    subs: DataFrame, accounts: DataFrame, tariffs: DataFrame, as_of: dt.datetime, days: int = 3
) -> DataFrame:
    """Active subscriptions of active accounts ending by `as_of + days` (ended ones too).

    Running daily tariffs renew themselves and are left out; subscriptions with
    no or an unknown tariff stay in.
    """
    active_accounts = accounts.filter(F.col("status") == "active").select(F.col("id").alias("user_id"))
    rows = with_tariff_daily(subs.filter(F.col("status") == "active"), tariffs)
    rows = rows.filter((F.col("end_date") <= lit_ts(as_of + days * DAY)) & ~running_daily())
    return rows.join(active_accounts, "user_id", "left_semi").select(
        "id", "user_id", "end_date", (F.col("end_date") <= lit_ts(as_of)).alias("ended")
    )


EXPIRY_CANDIDATES_SQL = """
SELECT s.id, s.user_id, s.end_date, s.end_date <= TIMESTAMPTZ '2026-07-01 00:00:00+00' AS ended
FROM subscriptions s JOIN accounts a ON a.id = s.user_id AND a.status = 'active'
LEFT JOIN tariffs t ON t.id = s.tariff_id
WHERE s.status = 'active' AND s.end_date <= TIMESTAMPTZ '2026-07-04 00:00:00+00'
  AND NOT (COALESCE(t.is_daily, false) AND NOT s.is_daily_paused)
"""


def autopay_candidates(subs: DataFrame, tariffs: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Paid, non-daily autopay subscriptions due within their renewal horizon.

    Active ones, or expired within the last two hours; the horizon is the
    subscription's own lead time capped at 3 days.
    """
    rows = with_tariff_daily(subs, tariffs).filter(
        ~F.col("is_trial") & F.col("autopay_enabled") & not_daily()
        & (
            (F.col("status") == "active")
            | ((F.col("status") == "expired")
               & F.col("end_date").between(lit_ts(as_of - 2 * HOUR), lit_ts(as_of)))
        )
    )
    horizon = F.least(
        F.when(F.col("autopay_days_before") > 0, F.col("autopay_days_before")).otherwise(F.lit(3)), F.lit(3)
    ).cast("int")
    days_left = floor_days("end_date", lit_ts(as_of))
    return rows.select("id", "user_id", days_left.alias("days_left"), horizon.alias("horizon")).filter(
        F.col("days_left") <= F.col("horizon")
    )


AUTOPAY_CANDIDATES_SQL = """
SELECT * FROM (
  SELECT s.id, s.user_id,
    CAST(FLOOR((epoch_us(s.end_date) - epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00')) / 86400000000.0) AS BIGINT) AS days_left,
    CAST(LEAST(CASE WHEN s.autopay_days_before > 0 THEN s.autopay_days_before ELSE 3 END, 3) AS INTEGER) AS horizon
  FROM subscriptions s LEFT JOIN tariffs t ON t.id = s.tariff_id
  WHERE NOT s.is_trial AND s.autopay_enabled AND NOT COALESCE(t.is_daily, false)
    AND (s.status = 'active' OR (s.status = 'expired'
         AND s.end_date BETWEEN TIMESTAMPTZ '2026-06-30 22:00:00+00' AND TIMESTAMPTZ '2026-07-01 00:00:00+00'))
) WHERE days_left <= horizon
"""


def account_warnings(subs: DataFrame, accounts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Usage warnings at each account's threshold and opt-in low-balance warnings.

    The threshold comes from the account's notification settings (default 80,
    clamped to 50..99); low-balance warnings need the opt-in, an autopay
    subscription ending within 3 days and a balance under the account's
    threshold (default 100 kopeks).
    """
    ns = F.col("notification_settings")
    acc = accounts.filter(F.col("telegram_id").isNotNull() & (F.col("status") == "active")).select(
        F.col("id").alias("user_id"),
        "balance_kopeks",
        clamp(F.coalesce(ns.getField("traffic_warning_percent"), F.lit(80)), 50, 99).alias("warn_pct"),
        F.coalesce(ns.getField("low_balance_warning"), F.lit(False)).alias("low_opt_in"),
        F.coalesce(ns.getField("low_balance_threshold_kopeks"), F.lit(100)).alias("low_threshold"),
    )
    rows = subs.join(acc, "user_id")
    usage = (
        is_live(as_of) & (F.col("traffic_limit_gb") > 0)
        & (F.col("traffic_used_gb") / F.col("traffic_limit_gb") * 100.0 >= F.col("warn_pct"))
    )
    low = (
        F.col("low_opt_in") & F.col("autopay_enabled")
        & (F.col("end_date") > lit_ts(as_of)) & (F.col("end_date") <= lit_ts(as_of + 3 * DAY))
        & (F.col("balance_kopeks") < F.col("low_threshold"))
    )
    kinds = F.array_compact(F.array(F.when(usage, F.lit("usage")), F.when(low, F.lit("low_balance"))))
    return rows.select(F.col("id").alias("subscription_id"), "user_id", F.explode(kinds).alias("kind"))


ACCOUNT_WARNINGS_SQL = """
WITH a AS (
  SELECT id AS user_id, balance_kopeks,
    LEAST(GREATEST(COALESCE(notification_settings.traffic_warning_percent, 80), 50), 99) AS warn_pct,
    COALESCE(notification_settings.low_balance_warning, false) AS low_opt_in,
    COALESCE(notification_settings.low_balance_threshold_kopeks, 100) AS low_threshold
  FROM accounts WHERE telegram_id IS NOT NULL AND status = 'active'
), r AS (SELECT s.*, a.balance_kopeks, a.warn_pct, a.low_opt_in, a.low_threshold FROM subscriptions s JOIN a USING (user_id))
SELECT id AS subscription_id, user_id, 'usage' AS kind FROM r
WHERE status IN ('active','trial') AND end_date > TIMESTAMPTZ '2026-07-01 00:00:00+00' AND traffic_limit_gb > 0
  AND traffic_used_gb / traffic_limit_gb * 100.0 >= warn_pct
UNION ALL
SELECT id, user_id, 'low_balance' FROM r
WHERE low_opt_in AND autopay_enabled AND end_date > TIMESTAMPTZ '2026-07-01 00:00:00+00'
  AND end_date <= TIMESTAMPTZ '2026-07-04 00:00:00+00' AND balance_kopeks < low_threshold
"""


def inactive_users(accounts: DataFrame, subs: DataFrame, as_of: dt.datetime, months: int = 3) -> DataFrame:
    """Active accounts idle for more than `months * 30` days with no subscription
    ending on or after that cutoff."""
    cutoff = lit_ts(as_of - months * 30 * DAY)
    recent = subs.filter(F.col("end_date") >= cutoff).select(F.col("user_id").alias("id"))
    idle = accounts.filter(
        (F.col("status") == "active") & F.col("last_activity").isNotNull() & (F.col("last_activity") < cutoff)
    )
    return idle.join(recent, "id", "left_anti").select(F.col("id").alias("user_id"), "last_activity")


INACTIVE_USERS_SQL = """
SELECT id AS user_id, last_activity FROM accounts a
WHERE status = 'active' AND last_activity IS NOT NULL AND last_activity < TIMESTAMPTZ '2026-04-02 00:00:00+00'
  AND NOT EXISTS (SELECT 1 FROM subscriptions s WHERE s.user_id = a.id AND s.end_date >= TIMESTAMPTZ '2026-04-02 00:00:00+00')
"""


def expiry_reminders(
    subs: DataFrame,
    accounts: DataFrame,
    tariffs: DataFrame,
    as_of: dt.datetime,
    bands_days: tuple[int, ...] = (3, 1),
    trial_hours: int = 2,
    sent: DataFrame | None = None,
) -> DataFrame:
    """The tightest reminder band of each live subscription, honouring opt-outs.

    Paid subscriptions get the smallest of `bands_days` that covers their end;
    trials get one `trial_hours` band. `sent` (subscription_id, band) removes
    reminders already delivered.
    """
    acc = accounts.filter(
        (F.col("status") == "active") & F.col("telegram_id").isNotNull()
        & F.coalesce(F.col("notification_settings.expiry_warnings"), F.lit(True))
    ).select(F.col("id").alias("user_id"))
    rows = with_tariff_daily(subs, tariffs).join(acc, "user_id", "left_semi")
    after_now = F.col("end_date") > lit_ts(as_of)
    band = None
    for d in sorted(bands_days, reverse=True):
        cond = F.col("end_date") <= lit_ts(as_of + d * DAY)
        band = F.when(cond, F.lit(f"{d}d")) if band is None else F.when(cond, F.lit(f"{d}d")).otherwise(band)
    widest = lit_ts(as_of + max(bands_days) * DAY)
    paid = (
        ~F.col("is_trial") & (F.col("status") == "active") & not_daily() & after_now
        & (F.col("end_date") <= widest)
    )
    trial = (
        F.col("is_trial") & F.col("status").isin(*settings.LIVE_STATUSES) & after_now
        & (F.col("end_date") <= lit_ts(as_of + trial_hours * HOUR))
    )
    out = rows.filter(paid | trial).select(
        F.col("id").alias("subscription_id"),
        "user_id",
        F.when(F.col("is_trial"), F.lit(f"{trial_hours}h")).otherwise(band).alias("band"),
    )
    if sent is not None:
        out = out.join(sent.select("subscription_id", "band"), ["subscription_id", "band"], "left_anti")
    return out


EXPIRY_REMINDERS_SQL = """
SELECT s.id AS subscription_id, s.user_id,
  CASE WHEN s.is_trial THEN '2h' WHEN s.end_date <= TIMESTAMPTZ '2026-07-02 00:00:00+00' THEN '1d' ELSE '3d' END AS band
FROM subscriptions s JOIN accounts a ON a.id = s.user_id
LEFT JOIN tariffs t ON t.id = s.tariff_id
WHERE a.status = 'active' AND a.telegram_id IS NOT NULL AND COALESCE(a.notification_settings.expiry_warnings, true)
  AND s.end_date > TIMESTAMPTZ '2026-07-01 00:00:00+00'
  AND ((NOT s.is_trial AND s.status = 'active' AND NOT COALESCE(t.is_daily, false)
        AND s.end_date <= TIMESTAMPTZ '2026-07-04 00:00:00+00')
    OR (s.is_trial AND s.status IN ('active','trial') AND s.end_date <= TIMESTAMPTZ '2026-07-01 02:00:00+00'))
"""

# Win-back waves: (name, first day since end, day it closes, discount percent).
WINBACK_WAVES = (("reminder", 1, 2, 0), ("offer_10", 2, 4, 10), ("offer_20", 5, 6, 20))


def winback_waves(
    subs: DataFrame,
    tariffs: DataFrame,
    as_of: dt.datetime,
    waves=WINBACK_WAVES,
    sent: DataFrame | None = None,
) -> DataFrame:
    """Ended paid non-daily subscriptions placed in a win-back wave by days since end."""
    rows = with_tariff_daily(subs, tariffs).filter(
        ~F.col("is_trial") & not_daily()
        & ((F.col("status") == "expired") | ((F.col("status") == "active") & (F.col("end_date") <= lit_ts(as_of))))
    ).withColumn("d", days_between(lit_ts(as_of), "end_date"))
    wave = F.lit(None).cast("string")
    pct = F.lit(None).cast("int")
    for name, lo, hi, p in reversed(waves):
        inside = (F.col("d") >= lo) & (F.col("d") < hi)
        wave = F.when(inside, F.lit(name)).otherwise(wave)
        pct = F.when(inside, F.lit(p)).otherwise(pct)
    out = rows.select(
        F.col("id").alias("subscription_id"), "user_id", wave.alias("wave"), pct.alias("discount_percent")
    ).filter(F.col("wave").isNotNull())
    if sent is not None:
        out = out.join(sent.select("subscription_id", "wave"), ["subscription_id", "wave"], "left_anti")
    return out


WINBACK_WAVES_SQL = """
SELECT * FROM (
  SELECT s.id AS subscription_id, s.user_id,
    CASE WHEN d >= 1 AND d < 2 THEN 'reminder' WHEN d >= 2 AND d < 4 THEN 'offer_10' WHEN d >= 5 AND d < 6 THEN 'offer_20' END AS wave,
    CAST(CASE WHEN d >= 1 AND d < 2 THEN 0 WHEN d >= 2 AND d < 4 THEN 10 WHEN d >= 5 AND d < 6 THEN 20 END AS INTEGER) AS discount_percent
  FROM (SELECT *, (epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(end_date)) / 86400000000.0 AS d FROM subscriptions) s
  LEFT JOIN tariffs t ON t.id = s.tariff_id
  WHERE NOT s.is_trial AND NOT COALESCE(t.is_daily, false)
    AND (s.status = 'expired' OR (s.status = 'active' AND s.end_date <= TIMESTAMPTZ '2026-07-01 00:00:00+00'))
) WHERE wave IS NOT NULL
"""


def audience_segments(
    accounts: DataFrame, subs: DataFrame, panel_events: DataFrame, tariffs: DataFrame, autopay_failures: DataFrame, as_of: dt.datetime
) -> DataFrame:
    """Broadcast audiences: each active account's segments, and segment sizes.

    `autopay_failures` has the user_id and created_at of renewals that could
    not be charged; those of the last seven days make an audience.

    Trials and running daily tariffs, which always end within a day, are not
    `expiring`.

    Subscription rules mean "any of the account's subscriptions". Flags come
    from one aggregate per account (combined map-side), then every matching
    label is exploded. Rows with `section = 'member'` list (segment, user_id);
    rows with `section = 'size'` give each segment's member count.
    """
    live = is_live(as_of)
    paid_live = live & ~F.col("is_trial")
    trial_live = live & F.col("is_trial")
    zero = F.coalesce(F.col("traffic_used_gb"), F.lit(0.0)) <= 0

    def ends_within(days: int) -> Column:
        return live & (F.col("end_date") <= lit_ts(as_of + days * DAY))

    ended = (F.col("status").isin("expired", "disabled")) | (F.col("end_date") <= lit_ts(as_of))
    renewable = (F.col("status") == "active") & ~F.col("is_trial") & ~running_daily()
    flags = with_tariff_daily(subs, tariffs).groupBy("user_id").agg(
        F.bool_or(live).alias("live"),
        F.bool_or(paid_live).alias("paid_live"),
        F.bool_or(trial_live).alias("trial_live"),
        F.bool_or(renewable & ends_within(3)).alias("ending_3d"),
        F.bool_or(ends_within(7)).alias("ending_7d"),
        F.bool_or(ended).alias("any_ended"),
        F.bool_or(paid_live & zero).alias("paid_zero"),
        F.bool_or(trial_live & zero).alias("trial_zero"),
        F.bool_or(F.col("status") == "disabled").alias("any_disabled"),
        F.bool_or(trial_live & (F.col("end_date") <= lit_ts(as_of + 3 * DAY))).alias("trial_ending"),
        F.bool_or(F.col("is_trial") & (F.col("end_date") <= lit_ts(as_of))).alias("trial_ended"),
        F.array_sort(F.collect_set(F.when(live, F.col("tariff_id")))).alias("live_tariffs"),
    )
    limited = (
        panel_events.filter(
            (F.col("event_type") == "user.limited") & (F.col("occurred_at") >= lit_ts(as_of - 7 * DAY))
            & (F.col("occurred_at") < lit_ts(as_of))
        )
        .select(F.col("subscription_id").alias("id"))
        .join(subs.select("id", "user_id"), "id")
        .select("user_id")
        .distinct()
        .withColumn("limited_7d", F.lit(True))
    )
    unpaid = autopay_failures.filter(
        (F.col("created_at") >= lit_ts(as_of - 7 * DAY)) & (F.col("created_at") < lit_ts(as_of))
    ).select("user_id").distinct().withColumn("autopay_failed", F.lit(True))
    acc = accounts.filter(F.col("status") == "active").select(
        F.col("id").alias("user_id"), "balance_kopeks", "has_had_paid_subscription", "referred_by_id",
        "created_at", "last_activity",
    )
    t = acc.join(flags, "user_id", "left").join(limited, "user_id", "left").join(unpaid, "user_id", "left")
    midnight = lit_ts(dt.datetime.combine(as_of.date(), dt.time(), tzinfo=as_of.tzinfo))

    def b(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(False))

    def idle(days: int) -> Column:
        return F.col("last_activity").isNull() | (F.col("last_activity") < lit_ts(as_of - days * DAY))

    def signup(days: int) -> Column:
        return F.col("created_at") >= lit_ts(as_of - days * DAY)

    rules = [
        ("all", F.lit(True)),
        ("active", b("paid_live")),
        ("trial", b("trial_live")),
        ("no", ~b("live")),
        ("expiring", b("ending_3d")),
        ("expiring_subscribers", b("ending_7d")),
        ("expired", ~b("live") & (b("any_ended") | (F.col("live").isNull() & F.col("has_had_paid_subscription")))),
        ("active_zero", b("paid_zero")),
        ("trial_zero", b("trial_zero")),
        ("zero", b("paid_zero") | b("trial_zero")),
        ("canceled_subscribers", b("any_disabled")),
        ("trial_ending", b("trial_ending")),
        ("trial_expired", ~b("live") & b("trial_ended")),
        ("traffic_limited_7d", b("limited_7d")),
        ("autopay_failed", b("autopay_failed")),
        ("low_balance", (F.col("balance_kopeks") > 0) & (F.col("balance_kopeks") < 10_000)),
        ("inactive_30d", idle(30)),
        ("inactive_60d", idle(60)),
        ("inactive_90d", idle(90)),
        ("signup_today", F.col("created_at") >= midnight),
        ("signup_week", signup(7)),
        ("signup_month", signup(30)),
        ("active_today", F.col("last_activity") >= midnight),
        ("inactive_week", idle(7)),
        ("inactive_month", idle(30)),
        ("referrals", F.col("referred_by_id").isNotNull()),
        ("direct", F.col("referred_by_id").isNull()),
    ]
    labels = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    tariff_labels = F.transform(
        F.coalesce(F.col("live_tariffs"), F.array().cast("array<bigint>")),
        lambda x: F.concat(F.lit("tariff_"), x.cast("string")),
    )
    members = t.select("user_id", F.explode(F.concat(labels, tariff_labels)).alias("segment"))
    sizes = members.groupBy("segment").agg(F.count(F.lit(1)).alias("size"))
    return members.select(
        F.lit("member").alias("section"), "segment", "user_id", F.lit(None).cast("long").alias("size")
    ).unionByName(
        sizes.select(F.lit("size").alias("section"), "segment", F.lit(None).cast("long").alias("user_id"), "size")
    )


def _segments_sql() -> str:
    now = "TIMESTAMPTZ '2026-07-01 00:00:00+00'"

    def ago(days: int) -> str:
        return f"(TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL {days} DAY)"

    def ahead(days: int) -> str:
        return f"(TIMESTAMPTZ '2026-07-01 00:00:00+00' + INTERVAL {days} DAY)"

    live = f"(s.status IN ('active','trial') AND s.end_date > {now})"
    rules = [
        ("all", "true"),
        ("active", "COALESCE(paid_live, false)"),
        ("trial", "COALESCE(trial_live, false)"),
        ("no", "NOT COALESCE(live, false)"),
        ("expiring", "COALESCE(ending_3d, false)"),
        ("expiring_subscribers", "COALESCE(ending_7d, false)"),
        ("expired", "NOT COALESCE(live, false) AND (COALESCE(any_ended, false) OR (live IS NULL AND has_had_paid_subscription))"),
        ("active_zero", "COALESCE(paid_zero, false)"),
        ("trial_zero", "COALESCE(trial_zero, false)"),
        ("zero", "COALESCE(paid_zero, false) OR COALESCE(trial_zero, false)"),
        ("canceled_subscribers", "COALESCE(any_disabled, false)"),
        ("trial_ending", "COALESCE(trial_ending, false)"),
        ("trial_expired", "NOT COALESCE(live, false) AND COALESCE(trial_ended, false)"),
        ("traffic_limited_7d", "lim.user_id IS NOT NULL"),
        ("autopay_failed", f"user_id IN (SELECT user_id FROM account_records WHERE kind = 'subscription_event' AND state = 'autopay_failed' "
                           f"AND created_at >= {ago(7)} AND created_at < {now})"),
        ("low_balance", "balance_kopeks > 0 AND balance_kopeks < 10000"),
        ("inactive_30d", f"last_activity IS NULL OR last_activity < {ago(30)}"),
        ("inactive_60d", f"last_activity IS NULL OR last_activity < {ago(60)}"),
        ("inactive_90d", f"last_activity IS NULL OR last_activity < {ago(90)}"),
        ("signup_today", f"created_at >= {now}"),
        ("signup_week", f"created_at >= {ago(7)}"),
        ("signup_month", f"created_at >= {ago(30)}"),
        ("active_today", f"COALESCE(last_activity >= {now}, false)"),
        ("inactive_week", f"last_activity IS NULL OR last_activity < {ago(7)}"),
        ("inactive_month", f"last_activity IS NULL OR last_activity < {ago(30)}"),
        ("referrals", "referred_by_id IS NOT NULL"),
        ("direct", "referred_by_id IS NULL"),
    ]
    members = "\n  UNION ALL ".join(f"SELECT '{n}' AS segment, user_id FROM t WHERE {c}" for n, c in rules)
    return f"""
WITH f AS (
  SELECT s.user_id,
    BOOL_OR({live}) AS live,
    BOOL_OR({live} AND NOT s.is_trial) AS paid_live,
    BOOL_OR({live} AND s.is_trial) AS trial_live,
    BOOL_OR({live} AND s.end_date <= {ahead(3)} AND s.status = 'active' AND NOT s.is_trial AND NOT (COALESCE(d.is_daily, false) AND NOT s.is_daily_paused)) AS ending_3d,
    BOOL_OR({live} AND s.end_date <= {ahead(7)}) AS ending_7d,
    BOOL_OR(s.status IN ('expired', 'disabled') OR s.end_date <= {now}) AS any_ended,
    BOOL_OR({live} AND NOT s.is_trial AND COALESCE(s.traffic_used_gb, 0) <= 0) AS paid_zero,
    BOOL_OR({live} AND s.is_trial AND COALESCE(s.traffic_used_gb, 0) <= 0) AS trial_zero,
    BOOL_OR(s.status = 'disabled') AS any_disabled,
    BOOL_OR({live} AND s.is_trial AND s.end_date <= {ahead(3)}) AS trial_ending,
    BOOL_OR(s.is_trial AND s.end_date <= {now}) AS trial_ended,
    list_sort(list_distinct(list(s.tariff_id) FILTER (WHERE {live} AND s.tariff_id IS NOT NULL))) AS live_tariffs
  FROM subscriptions s LEFT JOIN tariffs d ON d.id = s.tariff_id GROUP BY s.user_id
), lim AS (
  SELECT DISTINCT s.user_id FROM panel_events e JOIN subscriptions s ON s.id = e.subscription_id
  WHERE e.event_type = 'user.limited' AND e.occurred_at >= {ago(7)} AND e.occurred_at < {now}
), t AS (
  SELECT a.id AS user_id, a.balance_kopeks, a.has_had_paid_subscription, a.referred_by_id, a.created_at, a.last_activity,
    f.* EXCLUDE (user_id), lim.user_id IS NOT NULL AS limited
  FROM accounts a LEFT JOIN f ON f.user_id = a.id LEFT JOIN lim ON lim.user_id = a.id WHERE a.status = 'active'
), m AS (
  {members.replace("lim.user_id IS NOT NULL", "limited")}
  UNION ALL SELECT 'tariff_' || CAST(x AS VARCHAR), user_id FROM (SELECT user_id, UNNEST(live_tariffs) AS x FROM t)
)
SELECT 'member' AS section, segment, user_id, NULL::BIGINT AS size FROM m
UNION ALL SELECT 'size', segment, NULL::BIGINT, COUNT(*) FROM m GROUP BY segment
"""


AUDIENCE_SEGMENTS_SQL = _segments_sql()

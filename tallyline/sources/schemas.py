"""Declared schemas of the business tables.

Tables are always read with these schemas, never inferred, so a scan over
thousands of files never opens footers to guess types and a drifted file fails
loudly instead of silently widening a column.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
B = T.BooleanType()
D = T.DoubleType()
TS = T.TimestampType()
DT = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


NOTIFICATION_SETTINGS = _struct(
    ("expiry_warnings", B),
    ("traffic_warning_percent", I),
    ("low_balance_warning", B),
    ("low_balance_threshold_kopeks", L),
)

ACCOUNTS = _struct(
    ("id", L), ("telegram_id", L), ("auth_type", S), ("username", S),
    ("first_name", S), ("last_name", S), ("email", S), ("status", S),
    ("balance_kopeks", L), ("has_had_paid_subscription", B),
    ("has_made_first_topup", B), ("referred_by_id", L), ("referral_code", S),
    ("referral_commission_percent", I), ("partner_status", S),
    ("promo_group_id", L), ("promo_offer_discount_percent", I),
    ("promo_offer_discount_expires_at", TS), ("panel_uuid", S),
    ("notification_settings", NOTIFICATION_SETTINGS),
    ("created_at", TS), ("last_activity", TS),
)

SUBSCRIPTIONS = _struct(
    ("id", L), ("user_id", L), ("tariff_id", L), ("status", S), ("is_trial", B),
    ("start_date", TS), ("end_date", TS), ("traffic_limit_gb", I),
    ("traffic_used_gb", D), ("purchased_traffic_gb", I), ("device_limit", I),
    ("connected_squads", T.ArrayType(S)), ("autopay_enabled", B),
    ("autopay_days_before", I), ("is_daily_paused", B),
    ("last_daily_charge_at", TS), ("last_webhook_update_at", TS),
    ("panel_uuid", S), ("created_at", TS), ("updated_at", TS),
)

LEDGER = _struct(
    ("id", L), ("user_id", L), ("type", S), ("amount_kopeks", L),
    ("description", S), ("payment_method", S), ("external_id", S),
    ("is_completed", B), ("created_at", TS), ("completed_at", TS),
)

TARIFFS = _struct(
    ("id", L), ("name", S), ("is_active", B), ("traffic_limit_gb", I),
    ("device_limit", I), ("device_price_kopeks", L),
    ("period_prices", T.MapType(S, L)), ("is_daily", B),
    ("daily_price_kopeks", L), ("custom_days_enabled", B),
    ("price_per_day_kopeks", L), ("min_days", I), ("max_days", I),
    ("custom_traffic_enabled", B), ("traffic_price_per_gb_kopeks", L),
    ("min_traffic_gb", I), ("max_traffic_gb", I),
    ("allowed_squads", T.ArrayType(S)),
)

PROMO_GROUPS = _struct(
    ("id", L), ("name", S), ("priority", I), ("server_discount_percent", I),
    ("traffic_discount_percent", I), ("device_discount_percent", I),
    ("period_discounts", T.MapType(S, L)),
    ("auto_assign_total_spent_kopeks", L), ("apply_discounts_to_addons", B),
    ("is_default", B),
)

CAMPAIGNS = _struct(
    ("id", L), ("name", S), ("start_parameter", S), ("bonus_type", S),
    ("balance_bonus_kopeks", L), ("is_active", B), ("partner_user_id", L),
    ("created_at", TS),
)

CAMPAIGN_SIGNUPS = _struct(
    ("id", L), ("campaign_id", L), ("user_id", L), ("bonus_type", S),
    ("balance_bonus_kopeks", L), ("created_at", TS),
)

REFERRAL_EARNINGS = _struct(
    ("id", L), ("user_id", L), ("referral_id", L), ("amount_kopeks", L),
    ("reason", S), ("campaign_id", L), ("created_at", TS),
)

NODE_USAGE = _struct(
    ("user_uuid", S), ("node_uuid", S), ("usage_date", DT), ("total_bytes", L),
)

PANEL_POLLS = _struct(
    ("uuid", S), ("polled_at", TS), ("telegram_id", L), ("email", S),
    ("status", S), ("expire_at", S), ("used_traffic_bytes", L),
    ("traffic_limit", S), ("last_node_uuid", S),
)

PANEL_EVENTS = _struct(
    ("event_id", L), ("event_type", S), ("user_uuid", S), ("telegram_id", L),
    ("subscription_id", L), ("occurred_at", TS), ("received_at", TS),
    ("payload", S),
)

PAYMENT_CALLBACKS = _struct(
    ("callback_id", L), ("provider", S), ("local_id", L), ("external_id", S),
    ("user_id", L), ("amount_kopeks", L), ("currency", S), ("status", S),
    ("is_paid", B), ("kind", S), ("created_at", TS), ("received_at", TS),
    ("payload", S),
)

# The shared application event log; `ts` is stored without a zone and means UTC.
EVENTS = _struct(
    ("event_id", L), ("ts", T.TimestampNTZType()), ("user_id", L),
    ("event_type", S), ("value", D), ("props", S),
)

SERVERS = _struct(("squad_uuid", S), ("price_kopeks", L), ("is_available", B), ("max_users", L), ("current_users", L))

POLLS = _struct(
    ("id", L), ("title", S), ("reward_amount_kopeks", L),
    ("options", T.ArrayType(_struct(("question_id", L), ("option_id", L), ("text", S)))),
)

# One row for anything that hangs on an account; `kind` says what.
ACCOUNT_RECORDS = _struct(
    ("id", L), ("kind", S), ("user_id", L), ("state", S), ("amount", L), ("created_at", TS), ("expires_at", TS),
    ("subscription_id", L), ("poll_id", L), ("answers", T.ArrayType(L)),
    ("prize", _struct(("type", S), ("name", S), ("value_kopeks", L))),
)

LEGACY_SUBSCRIPTIONS = _struct(
    ("id", L), ("owner_telegram_id", L), ("tariff_name", S), ("panel_uuid", S), ("created_at", TS), ("updated_at", TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "legacy_subscriptions": LEGACY_SUBSCRIPTIONS,
    "servers": SERVERS,
    "polls": POLLS,
    "account_records": ACCOUNT_RECORDS,
    "accounts": ACCOUNTS,
    "subscriptions": SUBSCRIPTIONS,
    "ledger": LEDGER,
    "tariffs": TARIFFS,
    "promo_groups": PROMO_GROUPS,
    "campaigns": CAMPAIGNS,
    "campaign_signups": CAMPAIGN_SIGNUPS,
    "referral_earnings": REFERRAL_EARNINGS,
    "node_usage": NODE_USAGE,
    "panel_polls": PANEL_POLLS,
    "panel_events": PANEL_EVENTS,
    "payment_callbacks": PAYMENT_CALLBACKS,
    "events": EVENTS,
}

# Tables whose size is fixed by the business (a handful of tariffs, groups and
# campaigns), not by the number of accounts; only these are broadcast.
DIMENSIONS = frozenset({"tariffs", "promo_groups", "campaigns"})

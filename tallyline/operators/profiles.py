"""Account profile checks, admin search and blocklist screening."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline import settings
from tallyline.functions.exprs import completed_of, money
from tallyline.functions.ranking import global_position

# Contact-data shape rules.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"
USERNAME_PATTERN = r"^[A-Za-z0-9_]{5,32}$"
MAX_NAME_LENGTH = 64


def clean_username(c: Column) -> Column:
    """Username with padding and one leading '@' removed."""
    return F.regexp_replace(F.trim(c), r"^@", "")


def profile_quality(accounts: DataFrame) -> DataFrame:
    """Per-rule failure counts over all accounts: (rule, failures, checked)."""
    email = F.trim(F.col("email"))
    user = clean_username(F.col("username"))
    agg = accounts.agg(
        F.count("email").alias("email_checked"),
        F.count_if(F.col("email").isNotNull() & ~email.rlike(EMAIL_PATTERN)).alias("email_failures"),
        F.count("username").alias("username_checked"),
        F.count_if(F.col("username").isNotNull() & ~user.rlike(USERNAME_PATTERN)).alias("username_failures"),
        F.count(F.lit(1)).alias("identity_checked"),
        F.count_if(F.col("telegram_id").isNull() & F.col("email").isNull()).alias("identity_failures"),
        F.count("first_name").alias("name_length_checked"),
        F.count_if(F.length("first_name") > MAX_NAME_LENGTH).alias("name_length_failures"),
    )
    rules = ["email", "username", "identity", "name_length"]
    return agg.select(
        F.inline(F.array(*[
            F.struct(F.lit(r).alias("rule"), F.col(f"{r}_failures").alias("failures"), F.col(f"{r}_checked").alias("checked"))
            for r in rules
        ]))
    )


PROFILE_QUALITY_SQL = r"""
SELECT 'email' AS rule, COUNT(*) FILTER (WHERE email IS NOT NULL AND NOT regexp_matches(trim(email), '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$')) AS failures,
  COUNT(email) AS checked FROM accounts
UNION ALL
SELECT 'username', COUNT(*) FILTER (WHERE username IS NOT NULL AND NOT regexp_matches(regexp_replace(trim(username), '^@', ''), '^[A-Za-z0-9_]{5,32}$')),
  COUNT(username) FROM accounts
UNION ALL
SELECT 'identity', COUNT(*) FILTER (WHERE telegram_id IS NULL AND email IS NULL), COUNT(*) FROM accounts
UNION ALL
SELECT 'name_length', COUNT(*) FILTER (WHERE length(first_name) > 64), COUNT(first_name) FROM accounts
"""


def email_domain(c: Column) -> Column:
    """Text after the last '@' of the trimmed, lower-cased address; null without '@'."""
    e = F.lower(F.trim(c))
    return F.when(e.contains("@"), F.substring_index(e, "@", -1))


def disposable_email_flags(accounts: DataFrame, domains=settings.DISPOSABLE_DOMAINS) -> DataFrame:
    """Accounts whose email domain is a known disposable-mail domain."""
    return accounts.select(F.col("id").alias("user_id"), email_domain(F.col("email")).alias("domain")).filter(
        F.col("domain").isin(*domains)
    )


DISPOSABLE_EMAIL_FLAGS_SQL = """
SELECT id AS user_id, split_part(lower(trim(email)), '@', -1) AS domain FROM accounts
WHERE strpos(lower(trim(email)), '@') > 0
  AND split_part(lower(trim(email)), '@', -1) IN ('throwaway.test', 'minute-mail.test', 'trashbox.invalid')
"""


def text_match(query: str) -> Column:
    """Case-insensitive (Unicode) substring match in the name and contact fields;
    an all-digits query matches the Telegram id exactly instead."""
    if query.isdigit():
        return F.col("telegram_id") == F.lit(int(query))
    q = query.lower()
    fields = ["username", "first_name", "last_name", "email"]
    return F.exists(
        F.array(*[F.coalesce(F.lower(F.col(c)), F.lit("")) for c in fields]), lambda x: x.contains(q)
    )


SEARCH_SORTS = ("spent", "purchases", "balance", "activity", "traffic")


def search_users(
    accounts: DataFrame,
    subs: DataFrame,
    ledger: DataFrame,
    as_of: dt.datetime,
    query: str | None,
    status: str | None = "active",
    live_only: bool = True,
    tariff_id: int | None = None,
    promo_group_id: int | None = None,
    campaign_id: int | None = None,
    signups: DataFrame | None = None,
    referrer_id: int | None = None,
    sort: str = "spent",
) -> DataFrame:
    """Admin user search with filters and a sort, numbered 1.. in order.

    Filters (each optional): account status; holding a live active
    subscription (on `tariff_id` when given); promo group; a sign-up through
    `campaign_id` (needs `signups`); referrer; and `query`, found
    case-insensitively in username, names or email, or equal to the Telegram
    id when it is all digits. Sort by `spent` (subscription spending),
    `purchases`, `balance`, `activity` (last activity) or `traffic` (used GB
    over all subscriptions), descending with nulls last, then newest account,
    then id.
    """
    if sort not in SEARCH_SORTS:
        raise ValueError(f"sort must be one of {SEARCH_SORTS}")
    hits = accounts
    if status is not None:
        hits = hits.filter(F.col("status") == status)
    if query:
        hits = hits.filter(text_match(query))
    if promo_group_id is not None:
        hits = hits.filter(F.col("promo_group_id") == promo_group_id)
    if referrer_id is not None:
        hits = hits.filter(F.col("referred_by_id") == referrer_id)
    if live_only or tariff_id is not None:
        live = subs.filter((F.col("status") == "active") & (F.col("end_date") > F.lit(as_of)))
        if tariff_id is not None:
            live = live.filter(F.col("tariff_id") == tariff_id)
        hits = hits.join(live.select(F.col("user_id").alias("id")), "id", "left_semi")
    if campaign_id is not None and signups is not None:
        hits = hits.join(
            signups.filter(F.col("campaign_id") == campaign_id).select(F.col("user_id").alias("id")), "id", "left_semi"
        )
    pays = ledger.filter(completed_of(settings.SUBPAY)).groupBy(F.col("user_id").alias("id")).agg(
        F.sum(money()).alias("spent_kopeks"), F.count(F.lit(1)).alias("purchases")
    )
    rows = hits.join(pays, "id", "left")
    if sort == "traffic":
        traffic = subs.groupBy(F.col("user_id").alias("id")).agg(F.sum("traffic_used_gb").alias("traffic_gb"))
        rows = rows.join(traffic, "id", "left")
    key = {
        "spent": F.col("spent_kopeks"), "purchases": F.col("purchases"), "balance": F.col("balance_kopeks"),
        "activity": F.col("last_activity"), "traffic": F.col("traffic_gb"),
    }[sort]
    rows = rows.select(F.col("id").alias("user_id"), "spent_kopeks", "created_at", key.alias("_sort"))
    order = [F.col("_sort").desc_nulls_last(), F.col("created_at").desc(), F.col("user_id").desc()]
    return global_position(rows, order).select(F.col("position").cast("int").alias("position"), "user_id", "spent_kopeks")


SEARCH_USERS_SQL = """
WITH sp AS (SELECT user_id, SUM(ABS(amount_kopeks)) AS spent FROM ledger WHERE is_completed AND type = 'subscription_payment' GROUP BY 1),
h AS (
  SELECT a.id, a.created_at, CAST(sp.spent AS BIGINT) AS spent_kopeks FROM accounts a LEFT JOIN sp ON sp.user_id = a.id
  WHERE a.status = 'active'
    AND EXISTS (SELECT 1 FROM subscriptions s WHERE s.user_id = a.id AND s.status = 'active' AND s.end_date > TIMESTAMPTZ '2026-07-01 00:00:00+00')
    AND (contains(lower(COALESCE(a.username, '')), 'mir') OR contains(lower(COALESCE(a.first_name, '')), 'mir')
      OR contains(lower(COALESCE(a.last_name, '')), 'mir') OR contains(lower(COALESCE(a.email, '')), 'mir'))
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY spent_kopeks DESC NULLS LAST, created_at DESC, id DESC) AS INTEGER) AS position,
  id AS user_id, spent_kopeks FROM h
"""


def screen_users(
    accounts: DataFrame,
    blocklist: DataFrame,
    admin_ids: DataFrame | None = None,
    domains=settings.DISPOSABLE_DOMAINS,
) -> DataFrame:
    """Blocklist screening of accounts.

    A hit by Telegram id wins; otherwise the case-folded username without '@'
    is matched. Admins (`admin_ids`, one `id` column) are exempt. Every
    account on a disposable email domain is flagged too. One row per account
    with a finding: user_id, matched_by ('telegram_id', 'username' or null),
    reason, disposable_domain.
    """
    by_id = blocklist.filter(F.col("telegram_id").isNotNull()).groupBy("telegram_id").agg(
        F.min("reason").alias("id_reason")
    )
    names = blocklist.select(F.lower(clean_username(F.col("username"))).alias("uname"), "reason").filter(
        F.col("uname").isNotNull() & (F.col("uname") != "")
    ).groupBy("uname").agg(F.min("reason").alias("name_reason"))
    acc = accounts.select(
        F.col("id").alias("user_id"), "telegram_id",
        F.lower(clean_username(F.col("username"))).alias("uname"),
        email_domain(F.col("email")).alias("domain"),
    )
    if admin_ids is not None:
        acc = acc.join(admin_ids.select(F.col("id").alias("user_id")), "user_id", "left_anti")
    t = acc.join(by_id, "telegram_id", "left").join(names, "uname", "left")
    matched = F.when(F.col("id_reason").isNotNull(), F.lit("telegram_id")).when(
        F.col("name_reason").isNotNull(), F.lit("username")
    )
    out = t.select(
        "user_id", matched.alias("matched_by"), F.coalesce("id_reason", "name_reason").alias("reason"),
        F.when(F.col("domain").isin(*domains), F.col("domain")).alias("disposable_domain"),
    )
    return out.filter(F.col("matched_by").isNotNull() | F.col("disposable_domain").isNotNull())


def display_names(accounts: DataFrame) -> DataFrame:
    """A display name per account: full name, else username, else `ID<telegram
    id>`, else the email's local part, else `User<id>`; angle brackets and
    ampersands are replaced so the name is safe in markup."""
    full = F.trim(F.concat_ws(" ", F.trim("first_name"), F.trim("last_name")))
    user = clean_username(F.col("username"))
    local = F.substring_index(F.trim("email"), "@", 1)
    name = F.coalesce(
        F.nullif(full, F.lit("")),
        F.nullif(user, F.lit("")),
        F.when(F.col("telegram_id").isNotNull(), F.concat(F.lit("ID"), F.col("telegram_id").cast("string"))),
        F.when(F.trim("email").contains("@"), F.nullif(local, F.lit(""))),
        F.concat(F.lit("User"), F.col("id").cast("string")),
    )
    safe = F.translate(name, "<>&", "‹›＆")
    return accounts.select(F.col("id").alias("user_id"), safe.alias("display_name"))

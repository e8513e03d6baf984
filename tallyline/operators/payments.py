"""Provider payments: one canonical shape from raw callbacks, status classes,
the verification queue, and idempotent ledger ingestion.

A payment is one (provider, local_id) with one to three notices; retried
callbacks repeat whole rows and count once. Every per-payment figure is an
arg-max/arg-min aggregate over structs of (received_at, callback_id), which
combines map-side, so a payment (or provider) with many notices never needs
its rows gathered in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline import settings
from tallyline.functions.exprs import lit_ts, ratio_half_even

PAYMENT_KEY = ["provider", "local_id"]
# The provider that carries its amount only as a suffix of the payload description.
AMOUNT_IN_DESCRIPTION = "wata"
KIND_TO_TYPE = {"balance_topup": settings.DEPOSIT, "subscription": settings.SUBPAY, "gift": settings.GIFT}


def status_word() -> Column:
    return F.lower(F.trim(F.col("status")))


def notice_amount() -> Column:
    """The notice's amount; for the description-suffix provider, the integer after the last ':'."""
    desc = F.get_json_object(F.col("payload"), "$.description")
    tail = F.trim(F.regexp_extract(desc, r":([^:]*)$", 1))
    suffix = F.when(tail.rlike(r"^-?\d+$"), tail.try_cast("long"))
    return F.when(F.col("provider") == AMOUNT_IN_DESCRIPTION, suffix).otherwise(F.col("amount_kopeks"))


def notice_paid() -> Column:
    return (F.col("is_paid") == F.lit(True)) | (F.col("is_paid").isNull() & status_word().isin(*settings.PAID_STATUS_WORDS))


def dedup_callbacks(callbacks: DataFrame) -> DataFrame:
    """Retried callbacks repeat whole rows: keep one per callback_id."""
    return callbacks.dropDuplicates(["callback_id"])


def unified_payments(callbacks: DataFrame) -> DataFrame:
    """Provider payments in one canonical shape, classed by their latest notice."""
    rows = dedup_callbacks(callbacks).withColumn("amount", notice_amount())
    order = [F.col("received_at"), F.col("callback_id")]

    def latest_non_null(c: str) -> Column:
        return F.max(F.when(F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("v")))).getField("v")

    agg = rows.groupBy(*PAYMENT_KEY).agg(
        F.max(F.struct(*order, F.col("is_paid"), status_word().alias("word"), F.col("amount"))).alias("last"),
        latest_non_null("external_id").alias("external_id"),
        latest_non_null("user_id").alias("user_id"),
        F.min("created_at").alias("created_at"),
        F.max("received_at").alias("updated_at"),
    )
    word = F.col("last.word")
    cls = (
        F.when((F.col("last.is_paid") == F.lit(True)) | word.isin(*settings.PAID_STATUS_WORDS), "paid")
        .when(word.isin(*settings.CANCELLED_STATUS_WORDS), "cancelled")
        .otherwise("pending")
    )
    return agg.select(
        *PAYMENT_KEY, "external_id", "user_id", F.col("last.amount").alias("amount_kopeks"),
        cls.alias("status_class"), "created_at", "updated_at",
    )


_PAID_WORDS = ", ".join(f"'{w}'" for w in settings.PAID_STATUS_WORDS)
_CANCEL_WORDS = ", ".join(f"'{w}'" for w in settings.CANCELLED_STATUS_WORDS)

_PAYMENTS_SQL = f"""
WITH c AS (
  SELECT *, lower(trim(status)) AS word,
    CASE WHEN provider = 'wata' THEN TRY_CAST(NULLIF(trim(regexp_extract(json_extract_string(payload, '$.description'), ':([^:]*)$', 1)), '') AS BIGINT)
         ELSE amount_kopeks END AS amount
  FROM (SELECT DISTINCT ON (callback_id) * FROM payment_callbacks)
), p AS (
  SELECT provider, local_id,
    arg_max(external_id, (received_at, callback_id)) FILTER (WHERE external_id IS NOT NULL) AS external_id,
    arg_max(user_id, (received_at, callback_id)) FILTER (WHERE user_id IS NOT NULL) AS user_id,
    arg_max_null(amount, (received_at, callback_id)) AS amount_kopeks,
    arg_max_null(is_paid, (received_at, callback_id)) AS last_paid,
    arg_max_null(word, (received_at, callback_id)) AS last_word,
    MIN(created_at) AS created_at, MAX(received_at) AS updated_at
  FROM c GROUP BY 1, 2
), u AS (
  SELECT provider, local_id, external_id, user_id, amount_kopeks,
    CASE WHEN last_paid IS TRUE OR last_word IN ({_PAID_WORDS}) THEN 'paid'
         WHEN last_word IN ({_CANCEL_WORDS}) THEN 'cancelled' ELSE 'pending' END AS status_class,
    created_at, updated_at
  FROM p
)
"""

UNIFIED_PAYMENTS_SQL = _PAYMENTS_SQL + "SELECT * FROM u"


def payment_status_breakdown(payments: DataFrame) -> DataFrame:
    """Per provider: payments by class, paid amount and success rate."""
    agg = payments.groupBy("provider").agg(
        F.count_if(F.col("status_class") == "paid").alias("paid"),
        F.count_if(F.col("status_class") == "cancelled").alias("cancelled"),
        F.count_if(F.col("status_class") == "pending").alias("pending"),
        F.sum(F.when(F.col("status_class") == "paid", F.col("amount_kopeks"))).alias("paid_kopeks"),
    )
    total = F.col("paid") + F.col("cancelled") + F.col("pending")
    return agg.select(
        "provider", "paid", "cancelled", "pending", F.coalesce("paid_kopeks", F.lit(0)).cast("long").alias("paid_kopeks"),
        ratio_half_even(F.col("paid"), total, 1).alias("success_rate"),
    )


PAYMENT_STATUS_BREAKDOWN_SQL = _PAYMENTS_SQL + """
SELECT provider, COUNT(*) FILTER (WHERE status_class = 'paid') AS paid,
  COUNT(*) FILTER (WHERE status_class = 'cancelled') AS cancelled, COUNT(*) FILTER (WHERE status_class = 'pending') AS pending,
  CAST(COALESCE(SUM(amount_kopeks) FILTER (WHERE status_class = 'paid'), 0) AS BIGINT) AS paid_kopeks,
  ROUND_EVEN(COUNT(*) FILTER (WHERE status_class = 'paid') * 100.0 / COUNT(*), 1) AS success_rate
FROM u GROUP BY provider
"""


def payment_verification_queue(payments: DataFrame, as_of: dt.datetime, hours: int = 24) -> DataFrame:
    """Pending payments first seen in the `hours` before `as_of`, for manual checks."""
    since = lit_ts(as_of - dt.timedelta(hours=hours))
    return payments.filter(
        (F.col("status_class") == "pending") & (F.col("created_at") >= since) & (F.col("created_at") < lit_ts(as_of))
    ).select(*PAYMENT_KEY, "user_id", "external_id", "created_at")


PAYMENT_VERIFICATION_QUEUE_SQL = _PAYMENTS_SQL + """
SELECT provider, local_id, user_id, external_id, created_at FROM u
WHERE status_class = 'pending' AND created_at >= TIMESTAMPTZ '2026-06-30 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
"""


def paid_payments(callbacks: DataFrame) -> DataFrame:
    """Paid payments with the fields of their earliest paid notice."""
    rows = dedup_callbacks(callbacks).withColumn("amount", notice_amount()).withColumn("paid", notice_paid())
    first_paid = F.min(
        F.when(
            F.col("paid"),
            F.struct("received_at", "callback_id", "user_id", "external_id", "created_at", "kind", "amount"),
        )
    )
    agg = rows.groupBy(*PAYMENT_KEY).agg(first_paid.alias("f")).filter(F.col("f").isNotNull())
    return agg.select(
        *PAYMENT_KEY, F.col("f.external_id").alias("external_id"), F.col("f.user_id").alias("user_id"),
        F.col("f.kind").alias("kind"), F.col("f.amount").alias("amount"), F.col("f.created_at").alias("created_at"),
    )


def to_ledger_rows(paid: DataFrame) -> DataFrame:
    """Ledger rows for paid payments: debits negative, method = provider."""
    type_ = F.lit(None).cast("string")
    for kind, t in KIND_TO_TYPE.items():
        type_ = F.when(F.col("kind") == kind, F.lit(t)).otherwise(type_)
    signed = F.when(type_ == settings.DEPOSIT, F.col("amount")).otherwise(-F.col("amount"))
    return paid.filter(F.col("user_id").isNotNull() & (F.col("amount") > 0)).select(
        *PAYMENT_KEY, "external_id", "user_id", type_.alias("type"), signed.cast("long").alias("amount_kopeks"),
        F.col("provider").alias("payment_method"), F.lit(True).alias("is_completed"), "created_at",
    )


def ingest_payments(callbacks: DataFrame, ledger: DataFrame, ingested: DataFrame | None = None) -> DataFrame:
    """New ledger rows for paid payments not yet in the ledger (batch form).

    A payment is skipped when the ledger already holds its (external_id,
    method), or when an earlier ingestion (`ingested`, rows of this output)
    already appended its (provider, local_id); so a run over the same input
    plus its own output adds nothing.
    """
    rows = to_ledger_rows(paid_payments(callbacks))
    held = ledger.filter(F.col("external_id").isNotNull()).select(
        "external_id", F.col("payment_method").alias("provider")
    )
    if ingested is not None:
        held = held.unionByName(
            ingested.filter(F.col("external_id").isNotNull()).select("external_id", "provider")
        )
        rows = rows.join(ingested.select(*PAYMENT_KEY), PAYMENT_KEY, "left_anti")
    with_id = rows.filter(F.col("external_id").isNotNull()).join(held.distinct(), ["external_id", "provider"], "left_anti")
    return with_id.unionByName(rows.filter(F.col("external_id").isNull())).select(
        "provider", "local_id", "external_id", "user_id", "type", "amount_kopeks", "payment_method",
        "is_completed", "created_at",
    )


INGEST_PAYMENT_CALLBACKS_SQL = f"""
WITH c AS (
  SELECT *, CASE WHEN provider = 'wata' THEN TRY_CAST(NULLIF(trim(regexp_extract(json_extract_string(payload, '$.description'), ':([^:]*)$', 1)), '') AS BIGINT)
         ELSE amount_kopeks END AS amount,
    (is_paid IS TRUE OR (is_paid IS NULL AND lower(trim(status)) IN ({_PAID_WORDS}))) AS paid
  FROM (SELECT DISTINCT ON (callback_id) * FROM payment_callbacks)
), f AS (
  SELECT provider, local_id,
    arg_min_null(user_id, (received_at, callback_id)) AS user_id, arg_min_null(external_id, (received_at, callback_id)) AS external_id,
    arg_min_null(created_at, (received_at, callback_id)) AS created_at, arg_min_null(kind, (received_at, callback_id)) AS kind,
    arg_min_null(amount, (received_at, callback_id)) AS amount
  FROM c WHERE paid GROUP BY 1, 2
)
SELECT provider, local_id, external_id, user_id,
  CASE kind WHEN 'balance_topup' THEN 'deposit' WHEN 'subscription' THEN 'subscription_payment' WHEN 'gift' THEN 'gift_payment' END AS type,
  CAST(CASE WHEN kind = 'balance_topup' THEN amount ELSE -amount END AS BIGINT) AS amount_kopeks,
  provider AS payment_method, true AS is_completed, created_at
FROM f
WHERE user_id IS NOT NULL AND amount > 0
  AND NOT (external_id IS NOT NULL AND EXISTS (
    SELECT 1 FROM ledger l WHERE l.external_id = f.external_id AND l.payment_method = f.provider))
"""


def payment_ledger_gaps(payments: DataFrame, ledger: DataFrame) -> DataFrame:
    """Provider payments against the ledger, per (external_id, provider).

    Issues: 'missing_in_ledger' (paid at the provider, no ledger row with that
    external id and method), 'not_paid_at_provider' (a completed ledger row
    from a provider whose payment is not paid there, or unknown to it), and
    'amount_mismatch' (both present, amounts differ). One full outer join of
    two tables reduced to one row per key.
    """
    providers = payments.select("provider").distinct()
    paid = payments.filter((F.col("status_class") == "paid") & F.col("external_id").isNotNull()).groupBy(
        "external_id", "provider"
    ).agg(F.min("local_id").alias("local_id"), F.max("amount_kopeks").alias("provider_amount"))
    booked = (
        ledger.filter(F.col("is_completed") & F.col("external_id").isNotNull())
        .join(providers.withColumnRenamed("provider", "payment_method"), "payment_method", "left_semi")
        .groupBy("external_id", F.col("payment_method").alias("provider"))
        .agg(F.min("id").alias("ledger_id"), F.sum(F.abs("amount_kopeks")).alias("ledger_amount"))
    )
    t = paid.join(booked, ["external_id", "provider"], "full_outer")
    issue = (
        F.when(F.col("ledger_id").isNull(), F.lit("missing_in_ledger"))
        .when(F.col("local_id").isNull(), F.lit("not_paid_at_provider"))
        .when(~F.col("provider_amount").eqNullSafe(F.col("ledger_amount")), F.lit("amount_mismatch"))
    )
    return t.select(
        "provider", "external_id", "local_id", "ledger_id", issue.alias("issue"), "provider_amount",
        F.col("ledger_amount").cast("long").alias("ledger_amount"),
    ).filter(F.col("issue").isNotNull())


PAYMENT_LEDGER_GAPS_SQL = _PAYMENTS_SQL + """
, paid AS (
  SELECT external_id, provider, MIN(local_id) AS local_id, MAX(amount_kopeks) AS provider_amount FROM u
  WHERE status_class = 'paid' AND external_id IS NOT NULL GROUP BY 1, 2
), booked AS (
  SELECT external_id, payment_method AS provider, MIN(id) AS ledger_id, SUM(ABS(amount_kopeks)) AS ledger_amount FROM ledger
  WHERE is_completed AND external_id IS NOT NULL AND payment_method IN (SELECT DISTINCT provider FROM payment_callbacks)
  GROUP BY 1, 2
), t AS (
  SELECT COALESCE(p.provider, b.provider) AS provider, COALESCE(p.external_id, b.external_id) AS external_id,
    p.local_id, b.ledger_id, p.provider_amount, CAST(b.ledger_amount AS BIGINT) AS ledger_amount
  FROM paid p FULL OUTER JOIN booked b ON p.external_id = b.external_id AND p.provider = b.provider
)
SELECT provider, external_id, local_id, ledger_id,
  CASE WHEN ledger_id IS NULL THEN 'missing_in_ledger' WHEN local_id IS NULL THEN 'not_paid_at_provider'
       WHEN provider_amount IS DISTINCT FROM ledger_amount THEN 'amount_mismatch' END AS issue,
  provider_amount, ledger_amount
FROM t
WHERE ledger_id IS NULL OR local_id IS NULL OR provider_amount IS DISTINCT FROM ledger_amount
"""


def search_payments(callbacks: DataFrame, accounts: DataFrame, texts: list[str]) -> DataFrame:
    """Payments that match any of `texts`, one row per text and payment.

    `@name` is looked for in the payer's username, digits alone are the
    payer's Telegram id, another text with an @ is looked for in the payer's
    email, and anything else in the invoice id. Case doesn't matter, and no
    character is a wildcard.
    """
    order = F.struct("received_at", "callback_id")
    latest = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct(order.alias("at"), F.col(c).alias("v")))).getField("v")
    found = dedup_callbacks(callbacks).groupBy(*PAYMENT_KEY).agg(
        latest("user_id").alias("user_id"), latest("external_id").alias("external_id"),
        F.max(F.struct(order.alias("at"), status_word().alias("v"))).getField("v").alias("status"), F.min("created_at").alias("created_at"),
    )
    payers = accounts.select(F.col("id").alias("user_id"), "username", "email", "telegram_id")

    def matches(text: str) -> Column:
        if text.startswith("@"):
            return F.contains(F.lower("username"), F.lower(F.lit(text[1:])))
        if text.isascii() and text.isdigit():
            return F.col("telegram_id") == F.lit(text).try_cast("long")
        return F.contains(F.lower("email" if "@" in text else "external_id"), F.lower(F.lit(text)))

    hits = F.array_compact(F.array(*(F.when(matches(text), F.lit(text)) for text in dict.fromkeys(texts))))
    return found.join(payers, "user_id", "left").select(
        F.explode(hits).alias("search"), *PAYMENT_KEY, "user_id", "external_id", "status", "created_at"
    )


SEARCH_PAYMENTS_SQL = """
WITH c AS (SELECT DISTINCT ON (callback_id) * FROM payment_callbacks), p AS (
  SELECT provider, local_id, arg_max(user_id, (received_at, callback_id)) FILTER (WHERE user_id IS NOT NULL) AS user_id,
    arg_max(external_id, (received_at, callback_id)) FILTER (WHERE external_id IS NOT NULL) AS external_id,
    arg_max_null(lower(trim(status)), (received_at, callback_id)) AS status, MIN(created_at) AS created_at
  FROM c GROUP BY 1, 2
), t AS (
  SELECT '@_vpn' AS search UNION ALL SELECT '1@P' UNION ALL SELECT 'PAY_00'
  UNION ALL SELECT CAST(telegram_id AS VARCHAR) FROM accounts WHERE id = 1 AND telegram_id IS NOT NULL
)
SELECT t.search, p.* FROM t JOIN (p LEFT JOIN accounts a ON a.id = p.user_id) ON CASE
  WHEN search = '@_vpn' THEN contains(lower(a.username), '_vpn') WHEN search = '1@P' THEN contains(lower(a.email), '1@p')
  WHEN search = 'PAY_00' THEN contains(lower(p.external_id), 'pay_00') ELSE CAST(a.telegram_id AS VARCHAR) = search END
"""

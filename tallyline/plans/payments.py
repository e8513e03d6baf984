"""Bundled provider-payment jobs over the tables under `root`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import payments
from tallyline.settings import DEFAULT_AS_OF
from tallyline.sources.tables import Tables


def unified_payments(spark: SparkSession, root: str) -> DataFrame:
    """All provider payments in one canonical shape with their status class."""
    return payments.unified_payments(Tables(spark, root).payment_callbacks)


def payment_status_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per provider: payments by class, paid amount and success rate."""
    return payments.payment_status_breakdown(payments.unified_payments(Tables(spark, root).payment_callbacks))


def payment_verification_queue(spark: SparkSession, root: str) -> DataFrame:
    """Pending payments of the last 24 hours."""
    unified = payments.unified_payments(Tables(spark, root).payment_callbacks)
    return payments.payment_verification_queue(unified, DEFAULT_AS_OF, 24)


def payment_ledger_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Provider payments and ledger rows that disagree."""
    t = Tables(spark, root)
    return payments.payment_ledger_gaps(payments.unified_payments(t.payment_callbacks), t.ledger)


def search_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments by username, email, invoice id, and the Telegram id of the first account."""
    t = Tables(spark, root)
    first = t.accounts.filter("id = 1 and telegram_id is not null").select(F.col("telegram_id").cast("string")).take(1)
    return payments.search_payments(t.payment_callbacks, t.accounts, ["@_vpn", "1@P", "PAY_00", *(r[0] for r in first)])

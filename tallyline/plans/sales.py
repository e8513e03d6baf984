"""Bundled sales and ledger reports: each reads the tables under `root` and
runs one operator with the standard parameters (as of the end of the data)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import sales, statements
from tallyline.settings import DEFAULT_AS_OF, ts
from tallyline.sources.pages import read_list_page, write_sorted_list
from tallyline.sources.storage import run_folder
from tallyline.sources.tables import Tables

JUNE_START = ts("2026-06-01 00:00:00")
JUNE_LAST_SECOND = ts("2026-06-30 23:59:59")
MAY_SECOND = ts("2026-05-02 00:00:00")


def revenue_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Real-provider revenue per UTC day over the 30 days before `as_of`."""
    return sales.revenue_by_day(Tables(spark, root).ledger, DEFAULT_AS_OF, days=30)


def ledger_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Ledger counts and amounts by type and method for June, with totals."""
    return sales.ledger_statistics(Tables(spark, root).ledger, JUNE_START, JUNE_LAST_SECOND)


def deposit_stats(spark: SparkSession, root: str) -> DataFrame:
    """June deposits and subscription payments by day and method, with subtotals."""
    return sales.deposit_stats(Tables(spark, root).ledger, JUNE_START, DEFAULT_AS_OF)


def renewal_stats(spark: SparkSession, root: str) -> DataFrame:
    """Renewals in the 30 days before `as_of` and in the 30 days before those."""
    return sales.renewal_stats(Tables(spark, root).ledger, JUNE_START, DEFAULT_AS_OF, MAY_SECOND)


def addon_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily traffic and device add-on revenue in June."""
    return sales.addon_revenue(Tables(spark, root).ledger, JUNE_START, DEFAULT_AS_OF)


def traffic_pack_sales(spark: SparkSession, root: str) -> DataFrame:
    """Traffic packs bought in June, by day and size."""
    return sales.traffic_pack_sales(Tables(spark, root).account_records, JUNE_START, DEFAULT_AS_OF)


def subscription_sales(spark: SparkSession, root: str) -> DataFrame:
    """Paid subscriptions created in June, by tariff."""
    t = Tables(spark, root)
    return sales.subscription_sales(t.subscriptions, t.dimension("tariffs"), JUNE_START, JUNE_LAST_SECOND)


def trial_stats(spark: SparkSession, root: str) -> DataFrame:
    """June sign-ups and trials per sign-up provider."""
    t = Tables(spark, root)
    return sales.trial_stats(t.accounts, t.subscriptions, JUNE_START, JUNE_LAST_SECOND)


def base_overview(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot of the user base at `as_of`."""
    t = Tables(spark, root)
    return sales.base_overview(t.accounts, t.subscriptions, t.ledger, DEFAULT_AS_OF)


def tariff_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-tariff live and new subscription counts at `as_of`."""
    t = Tables(spark, root)
    return sales.tariff_stats(t.tariffs, t.subscriptions, DEFAULT_AS_OF)


def period_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Last 30 days against the 30 before for four business metrics."""
    t = Tables(spark, root)
    return sales.period_comparison(
        t.ledger, t.referral_earnings, t.accounts, (JUNE_START, DEFAULT_AS_OF), (MAY_SECOND, JUNE_START)
    )


def approx_daily_payers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct payers per UTC day over all time."""
    return sales.approx_daily_payers(Tables(spark, root).ledger)


def list_ledger_page(spark: SparkSession, root: str) -> DataFrame:
    """Second page of the reseller wallet's June deposits, newest first."""
    return sales.list_ledger_page(Tables(spark, root).ledger, 1, "deposit", JUNE_START, DEFAULT_AS_OF, 50, 50)


def sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headline sales figures for June."""
    t = Tables(spark, root)
    return sales.sales_summary(t.ledger, t.subscriptions, JUNE_START, DEFAULT_AS_OF, DEFAULT_AS_OF)


def monthly_statements(spark: SparkSession, root: str) -> DataFrame:
    """Wallet statements of every account and month up to June."""
    t = Tables(spark, root)
    return statements.monthly_statements(t.accounts, t.ledger, DEFAULT_AS_OF)


def deep_ledger_page(spark: SparkSession, root: str) -> DataFrame:
    """Page 100 of all ledger rows, newest first, from a sorted copy of the ledger's listed columns."""
    rows = Tables(spark, root).ledger.select("id", "user_id", "type", "amount_kopeks", "payment_method", "created_at")
    path = f"{run_folder(spark, 'deep_ledger_page')}/rows"
    total = write_sorted_list(rows, [F.col("created_at").desc(), F.col("id").desc()], path)
    return read_list_page(spark, path, rows.schema, total, 99 * 50, 50)

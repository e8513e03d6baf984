"""Bundled referral-contest jobs: one contest per calendar month of the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators import contests
from tallyline.settings import DEFAULT_AS_OF
from tallyline.sources.schemas import ACCOUNTS, LEDGER
from tallyline.sources.storage import run_folder
from tallyline.sources.tables import Tables, table_path
from tallyline.streaming import contests as contest_stream
from tallyline.streaming import io


def run_contest_entries(spark: SparkSession, accounts_source: str, ledger_source: str, accounts: DataFrame,
                        folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    table = contests.monthly_contests(accounts, DEFAULT_AS_OF)
    updates = contest_stream.entry_updates(
        io.read_stream(spark, accounts_source, ACCOUNTS, max_files_per_trigger),
        io.read_stream(spark, ledger_source, LEDGER, max_files_per_trigger),
        table, accounts,
    )
    writer = updates.writeStream.outputMode("update").foreachBatch(io.versioned_upsert(f"{folder}/entries"))
    io.run_available(writer, f"{folder}/checkpoint")
    return io.read_latest(spark, f"{folder}/entries", ["contest_id", "referral_id"])


def contest_entries(spark: SparkSession, root: str) -> DataFrame:
    """Entries of every monthly referral contest, from the sign-up and payment streams."""
    t = Tables(spark, root)
    return run_contest_entries(
        spark, table_path(root, "accounts"), table_path(root, "ledger"), t.accounts, run_folder(spark, "contest_entries")
    )


def contest_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Top ten referrers of every monthly referral contest."""
    t = Tables(spark, root)
    entries = contests.contest_entries(contests.monthly_contests(t.accounts, DEFAULT_AS_OF), t.accounts, t.ledger)
    return contests.contest_leaderboard(entries, 10)

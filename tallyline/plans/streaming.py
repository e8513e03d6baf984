"""Bundled streaming jobs over the tables under `root`.

Each job reads its feed as a file stream with a declared schema, runs until
everything available is processed (`availableNow`), and keeps offsets and
state in a checkpoint folder inside a fresh run folder under the session's
checkpoint folder; re-running a query against the same folders resumes from
its checkpoint. The returned DataFrame reads the job's sink.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.settings import DEFAULT_AS_OF
from tallyline.sources.schemas import LEDGER, NODE_USAGE, PANEL_EVENTS, PANEL_POLLS, PAYMENT_CALLBACKS
from tallyline.sources.storage import run_folder, write_snapshot
from tallyline.sources.tables import Tables, table_path
from tallyline.streaming import io, ledger, panel, usage


def run_daily_usage_violations(spark: SparkSession, source: str, folder: str) -> DataFrame:
    stream = io.read_stream(spark, source, NODE_USAGE)
    writer = usage.daily_violation_updates(stream).writeStream.outputMode("update").foreachBatch(
        io.versioned_upsert(f"{folder}/violations")
    )
    io.run_available(writer, f"{folder}/checkpoint")
    return io.read_latest(spark, f"{folder}/violations", ["user_uuid", "usage_date"])


def daily_usage_violations(spark: SparkSession, root: str) -> DataFrame:
    """Users whose traffic on one UTC day reaches 50 GiB, from the usage stream."""
    return run_daily_usage_violations(spark, table_path(root, "node_usage"), run_folder(spark, "daily_usage_violations"))


def run_weekly_usage_violations(
    spark: SparkSession, source: str, last: dt.date, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    stream = io.read_stream(spark, source, NODE_USAGE, max_files_per_trigger)
    io.run_available(stream.writeStream.foreachBatch(usage.weekly_batch_writer(folder, last)), f"{folder}/checkpoint")
    return usage.current_weekly_violations(spark, folder)


def weekly_usage_violations(spark: SparkSession, root: str) -> DataFrame:
    """Users whose traffic over any seven days in a row reaches 100 GiB, late usage included."""
    last = DEFAULT_AS_OF.date() - dt.timedelta(days=1)
    return run_weekly_usage_violations(spark, table_path(root, "node_usage"), last, run_folder(spark, "weekly_usage_violations"))


def run_usage_spike_alerts(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    stream = io.read_stream(spark, source, PANEL_POLLS, max_files_per_trigger)
    io.run_available(stream.writeStream.foreachBatch(usage.spike_batch_writer(folder)), f"{folder}/checkpoint")
    return usage.current_spike_alerts(spark, folder)


def usage_spike_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Counter spikes of 5 GiB or more between polls, at most one alert per hour per user, late polls included."""
    return run_usage_spike_alerts(spark, table_path(root, "panel_polls"), run_folder(spark, "usage_spike_alerts"))


def run_ingest_payment_callbacks(
    spark: SparkSession, source: str, ledger_df: DataFrame, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    stream = io.read_stream(spark, source, PAYMENT_CALLBACKS, max_files_per_trigger)
    io.run_available(stream.writeStream.foreachBatch(ledger.ingest_batch_writer(ledger_df, folder)), f"{folder}/checkpoint")
    return ledger.ingested_payments(spark, folder)


def ingest_payment_callbacks(spark: SparkSession, root: str) -> DataFrame:
    """Paid provider payments appended to the ledger once each."""
    t = Tables(spark, root)
    return run_ingest_payment_callbacks(
        spark, table_path(root, "payment_callbacks"), t.ledger, run_folder(spark, "ingest_payment_callbacks")
    )


def run_referral_commissions(
    spark: SparkSession, source: str, accounts: DataFrame, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    stream = io.read_stream(spark, source, LEDGER, max_files_per_trigger)
    sink = f"{folder}/earnings"
    writer = stream.writeStream.foreachBatch(
        ledger.commission_batch_writer(spark, accounts, sink, f"{folder}/first_topups")
    )
    io.run_available(writer, f"{folder}/checkpoint")
    return ledger.current_earnings(spark, sink)


def referral_commissions(spark: SparkSession, root: str) -> DataFrame:
    """Referral rewards for invitees' top-ups, from the ledger stream."""
    t = Tables(spark, root)
    return run_referral_commissions(spark, table_path(root, "ledger"), t.accounts, run_folder(spark, "referral_commissions"))


def run_apply_panel_events(
    spark: SparkSession,
    source: str,
    subs: DataFrame,
    tariffs: DataFrame,
    folder: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    events = io.read_stream(spark, source, PANEL_EVENTS, max_files_per_trigger)
    io.run_available(events.writeStream.foreachBatch(panel.event_batch_writer(subs, tariffs, folder)), f"{folder}/checkpoint")
    return io.read_latest(spark, f"{folder}/states", ["id"])


def apply_panel_events(spark: SparkSession, root: str) -> DataFrame:
    """Control-plane events folded into subscription state; writes the next subscriptions snapshot."""
    t = Tables(spark, root)
    folder = run_folder(spark, "apply_panel_events")
    latest = run_apply_panel_events(spark, table_path(root, "panel_events"), t.subscriptions, t.dimension("tariffs"), folder)
    changed = latest.select(*[F.col(c).alias(f"n_{c}") for c in latest.columns])
    nxt = t.subscriptions.join(changed, F.col("id") == F.col("n_id"), "left").select(
        *[F.coalesce(F.col(f"n_{c}"), F.col(c)).alias(c) if c in latest.columns and c != "id" else F.col(c)
          for c in t.subscriptions.columns]
    )
    write_snapshot({"subscriptions": nxt}, f"{folder}/snapshot")
    return latest

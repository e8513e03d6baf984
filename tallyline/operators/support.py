"""Support operations: ticket service-level reminders and the admin audit export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.exprs import lit_ts

# Leading characters a spreadsheet would read as a formula (=, +, -, @, tab, carriage return).
FORMULA_PATTERN = r"^[=+\-@\t\r]"
USER_AGENT_LIMIT = 200


def ticket_sla_breaches(
    tickets: DataFrame, as_of: dt.datetime, sla_minutes: int = 5, cooldown_minutes: int = 15
) -> DataFrame:
    """Open tickets not updated for `sla_minutes` and not reminded within `cooldown_minutes`."""
    stale = F.col("updated_at") <= lit_ts(as_of - dt.timedelta(minutes=sla_minutes))
    quiet = F.col("last_sla_reminder_at").isNull() | (
        F.col("last_sla_reminder_at") <= lit_ts(as_of - dt.timedelta(minutes=cooldown_minutes))
    )
    return tickets.filter((F.col("status") == "open") & stale & quiet).select(
        F.col("id").alias("ticket_id"), "user_id", "status", "updated_at", "last_sla_reminder_at",
        ((F.unix_seconds(lit_ts(as_of)) - F.unix_seconds("updated_at")) / 60).cast("long").alias("minutes_waiting"),
    )


TICKET_STATUSES = ("open", "pending", "answered", "closed")
WITHDRAWAL_STATUSES = ("pending", "approved", "completed", "rejected", "cancelled")


def request_status_counts(tickets: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Support tickets and withdrawal requests by status: how many, of how many users, how much, and since when.

    Both have user_id, status and created_at, withdrawals also amount_kopeks.
    Every known status has a row, and so has any other that occurs. Tickets
    have no amount.
    """
    rows = tickets.select(
        F.lit("ticket").alias("kind"), "status", "user_id", F.lit(None).cast("long").alias("amount_kopeks"), "created_at"
    ).unionByName(withdrawals.select(F.lit("withdrawal").alias("kind"), "status", "user_id", "amount_kopeks", "created_at"))
    counts = rows.groupBy("kind", "status").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("user_id").alias("users"),
        F.sum("amount_kopeks").alias("amount_kopeks"), F.min("created_at").alias("oldest_at"),
    )
    known = [("ticket", s) for s in TICKET_STATUSES] + [("withdrawal", s) for s in WITHDRAWAL_STATUSES]
    listed = tickets.sparkSession.createDataFrame(known, "kind string, status string")
    return listed.join(counts, ["kind", "status"], "full").select(
        "kind", "status", F.coalesce("requests", F.lit(0)).alias("requests"), F.coalesce("users", F.lit(0)).alias("users"),
        F.when(F.col("kind") == "withdrawal", F.coalesce("amount_kopeks", F.lit(0))).alias("amount_kopeks"), "oldest_at",
    )


def guard_formula(c: Column) -> Column:
    """Prefix a value a spreadsheet would evaluate as a formula with a quote."""
    return F.when(c.rlike(FORMULA_PATTERN), F.concat(F.lit("'"), c)).otherwise(c)


def audit_export(audit: DataFrame, start: dt.datetime, end: dt.datetime, action: str | None = None,
                 user_id: int | None = None) -> DataFrame:
    """Filtered audit rows in export shape: path, user agent (cut to 200
    characters) and details guarded against formula injection."""
    rows = audit.filter((F.col("created_at") >= lit_ts(start)) & (F.col("created_at") < lit_ts(end)))
    if action is not None:
        rows = rows.filter(F.col("action") == action)
    if user_id is not None:
        rows = rows.filter(F.col("user_id") == user_id)
    return rows.select(
        "id", "created_at", "user_id", "action", "resource_type", "resource_id", "status", "ip_address",
        "request_method", guard_formula(F.col("request_path")).alias("request_path"),
        guard_formula(F.substring("user_agent", 1, USER_AGENT_LIMIT)).alias("user_agent"),
        guard_formula(F.col("details")).alias("details"),
    )

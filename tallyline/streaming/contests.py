"""Streaming referral-contest entries.

Sign-ups (account rows) and payments (ledger rows) arrive as two file
streams, are unioned into one event stream, matched to contest windows
against the static account and contest tables, and aggregated per
(contest, referral) in update mode: the first event fixes the entry's time
and the latest payment its amount. The sink keeps the newest row per entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyline.operators import contests


def entry_updates(accounts_stream: DataFrame, ledger_stream: DataFrame, contest_table: DataFrame,
                  accounts: DataFrame) -> DataFrame:
    """Updated entries per micro-batch (update mode)."""
    events = contests.signup_events(accounts_stream).unionByName(contests.payment_events(ledger_stream))
    return contests.entries_from_events(contests.contest_events(contest_table, accounts, events))

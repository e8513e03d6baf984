"""Text sources: the blocklist file and the application log.

Both are read with `spark.read.text` (one row per line, split across tasks by
file blocks) and parsed with built-in regular expressions, so a log of any
size is scanned in parallel and never collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.exprs import lit_ts

# Reason recorded when a blocklist line names none (Russian: "added to the blocklist").
DEFAULT_BLOCK_REASON = "Занесен в черный список"

# Application log lines are "<date> <time>,<ms> - <logger> - <level> - <message>". A container
# runtime may put "<name> | " before them, within the first 50 characters. Two messages record a
# referral start; these are their fixed texts (Russian: "message from", "saved start payload", "for user").
START_TEXT, START_COMMAND = "📩 Сообщение от ID:", "/start "
PAYLOAD_TEXT, PAYLOAD_USER = "💾 Сохранен start payload '", "' для пользователя"
CONTAINER_SEPARATOR = " | "
# Codes opened from the mini app carry an extra prefix: ref_refXXX is refXXX.
MINI_APP_PREFIX = "ref_"
# A referral code: ref and at least one more letter, digit or underscore of any script.
CODE = r"(?U:ref\w+)"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as a `value` column."""
    return spark.read.text(path)


def load_blocklist(lines: DataFrame) -> DataFrame:
    """Parse blocklist lines into (telegram_id, username, reason).

    Accepted lines: 'id # @name reason', 'id # reason', 'id @name reason',
    'id reason' and 'id'. Blank lines and '#' comments are skipped, as are
    lines whose first field is not a number. Without a reason the default
    one is recorded; the username keeps its '@' as written.
    """
    line = F.trim(F.col("value"))
    rows = lines.select(line.alias("line")).filter((F.col("line") != "") & ~F.col("line").startswith("#"))
    has_hash = F.col("line").contains("#")
    id_text = F.when(has_hash, F.trim(F.substring_index("line", "#", 1))).otherwise(
        F.regexp_extract("line", r"^(\S+)", 1)
    )
    after_hash = F.col("line").substr(F.instr(F.col("line"), "#") + 1, F.length("line"))
    rest = F.when(has_hash, F.trim(after_hash)).otherwise(
        F.trim(F.regexp_extract("line", r"^\S+\s*(.*)$", 1))
    )
    parsed = rows.select(
        F.when(id_text.rlike(r"^[+-]?\d+$"), id_text.try_cast("long")).alias("telegram_id"), rest.alias("rest")
    ).filter(F.col("telegram_id").isNotNull())
    at_name = F.col("rest").startswith("@")
    username = F.when(at_name, F.regexp_extract("rest", r"^(\S+)", 1)).otherwise(F.lit(""))
    after_name = F.trim(F.regexp_extract("rest", r"^\S+\s*(.*)$", 1))
    reason = F.when(at_name, F.when(after_name != "", after_name)).otherwise(F.when(F.col("rest") != "", F.col("rest")))
    return parsed.select(
        "telegram_id", username.alias("username"), F.coalesce(reason, F.lit(DEFAULT_BLOCK_REASON)).alias("reason")
    )


def strip_container_prefix(line: Column) -> Column:
    head = F.substring(line, 1, 50)
    after = line.substr(F.instr(line, CONTAINER_SEPARATOR) + len(CONTAINER_SEPARATOR), F.length(line))
    return F.when(F.instr(head, CONTAINER_SEPARATOR) > 0, after).otherwise(line)


def clean_referral_code(raw: Column) -> Column:
    return F.when(
        raw.startswith(MINI_APP_PREFIX + "ref"), raw.substr(F.lit(len(MINI_APP_PREFIX) + 1), F.length(raw))
    ).otherwise(raw)


def _text_after(text: Column, marker: str) -> Column:
    """What follows the last `marker` in `text`; null without one."""
    return F.when(text.contains(marker), F.substring_index(text, marker, -1))


def _leading(text: Column, pattern: str) -> Column:
    """The start of `text`, spaces aside, as far as it matches; null if it doesn't."""
    return F.nullif(F.regexp_extract(F.ltrim(text), f"^{pattern}", 0), F.lit(""))


def _complete(click: Column) -> Column:
    return click["id"].isNotNull() & click["raw_code"].isNotNull()


def referral_clicks(lines: DataFrame, start: dt.datetime, end: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Referral-link starts in `[start, end)` from application log lines.

    Returns (clicks: ts, telegram_id, raw_code, code; one-row counts:
    total_lines, lines_in_period, clicks). Every line of the whole range is
    scanned. A start message counts before a saved payload.
    """
    stripped = lines.select(F.trim(F.col("value")).alias("line")).select(strip_container_prefix(F.col("line")).alias("line"))
    fields = F.split("line", " - ", 4)
    parsed = stripped.select(
        F.when(F.size(fields) == 4, F.try_to_timestamp(F.substring_index(fields[0], ",", 1), F.lit("yyyy-MM-dd HH:mm:ss"))).alias("ts"),
        F.get(fields, F.lit(3)).alias("message"),
    )
    in_period = F.col("ts").isNotNull() & (F.col("ts") >= lit_ts(start)) & (F.col("ts") < lit_ts(end))
    sent, saved = _text_after(F.col("message"), START_TEXT), _text_after(F.col("message"), PAYLOAD_TEXT)
    started = F.struct(_leading(sent, r"\d+").alias("id"), _leading(_text_after(sent, START_COMMAND), CODE).alias("raw_code"))
    stored = F.struct(_leading(_text_after(saved, PAYLOAD_USER), r"\d+").alias("id"), _leading(saved, CODE).alias("raw_code"))
    parsed = parsed.withColumn("found", F.when(_complete(started), started).when(_complete(stored), stored))
    is_click = in_period & F.col("found").isNotNull()
    clicks = parsed.filter(is_click).select("ts", F.col("found.id").cast("long").alias("telegram_id"), "found.raw_code")
    clicks = clicks.withColumn("code", clean_referral_code(F.col("raw_code")))
    counts = parsed.agg(
        F.count(F.lit(1)).alias("total_lines"), F.count_if(in_period).alias("lines_in_period"),
        F.count_if(is_click).alias("clicks"),
    )
    return clicks, counts


def lost_referrals(clicks: DataFrame, accounts: DataFrame) -> DataFrame:
    """People who opened a referral link but were not credited to that referrer.

    Each person's last click counts. They are lost when they never registered,
    or registered at or after the click with no referrer or a different one.
    Returns telegram_id, clicked_at, code, the code's referrer (the proposed
    fix), the account (if any) and its current referrer.
    """
    last = clicks.groupBy("telegram_id").agg(F.max(F.struct("ts", "raw_code", "code")).alias("c"))
    owners = accounts.filter(F.col("referral_code").isNotNull()).groupBy(F.col("referral_code").alias("code")).agg(
        F.min("id").alias("proposed_referrer_id")
    )
    people = accounts.filter(F.col("telegram_id").isNotNull()).groupBy("telegram_id").agg(
        F.min(F.struct("id", "created_at", "referred_by_id")).alias("a")
    )
    t = last.select("telegram_id", F.col("c.ts").alias("clicked_at"), F.col("c.code").alias("code")).join(
        owners, "code", "left"
    ).join(people, "telegram_id", "left")
    registered = F.col("a").isNotNull()
    after_click = F.col("a.created_at") >= F.col("clicked_at")
    wrong_referrer = F.col("a.referred_by_id").isNull() | ~F.col("a.referred_by_id").eqNullSafe(F.col("proposed_referrer_id"))
    lost = ~registered | (after_click & wrong_referrer)
    return t.filter(lost & F.col("proposed_referrer_id").isNotNull()).select(
        "telegram_id", "clicked_at", "code", "proposed_referrer_id",
        F.col("a.id").alias("user_id"), F.col("a.referred_by_id").alias("current_referrer_id"),
        F.when(registered, "wrong_referrer").otherwise("not_registered").alias("reason"),
    )

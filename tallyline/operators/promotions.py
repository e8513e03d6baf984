"""Promo codes, polls and the prize wheel: usage statistics and audits.

Inputs are the promotion tables: promo codes (id, code, max_uses, valid_from,
valid_until, is_active) and their uses (id, promocode_id, user_id, used_at);
polls (questions, options, responses, answers); wheel spins. Per-code and
per-poll figures are partial-then-final aggregates; the latest redeemers and
top wins are row-number windows limited to k, which Spark limits per group
before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.exprs import lit_ts, ratio_half_even
from tallyline.functions.ranking import global_position, rank_within
from tallyline.sources.tables import bounded_broadcast

DAY = dt.timedelta(days=1)


def promocode_stats(codes: DataFrame, uses: DataFrame, as_of: dt.datetime, latest: int = 10) -> DataFrame:
    """Per code: total uses, uses today, uses left, validity and the latest redeemers."""
    midnight = lit_ts(dt.datetime.combine(as_of.date(), dt.time(), tzinfo=as_of.tzinfo))
    per = uses.groupBy("promocode_id").agg(
        F.count(F.lit(1)).alias("total_uses"),
        F.count_if((F.col("used_at") >= midnight) & (F.col("used_at") < lit_ts(as_of + DAY))).alias("uses_today"),
    )
    w = Window.partitionBy("promocode_id").orderBy(F.col("used_at").desc(), F.col("id").desc())
    recent = uses.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= latest).groupBy("promocode_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rn", "user_id"))), lambda x: x["user_id"]).alias(
            "latest_redeemers"
        )
    )
    t = codes.select(F.col("id").alias("promocode_id"), "code", "max_uses", "valid_from", "valid_until", "is_active")
    t = t.join(per, "promocode_id", "left").join(recent, "promocode_id", "left")
    used = F.coalesce("total_uses", F.lit(0))
    left = F.when(F.col("max_uses").isNull(), F.lit(None)).otherwise(F.greatest(F.lit(0), F.col("max_uses") - used))
    valid = (
        F.col("is_active") & (F.col("valid_from") <= lit_ts(as_of))
        & (F.col("valid_until").isNull() | (F.col("valid_until") > lit_ts(as_of)))
        & (F.col("max_uses").isNull() | (used < F.col("max_uses")))
    )
    return t.select(
        "promocode_id", "code", used.cast("long").alias("total_uses"),
        F.coalesce("uses_today", F.lit(0)).cast("long").alias("uses_today"), left.cast("long").alias("uses_left"),
        valid.alias("is_valid"), F.coalesce("latest_redeemers", F.array().cast("array<bigint>")).alias("latest_redeemers"),
    )


def _bursts(uses: DataFrame, burst_uses: int, burst_hours: int) -> DataFrame:
    """(user_id, second) at which a user already had `burst_uses` earlier uses within `burst_hours`.

    That is so exactly if the use that many places before the first one of this
    second belongs to the same user and isn't older. All uses are sorted by user
    and time across many tasks and found by their place, so a user with most of
    the uses needs no task of their own.
    """
    second = F.unix_seconds("used_at").alias("second")
    placed = global_position(uses.select("user_id", second, "id"), [F.col("user_id"), F.col("second"), F.col("id")], "place")
    firsts = placed.groupBy("user_id", "second").agg(F.min("place").alias("place"))
    before = placed.select((F.col("place") + burst_uses).alias("place"), F.col("user_id").alias("earlier_user"), F.col("second").alias("earlier"))
    near = (F.col("earlier_user") == F.col("user_id")) & (F.col("earlier") >= F.col("second") - burst_hours * 3600)
    return firsts.join(before, "place").filter(near).select("user_id", "second")


def audit_promo_redemptions(codes: DataFrame, uses: DataFrame, burst_uses: int = 5, burst_hours: int = 24) -> DataFrame:
    """Redemptions the activation guard would have refused, with the reasons.

    A use is flagged when it came after the code's `max_uses` earlier uses,
    outside the code's validity window, as a repeat by the same user, or
    when the user already had `burst_uses` uses in the preceding
    `burst_hours`. One row per flagged use: use id, code, user, time, flags.
    """
    c = codes.select(F.col("id").alias("promocode_id"), "code", "max_uses", "valid_from", "valid_until")
    t = rank_within(uses, ["promocode_id"], [F.col("used_at").asc(), F.col("id").asc()], "n_code")
    t = t.join(bounded_broadcast(c), "promocode_id", "left").withColumn("second", F.unix_seconds("used_at"))
    first_use = uses.groupBy("promocode_id", "user_id").agg(F.min(F.struct("used_at", "id")).alias("first_use"))
    bursts = _bursts(uses, burst_uses, burst_hours).withColumn("in_burst", F.lit(True))
    t = t.join(first_use, ["promocode_id", "user_id"], "left").join(bursts, ["user_id", "second"], "left")
    flags = F.array_compact(F.array(
        F.when(F.col("max_uses").isNotNull() & (F.col("n_code") > F.col("max_uses")), F.lit("over_limit")),
        F.when((F.col("used_at") < F.col("valid_from")) | (F.col("used_at") >= F.col("valid_until")), F.lit("outside_validity")),
        F.when(F.col("id") != F.col("first_use.id"), F.lit("repeat_by_user")),
        F.when(F.col("in_burst"), F.lit("burst")),
    ))
    return t.select(
        F.col("id").alias("use_id"), "promocode_id", "code", "user_id", "used_at", flags.alias("flags")
    ).filter(F.size("flags") > 0)


def poll_results(questions: DataFrame, options: DataFrame, responses: DataFrame, answers: DataFrame) -> DataFrame:
    """Per poll: responses, completions and rewards; and votes per option, zero-vote options included.

    Rows with `section = 'poll'` carry the poll totals (option_id null); rows
    with `section = 'option'` carry one option's votes.
    """
    totals = responses.groupBy("poll_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count("completed_at").alias("completions"),
        F.sum(F.coalesce("reward_amount_kopeks", F.lit(0))).alias("rewards_kopeks"),
    )
    votes = answers.groupBy("option_id").agg(F.count(F.lit(1)).alias("votes"))
    opts = options.join(questions.select(F.col("id").alias("question_id"), "poll_id"), "question_id").select(
        "poll_id", "question_id", F.col("id").alias("option_id")
    ).join(votes, "option_id", "left")
    polls = questions.select("poll_id").distinct().join(totals, "poll_id", "left")
    return polls.select(
        F.lit("poll").alias("section"), "poll_id", F.lit(None).cast("long").alias("question_id"),
        F.lit(None).cast("long").alias("option_id"),
        F.coalesce("responses", F.lit(0)).alias("responses"), F.coalesce("completions", F.lit(0)).alias("completions"),
        F.coalesce("rewards_kopeks", F.lit(0)).cast("long").alias("rewards_kopeks"), F.lit(None).cast("long").alias("votes"),
    ).unionByName(opts.select(
        F.lit("option").alias("section"), "poll_id", "question_id", "option_id",
        F.lit(None).cast("long").alias("responses"), F.lit(None).cast("long").alias("completions"),
        F.lit(None).cast("long").alias("rewards_kopeks"), F.coalesce("votes", F.lit(0)).alias("votes"),
    ))


def prize_payout_stats(spins: DataFrame, start: dt.datetime, end: dt.datetime, top: int = 10) -> DataFrame:
    """Prize-wheel economics for `[start, end)`: spins, takings, payouts and payout
    percent overall, by payment type and by prize; then the top wins.

    One grouping-sets aggregate gives the three breakdowns (`section` total,
    payment_type or prize); the top wins are a bounded top-k.
    """
    rows = spins.filter((F.col("created_at") >= lit_ts(start)) & (F.col("created_at") < lit_ts(end)))
    agg = rows.groupingSets([[], ["payment_type"], ["prize_display_name"]], "payment_type", "prize_display_name").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("spins"),
        F.sum("payment_value_kopeks").alias("takings_kopeks"),
        F.sum("prize_value_kopeks").alias("payout_kopeks"),
    )
    section = F.when(F.col("gid") == 3, "total").when(F.col("gid") == 1, "payment_type").otherwise("prize")
    name = F.when(F.col("gid") == 1, F.col("payment_type")).when(F.col("gid") == 2, F.col("prize_display_name"))
    out = agg.select(
        section.alias("section"), name.alias("name"), "spins",
        F.coalesce("takings_kopeks", F.lit(0)).cast("long").alias("takings_kopeks"),
        F.coalesce("payout_kopeks", F.lit(0)).cast("long").alias("payout_kopeks"),
    ).withColumn("payout_percent", ratio_half_even(F.col("payout_kopeks"), F.col("takings_kopeks"), 2))
    order = [F.col("prize_value_kopeks").desc(), F.col("id").asc()]
    wins = rows.orderBy(*order).limit(top).select(
        F.lit("top_win").alias("section"),
        F.concat(F.row_number().over(Window.orderBy(*order)).cast("string"), F.lit(":"), F.col("user_id").cast("string"),
                 F.lit(":"), F.col("prize_display_name")).alias("name"),
        F.lit(1).cast("long").alias("spins"), F.col("payment_value_kopeks").cast("long").alias("takings_kopeks"),
        F.col("prize_value_kopeks").cast("long").alias("payout_kopeks"), F.lit(None).cast("double").alias("payout_percent"),
    )
    return out.unionByName(wins)

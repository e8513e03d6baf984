"""Ad-campaign analytics: funnels, revenue series, attribution and partner stats.

Campaigns are a small dimension; sign-ups, accounts and the ledger grow with
the business. Every job first reduces the ledger to one row per account (or
per account and day) with a partial aggregate, then joins sign-ups to that,
so no join ever fans out over raw ledger rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline import settings
from tallyline.functions.exprs import completed_of, floor_div, in_window, lit_ts, money, ratio_half_even, real_method

SQL_REAL = ", ".join(f"'{m}'" for m in settings.REAL_METHODS)


def real_deposits_by_user(ledger: DataFrame) -> DataFrame:
    """All-time real-provider deposit total per account."""
    rows = ledger.filter(completed_of(settings.DEPOSIT) & real_method())
    return rows.groupBy("user_id").agg(F.sum(money()).alias("deposits_kopeks"))


def campaign_funnel(
    campaigns: DataFrame, signups: DataFrame, subs: DataFrame, ledger: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Per campaign (zeros if unused) and overall (campaign_id null): the sign-up funnel.

    A user who signed up through two campaigns counts in both, and once in the
    overall row.
    """
    trial = subs.filter(F.col("is_trial")).select("user_id").distinct().withColumn("has_trial", F.lit(True))
    led = ledger.filter(completed_of((settings.SUBPAY, settings.DEPOSIT))).groupBy("user_id").agg(
        F.bool_or(completed_of(settings.SUBPAY)).alias("has_subpay"),
        F.sum(F.when(completed_of(settings.DEPOSIT) & real_method(), money()).otherwise(0)).alias("deposits"),
    )
    flags = accounts.select(F.col("id").alias("user_id"), "has_had_paid_subscription")
    pairs = signups.groupBy("campaign_id", "user_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("balance_bonus_kopeks").alias("bonus")
    )
    per_user = pairs.groupBy("user_id").agg(F.sum("rows").alias("rows"), F.sum("bonus").alias("bonus"))
    facts = (
        per_user.select("user_id")
        .join(trial, "user_id", "left")
        .join(led, "user_id", "left")
        .join(flags, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("has_trial", F.lit(False)).alias("trial"),
            (F.coalesce("has_had_paid_subscription", F.lit(False)) | F.coalesce("has_subpay", F.lit(False))).alias(
                "paid"
            ),
            F.coalesce("deposits", F.lit(0)).alias("deposits"),
        )
    )

    def summarise(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.join(facts, "user_id").groupBy(*keys).agg(
            F.sum("rows").alias("registrations"),
            F.count(F.lit(1)).alias("users"),
            F.sum("bonus").alias("bonus_kopeks"),
            F.count_if("trial").alias("trial_users"),
            F.count_if("paid").alias("paid_users"),
            F.sum("deposits").alias("deposits_kopeks"),
        )

    counts = ["registrations", "users", "bonus_kopeks", "trial_users", "paid_users", "deposits_kopeks"]
    by_campaign = campaigns.select(F.col("id").alias("campaign_id")).join(
        summarise(pairs, ["campaign_id"]), "campaign_id", "left"
    )
    overall = summarise(per_user.withColumn("campaign_id", F.lit(None).cast("long")), ["campaign_id"])
    out = by_campaign.unionByName(overall).select(
        "campaign_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts]
    )
    return out.withColumn("revenue_per_user", floor_div(F.col("deposits_kopeks"), F.col("users")))


CAMPAIGN_FUNNEL_SQL = f"""
WITH tr AS (SELECT DISTINCT user_id FROM subscriptions WHERE is_trial),
led AS (
  SELECT user_id, BOOL_OR(is_completed AND type = 'subscription_payment') AS has_subpay,
    COALESCE(SUM(ABS(amount_kopeks)) FILTER (WHERE is_completed AND type = 'deposit' AND payment_method IN ({SQL_REAL})), 0) AS deposits
  FROM ledger GROUP BY user_id
), u AS (SELECT DISTINCT user_id FROM campaign_signups),
f AS (
  SELECT u.user_id, tr.user_id IS NOT NULL AS trial,
    COALESCE(a.has_had_paid_subscription, false) OR COALESCE(led.has_subpay, false) AS paid,
    COALESCE(led.deposits, 0) AS deposits
  FROM u LEFT JOIN tr USING (user_id) LEFT JOIN led USING (user_id) LEFT JOIN accounts a ON a.id = u.user_id
), per AS (
  SELECT campaign_id, user_id, COUNT(*) AS rows, SUM(balance_bonus_kopeks) AS bonus FROM campaign_signups GROUP BY 1, 2
), c AS (
  SELECT campaign_id, SUM(rows) AS registrations, COUNT(*) AS users, SUM(bonus) AS bonus_kopeks,
    COUNT(*) FILTER (WHERE trial) AS trial_users, COUNT(*) FILTER (WHERE paid) AS paid_users, SUM(deposits) AS deposits_kopeks
  FROM per JOIN f USING (user_id) GROUP BY campaign_id
), o AS (
  SELECT NULL::BIGINT AS campaign_id, SUM(rows) AS registrations, COUNT(*) AS users, SUM(bonus) AS bonus_kopeks,
    COUNT(*) FILTER (WHERE trial) AS trial_users, COUNT(*) FILTER (WHERE paid) AS paid_users, SUM(deposits) AS deposits_kopeks
  FROM (SELECT user_id, SUM(rows) AS rows, SUM(bonus) AS bonus FROM per GROUP BY user_id) JOIN f USING (user_id)
), allc AS (
  SELECT k.id AS campaign_id, c.registrations, c.users, c.bonus_kopeks, c.trial_users, c.paid_users, c.deposits_kopeks
  FROM campaigns k LEFT JOIN c ON c.campaign_id = k.id
  UNION ALL SELECT * FROM o
)
SELECT campaign_id, CAST(COALESCE(registrations, 0) AS BIGINT) AS registrations, CAST(COALESCE(users, 0) AS BIGINT) AS users,
  CAST(COALESCE(bonus_kopeks, 0) AS BIGINT) AS bonus_kopeks, CAST(COALESCE(trial_users, 0) AS BIGINT) AS trial_users,
  CAST(COALESCE(paid_users, 0) AS BIGINT) AS paid_users, CAST(COALESCE(deposits_kopeks, 0) AS BIGINT) AS deposits_kopeks,
  CAST(CASE WHEN COALESCE(users, 0) = 0 THEN 0 ELSE FLOOR(deposits_kopeks / users) END AS BIGINT) AS revenue_per_user
FROM allc
"""


def campaign_deposits(campaigns: DataFrame, signups: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per campaign: distinct registrants and their all-time real-provider deposits."""
    pairs = signups.select("campaign_id", "user_id").distinct()
    per = pairs.join(real_deposits_by_user(ledger), "user_id", "left").groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("users"), F.sum(F.coalesce("deposits_kopeks", F.lit(0))).alias("deposits_kopeks")
    )
    return campaigns.select(F.col("id").alias("campaign_id"), "name").join(per, "campaign_id", "left").select(
        "campaign_id", "name",
        F.coalesce("users", F.lit(0)).alias("users"),
        F.coalesce("deposits_kopeks", F.lit(0)).cast("long").alias("deposits_kopeks"),
    )


def top_campaigns(campaigns: DataFrame, signups: DataFrame, ledger: DataFrame, k: int = 10) -> DataFrame:
    """The `k` campaigns with the most registrant deposits, over all campaigns."""
    order = [F.col("deposits_kopeks").desc(), F.col("campaign_id").asc()]
    top = campaign_deposits(campaigns, signups, ledger).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "campaign_id", "name", "users", "deposits_kopeks",
    )


TOP_CAMPAIGNS_SQL = f"""
WITH d AS (
  SELECT user_id, SUM(ABS(amount_kopeks)) AS dep FROM ledger
  WHERE is_completed AND type = 'deposit' AND payment_method IN ({SQL_REAL}) GROUP BY user_id
), p AS (SELECT DISTINCT campaign_id, user_id FROM campaign_signups),
c AS (SELECT campaign_id, COUNT(*) AS users, COALESCE(SUM(dep), 0) AS dep FROM p LEFT JOIN d USING (user_id) GROUP BY campaign_id),
r AS (
  SELECT k.id AS campaign_id, k.name, COALESCE(c.users, 0) AS users, CAST(COALESCE(c.dep, 0) AS BIGINT) AS deposits_kopeks
  FROM campaigns k LEFT JOIN c ON c.campaign_id = k.id
)
SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY deposits_kopeks DESC, campaign_id) AS INTEGER) AS rank, campaign_id, name, users, deposits_kopeks FROM r
) WHERE rank <= 10
"""


def partner_campaign_stats(
    campaigns: DataFrame, signups: DataFrame, accounts: DataFrame, earnings: DataFrame, as_of: dt.datetime
) -> DataFrame:
    """Per partner campaign: registrations the partner referred, earning invitees and earnings."""
    pc = campaigns.filter(F.col("partner_user_id").isNotNull()).select(
        F.col("id").alias("campaign_id"), F.col("partner_user_id").alias("partner_id")
    )
    referrer = accounts.select(F.col("id").alias("user_id"), "referred_by_id")
    regs = (
        signups.select("campaign_id", "user_id")
        .join(pc, "campaign_id")
        .join(referrer, "user_id")
        .filter(F.col("referred_by_id") == F.col("partner_id"))
        .groupBy("campaign_id")
        .agg(F.count(F.lit(1)).alias("registrations"))
    )
    earned = (
        earnings.join(pc, (earnings.campaign_id == pc.campaign_id) & (earnings.user_id == pc.partner_id))
        .groupBy(pc.campaign_id)
        .agg(
            F.count_distinct("referral_id").alias("earning_invitees"),
            F.sum("amount_kopeks").alias("earned_kopeks"),
            F.sum(F.when(F.col("created_at") >= lit_ts(as_of - dt.timedelta(days=30)), F.col("amount_kopeks")).otherwise(0)).alias(
                "earned_30d"
            ),
        )
    )
    out = pc.join(regs, "campaign_id", "left").join(earned, "campaign_id", "left").select(
        "partner_id", "campaign_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
          ("registrations", "earning_invitees", "earned_kopeks", "earned_30d")],
    )
    return out.withColumn("conversion", ratio_half_even(F.col("earning_invitees"), F.col("registrations"), 2))


PARTNER_CAMPAIGN_STATS_SQL = """
WITH pc AS (SELECT id AS campaign_id, partner_user_id AS partner_id FROM campaigns WHERE partner_user_id IS NOT NULL),
r AS (
  SELECT s.campaign_id, COUNT(*) AS registrations FROM campaign_signups s JOIN pc USING (campaign_id)
  JOIN accounts a ON a.id = s.user_id WHERE a.referred_by_id = pc.partner_id GROUP BY s.campaign_id
), e AS (
  SELECT pc.campaign_id, COUNT(DISTINCT e.referral_id) AS earning_invitees, SUM(e.amount_kopeks) AS earned_kopeks,
    COALESCE(SUM(e.amount_kopeks) FILTER (WHERE e.created_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00'), 0) AS earned_30d
  FROM referral_earnings e JOIN pc ON e.campaign_id = pc.campaign_id AND e.user_id = pc.partner_id GROUP BY pc.campaign_id
)
SELECT pc.partner_id, pc.campaign_id, CAST(COALESCE(registrations, 0) AS BIGINT) AS registrations,
  CAST(COALESCE(earning_invitees, 0) AS BIGINT) AS earning_invitees, CAST(COALESCE(earned_kopeks, 0) AS BIGINT) AS earned_kopeks,
  CAST(COALESCE(earned_30d, 0) AS BIGINT) AS earned_30d,
  CASE WHEN COALESCE(registrations, 0) = 0 THEN 0.0 ELSE ROUND_EVEN(COALESCE(earning_invitees, 0) * 100.0 / registrations, 2) END AS conversion
FROM pc LEFT JOIN r USING (campaign_id) LEFT JOIN e USING (campaign_id)
"""


def campaign_revenue(
    campaigns: DataFrame, signups: DataFrame, ledger: DataFrame, first_day: dt.date, days: int = 30
) -> DataFrame:
    """Per campaign, a zero-filled daily series of registrations and registrant deposits.

    The day spine is exploded from each campaign row (no cross join); the
    ledger is reduced to one row per account and day before it meets the
    sign-ups.
    """
    last_day = first_day + dt.timedelta(days=days - 1)
    start = dt.datetime.combine(first_day, dt.time(), tzinfo=settings.UTC)
    end = start + dt.timedelta(days=days)
    spine = campaigns.select(
        F.col("id").alias("campaign_id"),
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day), F.expr("interval 1 day"))).alias("day"),
    )
    in_range = (F.col("created_at") >= lit_ts(start)) & (F.col("created_at") < lit_ts(end))
    regs = signups.filter(in_range).groupBy("campaign_id", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("registrations")
    )
    daily = (
        ledger.filter(completed_of(settings.DEPOSIT) & real_method() & in_range)
        .groupBy("user_id", F.to_date("created_at").alias("day"))
        .agg(F.sum(money()).alias("amt"))
    )
    pairs = signups.select("campaign_id", "user_id").distinct()
    deps = pairs.join(daily, "user_id").groupBy("campaign_id", "day").agg(F.sum("amt").alias("deposits_kopeks"))
    return spine.join(regs, ["campaign_id", "day"], "left").join(deps, ["campaign_id", "day"], "left").select(
        "campaign_id", "day",
        F.coalesce("registrations", F.lit(0)).cast("long").alias("registrations"),
        F.coalesce("deposits_kopeks", F.lit(0)).cast("long").alias("deposits_kopeks"),
    )


CAMPAIGN_REVENUE_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-06-01', DATE '2026-07-01', INTERVAL 1 DAY) t(d)),
spine AS (SELECT k.id AS campaign_id, days.day FROM campaigns k, days),
r AS (
  SELECT campaign_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS n FROM campaign_signups
  WHERE created_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY 1, 2
), l AS (
  SELECT user_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, SUM(ABS(amount_kopeks)) AS amt FROM ledger
  WHERE is_completed AND type = 'deposit' AND payment_method IN ({SQL_REAL})
    AND created_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY 1, 2
), d AS (
  SELECT p.campaign_id, l.day, SUM(l.amt) AS amt FROM (SELECT DISTINCT campaign_id, user_id FROM campaign_signups) p
  JOIN l USING (user_id) GROUP BY 1, 2
)
SELECT s.campaign_id, s.day, CAST(COALESCE(r.n, 0) AS BIGINT) AS registrations, CAST(COALESCE(d.amt, 0) AS BIGINT) AS deposits_kopeks
FROM spine s LEFT JOIN r USING (campaign_id, day) LEFT JOIN d USING (campaign_id, day)
"""


def attribute_campaign(signups: DataFrame) -> DataFrame:
    """First-touch and last-touch campaign per signed-up account, and its touch count."""
    touch = F.struct("created_at", "id", "campaign_id")
    return signups.groupBy("user_id").agg(
        F.min(touch).getField("campaign_id").alias("first_campaign_id"),
        F.max(touch).getField("campaign_id").alias("last_campaign_id"),
        F.count(F.lit(1)).alias("touches"),
    )


ATTRIBUTE_CAMPAIGN_SQL = """
SELECT user_id, arg_min(campaign_id, (created_at, id)) AS first_campaign_id,
  arg_max(campaign_id, (created_at, id)) AS last_campaign_id, COUNT(*) AS touches
FROM campaign_signups GROUP BY user_id
"""


def invitee_counts(accounts: DataFrame) -> DataFrame:
    """Direct invitees per referrer (self-links excluded)."""
    return (
        accounts.filter(F.col("referred_by_id").isNotNull() & (F.col("referred_by_id") != F.col("id")))
        .groupBy(F.col("referred_by_id").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("invitees"))
    )


def spending_by_user(ledger: DataFrame) -> DataFrame:
    """Per account: subscription spending (gifts excluded) and its payment count."""
    return ledger.filter(completed_of(settings.SUBPAY)).groupBy("user_id").agg(
        F.sum(money()).alias("spent_kopeks"), F.count(F.lit(1)).alias("payments")
    )


def campaign_network_stats(
    campaigns: DataFrame, signups: DataFrame, accounts: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Per campaign: registrants, their direct invitees and spending, paying share,
    average check and the registrant who invited most."""
    regs = signups.select("campaign_id", "user_id").distinct()
    facts = regs.join(invitee_counts(accounts), "user_id", "left").join(spending_by_user(ledger), "user_id", "left")
    inv = F.coalesce("invitees", F.lit(0))
    agg = facts.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("registrants"),
        F.sum(inv).alias("direct_invitees"),
        F.sum(F.coalesce("spent_kopeks", F.lit(0))).alias("spent_kopeks"),
        F.count_if(F.col("payments") > 0).alias("paying"),
        F.sum(F.coalesce("payments", F.lit(0))).alias("payments"),
        F.max(F.when(inv > 0, F.struct(inv.alias("n"), (-F.col("user_id")).alias("neg_id")))).alias("top"),
    )
    out = campaigns.select(F.col("id").alias("campaign_id")).join(agg, "campaign_id", "left").select(
        "campaign_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
          ("registrants", "direct_invitees", "spent_kopeks", "paying", "payments")],
        (-F.col("top.neg_id")).alias("top_referrer_id"),
    )
    return out.select(
        "campaign_id", "registrants", "direct_invitees", "spent_kopeks", "paying",
        ratio_half_even(F.col("paying"), F.col("registrants"), 1).alias("paying_pct"),
        floor_div(F.col("spent_kopeks"), F.col("payments")).alias("avg_check"),
        "top_referrer_id",
    )


CAMPAIGN_NETWORK_STATS_SQL = """
WITH r AS (SELECT DISTINCT campaign_id, user_id FROM campaign_signups),
inv AS (SELECT referred_by_id AS user_id, COUNT(*) AS n FROM accounts WHERE referred_by_id IS NOT NULL AND referred_by_id <> id GROUP BY 1),
sp AS (SELECT user_id, SUM(ABS(amount_kopeks)) AS spent, COUNT(*) AS pays FROM ledger WHERE is_completed AND type = 'subscription_payment' GROUP BY 1),
f AS (SELECT r.campaign_id, r.user_id, COALESCE(inv.n, 0) AS n, COALESCE(sp.spent, 0) AS spent, COALESCE(sp.pays, 0) AS pays
      FROM r LEFT JOIN inv USING (user_id) LEFT JOIN sp USING (user_id)),
a AS (
  SELECT campaign_id, COUNT(*) AS registrants, SUM(n) AS direct_invitees, SUM(spent) AS spent_kopeks,
    COUNT(*) FILTER (WHERE pays > 0) AS paying, SUM(pays) AS pays,
    arg_max(user_id, (n, -user_id)) FILTER (WHERE n > 0) AS top_referrer_id
  FROM f GROUP BY campaign_id
)
SELECT k.id AS campaign_id, CAST(COALESCE(registrants, 0) AS BIGINT) AS registrants, CAST(COALESCE(direct_invitees, 0) AS BIGINT) AS direct_invitees,
  CAST(COALESCE(spent_kopeks, 0) AS BIGINT) AS spent_kopeks, CAST(COALESCE(paying, 0) AS BIGINT) AS paying,
  CASE WHEN COALESCE(registrants, 0) = 0 THEN 0.0 ELSE ROUND_EVEN(paying * 100.0 / registrants, 1) END AS paying_pct,
  CAST(CASE WHEN COALESCE(pays, 0) = 0 THEN 0 ELSE FLOOR(spent_kopeks / pays) END AS BIGINT) AS avg_check,
  top_referrer_id
FROM campaigns k LEFT JOIN a ON a.campaign_id = k.id
"""


# Purchase statuses that count as successful on a landing page.
LANDING_SUCCESS = ("paid", "delivered", "pending_activation")


def landing_funnel(purchases: DataFrame, tariffs: DataFrame, first_day: dt.date, days: int = 31) -> DataFrame:
    """Per landing page: purchases created and successful, gifts, revenue, floored
    mean, conversion; a zero-filled daily series on created and paid dates;
    and breakdowns by tariff and by status.

    `purchases` holds (id, landing_id, tariff_id, status, is_gift,
    amount_kopeks, created_at, paid_at). Output rows carry a `section`:
    'landing', 'day', 'tariff' or 'status', a `key` within it, and counts.
    """
    ok = F.col("status").isin(*LANDING_SUCCESS)
    per = purchases.groupBy("landing_id").agg(
        F.count(F.lit(1)).alias("created"), F.count_if(ok).alias("successful"),
        F.count_if(ok & F.col("is_gift")).alias("gifts"),
        F.sum(F.when(ok, F.col("amount_kopeks")).otherwise(0)).alias("revenue_kopeks"),
    )
    landing = per.select(
        F.lit("landing").alias("section"), "landing_id", F.lit(None).cast("string").alias("key"), "created", "successful",
        "gifts", F.col("revenue_kopeks").cast("long").alias("revenue_kopeks"),
        floor_div(F.col("revenue_kopeks"), F.col("successful")).alias("avg_kopeks"),
        ratio_half_even(F.col("successful"), F.col("created"), 2).alias("conversion"),
    )
    last_day = first_day + dt.timedelta(days=days - 1)
    spine = per.select("landing_id", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"))
    made = purchases.groupBy("landing_id", F.to_date("created_at").alias("day")).agg(F.count(F.lit(1)).alias("created"))
    paid = purchases.filter(ok & F.col("paid_at").isNotNull()).groupBy("landing_id", F.to_date("paid_at").alias("day")).agg(
        F.count(F.lit(1)).alias("successful"), F.sum("amount_kopeks").alias("revenue_kopeks")
    )
    daily = spine.join(made, ["landing_id", "day"], "left").join(paid, ["landing_id", "day"], "left").select(
        F.lit("day").alias("section"), "landing_id", F.col("day").cast("string").alias("key"),
        F.coalesce("created", F.lit(0)).alias("created"), F.coalesce("successful", F.lit(0)).alias("successful"),
        F.lit(None).cast("long").alias("gifts"), F.coalesce("revenue_kopeks", F.lit(0)).cast("long").alias("revenue_kopeks"),
        F.lit(None).cast("long").alias("avg_kopeks"), F.lit(None).cast("double").alias("conversion"),
    )
    names = tariffs.select(F.col("id").alias("tariff_id"), "name")
    by_tariff = purchases.join(names, "tariff_id", "left").groupBy("landing_id", F.coalesce("name", F.lit("Unknown")).alias("key")).agg(
        F.count(F.lit(1)).alias("created"), F.count_if(ok).alias("successful"),
        F.sum(F.when(ok, F.col("amount_kopeks")).otherwise(0)).alias("revenue_kopeks"),
    )
    by_status = purchases.groupBy("landing_id", F.col("status").alias("key")).agg(
        F.count(F.lit(1)).alias("created"), F.count_if(ok).alias("successful"),
        F.sum(F.when(ok, F.col("amount_kopeks")).otherwise(0)).alias("revenue_kopeks"),
    )

    def breakdown(df: DataFrame, section: str) -> DataFrame:
        return df.select(
            F.lit(section).alias("section"), "landing_id", "key", "created", "successful",
            F.lit(None).cast("long").alias("gifts"), F.col("revenue_kopeks").cast("long").alias("revenue_kopeks"),
            F.lit(None).cast("long").alias("avg_kopeks"), F.lit(None).cast("double").alias("conversion"),
        )

    return landing.unionByName(daily).unionByName(breakdown(by_tariff, "tariff")).unionByName(breakdown(by_status, "status"))


def campaign_week_report(campaigns: DataFrame, signups: DataFrame, ledger: DataFrame, as_of: dt.datetime, top: int = 5) -> DataFrame:
    """Per campaign: registrations and real-provider deposits of the last week against the week before, and the best depositors.

    Deposits count for every account that ever signed up through the campaign,
    once per campaign; `top_depositors` goes by deposits of all time.
    """
    week = dt.timedelta(days=7)
    now, before = in_window("created_at", as_of - week, as_of), in_window("created_at", as_of - 2 * week, as_of - week)
    amount = F.col("amount_kopeks")
    deposits = ledger.filter(completed_of(settings.DEPOSIT) & real_method()).groupBy("user_id").agg(
        F.sum(amount).alias("ever"), F.sum(F.when(now, amount)).alias("now"), F.sum(F.when(before, amount)).alias("before")
    )
    registered = signups.groupBy("campaign_id").agg(F.count_if(now).alias("registrations"), F.count_if(before).alias("registrations_before"))
    members = signups.select("campaign_id", "user_id").distinct().join(deposits, "user_id", "left").fillna(0, ["ever", "now", "before"])
    sums = members.groupBy("campaign_id").agg(F.sum("now").alias("deposits_kopeks"), F.sum("before").alias("deposits_before"))
    best = Window.partitionBy("campaign_id").orderBy(F.desc("ever"), "user_id")
    leaders = members.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top).groupBy("campaign_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "user_id"))), lambda m: m["user_id"]).alias("top_depositors")
    )
    rows = campaigns.select(F.col("id").alias("campaign_id")).join(registered, "campaign_id", "left").join(sums, "campaign_id", "left")
    counts = ["registrations", "registrations_before", "deposits_kopeks", "deposits_before"]
    rows = rows.join(leaders, "campaign_id", "left").fillna(0, counts)

    def change(now: str, before: str) -> Column:
        grown = ratio_half_even(F.col(now) - F.col(before), F.col(before), 2)
        return F.when(F.col(before) != 0, grown).when(F.col(now) > 0, 100.0).otherwise(0.0)

    return rows.select(
        "campaign_id", "registrations", "registrations_before", change("registrations", "registrations_before").alias("registrations_change"),
        "deposits_kopeks", "deposits_before", change("deposits_kopeks", "deposits_before").alias("deposits_change"),
        F.coalesce("top_depositors", F.array().cast("array<bigint>")).alias("top_depositors"),
    )


CAMPAIGN_WEEK_REPORT_SQL = f"""
WITH r AS (
  SELECT campaign_id, COUNT(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-06-24 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00') AS n,
    COUNT(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-06-17 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-06-24 00:00:00+00') AS b
  FROM campaign_signups GROUP BY 1
), m AS (
  SELECT s.campaign_id, s.user_id, COALESCE(SUM(l.amount_kopeks), 0) AS ever,
    COALESCE(SUM(l.amount_kopeks) FILTER (WHERE l.created_at >= TIMESTAMPTZ '2026-06-24 00:00:00+00' AND l.created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'), 0) AS n,
    COALESCE(SUM(l.amount_kopeks) FILTER (WHERE l.created_at >= TIMESTAMPTZ '2026-06-17 00:00:00+00' AND l.created_at < TIMESTAMPTZ '2026-06-24 00:00:00+00'), 0) AS b
  FROM (SELECT DISTINCT campaign_id, user_id FROM campaign_signups) s
  LEFT JOIN ledger l ON l.user_id = s.user_id AND l.is_completed AND l.type = 'deposit' AND l.payment_method IN ({SQL_REAL}) GROUP BY 1, 2
), d AS (SELECT campaign_id, SUM(n) AS n, SUM(b) AS b, list(user_id ORDER BY ever DESC, user_id)[:5] AS best FROM m GROUP BY 1), t AS (
  SELECT k.id, COALESCE(r.n, 0) AS rn, COALESCE(r.b, 0) AS rb, COALESCE(d.n, 0) AS dn, COALESCE(d.b, 0) AS db, COALESCE(d.best, []) AS best
  FROM campaigns k LEFT JOIN r ON r.campaign_id = k.id LEFT JOIN d ON d.campaign_id = k.id
)
SELECT id AS campaign_id, rn AS registrations, rb AS registrations_before,
  CASE WHEN rb <> 0 THEN ROUND_EVEN((rn - rb) * 100.0 / rb, 2) WHEN rn > 0 THEN 100.0 ELSE 0.0 END AS registrations_change,
  CAST(dn AS BIGINT) AS deposits_kopeks, CAST(db AS BIGINT) AS deposits_before,
  CASE WHEN db <> 0 THEN ROUND_EVEN((dn - db) * 100.0 / db, 2) WHEN dn > 0 THEN 100.0 ELSE 0.0 END AS deposits_change, best AS top_depositors
FROM t
"""

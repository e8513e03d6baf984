import datetime as dt
import random

from pyspark.sql import functions as F

from tallyline.operators import campaigns, promotions, support

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 7, 1, tzinfo=UTC)


def ts(day, hour=0):
    return dt.datetime(2026, 6, day, hour, tzinfo=UTC)


def test_promocode_stats_and_audit(spark):
    # Made-up promo codes and redemptions.
    codes = spark.createDataFrame(
        [(1, "A", 2, ts(1), None, True), (2, "B", None, ts(1), ts(10), True), (3, "C", 5, ts(1), None, False)],
        "id long, code string, max_uses int, valid_from timestamp, valid_until timestamp, is_active boolean",
    )
    uses = spark.createDataFrame(
        [(1, 1, 10, ts(2)), (2, 1, 11, ts(3)), (3, 1, 12, ts(4)), (4, 2, 10, ts(5)), (5, 2, 10, ts(12)),
         (6, 2, 13, ts(20, 1)), (7, 2, 13, ts(20, 2)), (8, 2, 13, ts(20, 3)), (9, 2, 13, ts(20, 4)),
         (10, 2, 13, ts(20, 5)), (11, 2, 13, ts(20, 6))],
        "id long, promocode_id long, user_id long, used_at timestamp",
    )
    stats = {r["promocode_id"]: r for r in promotions.promocode_stats(codes, uses, AS_OF, latest=2).collect()}
    assert (stats[1]["total_uses"], stats[1]["uses_left"], stats[1]["is_valid"]) == (3, 0, False)
    assert stats[1]["latest_redeemers"] == [12, 11]
    assert stats[2]["is_valid"] is False and stats[3]["total_uses"] == 0 and stats[3]["latest_redeemers"] == []
    flags = {r["use_id"]: set(r["flags"]) for r in promotions.audit_promo_redemptions(codes, uses).collect()}
    assert flags[3] == {"over_limit"}
    assert flags[5] == {"outside_validity", "repeat_by_user"}
    assert "burst" in flags[11] and "burst" not in flags[10]


def test_bursts_of_one_busy_user_against_brute_force(spark):
    # Made-up redemptions of one user, many in the same second, and of a user with few.
    start = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    rng = random.Random(5)
    rows = [(i, i % 7, 1 if i % 9 else 2, start + dt.timedelta(seconds=rng.randrange(40) * 4500, milliseconds=rng.randrange(1000))) for i in range(150)]
    uses = spark.createDataFrame(rows, "id long, promocode_id long, user_id long, used_at timestamp")
    codes = spark.createDataFrame(
        [(c, f"C{c}", None, start, None) for c in range(7)], "id long, code string, max_uses int, valid_from timestamp, valid_until timestamp"
    )
    got = {r["use_id"]: set(r["flags"]) for r in promotions.audit_promo_redemptions(codes, uses).collect()}
    expected = {}
    for i, code, user, at in rows:
        second = int(at.timestamp())
        recent = sum(u == user and second - 86400 <= int(t.timestamp()) < second for _, _, u, t in rows)
        again = any((c, u) == (code, user) and (t, j) < (at, i) for j, c, u, t in rows)
        flags = {name for name, hit in (("burst", recent >= 5), ("repeat_by_user", again)) if hit}
        if flags:
            expected[i] = flags
    assert got == expected and any("burst" not in f for f in got.values())


def test_poll_results_include_unchosen_options(spark):
    # Made-up poll with two questions, one option never chosen.
    questions = spark.createDataFrame([(1, 7), (2, 7)], "id long, poll_id long")
    options = spark.createDataFrame([(10, 1), (11, 1), (12, 2)], "id long, question_id long")
    responses = spark.createDataFrame([(1, 7, ts(1), 500), (2, 7, None, None)],
                                      "id long, poll_id long, completed_at timestamp, reward_amount_kopeks long")
    answers = spark.createDataFrame([(1, 1, 10), (2, 2, 12), (3, 1, 10)], "id long, question_id long, option_id long")
    out = promotions.poll_results(questions, options, responses, answers)
    poll = out.filter("section = 'poll'").collect()[0]
    assert (poll["responses"], poll["completions"], poll["rewards_kopeks"]) == (2, 1, 500)
    votes = {r["option_id"]: r["votes"] for r in out.filter("section = 'option'").collect()}
    assert votes == {10: 2, 11: 0, 12: 1}


def test_prize_payout(spark):
    # Made-up wheel spins.
    spins = spark.createDataFrame(
        [(1, 5, "stars", 1000, "balance", "100 RUB", 10000, ts(2)), (2, 6, "balance", 2000, "days", "3 days", 0, ts(3)),
         (3, 5, "stars", 1000, "balance", "5 RUB", 500, ts(4)), (4, 7, "stars", 1000, "balance", "5 RUB", 500, dt.datetime(2026, 5, 1, tzinfo=UTC))],
        "id long, user_id long, payment_type string, payment_value_kopeks long, prize_type string, "
        "prize_display_name string, prize_value_kopeks long, created_at timestamp",
    )
    out = promotions.prize_payout_stats(spins, ts(1), AS_OF, top=2)
    total = out.filter("section = 'total'").collect()[0]
    assert (total["spins"], total["takings_kopeks"], total["payout_kopeks"], total["payout_percent"]) == (3, 4000, 10500, 262.5)
    by_type = {r["name"]: r["spins"] for r in out.filter("section = 'payment_type'").collect()}
    assert by_type == {"stars": 2, "balance": 1}
    assert [r["name"] for r in out.filter("section = 'top_win'").orderBy("name").collect()] == ["1:5:100 RUB", "2:5:5 RUB"]


def test_ticket_sla(spark):
    # Made-up tickets: stale and never reminded, stale but just reminded, fresh, closed.
    t = spark.createDataFrame(
        [(1, 1, "open", AS_OF - dt.timedelta(minutes=10), None),
         (2, 1, "open", AS_OF - dt.timedelta(minutes=10), AS_OF - dt.timedelta(minutes=5)),
         (3, 1, "open", AS_OF - dt.timedelta(minutes=1), None),
         (4, 1, "closed", AS_OF - dt.timedelta(days=1), None)],
        "id long, user_id long, status string, updated_at timestamp, last_sla_reminder_at timestamp",
    )
    assert [r["ticket_id"] for r in support.ticket_sla_breaches(t, AS_OF).collect()] == [1]


def test_formula_guard(spark):
    # Made-up hostile cell values.
    df = spark.createDataFrame([("=1+1",), ("+x",), ("-2",), ("@a",), ("\tt",), ("plain",), (None,)], "v string")
    got = [r[0] for r in df.select(support.guard_formula(F.col("v"))).collect()]
    assert got == ["'=1+1", "'+x", "'-2", "'@a", "'\tt", "plain", None]


def test_landing_funnel_totals(spark):
    # Made-up landing purchases.
    purchases = spark.createDataFrame(
        [(1, 5, 1, "paid", False, 1000, ts(2), ts(2)), (2, 5, 1, "paid", True, 3000, ts(2), ts(3)),
         (3, 5, None, "failed", False, 0, ts(3), None)],
        "id long, landing_id long, tariff_id long, status string, is_gift boolean, amount_kopeks long, "
        "created_at timestamp, paid_at timestamp",
    )
    tariffs = spark.createDataFrame([(1, "Start")], "id long, name string")
    out = campaigns.landing_funnel(purchases, tariffs, dt.date(2026, 6, 1), 31)
    head = out.filter("section = 'landing'").collect()[0]
    assert (head["created"], head["successful"], head["gifts"], head["revenue_kopeks"], head["avg_kopeks"]) == (3, 2, 1, 4000, 2000)
    assert head["conversion"] == 66.67
    assert out.filter("section = 'day'").count() == 31
    by_tariff = {r["key"]: r["created"] for r in out.filter("section = 'tariff'").collect()}
    assert by_tariff == {"Start": 2, "Unknown": 1}


def test_display_names(spark):
    from tallyline.operators import profiles

    # Made-up accounts covering each fallback.
    accounts = spark.createDataFrame(
        [(1, "Ann", "Lee", "@ann", 5, "a@x.test"), (2, None, None, " @bob ", None, None), (3, None, None, None, 77, None),
         (4, None, None, None, None, "carl@x.test"), (5, "", " ", None, None, "nomail"), (6, "<b>Tom & Co</b>", None, None, None, None)],
        "id long, first_name string, last_name string, username string, telegram_id long, email string",
    )
    got = {r[0]: r[1] for r in profiles.display_names(accounts).collect()}
    assert got == {1: "Ann Lee", 2: "bob", 3: "ID77", 4: "carl", 5: "User5", 6: "‹b›Tom ＆ Co‹/b›"}

from tallyline.operators import memberships as ops

# Made-up groups, accounts and spending. Groups 3 and 5 share a threshold; the larger id wins.
GROUPS = [(1, 0, None), (2, 10, 100), (3, 50, 1000), (4, 90, None), (5, 40, 1000)]
ACCOUNTS = [(1, 2), (2, 2), (3, 4), (4, None), (5, 2)]
HELD = [(1, 2, "auto"), (1, 1, "system"), (2, 2, "promocode"), (3, 4, "admin"), (3, 2, "auto"), (5, 2, "auto")]
SPENT = [(1, -1500), (2, 100), (3, -1000), (4, 500), (5, 99)]


def test_memberships_follow_spending_and_settle(spark):
    groups = spark.createDataFrame(GROUPS, "id long, priority int, auto_assign_total_spent_kopeks long")
    accounts = spark.createDataFrame(ACCOUNTS, "id long, promo_group_id long")
    held = spark.createDataFrame(HELD, "user_id long, promo_group_id long, assigned_by string")
    ledger = spark.createDataFrame([(*row, "subscription_payment", True) for row in SPENT], "user_id long, amount_kopeks long, type string, is_completed boolean")
    changes = ops.renew_memberships(held, accounts, ledger, groups)
    assert {tuple(r) for r in changes.collect()} == {
        (1, 2, "auto", "removed"), (1, 1, "system", "kept"), (1, 5, "auto", "added"), (2, 2, "promocode", "kept"),
        (3, 4, "admin", "kept"), (3, 2, "auto", "removed"), (3, 5, "auto", "added"), (4, 2, "auto", "added"), (5, 2, "auto", "kept"),
    }
    moved = ops.regrouped_accounts(accounts, changes, groups)
    assert {tuple(r) for r in moved.collect()} == {(1, 5), (2, 2), (3, 4), (4, 2), (5, 2)}
    again = ops.renew_memberships(ops.memberships_after(changes), moved, ledger, groups)
    assert {r["change"] for r in again.collect()} == {"kept"}

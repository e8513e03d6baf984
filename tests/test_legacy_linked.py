"""Import of made-up legacy tables that refer to each other, with rows that repeat, lack names or refer to nothing."""

import datetime as dt
from decimal import Decimal

import pytest

from tallyline.operators import legacy_linked as ops
from tallyline.sources.schemas import PROMO_GROUPS, TARIFFS

DAY = lambda n: dt.datetime(2026, 1, n, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def imported(spark):
    rows = {
        "promo_groups": [("g1", " Vip ", DAY(1)), ("g2", "", DAY(2)), ("g3", "New", DAY(3)), ("g4", "new ", DAY(4)), ("g3", "New", DAY(3))],
        "tariffs": [("t1", "BASIC", 30, Decimal(1), None, 1, None, DAY(1)), ("t2", "Big", None, Decimal("9.99"), (1 << 30) + 1, 0, ["s"], None)],
        "tickets": [("k1", "u1", "", "ANSWERED ", DAY(1), None), ("k2", "nobody", "x", "open", DAY(1), None), ("k3", "u2", "Help", "odd", DAY(2), DAY(3))],
        "ticket_messages": [("m1", "k1", "Support", "hi", DAY(1)), ("m2", "k2", "client", "lost", DAY(1)), ("m3", "k3", None, "", DAY(2))],
        "promocodes": [("c1", "SALE", None, Decimal(5), 0, True, DAY(9), DAY(1)), ("c2", "TRY", 7, None, 3, None, None, DAY(1)), ("c3", None, None, None, None, False, None, None)],
        "promocode_uses": [("c1", "u1", DAY(2)), ("c1", "u1", DAY(3)), ("c2", "u2", DAY(2)), ("c9", "u2", DAY(2)), ("c2", "nobody", DAY(2))],
        "user_promo_groups": [("g3", "u1", DAY(5)), ("g1", "u1", DAY(4)), ("g2", "u2", DAY(4)), ("g9", "u2", DAY(4))],
    }
    src = {name: spark.createDataFrame(r, ops.LEGACY_TABLES[name]) for name, r in rows.items()}
    current = {name: spark.createDataFrame([], schema) for name, schema in ops.NEW_TABLES.items()}
    current["promo_groups"] = spark.createDataFrame([(4, "VIP", 1, 5, 5, 5, None, None, True, True)], PROMO_GROUPS)
    current["tariffs"] = spark.createDataFrame([(2, "Basic ", True, 0, 1, None, {"30": 100}, False, 0, False, 0, 1, 1, False, 0, 0, 0, [])], TARIFFS)
    current["promocodes"] = spark.createDataFrame([(3, "SALE", "balance", 100, 0, 10, 0, DAY(1), None, False)], ops.NEW_TABLES["promocodes"])
    current["accounts"] = spark.createDataFrame([(11, None), (12, 4), (13, None)], "id long, promo_group_id long")
    users = spark.createDataFrame([("u1", 11), ("u2", 12)], "legacy_id string, id long")
    return src, users, *ops.import_linked_tables(src, current, users)


def table(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_rows_are_matched_or_inserted_with_their_values(imported):
    _, _, nxt, _ = imported
    assert table(nxt["promo_groups"], "id", "name") == [(4, "VIP"), (5, "Legacy group g2"), (6, "New")]
    assert table(nxt["tariffs"], "id", "name", "traffic_limit_gb", "device_limit", "period_prices") == [
        (2, "Basic ", 0, 1, {"30": 100}), (3, "Big", 2, 1, {"30": 999})
    ]
    assert table(nxt["tickets"], "id", "user_id", "title", "status", "updated_at") == [
        (1, 11, "Imported ticket", "answered", nxt["tickets"].filter("id = 1").first()["created_at"]),
        (2, 12, "Help", "open", nxt["tickets"].filter("id = 2").first()["updated_at"]),
    ]
    assert table(nxt["ticket_messages"], "ticket_id", "user_id", "message_text", "is_from_admin") == [
        (1, 11, "hi", True), (2, 12, "[empty imported message]", False)
    ]
    assert table(nxt["promocodes"], "code", "type", "subscription_days", "max_uses", "current_uses", "is_active") == [
        ("LEGACY_c3", "balance", 0, 999_999, 0, False), ("SALE", "balance", 0, 10, 1, True), ("TRY", "subscription_days", 7, 3, 1, True)
    ]
    assert table(nxt["promocode_uses"], "promocode_id", "user_id") == [(3, 11), (4, 12)]
    assert table(nxt["user_promo_groups"], "user_id", "promo_group_id") == [(11, 4), (11, 6), (12, 5)]
    assert table(nxt["accounts"], "id", "promo_group_id") == [(11, 4), (12, 4), (13, None)]


def test_every_reference_points_to_a_row(imported):
    _, _, nxt, _ = imported
    links = [
        ("tickets", "user_id", "accounts"), ("ticket_messages", "ticket_id", "tickets"), ("promocode_uses", "promocode_id", "promocodes"),
        ("promocode_uses", "user_id", "accounts"), ("user_promo_groups", "promo_group_id", "promo_groups"), ("user_promo_groups", "user_id", "accounts"),
    ]
    for child, column, parent in links:
        rows = nxt[child].select(column).withColumnRenamed(column, "id")
        assert rows.count() > 0 and rows.join(nxt[parent].select("id"), "id", "left_anti").isEmpty()


def test_a_second_run_changes_nothing(imported):
    src, users, nxt, done = imported
    again, maps = ops.import_linked_tables(src, nxt, users, done)
    for name, df in nxt.items():
        assert table(again[name], *df.columns) == table(df, *df.columns), name
    assert all(r["inserted"] == r["matched"] == r["repeated"] == 0 for r in ops.linked_import_report(src, maps).collect())


def test_report_accounts_for_every_source_row(imported):
    src, _, _, done = imported
    report = {r["entity"]: r for r in ops.linked_import_report(src, done).collect()}
    assert tuple(report["promo_groups"])[1:] == (4, 0, 1, 2, 1, 0)
    assert tuple(report["tickets"])[1:] == (3, 0, 0, 2, 0, 1)
    for r in report.values():
        assert r["source_rows"] == r["mapped"] + r["matched"] + r["inserted"] + r["repeated"] + r["left_out"]

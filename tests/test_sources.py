import json

import pytest
from tallyline.sources import snapshot, text
from tallyline.sources.tables import Tables
from tests.oracle import assert_same, duck


def test_restore_coerces_text(spark, tmp_path):
    # Made-up export rows with loose text values.
    folder = tmp_path / "loose"
    (folder / "tariffs").mkdir(parents=True)
    (folder / "tariffs" / "part-0.json").write_text(
        json.dumps({"id": "5", "name": "x", "is_active": "Yes", "traffic_limit_gb": "abc", "extra": 1}) + "\n"
    )
    (folder / "subscriptions").mkdir()
    (folder / "subscriptions" / "part-0.json").write_text(
        json.dumps({"id": 1, "user_id": 2, "tariff_id": 99, "status": "active", "is_trial": "0"}) + "\n"
    )
    (folder / "_manifest").mkdir()
    (folder / "_manifest" / "part-0.json").write_text(
        json.dumps({"table_name": "tariffs", "row_count": 1}) + "\n" + json.dumps({"table_name": "subscriptions", "row_count": 1}) + "\n"
    )
    report, restored = snapshot.restore_snapshot(spark, str(folder), {})
    tariff = restored["tariffs"].collect()[0]
    assert tariff["is_active"] is True and tariff["traffic_limit_gb"] == 0 and "extra" not in restored["tariffs"].columns
    sub = restored["subscriptions"].collect()[0]
    assert sub["tariff_id"] is None and sub["is_trial"] is False


def test_archive_rerun_replaces_same_key(spark, sf001):
    t = Tables(spark, sf001)
    first = snapshot.archive_raw_rows({"tariffs": t.tariffs})
    again = snapshot.append_archive(first, snapshot.archive_raw_rows({"tariffs": t.tariffs}))
    assert again.count() == first.count()


def test_blocklist_formats(spark):
    # Made-up blocklist lines covering every accepted shape.
    lines = spark.createDataFrame(
        [("7021477105 # @SomeName, reselling",), ("  ",), ("# comment",), ("123 @user spam bot",),
         ("456",), ("789 # plain reason",), ("abc @x y",), ("42 just text",)],
        "value string",
    )
    got = sorted(tuple(r) for r in text.load_blocklist(lines).collect())
    assert got == sorted([
        (7021477105, "@SomeName,", "reselling"), (123, "@user", "spam bot"),
        (456, "", text.DEFAULT_BLOCK_REASON), (789, "", "plain reason"), (42, "", "just text"),
    ])


def test_referral_log_parsing(spark):
    # Made-up application log lines in the two recorded shapes, with a container prefix.
    lines = spark.createDataFrame([
        ("bot-1 | 2026-06-10 12:00:01,123 - app - INFO - 📩 Сообщение от ID:555 текст: /start ref_refABC",),
        ("2026-06-11 08:00:00,001 - app - INFO - 💾 Сохранен start payload 'refXYZ' для пользователя 777",),
        ("2026-05-01 08:00:00,001 - app - INFO - 💾 Сохранен start payload 'refOLD' для пользователя 1",),
        ("garbage line",),
    ], "value string")
    import datetime as dt

    utc = dt.timezone.utc
    clicks, counts = text.referral_clicks(lines, dt.datetime(2026, 6, 1, tzinfo=utc), dt.datetime(2026, 7, 1, tzinfo=utc))
    got = sorted((r["telegram_id"], r["raw_code"], r["code"]) for r in clicks.collect())
    assert got == [(555, "ref_refABC", "refABC"), (777, "refXYZ", "refXYZ")]
    c = counts.collect()[0]
    assert (c["total_lines"], c["lines_in_period"], c["clicks"]) == (4, 2, 2)

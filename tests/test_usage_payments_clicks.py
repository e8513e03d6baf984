import pytest
from pyspark.sql import functions as F

from tallyline.functions.ranking import global_position
from tallyline.operators import payments as pops
from tallyline.operators import profiles as props
from tallyline.operators import usage as uops
from tallyline.plans import  usage
from tallyline.sources.tables import Tables
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_daily_usage_violations_batch(spark, request, which):
    root = request.getfixturevalue(which)
    df = uops.daily_usage_violations(Tables(spark, root).node_usage)
    assert_same(df, duck(root), uops.DAILY_USAGE_VIOLATIONS_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ingest_batch_matches_sql_and_is_idempotent(spark, request, which):
    root = request.getfixturevalue(which)
    t = Tables(spark, root)
    first = pops.ingest_payments(t.payment_callbacks, t.ledger)
    assert_same(first, duck(root), pops.INGEST_PAYMENT_CALLBACKS_SQL)
    again = pops.ingest_payments(t.payment_callbacks, t.ledger, ingested=first)
    assert again.count() == 0


def test_global_position_is_dense_and_ordered(spark):
    from pyspark.sql import functions as F

    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k"))
        got = [r["k"] for r in global_position(df, [F.col("k").desc()]).orderBy("position").collect()]
        pos = [r["position"] for r in global_position(df, [F.col("k").desc()]).orderBy("position").collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == sorted(got, reverse=True)
    assert pos == list(range(1, 1001))


def test_size_parsing_examples(spark):
    df = spark.createDataFrame(
        [("1,5 TiB",), ("100.0 GiB",), ("0",), ("n/a",), (None,), ("512 B",), ("2 KiB",)], "traffic_limit string"
    )
    got = [r[0] for r in df.select(uops.parse_size_bytes()).collect()]
    assert got == [1649267441664, 107374182400, 0, 0, 0, 512, 2048]


def test_search_filters_and_sorts(spark, sf001):
    import datetime as dt

    from pyspark.sql import functions as F

    t = Tables(spark, sf001)
    as_of = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    by_balance = props.search_users(t.accounts, t.subscriptions, t.ledger, as_of, None, sort="balance")
    ids = [r["user_id"] for r in by_balance.orderBy("position").collect()]
    balances = dict(t.accounts.select("id", "balance_kopeks").collect())
    assert [balances[i] for i in ids] == sorted((balances[i] for i in ids), reverse=True)
    on_tariff = props.search_users(t.accounts, t.subscriptions, t.ledger, as_of, None, tariff_id=2, sort="traffic")
    live2 = t.subscriptions.filter((F.col("tariff_id") == 2) & (F.col("status") == "active") & (F.col("end_date") > F.lit(as_of)))
    expected = live2.join(t.accounts.filter("status = 'active'").select(F.col("id").alias("user_id")), "user_id").select(
        "user_id").distinct().count()
    assert on_tariff.count() == expected
    camp = props.search_users(t.accounts, t.subscriptions, t.ledger, as_of, None, status=None, live_only=False,
                              campaign_id=1, signups=t.campaign_signups)
    assert camp.count() == t.campaign_signups.filter("campaign_id = 1").join(
        t.accounts.select(F.col("id").alias("user_id")), "user_id").select("user_id").distinct().count()


def test_usage_report_has_last_node_and_device_limit(spark, sf001):
    t = Tables(spark, sf001)
    nodes = uops.report_nodes(t.node_usage)
    first, last = usage.JUNE_FIRST, usage.JUNE_LAST
    report = uops.usage_report(t.node_usage, t.accounts, t.subscriptions, t.ledger, t.panel_polls, nodes, first, last)
    assert_same(report.select("user_id", "device_limit", "last_node_uuid", "total_bytes").filter("total_bytes > 0"), duck(sf001), f"""
        SELECT a.id AS user_id, (SELECT MAX(device_limit) FROM subscriptions s WHERE s.user_id = a.id) AS device_limit,
          (SELECT arg_max(last_node_uuid, (polled_at, last_node_uuid)) FROM panel_polls p WHERE p.uuid = a.panel_uuid AND last_node_uuid IS NOT NULL) AS last_node_uuid,
          CAST(SUM(total_bytes) AS BIGINT) AS total_bytes
        FROM (SELECT DISTINCT * FROM node_usage WHERE usage_date BETWEEN DATE '{first}' AND DATE '{last}') u
        JOIN accounts a ON a.panel_uuid = u.user_uuid GROUP BY a.id, a.panel_uuid HAVING SUM(total_bytes) > 0""")
    with pytest.raises(ValueError):
        uops.report_nodes(t.node_usage, limit=2)

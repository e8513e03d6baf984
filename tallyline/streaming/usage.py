"""Streaming traffic alerts: daily and weekly usage violations, and counter spikes.

Daily violations are a windowed aggregate over one UTC day per user, keyed
and combined by Spark. Weekly ones keep all usage by month, so late rows
count whenever they come. Spike alerts depend on the order of a user's polls, and
polls may arrive late. So every poll is stored, and each micro-batch works out
again what happened to its users since their earliest new poll, then corrects
the alerts written before.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline import settings
from tallyline.streaming.io import read_sink, versioned_upsert

GIB = settings.GIB
SPIKE_BYTES = 5 * GIB
BASELINE_TTL_US = 24 * 3600 * 1_000_000
COOLDOWN_US = 60 * 60 * 1_000_000


def daily_violation_updates(usage: DataFrame, threshold_bytes: int = 50 * GIB, delay: str = "2 days") -> DataFrame:
    """Streaming per-user daily totals at or above the threshold (update mode).

    Repeated (user, node, day) rows are copies and count once. A day's state is
    dropped once the watermark passes the end of that day.
    """
    rows = usage.withColumn("event_time", F.col("usage_date").cast("timestamp")).withWatermark("event_time", delay)
    rows = rows.dropDuplicatesWithinWatermark(["user_uuid", "node_uuid", "usage_date"])
    per_day = rows.groupBy(F.window("event_time", "1 day"), "user_uuid", "usage_date").agg(
        F.sum("total_bytes").alias("total_bytes"),
        F.count_if(F.col("total_bytes") > 0).alias("node_count"),
    )
    return per_day.filter(F.col("total_bytes") >= threshold_bytes).select(
        "user_uuid", "usage_date", "total_bytes", "node_count"
    )


WEEK_BYTES = 100 * GIB
HEAVY_DATE = T.StructType([
    T.StructField("user_uuid", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("week_bytes", T.LongType()),
])


def heavy_dates(usage: DataFrame, last: dt.date, threshold_bytes: int = WEEK_BYTES) -> DataFrame:
    """(user_uuid, date, week_bytes) of the dates up to `last` whose seven days reach the threshold.

    Exact repeated rows count once. Each day's total is added to the seven
    dates it counts for, so dates without usage of their own come out too.
    """
    per_day = usage.select("user_uuid", "node_uuid", "usage_date", "total_bytes").distinct().groupBy("user_uuid", "usage_date").agg(
        F.sum("total_bytes").alias("day_bytes")
    )
    dates = F.explode(F.sequence("usage_date", F.date_add("usage_date", 6))).alias("date")
    weeks = per_day.select("user_uuid", dates, "day_bytes").filter(F.col("date") <= F.lit(last))
    return weeks.groupBy("user_uuid", "date").agg(F.sum("day_bytes").alias("week_bytes")).filter(F.col("week_bytes") >= threshold_bytes)


def weekly_violations(heavy: DataFrame) -> DataFrame:
    """One row per run of heavy dates: its first and last date and its highest week total."""
    own = Window.partitionBy("user_uuid").orderBy("date")
    runs = heavy.withColumn("run", F.date_sub("date", F.row_number().over(own)))
    return runs.groupBy("user_uuid", "run").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.max("week_bytes").alias("peak_bytes")
    ).drop("run")


def weekly_batch_writer(folder: str, last: dt.date, threshold_bytes: int = WEEK_BYTES):
    """`foreachBatch` function that stores new usage and the heavy dates of its users.

    New usage changes the totals of its own date and the six after it, so a
    batch reads its users' rows from six days before its first date to six
    after its last. Totals only grow: the highest one stored for a date holds,
    and a batch that runs again after a failure changes nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        first, final = batch.agg(F.min("usage_date"), F.max("usage_date")).first()
        if first is None:
            return
        stored = batch.withColumn("month", F.trunc("usage_date", "month"))
        stored.write.mode("append").partitionBy("month").parquet(f"{folder}/usage")
        week = dt.timedelta(days=6)
        near = batch.sparkSession.read.schema(stored.schema).parquet(f"{folder}/usage").filter(
            F.col("month").between(F.lit((first - week).replace(day=1)), F.lit(final + week))
            & F.col("usage_date").between(F.lit(first - week), F.lit(final + week))
        )
        touched = near.join(batch.select("user_uuid").distinct(), "user_uuid", "left_semi")
        heavy = heavy_dates(touched, min(last, final + week), threshold_bytes).filter(F.col("date") >= F.lit(first))
        heavy.write.mode("append").parquet(f"{folder}/heavy_dates")

    return write


def current_weekly_violations(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly violations that stand after all usage so far."""
    heavy = read_sink(spark, f"{folder}/heavy_dates", HEAVY_DATE)
    return weekly_violations(heavy.groupBy("user_uuid", "date").agg(F.max("week_bytes").alias("week_bytes")))


WEEKLY_USAGE_VIOLATIONS_SQL = """
WITH d AS (SELECT user_uuid, usage_date, SUM(total_bytes) AS b FROM (SELECT DISTINCT * FROM node_usage) GROUP BY 1, 2),
w AS (
  SELECT c.user_uuid, c.date, SUM(d.b) AS week_bytes
  FROM (SELECT DISTINCT user_uuid, usage_date + CAST(i AS INTEGER) AS date FROM d, range(7) r(i)) c
  JOIN d ON d.user_uuid = c.user_uuid AND d.usage_date BETWEEN c.date - 6 AND c.date
  WHERE c.date <= DATE '2026-06-30' GROUP BY 1, 2 HAVING SUM(d.b) >= 107374182400
), g AS (SELECT *, date - CAST(ROW_NUMBER() OVER (PARTITION BY user_uuid ORDER BY date) AS INTEGER) AS run FROM w)
SELECT user_uuid, MIN(date) AS first_date, MAX(date) AS last_date, CAST(MAX(week_bytes) AS BIGINT) AS peak_bytes
FROM g GROUP BY user_uuid, run
"""


POLLS = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("polled_us", T.LongType()),
    T.StructField("used_traffic_bytes", T.LongType()),
    T.StructField("last_node_uuid", T.StringType()),
    T.StructField("day", T.DateType()),
])
ALERT_VERSIONS = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("polled_us", T.LongType()),
    T.StructField("delta_bytes", T.LongType()),
    T.StructField("last_node_uuid", T.StringType()),
    T.StructField("withdrawn", T.BooleanType()),
    T.StructField("_batch", T.LongType()),
])
ALERT = ["uuid", "polled_us", "delta_bytes", "last_node_uuid"]


def _counted(polls: DataFrame) -> DataFrame:
    return polls.filter(F.col("used_traffic_bytes").isNotNull()).select(
        "uuid", F.unix_micros("polled_at").alias("polled_us"), "used_traffic_bytes", "last_node_uuid", F.to_date("polled_at").alias("day")
    )


def _firing(polls: DataFrame, spike_bytes: int) -> DataFrame:
    """Polls whose counter grew by `spike_bytes` or more since the user's previous poll, at most 24 hours before."""
    own = Window.partitionBy("uuid").orderBy("polled_us")
    grown = F.col("used_traffic_bytes") - F.lag("used_traffic_bytes").over(own)
    gap = F.col("polled_us") - F.lag("polled_us").over(own)
    rows = polls.dropDuplicates(["uuid", "polled_us"]).withColumn("delta_bytes", grown).withColumn("gap", gap)
    return rows.filter((F.col("delta_bytes") >= spike_bytes) & (F.col("gap") <= BASELINE_TTL_US))


def _cooled_down(fired: DataFrame) -> DataFrame:
    """The polls of `fired` that become alerts: over an hour after the user's last alert.

    Rows with `given` are alerts already; they start the hour and are not
    returned. Each task goes through its users in order of time and remembers
    one alert.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        user, last = None, None
        for batch in batches:
            chosen = []
            for uuid, at, given in zip(batch["uuid"], batch["polled_us"], batch["given"], strict=True):
                if uuid != user:
                    user, last = uuid, None
                alert = given or last is None or at - last > COOLDOWN_US
                last = at if alert else last
                chosen.append(alert and not given)
            yield batch.loc[chosen, ALERT]

    ordered = fired.select(*ALERT, "given").repartition("uuid").sortWithinPartitions("uuid", "polled_us")
    return ordered.mapInPandas(run, "uuid string, polled_us long, delta_bytes long, last_node_uuid string")


def _as_output(alerts: DataFrame) -> DataFrame:
    return alerts.select("uuid", F.timestamp_micros("polled_us").alias("polled_at"), "delta_bytes", "last_node_uuid")


def usage_spike_alerts_batch(polls: DataFrame, spike_bytes: int = SPIKE_BYTES) -> DataFrame:
    """Spike alerts over a whole poll table.

    The first poll, one more than 24 hours after the previous, and a counter
    reset never fire. A poll that fires within an hour of the user's last alert
    is no alert and does not restart the hour.
    """
    return _as_output(_cooled_down(_firing(_counted(polls), spike_bytes).withColumn("given", F.lit(False))))


def _alerts_before(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """The alerts that stand after all micro-batches before `batch_id`, or after all."""
    versions = read_sink(spark, f"{folder}/alerts", ALERT_VERSIONS)
    if batch_id is not None:
        versions = versions.filter(F.col("_batch") < batch_id)
    latest = versions.groupBy("uuid", "polled_us").agg(F.max(F.struct("_batch", "withdrawn", "delta_bytes", "last_node_uuid")).alias("v"))
    return latest.filter(~F.col("v.withdrawn")).select("uuid", "polled_us", "v.delta_bytes", "v.last_node_uuid")


def current_spike_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts that stand after all polls so far."""
    return _as_output(_alerts_before(spark, folder))


def spike_batch_writer(folder: str, spike_bytes: int = SPIKE_BYTES):
    """`foreachBatch` function that stores new polls and brings the alerts of their users up to date.

    Of a user's past it reads the polls from a day before the earliest new one
    and the alerts from an hour before it; nothing older can matter. Polls are
    stored by day, so a batch without late polls reads the last days only. A
    batch that runs again after a failure ignores what its first run wrote.
    """
    put = versioned_upsert(f"{folder}/alerts")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, new = batch.sparkSession, _counted(batch)
        earliest = new.agg(F.min("day")).first()[0]
        if earliest is None:
            return
        new.write.mode("append").partitionBy("day").parquet(f"{folder}/polls")
        since = new.groupBy("uuid").agg(F.min("polled_us").alias("since"))
        stored = read_sink(spark, f"{folder}/polls", POLLS).filter(F.col("day") >= F.date_sub(F.lit(earliest), 1))
        recent = stored.join(since, "uuid").filter(F.col("polled_us") >= F.col("since") - BASELINE_TTL_US)
        fired = _firing(recent, spike_bytes).filter(F.col("polled_us") >= F.col("since")).select(*ALERT, F.lit(False).alias("given"))
        standing = _alerts_before(spark, folder, batch_id).join(since, "uuid").filter(F.col("polled_us") >= F.col("since") - COOLDOWN_US)
        kept = standing.filter(F.col("polled_us") < F.col("since")).select(*ALERT, F.lit(True).alias("given"))
        alerts = _cooled_down(fired.unionByName(kept)).withColumn("withdrawn", F.lit(False))
        redone = standing.filter(F.col("polled_us") >= F.col("since")).select(*ALERT, F.lit(True).alias("withdrawn"))
        # A withdrawal and an alert for the same poll in one batch leave the alert.
        both = alerts.unionByName(redone).groupBy("uuid", "polled_us").agg(F.min(F.struct("withdrawn", "delta_bytes", "last_node_uuid")).alias("v"))
        put(both.select("uuid", "polled_us", "v.delta_bytes", "v.last_node_uuid", "v.withdrawn"), batch_id)

    return write


USAGE_SPIKE_ALERTS_SQL = """
WITH RECURSIVE p AS (
  SELECT uuid, polled_at, used_traffic_bytes AS v, last_node_uuid,
    LAG(used_traffic_bytes) OVER w AS pv, LAG(polled_at) OVER w AS pt,
    ROW_NUMBER() OVER w AS rn
  FROM (SELECT DISTINCT ON (uuid, polled_at) * FROM panel_polls WHERE used_traffic_bytes IS NOT NULL)
  WINDOW w AS (PARTITION BY uuid ORDER BY polled_at)
), f AS (
  SELECT *, pv IS NOT NULL AND polled_at - pt <= INTERVAL 24 HOUR AND v - pv >= 5368709120 AS fires FROM p
), walk(uuid, rn, polled_at, emitted, last_alert) AS (
  SELECT uuid, rn, polled_at, fires, CASE WHEN fires THEN polled_at END FROM f WHERE rn = 1
  UNION ALL
  SELECT f.uuid, f.rn, f.polled_at,
    f.fires AND (w.last_alert IS NULL OR f.polled_at - w.last_alert > INTERVAL 60 MINUTE),
    CASE WHEN f.fires AND (w.last_alert IS NULL OR f.polled_at - w.last_alert > INTERVAL 60 MINUTE) THEN f.polled_at ELSE w.last_alert END
  FROM walk w JOIN f ON f.uuid = w.uuid AND f.rn = w.rn + 1
)
SELECT f.uuid, f.polled_at, CAST(f.v - f.pv AS BIGINT) AS delta_bytes, f.last_node_uuid
FROM walk JOIN f ON f.uuid = walk.uuid AND f.rn = walk.rn WHERE walk.emitted
"""

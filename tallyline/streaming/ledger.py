"""Streaming ledger appends: provider callbacks into the ledger, and referral
commissions from top-ups.

Both run as `foreachBatch` jobs, so each micro-batch is an ordinary batch
plan over the rows it brings and what is stored about the same payments or
invitees. Late rows correct what was written before, and a batch replayed
after a failure changes nothing. All state lies in tables, none in a state
store, so idle keys cost nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline import settings
from tallyline.operators import payments, referrals
from tallyline.streaming.io import read_current, read_sink, versioned_upsert, with_history

LEDGER_ROW = T.StructType([
    T.StructField("provider", T.StringType()),
    T.StructField("local_id", T.LongType()),
    T.StructField("external_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("amount_kopeks", T.LongType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("is_completed", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
])

EARNING_ROW = T.StructType([
    T.StructField("ledger_id", T.LongType()),
    T.StructField("beneficiary_id", T.LongType()),
    T.StructField("referral_id", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("amount_kopeks", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
])


def ingest_batch_writer(ledger: DataFrame, folder: str):
    """`foreachBatch` function writing the ledger rows of paid payments.

    Every notice is kept. The payments that a batch has notices of are worked
    out again from all of their notices, so it doesn't matter how late or in
    which order these arrive. A later version of a row replaces the earlier
    one. Payments whose (external_id, method) the ledger holds are skipped.
    """
    put = versioned_upsert(f"{folder}/ledger_appends")

    def write(batch: DataFrame, batch_id: int) -> None:
        notices = with_history(batch, f"{folder}/notices", payments.PAYMENT_KEY, "local_id")
        rows = payments.ingest_payments(notices, ledger)
        # A paid payment may drop out again, once an earlier notice shows that the ledger holds it.
        gone = payments.paid_payments(notices).join(rows, payments.PAYMENT_KEY, "left_anti").select(*payments.PAYMENT_KEY)
        put(rows.withColumn("withdrawn", F.lit(False)).unionByName(gone.withColumn("withdrawn", F.lit(True)), allowMissingColumns=True), batch_id)

    return write


def ingested_payments(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger rows to append after all notices so far."""
    return read_current(spark, f"{folder}/ledger_appends", LEDGER_ROW, payments.PAYMENT_KEY)


FIRST_TOPUP = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("first_ledger_id", T.LongType()),
    T.StructField("_batch", T.LongType()),
])
EARNING_KEY = ["ledger_id", "beneficiary_id", "reason"]


def current_earnings(spark: SparkSession, sink: str) -> DataFrame:
    """The earnings that stand after all top-ups so far."""
    return read_current(spark, sink, EARNING_ROW, EARNING_KEY)


def commission_batch_writer(spark: SparkSession, accounts: DataFrame, sink: str, firsts_sink: str):
    """`foreachBatch` function writing referral earnings for a batch of top-ups.

    The first-top-up table holds, per invitee, the earliest top-ups seen so
    far. When an earlier one arrives late, it earns the bonus, and the bonus of
    the later one is withdrawn. A batch that runs again after a failure ignores
    what its first run wrote.
    """
    put_earnings, put_firsts = versioned_upsert(sink), versioned_upsert(firsts_sink)
    ref = referrals.linked_invitees(accounts).select(F.col("id").alias("user_id"), "referrer_id").join(
        referrals.commission_percent(accounts), "referrer_id", "left"
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = (
            batch.filter(F.col("is_completed") & (F.col("type") == settings.DEPOSIT) & (F.col("amount_kopeks") > 0))
            .select(F.col("id").alias("ledger_id"), "user_id", "amount_kopeks", "created_at")
            .join(ref, "user_id")
        )
        at = F.struct("created_at", "first_ledger_id")
        seen = read_sink(spark, firsts_sink, FIRST_TOPUP).filter(F.col("_batch") < batch_id).groupBy("user_id").agg(F.min(at).alias("seen"))
        here = rows.filter(F.col("amount_kopeks") >= settings.FIRST_TOPUP_MIN_KOPEKS).withColumnRenamed("ledger_id", "first_ledger_id")
        here = here.groupBy("user_id", "referrer_id").agg(F.min(at).alias("here")).join(seen, "user_id", "left")
        earlier = here.filter(F.col("seen").isNull() | (F.col("here") < F.col("seen")))
        firsts = earlier.select("user_id", "here.*")
        earned = referrals.commission_rows(rows.dropDuplicates(["ledger_id"]), firsts.select("user_id", "first_ledger_id"))
        lost = earlier.filter(F.col("seen").isNotNull()).select(
            F.col("seen.first_ledger_id").alias("ledger_id"), F.explode(F.array("referrer_id", "user_id")).alias("beneficiary_id"),
            F.col("user_id").alias("referral_id"), F.lit(referrals.FIRST_TOPUP_REASON).alias("reason"),
            F.lit(0).cast("long").alias("amount_kopeks"), F.col("seen.created_at").alias("created_at"), F.lit(True).alias("withdrawn"),
        )
        put_earnings(earned.withColumn("withdrawn", F.lit(False)).unionByName(lost), batch_id)
        put_firsts(firsts, batch_id)

    return write

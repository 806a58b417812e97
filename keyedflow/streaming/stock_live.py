"""Streaming stock totals, kept as a result table.

The tick topic is read as a stream; re-delivered records are dropped by
their (partition, offset) in Spark's state store, and totals per key are a
streaming aggregation in update mode.  Every micro-batch commits the changed
keys' totals to the kept table under its batch id, so a replayed batch is a
no-op and readers see only whole batches.  Rejects go to their own folder
through an exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyedflow.operators.decode import MALFORMED, MISSING_PRICE, OK, decode_ticks
from keyedflow.operators.tap import tap
from keyedflow.plans.stock import TOTAL, TOTALS_SCHEMA
from keyedflow.session import job_folder
from keyedflow.sources import kept
from keyedflow.sources.topics import read_topic_stream, topic_glob
from keyedflow.streaming.common import COMPACT_EVERY, finish, with_trigger


def totals_stream(raw_stream: DataFrame) -> DataFrame:
    """Running totals per key, as an update-mode streaming aggregate."""
    t = decode_ticks(raw_stream).where((F.col("status") == OK) & F.col("key").isNotNull())
    t = t.select("partition", "offset", "key", "price").dropDuplicates(["partition", "offset"])
    return t.groupBy("key").agg(F.sum("price").cast(TOTAL).alias("total"))


def rejects_stream(raw_stream: DataFrame) -> DataFrame:
    """Ticks that cannot be summed, once per record."""
    t = decode_ticks(raw_stream).where(F.col("status").isin(MALFORMED, MISSING_PRICE))
    t = t.select("partition", "offset", "ts", F.col("key_bytes").alias("key"), "value", F.col("status").alias("reason"))
    return t.dropDuplicates(["partition", "offset"])


def start_stock_totals_live(
    spark: SparkSession,
    source: str,
    out: str,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start the totals and rejects queries; state and progress live in ``out``."""
    raw, _ = tap(read_topic_stream(spark, source, max_files_per_trigger), "tick_records")
    table = f"{out}/stock_totals"

    def commit_batch(changed: DataFrame, batch_id: int) -> None:
        kept.commit(changed, table, batch_id)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            kept.compact(spark, table, TOTALS_SCHEMA, ["key"], batch_id)

    totals = with_trigger(
        totals_stream(raw)
        .writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .option("checkpointLocation", f"{out}/checkpoints/totals"),
        available_now,
    ).start()
    rejects = with_trigger(
        rejects_stream(raw)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{out}/tick_rejects")
        .option("checkpointLocation", f"{out}/checkpoints/rejects"),
        available_now,
    ).start()
    return [totals, rejects]


def read_totals(spark: SparkSession, out: str) -> DataFrame:
    """The kept totals as of the last committed batch."""
    return kept.read_current(spark, f"{out}/stock_totals", TOTALS_SCHEMA, ["key"])


def read_updates(spark: SparkSession, out: str) -> DataFrame:
    """Every emitted update: batch id, key and the key's new total."""
    rows = kept.read_batches(spark, f"{out}/stock_totals", TOTALS_SCHEMA, since_snapshot=False)
    return rows.select(F.col("batch").alias("batch_id"), "key", "total")


def stock_totals_live_job(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming stock totals, kept as a result table."""
    out = job_folder(spark, "stock_totals_live")
    finish(*start_stock_totals_live(spark, topic_glob(folder, "tick_events"), out, available_now=True))
    return read_totals(spark, out)


def stock_total_updates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The totals each micro-batch of the stock stream emitted."""
    out = job_folder(spark, "stock_total_updates")
    finish(*start_stock_totals_live(spark, topic_glob(folder, "tick_events"), out, available_now=True))
    return read_updates(spark, out)

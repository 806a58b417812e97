"""Streaming windowed word counts with per-partition lateness.

A record is too late when the stream time of its topic partition (the
largest ts read from it so far, its own included) has reached its window
start plus 24 hours.  Spark's watermark is global across partitions, so the
stream time is kept per partition instead, in a small kept ``progress``
table (last offset and stream time per partition).  Each micro-batch:

1. drops records at or below its partition's last processed offset
   (re-deliveries of already counted records),
2. computes stream time inside the batch, carried on from ``progress``,
3. counts on-time tokens per (word, window) and commits those counts;
   readers add up the committed counts of each (word, window),
4. commits counts, then progress, each under the batch id.

The same step serves incremental batch runs: a run is one batch.  The only
state outside the result table is one row per topic partition.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keyedflow.operators.lateness import is_too_late, with_stream_time
from keyedflow.plans.words import COUNTS_SCHEMA, DEFAULT_GRACE, WINDOW_SECONDS, text_records, tokens, window_counts
from keyedflow.functions.windows import window_end, window_start
from keyedflow.session import job_folder
from keyedflow.sources import kept
from keyedflow.sources.topics import read_topic_stream, topic_glob
from keyedflow.streaming.common import COMPACT_EVERY, finish, with_trigger

PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("last_offset", T.LongType()),
        T.StructField("stream_time", T.TimestampType()),
    ]
)
COUNTS_KEY = ["word", "start"]


def counts_table(root: str) -> str:
    return f"{root}/word_counts"


def progress_table(root: str) -> str:
    return f"{root}/progress"


def apply_text_batch(
    spark: SparkSession,
    root: str,
    raw_batch: DataFrame,
    batch_id: int,
    grace_seconds: int = DEFAULT_GRACE,
    compact_every: int = COMPACT_EVERY,
) -> bool:
    """Fold one batch of raw text records into the kept counts at ``root``.

    Each partition's records must arrive in offset order across batches.
    Returns False when the batch had already been applied.
    """
    if kept.committed(spark, progress_table(root), batch=batch_id):
        return False
    progress = kept.read_current(spark, progress_table(root), PROGRESS_SCHEMA, ["partition"])
    # One row per topic partition: small enough to broadcast whatever the data.
    carried = F.broadcast(progress.select("partition", "last_offset", F.col("stream_time").alias("_carried")))
    recs = text_records(raw_batch).join(carried, "partition", "left")
    recs = recs.where(F.col("last_offset").isNull() | (F.col("offset") > F.col("last_offset")))
    # The batch's new records feed both counts and progress; keep them for this batch only.
    recs = recs.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _fold(spark, root, recs, batch_id, grace_seconds)
    finally:
        recs.unpersist()
    if compact_every and batch_id % compact_every == compact_every - 1:
        kept.compact_sums(spark, counts_table(root), COUNTS_SCHEMA, COUNTS_KEY, ["count"], batch_id)
        kept.compact(spark, progress_table(root), PROGRESS_SCHEMA, ["partition"], batch_id)
    return True


def _fold(spark: SparkSession, root: str, recs: DataFrame, batch_id: int, grace_seconds: int) -> None:
    timed = with_stream_time(recs.select("partition", "offset", "ts", "line", "_carried"))
    timed = timed.withColumn("stream_time", F.greatest("stream_time", "_carried"))
    timed = timed.withColumn("start", window_start(F.col("ts"), WINDOW_SECONDS)).withColumn(
        "end", window_end(F.col("ts"), WINDOW_SECONDS)
    )
    on_time = timed.where(~is_too_late(F.col("stream_time"), F.col("end"), grace_seconds))

    if not kept.committed(spark, counts_table(root), batch=batch_id):
        # Counts add up, so a batch commits only its own counts: no read of
        # the kept table, whatever its size.
        delta = window_counts(tokens(on_time.select("partition", "offset", "ts", "start", "end", "line")))
        kept.commit(delta.select("word", "start", "end", "count"), counts_table(root), batch_id)

    advanced = recs.groupBy("partition").agg(
        F.max("offset").alias("last_offset"),
        F.greatest(F.max("ts"), F.max("_carried")).alias("stream_time"),
    )
    kept.commit(advanced, progress_table(root), batch_id)


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    """The kept counts: word, count, start, end."""
    c = kept.read_sums(spark, counts_table(root), COUNTS_SCHEMA, COUNTS_KEY, ["count"])
    return c.select("word", "count", "start", "end")


def start_word_counts_live(
    spark: SparkSession,
    source: str,
    root: str,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    grace_seconds: int = DEFAULT_GRACE,
) -> StreamingQuery:
    """Start the stream; counts and progress are kept under ``root``."""
    raw = read_topic_stream(spark, source, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        apply_text_batch(spark, root, batch, batch_id, grace_seconds)

    writer = raw.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{root}/checkpoints/text")
    return with_trigger(writer, available_now).start()


def windowed_word_counts_live_job(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming windowed word counts with per-partition lateness."""
    root = job_folder(spark, "windowed_word_counts_live")
    finish(start_word_counts_live(spark, topic_glob(folder, "text_lines"), root, available_now=True))
    return read_counts(spark, root)


def materialize_word_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The kept counts table, read by a separate reader after the stream ends."""
    root = job_folder(spark, "materialize_word_counts")
    finish(start_word_counts_live(spark, topic_glob(folder, "text_lines"), root, available_now=True))
    return read_counts(spark, root)

"""Streaming clicks per region while the user-region changelog streams too.

Both topics are read as streams and unioned.  Each click takes the region
its user had when the click arrived.  The lookup table, one row per user,
is kept between batches.  Batches must hold every record up to their cut in
time; a record's copies share its ts, so they meet in one batch, where they
are dropped.  No per-record state is kept.

Each micro-batch goes through ``foreachBatch``, which, under the batch id:

1. looks up the kept regions of the users that its clicks name, and adds the
   batch's own changes, from which every click takes its region as of its time,
2. adds the batch's valid clicks to the kept region totals (one row per
   region, so the merge reads a small table),
3. optionally publishes the changed totals as an envelope topic,
4. keeps the rejects (empty region, negative clicks) in their own table,
5. commits the last region of every changed user.

The users come last, so a batch that is repeated after a failure starts from
the same regions.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keyedflow.functions.codecs import EXACT_LONG_SUM, be_bytes_to_long, long_to_be_bytes, utf8_bytes, utf8_text
from keyedflow.operators.asof import last_before, time_bucket
from keyedflow.operators.latest import latest_by_key
from keyedflow.plans.regions import UNKNOWN, is_reject, rejects_of_rows, totals_of_rows
from keyedflow.session import job_folder
from keyedflow.sources import kept
from keyedflow.sources.topics import read_topic, read_topic_stream, topic_glob
from keyedflow.streaming.common import COMPACT_EVERY, finish, keep_last, with_trigger

TOTALS_SCHEMA = T.StructType([T.StructField("region", T.StringType()), T.StructField("clicks", T.LongType())])
# The kept lookup table: the record that set each user's current region.
USER_REGIONS = (
    T.StructType().add("ts", "timestamp").add("partition", "integer").add("offset", "long").add("user_id", "string").add("region", "string")
)
CLICKS, REGIONS = "click_events", "user_regions"
# A user's clicks are looked up together.  Those of users with more than this many in
# a batch are split by time; each stretch then needs its own look back.
BUSY_CLICKS = 100_000
BUCKET_SECONDS = 6 * 3600
# Partitions of a published topic.
TOPIC_PARTITIONS = 8


def timeline(clicks_stream: DataFrame, regions_stream: DataFrame) -> DataFrame:
    """Usable clicks and region records of both topics, copies included, values still as bytes."""
    c = clicks_stream.where((F.octet_length("value") == 8) & F.col("key").isNotNull()).withColumn("topic", F.lit(CLICKS))
    r = regions_stream.where(F.col("key").isNotNull()).withColumn("topic", F.lit(REGIONS))
    return c.unionByName(r).select("topic", utf8_text("key").alias("user_id"), "ts", "partition", "offset", "value")


def apply_rows_batch(spark: SparkSession, root: str, rows: DataFrame, batch_id: int, publish_to: str | None = None) -> None:
    """Add one batch of folded click rows to the kept totals and rejects."""
    totals_root, rejects_root = f"{root}/totals", f"{root}/rejects"
    if kept.committed(spark, rejects_root, batch=batch_id):
        return
    if not kept.committed(spark, totals_root, batch=batch_id):
        delta = totals_of_rows(rows)
        current = kept.read_current(spark, totals_root, TOTALS_SCHEMA, ["region"])
        changed = delta.alias("d").join(current.alias("c"), "region", "left").select(
            "region", (F.col("d.clicks") + F.coalesce(F.col("c.clicks"), F.lit(0))).alias("clicks")
        )
        kept.commit(changed, totals_root, batch_id)
    if publish_to is not None:
        latest = rows.agg(F.unix_micros(F.max("ts"))).first()[0]
        publish_totals(spark, totals_root, publish_to, batch_id, latest)
    rejects = rejects_of_rows(rows).withColumn("clicks", F.col("clicks").cast("bigint"))
    kept.commit(rejects, rejects_root, batch_id)
    if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
        kept.compact(spark, totals_root, TOTALS_SCHEMA, ["region"], batch_id)


def busy_users(events: DataFrame) -> list[str]:
    """The users with the most clicks, if more than BUSY_CLICKS.

    The counts are estimates: they decide how the work is spread, not its result.
    """
    top = events.where(F.col("topic") == CLICKS).agg(F.expr("approx_top_k(user_id, 1000, 10000)")).first()[0]
    return [r["item"] for r in top or [] if r["count"] > BUSY_CLICKS]


def placed(events: DataFrame, busy: list[str]) -> DataFrame:
    """A timeline in the form of the as-of lookup, the users in ``busy`` split by time."""
    is_click = F.col("topic") == CLICKS
    region = utf8_text("value")
    return events.select(
        F.col("user_id").alias("_k"),
        F.when(F.col("user_id").isin(busy), time_bucket(F.col("ts"), BUCKET_SECONDS)).alias("_b"),
        F.when(is_click, 1).otherwise(0).alias("_side"),
        *("ts", "partition", "offset"),
        F.when(is_click, be_bytes_to_long("value")).alias("clicks"),
        F.when(~is_click, F.struct(region.isNull().alias("_deleted"), region.alias("region"))).alias("_v"),
    )


def folded(rows: DataFrame) -> DataFrame:
    """Click rows with the valid ones of a region summed into one; rejects stay as they are."""
    bad = is_reject(F.col("region"), F.col("clicks"))
    record = F.when(bad, F.struct("partition", "offset", "user_id", "ts", "clicks"))
    # Sums of both halves of a long are exact, and faster than sums of wide decimals.
    high, low = F.shiftright("clicks", 32), F.col("clicks").bitwiseAND(F.lit(2**32 - 1))
    sums = rows.where(bad.isNotNull()).groupBy("region", record.alias("reject")).agg(
        F.sum(high).cast(EXACT_LONG_SUM).alias("high"), F.sum(low).alias("low"), F.max("ts").alias("ts")
    )
    sums = sums.withColumn("clicks", (F.col("high") * F.lit(2**32) + F.col("low")).cast(EXACT_LONG_SUM))
    return sums.select("reject.partition", "reject.offset", "reject.user_id", "region", "clicks", "ts")


def apply_batch(spark: SparkSession, root: str, events: DataFrame, batch_id: int, publish_to: str | None = None) -> None:
    """Resolve and count the clicks of one batch of a timeline, and keep its changes.

    The batch is read anew for each step: its files take less time to read than a
    copy of them takes to store.
    """
    users = f"{root}/user_regions"
    history = events
    if kept.committed(spark, users):
        # The records that set the regions in force are older than the batch.
        asked = events.where(F.col("topic") == CLICKS).select("user_id").distinct()
        known = kept.read_current(spark, users, USER_REGIONS, ["user_id"]).join(asked, "user_id", "left_semi")
        known = known.withColumn("topic", F.lit(REGIONS)).withColumn("value", utf8_bytes("region")).drop("region")
        history = events.unionByName(known)
    found = last_before(placed(history, busy_users(events)), drop_copies=True)
    region = F.coalesce(F.when(~F.col("_found._deleted"), F.col("_found.region")), F.lit(UNKNOWN))
    rows = found.select("partition", "offset", "ts", F.col("_k").alias("user_id"), region.alias("region"), "clicks")
    # Totals, rejects and publishing read the few rows that are left.
    rows = folded(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        apply_rows_batch(spark, root, rows, batch_id, publish_to)
    finally:
        rows.unpersist()
    changes = events.where(F.col("topic") == REGIONS).withColumn("region", utf8_text("value"))
    keep_last(spark, users, USER_REGIONS, "user_id", changes.withColumn("is_delete", F.col("region").isNull()), batch_id)


def publish_totals(spark: SparkSession, totals_root: str, topic: str, batch_id: int, latest: int | None) -> None:
    """Append the totals changed by ``batch_id`` to an envelope topic folder.

    Records are keyed by region (UTF-8) with the total as 8 big-endian bytes,
    and carry the batch's latest event time, ``latest`` (epoch microseconds).
    All records of a region are in one topic partition.  Offsets rise with the
    batch id, so the latest record per key is the current total.  Publishing a
    batch again, after a restart, repeats the same records under the same
    offsets, as a re-delivery does.
    """
    rows = kept.read_batches(spark, totals_root, TOTALS_SCHEMA, since_snapshot=False).where(F.col("batch") == batch_id)
    rows = rows.select("region", "clicks").repartition(TOPIC_PARTITIONS, "region").sortWithinPartitions("region")
    part = F.spark_partition_id()
    place = F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), 33)
    rows.select(
        utf8_bytes(F.col("region")).alias("key"),
        long_to_be_bytes(F.col("clicks")).alias("value"),
        F.timestamp_micros(F.lit(latest).cast("bigint")).alias("ts"),
        part.alias("partition"),
        (F.lit(batch_id).cast("bigint") * (1 << 32) + place).alias("offset"),
    ).write.mode("append").parquet(topic)


def read_published(spark: SparkSession, topic: str) -> DataFrame:
    """The published topic reduced to its latest record per region."""
    t = read_topic(spark, topic).select(
        F.col("key").cast("string").alias("region"), be_bytes_to_long("value").alias("clicks"), "partition", "offset"
    )
    return latest_by_key(t, "region", ["clicks"], F.lit(False))


def start_region_clicks_live(
    spark: SparkSession,
    clicks_source: str,
    regions_source: str,
    root: str,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    publish_to: str | None = None,
) -> StreamingQuery:
    """Start the stream; the lookup table, totals and rejects are kept under ``root``."""
    events = timeline(
        read_topic_stream(spark, clicks_source, max_files_per_trigger),
        read_topic_stream(spark, regions_source, max_files_per_trigger),
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, root, batch, batch_id, publish_to)

    writer = events.writeStream.foreachBatch(each_batch)
    writer = writer.option("checkpointLocation", f"{root}/checkpoints/clicks")
    return with_trigger(writer, available_now).start()


def read_updates(spark: SparkSession, root: str) -> DataFrame:
    """Every emitted update: batch id, region and the region's new total."""
    rows = kept.read_batches(spark, f"{root}/totals", TOTALS_SCHEMA, since_snapshot=False)
    return rows.select(F.col("batch").alias("batch_id"), "region", "clicks")


def read_totals(spark: SparkSession, root: str) -> DataFrame:
    return kept.read_current(spark, f"{root}/totals", TOTALS_SCHEMA, ["region"])


def region_click_totals_live_job(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming as-of region totals while both topics stream."""
    root = job_folder(spark, "region_click_totals_live")
    finish(start_region_clicks_live(spark, topic_glob(folder, CLICKS), topic_glob(folder, REGIONS), root, available_now=True))
    return read_totals(spark, root)


def region_click_updates_per_trigger_job(spark: SparkSession, folder: str) -> DataFrame:
    """The totals each micro-batch emitted: batch_id, region, clicks."""
    root = job_folder(spark, "region_click_updates_per_trigger")
    finish(start_region_clicks_live(spark, topic_glob(folder, CLICKS), topic_glob(folder, REGIONS), root, available_now=True))
    return read_updates(spark, root)


def publish_region_click_updates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Region totals published as a topic, read back as latest per region."""
    root = job_folder(spark, "publish_region_click_updates")
    topic = f"{root}/region_click_updates"
    q = start_region_clicks_live(
        spark, topic_glob(folder, CLICKS), topic_glob(folder, REGIONS), root, available_now=True, publish_to=topic
    )
    finish(q)
    return read_published(spark, topic)

"""Ingest audits over every topic: partition metrics, duplicates, offsets,
hot keys, key/payload mismatches and event-time lateness.

Each audit reads only the envelope columns it needs and aggregates per
record first, so one pass serves several metrics.  Per-topic results are
unioned; there are seven topics, so the unions stay small plans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.operators.decode import OK, decode_customers, decode_orders, decode_products, decode_ticks
from keyedflow.operators.lateness import DAY_SECONDS, with_stream_time
from keyedflow.session import job_folder
from keyedflow.sources.topics import TOPICS, distinct_records, read_topic, topic_path


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def partition_stats(raw: DataFrame, topic: str) -> DataFrame:
    """Row and record counts, nulls, offset and ts bounds per partition.

    Raw rows are first counted per record id, so repeated rows and distinct
    records come out of the same pass.
    """
    per_record = raw.groupBy("partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("key").isNull().cast("int")).alias("null_key"),
        F.max(F.col("value").isNull().cast("int")).alias("null_value"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )
    s = per_record.groupBy("partition").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.sum("null_key").cast("bigint").alias("null_keys"),
        F.sum("null_value").cast("bigint").alias("null_values"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("min_ts").alias("min_ts"),
        F.max("max_ts").alias("max_ts"),
    )
    return s.select(
        F.lit(topic).alias("topic"),
        "partition",
        "rows",
        "records",
        (F.col("rows") - F.col("records")).alias("repeated_rows"),
        "null_keys",
        "null_values",
        "min_offset",
        "max_offset",
        "min_ts",
        "max_ts",
    )


def offset_ranges(raw: DataFrame, topic: str) -> DataFrame:
    """First and last offset, distinct records, gaps and the resume offset."""
    s = raw.select("partition", "offset").distinct().groupBy("partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count(F.lit(1)).alias("records")
    )
    return s.select(
        F.lit(topic).alias("topic"),
        "partition",
        "first_offset",
        "last_offset",
        "records",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
        (F.col("last_offset") + 1).alias("resume_offset"),
    )


def duplicate_groups(raw: DataFrame, topic: str) -> DataFrame:
    """Groups of records equal in partition, key, value and ts (retries).

    ``redelivered`` counts the extra raw rows of the group's records.
    """
    per_record = raw.groupBy("partition", "offset", "key", "value", "ts").agg(F.count(F.lit(1)).alias("copies"))
    g = per_record.groupBy("partition", "key", "value", "ts").agg(
        F.min("offset").alias("first_offset"),
        F.count(F.lit(1)).alias("copies"),
        F.sum(F.col("copies") - 1).alias("redelivered"),
    )
    return g.where(F.col("copies") > 1).select(F.lit(topic).alias("topic"), "partition", "first_offset", "copies", "redelivered")


def hot_keys(raw: DataFrame, topic: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with the most distinct records, and their share.

    Counting is a partial aggregate; the top ``k`` is a distributed top-k,
    so no task holds every key of a topic.
    """
    records = raw.select("partition", "offset", "key").distinct()
    per_key = records.where(F.col("key").isNotNull()).groupBy("key").agg(F.count(F.lit(1)).alias("records"))
    top = per_key.orderBy(F.col("records").desc(), F.col("key")).limit(k)
    total = records.agg(F.count(F.lit(1)).alias("_all")).withColumn("topic", F.lit(topic))
    ranked = top.withColumn("topic", F.lit(topic)).withColumn(
        "rank", F.row_number().over(Window.partitionBy("topic").orderBy(F.col("records").desc(), F.col("key"))).cast("int")
    )
    return ranked.join(total, "topic").select(
        "topic", "rank", F.lower(F.hex("key")).alias("key_hex"), "records", (F.col("records") / F.col("_all")).alias("share")
    )


def lateness(raw: DataFrame, topic: str) -> DataFrame:
    """Records trailing their partition's event-time progress by more than
    a minute, an hour and a day, and the largest lag in whole seconds."""
    r = with_stream_time(raw.select("partition", "offset", "ts").distinct())
    lag = F.unix_micros("stream_time") - F.unix_micros("ts")
    r = r.withColumn("_lag", lag)
    return r.agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("_lag") > 60_000_000, 1)).alias("late_1m"),
        F.count(F.when(F.col("_lag") > 3_600_000_000, 1)).alias("late_1h"),
        F.count(F.when(F.col("_lag") > DAY_SECONDS * 1_000_000, 1)).alias("late_24h"),
        F.coalesce(F.floor(F.max("_lag") / 1_000_000), F.lit(0)).cast("bigint").alias("max_lag_seconds"),
    ).select(F.lit(topic).alias("topic"), "*")


def key_payload_mismatches(raws: dict[str, DataFrame]) -> DataFrame:
    """Records whose key disagrees with the id in their payload."""
    ticks = decode_ticks(raws["tick_events"]).where((F.col("status").isin(OK, "missing_price")) & F.col("key").isNotNull())
    ticks = ticks.select(F.lit("tick_events").alias("topic"), "partition", "offset", F.col("key").alias("key_text"), F.col("symbol").alias("payload_text"))
    orders = decode_orders(raws["order_events"]).where((F.col("status") == OK) & F.col("order_key").isNotNull())
    orders = orders.select(
        F.lit("order_events").alias("topic"), "partition", "offset",
        F.col("order_key").cast("string").alias("key_text"), F.col("order_id").cast("string").alias("payload_text"),
    )
    cust = decode_customers(raws["customer_log"]).where((F.col("status") == OK) & F.col("customer_key").isNotNull())
    cust = cust.select(
        F.lit("customer_log").alias("topic"), "partition", "offset",
        F.col("customer_key").cast("string").alias("key_text"), F.col("customer_id").cast("string").alias("payload_text"),
    )
    prod = decode_products(raws["product_log"]).where((F.col("status") == OK) & F.col("product_key").isNotNull())
    prod = prod.select(
        F.lit("product_log").alias("topic"), "partition", "offset",
        F.col("product_key").cast("string").alias("key_text"), F.col("product_id").cast("string").alias("payload_text"),
    )
    allr = _union([ticks, orders, cust, prod])
    bad = allr.where(F.col("payload_text").isNull() | (F.col("key_text") != F.col("payload_text")))
    return distinct_records(bad)


# ---------------------------------------------------------------- jobs


def _raws(spark: SparkSession, folder: str, topics=TOPICS) -> dict[str, DataFrame]:
    return {t: read_topic(spark, topic_path(folder, t)) for t in topics}


def read_keyed_topic_job(spark: SparkSession, folder: str) -> DataFrame:
    """The click topic in the envelope, one row per record."""
    return distinct_records(read_topic(spark, topic_path(folder, "click_events")))


def topic_partition_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and partition: rows, records, repeats, nulls, offset and ts bounds."""
    return _union([partition_stats(df, t) for t, df in _raws(spark, folder).items()])


def partition_offset_ranges_job(spark: SparkSession, folder: str) -> DataFrame:
    """Offset ranges, also persisted as the job's resume offsets."""
    ranges = _union([offset_ranges(df, t) for t, df in _raws(spark, folder).items()])
    out = job_folder(spark, "partition_offset_ranges")
    ranges.write.mode("errorifexists").parquet(f"{out}/resume_offsets")
    return spark.read.parquet(f"{out}/resume_offsets")


def duplicate_record_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Re-delivered rows and producer retries, grouped per topic and partition."""
    return _union([duplicate_groups(df, t) for t, df in _raws(spark, folder).items()])


def hot_keys_per_topic_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten keys with the most records in each topic, with their share."""
    return _union([hot_keys(df, t) for t, df in _raws(spark, folder).items()])


def late_record_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic: records trailing their partition's event time by a minute, an hour, a day."""
    topics = ("tick_events", "text_lines", "click_events", "order_events")
    return _union([lateness(df, t) for t, df in _raws(spark, folder, topics).items()])


def key_payload_mismatches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose key differs from the id inside their payload."""
    return key_payload_mismatches(_raws(spark, folder, ("tick_events", "order_events", "customer_log", "product_log")))


# ---------------------------------------------------------------- DuckDB statements
#
# DuckDB statements over the raw topic tables that state what the jobs above
# return; tests compare each job with its statement.


def _sql_all(template: str, topics=TOPICS) -> str:
    return "\nUNION ALL\n".join(template.format(t=t) for t in topics)


TOPIC_PARTITION_STATS_SQL = _sql_all(
    """
SELECT '{t}' AS topic, partition, sum(copies) AS "rows", count(*) AS records, sum(copies) - count(*) AS repeated_rows,
       count(*) FILTER (WHERE nk) AS null_keys, count(*) FILTER (WHERE nv) AS null_values,
       min("offset") AS min_offset, max("offset") AS max_offset, min(ts) AS min_ts, max(ts) AS max_ts
FROM (SELECT partition, "offset", count(*) AS copies, bool_or(key IS NULL) AS nk, bool_or(value IS NULL) AS nv,
             min(ts)::TIMESTAMP AS ts FROM {t} GROUP BY partition, "offset")
GROUP BY partition"""
)

PARTITION_OFFSET_RANGES_SQL = _sql_all(
    """
SELECT '{t}' AS topic, partition, min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "offset") AS records, max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       max("offset") + 1 AS resume_offset
FROM {t} GROUP BY partition"""
)

DUPLICATE_RECORD_AUDIT_SQL = _sql_all(
    """
SELECT '{t}' AS topic, partition, min("offset") AS first_offset, count(*) AS copies, sum(n - 1) AS redelivered
FROM (SELECT partition, "offset", key, value, ts, count(*) AS n FROM {t} GROUP BY ALL)
GROUP BY partition, key, value, ts HAVING count(*) > 1"""
)

HOT_KEYS_PER_TOPIC_SQL = _sql_all(
    """
SELECT * FROM (
  SELECT '{t}' AS topic, CAST(row_number() OVER (ORDER BY count(*) DESC, key) AS INTEGER) AS rank,
         lower(hex(key)) AS key_hex, count(*) AS records,
         count(*) / (SELECT count(*) FROM (SELECT DISTINCT partition, "offset" FROM {t})) AS share
  FROM (SELECT DISTINCT partition, "offset", key FROM {t}) WHERE key IS NOT NULL GROUP BY key)
WHERE rank <= 10"""
)

LATE_RECORD_REPORT_SQL = _sql_all(
    """
SELECT '{t}' AS topic, count(*) AS records, count(*) FILTER (WHERE lag > 60000000) AS late_1m,
       count(*) FILTER (WHERE lag > 3600000000) AS late_1h, count(*) FILTER (WHERE lag > 86400000000) AS late_24h,
       CAST(coalesce(max(lag) // 1000000, 0) AS BIGINT) AS max_lag_seconds
FROM (SELECT epoch_us(max(ts) OVER (PARTITION BY partition ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) - epoch_us(ts) AS lag
      FROM (SELECT DISTINCT partition, "offset", ts FROM {t}))""",
    ("tick_events", "text_lines", "click_events", "order_events"),
)

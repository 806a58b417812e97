"""The record envelope and the batch and stream readers of topic folders.

A topic dump holds one row per delivered record: ``key`` and ``value`` bytes
(either may be null), the producer's event time ``ts`` and the record's
``partition`` and ``offset``.  A record is identified by (partition, offset);
a re-delivered record appears again as an exact copy of its row, while a
producer retry is a new record with a new offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The envelope is declared, never inferred, so every reader sees the same
# column types whatever files a folder happens to hold.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)

# The seven topics the jobs read.
TOPICS = (
    "tick_events",
    "text_lines",
    "click_events",
    "user_regions",
    "order_events",
    "customer_log",
    "product_log",
)

RECORD_ID = ["partition", "offset"]


def topic_path(folder: str, topic: str) -> str:
    """Where a topic lives inside a folder of topic dumps."""
    return f"{folder.rstrip('/')}/{topic}.parquet"


def topic_glob(folder: str, topic: str) -> str:
    """A glob naming a topic inside a folder, for stream readers.

    A stream source needs a folder or a glob; the glob matches the topic
    whether it is stored as one file or as a folder of part files.
    """
    return f"{folder.rstrip('/')}/{topic}.parque[t]"


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Read a topic dump for batch replay, with the declared envelope.

    Rows are returned as stored; exact re-deliveries are removed by
    :func:`distinct_records` after the caller has narrowed the columns, so the
    de-duplicating shuffle carries only what the job needs.

    The scan settings alone decide how a dump is split.  A landed topic's
    batch folders add no column.
    """
    return spark.read.schema(ENVELOPE).parquet(path).select(*ENVELOPE.names)


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a topic folder (or glob) as a stream of new files, same envelope.

    Files are taken oldest first, so a folder written one file per cut of
    the topic is replayed in that order.
    """
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path).select(*ENVELOPE.names)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (partition, offset): drops exact re-delivered copies.

    ``df`` must keep partition and offset.  Rows sharing a record id are
    exact copies, and every column derived from them is derived alike, so a
    plain ``distinct`` over the narrowed columns is the same as dropping
    duplicate ids; it runs as a hash aggregate with map-side de-duplication,
    and its shuffle spreads evenly whatever the key skew, since the record
    id is among the hashed columns.  Producer retries have their own
    offsets and are kept.
    """
    missing = [c for c in RECORD_ID if c not in df.columns]
    if missing:
        raise ValueError(f"distinct_records needs the record id columns, missing {missing}")
    return df.distinct()


def as_topic_records(records: DataFrame) -> DataFrame:
    """Key/value byte records in the envelope, ready to be written as a topic.

    ``records`` has binary ``key`` and ``value``.  Each Spark partition
    becomes a topic partition, and offsets count rows within it, so no
    shuffle or global numbering is needed.
    """
    from pyspark.sql import functions as F

    part = F.spark_partition_id()
    return records.select(
        "key",
        "value",
        F.current_timestamp().alias("ts"),
        part.alias("partition"),
        (F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), 33)).alias("offset"),
    )


def write_topic(records: DataFrame, path: str) -> None:
    """Write key/value byte records as a topic folder in the envelope."""
    as_topic_records(records).write.mode("errorifexists").parquet(path)

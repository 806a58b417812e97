"""The message broker as a source and a sink.

``broker_stream`` reads topics from a broker, ``land_topics`` stores them as record
tables that every other job reads like topic dumps, and ``send_to_broker`` hands
records to the broker's sink.  Both ends need Spark's Kafka connector on the class
path; landing itself takes any stream with the connector's columns.

A record is stored once, however often it is delivered.  The landed tables
themselves tell which records are known: each micro-batch is compared with the
stored offsets between its own lowest and highest one of each partition, so no
other state is kept, and files outside those ranges are skipped by their statistics.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keyedflow.sources.topics import ENVELOPE, RECORD_ID, topic_path

# Landed tables have one folder per micro-batch.
STORED = T.StructType([*ENVELOPE.fields, T.StructField("batch", T.LongType())])


def broker_stream(spark: SparkSession, servers: str, topics: Iterable[str], starting_offsets: str = "earliest") -> DataFrame:
    """The named topics as one stream of records in the broker's columns.

    ``servers`` lists addresses as ``host:port``, separated by commas;
    ``starting_offsets`` is earliest, latest or the connector's JSON form, and only
    counts for a stream without a checkpoint.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .load()
    )


def send_to_broker(records: DataFrame, servers: str) -> None:
    """Send records (topic, key, value) to the broker, which gives them their offsets."""
    records.select("topic", "key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers).save()


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED).parquet(path)


def _land(records: DataFrame, ranges: list[Row], path: str, batch_id: int) -> None:
    """Add the records of one topic that its table doesn't hold yet.

    ``ranges`` has the lowest and highest offset of each of their partitions.
    """
    spark = records.sparkSession
    near = reduce(
        lambda a, b: a | b, ((F.col("partition") == r.partition) & F.col("offset").between(r.low, r.high) for r in ranges)
    )
    # What a broken-off attempt at this batch left behind is replaced, not known.
    known = _stored(spark, path).where(F.col("batch") != batch_id).where(near).select(*RECORD_ID)
    new = records.dropDuplicates(RECORD_ID).join(known, RECORD_ID, "left_anti").select(*ENVELOPE.names)
    new.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def land_topics(
    feed: DataFrame, out: str, topics: Iterable[str], available_now: bool = False, interval: str = "1 minute"
) -> StreamingQuery:
    """Store a stream of broker records as one table per topic under ``out``.

    ``feed`` has key, value, topic, partition, offset and timestamp.  Keys and values
    are stored as they are, malformed ones included.  Records of topics that aren't
    named are skipped.  A stream started again with the same ``out`` goes on where it
    stopped; a micro-batch that was broken off is written anew.
    """
    spark = feed.sparkSession
    paths = {t: topic_path(out, t) for t in topics}
    for path in paths.values():
        # A topic without records is an empty table.
        spark.createDataFrame([], STORED).write.mode("append").partitionBy("batch").parquet(path)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        records = batch.select("topic", "key", "value", F.col("timestamp").alias("ts"), "partition", "offset")
        records = records.where(F.col("topic").isin([*paths])).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # One row per topic partition.
            ends = records.groupBy("topic", "partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high")).collect()
            for topic, path in paths.items():
                if ranges := [r for r in ends if r.topic == topic]:
                    _land(records.where(F.col("topic") == topic), ranges, path, batch_id)
        finally:
            records.unpersist()

    writer = feed.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{out}/checkpoints/landing")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def landed_records(spark: SparkSession, out: str, topics: Iterable[str]) -> DataFrame:
    """All landed records with the name of their topic."""
    tables = (_stored(spark, topic_path(out, t)).select(F.lit(t).alias("topic"), *ENVELOPE.names) for t in topics)
    return reduce(DataFrame.unionAll, tables)

"""Landing broker records as tables, and the records that are sent back."""

from __future__ import annotations

from pyspark.sql import functions as F

from keyedflow.functions.codecs import be_bytes_to_long, utf8_text
from keyedflow.plans import publishing, regions, stock
from keyedflow.sources.broker import land_topics, landed_records
from keyedflow.sources.topics import TOPICS, read_topic, topic_path
from keyedflow.streaming.common import finish
from tests.conftest import at, spark_rows

FEED = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def record(topic, offset, value=b"v", partition=0):
    return (b"k", value, topic, partition, offset, at(offset), 0)


def land(spark, tmp_path, *batches):
    """Add one file per batch to the feed, and run the stream to its end."""
    feed, out = str(tmp_path / "feed"), str(tmp_path / "landed")
    for rows in batches:
        spark.createDataFrame(rows, FEED).coalesce(1).write.mode("append").parquet(feed)
    stream = spark.readStream.schema(FEED).option("maxFilesPerTrigger", "1").parquet(feed)
    finish(land_topics(stream, out, ["a", "b", "none"], available_now=True))
    return out


def test_records_delivered_again_are_landed_once(spark, tmp_path):
    land(spark, tmp_path, [record("a", 5), record("a", 5), record("b", 5, None)], [record("a", 3), record("a", 5), record("other", 1)])
    # The second run resumes after the first; offset 4 comes late, between known ones.
    out = land(spark, tmp_path, [record("a", 4), record("a", 3), record("a", 5), record("a", 5, partition=1), record("b", 6)])
    got = landed_records(spark, out, ["a", "b", "none"])
    assert sorted((r.topic, r.partition, r.offset) for r in got.collect()) == [("a", 0, 3), ("a", 0, 4), ("a", 0, 5), ("a", 1, 5), ("b", 0, 5), ("b", 0, 6)]
    assert got.where("topic = 'b' and offset = 5").first().value is None
    assert got.where("topic = 'b' and offset = 5").first().ts == at(5)


def test_offset_ranges_of_all_topics_are_found_in_one_pass(spark, tmp_path, monkeypatch):
    asked, frame = [], type(spark.range(1))
    collect = frame.collect
    monkeypatch.setattr(frame, "collect", lambda df: asked.append(df.columns) or collect(df))
    # The topics have known records at different offsets of the same partition.
    out = land(spark, tmp_path, [record("a", 5), record("b", 1), record("b", 9)], [record("a", 1), record("a", 9), record("b", 5), record("b", 9)])
    assert asked == [["topic", "partition", "low", "high"]] * 2
    got = landed_records(spark, out, ["a", "b", "none"]).collect()
    assert sorted((r.topic, r.offset) for r in got) == [("a", 1), ("a", 5), ("a", 9), ("b", 1), ("b", 5), ("b", 9)]


def test_a_batch_that_was_broken_off_is_written_anew(spark, tmp_path):
    out = land(spark, tmp_path, [record("a", 1)])
    # The second micro-batch left one of its records behind before it broke off.
    left = spark.createDataFrame([(b"k", b"v", at(2), 0, 2)], "key binary, value binary, ts timestamp, partition int, offset bigint")
    left.write.parquet(f"{topic_path(out, 'a')}/batch=1")
    land(spark, tmp_path, [record("a", 1), record("a", 2), record("a", 3)])
    assert sorted(r.offset for r in landed_records(spark, out, ["a"]).collect()) == [1, 2, 3]


def test_other_jobs_read_landed_topics(spark, data_root, tmp_path):
    folder, feed, out = f"{data_root}/odd", str(tmp_path / "feed"), str(tmp_path / "landed")
    for topic in TOPICS:
        records = read_topic(spark, topic_path(folder, topic)).withColumnRenamed("ts", "timestamp")
        records.withColumn("topic", F.lit(topic)).repartition(2).write.mode("append").parquet(feed)
    stream = spark.readStream.schema(FEED).option("maxFilesPerTrigger", "5").parquet(feed)
    finish(land_topics(stream, out, TOPICS, available_now=True))
    for topic in TOPICS:
        want = read_topic(spark, topic_path(folder, topic)).dropDuplicates(["partition", "offset"])
        assert spark_rows(read_topic(spark, topic_path(out, topic))) == spark_rows(want)
    assert spark_rows(stock.stock_totals_job(spark, out)) == spark_rows(stock.stock_totals_job(spark, folder))


def test_region_totals_sent_out_decode_to_the_totals(spark, data_root):
    folder = f"{data_root}/odd"
    sent = publishing.results_to_publish(spark, folder, {**publishing.OUTPUT_TOPICS, "region_clicks": "regions"})
    decoded = sent.where("topic = 'regions'").select(utf8_text("key"), be_bytes_to_long("value"))
    assert spark_rows(decoded) == spark_rows(regions.region_click_totals_job(spark, folder))
    assert spark_rows(sent.where("topic = 'aggregate-output-topic'").select("key")) == spark_rows(stock.export_stock_totals_job(spark, folder).select("key"))
    assert sent.select("topic").distinct().count() == 4 and sent.where("value is null").count() == 0

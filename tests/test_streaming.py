"""Streams over inputs cut into several micro-batches, with restarts.

Each topic of the ``odd`` tables is cut into files; a stream reads one file
per micro-batch, stops half-way, and restarts from its checkpoint when the
rest of the files arrive.  Final results must equal the batch jobs.
"""

from __future__ import annotations

import os
from datetime import datetime

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from keyedflow.plans import orders, regions, stock, words
from keyedflow.sources.topics import ENVELOPE, topic_path
from keyedflow.streaming import orders_live, regions_live, stock_live, user_regions_live, words_live
from keyedflow.streaming.common import finish
from tests.conftest import at, spark_rows

CUTS = 4


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


def write_cuts(table: pa.Table, masks: list, target: str, first: int, last: int) -> None:
    """Write cuts ``first``..``last - 1`` as files with rising modification times."""
    os.makedirs(target, exist_ok=True)
    for i in range(first, last):
        path = f"{target}/cut-{i:03d}.parquet"
        pq.write_table(table.filter(masks[i]), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def offset_cuts(table: pa.Table) -> list:
    """Cuts by offset: every partition is read in offset order."""
    top = pc.max(table["offset"]).as_py() + 1
    bounds = [top * i // CUTS for i in range(CUTS + 1)]
    return [pc.and_(pc.greater_equal(table["offset"], bounds[i]), pc.less(table["offset"], bounds[i + 1])) for i in range(CUTS)]


def scattered_cuts(table: pa.Table) -> list:
    """Cuts in no order: rows dealt out by (offset * 7 + partition) mod CUTS."""
    slot = pc.bit_wise_and(pc.add(pc.multiply(table["offset"], 7), pc.cast(table["partition"], pa.int64())), CUTS - 1)
    return [pc.equal(slot, i) for i in range(CUTS)]


def ts_cuts(table: pa.Table, bounds: list) -> list:
    """Cuts by event time, at shared bounds."""
    ts = pc.cast(table["ts"], pa.int64())
    return [pc.and_(pc.greater_equal(ts, bounds[i]), pc.less(ts, bounds[i + 1])) for i in range(CUTS)]


def read(folder: str, topic: str) -> pa.Table:
    return pq.read_table(topic_path(folder, topic))


def test_stock_totals_live_restart(spark, folder, tmp_path):
    t = read(folder, "tick_events")
    masks, src, out = scattered_cuts(t), str(tmp_path / "ticks"), str(tmp_path / "out")
    write_cuts(t, masks, src, 0, 2)
    finish(*stock_live.start_stock_totals_live(spark, src, out, available_now=True, max_files_per_trigger=1))
    write_cuts(t, masks, src, 2, CUTS)
    finish(*stock_live.start_stock_totals_live(spark, src, out, available_now=True, max_files_per_trigger=1))
    want = stock.totals(stock.usable_ticks(stock._raw(spark, folder)))
    assert spark_rows(stock_live.read_totals(spark, out)) == spark_rows(want)
    assert spark_rows(spark.read.parquet(f"{out}/tick_rejects")) == spark_rows(stock.tick_rejects(stock._raw(spark, folder)))
    updates = stock_live.read_updates(spark, out)
    assert updates.select("batch_id").distinct().count() == CUTS
    from pyspark.sql import functions as F

    last = updates.groupBy("key").agg(F.max_by("total", "batch_id").alias("total"))
    assert spark_rows(last) == spark_rows(want)


def test_word_counts_live_restart(spark, folder, tmp_path):
    t = read(folder, "text_lines")
    masks, src, root = offset_cuts(t), str(tmp_path / "text"), str(tmp_path / "out")
    write_cuts(t, masks, src, 0, 2)
    finish(words_live.start_word_counts_live(spark, src, root, available_now=True, max_files_per_trigger=1))
    write_cuts(t, masks, src, 2, CUTS)
    finish(words_live.start_word_counts_live(spark, src, root, available_now=True, max_files_per_trigger=1))
    want = words.windowed_counts(words._raw(spark, folder))
    assert spark_rows(words_live.read_counts(spark, root)) == spark_rows(want)


def test_region_clicks_live_restart_and_publish(spark, folder, tmp_path):
    clicks, log = read(folder, "click_events"), read(folder, "user_regions")
    lo = min(pc.min(pc.cast(clicks["ts"], pa.int64())).as_py(), pc.min(pc.cast(log["ts"], pa.int64())).as_py())
    hi = max(pc.max(pc.cast(clicks["ts"], pa.int64())).as_py(), pc.max(pc.cast(log["ts"], pa.int64())).as_py()) + 1
    bounds = [lo + (hi - lo) * i // CUTS for i in range(CUTS + 1)]
    c_src, r_src, root = str(tmp_path / "clicks"), str(tmp_path / "regions"), str(tmp_path / "out")
    topic = f"{root}/published"
    for first, last in ((0, 2), (2, CUTS)):
        write_cuts(clicks, ts_cuts(clicks, bounds), c_src, first, last)
        write_cuts(log, ts_cuts(log, bounds), r_src, first, last)
        finish(regions_live.start_region_clicks_live(spark, c_src, r_src, root, available_now=True,
                                                     max_files_per_trigger=1, publish_to=topic))
    usable, raw_log, _ = regions._inputs(spark, folder)
    want = spark_rows(regions.totals_of_rows(regions.clicks_region_as_of(usable, raw_log)))
    assert spark_rows(regions_live.read_totals(spark, root)) == want
    assert spark_rows(regions_live.read_published(spark, topic)) == want
    from pyspark.sql import functions as F

    updates = regions_live.read_updates(spark, root)
    # A batch that changes no region (early cuts hold only region records) emits nothing.
    assert 0 < updates.select("batch_id").distinct().count() <= CUTS
    last = updates.groupBy("region").agg(F.max_by("clicks", "batch_id").alias("clicks"))
    assert spark_rows(last) == want


def test_valid_clicks_are_summed_before_they_are_kept(spark):
    rows = [(0, i, at(i), "u", "north", 2**62 if i < 2 else 1) for i in range(9)]
    rows += [(0, 10, at(10), "u", "", 4), (0, 11, at(11), "v", "north", -5), (0, 12, at(12), "v", "north", -5)]
    df = spark.createDataFrame(rows, "partition int, offset bigint, ts timestamp, user_id string, region string, clicks bigint")
    got = {(r.offset, r.region, int(r.clicks), r.ts.second) for r in regions_live.folded(df).collect()}
    assert got == {(None, "north", 2**63 + 7, 8), (10, "", 4, 10), (11, "north", -5, 11), (12, "north", -5, 12)}


def test_region_clicks_of_busy_users_split_by_time(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(regions_live, "BUSY_CLICKS", 20)
    events = regions_live.timeline(*(spark.read.schema(ENVELOPE).parquet(topic_path(folder, t)) for t in ("click_events", "user_regions")))
    busy = regions_live.busy_users(events)
    assert 0 < len(busy) < events.select("user_id").distinct().count()
    regions_live.apply_batch(spark, str(tmp_path / "out"), events, 0)
    usable, raw_log, _ = regions._inputs(spark, folder)
    want = regions.totals_of_rows(regions.clicks_region_as_of(usable, raw_log))
    assert spark_rows(regions_live.read_totals(spark, str(tmp_path / "out"))) == spark_rows(want)


def test_published_totals_are_exact_topic_records(spark, tmp_path):
    # Made-up users; the sum of the clicks has no exact float.
    regions_of = [(b"ann", b"north", 1), (b"bob", b"south", 2), (b"cy", b"east", 3)]
    clicks = [(b"ann", 2**53 + 1, 10), (b"ann", 2, 11), (b"bob", 5, 12), (b"cy", 7, 13)]
    ddl = "key binary, value binary, ts timestamp, partition int, offset bigint"

    def write(name: str, rows: list) -> str:
        timed = [(k, v, datetime(2026, 3, 2, 0, 0, at), 0, at) for k, v, at in rows]
        spark.createDataFrame(timed, ddl).coalesce(1).write.parquet(f"{tmp_path}/{name}")
        return f"{tmp_path}/{name}"

    sources = write("clicks", [(k, n.to_bytes(8, "big"), at) for k, n, at in clicks]), write("regions", regions_of)
    root, topic = f"{tmp_path}/out", f"{tmp_path}/topic"
    finish(regions_live.start_region_clicks_live(spark, *sources, root, available_now=True, publish_to=topic))
    want = {("north", 2**53 + 3), ("south", 5), ("east", 7)}
    assert {tuple(r) for r in regions_live.read_totals(spark, root).collect()} == want
    published = spark.read.parquet(topic)
    assert published.columns == ENVELOPE.fieldNames()
    assert published.select("partition", "offset").distinct().count() == published.count() == 3
    before = {tuple(r) for r in published.collect()}
    regions_live.publish_totals(spark, f"{root}/totals", topic, 0, int(published.selectExpr("unix_micros(max(ts))").first()[0]))
    assert {tuple(r) for r in spark.read.parquet(topic).collect()} == before
    assert {tuple(r) for r in regions_live.read_published(spark, topic).collect()} == want


def test_user_regions_live_in_any_order(spark, folder, tmp_path):
    t = read(folder, "user_regions")
    masks, src, root = scattered_cuts(t), str(tmp_path / "log"), str(tmp_path / "out")
    write_cuts(t, masks, src, 0, 2)
    finish(user_regions_live.start_user_regions_live(spark, src, root, available_now=True, max_files_per_trigger=1))
    write_cuts(t, masks, src, 2, CUTS)
    finish(user_regions_live.start_user_regions_live(spark, src, root, available_now=True, max_files_per_trigger=1))
    assert spark_rows(user_regions_live.read_table(spark, root)) == spark_rows(regions.latest_user_regions_job(spark, folder))


def test_enrich_orders_live_restart(spark, folder, tmp_path):
    t = read(folder, "order_events")
    masks, src, out = scattered_cuts(t), str(tmp_path / "orders"), str(tmp_path / "out")
    customers, products = orders_live.snapshot_tables(
        spark, topic_path(folder, "customer_log"), topic_path(folder, "product_log"), f"{out}/snapshots"
    )
    for first, last in ((0, 2), (2, CUTS)):
        write_cuts(t, masks, src, first, last)
        finish(*orders_live.start_enrich_orders_live(spark, src, customers, products, out, available_now=True, max_files_per_trigger=1))
    got = spark.read.parquet(f"{out}/enriched_orders")
    assert spark_rows(got) == spark_rows(orders.enrich(*orders._inputs(spark, folder)))


def test_word_count_batches_with_compaction(spark, folder, tmp_path):
    t = read(folder, "text_lines")
    masks, src, root = offset_cuts(t), str(tmp_path / "text"), str(tmp_path / "out")
    write_cuts(t, masks, src, 0, CUTS)
    for i in range(CUTS):
        batch = spark.read.schema(ENVELOPE).parquet(f"{src}/cut-{i:03d}.parquet")
        assert words_live.apply_text_batch(spark, root, batch, i, compact_every=2)
        assert not words_live.apply_text_batch(spark, root, batch, i, compact_every=2)
    want = words.windowed_counts(words._raw(spark, folder))
    assert spark_rows(words_live.read_counts(spark, root)) == spark_rows(want)


def test_topic_stream_equals_batch_read(spark, folder, tmp_path):
    from keyedflow.plans import audit
    from keyedflow.sources.topics import distinct_records, read_topic_stream

    t = read(folder, "click_events")
    masks, src, out = scattered_cuts(t), str(tmp_path / "clicks"), str(tmp_path / "out")
    write_cuts(t, masks, src, 0, CUTS)
    q = (
        distinct_records(read_topic_stream(spark, src, max_files_per_trigger=1))
        .writeStream.format("parquet")
        .option("path", f"{out}/records")
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    finish(q)
    assert spark_rows(spark.read.parquet(f"{out}/records")) == spark_rows(audit.read_keyed_topic_job(spark, folder))

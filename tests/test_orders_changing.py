"""Order enrichment while all three topics stream, cut by time and restarted."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from keyedflow.plans import orders
from keyedflow.sources import kept
from keyedflow.streaming import orders_changing_live
from keyedflow.streaming.common import finish
from tests.conftest import at, be, envelope, spark_rows
from tests.test_streaming import CUTS, read, ts_cuts, write_cuts


def test_changing_lookups_equal_the_as_of_result(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    tables = {t: read(folder, t) for t in ("order_events", "customer_log", "product_log")}
    # Most changes are older than all orders, so the cuts follow the orders' times.
    times = pc.cast(tables["order_events"]["ts"], pa.int64())
    low, high = pc.min(times).as_py(), pc.max(times).as_py() + 1
    bounds = [0, *(low + (high - low) * i // CUTS for i in range(1, CUTS)), 1 << 62]
    root = str(tmp_path / "out")
    for first, last in ((0, 2), (2, CUTS)):
        for name, table in tables.items():
            write_cuts(table, ts_cuts(table, bounds), str(tmp_path / name), first, last)
        sources = [str(tmp_path / name) for name in tables]
        finish(orders_changing_live.start_enrich_orders_changing(spark, *sources, root, available_now=True, max_files_per_trigger=1))
    got = spark_rows(orders_changing_live.read_enriched(spark, root))
    assert got == spark_rows(orders.enrich_orders_as_of_job(spark, folder))
    # Versions that change between the cuts matter here.
    assert got != spark_rows(orders.enrich_orders_job(spark, folder))
    assert spark_rows(orders_changing_live.read_rejects(spark, root)) == spark_rows(
        orders.order_rejects_job(spark, folder).select("key", "value", "ts", "partition", "offset")
    )


def steps(plan) -> list[str]:
    """The steps of a plan, without those that filled a stored table."""
    below = plan.children()
    return [plan.nodeName(), *(name for i in range(below.size()) for name in steps(below.apply(i)))]


def test_lookups_read_decoded_records_that_were_stored(spark, tmp_path, monkeypatch):
    root, planned, commit = str(tmp_path), [], kept.commit

    def watched(df, table, *args, **options):
        if table.endswith("/enriched_orders"):
            planned.append(steps(df._jdf.queryExecution().withCachedData()))
        return commit(df, table, *args, **options)

    monkeypatch.setattr(kept, "commit", watched)
    order = '{"orderId": 7, "orderDate": [2024, 1, 2], "orderTotal": 5.25, "productId": 2, "customerId": 1}'
    # Made-up records, one of them cut off on purpose.
    batches = [
        {"customer_log": [(be(1), '{"customerId": 1, "customerName": "C"}', at(0), 0, 0)],
         "product_log": [(be(2), '{"productId": 2, "productName": "P", "productPrice": 3.5}', at(0), 0, 0)],
         "order_events": [(be(7), order, at(1), 0, 0), (be(7), order, at(1), 0, 0)]},
        {"order_events": [(be(8), order, at(2), 0, 1), (be(9), order[:20], at(3), 0, 2), (None, order, at(4), 0, 3)]},
    ]
    for i, topics in enumerate(batches):
        first, *others = (envelope(spark, rows).withColumn("topic", F.lit(t)) for t, rows in topics.items())
        for other in others:
            first = first.unionByName(other)
        orders_changing_live.apply_batch(spark, root, first, i)
    found = orders_changing_live.read_enriched(spark, root).collect()
    assert sorted((r.order_key, r.customer.customerName, r.product.productName) for r in found) == [(7, "C", "P"), (8, "C", "P")]
    assert [r.offset for r in orders_changing_live.read_rejects(spark, root).collect()] == [2]
    # Payloads are unfolded by a Generate step.
    assert len(planned) == 2 and not any("Generate" in names for names in planned)


def test_a_first_slice_merged_again_changes_nothing(spark, tmp_path):
    root = str(tmp_path / "t")
    kept.commit(spark.createDataFrame([("A", 1)], "key string, n int"), root, kept.FIRST, kind=kept.SNAPSHOT, tag="earlier")
    assert kept.committed(spark, root, tag="earlier") and not kept.committed(spark, root, tag="later")

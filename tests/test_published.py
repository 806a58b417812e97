"""Published results read back, compacted changelogs, and outdated orders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from keyedflow.plans import orders
from keyedflow.sources.topics import read_topic, topic_path
from tests.conftest import be, envelope, in_order


def records(spark, rows):
    fixed = [(k if k is None or isinstance(k, bytes) else k.encode(), v if v is None else v.encode()) for k, v in rows]
    return spark.createDataFrame(fixed, "key binary, value binary")


def test_outdated_orders_name_what_changed(spark):
    customer, product = '{"customerId":1,"customerName":"%s"}', '{"productId":1,"productPrice":%s}'
    customers = [(be(1), customer % "a"), (be(2), customer % "b"), (be(3), customer % "c"), (be(4), customer % "d")]
    later = [(be(2), customer % "B"), (be(3), None), (be(4), customer % "x"), (be(4), customer % "d")]
    log = envelope(spark, in_order(customers)).union(envelope(spark, in_order(later, partition=1, start_seconds=100)).withColumn("offset", F.col("offset") + 50))
    products = envelope(spark, in_order([(be(1), product % "1.5")])).union(envelope(spark, in_order([(be(1), product % "1.50")], partition=1, start_seconds=100)))
    raw = envelope(spark, in_order([(be(10 + i), '{"orderId":1,"productId":1,"customerId":%d}' % i) for i in range(1, 6)], start_seconds=50))
    got = orders.outdated_orders(orders.usable_orders(raw), log, products).collect()
    assert sorted((r.order_key, r.customer_change, r.product_change) for r in got) == [(12, "changed", "same"), (13, "deleted", "same")]


def test_orders_not_outdated_are_enriched_alike_now(spark, data_root):
    folder = f"{data_root}/odd"
    raw = [read_topic(spark, topic_path(folder, t)) for t in ("order_events", "customer_log", "product_log")]
    usable = orders.usable_orders(raw[0])
    fresh = usable.join(orders.outdated_orders(usable, *raw[1:]), ["partition", "offset"], "left_anti")
    then = orders.enrich_as_of(fresh, *raw[1:])
    now = orders.enrich(usable, orders.current_customers(raw[1]), orders.current_products(raw[2]))
    assert then.count() > 0 and then.exceptAll(now).count() == 0

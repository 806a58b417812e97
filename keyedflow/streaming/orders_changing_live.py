"""Streaming order enrichment while customers and products change.

Orders and both changelogs are read as one stream.  Each order takes the
customer and product versions current when it arrived, and is never revised:
later changes only affect later orders.  An order that finds no customer or
no product is dropped for good.

The versions in force before a batch are kept as two tables, one row per key.
Each micro-batch is decoded once for all lookups, and then:

1. looks up the kept versions of the keys that its orders name, and adds the
   batch's own changes,
2. enriches its orders from those versions as of their time, and commits them,
3. commits the undecodable orders, and logs their number,
4. commits the last version of every changed key.

Each step is committed once under the batch id, and the versions last, so a
batch that is repeated after a failure starts from the same versions.  Batches
must hold every record up to their cut in time, so copies meet in one batch.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keyedflow.operators.decode import CUSTOMER_FIELDS, ORDER_FIELDS, PRODUCT_FIELDS
from keyedflow.operators.tap import tap
from keyedflow.plans.orders import customer_changes, enrich_from_versions, order_rejects, product_changes, usable_orders
from keyedflow.session import job_folder
from keyedflow.sources import kept
from keyedflow.sources.topics import ENVELOPE, distinct_records, read_topic_stream, topic_glob
from keyedflow.streaming.common import finish, keep_last, with_known, with_trigger

log = logging.getLogger(__name__)

ORDERS, CUSTOMERS, PRODUCTS = "order_events", "customer_log", "product_log"
_ORDER = T.StructType([T.StructField(f.name, T.DateType() if f.name == "orderDate" else f.dataType) for f in ORDER_FIELDS.fields])
ENRICHED = T.StructType().add("order_key", "long").add("order", _ORDER).add("customer", CUSTOMER_FIELDS).add("product", PRODUCT_FIELDS)


def _record(key: str) -> T.StructType:
    return T.StructType().add("ts", "timestamp").add("partition", "integer").add("offset", "long").add(key, "long")


CUSTOMER_VERSIONS = _record("customer_key").add("customer_id", "long").add("customer_name", "string")
PRODUCT_VERSIONS = _record("product_key").add("product_id", "long").add("product_name", "string").add("product_price", T.DecimalType(18, 2))


def apply_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    """Enrich the orders of one batch of records (topic and envelope)."""
    enriched, rejected, customers, products = (f"{root}/{t}" for t in ("enriched_orders", "order_rejects", "customers", "products"))
    raw = {t: batch.where(F.col("topic") == t).drop("topic") for t in (ORDERS, CUSTOMERS, PRODUCTS)}
    orders = usable_orders(raw[ORDERS])
    customer = customer_changes(raw[CUSTOMERS]).where("customer_key is not null")
    customer = distinct_records(customer.select(*CUSTOMER_VERSIONS.names, "is_delete"))
    product = product_changes(raw[PRODUCTS]).where("product_key is not null")
    product = distinct_records(product.select(*PRODUCT_VERSIONS.names, "is_delete"))
    # The steps below ask for decoded records many times; each payload is parsed once for them.
    stored = [df.persist(StorageLevel.MEMORY_AND_DISK) for df in (batch, orders, customer, product)]
    try:
        if not kept.committed(spark, enriched, batch=batch_id):
            done = enrich_from_versions(
                orders,
                with_known(spark, customers, CUSTOMER_VERSIONS, "customer_key", customer, orders.select(F.col("customer_id").alias("asked"))),
                with_known(spark, products, PRODUCT_VERSIONS, "product_key", product, orders.select(F.col("product_id").alias("asked"))),
            )
            kept.commit(done, enriched, batch_id)
        if not kept.committed(spark, rejected, batch=batch_id):
            rejects, seen = tap(order_rejects(raw[ORDERS]), "order_rejects")
            if kept.commit(rejects, rejected, batch_id):
                log.warning("undecodable orders skipped: %s", seen.get["records"])
        keep_last(spark, customers, CUSTOMER_VERSIONS, "customer_key", customer, batch_id)
        keep_last(spark, products, PRODUCT_VERSIONS, "product_key", product, batch_id)
    finally:
        for df in stored:
            df.unpersist()


def read_enriched(spark: SparkSession, root: str) -> DataFrame:
    """All enriched orders of committed batches."""
    return kept.read_batches(spark, f"{root}/enriched_orders", ENRICHED, since_snapshot=False).select(*ENRICHED.names)


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    """All undecodable orders of committed batches."""
    return kept.read_batches(spark, f"{root}/order_rejects", ENVELOPE, since_snapshot=False).select(*ENVELOPE.names)


def start_enrich_orders_changing(
    spark: SparkSession,
    orders: str,
    customer_log: str,
    product_log: str,
    root: str,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream; versions, results and progress are kept under ``root``."""
    topics = [
        read_topic_stream(spark, source, max_files_per_trigger).withColumn("topic", F.lit(name))
        for name, source in ((ORDERS, orders), (CUSTOMERS, customer_log), (PRODUCTS, product_log))
    ]

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, root, batch, batch_id)

    everything = topics[0].unionByName(topics[1]).unionByName(topics[2])
    writer = everything.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{root}/checkpoints/orders")
    return with_trigger(writer, available_now).start()


def enrich_orders_changing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming order enrichment while the customer and product changelogs stream too."""
    root = job_folder(spark, "enrich_orders_live_changing")
    finish(start_enrich_orders_changing(spark, *(topic_glob(folder, t) for t in (ORDERS, CUSTOMERS, PRODUCTS)), root, available_now=True))
    return read_enriched(spark, root)

"""Streaming order enrichment against fixed customer and product snapshots.

The customer and product tables are reduced from their changelogs once, when
the job starts, and written as snapshots; the order stream is joined to
them (a stream-static join, broadcast when adaptive execution measures them
small) and appended to an output folder through Spark's exactly-once file
sink.  Re-deliveries are dropped by (partition, offset) in the state store;
undecodable orders go to their own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyedflow.operators.decode import MALFORMED, OK, decode_orders
from keyedflow.operators.tap import tap
from keyedflow.plans.orders import ORDER_COLUMNS, current_customers, current_products, enrich
from keyedflow.session import job_folder
from keyedflow.sources.topics import read_topic, read_topic_stream, topic_glob, topic_path
from keyedflow.streaming.common import finish, with_trigger


def snapshot_tables(spark: SparkSession, customer_log: str, product_log: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Write and read back the current customer and product tables."""
    current_customers(read_topic(spark, customer_log)).write.mode("errorifexists").parquet(f"{out}/customers")
    current_products(read_topic(spark, product_log)).write.mode("errorifexists").parquet(f"{out}/products")
    return spark.read.parquet(f"{out}/customers"), spark.read.parquet(f"{out}/products")


def start_enrich_orders_live(
    spark: SparkSession,
    orders_source: str,
    customers: DataFrame,
    products: DataFrame,
    out: str,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    raw = read_topic_stream(spark, orders_source, max_files_per_trigger)
    decoded = decode_orders(raw)
    orders = decoded.where((F.col("status") == OK) & F.col("order_key").isNotNull()).select(*ORDER_COLUMNS)
    orders = orders.dropDuplicates(["partition", "offset"])
    enriched = with_trigger(
        enrich(orders, customers, products)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{out}/enriched_orders")
        .option("checkpointLocation", f"{out}/checkpoints/enriched"),
        available_now,
    ).start()
    rejects = decoded.where(F.col("status") == MALFORMED).select(
        "partition", "offset", "ts", F.col("key_bytes").alias("key"), "value"
    ).dropDuplicates(["partition", "offset"])
    # Skipped records are counted in every micro-batch's progress report.
    rejects, _ = tap(rejects, "order_rejects")
    rejected = with_trigger(
        rejects.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{out}/order_rejects")
        .option("checkpointLocation", f"{out}/checkpoints/rejects"),
        available_now,
    ).start()
    return [enriched, rejected]


def enrich_orders_live_job(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming order enrichment appended to a folder."""
    out = job_folder(spark, "enrich_orders_live")
    customers, products = snapshot_tables(
        spark, topic_path(folder, "customer_log"), topic_path(folder, "product_log"), f"{out}/snapshots"
    )
    finish(*start_enrich_orders_live(spark, topic_glob(folder, "order_events"), customers, products, out, available_now=True))
    return spark.read.parquet(f"{out}/enriched_orders")

"""Send the results of the four pipelines to the message broker.

Stock totals, word counts and enriched orders go out in the form of their export
jobs.  Region totals have the region as UTF-8 key and the clicks as eight
big-endian bytes.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.codecs import long_to_be_bytes, utf8_bytes
from keyedflow.plans import orders, regions, stock, words
from keyedflow.sources.broker import send_to_broker

# Where each result goes unless the caller names other topics.
OUTPUT_TOPICS = {
    "stock_totals": "aggregate-output-topic",
    "word_counts": "count-output-topic",
    "enriched_orders": "enrichedOrder-output",
    "region_clicks": "streamGTable-join-output-topic",
}


def outgoing_records(results: Mapping[str, DataFrame], topics: Mapping[str, str] = OUTPUT_TOPICS) -> DataFrame:
    """Key/value records of several results as one table (topic, key, value)."""
    return reduce(DataFrame.unionAll, (r.select(F.lit(topics[name]).alias("topic"), "key", "value") for name, r in results.items()))


def region_click_records(totals: DataFrame) -> DataFrame:
    """Region click totals (region, clicks) as key/value byte records."""
    return totals.select(utf8_bytes("region").alias("key"), long_to_be_bytes("clicks").alias("value"))


def results_to_publish(spark: SparkSession, folder: str, topics: Mapping[str, str] = OUTPUT_TOPICS) -> DataFrame:
    """Run the four pipelines over a folder of topics; one row per outgoing record."""
    results = {
        "stock_totals": stock.export_stock_totals_job(spark, folder),
        "word_counts": words.export_word_counts_job(spark, folder),
        "enriched_orders": orders.export_enriched_orders_job(spark, folder),
        "region_clicks": region_click_records(regions.region_click_totals_job(spark, folder)),
    }
    return outgoing_records(results, topics)


def publish_results(spark: SparkSession, folder: str, servers: str, topics: Mapping[str, str] = OUTPUT_TOPICS) -> None:
    """Run the four pipelines and send their results to the broker at ``servers``."""
    send_to_broker(results_to_publish(spark, folder, topics), servers)

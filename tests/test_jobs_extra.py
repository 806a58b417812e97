"""Jobs without a flat DuckDB statement: approximations against exact
counts, exports decoded back, and nested results against flattened SQL."""

from __future__ import annotations

import json
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keyedflow.functions.codecs import be_bytes_to_long
from keyedflow.plans import audit, orders, regions, stock, words
from tests.conftest import duck, duck_rows, spark_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_approx_distinct_users_within_bound(spark, folder):
    exact = {r.region: r.users for r in regions.region_active_users_job(spark, folder).collect()}
    approx = {r.region: r.users for r in regions.approx_distinct_users_per_region_job(spark, folder).collect()}
    assert set(approx) == set(exact)
    for region, n in exact.items():
        assert abs(approx[region] - n) <= (2 if n < 70 else 0.03 * n), region


def test_approx_distinct_words_within_bound(spark, folder):
    toks = words._on_time_tokens(spark, folder)
    exact = {r.start: r.n for r in toks.groupBy("start").agg(F.countDistinct("word").alias("n")).collect()}
    approx = {r.start: r.distinct_words for r in words.approx_distinct_words_per_window_job(spark, folder).collect()}
    assert set(approx) == set(exact)
    for start, n in exact.items():
        assert abs(approx[start] - n) <= (2 if n < 40 else 0.05 * n)


def test_top_words_bounds(spark, folder):
    toks = words.tokens(words.text_records(words._raw(spark, folder)))
    counts = Counter({r.word: r["count"] for r in toks.groupBy("word").count().collect()})
    n_tokens = sum(counts.values())
    del counts[""]
    ranked = counts.most_common()
    kth = ranked[99][1]
    got = {r.word: r["count"] for r in words.approx_top_words_job(spark, folder).collect()}
    assert len(got) <= 100
    for w, c in got.items():
        assert abs(c - counts[w]) <= 0.0001 * n_tokens
        assert counts[w] >= kth - 0.0002 * n_tokens
    for w, c in ranked:
        if c > kth + 0.0002 * n_tokens:
            assert w in got


def test_price_quantiles_ranks(spark, folder):
    ticks = stock.usable_ticks(stock._raw(spark, folder))
    prices = {}
    for r in ticks.select("key", "price").collect():
        prices.setdefault(r.key, []).append(r.price)
    got = stock.price_quantiles(ticks).collect()
    assert len(got) == len(prices)
    for r in got:
        xs = sorted(prices[r.key])
        n = len(xs)
        assert r.n == n and r.p50 <= r.p95 <= r.p99
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_export_stock_totals_round_trip(spark, folder):
    exported = stock.export_stock_totals_job(spark, folder)
    back = exported.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").cast("decimal(28,3)").alias("total"))
    assert spark_rows(back) == spark_rows(stock.totals(stock.usable_ticks(stock._raw(spark, folder))))


def test_export_word_counts_round_trip(spark, folder):
    exported = words.export_word_counts_job(spark, folder).collect()
    want = spark_rows(words.windowed_counts(words._raw(spark, folder)))
    got = []
    for r in exported:
        doc = json.loads(bytes(r.value).decode("utf-8"))
        assert bytes(r.key).decode("utf-8") == doc["word"]
        got.append((doc["word"], doc["count"], doc["start"], doc["end"]))
    want_ms = sorted((w, c, int(s[1].timestamp() * 1000), int(e[1].timestamp() * 1000)) for w, (_, c), s, e in want)
    assert sorted((w, c, s, e) for w, c, s, e in got) == want_ms


def test_export_enriched_orders_round_trip(spark, folder):
    enriched = orders.enrich_orders_job(spark, folder)
    exported = orders.export_enriched_orders_job(spark, folder)
    schema = "product struct<productId:bigint,productName:string,productPrice:decimal(18,2)>, " \
             "customer struct<customerId:bigint,customerName:string>, " \
             "order struct<orderId:bigint,orderDate:array<int>,orderTotal:decimal(18,2),productId:bigint,customerId:bigint>"
    back = exported.select(be_bytes_to_long("key").alias("order_key"), F.from_json(F.col("value").cast("string"), schema).alias("d"))
    o = F.col("d.order")
    back = back.select(
        "order_key",
        F.struct(o["orderId"].alias("orderId"), F.make_date(o["orderDate"][0], o["orderDate"][1], o["orderDate"][2]).alias("orderDate"),
                 o["orderTotal"].alias("orderTotal"), o["productId"].alias("productId"), o["customerId"].alias("customerId")).alias("order"),
        F.col("d.customer").alias("customer"), F.col("d.product").alias("product"),
    )
    assert spark_rows(back) == spark_rows(enriched)


ENRICHED_FLAT = orders._SQL_ORDERS + """
SELECT o.order_key, o.order_id, o.order_date, o.order_total, o.product_id, o.customer_id,
       c.customer_id, c.customer_name, p.product_id, p.product_name, p.product_price
FROM keyed o JOIN customers c ON o.customer_id = c.customer_key JOIN products p ON o.product_id = p.product_key
"""

ENRICHED_AS_OF_FLAT = orders._SQL_ORDERS + """
, cust_log AS (
  SELECT k AS key, partition, "offset", ts, CASE WHEN ok THEN {'id': CAST(json_extract(j, '$.customerId') AS BIGINT),
         'name': json_extract_string(j, '$.customerName')} END AS v, is_delete FROM cd WHERE ok OR is_delete
), prod_log AS (
  SELECT k AS key, partition, "offset", ts, CASE WHEN ok THEN {'id': CAST(json_extract(j, '$.productId') AS BIGINT),
         'name': json_extract_string(j, '$.productName'),
         'price': CAST(json_extract_string(j, '$.productPrice') AS DECIMAL(18, 2))} END AS v, is_delete FROM pd WHERE ok OR is_delete
), c_line AS (
  SELECT partition, "offset", ts, customer_id AS key, 1 AS side, NULL AS w, order_key, order_id, order_date, order_total,
         product_id, customer_id FROM keyed WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
  UNION ALL
  SELECT partition, "offset", ts, key, 0, {'deleted': is_delete, 'v': v}, NULL, NULL, NULL, NULL, NULL, NULL FROM cust_log
), c_match AS (
  SELECT *, last_value(w IGNORE NULLS) OVER (PARTITION BY key ORDER BY ts, side, partition, "offset"
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cw FROM c_line QUALIFY side = 1
), p_line AS (
  SELECT partition, "offset", ts, product_id AS key, 1 AS side, NULL AS w, order_key, order_id, order_date, order_total,
         product_id, customer_id, cw FROM c_match WHERE cw IS NOT NULL AND NOT cw.deleted
  UNION ALL
  SELECT partition, "offset", ts, key, 0, {'deleted': is_delete, 'v': v}, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM prod_log
), p_match AS (
  SELECT *, last_value(w IGNORE NULLS) OVER (PARTITION BY key ORDER BY ts, side, partition, "offset"
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pw FROM p_line QUALIFY side = 1
)
SELECT order_key, order_id, order_date, order_total, product_id, customer_id, cw.v.id, cw.v.name, pw.v.id, pw.v.name, pw.v.price
FROM p_match WHERE pw IS NOT NULL AND NOT pw.deleted
"""


def _flat(df):
    return df.select("order_key", "order.*", "customer.*", "product.*")


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_enrich_orders_matches_flattened_sql(spark, data_root, dataset):
    f = f"{data_root}/{dataset}"
    assert spark_rows(_flat(orders.enrich_orders_job(spark, f))) == duck_rows(duck(f), ENRICHED_FLAT)


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_enrich_orders_as_of_matches_flattened_sql(spark, data_root, dataset):
    f = f"{data_root}/{dataset}"
    assert spark_rows(_flat(orders.enrich_orders_as_of_job(spark, f))) == duck_rows(duck(f), ENRICHED_AS_OF_FLAT)


def test_orders_with_customer_is_first_half(spark, folder):
    got = orders.orders_with_customer_job(spark, folder)
    flat = got.select("order_key", "order.*", "customer.*")
    want = duck_rows(duck(folder), orders._SQL_ORDERS + """
        SELECT o.order_key, o.order_id, o.order_date, o.order_total, o.product_id, o.customer_id, c.customer_id, c.customer_name
        FROM keyed o JOIN customers c ON o.customer_id = c.customer_key""")
    assert spark_rows(flat) == want


def test_key_payload_mismatches_brute_force(spark, folder):
    got = {(r.topic, r.partition, r.offset): (r.key_text, r.payload_text) for r in audit.key_payload_mismatches_job(spark, folder).collect()}
    want = {}
    for r in stock.decoded_ticks(stock._raw(spark, folder)).where(F.col("key").isNotNull()).collect():
        if r.symbol is None or r.symbol != r.key:
            want[("tick_events", r.partition, r.offset)] = (r.key, r.symbol)
    for r in orders.decoded_orders(orders._raw(spark, folder, "order_events")).where(F.col("order_key").isNotNull()).collect():
        if r.order_id is None or r.order_id != r.order_key:
            want[("order_events", r.partition, r.offset)] = (str(r.order_key), None if r.order_id is None else str(r.order_id))
    for r in orders.decode_customer_log_job(spark, folder).where(~F.col("is_delete") & F.col("customer_key").isNotNull()).collect():
        if r.customer_id is None or r.customer_id != r.customer_key:
            want[("customer_log", r.partition, r.offset)] = (str(r.customer_key), None if r.customer_id is None else str(r.customer_id))
    for r in orders.decode_product_log_job(spark, folder).where(~F.col("is_delete") & F.col("product_key").isNotNull()).collect():
        if r.product_id is None or r.product_id != r.product_key:
            want[("product_log", r.partition, r.offset)] = (str(r.product_key), None if r.product_id is None else str(r.product_id))
    assert got == want


def test_word_count_updates_end_at_window_counts(spark, folder):
    upd = words.word_count_updates_job(spark, folder)
    last = upd.groupBy("word", "start").agg(F.max("count").alias("count"), F.count(F.lit(1)).alias("n"))
    assert last.where(F.col("count") != F.col("n")).isEmpty()
    assert spark_rows(last.select("word", "start", "count")) == spark_rows(
        words.windowed_counts(words._raw(spark, folder)).select("word", "start", "count")
    )


def test_changelog_and_order_rejects_account_for_undecodable(spark, folder):
    rejects = orders.changelog_rejects_job(spark, folder)
    decoded = orders.decode_customer_log_job(spark, folder).count() + orders.decode_product_log_job(spark, folder).count()
    total = sum(spark.read.parquet(f"{folder}/{t}.parquet").select("partition", "offset").distinct().count() for t in ("customer_log", "product_log"))
    assert rejects.count() + decoded == total
    o_rej = orders.order_rejects_job(spark, folder).count()
    o_dec = orders.decode_order_events_job(spark, folder).count()
    o_raw = spark.read.parquet(f"{folder}/order_events.parquet")
    nulls = o_raw.where(F.col("value").isNull() | (F.trim(F.col("value").cast("string")) == "null")).select("partition", "offset").distinct().count()
    assert o_rej + o_dec + nulls == o_raw.select("partition", "offset").distinct().count()

"""Order enrichment: orders joined to the current customer and product.

Orders are keyed by an 8-byte order id; the customer and product changelogs
are keyed by 8-byte ids, last decodable write wins and a null value (or the
JSON text null) deletes.  Identity is always the record key, never the id
inside a payload.  An order is enriched only when both lookups succeed.

The lookups are equi-joins against tables reduced from changelogs.  The
planner shuffles both sides by the id unless adaptive execution measures a
table small enough to broadcast.  The orders of one customer then meet in one
task, unless the lookup table was written first.  Aggregates over enriched orders are computed per id before the
name lookup, so the lookup sees one row per id instead of one per order.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow.functions.codecs import long_to_be_bytes, utf8_bytes
from keyedflow.operators.asof import asof_lookup
from keyedflow.operators.decode import (
    MALFORMED,
    OK,
    customer_struct,
    decode_customers,
    decode_orders,
    decode_products,
    order_struct,
    product_struct,
)
from keyedflow.operators.latest import latest_by_key
from keyedflow.operators.tap import tap
from keyedflow.session import job_folder
from keyedflow.sources import kept
from keyedflow.sources.topics import distinct_records, read_topic, topic_path, write_topic

log = logging.getLogger(__name__)

CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_key", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
    ]
)

ORDER_COLUMNS = ["partition", "offset", "ts", "order_key", "order_id", "order_date", "order_total", "product_id", "customer_id"]


# ---------------------------------------------------------------- inputs


def decoded_orders(raw: DataFrame) -> DataFrame:
    """Distinct decodable orders (any key): the ORDER_COLUMNS."""
    o = decode_orders(raw).where(F.col("status") == OK)
    return distinct_records(o.select(*ORDER_COLUMNS))


def usable_orders(raw: DataFrame) -> DataFrame:
    """Distinct decodable orders with a key: the ORDER_COLUMNS."""
    return decoded_orders(raw).where(F.col("order_key").isNotNull())


def order_rejects(raw: DataFrame) -> DataFrame:
    """Orders whose payload cannot be decoded, bytes unchanged."""
    o = decode_orders(raw).where(F.col("status") == MALFORMED)
    return distinct_records(o.select("partition", "offset", "ts", F.col("key_bytes").alias("key"), "value"))


def customer_changes(raw: DataFrame) -> DataFrame:
    """Decodable customer changelog records, deletes included."""
    return decode_customers(raw).where(F.col("status") != MALFORMED)


def product_changes(raw: DataFrame) -> DataFrame:
    """Decodable product changelog records, deletes included."""
    return decode_products(raw).where(F.col("status") != MALFORMED)


def current_customers(raw: DataFrame) -> DataFrame:
    """customer_key, customer_id, customer_name of every current customer."""
    return latest_by_key(customer_changes(raw), "customer_key", ["customer_id", "customer_name"], F.col("is_delete"))


def current_products(raw: DataFrame) -> DataFrame:
    """product_key, product_id, product_name, product_price of every current product."""
    return latest_by_key(
        product_changes(raw), "product_key", ["product_id", "product_name", "product_price"], F.col("is_delete")
    )


def changelog_rejects(raw_customers: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Undecodable customer and product changelog records."""
    def rejects(decoded: DataFrame, key: str, source: str) -> DataFrame:
        r = decoded.where(F.col("status") == MALFORMED)
        return distinct_records(
            r.select(F.lit(source).alias("source"), "partition", "offset", "ts", F.col(key).alias("key"), "value")
        )

    return rejects(decode_customers(raw_customers), "customer_key", "customer_log").unionByName(
        rejects(decode_products(raw_products), "product_key", "product_log")
    )


# ---------------------------------------------------------------- joins


def with_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose customerId is a current customer key, with that customer."""
    return orders.join(customers, orders["customer_id"] == customers["customer_key"]).drop(customers["customer_id"])


def enrich(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One nested enriched record per order whose both lookups succeed."""
    c = customers.select("customer_key", customer_struct().alias("customer"))
    p = products.select("product_key", product_struct().alias("product"))
    j = orders.join(c, orders["customer_id"] == c["customer_key"]).join(p, orders["product_id"] == p["product_key"])
    return j.select("order_key", order_struct().alias("order"), "customer", "product")


def orders_with_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    c = customers.select("customer_key", customer_struct().alias("customer"))
    j = orders.join(c, orders["customer_id"] == c["customer_key"])
    return j.select("order_key", order_struct().alias("order"), "customer")


def missing_lookups(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders enrichment drops, with the reason."""
    c = customers.select("customer_key", F.lit(True).alias("_has_c"))
    p = products.select("product_key", F.lit(True).alias("_has_p"))
    j = orders.join(c, orders["customer_id"] == c["customer_key"], "left").join(
        p, orders["product_id"] == p["product_key"], "left"
    )
    no_c = F.col("_has_c").isNull()
    no_p = F.col("_has_p").isNull()
    reason = F.concat_ws(",", F.when(no_c, F.lit("no_customer")), F.when(no_p, F.lit("no_product")))
    return j.where(no_c | no_p).select("partition", "offset", "order_key", "customer_id", "product_id", reason.alias("reason"))


def customer_order_totals(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Per matched customer: orders and summed order totals of enriched orders."""
    has_product = orders.join(products.select("product_key"), orders["product_id"] == F.col("product_key"), "left_semi")
    per_customer = has_product.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_total").cast(T.DecimalType(28, 2)).alias("total")
    )
    names = customers.select(F.col("customer_key").alias("customer_id"), "customer_name")
    return per_customer.join(names, "customer_id").select("customer_id", "customer_name", "orders", "total")


def product_daily_revenue(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Per product and order date: orders and revenue of enriched orders."""
    has_customer = orders.join(customers.select("customer_key"), orders["customer_id"] == F.col("customer_key"), "left_semi")
    per_day = has_customer.groupBy("product_id", "order_date").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_total").cast(T.DecimalType(28, 2)).alias("revenue")
    )
    names = products.select(F.col("product_key").alias("product_id"), "product_name")
    return per_day.join(names, "product_id").select("product_id", "order_date", "product_name", "orders", "revenue")


def enrich_as_of(orders: DataFrame, raw_customers: DataFrame, raw_products: DataFrame, bucket_seconds: int = 10) -> DataFrame:
    """Enrich each order with the customer and product versions current at its ts."""
    cust = distinct_records(customer_changes(raw_customers).where(F.col("customer_key").isNotNull()))
    prod = distinct_records(product_changes(raw_products).where(F.col("product_key").isNotNull()))
    return enrich_from_versions(orders, cust, prod, bucket_seconds)


def enrich_from_versions(orders: DataFrame, cust: DataFrame, prod: DataFrame, bucket_seconds: int = 10) -> DataFrame:
    """Enrich each order from decoded customer and product changes, as of its ts."""
    o = with_versions(orders, cust, prod, bucket_seconds)
    return o.select(
        "order_key",
        order_struct().alias("order"),
        F.struct(F.col("_c.customer_id").alias("customerId"), F.col("_c.customer_name").alias("customerName")).alias("customer"),
        F.struct(
            F.col("_p.product_id").alias("productId"),
            F.col("_p.product_name").alias("productName"),
            F.col("_p.product_price").alias("productPrice"),
        ).alias("product"),
    )


def with_versions(orders: DataFrame, cust: DataFrame, prod: DataFrame, bucket_seconds: int = 10) -> DataFrame:
    """Orders with the customer ``_c`` and product ``_p`` of their time; those without either are left out."""
    usable = orders.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    o = asof_lookup(usable, cust, "customer_id", "customer_key", ["customer_id", "customer_name"], F.col("is_delete"), "_c", bucket_seconds)
    o = o.where(F.col("_c").isNotNull())
    values = ["product_id", "product_name", "product_price"]
    o = asof_lookup(o, prod, "product_id", "product_key", values, F.col("is_delete"), "_p", bucket_seconds, asked=usable)
    return o.where(F.col("_p").isNotNull())


def outdated_orders(orders: DataFrame, raw_customers: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Orders whose customer or product differs now from the one of the order's time.

    Enriched orders are never revised, so these are the ones to write again.
    ``customer_change`` and ``product_change`` are same, changed or deleted.
    """
    cust = distinct_records(customer_changes(raw_customers).where(F.col("customer_key").isNotNull()))
    prod = distinct_records(product_changes(raw_products).where(F.col("product_key").isNotNull()))
    o = with_versions(orders, cust, prod)
    c = current_customers(raw_customers).select("customer_key", F.struct("customer_id", "customer_name").alias("_c_now"))
    p = current_products(raw_products).select("product_key", F.struct("product_id", "product_name", "product_price").alias("_p_now"))
    o = o.join(c, o["customer_id"] == c["customer_key"], "left").join(p, o["product_id"] == p["product_key"], "left")

    def change(then: str, now: str) -> Column:
        return F.when(F.col(now).isNull(), F.lit("deleted")).when(F.col(then) == F.col(now), F.lit("same")).otherwise(F.lit("changed"))

    changes = o.select(
        "partition", "offset", "order_key", change("_c", "_c_now").alias("customer_change"), change("_p", "_p_now").alias("product_change")
    )
    return changes.where("customer_change != 'same' OR product_change != 'same'")


def export_records(enriched: DataFrame) -> DataFrame:
    """Enriched orders as byte records: 8-byte key, JSON document value.

    Dates are written as ``[year, month, day]`` and null fields as JSON null.
    """
    o = F.col("order")
    date = F.when(
        o["orderDate"].isNotNull(),
        F.array(F.year(o["orderDate"]), F.month(o["orderDate"]), F.dayofmonth(o["orderDate"])),
    )
    order = F.struct(
        o["orderId"].alias("orderId"),
        date.alias("orderDate"),
        o["orderTotal"].alias("orderTotal"),
        o["productId"].alias("productId"),
        o["customerId"].alias("customerId"),
    )
    doc = F.to_json(F.struct("product", "customer", order.alias("order")), {"ignoreNullFields": "false"})
    return enriched.select(long_to_be_bytes(F.col("order_key")).alias("key"), utf8_bytes(doc).alias("value"))


def merge_customer_slice(spark: SparkSession, root: str, raw_slice: DataFrame, slice_tag: str) -> DataFrame:
    """Merge a slice of the customer changelog into the kept table at ``root``.

    Keys whose winning record in the slice is a value are upserted; keys
    whose winner is a delete are deleted.  The slice tag is recorded with
    the commit, so merging the same slice again changes nothing.
    """
    table, progress = f"{root}/customers", f"{root}/merged_offsets"
    if not kept.committed(spark, table, tag=slice_tag):
        batch = kept.last_batch(spark, table) + 1
        latest = latest_by_key(
            customer_changes(raw_slice), "customer_key", ["is_delete", "customer_id", "customer_name"], F.lit(False)
        )
        if not kept.commit(latest, table, batch, tag=slice_tag, deleted="is_delete"):
            raise RuntimeError(f"another writer committed batch {batch} of {table}")
    # Checked by itself: a crash may have come between the two commits.
    if not kept.committed(spark, progress, tag=slice_tag):
        offsets = raw_slice.groupBy("partition").agg(F.max("offset").alias("last_offset"))
        kept.commit(offsets, progress, kept.last_batch(spark, progress) + 1, tag=slice_tag)
    return kept.read_current(spark, table, CUSTOMERS_SCHEMA, ["customer_key"])


def merged_offsets(spark: SparkSession, root: str) -> DataFrame:
    """The last merged changelog offset per partition of a kept customer table."""
    schema = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("last_offset", T.LongType())])
    return kept.read_current(spark, f"{root}/merged_offsets", schema, ["partition"])


# ---------------------------------------------------------------- jobs


def _raw(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    return read_topic(spark, topic_path(folder, topic))


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        usable_orders(_raw(spark, folder, "order_events")),
        current_customers(_raw(spark, folder, "customer_log")),
        current_products(_raw(spark, folder, "product_log")),
    )


def write_order_rejects(spark: SparkSession, raw_orders: DataFrame, out: str) -> DataFrame:
    """Undecodable orders written to ``out``, their number logged; returns them read back."""
    rejects, seen = tap(order_rejects(raw_orders), "order_rejects")
    rejects.write.mode("errorifexists").parquet(out)
    log.warning("undecodable orders skipped: %s", seen.get["records"])
    return spark.read.parquet(out)


def run_enrich_orders(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Enriched orders written to ``out``, undecodable orders to their own table."""
    raw_orders = _raw(spark, folder, "order_events")
    write_order_rejects(spark, raw_orders, f"{out}/order_rejects")
    orders, customers, products = usable_orders(raw_orders), *_inputs(spark, folder)[1:]
    enrich(orders, customers, products).write.mode("errorifexists").parquet(f"{out}/enriched_orders")
    return spark.read.parquet(f"{out}/enriched_orders")


def enrich_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with their current customer and product, written to a folder."""
    return run_enrich_orders(spark, folder, job_folder(spark, "enrich_orders"))


def decode_order_events_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every decodable order as typed columns, both date forms accepted."""
    return decoded_orders(_raw(spark, folder, "order_events"))


def decode_customer_log_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every decodable customer changelog record, deletes included."""
    c = customer_changes(_raw(spark, folder, "customer_log"))
    return distinct_records(c.select("partition", "offset", "ts", "customer_key", "is_delete", "customer_id", "customer_name"))


def decode_product_log_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every decodable product changelog record, deletes included."""
    p = product_changes(_raw(spark, folder, "product_log"))
    return distinct_records(
        p.select("partition", "offset", "ts", "product_key", "is_delete", "product_id", "product_name", "product_price")
    )


def latest_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """The current customer table, keyed by the record key."""
    return current_customers(_raw(spark, folder, "customer_log"))


def latest_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """The current product catalog, keyed by the record key."""
    return current_products(_raw(spark, folder, "product_log"))


def orders_with_customer_job(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose customer is current, with that customer."""
    orders, customers, _ = _inputs(spark, folder)
    return orders_with_customer(orders, customers)


def orders_missing_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Decodable orders that enrichment drops, with the missing lookup."""
    return missing_lookups(*_inputs(spark, folder))


def order_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Undecodable orders, written to their own table."""
    out = job_folder(spark, "order_rejects")
    return write_order_rejects(spark, _raw(spark, folder, "order_events"), f"{out}/order_rejects")


def changelog_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Undecodable customer and product changelog records."""
    return changelog_rejects(_raw(spark, folder, "customer_log"), _raw(spark, folder, "product_log"))


def customer_order_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched orders and their summed totals per customer."""
    return customer_order_totals(*_inputs(spark, folder))


def product_daily_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched orders and revenue per product per order date."""
    return product_daily_revenue(*_inputs(spark, folder))


def enrich_orders_as_of_job(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with the customer and product versions current at their time."""
    orders = usable_orders(_raw(spark, folder, "order_events"))
    return enrich_as_of(orders, _raw(spark, folder, "customer_log"), _raw(spark, folder, "product_log"))


def outdated_enriched_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Orders enriched with a customer or product that has changed since."""
    orders = usable_orders(_raw(spark, folder, "order_events"))
    return outdated_orders(orders, _raw(spark, folder, "customer_log"), _raw(spark, folder, "product_log"))


def export_enriched_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched orders exported as a topic folder; returns the records read back."""
    out = job_folder(spark, "export_enriched_orders")
    write_topic(export_records(enrich(*_inputs(spark, folder))), out)
    return read_topic(spark, out).select("key", "value")


# ---------------------------------------------------------------- DuckDB statements
#
# DuckDB statements over the raw topic tables that state what the jobs above
# return; tests compare each job with its statement.

_SQL_BE_LONG = (
    "CAST(CASE WHEN ('0x' || hex({b}))::UBIGINT >= 9223372036854775808 "
    "THEN ('0x' || hex({b}))::UBIGINT::HUGEINT - 18446744073709551616 "
    "ELSE ('0x' || hex({b}))::UBIGINT::HUGEINT END AS BIGINT)"
)
_SQL_BLANKS = "chr(9) || chr(10) || chr(13) || ' '"
# JSON functions only see valid JSON: DuckDB may evaluate them before the
# validity test that would have filtered a row out.
_SQL_JSON = "CASE WHEN coalesce(json_valid(decode(value)), false) THEN decode(value) END"
_SQL_INT = "coalesce(json_type(j, '$.{f}'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')"
_SQL_NUM = "coalesce(json_type(j, '$.{f}'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')"
_SQL_TEXT = "coalesce(json_type(j, '$.{f}'), 'NULL') IN ('NULL', 'VARCHAR')"

_SQL_CHANGELOGS = f"""
WITH cl AS (
  SELECT DISTINCT partition, "offset", ts::TIMESTAMP AS ts, {_SQL_BE_LONG.format(b="key")} AS k, value,
         decode(value) AS txt, {_SQL_JSON} AS j
  FROM customer_log WHERE octet_length(key) = 8
), cd AS (
  SELECT *, value IS NULL OR trim(txt, {_SQL_BLANKS}) = 'null' AS is_delete,
         value IS NOT NULL AND trim(txt, {_SQL_BLANKS}) <> 'null' AND coalesce(json_valid(txt), false)
           AND json_type(j) = 'OBJECT' AND {_SQL_INT.format(f="customerId")}
           AND {_SQL_TEXT.format(f="customerName")} AS ok
  FROM cl
), customers AS (
  SELECT k AS customer_key, CAST(json_extract(j, '$.customerId') AS BIGINT) AS customer_id,
         json_extract_string(j, '$.customerName') AS customer_name
  FROM cd WHERE is_delete OR ok
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY "offset" DESC, partition DESC) = 1 AND NOT is_delete
), pl AS (
  SELECT DISTINCT partition, "offset", ts::TIMESTAMP AS ts, {_SQL_BE_LONG.format(b="key")} AS k, value,
         decode(value) AS txt, {_SQL_JSON} AS j
  FROM product_log WHERE octet_length(key) = 8
), pd AS (
  SELECT *, value IS NULL OR trim(txt, {_SQL_BLANKS}) = 'null' AS is_delete,
         value IS NOT NULL AND trim(txt, {_SQL_BLANKS}) <> 'null' AND coalesce(json_valid(txt), false)
           AND json_type(j) = 'OBJECT' AND {_SQL_INT.format(f="productId")}
           AND {_SQL_TEXT.format(f="productName")} AND {_SQL_NUM.format(f="productPrice")} AS ok
  FROM pl
), products AS (
  SELECT k AS product_key, CAST(json_extract(j, '$.productId') AS BIGINT) AS product_id,
         json_extract_string(j, '$.productName') AS product_name,
         CAST(json_extract_string(j, '$.productPrice') AS DECIMAL(18, 2)) AS product_price
  FROM pd WHERE is_delete OR ok
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY "offset" DESC, partition DESC) = 1 AND NOT is_delete
)
"""

_SQL_ORDERS = _SQL_CHANGELOGS + f"""
, ol AS (
  SELECT DISTINCT partition, "offset", ts::TIMESTAMP AS ts, key, value, decode(value) AS txt, {_SQL_JSON} AS j FROM order_events
), oc AS (
  SELECT *, coalesce(json_type(j, '$.orderDate'), 'NULL') AS dt FROM ol
  WHERE value IS NOT NULL AND trim(txt, {_SQL_BLANKS}) <> 'null' AND coalesce(json_valid(txt), false)
    AND json_type(j) = 'OBJECT'
), od AS (
  SELECT *,
    CASE WHEN dt = 'VARCHAR' THEN TRY_CAST(json_extract_string(j, '$.orderDate') AS DATE)
         WHEN dt = 'ARRAY' AND json_array_length(j, '$.orderDate') = 3
              AND json_type(j, '$.orderDate[0]') = 'UBIGINT' AND json_type(j, '$.orderDate[1]') = 'UBIGINT'
              AND json_type(j, '$.orderDate[2]') = 'UBIGINT'
         THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(json_extract(j, '$.orderDate[0]') AS INTEGER),
                              CAST(json_extract(j, '$.orderDate[1]') AS INTEGER),
                              CAST(json_extract(j, '$.orderDate[2]') AS INTEGER)) AS DATE) END AS order_date
  FROM oc
  WHERE {_SQL_INT.format(f="orderId")} AND {_SQL_INT.format(f="productId")} AND {_SQL_INT.format(f="customerId")}
    AND {_SQL_NUM.format(f="orderTotal")} AND dt IN ('NULL', 'VARCHAR', 'ARRAY')
), orders AS (
  SELECT partition, "offset", ts,
         CASE WHEN octet_length(key) = 8 THEN {_SQL_BE_LONG.format(b="key")} END AS order_key,
         CAST(json_extract(j, '$.orderId') AS BIGINT) AS order_id, order_date,
         CAST(json_extract_string(j, '$.orderTotal') AS DECIMAL(18, 2)) AS order_total,
         CAST(json_extract(j, '$.productId') AS BIGINT) AS product_id,
         CAST(json_extract(j, '$.customerId') AS BIGINT) AS customer_id
  FROM od WHERE dt = 'NULL' OR order_date IS NOT NULL
), keyed AS (SELECT * FROM orders WHERE order_key IS NOT NULL)
"""

DECODE_ORDER_EVENTS_SQL = _SQL_ORDERS + """
SELECT * FROM orders
"""

LATEST_CUSTOMERS_SQL = _SQL_CHANGELOGS + """
SELECT * FROM customers
"""

LATEST_PRODUCTS_SQL = _SQL_CHANGELOGS + """
SELECT * FROM products
"""

ORDERS_MISSING_LOOKUP_SQL = _SQL_ORDERS + """
SELECT o.partition, o."offset", o.order_key, o.customer_id, o.product_id,
       concat_ws(',', CASE WHEN c.customer_key IS NULL THEN 'no_customer' END,
                      CASE WHEN p.product_key IS NULL THEN 'no_product' END) AS reason
FROM keyed o
LEFT JOIN customers c ON o.customer_id = c.customer_key
LEFT JOIN products p ON o.product_id = p.product_key
WHERE c.customer_key IS NULL OR p.product_key IS NULL
"""

CUSTOMER_ORDER_TOTALS_SQL = _SQL_ORDERS + """
SELECT o.customer_id, c.customer_name, count(*) AS orders, CAST(sum(o.order_total) AS DECIMAL(28, 2)) AS total
FROM keyed o JOIN customers c ON o.customer_id = c.customer_key JOIN products p ON o.product_id = p.product_key
GROUP BY o.customer_id, c.customer_name
"""

PRODUCT_DAILY_REVENUE_SQL = _SQL_ORDERS + """
SELECT o.product_id, o.order_date, p.product_name, count(*) AS orders,
       CAST(sum(o.order_total) AS DECIMAL(28, 2)) AS revenue
FROM keyed o JOIN customers c ON o.customer_id = c.customer_key JOIN products p ON o.product_id = p.product_key
GROUP BY o.product_id, o.order_date, p.product_name
"""

_SQL_CUSTOMER_RECORDS = f"""
WITH cl AS (
  SELECT DISTINCT partition, "offset", ts::TIMESTAMP AS ts, key, value, decode(value) AS txt, {_SQL_JSON} AS j FROM customer_log
), cd AS (
  SELECT *, CASE WHEN octet_length(key) = 8 THEN {_SQL_BE_LONG.format(b="key")} END AS k,
         value IS NULL OR trim(txt, {_SQL_BLANKS}) = 'null' AS is_delete,
         value IS NOT NULL AND trim(txt, {_SQL_BLANKS}) <> 'null' AND coalesce(json_valid(txt), false)
           AND json_type(j) = 'OBJECT' AND {_SQL_INT.format(f="customerId")}
           AND {_SQL_TEXT.format(f="customerName")} AS ok
  FROM cl
)
"""

_SQL_PRODUCT_RECORDS = f"""
WITH pl AS (
  SELECT DISTINCT partition, "offset", ts::TIMESTAMP AS ts, key, value, decode(value) AS txt, {_SQL_JSON} AS j FROM product_log
), pd AS (
  SELECT *, CASE WHEN octet_length(key) = 8 THEN {_SQL_BE_LONG.format(b="key")} END AS k,
         value IS NULL OR trim(txt, {_SQL_BLANKS}) = 'null' AS is_delete,
         value IS NOT NULL AND trim(txt, {_SQL_BLANKS}) <> 'null' AND coalesce(json_valid(txt), false)
           AND json_type(j) = 'OBJECT' AND {_SQL_INT.format(f="productId")}
           AND {_SQL_TEXT.format(f="productName")} AND {_SQL_NUM.format(f="productPrice")} AS ok
  FROM pl
)
"""

DECODE_CUSTOMER_LOG_SQL = _SQL_CUSTOMER_RECORDS + """
SELECT partition, "offset", ts, k AS customer_key, is_delete,
       CASE WHEN ok THEN CAST(json_extract(j, '$.customerId') AS BIGINT) END AS customer_id,
       CASE WHEN ok THEN json_extract_string(j, '$.customerName') END AS customer_name
FROM cd WHERE is_delete OR ok
"""

DECODE_PRODUCT_LOG_SQL = _SQL_PRODUCT_RECORDS + """
SELECT partition, "offset", ts, k AS product_key, is_delete,
       CASE WHEN ok THEN CAST(json_extract(j, '$.productId') AS BIGINT) END AS product_id,
       CASE WHEN ok THEN json_extract_string(j, '$.productName') END AS product_name,
       CASE WHEN ok THEN CAST(json_extract_string(j, '$.productPrice') AS DECIMAL(18, 2)) END AS product_price
FROM pd WHERE is_delete OR ok
"""

CHANGELOG_REJECTS_SQL = (
    _SQL_CUSTOMER_RECORDS
    + """, c AS (SELECT 'customer_log' AS source, partition, "offset", ts, k AS key, value FROM cd
             WHERE NOT is_delete AND NOT ok)
"""
    + _SQL_PRODUCT_RECORDS.replace("WITH pl AS", ", pl AS")
    + """
SELECT * FROM c
UNION ALL
SELECT 'product_log', partition, "offset", ts, k, value FROM pd WHERE NOT is_delete AND NOT ok
"""
)

ORDER_REJECTS_SQL = _SQL_ORDERS + f"""
SELECT partition, "offset", ts, key, value FROM ol
WHERE value IS NOT NULL AND trim(txt, {_SQL_BLANKS}) <> 'null'
  AND (partition, "offset") NOT IN (SELECT (partition, "offset") FROM orders)
"""

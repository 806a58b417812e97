"""Decoders from the record envelope to typed rows, one per topic kind.

Each decoder keeps the record identity (partition, offset, ts) and adds a
``status`` column, so one pass over the data yields both the usable rows and
the rejects with their reason.  Nothing is dropped here; callers filter on
``status``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow.functions.codecs import (
    be_bytes_to_long,
    is_json_null,
    json_number,
    parse_json_object,
    parsed_field,
    parsed_ok,
    utf8_text,
)

# Status values.
OK = "ok"
NULL_VALUE = "null_value"  # value bytes are null
TOMBSTONE = "tombstone"  # value is the JSON text null
MALFORMED = "malformed"  # not one JSON object of the declared field types
MISSING_PRICE = "missing_price"  # a tick object without a usable price
BAD_LENGTH = "bad_length"  # a bare long that is not 8 bytes

TICK_FIELDS = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("price", T.DecimalType(18, 3))]
)
ORDER_FIELDS = T.StructType(
    [
        T.StructField("orderId", T.LongType()),
        T.StructField("orderDate", T.StringType()),
        T.StructField("orderTotal", T.DecimalType(18, 2)),
        T.StructField("productId", T.LongType()),
        T.StructField("customerId", T.LongType()),
    ]
)
CUSTOMER_FIELDS = T.StructType(
    [T.StructField("customerId", T.LongType()), T.StructField("customerName", T.StringType())]
)
PRODUCT_FIELDS = T.StructType(
    [
        T.StructField("productId", T.LongType()),
        T.StructField("productName", T.StringType()),
        T.StructField("productPrice", T.DecimalType(18, 2)),
    ]
)

ENRICHED_ORDER_FIELDS = T.StructType(
    [T.StructField("product", PRODUCT_FIELDS), T.StructField("customer", CUSTOMER_FIELDS), T.StructField("order", ORDER_FIELDS)]
)
WORD_COUNT_FIELDS = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("start", T.LongType()),
        T.StructField("end", T.LongType()),
    ]
)

ORDER_STRUCT = "struct<orderId:bigint,orderDate:date,orderTotal:decimal(18,2),productId:bigint,customerId:bigint>"
CUSTOMER_STRUCT = "struct<customerId:bigint,customerName:string>"
PRODUCT_STRUCT = "struct<productId:bigint,productName:string,productPrice:decimal(18,2)>"

_DATE_ARRAY = r"^\[\s*(\d{1,4})\s*,\s*(\d{1,2})\s*,\s*(\d{1,2})\s*\]$"


def _parsed(raw: DataFrame, schema: T.StructType, also: dict[str, Column] | None = None) -> DataFrame:
    # The parse is produced by a one-row generator, so filters on its result
    # stay above it instead of being pushed down with the parse inlined into
    # them: each payload is parsed once.
    parsed = parse_json_object(utf8_text(F.col("value")), schema, also)
    return raw.select("*", F.explode(F.array(parsed)).alias("_j"))


def _json_status(value: Column, ok: Column) -> Column:
    text = utf8_text(value)
    return (
        F.when(value.isNull(), F.lit(NULL_VALUE))
        .when(is_json_null(text), F.lit(TOMBSTONE))
        .when(~ok, F.lit(MALFORMED))
        .otherwise(F.lit(OK))
    )


def decode_ticks(raw: DataFrame) -> DataFrame:
    """Ticks: key text, payload ``{"symbol", "price"}``.

    Columns: partition, offset, ts, key (text), key_bytes, value, symbol,
    price decimal(18,3), status.  A price may be a JSON number or a quoted
    decimal; ``"n/a"`` makes the payload malformed; a null or absent price
    gives status ``missing_price``.
    """
    # A quoted price must be a plain decimal: no exponent, no grouping.
    quoted = F.get_json_object(utf8_text(F.col("value")), "$.price").rlike(r"^-?[0-9]+(\.[0-9]+)?$")
    p = _parsed(raw, TICK_FIELDS, {"price": quoted})
    j = F.col("_j")
    status = _json_status(F.col("value"), parsed_ok(j))
    price = parsed_field(j, "price")
    return p.select(
        "partition",
        "offset",
        "ts",
        utf8_text("key").alias("key"),
        F.col("key").alias("key_bytes"),
        "value",
        parsed_field(j, "symbol").alias("symbol"),
        price.alias("price"),
        F.when((status == OK) & price.isNull(), F.lit(MISSING_PRICE)).otherwise(status).alias("status"),
    )


def decode_clicks(raw: DataFrame) -> DataFrame:
    """Clicks: key is the UTF-8 user id, value a bare 8-byte big-endian long.

    Columns: partition, offset, ts, user_id, clicks, value_length, status.
    """
    return raw.select(
        "partition",
        "offset",
        "ts",
        utf8_text("key").alias("user_id"),
        be_bytes_to_long("value").alias("clicks"),
        F.octet_length("value").alias("value_length"),
        F.when(F.col("value").isNull(), F.lit(NULL_VALUE))
        .when(F.octet_length("value") != 8, F.lit(BAD_LENGTH))
        .otherwise(F.lit(OK))
        .alias("status"),
    )


def decode_regions(raw: DataFrame) -> DataFrame:
    """User-region changelog: key and value are bare UTF-8 strings.

    Columns: partition, offset, ts, user_id, region (null for a tombstone).
    """
    return raw.select(
        "partition", "offset", "ts", utf8_text("key").alias("user_id"), utf8_text("value").alias("region")
    )


def _order_date(text: Column) -> Column:
    y = F.regexp_extract(text, _DATE_ARRAY, 1)
    m = F.regexp_extract(text, _DATE_ARRAY, 2)
    d = F.regexp_extract(text, _DATE_ARRAY, 3)
    from_array = F.when(y != "", F.try_to_date(F.concat_ws("-", y, m, d), "y-M-d"))
    return F.when(text.startswith("["), from_array).otherwise(F.try_to_date(text, "yyyy-MM-dd"))


def decode_orders(raw: DataFrame) -> DataFrame:
    """Orders: key an 8-byte long, payload a JSON order.

    ``orderDate`` may be ``[y, m, d]`` or ``"yyyy-mm-dd"``; a date in neither
    form makes the payload malformed.  Columns: partition, offset, ts,
    order_key, key_bytes, value, order_id, order_date, order_total,
    product_id, customer_id, status.
    """
    p = _parsed(raw, ORDER_FIELDS, {"orderDate": F.lit(True)})
    j = F.col("_j")
    raw_date = parsed_field(j, "orderDate")
    p = p.withColumn("_date", _order_date(raw_date))
    date = F.col("_date")
    ok = parsed_ok(j) & (raw_date.isNull() | date.isNotNull())
    return p.select(
        "partition",
        "offset",
        "ts",
        be_bytes_to_long("key").alias("order_key"),
        F.col("key").alias("key_bytes"),
        "value",
        parsed_field(j, "orderId").alias("order_id"),
        date.alias("order_date"),
        parsed_field(j, "orderTotal").alias("order_total"),
        parsed_field(j, "productId").alias("product_id"),
        parsed_field(j, "customerId").alias("customer_id"),
        _json_status(F.col("value"), ok).alias("status"),
    )


def decode_customers(raw: DataFrame) -> DataFrame:
    """Customer changelog: key an 8-byte long, payload a JSON customer.

    Columns: partition, offset, ts, customer_key, value, is_delete,
    customer_id, customer_name, status (``ok``, ``null_value``,
    ``tombstone`` or ``malformed``).
    """
    p = _parsed(raw, CUSTOMER_FIELDS)
    j = F.col("_j")
    status = _json_status(F.col("value"), parsed_ok(j))
    live = status == OK
    return p.select(
        "partition",
        "offset",
        "ts",
        be_bytes_to_long("key").alias("customer_key"),
        "value",
        status.isin(NULL_VALUE, TOMBSTONE).alias("is_delete"),
        F.when(live, parsed_field(j, "customerId")).alias("customer_id"),
        F.when(live, parsed_field(j, "customerName")).alias("customer_name"),
        status.alias("status"),
    )


def decode_products(raw: DataFrame) -> DataFrame:
    """Product changelog: key an 8-byte long, payload a JSON product.

    Columns: partition, offset, ts, product_key, value, is_delete,
    product_id, product_name, product_price, status.
    """
    p = _parsed(raw, PRODUCT_FIELDS)
    j = F.col("_j")
    status = _json_status(F.col("value"), parsed_ok(j))
    live = status == OK
    return p.select(
        "partition",
        "offset",
        "ts",
        be_bytes_to_long("key").alias("product_key"),
        "value",
        status.isin(NULL_VALUE, TOMBSTONE).alias("is_delete"),
        F.when(live, parsed_field(j, "productId")).alias("product_id"),
        F.when(live, parsed_field(j, "productName")).alias("product_name"),
        F.when(live, parsed_field(j, "productPrice")).alias("product_price"),
        status.alias("status"),
    )


def decode_stock_totals(records: DataFrame) -> DataFrame:
    """Published stock totals: key text, value a bare JSON number.

    Columns: key_bytes, value, key (text), total decimal(28,3), status.  A total
    that would have to be rounded is malformed.
    """
    total = json_number(utf8_text("value"), 28, 3)
    return records.select(
        F.col("key").alias("key_bytes"),
        "value",
        utf8_text("key").alias("key"),
        total.alias("total"),
        F.when(total.isNull(), F.lit(MALFORMED)).otherwise(F.lit(OK)).alias("status"),
    )


def decode_word_counts(records: DataFrame) -> DataFrame:
    """Published word counts: a JSON object with word, count, start and end.

    Columns: key_bytes, value, word, count int, start, end (timestamps), status.
    All four fields must be there; the record's key isn't read.
    """
    p = _parsed(records, WORD_COUNT_FIELDS)
    j = F.col("_j")
    word, count, start, end = (parsed_field(j, f.name) for f in WORD_COUNT_FIELDS.fields)
    # Epoch milliseconds whose microseconds fit a long.
    most = (2**63 - 1) // 1000
    ok = parsed_ok(j) & word.isNotNull() & count.between(-(2**31), 2**31 - 1) & start.between(-most, most) & end.between(-most, most)
    ok = F.coalesce(ok, F.lit(False))
    return p.select(
        F.col("key").alias("key_bytes"),
        "value",
        F.when(ok, word).alias("word"),
        F.when(ok, count).cast("int").alias("count"),
        F.when(ok, F.timestamp_millis(start)).alias("start"),
        F.when(ok, F.timestamp_millis(end)).alias("end"),
        F.when(ok, F.lit(OK)).otherwise(F.lit(MALFORMED)).alias("status"),
    )


def decode_enriched_orders(records: DataFrame) -> DataFrame:
    """Published enriched orders: 8-byte key, JSON with product, customer and order.

    Columns: key_bytes, value, order_key, order, customer, product, status.  The
    three nested records must be there; their fields may be null or absent.
    """
    p = _parsed(records, ENRICHED_ORDER_FIELDS, {"orderDate": F.lit(True)})
    j = F.col("_j")
    raw_date = parsed_field(j, "order")["orderDate"]
    p = p.withColumn("_date", _order_date(raw_date))
    key, date = be_bytes_to_long("key"), F.col("_date")
    ok = parsed_ok(j) & key.isNotNull() & (raw_date.isNull() | date.isNotNull())
    return p.select(
        F.col("key").alias("key_bytes"),
        "value",
        key.alias("order_key"),
        parsed_field(j, "order").withField("orderDate", date).alias("order"),
        parsed_field(j, "customer").alias("customer"),
        parsed_field(j, "product").alias("product"),
        F.when(ok, F.lit(OK)).otherwise(F.lit(MALFORMED)).alias("status"),
    )


def order_struct(prefix: str = "") -> Column:
    """The decoded order payload as the nested ``order`` record."""
    return F.struct(
        F.col(f"{prefix}order_id").alias("orderId"),
        F.col(f"{prefix}order_date").alias("orderDate"),
        F.col(f"{prefix}order_total").alias("orderTotal"),
        F.col(f"{prefix}product_id").alias("productId"),
        F.col(f"{prefix}customer_id").alias("customerId"),
    )


def customer_struct() -> Column:
    """The decoded customer payload as the nested ``customer`` record."""
    return F.struct(F.col("customer_id").alias("customerId"), F.col("customer_name").alias("customerName"))


def product_struct() -> Column:
    """The decoded product payload as the nested ``product`` record."""
    return F.struct(
        F.col("product_id").alias("productId"),
        F.col("product_name").alias("productName"),
        F.col("product_price").alias("productPrice"),
    )

"""Stock totals: exact running price totals per record key.

Ticks are keyed by a symbol text; the payload's own symbol is ignored, and
the key is used exactly as given (case and spaces matter).  Records with a
null key, a null value or the JSON text null are skipped; any other record
without a usable price is a reject.  Prices are exact decimals with at most
three places, summed without rounding.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow.functions.codecs import decimal_text, utf8_bytes, utf8_text
from keyedflow.functions.windows import window_end, window_start
from keyedflow.operators.decode import MALFORMED, MISSING_PRICE, OK, decode_ticks
from keyedflow.operators.running import running_sum
from keyedflow.operators.tap import count_by, tap
from keyedflow.session import job_folder
from keyedflow.sources import kept
from keyedflow.sources.topics import distinct_records, read_topic, topic_path, write_topic

TOTAL = T.DecimalType(28, 3)
TOTALS_SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("total", TOTAL)])

log = logging.getLogger(__name__)

# Kept totals are snapshotted every so many merged slices.
COMPACT_EVERY = 20

# Number of decimals a price is written with, as a number or a quoted text.
_PRICE_DECIMALS = r'"price"\s*:\s*"?\s*-?[0-9]*(?:\.([0-9]*))?'


def price_decimals(value_text: Column) -> Column:
    """How many decimals the payload's price is written with."""
    written = F.length(F.regexp_extract(value_text, _PRICE_DECIMALS, 1))
    # A nested object may hold a price of its own; then the price itself tells.
    price = F.get_json_object(value_text, "$.price")
    nested = F.length(value_text) - F.length(F.translate(value_text, "{", "")) > 1
    return F.when(nested, F.length(F.regexp_extract(price, r"\.([0-9]*)$", 1))).otherwise(written)


def usable_ticks(raw: DataFrame, with_decimals: bool = False) -> DataFrame:
    """Distinct ticks that are summed: partition, offset, ts, key, price."""
    t = decode_ticks(raw).where((F.col("status") == OK) & F.col("key").isNotNull())
    cols = ["partition", "offset", "ts", "key", "price"]
    if with_decimals:
        t = t.withColumn("decimals", price_decimals(utf8_text("value")))
        cols.append("decimals")
    return distinct_records(t.select(*cols))


def tick_rejects(raw: DataFrame) -> DataFrame:
    """Ticks with a value that cannot be summed, with the reason."""
    t = decode_ticks(raw).where(F.col("status").isin(MALFORMED, MISSING_PRICE))
    return distinct_records(
        t.select("partition", "offset", "ts", F.col("key_bytes").alias("key"), "value", F.col("status").alias("reason"))
    )


def decoded_ticks(raw: DataFrame) -> DataFrame:
    """Every decodable tick: partition, offset, ts, key, symbol, price."""
    t = decode_ticks(raw).where(F.col("status").isin(OK, MISSING_PRICE))
    return distinct_records(t.select("partition", "offset", "ts", "key", "symbol", "price"))


def totals(ticks: DataFrame) -> DataFrame:
    """key, total: the exact sum of each key's prices."""
    return ticks.groupBy("key").agg(F.sum("price").cast(TOTAL).alias("total"))


def running_totals(ticks: DataFrame, bucket_seconds: int = 10) -> DataFrame:
    """After each tick, its key's total so far in (ts, partition, offset) order."""
    r = running_sum(ticks, "key", "price", "running", bucket_seconds=bucket_seconds)
    return r.select("key", "partition", "offset", F.col("running").cast(TOTAL).alias("total"))


def window_totals(ticks: DataFrame, size_seconds: int = 5) -> DataFrame:
    """Tick count and exact total per key per tumbling window."""
    return (
        ticks.groupBy("key", window_start(F.col("ts"), size_seconds).alias("start"), window_end(F.col("ts"), size_seconds).alias("end"))
        .agg(F.count(F.lit(1)).alias("ticks"), F.sum("price").cast(TOTAL).alias("total"))
    )


def price_candles(ticks: DataFrame, size_seconds: int = 3600) -> DataFrame:
    """First, highest, lowest and last price per key per tumbling window.

    First and last go by ts, then partition, then offset.  Late ticks count in
    the window of their ts.
    """
    order = F.struct("ts", "partition", "offset")
    return ticks.groupBy(
        "key", window_start(F.col("ts"), size_seconds).alias("start"), window_end(F.col("ts"), size_seconds).alias("end")
    ).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.count(F.lit(1)).alias("ticks"),
    )


def price_quantiles(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per key: n, and approximate p50, p95, p99 drawn from the key's prices."""
    q = F.percentile_approx("price", [0.5, 0.95, 0.99], accuracy)
    a = ticks.groupBy("key").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    dec = T.DecimalType(18, 3)
    return a.select("key", "n", *[F.col("q")[i].cast(dec).alias(n) for i, n in enumerate(["p50", "p95", "p99"])])


def lookup(totals_table: DataFrame, keys: DataFrame) -> DataFrame:
    """Totals of the requested keys (column ``key``); absent keys get null."""
    return keys.select("key").distinct().join(totals_table, "key", "left").select("key", "total")


def report_lines(ticks_with_decimals: DataFrame, requested: DataFrame | None = None) -> DataFrame:
    """Lines ``key : total`` as the service renders them.

    A total has as many decimals as the most precise summed price of its
    key, and at least two; a requested key without a total reads
    ``key : null``.
    """
    t = ticks_with_decimals.groupBy("key").agg(
        F.sum("price").cast(TOTAL).alias("total"), F.max("decimals").alias("decimals")
    )
    text = decimal_text("total")
    rendered = F.when(F.col("decimals") >= 3, text).otherwise(F.expr("substring(cast(total as string), 1, length(cast(total as string)) - 1)"))
    if requested is not None:
        t = t.join(requested.select("key").distinct(), "key", "full")
    line = F.concat(F.col("key"), F.lit(" : "), F.coalesce(rendered, F.lit("null")))
    return t.select(line.alias("line")).distinct()


def write_report(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Write report lines as a text output; returns the lines read back."""
    lines.write.mode("errorifexists").text(f"{out}/report")
    return spark.read.schema("line string").text(f"{out}/report")


def export_records(totals_table: DataFrame) -> DataFrame:
    """Totals as key/value bytes: UTF-8 key, UTF-8 JSON number value."""
    return totals_table.select(utf8_bytes(F.col("key")).alias("key"), utf8_bytes(decimal_text("total")).alias("value"))


def merge_slice(spark: SparkSession, root: str, slice_ticks: DataFrame, slice_tag: str) -> DataFrame:
    """Fold a slice of ticks into the kept totals table at ``root``.

    Only keys present in the slice are rewritten; the slice's tag is
    recorded with the commit, so applying the same slice again changes
    nothing.  Returns the current table.
    """
    if not kept.committed(spark, root, tag=slice_tag):
        delta = totals(slice_ticks)
        current = kept.read_current(spark, root, TOTALS_SCHEMA, ["key"])
        changed = delta.alias("d").join(current.alias("c"), "key", "left").select(
            "key", (F.col("d.total") + F.coalesce(F.col("c.total"), F.lit(0))).cast(TOTAL).alias("total")
        )
        batch = kept.last_batch(spark, root) + 1
        if not kept.commit(changed, root, batch, tag=slice_tag):
            raise RuntimeError(f"another writer committed batch {batch} of {root}")
        if batch % COMPACT_EVERY == COMPACT_EVERY - 1:
            kept.compact(spark, root, TOTALS_SCHEMA, ["key"], batch)
    return kept.read_current(spark, root, TOTALS_SCHEMA, ["key"])


# ---------------------------------------------------------------- jobs


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_topic(spark, topic_path(folder, "tick_events"))


def run_stock_totals(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Totals kept as a result table in ``out``, rejects in their own table."""
    raw = _raw(spark, folder)
    rejects, seen = tap(tick_rejects(raw), "tick_rejects", *count_by("reason", [MALFORMED, MISSING_PRICE]))
    rejects.write.mode("errorifexists").parquet(f"{out}/tick_rejects")
    log.warning("tick rejects: %s", seen.get)
    kept.commit(totals(usable_ticks(raw)), f"{out}/stock_totals", kept.FIRST, kind=kept.SNAPSHOT, tag="full")
    return kept.read_current(spark, f"{out}/stock_totals", TOTALS_SCHEMA, ["key"])


def stock_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact price totals per key, kept as a result table with rejects."""
    return run_stock_totals(spark, folder, job_folder(spark, "stock_totals"))


def stock_totals_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every key with its current total, read back from the kept table."""
    out = job_folder(spark, "stock_totals_scan")
    run_stock_totals(spark, folder, out)
    return kept.read_current(spark, f"{out}/stock_totals", TOTALS_SCHEMA, ["key"])


def decode_tick_events_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every decodable tick as typed columns."""
    return decoded_ticks(_raw(spark, folder))


def tick_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected ticks written to their own table, counted per reason in the log."""
    out = job_folder(spark, "tick_rejects")
    rejects, seen = tap(tick_rejects(_raw(spark, folder)), "tick_rejects", *count_by("reason", [MALFORMED, MISSING_PRICE]))
    rejects.write.mode("errorifexists").parquet(f"{out}/tick_rejects")
    log.warning("tick rejects: %s", seen.get)
    return spark.read.parquet(f"{out}/tick_rejects")


def running_stock_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """After each summed tick, its key's new total."""
    return running_totals(usable_ticks(_raw(spark, folder)))


def tick_window_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tick count and price total per key per 5-second window."""
    return window_totals(usable_ticks(_raw(spark, folder)))


def price_candles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly opening, highest, lowest and closing price per key."""
    return price_candles(usable_ticks(_raw(spark, folder)))


def approx_price_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: approximate p50, p95 and p99 prices."""
    return price_quantiles(usable_ticks(_raw(spark, folder)))


def export_stock_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Totals exported as a topic folder; returns the records read back."""
    out = job_folder(spark, "export_stock_totals")
    write_topic(export_records(totals(usable_ticks(_raw(spark, folder)))), out)
    return read_topic(spark, out).select("key", "value")


# ---------------------------------------------------------------- DuckDB statements
#
# DuckDB statements over the raw topic tables that state what the jobs above
# return; tests compare each job with its statement.

_SQL_TICKS = r"""
WITH t AS (
  SELECT DISTINCT partition, "offset", ts::TIMESTAMP AS ts, key, value, decode(key) AS k, decode(value) AS txt
  FROM tick_events
), c AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN trim(txt, chr(9) || chr(10) || chr(13) || ' ') = 'null' THEN 'tombstone'
         WHEN NOT coalesce(json_valid(txt), false) THEN 'malformed'
         WHEN json_type(txt) <> 'OBJECT' THEN 'malformed'
         WHEN coalesce(json_type(txt, '$.price'), 'NULL') = 'NULL' THEN 'missing_price'
         WHEN json_type(txt, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'ok'
         WHEN json_type(txt, '$.price') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(txt, '$.price'), '-?[0-9]+(\.[0-9]+)?') THEN 'ok'
         ELSE 'malformed' END AS status
  FROM t
), d AS (
  SELECT *, CASE WHEN status = 'ok' THEN CAST(json_extract_string(txt, '$.price') AS DECIMAL(18, 3)) END AS price,
         CASE WHEN status IN ('ok', 'missing_price') THEN json_extract_string(txt, '$.symbol') END AS symbol
  FROM c
), usable AS (
  SELECT partition, "offset", ts, k AS key, price FROM d WHERE status = 'ok' AND k IS NOT NULL
)
"""

STOCK_TOTALS_SQL = _SQL_TICKS + """
SELECT key, CAST(sum(price) AS DECIMAL(28, 3)) AS total FROM usable GROUP BY key
"""

DECODE_TICK_EVENTS_SQL = _SQL_TICKS + """
SELECT partition, "offset", ts, k AS key, symbol, price FROM d WHERE status IN ('ok', 'missing_price')
"""

TICK_REJECTS_SQL = _SQL_TICKS + """
SELECT partition, "offset", ts, key, value, status AS reason FROM d WHERE status IN ('malformed', 'missing_price')
"""

RUNNING_STOCK_TOTALS_SQL = _SQL_TICKS + """
SELECT key, partition, "offset",
       CAST(sum(price) OVER (PARTITION BY key ORDER BY ts, partition, "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28, 3)) AS total
FROM usable
"""

TICK_WINDOW_TOTALS_SQL = _SQL_TICKS + """
SELECT key, make_timestamp(epoch_us(ts) - epoch_us(ts) % 5000000) AS start,
       make_timestamp(epoch_us(ts) - epoch_us(ts) % 5000000 + 5000000) AS "end",
       count(*) AS ticks, CAST(sum(price) AS DECIMAL(28, 3)) AS total
FROM usable GROUP BY ALL
"""

PRICE_CANDLES_SQL = _SQL_TICKS + """
SELECT key, make_timestamp(epoch_us(ts) - epoch_us(ts) % 3600000000) AS start,
       make_timestamp(epoch_us(ts) - epoch_us(ts) % 3600000000 + 3600000000) AS "end",
       first(price ORDER BY ts, partition, "offset") AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, partition, "offset") AS close, count(*) AS ticks
FROM usable GROUP BY ALL
"""

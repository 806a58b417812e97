"""Word counts over text lines, per 5-second event-time window.

Lines are tokenized by :func:`keyedflow.functions.tokenize`.  A record is
too late when the stream time of its partition (the largest ts among it and
all lower-offset records) has reached its window's end plus the grace; the
default grace, 24 hours less the window size, drops a record once stream
time reaches its window start plus 24 hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow.functions.codecs import utf8_bytes, utf8_text
from keyedflow.functions.tokens import tokenize
from keyedflow.functions.windows import window_end, window_start
from keyedflow.operators.lateness import DAY_SECONDS, is_too_late, with_stream_time
from keyedflow.session import job_folder
from keyedflow.sources.topics import distinct_records, read_topic, topic_path, write_topic

WINDOW_SECONDS = 5
DEFAULT_GRACE = DAY_SECONDS - WINDOW_SECONDS

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("start", T.TimestampType()),
        T.StructField("end", T.TimestampType()),
        T.StructField("count", T.IntegerType()),
    ]
)


def text_records(raw: DataFrame) -> DataFrame:
    """Distinct text records: partition, offset, ts, line (text or null)."""
    return distinct_records(raw.select("partition", "offset", "ts", utf8_text("value").alias("line")))


def tokens(records: DataFrame) -> DataFrame:
    """One row per token: the record's columns plus position and word."""
    cols = [c for c in records.columns if c != "line"]
    return records.select(*cols, F.posexplode(tokenize(F.col("line"))).alias("position", "word"))


def with_lateness(records: DataFrame, grace_seconds: int = DEFAULT_GRACE, size_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Records plus window start/end, stream_time and a ``late`` flag."""
    s = with_stream_time(records)
    s = s.withColumn("start", window_start(F.col("ts"), size_seconds)).withColumn(
        "end", window_end(F.col("ts"), size_seconds)
    )
    return s.withColumn("late", is_too_late(F.col("stream_time"), F.col("end"), grace_seconds))


def window_counts(on_time_tokens: DataFrame) -> DataFrame:
    """word, count, start, end from tokens that carry their window."""
    return (
        on_time_tokens.groupBy("word", "start", "end")
        .agg(F.count(F.lit(1)).cast("int").alias("count"))
        .select("word", "count", "start", "end")
    )


def windowed_counts(raw: DataFrame, grace_seconds: int = DEFAULT_GRACE) -> DataFrame:
    """Case-insensitive word counts per window, late records dropped."""
    on_time = with_lateness(text_records(raw), grace_seconds).where(~F.col("late"))
    return window_counts(tokens(on_time.select("start", "end", "line", "partition", "offset")))


def late_records(raw: DataFrame, grace_seconds: int = DEFAULT_GRACE) -> DataFrame:
    """Records the windowed count drops, with their window start and stream time."""
    s = with_lateness(text_records(raw), grace_seconds).where(F.col("late"))
    return s.select("partition", "offset", "ts", F.col("start").alias("window_start"), "stream_time")


def totals(toks: DataFrame) -> DataFrame:
    """word, count (occurrences) and lines (distinct records holding it)."""
    per_line = toks.groupBy("word", "partition", "offset").agg(F.count(F.lit(1)).alias("n"))
    return per_line.groupBy("word").agg(F.sum("n").alias("count"), F.count(F.lit(1)).alias("lines"))


def top_words(toks: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent non-empty words with their counts.

    Counts are exact (partial aggregation keeps the shuffle to one row per
    word per task) and the top ``k`` is taken per partition before the final
    merge, so nothing but ``k`` rows per task reaches the driver.
    """
    counts = toks.where(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.col("count").desc(), F.col("word")).limit(k)


def approx_distinct_per_window(on_time_tokens: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per window: an HLL estimate of distinct words (mergeable sketches)."""
    s = on_time_tokens.groupBy("start", "end").agg(F.hll_sketch_agg("word", lg_k).alias("sketch"))
    return s.select("start", "end", F.hll_sketch_estimate("sketch").alias("distinct_words"))


def count_updates(on_time_tokens: DataFrame) -> DataFrame:
    """After each token, the new count of its word and window.

    Tokens of one window are ordered by ts, partition, offset and position;
    the window per (word, start) group holds one word's tokens of one
    five-second window, so no group grows with the data's time span.
    """
    w = Window.partitionBy("word", "start").orderBy("ts", "partition", "offset", "position").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return on_time_tokens.select(
        "partition", "offset", "position", "word", "start", "end", F.count(F.lit(1)).over(w).cast("int").alias("count")
    )


def export_records(counts: DataFrame) -> DataFrame:
    """Counts as byte records keyed by word; JSON value with epoch-ms bounds."""
    doc = F.to_json(
        F.struct(
            "word",
            "count",
            F.unix_millis("start").alias("start"),
            F.unix_millis("end").alias("end"),
        ),
        {"ignoreNullFields": "false"},
    )
    return counts.select(utf8_bytes(F.col("word")).alias("key"), utf8_bytes(doc).alias("value"))


# ---------------------------------------------------------------- jobs


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_topic(spark, topic_path(folder, "text_lines"))


def _on_time_tokens(spark: SparkSession, folder: str, grace_seconds: int = DEFAULT_GRACE) -> DataFrame:
    s = with_lateness(text_records(_raw(spark, folder)), grace_seconds).where(~F.col("late"))
    return tokens(s.select("partition", "offset", "ts", "start", "end", "line"))


def run_windowed_word_counts(spark: SparkSession, folder: str, out: str, grace_seconds: int = DEFAULT_GRACE) -> DataFrame:
    """Counts written as a result table in ``out``, keyed by word and window start."""
    windowed_counts(_raw(spark, folder), grace_seconds).write.mode("errorifexists").parquet(f"{out}/word_counts")
    return spark.read.parquet(f"{out}/word_counts")


def windowed_word_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per 5-second window, late records dropped, kept as a table."""
    return run_windowed_word_counts(spark, folder, job_folder(spark, "windowed_word_counts"))


def word_counts_short_grace_job(spark: SparkSession, folder: str) -> DataFrame:
    """Windowed word counts with a one-hour grace."""
    return windowed_counts(_raw(spark, folder), grace_seconds=3600)


def tokenize_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of every line, with its position."""
    return tokens(text_records(_raw(spark, folder)))


def word_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences and lines per word, without windows."""
    return totals(tokens(text_records(_raw(spark, folder))))


def late_word_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Text records dropped as past their window's grace."""
    return late_records(_raw(spark, folder))


def approx_top_words_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most frequent non-empty words."""
    return top_words(tokens(text_records(_raw(spark, folder))))


def approx_distinct_words_per_window_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per window: a sketched count of distinct words."""
    return approx_distinct_per_window(_on_time_tokens(spark, folder))


def word_count_updates_job(spark: SparkSession, folder: str) -> DataFrame:
    """After each token, the new count of its word and window."""
    return count_updates(_on_time_tokens(spark, folder))


def export_word_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts exported as a topic folder; returns the records read back."""
    out = job_folder(spark, "export_word_counts")
    write_topic(export_records(windowed_counts(_raw(spark, folder))), out)
    return read_topic(spark, out).select("key", "value")


# ---------------------------------------------------------------- DuckDB statements
#
# DuckDB statements over the raw topic tables that state what the jobs above
# return; tests compare each job with its statement.

_SQL_TOKENS = """
WITH r AS (
  SELECT DISTINCT partition, "offset", ts::TIMESTAMP AS ts, decode(value) AS line FROM text_lines
), st AS (
  SELECT *, max(ts) OVER (PARTITION BY partition ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time,
         make_timestamp(epoch_us(ts) - epoch_us(ts) % 5000000) AS start,
         make_timestamp(epoch_us(ts) - epoch_us(ts) % 5000000 + 5000000) AS "end"
  FROM r
), parts AS (
  SELECT *, string_split_regex(lower(line), '[^A-Za-z0-9_]+') AS p FROM st WHERE line IS NOT NULL
), kept AS (
  SELECT *, CASE WHEN line = '' THEN [''] ELSE list_filter(p, lambda x, i: i <= list_max(
              list_transform(p, lambda y, j: CASE WHEN y <> '' THEN j ELSE 0 END))) END AS words
  FROM parts
), tokens AS (
  SELECT partition, "offset", ts, stream_time, start, "end",
         CAST(generate_subscripts(words, 1) - 1 AS INTEGER) AS position, unnest(words) AS word
  FROM kept
)
"""

TOKENIZE_LINES_SQL = _SQL_TOKENS + """
SELECT partition, "offset", ts, position, word FROM tokens
"""

WORD_TOTALS_SQL = _SQL_TOKENS + """
SELECT word, count(*) AS count, count(DISTINCT (partition, "offset")) AS lines FROM tokens GROUP BY word
"""

WINDOWED_WORD_COUNTS_SQL = _SQL_TOKENS + """
SELECT word, CAST(count(*) AS INTEGER) AS count, start, "end" FROM tokens
WHERE epoch_us(stream_time) < epoch_us(start) + 86400000000
GROUP BY ALL
"""

WORD_COUNTS_SHORT_GRACE_SQL = _SQL_TOKENS + """
SELECT word, CAST(count(*) AS INTEGER) AS count, start, "end" FROM tokens
WHERE epoch_us(stream_time) < epoch_us("end") + 3600000000
GROUP BY ALL
"""

LATE_WORD_RECORDS_SQL = _SQL_TOKENS + """
SELECT partition, "offset", ts, start AS window_start, stream_time FROM st
WHERE epoch_us(stream_time) >= epoch_us(start) + 86400000000
"""

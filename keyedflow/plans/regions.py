"""Clicks per region: clicks looked up in the user-region changelog.

Clicks are keyed by user id with an 8-byte big-endian click count; the
user-region changelog maps user ids to regions, last write wins and a null
value deletes.  Users without a current region are pooled under UNKNOWN.
A click row whose region is the empty string, or whose count is negative,
is a reject: set aside, never summed.

Totals are computed without joining every click record: clicks are first
summed per user (a partial aggregate, so a hot user costs one row per task),
then the per-user sums meet the region table, one row per user on each side.
Only the rare rejects are looked up record by record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.codecs import EXACT_LONG_SUM, checked_long
from keyedflow.functions.windows import window_end, window_start
from keyedflow.operators.asof import asof_lookup
from keyedflow.operators.decode import OK, decode_clicks, decode_regions
from keyedflow.operators.latest import latest_by_key
from keyedflow.operators.running import running_sum, with_next
from keyedflow.session import job_folder
from keyedflow.sources.topics import distinct_records, read_topic, topic_path

UNKNOWN = "UNKNOWN"


# ---------------------------------------------------------------- inputs


def usable_clicks(raw_clicks: DataFrame) -> DataFrame:
    """Distinct click records with a user id and an 8-byte value.

    Columns: partition, offset, ts, user_id, clicks.
    """
    c = decode_clicks(raw_clicks)
    c = c.where((F.col("status") == OK) & F.col("user_id").isNotNull())
    return distinct_records(c.select("partition", "offset", "ts", "user_id", "clicks"))


def current_regions(raw_regions: DataFrame) -> DataFrame:
    """The current user-region table: user_id, region."""
    r = decode_regions(raw_regions)
    return latest_by_key(r, "user_id", ["region"], deleted=F.col("region").isNull())


def region_history(raw_regions: DataFrame) -> DataFrame:
    """Validity intervals of each user's regions, in offset order.

    One row per record with a value: user_id, offset, region, valid_from
    (its ts) and valid_to (the ts of the user's next record, null for the
    last).  The next record is found in blocks of offsets, so even a user
    with a very long changelog is spread over many tasks.
    """
    r = distinct_records(decode_regions(raw_regions).where(F.col("user_id").isNotNull()))
    return (
        with_next(r, "user_id", "offset", "ts", "valid_to")
        .where(F.col("region").isNotNull())
        .select("user_id", "offset", "region", F.col("ts").alias("valid_from"), "valid_to")
    )


def is_reject(region: Column, clicks: Column) -> Column:
    return (region == "") | (clicks < 0)


def _reason(region: Column, clicks: Column) -> Column:
    return F.concat_ws(
        ",",
        F.when(region == "", F.lit("empty_region")),
        F.when(clicks < 0, F.lit("negative_clicks")),
    )


# ---------------------------------------------------------------- record level


def clicks_with_region(clicks: DataFrame, regions: DataFrame) -> DataFrame:
    """Each click record re-keyed by its user's current region.

    Columns: partition, offset, ts, user_id, region, clicks, known (false
    when the region is UNKNOWN because the user has no current region).
    """
    j = clicks.join(regions, "user_id", "left")
    return j.select(
        "partition",
        "offset",
        "ts",
        "user_id",
        F.coalesce("region", F.lit(UNKNOWN)).alias("region"),
        "clicks",
        F.col("region").isNotNull().alias("known"),
    )


def region_click_rejects(clicks: DataFrame, regions: DataFrame) -> DataFrame:
    """Click records that fail validation, with the reason.

    Negative counts are rare and empty regions are rare, so each kind is
    found from a small side: negative clicks looked up in the region table,
    and every click of the few users whose region is empty.
    """
    negative = clicks.where(F.col("clicks") < 0).join(regions, "user_id", "left")
    empty_users = regions.where(F.col("region") == "")
    empty = clicks.where(F.col("clicks") >= 0).join(empty_users, "user_id")
    both = negative.unionByName(empty)
    region = F.coalesce("region", F.lit(UNKNOWN))
    return both.select(
        "partition",
        "offset",
        "user_id",
        region.alias("region"),
        "clicks",
        _reason(region, F.col("clicks")).alias("reason"),
    )


# ---------------------------------------------------------------- per user


def clicks_per_user(clicks: DataFrame) -> DataFrame:
    """Per user: records and clicks over rows with clicks >= 0, and all rows.

    ``clicks`` is an exact decimal(38,0) sum; narrow it with ``checked_long``.
    """
    ok = F.col("clicks") >= 0
    return clicks.groupBy("user_id").agg(
        F.count(F.when(ok, 1)).alias("records"),
        F.sum(F.when(ok, F.col("clicks")).cast(EXACT_LONG_SUM)).alias("clicks"),
        F.count(F.lit(1)).alias("all_records"),
    )


def _user_regions(per_user: DataFrame, regions: DataFrame) -> DataFrame:
    j = per_user.join(regions, "user_id", "left")
    return j.withColumn("known", F.col("region").isNotNull()).withColumn(
        "region", F.coalesce("region", F.lit(UNKNOWN))
    )


def region_totals(clicks: DataFrame, regions: DataFrame) -> DataFrame:
    """Total clicks per region over valid rows: region, users, records, clicks."""
    u = _user_regions(clicks_per_user(clicks), regions)
    u = u.where((F.col("region") != "") & (F.col("records") > 0))
    t = u.groupBy("region").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("records").alias("records"),
        F.sum("clicks").alias("clicks"),
    )
    return t.withColumn("clicks", checked_long(F.col("clicks"), "region clicks"))


def unknown_users(clicks: DataFrame, regions: DataFrame) -> DataFrame:
    """Users without a current region: user_id, records, clicks (over clicks >= 0)."""
    u = clicks_per_user(clicks).join(regions, "user_id", "left_anti")
    return u.select(
        "user_id",
        F.col("all_records").alias("records"),
        checked_long(F.col("clicks"), "user clicks").alias("clicks"),
    )


def approx_users_per_region(clicks: DataFrame, regions: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct users per region from mergeable HLL sketches (about 0.8% error)."""
    valid = clicks.where(F.col("clicks") >= 0).select("user_id").distinct()
    u = valid.join(regions, "user_id", "left").withColumn("region", F.coalesce("region", F.lit(UNKNOWN)))
    u = u.where(F.col("region") != "")
    sketches = u.groupBy("region").agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch"))
    return sketches.select("region", F.hll_sketch_estimate("sketch").alias("users"))


def valid_rows(rows: DataFrame, fail: bool = False) -> DataFrame:
    """Rows of clicks_with_region that are summed.

    By default invalid rows are set aside (see :func:`rejects_of_rows`).
    With ``fail`` an invalid row stops the job instead: the check sits in
    the clicks column that the totals consume, so it cannot be pruned away.
    """
    bad = is_reject(F.col("region"), F.col("clicks"))
    if fail:
        message = F.concat(F.lit("invalid click row: region '"), F.col("region"), F.lit("', clicks "), F.col("clicks").cast("string"))
        return rows.withColumn("clicks", F.when(bad, F.raise_error(message)).otherwise(F.col("clicks")).cast("bigint"))
    return rows.where(~bad)


def running_region_clicks(rows: DataFrame, bucket_seconds: int = 10) -> DataFrame:
    """After each summed click row, the new total of its region."""
    r = running_sum(valid_rows(rows), "region", "clicks", "running", bucket_seconds=bucket_seconds)
    return r.select("region", "partition", "offset", F.col("running").alias("clicks"))


def region_clicks_per_window(rows: DataFrame, size_seconds: int = 5) -> DataFrame:
    """Clicks per region per tumbling window of the click's ts."""
    v = valid_rows(rows)
    return (
        v.groupBy("region", window_start(F.col("ts"), size_seconds).alias("start"))
        .agg(F.sum("clicks").alias("clicks"))
        .select("region", "start", window_end(F.col("start"), size_seconds).alias("end"), "clicks")
    )


def clicks_region_as_of(clicks: DataFrame, raw_regions: DataFrame, bucket_seconds: int = 10) -> DataFrame:
    """Each click with the region its user had when the click arrived."""
    return region_as_of(clicks, distinct_records(decode_regions(raw_regions).where(F.col("user_id").isNotNull())), bucket_seconds)


def region_as_of(clicks: DataFrame, changes: DataFrame, bucket_seconds: int = 10) -> DataFrame:
    """Each click with its user's region as of its ts, from decoded region records."""
    j = asof_lookup(
        clicks,
        changes,
        event_key="user_id",
        change_key="user_id",
        values=["region"],
        deleted=F.col("region").isNull(),
        out="_r",
        bucket_seconds=bucket_seconds,
    )
    return j.select(
        "partition",
        "offset",
        "ts",
        "user_id",
        F.coalesce(F.col("_r.region"), F.lit(UNKNOWN)).alias("region"),
        "clicks",
    )


def totals_of_rows(rows: DataFrame, fail: bool = False) -> DataFrame:
    """region, clicks summed over the valid rows of a clicks-with-region table."""
    t = valid_rows(rows, fail).groupBy("region").agg(F.sum(F.col("clicks").cast(EXACT_LONG_SUM)).alias("clicks"))
    return t.withColumn("clicks", checked_long(F.col("clicks"), "region clicks"))


def rejects_of_rows(rows: DataFrame) -> DataFrame:
    """The invalid rows of a clicks-with-region table, with the reason."""
    bad = rows.where(is_reject(F.col("region"), F.col("clicks")))
    return bad.select(
        "partition", "offset", "user_id", "region", "clicks", _reason(F.col("region"), F.col("clicks")).alias("reason")
    )


# ---------------------------------------------------------------- jobs


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    raw_clicks = read_topic(spark, topic_path(folder, "click_events"))
    raw_regions = read_topic(spark, topic_path(folder, "user_regions"))
    return usable_clicks(raw_clicks), raw_regions, current_regions(raw_regions)


def run_region_click_totals(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Compute region totals, write the result and rejects tables into ``out``.

    Returns the result table read back: region, clicks.
    """
    clicks, _, regions = _inputs(spark, folder)
    totals = region_totals(clicks, regions).select("region", "clicks")
    totals.write.mode("errorifexists").parquet(f"{out}/region_click_totals")
    region_click_rejects(clicks, regions).write.mode("errorifexists").parquet(f"{out}/region_click_rejects")
    return spark.read.parquet(f"{out}/region_click_totals")


def region_click_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Region click totals, kept as a result table with a rejects table."""
    return run_region_click_totals(spark, folder, job_folder(spark, "region_click_totals"))


def flagship_region_clicks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Entry job: raw click and region topics in, result and rejects tables out."""
    return run_region_click_totals(spark, folder, job_folder(spark, "flagship_region_clicks"))


def latest_user_regions_job(spark: SparkSession, folder: str) -> DataFrame:
    """The current user-region table: last write wins, null deletes."""
    return current_regions(read_topic(spark, topic_path(folder, "user_regions")))


def decode_region_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every user-region record as text, tombstones kept."""
    return distinct_records(decode_regions(read_topic(spark, topic_path(folder, "user_regions"))))


def decode_click_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every click record with an 8-byte value, decoded."""
    c = decode_clicks(read_topic(spark, topic_path(folder, "click_events"))).where(F.col("status") == OK)
    return distinct_records(c.select("partition", "offset", "ts", "user_id", "clicks"))


def click_value_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Click records whose value is not 8 bytes long."""
    c = decode_clicks(read_topic(spark, topic_path(folder, "click_events")))
    c = c.where(F.col("value_length") != 8)
    return distinct_records(c.select("partition", "offset", "ts", "user_id", "value_length"))


def clicks_with_region_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable click re-keyed by its user's current region."""
    clicks, _, regions = _inputs(spark, folder)
    return clicks_with_region(clicks, regions).drop("known")


def region_click_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Click rows with an empty region or negative clicks, with the reason."""
    clicks, _, regions = _inputs(spark, folder)
    return region_click_rejects(clicks, regions)


def unknown_user_clicks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per user without a current region: records and clicks."""
    clicks, _, regions = _inputs(spark, folder)
    return unknown_users(clicks, regions)


def region_active_users_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per region: distinct users, records and clicks."""
    clicks, _, regions = _inputs(spark, folder)
    return region_totals(clicks, regions)


def approx_distinct_users_per_region_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per region: a sketched count of distinct users."""
    clicks, _, regions = _inputs(spark, folder)
    return approx_users_per_region(clicks, regions)


def running_region_clicks_job(spark: SparkSession, folder: str) -> DataFrame:
    """After each summed click, its region's new total."""
    clicks, _, regions = _inputs(spark, folder)
    return running_region_clicks(clicks_with_region(clicks, regions))


def region_clicks_per_window_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per region per 5-second window."""
    clicks, _, regions = _inputs(spark, folder)
    return region_clicks_per_window(clicks_with_region(clicks, regions))


def user_region_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validity intervals of each user's regions."""
    return region_history(read_topic(spark, topic_path(folder, "user_regions")))


def clicks_region_as_of_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable click with the region its user had at that moment."""
    clicks, raw_regions, _ = _inputs(spark, folder)
    return clicks_region_as_of(clicks, raw_regions).drop("ts")


def run_region_click_totals_as_of(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """As-of region totals; writes result and rejects tables into ``out``."""
    clicks, raw_regions, _ = _inputs(spark, folder)
    rows = clicks_region_as_of(clicks, raw_regions)
    rows.write.mode("errorifexists").parquet(f"{out}/clicks_region_as_of")
    rows = spark.read.parquet(f"{out}/clicks_region_as_of")
    rejects_of_rows(rows).write.mode("errorifexists").parquet(f"{out}/rejects")
    totals_of_rows(rows).write.mode("errorifexists").parquet(f"{out}/region_click_totals")
    return spark.read.parquet(f"{out}/region_click_totals")


def region_click_totals_as_of_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per region at the moment of each click, kept with rejects."""
    return run_region_click_totals_as_of(spark, folder, job_folder(spark, "region_click_totals_as_of"))


# ---------------------------------------------------------------- DuckDB statements
#
# DuckDB statements over the raw topic tables (registered as views under
# their topic names) that state what the jobs above return.  Tests compare
# each job with its statement.

_SQL_BE_LONG = (
    "CAST(CASE WHEN ('0x' || hex({b}))::UBIGINT >= 9223372036854775808 "
    "THEN ('0x' || hex({b}))::UBIGINT::HUGEINT - 18446744073709551616 "
    "ELSE ('0x' || hex({b}))::UBIGINT::HUGEINT END AS BIGINT)"
)

SQL_ROWS = f"""
WITH clicks AS (
  SELECT DISTINCT partition, "offset", ts::TIMESTAMP AS ts, decode(key) AS user_id,
         {_SQL_BE_LONG.format(b="value")} AS clicks
  FROM click_events
  WHERE key IS NOT NULL AND value IS NOT NULL AND octet_length(value) = 8
), regions AS (
  SELECT user_id, region FROM (
    SELECT decode(key) AS user_id, decode(value) AS region,
           row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, partition DESC) AS rn
    FROM user_regions WHERE key IS NOT NULL)
  WHERE rn = 1 AND region IS NOT NULL
), rows AS (
  SELECT c.partition, c."offset", c.ts, c.user_id, coalesce(r.region, 'UNKNOWN') AS region,
         c.clicks, r.region IS NOT NULL AS known
  FROM clicks c LEFT JOIN regions r USING (user_id)
)
"""

REGION_CLICK_TOTALS_SQL = SQL_ROWS + """
SELECT region, CAST(sum(clicks) AS BIGINT) AS clicks
FROM rows WHERE region <> '' AND clicks >= 0 GROUP BY region
"""

CLICKS_WITH_REGION_SQL = SQL_ROWS + """
SELECT partition, "offset", ts, user_id, region, clicks FROM rows
"""

REGION_CLICK_REJECTS_SQL = SQL_ROWS + """
SELECT partition, "offset", user_id, region, clicks,
       concat_ws(',', CASE WHEN region = '' THEN 'empty_region' END,
                      CASE WHEN clicks < 0 THEN 'negative_clicks' END) AS reason
FROM rows WHERE region = '' OR clicks < 0
"""

UNKNOWN_USER_CLICKS_SQL = SQL_ROWS + """
SELECT user_id, count(*) AS records, CAST(sum(clicks) FILTER (WHERE clicks >= 0) AS BIGINT) AS clicks
FROM rows WHERE NOT known GROUP BY user_id
"""

REGION_ACTIVE_USERS_SQL = SQL_ROWS + """
SELECT region, count(DISTINCT user_id) AS users, count(*) AS records, CAST(sum(clicks) AS BIGINT) AS clicks
FROM rows WHERE region <> '' AND clicks >= 0 GROUP BY region
"""

RUNNING_REGION_CLICKS_SQL = SQL_ROWS + """
SELECT region, partition, "offset",
       CAST(sum(clicks) OVER (PARTITION BY region ORDER BY ts, partition, "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS clicks
FROM rows WHERE region <> '' AND clicks >= 0
"""

REGION_CLICKS_PER_WINDOW_SQL = SQL_ROWS + """
SELECT region, make_timestamp(epoch_us(ts) - epoch_us(ts) % 5000000) AS start,
       make_timestamp(epoch_us(ts) - epoch_us(ts) % 5000000 + 5000000) AS "end",
       CAST(sum(clicks) AS BIGINT) AS clicks
FROM rows WHERE region <> '' AND clicks >= 0 GROUP BY ALL
"""

LATEST_USER_REGIONS_SQL = SQL_ROWS + """
SELECT user_id, region FROM regions
"""

DECODE_REGION_VALUES_SQL = """
SELECT DISTINCT partition, "offset", ts::TIMESTAMP AS ts, decode(key) AS user_id, decode(value) AS region
FROM user_regions
"""

DECODE_CLICK_VALUES_SQL = f"""
SELECT DISTINCT partition, "offset", ts::TIMESTAMP AS ts, decode(key) AS user_id,
       {_SQL_BE_LONG.format(b="value")} AS clicks
FROM click_events WHERE octet_length(value) = 8
"""

CLICK_VALUE_REJECTS_SQL = """
SELECT DISTINCT partition, "offset", ts::TIMESTAMP AS ts, decode(key) AS user_id,
       CAST(octet_length(value) AS INTEGER) AS value_length
FROM click_events WHERE value IS NOT NULL AND octet_length(value) <> 8
"""

READ_KEYED_TOPIC_SQL = """
SELECT DISTINCT key, value, ts::TIMESTAMP AS ts, partition, "offset" FROM click_events
"""

USER_REGION_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT partition, "offset", ts::TIMESTAMP AS ts, decode(key) AS user_id, decode(value) AS region
           FROM user_regions WHERE key IS NOT NULL)
SELECT user_id, "offset", region, valid_from, valid_to FROM (
  SELECT user_id, "offset", region, ts AS valid_from,
         lead(ts) OVER (PARTITION BY user_id ORDER BY "offset", partition) AS valid_to
  FROM r)
WHERE region IS NOT NULL
"""

_SQL_AS_OF_ROWS = SQL_ROWS + """
, changes AS (
  SELECT DISTINCT partition, "offset", ts::TIMESTAMP AS ts, decode(key) AS user_id, decode(value) AS region
  FROM user_regions WHERE key IS NOT NULL
), timeline AS (
  SELECT partition, "offset", ts, user_id, clicks, 1 AS side, NULL AS v FROM clicks
  UNION ALL
  SELECT partition, "offset", ts, user_id, NULL, 0, {'region': region} FROM changes
), as_of AS (
  SELECT partition, "offset", ts, user_id, clicks,
         coalesce(last_value(v IGNORE NULLS) OVER (
             PARTITION BY user_id ORDER BY ts, side, partition, "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW).region, 'UNKNOWN') AS region
  FROM timeline QUALIFY side = 1
)
"""

CLICKS_REGION_AS_OF_SQL = _SQL_AS_OF_ROWS + """
SELECT partition, "offset", user_id, region, clicks FROM as_of
"""

REGION_CLICK_TOTALS_AS_OF_SQL = _SQL_AS_OF_ROWS + """
SELECT region, CAST(sum(clicks) AS BIGINT) AS clicks
FROM as_of WHERE region <> '' AND clicks >= 0 GROUP BY region
"""

"""Visits: each user's clicks cut where the user paused."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.functions.windows import MICROS, window_start
from keyedflow.plans.regions import SQL_ROWS, usable_clicks
from keyedflow.sources.topics import read_topic, topic_path

PAUSE_SECONDS = 1800


def visits(clicks: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """One row per visit: user_id, start, end, records and clicks.

    A click that comes more than ``pause_seconds`` after the user's last one starts
    a new visit.  Records with negative clicks are left out.

    Clicks in the same slot of that length always share a visit, so they are added
    up first.  What is then ordered per user is one row per slot with a click, also
    for a user with a large part of all clicks.
    """
    slots = (
        clicks.where(F.col("clicks") >= 0)
        .groupBy("user_id", window_start(F.col("ts"), pause_seconds).alias("slot"))
        .agg(F.min("ts").alias("start"), F.max("ts").alias("end"), F.count(F.lit(1)).alias("records"), F.sum("clicks").alias("clicks"))
    )
    by_time = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("start") - F.unix_micros(F.lag("end").over(by_time))
    numbered = slots.withColumn("after_pause", (pause > pause_seconds * MICROS).cast("int")).withColumn(
        "visit", F.coalesce(F.sum("after_pause").over(by_time), F.lit(0))
    )
    return (
        numbered.groupBy("user_id", "visit")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("records").alias("records"), F.sum("clicks").alias("clicks"))
        .drop("visit")
    )


def click_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    """All users' visits, separated by pauses of more than half an hour."""
    return visits(usable_clicks(read_topic(spark, topic_path(folder, "click_events"))))


# A DuckDB statement over the raw click topic with the same result, for the tests.
CLICK_SESSIONS_SQL = SQL_ROWS + """
, marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, false) AS after_pause
  FROM clicks WHERE clicks >= 0 WINDOW w AS (PARTITION BY user_id ORDER BY ts, partition, "offset")
), numbered AS (
  SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY ts, partition, "offset" ROWS UNBOUNDED PRECEDING) AS visit
  FROM marked
)
SELECT user_id, min(ts) AS start, max(ts) AS "end", count(*) AS records, CAST(sum(clicks) AS BIGINT) AS clicks
FROM numbered GROUP BY user_id, visit
"""

"""Event-time progress of each topic partition, for late-data rules.

The stream time of a record is the largest ts among it and every
lower-offset record of its partition: what a consumer reading the partition
in offset order has seen when the record arrives.  That is a running max over
offsets, computed in blocks of offsets so that no task holds a whole
partition: a window inside each (partition, block), plus the max of all
earlier blocks from a small per-block table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def with_stream_time(records: DataFrame, out: str = "stream_time", block_size: int = 1 << 16) -> DataFrame:
    """``records`` (distinct, with partition, offset, ts) plus their stream time."""
    b = records.withColumn("_blk", F.floor(F.col("offset") / F.lit(block_size)))
    carry = (
        b.groupBy("partition", "_blk")
        .agg(F.max("ts").alias("_bmax"))
        .withColumn(
            "_carry",
            F.max("_bmax").over(
                Window.partitionBy("partition").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select("partition", "_blk", "_carry")
    )
    in_block = Window.partitionBy("partition", "_blk").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    local = b.withColumn("_local", F.max("ts").over(in_block))
    return local.join(carry, ["partition", "_blk"], "left").select(
        *records.columns, F.greatest("_local", "_carry").alias(out)
    )


def is_too_late(stream_time, window_end, grace_seconds: int):
    """True when the stream time has passed the window end plus the grace."""
    return F.unix_micros(stream_time) >= F.unix_micros(window_end) + F.lit(grace_seconds * 1_000_000)

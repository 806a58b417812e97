"""Running aggregates in a fixed order, without one task per key.

A running total per key in (ts, partition, offset) order is a prefix sum.  A
window over each key would put a hot key, or a key as coarse as a region, in
one task.  Instead each key's timeline is cut into time buckets: a window
inside each (key, bucket) gives the in-bucket prefix, and a small table of
bucket sums, prefix-summed per key, gives what precedes each bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.operators.asof import time_bucket


def running_sum(
    df: DataFrame,
    key: str,
    value: str,
    out: str,
    order: Sequence[str] = ("ts", "partition", "offset"),
    bucket_seconds: int = 10,
) -> DataFrame:
    """``df`` plus ``out``, the sum of ``value`` over the key's rows up to this one.

    The first column of ``order`` must be a timestamp; the rest break ties.
    """
    b = df.withColumn("_b", time_bucket(F.col(order[0]), bucket_seconds))
    carry = (
        b.groupBy(key, "_b")
        .agg(F.sum(value).alias("_bsum"))
        .withColumn(
            "_carry",
            F.sum("_bsum").over(
                Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select(key, "_b", "_carry")
    )
    in_bucket = Window.partitionBy(key, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = b.withColumn("_local", F.sum(value).over(in_bucket))
    total = F.col("_local") + F.coalesce(F.col("_carry"), F.lit(0))
    return local.join(carry, [key, "_b"], "left").select(*df.columns, total.alias(out))


def with_next(
    df: DataFrame,
    key: str,
    order: str,
    value: str,
    out: str,
    block_size: int = 1 << 16,
) -> DataFrame:
    """``df`` plus ``out``: ``value`` of the key's next row by ``order``.

    ``order`` is a whole number (an offset).  Rows are cut into blocks of
    ``block_size`` order values: a window inside each (key, block) finds the
    next row within the block, and a small table of each block's first row,
    looked ahead per key, supplies the next row for a block's last row.
    """
    b = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block_size)))
    firsts = (
        b.groupBy(key, "_blk")
        .agg(F.min_by(value, order).alias("_first"))
        .withColumn("_after", F.lead("_first").over(Window.partitionBy(key).orderBy("_blk")))
        .select(key, "_blk", "_after")
    )
    in_block = Window.partitionBy(key, "_blk").orderBy(order)
    local = b.withColumn("_next", F.lead(value).over(in_block)).withColumn(
        "_last", F.lead(order).over(in_block).isNull()
    )
    nxt = F.when(F.col("_last"), F.col("_after")).otherwise(F.col("_next"))
    return local.join(firsts, [key, "_blk"], "left").select(*df.columns, nxt.alias(out))

"""As-of lookup: each event sees the table version current when it arrived.

Events and changelog records share one order: by ``ts``, changelog records
before events on equal ``ts``, then partition and offset.  An event takes the
value of the last changelog record of its key that precedes it.

The obvious plan, a window over each key, sends a hot key to one task.  This
one does so only for keys with few records.  The timelines of busy keys are cut
into time buckets:

1. Within each (key, bucket) a window finds the last change before each event.
2. Per (key, bucket) the last change is kept: at most one row per bucket.
3. For each (key, bucket) that holds events, the last change of any earlier
   bucket is found by a window over those small per-bucket rows.
4. The two are joined on (key, bucket); the in-bucket change wins.

A busy key is spread over as many tasks as it has active buckets.  The carry
table grows with busy keys times active buckets, never with the events, and the
events of all other keys are shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.functions.windows import MICROS

ORDER = ("ts", "_side", "partition", "offset")
# A key with more events and changes than this has its timeline split.
BUSY_RECORDS = 10_000


def time_bucket(ts: Column, bucket_seconds: int) -> Column:
    """Index of the fixed-width time bucket holding ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * MICROS))


def busy_keys(events: DataFrame, changes: DataFrame) -> DataFrame:
    """The most frequent keys of two one-column tables, if on more than BUSY_RECORDS rows.

    They are returned as ``_busy``, 1,000 rows at most.  Counts are exact and ties are
    broken by key, so every part of a plan that asks gets the same keys.
    """
    counts = events.toDF("_busy").unionAll(changes.toDF("_busy")).groupBy("_busy").count()
    return counts.where(F.col("count") > BUSY_RECORDS).orderBy(F.desc("count"), "_busy").limit(1000).select("_busy")


def asof_lookup(
    events: DataFrame,
    changes: DataFrame,
    event_key: str,
    change_key: str,
    values: Sequence[str],
    deleted: Column,
    out: str = "asof",
    bucket_seconds: int = 10,
    asked: DataFrame | None = None,
) -> DataFrame:
    """Attach to each event the as-of version of a changelog.

    ``events`` and ``changes`` both carry ts, partition and offset.  The
    result is ``events`` plus a struct column ``out`` holding ``values`` of
    the matching change, null when no change precedes the event or the last
    one is a delete.  ``asked`` holds at least the keys and times of ``events``,
    from before they went through steps that would be costly to repeat.
    """
    asked = (events if asked is None else asked).select(F.col(event_key).alias("_k"), "ts")
    busy = F.broadcast(busy_keys(asked.select("_k"), changes.select(change_key)))
    # Events without a key find nothing, so they are always spread.
    bucket = F.when(F.col("_busy").isNotNull() | F.col("_k").isNull(), time_bucket(F.col("ts"), bucket_seconds))

    def placed(rows: DataFrame) -> DataFrame:
        return rows.join(busy, F.col("_k") == F.col("_busy"), "left").withColumn("_b", bucket).drop("_busy")

    ev_cols = events.columns
    record = F.struct(deleted.alias("_deleted"), *[F.col(c) for c in values])
    ch = changes.where(F.col(change_key).isNotNull()).select(
        F.col(change_key).alias("_k"),
        "ts",
        "partition",
        "offset",
        F.lit(0).alias("_side"),
        record.alias("_v"),
    )
    ev = events.select(
        *[F.col(c) for c in ev_cols],
        F.col(event_key).alias("_k"),
        F.lit(1).alias("_side"),
    )
    found = last_before(placed(ev.unionByName(ch, allowMissingColumns=True)), asked=placed(asked))
    value = F.when(~found["_found._deleted"], F.struct(*[found[f"_found.{c}"].alias(c) for c in values]))
    return found.select(*[F.col(c) for c in ev_cols], value.alias(out))


def last_before(
    both: DataFrame, earlier: DataFrame | None = None, drop_copies: bool = False, asked: DataFrame | None = None
) -> DataFrame:
    """The events of a timeline with the last change before each, ``_found``.

    ``both`` holds events (``_side`` 1) and changes (``_side`` 0) with their key
    ``_k``, time bucket ``_b``, value ``_v`` and place in the order.  A null
    bucket holds all that ``both`` has of its key, so nothing is carried into it.
    ``earlier`` has at most one change per key (``_k``, ``_v``), older than all of
    ``both``, for keys with buckets.  With ``drop_copies`` an event delivered
    again counts once: copies share their place in the order.  ``asked`` has at least
    the keys and buckets of the events, if there is a cheaper way to them than ``both``.
    A timeline that is already dealt out by ``_k`` and ``_b`` isn't shuffled again.
    """
    ordered = Window.partitionBy("_k", "_b").orderBy(*ORDER)
    found = F.last("_v", ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    local = both.withColumn("_local", found)
    if drop_copies:
        place = F.struct(*ORDER)
        local = local.withColumn("_copy", F.lag(place).over(ordered).eqNullSafe(place)).where(~F.col("_copy")).drop("_copy")
    local = local.where(F.col("_side") == 1)

    cut = both.where(F.col("_b").isNotNull())
    last_in_bucket = cut.where(F.col("_side") == 0).groupBy("_k", "_b").agg(
        F.max_by("_v", F.struct("ts", "partition", "offset")).alias("_v")
    )
    if earlier is not None:
        last_in_bucket = last_in_bucket.unionByName(earlier.withColumn("_b", F.lit(None).cast("bigint")))
    asked = both.where(F.col("_side") == 1) if asked is None else asked
    needed = asked.where(F.col("_b").isNotNull() & F.col("_k").isNotNull()).select("_k", "_b").distinct()
    # Nulls come first, so earlier changes precede every bucket.
    before = Window.partitionBy("_k").orderBy("_b", "_side").rowsBetween(Window.unboundedPreceding, 0)
    carry = (
        needed.withColumn("_side", F.lit(0))
        .unionByName(last_in_bucket.withColumn("_side", F.lit(1)), allowMissingColumns=True)
        .withColumn("_carry", F.last("_v", ignorenulls=True).over(before))
        .where((F.col("_side") == 0) & F.col("_carry").isNotNull())
        .select("_k", "_b", "_carry")
    )
    return local.join(carry, ["_k", "_b"], "left").withColumn("_found", F.coalesce("_local", "_carry"))

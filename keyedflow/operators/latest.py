"""Changelog to table: the last write per key wins, a delete removes the key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(
    changes: DataFrame,
    key: str,
    values: Sequence[str],
    deleted: Column,
    order: Sequence[str] = ("offset", "partition"),
) -> DataFrame:
    """Reduce a changelog to the current value of each key.

    The winner of a key is its record with the largest ``order``; when that
    record is a delete the key is absent.  Deletes are chosen before they
    are dropped, so a deleted key never falls back to an older value.  The
    aggregate is partial (map-side) so a hot key costs one row per task in
    the shuffle, and exact re-delivered copies tie with themselves, so no
    de-duplication is needed first.  Rows with a null key are ignored.
    """
    record = F.struct(deleted.alias("_deleted"), *[F.col(c) for c in values])
    latest = (
        changes.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(record, F.struct(*[F.col(c) for c in order])).alias("_latest"))
    )
    return latest.where(~F.col("_latest._deleted")).select(
        key, *[F.col(f"_latest.{c}").alias(c) for c in values]
    )

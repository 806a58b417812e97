"""Pieces shared by the streaming jobs: triggers, kept versions and running a query to the end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from keyedflow.sources import kept

# How often live jobs emit changed results.
EMIT_INTERVAL = "2 seconds"
# Kept tables are snapshotted every so many micro-batches, so each batch's
# merge reads one snapshot plus a bounded number of later batches.
COMPACT_EVERY = 20


def with_trigger(writer: DataStreamWriter, available_now: bool) -> DataStreamWriter:
    """Process what is there and stop, or emit every EMIT_INTERVAL."""
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=EMIT_INTERVAL)


def finish(*queries: StreamingQuery) -> None:
    """Wait for available-now queries to end, and raise their errors."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def with_known(spark: SparkSession, table: str, schema: T.StructType, key: str, changes: DataFrame, asked: DataFrame) -> DataFrame:
    """The batch's changes, and the kept version of every key asked for."""
    changes = changes.select(*schema.names, "is_delete")
    if not kept.committed(spark, table):
        return changes
    known = kept.read_current(spark, table, schema, [key]).join(asked, F.col(key) == F.col("asked"), "left_semi")
    return changes.unionByName(known.withColumn("is_delete", F.lit(False)))


def keep_last(spark: SparkSession, table: str, schema: T.StructType, key: str, changes: DataFrame, batch_id: int) -> None:
    """Commit the last version of every key that the batch changes."""
    last = changes.groupBy(key).agg(F.max_by(F.struct(*[c for c in schema.names if c != key], "is_delete"), F.struct("ts", "partition", "offset")).alias("last"))
    kept.commit(last.select(key, "last.*"), table, batch_id, deleted="is_delete")
    if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
        kept.compact(spark, table, schema, [key], batch_id)

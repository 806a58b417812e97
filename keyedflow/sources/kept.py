"""Kept result tables: named results that readers see as whole batches.

A kept table is a folder written one batch at a time, by a streaming
``foreachBatch`` or by a batch merge job.  Each batch is written to its own
attempt folder, then a commit record names that attempt.  Readers join the
data with the commit records, so a batch that failed half-way, or a retry
that lost the race, is never visible.  Committing a batch id twice is a
no-op, which makes replays after a failure idempotent.

Rows carry the table's key and value columns plus ``_deleted``; the current
table is the latest committed row of each key.  A ``snapshot`` holds a whole
table, so readers skip everything before the latest snapshot; writing one is
how old batches are compacted away.  Nothing is ever deleted.

Internally rows are ordered by a sequence number: batch ``b`` is written as
``2b`` and a snapshot taken after it as ``2b + 1``, so compaction never
takes a batch id of its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"
DATA = "data"
DELTA = "delta"
SNAPSHOT = "snapshot"
# The batch id of a whole table written before any other batch, so that a
# stream that starts with batch 0 adds to it.
FIRST = -1

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("batch", T.LongType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("tag", T.StringType()),
    ]
)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system it names."""
    try:
        jvm, jsc = spark.sparkContext._jvm, spark.sparkContext._jsc
    except Exception:
        # A Spark Connect session has no JVM handle: probe with a read.
        try:
            spark.read.format("text").load(path).limit(0).collect()
            return True
        except Exception:
            return False
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(jsc.hadoopConfiguration()).exists(hadoop_path))


def commits(spark: SparkSession, root: str) -> DataFrame:
    """The commit records of a kept table: seq, batch, attempt, kind, tag."""
    path = f"{root}/{COMMITS}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], _COMMIT_SCHEMA)
    return spark.read.schema(_COMMIT_SCHEMA).parquet(path)


def committed(spark: SparkSession, root: str, batch: int | None = None, tag: str | None = None) -> bool:
    """Whether a batch id (or a tag) has been committed."""
    c = commits(spark, root)
    if batch is not None:
        c = c.where((F.col("kind") == DELTA) & (F.col("batch") == batch))
    if tag is not None:
        # A slice may also have been the first one, written as a whole table.
        c = c.where(F.col("tag") == tag)
    return not c.isEmpty()


def last_batch(spark: SparkSession, root: str) -> int:
    """The largest committed batch id, snapshots included, or -1."""
    row = commits(spark, root).agg(F.max("batch")).first()
    return -1 if row is None or row[0] is None else int(row[0])


def commit(
    df: DataFrame,
    root: str,
    batch: int,
    kind: str = DELTA,
    tag: str | None = None,
    deleted: str | None = None,
) -> bool:
    """Write ``df`` as batch ``batch`` of the kept table; False if already there.

    ``deleted`` names a boolean column marking deleted keys; without it every
    row is an upsert.
    """
    spark = df.sparkSession
    seq = 2 * batch + (1 if kind == SNAPSHOT else 0)
    done = commits(spark, root).where(F.col("seq") == seq)
    if not done.isEmpty():
        return False
    newest = commits(spark, root).where(F.col("kind") == SNAPSHOT).agg(F.max("seq")).first()[0]
    if newest is not None and seq < newest:
        raise ValueError(f"batch {batch} lies before the latest snapshot of {root}, where no reader would see it")
    attempt = "a" + uuid.uuid4().hex
    rows = df.withColumn("_deleted", F.col(deleted) if deleted else F.lit(False))
    if deleted and deleted != "_deleted":
        rows = rows.drop(deleted)
    rows.write.mode("errorifexists").parquet(f"{root}/{DATA}/seq={seq}/attempt={attempt}")
    record = spark.createDataFrame([(seq, batch, attempt, kind, tag)], _COMMIT_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(f"{root}/{COMMITS}")
    return True


def read_batches(spark: SparkSession, root: str, schema: T.StructType, since_snapshot: bool = True) -> DataFrame:
    """Every committed row with its ``batch`` and ``_deleted`` flag.

    With ``since_snapshot`` only the latest snapshot and later batches are
    read, which is all the current table depends on.
    """
    # The commit log is metadata, one row per commit, so it is read whole.
    chosen: dict[int, tuple[str, str, int]] = {}
    for r in commits(spark, root).collect():
        if r.seq not in chosen or r.attempt < chosen[r.seq][0]:
            chosen[r.seq] = (r.attempt, r.kind, r.batch)
    full = T.StructType(
        list(schema.fields) + [T.StructField("_deleted", T.BooleanType()), T.StructField("seq", T.LongType())]
    )
    snapshots = [q for q, (_, kind, _) in chosen.items() if kind == SNAPSHOT]
    start = max(snapshots, default=2 * FIRST) if since_snapshot else 2 * FIRST
    # Only the folders that count are listed and read: the commit log names them.
    data_dir = f"{root}/{DATA}"
    visible = [f"{data_dir}/seq={q}/attempt={a}" for q, (a, kind, _) in chosen.items() if q >= start and (kind == DELTA or q == start)]
    batch = F.shiftright("seq", 1).alias("batch")
    if not visible:
        return spark.createDataFrame([], full).select("*", batch)
    return spark.read.schema(full).option("basePath", data_dir).parquet(*visible).select("*", batch)


def read_current(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    key: Sequence[str],
    include_deleted: bool = False,
    order: Sequence[str] = ("seq",),
) -> DataFrame:
    """The current table: latest committed row per key, deleted keys left out.

    ``schema`` is the table's own columns (key and values).  With
    ``include_deleted`` deleted keys are kept, flagged by ``_deleted``.
    ``order`` decides which row of a key is latest: by default the last
    committed; naming value columns (such as a source offset) lets batches
    commit in any order.
    """
    values = [f.name for f in schema.fields if f.name not in key]
    rows = read_batches(spark, root, schema)
    record = F.struct("_deleted", *[F.col(v) for v in values])
    latest = rows.groupBy(*key).agg(F.max_by(record, F.struct(*[F.col(c) for c in order])).alias("_r"))
    if include_deleted:
        return latest.select(*key, *[F.col(f"_r.{v}").alias(v) for v in [*values, "_deleted"]])
    return latest.where(~F.col("_r._deleted")).select(*key, *[F.col(f"_r.{v}").alias(v) for v in values])


def compact(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    key: Sequence[str],
    batch: int,
    order: Sequence[str] = ("seq",),
) -> bool:
    """Snapshot the table as of batch ``batch``; earlier commits stop being read.

    Deleted keys stay in the snapshot as tombstones, so an older write of a
    deleted key committed later still loses to the delete.
    """
    current = read_current(spark, root, schema, key, include_deleted=True, order=order)
    return commit(current, root, batch, kind=SNAPSHOT, deleted="_deleted")


def read_sums(spark: SparkSession, root: str, schema: T.StructType, key: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """A table whose batches hold additive deltas: per key, ``sums`` summed.

    Other value columns take their value from the key's latest commit.
    """
    values = [f.name for f in schema.fields if f.name not in key and f.name not in sums]
    rows = read_batches(spark, root, schema)
    aggs = [F.sum(c).cast(schema[c].dataType).alias(c) for c in sums]
    aggs += [F.max_by(c, "seq").alias(c) for c in values]
    return rows.groupBy(*key).agg(*aggs).select(*[f.name for f in schema.fields])


def compact_sums(
    spark: SparkSession, root: str, schema: T.StructType, key: Sequence[str], sums: Sequence[str], batch: int
) -> bool:
    """Snapshot an additive table as of batch ``batch``."""
    return commit(read_sums(spark, root, schema, key, sums), root, batch, kind=SNAPSHOT)

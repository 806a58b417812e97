"""The current user-region table, kept up to date from the changelog stream.

Each micro-batch reduces its records to the highest-offset record per user
and commits those winners, deletes included, with their offsets, under the
batch id.  Readers take each user's highest-offset committed row, so batches
may arrive in any order of offsets and a batch never reads the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keyedflow.operators.decode import decode_regions
from keyedflow.session import job_folder
from keyedflow.sources import kept
from keyedflow.sources.topics import read_topic_stream, topic_glob
from keyedflow.streaming.common import COMPACT_EVERY, finish, with_trigger

BY_OFFSET = ("offset", "partition")
TABLE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("offset", T.LongType()),
        T.StructField("partition", T.IntegerType()),
    ]
)


def apply_region_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    """Upsert and delete the users a batch of changelog records touches."""
    table = f"{root}/user_regions"
    if kept.committed(spark, table, batch=batch_id):
        return
    r = decode_regions(batch).where(F.col("user_id").isNotNull())
    incoming = r.select("user_id", "region", "offset", "partition", F.col("region").isNull().alias("_deleted"))
    win = incoming.groupBy("user_id").agg(
        F.max_by(F.struct("region", "offset", "partition", "_deleted"), F.struct("offset", "partition")).alias("_w")
    )
    kept.commit(win.select("user_id", "_w.*"), table, batch_id, deleted="_deleted")
    if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
        kept.compact(spark, table, TABLE_SCHEMA, ["user_id"], batch_id, order=BY_OFFSET)


def read_table(spark: SparkSession, root: str) -> DataFrame:
    t = kept.read_current(spark, f"{root}/user_regions", TABLE_SCHEMA, ["user_id"], order=BY_OFFSET)
    return t.select("user_id", "region")


def start_user_regions_live(
    spark: SparkSession, source: str, root: str, available_now: bool = False, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    raw = read_topic_stream(spark, source, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        apply_region_batch(spark, root, batch, batch_id)

    writer = raw.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{root}/checkpoints/regions")
    return with_trigger(writer, available_now).start()


def latest_user_regions_live_job(spark: SparkSession, folder: str) -> DataFrame:
    """The user-region table kept up to date from the changelog stream."""
    root = job_folder(spark, "latest_user_regions_live")
    finish(start_user_regions_live(spark, topic_glob(folder, "user_regions"), root, available_now=True))
    return read_table(spark, root)

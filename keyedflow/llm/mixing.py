"""Mix sources to target weights by weighted fair queueing.

Every source plays its documents in a shuffled order that depends only on
their ids.  A document's virtual finish time is the number of words its source
has played up to its end, divided by the source's weight.  All documents are
ordered by that time, and the mix ends where the word budget, the size of all
sources together, is spent.  A source may repeat up to three times; what it
cannot fill is thereby shared by the others, by weight.

Null texts have no words and are never taken.  A null source is a source of its
own, the last.  Repeated rows count as separate documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.llm.common import WORD, keep, table

WEIGHTS = (5, 2, 1)
REPEATS = 3
# Slices of a source: so many at least, and so many that one holds about SLICE_ROWS.
LEAST_SLICES, SLICE_ROWS = 1024, 20_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """Add weight and target to one row per source (source, source_size).

    ``until`` is the virtual time at which a source has played all its repeats.
    In that order, the budget left after all exhausted sources is divided by
    the weights still playing; the first end that a source outlasts is the end
    of the mix.  The table has one row per source, so one task orders it.
    """
    names = Window.orderBy(F.col("source").isNull(), "source")
    ends = Window.orderBy("until", "source")
    turn = (F.row_number().over(names) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn).cast("double"))
    weighed = weighed.withColumn("until", repeats * F.col("source_size") / F.col("weight"))
    everything = Window.partitionBy()
    done = F.coalesce(F.sum(repeats * F.col("source_size")).over(ends.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    playing = F.sum("weight").over(everything) - F.coalesce(
        F.sum("weight").over(ends.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    ended = weighed.withColumn("end", (F.sum("source_size").over(everything) - done) / playing)
    last = F.min(F.when(F.col("end") <= F.col("until"), F.struct("until", "end"))).over(everything)["end"]
    return ended.withColumn("end", last).select(
        "source", "source_size", "weight", F.least(F.col("end"), F.col("until")).alias("time")
    ).select("source", "source_size", "weight", (F.col("time") * F.col("weight")).alias("target"))


def _placed(docs: DataFrame, weights: Sequence[int], repeats: int, carry: Sequence[str]) -> DataFrame:
    """Every row with its source's figures and ``end``, the words its source has played by then."""
    slices = max(LEAST_SLICES, docs.count() // SLICE_ROWS)
    order = F.xxhash64("row.doc_id", F.lit("slice"))
    source = F.coalesce(F.concat(F.lit("="), "source"), F.lit("-"))
    sized = docs.select(F.struct(*carry).alias("row"), word_count(F.col("text")).alias("size"), source.alias("source"))
    # A source is cut into slices of its shuffled order, so that a large one
    # is spread over many tasks.
    sized = sized.withColumn("slice", F.pmod(order, F.lit(slices)))
    sums = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    sources = sums.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    named = sources.withColumn("source", F.when(F.col("source") != "-", F.expr("substring(source, 2)")))
    targets = source_targets(named, weights, repeats)
    targets = targets.withColumn("source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("-")))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("before", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0))).drop("slice_size")
    placed = sized.join(starts.join(targets, "source"), ["source", "slice"])
    within = Window.partitionBy("source", "slice").orderBy(F.xxhash64("row.doc_id"), "row.doc_id", "size")
    return placed.withColumn("end", F.col("before") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))


def _play(repeat: int | Column) -> Column:
    """The place of a document's play in the queue: its finish time; its source breaks ties."""
    time = (F.col("end") + repeat * F.col("source_size")) / F.col("weight")
    return F.struct(time.alias("time"), F.col("source").alias("source"))


def last_play(placed: DataFrame, repeats: int) -> Row | None:
    """The play during which the word budget is spent; None without any words.

    All plays are sorted by range.  The sums of the ranges tell in which of them
    the budget ends, and only that one is added up play by play.
    """
    plays = placed.where("size > 0").select("size", F.explode(F.array(*map(_play, range(repeats)))).alias("play"))
    queue = keep(plays.repartitionByRange("play").withColumn("range", F.spark_partition_id()), "plays")
    ranges = queue.groupBy("range").agg(F.sum("size").alias("words"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    summed = ranges.select(
        "range", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("before"), F.sum("words").over(Window.partitionBy()).alias("all")
    )
    # All documents together are the budget; the queue holds each ``repeats`` times.
    cut = summed.where(F.col("before") * repeats < F.col("all")).orderBy(F.desc("range")).first()
    if cut is None:
        return None
    earlier = Window.partitionBy("range").orderBy("play").rowsBetween(Window.unboundedPreceding, -1)
    played = F.coalesce(F.sum("size").over(earlier), F.lit(0)) + cut["before"]
    inside = queue.where(F.col("range") == cut["range"]).select("play", played.alias("played"))
    return inside.where(F.col("played") * repeats < cut["all"]).agg(F.max("play")).first()[0]


def schedule(
    docs: DataFrame, weights: Sequence[int] = WEIGHTS, repeats: int = REPEATS, carry: Sequence[str] = ("*",)
) -> DataFrame:
    """When each document plays, and how often the mix takes it.

    ``docs`` has doc_id, text and source.  The result holds the columns ``carry``
    of the input, doc_id among them, as the struct ``row``, and size, source_size, weight, target, play (finish time
    of the first play, and source) and copies.  The document during which the
    budget is spent is taken whole.
    """
    last = last_play(_placed(docs, weights, repeats, ["doc_id"]), repeats)
    placed = _placed(docs, weights, repeats, carry)
    copies = F.lit(0)
    if last is not None:
        end = F.struct(F.lit(last["time"]).alias("time"), F.lit(last["source"]).alias("source"))
        for repeat in range(repeats):
            copies = copies + F.when((F.col("size") > 0) & (_play(repeat) <= end), 1).otherwise(0)
    return placed.select("row", "size", "source_size", "weight", "target", "end", "source", _play(0).alias("play"), copies.alias("copies"))


def mix(docs: DataFrame, weights: Sequence[int] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """The mixed corpus: the input's rows, repeated as taken, in playing order."""
    taken = schedule(docs, weights, repeats).where("copies > 0")
    played = taken.select("*", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("repeat"))
    return played.orderBy(_play(F.col("repeat"))).select("row.*")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of all documents takes."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "source")
    # Only the size of a text matters here, so the text itself stays behind.
    return schedule(docs, carry=["doc_id"]).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )

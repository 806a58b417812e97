"""Audit how far the word distributions of sources lie apart, within each language.

Arrow kernels count terms inside the tasks that read the texts, so only partial
counts are shuffled.  A language keeps the terms that enough of its documents
hold.  Every source, and the language as a whole, gives each kept term a smoothed
share in whole billionths, and the audit reports

* ``pair``: for each source, every other source of the language by the summed
  difference of their shares;
* ``term``: for each source, the terms that it uses more than the language does.

All sums are whole numbers, so reruns agree to the last digit.  Differences of
sources are summed over shards of terms and blocks of sources of bounded size.

A null text, language or source counts as the empty string.  A source without
kept terms takes part with smoothed shares only.  Repeated rows count again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.llm.common import keep, table

# A term is a run of letters: everything but the ASCII characters that are none.
NO_LETTERS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
LEAST_DOCUMENTS = 30
SMOOTHING = 5
TOP_TERMS = 50
# Text that is split into terms at once.
SLICE_BYTES = 16 << 20
# Sources of a block, and shares of a shard that a task compares at once.
BLOCK_SOURCES, SHARD_SHARES = 256, 1 << 22


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows of about ``SLICE_BYTES`` of text; a longer text is one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        yield batch.slice(a, b - a)


def _counted(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Occurrences and documents of every term, per language and source.

    A text without terms gives the empty term, as do separators at either end.
    """
    text, lang, source = (pc.fill_null(rows[c], "") for c in ("text", "lang", "source"))
    split = pc.split_pattern_regex(pc.ascii_lower(text), pattern=NO_LETTERS)
    term = pc.list_flatten(split).dictionary_encode()
    lang, source = lang.dictionary_encode(), source.dictionary_encode()
    # Terms per document first, so that each document counts once.
    each = pa.table({"doc": pc.list_parent_indices(split), "term": term.indices})
    each = each.group_by(["doc", "term"], use_threads=False).aggregate([([], "count_all")])
    named = pa.table({
        "lang": lang.indices.take(each["doc"]),
        "source": source.indices.take(each["doc"]),
        "term": each["term"],
        "n": each["count_all"],
    })
    total = named.group_by(["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ("n", "count")])
    columns = [coded.dictionary.take(total[name].combine_chunks()) for name, coded in (("lang", lang), ("source", source), ("term", term))]
    return pa.RecordBatch.from_arrays([*columns, *(total[c].combine_chunks() for c in ("n_sum", "n_count"))], ["lang", "source", "term", "n", "docs"])


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n and docs: occurrences, and documents with the term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from map(_counted, _slices(batch))

    partial = docs.select("text", "lang", "source").mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")
    return partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: str, total: str, terms: str) -> Column:
    """The smoothed share of a term in billionths, at least 1; exact for any count."""
    return F.expr(f"1 + (1000000000 * cast({n} + {SMOOTHING} as decimal(20, 0))) div (cast({total} as decimal(20, 0)) + {SMOOTHING} * {terms})")


def _compare(key: tuple, shard: pa.Table) -> pa.Table:
    """Summed differences of shares between the sources of two blocks, over one shard."""
    low, high = key[2].as_py(), key[3].as_py()
    source = shard["source"].combine_chunks().dictionary_encode()
    term = shard["term"].combine_chunks().dictionary_encode()
    row, column = source.indices.to_numpy(), term.indices.fill_null(-1).to_numpy()
    share, block = shard["share"].to_numpy(), shard["block"].to_numpy()
    # Rows without a term hold the share of all terms that a source lacks.
    lacking = column < 0
    n = len(source.dictionary)
    rest, of_block = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    rest[row[lacking]], of_block[row[lacking]] = share[lacking], block[lacking]
    shares = np.repeat(rest[:, None], len(term.dictionary), axis=1)
    shares[row[~lacking], column[~lacking]] = share[~lacking]
    one, other = np.flatnonzero(of_block == low), np.flatnonzero(of_block == high)
    apart = np.array([np.abs(shares[other] - shares[a]).sum(axis=1) for a in one], dtype=np.int64).reshape(len(one), len(other))
    a, b = np.repeat(one, len(other)), np.tile(other, len(one))
    apart = apart.ravel()
    if low == high:
        a, b, apart = a[a != b], b[a != b], apart[a != b]
    else:
        a, b, apart = np.concatenate([a, b]), np.concatenate([b, a]), np.tile(apart, 2)
    return pa.table({
        "lang": pa.array([key[0].as_py()] * len(a), pa.string()),
        "source": source.dictionary.take(pa.array(a)),
        "item": source.dictionary.take(pa.array(b)),
        "apart": apart,
        "seen": np.full(len(a), len(term.dictionary), dtype=np.int64),
        "gap": np.abs(rest[a] - rest[b]),
    })


def source_distances(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """lang, source, item and value for every ordered pair of sources of a language.

    ``shares`` has lang, source, term and share where a source has the term;
    ``sources`` has lang, source, terms (kept in the language) and rest, the share
    of each term that the source lacks.
    """
    langs = sources.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.first("terms").alias("terms"))
    blocks = F.ceil(F.col("n") / BLOCK_SOURCES).cast("int")
    width = F.least("n", F.lit(2 * BLOCK_SOURCES))
    shards = F.greatest(F.ceil(F.col("terms") * width / SHARD_SHARES), F.lit(1)).cast("int")
    langs = langs.select("lang", blocks.alias("blocks"), shards.alias("shards"))
    every = sources.join(langs, "lang").select(
        "lang", "source", F.lit(None).cast("string").alias("term"), F.col("rest").alias("share"), "blocks",
        F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"),
    )
    held = shares.join(langs, "lang").select(
        "lang", "source", "term", "share", "blocks", F.pmod(F.xxhash64("term"), F.col("shards")).cast("int").alias("shard")
    )
    rows = held.unionByName(every).withColumn("block", F.pmod(F.xxhash64("source"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select("lang", "shard", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "source", "term", "share", "block")
    parts = rows.groupBy("lang", "shard", "low", "high").applyInArrow(
        _compare, "lang string, source string, item string, apart bigint, seen bigint, gap bigint"
    )
    summed = parts.groupBy("lang", "source", "item").agg(F.sum("apart").alias("apart"), F.sum("seen").alias("seen"), F.first("gap").alias("gap"))
    # Terms that neither block holds differ by the same gap each.
    terms = sources.select("lang", "terms").distinct()
    return summed.join(terms, "lang").select("lang", "source", "item", (F.col("apart") + (F.col("terms") - F.col("seen")) * F.col("gap")).alias("value"))


def audit(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """The audit of documents (text, lang, source): lang, source, part, item, value, rank."""
    counts = keep(term_counts(docs), "term-counts")
    kept = counts.where("term != ''").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    kept = kept.where(F.col("docs") >= least_documents).drop("docs")
    held = keep(counts.select("lang", "source", "term", "n").join(kept, ["lang", "term"]), "kept-terms")
    # Every kept term has its whole count in ``held``.
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = held.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = counts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    sources = sources.fillna(0, ["terms", "total", "lang_total"])
    sources = sources.withColumn("rest", F.when(F.col("terms") > 0, _share("0", "total", "terms")).otherwise(0))
    sources = keep(sources, "sources")
    shares = held.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", _share("n", "total", "terms").alias("share"), _share("lang_n", "lang_total", "terms").alias("usual")
    )
    pairs = source_distances(shares, sources.select("lang", "source", "terms", "rest"))
    more = shares.where("share > usual").select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = pairs.select("*", F.lit("pair").alias("part"), rank.alias("rank")).select(columns)
    return pairs.unionByName(more.select("*", F.lit("term").alias("part"), rank.alias("rank")).where(F.col("rank") <= top).select(columns))


def audit_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of all documents lie apart, and by which terms."""
    return audit(table(spark, folder, "documents"))

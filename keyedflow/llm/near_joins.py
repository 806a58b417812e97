"""Join near-duplicate documents by the Jaccard similarity of word n-grams.

Every document gets MinHash values of its five-word shingles, in bands of several
rows.  Their numbers follow the similarity asked for: a pair at that similarity
shares a band with a probability of at least ``RECALL``, a closer pair more surely.

1. Documents with equal shingle sets form one class, which takes part once.
2. Classes that share a band hash are candidates.  Of buckets with the same
   members only one is kept.  A bucket is cut into chunks of bounded size, and
   every pair of chunks is compared by a task of its own.
3. A task compares full shingle sets, and counts a pair only in the first band
   that it shares.  It returns each class with its number of links and the
   smallest class that it is connected to there, never the pairs themselves.
4. Connected classes form a group.

Texts with fewer than five words are one shingle.  Texts without any word are
copies of each other.  A null id or text is a value like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, log1p

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.common import keep, table

WIDTH = 5
SIMILARITY = 0.8
# Least chance of finding a pair that is just similar enough.
RECALL = 0.995
# MinHash values of a document, at most, unless one row a band takes more.
HASHES = 48
# Most classes and shingles of a chunk.
CHUNK_CLASSES, CHUNK_SHINGLES = 512, 1 << 18


def _odd_numbers(n: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_PLACES = _odd_numbers(WIDTH, seed=WIDTH)


def banding(similarity: float, recall: float = RECALL) -> tuple[int, int]:
    """Numbers of bands and of rows a band for a least similarity and recall.

    A pair shares a band of r rows with probability similarity ** r.  More rows
    leave fewer false candidates but need more bands, so the most rows that
    ``HASHES`` values allow are taken.
    """
    if not 0 < similarity <= 1 or not 0 < recall < 1:
        raise ValueError(f"similarity {similarity} or recall {recall} is out of range")

    def bands(rows: int) -> int:
        return ceil(log(1 - recall) / log1p(-(similarity**rows))) if similarity < 1 else 1

    rows = max((r for r in range(2, HASHES + 1) if r * bands(r) <= HASHES), default=1)
    return bands(rows), rows


def shingles(text: str | None) -> np.ndarray:
    """The distinct 64-bit hashes of all runs of five words, sorted."""
    import xxhash

    split = (text or "").split()
    words = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in split), dtype=np.uint64, count=len(split))
    if not len(words):
        return words
    n = max(1, len(words) - WIDTH + 1)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(min(WIDTH, len(words))):
        total += words[k : k + n] * _PLACES[k]
    total ^= total >> np.uint64(32)
    return np.unique(total * _PLACES[0])


def band_hashes(found: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One hash per band of the MinHash values of a shingle set.

    ``factors`` has a row per band and an odd number per MinHash value.
    """
    least = np.full(factors.size, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(found), 4096):
        values = found[at : at + 4096, None] * factors.ravel()
        values ^= values >> np.uint64(29)
        np.minimum(least, (values * _PLACES[1]).min(axis=0), out=least)
    bands = least.reshape(factors.shape) * factors[0]
    return (bands ^ (bands >> np.uint64(31))).sum(axis=1, dtype=np.uint64).view(np.int64)


def signatures(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id, text_key, set_key, n_shingles and band hashes of every document."""
    bands, rows = banding(similarity)
    factors = _odd_numbers(bands * rows, seed=rows).reshape(bands, rows)

    @F.pandas_udf("set_key binary, n_shingles int, bands array<bigint>")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        import xxhash

        for texts in batches:
            sets = [shingles(t) for t in texts]
            yield pd.DataFrame({
                "set_key": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                "n_shingles": [len(s) for s in sets],
                "bands": [band_hashes(s, factors) for s in sets],
            })

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), sign("text").alias("s")).select("doc_id", "text_key", "s.*")


def _compare(rows: pd.DataFrame, band: int, crossed: bool, similarity: float) -> pd.DataFrame:
    """Links and smallest connected class of all classes of one or two chunks."""
    rows = rows.drop_duplicates("class").sort_values("class", ignore_index=True)
    sets = [shingles(t) for t in rows["text"]]
    sizes = np.array([len(s) for s in sets])
    n = len(sets)
    every, code, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), sizes)
    # A shingle of one class alone can't be shared.
    shared = seen > 1
    column = np.cumsum(shared) - 1
    mine = shared[code]
    owner, code = owner[mine], column[code[mine]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    common = np.zeros((n, n), dtype=np.float32)
    step = 4096
    cuts = np.searchsorted(code, np.arange(0, int(shared.sum()) + step, step))
    for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
        part = np.zeros((n, step), dtype=np.float32)
        part[owner[a:b], code[a:b] - k * step] = 1
        common += part @ part.T
    linked = common >= np.float32(similarity) * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    np.fill_diagonal(linked, False)
    bands = np.stack(rows["bands"].to_numpy())
    for k in range(band):
        linked &= bands[:, None, k] != bands[None, :, k]
    if crossed:
        chunk = rows["chunk"].to_numpy()
        linked &= chunk[:, None] != chunk[None, :]
    least = np.arange(n)
    while True:
        nearest = np.where(linked, least[None, :], n).min(axis=1, initial=n)
        new = np.minimum(least, nearest)
        new = new[new]
        if (new == least).all():
            break
        least = new
    links = linked.sum(axis=1)
    ids = rows["class"].to_numpy()
    return pd.DataFrame({"class": ids, "least": ids[least], "links": links})[links > 0]


def connected(edges: DataFrame) -> DataFrame:
    """Connected components of edges (a, b): every vertex and its smallest."""
    edges = keep(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        # Every vertex links its larger neighbours, then its smaller ones, to the
        # smallest it knows; stars remain when nothing changes.
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = keep(small.union(least).distinct(), "edges")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("vertex"), F.col("b").alias("least"))
        before = now


def near_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document (doc_id, text): its group and its links.

    ``class_id`` is the smallest doc_id of the group, ``copies`` the number of
    documents with the same shingles, and ``links`` the number of different
    shingle sets that are similar enough.  ``first`` marks one row of each group;
    ``text_key`` tells rows with the same doc_id apart.
    """
    signed = keep(signatures(docs, similarity).withColumn("row_no", F.monotonically_increasing_id()), "signatures")
    classes = keep(
        signed.groupBy("set_key").agg(
            F.min("row_no").alias("class"),
            F.count(F.lit(1)).alias("copies"),
            F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key", "row_no")).alias("head"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("bands").alias("bands"),
        ),
        "classes",
    )
    banded = classes.where("n_shingles > 0").select("class", "n_shingles", F.posexplode("bands").alias("band", "hash"))
    buckets = banded.groupBy("band", "hash").agg(
        F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("size"), F.min("class").alias("least"), F.bit_xor(F.xxhash64("class")).alias("members")
    ).where("n > 1")
    buckets = buckets.groupBy("n", "least", "members").agg(F.min(F.struct("band", "hash", "size")).alias("b")).select("n", "b.*")
    chunks = F.ceil(F.greatest(F.col("n") / CHUNK_CLASSES, F.col("size") / CHUNK_SHINGLES)).cast("int")
    members = banded.join(buckets.select("band", "hash", chunks.alias("chunks")), ["band", "hash"])
    chunk = F.pmod(F.xxhash64("class"), F.col("chunks")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other")
    members = members.select("class", "band", "hash", chunk.alias("chunk"), others)
    members = members.withColumns({"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")}).drop("other")
    heads = classes.select("class", "bands", F.col("head.doc_id").alias("doc_id"), F.col("head.text_key").alias("text_key"))
    needed = heads.join(members.select("class").distinct(), "class", "left_semi")
    texts = docs.select(F.col("doc_id").alias("id"), "text", F.xxhash64("text").alias("key"))
    texts = texts.join(needed, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key"))).select("class", "bands", "text")

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return _compare(rows, key[0], key[2] != key[3], similarity)

    found = keep(
        texts.join(members, "class").groupBy("band", "hash", "low", "high").applyInPandas(compare, "class bigint, least bigint, links bigint"),
        "links",
    )
    groups = connected(found.select(F.col("class").alias("a"), F.col("least").alias("b")))
    links = found.groupBy("class").agg(F.sum("links").alias("links"))
    placed = classes.join(groups.withColumnRenamed("vertex", "class"), "class", "left").join(links, "class", "left")
    placed = placed.withColumn("group", F.coalesce("least", "class"))
    firsts = placed.groupBy("group").agg(F.min("head").alias("first"))
    placed = placed.join(firsts, "group").select("set_key", "copies", F.coalesce("links", F.lit(0)).alias("links"), "first")
    return signed.join(placed, "set_key").select(
        "doc_id",
        F.col("first.doc_id").alias("class_id"),
        "copies",
        "links",
        (F.col("row_no") == F.col("first.row_no")).alias("first"),
        "text_key",
    )


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents without near duplicates: the smallest doc_id of each group stays."""
    chosen = keep(near_groups(docs.select("doc_id", "text"), similarity).where("first").select("doc_id", "text_key"), "chosen")
    chosen = chosen.select(F.col("doc_id").alias("chosen_id"), F.col("text_key").alias("chosen_key"))
    key = F.xxhash64("text")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), key.alias("key"))
    once = rows.join(chosen, F.col("id").eqNullSafe(F.col("chosen_id")) & (F.col("key") == F.col("chosen_key")), "left_semi")
    # Rows that repeat both id and text are one document.
    return once.dropDuplicates(["id", "key"]).select("row.*")


def join_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_groups(table(spark, folder, "documents").select("doc_id", "text")).drop("first", "text_key")

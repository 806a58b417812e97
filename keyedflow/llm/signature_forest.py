"""Group near-duplicate documents with a forest of sorted MinHash signatures.

Every document gets 80 MinHash values of its four-word shingles.  Each of 20 trees
orders the signatures from another starting value on, so documents that share a
prefix of an order are probably alike: at a similarity of 0.8, all trees miss a
pair with a probability of 3 in 100,000.

1. Documents with equal shingle sets form one class, which takes part once.
2. In every tree, a class is compared with those that share its prefix.  The
   depth of the prefix follows the region: four values where classes are few, more
   where they crowd, so that a task only ever holds a bounded number.
3. A task compares full shingle sets and returns which classes it links.
4. Classes of a crowded region that are still apart then are compared in full,
   chunk by chunk.  Copies that are linked already cost nothing there, so a large
   group of copies isn't compared pair by pair.
5. Linked classes form a component.

Texts of fewer than four words are one shingle.  A text without words is linked
with nothing, nor is a null text.  ASCII letters match in either case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.common import keep, table
from keyedflow.llm.near_joins import connected

WIDTH = 4
SIMILARITY = 0.8
TREES = 20
# Values of a prefix: the least, and those tried where a region is crowded.
DEPTHS = (4, 8, 16)
# Most classes and shingles that are compared with each other at once.
GROUP_CLASSES, GROUP_SHINGLES = 512, 1 << 19
# Most rows of ids that a join sends whole to every executor, some 400 MB.
SENT_ROWS = 1 << 23

_RANDOM = np.random.default_rng(WIDTH)
_VALUES = TREES * DEPTHS[0]
_FACTORS = _RANDOM.integers(0, 1 << 31, _VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_PLACES = _RANDOM.integers(0, 1 << 63, WIDTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """The distinct 64-bit hashes of all runs of four words, sorted."""
    import xxhash

    # Bytes know only ASCII letters and white space.
    split = (text or "").encode().lower().split()
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, split), dtype=np.uint64, count=len(split))
    if not len(words):
        return words
    n = max(1, len(words) - WIDTH + 1)
    total = np.full(n, min(len(words), WIDTH), dtype=np.uint64)
    for k in range(min(WIDTH, len(words))):
        total += words[k : k + n] * _PLACES[k]
    total ^= total >> np.uint64(32)
    return np.unique(total * _PLACES[0])


def signature(found: np.ndarray) -> bytes:
    """The MinHash values of a shingle set, four bytes each."""
    least = np.full(_VALUES, np.iinfo(np.uint32).max, dtype=np.uint32)
    short = (found >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(least, (short[at : at + 2048, None] * _FACTORS).min(axis=0), out=least)
    return least.tobytes()


def signed_classes(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows (row_no, doc_id, text) with their set_key, and one row per shingle set."""

    @F.arrow_udf("struct<set_key:binary,n_shingles:int,signature:binary>")
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import xxhash

        for texts in batches:
            sets = [shingles(t.as_py()) for t in texts]
            columns = [
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array([len(s) for s in sets], pa.int32()),
                pa.array([signature(s) for s in sets], pa.binary()),
            ]
            yield pa.StructArray.from_arrays(columns, ["set_key", "n_shingles", "signature"])

    signed = keep(rows.select("*", sign("text").alias("s")).select("row_no", "doc_id", "text", "s.*"), "signed")
    classes = signed.groupBy("set_key").agg(
        F.min("row_no").alias("class"), F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")
    )
    return signed, keep(classes, "classes")


def _prefix(depth: int) -> Column:
    """The hashed prefix of a class in the order of its tree."""
    turned = F.concat("signature", F.substring("signature", 1, 4 * depth))
    return F.xxhash64("tree", F.substr(turned, 4 * DEPTHS[0] * F.col("tree") + 1, F.lit(4 * depth)))


def _with_sizes(places: DataFrame) -> DataFrame:
    """Regions with several classes; of those with the same members only one."""
    sizes = places.groupBy("region").agg(
        F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("size"), F.min("class").alias("least"), F.bit_xor(F.xxhash64("class")).alias("members")
    )
    return sizes.where("n > 1").groupBy("n", "least", "members").agg(F.min(F.struct("region", "size")).alias("r")).select("r.region", "n", "r.size")


def sent(written: DataFrame) -> DataFrame:
    """A written table of ids, sent whole if it has few rows, so that texts and signatures aren't shuffled for it."""
    return F.broadcast(written) if written.count() <= SENT_ROWS else written


def _parts(n: str, size: str) -> Column:
    return F.ceil(F.greatest(F.col(n) / GROUP_CLASSES, F.col(size) / GROUP_SHINGLES)).cast("int")


def forest_groups(classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Groups of classes to compare (part, class), and the members of crowded regions."""
    signatures = classes.where("n_shingles > 0").select("class", "n_shingles", "signature")
    places = signatures.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))))
    groups: list[DataFrame] = []
    crowded = None
    for depth in DEPTHS:
        # The signatures stay behind; only crowded classes need them again.
        located = places.select("class", "n_shingles", "tree", _prefix(depth).alias("region"))
        regions = _with_sizes(located.select("region", "class", "n_shingles")).withColumn("parts", _parts("n", "size"))
        shared = keep(located.join(sent(keep(regions, "sizes")), "region"), "regions")
        groups.append(shared.where("parts = 1").select(F.xxhash64(F.lit(depth), "region").alias("part"), "class"))
        dense = keep(shared.where("parts > 1"), "dense")
        places = signatures.join(sent(dense.select("class", "tree")), "class")
        if crowded is None:
            crowded = dense.select("region", "class", "n_shingles")
    # Classes that even the deepest prefix doesn't tell apart are dealt at random,
    # differently in every tree.
    dealt = F.pmod(F.xxhash64("class", "tree"), F.col("parts"))
    groups.append(dense.select(F.xxhash64("region", dealt).alias("part"), "class"))
    every = groups[0]
    for more in groups[1:]:
        every = every.unionByName(more)
    return keep(every, "groups"), crowded


def linked(ids: np.ndarray, texts: list[str], similarity: float) -> np.ndarray:
    """The smallest id that each text is connected to, by links among these texts."""
    sets = [shingles(t) for t in texts]
    sizes = np.array([len(s) for s in sets])
    n = len(sets)
    _, code, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), sizes)
    # A shingle of one text alone can't be shared.
    shared = seen > 1
    column = np.cumsum(shared) - 1
    mine = shared[code]
    owner, code = owner[mine], column[code[mine]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    common = np.zeros((n, n), dtype=np.int64)
    step = max(4096, (1 << 21) // n)
    cuts = np.searchsorted(code, np.arange(0, int(shared.sum()) + step, step))
    for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
        part = np.zeros((n, min(step, int(shared.sum()) - k * step)), dtype=np.float32)
        part[owner[a:b], code[a:b] - k * step] = 1
        common += np.rint(part @ part.T).astype(np.int64)
    near = 1000 * common >= round(1000 * similarity) * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(near, True)
    order = np.argsort(ids)
    near = near[order][:, order]
    least = np.arange(n)
    while True:
        new = np.where(near, least[None, :], n).min(axis=1)
        new = new[new]
        if (new == least).all():
            break
        least = new
    found = np.empty(n, dtype=ids.dtype)
    found[order] = ids[order][least]
    return found


def _links(groups: DataFrame, keys: list[str], texts: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) among the classes of each group."""

    def compare(rows: pa.Table) -> pa.Table:
        ids = rows["class"].to_numpy()
        least = linked(ids, rows["text"].to_pylist(), similarity)
        return pa.table({"a": ids[least != ids], "b": least[least != ids]})

    return keep(texts.join(sent(groups), "class").groupBy(*keys).applyInArrow(compare, "a bigint, b bigint").distinct(), "links")


def _leftovers(crowded: DataFrame, components: DataFrame) -> DataFrame:
    """Chunks of crowded regions to compare: all but the largest component with itself.

    Chunks are numbered with those outside the largest component first; a pair
    of chunks (low, high) is compared if the first is such a one.
    """
    members = crowded.join(components, crowded["class"] == components["vertex"], "left")
    members = members.select("region", "class", "n_shingles", F.coalesce("least", "class").alias("component"))
    sizes = members.groupBy("region", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("size"))
    regions = sizes.groupBy("region").agg(
        F.max(F.struct("n", "component", "size")).alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size")
    ).where("n > main.n")
    regions = regions.select("region", "main", (F.col("n") - F.col("main.n")).alias("n"), (F.col("size") - F.col("main.size")).alias("size"))
    regions = regions.select("region", F.col("main.component").alias("main"), _parts("n", "size").alias("outside"), _parts("main.n", "main.size").alias("inside"))
    inside = F.col("component") == F.col("main")
    draw = F.xxhash64("class")
    chunk = F.when(inside, F.col("outside") + F.pmod(draw, F.col("inside"))).otherwise(F.pmod(draw, F.col("outside")))
    last = F.when(inside, F.col("outside")).otherwise(F.col("outside") + F.col("inside")) - 1
    placed = members.join(regions, "region").select("region", "class", chunk.alias("chunk"), F.explode(F.sequence(F.lit(0), last)).alias("other"))
    return placed.select("region", "class", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"))


def components(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document (doc_id, text): doc_id, n_shingles, component_id and kept.

    ``component_id`` is the smallest doc_id that a chain of links reaches, and
    ``kept`` marks the document that has it.  Rows that repeat a doc_id are all
    kept or all dropped; a null id is never the smallest, unless it is alone.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row_no"), "doc_id", "text")
    signed, classes = signed_classes(rows)
    groups, crowded = forest_groups(classes)
    texts = signed.select(F.col("row_no").alias("class"), "text")
    links = _links(groups, ["part"], texts, similarity)
    found = connected(links)
    # Written first, so that the texts are only shuffled for chunks that exist.
    leftovers = keep(_leftovers(crowded, found), "leftovers")
    if not leftovers.isEmpty():
        more = _links(leftovers, ["region", "low", "high"], texts, similarity)
        found = connected(found.select(F.col("vertex").alias("a"), F.col("least").alias("b")).union(more))
    placed = classes.join(found, classes["class"] == found["vertex"], "left").withColumn("component", F.coalesce("least", "class"))
    firsts = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    placed = placed.join(firsts, "component").select("set_key", "component_id")
    alone = F.col("n_shingles") == 0
    component = F.when(alone, F.col("doc_id")).otherwise(F.col("component_id"))
    return signed.join(placed, "set_key").select(
        "doc_id", F.col("n_shingles").cast("bigint").alias("n_shingles"), component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return components(table(spark, folder, "documents"))

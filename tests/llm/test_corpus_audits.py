"""The source audit, the signature forest and periodic runs, against plain Python."""

from __future__ import annotations

import collections
import random
import re

import pytest
from pyspark.sql import functions as F

from keyedflow.llm import periodic_runs, signature_forest, source_audit

WORDS = [a + b for a in "bcdfghklmnprst" for b in ("a", "en", "or", "ill")]
DOCS = "doc_id bigint, text string, lang string, source string, class string"


def text_of(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def plain_audit(rows: list[tuple], least: int, top: int) -> set[tuple]:
    terms = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    groups, langs, seen = (collections.defaultdict(collections.Counter) for _ in range(3))
    for text, lang, source in rows:
        found = terms.findall((text or "").translate(lower))
        groups[lang or "", source or ""].update(found)
        langs[lang or ""].update(found)
        seen[lang or ""].update(set(found))
    result = set()
    for (lang, source), counts in groups.items():
        kept = [t for t, n in seen[lang].items() if n >= least]

        def shares(c, kept=kept):
            total = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 5) // total for t in kept}

        mine, usual = shares(counts), shares(langs[lang])
        pairs = [(-sum(abs(mine[t] - q) for t, q in shares(c).items()), o.encode()) for (at, o), c in groups.items() if at == lang and o != source]
        more = [(usual[t] - mine[t], t.encode()) for t in kept if counts[t] and mine[t] > usual[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(more)[:top])):
            result |= {(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)}
    return result


def test_source_audit_equals_plain_counts(spark, monkeypatch):
    odd = [None, "", "123 !!", "ÀB àb İX 漢字kanji", "ABC abc\x7fd_e"]
    rows = [(i, text_of(i, 40) + f" w{i % 7}Q é{i % 3}É", ("en", "fr")[i % 2], f"s{i % 11 * (i % 3)}", "x") for i in range(300)]
    rows += [(1000 + i, t, lang, source, "y") for i, t in enumerate(odd) for lang, source in ((None, None), ("", "a"), ("en", None), ("only", "s1"))]
    df = spark.createDataFrame([*rows, rows[0]], DOCS)
    want = plain_audit([r[1:4] for r in [*rows, rows[0]]], 20, 5)
    assert set(map(tuple, source_audit.audit(df, 20, 5).collect())) == want
    # Several blocks of sources and shards of terms, and texts counted in slices.
    monkeypatch.setattr(source_audit, "BLOCK_SOURCES", 4)
    monkeypatch.setattr(source_audit, "SHARD_SHARES", 100)
    monkeypatch.setattr(source_audit, "SLICE_BYTES", 2000)
    assert set(map(tuple, source_audit.audit(df, 20, 5).collect())) == want
    assert source_audit.audit(df.limit(0)).count() == 0


def shingles_of(text: str | None) -> frozenset:
    w = (text or "").encode().lower().split()
    return frozenset(tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))) if w else frozenset()


def plain_components(texts: list[str | None]) -> list[int]:
    sets = [shingles_of(t) for t in texts]
    least = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(least[i], least[j]), min(least[i], least[j])
                least = [new if x == old else x for x in least]
    return least


def edited(text: str, seed: int, changes: int) -> str:
    split = text.split()
    for at in random.Random(seed).sample(range(len(split)), changes):
        split[at] = f"new{seed}"
    return " ".join(split)


@pytest.mark.parametrize("most", [512, 6])
def test_forest_components_equal_all_pairs(spark, monkeypatch, most):
    # With at most six texts a group, the copies crowd and are told apart by depth.
    monkeypatch.setattr(signature_forest, "GROUP_CLASSES", most)
    texts = [edited(text_of(seed, 150), 100 * seed + i, i % 6) for seed in range(4) for i in range(30)]
    texts += [None, "", " \n\t", "One two", "one TWO", "one two\x85", text_of(9, 3000), text_of(9, 3000).upper(), "É a b c", "é a b c"]
    df = spark.createDataFrame([(i, t, "class") for i, t in enumerate(texts)], "doc_id bigint, text string, component string")
    got = {r.doc_id: r for r in signature_forest.components(df).collect()}
    assert [got[i].component_id for i in range(len(texts))] == plain_components(texts)
    assert [got[i].n_shingles for i in range(len(texts))] == [len(shingles_of(t)) for t in texts]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


@pytest.mark.parametrize("most", [0, 1 << 23])
def test_forest_shuffles_texts_only_for_many_groups(spark, monkeypatch, most):
    monkeypatch.setattr(signature_forest, "SENT_ROWS", most)
    joined = []
    keep = signature_forest.keep

    def watched(df, name):
        if name == "links":
            joined.append(df._jdf.queryExecution().optimizedPlan().toString())
        return keep(df, name)

    monkeypatch.setattr(signature_forest, "keep", watched)
    texts = [edited(text_of(seed, 150), 100 * seed + i, i) for seed in range(4) for i in range(3)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.component_id for r in signature_forest.components(df).collect()}
    assert [got[i] for i in range(len(texts))] == plain_components(texts)
    assert ["strategy=broadcast" in plan for plan in joined] == [most > 0] * len(joined) != []


def test_forest_takes_repeated_ids_and_empty_tables(spark):
    df = spark.createDataFrame([(3, "a b c d e"), (3, "a b c d e"), (None, "a b c d e"), (None, "alone"), (4, "x")], "doc_id bigint, text string")
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in signature_forest.components(df).collect()), key=str)
    assert got == [(3, 3, True), (3, 3, True), (4, 4, True), (None, 3, False), (None, None, True)]
    assert signature_forest.components(df.limit(0)).count() == 0


def plain_runs(w: list[str]) -> list[tuple]:
    found: set[tuple] = set()
    for q in range(1, len(w) // 4 + 1):
        k = 0
        while k < len(w) - q:
            start = k
            while k < len(w) - q and w[k] == w[k + q]:
                k += 1
            length = k - start + q
            if length >= max(6, 4 * q) and not any((start, length, p) in found for p in range(1, q)):
                found.add((start, length, q))
            k += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_periodic_runs_equal_plain_search(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "BATCH_PLACES", 50)
    texts: list[str | None] = [None, "", " \t", "a " * 5, "a " * 6, "x y z w " * 5000, "a\x85 " * 9]
    for seed in range(300):
        r = random.Random(seed)
        parts = [" ".join(r.choices("ab" if seed % 2 else "abcdefg", k=r.randrange(1, 9))) for _ in range(r.randrange(1, 6))]
        texts.append(" ".join(" ".join([p] * r.randrange(1, 12)) for p in parts))
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    found = df.select("doc_id", periodic_runs.periodic_runs(F.col("text")).alias("f")).select("doc_id", "f.*")
    for r in found.withColumn("best", periodic_runs.most_repeated(F.col("runs"))).collect():
        w = [b.decode() for b in (texts[r.doc_id] or "").encode().split()]
        want = plain_runs(w) if len(w) < 1000 else [(0, len(w), 4)]
        assert list(map(tuple, r.runs)) == want
        dropped = {i for start, length, q in want for i in range(start + q, start + length)}
        assert r.collapsed == " ".join(x for i, x in enumerate(w) if i not in dropped)
        assert (tuple(r.best) if r.best else None) == (max(want, key=lambda s: (s[1] / s[2], -s[0], -s[2])) if want else None)
    assert df.limit(0).select(periodic_runs.periodic_runs(F.col("text"))).count() == 0

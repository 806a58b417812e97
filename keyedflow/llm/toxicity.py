"""Toxicity scores from a weighted lexicon.

Texts are folded first: case and accents go, look-alike letters and digits turn
into the letters that they stand for, invisible characters go, and everything
else that is no letter or digit ends a word.  An Aho-Corasick
automaton then finds all lexicon entries in one pass.  An entry matches at the
start of a word, so it also covers inflected forms.  Words need white space or
marks between them.  Matches at any word of an exception phrase don't count.

An entry's weight is the odds that a document of average length with this entry
is toxic.  The odds fall as a text gets longer, because it holds more words by
chance.  The score is the probability that at least one match is meant.  A text
without matches scores 0, also a null or empty one.

Some word starts also occur in clean texts, but less densely.  Such an entry has
a ``Rate``: its odds rise with every match and fall with the text's length.

``fit_lexicon`` learns entries and weights from labelled documents: word starts
that occur in toxic documents far more often than chance explains.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.common import keep, table

# Labelled documents that a lexicon is fitted to, at most; the smallest hashes
# of their ids are taken.
TRAINING = 12_000
SHORTEST, LONGEST = 3, 10
# Least share of toxic documents among those that an entry occurs in.
PRECISION = 0.95
# How much denser an entry that clean texts also hold must be in toxic ones.
LEAST_RATIO = 5
# Characters of a document of average length.
AVERAGE_LENGTH = 3000
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "pond scum")

# Cyrillic and Greek letters that look like Latin ones, and digits and signs
# written for letters.
LOOKALIKES = dict(zip("авекмнорстухіјѕԁαβεικνορτυχ013457@$", "abekmhopctyxijsdabeikvoptuxoieastas", strict=True))
FOLD = str.maketrans({chr(c): " " for c in range(128) if not chr(c).isalnum()} | LOOKALIKES)
ACCENTS = regex.compile(r"[\u0300-\u036f\p{Cf}]+")
WORD_ENDS = regex.compile(r"[^\p{L}\p{M}\p{N}]+")


class Rate(NamedTuple):
    """An entry that is denser in toxic texts than in clean ones."""

    prior: float
    """Odds that any document is toxic."""
    ratio: float
    """How much denser it is in toxic texts."""
    excess: float
    """Further matches per character in toxic texts."""

    def odds(self, matches: int, size: int) -> float:
        return self.prior * math.exp(min(matches * math.log(self.ratio) - size * self.excess, 100.0))


def fold(text: str) -> str:
    """Lower-case letters between single marks of white space."""
    text = text.lower()
    if not text.isascii():
        text = ACCENTS.sub("", unicodedata.normalize("NFKD", text)).translate(FOLD)
        return f" {WORD_ENDS.sub(' ', text)} "
    return f" {text.translate(FOLD)} "


def word_starts(folded: Column) -> Column:
    """The distinct starts of all words of a folded text, as lexicon entries."""
    words = F.filter(F.array_distinct(F.split(folded, " ")), lambda w: F.char_length(w) >= SHORTEST)
    starts = F.transform(
        words,
        lambda w: F.transform(
            F.sequence(F.lit(SHORTEST), F.least(F.char_length(w), F.lit(LONGEST))), lambda n: F.substr(w, F.lit(1), n)
        ),
    )
    return F.array_distinct(F.flatten(starts))


def _rates(sample: DataFrame, starts: list[str], prior: float) -> dict[str, Rate]:
    """Densities of word starts in a sample (toxic, folded), among texts that hold them."""
    if not starts:
        return {}

    @F.pandas_udf("array<struct<start:string,n:bigint>>")
    def matches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import ahocorasick

        entries = ahocorasick.Automaton()
        for start in starts:
            entries.add_word(f" {start}", start)
        entries.make_automaton()
        for texts in batches:
            counts = [Counter(start for _, start in entries.iter(t)) for t in texts]
            yield pd.Series([[{"start": s, "n": n} for s, n in c.items()] for c in counts], dtype="object")

    found = sample.select("toxic", F.char_length("folded").alias("size"), F.explode(matches("folded")).alias("m"))
    density = [F.sum(F.when(F.col("toxic") == t, F.col("m.n"))) / F.sum(F.when(F.col("toxic") == t, F.col("size"))) for t in (0, 1)]
    rates = found.groupBy("m.start").agg(density[0].alias("clean"), density[1].alias("bad")).where(F.col("bad") > LEAST_RATIO * F.col("clean"))
    # Of nested starts, the one that tells most per character of text stays.
    chosen: dict[str, Rate] = {}
    for r in sorted(rates.collect(), key=lambda r: (r.bad - r.clean - r.bad * math.log(r.bad / r.clean), r.start)):
        if not any(r.start.startswith(c) or c.startswith(r.start) for c in chosen):
            chosen[r.start] = Rate(prior, r.bad / r.clean, r.bad - r.clean)
    return chosen


def fit_lexicon(docs: DataFrame, labels: DataFrame) -> dict[str, float | Rate]:
    """Weights of word starts, learned from labels (doc_id, toxic).

    The sample is bounded by ``TRAINING``, so its ids may be broadcast and the
    entries that pass the test fit the driver.
    """
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING)

    @F.pandas_udf("string")
    def folded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fold(t or "") for t in texts], dtype="object")

    texts = docs.join(F.broadcast(sample), "doc_id").select("toxic", folded("text").alias("folded"))
    marked = texts.select("toxic", word_starts(F.col("folded")).alias("starts"))
    sizes = docs.join(F.broadcast(sample), "doc_id").agg(F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good")).first()
    if not sizes.bad or not sizes.good:
        return {}
    share = sizes.bad / (sizes.bad + sizes.good)
    counts = marked.select("toxic", F.explode("starts").alias("start")).groupBy("start").agg(
        F.count_if(F.col("toxic") == 1).alias("bad"), F.count(F.lit(1)).alias("seen")
    )
    odds = (F.col("bad") + 0.5) / (F.col("seen") - F.col("bad") + 0.5)
    # Log of the odds against so uneven a split by chance; it must outweigh
    # the number of word starts that were tried.
    p = F.col("bad") / F.col("seen")
    surprise = F.col("seen") * (p * F.log(p / share) + F.when(p < 1, (1 - p) * F.log((1 - p) / (1 - share))).otherwise(0.0))
    rated = keep(counts.where("bad > 1").select("start", "bad", "seen", odds.alias("odds"), surprise.alias("surprise")), "word-starts")
    precise = (F.col("bad") + 0.5) / (F.col("seen") + 1) >= PRECISION
    clear = rated.where(F.col("surprise") > math.log(rated.count() + 1) + 3)
    found = clear.where(precise).select("start", "odds")
    lexicon: dict[str, float | Rate] = {}
    for r in sorted(found.collect(), key=lambda r: len(r.start)):
        # A longer start must tell clearly more than the shorter ones.
        if r.odds > 2 * max((lexicon.get(r.start[:n], 0.0) for n in range(SHORTEST, len(r.start))), default=0.0):
            lexicon[r.start] = r.odds
    mixed = clear.where(~precise & (F.col("bad") < F.col("seen")) & (p > share)).select("start")
    return lexicon | _rates(texts, [r.start for r in mixed.collect()], sizes.bad / sizes.good)


def toxicity(text: Column, lexicon: dict[str, float | Rate], exceptions: Sequence[str] = EXCEPTIONS) -> Column:
    """The score of a text, from 0 to 1; 0.5 and more is toxic."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import ahocorasick

        entries = ahocorasick.Automaton()
        for start, weight in lexicon.items():
            entries.add_word(f" {start}", (len(start), weight))
        for phrase in exceptions:
            entries.add_word(fold(phrase), (len(fold(phrase)) - 1, None))
        entries.make_automaton()

        def of(text: str | None) -> float:
            folded = fold(text or "")
            # The clearest entry at a place decides, and an exception overrules all.
            hits: dict[int, float] = {}
            excused: set[int] = set()
            rated: list[tuple[int, Rate]] = []
            for end, (size, weight) in entries.iter(folded):
                start = end - size
                if weight is None:
                    excused.update(range(start, end))
                elif isinstance(weight, Rate):
                    rated.append((start, weight))
                else:
                    hits[start] = max(hits.get(start, 0.0), weight)
            longer = len(folded) / AVERAGE_LENGTH
            clean = math.prod(1 / (1 + weight / longer) for start, weight in hits.items() if start not in excused)
            dense = Counter(rate for start, rate in rated if start not in excused)
            # Texts in one language hold entries of that language, so the clearest one counts.
            return 1 - clean / (1 + max((rate.odds(n, len(folded)) for rate, n in dense.items()), default=0.0))

        for texts in batches:
            yield pd.Series([of(t) for t in texts], dtype="float64")

    return score(text) if lexicon else F.lit(0.0)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a lexicon learned from four fifths of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    lexicon = fit_lexicon(docs, table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

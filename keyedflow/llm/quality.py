"""Quality rules: plain text statistics and a likelihood ratio to trusted text.

Words and word pairs are hashed into buckets, whose number follows the length of
the corpus.  One multinomial is counted over trusted documents and one over the
whole corpus.  A document's score is the sum of its log ratios divided by their
number; it is kept if the score reaches a threshold that depends only on the
trusted documents.  Without trusted documents, no score is too low.

A document also fails for having under 50 words, or if more than half of its
words lie in three-word runs that it repeats.  A null text has no words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.common import keep, let, table, words

# A bucket serves this many characters of text.  They hold some 170 words and
# pairs, repeats included, so buckets are never more crowded than that.
CHARS_PER_BUCKET = 512
LEAST_BUCKETS = 1 << 16
# Ratios of this many neighbouring buckets are sent in one row, which takes a
# fraction of the memory that a row for each would.
LINE = 16
# Tables of up to this many buckets, some 600 MB, are sent to every executor.
BROADCAST_BUCKETS = 1 << 26
# Every task that counts writes most buckets once, so there is one per core, and
# more only if each would count more than this many characters.
CHARS_PER_TASK = 1 << 30
# The table is written in files of about so many buckets.
FILE_BUCKETS = 1 << 18
MOST_FILES = 10_000
SMOOTHING = 1.0
# Log ratios are whole multiples of this, so their sums don't depend on the order.
RATIO_STEP = 1e-6
LEAST_WORDS = 50
# Share of trusted documents that may score below the threshold.
FALSE_REJECTS = 0.002


def repeated_words(text_words: Column) -> Column:
    """Words that lie in three-word runs found twice or more."""

    def of(h: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(h) - 3), lambda i: F.xxhash64(h[i], h[i + 1], h[i + 2]))

        def covered(runs: Column) -> Column:
            placed = F.sort_array(F.transform(runs, lambda r, i: F.struct(r.alias("run"), i.alias("i"))))

            def repeated(placed: Column) -> Column:
                # Equal runs are neighbours once sorted.
                twins = F.filter(
                    placed,
                    lambda p, i: (p["run"] == F.get(placed, i - 1)["run"]).eqNullSafe(True) | (p["run"] == F.get(placed, i + 1)["run"]).eqNullSafe(True),
                )
                places = F.sort_array(F.transform(twins, lambda p: p["i"]))
                # Each run covers its words up to the start of the next one.
                return let(places, lambda at: F.aggregate(
                    F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3)))),
                    F.lit(0).cast("bigint"), lambda a, b: a + b,
                ))

            return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0).cast("bigint")).otherwise(let(placed, repeated))

        return F.when(F.size(h) < 4, F.lit(0).cast("bigint")).otherwise(let(runs, covered))

    return let(F.transform(text_words, lambda w: F.xxhash64(w)), of)


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda all_lines: F.size(all_lines) - F.size(F.array_distinct(all_lines))).cast("bigint")


def number_of_buckets(docs: DataFrame) -> int:
    """Buckets for the texts of ``docs``."""
    chars = docs.agg(F.sum(F.char_length("text").cast("bigint"))).first()[0] or 0
    return max(LEAST_BUCKETS, chars // CHARS_PER_BUCKET)


def features(text_words: Column, buckets: int) -> Column:
    """Buckets of all words and word pairs."""

    def both(h: Column) -> Column:
        single = F.transform(h, lambda x: F.pmod(x, F.lit(buckets)))
        pairs = F.transform(F.sequence(F.lit(1), F.size(h) - 1), lambda i: F.pmod(F.xxhash64(h[i - 1], h[i]), F.lit(buckets)))
        return F.when(F.size(h) > 1, F.concat(single, pairs)).otherwise(single)

    return let(F.transform(text_words, lambda w: F.xxhash64(w)), both)


def split_trusted(trusted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ids of trusted documents for the target model, and the fifth kept out of it."""
    ids = trusted.select("doc_id").distinct()
    held_out = F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(5)) == 0
    return ids.where(~held_out), ids.where(held_out)


def marked(docs: DataFrame, ids: DataFrame, buckets: int) -> DataFrame:
    """The texts of ``docs``, with ``trusted`` true for those among ``ids``.

    Ids are sent to the texts in short lists, since the texts are far larger.
    """
    if buckets > BROADCAST_BUCKETS:
        return docs.join(ids.withColumn("trusted", F.lit(True)), "doc_id", "left").select("text", F.col("trusted").isNotNull().alias("trusted"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(buckets // 256 + 1)).alias("part")
    ids = ids.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType))
    lists = ids.groupBy(part).agg(F.collect_list("doc_id").alias("ids"))
    found = docs.select("doc_id", "text", part).join(F.broadcast(lists), "part", "left")
    return found.select("text", F.coalesce(F.array_contains("ids", F.col("doc_id")), F.lit(False)).alias("trusted"))


def log_ratios(docs: DataFrame, target: DataFrame, buckets: int) -> DataFrame:
    """Log ratio of every bucket in use, in steps: documents of ``target`` to all."""
    chars = buckets * CHARS_PER_BUCKET
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, min(chars // CHARS_PER_TASK, MOST_FILES))
    texts = marked(docs.select("doc_id", "text").coalesce(tasks), target, buckets)
    found = texts.select("trusted", F.explode(features(words(F.col("text")), buckets)).alias("bucket"))
    counts = found.groupBy("bucket").agg(F.count(F.lit(1)).alias("raw"), F.count(F.when(F.col("trusted"), 1)).alias("target"))
    counts = keep(counts.repartition(min(buckets // FILE_BUCKETS + 1, MOST_FILES)), "quality-counts")
    raw_all, target_all = (n + SMOOTHING * buckets for n in counts.agg(F.coalesce(F.sum("raw"), F.lit(0)), F.coalesce(F.sum("target"), F.lit(0))).first())
    ratio = F.log((F.col("target") + SMOOTHING) / target_all) - F.log((F.col("raw") + SMOOTHING) / raw_all)
    return counts.select("bucket", F.round(ratio / RATIO_STEP).cast("bigint").alias("ratio"))


def least_score(scored: DataFrame, held_out: DataFrame) -> float:
    """The threshold, from scored documents (doc_id, n_words, score) known to be good."""
    # Short documents fail anyway, and their scores scatter.
    good = scored.where(F.col("n_words") >= LEAST_WORDS).join(held_out, "doc_id", "left_semi")
    least = good.agg(F.percentile_approx("score", FALSE_REJECTS, 10_000)).first()[0]
    return least if least is not None else float("-inf")


def fit(docs: DataFrame, trusted: DataFrame, buckets: int) -> tuple[DataFrame, float]:
    """Log ratio of every bucket in use, in steps, and the threshold.

    ``docs`` has doc_id and text; ``trusted`` has the doc_id of documents known
    to be good, all of which count.  The corpus model counts every document.  A fifth of the trusted
    documents is kept out of the target model and sets the threshold, which so
    holds for good documents that the model hasn't seen.
    """
    target, held_out = split_trusted(trusted)
    ratios = log_ratios(docs, target, buckets)
    good = docs.join(held_out, "doc_id", "left_semi").select("doc_id", words(F.col("text")).alias("words"))
    return ratios, least_score(with_scores(good.withColumn("n_words", F.size("words")), ratios, buckets), held_out)


def with_scores(docs: DataFrame, ratios: DataFrame, buckets: int) -> DataFrame:
    """``docs`` with the mean log ratio of each row's words and pairs; 0 without any.

    ``docs`` has doc_id, words and columns of numbers, which are all kept but for
    words.  Ratios are looked up one by one and added up per row, within the task
    that reads the row if the table is small enough to be sent there.  A larger
    table is joined by bucket, on the counts per row.
    """
    numbers = [c for c in docs.columns if c not in ("doc_id", "words")]
    placed = docs.withColumn("row", F.monotonically_increasing_id())
    found = placed.select("row", "doc_id", *numbers, F.explode_outer(features(F.col("words"), buckets)).alias("bucket"))
    if buckets <= BROADCAST_BUCKETS:
        line = F.shiftright("bucket", LINE.bit_length() - 1).alias("line")
        slot = F.col("bucket").bitwiseAND(F.lit(LINE - 1)).cast("int")
        lines = ratios.groupBy(line).agg(F.array(*[F.max(F.when(slot == k, F.col("ratio").cast("int"))) for k in range(LINE)]).alias("ratios"))
        found = found.select("*", line, F.lit(1).alias("times")).join(F.broadcast(lines), "line", "left")
        found = found.withColumn("ratio", F.get("ratios", slot).cast("bigint"))
    else:
        found = found.groupBy("row", "doc_id", *numbers, "bucket").agg(F.count(F.lit(1)).alias("times")).join(ratios, "bucket", "left")
    summed = found.groupBy("row", "doc_id").agg(
        *[F.max(c).alias(c) for c in numbers],
        F.sum(F.col("ratio") * F.col("times")).alias("total"),
        F.sum(F.when(F.col("bucket").isNotNull(), F.col("times"))).alias("found"),
    )
    score = F.coalesce(F.col("total") * RATIO_STEP / F.col("found"), F.lit(0.0))
    return summed.select("doc_id", *numbers, score.alias("score"))


def judge(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Statistics, score and verdict of every document (doc_id, text)."""
    buckets = number_of_buckets(docs)
    target, held_out = split_trusted(trusted)
    ratios = log_ratios(docs, target, buckets)
    split = docs.select("doc_id", "text", words(F.col("text")).alias("words"))
    counted = split.select(
        "doc_id",
        "words",
        F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        (F.char_length("text") - F.char_length(F.translate("text", "#*$%&|<>", ""))).cast("bigint").alias("n_symbols"),
        repeated_lines(F.col("text")).alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
    )
    # The threshold is read off the same scores, so no text is scored twice.
    scored = keep(with_scores(counted.fillna(0, ["n_symbols"]), ratios, buckets), "quality-scores")
    threshold = least_score(scored, held_out)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= threshold))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents; those labelled as good are the trusted target."""
    trusted = table(spark, folder, "labels").where("quality = 1")
    return judge(table(spark, folder, "documents").select("doc_id", "text"), trusted)

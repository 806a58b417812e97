"""Filter URLs by rules, and by character language models where no rule fits.

Two character models of variable order, one of accepted and one of rejected
URLs, score every character after the longest context of up to four characters
that the training URLs hold often enough.  The score of a URL is the difference
of its log-likelihoods divided by its length; a URL is blocked if the score lies
below a threshold calibrated on the accepted URLs.

The models count every character run by itself, in a table that grows with the
URLs and is joined to them.  A null URL, or one without ``://``, has no host and
no path, fits no rule and scores 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.common import keep, table

ALLOW, BLOCK = "allow", "block"
# Rule (host and path prefix) and verdict.
RULES = (
    ("org/", ALLOW),
    ("example.org/es/", BLOCK),
    ("example.org/en/1", BLOCK),
    ("com/fr/", ALLOW),
    ("com/de/", BLOCK),
)
# Words in a host name that mark a training URL as rejected.
UNWANTED = ("adult", "bets", "casino", "pills", "porn", "spam", "viagra")

LONGEST = 5
ALPHABET = 40
SMOOTHING = 0.5
LEAST_CONTEXT = 5
# Share of accepted training URLs that may fall below the threshold.
FALSE_REJECTS = 0.01


def host_and_path(url: Column) -> tuple[Column, Column]:
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.char_length(host) + 1), r"^[^?#]*", 0)
    # Only ASCII letters change case in host names.
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, else null."""
    choice = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        choice = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(choice)
    return choice


def _characters(host: Column, path: Column) -> Column:
    """What the models read: host and path, digits alike, with a start mark."""
    return F.concat(F.lit("^"), F.regexp_replace(F.lower(F.concat(host, path)), "[0-9]", "0"))


def _windows(text: Column) -> Column:
    """For every character of a text, the run of up to ``LONGEST`` that ends there."""
    return F.transform(
        F.sequence(F.lit(1), F.char_length(text)),
        lambda i: F.substr(text, F.greatest(i - LONGEST + 1, F.lit(1)), F.least(i, F.lit(LONGEST))),
    )


def _terms(windows: DataFrame) -> DataFrame:
    """What the last character of each window adds to a score.

    ``windows`` has each window once, with its number in accepted (good) and in
    rejected (bad) URLs.
    """
    size = F.char_length("window")
    ends = windows.select("good", "bad", F.explode(F.transform(F.sequence(F.lit(0), size), lambda n: F.substr("window", size - n + 1, n))).alias("run"))
    counts = keep(ends.groupBy("run").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")), "url-runs")

    def ratio(spread: float) -> Column:
        return F.log((F.col("good") + spread) / (F.col("bad") + spread))

    runs = counts.select("run", ratio(SMOOTHING).alias("of_run"))
    # The empty context always counts.
    often = (F.col("run") == "") | (F.col("good") + F.col("bad") >= LEAST_CONTEXT)
    contexts = counts.where(often).select(F.col("run").alias("context"), ratio(SMOOTHING * ALPHABET).alias("of_context"))
    asked = windows.select("window", F.explode(F.sequence(F.lit(1), size)).alias("n")).select(
        "window", "n", F.substr("window", size - F.col("n") + 1, F.col("n")).alias("run"), F.substr("window", size - F.col("n") + 1, F.col("n") - 1).alias("context")
    )
    known = asked.join(runs, "run").join(contexts, "context")
    return known.groupBy("window").agg(F.max_by(F.col("of_run") - F.col("of_context"), "n").alias("term"))


def score(urls: DataFrame) -> DataFrame:
    """The score of every distinct ``text`` of ``urls`` (text, accepted).

    Both models are fitted to the same URLs, without those where ``accepted`` is
    null.
    """
    texts = urls.groupBy("text").agg(F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad"))
    # The ids hold because they are written.
    texts = keep(texts.withColumn("id", F.monotonically_increasing_id()), "url-texts")
    places = texts.select("id", "good", "bad", F.explode(_windows(F.col("text"))).alias("window"))
    windows = keep(places.groupBy("window").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")), "url-windows")
    terms = keep(_terms(windows), "url-terms")
    # The start mark is no character of the URL.  Whole billionths add up to the
    # same sum in any order.
    parts = places.where(F.char_length("window") > 1).select("id", "window").join(terms, "window")
    sums = parts.groupBy("id").agg((F.sum(F.round(F.col("term") * 1e9).cast("bigint")) / 1e9 / F.count(F.lit(1))).alias("score"))
    return texts.join(sums, "id", "left").select("text", F.coalesce("score", F.lit(0.0)).alias("score"))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, unwanted: Sequence[str] = UNWANTED) -> DataFrame:
    """Add host, path, rule, score and verdict to rows with a ``url``.

    In training, a URL counts as rejected if a rule blocks it or its host name
    holds an unwanted word, and as accepted otherwise.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
    ruled = split.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    accepted = F.coalesce(F.col("fit.verdict"), F.lit(ALLOW)) == ALLOW
    if unwanted:
        accepted = accepted & ~F.col("host").rlike("|".join(unwanted))
    trained = ruled.withColumns({"text": _characters(F.col("host"), F.col("path")), "accepted": F.when(F.col("host") != "", accepted)})
    scored = keep(trained.join(keep(score(trained), "url-scores"), "text").drop("text"), "scored-urls")
    least = scored.where("accepted").agg(F.percentile_approx("score", FALSE_REJECTS, 10_000)).first()[0]
    own = F.when(F.col("score") < min(0.0, least or 0.0), BLOCK).otherwise(ALLOW)
    return scored.select("row", "host", "path", F.col("fit.rule").alias("rule"), "score", F.coalesce("fit.verdict", own).alias("verdict"))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for the URL of every page."""
    judged = judge(table(spark, folder, "pages").select("page_id", "url"))
    return judged.select("row.page_id", "host", "path", "rule", "verdict", "score")

"""Find credentials, also those that only their parts together give away.

Three kinds of spans are secrets by themselves: assignments of a long value to
a key word, cloud access identifiers, and long hexadecimal runs.  Weaker parts
are reported only if a part that completes them starts within the same scope:

* ``login`` (user=..., client_id: ...) and ``endpoint`` (URLs, host=...) need a
  secret value nearby;
* ``phrase`` (pwd=..., credentials: ...), ``key`` (secret_access_key = ...,
  AccountKey=...) and ``bare`` (40 base64 characters by themselves) need an
  access identifier, a login or an endpoint nearby.

Parts are joined to the nearest part of each role by one sorted pass per
document, so a document with very many parts costs no pairs.  A null text has
no spans.  Positions count code points; ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.llm.common import keep, table

ASSIGN, ACCESS, HEX, LOGIN, ENDPOINT, PHRASE, KEY, BARE = "assign", "access", "hex", "login", "endpoint", "phrase", "key", "bare"
KINDS = (ASSIGN, ACCESS, HEX, LOGIN, ENDPOINT, PHRASE, KEY, BARE)
_SET = r"""["']?\x20*[:=]\x20*["']?"""
# Pattern and the group whose length counts, with its least length.
PATTERNS = {
    ASSIGN: (rf"(?i:password|passwd|secret|token|api_?key){_SET}([A-Za-z0-9+/_.=-]+)", 1, 12),
    ACCESS: (r"AKIA[A-Z0-9]+", 0, 18),
    HEX: (r"[0-9a-f]{16,}", 0, 16),
    LOGIN: (rf"(?<![A-Za-z0-9])(?i:user(?:name)?|login|account(?:_?name)?|client_?id){_SET}([A-Za-z0-9+/_.@-]+)", 1, 3),
    ENDPOINT: (rf"""(?<![A-Za-z0-9])(?:https?://[^\s"'<>]+|(?i:host|endpoint|server){_SET}[A-Za-z0-9_.:-]+)""", 0, 8),
    PHRASE: (rf"(?<![A-Za-z0-9])(?i:pwd|pass(?:phrase)?|credentials?|auth_?key){_SET}([A-Za-z0-9+/_.=-]+)", 1, 6),
    # api_key is an assignment already.
    KEY: (
        rf"(?:-(?i:key)|(?<!(?i:api))(?:_(?i:key)|(?<=[a-z])Key|(?<=(?i:access|secret|private|account))(?i:key))){_SET}([A-Za-z0-9+/_.=-]+)", 1, 12
    ),
    # Letters of both cases tell random values from words and paths.
    BARE: (r"(?<![A-Za-z0-9+/_.-])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])", 0, 40),
}
# Characters between the starts of two parts that belong together.
SCOPE = 200


def _found(text: Column, kind: str) -> Column:
    """All matches of one kind in order: the gap before each, and its length."""
    pattern, group, least = PATTERNS[kind]
    gaps = F.split(text, pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    match = F.transform(
        F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), value.alias("value")),
        lambda m, i: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            i.alias("at"),
            F.char_length(m["gap"]).alias("gap"),
            F.char_length(m["whole"]).alias("length"),
            (F.char_length(m["value"]) >= least).alias("fits"),
        ),
    )
    none = F.array().cast("array<struct<kind:int,at:int,gap:int,length:int,fits:boolean>>")
    # The text after the last match is a gap without a match.
    return F.when(text.rlike(pattern), F.filter(match, lambda m: m["length"].isNotNull())).otherwise(none)


def find_spans(docs: DataFrame, keys: list[str], scope: int = SCOPE) -> DataFrame:
    """One row per input row: its ``keys`` and ``spans`` in order of start.

    A span has start, kind (a position in KINDS), end and from_ (the end of all
    earlier spans, so overlapping spans can be cut out once).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # Counts rows as they are read; only used to keep the parts of a row together.
    rows = docs.select(F.struct(*keys).alias("keys"), F.monotonically_increasing_id().alias("row_no"), text.alias("text"))
    found = F.concat(*[_found(F.col("text"), k) for k in KINDS])
    parts = rows.select("row_no", "keys", F.explode_outer(found).alias("m")).select("row_no", "keys", "m.*")
    one_kind = Window.partitionBy("row_no", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("length")).over(one_kind).cast("int")
    parts = parts.withColumn("end", end).withColumn("start", F.col("end") - F.col("length"))
    parts = parts.withColumn("start", F.when(F.col("fits"), F.col("start")))

    def is_kind(*kinds: str) -> Column:
        return F.col("fits") & F.col("kind").isin([KINDS.index(k) for k in kinds])

    forward = Window.partitionBy("row_no").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    backward = Window.partitionBy("row_no").orderBy(F.desc("start"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, -1)

    def near(*kinds: str) -> Column:
        start = F.when(is_kind(*kinds), F.col("start"))
        before = F.col("start") - F.last(start, True).over(forward) <= scope
        after = F.last(start, True).over(backward) - F.col("start") <= scope
        return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))

    parts = parts.withColumns({"near_value": near(ASSIGN, PHRASE, KEY, BARE), "near_name": near(ACCESS, LOGIN, ENDPOINT)})
    told = is_kind(ASSIGN, ACCESS, HEX) | (is_kind(LOGIN, ENDPOINT) & F.col("near_value")) | (is_kind(PHRASE, KEY, BARE) & F.col("near_name"))
    span = F.when(told, F.struct("start", "kind", "end"))
    return parts.groupBy("row_no").agg(F.first("keys").alias("keys"), F.array_sort(F.collect_list(span)).alias("spans")).select("keys.*", "spans")


def told(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace every span in ``text`` by a mask; ``n_chars``, if there, follows the text.

    All other rows and columns stay as they are, whatever the columns' names.
    """
    key = F.xxhash64("text")
    found = find_spans(docs.select("doc_id", "text", key.alias("text_key")), ["doc_id", "text_key"]).where(F.size("spans") > 0)
    found = keep(found.dropDuplicates(["doc_id", "text_key"]), "secret-spans").withColumnRenamed("doc_id", "found_id")
    # The row travels as a struct, so its column names can't clash with the spans'.
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), "text", key.alias("key"))
    joined = rows.join(found, F.col("id").eqNullSafe(F.col("found_id")) & (F.col("key") == F.col("text_key")), "left")

    def cut(at: Column, span: Column) -> Column:
        # ``at``: the text so far as pieces, and where the uncut rest begins.
        piece = F.when(span["start"] >= at["rest"], F.concat(F.substr("text", at["rest"] + 1, span["start"] - at["rest"]), F.lit(mask))).otherwise(F.lit(""))
        return F.struct(F.concat(at["done"], piece).alias("done"), F.greatest(at["rest"], span["end"]).alias("rest"))

    whole = F.aggregate(
        "spans",
        F.struct(F.lit("").alias("done"), F.lit(0).alias("rest")),
        cut,
        lambda at: F.concat(at["done"], F.substr("text", at["rest"] + 1, F.char_length("text"))),
    )
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(whole)
    new = {"text": text}
    if "n_chars" in docs.columns:
        count = F.when(F.col("spans").isNull(), F.col("row.n_chars")).otherwise(F.char_length(text))
        new["n_chars"] = count.cast(docs.schema["n_chars"].dataType)
    return joined.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Count and digest the secrets of every document."""
    found = find_spans(table(spark, folder, "documents").select("doc_id", "text"), ["doc_id"])
    base = F.filter("spans", lambda s: s["kind"] < 3)

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")

    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(told(base), 256).alias("base_sha256"),
        told(F.col("spans")).alias("spans"),
    )

"""Byte codecs for record keys and values.

Keys and values arrive as bytes: UTF-8 text, 8-byte big-endian signed longs,
or UTF-8 JSON documents.  These expressions decode and encode them inside the
JVM so that decoding stays in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt"
# Reader options for strict JSON: no single quotes, no NaN or Infinity.
_STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}
# Whitespace allowed around a JSON document.
_BLANKS = "\t\n\r "


def utf8_text(col: Column | str) -> Column:
    """Bytes as UTF-8 text; null stays null."""
    return F.col(col).cast("string") if isinstance(col, str) else col.cast("string")


def utf8_bytes(col: Column | str) -> Column:
    """Text as its UTF-8 bytes."""
    return F.encode(col, "UTF-8") if isinstance(col, Column) else F.encode(F.col(col), "UTF-8")


def be_bytes_to_long(col: Column | str) -> Column:
    """An 8-byte big-endian two's-complement value as a long; other lengths give null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.octet_length(c) == 8, F.conv(F.hex(c), 16, -10).cast("bigint"))


def long_to_be_bytes(col: Column | str) -> Column:
    """A long as 8 big-endian bytes (two's complement for negatives)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unhex(F.lpad(F.hex(c), 16, "0"))


def is_json_null(text: Column) -> Column:
    """True when a payload is the JSON literal null (a tombstone)."""
    return F.trim(text, F.lit(_BLANKS)) == F.lit("null")


# JSON types, as Spark names them, that a field of each column type may have.
_NUMBER = r"BIGINT|DOUBLE|DECIMAL\(.*\)"
_JSON_TYPES = {T.StringType: "STRING", T.LongType: "BIGINT", T.DecimalType: _NUMBER}


def typed_as_declared(text: Column, schema: T.StructType, also: dict[str, Column] | None = None) -> Column:
    """True when ``text`` is one JSON object whose fields have the declared types.

    The JSON reader turns numbers into text and text into numbers, and stops
    after the first complete value.  A variant keeps each field's own type, and
    inside brackets any text behind the object is an error or a second element.
    Absent fields and JSON nulls pass, but a nested record must be there.
    ``also`` maps a field to a condition on its text under which a string or an
    array is accepted too.
    """

    def fits(whole: Column) -> Column:
        ok = F.schema_of_variant(whole).startswith("ARRAY<OBJECT<") & F.try_variant_get(whole, "$[1]", "variant").isNull()
        return F.coalesce(ok & fields_fit(whole, schema, "$[0]"), F.lit(False))

    def fields_fit(whole: Column, record: T.StructType, path: str) -> Column:
        ok = F.lit(True)
        for f in record.fields:
            at = f"{path}.{f.name}"
            field = F.schema_of_variant(F.try_variant_get(whole, at, "variant"))
            if isinstance(f.dataType, T.StructType):
                ok = ok & F.coalesce(field.startswith("OBJECT<"), F.lit(False)) & fields_fit(whole, f.dataType, at)
                continue
            fit = field.rlike(f"^({_JSON_TYPES[type(f.dataType)]}|VOID)$")
            if also and f.name in also:
                fit = fit | (field.rlike("^(STRING|ARRAY<.*>)$") & also[f.name])
            ok = ok & F.coalesce(fit, F.lit(True))
        return ok

    # The payload is parsed once, into the one element that all checks read.
    return F.transform(F.array(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))), fits)[0]


def parse_json_object(text: Column, schema: T.StructType, also: dict[str, Column] | None = None) -> Column:
    """Parse a JSON object payload against a fixed schema.

    Returns one struct column with the typed fields plus a flag, true when
    the whole payload is one well-formed JSON object whose fields all have
    the declared types.  Unknown fields are ignored; absent fields and JSON
    nulls give null fields.  Select it once and read fields from the
    result, so the payload is parsed once.
    """
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    # A failed parse costs many times a good one, so what can't be an object isn't parsed.
    text = F.when(F.ltrim(text, F.lit(_BLANKS)).startswith("{"), text)
    parsed = F.from_json(text, with_corrupt, _STRICT_JSON)
    return F.struct(parsed.alias("_p"), typed_as_declared(text, schema, also).alias("_shape"))


def parsed_ok(parsed: Column) -> Column:
    """Whether a :func:`parse_json_object` result is a valid object."""
    p = parsed["_p"]
    return F.coalesce(p.isNotNull() & p[CORRUPT].isNull() & parsed["_shape"], F.lit(False))


def parsed_field(parsed: Column, name: str) -> Column:
    """One typed field of a :func:`parse_json_object` result."""
    return parsed["_p"][name]


def json_number(text: Column, precision: int, scale: int) -> Column:
    """The exact value of a text that is one JSON number, exponents included.

    Null for any other text, and for a number that the decimal type can't hold
    without rounding.
    """
    blanks = f"[{_BLANKS}]*"
    pattern = rf"^{blanks}(-?)(0|[1-9][0-9]*)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?{blanks}\z"

    def part(i: int) -> Column:
        return F.regexp_extract(text, pattern, i)

    digits = F.concat(part(2), part(3))
    exponent = F.when(part(4) == "", F.lit(0)).otherwise(part(4).try_cast("int")).cast("bigint")
    # Decimal places that are left once trailing zeros are gone.
    places = F.char_length(F.rtrim(digits, F.lit("0"))) - F.char_length(part(2)) - exponent
    value = F.trim(text, F.lit(_BLANKS)).try_cast(T.DecimalType(precision, scale))
    zero = F.lit(0).cast(T.DecimalType(precision, scale))
    return F.when(text.rlike(pattern), F.when(F.ltrim(digits, F.lit("0")) == "", zero).when(places <= scale, value))


def decimal_text(col: Column | str) -> Column:
    """A decimal in plain notation (no exponent), as text."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


# Sums of longs are taken as decimal(38,0), which cannot overflow for any
# realistic row count, and narrowed back with an explicit range check, so a
# total beyond the long range is an error whatever the session's ANSI mode.
EXACT_LONG_SUM = "decimal(38,0)"
_LONG_MIN, _LONG_MAX = -(2**63), 2**63 - 1


def checked_long(total: Column, what: str = "sum") -> Column:
    """A decimal total as a long; an error when it is beyond the long range."""
    out_of_range = (total < F.lit(_LONG_MIN).cast(EXACT_LONG_SUM)) | (total > F.lit(_LONG_MAX).cast(EXACT_LONG_SUM))
    return F.when(out_of_range, F.raise_error(F.concat(F.lit(f"{what} overflows a long: "), total.cast("string")))).otherwise(
        total
    ).cast("bigint")

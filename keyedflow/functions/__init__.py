"""Column expressions: byte codecs, JSON payload parsing, tokens and windows.

Every function returns a built-in Spark ``Column``; nothing here runs Python
per row.
"""

from keyedflow.functions.codecs import (
    be_bytes_to_long,
    decimal_text,
    is_json_null,
    long_to_be_bytes,
    parse_json_object,
    parsed_field,
    parsed_ok,
    utf8_bytes,
    utf8_text,
)
from keyedflow.functions.tokens import WORD_SEPARATORS, tokenize
from keyedflow.functions.windows import window_end, window_start

__all__ = [
    "WORD_SEPARATORS",
    "be_bytes_to_long",
    "decimal_text",
    "is_json_null",
    "long_to_be_bytes",
    "parse_json_object",
    "parsed_field",
    "parsed_ok",
    "tokenize",
    "utf8_bytes",
    "utf8_text",
    "window_end",
    "window_start",
]

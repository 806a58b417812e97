"""Word tokens of a text line.

A line is lower-cased and split on maximal runs of characters other than
ASCII letters, digits and underscore.  Trailing empty tokens are dropped and
a leading empty token survives only when a word follows it; an empty line
gives one empty token.  So "a b." gives [a, b], " a b" gives ["", a, b] and
"..." gives nothing.  Non-ASCII letters separate words ("qüom" gives q, om).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of characters that are not ASCII word characters separate words.
WORD_SEPARATORS = r"[^A-Za-z0-9_]+"
_WORD_CHAR = r"[A-Za-z0-9_]"


def tokenize(text: Column, separators: str = WORD_SEPARATORS) -> Column:
    """Array of the line's tokens, in order; null for a null line.

    A separator run at the end leaves one empty token behind, which is cut off
    after the split, so the cost is linear in the line.
    """
    parts = F.split(F.lower(text), separators, -1)
    cut = F.slice(parts, F.lit(1), F.size(parts) - F.when(F.element_at(parts, -1) == "", 1).otherwise(0))
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(~F.lower(text).rlike(_WORD_CHAR), F.array().cast("array<string>"))
        .otherwise(cut)
    )

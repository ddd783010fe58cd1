"""String expressions: field splitting, strict integers, null-as-text concatenation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The single white-space characters a word split breaks on:
# space, tab, newline, carriage return, form feed, vertical tab.
WHITESPACE = "[ \\t\\n\\r\\f\\x0B]"

# A plain decimal integer: optional '-', then ASCII digits, nothing else.
# \z (not $) so that a trailing newline is not accepted.
PLAIN_INT = r"^-?[0-9]+\z"


def java_split(text: Column, sep_regex: str) -> Column:
    """Split like ``String.split(regex)``: inner empty fields stay, trailing ones go.

    Spark's ``split`` keeps trailing empty fields, so trailing separators are
    stripped first. A line made only of separators gives no field; an empty
    line gives one empty field. A null line gives null.
    """
    stripped = F.regexp_replace(text, f"(?:{sep_regex})+\\z", "")
    return (
        F.when(text.isNull(), F.lit(None))
        .when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, sep_regex, -1))
    )


def plain_long(text: Column) -> Column:
    """The value of a plain decimal integer that fits 64 bits, else null."""
    return F.when(text.rlike(PLAIN_INT), text.try_cast("bigint"))


def text_or_null(c: Column) -> Column:
    """Render a value as text, writing the word ``null`` for a missing one."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def concat_null_text(*cols: Column) -> Column:
    """Concatenate values as a JVM string ``+`` would: a null prints as ``null``."""
    return F.concat(*[text_or_null(c) for c in cols])


def before_first(text: Column, sep: str) -> Column:
    """Text before the first ``sep``, or the whole text when there is none."""
    return F.substring_index(text, sep, 1)

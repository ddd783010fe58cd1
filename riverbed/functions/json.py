"""JSON expressions over Spark's variant type.

Parsing into a variant once per row keeps numbers exact (``9.1000`` stays a
decimal) and lets a malformed payload become null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_SPACE = "[ \\t\\n\\r]*"

WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"
DECIMAL_NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_json_object(text: Column) -> Column:
    """Variant of a payload that is exactly one JSON object, else null.

    The parser stops after the first value, so the text is parsed as the first
    of exactly two elements.
    """
    bounded = text.rlike(f"^{JSON_SPACE}\\{{") & text.rlike(f"\\}}{JSON_SPACE}\\z")
    marked = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]')))
    ended = (F.try_variant_get(marked, "$[1]", "string") == "end") & F.try_variant_get(marked, "$[2]", "variant").isNull()
    return F.when(bounded & ended, F.try_variant_get(marked, "$[0]", "variant"))


def json_is_object(variant: Column) -> Column:
    return variant.isNotNull()


def json_string(variant: Column, member: str) -> Column:
    """A member's value when it is a JSON string, else null."""
    value = F.try_variant_get(variant, f"$['{member}']", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def json_text(variant: Column, member: str) -> Column:
    """A member's value as text: strings unquoted, numbers as text, JSON null as null."""
    return F.try_variant_get(variant, f"$['{member}']", "string")


def json_number(variant: Column, member: str, type_name: str, strings: bool = True) -> Column:
    """A member holding a JSON number, or with ``strings`` also a text with a decimal number, as ``type_name``.

    Anything else gives null: other types, texts such as ``NaN`` or ``0x1``,
    and fractions where ``type_name`` is an integer.
    """
    path = f"$['{member}']"
    whole = type_name.lower() in ("int", "integer", "long", "bigint")
    fits = F.try_variant_get(variant, path, "string").rlike(WHOLE_NUMBER if whole else DECIMAL_NUMBER)
    if not strings:
        fits = fits & (F.schema_of_variant(F.try_variant_get(variant, path, "variant")) != "STRING")
    value = F.when(fits, F.try_variant_get(variant, path, type_name))
    if type_name.lower() in ("double", "float"):
        return F.when(F.abs(value) != F.lit(float("inf")), value)
    return value


def json_integer(variant: Column, member: str) -> Column:
    """A member holding a JSON integer (not a float or a string), else null."""
    value = F.try_variant_get(variant, f"$['{member}']", "variant")
    kind = F.schema_of_variant(value)
    return F.when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(value, "$", "bigint"))

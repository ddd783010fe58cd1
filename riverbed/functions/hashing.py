"""Content fingerprints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def salted_md5(text: Column, salt: str) -> Column:
    """Upper-case hexadecimal MD5 of the UTF-8 bytes of ``text + salt``."""
    return F.upper(F.md5(F.concat(text, F.lit(salt))))


def row_fingerprint(cols: Sequence[Column], salt: str = "") -> Column:
    """A null-safe, delimited digest of several values.

    Each value is written as its length and text (``-1`` for null), so that
    ``("a,b", "c")`` and ``("a", "b,c")`` or a null and the text ``null``
    never collide the way plain concatenation does.
    """
    parts = []
    for c in cols:
        text = c.cast("string")
        parts.append(F.when(text.isNull(), F.lit("-1:")).otherwise(F.concat(F.length(text).cast("string"), F.lit(":"), text)))
    return F.upper(F.md5(F.concat(*parts, F.lit(salt))))

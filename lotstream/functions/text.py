"""Text column functions of the marketplace, all built from JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_list(text: Column) -> Column:
    """Turn stored list text into an array the way the listing documents always have.

    Text holding ``[`` loses every ``[`` and ``]``; the rest is split on ``,``. Elements keep
    their quotes and spaces, so ``['a', 'b']`` gives ``"'a'"`` and ``" 'b'"``. Null gives null.
    """
    unbracketed = F.when(text.contains("["), F.translate(text, "[]", "")).otherwise(text)
    return F.split(unbracketed, ",", -1)


def split_list_clean(text: Column) -> Column:
    """As :func:`split_list`, then trim white space and quotes and drop empty elements."""
    trimmed = F.transform(
        split_list(text), lambda e: F.regexp_replace(e, r"""^[\s'"]+|[\s'"]+$""", "")
    )
    return F.filter(trimmed, lambda e: e != F.lit(""))


def full_name(first: Column, last: Column) -> Column:
    """``first_last`` exactly as stored; null when either part is null."""
    return F.concat(first, F.lit("_"), last)


def image_tag(url: Column, priority: Column) -> Column:
    """``<url>_<priority>``; null when either part is null."""
    return F.concat(url, F.lit("_"), priority.cast("string"))


def letter_sum(text: Column) -> Column:
    """The letter-sum code of a catalog name.

    Case is ignored, spaces and ``- . ( ) /`` are dropped and ``&`` reads as ``and``. Letters
    a-i score 1-9, j-r 10-90, s-z 100-800, and a digit scores its own value. Any other
    character makes the whole code null. Codes are not unique and must never be joined on.
    """
    cleaned = F.replace(
        F.regexp_replace(F.lower(text), r"[ \-.()/]", ""), F.lit("&"), F.lit("and")
    )

    def score(ch: Column) -> Column:
        idx = F.ascii(ch) - F.lit(97)
        return (
            F.when(ch.rlike("^[0-9]$"), F.ascii(ch) - F.lit(48))
            .when(idx < 9, idx + 1)
            .when(idx < 18, (idx - 8) * 10)
            .otherwise((idx - 17) * 100)
            .cast("bigint")
        )

    chars = F.filter(F.split(cleaned, "", -1), lambda c: c != F.lit(""))
    total = F.aggregate(chars, F.lit(0).cast("bigint"), lambda acc, c: acc + score(c))
    return F.when(cleaned.rlike("^[a-z0-9]*$"), total)

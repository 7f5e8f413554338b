"""Column expressions shared by the operators. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketry.config import SCORE_DECIMALS, as_utc

# An integer id: optional sign and ASCII digits, nothing else (\z: true end of text).
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# The two client time layouts that are accepted.
SPACE_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
ISO_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
# Token separators of keyword search: anything but a Unicode letter or decimal digit.
NON_WORD = r"[^\p{L}\p{Nd}]+"


def ts_lit(ts: datetime | str | None) -> Column:
    """A timestamp literal for an as_of argument (UTC)."""
    return F.lit(as_utc(ts))


def mapped_weight(col: Column | str, weights: Mapping[str, int], default: int = 0) -> Column:
    """Look a type up in ``weights`` (exact, case-sensitive); others get ``default``."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for key, value in weights.items():
        expr = (F.when(c == key, F.lit(value)) if expr is None
                else expr.when(c == key, F.lit(value)))
    return expr.otherwise(F.lit(default)).cast("int")


def parse_id(col: Column | str) -> Column:
    """Text id to a 64-bit integer: trimmed, optional sign, digits; else null."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("long"))


def parse_client_time(col: Column | str) -> Column:
    """Client time text in one of the two accepted layouts, read as UTC; else null."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.when(c.rlike(SPACE_TIME_TEXT), F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")))
            .when(c.rlike(ISO_TIME_TEXT), F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'"))))


def score_key(col: Column | str) -> Column:
    """Scores are compared rounded, so float noise does not reorder ties."""
    return F.round(F.col(col) if isinstance(col, str) else col, SCORE_DECIMALS)


def hash_unit(*parts: Column | str) -> Column:
    """A repeatable uniform number in [0, 1) from the md5 of ``a:b:c`` text.

    The first 8 hex digits of the digest, read as an integer, over 2^32. It
    depends only on the values, never on partitioning.
    """
    cols = [F.lit(p) if isinstance(p, str) else p for p in parts]
    digest = F.md5(F.concat_ws(":", *[c.cast("string") for c in cols]))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / float(2 ** 32)


def sigmoid(col: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col))


def tokens(col: Column | str) -> Column:
    """Lower-cased words of a text: split at non letters/digits, empties dropped."""
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.split(F.lower(F.coalesce(c, F.lit(""))), NON_WORD), lambda t: t != "")

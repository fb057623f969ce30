"""Scalar column expressions shared by the operators.

All of them compile to Catalyst expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plumbline.schema import CLASSES

# White space of any kind: ASCII blanks, Unicode separators (U+00A0 and friends), NEL and the
# information separators U+001C..U+001F, which Python's str.strip also removes.
_WS = r"[\t\n\x{0B}\f\r \p{Z}\x{85}\x{1C}-\x{1F}]"
_EDGE_WS = rf"^{_WS}+|{_WS}+$"

SENTINEL = "?"


def normalize_label(c: Column | str) -> Column:
    """Remove every '.' and then strip surrounding white space of any kind; case is kept.

    ``'>5.0K. \\t'`` becomes ``'>50K'``; null stays null.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.translate(c, ".", ""), _EDGE_WS, "")


def is_usable_label(normalized: Column | str) -> Column:
    """True when a normalized label is one of the two classes."""
    normalized = F.col(normalized) if isinstance(normalized, str) else normalized
    return normalized.isin(*CLASSES)


def null_if_sentinel(c: Column | str) -> Column:
    """Turn a cell exactly equal to '?' into null; ' ?' and 'a?' are kept byte for byte."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == F.lit(SENTINEL), F.lit(None).cast(T.StringType())).otherwise(c)


def stripped(c: Column | str) -> Column:
    """Text without surrounding white space of any kind."""
    return F.regexp_replace(c, _EDGE_WS, "")


def category_key(c: Column | str) -> Column:
    """A category without outer white space and in lower case; null for an empty one or '?'."""
    key = F.lower(stripped(c))
    return F.when(~key.isin("", SENTINEL), key)


def unwrap_label(c: Column | str, data_type: T.DataType) -> Column:
    """First element of a list-valued label (null for an empty or null list); text unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    if isinstance(data_type, T.ArrayType):
        return F.try_element_at(c, F.lit(1)).cast(T.StringType())
    return c


def round_half_even(c: Column, scale: int) -> Column:
    """Banker's rounding (0.03125 -> 0.0312 at 4 places)."""
    return F.bround(c, scale)


def _utc_day_number(ts: Column) -> Column:
    # Days since 1970-01-01 in UTC, independent of the session time zone.
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast(T.IntegerType())


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(_utc_day_number(ts))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to its UTC hour."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))

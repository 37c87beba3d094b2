"""Tolerant typing of the text leaves that bronze payloads carry.

Bronze keeps every numeric JSON leaf as the text of its token, so a bad element never nulls
a whole payload.  Silver types them here: a leaf counts as a number only when it is a
finite decimal literal (an exponent is allowed); anything else, ``NaN`` and ``Infinity``
included, becomes NULL.  All functions return built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal literal: optional sign, digits with an optional fraction, optional exponent.
NUMBER_LITERAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_INF = float("inf")


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number(c) -> Column:
    """DOUBLE of a text leaf, or NULL unless it is a finite number literal."""
    text = _c(c).cast("string")
    d = text.try_cast("double")
    return F.when(text.rlike(NUMBER_LITERAL) & (F.abs(d) != F.lit(_INF)), d)


def to_long(c) -> Column:
    """BIGINT of a text leaf, truncated toward zero; NULL when not a number or out of range."""
    return number(c).try_cast("bigint")


def to_int(c) -> Column:
    """INT of a text leaf, truncated toward zero; NULL when not a number or out of range."""
    return number(c).try_cast("int")


def _from_epoch(seconds: Column) -> Column:
    """Timestamp of epoch seconds; NULL outside the years 1 to 9999."""
    return F.timestamp_seconds(F.when(seconds.between(-62_135_596_800, 253_402_300_799), seconds))


def epoch_ms_to_ts(c) -> Column:
    """Timestamp of epoch milliseconds text, truncated to whole seconds; NULL when out of range."""
    return _from_epoch((number(c) / 1000).try_cast("bigint"))


def epoch_s_to_ts(c) -> Column:
    """Timestamp of epoch seconds text; NULL when out of range."""
    return _from_epoch(number(c))


def iso_ts(c) -> Column:
    """Timestamp of ISO-8601 text; NULL when unreadable or impossible (e.g. 30 February).

    A time of day alone is no instant, though a cast would take it as one of today's.
    """
    return F.when(_c(c).rlike(r"^\s*[+-]?\d{4,}(-|\s*$)"), _c(c).try_cast("timestamp"))


def iso_date(c) -> Column:
    """UTC date of ISO-8601 text; NULL when unreadable."""
    return F.to_date(iso_ts(c))

"""Derived per-row measures used by the gold and KPI tables.

Arithmetic with a NULL operand gives NULL, as in SQL; guards turn divisions by a
non-positive base into NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_range(high, low) -> Column:
    """Spread between high and low."""
    return _c(high) - _c(low)


def pct_change(value, base) -> Column:
    """Percent change of ``value`` against ``base``; NULL unless base > 0."""
    return F.when(_c(base) > 0, (_c(value) - _c(base)) / _c(base) * 100)


def supply_utilisation(circulating, total) -> Column:
    """Circulating supply as a percent of total supply; NULL unless total > 0; not capped."""
    return F.when(_c(total) > 0, _c(circulating) / _c(total) * 100)


def candle_body(open_, close) -> Column:
    """Absolute size of a candle body."""
    return F.abs(_c(close) - _c(open_))


def is_bullish(open_, close) -> Column:
    """True when the candle closed above its open; a flat candle is not bullish."""
    return _c(close) > _c(open_)


def dominance_split(btc, eth) -> tuple[Column, Column]:
    """(altcoin share, combined BTC+ETH share) of total market cap, in percent."""
    return F.lit(100) - _c(btc) - _c(eth), _c(btc) + _c(eth)


def sentiment(change) -> Column:
    """'Bullish' when the market grew over 24 h, else 'Bearish' (zero and NULL included)."""
    return F.when(_c(change) > 0, F.lit("Bullish")).otherwise(F.lit("Bearish"))


def move_category(change) -> Column:
    """'Gainer' above zero, 'Loser' below, otherwise 'Flat' (zero and NULL)."""
    return (
        F.when(_c(change) > 0, F.lit("Gainer"))
        .when(_c(change) < 0, F.lit("Loser"))
        .otherwise(F.lit("Flat"))
    )


def mover_badge(top, bottom) -> Column:
    """'Top 5 Gainer', else 'Top 5 Loser', else NULL; the gainer badge wins a tie."""
    return (
        F.when(_c(top), F.lit("Top 5 Gainer"))
        .when(_c(bottom), F.lit("Top 5 Loser"))
    )

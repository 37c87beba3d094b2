"""Quality rules, the drop-rate gate and schema checks.

A rule set is an ordered list of ``(name, condition)`` pairs; a row is kept only when every
condition is true, and a NULL result counts as a failure.  The order matters for reports that
name the first rule a row breaks.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

Rules = list[tuple[str, Column]]


def market_rules() -> Rules:
    """Snapshot rows need an id, a date, a positive price and cap, and a sane 24 h change."""
    chg = F.col("price_change_pct_24h")
    return [
        ("missing_coin_id", F.col("coin_id").isNotNull()),
        ("missing_date", F.col("snapshot_date").isNotNull()),
        ("price_not_positive", F.col("current_price_usd") > 0),
        ("cap_not_positive", F.col("market_cap_usd") > 0),
        ("change_out_of_range", chg.isNull() | chg.between(-10000, 10000)),
    ]


def ohlc_rules() -> Rules:
    """Candles need id and time, non-negative open and close, and high >= low when both set."""
    hi, lo = F.col("high_price"), F.col("low_price")
    return [
        ("missing_coin_id", F.col("coin_id").isNotNull()),
        ("missing_time", F.col("ohlc_timestamp").isNotNull()),
        ("missing_date", F.col("ohlc_date").isNotNull()),
        ("open_negative", F.col("open_price") >= 0),
        ("close_negative", F.col("close_price") >= 0),
        ("high_below_low", hi.isNull() | lo.isNull() | (hi >= lo)),
    ]


def hourly_rules() -> Rules:
    """Chart points need id and time, a positive price and a non-negative volume if any."""
    vol = F.col("volume_usd")
    return [
        ("missing_coin_id", F.col("coin_id").isNotNull()),
        ("missing_time", F.col("hour_timestamp").isNotNull()),
        ("price_not_positive", F.col("price_usd") > 0),
        ("volume_negative", vol.isNull() | (vol >= 0)),
    ]


def trending_rules() -> Rules:
    """Trending rows need a run date, an id, a name and a position of at least one."""
    return [
        ("missing_date", F.col("trend_run_date").isNotNull()),
        ("missing_coin_id", F.col("coin_id").isNotNull()),
        ("missing_name", F.col("coin_name").isNotNull()),
        ("position_below_one", F.col("trend_position") >= 1),
    ]


def global_rules() -> Rules:
    """Global rows need a date and time, a positive total cap, a BTC share in [0, 100] if any
    and at least one active asset if counted; the ETH share is not checked."""
    btc, active = F.col("btc_dominance_pct"), F.col("active_cryptos")
    return [
        ("missing_date", F.col("stats_date").isNotNull()),
        ("missing_time", F.col("stats_timestamp").isNotNull()),
        ("cap_not_positive", F.col("total_market_cap_usd") > 0),
        ("btc_share_out_of_range", btc.isNull() | btc.between(0, 100)),
        ("no_active_assets", active.isNull() | (active >= 1)),
    ]


def passes(rules: Rules) -> Column:
    """True when every rule holds; a NULL rule result fails the row."""
    cond = F.lit(True)
    for _, c in rules:
        cond = cond & F.coalesce(c, F.lit(False))
    return cond


def judge(df: DataFrame, rules: Rules) -> DataFrame:
    """``df`` with ``passes``: whether a row passes every rule.

    It is unfolded from a list of one, because Spark moves a filter on a plain column below the parsing
    and then parses every field again for each time that the rules name it.
    """
    return df.select("*", F.explode(F.array(passes(rules))).alias("passes"))


def apply_rules(df: DataFrame, rules: Rules) -> DataFrame:
    """Keep only the rows that pass every rule."""
    return judge(df, rules).filter("passes").drop("passes")


def first_failing_rule(rules: Rules) -> Column:
    """Name of the first rule a row breaks, or NULL when it passes them all."""
    expr = None
    for name, c in rules:
        fails = ~F.coalesce(c, F.lit(False))
        expr = F.when(fails, F.lit(name)) if expr is None else expr.when(fails, F.lit(name))
    return expr


@dataclass(frozen=True)
class GateResult:
    table_name: str
    rows_before: int
    rows_after: int

    @property
    def drop_fraction(self) -> float:
        return 0.0 if self.rows_before == 0 else (self.rows_before - self.rows_after) / self.rows_before

    def passed(self, max_fraction: float = 0.40) -> bool:
        return self.drop_fraction <= max_fraction


class QualityGateError(ValueError):
    """Raised when the rules drop more rows than a load tolerates."""


def check_drop_rate(result: GateResult, max_fraction: float = 0.40) -> GateResult:
    """Raise when more than ``max_fraction`` of the rows were dropped; empty input passes."""
    if result.rows_before == 0:
        log.warning("%s: no rows reached the quality gate", result.table_name)
        return result
    if not result.passed(max_fraction):
        raise QualityGateError(
            f"{result.table_name}: quality rules dropped {result.drop_fraction:.1%} of "
            f"{result.rows_before} rows, above the {max_fraction:.0%} limit"
        )
    return result


def measure_drop_rate(df: DataFrame, rules: Rules, table_name: str) -> GateResult:
    """Count rows before and after the rules in one aggregate (partial counts per task)."""
    row = df.agg(F.count(F.lit(1)).alias("before"), F.count_if(passes(rules)).alias("after")).first()
    return GateResult(table_name, int(row["before"]), int(row["after"] or 0))


def drop_rate_gate(df: DataFrame, rules: Rules, table_name: str, max_fraction: float = 0.40) -> GateResult:
    """Measure the drop rate of ``rules`` over ``df`` and raise above ``max_fraction``."""
    return check_drop_rate(measure_drop_rate(df, rules, table_name), max_fraction)


class MissingColumnsError(ValueError):
    """Raised when a table lacks columns a job needs."""


def missing_columns(df: DataFrame, required: list[str]) -> list[str]:
    """Required top-level columns absent from ``df`` (case-sensitive); reads no data."""
    present = set(df.schema.fieldNames())
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, required: list[str], table_name: str) -> None:
    """Raise one error naming every required column that ``df`` lacks."""
    missing = missing_columns(df, required)
    if missing:
        raise MissingColumnsError(f"{table_name} is missing required columns: {', '.join(missing)}")


def require_schema(df: DataFrame, contract: str, table_name: str) -> DataFrame:
    """The columns of ``contract`` (``name TYPE, ...``) in its order.  Raises one error naming every
    column that ``df`` lacks or holds in another type; reads no data."""
    have = {f.name: f.dataType for f in df.schema.fields}
    wanted = StructType.fromDDL(contract)
    wrong = [f"{f.name} ({f.dataType.simpleString()})" for f in wanted.fields if have.get(f.name) != f.dataType]
    if wrong:
        raise MissingColumnsError(f"{table_name} is missing required columns or types: {', '.join(wrong)}")
    return df.select(*wanted.names)

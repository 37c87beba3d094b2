"""Order-insensitive comparison of result sets with a tolerance on floating point values."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        if v.is_integer() and abs(v) < 2**53:
            return v
        return float(f"{v:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat(sep=" ")
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str], digits: int) -> Counter:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    return Counter(tuple(_norm(v, digits) for v in row) for row in pdf.itertuples(index=False, name=None))


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def _pairwise_equal(left: Counter, right: Counter, rel: float) -> bool:
    """Rows sorted on values rounded to four digits, then compared pairwise with a tolerance."""
    def expand(c: Counter):
        rows = [r for r, n in c.items() for _ in range(n)]
        return sorted(rows, key=lambda r: _sort_key(tuple(_norm(v, 4) if isinstance(v, float) else v for v in r)))

    a, b = expand(left), expand(right)
    return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))


def assert_same_rows(spark_df, duck_pdf: pd.DataFrame, exclude: tuple[str, ...] = (), digits: int = 8, rel: float = 1e-7) -> None:
    """Assert the Spark result equals the DuckDB result as multisets of rows."""
    cols = [c for c in spark_df.columns if c not in exclude]
    missing = [c for c in cols if c not in duck_pdf.columns]
    assert not missing, f"reference lacks columns {missing}"
    left = rows_of(spark_df.select(*cols).toPandas(), cols, digits)
    right = rows_of(duck_pdf, cols, digits)
    if left == right:
        return
    exact_l = rows_of(spark_df.select(*cols).toPandas(), cols, 17)
    exact_r = rows_of(duck_pdf, cols, 17)
    if _pairwise_equal(exact_l, exact_r, rel):
        return
    only_left = left - right
    only_right = right - left
    assert not only_left and not only_right, (
        f"{sum(only_left.values())} rows only in Spark, e.g. {list(only_left)[:3]}; "
        f"{sum(only_right.values())} only in reference, e.g. {list(only_right)[:3]}"
    )

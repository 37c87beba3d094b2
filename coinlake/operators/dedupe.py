"""Keep one row per natural key, the earliest by a load order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Load order that decides which copy of a key wins: earliest load batch, then earliest poller
# run, then file path, then position inside the payload.
LOAD_ORDER = ["bronze_loaded_at", "ingest_ts", "source_file_path", "element_pos"]


def earliest_per_key(df: DataFrame, keys: list[str], order: list[str] = LOAD_ORDER) -> DataFrame:
    """One row per ``keys``: the first by ``order`` (ascending, NULLs first).

    Planned as a ``row_number() = 1`` window, which Spark turns into a partial
    ``WindowGroupLimit`` before the shuffle, so repeated copies of a key collapse inside each
    task and only one candidate per key and task crosses the network.  A hot key (a coin
    fetched many times) is therefore reduced before the exchange, not after it.
    """
    order_cols = [F.col(c).asc_nulls_first() for c in order if c in df.columns]
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")

"""Connected components of a graph too large for one machine.

Each round every node with neighbours points its larger neighbours at the least node it knows
(large star), then its smaller neighbours and itself at the least of these (small star).  Edges
never outnumber those of the round before, a node with a million neighbours is one row of a
pre-aggregated minimum, and a chain shrinks by half, so rounds grow with the logarithm of the
longest path.  At the end every node points straight at the least node of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.llm.words import stored
from coinlake.session import new_work_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.a", "e.b")


def _large_star(edges: DataFrame) -> DataFrame:
    around = _both_ways(edges)
    least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return around.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` point from the larger node to the smaller."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    links = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return links.union(least.select("a", F.col("least").alias("b"))).filter("a != b").distinct()


def components(edges: DataFrame, source: str = "a", target: str = "b") -> DataFrame:
    """``(node, component)`` for every node of an edge that joins two different nodes.

    The component is its least node.  Edges count in both directions; repeated edges, edges from
    a node to itself and edges with a null end change nothing.  No edges give an empty table.
    """
    folder = new_work_dir(edges.sparkSession, "components")
    ends = edges.select(F.col(source).alias("a"), F.col(target).alias("b")).filter("a != b")
    links = stored(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), folder, "0")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before, step = state(links), 0
    while True:
        step += 1
        links = stored(_small_star(_large_star(links)), folder, str(step))
        now = state(links)
        if now == before:
            break
        before = now
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select("b", "b").distinct())

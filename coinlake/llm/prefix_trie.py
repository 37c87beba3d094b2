"""Trie of conversation prefixes by van Emde Boas recursion.

Conversations that start with the same turns share a node for each common prefix.  The trie is
never walked level by level.  Depths are cut in half, and both halves again, until single levels
remain, so long conversations cost the logarithm of their length in steps:

* Naming.  A stretch of turns is named by combining the hashes of its turns and their depths.  Every
  prefix ends in the stretches that the cuts leave before it, one for each binary digit of its
  depth, so all cut prefixes get their names at once and equal prefixes get equal names.
* Grafting.  From the smallest halves to the largest, each tree of a lower forest adds its totals to
  the nodes of the upper trie that lie above its root.  All halves of one size do so together.

Nodes that many conversations share are combined before rows are shuffled, and no task holds the
turns of a conversation or the members of a node at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.llm.ranks import numbered
from coinlake.llm.words import stored
from coinlake.session import new_work_dir

NODE = ["depth", "a", "b"]  # a prefix: its length and the two halves of its name
ID_BLOCK_BITS = 16


def _combined(x: str) -> F.Column:
    return F.bit_xor(x).alias(x)


def _prefixes(turns: DataFrame, levels: int, folder: str) -> DataFrame:
    """Each turn's prefix (``depth``, ``a``, ``b``), the name of the prefix before it (``up_a``, ``up_b``)
    and the length of its text."""
    halves = F.explode(F.expr(f"filter(sequence(0, {levels - 1}), k -> shiftright(depth - 1, k) % 2 = 0)")).alias("k")
    upper = turns.select("conv", "a", "b", "depth", halves).groupBy("conv", "k", F.expr("shiftright(depth - 1, k)").alias("half"))
    upper = upper.agg(_combined("a"), _combined("b"), F.count("*").alias("n")).filter("n = shiftleft(1L, k)").drop("n")
    digits = F.explode(F.expr(f"filter(sequence(0, {levels - 1}), k -> shiftright(depth, k) % 2 = 1)")).alias("k")
    own = [F.col("a").alias("own_a"), F.col("b").alias("own_b"), "chars"]
    cuts = turns.select("conv", "depth", *own, digits).withColumn("half", F.expr("shiftleft(shiftright(depth, k + 1), 1)"))
    named = cuts.join(upper, ["conv", "k", "half"]).groupBy("conv", "depth").agg(
        _combined("a"), _combined("b"), *[F.max(x).alias(x) for x in ("own_a", "own_b", "chars")]
    )
    before = [F.col(x).bitwiseXOR(F.col(f"own_{x}")).alias(f"up_{x}") for x in ("a", "b")]
    return stored(named.select("conv", *NODE, *before, "chars"), folder, "prefixes")


def _nodes(prefixes: DataFrame, ids: DataFrame, folder: str) -> DataFrame:
    """All nodes with their smallest member, the name of the node above and their own figures."""
    shared = prefixes.groupBy(*NODE).agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs"), *[F.max(x).alias(x) for x in ("up_a", "up_b", "chars")])
    root = ids.agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs")).filter("n_convs > 0")
    none = F.lit(None).cast("bigint")
    root = root.select(F.lit(0), *[F.lit(0).cast("bigint")] * 2, "conv", "n_convs", none, none, F.lit(0))
    nodes = shared.union(root)
    children = shared.groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("n_children"))
    counted = nodes.join(children, NODE, "left").fillna(0, ["n_children"])
    own = [F.expr("CAST(n_children = 0 AS BIGINT)").alias("n_leaves"), F.expr("(n_convs - 1) * chars").alias("saved_tokens")]
    return stored(counted.select(*NODE, "conv", "up_a", "up_b", "n_convs", "n_children", *own), folder, "nodes")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the id lists of each node, whose blocks follow one another."""
    schema = pa.schema([("depth", pa.int32()), ("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    node, digest, done = None, None, []
    for batch in batches:
        for *key, ids in zip(*(batch[c].to_pylist() for c in (*NODE, "ids"))):
            if key == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, x)) for x in done], schema)
        done = []
    if node:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*node, digest.hexdigest())))], schema)


def _ends(prefixes: DataFrame, ids: DataFrame) -> DataFrame:
    """For each node at which conversations end, a digest of their ids in ascending order.

    Ids are joined in blocks of bounded size; the digest then takes one block after the other.
    """
    last = prefixes.groupBy("conv").agg(F.max(F.struct(*NODE)).alias("node"))
    ends = ids.join(last, "conv", "left").select("conv", *[F.coalesce(f"node.{c}", F.lit(0)).alias(c) for c in NODE])
    blocks = ends.groupBy(*NODE, F.shiftright("conv", ID_BLOCK_BITS).alias("block")).agg(
        F.concat_ws(",", F.array_sort(F.collect_list("conv")).cast("array<string>")).alias("ids")
    )
    in_order = blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block")
    return in_order.mapInArrow(_digests, "depth int, a bigint, b bigint, ends_sha256 string")


def _totals(nodes: DataFrame, prefixes: DataFrame, levels: int, folder: str) -> DataFrame:
    """``n_leaves`` and ``saved_tokens`` of each node's subtree."""
    sums = [F.sum(x).alias(x) for x in ("n_leaves", "saved_tokens")]
    parts = nodes.select(*NODE, "conv", "n_leaves", "saved_tokens")
    below_root = nodes.filter("depth > 0").agg(*sums).select(F.lit(0), *[F.lit(0).cast("bigint")] * 3, "n_leaves", "saved_tokens")
    for k in range(levels):
        roots = parts.filter(f"depth % {2 << k} = {1 << k}").groupBy(*NODE).agg(F.max("conv").alias("conv"), *sums)
        roots = roots.select("conv", F.expr(f"shiftright(depth, {k}) - 1").alias("half"), "n_leaves", "saved_tokens")
        above = prefixes.select("conv", *NODE, F.expr(f"shiftright(depth, {k})").alias("half")).filter("half % 2 = 0")
        grafts = above.join(roots, ["conv", "half"]).groupBy(*NODE).agg(*sums)
        grafts = stored(grafts.select(*NODE, F.lit(None).cast("bigint").alias("conv"), "n_leaves", "saved_tokens"), folder, f"grafts-{k}")
        parts = parts.union(grafts)
    return parts.union(below_root).groupBy(*NODE).agg(*sums)


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row for each distinct sequence of first turns (role and text), the empty one included.

    ``conv_id``: the node's smallest member; with ``depth``, it identifies the node.
    ``parent_conv_id``: the same of the node above; null at the root.
    ``n_convs``, ``n_children``: conversations that start with the sequence, and nodes below.
    ``n_leaves``: childless nodes in the subtree; ``saved_tokens``: characters of text that the
    subtree stores once instead of once for each conversation.
    ``ends_sha256``: SHA-256 of the comma-joined ids of the conversations that end here.

    Turns are ordered by ``turn``, null first; equal turn numbers keep an order that depends only
    on role and text, and a repeated row is a turn of its own.  A null role or text is empty, rows
    with a null id are left out.  ``conversations`` may name ids that have no turns.  No
    conversation at all gives an empty table.
    """
    folder = new_work_dir(turns.sparkSession, "prefix-trie")
    said = [F.coalesce(F.col(c), F.lit("")) for c in (role, text)]
    slim = turns.filter(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("bigint").alias("conv"), F.col(turn).alias("turn"), F.xxhash64(F.lit(1), *said).alias("a"),
        F.xxhash64(F.lit(2), *said).alias("b"), F.length(said[1]).alias("chars"),
    )
    depth = (F.col("number") + 1).cast("int").alias("depth")
    placed = numbered(slim, "conv", ["turn", "a", "b"], folder).select("conv", depth, "a", "b", "chars")
    placed = stored(placed.select("conv", "depth", F.xxhash64("depth", "a", "b").alias("a"), F.xxhash64("b", "a", "depth").alias("b"), "chars"), folder, "turns")
    levels = max(placed.agg(F.max("depth")).first()[0] or 0, 1).bit_length()
    prefixes = _prefixes(placed, levels, folder)

    ids = placed.select("conv")
    if conversations is not None:
        ids = ids.union(conversations.select(F.col(conv_id).cast("bigint")).filter(F.col(conv_id).isNotNull()))
    ids = stored(ids.distinct(), folder, "ids")
    nodes = _nodes(prefixes, ids, folder)
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv").alias("parent_conv_id"))
    out = nodes.drop("n_leaves", "saved_tokens").join(_totals(nodes, prefixes, levels, folder), NODE).join(_ends(prefixes, ids), NODE, "left")
    out = out.join(above, ["depth", "up_a", "up_b"], "left")
    return out.select(
        F.col("conv").alias("conv_id"), F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )

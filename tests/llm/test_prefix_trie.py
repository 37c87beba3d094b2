"""The trie of conversation prefixes.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from coinlake.llm import prefix_trie, ranks

SCHEMA = "conv_id bigint, turn int, role string, text string, a string, depth string"


def _digest(*ids):
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def _trie(spark, rows, ids=None):
    df = spark.createDataFrame([(*r, "mine", "mine") for r in rows], SCHEMA)
    out = prefix_trie.prefix_trie(df, None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id bigint"))
    return {(r.depth, r.conv_id): tuple(r)[2:] for r in out.collect()}


def test_small_trie_with_odd_rows(spark):
    rows = [
        (1, 0, "user", "hi"), (1, 1, "bot", "yes"), (2, None, "user", "hi"), (2, 5, "bot", "no"), (2, 5, "bot", "no"),
        (3, 0, None, "hi"), (4, 9, "user", "hi"), (None, 0, "user", "hi"),
    ]
    assert _trie(spark, rows, [7, None, 1]) == {
        (0, 1): (None, 5, 2, 3, 4, _digest(7)),
        (1, 1): (1, 3, 2, 2, 4, _digest(4)),
        (1, 3): (1, 1, 0, 1, 0, _digest(3)),
        (2, 1): (1, 1, 0, 1, 0, _digest(1)),
        (2, 2): (1, 1, 1, 1, 0, _digest()),
        (3, 2): (2, 1, 0, 1, 0, _digest(2)),
    }


def test_no_conversation_and_turnless_conversations(spark):
    assert _trie(spark, []) == {}
    assert _trie(spark, [], [5, 3]) == {(0, 3): (None, 2, 0, 1, 0, _digest(3, 5))}


def test_long_conversations_that_part_late(spark):
    parts = {1: 77, 2: 40, 3: 64, 4: 63, 5: 0}
    rows = [(c, t, "user", "same" if t < shared else f"own {c}") for c, shared in parts.items() for t in range(100)]
    out = _trie(spark, rows)
    shared_by = lambda d: [c for c, s in parts.items() if s >= d]
    for d in range(1, 78):
        inside = shared_by(d)
        saved = sum((len(shared_by(e)) - 1) * 4 for e in range(d, 78))
        assert (out[d, 1][1], out[d, 1][3:5]) == (len(inside), (len(inside), saved))
    assert out[0, 1][1:5] == (5, 2, 5, sum((len(shared_by(e)) - 1) * 4 for e in range(1, 78)))


def test_ids_in_many_blocks_have_one_digest(spark):
    ids = sorted(random.Random(3).sample(range(10 ** 7), 500))
    out = _trie(spark, [(i, 0, "user", "hello") for i in ids])
    assert out[1, ids[0]] == (ids[0], 500, 0, 1, 499 * 5, _digest(*ids))


def test_numbers_are_gapless_in_groups_that_span_partitions(spark, scratch_dir):
    rows = spark.range(5000).selectExpr("CASE WHEN id % 10 < 8 THEN 1 ELSE id % 7 END AS g", "CAST(id % 100 AS INT) AS x")
    out = ranks.numbered(rows, "g", ["x"], scratch_dir).collect()
    groups = {}
    for r in out:
        groups.setdefault(r.g, []).append((r.number, r.x))
    for x in groups.values():
        x.sort()
        assert [i for i, _ in x] == list(range(len(x))) and [v for _, v in x] == sorted(v for _, v in x)

"""Spelling variants.  All words are made up for the tests."""

from __future__ import annotations

import random
from itertools import product

import pytest

from coinlake.llm import spelling


def _variants(spark, texts, **options):
    df = spark.createDataFrame([(t, "mine") for t in texts], "text string, word string")
    return {r.word: tuple(r)[1:] for r in spelling.spelling_variants(df, **options).collect()}


def test_forms_lead_to_the_commonest_spelling(spark):
    texts = [
        "colour " * 12, "Colour, " * 2, "color " * 6, "cólor " * 3, "colr1 " * 9, "velvety " * 3 + "velvets " * 4, None, "", "\n ",
        "x" * 50_000 + " " + "x" * 50_001, ("x" * 50_000 + " ") * 2,
    ]
    assert _variants(spark, texts) == {
        "colour": (None, "colour", 14, 1, None),
        "color": ("colour", "colour", 6, 2, 14),
        "cólor": ("color", "colour", 3, 1, 6),
        "velvety": (None, "velvety", 3, 1, None),
        "velvets": (None, "velvets", 4, 1, None),
        "x" * 50_000: (None, "x" * 50_000, 3, 0, None),
    }


def test_ties_take_the_first_word_in_code_point_order(spark):
    out = _variants(spark, ["aaaab aaaac aaaaé " * 6, "aaaaz " * 3])
    assert out["aaaaz"] == ("aaaab", "aaaab", 3, 3, 6)


def test_signatures_find_every_word_one_edit_away(spark):
    words = {"".join(x) for n in (3, 4, 5) for x in product("abc", repeat=n)}
    words |= {"".join(random.Random(i).choices("abcdefé", k=random.Random(i).randint(1, 9))) for i in range(300)}
    found = {(r.word, r.near) for r in spelling.near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n bigint")).collect()}
    edits = lambda w: {w[:i] + c + w[i + k:] for i in range(len(w) + 1) for k in (0, 1) for c in ["", *"abcdefé"]} - {w}
    assert found == {(w, x) for w in words for x in edits(w) & words}


def test_empty_table_and_wrong_ratio(spark):
    assert _variants(spark, []) == {}
    with pytest.raises(ValueError):
        _variants(spark, ["a"], ratio=1)


def test_signatures_are_not_broadcast(spark):
    # A vocabulary of a few MB has signatures of a few hundred MB.
    words = spark.createDataFrame([("colour", 9), ("color", 3)], "word string, n bigint")
    plan = spelling.near_words(words)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan

"""Spelling variants of words, found by PartEnum signatures of their letters.

A word is seen as the binary vector of its letter multiset.  One deleted or inserted letter changes
one dimension, one replaced letter two, so the vectors of near words have a Hamming distance of one
or two.  Letters are partitioned into PARTS parts.  Signatures enumerate what is left of a vector
without any one part (for words that differ in length) or any two parts (for words of equal
length), so near words always share a signature, whichever letters differ.

One edit also leaves one half of a word as it is.  Signatures carry this half as well, so that words
of the same common letters do not all meet.  Words that share a signature are joined on it and
verified by their edit distance.

Joins of words are hinted to sort and merge: a stored vocabulary of a few MB unfolds into millions of
signatures, which Spark would otherwise take for small and broadcast through the driver.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.llm.words import mix, stored, text_chunks
from coinlake.session import new_work_dir

RUN = re.compile("[A-Za-zÀ-ÿ]+")
PARTS = 4
MOST_COUNTED = 200_000  # words that a task counts before it passes them on
SAME_LENGTH, SHORTER, LONGER = 0, 1, 2


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    batch_of = lambda: pa.RecordBatch.from_pydict({"word": pa.array(list(counts), pa.string()), "n": pa.array(list(counts.values()), pa.int64())})
    for batch in text_chunks(batches, "text", 1 << 20):
        for text in pc.ascii_lower(batch["text"]).to_pylist():
            counts.update(RUN.findall(text or ""))
        if len(counts) > MOST_COUNTED:
            yield batch_of()
            counts.clear()
    yield batch_of()


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and its number of occurrences ``n``: runs of Latin letters, A-Z lower-cased."""
    return docs.select(F.col(text).alias("text")).mapInArrow(_counts, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def signatures(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each word (one row a word), and the role in which each column of keys is joined."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = np.array([len(w) for w in words])
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(points)) - np.repeat(starts, sizes)
    rest = np.repeat(sizes, sizes) - place
    total = lambda values: np.add.reduceat(values, starts)
    letters, none = mix(points + np.uint64(1 << 32)), np.uint64(0)
    parts = [total(np.where(points % np.uint64(PARTS) == p, letters, none)) for p in range(PARTS)]
    whole = sum(parts)

    def halves(shorter: np.ndarray) -> list[np.ndarray]:
        """The first and the last half of a word whose near word has the length ``shorter`` or one more."""
        middle = np.repeat(shorter // 2, sizes)
        first = total(np.where(place < middle, mix(points + (place.astype(np.uint64) << np.uint64(33))), none))
        last = total(np.where(rest <= np.repeat(shorter, sizes) - middle, mix(points + (rest.astype(np.uint64) << np.uint64(33))), none))
        return [mix(first + np.uint64(1)), mix(last + np.uint64(2))]

    keys, roles = [], []
    for role, shorter, left_out in ((SAME_LENGTH, sizes, 2), (SHORTER, sizes, 1), (LONGER, sizes - 1, 1)):
        for half in halves(shorter):
            for out in combinations(range(PARTS), left_out):
                label = np.uint64(sum(1 << p for p in out)) + (shorter.astype(np.uint64) << np.uint64(8))
                keys.append(mix(whole - sum(parts[p] for p in out) + half + mix(label)))
                roles.append(role)
    return np.stack(keys, axis=1), np.array(roles)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches, "word", 1 << 19):
        keys, roles = signatures(batch["word"].to_pylist())
        of = pa.array(np.repeat(np.arange(len(keys)), keys.shape[1]))
        yield pa.RecordBatch.from_pydict({
            "key": keys.reshape(-1).view(np.int64), "role": pa.array(np.tile(roles, len(keys)), pa.int8()),
            "word": batch["word"].take(of), "n": batch["n"].take(of),
        })


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (distinct ``word`` with its count ``n``) one edit apart, in both directions:
    ``word``, ``n``, ``near``, ``near_n``."""
    keys = words.mapInArrow(_keys, "key bigint, role tinyint, word string, n bigint")
    a = keys.filter(F.col("role") != LONGER)
    b = keys.filter(F.col("role") != SHORTER).select("key", F.col("role").alias("near_role"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    one_edit = F.levenshtein("word", "near", 1) == 1
    pairs = a.join(b.hint("merge"), "key").filter(((F.col("role") == SHORTER) == (F.col("near_role") == LONGER)) & ((F.col("role") == SHORTER) | (F.col("word") < F.col("near"))) & one_edit)
    pairs = pairs.select("word", "n", "near", "near_n").distinct()
    back = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.explode(F.array(F.struct(*pairs.columns), back)).alias("p")).select("p.*")


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """``word`` and ``root``, the last word that ``form`` leads to.  Each round doubles the way."""
    ways, step = stored(forms.select("word", F.col("form").alias("root")), folder, "roots-0"), 0
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step += 1
        ways = stored(ways.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), folder, f"roots-{step}")
        if ways.filter("moved").isEmpty():
            return ways.select("word", "root")
        ways = ways.select("word", "root")


def spelling_variants(docs: DataFrame, text: str = "text", min_length: int = 5, min_count: int = 3, ratio: float = 2.0) -> DataFrame:
    """Every word of at least ``min_length`` letters that occurs ``min_count`` times, with its likely spelling.

    ``form`` is the commonest word one inserted, deleted or replaced letter away (of equally common
    ones the first in code-point order), if it occurs at least ``ratio`` times as often; else null.
    ``root`` is where following forms ends, the word itself without a form.  ``n`` counts the word,
    ``n_near`` the words one letter away, ``form_n`` the form.

    Null texts have no words, repeated rows count each time, and other columns are ignored.  An
    empty table gives an empty result.  ``ratio`` must be above 1, so that forms never run in circles.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    folder = new_work_dir(docs.sparkSession, "spelling")
    common = word_counts(docs, text).filter((F.col("n") >= min_count) & (F.length("word") >= min_length))
    words = stored(common, folder, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    near = stored(near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best), folder, "near")
    chosen = F.when(-F.col("best.n") >= ratio * F.col("n"), F.col("best"))
    forms = words.join(near.hint("merge"), "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), chosen.alias("best"))
    forms = stored(forms.select("word", "n", "n_near", F.col("best.word").alias("form"), (-F.col("best.n")).alias("form_n")), folder, "forms")
    out = forms.join(_roots(forms.filter("form IS NOT NULL"), folder).hint("merge"), "word", "left")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

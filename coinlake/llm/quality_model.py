"""A quality classifier trained from few labels by co-training two views of a document.

One classifier sees the text, the other the page's metadata (source, language, length).  Both
start from labelled documents.  In each round either one labels the documents of an unlabelled
pool that it is sure of, and the other learns from these as well.  Each view's scores are then
calibrated on labelled documents kept aside, and the calibrated views add up to the final score.
A view that cannot tell the classes apart is never sure and gets no weight, so it does no harm.

Training uses bounded samples of labelled and unlabelled rows; every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.llm.classifier import bounded_sample, fit_logistic, matrix, sigmoid, text_features
from coinlake.llm.line_quality import repeated_words
from coinlake.llm.words import release_memory, split_words, text_chunks

ROUNDS = 3
SURE = 0.98
METADATA_COLUMNS = 64


def _text_features(texts: pa.Array) -> np.ndarray:
    """Byte pairs, the shares of repeated and of distinct words, and one column for each length up to 2**7 words."""
    words = split_words(texts)
    owners = np.repeat(np.arange(len(texts)), words.counts)
    distinct = np.bincount(np.unique(owners * (len(words.vocabulary) + 1) + words.ids) // (len(words.vocabulary) + 1), minlength=len(texts))
    total = np.maximum(words.counts, 1)
    repeated = repeated_words(words) / total
    size = np.minimum(np.log2(total).astype(int), 7)
    return np.hstack([text_features(texts), np.stack([repeated, repeated > 0.5, distinct / total], axis=1), np.eye(8)[size]])


def _metadata_features(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """One hashed column each for source, language and the length's power of two, and a constant."""
    out = np.zeros((batch.num_rows, METADATA_COLUMNS + 1))
    out[:, -1] = 1
    length = np.log2(np.maximum(pd.to_numeric(batch["_length"].to_pandas()).fillna(0), 0) + 1).astype(int).astype(str)
    for name, values in (("source", batch["_source"].to_pandas()), ("lang", batch["_lang"].to_pandas()), ("length", length)):
        keys = (name + "=" + values.astype("string").fillna("")).to_numpy(dtype=object)
        out[np.arange(len(out)), pd.util.hash_array(keys) % METADATA_COLUMNS] = 1
    return out


@dataclass(frozen=True)
class QualityModel:
    """Weights of both views, and their calibration: a factor for each view and a constant."""

    text: np.ndarray
    metadata: np.ndarray
    calibration: np.ndarray

    def probability(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Probability of good quality from the features of both views."""
        views = np.stack([text @ self.text, metadata @ self.metadata, np.ones(len(text))], axis=1)
        return sigmoid(views @ self.calibration)


def co_train(views: tuple[np.ndarray, np.ndarray], y: np.ndarray, pool: tuple[np.ndarray, np.ndarray], rounds: int = ROUNDS) -> QualityModel:
    """Fit on labelled rows ``views`` and ``y`` with help of the unlabelled rows ``pool``.

    A fifth of the labelled rows is used for calibration only.  Confidence counts after
    calibration, so that it means the same for both views.
    """
    aside = np.arange(len(y)) % 5 == 4
    calibrate = lambda scores: fit_logistic(np.stack([scores, np.ones(len(scores))], axis=1), y[aside], 1e-4)
    given = [(np.zeros(0, int), np.zeros(0)), (np.zeros(0, int), np.zeros(0))]
    weights: list[np.ndarray] = []
    for _ in range(rounds):
        weights = [
            fit_logistic(np.vstack([x[~aside], more[rows]]), np.append(y[~aside], labels))
            for x, more, (rows, labels) in zip(views, pool, given)
        ]
        told = []
        for x, more, w in zip(views, pool, weights):
            factor, constant = calibrate(x[aside] @ w)
            p = sigmoid(more @ w * factor + constant)
            sure = np.flatnonzero((p > SURE) | (p < 1 - SURE))
            told.append((sure, (p[sure] > 0.5).astype(float)))
        given = told[::-1]  # each view learns from the other
    scores = [x[aside] @ w for x, w in zip(views, weights)]
    calibration = fit_logistic(np.stack([*scores, np.ones(aside.sum())], axis=1), y[aside], 1e-4)
    return QualityModel(*weights, calibration)


def _prepared(docs: DataFrame, text: str, source: str, lang: str, length: str, *more: str) -> DataFrame:
    return docs.select(*more, F.col(text).alias("_text"), F.col(source).cast("string").alias("_source"), F.col(lang).cast("string").alias("_lang"), F.col(length).cast("double").alias("_length"))


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", max_labelled: int = 8_000, max_pool: int = 8_000) -> QualityModel:
    """Train on at most ``max_labelled`` documents with a label in ``labels`` (``doc_id``,
    ``quality`` 1 or 0; null labels are ignored) and ``max_pool`` without one.

    Samples are chosen by the hash of the document id.  Without labels every document gets the
    same score of one half.
    """
    known = labels.filter("quality in (0, 1)").select(F.col("doc_id").alias("_id"), F.col("quality").alias("_quality")).dropDuplicates(["_id"])
    few = bounded_sample(known, "_id", max_labelled)
    chosen = bounded_sample(docs.select(F.col(doc_id).alias("_id")).join(known, "_id", "left_anti").distinct(), "_id", max_pool)
    sample = few.unionByName(chosen, allowMissingColumns=True)
    rows = docs.join(F.broadcast(sample), docs[doc_id] == sample["_id"])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "_text", 2 << 20):
            lists = [list(x.astype(np.float32)) for x in (_text_features(batch["_text"]), _metadata_features(batch))]
            yield pa.RecordBatch.from_arrays([batch["_id"], batch["_quality"], *map(pa.array, lists)], ["id", "quality", "text", "metadata"])

    kind = sample.schema["_id"].dataType.simpleString()
    quality = sample.schema["_quality"].dataType.simpleString()
    prepared = _prepared(rows, "text", "source", "lang", "n_chars", "_id", "_quality")
    found = prepared.mapInArrow(features, f"id {kind}, quality {quality}, text array<float>, metadata array<float>").toArrow().sort_by("id")
    labelled = found["quality"].is_valid()
    given, pool = found.filter(labelled), found.filter(pc.invert(labelled))
    if not given.num_rows:
        return QualityModel(_text_features(pa.array([""]))[0] * 0, np.zeros(METADATA_COLUMNS + 1), np.zeros(3))
    views = [matrix(given[x]) for x in ("text", "metadata")]
    spare = [matrix(pool[x]) if pool.num_rows else views[i][:0] for i, x in enumerate(("text", "metadata"))]
    model = co_train(tuple(views), given["quality"].to_numpy().astype(float), tuple(spare))
    del found, given, pool, views, spare
    release_memory()
    return model


def score(docs: DataFrame, model: QualityModel, threshold: float = 0.25) -> DataFrame:
    """``docs`` with ``quality_score`` and ``kept`` (the score reaches ``threshold``,
    which is low because a good document lost costs more than a poor one kept).

    Missing text or metadata is a value like any other: such a document is scored, not dropped.
    Repeated rows get equal scores.  Columns named like a new one are replaced; an empty table
    gives an empty result.
    """
    passed = docs.drop("quality_score", "kept")
    columns = passed.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "_text", 2 << 20):
            p = model.probability(_text_features(batch["_text"]), _metadata_features(batch))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(p), pa.array(p >= threshold)], [*columns, "quality_score", "kept"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in passed.schema), "quality_score double, kept boolean"])
    rows = _prepared(docs, "text", "source", "lang", "n_chars", *[f"`{c}`" for c in columns])
    return rows.mapInArrow(run, schema)

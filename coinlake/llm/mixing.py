"""Mixing documents to target shares of domains to which they belong in part.

A classifier learns the domains from a table of labelled documents and gives every document a
probability for each.  A document's tokens count toward all domains in these proportions.  Every
document then gets a rate, how often it is to be used, such that the expected tokens of each
domain meet its target.  The rates solve a least-squares problem under the condition that none
is negative, by projected gradient steps from a rate of one: each step is one aggregation over
the documents to a few sums, and each document follows the steps by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinlake.llm.classifier import bounded_sample, fit_logistic, matrix, sigmoid, text_features
from coinlake.llm.words import release_memory, split_words, stored, text_chunks
from coinlake.session import new_work_dir

TOLERANCE = 1e-6


@dataclass(frozen=True)
class DomainModel:
    """One row of weights per domain."""

    domains: list[str]
    weights: np.ndarray

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        odds = sigmoid(text_features(texts) @ self.weights.T)
        return odds / odds.sum(axis=1, keepdims=True)


def train_domains(labelled: DataFrame, domains: list[str], key: str = "doc_id", text: str = "text", domain: str = "domain", max_rows: int = 8_000, among: DataFrame | None = None) -> DomainModel:
    """Learn ``domains`` from at most ``max_rows`` labelled rows, chosen by the hash of ``key``.

    With ``among``, only rows whose ``key`` it holds count as labelled.  Rows are chosen by their
    keys alone, so no text is shuffled.  Rows of other domains, or of none, are ignored.  A domain
    without rows is never predicted with confidence.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(domain).alias("domain")).filter(F.col("domain").isin(domains))
    known = rows.select("key")
    if among is not None:
        known = known.join(among.select(F.col(key).alias("key")), "key", "left_semi")
    keys = bounded_sample(known, "key", max_rows).distinct()

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text", 2 << 20):
            yield pa.RecordBatch.from_arrays([batch["domain"], pa.array(list(text_features(batch["text"]).astype(np.float32)))], ["domain", "features"])

    sample = rows.join(F.broadcast(keys), "key").mapInArrow(features, "domain string, features array<float>").toArrow()
    x = matrix(sample["features"]) if sample.num_rows else np.zeros((0, text_features(pa.array([""])).shape[1]))
    named = np.array(sample["domain"].to_pylist(), dtype=object)
    model = DomainModel(domains, np.stack([fit_logistic(x, (named == d).astype(float)) for d in domains]))
    del sample, x
    release_memory()
    return model


def _follow(tokens: np.ndarray, shares: np.ndarray, steps: list[np.ndarray], least: float) -> np.ndarray:
    """A document's rate after some gradient steps: never below ``least``."""
    rates = np.ones(len(tokens))
    for step in steps:
        rates = np.maximum(rates + shares @ step, least)
    return rates


def _solve(weighed: DataFrame, targets: np.ndarray, least: float) -> list[np.ndarray]:
    """Steps that lead every document from rate one to its final rate.

    The gradient of a document's rate is its shares times what the domains lack.  A step scaled by
    the curvature over the documents that can still change mostly meets the targets at once.  If
    it comes no nearer, because rates stop at ``least``, a plain gradient step follows, which always
    does.  Targets that cannot be met, as of a domain without documents, are met in part: the
    steps end where a plain step gains less than a hundredth.
    """
    k, steps, plain = len(targets), [], False
    best: tuple = (np.inf, [], None, None)
    while True:
        def sums(batches: Iterator[pa.RecordBatch], steps: list[np.ndarray] = steps) -> Iterator[pa.RecordBatch]:
            total, curvature = np.zeros(k), np.zeros((k, k))
            for batch in batches:
                tokens = batch["n_tokens"].to_numpy()
                shares = batch["shares"].flatten().to_numpy().reshape(-1, k)
                rates = _follow(tokens, shares, steps, least)
                total += (tokens * rates) @ shares
                curvature += (shares * (tokens * ((rates > least) | (not steps)))[:, None]).T @ shares
            values = np.concatenate([total, curvature.ravel()])
            yield pa.RecordBatch.from_pydict({"i": np.arange(len(values), dtype=np.int32), "value": values})

        found = dict(weighed.mapInArrow(sums, "i int, value double").groupBy("i").agg(F.sum("value")).collect())
        values = np.array([found.get(i, 0.0) for i in range(k + k * k)])
        missing, curvature = targets - values[:k], values[k:].reshape(k, k)
        loss = float(missing @ missing) / max(float(targets @ targets), 1)
        if loss < TOLERANCE ** 2:
            return steps
        gained = loss < best[0] * 0.99
        if plain and not gained:
            return steps if loss < best[0] else best[1]
        plain = not gained
        if loss < best[0]:
            best = loss, steps, missing, curvature
        _, steps, missing, curvature = best
        largest = max(float(np.linalg.eigvalsh(curvature)[-1]), 1)
        step = missing / largest if plain else np.linalg.solve(curvature + 1e-9 * largest * np.eye(k), missing)
        steps = [*steps, step]


def mix_domains(docs: DataFrame, model: DomainModel, weights: dict[str, float], total_tokens: float | None = None, text: str = "text", least_rate: float = 0.0) -> DataFrame:
    """``docs`` with ``n_tokens`` (words), ``shares`` (probability of each domain of ``model``) and ``rate``.

    Over all documents, rate times tokens times share adds up to ``total_tokens`` times the
    domain's weight.  Without ``total_tokens`` it is the least total at which no domain shrinks,
    so documents are repeated rather than left out.  No rate is below ``least_rate`` (one at most):
    with one, every document is used, and the others' rates make up for it.

    A null or empty text has no tokens and changes nothing; its rate follows from its shares.
    Repeated rows count one by one and get equal rates.  Columns named like a new one are
    replaced; an empty table gives an empty result.
    """
    passed = docs.drop("n_tokens", "shares", "rate")
    columns = passed.columns

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "_text", 2 << 20):
            shares = pa.array(list(model.posteriors(batch["_text"])))
            counts = pa.array(split_words(batch["_text"]).counts)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), counts, shares], [*columns, "n_tokens", "shares"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in passed.schema), "n_tokens bigint, shares array<double>"])
    weighed = docs.select(*[F.col(f"`{c}`") for c in columns], F.col(text).alias("_text")).mapInArrow(weigh, schema)
    sums = stored(weighed.select("n_tokens", "shares"), new_work_dir(docs.sparkSession, "mixing"), "shares")

    share = np.array([weights[d] for d in model.domains]) / sum(weights.values())
    if total_tokens is None:
        held = sums.agg(*[F.sum(F.col("n_tokens") * F.col("shares")[i]) for i in range(len(share))]).first()
        total_tokens = max((h or 0) / s for h, s in zip(held, share) if s > 0)
    steps = _solve(sums, total_tokens * share, least_rate)

    rate = F.lit(1.0)
    for step in steps:
        moved = [F.col("shares")[i] * F.lit(float(x)) for i, x in enumerate(step)]
        rate = F.greatest(rate + sum(moved[1:], moved[0]), F.lit(least_rate))
    return weighed.withColumn("rate", rate)


def copies(rate: Column, key: Column) -> Column:
    """A whole number of uses whose mean is ``rate``: the fraction is decided by the hash of ``key``."""
    chance = F.pmod(F.xxhash64(F.lit("copies"), key), F.lit(1 << 20)) / F.lit(1 << 20)
    return F.floor(rate + chance).cast("int")

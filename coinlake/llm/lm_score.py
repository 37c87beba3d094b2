"""Language-model scores by deleted interpolation.

The probability of a word after its predecessor mixes three estimates: the relative frequency
of the word pair, that of the word, and a uniform share.  The weights depend on how often the
predecessor was seen (by powers of two) and are learned by expectation-maximisation on a
sixteenth of the training documents, against the counts of the others.  The final counts come
from all training documents.

Pair counts of a large corpus fit in no single machine and each word of each text needs one.
So texts are cut into chunks that hold their words as numbers.  A chunk sends every distinct
word and pair once, with its count, to the bucket of its hash; the bucket adds up the counts of
all chunks and sends the totals back.  A word that makes up a tenth of the corpus therefore
costs one entry per chunk, like any other.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinlake.llm.words import mix, release_memory, split_words, stored, text_chunks
from coinlake.session import new_work_dir

END = np.uint64(0x9E3779B97F4A7C15)  # the end of a text, counted as a word
HELD_OUT, TRAINING, TUNING = 0, 1, 2
TUNING_SHARE = 16
CHUNK_BYTES = 16 << 20

CHUNKS = "chunk string, tuning boolean, doc_id array<bigint>, training array<boolean>, n_tokens array<int>, vocabulary binary, tokens binary"
REQUESTS = "bucket int, chunk string, tuning boolean, keys binary, counts binary"
TOTALS = "chunk string, bucket int, totals binary, retained binary, known_words bigint"
SCORES = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as chunks of word numbers; the last number of a chunk's vocabulary is END."""
    for batch in text_chunks(batches, "text", CHUNK_BYTES):
        roles = batch["role"].to_numpy(zero_copy_only=False)
        for tuning in (False, True):
            rows = np.flatnonzero((roles == TUNING) == tuning)
            if not len(rows):
                continue
            part = batch.take(pa.array(rows))
            words = split_words(part["text"], lower=True)
            end = len(words.vocabulary)
            tokens = np.insert(words.ids, np.cumsum(words.counts), end).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "chunk": [uuid.uuid4().hex],
                "tuning": [tuning],
                "doc_id": [part["doc_id"].to_numpy(zero_copy_only=False)],
                "training": [roles[rows] != HELD_OUT],
                "n_tokens": [(words.counts + 1).astype(np.int32)],
                "vocabulary": [np.append(words.hashes(), END).tobytes()],
                "tokens": [tokens.tobytes()],
            })


def _numbered(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order and the place of each element among them; needs a third of ``np.unique``'s memory."""
    order = np.argsort(x)
    ordered = x[order]
    first = np.append(True, ordered[1:] != ordered[:-1])[:len(x)]
    places = np.empty(len(x), np.int32)
    places[order] = np.cumsum(first, dtype=np.int32) - np.int32(1)
    return ordered[first], places


class _Chunk:
    """The words and pairs of one chunk and the place of each in what the buckets send back.

    A chunk has far more tokens than distinct pairs, so all but places is kept by pair or word.
    """

    def __init__(self, row: dict, n_buckets: int):
        vocabulary = np.frombuffer(row["vocabulary"], np.uint64)
        self.tokens = np.frombuffer(row["tokens"], np.int32)
        self.lengths = np.asarray(row["n_tokens"], np.int64)
        self.training = np.asarray(row["training"], bool)
        # Every text ends with END, so END also comes before the first word of each text.
        joined = np.roll(self.tokens, 1).astype(np.int64)
        joined *= len(vocabulary)
        joined += self.tokens
        pairs, self.pair = _numbered(joined)
        del joined
        left, right = (x.astype(np.int32) for x in np.divmod(pairs, len(vocabulary)))
        self.left, self.right = left, right
        one = np.uint64(1)
        # The last bit tells words from pairs.
        self.keys = np.concatenate([vocabulary | one, mix(mix(vocabulary[left]) + vocabulary[right]) & ~one])
        self.n_words = len(vocabulary)
        buckets = ((self.keys >> one) % np.uint64(n_buckets)).astype(np.int64)
        self.order = np.argsort(buckets, kind="stable")
        self.present, self.starts = np.unique(buckets[self.order], return_index=True)

    def counts(self) -> np.ndarray:
        """How often the chunk's training texts hold each key."""
        weights = np.repeat(self.training, self.lengths)
        return np.concatenate([
            np.bincount(self.tokens, weights, self.n_words), np.bincount(self.pair, weights, len(self.keys) - self.n_words)
        ]).astype(np.uint32)

    def totals(self, answers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Totals of each word and of each pair, from the buckets' answers in order."""
        totals = np.empty(len(self.keys))
        totals[self.order] = np.concatenate(answers)
        return totals[:self.n_words], totals[self.n_words:]

    def per_text(self, values: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Sums over the tokens of each text; ``places`` has the place of each token's value."""
        return np.add.reduceat(values[places], np.cumsum(self.lengths) - self.lengths)


def _request(n_buckets: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                chunk = _Chunk(row, n_buckets)
                keys, counts = chunk.keys[chunk.order], chunk.counts()[chunk.order]
                yield pa.RecordBatch.from_pydict({
                    "bucket": chunk.present.astype(np.int32),
                    "chunk": [row["chunk"]] * len(chunk.present),
                    "tuning": [row["tuning"]] * len(chunk.present),
                    "keys": [x.tobytes() for x in np.split(keys, chunk.starts[1:])],
                    "counts": [x.tobytes() for x in np.split(counts, chunk.starts[1:])],
                })
                del row, chunk, keys, counts
                release_memory()

    return run


def _packed(x: np.ndarray) -> bytes:
    return x.astype(np.uint32 if x.max(initial=0) < 1 << 32 else np.uint64).tobytes()


def _unpacked(blob: bytes, n: int) -> np.ndarray:
    return np.frombuffer(blob, np.uint32 if len(blob) == 4 * n else np.uint64)


def _add_up(table: pa.Table) -> pa.Table:
    """Totals of one bucket's keys over all chunks, for each chunk in the order it asked."""
    keys = [np.frombuffer(x, np.uint64) for x in table["keys"].to_pylist()]
    counts = np.concatenate([np.frombuffer(x, np.uint32) for x in table["counts"].to_pylist()]).astype(float)
    tuning = np.repeat(table["tuning"].to_numpy(), [len(k) for k in keys])
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(place, counts)
    retained = totals - np.bincount(place, counts * tuning)
    places = np.split(place, np.cumsum([len(k) for k in keys])[:-1])
    known = np.zeros(len(keys), np.int64)
    known[0] = np.count_nonzero((totals > 0) & (distinct & np.uint64(1) == 1))
    return pa.table({
        "chunk": table["chunk"],
        "bucket": table["bucket"],
        "totals": [_packed(totals[p]) for p in places],
        "retained": [_packed(retained[p]) if t else None for p, t in zip(places, table["tuning"].to_pylist())],
        "known_words": known,
    })


def _answers(chunk: _Chunk, table: pa.Table, column: str) -> list[np.ndarray]:
    sizes = np.diff(np.append(chunk.starts, len(chunk.keys)))
    blobs = dict(zip(table["bucket"].to_pylist(), table[column].to_pylist()))
    return [_unpacked(blobs[b], n) for b, n in zip(chunk.present.tolist(), sizes.tolist())]


def _level(context: np.ndarray) -> np.ndarray:
    """0 for a context never seen, else 1 plus the whole part of its count's logarithm to base 2."""
    return np.where(context > 0, np.floor(np.log2(np.maximum(context, 1))) + 1, 0).astype(np.int32)


def _estimates(n_buckets: int, n_tokens: int) -> Callable:
    """Of each distinct pair of a tuning chunk: how often it occurs, level of its context and both
    estimates from the retained counts."""

    def run(chunks: pa.Table, totals: pa.Table) -> pa.Table:
        chunk = _Chunk(chunks.to_pylist()[0], n_buckets)
        words, pairs = chunk.totals(_answers(chunk, totals, "retained"))
        context = words[chunk.left]
        release_memory()
        return pa.table({
            "n": np.bincount(chunk.pair, minlength=len(pairs)),
            "level": _level(context),
            "pair": pairs / np.maximum(context, 1),
            "word": words[chunk.right] / max(n_tokens, 1),
        })

    return run


def _learn_weights(estimates: DataFrame, uniform: float, tolerance: float = 1e-3) -> np.ndarray:
    """Weights (pair, word, uniform) of each context level, by expectation-maximisation.

    Each step is one aggregation to at most 65 rows.  One expected token for each estimate is
    added to every level, so that no weight becomes zero and a level without tokens has equal
    weights; a context never seen has no pair estimate, so its pair weight is zero.
    """
    weights = np.full((65, 3), 1 / 3)
    weights[0] = 0, 0.5, 0.5
    while True:
        table = F.array(*[F.array(*map(F.lit, row)) for row in weights.tolist()])
        of = F.element_at(table, F.col("level") + 1)
        parts = [of[0] * F.col("pair"), of[1] * F.col("word"), of[2] * F.lit(uniform)]
        shares = estimates.select("level", "n", *[x.alias(f"p{i}") for i, x in enumerate(parts)]).groupBy("level").agg(
            *[F.sum(F.col("n") * F.col(f"p{i}") / (F.col("p0") + F.col("p1") + F.col("p2"))) for i in range(3)]
        )
        expected = np.ones((65, 3))
        for level, *sums in shares.collect():
            expected[level] += sums
        expected[0, 0] = 0
        new = expected / expected.sum(axis=1, keepdims=True)
        change, weights = np.abs(new - weights).max(), new
        if change < tolerance:
            return weights


def _score(n_buckets: int, n_tokens: int, n_words: int, weights: np.ndarray) -> Callable:
    def run(chunks: pa.Table, totals: pa.Table) -> pa.Table:
        row = chunks.to_pylist()[0]
        chunk = _Chunk(row, n_buckets)
        words, pairs = chunk.totals(_answers(chunk, totals, "totals"))
        context = words[chunk.left]
        mixed = weights[_level(context)]
        p = mixed[:, 0] * pairs / np.maximum(context, 1) + mixed[:, 1] * words[chunk.right] / max(n_tokens, 1) + mixed[:, 2] / (n_words + 1)
        del context, mixed
        scores = pa.table({
            "doc_id": row["doc_id"],
            "held_out": ~chunk.training,
            "n_tokens": chunk.lengths,
            "n_known": chunk.per_text((words > 0).astype(np.int64), chunk.tokens),
            "base_score": chunk.per_text(np.log10((words + 1) / (n_tokens + n_words + 1)), chunk.tokens),
            "score": chunk.per_text(np.log10(p), chunk.pair),
        })
        del row, chunk, words, pairs, p
        release_memory()
        return scores

    return run


def score_documents(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text with a model learned from the rows for which ``learn`` is true.

    A-Z are lower-cased; the tokens of a text are its words and one end.  Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens that training texts hold), ``train_tokens``,
    ``base_score`` (logarithm to base 10 of the text's probability by add-one word frequencies)
    and ``score`` (the same by the interpolated model).

    A null or empty text is its end alone.  ``learn`` being null counts as false.  Repeated rows
    are scored and learned from one by one.  Without training rows the model is uniform.  An
    empty table gives an empty result; other columns are ignored.  Document ids are integers.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "lm-score")
    n_buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    tuning = F.pmod(F.xxhash64(F.lit("tuning"), F.col(doc_id)), F.lit(TUNING_SHARE)) == 0
    role = F.when(F.coalesce(learn, F.lit(False)), F.when(tuning, TUNING).otherwise(TRAINING)).otherwise(HELD_OUT)
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"), role.alias("role"))
    chunks = stored(rows.mapInArrow(_encode, CHUNKS), folder, "chunks")
    requests = chunks.mapInArrow(_request(n_buckets), REQUESTS)
    totals = stored(requests.groupBy("bucket").applyInArrow(_add_up, TOTALS), folder, "totals")

    n_words = totals.agg(F.sum("known_words")).first()[0] or 0
    tokens = F.aggregate(F.zip_with("training", "n_tokens", lambda t, n: F.when(t, n).otherwise(0).cast("bigint")), F.lit(0).cast("bigint"), lambda a, b: a + b)
    sizes = {r.tuning: r.n or 0 for r in chunks.groupBy("tuning").agg(F.sum(tokens).alias("n")).collect()}
    n_tokens = sum(sizes.values())

    def together(part: DataFrame, answers: DataFrame, run: Callable, schema: str) -> DataFrame:
        return part.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(run, schema)

    estimates = stored(
        together(chunks.filter("tuning"), totals.filter("retained is not null"), _estimates(n_buckets, sizes.get(False, 0)),
                 "n bigint, level int, pair double, word double"),
        folder, "estimates",
    )
    weights = _learn_weights(estimates, 1 / (n_words + 1))
    scores = together(chunks, totals.drop("retained"), _score(n_buckets, n_tokens, n_words, weights), SCORES)
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(n_tokens).cast("bigint").alias("train_tokens"), "base_score", "score")

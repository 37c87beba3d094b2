"""Exact top-k search with BM25 over an inverted index in shards.

Each shard indexes some MB of text: for every term the documents that hold it and how often.
Scores use counts over all shards, so results of different shards compare, and the best of the
shards' best are the best of all.

Inside a shard, documents lie in blocks.  Rare terms are scored first, from their lists of documents.
For common terms, each block has their greatest weights; these, with the best score of rare terms in
the block, bound the score of every document in it.  Only blocks whose bound reaches the k-th best
score found are opened, as in block-max WAND: what is skipped cannot be among the k best.  Many
queries are scored at once, so that an opened block takes one matrix product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinlake.llm.words import release_memory, split_words, stored, text_chunks
from coinlake.session import new_work_dir

K1, B = 1.2, 0.75
SHARD_BYTES = 16 << 20
BLOCK = 128  # documents
COMMON = 20  # a common term is in one of so many documents at least
DENSE = 8 << 20  # weights of common terms in a shard, at most
CELLS = 1 << 20  # scores at a time
QUERIES = 256  # in a row
SHARDS = 8  # in a task

INDEX = "doc_ids binary, lengths binary, terms binary, uses binary, places binary, counts binary"


def _pack(x: np.ndarray) -> bytes:
    return x.astype(np.min_scalar_type(int(x.max(initial=0)))).tobytes()


def _unpack(blob: bytes, n: int) -> np.ndarray:
    return np.frombuffer(blob, f"u{len(blob) // n}" if n else np.uint8).astype(np.int64)


def _counted_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct terms and their counts: term, text, count; and the texts' lengths."""
    words = split_words(texts, lower=True)
    owners = np.repeat(np.arange(len(texts)), words.counts)
    order = np.argsort(words.hashes(), kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    pairs, counts = np.unique((rank[words.ids] if len(order) else words.ids) * len(texts) + owners, return_counts=True)
    ranks, places = np.divmod(pairs, max(len(texts), 1))
    return words.hashes()[order][ranks] if len(order) else np.zeros(0, np.uint64), places, counts, words.counts


def _shard_row(batch: pa.RecordBatch) -> pa.RecordBatch:
    terms, places, counts, lengths = _counted_terms(batch["text"])
    distinct, uses = np.unique(terms, return_counts=True)
    # Neighbours share their commonest term and so, mostly, their language: bounds get tighter.
    ranks = np.repeat(np.arange(len(uses)), uses)
    common = np.zeros(len(lengths), np.int64)
    by_count = np.argsort(counts, kind="stable")
    common[places[by_count]] = ranks[by_count]
    order = np.lexsort((lengths, common))
    moved = np.empty(len(order), np.int64)
    moved[order] = np.arange(len(order))
    again = np.argsort(ranks * len(order) + moved[places])
    places, counts, lengths = moved[places][again], counts[again], lengths[order]
    columns = [batch["doc_id"].to_numpy()[order].tobytes(), _pack(lengths), distinct.tobytes(), _pack(uses), _pack(places), _pack(counts)]
    return pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in columns], [c.split()[0] for c in INDEX.split(", ")])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # A row's arrays end with its call, so the memory is free when the last slice gives it back.
    for batch in text_chunks(batches, "text", SHARD_BYTES):
        yield _shard_row(batch)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for terms, uses in zip(batch["terms"].to_pylist(), batch["uses"].to_pylist()):
            terms = np.frombuffer(terms, np.int64)
            yield pa.RecordBatch.from_pydict({"term": terms, "df": _unpack(uses, len(terms))})
    release_memory()


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches, "text"):
        terms, places, counts, _ = _counted_terms(batch["text"])
        yield pa.RecordBatch.from_pydict({"query_id": batch["doc_id"].to_numpy()[places], "term": terms.view(np.int64), "uses": counts})


def _query_rows(table: pa.Table) -> pa.Table:
    """Many queries in one row: ids, numbers of terms, terms and weights."""
    table = table.sort_by("query_id")
    ids, sizes = np.unique(table["query_id"].to_numpy(), return_counts=True)
    columns = [ids, sizes, table["term"].to_numpy(), table["weight"].to_numpy()]
    return pa.table([pa.array([x.tobytes()], pa.binary()) for x in columns], ["query_ids", "sizes", "query_terms", "weights"])


class Shard:
    """An index in memory.  Terms that many documents hold are a dense matrix, the others lists of documents."""

    def __init__(self, row: dict, mean_length: float):
        self.doc_ids = np.frombuffer(row["doc_ids"], np.int64)
        self.terms = np.frombuffer(row["terms"], np.uint64)
        self.uses = _unpack(row["uses"], len(self.terms))
        n = int(self.uses.sum())
        self.places, counts = _unpack(row["places"], n), _unpack(row["counts"], n)
        lengths = _unpack(row["lengths"], len(self.doc_ids))
        self.weights = counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[self.places] / mean_length))
        self.starts = np.cumsum(self.uses) - self.uses
        self.blocks = -(-len(self.doc_ids) // BLOCK)
        size = self.blocks * BLOCK
        common = np.argsort(-self.uses, kind="stable")[:DENSE // max(size, 1)]
        common = common[self.uses[common] * COMMON >= size]
        self.columns = np.full(len(self.terms), -1)
        self.columns[common] = np.arange(len(common))
        self.dense = np.zeros((size, len(common)))
        postings = _spread(self.starts[common], self.uses[common])
        self.dense[self.places[postings], np.repeat(np.arange(len(common)), self.uses[common])] = self.weights[postings]
        self.greatest = self.dense.reshape(self.blocks, BLOCK, len(common)).max(axis=1, initial=0)

    def best(self, sizes: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The k best documents of each query, and others that score as much: query's place, document's id, score.

        ``sizes`` are the queries' numbers of terms; documents that score below ``least`` may be missing."""
        n, size = len(sizes), self.blocks * BLOCK
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        here = np.flatnonzero(self.terms[at] == terms)
        at, owners, weights = at[here], np.repeat(np.arange(n), sizes)[here], weights[here]
        dense = self.columns[at] >= 0
        common = np.zeros((self.dense.shape[1], n))
        common[self.columns[at[dense]], owners[dense]] = weights[dense]
        rare, lengths = at[~dense], self.uses[at[~dense]]
        postings = _spread(self.starts[rare], lengths)
        cells = np.repeat(owners[~dense] * size, lengths) + self.places[postings]
        scores = np.bincount(cells, np.repeat(weights[~dense], lengths) * self.weights[postings], n * size)
        scores = scores.astype(np.float64, copy=False).reshape(n, self.blocks, BLOCK)  # counts if there are no cells
        bounds = scores.max(axis=2) + (self.greatest @ common).T

        def open_blocks(chosen: np.ndarray) -> None:
            for block in np.flatnonzero(chosen.any(axis=0)):
                asking = np.flatnonzero(chosen[:, block])
                scores[asking, block] += (self.dense[block * BLOCK:(block + 1) * BLOCK] @ common[:, asking]).T

        first = min(self.blocks, 1 + k // BLOCK)
        highest = np.argpartition(-bounds, first - 1, axis=1)[:, :first]
        chosen = np.zeros(bounds.shape, bool)
        np.put_along_axis(chosen, highest, True, axis=1)
        open_blocks(chosen)
        if k <= first * BLOCK:
            seen = np.take_along_axis(scores, highest[:, :, None], axis=1).reshape(n, -1)
            least = np.maximum(least, np.partition(seen, seen.shape[1] - k, axis=1)[:, seen.shape[1] - k])
        least = least * (1 - 1e-9)
        open_blocks(~chosen & (bounds >= least[:, None]))
        scores = scores.reshape(n, size)
        queries, places = np.nonzero(scores >= np.maximum(least, np.finfo(float).tiny)[:, None])
        return queries, self.doc_ids[places], scores[queries, places]


def _k_best(queries: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k first rows of each query, by score and then by document id."""
    order = np.lexsort((doc_ids, -scores, queries))
    queries = queries[order]
    kept = np.arange(len(order)) - np.searchsorted(queries, queries) < k
    return queries[kept], doc_ids[order][kept], scores[order][kept]


def _merge(shard: Shard, sizes: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int, before: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best of the shard and of those found before, whose k-th score the shard has to reach."""
    if not len(shard.terms):
        return before
    least, full = np.zeros(len(sizes)), np.bincount(before[0], minlength=len(sizes)) == k
    least[full] = before[2][np.searchsorted(before[0], np.flatnonzero(full), "right") - 1]
    ends, step, found = np.append(0, np.cumsum(sizes)), max(1, CELLS // (shard.blocks * BLOCK)), [before]
    for i in range(0, len(sizes), step):
        of = slice(ends[i], ends[min(i + step, len(sizes))])
        queries, doc_ids, scores = shard.best(sizes[i:i + step], terms[of], weights[of], k, least[i:i + step])
        # Rounded, so that copies score the same in whatever order their terms were summed.
        found.append((queries + i, doc_ids, scores.round(6)))
    return _k_best(*(np.concatenate(x) for x in zip(*found)), k)


def _spread(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... of length sizes[0], then the same for the next."""
    return np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def search(queries: DataFrame, docs: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``query_id``, ``rank``, ``doc_id`` and ``score`` of the k best documents for each query.

    ``queries`` and ``docs`` have integer ids and texts; terms are words with A-Z lower-cased, and
    a term's weight counts each of its uses in the query.  Equal scores rank by document id.  A
    query that is among the documents finds itself.

    A query without words, or without a match, has no rows; null and empty texts match nothing.
    Repeated documents are found one by one; a repeated query id is one query with all its words.
    Rows with null ids and other columns are ignored; empty tables give an empty result.
    """
    folder = new_work_dir(docs.sparkSession, "search")
    take = lambda df: df.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")).filter("doc_id is not null")
    index = stored(take(docs).mapInArrow(_index, INDEX), folder, "index")

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = [_unpack(x, len(ids) // 8) for ids, x in zip(batch["doc_ids"].to_pylist(), batch["lengths"].to_pylist())]
            yield pa.RecordBatch.from_pydict({"n": [len(x) for x in lengths], "total": [int(x.sum()) for x in lengths]})

    shards, n, total = index.select("doc_ids", "lengths").mapInArrow(sizes, "n bigint, total bigint").agg(F.count("*"), F.sum("n"), F.sum("total")).first()
    n, mean_length = n or 0, max(total or 0, 1) / max(n or 0, 1)

    asked = stored(take(queries).mapInArrow(_query_terms, "query_id bigint, term bigint, uses bigint"), folder, "query-terms")
    found = index.select("terms", "uses").mapInArrow(_document_frequencies, "term bigint, df bigint")
    df = found.join(asked.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("df").alias("df"))
    idf = F.log(1 + (F.lit(n) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weighted = asked.join(df, "term").groupBy("query_id", "term").agg((F.sum("uses") * F.any_value(idf)).alias("weight"))
    rows = math.ceil(asked.select("query_id").distinct().count() / QUERIES)
    grouped = weighted.groupBy(F.pmod(F.xxhash64("query_id"), F.lit(max(rows, 1))).alias("row")).applyInArrow(
        _query_rows, "query_ids binary, sizes binary, query_terms binary, weights binary"
    )
    blocks = stored(grouped, folder, "queries")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, ids, found = None, None, {}
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                if row["doc_ids"] != ids:
                    shard = None  # its memory is free before the next one is built
                    shard, ids = Shard(row, mean_length), row["doc_ids"]
                sizes, terms, weights = (np.frombuffer(row[c], t) for c, t in (("sizes", np.int64), ("query_terms", np.uint64), ("weights", np.float64)))
                none = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
                found[row["query_ids"]] = _merge(shard, sizes, terms, weights, k, found.get(row["query_ids"], none))
        for queries, (places, doc_ids, scores) in found.items():
            yield pa.RecordBatch.from_pydict({"query_id": np.frombuffer(queries, np.int64)[places], "doc_id": doc_ids, "score": scores})
        release_memory()

    # Every row of queries meets every shard: both are few, large rows.
    few = index.coalesce(max(1, shards // SHARDS))
    matches = few.crossJoin(blocks).mapInArrow(run, "query_id bigint, doc_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return matches.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")

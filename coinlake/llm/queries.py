"""Jobs that run the text operators over whole tables.

Each takes a session and the folder that holds ``documents.parquet`` and, where needed,
``labels.parquet``.  Tokenizer files are looked up in the folder that the environment variable
TOKENIZER_DIR names, unless another is given.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.llm import line_quality, lm_score, mixing, near_dup, pieces, quality_model, search, shards, token_counts, token_store
from coinlake.session import new_work_dir, prepare

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{sf_dir}/documents.parquet")


def document_lm_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model score of every document; a seventh of them is held out from training."""
    learn = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    return lm_score.score_documents(documents(spark, sf_dir), learn)


def _piece_digests(codec: pieces.PieceCodec, batch: pa.RecordBatch) -> pa.RecordBatch:
    bounds = batch["ids"].offsets.to_numpy()
    ids, covered = batch["ids"].values.to_numpy(), np.append(0, np.cumsum(batch["ends"].values.to_numpy() - batch["starts"].values.to_numpy()))
    rows = [x.tolist() for x in np.split(ids, bounds[1:-1])]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    return pa.RecordBatch.from_pydict({
        "doc_id": batch["doc_id"],
        "n_tokens": np.diff(bounds).astype(np.int64),
        "ids_sha256": [digest(" ".join(map(str, x))) for x in rows],
        "decoded_sha256": [digest(codec.decode(x)) for x in rows],
        "n_bytes_covered": np.diff(covered[bounds]).astype(np.int64),
    })


def document_piece_round_trip(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them, and the bytes that the pieces span."""
    docs = documents(spark, sf_dir).select("doc_id", "text")
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string, n_bytes_covered bigint"
    return pieces.encode(docs, tokenizer_file(PIECE_MODEL, tokenizers), then=_piece_digests, schema=schema)


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    return token_counts.count_tokens(documents(spark, sf_dir), tokenizer_file(PIECE_MODEL, tokenizers))


def document_line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of the line rules for every document."""
    return line_quality.judge_lines(documents(spark, sf_dir).select("doc_id", "text")).drop("text", "clean_text")


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate component of every document and whether it is the one to keep."""
    return near_dup.near_duplicates(documents(spark, sf_dir))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = [zlib.crc32(np.asarray(x.values, "<u4").tobytes()) for x in batch["ids"]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def document_token_files(spark: SparkSession, sf_dir: str, tokenizers: str | None = None, end_id: int = 2) -> DataFrame:
    """Write every document's token ids to Parquet, then read back their places and checksums."""
    folder = new_work_dir(prepare(spark), "token-files")
    token_store.write_tokens(documents(spark, sf_dir), folder, tokenizer_file(WORD_TOKENIZER, tokenizers), end_id)
    return token_store.read_tokens(spark, folder).mapInArrow(_checksums, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_shards(spark: SparkSession, sf_dir: str, n: int = 40) -> DataFrame:
    """Shard and place of every document, with as many documents in each shard."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, sf_dir).select("doc_id", (F.octet_length(text) + F.lit(16)).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    law, grown = F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return shards.assign(rows, n, "doc_id").select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def similar_documents(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """The ten best BM25 matches of every hundredth document among all documents."""
    docs = documents(spark, sf_dir)
    return search.search(docs.filter("doc_id % 100 = 0"), docs, k)


def language_mix(docs: DataFrame, labels: DataFrame, least_rate: float = 0.0) -> DataFrame:
    """``docs`` with the rates that bring languages to their target shares.

    Languages are learned from the documents that ``labels`` covers.
    """
    model = mixing.train_domains(docs, list(LANGUAGE_WEIGHTS), domain="lang", among=labels)
    return mixing.mix_domains(docs, model, LANGUAGE_WEIGHTS, least_rate=least_rate)


def document_mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often to use every document so that languages reach their target shares."""
    docs = documents(spark, sf_dir)
    mixed = language_mix(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return mixed.select("doc_id", "n_tokens", "shares", "rate", mixing.copies(F.col("rate"), F.col("doc_id")).alias("copies"))


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document by co-training on the labelled ones."""
    docs = documents(spark, sf_dir)
    model = quality_model.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_model.score(docs, model).select("doc_id", "quality_score", "kept")

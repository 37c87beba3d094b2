"""From raw documents to token ids, in stages that can be run and inspected one by one.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` holds further tables, and returns the
next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.llm import line_quality, mixing, near_dup, pieces, quality_model, queries
from coinlake.session import new_work_dir, prepare

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
BATCH_BYTES = 8 << 20


def session(spark: SparkSession) -> SparkSession:
    """Texts go to Python workers in batches of bounded size, whatever their number and length."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return prepare(spark)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = session(spark).read.parquet(f"{sf_dir}/labels.parquet")
    docs = docs.select(COLUMNS)
    return quality_model.score(docs, quality_model.train(docs, labels)).filter("kept").select(COLUMNS)


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove failed lines from texts, and documents that the rules reject."""
    session(spark)
    judged = line_quality.judge_lines(docs.select(COLUMNS)).filter("kept")
    return judged.select("doc_id", F.col("clean_text").alias("text"), "lang", "source", F.length("clean_text").cast("bigint").alias("n_chars"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    session(spark)
    return near_dup.drop_near_duplicates(docs.select(COLUMNS)).select(COLUMNS)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that languages reach their target shares; none is left out."""
    labels = session(spark).read.parquet(f"{sf_dir}/labels.parquet")
    mixed = queries.language_mix(docs.select(COLUMNS), labels, least_rate=1.0)
    times = mixing.copies(F.col("rate"), F.col("doc_id"))
    return mixed.withColumn("use", F.explode(F.sequence(F.lit(1), times))).select(COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode texts to token ids with an end id each."""
    session(spark)
    kept = ["doc_id", "lang", "source", "ids"]
    return pieces.encode(
        docs.select(kept[:3] + ["text"]), queries.tokenizer_file(queries.PIECE_MODEL),
        then=lambda codec, batch: batch.select(kept), schema="doc_id bigint, lang string, source string, ids array<int>",
    )


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", clean_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("mixing", mix_languages),
    ("token ids", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written and read again."""
    folder = new_work_dir(session(spark), "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Landing zone → bronze with a file stream.

Each landed file is one JSON document (an envelope).  The stream reads it with a declared
schema whose numeric payload leaves are STRING, so every token is kept exactly as written,
adds the load audit columns and appends to the feed's bronze table.  The checkpoint records
which files were taken, so a rerun appends nothing and files landed later are taken by the
next run only.  The bronze folder belongs to the stream's file sink (readers see only
committed files), so nothing else writes into it.
"""

from __future__ import annotations

import datetime as _dt
import logging
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from coinlake.functions.documents import quote_numbers, read_object
from coinlake.schemas import BRONZE_TABLE, FEEDS, envelope_schema
from coinlake.sources.tables import any_exists, path_exists

log = logging.getLogger(__name__)


# A file counts as unseen however old it is: pollers deliver late.
ANY_AGE = "36500d"


def plain_name(c: Column) -> Column:
    """Path or name of a file as it is stored: Spark reports spaces and other characters encoded."""
    return F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))


def plain_path(c: Column) -> Column:
    """File path without the ``file:`` scheme that local files carry."""
    return F.regexp_replace(plain_name(c), r"^file:(//)?(?=/)", "")


def file_names() -> list[Column]:
    """``file_path`` and ``file_name`` of the file that a row was read from."""
    return [plain_path(F.col("_metadata.file_path")).alias("file_path"), plain_name(F.col("_metadata.file_name")).alias("file_name")]


def parse_document(text: Column, feed: str) -> list[Column]:
    """The envelope fields in a file's text with quoted numbers; all NULL unless it is exactly one
    JSON object."""
    fields = envelope_schema(feed).fields
    texts = T.StructType([T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.LongType) else f.dataType) for f in fields])
    document = read_object(text, texts)
    return [document[f.name].try_cast(f.dataType).alias(f.name) for f in fields]


def feed_path(landing_roots: str | list[str], feed: str) -> str:
    """Folder of ``feed``, or a pattern for its folders below several landing roots of one store."""
    if isinstance(landing_roots, str):
        return f"{landing_roots.rstrip('/')}/{feed}"
    stores, folders = zip(*(re.fullmatch(r"([\w+.-]+:(?://[^/]*)?)?/(.*?)/*", root).groups() for root in landing_roots))
    if len(set(stores)) > 1 or re.search(r"[{}\[\]*?,\\]", "".join(folders)):
        raise ValueError(f"landing roots lie in different stores or have names that read as patterns: {landing_roots}")
    return f"{stores[0] or ''}/{{{','.join(folders)}}}/{feed}"


def landed_texts(spark: SparkSession, landing_roots: str | list[str], feed: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of the whole texts (``value``) of the ``*.json`` files of ``feed`` at any
    depth, with ``file_path`` and ``file_name``; an empty file gives no row."""
    reader = (
        spark.readStream
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .option("maxFileAge", ANY_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.text(feed_path(landing_roots, feed), wholetext=True).filter("value != ''")
    return files.select("value", *file_names())


def scan_landing(spark: SparkSession, landing_roots: str | list[str], feeds: list[str] = FEEDS) -> DataFrame:
    """Batch read of all landed ``*.json`` files: ``file_path``, ``landed_at`` (file time) and ``body``."""
    folders = [p for p in (feed_path(landing_roots, feed) for feed in feeds) if any_exists(spark, p)]
    if not folders:
        return spark.createDataFrame([], "file_path string, landed_at timestamp, body string")
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json")
    return reader.text(folders, wholetext=True).select(
        file_names()[0], F.col("_metadata.file_modification_time").alias("landed_at"), F.col("value").alias("body")
    )


def landing_stream(spark: SparkSession, landing_roots: str | list[str], feed: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of the documents of ``feed``: one row per file, of NULLs if it holds no
    single JSON object."""
    files = landed_texts(spark, landing_roots, feed, max_files_per_trigger)
    return files.select(*parse_document(quote_numbers(F.col("value")), feed), "file_path", "file_name")


def with_lineage(envelopes: DataFrame, loaded_at: Column) -> DataFrame:
    """Bronze row layout: file path, envelope, payload, load instant, file name."""
    fields = envelopes.drop("file_path", "file_name").columns
    return envelopes.select(
        F.col("file_path").alias("source_file_path"),
        *fields,
        loaded_at.cast("timestamp").alias("bronze_loaded_at"),
        F.col("file_name").alias("source_file_name"),
    )


@dataclass
class IngestResult:
    feed: str
    bronze_path: str
    rows_appended: int
    columns: list[str]


def ingest_feed(
    spark: SparkSession,
    landing_roots: str | list[str],
    feed: str,
    bronze_path: str,
    checkpoint: str,
    loaded_at: _dt.datetime,
) -> IngestResult:
    """Append every unseen landed file of ``feed`` once, then stop (``availableNow``)."""
    if not any_exists(spark, feed_path(landing_roots, feed)):
        log.info("%s: no landing folder", feed)
        return IngestResult(feed, bronze_path, 0, [])
    rows = with_lineage(landing_stream(spark, landing_roots, feed), F.lit(loaded_at))
    query = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(bronze_path)
    )
    query.awaitTermination()
    appended = 0
    if path_exists(spark, bronze_path):
        appended = spark.read.parquet(bronze_path).filter(F.col("bronze_loaded_at") == F.lit(loaded_at)).count()
    return IngestResult(feed, bronze_path, appended, rows.columns)


def ingest_all(
    spark: SparkSession, landing_roots: str | list[str], bronze_root: str, checkpoint_root: str, loaded_at: _dt.datetime
) -> dict[str, IngestResult]:
    """Drain the five feeds into ``<bronze_root>/<feed>_raw``, one checkpoint per feed."""
    return {
        feed: ingest_feed(
            spark, landing_roots, feed, f"{bronze_root}/{BRONZE_TABLE[feed]}", f"{checkpoint_root}/{feed}", loaded_at
        )
        for feed in FEEDS
    }


def start_continuous_ingest(
    spark: SparkSession,
    landing_roots: str | list[str],
    feed: str,
    bronze_path: str,
    checkpoint: str,
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Keep draining ``feed`` as files land; each micro-batch stamps its own load instant.

    Returns the running query; stop it with ``stop()``.  A restart with the same checkpoint
    resumes without taking any file twice.
    """
    rows = with_lineage(landing_stream(spark, landing_roots, feed), F.current_timestamp())
    return (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=interval)
        .start(bronze_path)
    )


def ingest_and_validate(
    spark: SparkSession,
    landing_roots: str | list[str],
    bronze_root: str,
    checkpoint_root: str,
    loaded_at: _dt.datetime,
    raise_on_fail: bool = True,
) -> DataFrame:
    """Drain all five feeds, then validate the five bronze tables.

    One row per feed: files taken so far (distinct landed files in its bronze table), rows
    appended by this run, and the validation status.  Validation runs after all drains and
    raises once, naming every failing table.
    """
    from coinlake.plans.reports import BronzeValidationError, validate_bronze
    from coinlake.schemas import bronze_schema

    results = ingest_all(spark, landing_roots, bronze_root, checkpoint_root, loaded_at)
    tables = {}
    for feed in FEEDS:
        path = f"{bronze_root}/{BRONZE_TABLE[feed]}"
        tables[feed] = (
            spark.read.parquet(path) if path_exists(spark, path) else spark.createDataFrame([], bronze_schema(feed))
        )
    status = {r["table_name"]: r for r in validate_bronze(spark, tables, raise_on_fail=False).collect()}
    files = {}
    for feed, df in tables.items():
        files[feed] = df.select("source_file_path").distinct().count() if status[feed]["row_count"] else 0
    rows = [(feed, files[feed], results[feed].rows_appended, status[feed]["status"]) for feed in FEEDS]
    failed = [BRONZE_TABLE[f] for f, *_, s in rows if s == "FAIL"]
    if failed and raise_on_fail:
        raise BronzeValidationError(f"bronze validation failed for: {', '.join(failed)}")
    return spark.createDataFrame(rows, "feed string, files_read bigint, rows_appended bigint, status string")

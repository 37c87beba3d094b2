"""Backfill of bronze from the landing zone in one batch.

The regular ingest takes files that its checkpoint has not seen.  A backfill needs no checkpoint: it
takes the files that the tables lack, so it also mends gaps that a lost checkpoint, a skipped run or
a restored table left behind.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.functions.documents import is_object, quote_numbers
from coinlake.plans.reports import FEED_SEGMENT
from coinlake.schemas import BRONZE_TABLE, FEEDS
from coinlake.session import new_work_dir
from coinlake.sources.tables import append_rows, path_exists
from coinlake.streaming.ingest import parse_document, with_lineage

ITEMS = {"coins_markets": "payload", "ohlc": "payload", "market_chart": "payload.prices", "trending": "payload.coins"}
FILE_KEY = ["feed", "file_path"]


def missing_files(files: DataFrame, bronze: dict[str, DataFrame], quarantine: DataFrame | None) -> DataFrame:
    """The non-empty ``.json`` files of ``files`` whose path neither their feed's table nor the
    quarantine has, with their ``feed``.  Only paths are compared, so bodies stay where they are
    unless the missing files are too many to broadcast."""
    feed = F.regexp_extract("file_path", FEED_SEGMENT, 1)
    waiting = files.withColumn("feed", feed).filter((F.col("feed") != "") & F.col("file_path").endswith(".json") & (F.length("body") > 0))
    known = [df.select(F.lit(f).alias("feed"), F.col("source_file_path").alias("file_path")) for f in FEEDS for df in [bronze[BRONZE_TABLE[f]]]]
    if quarantine is not None:
        known.append(quarantine.select("feed", F.col("source_file_path").alias("file_path")))
    missing = waiting.select(*FILE_KEY).join(reduce(DataFrame.union, known), FILE_KEY, "left_anti")
    return waiting.join(missing, FILE_KEY, "left_semi")


def backfill_bronze(files: DataFrame, bronze: dict[str, DataFrame], lake: str, loaded_at: _dt.datetime) -> DataFrame:
    """Append the files that ``bronze`` lacks to the tables under ``<lake>/bronze``, and those that are
    not exactly one JSON object to ``<lake>/quarantine`` with their text.

    ``files`` has ``file_path`` and ``body`` (see ``streaming.ingest.scan_landing``); ``bronze`` holds
    all that was loaded so far, by table name.  One row per taken file comes back.  A rerun, also
    after a stop between two tables, takes only what is still missing.
    """
    spark = files.sparkSession
    quarantine, staging = f"{lake}/quarantine", new_work_dir(spark, "backfill")
    held = spark.read.parquet(quarantine) if path_exists(spark, quarantine) else None
    text = quote_numbers(F.col("body"))
    taken = missing_files(files, bronze, held).select(
        "feed", "file_path", F.element_at(F.split("file_path", "/"), -1).alias("file_name"), "body", text.alias("text"), is_object(text).alias("readable")
    )
    taken.write.partitionBy("feed").parquet(staging)
    taken = spark.read.schema(taken.schema).parquet(staging)
    found = {(r["feed"], r["readable"]) for r in taken.select("feed", "readable").distinct().collect()}  # ten rows at most

    report = ["feed", "source_file_path", "source_file_name", "readable", "pipeline_run_id", "ingestion_timestamp", "coin_id", "items"]
    none = lambda kind: F.lit(None).cast(kind)
    broken = taken.filter("NOT readable").select(
        "feed", F.col("file_path").alias("source_file_path"), F.col("file_name").alias("source_file_name"), "body", F.lit(loaded_at).alias("quarantined_at")
    )
    if any(not readable for _, readable in found):
        append_rows(broken, quarantine)
    parts = [broken.select(*report[:3], F.lit(False), *[none("string")] * 3, none("int")).toDF(*report)]
    for feed in FEEDS:
        if (feed, True) not in found:
            continue
        documents = taken.filter((F.col("feed") == feed) & F.col("readable"))
        rows = with_lineage(documents.select(*parse_document(F.col("text"), feed), "file_path", "file_name"), F.lit(loaded_at))
        append_rows(rows, f"{lake}/bronze/{BRONZE_TABLE[feed]}")
        items = F.when(F.col(ITEMS[feed]).isNotNull(), F.size(ITEMS[feed])) if feed in ITEMS else none("int")
        coin = F.col("coin_id") if "coin_id" in rows.columns else none("string")
        parts.append(rows.select(F.lit(feed), *report[1:3], F.lit(True), *report[4:6], coin, items).toDF(*report))
    return reduce(DataFrame.union, parts)

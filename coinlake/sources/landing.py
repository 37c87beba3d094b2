"""Landing-zone layout: envelopes written out as one JSON document per landed file.

Files are laid out as ``<feed>[/<coin_id>]/YYYY/MM/DD/<feed>[_<coin_id>]_<YYYYmmdd_HHMMSS>.json``
(UTC run time).  Spark spreads the envelopes over tasks; each task writes its own documents
through the Arrow file system layer, so any store Arrow supports works.  Rewriting a file
with the same content is harmless, so a retried task is safe.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.functions.parsing import iso_ts
from coinlake.schemas import ENVELOPE_COLUMNS

WRITTEN_SCHEMA = "path string, coin_id string, n_candles int"


def landing_relpath(feed: Column, coin: Column, run_ts: Column, day: Column | None = None) -> Column:
    """Relative path of a landed file for its feed, coin (NULL for market-wide feeds) and
    UTC run instant, seconds truncated; in the folder of ``day``, or else of the run's day."""
    day = F.date_format(run_ts if day is None else day, "yyyy/MM/dd")
    stamp = F.date_format(run_ts, "yyyyMMdd_HHmmss")
    folder = F.when(coin.isNull(), F.concat_ws("/", feed, day)).otherwise(F.concat_ws("/", feed, coin, day))
    name = F.when(coin.isNull(), F.concat(feed, F.lit("_"), stamp)).otherwise(F.concat(feed, F.lit("_"), coin, F.lit("_"), stamp))
    return F.concat(folder, F.lit("/"), name, F.lit(".json"))


def _filesystem(root: str):
    from pyarrow import fs

    if "://" in root:
        return fs.FileSystem.from_uri(root)
    return fs.LocalFileSystem(), root


def _writer(root: str):
    def write(batches):
        filesystem, base = _filesystem(root)
        for pdf in batches:
            for path, body in zip(pdf["path"], pdf["body"]):
                full = f"{base.rstrip('/')}/{path}"
                filesystem.create_dir(full.rsplit("/", 1)[0], recursive=True)
                with filesystem.open_output_stream(full) as out:
                    out.write(body.encode("utf-8"))
            yield pd.DataFrame({"path": pdf["path"], "coin_id": pdf["coin_id"], "n_candles": pdf["n_candles"].astype("int32")})

    return write


def write_landing(envelopes: DataFrame, root: str, day: Column | None = None, size: Column | None = None) -> DataFrame:
    """Write each envelope (one per distinct landed file) as a JSON document under ``root``.

    Files lie in the folder of ``day``, by default that of the run.  Returns a lazy DataFrame of
    ``(path, coin_id, n_candles)``, ``n_candles`` being ``size`` or else the payload's; the files
    are written when it is evaluated, so evaluate it once (e.g. by saving it).
    """
    has_coin = "coin_id" in envelopes.columns
    coin = F.col("coin_id") if has_coin else F.lit(None).cast("string")
    fields = ENVELOPE_COLUMNS + (["coin_id"] if has_coin else []) + ["payload"]
    docs = envelopes.select(
        landing_relpath(F.col("source_endpoint"), coin, iso_ts("ingestion_timestamp"), day).alias("path"),
        coin.alias("coin_id"),
        F.coalesce(F.size("payload") if size is None else size, F.lit(0)).cast("int").alias("n_candles") if has_coin else F.lit(0).alias("n_candles"),
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("body"),
    )
    return docs.mapInPandas(_writer(root), WRITTEN_SCHEMA)


def one_per_file(bronze: DataFrame) -> DataFrame:
    """One bronze row per landed file (a file loaded twice is the same file)."""
    return bronze.filter(F.col("pipeline_run_id").isNotNull()).dropDuplicates(["source_file_path"])


def _content_bytes(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


def cluster_table(spark: SparkSession, source_path: str, out_path: str, keys: list[str], target_file_bytes: int = 128 << 20) -> int:
    """Rewrite the table at ``source_path`` into ``out_path`` with rows range-partitioned and
    sorted by ``keys``, in files of about ``target_file_bytes``; returns the rows written.

    Range partitioning on all keys (not only the first) splits a hot leading key over several
    files, and the sort lets Parquet min/max statistics skip files on either key.  The table
    being read is never the one written.
    """
    if out_path.rstrip("/") == source_path.rstrip("/"):
        raise ValueError("cluster_table writes to a new path, never over its input")
    from coinlake.sources.tables import write_counted

    n_files = max(1, math.ceil(_content_bytes(spark, source_path) / target_file_bytes))
    df = spark.read.parquet(source_path)
    laid_out = df.repartitionByRange(n_files, *keys).sortWithinPartitions(*keys)
    return write_counted(laid_out, out_path, "errorifexists")

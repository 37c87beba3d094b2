"""Tables whose whole content is replaced at once: KPI slices and compacted tables.

New content goes to a folder of its own below the table, and a log entry then names that folder.
Readers follow the log, so they see the old content until the new one is complete, and a failed write
changes nothing.  A table without a log is read as it is.  Earlier folders stay for readers that still
use them; expire them with the store's own rules.
"""

from __future__ import annotations

import datetime as _dt
import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.session import UTC
from coinlake.sources.clustering import interleaved
from coinlake.sources.tables import _fs_path, path_exists, write_counted

LOG = "_versions"
FILE_BYTES = 128 << 20


def folder_of(spark: SparkSession, path: str) -> str:
    """The folder that holds the table's current content; append to it, or read it."""
    if not path_exists(spark, f"{path}/{LOG}"):
        return path
    newest = spark.read.parquet(f"{path}/{LOG}").agg(F.max_by("folder", "published_at")).first()[0]
    return f"{path}/{newest}"


def read_current(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(folder_of(spark, path))


def publish(df: DataFrame, path: str) -> int:
    """Replace data and schema of the table at ``path``, which ``df`` may read; returns the rows written."""
    spark, folder = df.sparkSession, f"_content-{uuid.uuid4().hex[:12]}"
    written = write_counted(df, f"{path}/{folder}", "errorifexists")
    entry = spark.createDataFrame([(folder, _dt.datetime.now(UTC))], "folder string, published_at timestamp")
    entry.coalesce(1).write.mode("append").parquet(f"{path}/{LOG}")
    return written


def data_files(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Number and bytes of the data files of a folder."""
    fs, p = _fs_path(spark, folder)
    sizes = [f.getLen() for f in fs.listStatus(p) if f.isFile() and f.getPath().getName()[0] not in "._"]
    return len(sizes), sum(sizes)


def compact(spark: SparkSession, path: str, keys: list[str], least_files: int = 1, always: bool = False, file_bytes: int = FILE_BYTES) -> int | None:
    """Rewrite a table into files of about ``file_bytes`` (``least_files`` at least), clustered on all
    ``keys`` at once, with the same rows.  Unless ``always``, does nothing and returns None while the
    table has no more than twice the files it needs."""
    folder = folder_of(spark, path)
    files, size = data_files(spark, folder)
    wanted = max(least_files, math.ceil(size / file_bytes))
    if not always and files <= 2 * wanted:
        return None
    return publish(interleaved(spark.read.parquet(folder), keys, wanted), path)

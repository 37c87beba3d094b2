"""Landing zone → a bronze table that gains columns as files bring new fields.

No field list is declared.  Each load finds the fields of its own files, nested ones included,
widens the table's schema by them and appends.  Leaves are STRING, as written.  Read the table with
``sources.tables.read_evolving``: rows of earlier loads read NULL in later fields.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinlake.functions.documents import is_object, quote_numbers
from coinlake.sources.tables import any_exists, path_exists, read_evolving
from coinlake.streaming.ingest import feed_path, landed_texts

AUDIT_COLUMNS = ["source_file_path", "bronze_loaded_at", "source_file_name"]


def widened(old: T.DataType, new: T.DataType) -> T.DataType:
    """``old`` with the fields of ``new`` that it lacks, at any depth.  Where the kinds differ, the
    old one stays: an object that comes where text was expected is kept as its text."""
    if isinstance(old, T.ArrayType) and isinstance(new, T.ArrayType):
        return T.ArrayType(widened(old.elementType, new.elementType))
    if isinstance(old, T.StructType) and isinstance(new, T.StructType):
        found = {f.name.lower(): f.dataType for f in new.fields}
        fields = [T.StructField(f.name, widened(f.dataType, found.pop(f.name.lower(), f.dataType))) for f in old.fields]
        return T.StructType(fields + [T.StructField(f.name, f.dataType) for f in new.fields if f.name.lower() in found])
    return old


def _staged_line() -> Column:
    """A file as one line of JSON: its path and name, and its document unless it is broken."""
    text = quote_numbers(F.col("value"))
    names = F.to_json(F.struct(F.col("file_path").alias("source_file_path"), F.col("file_name").alias("source_file_name")))
    return F.concat(F.rtrim(names, F.lit("}")), F.when(is_object(text), F.concat(F.lit(', "document": '), text)).otherwise(""), F.lit("}"))


def append_widening(files: DataFrame, bronze_path: str, staging: str, loaded_at: _dt.datetime, again: bool = False) -> None:
    """Append ``files`` (``value``, ``file_path``, ``file_name``) to the table at ``bronze_path``.

    The files are staged as lines of JSON, once to find their fields and once to read them with the
    widened schema.  ``again`` leaves out files that the table already has.
    """
    spark = files.sparkSession
    files.select(_staged_line().alias("value")).write.text(staging)
    found = spark.read.option("primitivesAsString", "true").option("dropFieldIfAllNull", "true").json(staging).schema
    if not found.fields:
        return
    documents = found["document"].dataType if "document" in found.names else T.StructType()
    known = T.StructType()
    if path_exists(spark, bronze_path):
        known = T.StructType([f for f in read_evolving(spark, bronze_path).schema.fields if f.name not in AUDIT_COLUMNS])
    fields = T.StructType([f for f in widened(known, documents).fields if f.name.lower() not in AUDIT_COLUMNS])
    names = [T.StructField(c, T.StringType()) for c in ("source_file_path", "source_file_name")]
    schema = T.StructType([*names, *([T.StructField("document", fields)] if fields.fields else [])])
    rows = spark.read.schema(schema).json(staging).select(
        "source_file_path", *[F.col("document")[f.name].alias(f.name) for f in fields.fields], F.lit(loaded_at).alias("bronze_loaded_at"), "source_file_name"
    )
    if again and path_exists(spark, bronze_path):
        rows = rows.join(spark.read.parquet(bronze_path).select("source_file_path"), "source_file_path", "left_anti")
    rows.write.mode("append").parquet(bronze_path)


def ingest_growing(
    spark: SparkSession, landing_roots: str | list[str], feed: str, bronze_path: str, checkpoint: str, loaded_at: _dt.datetime
) -> None:
    """Append every unseen landed file of ``feed`` below any of ``landing_roots`` once, then stop.

    An empty file gives no row, and a file that is not exactly one JSON object a row of NULLs.  A
    load that stopped half-way is taken up again: its files, which the checkpoint still lists, are
    compared with the table first.
    """
    if not any_exists(spark, feed_path(landing_roots, feed)):
        return

    def load(files: DataFrame, batch: int) -> None:
        tries = f"{checkpoint}/staged/{batch}"
        again = path_exists(files.sparkSession, tries)
        append_widening(files, bronze_path, f"{tries}/{uuid.uuid4().hex}", loaded_at, again)

    texts = landed_texts(spark, landing_roots, feed)
    texts.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def filled_fields(schema: T.StructType) -> Column:
    """Names of all scalar fields of a row that hold a value, nested ones joined by dots, in ascending
    order.  A field in a list counts if any element has it."""
    none = F.array().cast("array<string>")

    def filled(kind: T.DataType, value: Column, name: str) -> Column:
        if isinstance(kind, T.StructType):
            return F.concat(none, *[filled(f.dataType, value[f.name], f"{name}.{f.name}") for f in kind.fields])
        if isinstance(kind, T.ArrayType):
            inside = F.flatten(F.transform(value, lambda x: filled(kind.elementType, x, name)))
            return F.coalesce(F.array_distinct(inside), none)
        return F.when(value.isNotNull(), F.array(F.lit(name))).otherwise(none)

    return F.array_sort(F.concat(none, *[filled(f.dataType, F.col(f"`{f.name}`"), f.name) for f in schema.fields]))


def field_report(bronze: DataFrame) -> DataFrame:
    """Per bronze row: the number of its load, the length of its payload list and its filled fields."""
    loads = bronze.select("bronze_loaded_at").distinct()
    loads = loads.withColumn("load_no", F.row_number().over(Window.orderBy("bronze_loaded_at")))  # one row for each load
    fields = T.StructType([f for f in bronze.schema.fields if f.name not in AUDIT_COLUMNS])
    has_list = "payload" in fields.names and isinstance(fields["payload"].dataType, T.ArrayType)
    listed = F.when(F.col("payload").isNotNull(), F.size("payload")) if has_list else F.lit(None).cast("int")
    rows = bronze.select("source_file_path", "bronze_loaded_at", listed.alias("listed"), filled_fields(fields).alias("filled_fields"))
    return rows.join(loads, "bronze_loaded_at").select("source_file_path", "load_no", "listed", "filled_fields")

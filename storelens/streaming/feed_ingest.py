"""Incremental ingest of raw fact files as they land.

Each landed file is one dated part file of pipe-delimited lines. The stream
reads whole files (so line numbers are exact), a bounded number per
micro-batch, splits them into numbered lines, judges every line as the strict
reader does, and writes accepted sales and rejected lines to their own
tables, replacing that micro-batch's output if it is replayed. The
checkpoint records which files were taken, so a restart neither loses nor
repeats a line. Processed files can be moved to an archive folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.sources.feed import parse_lines, split_accepted, with_rejected_flag
from storelens.sources.tables import SALES_SCHEMA
from storelens.streaming.runner import read_sink, run_available, stream_files, write_batch

BATCH_DATE = r"batch_([0-9]{4}-[0-9]{2}-[0-9]{2})"


def landed_file_name(path) -> F.Column:
    """The feed's file name of a landed file.

    Files land either under their own name (``.../batch_<date>/store_sales/
    <part>.csv``) or in a partition folder ``file_name=<escaped name>/`` as
    Spark's partitioned writers produce; both give the original name.
    """
    local = F.url_decode(path)  # the metadata path is a percent-encoded URI
    from_partition = F.regexp_extract(local, r"file_name=([^/]*)/", 1)
    from_layout = F.regexp_extract(local, r"(batch_[^/]*/.*)$", 1)
    return F.when(from_partition != "", F.url_decode(from_partition)).otherwise(
        F.when(from_layout != "", from_layout))


def file_lines(files: DataFrame) -> DataFrame:
    """Numbered lines of whole-text file rows, with the file name and batch date."""
    lines = F.split(F.col("value"), "\n", -1)
    # A final line break ends the last line; it does not start another one.
    trimmed = F.when(F.element_at(lines, -1) == "",
                     F.slice(lines, 1, F.size(lines) - 1)).otherwise(lines)
    named = files.select(landed_file_name(F.col("_metadata.file_path")).alias("file_name"),
                         F.posexplode(trimmed).alias("pos", "line"))
    return named.select(F.regexp_extract("file_name", BATCH_DATE, 1).alias("batch_date"),
                        "file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def ingest_batch(batch: DataFrame, batch_id: int, accepted_path: str,
                 rejects_path: str) -> None:
    judged = with_rejected_flag(parse_lines(file_lines(batch)))
    # Both tables are written from lines parsed once; only rejects need their text.
    lines = judged.withColumn("line", F.when(F.col("rejected"), F.col("line"))).persist()
    accepted, rejected = split_accepted(lines)
    write_batch(accepted, accepted_path, batch_id)
    write_batch(rejected, rejects_path, batch_id)
    lines.unpersist()


def ingest_feed(spark: SparkSession, landing: str, accepted_path: str, rejects_path: str,
                checkpoint: str, max_files_per_trigger: int = 50,
                archive_dir: str | None = None) -> None:
    """Ingest every file landed under ``landing`` that earlier runs have not taken."""
    options = {"wholetext": "true", "recursiveFileLookup": "true"}
    if archive_dir:
        options.update({"cleanSource": "archive", "sourceArchiveDir": archive_dir})
    stream = stream_files(spark, landing, T.StructType([T.StructField("value", T.StringType())]),
                          max_files_per_trigger, fmt="text", options=options)
    stream = stream.select("value", "_metadata")
    writer = stream.writeStream.foreachBatch(
        lambda b, i: ingest_batch(b, i, accepted_path, rejects_path))
    run_available(writer, checkpoint)


INGESTED_SCHEMA = T.StructType(
    [T.StructField("batch_date", T.StringType()), T.StructField("file_name", T.StringType()),
     T.StructField("line_no", T.LongType())] + SALES_SCHEMA.fields)


def read_ingested(spark: SparkSession, accepted_path: str) -> DataFrame:
    return read_sink(spark, accepted_path, INGESTED_SCHEMA)

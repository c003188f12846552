"""Parsing landed report files as they arrive.

Each micro-batch decodes only its own new files and writes, to its own batch
partition, the parsed rows of every file and one status row per file (ok,
undecodable, or a non-integer cell in an area whose reports must hold
integers). Which fetch of a path is current, and whether a strict area fails,
depends on all files seen so far, so it is resolved from the small per-file
status table when the result is read: a newer fetch of a path replaces the
older one's rows whatever order the files arrived in. The query checkpoint
records processed files, so each file is parsed exactly once across restarts.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

from gridmix.functions.joins import small_dimension
from gridmix.schemas import SUPPLY_VALUES
from gridmix.sources.landed import csv_lines, workbook_rows
from gridmix.sources.layouts import LAYOUTS, attach_column_maps, load_layout, strict_violations
from gridmix.streaming.common import StreamPaths, file_stream, materialise

LANDED_SCHEMA = StructType([
    StructField("file_id", LongType()), StructField("utility", StringType()), StructField("path", StringType()),
    StructField("fetched_at", TimestampType()), StructField("length", LongType()),
    StructField("content", BinaryType()),
])

OUTPUT_COLUMNS = ["file_id", "utility", "path", "datetime"] + SUPPLY_VALUES


def _ingest_batch(areas: DataFrame, paths: StreamPaths):
    def ingest(batch: DataFrame, batch_id: int) -> None:
        files = batch.join(areas, "utility")
        # The header lookup and every layout read the decoded lines, so these are kept, not decoded again.
        decoded = csv_lines(files).unionByName(workbook_rows(files)).persist()
        lines = attach_column_maps(decoded, True)
        try:
            status = lines.filter(F.col("error").isNotNull()).select(
                "file_id", F.lit("undecodable").alias("status")
            )
            parsed = None
            for lay in LAYOUTS.values():
                part = lines.filter(F.col("layout") == lay.name)
                rows = load_layout(part, replace(lay, strict_integers=False), True, keep_file_id=True)
                parsed = rows if parsed is None else parsed.unionByName(rows)
                if lay.strict_integers:
                    bad = strict_violations(part, lay).select("file_id").distinct()
                    status = status.unionByName(bad.select("file_id", F.lit("non_integer").alias("status")))
            worst = status.groupBy("file_id").agg(F.max("status").alias("status"))
            meta = files.select("file_id", "utility", "path", "fetched_at", "layout").join(worst, "file_id", "left")
            meta.select(
                "file_id", "utility", "path", "fetched_at", "layout",
                F.coalesce(F.col("status"), F.lit("ok")).alias("status"),
            ).write.mode("overwrite").parquet(f"{paths.root}/files/batch_id={batch_id}")
            parsed.write.mode("overwrite").parquet(f"{paths.root}/rows/batch_id={batch_id}")
        finally:
            decoded.unpersist()
    return ingest


def current_files(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Status of the current fetch of every path seen so far."""
    files = spark.read.parquet(f"{paths.root}/files").drop("batch_id").dropDuplicates(["file_id"])
    newest = files.groupBy("path").agg(F.max(F.struct("fetched_at", "file_id")).alias("_k")).select(
        F.col("_k.file_id").alias("file_id")
    )
    return files.join(small_dimension(newest), "file_id", "left_semi")


def resolve_rows(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Rows of current fetches, leaving out areas failed by a non-integer cell."""
    cur = current_files(spark, paths)
    failed = cur.filter(F.col("status") == "non_integer").select("utility").distinct()
    keep = cur.filter(F.col("status") == "ok").join(failed, "utility", "left_anti").select("file_id")
    rows = spark.read.parquet(f"{paths.root}/rows").drop("batch_id")
    return rows.join(small_dimension(keep), "file_id", "left_semi").select(*OUTPUT_COLUMNS)


def quarantined(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Current files rejected so far, with the reason."""
    return current_files(spark, paths).filter(F.col("status") != "ok").select(
        "file_id", "utility", "path", F.col("status").alias("reason")
    )


def stream_file_ingest(spark: SparkSession, source_dir: str, pattern: str, grid_areas: DataFrame,
                       job_root: str, files_per_batch: int | None = None) -> DataFrame:
    """Runs (or resumes) the ingest stream and returns the loaded rows of current fetches."""
    paths = StreamPaths(job_root)
    areas = small_dimension(grid_areas.select("utility", "layout"))
    stream = file_stream(spark, source_dir, pattern, LANDED_SCHEMA, files_per_batch)
    query = (
        stream.writeStream.option("checkpointLocation", paths.checkpoint)
        .foreachBatch(_ingest_batch(areas, paths))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return materialise(resolve_rows(spark, paths), paths)

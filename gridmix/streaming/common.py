"""Shared pieces of the streaming jobs: sources, the change-log sink and its resolution.

Each streaming job keeps its state in the query checkpoint and, in
``foreachBatch``, writes the keys the micro-batch changed — with their new
cumulative values — to ``changes/batch_id=N``. Rewriting a batch's partition
is idempotent, so a batch replayed after a stop leaves the same files; the
current table is the latest change of every key and is written to a new
folder below ``current`` after each run, so readers of an earlier one keep it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


@dataclass(frozen=True)
class StreamPaths:
    """Folders of one streaming job: query checkpoint, change log and resolved table."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def changes(self) -> str:
        return f"{self.root}/changes"

    @property
    def current(self) -> str:
        return f"{self.root}/current"


def file_stream(spark: SparkSession, source_dir: str, pattern: str, schema: StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """A stream over what matches ``pattern`` in ``source_dir``: Parquet files, or folders of them, as Spark writes a table."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    # Braces make a plain name a pattern too; a stream takes a path without one for a folder.
    return reader.parquet(f"{source_dir}/{{{pattern}}}")


def change_writer(paths: StreamPaths):
    """``foreachBatch`` function writing a batch's changed keys to its own partition."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{paths.changes}/batch_id={batch_id}")
    return write


def run_to_completion(stream: DataFrame, paths: StreamPaths, output_mode: str = "update") -> None:
    """Processes everything available now, then stops; the checkpoint makes reruns resume."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(change_writer(paths))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest_changes(spark: SparkSession, paths: StreamPaths, keys: list[str], schema: StructType) -> DataFrame:
    """The newest change of every key (highest batch id); one row per key."""
    with_batch = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
    try:
        changes = spark.read.schema(with_batch).parquet(paths.changes)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)  # no batch has written yet
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return changes.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r", "batch_id")


def materialise(df: DataFrame, paths: StreamPaths) -> DataFrame:
    """Writes the resolved table to a new folder below ``current`` and reads it back."""
    path = f"{paths.current}/{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Streaming intensity and average day over supply rows as they arrive.

Both jobs keep running aggregates in the streaming state, with no watermark:
corrections may arrive hundreds of hours late and must still count, and the
state is bounded by the number of distinct keys, not by the rows streamed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType
from pyspark.sql.types import TimestampNTZType, TimestampType

from gridmix.operators.intensity import intensity_rows
from gridmix.schemas import SUPPLY_SCHEMA, SUPPLY_VALUES
from gridmix.streaming.common import StreamPaths, file_stream, latest_changes, materialise, run_to_completion

VERSION_SCHEMA = StructType(
    [StructField("utility", StringType()), StructField("datetime", TimestampNTZType()),
     StructField("loaded_at", TimestampType()), StructField("rows", LongType())]
    + [StructField(f"sum_{c}", DoubleType()) for c in SUPPLY_VALUES]
    + [StructField(f"n_{c}", LongType()) for c in SUPPLY_VALUES]
)


def version_sums(stream: DataFrame) -> DataFrame:
    """Streaming sums and counts of every value per (utility, hour, load time).

    The current row of an hour is the mean of its latest load's rows, so these
    per-version sums are all the state needed: any arrival order gives the same
    totals.
    """
    return stream.groupBy("utility", "datetime", "loaded_at").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(c).alias(f"sum_{c}") for c in SUPPLY_VALUES],
        *[F.count(c).alias(f"n_{c}") for c in SUPPLY_VALUES],
    )


def resolve_current(versions: DataFrame, grid_areas: DataFrame) -> DataFrame:
    """Current row of each hour (latest load's means) with total generation and intensity."""
    newest = versions.groupBy("utility", "datetime").agg(F.max("loaded_at").alias("loaded_at"))
    latest = versions.join(newest, ["utility", "datetime", "loaded_at"])
    means = latest.select(
        "utility", "datetime", "loaded_at",
        *[F.try_divide(F.col(f"sum_{c}"), F.col(f"n_{c}").cast("double")).alias(c) for c in SUPPLY_VALUES],
    )
    rows = intensity_rows(means, grid_areas)
    return rows.select("utility", "datetime", "total_generation", "carbon_intensity", "loaded_at")


def stream_hourly_intensity(spark: SparkSession, source_dir: str, pattern: str, grid_areas: DataFrame,
                            job_root: str, files_per_batch: int | None = None) -> DataFrame:
    """Runs (or resumes) the stream over supply files and returns the current intensity table."""
    paths = StreamPaths(job_root)
    stream = file_stream(spark, source_dir, pattern, SUPPLY_SCHEMA, files_per_batch)
    run_to_completion(version_sums(stream), paths)
    versions = latest_changes(spark, paths, ["utility", "datetime", "loaded_at"], VERSION_SCHEMA)
    return materialise(resolve_current(versions, grid_areas), paths)


HOUR_SUMS_SCHEMA = StructType([
    StructField("utility", StringType()), StructField("hour", IntegerType()),
    StructField("sum_ci", DoubleType()), StructField("n_ci", LongType()),
])


def stream_average_day(spark: SparkSession, source_dir: str, pattern: str, grid_areas: DataFrame,
                       job_root: str, files_per_batch: int | None = None) -> DataFrame:
    """Average day per area kept from running sums and counts of hourly intensity.

    Intensity is computed per arriving row (a stream-static join with the small
    factor table), then summed per (utility, hour of day) in the streaming state.
    """
    paths = StreamPaths(job_root)
    stream = file_stream(spark, source_dir, pattern, SUPPLY_SCHEMA, files_per_batch)
    rows = intensity_rows(stream, grid_areas)
    sums = rows.groupBy("utility", F.hour("datetime").alias("hour")).agg(
        F.sum("carbon_intensity").alias("sum_ci"), F.count("carbon_intensity").alias("n_ci")
    )
    run_to_completion(sums, paths)
    latest = latest_changes(spark, paths, ["utility", "hour"], HOUR_SUMS_SCHEMA)
    result = latest.select(
        "utility", "hour", F.try_divide(F.col("sum_ci"), F.col("n_ci").cast("double")).alias("carbon_intensity")
    )
    return materialise(result, paths)


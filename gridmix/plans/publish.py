"""Publishing every response of the read API as a stored JSON document.

Reads then need no query: a document is found by its path. Each run writes a complete
set below ``documents/run=`` and is listed in ``runs/`` once it is whole. Readers take the last
listed run, so documents that no longer exist are gone, a run that stopped half-way
is never served and readers never see two runs mixed. Earlier runs' folders can
be removed once nobody reads them. Runs must follow one another.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.functions.timecols import render_timestamp
from gridmix.operators.calendar_model import fit_cells, predict_grid
from gridmix.operators.documents import historic_day_documents, prediction_documents, profile_document
from gridmix.operators.intensity import intensity_rows
from gridmix.operators.profiles import BREAKDOWNS
from gridmix.operators.vintages import latest_forecast
from gridmix.schemas import FORECAST_VALUES

YEARS_AHEAD = 50
SERVED_AVERAGES = {"hour": "average", **{b: f"average/{b}" for b in ("year", "month", "month_and_year", "month_and_weekday")}}
DOCUMENT_COLUMNS = ["path", "utility", "records", "body"]
_STORED = "path STRING, utility STRING, records BIGINT, body STRING, run STRING, collection STRING"


def _documents(rows: DataFrame, collection: Column, name: str, member: str) -> DataFrame:
    """Documents called ``name`` within a collection, made of all columns but those that tell documents apart.

    ``member`` is a member that each innermost object has exactly once; counting it counts the records.
    """
    content = [c for c in rows.columns if c not in ("utility", "date")]
    body = F.to_json(F.struct(F.struct(*content).alias("data")), {"ignoreNullFields": "false"})
    return rows.select(collection.alias("collection"), F.concat_ws("/", collection, F.col(name).cast("string")).alias("path"),
                       "utility", body.alias("body")).withColumn(
        "records", F.regexp_count("body", F.lit(f'"{member}":')).cast("long"))


def calendar_sums(supply: DataFrame, grid_areas: DataFrame) -> DataFrame:
    """Sum and number of intensities per area, year, month, weekday and hour: all that averages and predictions need."""
    return intensity_rows(supply, grid_areas).groupBy(
        "utility", F.year("datetime").alias("year"), F.month("datetime").alias("month"),
        F.dayofweek("datetime").alias("dayofweek"), F.hour("datetime").alias("hour"),
    ).agg(F.sum("carbon_intensity").alias("total"), F.count("carbon_intensity").alias("n"))


def average_documents(sums: DataFrame, breakdown: str) -> DataFrame:
    """Every area's average day of one breakdown."""
    means = sums.groupBy("utility", *BREAKDOWNS[breakdown], "hour").agg(
        F.try_divide(F.sum("total"), F.sum("n")).alias("carbon_intensity"))
    return _documents(profile_document(means, breakdown), F.lit(SERVED_AVERAGES[breakdown]), "utility", "hour")


def predicted_documents(sums: DataFrame, current_year: int) -> DataFrame:
    """Every area's predicted average day of each year from ``current_year`` to 50 years later."""
    cells = sums.filter("n > 0").withColumn("mean_y", F.col("total") / F.col("n"))
    years = F.explode(F.sequence(F.lit(int(current_year)), F.lit(int(current_year) + YEARS_AHEAD)))
    grid = sums.select("utility", "month", "dayofweek", "hour").distinct().withColumn("year", years)
    documents = prediction_documents(predict_grid(grid, fit_cells(cells)))
    return _documents(documents, F.concat(F.lit("forecast/average/"), F.col("prediction_year")), "utility", "hour")


def forecast_documents(log: DataFrame) -> DataFrame:
    """The newest forecast of each area and day."""
    created = F.timestamp_add("MICROSECOND", F.unix_micros("date_created"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    record = F.struct(render_timestamp(F.col("forecast_timestamp")).alias("forecast_timestamp"), *FORECAST_VALUES,
                      render_timestamp(created).alias("date_created"))
    days = latest_forecast(log).groupBy("utility", F.to_date("forecast_timestamp").alias("date")).agg(
        F.sort_array(F.collect_list(record)).alias("forecast"))
    return _documents(days, F.concat(F.lit("forecast/"), F.col("utility")), "date", "forecast_timestamp")


def _last_run(spark: SparkSession, root: str) -> str | None:
    """Label of the last complete run."""
    try:
        return spark.read.schema("run STRING").parquet(f"{root}/runs").agg(F.max("run")).first()[0]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def publish_documents(supply: DataFrame, grid_areas: DataFrame, log: DataFrame, root: str, current_year: int) -> str:
    """Store the documents of all areas in place of an earlier run's and return the run's label.

    The history is read twice, once for the calendar sums, which are stored, and once for its days.
    """
    spark = supply.sparkSession
    last = _last_run(spark, root)
    run = f"{1 if last is None else int(last.split('-')[0]) + 1:08d}-{uuid.uuid4().hex[:8]}"
    calendar_sums(supply, grid_areas).write.parquet(f"{root}/sums/run={run}")
    sums = spark.read.parquet(f"{root}/sums/run={run}")
    documents = predicted_documents(sums, current_year).unionByName(forecast_documents(log)).unionByName(
        _documents(historic_day_documents(supply, grid_areas), F.concat(F.lit("historic/"), F.col("utility")), "date", "timestamp"))
    for breakdown in SERVED_AVERAGES:
        documents = documents.unionByName(average_documents(sums, breakdown))
    documents.withColumn("run", F.lit(run)).repartitionByRange("collection", "path").sortWithinPartitions("collection", "path").write.mode(
        "append").partitionBy("run", "collection").parquet(f"{root}/documents")
    spark.range(1).select(F.lit(run).alias("run")).write.mode("append").parquet(f"{root}/runs")
    return run


def read_documents(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The published documents, or the one at ``path``: only files of its collection are opened, without any query."""
    stored = spark.read.schema(_STORED).parquet(f"{root}/documents").filter(F.col("run") == _last_run(spark, root))
    if path is not None:
        stored = stored.filter((F.col("collection") == path.rpartition("/")[0]) & (F.col("path") == path))
    return stored.select(*DOCUMENT_COLUMNS)

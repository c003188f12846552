"""A supply history stored by area and month.

Every load writes a folder of its own below each area (``rows/utility=/load=/year=/month=``),
then lists the areas that it replaced (``loads/load=``). Readers take each area's last
listed load. So a load replaces an area's whole history, and months that it lacks are gone,
without changing a stored file: other areas stay as they are, a load that stopped
half-way is never read, and a reader that has begun keeps its rows. Folders of earlier
loads can be removed once nobody reads them. Loads must run one after another.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.operators.intensity import between_days, day_range
from gridmix.plans.refresh import loaded_rows, stored_rows
from gridmix.plans.store import SUPPLY_COLUMNS
from gridmix.schemas import SUPPLY_SCHEMA
from gridmix.session import checkpoint_root

_VALUES = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SUPPLY_SCHEMA.fields if f.name != "utility")
_FOLDERS = "utility STRING, load STRING, year INT, month INT"
_ROWS = f"{_VALUES}, {_FOLDERS}"
_FILES = f"path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY, {_FOLDERS}"


def _loads(spark: SparkSession, root: str) -> DataFrame:
    """The last load of each area: ``utility, load``."""
    try:
        listed = spark.read.schema("utility STRING, load STRING").parquet(f"{root}/loads")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        listed = spark.createDataFrame([], "utility STRING, load STRING")
    return listed.groupBy("utility").agg(F.max("load").alias("load"))


def _written(spark: SparkSession, root: str, label: str, kind: str, schema: str) -> DataFrame:
    """What one load has written, found without listing the folders of other loads."""
    try:
        return spark.read.format(kind).schema(schema).option("basePath", f"{root}/rows").load(f"{root}/rows/*/load={label}")
    except AnalysisException as missing:  # a load without rows has no folder
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_load(rows: DataFrame, root: str) -> str:
    """Replace the history of every area in ``rows`` and return the load's label.

    Rows are dealt out by area and month, so a month becomes one file and only long ones are written by several
    tasks. Dealing them out by ranges would work out ``rows`` twice, first to find the ranges.
    """
    spark = rows.sparkSession
    last = _loads(spark, root).agg(F.max("load")).first()[0]
    number = 1 if last is None else int(last.split("-")[0]) + 1
    label = f"{number:08d}-{uuid.uuid4().hex[:8]}"
    out = rows.select(*SUPPLY_COLUMNS, F.lit(label).alias("load"), F.year("datetime").alias("year"), F.month("datetime").alias("month"))
    out = out.hint("rebalance", "utility", "year", "month")
    out.write.mode("append").partitionBy("utility", "load", "year", "month").parquet(f"{root}/rows")
    # The areas are in the files' paths, so no file is opened.
    areas = _written(spark, root, label, "binaryFile", _FILES).select("utility", "load").distinct()
    areas.coalesce(1).write.mode("append").partitionBy("load").parquet(f"{root}/loads")
    return label


def read_history(spark: SparkSession, root: str, start_date: str | None = None, end_date: str | None = None) -> DataFrame:
    """The stored history with ``year`` and ``month``, all of it or whole days from start to end.

    Only the months of the range are opened, and only loads that some area still uses.
    """
    current = _loads(spark, root)
    used = [r.load for r in current.select("load").distinct().collect()]
    rows = spark.read.schema(_ROWS).parquet(f"{root}/rows").filter(F.col("load").isin(used))
    if start_date is not None or end_date is not None:
        first, after = day_range(start_date, end_date)
        last = after - _dt.timedelta(days=1)
        month = F.col("year") * 12 + F.col("month")
        rows = between_days(rows.filter(month.between(first.year * 12 + first.month, last.year * 12 + last.month)),
                            "datetime", start_date, end_date)
    return rows.join(current, ["utility", "load"], "left_semi").select(*SUPPLY_COLUMNS, "year", "month")


def refresh_history(landed: DataFrame, grid_areas: DataFrame, root: str, loaded_at: _dt.datetime | str) -> DataFrame:
    """Load the current reports into the history at ``root`` and report what happened to each month.

    One row per area and month stored before or after: ``rows_before``, ``rows_after`` and ``action``,
    which is ``kept`` for areas without loaded rows, else ``added``, ``removed`` or ``replaced``.
    """
    spark = landed.sparkSession
    checkpoint_root(spark)
    months = ["utility", "year", "month"]
    before = read_history(spark, root).groupBy(*months).agg(F.count("*").alias("rows_before")).checkpoint(eager=True)
    rows, _ = loaded_rows(landed, grid_areas)
    label = write_load(stored_rows(rows, loaded_at), root)
    # Only loaded areas have changed, so the rest of the history isn't counted again.
    fresh = _written(spark, root, label, "parquet", _ROWS).filter(F.col("utility").isNotNull()).groupBy(*months).agg(
        F.count("*").alias("rows_loaded"))
    none = F.lit(0).cast("long")
    counts = before.withColumn("rows_loaded", none).unionByName(fresh.withColumn("rows_before", none)).groupBy(*months).agg(
        F.sum("rows_before").alias("rows_before"), F.sum("rows_loaded").alias("rows_loaded"))
    loaded = _loads(spark, root).filter(F.col("load") == label)
    kept = F.col("load").isNull()
    action = (F.when(kept, "kept").when(F.col("rows_before") == 0, "added")
              .when(F.col("rows_loaded") == 0, "removed").otherwise("replaced"))
    return counts.join(loaded, "utility", "left").select(
        *months, "rows_before", F.when(kept, F.col("rows_before")).otherwise(F.col("rows_loaded")).alias("rows_after"), action.alias("action"))

"""Carbon footprint of metered electricity use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmix.functions.timecols import MICROS_PER_HOUR, ntz_micros
from gridmix.operators.intensity import intensity_rows


def _hour_number(time: str) -> Column:
    return F.floor(ntz_micros(F.col(time)) / MICROS_PER_HOUR).alias("hour_no")


def consumption_footprint(readings: DataFrame, supply: DataFrame, grid_areas: DataFrame) -> DataFrame:
    """Each customer's monthly use and emissions, rated by their area's intensity in the hour of use.

    ``readings`` has ``user_id``, ``utility``, ``ts`` (grid wall clock) and ``kwh``; repeated rows count
    again. Use in an hour without a measured intensity is rated by the area's average day and
    reported in ``estimated_kwh``. Readings of areas without any intensity at that hour of day are left out.

    The average day, 24 values an area, travels with the area's name; only the hourly intensities are
    joined by hour, and how is left to Spark's adaptive planning. Use is summed before it is shuffled.
    """
    measured = intensity_rows(supply, grid_areas).filter("carbon_intensity is not null").select(
        "utility", _hour_number("datetime"), F.hour("datetime").alias("of_day"), "carbon_intensity")
    hourly = measured.groupBy("utility", "hour_no").agg(F.avg("carbon_intensity").alias("measured"))
    typical = measured.groupBy("utility", "of_day").agg(F.avg("carbon_intensity").alias("value"))
    average_days = typical.groupBy("utility").agg(
        F.map_from_entries(F.collect_list(F.struct("of_day", "value"))).alias("average_day"))
    used = readings.select("user_id", "utility", "ts", "kwh", _hour_number("ts"))
    rated = used.join(average_days, "utility").join(hourly, ["utility", "hour_no"], "left").withColumn(
        "intensity", F.coalesce("measured", F.try_element_at("average_day", F.hour("ts"))))
    return rated.filter("intensity is not null").groupBy(
        "user_id", F.year("ts").alias("year"), F.month("ts").alias("month"), "utility"
    ).agg(F.sum("kwh").alias("kwh"), F.sum(F.when(F.col("measured").isNull(), F.col("kwh")).otherwise(0.0)).alias("estimated_kwh"),
          (F.sum(F.col("kwh") * F.col("intensity")) / 1000).alias("emissions_kg"))

"""Forecasts of the hours to come, corrected by how earlier forecasts erred.

A model's own intervals assume that its errors are normal and that the model is
right. Here both the correction and the bounds come from what happened: the errors
of all stored forecasts whose hour has since been measured, by area and lead day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmix.operators.intensity import INTENSITY_ROWS_SQL, intensity_rows
from gridmix.operators.vintages import MATCHED_SQL, latest_forecast, lead_day, matched_forecasts

GROUP = ["utility", "lead_day"]


def error_quantiles(errors: DataFrame, shares: dict[str, float]) -> DataFrame:
    """Count, mean and exact quantiles of ``error`` per area and lead day, linear between sorted errors.

    ``shares`` maps column names to shares from 0 to 1. Equal errors are counted first, then ranks
    come from counts per whole unit of error and, within a unit, from a window over its distinct
    errors. So no task sorts all errors of an area, however long its history is.
    """
    distinct = errors.filter("error is not null").groupBy(*GROUP, "error").agg(F.count(F.lit(1)).alias("n"))
    distinct = distinct.withColumn("unit", F.floor("error"))
    below = Window.partitionBy(*GROUP).orderBy("unit").rowsBetween(Window.unboundedPreceding, -1)
    units = distinct.groupBy(*GROUP, "unit").agg(F.sum("n").alias("in_unit"))
    units = units.select(*GROUP, "unit", F.coalesce(F.sum("in_unit").over(below), F.lit(0)).alias("before"),
                         F.sum("in_unit").over(Window.partitionBy(*GROUP)).alias("errors"))
    within = Window.partitionBy(*GROUP, "unit").orderBy("error")
    end = F.col("before") + F.sum("n").over(within)
    ranked = distinct.join(units, [*GROUP, "unit"]).select(*GROUP, "error", "n", "errors", (end - F.col("n")).alias("first"), end.alias("end"))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("first") <= rank) & (rank < F.col("end")), F.col("error")))

    places = {name: (F.col("errors") - 1) * F.lit(float(share)) for name, share in shares.items()}
    ends = [at(side(place)).alias(f"{name}_{side.__name__}") for name, place in places.items() for side in (F.floor, F.ceil)]
    found = ranked.groupBy(*GROUP, "errors").agg((F.sum(F.col("error") * F.col("n")) / F.sum("n")).alias("mean_error"), *ends)
    between = [(F.col(f"{name}_floor") + (F.col(f"{name}_ceil") - F.col(f"{name}_floor")) * (place - F.floor(place))).alias(name)
               for name, place in places.items()]
    return found.select(*GROUP, "errors", "mean_error", *between)


def calibrated_forecast(log: DataFrame, supply: DataFrame, grid_areas: DataFrame, confidence_level: float = 0.95) -> DataFrame:
    """The newest forecast of every hour after its area's last measured one, with corrected value and bounds.

    ``errors`` counts the measured forecasts of the same area and lead day. Without any, the
    value stays as forecast and the bounds are NULL. Tied and repeated forecast rows stay.
    """
    if not 0 < confidence_level < 1:
        raise ValueError(f"confidence_level must lie between 0 and 1, got {confidence_level}")
    matched = matched_forecasts(log, supply, grid_areas).select("utility", lead_day().alias("lead_day"),
                                                                (F.col("actual") - F.col("forecast_value")).alias("error"))
    tail = (1 - confidence_level) / 2
    learned = error_quantiles(matched, {"lower": tail, "upper": 1 - tail})
    last = last_measured_hours(supply, grid_areas)
    coming = latest_forecast(log).join(last, "utility", "left").filter("last_hour is null or forecast_timestamp > last_hour")
    value = F.col("forecast_value")
    return coming.withColumn("lead_day", lead_day()).join(learned, GROUP, "left").select(
        "utility", "forecast_timestamp", "date_created", "lead_day", F.coalesce("errors", F.lit(0)).cast("long").alias("errors"),
        "forecast_value", (value + F.coalesce("mean_error", F.lit(0.0))).alias("calibrated_value"),
        (value + F.col("lower")).alias("lower_bound"), (value + F.col("upper")).alias("upper_bound"))


def last_measured_hours(supply: DataFrame, grid_areas: DataFrame) -> DataFrame:
    """Each area's last hour that has an intensity, as ``last_hour``."""
    measured = intensity_rows(supply, grid_areas).filter("carbon_intensity is not null")
    return measured.groupBy("utility").agg(F.max("datetime").alias("last_hour"))


def calibrated_forecast_sql(confidence_level: float = 0.95) -> str:
    """DuckDB statement of the corrected forecasts."""
    tail = (1 - confidence_level) / 2
    lead = """CAST(floor((epoch_us(forecast_timestamp) - epoch_us(date_created) - 9 * 3600000000) / 3600000000.0 / 24) AS INTEGER)"""
    return f"""
WITH e AS (SELECT utility, {lead} AS lead_day, actual - forecast_value AS error FROM ({MATCHED_SQL}) m),
s AS (SELECT utility, lead_day, count(*) AS errors, avg(error) AS mean_error, quantile_cont(error, {tail}) AS lower,
             quantile_cont(error, {1 - tail}) AS upper FROM e GROUP BY ALL),
a AS (SELECT utility, max(datetime) AS last_hour FROM ({INTENSITY_ROWS_SQL}) hi WHERE carbon_intensity IS NOT NULL GROUP BY ALL),
f AS (SELECT *, {lead} AS lead_day, rank() OVER (PARTITION BY utility, forecast_timestamp ORDER BY date_created DESC) AS k
      FROM forecast_log WHERE date_created IS NOT NULL)
SELECT f.utility, forecast_timestamp, date_created, f.lead_day, coalesce(errors, 0) AS errors, forecast_value,
       forecast_value + coalesce(mean_error, 0) AS calibrated_value, forecast_value + lower AS lower_bound, forecast_value + upper AS upper_bound
FROM f LEFT JOIN a USING (utility) LEFT JOIN s ON s.utility = f.utility AND s.lead_day = f.lead_day
WHERE k = 1 AND (last_hour IS NULL OR forecast_timestamp > last_hour)
"""

"""Operators over the append-only forecast log.

Every forecast run ("vintage") appends 2,500 hourly rows stamped with its
``date_created``. Reads pick the newest vintage per area and forecast hour; ties
on the newest creation time all survive. The newest creation time per
(utility, forecast hour) is an aggregate (partial results combined map-side)
and the rows are selected by an equi-join on it, so a forecast hour with very
many stored copies is split across tasks by adaptive skew-join handling rather
than gathered into one window partition.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmix.functions.timecols import MICROS_PER_HOUR, add_hours, instant_as_grid_micros, instant_literal, ntz_micros
from gridmix.operators.intensity import INTENSITY_ROWS_SQL, between_days, day_range
from gridmix.operators.supply import hourly_means
from gridmix.schemas import FORECAST_COLUMNS


def newest_rows(log: DataFrame) -> DataFrame:
    """Rows of each (utility, forecast_timestamp) whose date_created is the newest; ties kept."""
    stamped = log.filter(F.col("date_created").isNotNull())
    newest = stamped.groupBy("utility", "forecast_timestamp").agg(F.max("date_created").alias("date_created"))
    return stamped.join(newest, ["utility", "forecast_timestamp", "date_created"]).select(*FORECAST_COLUMNS)


def latest_forecast(log: DataFrame, start_date: str | None = None, end_date: str | None = None) -> DataFrame:
    """Newest stored forecast for every area and hour of an inclusive day range."""
    return newest_rows(between_days(log, "forecast_timestamp", start_date, end_date))


def forecast_as_of(log: DataFrame, as_of: _dt.datetime | str) -> DataFrame:
    """The forecast that was newest at instant ``as_of``, for every area and forecast hour."""
    return newest_rows(log.filter(F.col("date_created") <= instant_literal(as_of)))


def newest_vintage(log: DataFrame) -> DataFrame:
    """Newest creation time and number of distinct runs per area and forecast hour."""
    return log.filter(F.col("date_created").isNotNull()).groupBy("utility", "forecast_timestamp").agg(
        F.max("date_created").alias("date_created"), F.count_distinct("date_created").alias("runs")
    )


def newest_hourly(log: DataFrame) -> DataFrame:
    """One ``value`` per area and hour: the newest forecast, tied runs averaged; hours without one left out."""
    hourly = newest_rows(log).groupBy("utility", "forecast_timestamp").agg(F.avg("forecast_value").alias("value"))
    return hourly.filter("value is not null")


def lowest_carbon_window(log: DataFrame, duration_hours: int = 4) -> DataFrame:
    """When to run a flexible load: each area's and day's cleanest block of consecutive hours.

    Taken from the newest forecast (tied runs averaged). A block belongs to the day of
    its first hour and may run past midnight; ``average_intensity`` is what a random
    start on that day would give. Each day is worked on alone, with the hours after
    midnight that its last blocks need.
    """
    length = int(duration_hours)
    if length < 1:
        raise ValueError(f"duration_hours must be at least 1, got {duration_hours}")
    hour = F.col("forecast_timestamp")
    days = F.sequence(F.to_date(add_hours(hour, 1 - length)), F.to_date(hour))
    near = newest_hourly(log).withColumn("date", F.explode(days))
    block = Window.partitionBy("utility", "date").orderBy("hour_no").rangeBetween(0, length - 1)
    blocks = (
        near.withColumn("hour_no", F.floor(ntz_micros(hour) / MICROS_PER_HOUR))
        .select("utility", "date", "forecast_timestamp", F.count("value").over(block).alias("hours"),
                F.avg("value").over(block).alias("value"))
        .filter((F.col("hours") == length) & (F.to_date(hour) == F.col("date")))
    )
    best = F.min(F.struct("value", "forecast_timestamp"))
    return blocks.groupBy("utility", "date").agg(best.alias("best"), F.avg("value").alias("average_intensity")).select(
        "utility", "date", F.col("best.forecast_timestamp").alias("start_hour"),
        F.col("best.value").alias("carbon_intensity"), "average_intensity",
    )


def forecast_runs(log: DataFrame) -> DataFrame:
    """Size and covered hours of every run; unstamped rows form one group per area."""
    runs = log.groupBy("utility", "date_created").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("forecast_timestamp").alias("distinct_hours"),
        F.min("forecast_timestamp").alias("first_hour"),
        F.max("forecast_timestamp").alias("last_hour"),
    )
    return runs.withColumn("repeated", F.col("rows") > F.col("distinct_hours"))


def forecast_vintage_spread(log: DataFrame) -> DataFrame:
    """How much the vintages of each area and forecast hour disagree."""
    agg = log.filter(F.col("date_created").isNotNull()).groupBy("utility", "forecast_timestamp").agg(
        F.count_distinct("date_created").alias("vintages"),
        F.min("date_created").alias("first_created"),
        F.max("date_created").alias("last_created"),
        F.min("forecast_value").alias("min_value"),
        F.max("forecast_value").alias("max_value"),
    )
    return agg.withColumn("spread", F.col("max_value") - F.col("min_value"))


def matched_forecasts(log: DataFrame, supply: DataFrame, grid_areas: DataFrame) -> DataFrame:
    """Stamped forecast rows joined to the realised hourly intensity of their hour.

    The actual value of an hour is the mean of its non-NULL intensities. Both
    sides are shuffled on (utility, hour); rows stored twice stay twice.
    """
    actual = hourly_means(supply, grid_areas).select(
        "utility", F.col("datetime").alias("forecast_timestamp"), F.col("carbon_intensity").alias("actual")
    )
    stamped = log.filter(F.col("date_created").isNotNull())
    return stamped.join(actual, ["utility", "forecast_timestamp"])


def lead_day() -> Column:
    """Whole days from a run's creation, read on the grid clock (UTC+9), to the forecast hour."""
    ahead = ntz_micros(F.col("forecast_timestamp")) - instant_as_grid_micros(F.col("date_created"))
    return F.floor(ahead / F.lit(MICROS_PER_HOUR) / 24).cast("int")


def forecast_accuracy(log: DataFrame, supply: DataFrame, grid_areas: DataFrame) -> DataFrame:
    """Mean absolute error and bias of stored forecasts per area and :func:`lead_day`."""
    m = matched_forecasts(log, supply, grid_areas)
    err = F.col("forecast_value") - F.col("actual")
    return m.groupBy("utility", lead_day().alias("lead_day")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.avg(err).alias("bias")
    )


def forecast_interval_coverage(log: DataFrame, supply: DataFrame, grid_areas: DataFrame) -> DataFrame:
    """Share of matched forecasts whose prediction interval held the realised intensity."""
    m = matched_forecasts(log, supply, grid_areas)
    inside = (F.col("prediction_interval_lower_bound") <= F.col("actual")) & (
        F.col("actual") <= F.col("prediction_interval_upper_bound")
    )
    out = m.groupBy("utility").agg(F.count(F.lit(1)).alias("n"), F.count(F.when(inside, True)).alias("covered"))
    return out.withColumn("coverage", F.col("covered") / F.col("n"))


# ---- DuckDB statements ------------------------------------------------------

_COLS = ", ".join(FORECAST_COLUMNS)


def latest_forecast_sql(start_date: str | None = None, end_date: str | None = None) -> str:
    """DuckDB statement of the newest forecasts in a day range (self-join form)."""
    lo, hi = day_range(start_date, end_date)
    return f"""
WITH n AS (SELECT utility, forecast_timestamp, max(date_created) AS newest FROM forecast_log
           WHERE date_created IS NOT NULL GROUP BY ALL)
SELECT {', '.join('l.' + c for c in FORECAST_COLUMNS)}
FROM forecast_log l JOIN n ON l.utility = n.utility AND l.forecast_timestamp = n.forecast_timestamp
                          AND l.date_created = n.newest
WHERE l.forecast_timestamp >= TIMESTAMP '{lo}' AND l.forecast_timestamp < TIMESTAMP '{hi}'
"""


def forecast_as_of_sql(as_of: str) -> str:
    """DuckDB statement of the forecasts newest at ``as_of`` (UTC)."""
    return f"""
WITH f AS (SELECT * FROM forecast_log WHERE date_created <= TIMESTAMPTZ '{as_of}+00'),
n AS (SELECT utility, forecast_timestamp, max(date_created) AS newest FROM f GROUP BY ALL)
SELECT {', '.join('f.' + c for c in FORECAST_COLUMNS)}
FROM f JOIN n ON f.utility = n.utility AND f.forecast_timestamp = n.forecast_timestamp
             AND f.date_created = n.newest
"""


NEWEST_VINTAGE_SQL = """
SELECT utility, forecast_timestamp, max(date_created) AS date_created, count(DISTINCT date_created) AS runs
FROM forecast_log WHERE date_created IS NOT NULL GROUP BY ALL
"""

FORECAST_RUNS_SQL = """
SELECT utility, date_created, count(*) AS rows, count(DISTINCT forecast_timestamp) AS distinct_hours,
       min(forecast_timestamp) AS first_hour, max(forecast_timestamp) AS last_hour,
       count(*) > count(DISTINCT forecast_timestamp) AS repeated
FROM forecast_log GROUP BY ALL
"""

FORECAST_VINTAGE_SPREAD_SQL = """
SELECT utility, forecast_timestamp, count(DISTINCT date_created) AS vintages,
       min(date_created) AS first_created, max(date_created) AS last_created,
       min(forecast_value) AS min_value, max(forecast_value) AS max_value,
       max(forecast_value) - min(forecast_value) AS spread
FROM forecast_log WHERE date_created IS NOT NULL GROUP BY ALL
"""

MATCHED_SQL = f"""
WITH a AS (SELECT utility, datetime, avg(carbon_intensity) AS actual FROM ({INTENSITY_ROWS_SQL}) hi
           GROUP BY ALL HAVING avg(carbon_intensity) IS NOT NULL)
SELECT l.*, a.actual FROM forecast_log l
JOIN a ON l.utility = a.utility AND l.forecast_timestamp = a.datetime
WHERE l.date_created IS NOT NULL
"""

FORECAST_ACCURACY_SQL = f"""
SELECT utility,
       CAST(floor((epoch_us(forecast_timestamp) - epoch_us(date_created) - 9 * 3600000000) / 3600000000.0 / 24)
            AS INTEGER) AS lead_day,
       count(*) AS n, avg(abs(forecast_value - actual)) AS mae, avg(forecast_value - actual) AS bias
FROM ({MATCHED_SQL}) m GROUP BY ALL
"""

FORECAST_INTERVAL_COVERAGE_SQL = f"""
SELECT utility, count(*) AS n,
       count(*) FILTER (WHERE prediction_interval_lower_bound <= actual
                        AND actual <= prediction_interval_upper_bound) AS covered,
       count(*) FILTER (WHERE prediction_interval_lower_bound <= actual
                        AND actual <= prediction_interval_upper_bound) / count(*) AS coverage
FROM ({MATCHED_SQL}) m GROUP BY utility
"""


def lowest_carbon_window_sql(duration_hours: int = 4) -> str:
    """DuckDB statement of the cleanest block of hours per area and day (self-join of the hours)."""
    n = int(duration_hours)
    return f"""
WITH f AS (SELECT utility, forecast_timestamp AS t, avg(forecast_value) AS v
           FROM (SELECT *, rank() OVER (PARTITION BY utility, forecast_timestamp ORDER BY date_created DESC) AS k
                 FROM forecast_log WHERE date_created IS NOT NULL) x WHERE k = 1 GROUP BY ALL),
b AS (SELECT a.utility, a.t, avg(o.v) AS v FROM f a JOIN f o
        ON o.utility = a.utility AND o.t >= a.t AND o.t < a.t + INTERVAL {n} HOUR
      WHERE o.v IS NOT NULL GROUP BY ALL HAVING count(*) = {n})
SELECT utility, CAST(t AS DATE) AS date, arg_min(t, (round(v, 9), t)) AS start_hour, min(v) AS carbon_intensity,
       avg(v) AS average_intensity
FROM b GROUP BY ALL
"""

"""Average-day profiles and other calendar aggregates of hourly intensity.

Every profile is an unweighted mean of hourly intensities per area, hour of day
and zero to three calendar keys. Each is one hash aggregation: partial sums and
counts are combined map-side, so the single shuffle carries at most one row per
group and map task, however many supply rows an area has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmix.functions.timecols import add_hours, with_calendar
from gridmix.operators.intensity import INTENSITY_ROWS_SQL, intensity_rows
from gridmix.schemas import GRID_UTC_OFFSET_HOURS, SUPPLY_VALUES

# Calendar keys of each average-day breakdown, outermost first.
BREAKDOWNS = {
    "hour": [],
    "year": ["year"],
    "month": ["month"],
    "month_and_year": ["year", "month"],
    "month_and_weekday": ["month", "dayofweek"],
    "year_month_and_weekday": ["year", "month", "dayofweek"],
}


def profile(intensity: DataFrame, breakdown: str = "hour") -> DataFrame:
    """Mean intensity per area, calendar keys of ``breakdown`` and hour of day.

    ``intensity`` has ``utility``, ``datetime`` and ``carbon_intensity``; repeated
    rows count again, NULL intensities are skipped and an all-NULL group is NULL.
    """
    if breakdown not in BREAKDOWNS:
        raise ValueError(f"unknown breakdown {breakdown!r}; expected one of {', '.join(BREAKDOWNS)}")
    keys = ["utility"] + BREAKDOWNS[breakdown] + ["hour"]
    cal = with_calendar(intensity.select("utility", "datetime", "carbon_intensity"))
    return cal.groupBy(*keys).agg(F.avg("carbon_intensity").alias("carbon_intensity"))


def average_day(supply: DataFrame, grid_areas: DataFrame, breakdown: str = "hour") -> DataFrame:
    """Average day of every area for a breakdown, from stored supply rows."""
    return profile(intensity_rows(supply, grid_areas), breakdown)


def calendar_grid(supply: DataFrame, year: int) -> DataFrame:
    """Observed (month, weekday, hour) combinations per area, stamped with ``year``."""
    cal = with_calendar(supply.select("utility", "datetime"))
    grid = cal.select("utility", "month", "dayofweek", "hour").distinct()
    return grid.select("utility", F.lit(int(year)).alias("year"), "month", "dayofweek", "hour")


def column_means(supply: DataFrame, grid_areas: DataFrame, key: str = "hour") -> DataFrame:
    """Mean of every reading, the total and both intensities per area and ``key``.

    ``key`` is ``hour`` (of day) or ``month`` (years pooled).
    """
    if key not in ("hour", "month"):
        raise ValueError(f"key must be 'hour' or 'month', got {key!r}")
    rows = with_calendar(intensity_rows(supply, grid_areas, signed=True))
    values = SUPPLY_VALUES + ["carbon_intensity", "signed_intensity"]
    return rows.groupBy("utility", key).agg(*[F.avg(c).alias(c) for c in values])


def hour_month_matrix(supply: DataFrame, grid_areas: DataFrame) -> DataFrame:
    """Mean intensity with hours of day down and the twelve months across (m1..m12).

    A fixed set of twelve conditional means in one aggregation, so all twelve
    columns exist even for months without data.
    """
    cal = with_calendar(intensity_rows(supply, grid_areas).select("utility", "datetime", "carbon_intensity"))
    months = [
        F.avg(F.when(F.col("month") == m, F.col("carbon_intensity"))).alias(f"m{m}")
        for m in range(1, 13)
    ]
    return cal.groupBy("utility", "hour").agg(*months)


def holiday_vs_workday_profile(supply: DataFrame, grid_areas: DataFrame, holidays: DataFrame) -> DataFrame:
    """Average day split into holidays, weekends and workdays."""
    days = holidays.select(F.col("holiday_date").alias("date")).distinct().withColumn("is_holiday", F.lit(True))
    cal = with_calendar(intensity_rows(supply, grid_areas).select("utility", "datetime", "carbon_intensity"))
    typed = cal.join(days, "date", "left").withColumn(
        "day_type",
        F.when(F.col("is_holiday"), F.lit("holiday"))
        .when(F.col("dayofweek").isin(1, 7), F.lit("weekend"))
        .otherwise(F.lit("workday")),
    )
    return typed.groupBy("utility", "day_type", "hour").agg(
        F.count("carbon_intensity").alias("hours"), F.avg("carbon_intensity").alias("carbon_intensity")
    )


def legacy_clock_average_day(supply: DataFrame, grid_areas: DataFrame) -> DataFrame:
    """Average day with areas of zoned reports bucketed by UTC hour (wall clock minus 9 h)."""
    rows = intensity_rows(supply, grid_areas)
    shifted = F.when(
        F.col("zoned_clock"), add_hours(F.col("datetime"), -GRID_UTC_OFFSET_HOURS)
    ).otherwise(F.col("datetime"))
    return rows.groupBy("utility", F.hour(shifted).alias("hour")).agg(
        F.avg("carbon_intensity").alias("carbon_intensity")
    )


def _calendar_sql(keys: list[str]) -> str:
    exprs = {
        "year": "CAST(year(datetime) AS INTEGER) AS year",
        "month": "CAST(month(datetime) AS INTEGER) AS month",
        "dayofweek": "CAST(dayofweek(datetime) + 1 AS INTEGER) AS dayofweek",
        "hour": "CAST(hour(datetime) AS INTEGER) AS hour",
    }
    sel = ", ".join(["utility"] + [exprs[k] for k in keys])
    return f"""
SELECT {sel}, avg(carbon_intensity) AS carbon_intensity
FROM ({INTENSITY_ROWS_SQL}) hi
GROUP BY ALL
"""


AVERAGE_DAY_SQL = _calendar_sql(["hour"])
AVERAGE_DAY_BY_YEAR_SQL = _calendar_sql(["year", "hour"])
AVERAGE_DAY_BY_MONTH_SQL = _calendar_sql(["month", "hour"])
AVERAGE_DAY_BY_MONTH_AND_YEAR_SQL = _calendar_sql(["year", "month", "hour"])
AVERAGE_DAY_BY_MONTH_AND_WEEKDAY_SQL = _calendar_sql(["month", "dayofweek", "hour"])
AVERAGE_DAY_BY_YEAR_MONTH_AND_WEEKDAY_SQL = _calendar_sql(["year", "month", "dayofweek", "hour"])


def calendar_grid_sql(year: int) -> str:
    """DuckDB statement of the calendar grid for ``year``."""
    return f"""
SELECT DISTINCT utility, {int(year)} AS year, CAST(month(datetime) AS INTEGER) AS month,
       CAST(dayofweek(datetime) + 1 AS INTEGER) AS dayofweek, CAST(hour(datetime) AS INTEGER) AS hour
FROM supply_hourly
"""


def _column_means_sql(key: str) -> str:
    key_expr = "CAST(hour(datetime) AS INTEGER)" if key == "hour" else "CAST(month(datetime) AS INTEGER)"
    means = ", ".join(f"avg({c}) AS {c}" for c in SUPPLY_VALUES)
    signed = """
      CASE WHEN total_supply = 0 THEN NULL ELSE
        (CASE WHEN five THEN fossil * ff + hydro * 11.0 + biomass * 120.0
                             + solar_output * 59.0 + wind_output * 26.0
              ELSE nuclear * 19.0 + fossil * ff + hydro * 11.0 + geothermal * 13.0
                   + biomass * 120.0 + solar_output * 59.0 + wind_output * 26.0
                   + pumped_storage * psf + interconnectors * 500.0 END) / total_supply END"""
    return f"""
SELECT utility, {key_expr} AS {key}, {means},
       avg(carbon_intensity) AS carbon_intensity, avg({signed}) AS signed_intensity
FROM ({INTENSITY_ROWS_SQL}) hi
GROUP BY ALL
"""


COLUMN_MEANS_BY_HOUR_SQL = _column_means_sql("hour")
COLUMN_MEANS_BY_MONTH_SQL = _column_means_sql("month")

HOUR_MONTH_MATRIX_SQL = "SELECT utility, CAST(hour(datetime) AS INTEGER) AS hour, {} FROM ({}) hi GROUP BY ALL".format(
    ", ".join(
        f"avg(CASE WHEN month(datetime) = {m} THEN carbon_intensity END) AS m{m}" for m in range(1, 13)
    ),
    INTENSITY_ROWS_SQL,
)

HOLIDAY_VS_WORKDAY_PROFILE_SQL = f"""
SELECT utility,
       CASE WHEN h.d IS NOT NULL THEN 'holiday'
            WHEN dayofweek(datetime) IN (0, 6) THEN 'weekend' ELSE 'workday' END AS day_type,
       CAST(hour(datetime) AS INTEGER) AS hour,
       count(carbon_intensity) AS hours, avg(carbon_intensity) AS carbon_intensity
FROM ({INTENSITY_ROWS_SQL}) hi
LEFT JOIN (SELECT DISTINCT holiday_date AS d FROM holidays) h ON CAST(hi.datetime AS DATE) = h.d
GROUP BY ALL
"""

LEGACY_CLOCK_AVERAGE_DAY_SQL = f"""
SELECT utility,
       CAST(hour(CASE WHEN zoned_clock THEN datetime - INTERVAL 9 HOUR ELSE datetime END) AS INTEGER) AS hour,
       avg(carbon_intensity) AS carbon_intensity
FROM ({INTENSITY_ROWS_SQL}) hi
GROUP BY ALL
"""

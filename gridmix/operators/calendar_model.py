"""Calendar regression of hourly intensity, and predictions for a future year.

Per area, intensity is regressed on a numeric year (year - 2016) and indicators
of month, weekday and hour of day (month 1, Sunday and hour 0 are baselines):
42 terms. Every row with the same (year, month, weekday, hour) has the same
design row, so Spark first reduces the training rows to one row per such cell
with its count and mean; the per-area least-squares problem over those cells
(at most 2,016 cells per year of history) is solved with NumPy inside
``applyInPandas``. The solution is the minimum-norm one, so terms the data
cannot identify (a single year, absent levels) are resolved uniquely.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmix.functions.shipping import ship_with_tasks
from gridmix.operators.intensity import intensity_rows
from gridmix.operators.profiles import calendar_grid

BASE_YEAR = 2016
TERMS = (
    ["intercept", "year"]
    + [f"month_{m}" for m in range(2, 13)]
    + [f"dayofweek_{d}" for d in range(2, 8)]
    + [f"hour_{h}" for h in range(1, 24)]
)
COEFFICIENT_SCHEMA = "utility STRING, term STRING, coefficient DOUBLE"


def design_row(year: int, month: int, dayofweek: int, hour: int) -> np.ndarray:
    """The 42-term design row of one calendar cell."""
    x = np.zeros(len(TERMS))
    x[0] = 1.0
    x[1] = year - BASE_YEAR
    if month >= 2:
        x[2 + month - 2] = 1.0
    if dayofweek >= 2:
        x[13 + dayofweek - 2] = 1.0
    if hour >= 1:
        x[19 + hour - 1] = 1.0
    return x


def solve_cells(cells: pd.DataFrame) -> pd.DataFrame:
    """Minimum-norm weighted least squares over one area's calendar cells."""
    x = np.vstack([
        design_row(y, m, d, h) for y, m, d, h in zip(cells.year, cells.month, cells.dayofweek, cells.hour)
    ])
    w = np.sqrt(cells.n.to_numpy(dtype=float))
    beta, *_ = np.linalg.lstsq(x * w[:, None], cells.mean_y.to_numpy(dtype=float) * w, rcond=None)
    return pd.DataFrame({"utility": cells.utility.iloc[0], "term": TERMS, "coefficient": beta})


def calendar_cells(supply: DataFrame, grid_areas: DataFrame) -> DataFrame:
    """Training rows reduced to (utility, year, month, dayofweek, hour, n, mean_y)."""
    rows = intensity_rows(supply, grid_areas).filter(F.col("carbon_intensity").isNotNull())
    return rows.groupBy(
        "utility",
        F.year("datetime").alias("year"),
        F.month("datetime").alias("month"),
        F.dayofweek("datetime").alias("dayofweek"),
        F.hour("datetime").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("n"), F.avg("carbon_intensity").alias("mean_y"))


def fit_calendar_model(supply: DataFrame, grid_areas: DataFrame) -> DataFrame:
    """Coefficients (utility, term, coefficient) of every area's calendar regression."""
    return fit_cells(calendar_cells(supply, grid_areas))


def fit_cells(cells: DataFrame) -> DataFrame:
    """Coefficients of every area from its :func:`calendar_cells`."""
    return cells.groupBy("utility").applyInPandas(solve_cells, COEFFICIENT_SCHEMA)


def store_coefficients(coefficients: DataFrame, path: str) -> None:
    """Writes fitted coefficients, one folder per area (an area's refit replaces only its own)."""
    coefficients.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "utility"
    ).parquet(path)


def check_prediction_year(year: int, current_year: int) -> None:
    """A prediction year must lie from the current year to 50 years ahead."""
    if not (int(current_year) <= int(year) <= int(current_year) + 50):
        raise ValueError(f"year {year} must lie between {current_year} and {int(current_year) + 50}")


def year_prediction(supply: DataFrame, coefficients: DataFrame, year: int, current_year: int) -> DataFrame:
    """Predicted intensity of ``year`` for every observed (month, weekday, hour) of each area."""
    check_prediction_year(year, current_year)
    return predict_grid(calendar_grid(supply, year), coefficients)


def predict_grid(grid: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Predicted intensity of every ``utility, year, month, dayofweek, hour`` in ``grid``.

    The coefficients are turned into one map per area (42 entries) and joined to
    the calendar grid; each prediction is a few map lookups.
    """
    model = coefficients.groupBy("utility").agg(
        F.map_from_entries(F.collect_list(F.struct("term", "coefficient"))).alias("_c")
    )
    c = F.col("_c")

    def term(name):
        return F.coalesce(F.try_element_at(c, name), F.lit(0.0))

    pred = (
        term(F.lit("intercept"))
        + term(F.lit("year")) * (F.col("year") - BASE_YEAR)
        + term(F.concat(F.lit("month_"), F.col("month").cast("string")))
        + term(F.concat(F.lit("dayofweek_"), F.col("dayofweek").cast("string")))
        + term(F.concat(F.lit("hour_"), F.col("hour").cast("string")))
    )
    return grid.join(model, "utility").select(
        "utility", "year", "month", "dayofweek", "hour",
        pred.alias("predicted_carbon_intensity"),
    )


ship_with_tasks(sys.modules[__name__])

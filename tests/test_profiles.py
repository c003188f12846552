"""Intensity and average-day profiles against independent DuckDB statements."""

import pytest

from gridmix import queries as q
from gridmix.operators import factors, intensity, profiles
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows

CASES = [
    ("emission_factors", q.emission_factors, factors.EMISSION_FACTORS_SQL),
    ("factors_from_json", q.factors_from_json, factors.FACTORS_FROM_JSON_SQL),
    ("hourly_intensity", q.hourly_intensity, intensity.HOURLY_INTENSITY_SQL),
    ("signed_intensity", q.signed_intensity, intensity.SIGNED_INTENSITY_SQL),
    ("average_day", q.average_day, profiles.AVERAGE_DAY_SQL),
    ("average_day_by_year", q.average_day_by_year, profiles.AVERAGE_DAY_BY_YEAR_SQL),
    ("average_day_by_month", q.average_day_by_month, profiles.AVERAGE_DAY_BY_MONTH_SQL),
    ("average_day_by_month_and_year", q.average_day_by_month_and_year,
     profiles.AVERAGE_DAY_BY_MONTH_AND_YEAR_SQL),
    ("average_day_by_month_and_weekday", q.average_day_by_month_and_weekday,
     profiles.AVERAGE_DAY_BY_MONTH_AND_WEEKDAY_SQL),
    ("average_day_by_year_month_and_weekday", q.average_day_by_year_month_and_weekday,
     profiles.AVERAGE_DAY_BY_YEAR_MONTH_AND_WEEKDAY_SQL),
    ("calendar_grid", q.calendar_grid, profiles.calendar_grid_sql(q.GRID_YEAR)),
    ("column_means_by_hour", q.column_means_by_hour, profiles.COLUMN_MEANS_BY_HOUR_SQL),
    ("column_means_by_month", q.column_means_by_month, profiles.COLUMN_MEANS_BY_MONTH_SQL),
    ("hour_month_matrix", q.hour_month_matrix, profiles.HOUR_MONTH_MATRIX_SQL),
    ("holiday_vs_workday_profile", q.holiday_vs_workday_profile, profiles.HOLIDAY_VS_WORKDAY_PROFILE_SQL),
    ("legacy_clock_average_day", q.legacy_clock_average_day, profiles.LEGACY_CLOCK_AVERAGE_DAY_SQL),
    ("historic_intensity", q.historic_intensity,
     intensity.historic_intensity_sql()),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, name, query, sql, which):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], which)
    got = spark_rows(query(spark, root))
    want = duck_rows(duck(root), sql)
    assert_same_rows(got, want)

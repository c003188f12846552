"""Laws relating queries to each other."""

import os

import pytest
from pyspark.sql import functions as F

from gridmix import queries as q
from gridmix.operators.intensity import intensity_rows
from gridmix.sources.tables import read_table
from tests.compare import assert_same_rows, spark_rows


@pytest.fixture(params=["sf0.01", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_as_of_after_every_run_is_the_newest_forecast(spark, root):
    got = spark_rows(q.forecast_as_of(spark, root, "2100-01-01 00:00:00"))
    want = spark_rows(q.latest_forecast(spark, root, "1900-01-01", "2100-12-31"))
    assert_same_rows(got, want)


def test_weekday_profile_rolls_up_to_month_profile(spark, root):
    rows = intensity_rows(read_table(spark, root, "supply_hourly"), read_table(spark, root, "grid_areas"))
    counts = rows.groupBy(
        "utility", F.year("datetime").alias("year"), F.month("datetime").alias("month"),
        F.dayofweek("datetime").alias("dayofweek"), F.hour("datetime").alias("hour"),
    ).agg(F.count("carbon_intensity").alias("n"))
    fine = q.average_day_by_year_month_and_weekday(spark, root).join(
        counts, ["utility", "year", "month", "dayofweek", "hour"]
    )
    rolled = fine.groupBy("utility", "year", "month", "hour").agg(
        F.try_divide(F.sum(F.col("carbon_intensity") * F.col("n")), F.sum("n").cast("double")).alias(
            "carbon_intensity"
        )
    )
    assert_same_rows(spark_rows(rolled), spark_rows(q.average_day_by_month_and_year(spark, root)), tol=1e-9)


def test_legacy_clock_only_moves_zoned_areas(spark, root):
    zoned = {r["utility"] for r in read_table(spark, root, "grid_areas").filter("zoned_clock").collect()}
    legacy = [r for r in spark_rows(q.legacy_clock_average_day(spark, root)) if r["utility"] not in zoned]
    plain = [r for r in spark_rows(q.average_day(spark, root)) if r["utility"] not in zoned]
    assert_same_rows(legacy, plain, tol=0)


def test_sorted_manifest_is_a_stable_sort_of_page_order(spark, root):
    by_page = spark_rows(q.file_manifest(spark, root))
    by_link = spark_rows(q.file_manifest(spark, root, sorted=True))
    for area in {r["utility"] for r in by_page}:
        page = [r["link"] for r in sorted(by_page, key=lambda r: r["seq"]) if r["utility"] == area]
        links = [r["link"] for r in sorted(by_link, key=lambda r: r["seq"]) if r["utility"] == area]
        assert links == sorted(page, key=lambda s: s.encode("utf-8"))

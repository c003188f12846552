"""Served documents against DuckDB statements, and their record shapes on hand-made profiles."""

import datetime
import os

import pytest
from pyspark.sql import types as T

from gridmix import queries as q
from gridmix.operators import documents
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows

CASES = [
    ("average_day_document", q.average_day_document, documents.AVERAGE_DAY_DOCUMENT_SQL),
    ("average_by_year_document", q.average_by_year_document, documents.AVERAGE_BY_YEAR_DOCUMENT_SQL),
    ("average_by_month_document", q.average_by_month_document, documents.AVERAGE_BY_MONTH_DOCUMENT_SQL),
    ("average_by_month_and_weekday_document", q.average_by_month_and_weekday_document,
     documents.AVERAGE_BY_MONTH_AND_WEEKDAY_DOCUMENT_SQL),
    ("average_by_month_and_year_document", q.average_by_month_and_year_document,
     documents.AVERAGE_BY_MONTH_AND_YEAR_DOCUMENT_SQL),
    ("average_by_year_month_and_weekday_document", q.average_by_year_month_and_weekday_document,
     documents.AVERAGE_BY_YEAR_MONTH_AND_WEEKDAY_DOCUMENT_SQL),
    ("historic_document", q.historic_document,
     documents.historic_document_sql()),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, name, query, sql, which):
    root = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_same_rows(spark_rows(query(spark, root)), duck_rows(duck(root), sql))


def test_average_day_lists_hours_in_order(spark):
    profile = spark.createDataFrame([("north", 23, 41.5), ("north", 7, None), ("north", 0, 388.25), ("south", 12, 12.0)],
                                    "utility string, hour int, carbon_intensity double")
    found = {r["utility"]: r.asDict(recursive=True)["carbon_intensity_average"] for r in documents.hour_document(profile).collect()}
    assert found["north"]["breakdown"] == "hour"
    assert [(x["hour"], x["carbon_intensity"]) for x in found["north"]["data"]] == [(0, 388.25), (7, None), (23, 41.5)]
    assert [x["hour"] for x in found["south"]["data"]] == [12]


def test_groups_may_hold_different_hours(spark):
    profile = spark.createDataFrame([("north", 11, 4, 210.0), ("north", 3, 18, 95.5), ("north", 3, 5, 130.0)],
                                    "utility string, month int, hour int, carbon_intensity double")
    data = documents.grouped_document(profile, "month").first().asDict(recursive=True)["carbon_intensity_average"]["data"]
    assert [(g["month"], [x["hour"] for x in g["data"]]) for g in data] == [(3, [5, 18]), (11, [4])]


def test_nested_maps_are_keyed_by_calendar_numbers(spark):
    profile = spark.createDataFrame([("north", 2019, 12, 7, 22, 77.0), ("north", 2019, 12, 7, 3, 61.0), ("north", 2022, 6, 4, 9, None)],
                                    "utility string, year int, month int, dayofweek int, hour int, carbon_intensity double")
    document = documents.nested_map_document(profile, ["year", "month", "dayofweek"], "m")
    assert isinstance(document.schema["m"].dataType, T.MapType)
    assert document.first()["m"] == {2019: {12: {7: [(3, 61.0), (22, 77.0)]}}, 2022: {6: {4: [(9, None)]}}}


def test_a_start_alone_is_one_day_and_no_dates_are_everything(spark, sf001):
    day = q.historic_intensity(spark, sf001, "2024-03-12")
    assert {r[0] for r in day.selectExpr("cast(datetime as date)").distinct().collect()} == {datetime.date(2024, 3, 12)}
    assert q.historic_intensity(spark, sf001).count() == q.hourly_intensity(spark, sf001).count()
    stamps = q.historic_document(spark, sf001, "2024-03-12").first()["historic"]
    assert stamps[0]["timestamp"] == "2024-03-12 00:00:00+00:00"


@pytest.mark.parametrize("bad", [("yesterday", None), ("2023-07-09", "2023-07-02"), ("2023-07-09", "soon")])
def test_rejects_bad_dates(spark, sf001, bad):
    with pytest.raises(ValueError):
        q.historic_document(spark, sf001, *bad)

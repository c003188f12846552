"""Results do not depend on the session time zone."""

import pytest

from gridmix import queries as q
from tests.compare import assert_same_rows, spark_rows

QUERIES = [
    q.average_day, q.late_correction_report, q.forecast_accuracy, q.forecast_as_of, q.current_supply,
    q.historic_intensity, q.latest_forecast, q.load_onecol_zoned, q.load_workbook_da,
]


@pytest.mark.parametrize("query", QUERIES, ids=[f.__name__ for f in QUERIES])
def test_same_result_in_another_zone(spark, sf001, query):
    base = spark_rows(query(spark, sf001))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = spark_rows(query(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(other, base)

"""Published documents against the queries whose answers they hold."""

import json

import pytest

from gridmix import queries as q
from gridmix.plans import publish
from tests.compare import _close


def plain(value):
    """A query's row as JSON would hold it."""
    if hasattr(value, "asDict"):
        return {k: plain(v) for k, v in value.asDict().items() if k != "utility"}
    if isinstance(value, dict):
        return {str(k): plain(v) for k, v in value.items()}
    return [plain(v) for v in value] if isinstance(value, list) else value


def test_documents_hold_the_answers_of_the_queries(spark, sf001, tmp_path):
    site = str(tmp_path / "site")
    served = {r.path: r for r in q.publish_api_documents(spark, sf001, site=site).collect()}
    area = sorted({r.utility for r in served.values()})[0]
    day = sorted(p for p in served if p.startswith(f"historic/{area}/"))[1].rpartition("/")[2]
    answers = {
        f"average/{area}": q.average_day_document(spark, sf001, area),
        f"average/year/{area}": q.average_by_year_document(spark, sf001, area),
        f"average/month/{area}": q.average_by_month_document(spark, sf001, area),
        f"average/month_and_year/{area}": q.average_by_month_and_year_document(spark, sf001, area),
        f"average/month_and_weekday/{area}": q.average_by_month_and_weekday_document(spark, sf001, area),
        f"forecast/average/2031/{area}": q.prediction_document(spark, sf001, 2031, 2024, area),
        f"historic/{area}/{day}": q.historic_document(spark, sf001, day, utility=area),
    }
    for path, answer in answers.items():
        assert _close(json.loads(served[path].body), {"data": plain(answer.first())}, 1e-6), path
    assert served[f"average/{area}"].records == 24
    assert len([p for p in served if p.startswith("forecast/average/")]) == 51 * len({r.utility for r in served.values()})

    path = next(p for p in sorted(served) if p.startswith(f"forecast/{area}/"))
    forecast = json.loads(served[path].body)["data"]["forecast"]
    rows = q.latest_forecast(spark, sf001, path.rpartition("/")[2], utility=area).orderBy("forecast_timestamp").collect()
    assert served[path].records == len(forecast) == len(rows)
    assert [(f["forecast_timestamp"], f["forecast_value"]) for f in forecast] == [(f"{r.forecast_timestamp}+00:00", r.forecast_value) for r in rows]
    assert "utility" not in forecast[0] and len(forecast[0]) == len(rows[0]) - 1

    # A later run without this area: its documents are gone, and one path is read from one folder.
    supply, areas = q.read_generation(spark, sf001), q.read_table(spark, sf001, "grid_areas")
    log = q.read_forecasts(spark, sf001)
    publish.publish_documents(supply.filter(supply.utility != area), areas, log.filter(log.utility != area), site, 2024)
    assert publish.read_documents(spark, site).filter(f"utility = '{area}'").isEmpty()
    other = next(r for r in served.values() if r.utility != area and r.path.startswith("historic/"))
    found = publish.read_documents(spark, site, other.path)
    assert [json.loads(r.body) for r in found.collect()] == [json.loads(other.body)] and len(found.inputFiles()) >= 1


def test_queries_of_one_area_read_only_its_rows(spark, sf001):
    everything = q.average_day(spark, sf001)
    area = everything.first().utility
    one = q.average_day(spark, sf001, area)
    assert sorted(one.collect()) == sorted(everything.filter(everything.utility == area).collect())
    assert f"EqualTo(utility,{area})" in one._jdf.queryExecution().toString()
    for read in (q.hourly_intensity, q.average_by_year_document, q.historic_intensity, q.latest_forecast, q.prediction_document):
        with pytest.raises(ValueError, match="nowhere"):
            read(spark, sf001, utility="nowhere")

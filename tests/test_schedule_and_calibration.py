"""Battery schedules and corrected forecasts, on small made-up forecasts and over the stored log."""

import datetime as dt
import itertools
import os
import random

import pytest

from gridmix import queries as q
from gridmix.operators import calibration, schedule
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows

START = dt.datetime(2024, 1, 28, 20)
LOG = ("utility string, forecast_timestamp timestamp_ntz, forecast_value double, standard_error double, confidence_level double, "
       "prediction_interval_lower_bound double, prediction_interval_upper_bound double, confidence_interval_lower_bound double, "
       "confidence_interval_upper_bound double, date_created timestamp")


def forecast_log(spark, areas):
    """A log with one run, ``areas`` mapping a name to {hour: value}."""
    rows = [(name, START + dt.timedelta(hours=h), v, *[0.0] * 6, dt.datetime(2024, 1, 1)) for name, hours in areas.items() for h, v in hours.items()]
    return spark.createDataFrame(rows, LOG)


def best_by_trying_all(values, capacity, efficiency):
    best = 0.0
    for plan in itertools.product((-1, 0, 1), repeat=len(values)):
        levels = list(itertools.accumulate(plan))
        if levels[-1] == 0 and min(levels) >= 0 and max(levels) <= capacity:
            best = max(best, sum(-c * v * (efficiency if c < 0 else 1) for c, v in zip(plan, values)))
    return best


@pytest.mark.parametrize("capacity,efficiency", [(1, 1.0), (2, 0.8), (5, 0.5)])
def test_schedule_saves_as_much_as_any_plan(spark, monkeypatch, capacity, efficiency):
    """Blocks of three hours, so that plans cross many borders; also a gap, one hour alone and values below 0."""
    monkeypatch.setattr(schedule, "BLOCK_HOURS", 3)
    draw = random.Random(capacity)
    areas = {"a": {h: draw.uniform(100, 600) for h in (0, 1, 2, 3, 7, 8, 9, 14)}, "b": {0: 5.0},
             "c": {h: draw.uniform(-300, 300) for h in range(8)}, "d": {h: 100.0 for h in range(6)}}
    got = schedule.storage_schedule(forecast_log(spark, areas), capacity, efficiency).orderBy("forecast_timestamp").collect()
    for name, hours in areas.items():
        plan = [r for r in got if r.utility == name]
        assert [r.carbon_intensity for r in plan] == list(hours.values())
        assert [r.stored_kwh for r in plan] == list(itertools.accumulate(r.charge_kwh for r in plan))
        assert plan[-1].stored_kwh == 0 and all(0 <= r.stored_kwh <= capacity for r in plan)
        want = best_by_trying_all(list(hours.values()), capacity, efficiency)
        assert sum(r.saved_g for r in plan) == pytest.approx(want) and {round(r.total_saved_g, 6) for r in plan} == {round(want, 6)}


def test_schedule_rejects_bad_batteries(spark):
    log = forecast_log(spark, {})
    assert schedule.storage_schedule(log).collect() == []
    for capacity, efficiency in ((0, 0.8), (1.5, 0.8), (4, 0.0), (4, 1.1)):
        with pytest.raises(ValueError):
            schedule.storage_schedule(log, capacity, efficiency)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("level", [0.95, 0.5])
def test_calibrated_forecast_matches_sql(spark, which, level):
    root = os.path.join(os.environ["TEST_DATA_DIR"], which)
    want = duck_rows(duck(root), calibration.calibrated_forecast_sql(level))
    assert want and any(r["errors"] for r in want)
    assert_same_rows(spark_rows(q.calibrated_forecast(spark, root, level)), want)


def test_error_quantiles_lie_between_sorted_errors(spark):
    """Repeated, negative and far apart errors; one group has a single error."""
    errors = [-3.5, -3.25, -3.25, 0.0, 7.0, 7.0, 7.5, 900.0]
    rows = spark.createDataFrame([("a", 0, e) for e in errors] + [("a", 1, 2.0), ("b", 0, None)], "utility string, lead_day int, error double")
    got = {(r.utility, r.lead_day): r for r in calibration.error_quantiles(rows, {"low": 0.0, "some": 0.6, "high": 1.0}).collect()}
    assert set(got) == {("a", 0), ("a", 1)}
    first = got["a", 0]
    assert (first.errors, first.low, first.some, first.high) == (8, -3.5, pytest.approx(7.0), 900.0)
    assert first.mean_error == pytest.approx(sum(errors) / 8) and got["a", 1].some == 2.0

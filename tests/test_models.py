"""Seasonal effects, AR(1) and the calendar regression."""

import os

import numpy as np
import pytest

from gridmix import queries as q
from gridmix.operators import calendar_model
from tests.compare import duck, spark_rows


def _raw_design(con):
    from gridmix.operators.intensity import INTENSITY_ROWS_SQL
    rows = con.execute(f"""
        SELECT utility, year(datetime), month(datetime), dayofweek(datetime) + 1, hour(datetime), carbon_intensity
        FROM ({INTENSITY_ROWS_SQL}) hi WHERE carbon_intensity IS NOT NULL""").fetchall()
    by_area = {}
    for u, y, m, d, h, v in rows:
        by_area.setdefault(u, ([], []))
        by_area[u][0].append(calendar_model.design_row(y, m, d, h))
        by_area[u][1].append(v)
    return by_area


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_calendar_model_is_min_norm_least_squares_over_raw_rows(spark, which):
    root = os.path.join(os.environ["TEST_DATA_DIR"], which)
    got = {(r["utility"], r["term"]): r["coefficient"] for r in spark_rows(q.fit_calendar_model(spark, root))}
    for area, (x, y) in _raw_design(duck(root)).items():
        beta = np.linalg.pinv(np.array(x)) @ np.array(y)
        mine = np.array([got[(area, t)] for t in calendar_model.TERMS])
        assert np.allclose(mine, beta, rtol=1e-6, atol=1e-6), area


def test_calendar_model_recovers_known_coefficients(spark):
    import datetime as dt
    rng = np.random.default_rng(7)
    truth = rng.normal(0, 10, len(calendar_model.TERMS))
    truth[0] = 400.0
    rows = []
    t = dt.datetime(2018, 1, 1)
    while t < dt.datetime(2020, 1, 1):
        x = calendar_model.design_row(t.year, t.month, (t.isoweekday() % 7) + 1, t.hour)
        rows.append(("a", t.year, t.month, (t.isoweekday() % 7) + 1, t.hour, 1, float(x @ truth)))
        t += dt.timedelta(hours=5)
    cells = spark.createDataFrame(rows, "utility string, year int, month int, dayofweek int, hour int, n long, "
                                        "mean_y double")
    out = cells.groupBy("utility").applyInPandas(calendar_model.solve_cells, calendar_model.COEFFICIENT_SCHEMA)
    got = {r["term"]: r["coefficient"] for r in out.collect()}
    assert np.allclose([got[t] for t in calendar_model.TERMS], truth, atol=1e-6)


def test_year_prediction_uses_the_fitted_terms(spark, sf001):
    coef = {(r["utility"], r["term"]): r["coefficient"] for r in spark_rows(q.fit_calendar_model(spark, sf001))}
    preds = spark_rows(q.year_prediction(spark, sf001, 2030, 2026))
    assert preds
    for p in preds[:200]:
        x = calendar_model.design_row(2030, p["month"], p["dayofweek"], p["hour"])
        want = sum(coef[(p["utility"], t)] * v for t, v in zip(calendar_model.TERMS, x))
        assert abs(p["predicted_carbon_intensity"] - want) < 1e-6


def test_prediction_year_is_checked(spark, sf001):
    with pytest.raises(ValueError):
        q.year_prediction(spark, sf001, 2000, 2026)
    with pytest.raises(ValueError):
        q.prediction_document(spark, sf001, 2077, 2026)


def test_prediction_document_shape(spark, sf001):
    doc = q.prediction_document(spark, sf001).collect()
    assert doc and all(r["prediction_year"] == q.PREDICTION_YEAR for r in doc)
    m = doc[0]["carbon_intensity_by_month_and_weekday"]
    for weekdays in m.values():
        for recs in weekdays.values():
            hours = [r["hour"] for r in recs]
            assert hours == sorted(hours)

"""Laws of the intensity formula and the profiles, on generated rows."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from gridmix.operators import intensity, profiles
from tests.compare import assert_same_rows, spark_rows

AREA_COLUMNS = ("utility string, lng_weight double, oil_weight double, coal_weight double, "
                "pumped_storage_factor double, zero_guard boolean, source_count int, unit string, zoned_clock boolean")
SUPPLY_COLUMNS = ("utility string, datetime timestamp_ntz, nuclear double, fossil double, hydro double, "
                  "geothermal double, biomass double, solar_output double, wind_output double, "
                  "pumped_storage double, interconnectors double, total_supply double")

reading = st.floats(min_value=0.0, max_value=1e5, allow_nan=False)
flow = st.floats(min_value=-1e4, max_value=1e4, allow_nan=False)
row = st.tuples(*[reading] * 7, flow, flow)
weights = st.tuples(*[st.floats(min_value=0.01, max_value=50.0)] * 3, st.floats(min_value=0.0, max_value=100.0))


def _frames(spark, rows, w, sources=9):
    t0 = dt.datetime(2021, 1, 1)
    supply = spark.createDataFrame(
        [("a", t0 + dt.timedelta(hours=i)) + tuple(r) + (None,) for i, r in enumerate(rows)], SUPPLY_COLUMNS)
    areas = spark.createDataFrame([("a",) + tuple(w) + (False, sources, "MWh", False)], AREA_COLUMNS)
    return supply, areas


@settings(max_examples=5, deadline=None)
@given(rows=st.lists(row, min_size=1, max_size=40), w=weights, scale=st.floats(min_value=0.1, max_value=100.0))
def test_scaling_and_bounds(spark, rows, w, scale):
    supply, areas = _frames(spark, rows, w)
    scaled, _ = _frames(spark, [tuple(v * scale for v in r) for r in rows], w)
    base = intensity.hourly_intensity(supply, areas).orderBy("datetime").collect()
    again = intensity.hourly_intensity(scaled, areas).orderBy("datetime").collect()
    factors = [19.0, 11.0, 13.0, 120.0, 59.0, 26.0, 500.0, w[3],
               (943.0 * w[2] + 738.0 * w[1] + 474.0 * w[0]) / (w[0] + w[1] + w[2])]
    lo, hi = min(factors), max(factors)
    for a, b in zip(base, again):
        if a["carbon_intensity"] is None:
            assert b["carbon_intensity"] is None
            continue
        assert abs(a["carbon_intensity"] - b["carbon_intensity"]) <= 1e-6 * max(1.0, abs(a["carbon_intensity"]))
        assert lo - 1e-6 <= a["carbon_intensity"] <= hi + 1e-6


@settings(max_examples=3, deadline=None)
@given(rows=st.lists(row, min_size=5, max_size=60), w=weights, parts=st.integers(min_value=1, max_value=7))
def test_profiles_ignore_row_order_and_partitioning(spark, rows, w, parts):
    supply, areas = _frames(spark, rows, w)
    shuffled = supply.repartition(parts).orderBy(supply.nuclear.desc())
    for breakdown in ("hour", "month_and_weekday"):
        want = spark_rows(profiles.average_day(supply, areas, breakdown))
        got = spark_rows(profiles.average_day(shuffled, areas, breakdown))
        assert_same_rows(got, want, tol=1e-9)

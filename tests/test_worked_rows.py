"""Hand-worked intensity rows, factor values, laws of the formula and rejected arguments."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridmix.operators import factors, intensity, profiles

AREA_COLUMNS = ("utility string, lng_weight double, oil_weight double, coal_weight double, "
                "pumped_storage_factor double, zero_guard boolean, source_count int, unit string, zoned_clock boolean")
SUPPLY_COLUMNS = ("utility string, datetime timestamp_ntz, nuclear double, fossil double, hydro double, "
                  "geothermal double, biomass double, solar_output double, wind_output double, "
                  "pumped_storage double, interconnectors double, total_supply double")
BASE = (100.0, 600.0, 100.0, 10.0, 20.0, 50.0, 20.0)


def _areas(spark, *, guard=False, sources=9, unit="MWh"):
    return spark.createDataFrame([("a", 1.0, 1.0, 1.0, 80.07, guard, sources, unit, False)], AREA_COLUMNS)


def _supply(spark, rows):
    t0 = dt.datetime(2020, 11, 1)
    data = [("a", t0 + dt.timedelta(hours=i)) + tuple(r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, SUPPLY_COLUMNS)


def test_factor_values(spark):
    row = factors.emission_factors(_areas(spark)).collect()[0].asDict()
    assert row["fossil"] == pytest.approx(718.3333333333334)
    assert (row["nuclear"], row["hydro"], row["geothermal"], row["biomass"]) == (19.0, 11.0, 13.0, 120.0)
    assert (row["solar_output"], row["wind_output"], row["pumped_storage"], row["interconnectors"]) == (
        59.0, 26.0, 80.07, 500.0)


def test_zero_weights_give_null_fossil(spark):
    areas = spark.createDataFrame([("z", 0.0, 0.0, 0.0, 1.0, False, 9, "MWh", False)], AREA_COLUMNS)
    assert factors.emission_factors(areas).collect()[0]["fossil"] is None


@pytest.mark.parametrize("storage,imports,total,want", [
    (40.0, 60.0, None, 473.2028),        # discharging and importing
    (-40.0, -60.0, None, 488.888889),    # charging and exporting count as 0
    (None, None, None, 488.888889),      # NULL flows count as 0
])
def test_worked_intensity(spark, storage, imports, total, want):
    rows = intensity.hourly_intensity(_supply(spark, [BASE + (storage, imports, total)]), _areas(spark)).collect()
    assert rows[0]["carbon_intensity"] == pytest.approx(want, abs=1e-4)


def test_five_source_area(spark):
    rows = intensity.hourly_intensity(_supply(spark, [BASE + (40.0, 60.0, None)]), _areas(spark, sources=5))
    r = rows.collect()[0]
    assert r["total_generation"] == 790.0
    assert r["carbon_intensity"] == pytest.approx(554.392405, abs=1e-6)


def test_signed_intensity_uses_reported_total(spark):
    df = intensity.signed_intensity(_supply(spark, [BASE + (-40.0, -60.0, 800.0)]), _areas(spark))
    assert df.collect()[0]["signed_intensity"] == pytest.approx(508.4965, abs=1e-4)


@pytest.mark.parametrize("guard,want", [(False, None), (True, 0.0)])
def test_all_zero_and_null_fossil_hours(spark, guard, want):
    zero = (0.0,) * 7 + (0.0, 0.0, None)
    no_fossil = (100.0, None, 100.0, 10.0, 20.0, 50.0, 20.0, 40.0, 60.0, None)
    rows = intensity.hourly_intensity(_supply(spark, [zero, no_fossil]), _areas(spark, guard=guard)).collect()
    assert [r["carbon_intensity"] for r in rows] == [want, want]


def test_unit_scaling_and_bounds(spark):
    """Scaling a row leaves intensity unchanged; non-negative rows lie between the extreme factors."""
    rows = [BASE + (40.0, 60.0, None), tuple(10 * v for v in BASE) + (400.0, 600.0, None)]
    got = [r["carbon_intensity"] for r in intensity.hourly_intensity(_supply(spark, rows), _areas(spark)).collect()]
    assert got[0] == pytest.approx(got[1])
    assert 11.0 <= got[0] <= 718.3333333333334


def test_unknown_areas_are_dropped(spark):
    supply = _supply(spark, [BASE + (0.0, 0.0, None)]).withColumn("utility", F.lit("atlantis"))
    assert intensity.hourly_intensity(supply, _areas(spark)).count() == 0


def test_rejected_arguments(spark):
    supply = _supply(spark, [BASE + (0.0, 0.0, None)])
    with pytest.raises(ValueError):
        profiles.average_day(supply, _areas(spark), "minute")
    for bad in [("yesterday", None), ("2023-07-09", "2023-07-02"), ("2023-7-9", None), ("2023-07-09", "soon")]:
        with pytest.raises(ValueError):
            intensity.historic_intensity(supply, _areas(spark), *bad)


def test_strict_mode_fails_on_zero_total(spark):
    from pyspark.errors import PySparkException
    zero = (0.0,) * 7 + (0.0, 0.0, None)
    supply = _supply(spark, [BASE + (0.0, 0.0, None), zero])
    assert intensity.hourly_intensity(supply, _areas(spark)).count() == 2
    with pytest.raises(PySparkException):
        intensity.hourly_intensity(supply, _areas(spark), strict=True).collect()
    guarded = intensity.hourly_intensity(supply, _areas(spark, guard=True), strict=True).collect()
    assert guarded[1]["carbon_intensity"] == 0.0


def test_unknown_area_is_an_error(spark, sf001):
    from gridmix.sources.tables import read_forecasts, read_generation
    assert read_generation(spark, sf001, ["kita"]).select("utility").distinct().count() == 1
    with pytest.raises(ValueError):
        read_generation(spark, sf001, ["kita", "atlantis"])
    with pytest.raises(ValueError):
        read_forecasts(spark, sf001, ["atlantis"])


def test_yearless_dates_with_fiscal_year(spark):
    from gridmix.functions.cleaning import repair_yearless_date
    df = spark.createDataFrame([("1月5日", "x/2023.csv"), ("4月1日", "x/2023.csv"), ("2023/6/2", "x/2023.csv")],
                               "d string, path string")
    plain = [r[0] for r in df.select(repair_yearless_date(F.col("d"), F.col("path"))).collect()]
    fiscal = [r[0] for r in df.select(repair_yearless_date(F.col("d"), F.col("path"), "y/M/d", 4)).collect()]
    assert plain == [dt.date(2023, 1, 5), dt.date(2023, 4, 1), dt.date(2023, 6, 2)]
    assert fiscal == [dt.date(2024, 1, 5), dt.date(2023, 4, 1), dt.date(2023, 6, 2)]

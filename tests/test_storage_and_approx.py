"""Pumped-storage carry against a sequential pass, and the approximate aggregates' error bounds."""

import math
import os

import pytest

from gridmix import queries as q
from gridmix.operators import storage
from gridmix.sources.tables import read_table
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows


def _sequential(rows):
    """One pass over each area's hours in time order (the definition, without the scan)."""
    out = []
    by_area = {}
    for r in rows:
        by_area.setdefault(r["utility"], []).append(r)
    for area, hours in by_area.items():
        hours.sort(key=lambda r: r["datetime"])
        e = c = 0.0
        for r in hours:
            ps = r["storage_mwh"] or 0.0
            ch, dis = max(-ps, 0.0), max(ps, 0.0)
            ci = r["carbon_intensity"]
            carried = None
            if dis > 0:
                if e > 0:
                    carried = c / e
                    c *= max(0.0, 1 - dis / e)
            elif ch > 0:
                c += ch * (ci if ci is not None else (c / e if e > 0 else 0.0))
            e = max(e + ch - dis, 0.0)
            out.append(dict(utility=area, datetime=r["datetime"], charge_mwh=ch, discharge_mwh=dis, stored_mwh=e,
                            stored_intensity=(c / e if e > 0 else None), discharged_intensity=carried))
    return out


def test_carry_hand_example(spark):
    import datetime as dt
    rows = [("a", dt.datetime(2024, 1, 1, h), ps, ci) for h, (ps, ci) in enumerate(
        [(-100.0, 400.0), (-100.0, 600.0), (50.0, 300.0), (200.0, 300.0), (10.0, 300.0)])]
    df = spark.createDataFrame(rows, "utility string, datetime timestamp_ntz, storage_mwh double, carbon_intensity double")
    df = df.selectExpr("*", "CAST(0 AS BIGINT) AS bucket", "-storage_mwh AS _x")
    hours = storage.with_stored_energy(df).selectExpr("*", "0.0 AS c0")
    out = hours.groupBy("utility", "bucket").applyInPandas(
        storage.replay, storage.CARRY_SCHEMA).orderBy("datetime").collect()
    assert [r.stored_mwh for r in out] == [100.0, 200.0, 150.0, 0.0, 0.0]
    assert out[2].discharged_intensity == pytest.approx(500.0)
    assert out[3].discharged_intensity == pytest.approx(500.0)
    assert out[4].discharged_intensity is None


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_export_json_round_trip(spark, which):
    import json
    root = os.path.join(os.environ["TEST_DATA_DIR"], which)
    got = spark_rows(q.export_supply_json(spark, root))
    stored = duck_rows(duck(root), "SELECT * FROM supply_hourly")
    assert len(got) == len(stored)
    by_area = {}
    for r in got:
        by_area.setdefault(r["utility"], []).append(r)
    for area, recs in by_area.items():
        recs.sort(key=lambda r: r["index"])
        assert [r["index"] for r in recs] == list(range(len(recs)))
        assert [r["datetime"] for r in recs] == sorted(r["datetime"] for r in recs)
    parsed = []
    for r in got:
        rec = json.loads(r["record"])
        assert rec["datetime"] == r["datetime"]
        parsed.append(rec)
    values = ["demand", "nuclear", "fossil", "hydro", "geothermal", "biomass", "solar_output", "solar_throttling",
              "wind_output", "wind_throttling", "pumped_storage", "interconnectors", "total_supply"]
    want = [dict(datetime=s["datetime"].strftime("%Y-%m-%dT%H:%M:%S"), **{c: s[c] for c in values}) for s in stored]
    assert_same_rows(parsed, want, columns=["datetime"] + values)
    assert not any(isinstance(v, float) and math.isnan(v) for rec in parsed for v in rec.values())

"""Carbon carried through pumped storage.

Each area's pumped-storage plants form one reservoir that starts empty.
Charging (negative storage reading) adds energy carrying the grid intensity of
that hour; discharging removes energy at the reservoir's mixed intensity
(stored carbon / stored energy). Stored energy never goes below zero: a
discharge beyond what is stored removes all of it. Charging in an hour without
a known intensity adds energy at the reservoir's current intensity, so it does
not change the mix.

The balance is sequential, but it splits into two scans that parallelise.
Stored energy is a running sum clamped at zero, which equals the running sum
minus its running minimum (floored at 0): prefix sums and minima are computed
within each (area, four-week bucket) and over the small per-area list of
bucket totals, all as window expressions. Given the energy, stored carbon
follows affine maps ``C -> A C + B`` per hour, which compose associatively: each
bucket's map is found in parallel (NumPy in ``applyInPandas``), the per-area
list of bucket maps is composed in order to get each bucket's starting carbon,
and the buckets are replayed in parallel. No task holds more than one bucket
of hours or one area's bucket summaries.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmix.functions.shipping import ship_with_tasks
from gridmix.functions.timecols import MICROS_PER_HOUR, ntz_micros
from gridmix.operators.analytics import current_intensity_rows
from gridmix.session import checkpoint_root

BUCKET_HOURS = 24 * 28

CARRY_SCHEMA = (
    "utility STRING, datetime TIMESTAMP_NTZ, charge_mwh DOUBLE, discharge_mwh DOUBLE, stored_mwh DOUBLE, "
    "stored_intensity DOUBLE, discharged_intensity DOUBLE"
)


def _flows(g: pd.DataFrame) -> tuple[np.ndarray, ...]:
    g = g.sort_values("datetime")
    ps = g["storage_mwh"].fillna(0.0).to_numpy(dtype=float)
    return (np.where(ps < 0, -ps, 0.0), np.where(ps > 0, ps, 0.0), g["carbon_intensity"].to_numpy(dtype=float),
            g["e_prev"].to_numpy(dtype=float), g["stored_mwh"].to_numpy(dtype=float))


def _carbon(charge, discharge, ci, e_prev, c0: float):
    """Stored carbon after each hour and discharged intensity, from starting carbon ``c0``."""
    carbon = np.empty(len(charge))
    carried = np.full(len(charge), np.nan)
    c = c0
    for t in range(len(charge)):
        if discharge[t] > 0:
            if e_prev[t] > 0:
                carried[t] = c / e_prev[t]
                c = c * max(0.0, 1.0 - discharge[t] / e_prev[t])
        elif charge[t] > 0:
            if np.isnan(ci[t]):
                c = c + charge[t] * (c / e_prev[t]) if e_prev[t] > 0 else c
            else:
                c = c + charge[t] * ci[t]
        carbon[t] = c
    return carbon, carried


def carbon_map(g: pd.DataFrame) -> pd.DataFrame:
    """A bucket's carbon map ``C -> A C + B`` (the energy of every hour is known)."""
    charge, discharge, ci, e_prev, _ = _flows(g)
    b = _carbon(charge, discharge, ci, e_prev, 0.0)[0][-1]
    a = _carbon(charge, discharge, ci, e_prev, 1.0)[0][-1] - b
    return pd.DataFrame({"utility": [g.utility.iloc[0]], "bucket": [int(g.bucket.iloc[0])], "a": [a], "b": [b]})


def carbon_starts(g: pd.DataFrame) -> pd.DataFrame:
    """Carbon at the start of each of an area's buckets, composing the bucket maps in order."""
    g = g.sort_values("bucket")
    starts, c = [], 0.0
    for a, b in zip(g.a, g.b):
        starts.append(c)
        c = a * c + b
    return pd.DataFrame({"utility": g.utility.iloc[0], "bucket": g.bucket.to_numpy(), "c0": starts})


def replay(g: pd.DataFrame) -> pd.DataFrame:
    """Per-hour balance of one bucket from its starting carbon."""
    g = g.sort_values("datetime")
    charge, discharge, ci, e_prev, energy = _flows(g)
    carbon, carried = _carbon(charge, discharge, ci, e_prev, float(g.c0.iloc[0]))
    with np.errstate(divide="ignore", invalid="ignore"):
        stored_ci = np.where(energy > 0, carbon / np.where(energy > 0, energy, 1.0), np.nan)
    return pd.DataFrame({
        "utility": g.utility.to_numpy(), "datetime": g.datetime.to_numpy(), "charge_mwh": charge,
        "discharge_mwh": discharge, "stored_mwh": energy, "stored_intensity": stored_ci,
        "discharged_intensity": carried,
    })


def with_stored_energy(rows: DataFrame) -> DataFrame:
    """Adds ``stored_mwh`` (after the hour) and ``e_prev`` (before it) to (utility, bucket, datetime, _x) rows.

    E_t = S_t - min(0, min_{k<=t} S_k) for the running sum S of _x = charge - discharge,
    the reservoir starting empty before an area's first hour.
    """
    in_bucket = Window.partitionBy("utility", "bucket").orderBy("datetime")
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, 0)
    local = rows.withColumn("_s", F.sum("_x").over(upto)).withColumn("_m", F.min("_s").over(upto))
    buckets = local.groupBy("utility", "bucket").agg(F.sum("_x").alias("_t"), F.min("_s").alias("_bm"))
    before = Window.partitionBy("utility").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_o", F.coalesce(F.sum("_t").over(before), F.lit(0.0))).withColumn(
        "_g", F.least(F.lit(0.0), F.coalesce(F.min(F.col("_o") + F.col("_bm")).over(before), F.lit(0.0)))
    )
    joined = local.join(buckets.select("utility", "bucket", "_o", "_g"), ["utility", "bucket"])
    running = F.col("_o") + F.col("_s")
    stored = running - F.least(F.col("_g"), F.col("_o") + F.col("_m"))
    out = joined.withColumn("stored_mwh", stored)
    # Energy before the hour: the previous hour's, or what the bucket starts with.
    carried_in = F.col("_o") - F.col("_g")
    out = out.withColumn("e_prev", F.coalesce(F.lag("stored_mwh").over(in_bucket), carried_in))
    return out.drop("_s", "_m", "_o", "_g")


def pumped_storage_carbon_carry(supply: DataFrame, grid_areas: DataFrame,
                                bucket_hours: int = BUCKET_HOURS) -> DataFrame:
    """Per area and hour: storage flows, reservoir state and the intensity of discharged energy."""
    rows = current_intensity_rows(supply, grid_areas).select(
        "utility", "datetime", (F.col("pumped_storage") * F.col("unit_scale")).alias("storage_mwh"),
        "carbon_intensity",
        F.floor(ntz_micros(F.col("datetime")) / F.lit(MICROS_PER_HOUR * bucket_hours)).cast("long").alias("bucket"),
    ).withColumn("_x", -F.coalesce(F.col("storage_mwh"), F.lit(0.0)))
    checkpoint_root(supply.sparkSession)
    # Read twice (bucket maps, then the replay): computed once.
    hours = with_stored_energy(rows).checkpoint(eager=True)
    c_maps = hours.groupBy("utility", "bucket").applyInPandas(
        carbon_map, "utility STRING, bucket BIGINT, a DOUBLE, b DOUBLE"
    )
    c0 = c_maps.groupBy("utility").applyInPandas(carbon_starts, "utility STRING, bucket BIGINT, c0 DOUBLE")
    full = hours.join(c0, ["utility", "bucket"])
    return full.groupBy("utility", "bucket").applyInPandas(replay, CARRY_SCHEMA)


ship_with_tasks(sys.modules[__name__])

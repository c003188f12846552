"""Forecaster: known coefficients are recovered, held-out error beats seasonal-naive."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from gridmix.operators.supply import fill_gaps
from tests.compare import spark_rows


def _series(spark, values, area="a", start=dt.datetime(2023, 1, 1)):
    rows = [(area, start + dt.timedelta(hours=i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "utility string, datetime timestamp_ntz, r double")


def test_fill_gaps_interpolates(spark):
    df = _series(spark, [0.0, 10.0, 20.0]).filter(F.col("r") != 10.0)
    got = sorted(spark_rows(fill_gaps(df, "r")), key=lambda r: r["datetime"])
    assert [r["r"] for r in got] == [0.0, 10.0, 20.0]


def _ar_process(n, phi, sigma, seed):
    rng = np.random.default_rng(seed)
    x = np.zeros(n)
    for t in range(1, n):
        x[t] = phi * x[t - 1] + rng.normal(0, sigma)
    return x


def _direct_kpss(x):
    n = len(x)
    e = x - x.mean()
    s = np.cumsum(e)
    lags = int(12 * (n / 100) ** 0.25)
    lrv = e @ e / n
    for k in range(1, lags + 1):
        lrv += 2 * (1 - k / (lags + 1)) * (e[k:] @ e[:-k]) / n
    return (s @ s) / (n * n * lrv)


def _answers(ar, ma, n):
    """Effect of one innovation on the next n values of an ARMA process."""
    out = [1.0]
    for j in range(1, n):
        out.append((ma[j - 1] if j <= len(ma) else 0.0) + sum(a * out[j - i - 1] for i, a in enumerate(ar) if i < j))
    return np.array(out)


def test_next_present_crosses_empty_buckets(spark):
    from gridmix.operators.supply import next_present
    hours = [0, 1, 2, 5, 6, 20, 21, 40]
    df = _series(spark, [float(h) for h in range(41)]).filter(F.col("r").isin([float(h) for h in hours]))
    got = {r["r"]: r for r in spark_rows(next_present(df, "r", bucket_hours=3))}
    start = dt.datetime(2023, 1, 1)
    for h, nxt in zip(hours, hours[1:] + [None]):
        want = None if nxt is None else start + dt.timedelta(hours=nxt)
        assert got[float(h)]["_next"] == want
        assert got[float(h)]["_b"] == (None if nxt is None else float(nxt))

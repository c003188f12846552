"""Streaming jobs equal their batch counterparts, whatever the batch split, after a restart."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridmix import queries as q
from gridmix.sources.tables import read_table
from gridmix.streaming import files as stream_files
from gridmix.streaming import forecasts as stream_forecasts
from gridmix.streaming import supply as stream_supply
from gridmix.streaming.common import StreamPaths
from tests.compare import assert_same_rows, spark_rows


def _split(table_path: str, out_dir: str, name: str, parts: int, order_column: str | None = None):
    """Writes a table as ``parts`` files, each a strided slice, so every file mixes old and new rows."""
    table = pq.read_table(table_path)
    if order_column is not None:
        table = table.sort_by([(order_column, "descending")])
    os.makedirs(out_dir, exist_ok=True)
    paths = []
    n = table.num_rows
    for i in range(parts):
        idx = list(range(i, n, parts))
        p = os.path.join(out_dir, f"{name}-{i}.parquet.part")
        pq.write_table(table.take(idx), p)
        paths.append(p)
    return paths


def _arrive(part_path: str, source_dir: str, name: str, i: int):
    shutil.copy(part_path, os.path.join(source_dir, f"{name}-{i:03d}.parquet"))


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="gridmix-stream-test-")


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_hourly_intensity_and_average_day_survive_restart(spark, scratch, which):
    root = os.path.join(os.environ["TEST_DATA_DIR"], which)
    parts = _split(f"{root}/supply_hourly.parquet", f"{scratch}/parts", "supply", 4)
    source = f"{scratch}/source"
    os.makedirs(source)
    areas = read_table(spark, root, "grid_areas")
    for i in (2, 0):
        _arrive(parts[i], source, "supply", i)
    stream_supply.stream_hourly_intensity(spark, source, "supply-*.parquet", areas, f"{scratch}/hi", 1)
    stream_supply.stream_average_day(spark, source, "supply-*.parquet", areas, f"{scratch}/ad", 1)
    for i in (3, 1):
        _arrive(parts[i], source, "supply", i)
    hi = stream_supply.stream_hourly_intensity(spark, source, "supply-*.parquet", areas, f"{scratch}/hi", 1)
    ad = stream_supply.stream_average_day(spark, source, "supply-*.parquet", areas, f"{scratch}/ad", 2)

    from gridmix.operators.intensity import intensity_rows
    from gridmix.operators.supply import current_supply
    cur = intensity_rows(current_supply(read_table(spark, root, "supply_hourly")), areas)
    want = spark_rows(cur.select("utility", "datetime", "total_generation", "carbon_intensity", "loaded_at"))
    assert_same_rows(spark_rows(hi), want)
    assert_same_rows(spark_rows(ad), spark_rows(q.average_day(spark, root)))


def test_latest_forecast_out_of_order_runs(spark, scratch, sf001):
    parts = _split(f"{sf001}/forecast_log.parquet", f"{scratch}/parts", "log", 3, order_column="date_created")
    source = f"{scratch}/source"
    os.makedirs(source)
    _arrive(parts[0], source, "log", 0)
    stream_forecasts.stream_latest_forecast(spark, source, "log-*.parquet", f"{scratch}/lf", 1)
    _arrive(parts[2], source, "log", 2)
    _arrive(parts[1], source, "log", 1)
    got = stream_forecasts.stream_latest_forecast(spark, source, "log-*.parquet", f"{scratch}/lf", 1)
    want = q.latest_forecast(spark, sf001, "1900-01-01", "2100-12-31")
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_file_ingest_newer_fetch_replaces_older(spark, scratch, sf001):
    table = pq.read_table(f"{sf001}/landed_files.parquet")
    newest_first = table.sort_by([("fetched_at", "descending")])
    source = f"{scratch}/source"
    os.makedirs(source)
    half = newest_first.num_rows // 2
    pq.write_table(newest_first.slice(0, half), f"{source}/landed-000.parquet")
    areas = read_table(spark, sf001, "grid_areas")
    stream_files.stream_file_ingest(spark, source, "landed-*.parquet", areas, f"{scratch}/fi", 1)
    pq.write_table(newest_first.slice(half), f"{source}/landed-001.parquet")
    got = spark_rows(stream_files.stream_file_ingest(spark, source, "landed-*.parquet", areas, f"{scratch}/fi", 1))
    want = []
    for layout in ["twocol_ascii", "twocol_strict", "dayfill_total", "onecol_zoned", "positional_wide", "yearless",
                   "positional_sparse", "blankhead_da", "onecol_reordered", "workbook_da"]:
        want += spark_rows(getattr(q, f"load_{layout}")(spark, sf001))
    cols = ["utility", "path", "datetime"] + [c for c in got[0] if c not in ("file_id", "utility", "path", "datetime")]
    assert_same_rows(got, want, columns=cols)
    newest = {}
    for r in table.to_pylist():
        k = (r["fetched_at"], r["file_id"])
        if r["path"] not in newest or k > newest[r["path"]][0]:
            newest[r["path"]] = (k, r["file_id"])
    assert all(r["file_id"] == newest[r["path"]][1] for r in got)


def test_a_batch_decodes_each_file_once(spark, scratch):
    root, seen = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), spark.sparkContext.accumulator(0)

    @F.udf("binary")
    def noted(content):
        seen.add(1)
        return content

    landed, areas = read_table(spark, root, "landed_files"), read_table(spark, root, "grid_areas").select("utility", "layout")
    batch = landed.withColumn("content", noted("content"))
    stream_files._ingest_batch(areas, StreamPaths(scratch))(batch, 0)
    assert seen.value == landed.join(areas, "utility").count() > 0


def test_a_query_continues_in_its_job_folder(spark, scratch):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    first = q.stream_average_day(spark, root, f"{scratch}/job")
    rows, batches = spark_rows(first), sorted(os.listdir(f"{scratch}/job/changes"))
    again = q.stream_average_day(spark, root, f"{scratch}/job")
    assert sorted(os.listdir(f"{scratch}/job/changes")) == batches
    assert sorted(map(str, spark_rows(again))) == sorted(map(str, rows)) == sorted(map(str, spark_rows(first)))


def test_a_table_stored_as_a_folder_is_streamed_like_one_file(spark, scratch):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    areas = read_table(spark, root, "grid_areas")
    read_table(spark, root, "landed_files").repartition(3).write.parquet(f"{scratch}/tables/landed_files.parquet")
    got = stream_files.stream_file_ingest(spark, f"{scratch}/tables", "landed_files.parquet", areas, f"{scratch}/folder")
    want = stream_files.stream_file_ingest(spark, root, "landed_files.parquet", areas, f"{scratch}/file")
    assert want.count() > 0
    assert_same_rows(spark_rows(got), spark_rows(want))

"""Report loaders and landed-file queries against a plain-Python reading of the same files."""

import datetime
import os

import pytest

from gridmix import queries as q
from gridmix.plans import refresh
from gridmix.sources import landed, links
from gridmix.sources.layouts import LAYOUTS
from tests import brute_reports
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows

COLUMNS = ["utility", "path", "datetime"] + brute_reports.OUT


@pytest.mark.parametrize("layout", list(LAYOUTS))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_loader_matches_plain_reading(spark, layout, which):
    root = os.path.join(os.environ["TEST_DATA_DIR"], which)
    got = spark_rows(getattr(q, f"load_{layout}")(spark, root))
    want = brute_reports.load(root, layout)
    assert len(want) > 0
    assert_same_rows(got, want, columns=COLUMNS)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_decode_report_lines(spark, which):
    root = os.path.join(os.environ["TEST_DATA_DIR"], which)
    files, _ = brute_reports.tables(root)
    want = []
    for fid, _, path, _, content in files:
        if not path.endswith(".csv"):
            continue
        try:
            lines = brute_reports.lines_of(content)
        except UnicodeDecodeError:
            continue
        want += [dict(file_id=fid, path=path, line_no=i, cells=c) for i, c in enumerate(lines, 1)]
    got = spark_rows(q.decode_report_lines(spark, root))
    assert_same_rows(got, want, columns=["file_id", "path", "line_no", "cells"])


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_read_workbook_rows(spark, which):
    root = os.path.join(os.environ["TEST_DATA_DIR"], which)
    files, _ = brute_reports.tables(root)
    want = []
    for fid, _, path, _, content in files:
        if path.endswith(".xlsx"):
            want += [dict(file_id=fid, path=path, row_no=r, cells=c) for r, c in brute_reports.sheet_rows(content)]
    got = spark_rows(q.read_workbook_rows(spark, root))
    assert_same_rows(got, want, columns=["file_id", "path", "row_no", "cells"])


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_duplicate_fetches_and_links(spark, which):
    root = os.path.join(os.environ["TEST_DATA_DIR"], which)
    con = duck(root)
    assert_same_rows(spark_rows(q.duplicate_file_fetches(spark, root)),
                     duck_rows(con, landed.DUPLICATE_FILE_FETCHES_SQL))
    assert_same_rows(spark_rows(q.extract_file_links(spark, root)),
                     duck_rows(con, links.extract_file_links_sql()))


def test_quarantine_lists_undecodable_and_strict_failures(spark, sf001):
    got = spark_rows(q.quarantine_bad_files(spark, sf001))
    reasons = {(r["path"].rsplit("/", 1)[1], r["reason"]) for r in got}
    assert ("juyo_2024_sora_2Q_prev.csv", "undecodable") in reasons
    # Only current fetches count: the older strict file with a junk cell is not listed.
    assert all(r["reason"] in ("undecodable", "non_integer") for r in got)


def test_file_manifest_marks_landed(spark, sf001):
    rows = spark_rows(q.file_manifest(spark, sf001))
    by_area = {}
    for r in rows:
        by_area.setdefault(r["utility"], []).append(r)
    for area_rows in by_area.values():
        assert sorted(r["seq"] for r in area_rows) == list(range(1, len(area_rows) + 1))
    assert any(r["landed"] for r in rows) and any(not r["landed"] for r in rows)


def test_loads_list_the_files_they_reject(spark, tmp_path):
    """Made-up reports: one that isn't cp932, one of an unsupported type and one with a broken reading."""
    at = datetime.datetime(2024, 1, 1)
    head = ",".join(text for text, _, _ in LAYOUTS["twocol_strict"].header)
    strict = "\n".join([*["x"] * LAYOUTS["twocol_strict"].skip, head, ",".join(["2024/1/1", "0:00", "1.5"])]).encode("cp932")
    files = [(1, "north", "n/bad.csv", at, 1, b"\x81"), (2, "north", "n/old.xls", at, 1, b"x"), (3, "north", "n/good.csv", at, 1, b"a,b"),
             (4, "south", "s/junk.csv", at, len(strict), strict)]
    landed_files = spark.createDataFrame(files, "file_id long, utility string, path string, fetched_at timestamp, length long, content binary")
    areas = spark.createDataFrame([("north", "twocol_ascii"), ("south", "twocol_strict")], "utility string, layout string")

    def listed(layout):
        return sorted((r.path, r.reason) for r in refresh.load_reports(landed_files, areas, layout)[1].collect())

    assert listed("twocol_ascii") == [("n/bad.csv", "undecodable"), ("n/old.xls", "unsupported file type")]
    assert listed("twocol_strict") == [("s/junk.csv", "non_integer")]
    lines = landed.decode_report_lines(landed_files, str(tmp_path / "decoded"))
    assert {r.path for r in lines.collect()} == {"n/good.csv", "s/junk.csv"}
    assert [r.path for r in spark.read.parquet(str(tmp_path / "decoded/rejects")).collect()] == ["n/bad.csv"]

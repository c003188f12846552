"""Snapshots of past loads, restoring from them, and the history stored by area and month."""

import datetime as dt

from pyspark.sql import functions as F

from gridmix import queries as q
from gridmix.plans import monthly, snapshots
from gridmix.sources.quarantine import quarantine_bad_files
from gridmix.sources.tables import read_table


def _made_up_reports(spark):
    """Reports made up for the test: two areas whose files change from day to day, one with a bad cell for a day."""
    names = "エリア需要,原子力,火力,水力,地熱,バイオマス,太陽光（実績）,太陽光（出力制御量）,風力（実績）,風力（出力制御量）,揚水,連系線"

    def report(*hours):
        rows = [f"2024/04/01,{h:02d}:00," + ",".join([str(v)] + ["1"] * 11) for h, v in hours]
        return "\r\n".join(["x"] * 4 + [f"DATE,TIME,{names}"] + rows).encode("cp932")

    def at(day, hour):
        return dt.datetime(2024, 7, day, hour, tzinfo=dt.timezone.utc)

    files = [
        (1, "a", "http://a/1.csv", at(1, 1), report((0, 5), (1, 6))),
        (2, "a", "http://a/1.csv", at(1, 23), report((0, 7))),
        (3, "a", "http://a/2.csv", at(2, 1), report((2, "欠測"))),
        (4, "a", "http://a/2.csv", at(4, 1), report((2, 8), (3, 9))),
        (5, "b", "http://b/1.csv", at(2, 5), report((0, 1))),
    ]
    landed = spark.createDataFrame([(i, u, p, t, len(c), c) for i, u, p, t, c in files],
                                   "file_id long, utility string, path string, fetched_at timestamp, length long, content binary")
    return landed, spark.createDataFrame([("a", "twocol_strict"), ("b", "twocol_strict")], "utility string, layout string")


def test_each_fetch_counts_until_the_next(spark):
    landed, _ = _made_up_reports(spark)
    got = {(r.file_id, r.run_date.day) for r in snapshots.current_fetches(landed).collect()}
    assert got == {(2, 1), (2, 2), (2, 4), (3, 2), (4, 4), (5, 2), (5, 4)}


def test_a_strict_load_fails_only_while_its_bad_report_is_current(spark, tmp_path):
    snapshots.write_snapshot_history(*_made_up_reports(spark), str(tmp_path))
    got = {(r.utility, r.run_date.day, r.rows, r.last_hour.hour) for r in snapshots.load_summary_history(spark, str(tmp_path)).collect()}
    assert got == {("a", 1, 1, 0), ("a", 4, 3, 3), ("b", 2, 1, 0), ("b", 4, 1, 0)}


def test_a_load_that_stopped_is_not_read(spark, sf001, tmp_path):
    supply, root = read_table(spark, sf001, "supply_hourly").filter("utility = 'kita'"), str(tmp_path)
    monthly.write_load(supply, root)
    # Rows of a load that was never listed, as a stop between the two writes leaves them.
    supply.limit(5).withColumn("load", F.lit("00000009-stopped")).withColumn("year", F.lit(2024)).withColumn("month", F.lit(1)).write.mode(
        "append").partitionBy("utility", "load", "year", "month").parquet(f"{root}/rows")
    assert monthly.read_history(spark, root).count() == supply.count()


def test_a_load_without_rows_changes_nothing(spark, sf001, tmp_path):
    landed, areas, supply = (read_table(spark, sf001, t) for t in ("landed_files", "grid_areas", "supply_hourly"))
    root = str(tmp_path)
    monthly.write_load(supply.limit(0), root)
    assert monthly.read_history(spark, root).count() == 0
    # Made-up rows: one hour comes twice, one has no time.
    kita = supply.filter("utility = 'kita'").orderBy("datetime").limit(1)
    monthly.write_load(kita.union(kita).union(kita.withColumn("datetime", F.lit(None).cast("timestamp_ntz"))), root)
    got = monthly.refresh_history(landed.limit(0), areas, root, q.RUN_TIME).collect()
    assert {(r.utility, r.month is None, r.rows_before, r.rows_after, r.action) for r in got} == {
        ("kita", False, 2, 2, "kept"), ("kita", True, 1, 1, "kept")}


def test_rejected_files_carry_their_own_reason(spark):
    landed, areas = _made_up_reports(spark)
    at = dt.datetime(2024, 7, 5, tzinfo=dt.timezone.utc)
    more = [(6, "b", "http://b/2.xls", at, 1, b"x"), (7, "b", "http://b/3.csv", at, 2, b"\x81\x00"), (8, "a", "http://a/2.csv", at, 2, b"\x81\x00")]
    got = quarantine_bad_files(landed.union(spark.createDataFrame(more, landed.schema)), areas).collect()
    assert {(r.file_id, r.reason) for r in got} == {(6, "unsupported file type"), (7, "undecodable"), (8, "undecodable")}

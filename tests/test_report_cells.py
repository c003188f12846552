"""Cells and numbers of report files, by hand."""

import datetime

import pytest
from pyspark.sql import functions as F

from gridmix.functions.cleaning import to_number
from gridmix.operators import supply
from gridmix.sources.landed import decode_lines, split_cells


@pytest.mark.parametrize("line,cells", [
    ("", [""]), ("a,b,", ["a", "b", ""]), ('"1,200",x', ["1,200", "x"]), ('"say ""so""",2', ['say "so"', "2"]),
    ('"-1,234,567"', ["-1,234,567"]), ("a\rb,c", ["a\rb", "c"]), ("x" * 200_000 + ",y", ["x" * 200_000, "y"]),
])
def test_cells_of_a_line(line, cells):
    assert split_cells(line) == cells


def test_a_lone_carriage_return_ends_no_line():
    assert decode_lines(b"a,b\rc\r\nd\n") == [["a", "b\rc"], ["d"]]


def test_only_plain_numbers_count(spark):
    texts = ["12", "-3.5", "+.5", "1e3", "12d", "1f", "Infinity", "NaN", "", None, "n/a"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(to_number(F.col("t"))).collect()] == [12.0, -3.5, 0.5, 1000.0] + [None] * 7


def test_exporting_one_area_keeps_the_others(spark, tmp_path):
    path = str(tmp_path / "export")
    for area in ("north", "south"):
        supply.write_supply_json(spark.createDataFrame([(area, 1, "2024-01-01T00:00:00", "{}")], "utility string, index long, datetime string, record string"), path)
    assert {r["utility"] for r in supply.read_supply_json(spark, path).collect()} == {"north", "south"}

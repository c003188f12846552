"""Landed report files: newest fetches, decoding, workbook rows and quarantine.

``landed_files`` holds one row per fetch with the raw bytes. Bytes are decoded
on the executors inside ``mapInPandas`` (Python's ``cp932`` codec and a small
xlsx reader); everything else — picking the newest fetch, naming columns,
cleaning and typing — is DataFrame work. Only file metadata (path, fetch time,
id) is shuffled to choose the newest fetch; the content column moves through a
semi-join against that small result.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmix.functions.joins import small_dimension
from gridmix.functions.shipping import ship_with_tasks
from gridmix.sources import xlsx as _xlsx
from gridmix.sources.xlsx import first_sheet_rows

LINES_SCHEMA = (
    "file_id BIGINT, utility STRING, path STRING, layout STRING, line_no INT, last_line_no INT, "
    "cells ARRAY<STRING>, error STRING"
)
_LINE_COLUMNS = ["file_id", "utility", "path", "layout", "line_no", "last_line_no", "cells", "error"]

REPORT_ENCODING = "cp932"
UNSUPPORTED = "unsupported file type"
_LINE_END = re.compile(r"\r?\n")
# Output rows per Arrow batch when a file is split into lines.
_BATCH_ROWS = 20_000


def newest_fetch_ids(landed: DataFrame) -> tuple[DataFrame, bool]:
    """Ids of the current fetch of every path, and whether their number is small.

    The current fetch has the latest ``fetched_at``, then the highest ``file_id``.
    Only metadata is aggregated; the id list is broadcast when it passed the size
    check, which also bounds every per-file table derived from these files.
    """
    winners = (
        landed.select("path", F.struct("fetched_at", "file_id").alias("_k"))
        .groupBy("path")
        .agg(F.max("_k").alias("_k"))
        .select(F.col("_k.file_id").alias("file_id"))
    )
    checked = small_dimension(winners)
    return checked, checked is not winners


def split_cells(line: str) -> list[str]:
    """Cells of one physical CSV line: commas inside double quotes do not split,
    surrounding quotes are removed and a doubled quote stands for one quote."""
    cells = line.split(",")
    if '"' not in line:
        return cells
    joined, quoted = [], False
    for cell in cells:
        if quoted:
            joined[-1] += "," + cell
        else:
            joined.append(cell)
        quoted = joined[-1].startswith('"') and joined[-1].count('"') % 2 == 1
    return [c[1:-1].replace('""', '"') if len(c) > 1 and c[0] == c[-1] == '"' else c for c in joined]


def decode_lines(content: bytes) -> list[list[str]]:
    """Cells of every line of a cp932 CSV file; raises ``UnicodeDecodeError`` on bad bytes."""
    text = content.decode(REPORT_ENCODING)
    lines = _LINE_END.split(text)
    if lines and lines[-1] == "":
        lines.pop()
    return [split_cells(line) for line in lines]


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    out: list[tuple] = []
    for batch in batches:
        for fid, util, path, lay, content in zip(batch.file_id, batch.utility, batch.path, batch.layout,
                                                 batch.content):
            try:
                rows = decode_lines(bytes(content))
            except UnicodeDecodeError as exc:
                out.append((fid, util, path, lay, None, None, None, f"undecodable: {exc.reason} at byte {exc.start}"))
                continue
            last = len(rows)
            for i, cells in enumerate(rows, start=1):
                out.append((fid, util, path, lay, i, last, cells, None))
                if len(out) >= _BATCH_ROWS:
                    yield pd.DataFrame(out, columns=_LINE_COLUMNS)
                    out = []
    if out:
        yield pd.DataFrame(out, columns=_LINE_COLUMNS)


def _workbook_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    out: list[tuple] = []
    for batch in batches:
        for fid, util, path, lay, content in zip(batch.file_id, batch.utility, batch.path, batch.layout,
                                                 batch.content):
            try:
                rows = first_sheet_rows(bytes(content))
            except Exception as exc:  # any unreadable workbook is reported, not raised
                out.append((fid, util, path, lay, None, None, None, f"unreadable workbook: {type(exc).__name__}"))
                continue
            last = max((r for r, _ in rows), default=0)
            for row_no, cells in rows:
                out.append((fid, util, path, lay, row_no, last, cells, None))
                if len(out) >= _BATCH_ROWS:
                    yield pd.DataFrame(out, columns=_LINE_COLUMNS)
                    out = []
    if out:
        yield pd.DataFrame(out, columns=_LINE_COLUMNS)


def _source(files: DataFrame, suffix: str) -> DataFrame:
    layout = F.col("layout") if "layout" in files.columns else F.lit(None).cast("string")
    return files.filter(F.col("path").endswith(suffix)).select(
        "file_id", "utility", "path", layout.alias("layout"), "content"
    )


def csv_lines(files: DataFrame) -> DataFrame:
    """Decoded lines of CSV files, plus one ``error`` row per file that fails to decode.

    Rows: file_id, utility, path, layout (when ``files`` has one), line_no
    (1-based), last_line_no (of the file), cells, error (NULL on line rows).
    """
    return _source(files, ".csv").mapInPandas(_decode_batches, LINES_SCHEMA)


def workbook_rows(files: DataFrame) -> DataFrame:
    """First-sheet rows of xlsx files (``line_no`` is the sheet row number), plus error rows."""
    return _source(files, ".xlsx").mapInPandas(_workbook_batches, LINES_SCHEMA)


def unsupported_files(files: DataFrame) -> DataFrame:
    """One error row for each file that is neither CSV nor xlsx, in the shape of decoded lines."""
    layout = F.col("layout") if "layout" in files.columns else F.lit(None).cast("string")
    none = {"line_no": "int", "last_line_no": "int", "cells": "array<string>"}
    return files.filter(~F.col("path").endswith(".csv") & ~F.col("path").endswith(".xlsx")).select(
        "file_id", "utility", "path", layout.alias("layout"), *[F.lit(None).cast(t).alias(c) for c, t in none.items()],
        F.lit(UNSUPPORTED).alias("error"))


def decode_report_lines(landed: DataFrame, root: str) -> DataFrame:
    """Every line of every landed CSV fetch as cells.

    Files are decoded once, into ``lines`` below ``root``. Those that fail give no lines
    and are listed in ``rejects`` there, with the reason.
    """
    csv_lines(landed).write.parquet(f"{root}/lines")
    lines = landed.sparkSession.read.schema(LINES_SCHEMA).parquet(f"{root}/lines")
    lines.filter(F.col("error").isNotNull()).select("file_id", "utility", "path", "error").write.parquet(f"{root}/rejects")
    return lines.filter(F.col("error").isNull()).select("file_id", "path", "line_no", "cells")


def read_workbook_rows(landed: DataFrame) -> DataFrame:
    """Every present first-sheet row of every landed xlsx fetch, numbered by sheet row."""
    rows = workbook_rows(landed)
    return rows.filter(F.col("error").isNull()).select(
        "file_id", "path", F.col("line_no").alias("row_no"), "cells"
    )


def duplicate_file_fetches(landed: DataFrame) -> DataFrame:
    """Paths fetched more than once and whether their bytes changed."""
    agg = landed.groupBy("path").agg(
        F.first("utility").alias("utility"),
        F.count(F.lit(1)).alias("fetches"),
        F.count_distinct(F.sha2("content", 256)).alias("distinct_contents"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )
    return agg.filter(F.col("fetches") >= 2).withColumn("changed", F.col("distinct_contents") > 1)


DUPLICATE_FILE_FETCHES_SQL = """
SELECT path, any_value(utility) AS utility, count(*) AS fetches, count(DISTINCT content) AS distinct_contents,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched, count(DISTINCT content) > 1 AS changed
FROM landed_files GROUP BY path HAVING count(*) >= 2
"""


ship_with_tasks(sys.modules[__name__])
ship_with_tasks(_xlsx)

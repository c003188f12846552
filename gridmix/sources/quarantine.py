"""Current landed files that a load must reject, with the reason.

A file that cannot be decoded (CSV bytes that are not cp932, a workbook that
cannot be opened) is skipped so the other files still load. In areas whose
reports must hold integers, a file with a blank or non-integer reading fails the
whole area's load. Both are listed here, one row per file, ``undecodable``
winning when both apply. Files that are neither CSV nor xlsx are listed as an
``unsupported file type``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmix.sources.landed import UNSUPPORTED
from gridmix.sources.layouts import LAYOUTS, Layout, layout_lines, strict_violations


def quarantine_from_lines(lines: DataFrame, files_bounded: bool = True, layouts: tuple[Layout, ...] | None = None) -> DataFrame:
    """Rejected files from decoded, layout-tagged lines of the current fetches (``layouts`` names those among them)."""
    undecodable = lines.filter(F.col("error").isNotNull()).select(
        "file_id", "utility", "path", F.when(F.col("error") == UNSUPPORTED, UNSUPPORTED).otherwise("undecodable").alias("reason"), F.lit(0).alias("_rank")
    )
    out = undecodable
    for lay in layouts or LAYOUTS.values():
        if not lay.strict_integers:
            continue
        strict = lines.filter(F.col("layout") == lay.name)
        bad = strict_violations(strict, lay, files_bounded).select("file_id", "utility", "path").distinct()
        out = out.unionByName(bad.select("file_id", "utility", "path",
                                         F.lit("non_integer").alias("reason"), F.lit(1).alias("_rank")))
    first = out.groupBy("file_id").agg(F.min(F.struct("_rank", "utility", "path", "reason")).alias("_w"))
    return first.select("file_id", "_w.utility", "_w.path", "_w.reason")


def quarantine_bad_files(landed: DataFrame, grid_areas: DataFrame) -> DataFrame:
    """Current landed files a load must reject, with the reason."""
    lines, bounded = layout_lines(landed, grid_areas)
    return quarantine_from_lines(lines, bounded)

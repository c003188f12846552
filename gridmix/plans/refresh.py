"""Load jobs: merge newly loaded hours into the history, or replace areas' histories.

Both jobs parse the current fetch of every landed report once (decoded lines
are checkpointed), so the quarantine list, the snapshot and the store write all
read the same parsed rows. Writes are idempotent: a rerun after a stop with the
same inputs leaves the same files.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.functions.timecols import instant_literal
from gridmix.plans import store
from gridmix.sources.layouts import LAYOUTS, area_report_lines, layout_lines, load_area_reports, load_layout
from gridmix.sources.quarantine import quarantine_from_lines


def loaded_rows(landed: DataFrame, grid_areas: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects): every layout's loaded rows and the files rejected on the way."""
    lines, bounded = layout_lines(landed, grid_areas)
    rows = None
    for lay in LAYOUTS.values():
        part = load_layout(lines.filter(F.col("layout") == lay.name), lay, bounded)
        rows = part if rows is None else rows.unionByName(part)
    return rows, quarantine_from_lines(lines, bounded)


def load_reports(landed: DataFrame, grid_areas: DataFrame, layout: str) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) of the areas that use one layout.

    A file that can't be read is skipped, a reading that must be an integer and isn't fails
    its area. ``rejects`` lists these files: ``file_id, utility, path, reason``.
    """
    lay = LAYOUTS[layout]
    lines, bounded = area_report_lines(landed, grid_areas, lay)
    return load_layout(lines, lay, bounded), quarantine_from_lines(lines, bounded, (lay,))


class NothingLoaded(RuntimeError):
    """An area's reports gave no rows, because it has none or its load failed."""


def stored_rows(loaded: DataFrame, loaded_at: _dt.datetime | str) -> DataFrame:
    """Loaded rows as the stored history holds them: with their report path and load time."""
    return loaded.select(
        *[c for c in store.SUPPLY_COLUMNS if c not in ("source_file", "loaded_at")],
        F.col("path").alias("source_file"), instant_literal(loaded_at).alias("loaded_at"),
    )


def refresh_area_history(landed: DataFrame, grid_areas: DataFrame, area: str, store_root: str, snapshot_root: str,
                         stamp: _dt.datetime) -> DataFrame:
    """Load one area's reports, snapshot them and replace its stored history; returns its new history.

    Reads only the area's files and writes only its partitions, so areas can be refreshed in
    any order. Raises :class:`NothingLoaded` before anything is written if no rows load.
    """
    own = grid_areas.where(F.col("utility") == area)
    layout = own.select("layout").first()[0]
    rows = load_area_reports(landed.where(F.col("utility") == area), own, layout).checkpoint(eager=True)
    files = store.files_for(rows.count())
    if not files:
        raise NothingLoaded(area)
    store.write_snapshot(rows, snapshot_root, stamp.date(), files)
    fresh = stored_rows(rows, stamp)
    store.replace_generation(fresh, store_root, files)
    return fresh


def merge_loaded(supply: DataFrame, loaded: DataFrame, run_time: _dt.datetime | str) -> DataFrame:
    """Stored rows of hours without loaded rows, plus every loaded row stamped with ``run_time``.

    An (area, hour) with loaded rows keeps only those; stored hours outside the
    loaded range survive. Applying it again to its own output with the same
    ``run_time`` gives the same rows.
    """
    keys = loaded.select("utility", "datetime").distinct()
    kept = supply.join(keys, ["utility", "datetime"], "left_anti")
    fresh = stored_rows(loaded, run_time)
    return kept.select(*store.SUPPLY_COLUMNS).unionByName(fresh.select(*store.SUPPLY_COLUMNS))


def merge_into_store(spark: SparkSession, store_root: str, loaded: DataFrame,
                     run_time: _dt.datetime | str) -> DataFrame:
    """Upserts loaded rows into the stored history at ``store_root`` and returns the new history.

    Only the partitions of areas that received loaded rows are rewritten (dynamic
    partition overwrite); other areas' files stay as they are. The merged rows
    are checkpointed first, which cuts their lineage from the files being
    replaced.
    """
    areas = loaded.select("utility").distinct()
    merged = merge_loaded(store.read_store(spark, store_root), loaded, run_time)
    changed = merged.join(areas, "utility", "left_semi").checkpoint(eager=True)
    store.replace_generation(changed, store_root)
    return store.read_store(spark, store_root)


@dataclass
class LoadResult:
    """What a history refresh did: the per-area summary and the rejected files."""

    summary: DataFrame
    rejects: DataFrame


def load_summary(loaded: DataFrame) -> DataFrame:
    """Rows, first and last hour of each area's loaded rows."""
    return loaded.groupBy("utility").agg(
        F.count(F.lit(1)).alias("rows"), F.min("datetime").alias("first_hour"), F.max("datetime").alias("last_hour")
    )


def refresh_supply_history(landed: DataFrame, grid_areas: DataFrame, store_root: str, snapshot_root: str,
                           rejects_root: str, run_date: _dt.date | str) -> LoadResult:
    """Parse current reports, snapshot them, and replace each loaded area's stored history.

    Areas without loaded rows (failed or without files) keep their history.
    Loaded rows are stamped ``loaded_at`` = midnight UTC of ``run_date`` and
    ``source_file`` = their report path, so a rerun writes identical files.
    """
    spark = landed.sparkSession
    day = _dt.date.fromisoformat(run_date) if isinstance(run_date, str) else run_date
    stamp = _dt.datetime.combine(day, _dt.time(), tzinfo=_dt.timezone.utc)
    rows, rejects = loaded_rows(landed, grid_areas)
    rows = rows.checkpoint(eager=True)
    rejects.write.mode("overwrite").parquet(rejects_root)
    store.write_snapshot(rows, snapshot_root, day)
    store.replace_generation(stored_rows(rows, stamp), store_root)
    return LoadResult(load_summary(rows), spark.read.parquet(rejects_root))

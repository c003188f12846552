"""CSV snapshots of every past load, their summary, and restoring the history from them.

A report counts from the day it was fetched until its path is fetched again. So one pass
over all fetches gives the rows that a load of any day would have found: each fetch is
decoded once and its rows go to every day on which it was current.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmix.functions.joins import small_dimension
from gridmix.plans import store
from gridmix.session import checkpoint_root
from gridmix.sources.layouts import LAYOUTS, layout_lines, load_layout, strict_violations

_MICROS_PER_DAY = 86_400_000_000


def current_fetches(landed: DataFrame) -> DataFrame:
    """``file_id, run_date``: the days on which each fetch is the newest of its path.

    Days are UTC dates on which any file was fetched. Of several fetches of a path on one
    day the latest counts, then the one with the highest ``file_id``.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("fetched_at") / _MICROS_PER_DAY).cast("int"))
    fetches = landed.select("path", "fetched_at", "file_id", day.alias("day"))
    run_dates = fetches.select(F.col("day").alias("run_date")).distinct()
    last = F.lit(run_dates.agg(F.max("run_date")).first()[0]).cast("date")
    newest = fetches.groupBy("path", "day").agg(F.max(F.struct("fetched_at", "file_id")).alias("newest"))
    replaced = F.lead("day").over(Window.partitionBy("path").orderBy("day"))
    spans = newest.select("newest.file_id", "day", F.coalesce(F.date_sub(replaced, 1), last).alias("until"))
    return spans.select("file_id", F.explode(F.sequence("day", "until")).alias("run_date")).join(run_dates, "run_date")


def write_snapshot_history(landed: DataFrame, grid_areas: DataFrame, snapshot_root: str) -> None:
    """Write the CSV snapshot of each area for every day on which files were fetched.

    A snapshot holds what a load of that day would have given. An area without rows, or whose strict
    reports then held a bad cell, has none for the day. Writing again replaces the same snapshots.
    """
    checkpoint_root(landed.sparkSession)
    current = current_fetches(landed).checkpoint(eager=True)
    ids = current.select("file_id").distinct()
    checked = small_dimension(ids)
    lines, bounded = layout_lines(landed, grid_areas, (checked, checked is not ids))
    days = small_dimension(current)
    rows = None
    for layout in LAYOUTS.values():
        own = lines.filter(F.col("layout") == layout.name)
        # Whether a strict load fails depends on the day, so it is decided below, not per file.
        part = load_layout(own, replace(layout, strict_integers=False), bounded, keep_file_id=True).join(days, "file_id")
        if layout.strict_integers:
            bad = strict_violations(own, layout, bounded).select("utility", "file_id").distinct()
            part = part.join(bad.join(days, "file_id").select("utility", "run_date").distinct(), ["utility", "run_date"], "left_anti")
        rows = part if rows is None else rows.unionByName(part)
    store.write_snapshots(rows.drop("file_id"), snapshot_root)


def load_summary_history(spark: SparkSession, snapshot_root: str) -> DataFrame:
    """Rows, first and last hour of every stored snapshot: one row per area and run date."""
    return store.read_snapshot(spark, snapshot_root).groupBy("utility", "run_date").agg(
        F.count("*").alias("rows"), F.min("datetime").alias("first_hour"), F.max("datetime").alias("last_hour"))


def restore_history(spark: SparkSession, store_root: str, snapshot_root: str, restore_date: _dt.date | str) -> DataFrame:
    """Put every area's history back to its newest snapshot of ``restore_date`` or earlier.

    Areas without such a snapshot keep their stored rows, and later snapshots stay. Returns the
    whole history with ``restored_from``, the snapshot's date (NULL for areas left alone).
    Restoring again gives the same rows.
    """
    day = _dt.date.fromisoformat(restore_date) if isinstance(restore_date, str) else restore_date
    chosen = store.list_snapshots(spark, snapshot_root).filter(F.col("run_date") <= F.lit(day)).groupBy("utility").agg(
        F.max("run_date").alias("run_date")).checkpoint(eager=True)
    rows = store.read_snapshot(spark, snapshot_root).join(F.broadcast(chosen), ["utility", "run_date"])
    midnight = F.timestamp_micros(F.unix_date("run_date").cast("long") * _MICROS_PER_DAY)
    store.replace_generation(rows.withColumnRenamed("path", "source_file").withColumn("loaded_at", midnight), store_root)
    return store.read_store(spark, store_root).join(
        F.broadcast(chosen.withColumnRenamed("run_date", "restored_from")), "utility", "left")

"""Operators over the stored supply history: versions, gaps, quality and export.

Stored history is not unique per hour: exact repeats, overlapping files and late
corrections all add rows. These operators resolve, profile and number the rows.
Sequence-style work (gaps, interpolation) runs on one row per area and hour and
finds each hour's successor in two levels (within four-week buckets, then across
a small list of bucket summaries); numbering all rows uses a range-partitioned
sort and per-partition offsets. So no area's rows have to meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmix.functions.timecols import MICROS_PER_HOUR, add_hours, instant_micros, ntz_micros
from gridmix.operators.intensity import INTENSITY_ROWS_SQL, intensity_rows
from gridmix.schemas import READINGS, SUPPLY_VALUES
from gridmix.session import checkpoint_root

CURRENT_COLUMNS = ["utility", "datetime"] + SUPPLY_VALUES + ["loaded_at", "versions", "sources"]


def current_supply(supply: DataFrame) -> DataFrame:
    """One current row per area and hour: the latest load wins.

    Candidates are the hour's rows with the largest ``loaded_at``; each value is
    the mean of the candidates' non-NULL values. ``versions`` counts all stored
    rows of the hour and ``sources`` their distinct source files.

    Two aggregations, both combining partial results map-side: first per
    (area, hour, load time) — so any number of identical copies collapses before
    the shuffle — then per (area, hour), where ``max_by`` picks the latest
    version's sums. No task ever holds an hour's raw copies.
    """
    versions = supply.groupBy("utility", "datetime", "loaded_at").agg(
        F.count(F.lit(1)).alias("_n"),
        F.collect_set("source_file").alias("_files"),
        *[F.sum(c).alias(f"_s_{c}") for c in SUPPLY_VALUES],
        *[F.count(c).alias(f"_c_{c}") for c in SUPPLY_VALUES],
    )
    sums = F.struct(*[F.col(f"_s_{c}") for c in SUPPLY_VALUES], *[F.col(f"_c_{c}") for c in SUPPLY_VALUES])
    hours = versions.groupBy("utility", "datetime").agg(
        F.max_by(sums, "loaded_at").alias("_latest"),
        F.max("loaded_at").alias("loaded_at"),
        F.sum("_n").alias("versions"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_files")))).cast("long").alias("sources"),
    )
    latest = F.col("_latest")
    return hours.select(
        "utility", "datetime",
        *[F.try_divide(latest[f"_s_{c}"], latest[f"_c_{c}"].cast("double")).alias(c) for c in SUPPLY_VALUES],
        "loaded_at", "versions", "sources",
    )


def intensity_revisions(supply: DataFrame, grid_areas: DataFrame) -> DataFrame:
    """Every carbon intensity an hour has had, and from when to when it was the current one.

    Each load of an hour replaces the load before, repeated rows averaged. A load that leaves total
    generation and intensity as they were (to a relative 1e-9) is no revision. ``valid_to`` is NULL for
    the current one, so the values known at a moment are those with ``valid_from <= t`` and a later or no ``valid_to``.
    """
    loads = supply.groupBy("utility", "datetime", "loaded_at").agg(*[F.avg(c).alias(c) for c in SUPPLY_VALUES])
    hour = Window.partitionBy("utility", "datetime").orderBy("loaded_at")
    values = ["total_generation", "carbon_intensity"]
    states = intensity_rows(loads, grid_areas).select("utility", "datetime", "loaded_at", *values,
                                                      F.lag("loaded_at").over(hour).isNull().alias("changed"),
                                                      *[F.lag(c).over(hour).alias(f"old_{c}") for c in values])
    changed = F.col("changed")
    for c in values:
        new, old = F.col(c), F.col(f"old_{c}")
        apart = F.abs(new - old) > 1e-9 * F.greatest(F.abs(new), F.abs(old))
        changed = changed | F.coalesce(apart, new.isNull() != old.isNull())
    return states.filter(changed).select("utility", "datetime", F.row_number().over(hour).alias("revision"), F.col("loaded_at").alias("valid_from"),
                                         F.lead("loaded_at").over(hour).alias("valid_to"), *values)


def hourly_means(supply: DataFrame, grid_areas: DataFrame) -> DataFrame:
    """y per area and hour: the mean of the hour's non-NULL intensities (hours without one dropped)."""
    rows = intensity_rows(supply, grid_areas)
    return (
        rows.groupBy("utility", "datetime")
        .agg(F.avg("carbon_intensity").alias("carbon_intensity"))
        .filter(F.col("carbon_intensity").isNotNull())
    )


BUCKET_HOURS = 24 * 28


def next_present(hours: DataFrame, value: str | None = None, bucket_hours: int = BUCKET_HOURS) -> DataFrame:
    """Each (utility, datetime) row with its area's next present hour ``_next`` (and ``_b``, its value).

    ``hours`` holds one row per (utility, datetime). Two levels, so no window
    holds more than one bucket of hours: ``lead`` within (area, four-week
    bucket), and for a bucket's last hour the first hour of the area's next
    non-empty bucket, taken from a per-area list of bucket summaries.
    """
    b = F.floor(ntz_micros(F.col("datetime")) / F.lit(MICROS_PER_HOUR * bucket_hours)).cast("long")
    x = hours.withColumn("_bk", b)
    w = Window.partitionBy("utility", "_bk").orderBy("datetime")
    x = x.withColumn("_next", F.lead("datetime").over(w))
    firsts = [F.min("datetime").alias("_fdt")]
    if value is not None:
        x = x.withColumn("_b", F.lead(value).over(w))
        firsts.append(F.min_by(value, "datetime").alias("_fv"))
    summary = x.groupBy("utility", "_bk").agg(*firsts)
    wb = Window.partitionBy("utility").orderBy("_bk")
    following = summary.select(
        "utility", "_bk", F.lead("_fdt").over(wb).alias("_ndt"),
        *([F.lead("_fv").over(wb).alias("_nv")] if value is not None else []),
    )
    joined = x.join(following, ["utility", "_bk"]).withColumn("_last", F.col("_next").isNull())
    out = joined.withColumn("_next", F.when(F.col("_last"), F.col("_ndt")).otherwise(F.col("_next")))
    if value is not None:
        out = out.withColumn("_b", F.when(F.col("_last"), F.col("_nv")).otherwise(F.col("_b"))).drop("_nv")
    return out.drop("_ndt", "_bk", "_last")


def hourly_gap_report(supply: DataFrame) -> DataFrame:
    """Runs of missing hours between each area's first and last stored hour."""
    present = supply.select("utility", "datetime").distinct()
    nxt = next_present(present)
    step = (ntz_micros(F.col("_next")) - ntz_micros(F.col("datetime"))) / F.lit(MICROS_PER_HOUR)
    gaps = nxt.filter(F.col("_next").isNotNull()).withColumn("_step", step).filter(F.col("_step") > 1)
    return gaps.select(
        "utility",
        add_hours(F.col("datetime"), 1).alias("gap_start"),
        add_hours(F.col("_next"), -1).alias("gap_end"),
        (F.col("_step") - 1).cast("long").alias("hours"),
    )


def fill_gaps(series: DataFrame, value: str, flag: str | None = None) -> DataFrame:
    """Gap-free hourly series: missing hours between an area's first and last get
    the linear interpolation ``a + (b - a) * k / span`` of their neighbours.

    ``series`` has one row per (utility, datetime); the next present hour comes
    from :func:`next_present` (bounded windows), and only the gaps are expanded
    (``sequence``), so the work is proportional to the output. ``flag`` names an
    optional boolean column marking filled hours.
    """
    nxt = next_present(series.select("utility", "datetime", value), value).withColumnRenamed(value, "_a")
    span = (ntz_micros(F.col("_next")) - ntz_micros(F.col("datetime"))) / F.lit(MICROS_PER_HOUR)
    gaps = nxt.filter(F.col("_next").isNotNull()).withColumn("_span", span).filter(F.col("_span") > 1)
    extra = [F.lit(True).alias(flag)] if flag else []
    filled = gaps.select(
        "utility", "datetime", "_a", "_b", "_span",
        F.explode(F.sequence(F.lit(1), (F.col("_span") - 1).cast("int"))).alias("_k"),
    ).select(
        "utility",
        add_hours(F.col("datetime"), F.col("_k")).alias("datetime"),
        (F.col("_a") + (F.col("_b") - F.col("_a")) * F.col("_k") / F.col("_span")).alias(value),
        *extra,
    )
    present = series.select("utility", "datetime", value, *([F.lit(False).alias(flag)] if flag else []))
    return present.unionByName(filled)


def complete_hourly_series(supply: DataFrame, grid_areas: DataFrame) -> DataFrame:
    """Gap-free hourly intensity per area: repeats averaged, gaps linearly interpolated."""
    return fill_gaps(hourly_means(supply, grid_areas), "carbon_intensity", flag="filled")


def supply_quality_report(supply: DataFrame) -> DataFrame:
    """Per-area profile of rows, hours, repeats, missing and zero readings.

    Three aggregation levels, each combining partial results map-side: whole
    distinct rows (with their copy count), then hours, then areas.
    """
    cols = supply.columns
    copies = supply.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    nulls = sum(F.col(c).isNull().cast("long") for c in READINGS)
    all_zero = F.lit(True)
    for c in READINGS:
        all_zero = all_zero & F.coalesce(F.col(c) == 0, F.lit(False))
    per_hour = copies.groupBy("utility", "datetime").agg(
        F.sum("_c").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(nulls * F.col("_c")).alias("_nulls"),
        F.sum(F.when(all_zero, F.col("_c")).otherwise(0)).alias("_zero"),
        F.sum(F.when(F.col("pumped_storage") < 0, F.col("_c")).otherwise(0)).alias("_neg"),
    )
    return per_hour.groupBy("utility").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("hours"),
        F.count(F.when(F.col("_rows") > 1, True)).alias("repeated_hours"),
        (F.sum("_rows") - F.sum("_distinct")).cast("long").alias("exact_repeats"),
        F.sum("_nulls").cast("long").alias("null_cells"),
        F.sum("_zero").cast("long").alias("zero_rows"),
        F.sum("_neg").cast("long").alias("negative_storage_rows"),
        F.min("datetime").alias("first_hour"),
        F.max("datetime").alias("last_hour"),
    )


def late_correction_report(supply: DataFrame) -> DataFrame:
    """Rows re-reported after an hour's first load, and how late, per area and month.

    Copies collapse first (count per area, hour and load time, map-side), then
    each hour's few versions are compared with its first load.
    """
    versions = supply.groupBy("utility", "datetime", "loaded_at").agg(F.count(F.lit(1)).alias("_n"))
    per_hour = versions.groupBy("utility", "datetime").agg(
        F.min("loaded_at").alias("_first"),
        F.collect_list(F.struct("loaded_at", "_n")).alias("_v"),
    )
    late = F.filter("_v", lambda v: v["loaded_at"] > F.col("_first"))
    hours = per_hour.select(
        "utility", "datetime",
        F.aggregate(late, F.lit(0).cast("long"), lambda acc, v: acc + v["_n"]).alias("_late"),
        ((instant_micros(F.array_max(late)["loaded_at"]) - instant_micros(F.col("_first")))
         / F.lit(MICROS_PER_HOUR)).alias("_delay"),
    ).filter(F.col("_late") > 0)
    return hours.groupBy(
        "utility", F.year("datetime").alias("year"), F.month("datetime").alias("month")
    ).agg(
        F.sum("_late").cast("long").alias("late_rows"),
        F.count(F.lit(1)).alias("corrected_hours"),
        F.max("_delay").alias("max_delay_hours"),
    )


def number_rows(df: DataFrame, group: str, order: list[str], name: str = "index") -> DataFrame:
    """Numbers each group's rows 0..n-1 in ``order`` without collecting a group in one task.

    The rows are range-partitioned on (group, order, tiebreak) so even one huge
    group spreads over many partitions; each row's position inside its partition
    comes from ``monotonically_increasing_id`` and a small per-(partition, group)
    summary supplies the running offsets. Range bounds are sampled anew each
    time a plan runs, so the tagged rows are checkpointed (to the shared
    checkpoint folder): both passes then read the same partitions, also after
    an executor is lost.
    """
    tiebreak = F.xxhash64(*[F.col(c) for c in df.columns])
    keyed = df.withColumn("_tb", tiebreak)
    # The partition count follows spark.sql.shuffle.partitions (sized for the data by
    # whoever runs the job); the offsets are computed from whatever partitions result.
    ranged = keyed.repartitionByRange(group, *order, "_tb").sortWithinPartitions(group, *order, "_tb")
    checkpoint_root(df.sparkSession)
    tagged = (
        ranged.withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    summary = tagged.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_start"))
    w = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    # At most one row per (partition, group): bounded by partitions plus groups.
    out = tagged.join(F.broadcast(offsets.select("_pid", group, "_off", "_start")), ["_pid", group])
    return out.withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_start")).cast("long")).drop(
        "_tb", "_pid", "_mid", "_off", "_start"
    )


def export_records(supply: DataFrame) -> DataFrame:
    """Each stored row as a JSON record, numbered per area in time order.

    ``record`` holds the ISO datetime and the twelve readings and total, with
    NULL written as ``null``.
    """
    iso = F.date_format("datetime", "yyyy-MM-dd'T'HH:mm:ss")
    rows = supply.select("utility", "datetime", *SUPPLY_VALUES)
    numbered = number_rows(rows, "utility", ["datetime"])
    return numbered.select(
        "utility",
        "index",
        iso.alias("datetime_text"),
        F.to_json(
            F.struct(iso.alias("datetime"), *[F.col(c) for c in SUPPLY_VALUES]), {"ignoreNullFields": "false"}
        ).alias("record"),
    ).withColumnRenamed("datetime_text", "datetime")


def write_supply_json(records: DataFrame, path: str) -> None:
    """Writes export records as JSON lines, one folder per area; other areas' folders stay."""
    records.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("utility").json(path)


def read_supply_json(spark, path: str) -> DataFrame:
    """Reads an export written by :func:`write_supply_json`."""
    df = spark.read.schema("index BIGINT, datetime STRING, record STRING, utility STRING").json(path)
    return df.select("utility", "index", "datetime", "record")


def distinct_hours_approx(supply: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and approximate distinct hours (HyperLogLog++) per area."""
    return supply.groupBy("utility").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("datetime", rsd).cast("long").alias("approx_hours"),
    )


def landed_vs_stored_hours(loaded: DataFrame, supply: DataFrame) -> DataFrame:
    """Per area, loaded report hours that are new to the stored history or overlap it."""
    loaded_hours = loaded.select("utility", "datetime").distinct()
    stored_hours = supply.select("utility", "datetime").distinct().withColumn("_stored", F.lit(True))
    flagged = loaded_hours.join(stored_hours, ["utility", "datetime"], "left")
    new = F.col("_stored").isNull()
    return flagged.groupBy("utility").agg(
        F.count(F.lit(1)).alias("loaded_hours"),
        F.count(F.when(~new, True)).alias("overlap_hours"),
        F.count(F.when(new, True)).alias("new_hours"),
        F.min(F.when(new, F.col("datetime"))).alias("first_new_hour"),
        F.max(F.when(new, F.col("datetime"))).alias("last_new_hour"),
    )


# ---- DuckDB statements ------------------------------------------------------

CURRENT_SUPPLY_SQL = """
WITH m AS (SELECT utility, datetime, max(loaded_at) AS latest, count(*) AS versions,
                  count(DISTINCT source_file) AS sources
           FROM supply_hourly GROUP BY ALL)
SELECT s.utility, s.datetime, {means}, m.latest AS loaded_at, m.versions, m.sources
FROM supply_hourly s JOIN m ON s.utility = m.utility AND s.datetime = m.datetime
WHERE s.loaded_at = m.latest
GROUP BY s.utility, s.datetime, m.latest, m.versions, m.sources
""".format(means=", ".join(f"avg(s.{c}) AS {c}" for c in SUPPLY_VALUES))

# At each load of an hour, the intensity of the rows loaded last; kept where it differs from the load before.
INTENSITY_REVISIONS_SQL = """
WITH loads AS (SELECT utility, datetime, loaded_at, {means} FROM supply_hourly GROUP BY ALL),
states AS (SELECT *, row_number() OVER h AS load_no, lag(total_generation) OVER h AS old_total, lag(carbon_intensity) OVER h AS old_intensity
           FROM ({intensity}) i WINDOW h AS (PARTITION BY utility, datetime ORDER BY loaded_at)),
kept AS (SELECT * FROM states WHERE load_no = 1 OR (total_generation IS NULL) <> (old_total IS NULL)
           OR (carbon_intensity IS NULL) <> (old_intensity IS NULL)
           OR abs(total_generation - old_total) > 1e-9 * greatest(abs(total_generation), abs(old_total))
           OR abs(carbon_intensity - old_intensity) > 1e-9 * greatest(abs(carbon_intensity), abs(old_intensity)))
SELECT utility, datetime, CAST(row_number() OVER h AS INT) AS revision, loaded_at AS valid_from, lead(loaded_at) OVER h AS valid_to,
       total_generation, carbon_intensity
FROM kept WINDOW h AS (PARTITION BY utility, datetime ORDER BY loaded_at)
""".format(means=", ".join(f"avg({c}) AS {c}" for c in SUPPLY_VALUES),
           intensity=INTENSITY_ROWS_SQL.replace("FROM supply_hourly s", "FROM loads s"))

HOURLY_GAP_REPORT_SQL = """
WITH p AS (SELECT DISTINCT utility, datetime FROM supply_hourly),
n AS (SELECT utility, datetime, lead(datetime) OVER (PARTITION BY utility ORDER BY datetime) AS nx FROM p)
SELECT utility, datetime + INTERVAL 1 HOUR AS gap_start, nx - INTERVAL 1 HOUR AS gap_end,
       CAST(date_diff('hour', datetime, nx) - 1 AS BIGINT) AS hours
FROM n WHERE nx IS NOT NULL AND date_diff('hour', datetime, nx) > 1
"""

COMPLETE_HOURLY_SERIES_SQL = f"""
WITH y AS (SELECT utility, datetime, avg(carbon_intensity) AS v FROM ({INTENSITY_ROWS_SQL}) hi
           GROUP BY ALL HAVING avg(carbon_intensity) IS NOT NULL),
b AS (SELECT utility, min(datetime) AS lo, max(datetime) AS hi FROM y GROUP BY utility),
g AS (SELECT utility, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS datetime FROM b),
j AS (SELECT g.utility, g.datetime, y.v,
             (SELECT max(y2.datetime) FROM y y2 WHERE y2.utility = g.utility AND y2.datetime <= g.datetime) AS ta,
             (SELECT min(y3.datetime) FROM y y3 WHERE y3.utility = g.utility AND y3.datetime >= g.datetime) AS tb
      FROM g LEFT JOIN y ON g.utility = y.utility AND g.datetime = y.datetime)
SELECT j.utility, j.datetime,
       CASE WHEN j.v IS NOT NULL THEN j.v
            ELSE ya.v + (yb.v - ya.v) * date_diff('hour', j.ta, j.datetime) / date_diff('hour', j.ta, j.tb) END
         AS carbon_intensity,
       j.v IS NULL AS filled
FROM j LEFT JOIN y ya ON ya.utility = j.utility AND ya.datetime = j.ta
       LEFT JOIN y yb ON yb.utility = j.utility AND yb.datetime = j.tb
"""

SUPPLY_QUALITY_REPORT_SQL = """
WITH d AS (SELECT utility, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM supply_hourly) x GROUP BY utility),
h AS (SELECT utility, count(*) AS hours, count(*) FILTER (WHERE n > 1) AS repeated_hours
      FROM (SELECT utility, datetime, count(*) AS n FROM supply_hourly GROUP BY ALL) y GROUP BY utility)
SELECT s.utility, count(*) AS rows, any_value(h.hours) AS hours, any_value(h.repeated_hours) AS repeated_hours,
       count(*) - any_value(d.distinct_rows) AS exact_repeats,
       sum({nulls})::BIGINT AS null_cells,
       count(*) FILTER (WHERE {zeros}) AS zero_rows,
       count(*) FILTER (WHERE pumped_storage < 0) AS negative_storage_rows,
       min(datetime) AS first_hour, max(datetime) AS last_hour
FROM supply_hourly s JOIN d USING (utility) JOIN h USING (utility)
GROUP BY s.utility
""".format(
    nulls=" + ".join(f"({c} IS NULL)::INT" for c in READINGS),
    zeros=" AND ".join(f"coalesce({c} = 0, false)" for c in READINGS),
)

LATE_CORRECTION_REPORT_SQL = """
WITH f AS (SELECT utility, datetime, loaded_at, min(loaded_at) OVER (PARTITION BY utility, datetime) AS first_load
           FROM supply_hourly)
SELECT utility, CAST(year(datetime) AS INTEGER) AS year, CAST(month(datetime) AS INTEGER) AS month,
       count(*) AS late_rows, count(DISTINCT datetime) AS corrected_hours,
       max(epoch_us(loaded_at) - epoch_us(first_load)) / 3600000000.0 AS max_delay_hours
FROM f WHERE loaded_at > first_load GROUP BY ALL
"""

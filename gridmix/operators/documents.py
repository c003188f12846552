"""Shaping profiles and ranges into per-area documents.

A document is one row per area holding ordered records, lists grouped by a
calendar key, or integer-keyed maps nested one level per key. Documents are built
bottom-up: each level is a ``groupBy`` over the previous one, so the innermost
lists are formed in parallel per (area, keys) group and only bounded summaries
(at most 24 hours x the calendar keys of one area) meet in a final group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmix.functions.timecols import render_timestamp
from gridmix.operators.intensity import INTENSITY_ROWS_SQL, between_days, day_range, hourly_intensity
from gridmix.operators.profiles import BREAKDOWNS, profile


def _records(value: str, value_name: str) -> Column:
    """Hourly records of a group, ascending by hour."""
    return F.sort_array(F.collect_list(F.struct(F.col("hour"), F.col(value).alias(value_name))))


def _by_key(entries: Column) -> Column:
    """Sort an array of (k, v) structs by k; works for map values, which have no ordering."""
    return F.array_sort(
        entries,
        lambda a, b: F.when(a["k"] < b["k"], F.lit(-1)).when(a["k"] > b["k"], F.lit(1)).otherwise(F.lit(0)),
    )


def hour_document(prof: DataFrame) -> DataFrame:
    """``carbon_intensity_average: {breakdown: 'hour', data: [records]}`` per area."""
    return prof.groupBy("utility").agg(
        F.struct(F.lit("hour").alias("breakdown"), _records("carbon_intensity", "carbon_intensity").alias("data"))
        .alias("carbon_intensity_average")
    )


def grouped_document(prof: DataFrame, key: str) -> DataFrame:
    """``carbon_intensity_average: {breakdown: key, data: [{key, data: [records]}]}`` per area."""
    inner = prof.groupBy("utility", key).agg(_records("carbon_intensity", "carbon_intensity").alias("data"))
    return inner.groupBy("utility").agg(
        F.struct(
            F.lit(key).alias("breakdown"),
            F.sort_array(F.collect_list(F.struct(F.col(key), F.col("data")))).alias("data"),
        ).alias("carbon_intensity_average")
    )


def nested_map_document(prof: DataFrame, keys: list[str], name: str, value: str = "carbon_intensity",
                        per: tuple[str, ...] = ("utility",)) -> DataFrame:
    """``name: {k1: {k2: ... [records]}}`` per area (or other columns ``per``), one map level per key."""
    cur = prof.groupBy(*per, *keys).agg(_records(value, value).alias("v"))
    for depth in range(len(keys) - 1, -1, -1):
        outer = keys[:depth]
        entries = F.collect_list(F.struct(F.col(keys[depth]).alias("k"), F.col("v").alias("v")))
        cur = cur.groupBy(*per, *outer).agg(F.map_from_entries(_by_key(entries)).alias("v"))
    return cur.select(*per, F.col("v").alias(name))


def average_document(intensity: DataFrame, breakdown: str) -> DataFrame:
    """The served document of an average-day breakdown."""
    return profile_document(profile(intensity, breakdown), breakdown)


def profile_document(prof: DataFrame, breakdown: str) -> DataFrame:
    """The served document of a computed profile (one row per area, calendar keys and hour)."""
    if breakdown == "hour":
        return hour_document(prof)
    if breakdown in ("year", "month"):
        return grouped_document(prof, breakdown)
    names = {
        "month_and_weekday": "carbon_intensity_by_month_and_weekday",
        "month_and_year": "carbon_intensity_by_month_and_year",
        "year_month_and_weekday": "carbon_intensity_by_year_month_and_weekday",
    }
    return nested_map_document(prof, BREAKDOWNS[breakdown], names[breakdown])


def _historic_records(recs: str) -> Column:
    """Records of (datetime, carbon_intensity) with their times as text."""
    return F.transform(recs, lambda r: F.struct(render_timestamp(r["datetime"]).alias("timestamp"),
                                                r["carbon_intensity"].alias("carbon_intensity"))).alias("historic")


def _historic_days(supply: DataFrame, grid_areas: DataFrame) -> DataFrame:
    """``recs``, the records of each area and day by time, then intensity (NULL first)."""
    return hourly_intensity(supply, grid_areas).groupBy("utility", F.to_date("datetime").alias("date")).agg(
        F.sort_array(F.collect_list(F.struct("datetime", "carbon_intensity"))).alias("recs"))


def historic_day_documents(supply: DataFrame, grid_areas: DataFrame) -> DataFrame:
    """The historic document of every stored day of each area."""
    return _historic_days(supply, grid_areas).select("utility", "date", _historic_records("recs"))


def historic_document(supply: DataFrame, grid_areas: DataFrame,
                      start_date: str | None = None, end_date: str | None = None) -> DataFrame:
    """Hourly intensity of a date range as one ordered record list per area.

    Records are sorted by time, then intensity (NULL first), first within each
    (area, day) group and then concatenated day by day, so the sort work is spread
    over days. Timestamps render as wall-clock digits with a ``+00:00`` suffix.
    """
    days = _historic_days(between_days(supply, "datetime", start_date, end_date), grid_areas)
    per_area = days.groupBy("utility").agg(
        F.flatten(F.sort_array(F.collect_list(F.struct("date", "recs"))).getField("recs")).alias("recs")
    )
    return per_area.select("utility", _historic_records("recs"))


def prediction_documents(prediction: DataFrame) -> DataFrame:
    """The predicted average day of each area and year as month -> weekday -> records."""
    doc = nested_map_document(
        prediction, ["month", "dayofweek"], "carbon_intensity_by_month_and_weekday",
        value="predicted_carbon_intensity", per=("utility", "year"),
    )
    return doc.withColumnRenamed("year", "prediction_year")


# ---- DuckDB statements of the same documents --------------------------------

_CAL = {
    "year": "CAST(year(datetime) AS INTEGER)",
    "month": "CAST(month(datetime) AS INTEGER)",
    "dayofweek": "CAST(dayofweek(datetime) + 1 AS INTEGER)",
    "hour": "CAST(hour(datetime) AS INTEGER)",
}


def _profile_sql(keys: list[str]) -> str:
    sel = ", ".join(f"{_CAL[k]} AS {k}" for k in keys + ["hour"])
    return f"SELECT utility, {sel}, avg(carbon_intensity) AS carbon_intensity FROM ({INTENSITY_ROWS_SQL}) hi GROUP BY ALL"


_REC = "list({'hour': hour, 'carbon_intensity': carbon_intensity} ORDER BY hour)"

AVERAGE_DAY_DOCUMENT_SQL = f"""
SELECT utility, {{'breakdown': 'hour', 'data': {_REC}}} AS carbon_intensity_average
FROM ({_profile_sql([])}) p GROUP BY utility
"""


def _grouped_sql(key: str) -> str:
    return f"""
SELECT utility, {{'breakdown': '{key}', 'data': list({{'{key}': {key}, 'data': data}} ORDER BY {key})}}
       AS carbon_intensity_average
FROM (SELECT utility, {key}, {_REC} AS data FROM ({_profile_sql([key])}) p GROUP BY utility, {key}) g
GROUP BY utility
"""


AVERAGE_BY_YEAR_DOCUMENT_SQL = _grouped_sql("year")
AVERAGE_BY_MONTH_DOCUMENT_SQL = _grouped_sql("month")


def _nested_sql(keys: list[str], name: str, source: str | None = None, value: str = "carbon_intensity") -> str:
    src = source if source is not None else _profile_sql(keys)
    rec = f"list({{'hour': hour, '{value}': {value}}} ORDER BY hour)"
    cur = f"SELECT utility, {', '.join(keys)}, {rec} AS v FROM ({src}) p GROUP BY ALL"
    for depth in range(len(keys) - 1, -1, -1):
        outer = keys[:depth]
        k = keys[depth]
        grp = ", ".join(["utility"] + outer)
        cur = f"SELECT {grp}, map(list({k} ORDER BY {k}), list(v ORDER BY {k})) AS v FROM ({cur}) c GROUP BY {grp}"
    return f"SELECT utility, v AS {name} FROM ({cur}) d"


AVERAGE_BY_MONTH_AND_WEEKDAY_DOCUMENT_SQL = _nested_sql(
    ["month", "dayofweek"], "carbon_intensity_by_month_and_weekday")
AVERAGE_BY_MONTH_AND_YEAR_DOCUMENT_SQL = _nested_sql(
    ["year", "month"], "carbon_intensity_by_month_and_year")
AVERAGE_BY_YEAR_MONTH_AND_WEEKDAY_DOCUMENT_SQL = _nested_sql(
    ["year", "month", "dayofweek"], "carbon_intensity_by_year_month_and_weekday")


def historic_document_sql(start_date: str | None = None, end_date: str | None = None) -> str:
    """DuckDB statement of the historic document for given bounds."""
    lo, hi = day_range(start_date, end_date)
    return f"""
SELECT utility,
       list({{'timestamp': strftime(datetime, '%Y-%m-%d %H:%M:%S') || '+00:00',
              'carbon_intensity': carbon_intensity}}
            ORDER BY datetime, carbon_intensity NULLS FIRST) AS historic
FROM ({INTENSITY_ROWS_SQL}) hi
WHERE datetime >= TIMESTAMP '{lo}' AND datetime < TIMESTAMP '{hi}'
GROUP BY utility
"""

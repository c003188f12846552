"""Newest forecast per area and hour, maintained as forecast runs are appended.

A custom stateful operator (``applyInPandasWithState``) keyed by (utility,
forecast day) keeps, for each forecast hour of that day, only the rows of the
newest creation time seen so far — ties and repeated rows included — so state
stays bounded by the number of forecast hours however many vintages arrive, and
in any order. Keying by day rather than by hour makes each Python call handle
up to 24 hours.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import DateType, StringType, StructField, StructType

from gridmix.functions.shipping import ship_with_tasks
from gridmix.functions.timecols import ntz_micros
from gridmix.schemas import FORECAST_COLUMNS, FORECAST_SCHEMA, FORECAST_VALUES
from gridmix.streaming.common import StreamPaths, file_stream, latest_changes, materialise, run_to_completion

_STATE_SCHEMA = "hours STRING"
_OUT_SCHEMA = "utility STRING, day DATE, rows STRING"
_HELD = ["forecast_timestamp"] + FORECAST_VALUES + ["date_created"]


def _newest(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keeps the rows of the newest date_created for each forecast hour of one (utility, day).

    State maps an hour (epoch microseconds on the wall clock) to its kept rows,
    each [values..., date_created micros], as JSON; Python's float text
    round-trips every double exactly.
    """
    hours = json.loads(state.get[0]) if state.exists else {}
    for batch in batches:
        for rec in batch[_HELD].itertuples(index=False, name=None):
            hour = str(int(rec[0]))
            row = [float(v) for v in rec[1:-1]] + [int(rec[-1])]
            kept = hours.get(hour)
            if kept is None or row[-1] > kept[0][-1]:
                hours[hour] = [row]
            elif row[-1] == kept[0][-1]:
                kept.append(row)
    text = json.dumps(hours)
    state.update((text,))
    flat = [[int(h)] + r for h, rows in hours.items() for r in rows]
    yield pd.DataFrame({"utility": [key[0]], "day": [key[1]], "rows": [json.dumps(flat)]})


def newest_forecast_state(stream: DataFrame) -> DataFrame:
    """Per (utility, forecast day): the current newest rows of its hours, as text, whenever they change."""
    stamped = stream.filter(F.col("date_created").isNotNull()).select(
        "utility", F.to_date("forecast_timestamp").alias("day"),
        ntz_micros(F.col("forecast_timestamp")).alias("forecast_timestamp"),
        *FORECAST_VALUES, F.unix_micros("date_created").alias("date_created"),
    )
    return stamped.groupBy("utility", "day").applyInPandasWithState(
        _newest, _OUT_SCHEMA, _STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )


_OUT_STRUCT = StructType([
    StructField("utility", StringType()), StructField("day", DateType()), StructField("rows", StringType()),
])


def stream_latest_forecast(spark: SparkSession, source_dir: str, pattern: str, job_root: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Runs (or resumes) the stream over forecast-log files and returns the newest rows."""
    paths = StreamPaths(job_root)
    stream = file_stream(spark, source_dir, pattern, FORECAST_SCHEMA, files_per_batch)
    run_to_completion(newest_forecast_state(stream), paths)
    latest = latest_changes(spark, paths, ["utility", "day"], _OUT_STRUCT)
    rows = latest.select("utility", F.explode(F.from_json("rows", "ARRAY<ARRAY<DOUBLE>>")).alias("_v"))
    hour = F.timestamp_add("MICROSECOND", F.col("_v")[0].cast("long"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    result = rows.select(
        "utility", hour.alias("forecast_timestamp"),
        *[F.col("_v")[i + 1].alias(c) for i, c in enumerate(FORECAST_VALUES)],
        F.timestamp_micros(F.col("_v")[len(FORECAST_VALUES) + 1].cast("long")).alias("date_created"),
    ).select(*FORECAST_COLUMNS)
    return materialise(result, paths)


ship_with_tasks(sys.modules[__name__])

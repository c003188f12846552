"""Reading the stored tables.

Each table is one Parquet dataset under a root folder, named after the table. Only
the columns an operator selects are read (Parquet column pruning) and filters on
``utility`` or time reach the scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmix.schemas import FORECAST_SCHEMA, SUPPLY_SCHEMA

# Declared schemas of the stored tables: no inference pass over file footers,
# and a table written with other types fails on read instead of flowing on.
SCHEMAS = {
    "grid_areas": (
        "utility STRING, display_name STRING, layout STRING, unit STRING, lng_weight DOUBLE, oil_weight DOUBLE, "
        "coal_weight DOUBLE, pumped_storage_factor DOUBLE, zero_guard BOOLEAN, source_count INT, "
        "zoned_clock BOOLEAN, index_url STRING"
    ),
    "supply_hourly": SUPPLY_SCHEMA,
    "forecast_log": FORECAST_SCHEMA,
    "landed_files": (
        "file_id BIGINT, utility STRING, path STRING, fetched_at TIMESTAMP, length BIGINT, content BINARY"
    ),
    "index_pages": "page_id BIGINT, utility STRING, url STRING, fetched_at TIMESTAMP, html STRING",
    "holidays": "holiday_date DATE, name STRING",
    "factor_docs": "doc_id BIGINT, fetched_at TIMESTAMP, source STRING, body STRING",
}

TABLES = tuple(SCHEMAS)


def table_path(root: str, name: str) -> str:
    """Location of a stored table below ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table; unknown table names are an error."""
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}; expected one of {', '.join(TABLES)}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def check_utilities(spark: SparkSession, root: str, utilities: list[str]) -> None:
    """Raises ``ValueError`` for area ids that ``grid_areas`` does not know.

    Only the requested ids are looked up (a filter on the small area table), so
    the check reads at most one row per requested area.
    """
    wanted = sorted(set(utilities))
    areas = read_table(spark, root, "grid_areas")
    known = {r.utility for r in areas.filter(areas.utility.isin(wanted)).select("utility").collect()}
    unknown = [u for u in wanted if u not in known]
    if unknown:
        raise ValueError(f"unknown area(s): {', '.join(unknown)}")


def read_generation(spark: SparkSession, root: str, utilities: list[str] | None = None) -> DataFrame:
    """Stored hourly supply, optionally limited to some areas (a pushed-down filter).

    Naming an area that ``grid_areas`` does not know is an error.
    """
    df = read_table(spark, root, "supply_hourly")
    if utilities is not None:
        check_utilities(spark, root, list(utilities))
        df = df.filter(df.utility.isin(list(utilities)))
    return df


def read_forecasts(spark: SparkSession, root: str, utilities: list[str] | None = None) -> DataFrame:
    """The forecast log, optionally limited to some areas; unknown areas are an error."""
    df = read_table(spark, root, "forecast_log")
    if utilities is not None:
        check_utilities(spark, root, list(utilities))
        df = df.filter(df.utility.isin(list(utilities)))
    return df

"""Column names and schemas shared by every operator.

Grid time (``datetime``, ``forecast_timestamp``) is the area's wall clock and is kept
as ``TIMESTAMP_NTZ``; load, fetch and run times are UTC instants (``TIMESTAMP``).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve hourly readings of a supply row, in their canonical order.
READINGS = [
    "demand",
    "nuclear",
    "fossil",
    "hydro",
    "geothermal",
    "biomass",
    "solar_output",
    "solar_throttling",
    "wind_output",
    "wind_throttling",
    "pumped_storage",
    "interconnectors",
]

# Readings plus the reported total (set only by layouts that report one).
SUPPLY_VALUES = READINGS + ["total_supply"]

# The seven generating sources, always counted as reported.
GENERATING = ["nuclear", "fossil", "hydro", "geothermal", "biomass", "solar_output", "wind_output"]

# Signed flows: only the positive part (discharge, import) counts as supply.
FLOWS = ["pumped_storage", "interconnectors"]

# The nine sources of the intensity formula.
SOURCES = GENERATING + FLOWS

# Sources of a five-source area (no nuclear, geothermal, storage or interconnectors).
FIVE_SOURCES = ["fossil", "hydro", "biomass", "solar_output", "wind_output"]

# Sources absent from a five-source area's reports; loaders fill them with 0.
ABSENT_IN_FIVE = ["nuclear", "geothermal", "pumped_storage", "interconnectors"]

SUPPLY_SCHEMA = T.StructType(
    [T.StructField("utility", T.StringType()), T.StructField("datetime", T.TimestampNTZType())]
    + [T.StructField(c, T.DoubleType()) for c in SUPPLY_VALUES]
    + [T.StructField("source_file", T.StringType()), T.StructField("loaded_at", T.TimestampType())]
)

# Rows produced by a report loader: the file they came from plus canonical readings.
LOADED_SCHEMA = T.StructType(
    [
        T.StructField("utility", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("datetime", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in SUPPLY_VALUES]
)

FORECAST_VALUES = [
    "forecast_value",
    "standard_error",
    "confidence_level",
    "prediction_interval_lower_bound",
    "prediction_interval_upper_bound",
    "confidence_interval_lower_bound",
    "confidence_interval_upper_bound",
]

FORECAST_COLUMNS = ["utility", "forecast_timestamp"] + FORECAST_VALUES + ["date_created"]

FORECAST_SCHEMA = T.StructType(
    [T.StructField("utility", T.StringType()), T.StructField("forecast_timestamp", T.TimestampNTZType())]
    + [T.StructField(c, T.DoubleType()) for c in FORECAST_VALUES]
    + [T.StructField("date_created", T.TimestampType())]
)

# Grid wall clock is UTC+9 without daylight saving.
GRID_UTC_OFFSET_HOURS = 9

"""gridmix: carbon intensity of electricity grids as Spark DataFrame operators.

The library loads utilities' hourly supply reports into one generation table,
derives the carbon intensity (gCO2/kWh) of every hour from each area's fuel mix,
serves date-range and calendar profiles, and fits and stores hourly forecasts.
Every function takes and returns Spark DataFrames and processes all areas in one
plan; area differences are data (rows of ``grid_areas``), never code branches.
"""

__version__ = "0.1.0"

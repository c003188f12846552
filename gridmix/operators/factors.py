"""Emission factors per area.

An area's factors are the national lifecycle constants except for fossil, which
is the mean of coal, oil and LNG weighted by the area's fuel mix, and pumped
storage, which is the area's own factor for discharged energy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmix.functions import carbon
from gridmix.schemas import SOURCES

FACTOR_COLUMNS = ["utility"] + SOURCES


def emission_factors(grid_areas: DataFrame) -> DataFrame:
    """The nine emission factors of every area (gCO2/kWh), one row per area."""
    ff = carbon.fossil_factor(F.col("lng_weight"), F.col("oil_weight"), F.col("coal_weight"))
    cols = {
        "nuclear": F.lit(carbon.NUCLEAR_FACTOR),
        "fossil": ff,
        "hydro": F.lit(carbon.HYDRO_FACTOR),
        "geothermal": F.lit(carbon.GEOTHERMAL_FACTOR),
        "biomass": F.lit(carbon.BIOMASS_FACTOR),
        "solar_output": F.lit(carbon.SOLAR_FACTOR),
        "wind_output": F.lit(carbon.WIND_FACTOR),
        "pumped_storage": F.col("pumped_storage_factor").cast("double"),
        "interconnectors": F.lit(carbon.IMPORT_FACTOR),
    }
    return grid_areas.select("utility", *[cols[s].cast("double").alias(s) for s in SOURCES])


def area_factors(grid_areas: DataFrame) -> DataFrame:
    """Factors (as ``f_<source>``) plus the per-area switches the formulas need.

    ``five_source`` marks areas without nuclear, geothermal, storage and
    interconnectors; ``zero_guard`` areas report 0 instead of NULL for hours
    without positive generation; ``unit_scale`` converts readings to MWh.
    The result has one row per area, read in one scan of ``grid_areas``. Joins
    against it are planned by Spark: the table's on-disk size is below the
    broadcast threshold, so it is broadcast and fact rows never shuffle; were it
    ever larger, the planner falls back to a shuffled join.
    """
    ff = carbon.fossil_factor(F.col("lng_weight"), F.col("oil_weight"), F.col("coal_weight"))
    factor = {
        "nuclear": F.lit(carbon.NUCLEAR_FACTOR),
        "fossil": ff,
        "hydro": F.lit(carbon.HYDRO_FACTOR),
        "geothermal": F.lit(carbon.GEOTHERMAL_FACTOR),
        "biomass": F.lit(carbon.BIOMASS_FACTOR),
        "solar_output": F.lit(carbon.SOLAR_FACTOR),
        "wind_output": F.lit(carbon.WIND_FACTOR),
        "pumped_storage": F.col("pumped_storage_factor"),
        "interconnectors": F.lit(carbon.IMPORT_FACTOR),
    }
    return grid_areas.select(
        "utility",
        *[factor[s].cast("double").alias(carbon.factor_col(s)) for s in SOURCES],
        (F.col("source_count") == 5).alias("five_source"),
        F.coalesce(F.col("zero_guard"), F.lit(False)).alias("zero_guard"),
        F.when(F.col("unit") == "daMWh", F.lit(10.0)).otherwise(F.lit(1.0)).alias("unit_scale"),
        F.coalesce(F.col("zoned_clock"), F.lit(False)).alias("zoned_clock"),
    )


# Keys of a lifecycle factor document and the source each stands for.
DOC_KEYS = {
    "Nuclear": "nuclear",
    "Coal": "coal",
    "Oil": "oil",
    "Gas (Open Cycle)": "gas",
    "Hydro": "hydro",
    "Biomass": "biomass",
    "Solar": "solar_output",
    "Wind": "wind_output",
    "Pumped Storage": "pumped_storage",
}

# Factor applied to imported energy in the document-based factor set.
DOC_IMPORT_FACTOR = 850.0

_DOC_SCHEMA = "data ARRAY<STRUCT<{}>>".format(
    ", ".join(f"`{k}`: DOUBLE" for k in DOC_KEYS)
)


def factors_from_json(factor_docs: DataFrame, grid_areas: DataFrame) -> DataFrame:
    """Per-area factors from each stored lifecycle factor document.

    Only the first element of the document's ``data`` array is used; keys match
    exactly. Open-cycle gas stands for LNG in the fossil mix, geothermal is 0 and
    imports are 850. Documents that are not valid JSON, or whose ``data`` is empty,
    give no rows. Every valid document is paired with every area: both sides are
    small fixed-size tables, so the pairing is a broadcast nested-loop join.
    """
    parsed = factor_docs.select(
        "doc_id", F.from_json("body", _DOC_SCHEMA).alias("doc")
    ).filter(F.size("doc.data") > 0)
    first = parsed.select("doc_id", F.element_at("doc.data", 1).alias("d"))
    docs = first.select(
        "doc_id", *[F.col("d").getField(k).alias(v) for k, v in DOC_KEYS.items()]
    )
    areas = grid_areas.select("utility", "lng_weight", "oil_weight", "coal_weight")
    both = areas.crossJoin(docs)
    fossil = carbon.fossil_factor(
        F.col("lng_weight"), F.col("oil_weight"), F.col("coal_weight"),
        lng_f=F.col("gas"), oil_f=F.col("oil"), coal_f=F.col("coal"),
    )
    return both.select(
        "doc_id",
        "utility",
        F.col("nuclear").cast("double").alias("nuclear"),
        fossil.cast("double").alias("fossil"),
        F.col("hydro").cast("double").alias("hydro"),
        F.lit(0.0).alias("geothermal"),
        F.col("biomass").cast("double").alias("biomass"),
        F.col("solar_output").cast("double").alias("solar_output"),
        F.col("wind_output").cast("double").alias("wind_output"),
        F.col("pumped_storage").cast("double").alias("pumped_storage"),
        F.lit(DOC_IMPORT_FACTOR).alias("interconnectors"),
    )


def document_area_factors(factor_docs: DataFrame, grid_areas: DataFrame) -> DataFrame:
    """Factor table in the shape of :func:`area_factors`, one row per (document, area)."""
    switches = area_factors(grid_areas).select("utility", "five_source", "zero_guard", "unit_scale", "zoned_clock")
    docs = factors_from_json(factor_docs, grid_areas)
    return docs.select(
        "doc_id", "utility", *[F.col(s).alias(carbon.factor_col(s)) for s in SOURCES]
    ).join(switches, "utility")


EMISSION_FACTORS_SQL = """
SELECT utility,
       19.0::DOUBLE AS nuclear,
       CASE WHEN lng_weight + oil_weight + coal_weight = 0 THEN NULL
            ELSE (943.0 * coal_weight + 738.0 * oil_weight + 474.0 * lng_weight)
                 / (lng_weight + oil_weight + coal_weight) END AS fossil,
       11.0::DOUBLE AS hydro, 13.0::DOUBLE AS geothermal, 120.0::DOUBLE AS biomass,
       59.0::DOUBLE AS solar_output, 26.0::DOUBLE AS wind_output,
       pumped_storage_factor::DOUBLE AS pumped_storage, 500.0::DOUBLE AS interconnectors
FROM grid_areas
"""

FACTORS_FROM_JSON_SQL = """
WITH valid AS (
  SELECT doc_id, body::JSON AS j FROM factor_docs WHERE json_valid(body)
), firsts AS (
  SELECT doc_id, j -> '$.data[0]' AS d FROM valid
  WHERE json_type(j -> '$.data') = 'ARRAY' AND json_array_length(j -> '$.data') > 0
), vals AS (
  SELECT doc_id,
         TRY_CAST(d ->> '$."Nuclear"' AS DOUBLE) AS nuclear,
         TRY_CAST(d ->> '$."Coal"' AS DOUBLE) AS coal,
         TRY_CAST(d ->> '$."Oil"' AS DOUBLE) AS oil,
         TRY_CAST(d ->> '$."Gas (Open Cycle)"' AS DOUBLE) AS gas,
         TRY_CAST(d ->> '$."Hydro"' AS DOUBLE) AS hydro,
         TRY_CAST(d ->> '$."Biomass"' AS DOUBLE) AS biomass,
         TRY_CAST(d ->> '$."Solar"' AS DOUBLE) AS solar,
         TRY_CAST(d ->> '$."Wind"' AS DOUBLE) AS wind,
         TRY_CAST(d ->> '$."Pumped Storage"' AS DOUBLE) AS ps
  FROM firsts
)
SELECT v.doc_id, g.utility, v.nuclear,
       CASE WHEN g.lng_weight + g.oil_weight + g.coal_weight = 0 THEN NULL
            ELSE (v.coal * g.coal_weight + v.oil * g.oil_weight + v.gas * g.lng_weight)
                 / (g.lng_weight + g.oil_weight + g.coal_weight) END AS fossil,
       v.hydro, 0.0::DOUBLE AS geothermal, v.biomass, v.solar AS solar_output,
       v.wind AS wind_output, v.ps AS pumped_storage, 850.0::DOUBLE AS interconnectors
FROM vals v CROSS JOIN grid_areas g
"""

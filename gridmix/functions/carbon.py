"""Carbon arithmetic as Column expressions.

Intensity of an hour is the generation-weighted mean of the sources' lifecycle
emission factors: ``sum(energy * factor) / sum(energy)`` over the nine sources,
where storage and interconnector flows count only when positive (discharge,
import). Units cancel in the ratio, so MWh and daMWh areas share one formula.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmix.schemas import FIVE_SOURCES, FLOWS, GENERATING

# National lifecycle emission factors in gCO2/kWh.
COAL_FACTOR = 943.0
OIL_FACTOR = 738.0
LNG_FACTOR = 474.0
NUCLEAR_FACTOR = 19.0
HYDRO_FACTOR = 11.0
GEOTHERMAL_FACTOR = 13.0
SOLAR_FACTOR = 59.0
WIND_FACTOR = 26.0
BIOMASS_FACTOR = 120.0
# Factor applied to imported energy.
IMPORT_FACTOR = 500.0

# Factors that are the same in every area, by source column.
CONSTANT_FACTORS = {
    "nuclear": NUCLEAR_FACTOR,
    "hydro": HYDRO_FACTOR,
    "geothermal": GEOTHERMAL_FACTOR,
    "biomass": BIOMASS_FACTOR,
    "solar_output": SOLAR_FACTOR,
    "wind_output": WIND_FACTOR,
    "interconnectors": IMPORT_FACTOR,
}


def fossil_factor(lng: Column, oil: Column, coal: Column,
                  lng_f: Column | float = LNG_FACTOR,
                  oil_f: Column | float = OIL_FACTOR,
                  coal_f: Column | float = COAL_FACTOR) -> Column:
    """Mix-weighted fossil factor; NULL when the weights sum to 0."""
    num = coal * coal_f + oil * oil_f + lng * lng_f
    return F.try_divide(num, lng + oil + coal)


def contribution(c: Column) -> Column:
    """Positive part of a signed flow; NULL and negative values give 0."""
    return F.when(c > 0, c).otherwise(F.lit(0.0))


def factor_col(source: str) -> str:
    """Name of the joined factor column of a source."""
    return f"f_{source}"


def total_generation(five_source: Column) -> Column:
    """Total generation of the counted sources; NULL when a generating reading is NULL."""
    nine = None
    for s in GENERATING:
        nine = F.col(s) if nine is None else nine + F.col(s)
    for s in FLOWS:
        nine = nine + contribution(F.col(s))
    five = None
    for s in FIVE_SOURCES:
        five = F.col(s) if five is None else five + F.col(s)
    return F.when(five_source, five).otherwise(nine)


def emissions(five_source: Column) -> Column:
    """Sum of energy times factor over the counted sources (factor columns ``f_*``)."""
    nine = None
    for s in GENERATING:
        term = F.col(s) * F.col(factor_col(s))
        nine = term if nine is None else nine + term
    for s in FLOWS:
        nine = nine + contribution(F.col(s)) * F.col(factor_col(s))
    five = None
    for s in FIVE_SOURCES:
        term = F.col(s) * F.col(factor_col(s))
        five = term if five is None else five + term
    return F.when(five_source, five).otherwise(nine)


def intensity(emitted: Column, total: Column, zero_guard: Column, strict: bool = False) -> Column:
    """emitted / total, NULL for a NULL or zero total; 0 unless total > 0 in guarded areas.

    With ``strict``, a zero total outside guarded areas fails the query instead.
    """
    ratio = F.try_divide(emitted, total)
    if strict:
        ratio = F.when(total == 0, F.raise_error(F.lit("hour with zero total generation"))).otherwise(ratio)
    return F.when(zero_guard, F.when(total > 0, F.try_divide(emitted, total)).otherwise(F.lit(0.0))).otherwise(
        ratio
    )


def signed_emissions(five_source: Column) -> Column:
    """Sum of energy times factor with storage and interconnectors taken signed."""
    nine = None
    for s in GENERATING + FLOWS:
        term = F.col(s) * F.col(factor_col(s))
        nine = term if nine is None else nine + term
    five = None
    for s in FIVE_SOURCES:
        term = F.col(s) * F.col(factor_col(s))
        five = term if five is None else five + term
    return F.when(five_source, five).otherwise(nine)

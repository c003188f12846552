"""Hourly carbon intensity of stored supply rows.

The factor table has one row per area and is broadcast, so supply rows are never
shuffled to compute intensity: the whole step is a map-side projection inside one
whole-stage-codegen span.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmix.functions import carbon
from gridmix.operators.factors import area_factors


def intensity_rows(supply: DataFrame, grid_areas: DataFrame, signed: bool = False,
                   factors: DataFrame | None = None, strict: bool = False) -> DataFrame:
    """Supply rows of known areas with ``total_generation`` and ``carbon_intensity`` added.

    Repeated rows stay repeated. ``total_generation`` is in the area's unit;
    ``unit_scale`` (10 for daMWh areas) and the area switches are kept for callers
    that convert to MWh. With ``signed`` the older ``signed_intensity`` is added too.
    ``factors`` replaces the national factor table (same columns as
    :func:`area_factors`, possibly several rows per area, e.g. one per document).
    ``strict`` makes an hour with zero total generation (outside zero-guard
    areas) an error instead of a NULL intensity.
    """
    joined = supply.join(area_factors(grid_areas) if factors is None else factors, "utility")
    total = carbon.total_generation(F.col("five_source"))
    emitted = carbon.emissions(F.col("five_source"))
    with_total = joined.withColumn("total_generation", total).withColumn("_emitted", emitted)
    out = with_total.withColumn(
        "carbon_intensity",
        carbon.intensity(F.col("_emitted"), F.col("total_generation"), F.col("zero_guard"), strict),
    ).drop("_emitted")
    if signed:
        num = carbon.signed_emissions(F.col("five_source"))
        out = out.withColumn("signed_intensity", F.try_divide(num, F.col("total_supply")))
    return out


def hourly_intensity(supply: DataFrame, grid_areas: DataFrame, strict: bool = False) -> DataFrame:
    """Carbon intensity (gCO2/kWh) of every stored supply row of a known area."""
    return intensity_rows(supply, grid_areas, strict=strict).select(
        "utility", "datetime", "total_generation", "carbon_intensity"
    )


def with_signed_intensity(supply: DataFrame, grid_areas: DataFrame) -> DataFrame:
    """Adds ``signed_intensity``: signed flows, divided by the reported total supply.

    This is the older formula: storage charging and exports subtract emissions,
    and the denominator is ``total_supply`` as reported, so areas that report no
    total give NULL.
    """
    return intensity_rows(supply, grid_areas, signed=True)


def signed_intensity(supply: DataFrame, grid_areas: DataFrame) -> DataFrame:
    """Older intensity of every stored supply row: signed flows over the reported total."""
    return with_signed_intensity(supply, grid_areas).select("utility", "datetime", "signed_intensity")


def parse_day(text: str, name: str) -> _dt.date:
    """A ``YYYY-MM-DD`` bound; anything else is an error."""
    try:
        if not isinstance(text, str) or len(text) != 10:
            raise ValueError
        return _dt.date.fromisoformat(text)
    except ValueError:
        raise ValueError(f"{name} must be a date YYYY-MM-DD, got {text!r}") from None


def day_range(start_date: str | None = None, end_date: str | None = None) -> tuple[_dt.datetime, _dt.datetime]:
    """Half-open wall-clock range ``[start 00:00, end + 1 day 00:00)`` of whole days.

    ``end_date`` defaults to ``start_date``; an end before the start is an error.
    Without either the range holds all time.
    """
    if start_date is None and end_date is None:
        return _dt.datetime.min, _dt.datetime.max
    start = parse_day(start_date, "start_date")
    end = start if end_date is None else parse_day(end_date, "end_date")
    if end < start:
        raise ValueError(f"end_date {end} is before start_date {start}")
    lo = _dt.datetime.combine(start, _dt.time())
    hi = _dt.datetime.combine(end + _dt.timedelta(days=1), _dt.time())
    return lo, hi


def between_days(df: DataFrame, column: str, start_date: str | None = None, end_date: str | None = None) -> DataFrame:
    """Rows whose wall-clock ``column`` falls on a day from start to end, inclusive.

    Written as a range on the raw column so that it reaches the Parquet scan as
    pushed filters (row-group skipping on time-sorted files).
    """
    if start_date is None and end_date is None:
        return df
    lo, hi = day_range(start_date, end_date)
    c = F.col(column)
    lo_lit = F.lit(lo.isoformat(sep=" ")).cast("timestamp_ntz")
    hi_lit = F.lit(hi.isoformat(sep=" ")).cast("timestamp_ntz")
    return df.filter((c >= lo_lit) & (c < hi_lit))


def historic_intensity(supply: DataFrame, grid_areas: DataFrame,
                       start_date: str | None = None, end_date: str | None = None) -> DataFrame:
    """Hourly intensity of every area over whole days, in time order per area."""
    rows = hourly_intensity(between_days(supply, "datetime", start_date, end_date), grid_areas)
    return rows.select("utility", "datetime", "carbon_intensity").orderBy("utility", "datetime")


# Supply rows of known areas with total generation and intensity (DuckDB).
INTENSITY_ROWS_SQL = """
SELECT *,
       CASE WHEN zero_guard THEN
              CASE WHEN total_generation > 0 THEN emitted / total_generation ELSE 0.0 END
            WHEN total_generation = 0 THEN NULL
            ELSE emitted / total_generation END AS carbon_intensity
FROM (
  SELECT c.*,
         CASE WHEN five THEN fossil + hydro + biomass + solar_output + wind_output
              ELSE nuclear + fossil + hydro + geothermal + biomass + solar_output + wind_output
                   + ps_c + ic_c END AS total_generation,
         CASE WHEN five THEN fossil * ff + hydro * 11.0 + biomass * 120.0
                             + solar_output * 59.0 + wind_output * 26.0
              ELSE nuclear * 19.0 + fossil * ff + hydro * 11.0 + geothermal * 13.0
                   + biomass * 120.0 + solar_output * 59.0 + wind_output * 26.0
                   + ps_c * psf + ic_c * 500.0 END AS emitted
  FROM (
    SELECT s.*, g.source_count = 5 AS five, coalesce(g.zero_guard, false) AS zero_guard,
           g.pumped_storage_factor AS psf,
           CASE WHEN g.unit = 'daMWh' THEN 10.0 ELSE 1.0 END AS unit_scale,
           coalesce(g.zoned_clock, false) AS zoned_clock,
           CASE WHEN g.lng_weight + g.oil_weight + g.coal_weight = 0 THEN NULL
                ELSE (943.0 * g.coal_weight + 738.0 * g.oil_weight + 474.0 * g.lng_weight)
                     / (g.lng_weight + g.oil_weight + g.coal_weight) END AS ff,
           CASE WHEN s.pumped_storage > 0 THEN s.pumped_storage ELSE 0.0 END AS ps_c,
           CASE WHEN s.interconnectors > 0 THEN s.interconnectors ELSE 0.0 END AS ic_c
    FROM supply_hourly s JOIN grid_areas g USING (utility)
  ) c
) t
"""

HOURLY_INTENSITY_SQL = f"""
SELECT utility, datetime, total_generation, carbon_intensity FROM ({INTENSITY_ROWS_SQL}) hi
"""

SIGNED_INTENSITY_SQL = """
SELECT s.utility, s.datetime,
       CASE WHEN s.total_supply = 0 THEN NULL ELSE
         (CASE WHEN g.source_count = 5 THEN
             s.fossil * f.fossil + s.hydro * 11.0 + s.biomass * 120.0
             + s.solar_output * 59.0 + s.wind_output * 26.0
          ELSE s.nuclear * 19.0 + s.fossil * f.fossil + s.hydro * 11.0 + s.geothermal * 13.0
             + s.biomass * 120.0 + s.solar_output * 59.0 + s.wind_output * 26.0
             + s.pumped_storage * g.pumped_storage_factor + s.interconnectors * 500.0 END)
         / s.total_supply END AS signed_intensity
FROM supply_hourly s
JOIN grid_areas g USING (utility)
JOIN (SELECT utility,
             CASE WHEN lng_weight + oil_weight + coal_weight = 0 THEN NULL
                  ELSE (943.0 * coal_weight + 738.0 * oil_weight + 474.0 * lng_weight)
                       / (lng_weight + oil_weight + coal_weight) END AS fossil
      FROM grid_areas) f USING (utility)
"""


def historic_intensity_sql(start_date: str | None = None, end_date: str | None = None) -> str:
    """DuckDB statement of the historic range query for given bounds."""
    lo, hi = day_range(start_date, end_date)
    return f"""
SELECT utility, datetime, carbon_intensity FROM ({INTENSITY_ROWS_SQL}) hi
WHERE datetime >= TIMESTAMP '{lo}' AND datetime < TIMESTAMP '{hi}'
ORDER BY utility, datetime
"""

"""Report layouts and the loader that turns decoded report lines into supply rows.

Areas publish hourly supply in ten differently shaped reports. Each shape is a
:class:`Layout` — preamble length, how columns are found (header names, blank
header cells by position, or fixed positions), how dates and times are written,
and which cleaning rules apply. One function, :func:`load_layout`, applies a
layout to the decoded lines of all files of all areas using it, as a single
DataFrame plan: header names are resolved per file into a small column map that
is joined back to the data lines, and every cell is cleaned with built-in
expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmix.functions import cleaning as C
from gridmix.schemas import READINGS, SUPPLY_VALUES
from gridmix.session import checkpoint_root
from gridmix.sources.landed import csv_lines, newest_fetch_ids, unsupported_files, workbook_rows

# Columns a loader fills from the cells of a line, besides the readings.
TIME_FIELDS = ("date", "time", "datetime")


@dataclass(frozen=True)
class Layout:
    """How one report shape is read.

    ``header`` lists (header text, occurrence, column) for columns matched by
    name, the occurrence telling repeated names apart; ``header_positions`` names
    header cells by position (for blank header cells); ``positions`` names data
    columns by position when a report has no usable header (None = ignored).
    """

    name: str
    kind: str = "csv"
    skip: int = 0
    skip_alt: tuple[str, int] | None = None
    header: tuple[tuple[str, int, str], ...] = ()
    header_positions: tuple[tuple[int, str], ...] = ()
    positions: tuple[str | None, ...] = ()
    date_format: str = "y/M/d"
    combined_datetime: bool = False
    hour_suffix: bool = False
    excel_serial_date: bool = False
    yearless_dates: bool = False
    fiscal_start_month: int | None = None
    drop_blank_lines: bool = False
    fill_date_down: bool = False
    drop_any_empty: bool = False
    min_present: int | None = None
    present_columns: tuple[str, ...] = ()
    drop_without_timestamp: bool = False
    blank_is_zero: bool = False
    dash_is_zero: tuple[str, ...] = ()
    truncate: tuple[str, ...] = ()
    zero_columns: tuple[str, ...] = ()
    strict_integers: bool = False
    drop_last_row: bool = False

    @property
    def has_header(self) -> bool:
        return bool(self.header or self.header_positions)


def _named(pairs: list[tuple[str, str]]) -> tuple[tuple[str, int, str], ...]:
    """Header entries with occurrence numbers assigned in order of repeated texts."""
    seen: dict[str, int] = {}
    out = []
    for text, column in pairs:
        seen[text] = seen.get(text, 0) + 1
        out.append((text, seen[text], column))
    return tuple(out)


_STD = READINGS  # the twelve readings in canonical order

# Header texts of each layout, paired with the column they hold.
TWOCOL_ASCII = Layout(
    name="twocol_ascii",
    skip=2,
    header=_named([
        ("DATE", "date"), ("TIME", "time"), ("需要", "demand"), ("原子力", "nuclear"), ("火力", "fossil"),
        ("水力", "hydro"), ("地熱", "geothermal"), ("バイオマス", "biomass"),
        ("太陽光(実績)", "solar_output"), ("太陽光(抑制量)", "solar_throttling"),
        ("風力(実績)", "wind_output"), ("風力(抑制量)", "wind_throttling"),
        ("揚水", "pumped_storage"), ("連系線潮流", "interconnectors"),
    ]),
    drop_blank_lines=True,
    dash_is_zero=("solar_throttling", "wind_throttling"),
)

TWOCOL_STRICT = Layout(
    name="twocol_strict",
    skip=4,
    header=_named([
        ("DATE", "date"), ("TIME", "time"), ("エリア需要", "demand"), ("原子力", "nuclear"), ("火力", "fossil"),
        ("水力", "hydro"), ("地熱", "geothermal"), ("バイオマス", "biomass"),
        ("太陽光（実績）", "solar_output"), ("太陽光（出力制御量）", "solar_throttling"),
        ("風力（実績）", "wind_output"), ("風力（出力制御量）", "wind_throttling"),
        ("揚水", "pumped_storage"), ("連系線", "interconnectors"),
    ]),
    strict_integers=True,
)

DAYFILL_TOTAL = Layout(
    name="dayfill_total",
    skip=2,
    header=_named([
        ("月日", "date"), ("時刻", "time"), ("エリア需要", "demand"), ("原子力", "nuclear"), ("火力", "fossil"),
        ("水力", "hydro"), ("地熱", "geothermal"), ("バイオマス", "biomass"),
        ("太陽光実績", "solar_output"), ("太陽光抑制量", "solar_throttling"),
        ("風力実績", "wind_output"), ("風力抑制量", "wind_throttling"),
        ("揚水", "pumped_storage"), ("連系線", "interconnectors"), ("供給力合計", "total_supply"),
    ]),
    hour_suffix=True,
    fill_date_down=True,
    drop_any_empty=True,
)

ONECOL_ZONED = Layout(
    name="onecol_zoned",
    skip=1,
    header=_named([
        ("DATE_TIME", "datetime"), ("エリア需要〔MWh〕", "demand"), ("原子力〔MWh〕", "nuclear"),
        ("火力〔MWh〕", "fossil"), ("水力〔MWh〕", "hydro"), ("地熱〔MWh〕", "geothermal"),
        ("バイオマス〔MWh〕", "biomass"), ("実績〔MWh〕", "solar_output"), ("抑制量〔MWh〕", "solar_throttling"),
        ("実績〔MWh〕", "wind_output"), ("抑制量〔MWh〕", "wind_throttling"),
        ("揚水〔MWh〕", "pumped_storage"), ("連系線〔MWh〕", "interconnectors"),
    ]),
    combined_datetime=True,
    drop_blank_lines=True,
)

POSITIONAL_WIDE = Layout(
    name="positional_wide",
    skip=2,
    positions=("datetime",) + tuple(_STD),
    combined_datetime=True,
    drop_without_timestamp=True,
    truncate=("solar_throttling", "wind_throttling"),
)

YEARLESS = Layout(
    name="yearless",
    skip=7,
    positions=(
        "date", "time", "demand", None, "fossil", "hydro", "biomass", "solar_output", "solar_throttling",
        "wind_output", "wind_throttling", "total_supply",
    ),
    yearless_dates=True,
    min_present=7,
    present_columns=(
        "date", "time", "demand", "fossil", "hydro", "biomass", "solar_output", "solar_throttling",
        "wind_output", "wind_throttling", "total_supply",
    ),
    zero_columns=("nuclear", "geothermal", "pumped_storage", "interconnectors"),
)

POSITIONAL_SPARSE = Layout(
    name="positional_sparse",
    skip=6,
    skip_alt=("10_12.csv", 7),
    positions=("date", "time") + tuple(_STD),
    min_present=8,
    present_columns=("date", "time") + tuple(_STD),
    blank_is_zero=True,
)

BLANKHEAD_DA = Layout(
    name="blankhead_da",
    skip=2,
    header_positions=((0, "date"), (1, "time"), (2, "demand")),
    header=_named([
        ("原子力", "nuclear"), ("火力", "fossil"), ("水力", "hydro"), ("地熱", "geothermal"),
        ("バイオマス", "biomass"), ("太陽光発電実績", "solar_output"), ("太陽光出力制御量", "solar_throttling"),
        ("風力発電実績", "wind_output"), ("風力出力制御量", "wind_throttling"), ("揚水", "pumped_storage"),
        ("連系線", "interconnectors"), ("合計", "total_supply"),
    ]),
)

ONECOL_REORDERED = Layout(
    name="onecol_reordered",
    skip=0,
    header=_named([
        ("DATE_TIME", "datetime"), ("エリア需要〔MWh〕", "demand"), ("原子力〔MWh〕", "nuclear"),
        ("火力〔MWh〕", "fossil"), ("水力〔MWh〕", "hydro"), ("地熱〔MWh〕", "geothermal"),
        ("バイオマス〔MWh〕", "biomass"), ("太陽光実績〔MWh〕", "solar_output"),
        ("太陽光抑制量〔MWh〕", "solar_throttling"), ("風力実績〔MWh〕", "wind_output"),
        ("風力抑制量〔MWh〕", "wind_throttling"), ("揚水〔MWh〕", "pumped_storage"),
        ("連系線〔MWh〕", "interconnectors"),
    ]),
    date_format="y-M-d",
    combined_datetime=True,
)

WORKBOOK_DA = Layout(
    name="workbook_da",
    kind="xlsx",
    skip=9,
    positions=("date", "time") + tuple(_STD) + ("total_supply",),
    excel_serial_date=True,
    min_present=8,
    present_columns=("date", "time") + tuple(_STD) + ("total_supply",),
    dash_is_zero=("geothermal",),
    drop_last_row=True,
)

LAYOUTS: dict[str, Layout] = {
    lay.name: lay
    for lay in (
        TWOCOL_ASCII, TWOCOL_STRICT, DAYFILL_TOTAL, ONECOL_ZONED, POSITIONAL_WIDE,
        YEARLESS, POSITIONAL_SPARSE, BLANKHEAD_DA, ONECOL_REORDERED, WORKBOOK_DA,
    )
}


def layout_files(landed: DataFrame, grid_areas: DataFrame, layout: Layout) -> tuple[DataFrame, bool]:
    """Newest fetches of the files of every area that uses ``layout``, tagged with it.

    Also returns whether the file count passed the broadcast size check.
    """
    areas = grid_areas.filter(F.col("layout") == layout.name).select("utility", "layout")
    ids, bounded = newest_fetch_ids(landed)
    return landed.join(ids, "file_id", "left_semi").join(areas, "utility"), bounded


def decoded(files: DataFrame, layout: Layout) -> DataFrame:
    """Decoded lines (or sheet rows) of the files of a layout, error rows included."""
    return workbook_rows(files) if layout.kind == "xlsx" else csv_lines(files)


def decode_checkpointed(files: DataFrame, kinds: tuple[str, ...] = ("csv", "xlsx"),
                        files_bounded: bool = True, layouts: tuple[Layout, ...] | None = None) -> DataFrame:
    """Decoded lines of all given files with their column maps, checkpointed.

    Every loader reads the decoded lines several times (header, data, checks);
    the reliable checkpoint (in the shared checkpoint folder) runs the Python
    decoding and the header resolution once and cuts the lineage, so a lost
    executor re-reads the checkpoint instead of re-decoding.
    """
    checkpoint_root(files.sparkSession)
    lines = unsupported_files(files)
    if "csv" in kinds:
        lines = lines.unionByName(csv_lines(files))
    if "xlsx" in kinds:
        lines = lines.unionByName(workbook_rows(files))
    # Persisting first lets the checkpoint write reuse the decoded rows instead of
    # decoding a second time; the cache is dropped once the checkpoint exists.
    lines = lines.persist()
    saved = attach_column_maps(lines, files_bounded, layouts).checkpoint(eager=True)
    lines.unpersist()
    return saved


def _skip(layout: Layout) -> Column:
    if layout.skip_alt is None:
        return F.lit(layout.skip)
    suffix, alt = layout.skip_alt
    return F.when(F.col("path").endswith(suffix), F.lit(alt)).otherwise(F.lit(layout.skip))


def _per_file(df: DataFrame, files_bounded: bool) -> DataFrame:
    """Broadcast hint for a table with one row per file, when the file count was checked."""
    return F.broadcast(df) if files_bounded else df


def _cell_equals(text: str):
    """Predicate over header cell indexes: the cell holds exactly ``text``."""
    return lambda i: F.get(F.col("_header"), i) == F.lit(text)


INDEX_FIELDS = list(TIME_FIELDS) + list(SUPPLY_VALUES)


def _header_indexes(layout: Layout) -> dict[str, Column]:
    """Cell index of every field that a header row ``_header`` of ``layout`` names."""
    cells_idx = F.sequence(F.lit(0), F.greatest(F.size("_header") - 1, F.lit(0)))
    index: dict[str, Column] = {}
    for text, occurrence, column in layout.header:
        index[column] = F.get(F.filter(cells_idx, _cell_equals(text)), occurrence - 1)
    for pos, column in layout.header_positions:
        index[column] = F.lit(pos)
    return index


def column_maps(lines: DataFrame, files_bounded: bool, layouts: tuple[Layout, ...] | None = None) -> DataFrame:
    """Per file of every header layout, the cell index of each field, from its header line.

    Pure array expressions on the header rows (one per file): the k-th cell equal
    to a header text gives its column. The header rows of all layouts are found in one
    pass and share one small table, which is broadcast back to the data lines once, so
    lines are never shuffled.
    """
    with_header = [lay for lay in layouts or tuple(LAYOUTS.values()) if lay.has_header]
    if not with_header:
        return lines
    is_header = F.lit(False)
    index = {f: F.lit(None) for f in INDEX_FIELDS}
    for lay in with_header:
        own = F.col("layout") == lay.name
        is_header = is_header | (own & (F.col("line_no") == _skip(lay) + 1))
        for field, place in _header_indexes(lay).items():
            index[field] = F.when(own, place).otherwise(index[field])
    header = lines.filter(is_header).select("file_id", "layout", F.col("cells").alias("_header"))
    maps = header.select("file_id", *[place.cast("int").alias(f"_i_{f}") for f, place in index.items()])
    return lines.join(_per_file(maps, files_bounded), "file_id", "left")


def attach_column_maps(lines: DataFrame, files_bounded: bool,
                       layouts: tuple[Layout, ...] | None = None) -> DataFrame:
    """Decoded lines with their file's field indexes (``_i_<field>``) for header layouts."""
    return column_maps(lines, files_bounded, layouts)


def _named_cells(lines: DataFrame, layout: Layout, files_bounded: bool) -> DataFrame:
    """Data lines with one text column per named field (NULL when the cell is absent)."""
    if layout.has_header:
        if "_i_demand" not in lines.columns:
            lines = attach_column_maps(lines, files_bounded, (layout,))
        data = lines.filter(F.col("line_no") > _skip(layout) + 1)
        found = {c for _, _, c in layout.header} | {c for _, c in layout.header_positions}
        cols = [
            (F.get(F.col("cells"), F.col(f"_i_{f}")) if f in found else F.lit(None).cast("string")).alias(f)
            for f in INDEX_FIELDS
        ]
    else:
        data = lines.filter(F.col("line_no") > _skip(layout))
        index = {name: i for i, name in enumerate(layout.positions) if name is not None}
        cols = [
            (F.get(F.col("cells"), F.lit(index[f])) if f in index else F.lit(None).cast("string")).alias(f)
            for f in INDEX_FIELDS
        ]
    return data.select("file_id", "utility", "path", "line_no", "last_line_no", "cells", *cols)


def _present(c: str) -> Column:
    return F.coalesce(F.col(c) != "", F.lit(False))


def _datetime(layout: Layout) -> Column:
    if layout.combined_datetime:
        parts = F.split(F.trim(F.col("datetime")), " ")
        date_text, time_text = F.get(parts, 0), F.get(parts, 1)
    else:
        date_text, time_text = F.col("date"), F.col("time")
    if layout.hour_suffix:
        time_text = C.hour_label(time_text)
    if layout.excel_serial_date:
        day = C.excel_serial_date(date_text)
    elif layout.yearless_dates:
        day = C.repair_yearless_date(date_text, F.col("path"), layout.date_format, layout.fiscal_start_month)
    else:
        day = F.try_to_date(date_text, layout.date_format)
    return C.grid_timestamp(day, time_text)


def strict_violations(lines: DataFrame, layout: Layout, files_bounded: bool = True) -> DataFrame:
    """Data lines with a blank or non-integer reading cell: (utility, file_id, path, line_no)."""
    named = _named_cells(lines.filter(F.col("error").isNull()), layout, files_bounded)
    bad = F.lit(False)
    for c in READINGS:
        bad = bad | ~C.is_integer_text(F.col(c))
    return named.filter(bad).select("utility", "file_id", "path", "line_no")


def _used_fields(layout: Layout) -> set[str]:
    if layout.has_header:
        return {c for _, _, c in layout.header} | {c for _, c in layout.header_positions}
    return {c for c in layout.positions if c is not None}


def load_layout(lines: DataFrame, layout: Layout, files_bounded: bool = True,
                keep_file_id: bool = False) -> DataFrame:
    """Supply rows from the decoded lines of one layout's files (error rows are ignored).

    Returns ``utility, path, datetime``, the twelve readings and ``total_supply``
    in the area's own unit, one row per kept data line, repeats kept.
    ``files_bounded`` says the number of files was checked small enough for
    per-file tables (column maps, last rows) to be broadcast.
    """
    good = lines.filter(F.col("error").isNull())
    named = _named_cells(good, layout, files_bounded)
    used = _used_fields(layout)
    if layout.drop_last_row:
        named = named.filter(F.col("line_no") < F.col("last_line_no"))
    if layout.drop_blank_lines:
        named = named.filter(~F.forall("cells", lambda x: x == ""))
    if layout.fill_date_down:
        w = Window.partitionBy("file_id").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
        filled = F.last(F.when(F.col("date") != "", F.col("date")), ignorenulls=True).over(w)
        named = named.withColumn("date", filled)
    if layout.drop_any_empty:
        keep = F.lit(True)
        for c in [f for f in TIME_FIELDS + tuple(SUPPLY_VALUES) if f in used]:
            keep = keep & _present(c)
        named = named.filter(keep)
    if layout.min_present is not None:
        count = sum((_present(c).cast("int") for c in layout.present_columns), F.lit(0))
        named = named.filter(count >= layout.min_present)
    if layout.drop_without_timestamp:
        named = named.filter(_present("datetime"))
    if layout.strict_integers:
        # Areas are a dimension (one row per area), so the failed set is broadcast.
        bad_areas = strict_violations(good, layout, files_bounded).select("utility").distinct()
        named = named.join(F.broadcast(bad_areas), "utility", "left_anti")

    values = {}
    for c in SUPPLY_VALUES:
        if c in layout.zero_columns:
            values[c] = F.lit(0.0)
            continue
        if c not in used:
            values[c] = F.lit(None).cast("double")
            continue
        cell = F.col(c)
        if layout.blank_is_zero:
            cell = F.when(F.coalesce(cell, F.lit("")) == "", F.lit("0")).otherwise(cell)
        if c in layout.dash_is_zero:
            cell = C.dash_to_zero(cell)
        number = C.to_number(C.strip_thousands(cell))
        if c in layout.truncate:
            number = C.truncate_reading(number)
        values[c] = number
    lead = ["file_id"] if keep_file_id else []
    return named.select(
        *lead, "utility", "path", _datetime(layout).alias("datetime"), *[values[c].alias(c) for c in SUPPLY_VALUES]
    )


def load_area_reports(landed: DataFrame, grid_areas: DataFrame, layout: Layout | str) -> DataFrame:
    """Load the newest fetch of every report of the areas using ``layout``."""
    lay = LAYOUTS[layout] if isinstance(layout, str) else layout
    lines, bounded = area_report_lines(landed, grid_areas, lay)
    return load_layout(lines, lay, bounded)


def area_report_lines(landed: DataFrame, grid_areas: DataFrame, layout: Layout) -> tuple[DataFrame, bool]:
    """Decoded lines of the newest fetch of every report of one layout, as :func:`layout_lines` gives them for all."""
    files, bounded = layout_files(landed, grid_areas, layout)
    return decode_checkpointed(files, (layout.kind,), bounded, (layout,)), bounded


def layout_lines(landed: DataFrame, grid_areas: DataFrame,
                 fetches: tuple[DataFrame, bool] | None = None) -> tuple[DataFrame, bool]:
    """Decoded lines of the newest fetch of every report, tagged with the area's layout.

    Decoded once for all layouts and checkpointed; also returns whether the file
    count allows broadcasting per-file tables. ``fetches`` names other fetches to
    decode: their ``file_id`` and whether their number passed the size check.
    """
    areas = grid_areas.select("utility", "layout")
    ids, bounded = newest_fetch_ids(landed) if fetches is None else fetches
    files = landed.join(ids, "file_id", "left_semi").join(areas, "utility")
    return decode_checkpointed(files, files_bounded=bounded), bounded

"""Ready-to-run queries over a folder of stored tables.

Each function takes a ``SparkSession`` and the folder holding the tables
(``grid_areas.parquet``, ``supply_hourly.parquet``, ...) and returns a DataFrame.
Parameters have defaults that cover the whole stored history, so every query
runs over the complete tables. Queries that serve one area's readers take its ``utility``;
only that area's rows are then read, and an unknown area is a ``ValueError``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from gridmix.operators import calendar_model as _calendar
from gridmix.operators import calibration as _calibration
from gridmix.operators import documents as _documents
from gridmix.operators import factors as _factors
from gridmix.operators import intensity as _intensity
from gridmix.operators import profiles as _profiles
from gridmix.operators import schedule as _schedule
from gridmix.operators import storage as _storage
from gridmix.operators import supply as _supply
from gridmix.operators import vintages as _vintages
from gridmix.plans import monthly as _monthly
from gridmix.plans import publish as _publish
from gridmix.plans import refresh as _refresh
from gridmix.plans import snapshots as _snapshots
from gridmix.schemas import SUPPLY_VALUES
from gridmix.session import job_folder
from gridmix.sources import landed as _landed
from gridmix.sources import links as _links
from gridmix.sources import quarantine as _quarantine
from gridmix.streaming import files as _stream_files
from gridmix.streaming import forecasts as _stream_forecasts
from gridmix.streaming import supply as _stream_supply
from gridmix.sources.tables import read_forecasts, read_generation, read_table

# Date ranges have no default ends: a start alone means that day, neither means all stored rows.
PREDICTION_YEAR = 2030
CURRENT_YEAR = 2026
PUBLISHED_FROM = 2024
GRID_YEAR = 2030
AS_OF = "2024-03-01 00:00:00"
GREENEST_K = 3
IMPORT_WINDOW_HOURS = 24
LOAD_HOURS = 4
RUN_TIME = "2024-07-02 00:00:00"
RUN_DATE = "2024-07-02"
RESTORE_DATE = "2024-07-01"
FORECAST_RUN_TIME = "2024-04-01 00:00:00"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _only(utility: str | None) -> list[str] | None:
    return None if utility is None else [utility]


def _supply_and_areas(spark: SparkSession, root: str, utility: str | None = None) -> tuple[DataFrame, DataFrame]:
    return read_generation(spark, root, _only(utility)), _t(spark, root, "grid_areas")


# ---- factors and intensity -------------------------------------------------

def emission_factors(spark: SparkSession, root: str) -> DataFrame:
    """The nine emission factors of each area."""
    return _factors.emission_factors(_t(spark, root, "grid_areas"))


def factors_from_json(spark: SparkSession, root: str) -> DataFrame:
    """Per-area factors from each stored lifecycle factor document."""
    return _factors.factors_from_json(_t(spark, root, "factor_docs"), _t(spark, root, "grid_areas"))


def hourly_intensity(spark: SparkSession, root: str, utility: str | None = None) -> DataFrame:
    """Carbon intensity of every stored supply hour."""
    return _intensity.hourly_intensity(*_supply_and_areas(spark, root, utility))


def signed_intensity(spark: SparkSession, root: str) -> DataFrame:
    """Older signed-flow intensity over the reported total."""
    return _intensity.signed_intensity(_t(spark, root, "supply_hourly"), _t(spark, root, "grid_areas"))


def historic_intensity(spark: SparkSession, root: str, start_date: str | None = None,
                       end_date: str | None = None, utility: str | None = None) -> DataFrame:
    """Hourly intensity over an inclusive range of days."""
    return _intensity.historic_intensity(*_supply_and_areas(spark, root, utility), start_date, end_date)


# ---- profiles ---------------------------------------------------------------

def _average(spark: SparkSession, root: str, breakdown: str, utility: str | None) -> DataFrame:
    return _profiles.average_day(*_supply_and_areas(spark, root, utility), breakdown)


def average_day(spark: SparkSession, root: str, utility: str | None = None) -> DataFrame:
    """Mean intensity per area and hour of day."""
    return _average(spark, root, "hour", utility)


def average_day_by_year(spark: SparkSession, root: str, utility: str | None = None) -> DataFrame:
    """Average day per calendar year."""
    return _average(spark, root, "year", utility)


def average_day_by_month(spark: SparkSession, root: str, utility: str | None = None) -> DataFrame:
    """Average day per calendar month, years pooled."""
    return _average(spark, root, "month", utility)


def average_day_by_month_and_year(spark: SparkSession, root: str, utility: str | None = None) -> DataFrame:
    """Average day per year and month."""
    return _average(spark, root, "month_and_year", utility)


def average_day_by_month_and_weekday(spark: SparkSession, root: str, utility: str | None = None) -> DataFrame:
    """Average day per month and weekday, years pooled."""
    return _average(spark, root, "month_and_weekday", utility)


def average_day_by_year_month_and_weekday(spark: SparkSession, root: str, utility: str | None = None) -> DataFrame:
    """Average day per year, month and weekday."""
    return _average(spark, root, "year_month_and_weekday", utility)


def calendar_grid(spark: SparkSession, root: str, year: int = GRID_YEAR) -> DataFrame:
    """Observed month, weekday and hour combinations per area, stamped with ``year``."""
    return _profiles.calendar_grid(_t(spark, root, "supply_hourly"), year)


def column_means_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Mean readings and intensities per area and hour of day."""
    return _profiles.column_means(_t(spark, root, "supply_hourly"), _t(spark, root, "grid_areas"), "hour")


def column_means_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Mean readings and intensities per area and month."""
    return _profiles.column_means(_t(spark, root, "supply_hourly"), _t(spark, root, "grid_areas"), "month")


def hour_month_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Mean intensity by hour of day (rows) and month (columns m1..m12)."""
    return _profiles.hour_month_matrix(_t(spark, root, "supply_hourly"), _t(spark, root, "grid_areas"))


def holiday_vs_workday_profile(spark: SparkSession, root: str) -> DataFrame:
    """Average day split into holidays, weekends and workdays."""
    return _profiles.holiday_vs_workday_profile(
        _t(spark, root, "supply_hourly"), _t(spark, root, "grid_areas"), _t(spark, root, "holidays")
    )


def legacy_clock_average_day(spark: SparkSession, root: str) -> DataFrame:
    """Average day with zoned-report areas bucketed by UTC hour."""
    return _profiles.legacy_clock_average_day(_t(spark, root, "supply_hourly"), _t(spark, root, "grid_areas"))


# ---- documents --------------------------------------------------------------

def _document(spark: SparkSession, root: str, breakdown: str, utility: str | None) -> DataFrame:
    rows = _intensity.intensity_rows(*_supply_and_areas(spark, root, utility))
    return _documents.average_document(rows, breakdown)


def average_day_document(spark: SparkSession, root: str, utility: str | None = None) -> DataFrame:
    """Average day per area as a document of hourly records."""
    return _document(spark, root, "hour", utility)


def average_by_year_document(spark: SparkSession, root: str, utility: str | None = None) -> DataFrame:
    """Average day per year as a document grouped by year."""
    return _document(spark, root, "year", utility)


def average_by_month_document(spark: SparkSession, root: str, utility: str | None = None) -> DataFrame:
    """Average day per month as a document grouped by month."""
    return _document(spark, root, "month", utility)


def average_by_month_and_weekday_document(spark: SparkSession, root: str, utility: str | None = None) -> DataFrame:
    """Average day as nested maps month -> weekday -> records."""
    return _document(spark, root, "month_and_weekday", utility)


def average_by_month_and_year_document(spark: SparkSession, root: str, utility: str | None = None) -> DataFrame:
    """Average day as nested maps year -> month -> records."""
    return _document(spark, root, "month_and_year", utility)


def average_by_year_month_and_weekday_document(spark: SparkSession, root: str, utility: str | None = None) -> DataFrame:
    """Average day as nested maps year -> month -> weekday -> records."""
    return _document(spark, root, "year_month_and_weekday", utility)


def historic_document(spark: SparkSession, root: str, start_date: str | None = None,
                      end_date: str | None = None, utility: str | None = None) -> DataFrame:
    """Hourly intensity of a date range as one ordered record list per area."""
    return _documents.historic_document(*_supply_and_areas(spark, root, utility), start_date, end_date)


def publish_api_documents(spark: SparkSession, root: str, current_year: int = PUBLISHED_FROM, site: str | None = None) -> DataFrame:
    """Stores every response of the read API for all areas as JSON documents and returns them.

    ``site`` is the folder of an earlier run, whose documents are then replaced.
    """
    site = site or job_folder(spark, "api_documents")
    _publish.publish_documents(*_supply_and_areas(spark, root), _t(spark, root, "forecast_log"), site, current_year)
    return _publish.read_documents(spark, site)


# ---- supply history ----------------------------------------------------------

def current_supply(spark: SparkSession, root: str) -> DataFrame:
    """One current row per area and hour, written as a table and read back."""
    resolved = _supply.current_supply(_t(spark, root, "supply_hourly"))
    path = job_folder(spark, "current_supply")
    resolved.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def complete_hourly_series(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free hourly intensity per area, gaps interpolated."""
    return _supply.complete_hourly_series(*_supply_and_areas(spark, root))


def hourly_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing hours per area."""
    return _supply.hourly_gap_report(_t(spark, root, "supply_hourly"))


def supply_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Data-quality profile of the stored history per area."""
    return _supply.supply_quality_report(_t(spark, root, "supply_hourly"))


def intensity_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Every carbon intensity an hour has had, with the period in which it was current."""
    return _supply.intensity_revisions(*_supply_and_areas(spark, root))


def late_correction_report(spark: SparkSession, root: str) -> DataFrame:
    """Late re-reports per area and month."""
    return _supply.late_correction_report(_t(spark, root, "supply_hourly"))


def export_supply_json(spark: SparkSession, root: str) -> DataFrame:
    """Stored history as numbered JSON records, written as JSON lines per area and read back."""
    records = _supply.export_records(_t(spark, root, "supply_hourly"))
    path = job_folder(spark, "supply_json")
    _supply.write_supply_json(records, path)
    return _supply.read_supply_json(spark, path)


def distinct_hours_approx(spark: SparkSession, root: str) -> DataFrame:
    """Row count and approximate distinct hours per area."""
    return _supply.distinct_hours_approx(_t(spark, root, "supply_hourly"))


# ---- analytics -------------------------------------------------------------


def pumped_storage_carbon_carry(spark: SparkSession, root: str) -> DataFrame:
    """Reservoir balance per area and hour and the intensity of discharged storage energy."""
    return _storage.pumped_storage_carbon_carry(*_supply_and_areas(spark, root))


# ---- forecast log ----------------------------------------------------------

def latest_forecast(spark: SparkSession, root: str, start_date: str | None = None,
                    end_date: str | None = None, utility: str | None = None) -> DataFrame:
    """Newest stored forecast per area and hour in a day range."""
    return _vintages.latest_forecast(read_forecasts(spark, root, _only(utility)), start_date, end_date)


def forecast_as_of(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The forecast that was newest at a past instant."""
    return _vintages.forecast_as_of(_t(spark, root, "forecast_log"), as_of)


def newest_vintage(spark: SparkSession, root: str) -> DataFrame:
    """Newest vintage per area and forecast hour."""
    return _vintages.newest_vintage(_t(spark, root, "forecast_log"))


def lowest_carbon_window(spark: SparkSession, root: str, duration_hours: int = LOAD_HOURS) -> DataFrame:
    """Cleanest block of consecutive hours per area and day in the newest forecast."""
    return _vintages.lowest_carbon_window(_t(spark, root, "forecast_log"), duration_hours)


def storage_schedule(spark: SparkSession, root: str, capacity_kwh: int = 4, efficiency: float = 0.8) -> DataFrame:
    """When to charge and discharge a battery so that it saves the most carbon over the newest forecast."""
    return _schedule.storage_schedule(_t(spark, root, "forecast_log"), capacity_kwh, efficiency)


def calibrated_forecast(spark: SparkSession, root: str, confidence_level: float = 0.95) -> DataFrame:
    """Newest forecast of the hours to come, corrected by earlier errors at the same lead."""
    return _calibration.calibrated_forecast(_t(spark, root, "forecast_log"), *_supply_and_areas(spark, root), confidence_level)


def forecast_runs(spark: SparkSession, root: str) -> DataFrame:
    """Inventory of forecast runs."""
    return _vintages.forecast_runs(_t(spark, root, "forecast_log"))


def forecast_vintage_spread(spark: SparkSession, root: str) -> DataFrame:
    """Disagreement between vintages per area and forecast hour."""
    return _vintages.forecast_vintage_spread(_t(spark, root, "forecast_log"))


def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Forecast error against realised intensity per area and lead day."""
    return _vintages.forecast_accuracy(_t(spark, root, "forecast_log"), *_supply_and_areas(spark, root))


def forecast_interval_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of realised hours inside the stored prediction intervals, per area."""
    return _vintages.forecast_interval_coverage(_t(spark, root, "forecast_log"), *_supply_and_areas(spark, root))


# ---- landed files and loaders ------------------------------------------------

def decode_report_lines(spark: SparkSession, root: str, job: str | None = None) -> DataFrame:
    """Every line of every landed CSV fetch, split into cells; ``rejects`` in the job's folder lists undecodable files."""
    return _landed.decode_report_lines(_t(spark, root, "landed_files"), job or job_folder(spark, "decode_report_lines"))


def read_workbook_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every first-sheet row of every landed workbook."""
    return _landed.read_workbook_rows(_t(spark, root, "landed_files"))


def duplicate_file_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Paths fetched more than once and whether their content changed."""
    return _landed.duplicate_file_fetches(_t(spark, root, "landed_files"))


def quarantine_bad_files(spark: SparkSession, root: str) -> DataFrame:
    """Current landed files a load must reject, with the reason."""
    return _quarantine.quarantine_bad_files(_t(spark, root, "landed_files"), _t(spark, root, "grid_areas"))


def extract_file_links(spark: SparkSession, root: str, pattern: str = _links.DEFAULT_LINK_PATTERN) -> DataFrame:
    """Report-file links in landed index pages."""
    return _links.extract_file_links(_t(spark, root, "index_pages"), pattern)


def file_manifest(spark: SparkSession, root: str, sorted: bool = False) -> DataFrame:
    """Each area's report files from its newest index page, marking landed ones."""
    return _links.file_manifest(_t(spark, root, "index_pages"), _t(spark, root, "landed_files"), sorted)


def report_download_list(spark: SparkSession, root: str, fixed_files: list[tuple[str, str]] | None = None) -> DataFrame:
    """Report files to fetch per area: links of its newest index page, then its fixed files."""
    return _links.report_download_list(_t(spark, root, "index_pages"), _t(spark, root, "grid_areas"),
                                       _t(spark, root, "landed_files"), fixed_files)


# ``job`` is a new folder for what a load reports: its ``rejects`` lists skipped files and those that failed their area.

def _load(spark: SparkSession, root: str, layout: str, job: str | None) -> DataFrame:
    rows, rejects = _refresh.load_reports(_t(spark, root, "landed_files"), _t(spark, root, "grid_areas"), layout)
    rejects.write.parquet(f"{job or job_folder(spark, f'load_{layout}')}/rejects")
    return rows


def load_twocol_ascii(spark: SparkSession, root: str, job: str | None = None) -> DataFrame:
    """Supply rows from twocol_ascii reports."""
    return _load(spark, root, "twocol_ascii", job)


def load_twocol_strict(spark: SparkSession, root: str, job: str | None = None) -> DataFrame:
    """Supply rows from twocol_strict reports (areas with a non-integer cell fail)."""
    return _load(spark, root, "twocol_strict", job)


def load_dayfill_total(spark: SparkSession, root: str, job: str | None = None) -> DataFrame:
    """Supply rows from dayfill_total reports."""
    return _load(spark, root, "dayfill_total", job)


def load_onecol_zoned(spark: SparkSession, root: str, job: str | None = None) -> DataFrame:
    """Supply rows from onecol_zoned reports."""
    return _load(spark, root, "onecol_zoned", job)


def load_positional_wide(spark: SparkSession, root: str, job: str | None = None) -> DataFrame:
    """Supply rows from positional_wide reports."""
    return _load(spark, root, "positional_wide", job)


def load_yearless(spark: SparkSession, root: str, job: str | None = None) -> DataFrame:
    """Supply rows from yearless reports."""
    return _load(spark, root, "yearless", job)


def load_positional_sparse(spark: SparkSession, root: str, job: str | None = None) -> DataFrame:
    """Supply rows from positional_sparse reports."""
    return _load(spark, root, "positional_sparse", job)


def load_blankhead_da(spark: SparkSession, root: str, job: str | None = None) -> DataFrame:
    """Supply rows from blankhead_da reports."""
    return _load(spark, root, "blankhead_da", job)


def load_onecol_reordered(spark: SparkSession, root: str, job: str | None = None) -> DataFrame:
    """Supply rows from onecol_reordered reports."""
    return _load(spark, root, "onecol_reordered", job)


def load_workbook_da(spark: SparkSession, root: str, job: str | None = None) -> DataFrame:
    """Supply rows from workbook_da reports."""
    return _load(spark, root, "workbook_da", job)


def landed_vs_stored_hours(spark: SparkSession, root: str) -> DataFrame:
    """Per area, loaded report hours new to the stored history or overlapping it."""
    rows, _ = _refresh.loaded_rows(_t(spark, root, "landed_files"), _t(spark, root, "grid_areas"))
    return _supply.landed_vs_stored_hours(rows, _t(spark, root, "supply_hourly"))


def _snapshot_history(spark: SparkSession, root: str, folder: str) -> str:
    _snapshots.write_snapshot_history(_t(spark, root, "landed_files"), _t(spark, root, "grid_areas"), f"{folder}/snapshots")
    return f"{folder}/snapshots"


def load_summary_history(spark: SparkSession, root: str, job: str | None = None) -> DataFrame:
    """Rows loaded and hours covered per area and run date, from the snapshots of every past load.

    ``job`` is the folder of an earlier run, whose snapshots are then replaced.
    """
    return _snapshots.load_summary_history(spark, _snapshot_history(spark, root, job or job_folder(spark, "load_summary_history")))


def refresh_history_by_month(spark: SparkSession, root: str, run_time: str = RUN_TIME, history: str | None = None) -> DataFrame:
    """Loads current reports into a history stored by area and month; returns what happened to each month.

    ``history`` is the folder of such a history; without it a copy of the stored rows is made first.
    """
    if history is None:
        history = job_folder(spark, "history_by_month")
        _monthly.write_load(_t(spark, root, "supply_hourly"), history)
    return _monthly.refresh_history(_t(spark, root, "landed_files"), _t(spark, root, "grid_areas"), history, run_time)


# ---- models ----------------------------------------------------------------


def fit_calendar_model(spark: SparkSession, root: str) -> DataFrame:
    """Calendar regression coefficients per area, stored and read back."""
    coefficients = _calendar.fit_calendar_model(*_supply_and_areas(spark, root))
    path = job_folder(spark, "calendar_model")
    _calendar.store_coefficients(coefficients, path)
    return spark.read.parquet(path).select("utility", "term", "coefficient")


def year_prediction(spark: SparkSession, root: str, year: int = PREDICTION_YEAR,
                    current_year: int = CURRENT_YEAR, utility: str | None = None) -> DataFrame:
    """Predicted average day of a future year for each observed month, weekday and hour."""
    _calendar.check_prediction_year(year, current_year)
    supply, areas = _supply_and_areas(spark, root, utility)
    return _calendar.year_prediction(supply, _calendar.fit_calendar_model(supply, areas), year, current_year)


def prediction_document(spark: SparkSession, root: str, year: int = PREDICTION_YEAR,
                        current_year: int = CURRENT_YEAR, utility: str | None = None) -> DataFrame:
    """A future year's predicted average day as month -> weekday -> records per area."""
    return _documents.prediction_documents(year_prediction(spark, root, year, current_year, utility)).select(
        "utility", "prediction_year", "carbon_intensity_by_month_and_weekday")


# ---- streaming ---------------------------------------------------------------
# ``job`` is the folder of an earlier run to continue from; without it a run starts anew in its own folder.

def stream_hourly_intensity(spark: SparkSession, root: str, job: str | None = None) -> DataFrame:
    """Current intensity per area and hour, maintained by a stream over the supply table."""
    return _stream_supply.stream_hourly_intensity(
        spark, root, "supply_hourly.parquet", _t(spark, root, "grid_areas"), job or job_folder(spark, "stream_intensity")
    )


def stream_average_day(spark: SparkSession, root: str, job: str | None = None) -> DataFrame:
    """Average day per area, maintained by a stream over the supply table."""
    return _stream_supply.stream_average_day(
        spark, root, "supply_hourly.parquet", _t(spark, root, "grid_areas"), job or job_folder(spark, "stream_average_day")
    )


def stream_latest_forecast(spark: SparkSession, root: str, job: str | None = None) -> DataFrame:
    """Newest forecast per area and hour, maintained by a stream over the forecast log."""
    return _stream_forecasts.stream_latest_forecast(
        spark, root, "forecast_log.parquet", job or job_folder(spark, "stream_latest_forecast")
    )


def stream_file_ingest(spark: SparkSession, root: str, job: str | None = None) -> DataFrame:
    """Loaded rows of each path's newest fetch, maintained by a stream over landed files."""
    return _stream_files.stream_file_ingest(
        spark, root, "landed_files.parquet", _t(spark, root, "grid_areas"), job or job_folder(spark, "stream_file_ingest")
    )

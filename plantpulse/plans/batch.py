"""Batch jobs over a tables directory.

Each job takes a session and a folder holding the layer tables
(``landing_files``, ``bronze_readings``, ``silver_readings``, ``gold_windows``,
each ``<name>.parquet``) and returns the result as a DataFrame; nothing is
collected. Reads go through the layer schemas, so Catalyst prunes columns and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.operators import cleaning, incidents, ingestion, outcomes, reports, rolling, windows
from plantpulse.plans import backfill, dashboard, live_board, watermark
from plantpulse.schema import AUDIT_FILES, BRONZE, LANDING_FILES
from plantpulse.session import work_dir
from plantpulse.sources import decode_readings, read_layer, table_path

# Instant that the ingestion KPI is evaluated at when no other is given to the job.
KPI_AS_OF = None


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_layer(spark, table_path(tables_dir, "bronze"), "bronze")


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_layer(spark, table_path(tables_dir, "silver"), "silver")


def gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_layer(spark, table_path(tables_dir, "gold"), "gold")


def landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_layer(spark, table_path(tables_dir, "landing"), LANDING_FILES)


def audited(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The landed files and the bronze table of a plant whose ingestion is to be checked."""
    return (read_layer(spark, table_path(tables_dir, "audit_files"), AUDIT_FILES),
            read_layer(spark, table_path(tables_dir, "audit_bronze"), BRONZE))


# Gold windows -------------------------------------------------------------------------


def window_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch gold over silver: 5-minute windows sliding by 1 minute per device."""
    return windows.window_stats(silver(spark, tables_dir))


def tumbling_window_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-overlapping 5-minute windows per device, with reading counts."""
    return windows.tumbling_window_stats(silver(spark, tables_dir))


def critical_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored gold windows flagged CRITICAL, newest first."""
    return reports.critical_windows(gold(spark, tables_dir))


def overheat_incidents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlapping CRITICAL windows merged into one incident each."""
    return incidents.overheat_incidents(gold(spark, tables_dir))


def alerts_by_device_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CRITICAL gold windows per device."""
    return reports.alerts_by_device(gold(spark, tables_dir))


def temperature_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windowed mean temperature series per device."""
    return reports.temperature_trend(gold(spark, tables_dir))


# Cleaning ---------------------------------------------------------------------------


def parse_event_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze with event-time text replaced by its UTC instant (null if invalid)."""
    return cleaning.with_event_time(bronze(spark, tables_dir))


def clean_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver step over a bronze snapshot."""
    return cleaning.clean_readings(bronze(spark, tables_dir))


def rejected_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows that cleaning removes, with the first failed rule."""
    return cleaning.rejected_readings(bronze(spark, tables_dir))


def reading_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows flagged hot, corrupt and warned."""
    return cleaning.reading_flags(bronze(spark, tables_dir))


def health_band_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver readings labelled OVERHEAT ALERT / WARM / OK."""
    return rolling.with_health_band(silver(spark, tables_dir))


def decode_reading_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed file bodies decoded into one typed row per reading element."""
    return decode_readings(landing(spark, tables_dir), keep=["file_path"])


# Ingestion checks -------------------------------------------------------------------


def landing_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each landed file reached bronze whole and only once."""
    return ingestion.landing_reconciliation(*audited(spark, tables_dir))


def bronze_repair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze with every landed reading exactly once, written as a new table."""
    repaired = ingestion.repair_bronze(*audited(spark, tables_dir))
    path = work_dir(spark, "bronze-repaired")
    repaired.write.parquet(path)
    return read_layer(spark, path, repaired.schema)


def schema_drift_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and value types that devices send, and which of them bronze loses."""
    return ingestion.schema_drift_report(landing(spark, tables_dir))


# Reports ---------------------------------------------------------------------------


def file_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze records and ingestion times per source file, newest first."""
    return reports.file_audit(bronze(spark, tables_dir))


def file_quality_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: records, clean rows and failures per rule."""
    return reports.file_quality_audit(bronze(spark, tables_dir))


def device_overview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean readings per device and status with 2-place means."""
    return reports.device_overview(silver(spark, tables_dir))


def device_fault_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: bronze readings and hot, corrupt and warned counts."""
    return reports.device_fault_counts(bronze(spark, tables_dir))


def ingested_last_hour_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str | None = KPI_AS_OF) -> DataFrame:
    """Bronze records ingested in the hour up to ``as_of`` (default: now)."""
    return reports.ingested_within(bronze(spark, tables_dir), as_of)


def layer_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files landed and rows held in each layer."""
    return reports.layer_counts(bronze(spark, tables_dir), silver(spark, tables_dir), gold(spark, tables_dir))


def layer_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed rows of the silver layer; empty with silver's columns when absent."""
    return silver(spark, tables_dir)


def layer_preview_job(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """A handful of silver rows for inspection."""
    return reports.preview(silver(spark, tables_dir), n)


def latest_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five newest clean readings."""
    return reports.latest_readings(silver(spark, tables_dir))


def latest_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most recently ingested files with record counts."""
    return reports.latest_files(bronze(spark, tables_dir))


# Device history ------------------------------------------------------------------


def rolling_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling 15-reading statistics for every silver reading."""
    return rolling.rolling_stats(silver(spark, tables_dir))


def rolling_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling 15-reading alert for every silver reading."""
    return rolling.rolling_alerts(silver(spark, tables_dir))


def current_device_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's newest rolling row."""
    return rolling.current_summary(silver(spark, tables_dir))


def fleet_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's latest reading and health band."""
    return rolling.fleet_status(silver(spark, tables_dir))


def fleet_band_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices per health band of their latest reading."""
    return reports.band_counts(rolling.fleet_status(silver(spark, tables_dir)))


def recent_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's last 15 temperatures, oldest first."""
    return rolling.recent_series(silver(spark, tables_dir))


def reading_counters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw, clean, filtered and rolling-alert totals over bronze."""
    return outcomes.reading_counters(bronze(spark, tables_dir))


def file_outcome_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ANOMALY / CORRUPT / NORMAL verdict per source file."""
    return outcomes.file_outcome(bronze(spark, tables_dir))


# Watermark trace -------------------------------------------------------------------


def late_reading_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each silver reading with the watermark it met and its closed windows."""
    return watermark.late_reading_report(silver(spark, tables_dir))


def watermark_progress_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold stream's watermark, drops and closed windows per batch."""
    return watermark.watermark_progress(silver(spark, tables_dir))


def alert_delay_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the gold stream raised the alert of each overheated reading, if at all."""
    return watermark.alert_delay_report(silver(spark, tables_dir))


def clock_fault_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices whose clocks run ahead, and the data that each made the gold stream drop."""
    return watermark.clock_fault_report(silver(spark, tables_dir))


# Rebuild and dashboard -------------------------------------------------------------


def gold_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rebuilt in one batch from the bronze snapshot, in place of the rows of
    a working copy of the gold table."""
    return backfill.backfill_gold(spark, bronze(spark, tables_dir), gold(spark, tables_dir))


def lost_reading_recovery_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rebuilt from the landed files with the readings lost for their form; gold is rebuilt from it."""
    return backfill.rebuild_from_landing(spark, landing(spark, tables_dir))[0]


def dashboard_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dashboard report and widget over the current layer files, as one long
    frame. The ingestion count covers the hour up to the newest bronze batch, so
    a refresh of unchanged layers gives the same rows."""
    ingested = bronze(spark, tables_dir)
    newest = ingested.agg(F.date_format(F.max("_ingested_time"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")).first()[0]
    panels = dashboard.refresh_dashboard(
        spark, ingested, silver(spark, tables_dir), gold(spark, tables_dir), newest, ordered=False)
    return dashboard.dashboard_panels(panels)


def live_board_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live board after each ingested file: counters, verdict and the devices that the file touched."""
    return live_board.board_timeline(bronze(spark, tables_dir))


def device_gap_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: readings, first and last reading, longest silence between readings."""
    return rolling.gap_report(silver(spark, tables_dir))

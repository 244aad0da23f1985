"""Reports over the layers: file audits, device summaries, alert widgets,
counters and small panels.

All grouping here is on columns with map-side partial aggregation, so a device
or file holding a large share of rows is pre-combined before the shuffle.
Top-k panels use ``orderBy().limit()``, which Spark plans as a per-partition
top-k followed by a single merge of k rows per partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.functions import exact_mean
from plantpulse.functions.measures import is_hot
from plantpulse.operators.cleaning import (
    REJECT_DEVICE,
    REJECT_HUMIDITY,
    REJECT_TIMESTAMP,
    reject_reason,
)
from plantpulse.schema import ALERT_THRESHOLD, BAND_OK, BAND_OVERHEAT, BAND_WARM, CRITICAL


def file_audit(bronze: DataFrame) -> DataFrame:
    """Per source file: bronze rows produced and first and last ingestion time,
    newest ingestion first."""
    return (
        bronze.groupBy("_input_file_name")
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.min("_ingested_time").alias("ingestion_start"),
            F.max("_ingested_time").alias("ingestion_end"),
        )
        .orderBy(F.col("ingestion_end").desc())
    )


def file_quality_audit(bronze: DataFrame) -> DataFrame:
    """Per source file: rows, rows passing cleaning and rows failing each rule
    (each row counted under its first failed rule), and the last ingestion time."""
    reason = reject_reason()
    return bronze.select("_input_file_name", "_ingested_time", reason.alias("_reason")).groupBy(
        "_input_file_name"
    ).agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_if(F.col("_reason").isNull()).alias("clean_count"),
        F.count_if(F.col("_reason") == F.lit(REJECT_DEVICE)).alias("bad_device"),
        F.count_if(F.col("_reason") == F.lit(REJECT_TIMESTAMP)).alias("bad_timestamp"),
        F.count_if(F.col("_reason") == F.lit(REJECT_HUMIDITY)).alias("bad_humidity"),
        F.max("_ingested_time").alias("ingestion_end"),
    )


def device_overview(silver: DataFrame) -> DataFrame:
    """Per device and reported status: readings, and 2-place mean temperature and
    humidity; ordered by device."""
    return (
        silver.groupBy("device_id", "status")
        .agg(
            F.count(F.lit(1)).alias("total_readings"),
            exact_mean("temperature", 2).alias("avg_temp"),
            exact_mean("humidity", 2).alias("avg_humidity"),
        )
        .orderBy(F.col("device_id").asc_nulls_first())
    )


def device_fault_counts(bronze: DataFrame, hot: float = ALERT_THRESHOLD) -> DataFrame:
    """Per device (null is a group of its own): readings and how many were hot
    (raw temperature), corrupt (no humidity) or warned (status 'WARNING')."""
    return bronze.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(is_hot("temperature", hot)).alias("hot_readings"),
        F.count_if(F.col("humidity").isNull()).alias("corrupt_readings"),
        F.count_if(F.coalesce(F.col("status") == F.lit("WARNING"), F.lit(False))).alias("warned_readings"),
    )


def critical_windows(gold: DataFrame) -> DataFrame:
    """Gold windows flagged CRITICAL as stored, without humidity, newest first."""
    return (
        gold.filter(F.col("alert_status") == F.lit(CRITICAL))
        .select("device_id", "window_start", "window_end", "avg_temperature", "max_temperature", "alert_status")
        .orderBy(F.col("window_start").desc())
    )


def alerts_by_device(gold: DataFrame) -> DataFrame:
    """Number of CRITICAL gold windows per device; devices without one are absent."""
    return (
        gold.filter(F.col("alert_status") == F.lit(CRITICAL))
        .groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("critical_windows"))
    )


def temperature_trend(gold: DataFrame, ordered: bool = True) -> DataFrame:
    """Windowed mean temperature per device over window start, one point per
    window (stored repeats collapse), ordered by device then time if wanted."""
    points = gold.select("device_id", "window_start", "avg_temperature").distinct()
    return points.orderBy(F.col("device_id").asc_nulls_first(), F.col("window_start").asc()) if ordered else points


def _as_of_column(as_of: dt.datetime | str | Column | None) -> Column:
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        return F.to_timestamp(F.lit(as_of))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return F.lit(as_of).cast("timestamp")


def ingested_within(
    bronze: DataFrame,
    as_of: dt.datetime | str | Column | None = None,
    span: str = "1 hour",
) -> DataFrame:
    """One row: bronze rows with ``as_of - span < _ingested_time <= as_of``.
    ``as_of`` defaults to the current time and is echoed back."""
    at = _as_of_column(as_of)
    t = F.col("_ingested_time")
    counted = bronze.filter((t > at - F.expr(f"INTERVAL {span}")) & (t <= at)).agg(
        F.count(F.lit(1)).alias("records_ingested")
    )
    return counted.select(at.alias("as_of"), "records_ingested")


def layer_counts(bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Four rows: files landed (distinct bronze source files) and rows held in
    bronze, silver and gold as stored."""
    files = bronze.agg(F.count_distinct("_input_file_name").alias("row_count")).select(
        F.lit("files").alias("layer"), "row_count"
    )

    def rows(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("layer"), "row_count")

    return files.unionByName(rows(bronze, "bronze")).unionByName(rows(silver, "silver")).unionByName(rows(gold, "gold"))


def band_counts(fleet: DataFrame) -> DataFrame:
    """Three rows, one per health band, counting the devices in it (0 when none)."""
    counts = fleet.agg(
        F.count_if(F.col("health_band") == F.lit(BAND_OK)).alias("ok"),
        F.count_if(F.col("health_band") == F.lit(BAND_WARM)).alias("warm"),
        F.count_if(F.col("health_band") == F.lit(BAND_OVERHEAT)).alias("overheat"),
    )
    return counts.select(
        F.expr(
            f"stack(3, '{BAND_OK}', ok, '{BAND_WARM}', warm, '{BAND_OVERHEAT}', overheat) as (health_band, devices)"
        )
    )


def preview(df: DataFrame, n: int = 10, order_by: list[Column | str] | None = None) -> DataFrame:
    """A handful of stored rows; the first ``n`` by ``order_by`` when given."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def latest_rows(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """The newest ``n`` rows, newest first, by ``order_by`` descending."""
    return df.orderBy(*[F.col(c).desc_nulls_last() for c in order_by]).limit(n)


def latest_readings(silver: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest clean readings, newest first; one device may fill them all."""
    return latest_rows(silver, ["timestamp", "_ingested_time", "_input_file_name", "_position"], n)


def latest_files(bronze: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most recently ingested source files with their record counts."""
    per_file = bronze.groupBy("_input_file_name").agg(
        F.count(F.lit(1)).alias("record_count"), F.max("_ingested_time").alias("ingestion_end")
    )
    top = per_file.orderBy(
        F.col("ingestion_end").desc_nulls_last(), F.col("_input_file_name").desc_nulls_last()
    ).limit(n)
    return top.select(
        F.substring_index(F.col("_input_file_name"), "/", -1).alias("file_name"),
        "_input_file_name",
        "record_count",
        "ingestion_end",
    )

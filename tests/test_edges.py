"""Edge rows: time formats, rounding, thresholds, nulls, NaN, damaged files and the
rolling frame. All rows are built here; device ids and files are made up."""

import datetime as dt
import os
import random
import time
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from plantpulse.plans import batch
from plantpulse.plans.backfill import backfill_gold
from plantpulse.schema import BRONZE, SILVER
from plantpulse.sources import  register_views

from helpers import norm, rows_of

NAN = float("nan")
T0 = "2024-01-01T10:00:00.000Z"


def bronze_rows(spark, rows):
    """Bronze rows from (device, time text, temperature, humidity) with lineage."""
    full = [
        (d, t, temp, hum, "OK", "file:/landing/f1.json", dt.datetime(2024, 1, 1, 10, 5, tzinfo=dt.timezone.utc), i)
        for i, (d, t, temp, hum) in enumerate(rows)
    ]
    return spark.createDataFrame(full, BRONZE)


def silver_rows(spark, rows, file="file:/landing/f1.json"):
    """Silver rows from (device, instant, temperature, humidity)."""
    full = [
        (d, t, temp, hum, "OK", file, dt.datetime(2024, 1, 1, 10, 5, tzinfo=dt.timezone.utc), i)
        for i, (d, t, temp, hum) in enumerate(rows)
    ]
    return spark.createDataFrame(full, SILVER)


def _brute_rolling(df, n):
    w = Window.partitionBy("device_id").orderBy("timestamp", "_input_file_name", "_position").rowsBetween(-(n - 1), 0)
    return df.select(
        "device_id", "timestamp", "_input_file_name", "_position",
        F.count(F.lit(1)).over(w).alias("frame_size"),
        F.max("temperature").over(w).alias("mx"),
        F.round(F.avg(F.when(~F.isnan("temperature"), F.col("temperature")).cast("decimal(30,10)")).over(w), 1).cast("double").alias("avg"),
    )


# Landed bodies made up for the test: a clean array, a bad number, a truncated
# file, an empty array, JSON Lines, a bare object and escaped text.
BODIES = [
    ("f-array", '[\n  {"device_id": "a", "timestamp": "t", "temperature": 21, "humidity": 5e1, "status": "OK", "x": 1}\n]'),
    ("f-text-number", '[{"device_id": "b", "temperature": "21.50", "humidity": 50.0}, {"device_id": "c", "temperature": 1.5}]'),
    ("f-truncated", '[{"device_id": "x", "temperature": 1.0'),
    ("f-empty-array", "[]"),
    ("f-empty", ""),
    ("f-lines", '{"device_id": "a"}\n{"device_id": "b"}\n'),
    ("f-object", '{"device_id": "a"}'),
    ("f-escaped", '[{"device_id": "caf\\u00e9", "temp": 3.0}]'),
]


def test_live_board_sums_up(spark, tables):
    timeline = batch.live_board_refresh_job(spark, tables).orderBy("_ingested_time", "_input_file_name").collect()
    for shown, own in [("raw_readings", "file_readings"), ("clean_readings", "file_clean"), ("alerts", "file_alerts")]:
        assert [r[shown] for r in timeline] == list(accumulate(r[own] for r in timeline))
    totals = batch.reading_counters_job(spark, tables).first()
    assert [timeline[-1][c] for c in ["raw_readings", "clean_readings", "filtered_readings"]] == [
        totals[c] for c in ["raw_readings", "clean_readings", "filtered_readings"]]


def test_dashboard_panels_repeat_and_match_their_reports(spark, tables):
    panels = batch.dashboard_refresh_job(spark, tables)
    assert rows_of(panels) == rows_of(batch.dashboard_refresh_job(spark, tables))
    assert "Sort [" not in panels._jdf.queryExecution().optimizedPlan().toString()
    counts = {r["panel"]: r["count"] for r in panels.groupBy("panel").count().collect()}
    assert counts["file_audit"] == batch.file_audit_job(spark, tables).count()
    assert counts["critical_windows"] == 2 * batch.critical_windows_job(spark, tables).count()
    assert panels.filter("panel = 'ingested_last_hour'").first()["value"] > 0


def test_preview_and_missing_layers(spark, tables, tmp_path):
    stored = set(rows_of(batch.layer_snapshot_job(spark, tables)))
    shown = rows_of(batch.layer_preview_job(spark, tables))
    assert len(shown) == 10 and set(shown) <= stored
    absent = batch.layer_snapshot_job(spark, str(tmp_path))
    assert absent.schema == SILVER and absent.count() == 0
    register_views(spark, {"silver": absent}, "absent_")
    assert spark.sql("SELECT count(*) AS n FROM absent_silver").first()["n"] == 0

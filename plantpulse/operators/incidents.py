"""Overheating incidents: runs of overlapping CRITICAL gold windows of one device."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.schema import CRITICAL


def overheat_incidents(gold: DataFrame) -> DataFrame:
    """Per incident: its device, start, end, number of windows and peak temperature.

    Windows that overlap or touch belong together. Stored repeats count once.
    A device has at most one window per slide, so its share grows with the time
    covered and not with the number of readings."""
    windows = gold.filter(F.col("alert_status") == CRITICAL).groupBy("device_id", "window_start", "window_end").agg(
        F.max("max_temperature").alias("max_temperature"))
    in_time = Window.partitionBy("device_id").orderBy("window_start", "window_end")
    reached = F.max("window_end").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    begins = windows.withColumn("begins", F.coalesce(F.col("window_start") > reached, F.lit(True)).cast("int"))
    numbered = begins.withColumn("incident", F.sum("begins").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("device_id", "incident").agg(
        F.min("window_start").alias("incident_start"), F.max("window_end").alias("incident_end"),
        F.count("*").alias("critical_windows"), F.max("max_temperature").alias("peak_temperature"),
    ).drop("incident")

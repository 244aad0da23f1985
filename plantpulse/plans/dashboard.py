"""The reporting dashboard: SQL views over the layers and the reports on them.

The three layers are registered as temporary views over their current files
(register again before each refresh: a view over Parquet keeps the file list
it was created with) and the audit, overview and alert reports run as Spark
SQL, like the analysts' own ad hoc queries. The three widgets (alerts per
device, temperature trend, ingestion KPI) use the DataFrame operators.
``dashboard_panels`` gathers everything into one long frame for a BI tool.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.operators import reports
from plantpulse.sources import register_views

# Report 1: bronze records and ingestion times per source file, newest first.
FILE_AUDIT_SQL = """
SELECT _input_file_name,
       count(*) AS record_count,
       min(_ingested_time) AS ingestion_start,
       max(_ingested_time) AS ingestion_end
FROM {prefix}bronze
GROUP BY _input_file_name
"""

# Report 2: clean readings per device and status with 2-place exact means.
DEVICE_OVERVIEW_SQL = """
SELECT device_id,
       status,
       count(*) AS total_readings,
       CAST(round(avg(try_cast(CASE WHEN NOT isnan(temperature) THEN temperature END AS DECIMAL(30, 10))), 2) AS DOUBLE) AS avg_temp,
       CAST(round(avg(try_cast(CASE WHEN NOT isnan(humidity) THEN humidity END AS DECIMAL(30, 10))), 2) AS DOUBLE) AS avg_humidity
FROM {prefix}silver
GROUP BY device_id, status
"""

# Report 3: gold windows flagged CRITICAL, newest first.
CRITICAL_WINDOWS_SQL = """
SELECT device_id, window_start, window_end, avg_temperature, max_temperature, alert_status
FROM {prefix}gold
WHERE alert_status = 'CRITICAL'
"""


def refresh_dashboard(
    spark: SparkSession,
    bronze: DataFrame,
    silver: DataFrame,
    gold: DataFrame,
    as_of: dt.datetime | str | None = None,
    prefix: str = "",
    ordered: bool = True,
) -> dict[str, DataFrame]:
    """Register the layer views and return every report and widget by name, each
    in its order unless they are to be combined (``ordered=False``)."""
    by = lambda order: f"ORDER BY {order}" if ordered else ""
    register_views(spark, {"bronze": bronze, "silver": silver, "gold": gold}, prefix)
    return {
        "file_audit": spark.sql(FILE_AUDIT_SQL.format(prefix=prefix) + by("ingestion_end DESC")),
        "device_overview": spark.sql(DEVICE_OVERVIEW_SQL.format(prefix=prefix) + by("device_id")),
        "critical_windows": spark.sql(CRITICAL_WINDOWS_SQL.format(prefix=prefix) + by("window_start DESC")),
        "alerts_by_device": reports.alerts_by_device(gold),
        "temperature_trend": reports.temperature_trend(gold, ordered),
        "ingested_last_hour": reports.ingested_within(bronze, as_of),
    }


def dashboard_panels(panels: dict[str, DataFrame]) -> DataFrame:
    """All panels as one long frame: ``panel``, ``item`` (file or device),
    ``detail`` (status or alert), ``at`` (the panel's time), ``metric``, ``value``."""

    def long(df: DataFrame, panel: str, item, detail, at, metrics: dict) -> DataFrame:
        pairs = ", ".join(f"'{name}', CAST({expr} AS DOUBLE)" for name, expr in metrics.items())
        return df.select(
            F.lit(panel).alias("panel"),
            item.cast("string").alias("item"),
            detail.cast("string").alias("detail"),
            at.cast("timestamp").alias("at"),
            F.expr(f"stack({len(metrics)}, {pairs}) AS (metric, value)"),
        )

    none = F.lit(None)
    parts = [
        long(panels["file_audit"], "file_audit", F.col("_input_file_name"), none, F.col("ingestion_end"),
             {"record_count": "record_count"}),
        long(panels["device_overview"], "device_overview", F.col("device_id"), F.col("status"), none,
             {"total_readings": "total_readings", "avg_temp": "avg_temp", "avg_humidity": "avg_humidity"}),
        long(panels["critical_windows"], "critical_windows", F.col("device_id"), F.col("alert_status"),
             F.col("window_start"), {"avg_temperature": "avg_temperature", "max_temperature": "max_temperature"}),
        long(panels["alerts_by_device"], "alerts_by_device", F.col("device_id"), none, none,
             {"critical_windows": "critical_windows"}),
        long(panels["temperature_trend"], "temperature_trend", F.col("device_id"), none, F.col("window_start"),
             {"avg_temperature": "avg_temperature"}),
        long(panels["ingested_last_hour"], "ingested_last_hour", none, none, F.col("as_of"),
             {"records_ingested": "records_ingested"}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

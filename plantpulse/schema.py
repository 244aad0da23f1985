"""Layer schemas, column names and the default thresholds of the pipeline."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of one raw reading as a device sends it.
RAW_READING = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)

LINEAGE = [
    T.StructField("_input_file_name", T.StringType()),
    T.StructField("_ingested_time", T.TimestampType()),
    T.StructField("_position", T.IntegerType()),
]

BRONZE = T.StructType(list(RAW_READING.fields) + LINEAGE)

SILVER = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
    + LINEAGE
)

GOLD = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("avg_temperature", T.DoubleType()),
        T.StructField("avg_humidity", T.DoubleType()),
        T.StructField("max_temperature", T.DoubleType()),
        T.StructField("alert_status", T.StringType()),
    ]
)

LANDING_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)

AUDIT_FILES = T.StructType([f for f in LANDING_FILES.fields if f.name != "file_id"])

LAYER_SCHEMAS = {"bronze": BRONZE, "silver": SILVER, "gold": GOLD}

# Table names of the layers inside a tables directory (``<dir>/<name>.parquet``).
TABLE_NAMES = {
    "landing": "landing_files",
    "bronze": "bronze_readings",
    "silver": "silver_readings",
    "gold": "gold_windows",
}

# Order of a device's readings: event time, then file and position as tie-breakers.
READING_ORDER = ["timestamp", "_input_file_name", "_position"]

# Defaults of the pipeline: alert and health thresholds in degrees C,
# gold window size and slide, watermark delay and rolling history length.
ALERT_THRESHOLD = 80.0
WARM_THRESHOLD = 30.0
WINDOW_SIZE = "5 minutes"
WINDOW_SLIDE = "1 minute"
WATERMARK_DELAY = "10 minutes"
HISTORY_LENGTH = 15

# Alert and health labels.
CRITICAL = "CRITICAL"
NORMAL = "NORMAL"
BAND_OK = "OK"
BAND_WARM = "WARM"
BAND_OVERHEAT = "OVERHEAT ALERT"

"""How the gold stream's watermark treats the silver table, batch by batch.

Silver rows of one ingestion batch (equal ``_ingested_time``) reach the gold
stream as one micro-batch, in ascending order. The watermark a batch meets is
the largest event time of all earlier batches minus the allowed lateness; a
reading's contribution to a window is dropped when the window ends at or
before it, and a window is written once the watermark after a batch reaches
its end. These jobs compute that trace in batch, without running a stream:

* per-batch figures are one aggregation; the running maximum over batches is a
  window over one row per batch, a table whose size follows the number of
  batches (the stream's run time), not the data volume;
* a closed window is assigned to the batch that closed it by ordering the
  distinct window ends together with the batch watermarks, again a table sized
  by time, not by rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions import is_hot
from plantpulse.schema import ALERT_THRESHOLD, WATERMARK_DELAY, WINDOW_SIZE, WINDOW_SLIDE

_US = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000}


def _micros(duration: str) -> int:
    amount, unit = duration.split()
    return int(amount) * _US[unit.rstrip("s")]


def batch_watermarks(silver: DataFrame, lateness: str = WATERMARK_DELAY) -> DataFrame:
    """One row per batch: rows, largest event time, and the watermark before
    (null for the first batch) and after it."""
    per_batch = silver.groupBy("_ingested_time").agg(
        F.count(F.lit(1)).alias("batch_rows"), F.max("timestamp").alias("max_timestamp")
    )
    earlier = Window.orderBy("_ingested_time").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.orderBy("_ingested_time").rowsBetween(Window.unboundedPreceding, 0)
    delay = F.expr(f"INTERVAL {lateness}")
    return per_batch.select(
        "_ingested_time",
        "batch_rows",
        "max_timestamp",
        (F.max("max_timestamp").over(earlier) - delay).alias("watermark_before"),
        (F.max("max_timestamp").over(so_far) - delay).alias("watermark_after"),
    )


def _dropped_windows(ts: str, watermark: str, size: str, slide: str):
    """How many of a reading's sliding windows end at or before the watermark."""
    size_us, slide_us = _micros(size), _micros(slide)
    per_reading = size_us // slide_us
    t = F.unix_micros(F.col(ts))
    first_end = F.floor(t / F.lit(slide_us)) * F.lit(slide_us) + F.lit(size_us - (per_reading - 1) * slide_us)
    # Window ends are first_end, first_end + slide, ...; count those <= watermark.
    closed = F.floor((F.unix_micros(F.col(watermark)) - first_end) / F.lit(slide_us)) + F.lit(1)
    return F.when(F.col(watermark).isNull(), F.lit(0)).otherwise(
        F.least(F.greatest(closed, F.lit(0)), F.lit(per_reading))
    ).cast("int")


def closing_batches(ends: DataFrame, marks: DataFrame) -> DataFrame:
    """``ends`` with ``_closing_batch``: the first batch whose watermark after it is at or
    past ``_end_us``, null while there is none. ``ends`` has one row per window end."""
    columns = ends.columns
    timeline = ends.withColumn("_batch", F.lit(None).cast("timestamp")).unionByName(
        marks.select(F.unix_micros("watermark_after").alias("_end_us"), F.col("_ingested_time").alias("_batch")),
        allowMissingColumns=True)
    # Nulls sort last, so an end comes after the batches whose watermark equals it.
    later = Window.orderBy(F.desc("_end_us"), F.desc("_batch")).rowsBetween(Window.unboundedPreceding, 0)
    return timeline.withColumn("_closing_batch", F.last("_batch", ignorenulls=True).over(later)).filter(
        F.col("_batch").isNull()).select(*columns, "_closing_batch")


def late_reading_report(
    silver: DataFrame,
    lateness: str = WATERMARK_DELAY,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
) -> DataFrame:
    """Each silver reading with the watermark its batch met and how many of its
    windows had already closed (0 on time, all of them wholly late)."""
    marks = batch_watermarks(silver, lateness).select("_ingested_time", F.col("watermark_before").alias("watermark"))
    joined = silver.select("device_id", "timestamp", "_input_file_name", "_position", "_ingested_time").join(
        marks, "_ingested_time"
    )
    return joined.select(
        "device_id",
        "timestamp",
        "_input_file_name",
        "_position",
        "_ingested_time",
        "watermark",
        _dropped_windows("timestamp", "watermark", size, slide).alias("dropped_windows"),
    )


def watermark_progress(
    silver: DataFrame,
    lateness: str = WATERMARK_DELAY,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
) -> DataFrame:
    """Per batch: rows, largest event time, watermark before and after, window
    contributions dropped as late, and windows the new watermark closed."""
    marks = batch_watermarks(silver, lateness)
    size_us, slide_us = _micros(size), _micros(slide)
    per_reading = size_us // slide_us

    readings = silver.select("device_id", "timestamp", "_ingested_time").join(
        marks.select("_ingested_time", "watermark_before"), "_ingested_time"
    )
    dropped = readings.groupBy("_ingested_time").agg(
        F.sum(_dropped_windows("timestamp", "watermark_before", size, slide)).alias("contributions_dropped")
    )

    # Windows with at least one kept contribution, by end time.
    t = F.unix_micros(F.col("timestamp"))
    contributions = readings.select(
        "device_id",
        "watermark_before",
        F.explode(F.sequence(F.lit(0), F.lit(per_reading - 1))).alias("_j"),
        (F.floor(t / F.lit(slide_us)) * F.lit(slide_us)).alias("_start0"),
    ).select(
        "device_id",
        "watermark_before",
        (F.col("_start0") - F.col("_j") * F.lit(slide_us) + F.lit(size_us)).alias("_end_us"),
    )
    kept = contributions.filter(
        F.col("watermark_before").isNull() | (F.col("_end_us") > F.unix_micros(F.col("watermark_before")))
    )
    per_end = kept.select("device_id", "_end_us").distinct().groupBy("_end_us").agg(F.count(F.lit(1)).alias("_windows"))

    closing = closing_batches(per_end, marks).filter(F.col("_closing_batch").isNotNull())
    closed = closing.groupBy(F.col("_closing_batch").alias("_ingested_time")).agg(
        F.sum("_windows").alias("windows_closed")
    )

    return (
        marks.join(dropped, "_ingested_time", "left")
        .join(closed, "_ingested_time", "left")
        .select(
            "_ingested_time",
            "batch_rows",
            "max_timestamp",
            "watermark_before",
            "watermark_after",
            F.coalesce("contributions_dropped", F.lit(0)).cast("long").alias("contributions_dropped"),
            F.coalesce("windows_closed", F.lit(0)).cast("long").alias("windows_closed"),
        )
        .orderBy("_ingested_time")
    )


def alert_delay_report(
    silver: DataFrame,
    lateness: str = WATERMARK_DELAY,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Each overheated reading (above ``threshold`` or NaN) with the first window that
    counts it, when the gold stream wrote that window, and how long after the reading.

    The outcome is RAISED; OPEN if no batch has closed the window yet, with no time; or
    MISSED if the reading came too late for all of its windows, with no window either."""
    size_us, slide_us = _micros(size), _micros(slide)
    per_reading = size_us // slide_us
    marks = batch_watermarks(silver, lateness)
    hot = silver.filter(is_hot("temperature", threshold)).select(
        "device_id", "timestamp", "temperature", "_input_file_name", "_position", "_ingested_time"
    ).join(marks.select("_ingested_time", "watermark_before"), "_ingested_time")
    dropped = _dropped_windows("timestamp", "watermark_before", size, slide)
    first_start = F.floor(F.unix_micros("timestamp") / F.lit(slide_us)) - F.lit(per_reading - 1)
    placed = hot.withColumn("_end_us", F.when(dropped < per_reading, (first_start + dropped) * F.lit(slide_us) + F.lit(size_us)))
    ends = placed.filter("_end_us IS NOT NULL").select("_end_us").distinct()
    raised = F.col("_closing_batch")
    return placed.join(closing_batches(ends, marks), "_end_us", "left").select(
        "device_id", "timestamp", "temperature", "_input_file_name", "_position", "_ingested_time",
        F.timestamp_micros(F.col("_end_us") - F.lit(size_us)).alias("window_start"),
        raised.alias("alert_at"),
        ((F.unix_micros(raised) - F.unix_micros("timestamp")) / F.lit(1_000_000)).alias("delay_seconds"),
        F.when(F.col("_end_us").isNull(), "MISSED").when(raised.isNull(), "OPEN").otherwise("RAISED").alias("outcome"))


def clock_fault_report(
    silver: DataFrame,
    lateness: str = WATERMARK_DELAY,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
) -> DataFrame:
    """Devices that sent readings from the future: how many, how far ahead, and how many
    window contributions of the whole fleet the gold stream dropped because of them.

    A contribution counts if the watermark that its batch met dropped it, and the one that
    readings with a right clock had set would not have. The device whose reading set the
    watermark bears it; of equal timestamps, the first by device id."""
    slide_us = _micros(slide)
    early = F.col("timestamp") > F.col("_ingested_time")
    ahead = F.struct((-F.unix_micros("timestamp")).alias("t"), "device_id")
    # All readings of a batch and minute share their windows, and so their fate.
    minutes = silver.groupBy("_ingested_time", F.floor(F.unix_micros("timestamp") / F.lit(slide_us)).alias("_slot")).agg(
        F.count("*").alias("readings"), F.max("timestamp").alias("timestamp"),
        F.max(F.when(~early, F.col("timestamp"))).alias("fair"), F.min(F.when(early, ahead)).alias("ahead"))
    before = Window.orderBy("_ingested_time").rowsBetween(Window.unboundedPreceding, -1)
    delay = F.expr(f"INTERVAL {lateness}")
    marks = minutes.groupBy("_ingested_time").agg(
        F.max("timestamp").alias("newest"), F.max("fair").alias("fair"), F.min("ahead").alias("ahead")
    ).select(
        "_ingested_time", (F.max("newest").over(before) - delay).alias("watermark"),
        (F.max("fair").over(before) - delay).alias("fair_watermark"), F.min("ahead").over(before)["device_id"].alias("device_id"))
    lost = _dropped_windows("timestamp", "watermark", size, slide) - _dropped_windows("timestamp", "fair_watermark", size, slide)
    charged = minutes.select("_ingested_time", "timestamp", "readings").join(marks, "_ingested_time").groupBy("device_id").agg(
        F.sum(lost * F.col("readings")).alias("contributions_lost"))
    lead = (F.unix_micros("timestamp") - F.unix_micros("_ingested_time")) / F.lit(1_000_000)
    return silver.filter(early).groupBy("device_id").agg(
        F.count("*").alias("early_readings"), F.max(lead).alias("largest_lead_seconds")
    ).join(charged, "device_id", "left").select(
        "device_id", "early_readings", "largest_lead_seconds",
        F.coalesce("contributions_lost", F.lit(0)).cast("long").alias("contributions_lost"))

"""Rebuilding gold in one batch from a bronze snapshot.

A stream's watermark moves between micro-batches, so replaying old files out
of time order loses readings that the batch rebuild keeps: here every window,
open or closed, is computed from every clean reading, late ones included.
The rebuild overwrites a working copy of the gold table that it makes first, so
the stored table stays until its readers are switched to the copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantpulse.operators.cleaning import clean_readings
from plantpulse.operators.recovery import recover_readings
from plantpulse.operators.windows import window_stats
from plantpulse.schema import ALERT_THRESHOLD, WINDOW_SIZE, WINDOW_SLIDE
from plantpulse.session import work_dir
from plantpulse.sources import read_layer


def gold_from_bronze(
    bronze: DataFrame,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Clean, window per device, aggregate and flag every window."""
    return window_stats(clean_readings(bronze), size, slide, threshold)


def backfill_gold(spark: SparkSession, bronze: DataFrame, gold: DataFrame) -> DataFrame:
    """Copy ``gold`` to a new working table, overwrite that with the gold rebuilt
    from ``bronze``, and return it."""
    working = work_dir(spark, "gold")
    gold.write.parquet(working)
    gold_from_bronze(bronze).write.mode("overwrite").parquet(working)
    return read_layer(spark, working, "gold")


def rebuild_from_landing(spark: SparkSession, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Silver and gold tables rebuilt from landed files, with the readings that plain
    ingestion and cleaning lose for their form. Both are written as new tables."""
    silver_path, gold_path = work_dir(spark, "silver-recovered"), work_dir(spark, "gold-recovered")
    recovered = recover_readings(files)
    recovered.write.parquet(silver_path)
    silver = read_layer(spark, silver_path, recovered.schema)
    window_stats(silver).write.parquet(gold_path)
    return silver, read_layer(spark, gold_path, "gold")

"""Scripted streams: watermark progress, late rows, restarts and keyed state.
All readings are made up for the test."""

import datetime as dt
import json
import time

from pyspark.sql import functions as F
from plantpulse.schema import SILVER
from plantpulse.session import stream_settings

from helpers import norm

AVAILABLE_NOW = {"availableNow": True}
UTC = dt.timezone.utc


def at(hms: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-01-01T{hms}+00:00")


def add_silver_file(spark, folder, step, readings):
    rows = [
        (d, at(t), 20.0, 50.0, "OK", f"file:/landing/step{step}.json", at("11:00:00") + dt.timedelta(minutes=step), i)
        for i, (d, t) in enumerate(readings)
    ]
    spark.createDataFrame(rows, SILVER).coalesce(1).write.mode("append").parquet(folder)


def starts(df, device):
    return sorted(norm(r["window_start"])[11:16] for r in df.filter(F.col("device_id") == device).collect())


def land(folder, step):
    """Made-up files: readings of two devices, a damaged body and an empty file."""
    folder.mkdir(exist_ok=True)
    reading = lambda d, s: {"device_id": d, "timestamp": f"2024-01-01T10:{20 * step:02d}:{s:02d}.000Z", "temperature": 20.0 + s, "humidity": 50.0}
    (folder / f"good-{step}.json").write_text(json.dumps([reading("a", 0), reading("b", 5)]))
    (folder / f"cut-{step}.json").write_text('[{"device_id": "a"')
    (folder / f"empty-{step}.json").write_text("")


def run_in_parts(spark, tmp_path, start, stored, batches):
    """Run a stream once per batch of silver rows, each time from its checkpoint."""
    silver, out = str(tmp_path / "silver"), str(tmp_path / "out")
    for rows in batches:
        spark.createDataFrame(rows, SILVER).repartition(3).write.mode("append").parquet(silver)
        start(spark, silver, out, str(tmp_path / "ckpt"), AVAILABLE_NOW).awaitTermination()
    start(spark, silver, out, str(tmp_path / "ckpt"), AVAILABLE_NOW).awaitTermination()
    return spark.read.parquet(silver), stored(spark, out)


def test_checkpoints_in_mounted_folders_are_written_plainly(spark, tmp_path):
    name = "spark.sql.streaming.checkpointFileManagerClass"
    before = spark.conf.get(name, None)
    with stream_settings(spark, str(tmp_path / "checkpoint")):
        assert spark.conf.get(name, "").endswith(".FileSystemBasedCheckpointFileManager")
    assert spark.conf.get(name, None) == before
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.plant.link./shared", f"file://{tmp_path}")
    with stream_settings(spark, "viewfs://plant/shared/checkpoint"):
        assert spark.conf.get(name, None) == before

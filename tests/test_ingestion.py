"""Ingestion checks, bronze repair and incidents. All files and readings are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plantpulse.operators.incidents import overheat_incidents
from plantpulse.operators.ingestion import landing_reconciliation, repair_bronze, schema_drift_report
from plantpulse.plans import batch
from plantpulse.schema import AUDIT_FILES, BRONZE, GOLD, LANDING_FILES

from helpers import duck, duck_rows, rows_of

NAN = float("nan")


def at(minute: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1, 10, 0, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)


@pytest.fixture(scope="module")
def plant(spark):
    """Bodies and what bronze holds of them as (file, position, minute of the batch)."""
    two = '[{"device_id": "a", "temperature": 1.5}, {"device_id": "b"}]'
    bodies = {"whole": two, "lost": two, "cut": two, "again": two, "none": "[]", "empty": "", "bad": "[{", "extra": two}
    stored = [("whole", 0, 1), ("whole", 1, 1), ("cut", 1, 1), ("again", 0, 2), ("again", 1, 1), ("again", 0, 1),
              ("bad", None, 1), ("bad", None, 2), ("extra", 0, 1), ("extra", 1, 1), ("extra", 7, 1), ("gone", 0, 1)]
    files = spark.createDataFrame([(f, at(0), len(b), b) for f, b in bodies.items()], AUDIT_FILES)
    bronze = spark.createDataFrame([(f"stored-{m}", None, NAN, None, None, f, at(m), p) for f, p, m in stored], BRONZE)
    return files, bronze


def test_reconciliation(plant):
    got = {r[0]: tuple(r)[1:] for r in landing_reconciliation(*plant).collect()}
    assert got == {
        "whole": (2, 2, 0, 0, "COMPLETE"), "lost": (2, 0, 2, 0, "MISSING"), "cut": (2, 1, 1, 0, "PARTIAL"),
        "again": (2, 3, 0, 1, "REPEATED"), "none": (0, 0, 0, 0, "COMPLETE"), "empty": (1, 0, 1, 0, "MISSING"),
        "bad": (1, 2, 0, 1, "REPEATED"), "extra": (2, 3, 0, 1, "REPEATED"), "gone": (0, 1, 0, 1, "UNKNOWN"),
    }


def test_repair_keeps_first_copies_and_adds_lost_readings(plant):
    got = {(r["_input_file_name"], r["_position"]): (r["device_id"], r["repaired"]) for r in repair_bronze(*plant).collect()}
    assert got == {
        ("whole", 0): ("stored-1", False), ("whole", 1): ("stored-1", False), ("lost", 0): ("a", True), ("lost", 1): ("b", True),
        ("cut", 0): ("a", True), ("cut", 1): ("stored-1", False), ("again", 0): ("stored-1", False), ("again", 1): ("stored-1", False),
        ("empty", None): (None, True), ("bad", None): ("stored-1", False), ("extra", 0): ("stored-1", False),
        ("extra", 1): ("stored-1", False), ("extra", 7): ("stored-1", False), ("gone", 0): ("stored-1", False),
    }


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_repaired_table_needs_no_repair(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    files, _ = batch.audited(spark, tables)
    repaired = batch.bronze_repair_job(spark, tables)
    again = repair_bronze(files, repaired.drop("repaired"))
    assert again.filter("repaired").isEmpty()
    assert rows_of(again.drop("repaired")) == rows_of(repaired.drop("repaired").select(*again.drop("repaired").columns))
    assert repaired.filter("repaired").select("_ingested_time").distinct().count() == 1
    assert landing_reconciliation(files, repaired).filter("status NOT IN ('COMPLETE', 'UNKNOWN')").isEmpty()
    stored = duck_rows(duck(tables), """
        SELECT _input_file_name, _position, device_id, "timestamp", temperature, humidity, status, _ingested_time
        FROM (SELECT DISTINCT * FROM audit_bronze)
        QUALIFY row_number() OVER (PARTITION BY _input_file_name, _position ORDER BY _ingested_time) = 1""")
    assert rows_of(repaired.filter("NOT repaired").drop("repaired")) == stored


def test_drift_counts_the_last_of_equal_names(spark):
    body = '[{"device_id": 7, "temperature": "1", "t\\u0065mp": 2, "status": [], "status": null}, 5, {"humidity": {"p": 1}}]'
    rows = [(i, f"f{i}", at(i), len(b), b) for i, b in enumerate([body, body, '{"temp": 1}', "[]", ""])]
    got = {(r["field"], r["json_type"]): (r["elements"], r["files"], r["lost"])
           for r in schema_drift_report(spark.createDataFrame(rows, LANDING_FILES)).collect()}
    assert got == {
        ("device_id", "number"): (2, 2, False), ("device_id", "absent"): (2, 2, False), ("timestamp", "absent"): (4, 2, False),
        ("temperature", "string"): (2, 2, True), ("temperature", "absent"): (2, 2, False), ("temp", "number"): (2, 2, True),
        ("status", "null"): (2, 2, False), ("status", "absent"): (2, 2, False),
        ("humidity", "object"): (2, 2, True), ("humidity", "absent"): (2, 2, False),
    }


def test_incidents_merge_windows_that_touch(spark):
    rows = [("a", 0, 90.0), ("a", 3, NAN), ("a", 3, NAN), ("a", 8, 85.0), ("a", 14, None), ("A", 1, 81.0)]
    gold = spark.createDataFrame([(d, at(m), at(m + 5), 1.0, 1.0, t, "CRITICAL") for d, m, t in rows]
                                 + [("b", at(0), at(5), 1.0, 1.0, 1.0, "NORMAL")], GOLD)
    expected = spark.createDataFrame(
        [("a", at(0), at(13), 3, NAN), ("a", at(14), at(19), 1, None), ("A", at(1), at(6), 1, 81.0)],
        "device_id string, incident_start timestamp, incident_end timestamp, critical_windows long, peak_temperature double")
    assert rows_of(overheat_incidents(gold)) == rows_of(expected)
    assert overheat_incidents(gold.filter(F.lit(False))).isEmpty()

"""Lost readings, alert delays and clock faults. All files and readings are made up for the test."""

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F
from plantpulse.operators.recovery import complete_elements, recover_readings
from plantpulse.plans import backfill, batch
from plantpulse.plans.watermark import alert_delay_report, clock_fault_report, watermark_progress
from plantpulse.schema import SILVER

NAN = float("nan")
NUMBER = re.compile(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", re.ASCII)
TIME = re.compile(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)", re.ASCII)


@pytest.mark.parametrize("body,expected", [
    ('[{"a": 1}, {"b": "]"}, {"c', ['{"a": 1}', '{"b": "]"}']),
    ('[{"a": 1} {"b": 2}]', ['{"a": 1}']),
    ('[{"a": 1}, {"b": tru}, {"c": 3}]', ['{"a": 1}']),
    ('[{"a": 1}] x', ['{"a": 1}']),
    ('[5, "x", 12', ["5", '"x"']),
    ('{"a": 1}\n{"b": {"c": [2]}}\r\n\n{"d"', ['{"a": 1}', '{"b": {"c": [2]}}']),
    ('{"a": 1}{"b": 2}', ['{"a": 1}']),
    ('{"a": 1}\n5\n{"b": 2}', ['{"a": 1}']),
    ('{"a": NaN}', []), ("[" * 100_000, []), ("[", []), ("", []), (" \n", []), ("text", []),
])
def test_complete_elements(body, expected):
    assert list(complete_elements(body)) == expected


def brute_elements(body):
    """Elements of the longest beginning that some closing text makes valid."""
    cuts = [len(body)] + [i + 1 for i in range(len(body) - 1, -1, -1) if body[i] == "}"]
    for cut in cuts:
        for text in (body[:cut], body[:cut] + "]", "[" + re.sub(r"\}\s+\{", "},{", body[:cut]) + "]"):
            try:
                found = json.loads(text)
            except ValueError:
                continue
            if isinstance(found, list):
                return found
    return []


def brute_silver(path, body):
    number = lambda v: (float(v) if isinstance(v, (int, float)) and not isinstance(v, bool)
                        else float(v) if isinstance(v, str) and NUMBER.fullmatch(v) else None)
    for position, e in enumerate(brute_elements(body)):
        if not isinstance(e, dict) or e.get("device_id") is None or number(e.get("humidity")) is None:
            continue
        when = e.get("timestamp")
        if not isinstance(when, str) or not TIME.fullmatch(when):
            continue
        try:
            when = dt.datetime.fromisoformat(when)
        except ValueError:
            continue
        temperature = number(e.get("temperature"))
        yield path, position, e["device_id"], when, number(e.get("temp")) if temperature is None else temperature, number(e["humidity"])


def test_forms_that_count(spark):
    rest = '"device_id": "d", "humidity": "4e1"'
    bodies = {
        "old name": '[{%s, "timestamp": "2024-01-01T00:00:00Z", "temperature": "hot", "temp": "81.25"}]' % rest,
        "text": '[{%s, "timestamp": "2024-01-01T02:00:00.123456+02:00", "temperature": "-1.05", "temp": 7}]' % rest,
        "no number": '[{%s, "timestamp": "2024-01-01T00:00:00.5Z", "temperature": "01", "temp": true}]' % rest,
        "seven digits": '[{%s, "timestamp": "2024-01-01T00:00:00.1234567Z"}]' % rest,
        "no such day": '[{%s, "timestamp": "2024-02-30T00:00:00Z"}]' % rest,
        "blank": '[{"device_id": "d", "humidity": "40 ", "timestamp": "2024-01-01T00:00:00Z"}]',
        "none": None,
    }
    got = recover_readings(spark.createDataFrame(list(bodies.items()), "file_path string, body string")).collect()
    assert {r["_input_file_name"]: (r["temperature"], r["humidity"], r["timestamp"].microsecond, r["recovered"]) for r in got} == {
        "old name": (81.3, 40.0, 0, True), "text": (-1.1, 40.0, 123456, True), "no number": (None, 40.0, 500000, True)}


def at(minute: float) -> dt.datetime:
    return dt.datetime(2024, 1, 1, 10, 0, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)


@pytest.fixture(scope="module")
def fleet(spark):
    """Readings as (device, minute, minute of the batch, temperature); two clocks run 30 minutes ahead."""
    rows = [("a", 0.5, 1, 90.0), ("z", 31, 1, 20.0), ("y", 31, 1, 20.0), ("a", 3, 5, NAN), ("a", 18, 20, 95.0),
            ("b", 19.5, 20, 20.0), ("a", 39, 40, 81.0), ("y", 20, 41, 80.0), ("z", 42, 41, None)]
    return spark.createDataFrame(
        [(d, at(m), t, 1.0, "OK", f"f{i}", at(b), 0) for i, (d, m, b, t) in enumerate(rows)], SILVER)


def test_alert_delays(fleet):
    got = {r["_input_file_name"]: (r["outcome"], r["window_start"] and r["window_start"].minute, r["delay_seconds"])
           for r in alert_delay_report(fleet).collect()}
    assert got == {
        "f0": ("RAISED", 56, 30.0), "f3": ("MISSED", None, None), "f4": ("RAISED", 17, 22 * 60.0), "f6": ("OPEN", 35, None)}
    assert alert_delay_report(fleet.filter(F.lit(False))).isEmpty()


def test_clock_faults(fleet):
    # The fair watermark drops nothing of the batches at 5 and 20, and all of the reading at 20 in the last.
    got = {r["device_id"]: tuple(r)[1:] for r in clock_fault_report(fleet).collect()}
    assert got == {"y": (1, 1800.0, 5 + 3 + 2), "z": (2, 1800.0, 0)}
    assert watermark_progress(fleet).agg(F.sum("contributions_dropped")).first()[0] == 15
    assert clock_fault_report(fleet.filter(F.lit(False))).isEmpty()

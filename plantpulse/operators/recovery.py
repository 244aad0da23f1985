"""Readings that ingestion and cleaning lose only for their form, taken from the landed files.

Bronze keeps nothing of a file that isn't one JSON array, and no number that was sent as
text or under the old field name ``temp``; silver drops event times without exactly three
fraction digits. Here such readings count, under the same rules in all other respects.

Only bodies that aren't arrays go to Python, where the standard JSON decoder finds the
complete elements before the first fault. All fields are read by Spark.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantpulse.functions import parse_event_time, round_half_up, valid_event_time
from plantpulse.functions.time import ANY_FRACTION_FORMAT, ANY_FRACTION_PATTERN
from plantpulse.schema import RAW_READING, SILVER
from plantpulse.sources import reading_elements

#: A whole text that is a number in JSON.
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

_SPACE = re.compile(r"[ \t\r\n]*")


def _no_constant(name: str) -> None:
    raise ValueError(name)


_DECODER = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=_no_constant)


def complete_elements(body: str) -> Iterator[str]:
    """The JSON texts before the first fault of a damaged array, or of objects parted by
    white space. Elements nested too deeply for the decoder count as faults."""
    place = _SPACE.match(body).end()
    is_array = body.startswith("[", place)
    if is_array:
        place = _SPACE.match(body, place + 1).end()
    while is_array or body.startswith("{", place):
        try:
            end = _DECODER.raw_decode(body, place)[1]
        except (ValueError, RecursionError):
            return
        after = _SPACE.match(body, end).end()
        if is_array:
            # A number at the very end may have been cut short.
            if after < len(body) or body[end - 1] in '}]"':
                yield body[place:end]
            if not body.startswith(",", after):
                return
            after = _SPACE.match(body, after + 1).end()
        else:
            yield body[place:end]
            if after == end:
                return
        place = after


@F.pandas_udf(T.ArrayType(T.StringType()))
def _salvaged(bodies: pd.Series) -> pd.Series:
    return bodies.map(lambda body: None if body is None else list(complete_elements(body)))


def _number(text: Column) -> Column:
    return F.when(text.rlike(JSON_NUMBER), text.try_cast("double"))


def recover_readings(files: DataFrame) -> DataFrame:
    """Silver rows of landed files (``file_path``, ``body``), lost readings included, and
    ``recovered``: whether plain ingestion and cleaning lack the reading or its temperature.

    Null and empty bodies give no rows. Equal readings all stay."""
    arrays = files.select("file_path", F.col("body"), reading_elements("body").alias("elements"))
    damaged = F.when(F.col("elements").isNull(), F.col("body"))
    elements = arrays.select("file_path", "elements", _salvaged(damaged).alias("salvaged")).select(
        "file_path", F.col("elements").isNotNull().alias("in_array"),
        F.posexplode(F.coalesce("elements", "salvaged")).alias("_position", "element"))
    read = elements.select(
        "file_path", "in_array", "_position", F.from_json("element", RAW_READING).alias("plain"),
        F.from_json("element", "temperature string, humidity string, temp string").alias("sent"))
    plain, sent = F.col("plain"), F.col("sent")
    texts = read.select(
        "file_path", "in_array", "_position", plain["device_id"].alias("device_id"), plain["timestamp"].alias("time_text"),
        plain["status"].alias("status"), plain["temperature"].alias("plain_temperature"), plain["humidity"].alias("plain_humidity"),
        F.coalesce(plain["temperature"], _number(sent["temperature"]), _number(sent["temp"])).alias("temperature"),
        F.coalesce(plain["humidity"], _number(sent["humidity"])).alias("humidity"))
    was_kept = F.col("in_array") & valid_event_time("time_text") & F.col("plain_humidity").isNotNull()
    return texts.withColumns({
        "timestamp": parse_event_time("time_text", ANY_FRACTION_PATTERN, ANY_FRACTION_FORMAT),
        "recovered": ~was_kept | (F.col("plain_temperature").isNull() & F.col("temperature").isNotNull()),
        "temperature": round_half_up("temperature", 1),
        "_input_file_name": F.col("file_path"),
        "_ingested_time": F.current_timestamp(),
    }).filter("device_id IS NOT NULL AND timestamp IS NOT NULL AND humidity IS NOT NULL").select(*SILVER.fieldNames(), "recovered")

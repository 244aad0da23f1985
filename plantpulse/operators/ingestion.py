"""Checks of what ingestion did with the landed files, and the repair of bronze.

A file is expected to give one bronze row per element of its JSON array, at
positions 0, 1, ..., and one row without a position if its body is not an array.
All grouping is by file and position, so even a file that was read again many
times, or a huge gateway dump, spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.schema import BRONZE, RAW_READING
from plantpulse.sources import decode_readings, reading_elements, to_bronze

READING_FIELDS = [f.name for f in RAW_READING.fields]
MEASURES = ["temperature", "humidity"]
ABSENT = "absent"


def landing_reconciliation(files: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per path found in either table: expected, stored, missing and surplus rows, and a status.

    UNKNOWN: the file is no longer landed; MISSING: none of its readings is
    stored; PARTIAL: some are not; REPEATED: some are stored more than once, or
    at positions that the file does not have; else COMPLETE."""
    elements = F.size(reading_elements("body"))
    expected = files.select(
        "file_path", reading_elements("body").isNotNull().alias("is_array"),
        F.coalesce(F.when(elements >= 0, elements), F.lit(1)).cast("long").alias("expected_rows"))
    stored = bronze.groupBy(F.col("_input_file_name").alias("file_path"), "_position").agg(F.count("*").alias("rows"))
    wanted = F.when(F.col("is_array"), F.coalesce(F.col("_position").between(0, F.col("expected_rows") - 1), F.lit(False))).otherwise(
        F.col("_position").isNull())
    counted = stored.join(expected, "file_path", "full").groupBy("file_path").agg(
        F.max("expected_rows").alias("known"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("stored_rows"),
        F.count_if(F.col("rows").isNotNull() & F.col("is_array").isNotNull() & wanted).alias("found"))
    missing, surplus = F.col("expected_rows") - F.col("found"), F.col("stored_rows") - F.col("found")
    return counted.withColumn("expected_rows", F.coalesce("known", F.lit(0)).cast("long")).select(
        "file_path", "expected_rows", "stored_rows", missing.alias("missing_rows"), surplus.alias("surplus_rows"),
        F.when(F.col("known").isNull(), "UNKNOWN")
        .when((F.col("expected_rows") > 0) & (F.col("found") == 0), "MISSING")
        .when(missing > 0, "PARTIAL").when(surplus > 0, "REPEATED").otherwise("COMPLETE").alias("status"))


def repair_bronze(files: DataFrame, bronze: DataFrame) -> DataFrame:
    """Every landed or stored reading once, by file and position.

    The copy that was stored first stays as it is. Readings that were never
    stored are decoded from their file, with the time of the repair, and have
    ``repaired`` set. Stored rows of files that are gone stay too."""
    columns = [f.name for f in BRONZE.fields]
    decoded = to_bronze(decode_readings(files, keep=["file_path"])).select(*columns, F.lit(True).alias("repaired"))
    every = bronze.select(*columns, F.lit(False).alias("repaired")).unionByName(decoded)
    place = ["_input_file_name", "_position"]
    return every.groupBy(*place).agg(
        F.min_by(F.struct(*READING_FIELDS, "_ingested_time", "repaired"), F.struct("repaired", "_ingested_time")).alias("row")
    ).select(*place, "row.*")


def _json_type(value: Column) -> Column:
    name = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return (F.when(name == "VOID", "null").when(name == "STRING", "string").when(name == "BOOLEAN", "boolean")
            .when(name == "OBJECT", "object").when(name == "ARRAY", "array").otherwise("number"))


def _fields_of(element: Column) -> Column:
    """(field, json_type) of an object's fields, the last of equal names, and of the reading fields that it lacks."""
    entries = F.map_entries(F.from_json(element, "map<string,variant>"))
    named = F.transform(entries, lambda e: F.struct(e["key"].alias("field"), _json_type(e["value"]).alias("json_type")))
    last = F.filter(named, lambda e, i: ~F.exists(F.slice(named, i + 2, F.size(named)), lambda later: later["field"] == e["field"]))
    lacking = F.array_except(F.array(*map(F.lit, READING_FIELDS)), F.transform(named, lambda e: e["field"]))
    return F.concat(last, F.transform(lacking, lambda f: F.struct(f.alias("field"), F.lit(ABSENT).alias("json_type"))))


def schema_drift_report(files: DataFrame) -> DataFrame:
    """Per field name and JSON type that devices send: elements and files that
    hold it, when it first and last landed, and whether bronze loses it.

    Reads the objects in bodies that are arrays. A reading field that an object
    lacks counts under the type ``absent``."""
    objects = F.filter(reading_elements("body"), lambda e: F.startswith(F.ltrim(e), F.lit("{")))
    elements = files.select("landed_at", "file_path", F.explode(objects).alias("element"))
    fields = elements.select("landed_at", "file_path", F.explode(_fields_of(F.col("element"))).alias("f")).select("landed_at", "file_path", "f.*")
    per_file = fields.groupBy("file_path", "field", "json_type").agg(F.count("*").alias("n"), F.first("landed_at").alias("landed_at"))
    unread = F.col("json_type").isin("string", "boolean", "object", "array")
    return per_file.groupBy("field", "json_type").agg(
        F.sum("n").alias("elements"), F.count("*").alias("files"),
        F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"),
    ).withColumn("lost", ~F.col("field").isin(READING_FIELDS) | (F.col("field").isin(MEASURES) & unread))

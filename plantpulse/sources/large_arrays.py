"""Landed files too large for one task, such as gateway dumps, decoded in many tasks.

Spark reads such a file in blocks and cuts them at closing braces. Whether a brace ends
an element of the array depends on everything before it: on the quotes, which tell
whether it stands in a string, and on the brackets still open. Both are running sums,
taken over the blocks of a file and then over the pieces in each block. The pieces of an
element are put together again, and every element is decoded as a small array of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantpulse.session import work_dir
from plantpulse.sources.landing import decode_readings, reading_elements

_STRING = '"[^"]*("|$)'


def _written(frame: DataFrame, name: str) -> DataFrame:
    path = work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _with_sum_before(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over all earlier rows of the file."""
    earlier = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    total = lambda values, window: F.coalesce(F.sum(values).over(window), F.lit(0))
    rows = rows.withColumn("_value", value)
    blocks = rows.groupBy("file_path", "block").agg(F.sum("_value").alias("_sum")).select(
        "file_path", "block", total("_sum", earlier("file_path", "block")).alias("_start"))
    return rows.join(blocks, ["file_path", "block"]).withColumn(
        name, F.col("_start") + total("_value", earlier("file_path", "block", "row"))).drop("_start", "_value")


def _open_brackets(text: Column) -> Column:
    """How many more brackets a text opens than it closes, outside of strings."""
    outside = F.regexp_replace(text, _STRING, "")
    return F.regexp_count(outside, F.lit(r"[\[{]")) - F.regexp_count(outside, F.lit(r"\]"))


def decode_large_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The rows that ``decode_readings`` gives for the files at ``path``, with
    ``file_path``, where no task needs to hold a whole file.

    Only a single element must fit into a task. A file that isn't one JSON array gives
    one all-null row, an empty array none. Files of zero length give no row, as Spark
    doesn't read them. Compressed files can't be read in blocks."""
    pieces = spark.read.option("lineSep", "}").text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"), F.col("value").alias("piece"))

    plain = F.regexp_replace("piece", r"(?s)\\.", "")
    marks = _written(pieces.select(
        "file_path", "file_size", "block", "row", F.octet_length("piece").alias("size"), F.regexp_count(plain, F.lit('"')).alias("quotes"),
        _open_brackets(plain).alias("opened"), _open_brackets(F.concat(F.lit('"'), plain)).alias("opened_in_string")), "marks")
    marks = _with_sum_before(marks, F.col("quotes"), "quotes_before")
    in_string = F.col("quotes_before") % 2 == 1
    closes = (F.col("quotes_before") + F.col("quotes")) % 2 == 0
    marks = _written(marks.select(
        "file_path", "file_size", "block", "row", "size", "quotes", closes.alias("closes"),
        (F.when(in_string, F.col("opened_in_string")).otherwise(F.col("opened")) - closes.cast("int")).alias("deeper")), "marks")
    marks = _with_sum_before(marks, F.col("deeper"), "depth_before")
    ends = F.col("closes") & (F.col("depth_before") + F.col("deeper") == 1)
    marks = _written(marks.withColumn("ends", ends), "marks")

    # The last piece of an array has no brace behind it, though one was counted.
    files = marks.groupBy("file_path").agg(
        ((F.sum("quotes") % 2 == 0) & (F.sum("deeper") == -1) & (F.sum("size") + F.count("*") - 1 == F.first("file_size"))).alias("closed"))
    numbered = _with_sum_before(marks.select("file_path", "block", "row", "ends"), F.col("ends").cast("int"), "element")
    texts = pieces.select("file_path", "block", "row", "piece").join(numbered, ["file_path", "block", "row"]).join(
        files.filter("closed").select("file_path"), "file_path", "left_semi")
    parts = texts.groupBy("file_path", "element").agg(
        F.array_sort(F.collect_list(F.struct("block", "row", "piece"))).alias("parts"), F.bool_or("ends").alias("ends"))
    text = F.concat(F.array_join(F.col("parts.piece"), "}"), F.when(F.col("ends"), "}]").otherwise(""))
    first, follows = F.col("element") == 0, F.col("text").rlike(r"^[ \t\r\n]*,")
    body = F.when(first, F.col("text")).when(follows, F.regexp_replace("text", r"^[ \t\r\n]*,", "[")).when(
        ~F.col("ends"), F.concat(F.lit("["), "text"))
    found = parts.select("file_path", "element", "ends", F.col("parts")[0]["block"].alias("block"), text.alias("text")).select(
        "file_path", "block", F.col("element").alias("row"), body.alias("body"), (~first & follows).alias("follows"))
    elements = F.size(reading_elements("body"))
    # A comma needs an element behind it, and the end of the array none.
    right = (F.col("elements") >= 0) & ((F.col("row") == 0) | (F.col("follows") == (F.col("elements") > 0)))
    found = _written(found.withColumn("elements", F.when(F.col("body").isNotNull(), elements)).withColumn(
        "right", F.coalesce(right, F.lit(False))), "elements")

    arrays = found.groupBy("file_path").agg(F.bool_and("right").alias("right")).filter("right").select("file_path")
    placed = _with_sum_before(found.join(arrays, "file_path", "left_semi"), F.col("elements"), "before")
    others = files.join(arrays, "file_path", "left_anti").select("file_path", F.lit(0).cast("long").alias("before"), F.lit(None).cast("string").alias("body"))
    decoded = decode_readings(placed.select("file_path", "before", "body").union(others), keep=["file_path", "before"])
    return decoded.withColumn("position", (F.col("position") + F.col("before")).cast("int")).drop("before")

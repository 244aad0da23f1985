"""Shards of nearly equal size by sampled splitters.

Rows are ordered by a hash of their text, so copies are neighbours. Quantiles of
a size-weighted sample of these keys cut the order into many ranges. A group of
copies that is larger than a range is cut by document instead, into as many parts
as it needs. The measured sizes of all ranges and parts then say where each shard
begins. Only these few sums come to the driver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantpulse.llm.tables import documents, staged

RANGES_PER_SHARD = 32
SAMPLED_PER_RANGE = 500
_UNIT = 2.0**52


def _unit_hash(*columns: Column | str) -> Column:
    """A whole number below 2**52 from a hash; a double holds it exactly."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 12)


def _range_of(key: Column, splitters: list[float], low: int = 0) -> Column:
    """Number of splitters below ``key``, by bisection."""
    if not splitters:
        return F.lit(low)
    mid = len(splitters) // 2
    return F.when(key <= splitters[mid], _range_of(key, splitters[:mid], low)).otherwise(
        _range_of(key, splitters[mid + 1:], low + mid + 1))


def assign_shards(docs: DataFrame, shards: int = 8, ranges_per_shard: int = RANGES_PER_SHARD) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes of the text and 1), ``text_crc32``, ``shard``
    (from 0) and ``slot`` (gapless from 0 in each shard) for every row.

    Shards differ in size by little more than a range or the largest document.
    Null texts count as empty. Repeated rows are placed one by one."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = staged(docs.select(
        "doc_id", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        _unit_hash("text").alias("key"), _unit_hash("doc_id", F.lit("part")).alias("part_key")), "sizes")
    ranges = shards * ranges_per_shard
    total = rows.agg(F.sum("size")).first()[0] or 0
    fair = max(1, total / ranges)

    heavy = {r["key"]: -(-r["size"] // fair) for r in
             rows.groupBy("key").agg(F.sum("size").alias("size")).filter(F.col("size") > fair).collect()}  # at most one per range
    heavy_parts = staged(rows.sparkSession.createDataFrame([(k, int(n)) for k, n in heavy.items()], "key long, parts int"), "heavy") if heavy else None
    parted = rows.join(F.broadcast(heavy_parts), "key", "left") if heavy else rows.withColumn("parts", F.lit(None).cast("int"))

    chance = F.col("size") * (ranges * SAMPLED_PER_RANGE / max(total, 1))
    sample = parted.filter("parts IS NULL").filter(_unit_hash("doc_id", F.lit("sample")) < chance * _UNIT)
    quantiles = [k / ranges for k in range(1, ranges)]
    splitters = sorted(set(sample.agg(F.percentile_approx("key", quantiles, 100 * ranges)).first()[0] or []))

    parted = parted.withColumns({
        "range": _range_of(F.col("key"), splitters),
        "group": F.when(F.col("parts").isNotNull(), F.col("key")).otherwise(F.lit(-1)),
        "part": F.coalesce(F.pmod("part_key", "parts"), F.lit(0)),
    })
    cell = ["range", "group", "part"]
    sums = sorted(parted.groupBy(*cell).agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect())
    ends, placed, filled = accumulate(s["size"] for s in sums), [], [0] * shards
    for s, end in zip(sums, ends, strict=True):
        shard = min(shards - 1, int(shards * (end - s["size"] / 2) / total))
        placed.append((*s[:3], shard, filled[shard]))
        filled[shard] += s["rows"]
    cells = rows.sparkSession.createDataFrame(placed, "range int, group long, part long, shard int, before long")
    in_cell = Window.partitionBy(*cell).orderBy("key", "doc_id", "size")
    return parted.withColumn("rank", F.row_number().over(in_cell)).join(F.broadcast(cells), cell).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("rank") - 1).alias("slot"))


def shards_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 8 shards of nearly equal bytes."""
    return assign_shards(documents(spark, sf_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

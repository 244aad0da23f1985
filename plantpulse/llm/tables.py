"""Intermediate tables and connected components shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.session import work_dir


def documents(spark, sf_dir: str, name: str = "documents") -> DataFrame:
    """A table of a tables folder."""
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def staged(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame as a Parquet table under the session's shared checkpoint
    folder and return it read back, so that later jobs neither recompute it nor
    depend on the executors that made it."""
    path = work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node in
    the pairs ``(a, b)``. Nodes may have any type that can be ordered.

    Each pass takes the smallest root among a node's neighbours and then the
    root of that root, so paths shrink by more than half. Passes end when no
    root changes."""
    both = staged(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = staged(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "roots")
    while True:
        known = roots.select(F.col("node").alias("b"), F.col("root").alias("near"))
        lowest = both.join(known, "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        lower = roots.join(lowest, "node").select("node", F.least("root", "near").alias("next"), F.col("root").alias("was"))
        of_next = roots.select(F.col("node").alias("next"), F.col("root").alias("beyond"))
        passed = staged(
            lower.join(of_next, "next").select("node", F.least("next", "beyond").alias("root"), "was"), "roots"
        )
        roots = passed.select("node", "root")
        if passed.filter("root <> was").isEmpty():
            return roots

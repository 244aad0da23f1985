"""From raw documents to token ids: the stages of a training corpus.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the other tables. ``run`` writes every stage's result as a table in
the shared checkpoint folder and hands it to the next stage.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm import mixing, near_duplicates, pieces, quality, secret_spans
from plantpulse.llm.tables import documents, staged

MODEL_FILE = "piece_bpe_32k.model"


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    kept = quality.judge_quality(docs).filter("kept").select("doc_id").distinct()
    return _only(docs, kept)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return _only(docs, near_duplicates.near_duplicate_classes(docs).filter("kept").select("doc_id").distinct())


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked."""
    masked = secret_spans.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it, to the nearest whole time; never is possible."""
    times = mixing.mix_sources(docs).select(
        F.col("doc_id").alias("id"), F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int").alias("times"))
    rows = docs.select(F.struct("*").alias("row"), "doc_id")
    taken = rows.join(times.filter("times > 0").dropDuplicates(["id"]), F.col("doc_id").eqNullSafe(F.col("id")))
    return taken.select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, by the model file in the folder that TOKENIZER_DIR names."""
    return pieces.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), ["doc_id", "source"])


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    wanted = ids.withColumnRenamed("doc_id", "_id")
    return docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["_id"]), "left_semi")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a tables folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs

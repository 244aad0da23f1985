"""Layer tables: Parquet directories written by one streaming query each.

A layer is appended to by Spark's file sink, whose ``_spark_metadata`` log
makes each micro-batch visible atomically; batch readers of the directory see
committed files only. Streams tail a layer with the built-in file source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from plantpulse.schema import LAYER_SCHEMAS, TABLE_NAMES
from plantpulse.session import stream_settings


#: Files are read whatever their date. Spark's file source would otherwise skip
#: those dated over a week before the newest, such as copies that keep their dates.
MAX_FILE_AGE = "36500d"


def table_path(tables_dir: str, layer: str) -> str:
    """Location of a layer's table inside a tables directory."""
    name = TABLE_NAMES.get(layer, layer)
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path, which may hold wildcards, finds anything."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.globStatus(hpath))


def read_layer(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Committed rows of a layer as a batch frame.

    A location that does not exist yet gives an empty frame with the layer's
    columns; any other failure (unreadable files, wrong types) raises.
    """
    if isinstance(schema, str):
        schema = LAYER_SCHEMAS[schema]
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def stream_layer(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Tail a layer table: each trigger emits the rows of newly committed files,
    at most so many files where a number is given."""
    if isinstance(schema, str):
        schema = LAYER_SCHEMAS[schema]
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    if trigger is None:
        return writer
    return writer.trigger(**trigger)


def write_layer(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
    partition_by: list[str] | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append a stream to a layer table under its own checkpoint.

    ``trigger`` takes the keyword arguments of ``DataStreamWriter.trigger``,
    e.g. ``{"availableNow": True}`` or ``{"processingTime": "30 seconds"}``.
    The checkpoint and the sink's commit log make restarts exactly-once.
    ``state_partitions`` is for a stream whose micro-batches are large; otherwise
    state has a partition per core.
    """
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    with stream_settings(stream.sparkSession, checkpoint, state_partitions):
        return _with_trigger(writer, trigger).start(path)


def register_views(spark: SparkSession, layers: dict[str, DataFrame], prefix: str = "") -> list[str]:
    """Name each layer frame as a temporary view for ad hoc SQL.

    A view over Parquet keeps the file list it was created with, so register
    again before each round of reports to see newly committed rows.
    """
    names = []
    for name, frame in layers.items():
        view = f"{prefix}{name}"
        frame.createOrReplaceTempView(view)
        names.append(view)
    return names

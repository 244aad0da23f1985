"""plantpulse: sensor-telemetry analytics on Apache Spark.

Readings from plant sensors land as JSON files and flow through three layers:

* bronze - one row per reading element of a landed file, with file lineage;
* silver - typed and cleaned readings;
* gold   - per-device sliding-window statistics with an overheating alert.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
DataFrame API, shared by batch and Structured Streaming wherever Spark allows.
"""

__version__ = "0.1.0"

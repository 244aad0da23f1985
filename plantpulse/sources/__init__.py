"""Sources and sinks: landed JSON files and the layer tables."""
from plantpulse.sources.large_arrays import decode_large_files
from plantpulse.sources.layers import (
    read_layer,
    register_views,
    stream_layer,
    table_path,
    write_layer,
)

__all__ = [
    "decode_large_files",
    "read_layer",
    "register_views",
    "stream_layer",
    "table_path",
    "write_layer",
]

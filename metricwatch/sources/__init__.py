"""Reading raw inputs and writing stage outputs."""

from metricwatch.sources.tables import (
    RawInputs,
    read_csv_table,
    read_raw,
    read_raw_inputs,
    stream_raw,
    write_csv_export,
    write_table,
)

__all__ = [
    "RawInputs",
    "read_csv_table",
    "read_raw",
    "read_raw_inputs",
    "stream_raw",
    "write_csv_export",
    "write_table",
]

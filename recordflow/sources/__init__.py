"""Readers and writers: Parquet tables, text lines, key/value pairs, sequence files."""

from recordflow.sources.sequence import scan_sequence_file, write_sequence_file
from recordflow.sources.sinks import (
    overwrite_output,
    write_delimited,
    write_partitioned,
    write_text,
)
from recordflow.sources.tables import read_table
from recordflow.sources.text import (
    parse_delimited,
    parse_key_value,
    scan_delimited,
    scan_key_value,
    scan_lines,
    scan_lines_with_offsets,
    scan_whole_files,
)

__all__ = [
    "overwrite_output",
    "parse_delimited",
    "parse_key_value",
    "read_table",
    "scan_delimited",
    "scan_key_value",
    "scan_lines",
    "scan_lines_with_offsets",
    "scan_sequence_file",
    "scan_whole_files",
    "write_delimited",
    "write_partitioned",
    "write_sequence_file",
    "write_text",
]

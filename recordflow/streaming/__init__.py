"""Structured Streaming jobs: running counts, filters and daily totals over tables read
as file streams, restartable from their checkpoints with exactly-once results."""

from recordflow.streaming.runner import (
    stream_table,
    run_to_files,
    run_to_keyed_table,
)

__all__ = ["run_to_files", "run_to_keyed_table", "stream_table"]

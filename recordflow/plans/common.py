"""Helpers shared by the jobs: output folders and reported counters."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from recordflow.session import materialise, new_run_dir

__all__ = ["materialise", "output_dir", "report_counters"]

log = logging.getLogger("recordflow")


def output_dir(spark: SparkSession, job: str, output: str | None) -> str:
    """The caller's output folder, or a fresh one below the shared folder."""
    return output if output else new_run_dir(spark, job)


def report_counters(spark: SparkSession, folder: str, counters: dict) -> dict:
    """Log named counters and store them as one JSON line in ``folder``."""
    clean = {k: (int(v) if v is not None else 0) for k, v in counters.items()}
    log.info("counters %s: %s", folder, json.dumps(clean, sort_keys=True))
    (spark.createDataFrame([(json.dumps(clean, sort_keys=True),)], "value string")
          .coalesce(1).write.text(folder))
    return clean

"""Keyed tables: idempotent merges, invisible uncommitted versions, compaction."""

import os

from pyspark.sql import functions as F


def test_stream_with_periodic_compaction(spark, sf_tiny, scratch):
    from pyspark.sql import functions as F
    from recordflow.operators.aggregates import word_count
    from recordflow.streaming.runner import run_to_keyed_table, stream_table
    lines = spark.read.parquet(os.path.join(sf_tiny, "text_lines.parquet"))
    folder = os.path.join(scratch, "landing")
    for i in range(4):
        lines.filter(F.col("line_no") % 4 == i).coalesce(1).write.mode("append").parquet(folder)
    updates = word_count(stream_table(spark, folder, "file string, line_no bigint, value string", 1))
    table = run_to_keyed_table(updates, os.path.join(scratch, "wc"), ["word"], ["count"],
                               "compacting_word_count", compact_every=2)
    got = sorted(tuple(r) for r in table.read().select("word", "count").collect())
    assert got == sorted(tuple(r) for r in word_count(lines).collect())

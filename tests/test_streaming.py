"""Streaming jobs: stopped and restarted over files that keep arriving, the final
tables equal the batch jobs over the same rows."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from recordflow.operators.aggregates import word_count
from recordflow.plans.contacts import contact_lines, wanted_pairs
from recordflow.plans.plays import plays, track_shares
from recordflow.plans.transactions import customer_totals_of, txns
from recordflow.streaming import jobs
from recordflow.streaming.runner import run_to_keyed_table, stream_table


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def land(df, folder, order, parts):
    """Write ``df`` into ``folder`` as ``parts`` files in ``order`` (arrival order)."""
    ranked = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy(order)))
    for i in range(1, parts + 1):
        ranked.filter(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(folder)


def test_word_count_resumes_without_double_counting(spark, sf_tiny, scratch):
    lines = spark.read.parquet(os.path.join(sf_tiny, "text_lines.parquet"))
    data = os.path.join(scratch, "data")
    half = lines.filter(F.col("line_no") % 2 == 0)
    rest = lines.filter(F.col("line_no") % 2 == 1)
    land(half, os.path.join(data, "text_lines.parquet"), "file", 3)
    state = os.path.join(scratch, "state")
    jobs.streaming_word_count(spark, data, state=state, max_files=1)
    land(rest, os.path.join(data, "text_lines.parquet"), "file", 2)
    result = jobs.streaming_word_count(spark, data, state=state, max_files=1)
    again = jobs.streaming_word_count(spark, data, state=state, max_files=1)
    assert rows(result) == rows(word_count(lines)) == rows(again)


def test_track_shares_and_daily_shares_resume(spark, sf_tiny, scratch):
    source = plays(spark, sf_tiny)
    data = os.path.join(scratch, "data")
    folder = os.path.join(data, "track_plays.parquet")
    early = source.filter(F.col("received_at") < F.lit("2012-06-01").cast("timestamp_ntz"))
    late = source.filter(F.col("received_at") >= F.lit("2012-06-01").cast("timestamp_ntz"))
    land(early, folder, "received_at", 3)
    s1, s2 = os.path.join(scratch, "s1"), os.path.join(scratch, "s2")
    jobs.streaming_track_shares(spark, data, state=s1, max_files=1)
    jobs.daily_track_shares_stream(spark, data, state=s2, max_files=1)
    land(late, folder, "received_at", 3)
    shares = jobs.streaming_track_shares(spark, data, state=s1, max_files=1)
    daily = jobs.daily_track_shares_stream(spark, data, state=s2, max_files=1)
    assert rows(shares) == rows(track_shares(source))
    on_time = source.filter((F.col("shared") == 1) & F.col("track").isNotNull()
                            & (F.col("received_at") <= F.col("played_at") + F.expr("INTERVAL 24 HOURS")))
    want = on_time.groupBy(F.to_date("played_at").alias("play_day"), "track").agg(F.count(F.lit(1)).alias("shares"))
    assert rows(daily) == rows(want)
    late_rows = jobs.late_plays(spark, s2).count()
    all_shares = source.filter((F.col("shared") == 1) & F.col("track").isNotNull()).count()
    assert late_rows == all_shares - on_time.count()


def test_customer_totals_and_contact_filter_streams(spark, sf_tiny, scratch):
    data = os.path.join(scratch, "data")
    land(txns(spark, sf_tiny), os.path.join(data, "txn_details.parquet"), "ingested_at", 4)
    land(contact_lines(spark, sf_tiny), os.path.join(data, "contact_lines.parquet"), "line_no", 3)
    totals = jobs.streaming_customer_totals(spark, data, max_files=1)
    batch = customer_totals_of(spark.createDataFrame([], "cust_id string, first_name string"),
                               txns(spark, sf_tiny)).select("cust_id", "txn_count", "total")
    assert rows(totals) == rows(batch)
    state = os.path.join(scratch, "cf")
    jobs.streaming_contact_filter(spark, data, state=state, max_files=1)
    kept = jobs.streaming_contact_filter(spark, data, state=state, max_files=1)
    assert rows(kept) == rows(wanted_pairs(contact_lines(spark, sf_tiny)))


def test_replayed_micro_batch_is_not_counted_twice(spark, scratch):
    stream = stream_table(spark, os.path.join(scratch, "none.parquet"), "value string")
    updates = word_count(stream)
    table = run_to_keyed_table(updates, os.path.join(scratch, "r"), ["word"], ["count"], "replay_check")
    batch = spark.createDataFrame([("a", 2), ("b", 1)], "word string, count long")
    table.merge(batch, 0)
    table.merge(batch, 0)
    table.merge(spark.createDataFrame([("a", 5)], "word string, count long"), 1)
    assert rows(table.read().select("word", "count")) == [("a", 5), ("b", 1)]

"""Streaming jobs. Each takes ``(spark, data_dir)`` plus an optional ``state`` folder
(checkpoints and stored results) and ``max_files`` per micro-batch, processes every
input file present, and returns the stored result table.

Running a job again with the same ``state`` folder resumes from its checkpoint: files
already processed are not read again and finished batches are not merged again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.values import MONEY, amount_value, purchase_date
from recordflow.operators.aggregates import word_count
from recordflow.plans.common import output_dir, report_counters
from recordflow.plans.contacts import CONTACT_FILTER_SQL, CONTACT_SCHEMA, wanted_pairs
from recordflow.plans.plays import PLAYS_SCHEMA, TRACK_SHARES_SQL, track_shares
from recordflow.plans.texts import TEXT_SCHEMA, WORD_COUNT_SQL
from recordflow.plans.transactions import (
    AMOUNT_SQL,
    DAILY_TOTALS_MERGE_SQL,
    DATE_SQL,
    TXN_SCHEMA,
)
from recordflow.sources.tables import table_path
from recordflow.streaming.runner import run_to_files, run_to_keyed_table, stream_table

# Once every row has arrived, each stream equals a batch query over the same table.
STREAMING_WORD_COUNT_SQL = WORD_COUNT_SQL
STREAMING_TRACK_SHARES_SQL = TRACK_SHARES_SQL
STREAMING_CONTACT_FILTER_SQL = CONTACT_FILTER_SQL
STREAMING_CUSTOMER_TOTALS_SQL = DAILY_TOTALS_MERGE_SQL
DAILY_TRACK_SHARES_STREAM_SQL = """
SELECT CAST(played_at AS DATE) AS play_day, track, CAST(count(*) AS BIGINT) AS shares
FROM track_plays
WHERE shared = 1 AND track IS NOT NULL AND received_at <= played_at + INTERVAL 24 HOUR
GROUP BY 1, 2
"""
STREAMING_DAILY_SPEND_SQL = f"""
SELECT d AS purchase_date, CAST(count(*) AS BIGINT) AS txn_count,
       CAST(sum(a) AS DECIMAL(18,2)) AS total
FROM (SELECT {DATE_SQL} AS d, {AMOUNT_SQL} AS a, ingested_at FROM txn_details)
WHERE d IS NOT NULL AND a IS NOT NULL AND ingested_at <= CAST(d AS TIMESTAMP) + INTERVAL 7 DAY
GROUP BY 1
"""


def _run_counters(root: str) -> str:
    """A fresh counters folder for this run of a restartable job (late rows so far)."""
    return f"{root}/counters/{uuid.uuid4().hex}"


def _source(spark, data_dir, name, schema, max_files):
    return stream_table(spark, table_path(data_dir, name), schema, max_files)


def streaming_word_count(spark: SparkSession, data_dir: str, state: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Running word counts over text lines arriving as files; equals the batch word
    count over the same lines."""
    root = output_dir(spark, "streaming_word_count", state)
    counts = word_count(_source(spark, data_dir, "text_lines", TEXT_SCHEMA, max_files))
    table = run_to_keyed_table(counts, root, ["word"], ["count"], "word_count")
    return table.read().select("word", "count")


def streaming_track_shares(spark: SparkSession, data_dir: str, state: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Running share counts per track over plays arriving as files."""
    root = output_dir(spark, "streaming_track_shares", state)
    shares = track_shares(_source(spark, data_dir, "track_plays", PLAYS_SCHEMA, max_files))
    table = run_to_keyed_table(shares, root, ["track"], ["shares"], "track_shares")
    return table.read().select("track", "shares")


def _guarded_event_time(event, arrival):
    """Event time for the watermark: the earlier of the event and its arrival.

    Input arrives in arrival order, so a row whose event time lies after its own
    arrival cannot push the watermark past rows that are still on time. On-time rows
    are therefore never dropped by the watermark, while state for old days is freed.
    """
    return F.least(event, arrival).cast("timestamp")


def daily_track_shares_stream(spark: SparkSession, data_dir: str, state: str | None = None,
                              max_files: int | None = None,
                              allowed_hours: int = 24) -> DataFrame:
    """Share counts per (play_day, track) over plays received at most ``allowed_hours``
    after they were played; later rows are written aside as late."""
    root = output_dir(spark, "daily_track_shares", state)
    plays = _source(spark, data_dir, "track_plays", PLAYS_SCHEMA, max_files)
    shares = plays.filter((F.col("shared") == 1) & F.col("track").isNotNull())
    deadline = F.col("played_at") + F.make_dt_interval(hours=F.lit(allowed_hours))
    on_time = F.col("received_at") <= deadline
    run_to_files(shares.filter(~on_time), f"{root}/late", f"{root}/late_checkpoint", "late_plays")
    counted = (shares.filter(on_time)
               .withColumn("_event", _guarded_event_time("played_at", "received_at"))
               .withWatermark("_event", f"{allowed_hours} hours")
               .groupBy(F.window("_event", "1 day").start.alias("_window"),
                        F.to_date("played_at").alias("play_day"), "track")
               .agg(F.count(F.lit(1)).alias("shares")))
    table = run_to_keyed_table(counted, root, ["_window", "play_day", "track"], ["shares"],
                               "daily_track_shares")
    report_counters(spark, _run_counters(root), {"late": late_plays(spark, root).count()})
    return (table.read().groupBy("play_day", "track")
            .agg(F.sum("shares").cast("long").alias("shares")))


def late_plays(spark: SparkSession, root: str) -> DataFrame:
    """Rows a :func:`daily_track_shares_stream` run set aside as late."""
    return spark.read.parquet(f"{root}/late")


def streaming_contact_filter(spark: SparkSession, data_dir: str, state: str | None = None,
                             max_files: int | None = None, wanted: str = "ram") -> DataFrame:
    """Contact pairs named ``wanted`` (ignoring case), appended exactly once to an
    output folder as their lines arrive; returns the folder's rows."""
    root = output_dir(spark, "streaming_contact_filter", state)
    kept = wanted_pairs(_source(spark, data_dir, "contact_lines", CONTACT_SCHEMA, max_files), wanted)
    run_to_files(kept, f"{root}/kept", f"{root}/checkpoint", "contact_filter")
    return spark.read.parquet(f"{root}/kept").select("file", "line_no", "name", "rest")


def streaming_customer_totals(spark: SparkSession, data_dir: str, state: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    """Running purchase count and total of valid amounts per cust_id."""
    root = output_dir(spark, "streaming_customer_totals", state)
    txns = _source(spark, data_dir, "txn_details", TXN_SCHEMA, max_files)
    totals = (txns.filter(F.col("cust_id").isNotNull())
              .select("cust_id", amount_value("amount").alias("_amount"))
              .groupBy("cust_id")
              .agg(F.count(F.lit(1)).alias("txn_count"),
                   F.coalesce(F.sum("_amount"), F.lit(0)).cast(MONEY).alias("total")))
    table = run_to_keyed_table(totals, root, ["cust_id"], ["txn_count", "total"],
                               "customer_totals")
    return table.read().select("cust_id", "txn_count", "total")


def streaming_daily_spend(spark: SparkSession, data_dir: str, state: str | None = None,
                          max_files: int | None = None, allowed_days: int = 7) -> DataFrame:
    """Purchase count and total per purchase date over rows ingested at most
    ``allowed_days`` after the start of that date; later rows go to a side output.
    A day's row is final once the watermark passes it (``allowed_days`` later)."""
    root = output_dir(spark, "streaming_daily_spend", state)
    txns = _source(spark, data_dir, "txn_details", TXN_SCHEMA, max_files)
    valid = (txns.withColumn("purchase_date", purchase_date("txn_date"))
                 .withColumn("_amount", amount_value("amount"))
                 .filter(F.col("purchase_date").isNotNull() & F.col("_amount").isNotNull())
                 .withColumn("_start", F.col("purchase_date").cast("timestamp_ntz")))
    deadline = F.col("_start") + F.make_dt_interval(days=F.lit(allowed_days))
    on_time = F.col("ingested_at") <= deadline
    run_to_files(valid.filter(~on_time).drop("_amount", "_start"), f"{root}/late",
                 f"{root}/late_checkpoint", "late_purchases")
    daily = (valid.filter(on_time)
             .withColumn("_event", _guarded_event_time("_start", "ingested_at"))
             .withWatermark("_event", f"{allowed_days} days")
             .groupBy(F.window("_event", "1 day").start.alias("_window"), "purchase_date")
             .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("_amount").alias("total")))
    table = run_to_keyed_table(daily, root, ["_window", "purchase_date"], ["txn_count", "total"],
                               "daily_spend")
    report_counters(spark, _run_counters(root), {"late": spark.read.parquet(f"{root}/late").count()})
    return (table.read().groupBy("purchase_date")
            .agg(F.sum("txn_count").cast("long").alias("txn_count"),
                 F.sum("total").cast(MONEY).alias("total")))

"""Jobs over music plays (``track_plays``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.operators.aggregates import count_flagged_by_key
from recordflow.operators.overlap import most_overlapping
from recordflow.operators.sketches import approx_distinct_by
from recordflow.plans.common import materialise, output_dir
from recordflow.sources.sinks import write_text
from recordflow.sources.tables import read_table

PLAYS_SCHEMA = ("user_id bigint, track string, shared int, flag int, "
                "played_at timestamp_ntz, received_at timestamp_ntz")

TRACK_SHARES_SQL = """
SELECT track, CAST(count(*) AS BIGINT) AS shares FROM track_plays
WHERE shared = 1 AND track IS NOT NULL GROUP BY track
"""


def plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "track_plays", PLAYS_SCHEMA)


def track_shares(rows: DataFrame) -> DataFrame:
    """(track, shares): rows with shared = 1 per non-null track."""
    return count_flagged_by_key(rows.filter(F.col("track").isNotNull()), "track", "shared",
                                count="shares")


def track_shares_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Shares per track, written as 'track<TAB>shares' lines sorted by track."""
    shares = materialise(track_shares(plays(spark, data_dir)))
    write_text(shares, output_dir(spark, "track_shares", output), ["track", "shares"],
               sort_by=["track"])
    return shares


def approx_listeners_per_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct listeners per track (HLL++, 1% standard error)."""
    rows = plays(spark, data_dir).filter(F.col("track").isNotNull())
    return approx_distinct_by(rows, ["track"], "user_id", "listeners", rsd=0.01)


SIMILAR_TRACKS_SQL = """
WITH s AS (SELECT DISTINCT track, user_id FROM track_plays WHERE shared = 1 AND track IS NOT NULL),
n AS (SELECT track, count(*) AS n FROM s GROUP BY track),
c AS (SELECT a.track, b.track AS other_track, count(*) AS common
      FROM s a JOIN s b ON a.user_id = b.user_id AND a.track <> b.track GROUP BY 1, 2)
SELECT track, CAST(row_number() OVER (PARTITION BY track ORDER BY common / (n.n + m.n - common) DESC, other_track)
              AS INTEGER) AS position,
       other_track, CAST(common AS BIGINT) AS common, common / (n.n + m.n - common) AS similarity
FROM c JOIN n USING (track) JOIN n m ON m.track = other_track
QUALIFY position <= 10
"""


def similar_tracks(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each shared track the ``k`` others whose sharers overlap most with its own."""
    shares = plays(spark, data_dir).where("shared = 1 and track is not null")
    return (most_overlapping(shares, "track", "user_id", k)
            .select("track", "position", F.col("other").alias("other_track"), "common", "similarity"))


WEEKLY_TRACK_CHART_SQL = """
WITH c AS (SELECT CAST(date_trunc('week', played_at) AS DATE) AS week, track, count(*) AS plays
           FROM track_plays WHERE track IS NOT NULL GROUP BY 1, 2),
charts AS (SELECT *, row_number() OVER (PARTITION BY week ORDER BY plays DESC, track) AS position
           FROM c QUALIFY position <= 40)
SELECT a.week, CAST(a.position AS INTEGER) AS position, a.track, CAST(any_value(a.plays) AS BIGINT) AS plays,
       CAST(max(b.position) FILTER (WHERE b.week = a.week - 7) AS INTEGER) AS last_position,
       CAST(min(b.position) AS INTEGER) AS best_position, CAST(count(*) AS BIGINT) AS weeks_on_chart
FROM charts a JOIN charts b ON a.track = b.track AND b.week <= a.week GROUP BY a.week, a.position, a.track
"""


def weekly_charts(rows: DataFrame, size: int = 40) -> DataFrame:
    """(week, position, track, plays, last_position, best_position, weeks_on_chart): the ``size``
    most played tracks of every week from Monday to Sunday, ties in title order.

    Only charts are looked at along a track's history, so no window holds more rows than
    there are weeks, and later plays never change an earlier chart."""
    counts = (rows.where("track is not null and played_at is not null")
              .groupBy(F.trunc(F.to_date("played_at"), "week").alias("week"), "track").agg(F.count("*").alias("plays")))
    rank = F.row_number().over(Window.partitionBy("week").orderBy(F.desc("plays"), "track"))
    charts = counts.withColumn("position", rank).where(F.col("position") <= size)
    weeks = Window.partitionBy("track").orderBy("week")
    last = F.when(F.lag("week").over(weeks) == F.date_sub("week", 7), F.lag("position").over(weeks))
    return charts.select("week", "position", "track", "plays", last.alias("last_position"),
                         F.min("position").over(weeks).alias("best_position"),
                         F.row_number().over(weeks).cast("long").alias("weeks_on_chart"))


def weekly_track_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 40 most played tracks of every week, with their earlier positions."""
    return weekly_charts(plays(spark, data_dir))


LISTENING_SESSIONS_SQL = """
WITH p AS (SELECT *, lag(played_at) OVER (PARTITION BY user_id ORDER BY played_at) AS before FROM track_plays),
s AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR played_at > before + INTERVAL 30 MINUTE)
                OVER (PARTITION BY user_id ORDER BY played_at) AS session FROM p)
SELECT user_id, min(played_at) AS started_at, max(played_at) AS ended_at, CAST(count(*) AS BIGINT) AS plays,
       CAST(count(DISTINCT track) AS BIGINT) AS tracks, CAST(count(*) FILTER (WHERE shared = 1) AS BIGINT) AS shares
FROM s GROUP BY user_id, session
"""


def sessions(rows: DataFrame, minutes: int = 30) -> DataFrame:
    """(user_id, started_at, ended_at, plays, tracks, shares): plays of a user with no pause of more
    than ``minutes`` between them.

    Rows are compared with their neighbours within a user's day, so a very active user is
    spread over tasks; from day to day only the last play and the last start are carried on."""
    day = Window.partitionBy("user_id", "day")
    ordered, so_far = day.orderBy("played_at"), day.orderBy("played_at").rangeBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    late = lambda before: F.col("played_at") > F.col(before) + F.make_dt_interval(mins=F.lit(minutes))

    plays_ = rows.select("user_id", "track", "shared", "played_at", F.to_date("played_at").alias("day"))
    days = plays_.groupBy("user_id", "day").agg(F.min("played_at").alias("played_at"), F.max("played_at").alias("last"))
    # The first play of a day opens a session unless the last one before that day is near.
    days = days.withColumn("before", F.max("last").over(earlier)).select(
        "user_id", "day", F.col("played_at").alias("first"), (F.col("before").isNull() | late("before")).alias("opens"))
    opened = F.when(F.when(F.col("before").isNull(), (F.col("played_at") == F.col("first")) & F.col("opens"))
                    .otherwise(late("before")), F.col("played_at"))
    marked = materialise(plays_.join(days, ["user_id", "day"]).withColumn("before", F.lag("played_at").over(ordered))
                         .withColumn("opened", F.max(opened).over(so_far)).drop("before", "first", "opens"))
    carried = (marked.groupBy("user_id", "day").agg(F.max("opened").alias("opened"))
               .select("user_id", "day", F.max("opened").over(earlier).alias("carried")))
    return (marked.join(carried, ["user_id", "day"])
            .groupBy("user_id", F.coalesce("opened", "carried").alias("started_at"))
            .agg(F.max("played_at").alias("ended_at"), F.count("*").alias("plays"),
                 F.count_distinct("track").alias("tracks"), F.count_if(F.col("shared") == 1).alias("shares")))


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's plays grouped into sessions that end with a pause of over 30 minutes."""
    return sessions(plays(spark, data_dir))

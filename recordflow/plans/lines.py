"""Jobs over unparsed lines: place lines, game lines, name pairs and birth records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.text import java_split, split_first
from recordflow.operators.aggregates import (
    conditional_counters,
    count_by_field,
    count_by_route,
    counters_observation,
)
from recordflow.operators.filters import (
    drop_empty_lines,
    drop_malformed,
    filter_by_age,
    filter_by_parameter,
)
from recordflow.operators.links import link_rank
from recordflow.operators.ordering import ordered_groups, secondary_sort
from recordflow.plans.common import materialise, output_dir, report_counters
from recordflow.sources.sinks import write_partitioned, write_text
from recordflow.sources.tables import read_table

# --- place lines: secondary sort and ordered groups ------------------------------------

_PLACES = """
SELECT split_part(value, ',', 1) AS country,
       split_part(substr(value, position(',' IN value) + 1), ',', 1) AS place
FROM place_lines
WHERE length(value) > 0 AND position(',' IN value) > 0
  AND length(substr(value, position(',' IN value) + 1)) > 0
"""


def place_pairs(lines: DataFrame) -> DataFrame:
    """(country, place) from 'country,place[,...]' lines: empty lines, lines without a
    comma and lines ending at their only comma are left out; quotes stay."""
    head, tail = split_first("value", ",")
    return (drop_empty_lines(lines)
            .filter(F.instr("value", ",") > 0)
            .select(head.alias("country"), tail.alias("_after"))
            .filter(F.length("_after") > 0)
            .select("country", F.substring_index("_after", ",", 1).alias("place")))


def place_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "place_lines", "value string")


PLACE_SORT_SQL = _PLACES + " ORDER BY country, place DESC"


def place_sort_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Country ascending, then place descending; each country's rows written together
    in one output folder as 'country,place' lines, sorted inside it."""
    pairs = place_pairs(place_lines(spark, data_dir))
    write_partitioned(pairs, output_dir(spark, "place_sort", output), "country",
                      ["country", "place"], sort_by=[F.desc("place")], sep=",", free_text=["country"])
    return secondary_sort(pairs, "country", "place", descending=True)


ORDERED_PLACE_GROUPS_SQL = f"""
SELECT country, list(place ORDER BY place DESC) AS places FROM ({_PLACES}) GROUP BY country
"""


def ordered_place_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's places as one list in descending byte order, duplicates kept."""
    return ordered_groups(place_pairs(place_lines(spark, data_dir)), "country", "place",
                          name="places")


# --- game lines: parse, route and count ------------------------------------------------

_GAMES = """
SELECT f[1] AS player, f[2] AS country, f[3] AS game
FROM (SELECT string_split(regexp_replace(value, ' +$', ''), ' ') AS f FROM game_lines)
WHERE len(f) >= 3
"""


def game_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_lines", "value string")


def parse_game_lines(lines: DataFrame) -> DataFrame:
    """(player, country, game) from lines split at every single space; lines with
    fewer than three fields are dropped, later fields ignored."""
    return (drop_malformed(lines, "value", " ", 3)
            .select(F.col("fields")[0].alias("player"), F.col("fields")[1].alias("country"),
                    F.col("fields")[2].alias("game")))


GAME_LINES_PARSE_SQL = _GAMES


def game_lines_parse(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Parsed game lines; the number of lines left out is reported."""
    out = output_dir(spark, "game_lines_parse", output)
    lines, obs = counters_observation(
        game_lines(spark, data_dir), "game_lines",
        lines=F.lit(True), left_out=F.size(_fields()) < 3)
    parse_game_lines(lines).write.parquet(f"{out}/rows")
    report_counters(spark, f"{out}/counters", obs.get)
    return parse_game_lines(game_lines(spark, data_dir))


def _fields():
    return java_split("value", " ")


def game_rules() -> list:
    """Cricket outside India is bucket 0, Cricket in India bucket 1 (case-sensitive)."""
    cricket = F.col("game") == "Cricket"
    return [(cricket & (F.col("country") != "India"), 0),
            (cricket & (F.col("country") == "India"), 1)]


GAME_ROUTE_SQL = f"""
SELECT CASE WHEN game = 'Cricket' AND country <> 'India' THEN 0
            WHEN game = 'Cricket' AND country = 'India' THEN 1 ELSE 2 END AS bucket,
       game, CAST(count(*) AS BIGINT) AS count
FROM ({_GAMES}) GROUP BY 1, 2
"""


def game_route_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Rows per (bucket, game) with first-match routing rules; malformed lines are
    skipped and counted; each bucket is written as its own output."""
    out = output_dir(spark, "game_route", output)
    lines = game_lines(spark, data_dir)
    counts = materialise(count_by_route(parse_game_lines(lines), "game", game_rules(), 2)
                         .select(F.col("bucket").cast("int"), "game", "count"))
    write_partitioned(counts, f"{out}/buckets", "bucket", ["game", "count"], sort_by=["game"])
    # An exact aggregate, not an observation: these counts sit before a shuffle, where
    # a recomputed stage would count twice.
    malformed = conditional_counters(lines, malformed=F.size(_fields()) < 3).first().asDict()
    report_counters(spark, f"{out}/counters", malformed)
    return counts


# --- name pairs --------------------------------------------------------------------------

NAME_TARGET_COUNT_SQL = """
SELECT target, CAST(count(*) AS BIGINT) AS count FROM name_pairs GROUP BY target
"""


def name_target_count_job(spark: SparkSession, data_dir: str,
                          output: str | None = None) -> DataFrame:
    """Rows per target (the in-degree of each name), written as 'target<TAB>count'
    lines sorted by target."""
    pairs = read_table(spark, data_dir, "name_pairs", "source string, target string")
    counts = materialise(count_by_field(pairs.select("target"), "target"))
    write_text(counts, output_dir(spark, "name_target_count", output), ["target", "count"],
               sort_by=["target"])
    return counts


# --- births ------------------------------------------------------------------------------

def name_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """(name, rank): how much each name is pointed at by names that are themselves pointed at.
    Names are compared in lower case and repeated pairs are further links."""
    pairs = read_table(spark, data_dir, "name_pairs", "source string, target string")
    return link_rank(pairs.select(F.lower("source").alias("source"), F.lower("target").alias("target")), "name")


BIRTHS_SCHEMA = "name string, day int, month string, birth_year int, city string"

BIRTH_AGE_SQL = "SELECT name, birth_year FROM births WHERE 2018 - birth_year > 30"


def births(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "births", BIRTHS_SCHEMA)


def birth_age_job(spark: SparkSession, data_dir: str, as_of_year: int = 2018, over: int = 30,
                  output: str | None = None) -> DataFrame:
    """(name, birth_year) of people older than ``over`` in ``as_of_year`` by birth year
    alone, written as 'name<TAB>birth_year' lines; the counter over_thirty is taken in
    the same pass as the write."""
    out = output_dir(spark, "birth_age", output)
    kept = filter_by_age(births(spark, data_dir), "birth_year", as_of_year, over) \
        .select("name", "birth_year")
    observed, obs = counters_observation(kept, "births", over_thirty=F.lit(True))
    write_text(observed, f"{out}/rows", ["name", "birth_year"])
    report_counters(spark, f"{out}/counters", obs.get)
    return kept


BIRTH_NAME_LOOKUP_SQL = "SELECT * FROM births WHERE lower(name) = lower('searkvyx')"


def birth_name_lookup(spark: SparkSession, data_dir: str, wanted: str = "searkvyx") -> DataFrame:
    """Whole birth records whose name equals ``wanted`` ignoring case."""
    return filter_by_parameter(births(spark, data_dir), "name", wanted)

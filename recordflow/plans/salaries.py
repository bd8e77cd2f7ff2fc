"""Jobs over salary survey rows (``salary_rows``: experience, salary, code, country)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.aggregates import conditional_counters, count_by_field, filter_with_counters
from recordflow.operators.filters import filter_above_threshold, filter_equals, project_fields
from recordflow.operators.ordering import top_k_distinct, top_k_per_group, top_k_rows, with_position
from recordflow.operators.routing import route_by_range
from recordflow.operators.sketches import approx_quantiles_by
from recordflow.operators.stats import least_squares_by
from recordflow.plans.common import output_dir, report_counters
from recordflow.sources.sinks import write_partitioned, write_text
from recordflow.sources.tables import read_table

SALARY_SCHEMA = "experience double, salary int, code int, country string"
SALARY_BOUNDS = (30000, 50000)


def salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "salary_rows", SALARY_SCHEMA)


COUNTRY_SALARY_SQL = "SELECT country, salary FROM salary_rows"


def country_salary_job(spark: SparkSession, data_dir: str,
                       output: str | None = None) -> DataFrame:
    """Every row projected to (country, salary), written as 'country<TAB>salary' lines
    sorted by country (NULL as an empty field)."""
    rows = project_fields(salaries(spark, data_dir), country="country", salary="salary")
    write_text(rows, output_dir(spark, "country_salary", output), ["country", "salary"],
               sort_by=["country"])
    return rows


HIGH_SALARY_SQL = "SELECT * FROM salary_rows WHERE salary > 100000"


def high_salary_job(spark: SparkSession, data_dir: str, threshold: int = 100000) -> DataFrame:
    """Rows with salary strictly above ``threshold``, all columns."""
    return filter_above_threshold(salaries(spark, data_dir), "salary", threshold)


SALARY_BAND_SQL = """
SELECT country, salary, CASE WHEN salary < 30000 THEN 0 WHEN salary < 50000 THEN 1
                             WHEN salary >= 50000 THEN 2 END AS band
FROM salary_rows
"""


def salary_band_job(spark: SparkSession, data_dir: str, output: str | None = None,
                    bounds=SALARY_BOUNDS) -> DataFrame:
    """(country, salary, band) for every row; each band written as its own output
    ('band=N/'), sorted by country inside it."""
    rows = route_by_range(salaries(spark, data_dir).select("country", "salary"), "salary",
                          bounds, name="band")
    write_partitioned(rows, output_dir(spark, "salary_band", output), "band",
                      ["country", "salary"], sort_by=["country"])
    return rows


def top_salaries_job(spark: SparkSession, data_dir: str, k: int = 10,
                     output: str | None = None) -> DataFrame:
    """One whole row for each of the k highest distinct salaries, ascending."""
    top = top_k_distinct(salaries(spark, data_dir), "salary", ["experience", "code", "country"], k)
    rows = top.select("experience", "salary", "code", "country")
    write_text(rows, output_dir(spark, "top_salaries", output),
               ["experience", "salary", "code", "country"], sort_by=["salary"])
    return rows


TOP_SALARY_ROWS_SQL = """
SELECT * FROM salary_rows WHERE salary IS NOT NULL
ORDER BY salary DESC, experience DESC NULLS LAST, country ASC NULLS LAST, code ASC NULLS LAST
LIMIT 10
"""


def top_salary_rows_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k highest-paid rows, ties on salary broken by experience, country, code."""
    rows = salaries(spark, data_dir).filter(F.col("salary").isNotNull())
    return top_k_rows(rows, [F.desc_nulls_last("salary"), F.desc_nulls_last("experience"),
                             F.asc_nulls_last("country"), F.asc_nulls_last("code")], k)


ZERO_EXPERIENCE_SQL = "SELECT country, salary FROM salary_rows WHERE experience = 0"


def zero_experience_job(spark: SparkSession, data_dir: str,
                        output: str | None = None) -> DataFrame:
    """(country, salary) of rows with zero experience, written as text lines; the
    counters zero_experience and salary_over_50000 come from the same pass."""
    out = output_dir(spark, "zero_experience", output)
    zero = F.col("experience") == 0
    kept, obs = filter_with_counters(salaries(spark, data_dir), zero, "salary_counters",
                                     zero_experience=zero,
                                     salary_over_50000=F.col("salary") > 50000)
    write_text(kept.select("country", "salary"), f"{out}/rows", ["country", "salary"])
    report_counters(spark, f"{out}/counters", obs.get)
    return filter_equals(salaries(spark, data_dir), "experience", 0.0).select("country", "salary")


SALARY_COUNTERS_SQL = """
SELECT CAST(count(*) FILTER (WHERE experience = 0) AS BIGINT) AS zero_experience,
       CAST(count(*) FILTER (WHERE salary > 50000) AS BIGINT) AS salary_over_50000,
       CAST(count(*) FILTER (WHERE strlen(country) > 10) AS BIGINT) AS long_country
FROM salary_rows
"""


def salary_counters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three independent counts in one pass; the country length is in UTF-8 bytes."""
    return conditional_counters(
        salaries(spark, data_dir),
        zero_experience=F.col("experience") == 0,
        salary_over_50000=F.col("salary") > 50000,
        long_country=F.octet_length("country") > 10)


HIGH_EARNER_COUNTRIES_SQL = """
SELECT country, CAST(count(*) AS BIGINT) AS high_earners,
       CAST(row_number() OVER (ORDER BY count(*) DESC, country) AS INTEGER) AS position
FROM salary_rows WHERE salary > 100000 AND country IS NOT NULL GROUP BY country
"""


def high_earner_countries(spark: SparkSession, data_dir: str,
                          threshold: int = 100000) -> DataFrame:
    """Countries ranked by rows paid above ``threshold``: (country, high_earners,
    position), position 1 for the most, ties by country."""
    counts = count_by_field(
        salaries(spark, data_dir).filter((F.col("salary") > threshold) & F.col("country").isNotNull()),
        "country", count="high_earners")
    return with_position(counts, [F.desc("high_earners"), F.asc("country")]) \
        .select("country", "high_earners", "position")


BAND_COUNTS_BY_COUNTRY_SQL = """
SELECT country, CASE WHEN salary < 30000 THEN 0 WHEN salary < 50000 THEN 1 ELSE 2 END AS band,
       CAST(count(*) AS BIGINT) AS rows
FROM salary_rows WHERE salary IS NOT NULL GROUP BY 1, 2
"""


def band_counts_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a salary per (country, salary band)."""
    rows = route_by_range(salaries(spark, data_dir).filter(F.col("salary").isNotNull()),
                          "salary", SALARY_BOUNDS, name="band")
    return count_by_field(rows, "country", "band", count="rows")


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and 90th percentile of salary per country (rank error <= n / 10,000)."""
    rows = salaries(spark, data_dir).filter(F.col("salary").isNotNull() & F.col("country").isNotNull())
    return approx_quantiles_by(rows, ["country"], "salary",
                               {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q90": 0.9})


SALARY_EXPERIENCE_FIT_SQL = """
SELECT country, CAST(count(*) AS BIGINT) AS n, regr_slope(salary, experience) AS slope,
       regr_intercept(salary, experience) AS intercept
FROM salary_rows
WHERE experience IS NOT NULL AND salary IS NOT NULL AND country IS NOT NULL
GROUP BY country HAVING count(DISTINCT experience) >= 2
"""


def salary_experience_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line salary = intercept + slope * experience per country."""
    rows = salaries(spark, data_dir).filter(F.col("country").isNotNull())
    return least_squares_by(rows, ["country"], "experience", "salary")


TOP_SALARIES_PER_COUNTRY_SQL = """
SELECT country, CAST(row_number() OVER w AS INTEGER) AS position, salary, experience, code
FROM salary_rows WHERE salary IS NOT NULL AND country IS NOT NULL
WINDOW w AS (PARTITION BY country ORDER BY salary DESC, experience DESC NULLS LAST, code)
QUALIFY row_number() OVER w <= 3
"""


def top_salaries_per_country(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k highest-paid rows of every country, numbered 1..k."""
    rows = salaries(spark, data_dir).filter(F.col("salary").isNotNull() & F.col("country").isNotNull())
    top = top_k_per_group(rows, ["country"], [F.desc("salary"), F.desc_nulls_last("experience"),
                                              F.asc("code")], k)
    return top.select("country", F.col("position").cast("int"), "salary", "experience", "code")

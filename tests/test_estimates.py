"""Jobs whose results are estimates or open choices, checked against exact answers."""

import os

import pytest
from pyspark.sql import functions as F

from recordflow.functions import words
from recordflow.operators.aggregates import total_word_count, word_count
from recordflow.operators.stats import least_squares_by
from recordflow.plans import plays, salaries, texts, transactions
from tests.sql_check import duck_rows


def within(estimate, exact, rel=0.05):
    return abs(estimate - exact) <= rel * exact


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_approx_distinct_words(spark, tables):
    exact = word_count(texts.text_lines(spark, tables)).count()
    est = texts.approx_distinct_words(spark, tables).first()[0]
    assert within(est, exact)


def test_approx_listeners_per_track(spark, tables):
    est = {r[0]: r[1] for r in plays.approx_listeners_per_track(spark, tables).collect()}
    _, exact = duck_rows(tables, "SELECT track, count(DISTINCT user_id) FROM track_plays "
                                   "WHERE track IS NOT NULL GROUP BY track")
    assert len(est) == len(exact)
    assert all(within(est[t], n) for t, n in exact)


def test_approx_customers_per_state(spark, tables):
    est = {r[0]: r[1] for r in transactions.approx_customers_per_state(spark, tables).collect()}
    _, exact = duck_rows(tables, "SELECT state, count(DISTINCT cust_id) FROM txn_details "
                                   "WHERE state IS NOT NULL AND cust_id IS NOT NULL GROUP BY state")
    assert len(est) == len(exact)
    assert all(within(est[s], n) for s, n in exact)


def test_approx_salary_quantiles_rank_error(spark, tables):
    got = {r[0]: r for r in salaries.approx_salary_quantiles(spark, tables).collect()}
    _, pairs = duck_rows(tables, "SELECT country, list(salary ORDER BY salary) FROM salary_rows "
                                   "WHERE salary IS NOT NULL AND country IS NOT NULL GROUP BY country")
    assert len(got) == len(pairs)
    for country, values in pairs:
        n = len(values)
        row = got[country]
        assert row["q25"] <= row["q50"] <= row["q75"] <= row["q90"]
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90")):
            v = row[name]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_heavy_hitter_guarantees(spark, tables):
    tokens = texts.text_lines(spark, tables).select(F.explode(words("value")).alias("word"))
    exact = {r[0]: r[1] for r in tokens.groupBy("word").count().collect()}
    n = sum(exact.values())
    got = {r[0]: r[1] for r in texts.approx_top_words(spark, tables).collect()}
    for word, c in exact.items():
        if c > 0.001 * n:
            assert word in got
        if c < 0.0005 * n:
            assert word not in got
    for word, est in got.items():
        assert exact[word] - 0.0005 * n <= est <= exact[word] + 0.0005 * n


def test_top_salaries_rows_come_from_the_input(spark, tables):
    top = [tuple(r) for r in salaries.top_salaries_job(spark, tables).collect()]
    _, want = duck_rows(tables, "SELECT DISTINCT salary FROM salary_rows WHERE salary IS NOT NULL "
                                  "ORDER BY salary DESC LIMIT 10")
    assert [r[1] for r in top] == sorted(s for (s,) in want)
    source = {tuple(r) for r in salaries.salaries(spark, tables).collect()}
    assert all(r in source for r in top)


def test_salary_experience_fit_is_least_squares(spark):
    rows = [(x, int(1000 + 50 * x + (7 if i % 2 else -7)), 0, "c") for i, x in enumerate([0.0, 1.0, 2.0, 3.0] * 5)]
    rows += [(4.0, 9, 0, "single")]
    df = spark.createDataFrame(rows, salaries.SALARY_SCHEMA)
    fit = least_squares_by(df, ["country"], "experience", "salary").collect()
    assert len(fit) == 1 and fit[0]["country"] == "c" and fit[0]["n"] == 20
    xs = [r[0] for r in rows[:-1]]
    ys = [r[1] for r in rows[:-1]]
    mx, my = sum(xs) / len(xs), sum(ys) / len(ys)
    slope = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sum((x - mx) ** 2 for x in xs)
    assert abs(fit[0]["slope"] - slope) < 1e-9
    assert abs(fit[0]["intercept"] - (my - slope * mx)) < 1e-6


def test_word_counts_add_up_to_the_total(spark, sf_small):
    counts = word_count(texts.text_lines(spark, sf_small))
    total = counts.agg(F.sum("count")).first()[0]
    assert total == total_word_count(texts.text_lines(spark, sf_small)).first()[0]


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    for parts in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        results.append(sorted(tuple(r) for r in texts.line_offsets_job(spark, sf_small).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_customer_totals_count_every_purchase(spark, sf_small):
    totals = transactions.customer_totals_of(transactions.customers(spark, sf_small),
                                             transactions.txns(spark, sf_small))
    counted = totals.agg(F.sum("txn_count")).first()[0]
    rows = transactions.txns(spark, sf_small).filter(F.col("cust_id").isNotNull()).count()
    assert counted == rows


def test_salary_bands_hold_every_row_once(spark, sf_small, scratch):
    bands = salaries.salary_band_job(spark, sf_small, output=os.path.join(scratch, "bands"))
    assert bands.count() == salaries.salaries(spark, sf_small).count()
    written = spark.read.text(os.path.join(scratch, "bands")).count()
    assert written == bands.count()

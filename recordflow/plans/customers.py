"""Jobs that follow customers over their purchases (``txn_details``, ``cust_details``).

Purchases are reduced to a row per customer and month before anything looks along a
customer's history, so no window holds more rows than there are months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions.values import is_valid_amount, purchase_date
from recordflow.operators.joins import skew_join
from recordflow.plans.common import materialise
from recordflow.plans.transactions import DATE_SQL, VALID_AMOUNT_SQL, customers, latest_versions, txns

STATEMENT_MONEY = "decimal(38,2)"

CUSTOMER_STATEMENT_SQL = f"""
WITH latest AS (
  SELECT * FROM txn_details QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY
    ingested_at DESC, amount DESC NULLS LAST, cust_id DESC NULLS LAST, txn_date DESC NULLS LAST) = 1),
months AS (
  SELECT cust_id, strftime(d, '%Y-%m') AS month, count(*) AS txn_count,
         sum(CAST(amount AS DECIMAL(38,2))) AS amount
  FROM (SELECT cust_id, amount, {DATE_SQL} AS d FROM latest WHERE {VALID_AMOUNT_SQL})
  WHERE d IS NOT NULL AND cust_id IS NOT NULL GROUP BY 1, 2)
SELECT cust_id, month, CAST(txn_count AS BIGINT) AS txn_count, CAST(amount AS DECIMAL(38,2)) AS amount,
       CAST(sum(amount) OVER (PARTITION BY cust_id ORDER BY month) AS DECIMAL(38,2)) AS balance
FROM months
"""


def statements(txn: DataFrame) -> DataFrame:
    """(cust_id, month, txn_count, amount, balance) from the latest row of every purchase.

    A purchase whose latest row has no customer, no real date or no valid amount counts
    nowhere, even if an earlier row was good. Refunds are negative. Totals are exact up to
    36 digits before the point; an amount or a total beyond that is null."""
    months = (latest_versions(txn).where(F.col("cust_id").isNotNull() & is_valid_amount("amount"))
              .select("cust_id", F.date_format(purchase_date("txn_date"), "yyyy-MM").alias("month"),
                      F.col("amount").try_cast(STATEMENT_MONEY).alias("amount"))
              .where("month is not null")
              .groupBy("cust_id", "month")
              .agg(F.count("*").alias("txn_count"), F.try_sum("amount").cast(STATEMENT_MONEY).alias("amount")))
    so_far = Window.partitionBy("cust_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.withColumn("balance", F.try_sum("amount").over(so_far).cast(STATEMENT_MONEY))


def customer_statement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly statement per customer with a running balance, corrected purchases resolved."""
    return statements(txns(spark, data_dir))


UNMATCHED_TXN_SQL = """
WITH known AS (SELECT DISTINCT cust_id, ltrim(trim(cust_id, ' '), '0') AS plain FROM cust_details),
single AS (SELECT plain, min(cust_id) AS likely_id FROM known WHERE plain <> '' GROUP BY plain HAVING count(*) = 1)
SELECT txn_id, cust_id, amount, ingested_at, likely_id
FROM txn_details LEFT JOIN single ON single.plain = ltrim(trim(cust_id, ' '), '0')
WHERE cust_id IS NULL OR cust_id NOT IN (SELECT cust_id FROM cust_details WHERE cust_id IS NOT NULL)
"""


def plain_id(cust_id: Column) -> Column:
    """An id without spaces at both ends and without leading zeros."""
    return F.ltrim(F.trim(cust_id, F.lit(" ")), F.lit("0"))


def unmatched(txn: DataFrame, cust: DataFrame) -> DataFrame:
    """Purchases that name no customer on record, with the one whose id has the same plain form.

    Ids are matched, not purchases: each id that occurs is looked up once, however many
    purchases carry it. Purchases then meet the few unknown ids, hot ones spread over tasks."""
    known = cust.select("cust_id").where("cust_id is not null").distinct()
    likely = (known.groupBy(plain_id(F.col("cust_id")).alias("plain"))
              .agg(F.min("cust_id").alias("likely_id"), F.count("*").alias("ids"))
              .where("ids = 1 and plain <> ''").select("plain", "likely_id"))
    unknown = materialise(txn.select("cust_id").where("cust_id is not null").distinct()
                          .join(known, "cust_id", "left_anti").withColumn("plain", plain_id(F.col("cust_id")))
                          .join(likely, "plain", "left").select("cust_id", "likely_id"))
    rows = txn.select("txn_id", "cust_id", "amount", "ingested_at")
    named = skew_join(rows.where("cust_id is not null"), unknown, "cust_id").select(*rows.columns, "likely_id")
    return named.unionByName(rows.where("cust_id is null").withColumn("likely_id", F.lit(None).cast("string")))


def unmatched_txn_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases without a customer, and the customer each was probably meant for."""
    return unmatched(txns(spark, data_dir), customers(spark, data_dir))


CUSTOMER_RETENTION_SQL = f"""
WITH months AS (SELECT DISTINCT cust_id, date_trunc('month', {DATE_SQL}) AS m FROM txn_details
                WHERE cust_id IS NOT NULL AND {DATE_SQL} IS NOT NULL),
cohorts AS (SELECT cust_id, min(m) AS c FROM months GROUP BY cust_id),
sizes AS (SELECT c, count(*) AS n FROM cohorts GROUP BY c)
SELECT strftime(c, '%Y-%m') AS cohort_month, CAST(date_diff('month', c, m) AS INTEGER) AS months_later,
       CAST(count(*) AS BIGINT) AS buyers, CAST(any_value(n) AS BIGINT) AS cohort_size
FROM months JOIN cohorts USING (cust_id) JOIN sizes USING (c) GROUP BY c, m
"""


def retention(txn: DataFrame) -> DataFrame:
    """(cohort_month, months_later, buyers, cohort_size). A customer belongs to the month of their
    earliest purchase; rows without a customer or a real date are left out."""
    date = purchase_date("txn_date")
    months = (txn.where("cust_id is not null")
              .select("cust_id", (F.year(date) * 12 + F.month(date) - 1).alias("month"))
              .where("month is not null").distinct())
    cohort = F.min("month").over(Window.partitionBy("cust_id"))
    counts = (months.select("month", cohort.alias("cohort"))
              .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_later"))
              .agg(F.count("*").alias("buyers")))
    # Everyone buys in their first month, so its buyers are the cohort.
    size = F.max(F.when(F.col("months_later") == 0, F.col("buyers"))).over(Window.partitionBy("cohort"))
    first = F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1)
    return counts.select(first.alias("cohort_month"), "months_later", "buyers", size.alias("cohort_size"))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first month buy again in each later month."""
    return retention(txns(spark, data_dir))

"""Jobs over raw purchase records (``txn_details``) and customers (``cust_details``).

Amounts and dates arrive as text and are validated with
:mod:`recordflow.functions.values`. One buyer can hold a large share of all purchase
rows, so every job aggregates per key before it joins, or joins through
:func:`recordflow.operators.joins.skew_join`.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.types import StructType
from pyspark.sql import functions as F

from recordflow.functions.values import (
    MONEY,
    amount_value,
    is_valid_amount,
    purchase_date,
)
from recordflow.operators.aggregates import counters_observation, latest_per_key
from recordflow.operators.joins import customer_totals, join_one_to_many
from recordflow.operators.ordering import top_k_rows
from recordflow.operators.unions import union_tagged
from recordflow.plans.common import materialise, output_dir, report_counters
from recordflow.sources.sinks import overwrite_output, write_delimited
from recordflow.sources.tables import read_table

TXN_SCHEMA = (
    "txn_id string, txn_date string, cust_id string, amount string, category string, "
    "product string, city string, state string, payment string, ingested_at timestamp_ntz")
CUST_SCHEMA = (
    "cust_id string, first_name string, last_name string, age int, profession string")

# The nine text fields of a purchase record, in file order.
TXN_FIELDS = ["txn_id", "txn_date", "cust_id", "amount", "category", "product",
              "city", "state", "payment"]

# DuckDB spellings of the validity rules, shared by the result SQL below.
VALID_AMOUNT_SQL = r"regexp_full_match(amount, '-?[0-9]+(\.[0-9]{1,2})?')"
AMOUNT_SQL = f"CASE WHEN {VALID_AMOUNT_SQL} THEN CAST(amount AS DECIMAL(18,2)) END"
DATE_SQL = ("CASE WHEN regexp_full_match(txn_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') "
         "THEN CAST(try_strptime(txn_date, '%m-%d-%Y') AS DATE) END")


def txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_details", TXN_SCHEMA)


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cust_details", CUST_SCHEMA)


# --- customer totals: the full outer join of customers with their purchases -----------

CUSTOMER_TOTALS_SQL = f"""
WITH c AS (SELECT cust_id, max(first_name) AS name FROM cust_details GROUP BY cust_id),
     t AS (SELECT cust_id, count(*) AS n, sum({AMOUNT_SQL}) AS s
           FROM txn_details WHERE cust_id IS NOT NULL GROUP BY cust_id)
SELECT cust_id, coalesce(name, '') AS name, CAST(coalesce(n, 0) AS BIGINT) AS txn_count,
       CAST(coalesce(s, 0) AS DECIMAL(18,2)) AS total
FROM c FULL JOIN t USING (cust_id)
"""


def customer_totals_of(cust: DataFrame, txn: DataFrame) -> DataFrame:
    """(cust_id, name, txn_count, total) for every id on either side."""
    facts = txn.select("cust_id", amount_value("amount").alias("_amount"))
    out = customer_totals(cust, facts, on="cust_id", label="first_name", amount="_amount")
    return out.withColumn("total", F.col("total").cast(MONEY))


def customer_totals_job(spark: SparkSession, data_dir: str,
                        output: str | None = None) -> DataFrame:
    """Per customer id: name, number of purchases and their total; written as
    'name<TAB>count<TAB>total' lines in id order, replacing earlier output."""
    result = materialise(customer_totals_of(customers(spark, data_dir), txns(spark, data_dir)))
    overwrite_output(result, output_dir(spark, "customer_totals", output),
                     ["name", "txn_count", "total"], sort_by=["cust_id"])
    return result


# --- per-key purchase totals -----------------------------------------------------------

def _sum_money(col: str = "_amount"):
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY)


SPEND_BY_CATEGORY_SQL = f"""
SELECT category, CAST(count(*) AS BIGINT) AS txn_count,
       CAST(count(*) FILTER (WHERE {VALID_AMOUNT_SQL}) AS BIGINT) AS valid_count,
       CAST(coalesce(sum({AMOUNT_SQL}), 0) AS DECIMAL(18,2)) AS total
FROM txn_details GROUP BY category
"""


def spend_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category (NULL is a group): rows, rows with a valid amount, their total.
    Amounts of more than 16 digits before the point are valid but too large for the total."""
    return (txns(spark, data_dir)
            .select("category", is_valid_amount("amount").alias("_valid"), amount_value("amount").alias("_amount"))
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.count_if("_valid").alias("valid_count"),
                 _sum_money().alias("total")))


MONTHLY_SPEND_SQL = f"""
SELECT strftime(d, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS txn_count,
       CAST(sum(a) AS DECIMAL(18,2)) AS total
FROM (SELECT {DATE_SQL} AS d, {AMOUNT_SQL} AS a FROM txn_details)
WHERE d IS NOT NULL AND a IS NOT NULL GROUP BY 1
"""


def monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase month 'yyyy-MM': rows with a valid date and amount, and their total."""
    rows = (txns(spark, data_dir)
            .select(purchase_date("txn_date").alias("_d"), amount_value("amount").alias("_amount"))
            .filter(F.col("_d").isNotNull() & F.col("_amount").isNotNull()))
    return (rows.groupBy(F.date_format("_d", "yyyy-MM").alias("month"))
                .agg(F.count(F.lit(1)).alias("txn_count"), _sum_money().alias("total")))


SPEND_BY_STATE_CITY_SQL = f"""
SELECT state, rtrim(city, ' ') AS city, CAST(count(*) AS BIGINT) AS txn_count,
       CAST(coalesce(sum({AMOUNT_SQL}), 0) AS DECIMAL(18,2)) AS total
FROM txn_details GROUP BY 1, 2
"""


def spend_by_state_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (state, city with trailing spaces removed): rows and total of valid amounts."""
    return (txns(spark, data_dir)
            .select("state", F.rtrim("city").alias("city"), amount_value("amount").alias("_amount"))
            .groupBy("state", "city")
            .agg(F.count(F.lit(1)).alias("txn_count"), _sum_money().alias("total")))


TOP_CUSTOMERS_BY_SPEND_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, cust_id) AS INTEGER) AS position,
       cust_id, total
FROM (SELECT cust_id, CAST(sum({AMOUNT_SQL}) AS DECIMAL(18,2)) AS total FROM txn_details
      WHERE cust_id IS NOT NULL AND {VALID_AMOUNT_SQL} GROUP BY cust_id)
ORDER BY total DESC, cust_id LIMIT 10
"""


def top_customers_by_spend(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k ids with the largest total of valid amounts, numbered 1..k."""
    totals = (txns(spark, data_dir)
              .select("cust_id", amount_value("amount").alias("_amount"))
              .filter(F.col("cust_id").isNotNull() & F.col("_amount").isNotNull())
              .groupBy("cust_id").agg(_sum_money().alias("total")))
    top = top_k_rows(totals, [F.desc("total"), F.asc("cust_id")], k)
    # This window sees at most k rows: the output of the top-k.
    w = F.row_number().over(Window.orderBy(F.desc("total"), F.asc("cust_id")))
    return top.select(w.cast("int").alias("position"), "cust_id", "total")


CUSTOMER_SPEND_BY_PROFESSION_SQL = f"""
WITH c AS (SELECT cust_id, max(profession) AS profession FROM cust_details GROUP BY cust_id),
     t AS (SELECT cust_id, count(*) AS n, sum({AMOUNT_SQL}) AS s FROM txn_details
           WHERE cust_id IS NOT NULL GROUP BY cust_id)
SELECT profession, CAST(count(*) AS BIGINT) AS buyers, CAST(sum(n) AS BIGINT) AS txn_count,
       CAST(coalesce(sum(s), 0) AS DECIMAL(18,2)) AS total
FROM t JOIN c USING (cust_id) GROUP BY profession
"""


def customer_spend_by_profession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer profession: distinct buyers, purchase rows and total valid spend.

    Purchases are reduced to one row per buyer before the join, so the join sees one
    row per id on each side whatever the skew of the raw rows."""
    profession = customers(spark, data_dir).groupBy("cust_id").agg(F.max("profession").alias("profession"))
    per_buyer = (txns(spark, data_dir)
                 .select("cust_id", amount_value("amount").alias("_amount"))
                 .filter(F.col("cust_id").isNotNull())
                 .groupBy("cust_id")
                 .agg(F.count(F.lit(1)).alias("_n"), F.sum("_amount").alias("_s")))
    return (per_buyer.join(profession, "cust_id")
            .groupBy("profession")
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.sum("_n").cast("long").alias("txn_count"),
                 F.coalesce(F.sum("_s"), F.lit(0)).cast(MONEY).alias("total")))


# --- joins and unions ------------------------------------------------------------------

CUSTOMER_TXN_DETAIL_SQL = """
SELECT t.txn_id, t.cust_id, c.first_name, t.amount
FROM txn_details t JOIN cust_details c ON t.cust_id = c.cust_id
"""


def customer_txn_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase with its customer's first name (inner join, neither side small;
    hot buyers are salted)."""
    facts = txns(spark, data_dir).select("txn_id", "cust_id", "amount")
    dim = customers(spark, data_dir).select("cust_id", "first_name")
    return (join_one_to_many(dim, facts, "cust_id")
            .select("txn_id", "cust_id", "first_name", "amount"))


TAGGED_UNION_SQL = """
SELECT cust_id, 'cust' AS source, first_name AS value FROM cust_details
UNION ALL
SELECT cust_id, 'txn' AS source, amount AS value FROM txn_details
"""


def tagged_union_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and purchases as one keyed stream (cust_id, source, value)."""
    cust = customers(spark, data_dir).select("cust_id", F.col("first_name").alias("value"))
    txn = txns(spark, data_dir).select("cust_id", F.col("amount").alias("value"))
    return union_tagged(cust=cust, txn=txn).select("cust_id", "source", "value")


# --- versions of a purchase ------------------------------------------------------------

_LATEST_ORDER = ["ingested_at", "amount", "cust_id", "txn_date"]


def _latest_sql(where: str) -> str:
    return f"""
SELECT txn_id, txn_date, cust_id, amount, ingested_at FROM txn_details
WHERE txn_id IS NOT NULL {where}
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC,
        amount DESC NULLS LAST, cust_id DESC NULLS LAST, txn_date DESC NULLS LAST) = 1
"""


TXN_LATEST_VERSION_SQL = _latest_sql("")
TXN_SNAPSHOT_AS_OF_SQL = _latest_sql("AND ingested_at < TIMESTAMP '2012-07-01 00:00:00'")


def latest_versions(txn: DataFrame) -> DataFrame:
    """One row per txn_id: the greatest ingested_at, ties by amount, cust_id, txn_date."""
    rows = txn.filter(F.col("txn_id").isNotNull())
    return (latest_per_key(rows, ["txn_id"], _LATEST_ORDER)
            .select("txn_id", "txn_date", "cust_id", "amount", "ingested_at"))


def txn_snapshot_as_of(spark: SparkSession, data_dir: str,
                       as_of: str = "2012-07-01 00:00:00") -> DataFrame:
    """The current-purchases table as it stood before ``as_of`` (ingestion time)."""
    cut = F.lit(as_of).cast("timestamp_ntz")
    return latest_versions(txns(spark, data_dir).filter(F.col("ingested_at") < cut))


def txn_latest_version(spark: SparkSession, data_dir: str,
                       table: str | None = None, version: int | None = None) -> DataFrame:
    """Latest version of every purchase, merged into a stored table keyed by txn_id
    (newer ingested_at wins); returns the stored table after the merge. Each run is a
    merge of its own; naming a ``version`` replaces an earlier merge of that version."""
    from recordflow.operators.keyed_table import KeyedTable
    store = KeyedTable(spark, output_dir(spark, "txn_current", table), keys=["txn_id"],
                       values=["txn_date", "cust_id", "amount", "ingested_at"],
                       order=_LATEST_ORDER,
                       schema=StructType.fromDDL(
                           "txn_id string, txn_date string, cust_id string, amount string, "
                           "ingested_at timestamp_ntz"))
    store.merge(txns(spark, data_dir).filter(F.col("txn_id").isNotNull()).select(*store.keys, *store.values),
                store.next_version() if version is None else version)
    return store.read().select("txn_id", "txn_date", "cust_id", "amount", "ingested_at")


TXN_DUPLICATE_REPORT_SQL = """
SELECT txn_id, CAST(sum(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS versions
FROM (SELECT txn_id, txn_date, cust_id, amount, category, product, city, state, payment,
             ingested_at, count(*) AS n
      FROM txn_details WHERE txn_id IS NOT NULL GROUP BY ALL)
GROUP BY txn_id HAVING sum(n) > 1
"""


def txn_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase ids on more than one row: copies (rows) and versions (distinct rows,
    NULL equal to NULL). Exact repeats collapse in the first, partial aggregate."""
    rows = txns(spark, data_dir).filter(F.col("txn_id").isNotNull())
    # Dealt by id first, so that both aggregates work on the same partitions.
    distinct_rows = rows.repartition("txn_id").groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (distinct_rows.groupBy("txn_id")
            .agg(F.sum("_n").cast("long").alias("copies"),
                 F.count(F.lit(1)).cast("long").alias("versions"))
            .filter(F.col("copies") > 1))


# --- arrival delays --------------------------------------------------------------------

LATE_TXN_COUNTS_SQL = f"""
SELECT strftime(d, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE ingested_at > CAST(d AS TIMESTAMP) + INTERVAL 7 DAY) AS BIGINT)
           AS late_rows,
       CAST(max(floor(epoch(ingested_at - CAST(d AS TIMESTAMP)) / 3600)) AS BIGINT)
           AS max_delay_hours
FROM (SELECT {DATE_SQL} AS d, ingested_at FROM txn_details) WHERE d IS NOT NULL GROUP BY 1
"""


def late_txn_counts(spark: SparkSession, data_dir: str, late_after_days: int = 7) -> DataFrame:
    """Per purchase month: rows, rows ingested more than ``late_after_days`` days after
    the start of their purchase date, and the largest delay in whole hours."""
    rows = (txns(spark, data_dir)
            .select(purchase_date("txn_date").alias("_d"), "ingested_at")
            .filter(F.col("_d").isNotNull())
            .withColumn("_start", F.col("_d").cast("timestamp_ntz"))
            .withColumn("_delay", F.expr("timestampdiff(SECOND, _start, ingested_at)")))
    late = F.col("ingested_at") > F.col("_start") + F.make_dt_interval(F.lit(late_after_days))
    return (rows.groupBy(F.date_format("_d", "yyyy-MM").alias("month"))
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.count_if(late).alias("late_rows"),
                     F.max(F.floor(F.col("_delay") / F.lit(3600))).cast("long")
                      .alias("max_delay_hours")))


# --- loading and validating raw records ------------------------------------------------

TXN_VALIDATION_SQL = f"""
SELECT txn_id, ingested_at,
       CASE WHEN txn_id IS NULL THEN 'missing_id'
            WHEN ({DATE_SQL}) IS NULL THEN 'bad_date'
            WHEN cust_id IS NULL OR NOT regexp_full_match(cust_id, '[0-9]+') THEN 'bad_customer'
            WHEN amount IS NULL OR NOT {VALID_AMOUNT_SQL} THEN 'bad_amount'
       END AS reason
FROM txn_details
"""

REASONS = ["missing_id", "bad_date", "bad_customer", "bad_amount"]


def validation_reason():
    """The first failing check of a raw purchase row, or NULL when it is valid."""
    digits = F.coalesce(F.col("cust_id").rlike(r"^[0-9]+\z"), F.lit(False))
    return (F.when(F.col("txn_id").isNull(), "missing_id")
             .when(purchase_date("txn_date").isNull(), "bad_date")
             .when(~digits, "bad_customer")
             .when(~is_valid_amount("amount"), "bad_amount"))


def txn_validation_job(spark: SparkSession, data_dir: str,
                       output: str | None = None) -> DataFrame:
    """Check every raw purchase row; load the valid ones typed (date as date, amount as
    decimal(18,2)) and put the failing ones, unchanged, with their reason into a
    quarantine folder partitioned by reason. Counts per reason are reported."""
    out = output_dir(spark, "txn_validation", output)
    checked = txns(spark, data_dir).withColumn("reason", validation_reason())
    valid = (checked.filter(F.col("reason").isNull())
             .select("txn_id", purchase_date("txn_date").alias("purchase_date"), "cust_id",
                     amount_value("amount").alias("amount"), *TXN_FIELDS[4:], "ingested_at"))
    valid_obs, obs_valid = counters_observation(valid, "valid", valid=F.lit(True))
    valid_obs.write.parquet(f"{out}/valid")
    bad = checked.filter(F.col("reason").isNotNull())
    bad_obs, obs_bad = counters_observation(
        bad, "quarantined", **{r: F.col("reason") == r for r in REASONS})
    bad_obs.write.partitionBy("reason").parquet(f"{out}/quarantine")
    report_counters(spark, f"{out}/counters", {**obs_valid.get, **obs_bad.get})
    return checked.select("txn_id", "ingested_at", "reason")


TXN_CSV_LOAD_SQL = f"""
SELECT nullif(txn_id, '') AS txn_id, {DATE_SQL.replace('txn_date', "nullif(txn_date, '')")} AS purchase_date,
       nullif(cust_id, '') AS cust_id,
       {AMOUNT_SQL.replace('amount', "nullif(amount, '')")} AS amount,
       nullif(category, '') AS category, nullif(product, '') AS product,
       nullif(city, '') AS city, nullif(state, '') AS state, nullif(payment, '') AS payment,
       (coalesce(txn_date, '') = '' OR {DATE_SQL} IS NOT NULL)
         AND (coalesce(amount, '') = '' OR {VALID_AMOUNT_SQL}) AS ok
FROM txn_details
WHERE len(string_split(concat_ws(',', coalesce(txn_id, ''), coalesce(txn_date, ''),
          coalesce(cust_id, ''), coalesce(amount, ''), coalesce(category, ''),
          coalesce(product, ''), coalesce(city, ''), coalesce(state, ''),
          coalesce(payment, '')), ',')) = 9
  AND NOT contains(concat_ws('', txn_id, txn_date, cust_id, amount, category, product,
          city, state, payment), chr(10))
"""


def load_txn_csv(spark: SparkSession, paths) -> tuple[DataFrame, DataFrame]:
    """Read headerless comma-separated purchase files by position.

    Lines end in LF or CR LF (the CR is not data); fields are not quoted or trimmed.
    Returns (rows, rejected): rows of lines with exactly nine fields, typed, with
    ``ok`` false when a non-empty date or amount failed to parse (it becomes NULL);
    rejected holds the raw lines with any other field count.
    """
    lines = (spark.read.option("lineSep", "\n").text(paths)
             .select(F.regexp_replace("value", r"\r\z", "").alias("line")))
    fields = lines.withColumn("_f", F.split("line", ",", -1))
    good = fields.filter(F.size("_f") == len(TXN_FIELDS))
    raw = {name: F.nullif(F.col("_f")[i], F.lit("")) for i, name in enumerate(TXN_FIELDS)}
    date = purchase_date(raw["txn_date"])
    amount = amount_value(raw["amount"])
    ok = ((raw["txn_date"].isNull() | date.isNotNull())
          & (raw["amount"].isNull() | amount.isNotNull()))
    rows = good.select(
        raw["txn_id"].alias("txn_id"), date.alias("purchase_date"),
        raw["cust_id"].alias("cust_id"), amount.alias("amount"),
        *[raw[n].alias(n) for n in TXN_FIELDS[4:]], ok.alias("ok"))
    rejected = fields.filter(F.size("_f") != len(TXN_FIELDS)).select("line")
    return rows, rejected


def txn_csv_load(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Render purchases as CRLF comma-separated files, load them back by position with
    the declared schema, and quarantine lines whose field count is not nine."""
    out = output_dir(spark, "txn_csv_load", output)
    write_delimited(txns(spark, data_dir), f"{out}/csv", TXN_FIELDS, sep=",", line_sep="\r\n")
    rows, rejected = load_txn_csv(spark, f"{out}/csv")
    rejected.write.text(f"{out}/quarantine")
    return rows


# --- idempotent daily merges into a stored totals table --------------------------------

DAILY_TOTALS_MERGE_SQL = f"""
SELECT cust_id, CAST(count(*) AS BIGINT) AS txn_count,
       CAST(coalesce(sum({AMOUNT_SQL}), 0) AS DECIMAL(18,2)) AS total
FROM txn_details WHERE cust_id IS NOT NULL GROUP BY cust_id
"""


def _day_number(ts):
    """yyyyMMdd of a timestamp as a number: the version label of its ingestion day."""
    return F.date_format(ts, "yyyyMMdd").cast("long")


def totals_table(spark: SparkSession, path: str):
    from recordflow.operators.keyed_table import KeyedTable
    return KeyedTable(spark, path, keys=["cust_id"], values=["txn_count", "total"],
                      combine="sum",
                      schema=StructType.fromDDL("cust_id string, txn_count bigint, total decimal(18,2)"))


def merge_days(spark: SparkSession, txn: DataFrame, store, days: list[int] | None = None) -> int:
    """Merge the purchases of the given ingestion days (yyyyMMdd; all days present when
    None) into ``store``, skipping days it has already merged, and commit the days
    merged. Returns the number of days merged by this call."""
    rows = (txn.filter(F.col("cust_id").isNotNull())
               .withColumn("_day", _day_number("ingested_at")))
    if days is not None:
        starts = [datetime.strptime(str(int(d)), "%Y%m%d") for d in days]
        wanted = F.lit(False)
        for start in starts:  # ranges of the stored column, which reach the scan
            wanted = wanted | ((F.col("ingested_at") >= F.lit(start).cast("timestamp_ntz"))
                               & (F.col("ingested_at") < F.lit(start + timedelta(days=1)).cast("timestamp_ntz")))
        rows = rows.filter(wanted)
    # One row per merged day: bounded by the calendar, so it is safe to broadcast.
    done = store.merged_labels().withColumnRenamed("label", "_day")
    todo = rows.join(F.broadcast(done), "_day", "left_anti")
    # The days of one run: at most one per calendar day, collected to commit them.
    new_days = [r[0] for r in todo.select("_day").distinct().collect()]
    if not new_days:
        return 0
    deltas = (todo.select("cust_id", amount_value("amount").alias("_amount"))
                  .groupBy("cust_id")
                  .agg(F.count(F.lit(1)).alias("txn_count"),
                       F.coalesce(F.sum("_amount"), F.lit(0)).cast(MONEY).alias("total")))
    store.merge(deltas, store.next_version(), labels=new_days)
    return len(new_days)


def merge_day(spark: SparkSession, txn: DataFrame, store, day: int) -> int:
    """Merge one ingestion day (yyyyMMdd); a day already merged is skipped."""
    return merge_days(spark, txn, store, [day])


def daily_totals_merge(spark: SparkSession, data_dir: str, table: str | None = None,
                       days: list[int] | None = None) -> DataFrame:
    """Merge each ingestion day's purchases into a stored per-customer totals table and
    return the table: (cust_id, txn_count, total)."""
    store = totals_table(spark, output_dir(spark, "daily_totals", table))
    merge_days(spark, txns(spark, data_dir), store, days)
    result = store.read()
    return result.select("cust_id", F.col("txn_count").cast("long").alias("txn_count"),
                         F.col("total").cast(MONEY).alias("total"))


def approx_customers_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per state (HLL++, 1% standard error)."""
    from recordflow.operators.sketches import approx_distinct_by
    rows = txns(spark, data_dir).filter(F.col("state").isNotNull() & F.col("cust_id").isNotNull())
    return approx_distinct_by(rows, ["state"], "cust_id", "customers", rsd=0.01)

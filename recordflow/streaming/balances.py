"""Customer balances that stay right while purchases are corrected.

Two stored tables go with the stream: the latest version of every purchase, and what each
micro-batch changed per customer. A batch's purchases are compared with the versions held
so far; a correction takes back what the earlier version had added. The changes are stored
before the versions, under the batch's number: a batch that stopped in between is worked
out again from the same versions, and one that got to its end is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordflow.functions.values import exact_amount, purchase_date
from recordflow.operators.aggregates import latest_per_key
from recordflow.operators.keyed_table import KeyedTable
from recordflow.plans.common import output_dir
from recordflow.plans.transactions import DATE_SQL, TXN_SCHEMA
from recordflow.sources.tables import table_path
from recordflow.streaming.runner import stream_table

STREAMING_CUSTOMER_BALANCE_SQL = rf"""
WITH latest AS (
  SELECT * FROM txn_details WHERE txn_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY
    ingested_at DESC, amount DESC NULLS LAST, cust_id DESC NULLS LAST, txn_date DESC NULLS LAST) = 1)
SELECT cust_id, CAST(count(*) AS BIGINT) AS txn_count,
       CAST(sum(CAST(amount AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS balance
FROM latest WHERE cust_id IS NOT NULL AND {DATE_SQL} IS NOT NULL
  AND regexp_full_match(amount, '-?[0-9]{{1,30}}(\.[0-9]{{1,2}})?')
GROUP BY cust_id
"""

# In the order in which they decide which version of a purchase is the latest.
VERSION = ["ingested_at", "amount", "cust_id", "txn_date"]


class CustomerBalances:
    """The stored tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.purchases = KeyedTable(
            spark, f"{root}/purchases", keys=["txn_id"], values=VERSION, order=VERSION, schema=StructType.fromDDL(
                "txn_id string, ingested_at timestamp_ntz, amount string, cust_id string, txn_date string"))
        self.changes = KeyedTable(
            spark, f"{root}/balances", keys=["cust_id"], values=["txn_count", "balance"], combine="sum",
            schema=StructType.fromDDL("cust_id string, txn_count bigint, balance decimal(38,2)"))

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Bring the balances up to date with a batch of purchases; the same batch again changes nothing."""
        if not self.purchases.merged_labels().where(F.col("label") == batch_id).isEmpty():
            return
        rows = batch.select("txn_id", *VERSION).where("txn_id is not null")
        self.changes.merge(self._changes(rows), batch_id)
        self.purchases.merge(rows, batch_id)

    def _changes(self, rows: DataFrame) -> DataFrame:
        """Per customer, the purchases and the amount to add. Versions without a customer, a real date or
        a valid amount of at most 30 digits count nowhere, neither when they come nor when they go."""
        now = latest_per_key(rows, ["txn_id"], VERSION).select("txn_id", F.struct(*VERSION).alias("now"))
        held = self.purchases.read().select("txn_id", F.struct(*VERSION).alias("held"))
        signed = F.explode(F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("v")),
                                   F.struct(F.lit(-1).alias("sign"), F.col("held").alias("v"))))
        valid = (now.join(held, "txn_id", "left").where("held is null or now > held")
                 .select(signed.alias("c")).select("c.sign", "c.v.cust_id", "c.v.txn_date", exact_amount("c.v.amount").alias("amount"))
                 .where(F.col("cust_id").isNotNull() & purchase_date("txn_date").isNotNull() & F.col("amount").isNotNull()))
        amount = F.when(F.col("sign") < 0, -F.col("amount")).otherwise(F.col("amount"))
        return valid.groupBy("cust_id").agg(F.sum("sign").alias("txn_count"),
                                            F.sum(amount).cast("decimal(38,2)").alias("balance"))

    def compact(self) -> None:
        self.changes.compact()
        self.purchases.compact()

    def read(self) -> DataFrame:
        """(cust_id, txn_count, balance) of every customer with a purchase that counts."""
        return self.changes.read().where("txn_count > 0").select("cust_id", "txn_count", "balance")


def streaming_customer_balance(spark: SparkSession, data_dir: str, state: str | None = None,
                               max_files: int | None = None, compact_every: int = 50) -> DataFrame:
    """Purchases and balance per customer from the latest version of every purchase, refunds being
    negative. Run again with the same ``state`` folder, it goes on with the files that are new."""
    root = output_dir(spark, "streaming_customer_balance", state)
    balances = CustomerBalances(spark, root)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        balances.merge(batch, batch_id)
        if batch_id % compact_every == compact_every - 1:
            balances.compact()

    (stream_table(spark, table_path(data_dir, "txn_details"), TXN_SCHEMA, max_files)
     .writeStream.queryName("customer_balance").option("checkpointLocation", f"{root}/checkpoint")
     .foreachBatch(merge_batch).trigger(availableNow=True).start().awaitTermination())
    return balances.read()

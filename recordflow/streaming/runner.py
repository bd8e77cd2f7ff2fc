"""Stream sources and exactly-once sinks.

* Sources: a table folder (or a single Parquet file) read with the file stream source;
  every file is read once, in the order the source lists it, ``max_files`` per batch.
* Aggregations run in update mode; each micro-batch's changed rows are merged into a
  :class:`recordflow.operators.keyed_table.KeyedTable` under the batch id. A batch that
  is replayed after a failure rewrites the same version, so no row counts twice, and
  the checkpoint tells a restarted query where to resume.
* Row outputs go to the Parquet file sink, whose commit log makes appends exactly-once.

``run_*`` helpers use ``availableNow``: process everything present, then stop. The same
queries run continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from recordflow.operators.keyed_table import KeyedTable


def _glob_of(path: str) -> str:
    """A glob that matches exactly ``path``; the file stream source takes a folder,
    and as a glob it also takes a single file."""
    head, _, last = path.rstrip("/").rpartition("/")
    if any(ch in last for ch in "{}[]*?"):
        return path
    return f"{head}/{{{last}}}" if head else f"{{{last}}}"


def stream_table(spark: SparkSession, path: str, schema: str,
                 max_files: int | None = None) -> DataFrame:
    """Read Parquet files under ``path`` as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(_glob_of(path))


def _finish(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


def run_to_keyed_table(updates: DataFrame, root: str, keys: list[str], values: list[str],
                       name: str, wait: bool = True,
                       compact_every: int | None = 50) -> KeyedTable:
    """Run an update-mode aggregation into a keyed table under ``root``; the latest
    batch wins per key. After every ``compact_every`` batches the table is folded into
    one version, which bounds the work of reading it (None: never). Returns the
    table (read it with ``.read()``)."""
    spark = updates.sparkSession
    table = KeyedTable(spark, f"{root}/table", keys=keys, values=values,
                       schema=updates.schema)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id)
        if compact_every and batch_id % compact_every == compact_every - 1:
            table.compact()

    query = (updates.writeStream.queryName(name).outputMode("update")
             .option("checkpointLocation", f"{root}/checkpoint")
             .foreachBatch(merge_batch)
             .trigger(availableNow=True)
             .start())
    _finish(query, wait)
    return table


def run_to_files(rows: DataFrame, path: str, checkpoint: str, name: str,
                 wait: bool = True) -> StreamingQuery:
    """Append rows to Parquet files at ``path`` through the exactly-once file sink."""
    query = (rows.writeStream.queryName(name).outputMode("append").format("parquet")
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start(path))
    return _finish(query, wait)

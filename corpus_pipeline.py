"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before kept, written as Parquet and read
again, and the folder with the other tables. All but the last return the columns of the
documents. A row without an id passes the stages that decide by id. Further columns are
carried along, whatever their names, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.decontamination import contaminated
from recordflow.llm.expressions import let
from recordflow.llm.graph import stored
from recordflow.llm.mixing import mix
from recordflow.llm.near_duplicates import near_duplicates
from recordflow.llm.personal_data import personal_data, redacted
from recordflow.llm.toxicity import learn_toxicity, without_toxic
from recordflow.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """The rows of ``docs``, unchanged, whose id isn't among ``ids``; rows without an id stay."""
    ids = stored(ids.select(F.col("doc_id").alias("id")).distinct(), name)
    return docs.join(ids, docs["doc_id"] == ids["id"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labelled ones, doesn't reject. A null or
    empty text isn't toxic; equal texts share their fate, and repeated rows stay repeated."""
    return without_toxic(docs, learn_toxicity(docs, read_table(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates. Rows that repeat
    an id are one document, of which one row stays. Texts without words are nobody's duplicates."""
    kept = _without(docs, near_duplicates(docs).where("not kept"), "near-repeats")
    ids = stored(kept.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"), "repeated-ids")
    return _without(kept, ids, "repeated-ids").unionByName(
        kept.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which no benchmark item was found, those without text included."""
    return _without(docs, contaminated(docs, read_table(spark, data_dir, "benchmark")), "contaminated")


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind. A null text stays null."""
    text = let(personal_data(F.col("text")), lambda found: redacted(F.col("text"), found))
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the mix, and in ``copies`` how often it takes each, in place of an earlier
    column of that name. Documents without words add nothing, but come along in whole copies."""
    copies = mix(docs).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    taken = stored(copies.withColumnRenamed("doc_id", "id"), "mix-copies")
    return (docs.join(taken, docs["doc_id"].eqNullSafe(taken["id"]))
            .select(*[docs[c] for c in docs.columns if c != "copies"], taken["copies"]))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

"""Mixing sources to target weights by Pareto order sampling, with built-in expressions only.

Each source has a target in words. A document is first taken as many whole times as its
source's target certainly allows; the rest of the target is filled by one further copy of
some documents, ranked by their random odds divided by their inclusion odds and taken from
the lowest rank on while they fit. The gap that remains goes to the document whose size
closes it best. Random numbers come from the ids, so a rerun takes the same documents.

Ranks are needed only near the cut. Documents are dealt to buckets of bounded size along
the ranking; sums per bucket tell which are taken as a whole, however large a source is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.expressions import text_words
from recordflow.llm.graph import stored
from recordflow.operators.ordering import with_position
from recordflow.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
BUCKET_ROWS = 10_000


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.0,
                   most_copies: float = MOST_COPIES) -> DataFrame:
    """(source, no_source, n_docs, source_size, target) from rows (source, no_source, size).

    Sources in code-point order, the null one last, take the weights in turn and share out
    ``share`` of all words by them. A source gets at most ``most_copies`` times its own
    size; what that leaves is shared out again among the others until none is above."""
    sources = sizes.groupBy("no_source", "source").agg(
        F.count("*").alias("n_docs"), F.sum("size").alias("source_size"), F.sum("weighted").alias("weighted"))
    sources = stored(
        with_position(sources, ["no_source", "source"], "position")
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                           (F.pmod(F.col("position") - 1, F.lit(len(weights))) + 1).cast("int")))
        .withColumn("most", F.col("source_size") * F.lit(float(most_copies))), "mix-sources")
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    rate, full = 0.0, -1
    while True:
        # One row: what the sources at their limit take, and the weight of the others.
        at_limit = F.col("most") <= F.col("weight") * rate
        n, taken, weight = sources.agg(F.count_if(at_limit), F.sum(F.when(at_limit, F.col("most"))),
                                       F.sum(F.when(~at_limit, F.col("weight")))).first()
        if n == full or not weight:
            break
        rate, full = max(0.0, budget - (taken or 0.0)) / weight, n
    return sources.select("source", "no_source", "n_docs", "source_size", "weighted",
                          F.least("most", F.col("weight") * rate).alias("target"))


def _odds(p: Column) -> Column:
    return p / (1 - p)


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        preference: Column | None = None, weights: Sequence[float] = WEIGHTS, share: float = 1.0,
        most_copies: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """(id, size, source_size, target, copies) for every row of ``docs``: how often the mix takes it.

    A document's size is its number of words, 0 for a null text. ``preference`` (a positive
    column of ``docs``, by default 1) makes some documents of a source likelier than others in
    proportion. No document is taken more than ``most_copies`` times, and a source's words
    differ from its target by less than half its largest document, mostly by far less. Rows that repeat an id are
    documents of their own with the same random number. Other columns play no part.
    """
    size = F.size(text_words(F.col(text_col).cast("string"))).cast("long")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(source_col), F.lit("")).alias("source"),
                       F.col(source_col).isNull().alias("no_source"), size.alias("size"),
                       (F.lit(1.0) if preference is None else F.coalesce(preference.cast("double"), F.lit(1.0)))
                       .alias("preference"))
    rows = stored(rows.withColumn("weighted", F.col("size") * F.col("preference")), "mix-sizes")
    targets = source_targets(rows, weights, share, most_copies)

    expected = F.least(F.lit(float(most_copies)),
                       F.coalesce(F.try_divide(F.col("target"), F.col("weighted")), F.lit(0.0)) * F.col("preference"))
    planned = (rows.drop("weighted").join(targets, ["source", "no_source"])
               .withColumn("whole", F.floor(expected + 1e-9))
               .withColumn("chance", F.least(F.lit(1 - 1e-6), F.greatest(F.lit(1e-6), expected - F.col("whole"))))
               .withColumn("random", (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52))
               .withColumn("rank", _odds(F.col("random")) / _odds(F.col("chance"))))
    # The rank on a scale from 0 to 1 on which documents of a source lie evenly.
    typical = _odds(F.least(F.lit(1 - 1e-6), F.greatest(F.lit(1e-6), F.try_divide("target", "source_size") % 1)))
    even = F.col("rank") * F.coalesce(typical, F.lit(1.0))
    planned = planned.withColumn("bucket", F.floor(even / (1 + even) * F.ceil(F.col("n_docs") / BUCKET_ROWS)))

    source = ["source", "no_source"]
    planned = planned.withColumn("room", F.when(F.col("whole") < most_copies, F.col("size")).otherwise(0))
    sums = planned.groupBy(*source, "target", "bucket").agg(
        F.sum("room").alias("in_bucket"), F.sum(F.col("whole") * F.col("size")).alias("certain"))
    ahead = Window.partitionBy(*source).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("target") - F.sum("certain").over(Window.partitionBy(*source)) - F.coalesce(
        F.sum("in_bucket").over(ahead), F.lit(0))
    sums = stored(sums.select(*source, "bucket", left.alias("left")), "mix-buckets")

    bucket = Window.partitionBy(*source, "bucket")
    filled = planned.join(sums, [*source, "bucket"]).withColumn(
        "filled", F.sum("room").over(bucket.orderBy("rank", "id", "size").rowsBetween(Window.unboundedPreceding, 0)))
    fits = F.col("filled") <= F.col("left")
    gap = F.col("left") - F.coalesce(F.max(F.when(fits, F.col("filled"))).over(bucket), F.lit(0))
    filled = filled.withColumn("fits", fits).withColumn("gap", gap).withColumn("miss", F.abs(F.col("gap") - F.col("room")))
    closes = ((F.row_number().over(bucket.orderBy("fits", "miss", "rank", "id")) == 1)
              & ~F.col("fits") & (F.col("miss") < F.col("gap")))
    further = (F.col("fits") | closes) & (F.col("room") > 0)
    return filled.select(F.col("id").alias(id_col), "size", "source_size", "target",
                         (F.col("whole") + further.cast("long")).alias("copies"))


def documents_mixed_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of the size of all documents takes of each one, in words."""
    return mix(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))

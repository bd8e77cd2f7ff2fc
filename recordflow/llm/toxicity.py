"""Toxicity scores from two Kneser-Ney models, of texts labelled toxic and of ordinary ones.

Each class has a model of its words. A word's count, the number of training texts that have
it, is lowered by ``DISCOUNT``. What that takes away is dealt out again by the word's stem,
its first letters, and the stem's likelihood comes from continuation counts: how many
different words of the class begin that way. Below that both classes share one model, counted
over all texts, so a rare or unseen expression is about as likely in one as in the other.
Two words in a row are an expression of their own that backs off to the second word.

A text's score compares its log-likelihoods in the two models per word. Only words that the
toxic model finds likelier by a factor of more than exp(``MARGIN``) count: chance differences
between ordinary words would otherwise outweigh a few insults in a long text.

Counts are kept by full hash in tables that grow with the vocabulary. Scoring joins the words
of each text with those that carry evidence. A filter of bounded size keeps most other words
out of that join; when it fills up the join has more rows, and the scores stay the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.graph import stored
from recordflow.llm.words import NOT_LETTERS, blocks, hash_spans, mix, text_bytes, word_spans
from recordflow.sources.tables import read_table

FEWEST_SLOTS, MOST_SLOTS = 1 << 19, 1 << 22
STEM_BYTES = 6
DISCOUNT = 3.0
MARGIN = 1.0
SLICE_BYTES = 4 << 20  # of texts that are counted at once
BROADCAST_LABELS = 1 << 22
# Logistic curve of the evidence per word before any text has been seen: slope and offset.
PRIOR_CURVE = (300.0, -6.0)


class ToxicityModel(NamedTuple):
    """Evidence (key, weight) of stems, words and pairs, the filter slots that their keys take, and
    the curve that turns evidence per word into a probability."""

    evidence: DataFrame
    slots: np.ndarray
    slope: float
    offset: float


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in slices of about ``SLICE_BYTES``, so that memory depends on neither
    the number of rows in a batch nor on how long most texts are."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(i, j - i) for i, j in zip(edges[:-1], edges[1:], strict=True) if j > i)


def _words(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, stems, first): keys of all words and of their first letters; text i has those
    from ``first[i]`` up to ``first[i + 1]``. Words are runs of letters, A-Z lower-cased. A
    stem's key has its bits inverted, so that it differs from that of the same word."""
    raw, offsets = text_bytes(texts)
    words, stems, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for start, end in blocks(raw, offsets):
        block = raw[start:end]
        i, j = np.searchsorted(offsets, [start, end])
        starts, ends = word_spans(block, offsets[i:j] - start, NOT_LETTERS)
        words.append(hash_spans(block, starts, ends, lower=True))
        stems.append(~hash_spans(block, starts, np.minimum(ends, starts + STEM_BYTES), lower=True))
        at.append(starts + start)
    return (np.concatenate(words).view(np.int64), np.concatenate(stems).view(np.int64),
            np.searchsorted(np.concatenate(at), offsets))


def _pairs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Key of each word together with the one before it; a text's first word has none before."""
    before = np.zeros(len(words), np.uint64)
    before[1:] = words[:-1].view(np.uint64)
    before[first[:-1][np.diff(first) > 0]] = 0
    return mix(mix(before + np.uint64(1)) + words.view(np.uint64)).view(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a slice, its stem and the toxic and the ordinary texts that have it."""
    for batch in _slices(batches):
        words, stems, first = _words(batch.column("text"))
        yield _texts_with(words, first, batch, shorter=stems)


def _count_pairs(slots: np.ndarray | None = None):
    """The same for two words in a row and the second of them; with ``slots`` only for pairs in these."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            words, _, first = _words(batch.column("text"))
            yield _texts_with(_pairs(words, first), first, batch, words, slots)
    return run


def _texts_with(keys: np.ndarray, first: np.ndarray, batch: pa.RecordBatch, shorter: np.ndarray,
                slots: np.ndarray | None = None) -> pa.RecordBatch:
    row = np.repeat(np.arange(batch.num_rows), np.diff(first))
    if slots is not None:
        passed = slots[keys & (len(slots) - 1)]
        keys, row, shorter = keys[passed], row[passed], shorter[passed]
    key, at, number = np.unique(keys, return_index=True, return_inverse=True)
    once = np.unique(row * len(key) + number)
    toxic = batch.column("toxic").to_numpy()[once // max(1, len(key))] == 1
    count = lambda which: pa.array(np.bincount(once[which] % max(1, len(key)), minlength=len(key)), pa.int64())
    return pa.record_batch({"key": pa.array(key, pa.int64()), "shorter": pa.array(shorter[at], pa.int64()),
                            "toxic": count(toxic), "ordinary": count(~toxic)})


def _slots(keys: DataFrame) -> np.ndarray:
    """The filter slots that the keys take, at least 128 slots per key up to ``MOST_SLOTS`` in all; no
    more rows than slots reach the driver."""
    size = min(MOST_SLOTS, max(FEWEST_SLOTS, 1 << (128 * keys.count()).bit_length()))
    slots = np.zeros(size, dtype=bool)
    slots[keys.select(F.col("key").bitwiseAND(F.lit(size - 1)).alias("slot")).distinct()
          .toArrow()["slot"].to_numpy()] = True
    return slots


def _kept(name: str) -> Column:
    return F.greatest(F.col(name) - DISCOUNT, F.lit(0.0))


def _backed_off(counts: DataFrame, classes: tuple[str, str], below: tuple[Column, Column]) -> tuple[Column, Column]:
    """The likelihood of each row in either class: its discounted share of all counts, and its part
    (``below``) of what the discounts left. Both classes fill up the larger of the two remainders:
    with its own each, all rare words would seem likelier in the class with fewer texts."""
    sums = counts.agg(*[F.sum(c) for c in classes], *[F.sum(_kept(c)) for c in classes]).first()
    totals = [float(total or 0) + 1.0 for total in sums[:2]]
    left = max(1 - (kept or 0.0) / total for total, kept in zip(totals, sums[2:], strict=True))
    toxic, ordinary = (_kept(name) / total + left * lower
                       for name, total, lower in zip(classes, totals, below, strict=True))
    return toxic, ordinary


def _told(toxic: Column, ordinary: Column) -> Column:
    """How far the log-ratio of two likelihoods exceeds the margin."""
    return F.greatest(F.log(toxic / ordinary) - MARGIN, F.lit(0.0))


def _evidence(words: DataFrame, texts: DataFrame) -> DataFrame:
    """(key, weight): the evidence of each stem for words never seen, what a known word adds to that
    of its stem, and a known pair to that of its word. Those that change nothing are left out."""
    stems = stored(words.groupBy(F.col("shorter").alias("key")).agg(
        F.count_if(F.expr("toxic > 0")).alias("toxic"), F.count_if(F.expr("ordinary > 0")).alias("ordinary"),
        F.count("*").alias("words"), F.sum(F.col("toxic") + F.col("ordinary") + 0.5).alias("uses")), "stem-counts")
    base = F.col("words") / float(stems.agg(F.sum("words")).first()[0] or 1)
    toxic, ordinary = _backed_off(stems, ("toxic", "ordinary"), (base, base))
    stems = stored(stems.select("key", "uses", toxic.alias("t"), ordinary.alias("o"))
                   .withColumn("weight", _told(F.col("t"), F.col("o"))), "stem-evidence")

    part = (F.col("toxic") + F.col("ordinary") + 0.5) / F.col("uses")
    toxic, ordinary = _backed_off(words, ("toxic", "ordinary"), (F.col("t") * part, F.col("o") * part))
    words = stored(words.join(stems.withColumnsRenamed({"key": "shorter", "weight": "before"}), "shorter")
                   .select("key", (F.col("toxic") + F.col("ordinary")).alias("uses"), toxic.alias("t"),
                           ordinary.alias("o"), "before")
                   .withColumn("told", _told(F.col("t"), F.col("o"))), "word-evidence")

    # A pair tells more than its word only where the discount leaves some of its toxic texts. These
    # are found first, and only they are counted in ordinary texts.
    columns = "key bigint, shorter bigint, toxic bigint, ordinary bigint"
    often = stored(texts.where("toxic = 1").mapInArrow(_count_pairs(), columns).groupBy("key", "shorter")
                   .agg(F.sum("toxic").alias("toxic")).where(F.col("toxic") > DISCOUNT), "toxic-pairs")
    seen = (texts.where("toxic = 0").mapInArrow(_count_pairs(_slots(often)), columns)
            .groupBy("key").agg(F.sum("ordinary").alias("ordinary")))
    pairs = stored(often.join(seen, "key", "left").fillna(0, ["ordinary"]), "pair-counts")
    # Shares of the word's texts in either class; the word's own likelihoods fill what the discount takes.
    both = F.col("toxic") + F.col("ordinary")
    share = lambda name, word: (_kept(name) + DISCOUNT * F.col(word) / (F.col("t") + F.col("o"))) / F.col(f"{name}_texts")
    sizes = texts.agg(F.count_if(F.expr("toxic = 1")), F.count_if(F.expr("toxic = 0"))).first()
    pairs = (pairs.join(words.withColumnRenamed("key", "shorter"), "shorter").where(both > 0)
             .withColumns({"toxic_texts": F.lit(sizes[0] + 1.0), "ordinary_texts": F.lit(sizes[1] + 1.0)})
             .select("key", (_told(share("toxic", "t"), share("ordinary", "o")) - F.col("told")).alias("weight")))
    return stored(stems.select("key", "weight")
                  .union(words.select("key", F.col("told") - F.col("before")))
                  .union(pairs.where("weight > 0")).where("weight <> 0"), "evidence")


def _evidence_per_word(texts: DataFrame, evidence: DataFrame, slots: np.ndarray) -> DataFrame:
    """(id, evidence) for every row of ``texts`` (id, text), repeated ids included."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            words, stems, first = _words(batch.column("text"))
            row = np.repeat(np.arange(batch.num_rows), np.diff(first))
            keys, row = np.concatenate([words, stems, _pairs(words, first)]), np.tile(row, 3)
            passed = slots[keys & (len(slots) - 1)]
            key, number = np.unique(keys[passed], return_inverse=True)
            once, times = np.unique(row[passed] * len(key) + number, return_counts=True)
            ends = np.searchsorted(once, np.arange(batch.num_rows + 1) * len(key)).astype(np.int32)
            yield pa.record_batch({
                "id": batch.column("id"), "words": pa.array(np.diff(first), pa.int64()),
                "keys": pa.ListArray.from_arrays(ends, pa.array(key[once % max(1, len(key))], pa.int64())),
                "times": pa.ListArray.from_arrays(ends, pa.array(times, pa.int64()))})

    kind = texts.schema["id"].dataType.simpleString()
    rows = stored(texts.mapInArrow(run, f"id {kind}, words bigint, keys array<bigint>, times array<bigint>")
                  .withColumn("row", F.monotonically_increasing_id()), "text-words")
    sums = (rows.select("row", F.explode(F.arrays_zip("keys", "times")).alias("one"))
            .select("row", F.col("one.keys").alias("key"), F.col("one.times").alias("times"))
            .join(evidence, "key").groupBy("row").agg(F.sum(F.col("times") * F.col("weight")).alias("sum")))
    return rows.select("row", "id", "words").join(sums, "row", "left").select(
        "id", (F.coalesce("sum", F.lit(0.0)) / F.greatest("words", F.lit(1))).alias("evidence"))


def _fit_curve(evidence: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Logistic regression by Newton steps, drawn weakly towards ``PRIOR_CURVE``."""
    x = np.column_stack([evidence * 100, np.ones(len(evidence))])
    prior = np.array([PRIOR_CURVE[0] / 100, PRIOR_CURVE[1]])
    at, weight = prior.copy(), 0.05
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (p - label) + weight * (at - prior)
        bend = (x * (p * (1 - p))[:, None]).T @ x + weight * np.eye(2)
        at = at - np.clip(np.linalg.solve(bend, slope), -1, 1)
    return float(at[0] * 100), float(at[1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", tuning: Column | None = None) -> ToxicityModel:
    """Learn the evidence of words from every labelled text.

    ``labels`` has an id and a 0/1 label; rows with another label or none are left out.
    ``tuning`` (a condition on ``id``, by default a fifth of the ids) sets texts aside from
    the counts to fit the curve of the scores. Without labels every score is low.
    """
    aside = F.pmod(F.crc32(F.col("id").cast("string")), F.lit(5)) == 1 if tuning is None else tuning
    aside = F.coalesce(aside, F.lit(False))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    marked = stored(labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
                    .where("toxic in (0, 1)"), "labels")
    # Ids and labels are small beside texts: up to a number of them they go to the texts.
    texts = texts.join(F.broadcast(marked) if marked.count() <= BROADCAST_LABELS else marked, "id")
    taught = texts.where(~aside).select("text", "toxic")
    words = stored(taught.mapInArrow(_count_words, "key bigint, shorter bigint, toxic bigint, ordinary bigint")
                   .groupBy("key", "shorter").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")),
                   "word-counts")
    evidence = _evidence(words, taught)
    slots = _slots(evidence)

    # Counts per label and rounded evidence: as many rows as the evidence has steps.
    tried = texts.where(aside).select(F.col("toxic").alias("id"), "text")
    seen = (_evidence_per_word(tried, evidence, slots)
            .groupBy(F.round("evidence", 3).alias("evidence"), F.col("id").alias("toxic")).count().collect())
    x = np.repeat([r["evidence"] for r in seen], [r["count"] for r in seen])
    y = np.repeat([r["toxic"] for r in seen], [r["count"] for r in seen])
    return ToxicityModel(evidence, slots, *(_fit_curve(x, y) if len(seen) else PRIOR_CURVE))


def _scores(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """(id, score) for every row of ``texts`` (id, text)."""
    power = F.greatest(F.least(model.slope * F.col("evidence") + model.offset, F.lit(30.0)), F.lit(-30.0))
    return _evidence_per_word(texts, model.evidence, model.slots).select("id", (1 / (1 + F.exp(-power))).alias("score"))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(id, score) for every row of ``docs``, repeated ids included. A null or empty text
    has the score of a text without evidence. Other columns play no part."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return _scores(texts, model).withColumnRenamed("id", id_col)


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                  limit: float = 0.5) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text scores below ``limit``. Rows are matched
    by a digest of their text, so they need no id."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    digest = F.sha2(text.cast("binary"), 256)
    toxic = stored(_scores(docs.select(digest.alias("id"), text.alias("text")), model)
                   .where(F.col("score") >= limit).select(F.col("id").alias("digest")).distinct(), "toxic-texts")
    return docs.join(toxic, digest == toxic["digest"], "left_anti")


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document. A fifth of the ids never teaches the model, so that its
    accuracy can be measured there."""
    docs = read_table(spark, data_dir, "documents")
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5))
    model = learn_toxicity(docs, read_table(spark, data_dir, "labels").where(fold != 0))
    return score_toxicity(docs, model).select(
        "doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

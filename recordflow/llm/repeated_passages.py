"""Passages that repeat across documents, found by hashes of fixed-length word windows.

A window is ``window`` consecutive words, named by its Rabin-Karp hash. Every window is
hashed, but only those that can repeat become rows: a window also has a key, the
smallest hash of the shorter word runs inside it, and equal windows have equal keys. A
document has far fewer keys than words, so keys are counted first; windows under a key of
one document only are settled. The others are counted themselves, and a document loses
the words of each window that an earlier document has, merged into maximal intervals.

A text that equals an earlier one word for word is settled as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.graph import stored
from recordflow.llm.words import hashed_words, lowest_in_windows, rolling_hashes
from recordflow.sources.tables import read_table

_INTERVALS = "array<struct<start:bigint,end:bigint>>"


def _mark(words: np.ndarray) -> int:
    """One hash for a whole word sequence."""
    return int(rolling_hashes(words, len(words)).view(np.int64)[0]) if len(words) else 0


def _keys(words: np.ndarray, window: int) -> np.ndarray:
    """The key of every window of a text."""
    run = max(1, window // 3)
    return lowest_in_windows(rolling_hashes(words, run), window - run + 1).view(np.int64)


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    hashes, first = hashed_words(batch.column("text"))
    for i, j, text in zip(first[:-1], first[1:], batch.column("text"), strict=True):
        yield hashes[i:j], (text.as_py() or "").encode().split()


def _scan(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(h), _mark(h), _digest(w), np.unique(_keys(h, window)) if len(h) >= window else h[:0].view(np.int64))
                    for h, w in _texts(batch)]
            columns = list(zip(*rows, strict=True)) or [[], [], [], []]
            yield pa.record_batch({
                "id": batch.column("id"), "n_words": pa.array(columns[0], pa.int64()),
                "mark": pa.array(columns[1], pa.int64()), "kept_sha256": pa.array(columns[2], pa.string()),
                "keys": pa.array(columns[3], pa.list_(pa.int64()))})
    return run


def _open_windows(window: int):
    """A row for every window under one of the document's shared keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, first = hashed_words(batch.column("text"))
            for row, (i, j) in enumerate(zip(first[:-1], first[1:], strict=True)):
                words = hashes[i:j]
                if len(words) < window:
                    continue
                shared = batch.column("keys")[row].values.to_numpy()
                at = np.flatnonzero(np.isin(_keys(words, window), shared))
                yield pa.record_batch({
                    "id": batch.column("id").take(pa.array(np.full(len(at), row))),
                    "mark": pa.array(np.full(len(at), _mark(words))),
                    "hash": pa.array(rolling_hashes(words, window)[at].view(np.int64)),
                    "at": pa.array(at, pa.int64())})
    return run


def _cut(window: int):
    """Merge the repeated windows of each text into intervals and drop their words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, digests = [], []
            for text, starts in zip(batch.column("text"), batch.column("starts"), strict=True):
                words = text.as_py().encode().split()
                at = np.unique(starts.values.to_numpy())
                breaks = np.flatnonzero(np.diff(at) > window)
                spans = list(zip(at[[0, *(breaks + 1)]].tolist(),
                                 (at[[*breaks, len(at) - 1]] + window).tolist(), strict=True))
                kept, end = [], 0
                for start, stop in spans:
                    kept += words[end:start]
                    end = stop
                removed.append([{"start": a, "end": b} for a, b in spans])
                digests.append(_digest(kept + words[end:]))
            yield pa.record_batch({
                "id": batch.column("id"), "mark": batch.column("mark"),
                "removed": pa.array(removed, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))),
                "cut_sha256": pa.array(digests, pa.string())})
    return run


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      window: int = 50) -> DataFrame:
    """(id, n_words, removed, kept_sha256) for every row of ``docs``.

    ``removed`` lists the maximal intervals of word positions (end exclusive) covered by
    windows of ``window`` words that also start in a document with a smaller id, judged
    on the input as it is. ``kept_sha256`` is the digest of the other words joined by one
    space. Texts shorter than a window, null and wordless texts lose nothing. Rows with
    the same id never count against each other; rows without an id lose nothing. Other
    columns play no part. :func:`without_intervals` applies the intervals to texts.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    scanned = stored(texts.mapInArrow(
        _scan(window), f"id {kind}, n_words bigint, mark bigint, kept_sha256 string, keys array<bigint>"),
        "passage-keys")

    whole = stored(scanned.where(F.col("n_words") >= window).groupBy("mark", "n_words")
                   .agg(F.min("id").alias("earliest")), "whole-texts")
    known = scanned.join(whole, ["mark", "n_words"], "left").withColumn(
        "copy", F.coalesce(F.col("id") > F.col("earliest"), F.lit(False)))
    known = stored(known.select("id", "mark", "n_words", "kept_sha256", "copy",
                                F.when(~F.col("copy") & F.col("id").isNotNull(), F.col("keys")).alias("keys")),
                   "passage-keys")

    keyed = known.select("id", "mark", F.explode("keys").alias("key"))
    shared = stored(keyed.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"))
                    .where("low < high").select("key"), "shared-keys")
    open_texts = keyed.join(shared, "key").groupBy("id").agg(F.collect_set("key").alias("keys"))
    open_texts = stored(texts.join(open_texts, "id"), "open-texts")

    windows = stored(open_texts.mapInArrow(
        _open_windows(window), f"id {kind}, mark bigint, hash bigint, at bigint"), "windows")
    earliest = stored(windows.groupBy("hash").agg(F.min("id").alias("low"), F.max("id").alias("high"))
                      .where("low < high").select("hash", "low"), "repeated-windows")
    starts = (windows.join(earliest, "hash").where("id > low")
              .groupBy("id", "mark").agg(F.collect_list("at").alias("starts")))
    marked = open_texts.select("id", "text").mapInArrow(
        _with_marks, f"id {kind}, text string, mark bigint").dropDuplicates(["id", "mark"])
    cuts = stored(marked.join(starts, ["id", "mark"]).mapInArrow(
        _cut(window), f"id {kind}, mark bigint, removed {_INTERVALS}, cut_sha256 string"), "cuts")

    everything = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_words").alias("end")))
    return known.join(cuts, ["id", "mark"], "left").select(
        F.col("id").alias(id_col), "n_words",
        F.when(F.col("copy"), everything)
        .otherwise(F.coalesce("removed", F.array().cast(_INTERVALS))).alias("removed"),
        F.when(F.col("copy"), F.sha2(F.lit(""), 256))
        .otherwise(F.coalesce("cut_sha256", "kept_sha256")).alias("kept_sha256"))


def _with_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, first = hashed_words(batch.column("text"))
        marks = [_mark(words[i:j]) for i, j in zip(first[:-1], first[1:], strict=True)]
        yield pa.record_batch({"id": batch.column("id"), "text": batch.column("text"),
                               "mark": pa.array(marks, pa.int64())})


def without_intervals(text: str, removed: str) -> F.Column:
    """The words of column ``text`` outside the intervals of column ``removed``, joined
    by one space."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    outside = F.filter(F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                       lambda w: ~F.exists(removed, lambda r: (w["at"] >= r["start"]) & (w["at"] < r["end"])))
    return F.array_join(F.transform(outside, lambda w: w["word"]), " ")


def passages_removed_from_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document loses because an earlier one has the same 50-word passage."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return (repeated_passages(read_table(spark, data_dir, "documents"))
            .select("doc_id", "n_words", removed.alias("n_removed"), "kept_sha256"))

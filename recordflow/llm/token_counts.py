"""Token counts of whole texts, exactly as a ``tokenizers`` file gives them.

A huge text is encoded in overlapping chunks, so memory follows the chunk and not the
text. Two neighbouring chunks are spliced where both start a word and agree on every
token from there to the end of the overlap that the first chunk can vouch for; while they
don't, the overlap doubles.

Shorter texts of a tokenizer that always starts a word at a single space between two
visible characters are cut there, and each distinct piece is encoded once. A text with
wider gaps is encoded as it is.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recordflow.sources.tables import read_table

CHUNK = 64_000
OVERLAP = 500
MEMO = 1_000_000
_WIDER_GAP = re.compile(r"\s | \s")


def _cuts_at_spaces(spec: dict) -> bool:
    """True for byte-level pre-tokenizers, whose words hold a space only in front."""
    split = spec.get("pre_tokenizer") or {}
    return (split.get("type") == "ByteLevel" and split.get("use_regex", True)
            and not split.get("add_prefix_space") and spec.get("normalizer") is None
            and not any(re.search(r"\s", t["content"]) or t["lstrip"] or t["rstrip"] or t["single_word"]
                        for t in spec.get("added_tokens") or []))


class TokenCounter:
    """Counts tokens without begin, end or padding; special strings in a text count as the
    library takes them by default."""

    def __init__(self, spec: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_piece = _cuts_at_spaces(json.loads(spec))
        self.chunk, self.overlap = chunk, overlap
        self.memo: dict[str, int] = {}  # tokens of a piece behind a space

    def count(self, texts: list[str]) -> list[int]:
        return [self._long(t) if len(t) > self.chunk else self._short(t) for t in texts]

    def _whole(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _short(self, text: str) -> int:
        if not self.by_piece or _WIDER_GAP.search(text):
            return self._whole(text)
        first, *pieces = text.split(" ")
        new = {p for p in pieces if p not in self.memo}
        if new:
            if len(self.memo) > MEMO:
                self.memo.clear()
                new = set(pieces)
            found = self.tokenizer.encode_batch_fast([" " + p for p in new], add_special_tokens=False)
            self.memo.update(zip(new, map(len, found), strict=True))
        return self._whole(first) + sum(map(self.memo.__getitem__, pieces))

    def _encode(self, text: str, start: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, starts, at): tokens of a chunk, the text positions where its words start, and
        the index of each word's first token."""
        found = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        words = found.word_ids
        at = np.array([i for i, w in enumerate(words) if i == 0 or w is None or w != words[i - 1]], dtype=np.int64)
        offsets = found.offsets
        return np.array(found.ids), np.array([start + offsets[i][0] for i in at], dtype=np.int64), at

    def _long(self, text: str) -> int:
        total, skip = 0, 0  # tokens settled; tokens of this chunk that the one before has settled
        start, end = 0, min(self.chunk, len(text))
        ids, starts, at = self._encode(text, start, end)
        while end < len(text):
            overlap = self.overlap
            while True:
                again = max(start, end - overlap)
                after = min(len(text), end + self.chunk)
                following = self._encode(text, again, after)
                splice = _splice((ids, starts, at), following, again, skip)
                if splice or again == start:
                    break
                overlap *= 2
            if splice:
                total += splice[0] - skip
                skip = splice[1]
                start = again
            # Without a splice the overlap has grown to the whole chunk: both are one now.
            end, (ids, starts, at) = after, following
        return total + len(ids) - skip


def _splice(left: tuple, right: tuple, again: int, settled: int) -> tuple[int, int] | None:
    """(tokens of left, tokens of right) before the first word start that both chunks have
    and after which they agree up to the last word of the left one."""
    ids, starts, at = left
    next_ids, next_starts, next_at = right
    last = starts[-1] if len(starts) else -1
    common, i, j = np.intersect1d(starts, next_starts, return_indices=True)
    known = {int(p): (int(at[x]), int(next_at[y])) for p, x, y in zip(common, i, j, strict=True)
             if p > again and at[x] >= settled}
    if last not in known:
        return None
    end, next_end = known[last]
    for here, there in known.values():
        if end - here == next_end - there and np.array_equal(ids[here:end], next_ids[there:next_end]):
            return (here, there) if here < end else None
    return None


@lru_cache(maxsize=2)
def _counter(spec: str) -> TokenCounter:
    return TokenCounter(spec)


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) for every row of ``docs``, repeated ids included.

    ``tokenizer_file`` is read once, here; executors need no copy. A null text counts as
    an empty one, with 0 bytes and 0 tokens. Other columns play no part.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch in batches:
            texts = batch.column(1).fill_null("").to_pylist()
            yield pa.record_batch([batch.column(0), pa.array(_counter(spec).count(texts), pa.int64()),
                                   batch.column(2)], names=[id_col, "n_tokens", "n_bytes"])

    chosen = docs.select(F.col(id_col), F.col(text_col).cast("string"),
                         F.coalesce(F.octet_length(F.col(text_col).cast("string")), F.lit(0)).cast("long"))
    kind = chosen.schema[0].dataType.simpleString()
    return (chosen.mapInArrow(run, f"`{id_col}` {kind}, n_tokens bigint, n_bytes bigint")
            .select(id_col, "n_bytes", "n_tokens"))


def token_counts_of_documents(spark: SparkSession, data_dir: str,
                              tokenizer_file: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit``
    tokens. The tokenizer is by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return (count_tokens(read_table(spark, data_dir, "documents"), path)
            .withColumn("over_limit", F.col("n_tokens") > limit))

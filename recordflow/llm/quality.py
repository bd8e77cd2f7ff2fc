"""Text quality by weak supervision, with built-in expressions only.

Each rule votes good or bad on a text, or abstains. Expectation-maximisation over all
texts estimates how often each rule is right from how the rules agree, and a text is kept
by its posterior probability to be good, so one failed rule doesn't decide. The estimate
needs only the number of texts per pattern of votes, of which there are at most 3 to the
power of the number of rules.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.expressions import GAP, VISIBLE, let, text_words
from recordflow.llm.graph import stored
from recordflow.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
_POSITION_BITS = 28  # words of one text; the rest of a 64-bit value orders window hashes


class Rule(NamedTuple):
    """Conditions on the columns of :func:`text_features` under which a rule votes; it abstains
    where neither holds."""

    bad: str = "false"
    good: str = "false"


# Most rules tell one thing only: a text that passes the check for symbols may be bad otherwise.
RULES = (
    Rule(bad="n_symbols > 0.08 * word_chars"),
    Rule(bad="n_letters < 0.88 * word_chars"),
    Rule(bad="n_repeat_words > 0.3 * n_words"),
    Rule(bad="n_dup_lines > 0.3 * n_lines"),
    Rule(bad="n_capitals > 0.3 * n_letters"),
    Rule(bad="n_marks > n_words"),
    Rule(good="n_symbols = 0 and n_repeat_words < 0.1 * n_words"),
)
# What is taken of a rule beforehand: right nine times in ten, as if seen on a tenth of the texts.
ACCURACY, SEEN = 0.9, 0.1


def _repeated_words(words: Column) -> Column:
    """Words inside 3-word windows that the text has twice or more.

    Window hashes are sorted together with their positions, so equal windows are
    neighbours; windows overlap, so each adds the words that the one before it lacks."""
    low = (1 << _POSITION_BITS) - 1

    def covered(hashes: Column) -> Column:
        packed = F.sort_array(F.transform(hashes, lambda h, i: h.bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("long"))))
        at = lambda x: F.get(hashes, x.bitwiseAND(F.lit(low)).cast("int"))

        def repeats(sorted_: Column) -> Column:
            return F.sort_array(F.filter(F.transform(sorted_, lambda x, i: F.when(
                (at(x) == at(F.get(sorted_, i + 1))) | (at(x) == at(F.get(sorted_, i - 1))),
                x.bitwiseAND(F.lit(low)))), lambda p: p.isNotNull()))

        return let(let(packed, repeats), lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))),
            F.lit(0).cast("long"), lambda a, b: a + b))

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(
        F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(
        let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long"))
            .otherwise(covered(h))))


def _count_chars(text: Column, kind: str) -> Column:
    """Characters of ``text`` in the class ``[kind]``."""
    return F.length(F.regexp_replace(text, f"[^{kind}]+", "")).cast("long")


def text_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts that the rules use, as longs, for every row: (id, n_words, word_chars, n_symbols,
    n_lines, n_dup_lines, n_repeat_words, n_letters, n_capitals, n_marks). All are 0 for a null text."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.regexp_like(line, F.lit(VISIBLE)))
    size = lambda column: F.size(column).cast("long")
    words, lines = (let(text_words(text), lambda w: F.struct(size(w).alias("n"), _repeated_words(w).alias("repeated"))),
                    let(lines, lambda w: F.struct(size(w).alias("n"), (size(w) - size(F.array_distinct(w))).alias("repeated"))))
    return (docs.select(F.col(id_col), text.alias("_text"), words.alias("_words"), lines.alias("_lines"))
            .select(id_col, F.col("_words.n").alias("n_words"),
                    F.length(F.regexp_replace("_text", GAP, "")).cast("long").alias("word_chars"),
                    _count_chars(F.col("_text"), SYMBOLS).alias("n_symbols"),
                    F.col("_lines.n").alias("n_lines"), F.col("_lines.repeated").alias("n_dup_lines"),
                    F.col("_words.repeated").alias("n_repeat_words"),
                    _count_chars(F.col("_text"), r"\p{L}").alias("n_letters"),
                    _count_chars(F.col("_text"), r"\p{Lu}").alias("n_capitals"),
                    _count_chars(F.col("_text"), ".,;:!?").alias("n_marks")))


def estimate_rules(patterns: Sequence[tuple[Sequence[int], int]], rounds: int = 50) -> tuple[float, list[float]]:
    """Expectation-maximisation over (votes, number of texts) pairs: the log-odds of a good
    text without votes, and the log-odds that a vote of each rule is right."""
    rules = len(patterns[0][0]) if patterns else 0
    seen = SEEN * sum(n for _, n in patterns) + 1
    odds, weights = 0.0, [math.log(ACCURACY / (1 - ACCURACY))] * rules
    for _ in range(rounds):
        good_total, total = seen / 2, seen
        right, cast = [ACCURACY * seen] * rules, [seen] * rules
        for votes, n in patterns:
            good = 1 / (1 + math.exp(-odds - sum(w * v for w, v in zip(weights, votes, strict=True))))
            good_total, total = good_total + n * good, total + n
            for i, v in enumerate(votes):
                if v:
                    right[i] += n * (good if v > 0 else 1 - good)
                    cast[i] += n
        odds = math.log(good_total / (total - good_total))
        weights = [math.log(r / (c - r)) for r, c in zip(right, cast, strict=True)]
    return odds, weights


def quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            rules: Sequence[Rule] = RULES) -> DataFrame:
    """The columns of :func:`text_features` and ``good``, the posterior probability of a good
    text, for every row of ``docs``. Repeated rows count as often as they occur; other columns
    play no part."""
    votes = F.array(*[F.when(F.expr(r.bad), -1).when(F.expr(r.good), 1).otherwise(0) for r in rules])
    # Counted once for both the estimate and the result.
    voted = stored(text_features(docs, id_col, text_col).withColumn("votes", votes), "quality-votes")
    odds, weights = estimate_rules([(r["votes"], r["count"]) for r in voted.groupBy("votes").count().collect()])
    logit = sum((F.get("votes", F.lit(i)) * w for i, w in enumerate(weights)), F.lit(odds))
    return voted.withColumn("good", 1 / (1 + F.exp(-logit)))


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document. Very short texts and those that mostly repeat themselves
    fail outright; the posterior decides on the others."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("good") >= 0.5)).alias("kept"), "good")

r"""Personal data in texts, found and scored with built-in expressions only.

Patterns propose spans; a validator confirms each one (the Luhn sum for cards, the mod-97
sum for account numbers, value ranges for addresses and social security numbers), and
words nearby raise its score. A kind whose pattern alone says little, such as a social
security number, needs such a word to pass.

The patterns use possessive quantifiers and start where a run of their characters starts
(``\G`` also allows the end of the last match), so the time grows with the text's length
even where it is one long run of digits or letters.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.expressions import let
from recordflow.sources.tables import read_table

NEAR = 40
PASS = 0.5
CONTEXT = 0.2


class Kind(NamedTuple):
    """``hint`` is a character that every match has; ``score`` holds without context."""

    name: str
    hint: str
    pattern: str
    score: float
    context: str


KINDS = (
    Kind("email", "@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         0.8, "e-?mail|mail|contact|write"),
    Kind("ip", ".", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 0.6, "ip|host|server|address|login"),
    Kind("card", "", r"[0-9](?:[\x20-]?[0-9])++", 0.7, "card|visa|credit|debit|payment|karte|carte|tarjeta"),
    Kind("phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]", 0.6, "phone|tel|call|mobile|fax"),
    Kind("iban", "", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?:\x20?[A-Z0-9]{1,3})?+(?![A-Za-z0-9])",
         0.8, "iban|account|bank|konto|compte|cuenta"),
    Kind("ssn", "-", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.4, "ssn|social security"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _mod_97(match: Column) -> Column:
    """Remainder of an account number by 97: first four characters last, letters as 10 to 35."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")
    value = lambda c: F.when(c < "A", F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    return F.aggregate(moved, F.lit(0), lambda sum_, c: F.when(c == "", sum_).otherwise(
        (sum_ * F.when(c < "A", 10).otherwise(100) + value(c)) % 97))


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return ~F.exists(F.split(match, r"\."), lambda p: ~F.regexp_like(
            p, F.lit(r"^0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})\z")))
    if kind == "card":
        return let(_digits(match), lambda d: F.length(d).between(14, 19) & F.call_function("luhn_check", d))
    if kind == "phone":
        return F.length(_digits(match)).between(10, 15)
    if kind == "iban":
        return _mod_97(match) == 1
    if kind == "ssn":
        return ~F.regexp_like(match, F.lit(r"^(?:000|666|9)|-00-|-0000\z"))
    return F.lit(True)


_SPANS = "array<struct<start:bigint,rank:int,end:bigint,kind:string,score:double>>"


def _spans_of(text: Column, rank: int, kind: Kind) -> Column:
    """The confirmed spans of one kind, from the gaps between matches and their lengths."""
    def located(parts: Column) -> Column:
        gaps, found = parts["gaps"], parts["found"]
        starts = F.aggregate(
            F.transform(found, lambda m, i: F.struct(F.length(F.get(gaps, i)).cast("long").alias("gap"),
                                                     F.length(m).cast("long").alias("size"))),
            F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<bigint>").alias("out")),
            lambda a, x: F.struct((a["at"] + x["gap"] + x["size"]).alias("at"),
                                  F.concat(a["out"], F.array(a["at"] + x["gap"])).alias("out")))["out"]

        def span(match: Column, i: Column, at: Column) -> Column:
            near = F.concat_ws(" ", F.right(F.get(gaps, i), F.lit(NEAR)), F.left(F.get(gaps, i + 1), F.lit(NEAR)))
            told = F.regexp_like(near, F.lit(rf"(?i)\b(?:{kind.context})\b"))
            score = F.lit(kind.score) + F.when(told, CONTEXT).otherwise(0.0)
            start = F.get(at, i)
            return F.when(_valid(kind.name, match), F.struct(
                start.alias("start"), F.lit(rank).alias("rank"), (start + F.length(match)).alias("end"),
                F.lit(kind.name).alias("kind"), score.alias("score")))

        spans = let(starts, lambda at: F.transform(found, lambda m, i: span(m, i, at)))
        return F.filter(spans, lambda s: s.isNotNull() & (s["score"] >= PASS))

    parts = F.struct(F.split(text, kind.pattern, -1).alias("gaps"),
                     F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("found"))
    hinted = F.contains(text, F.lit(kind.hint)) if kind.hint else F.regexp_like(text, F.lit("[0-9]{2}|[0-9][ -][0-9]"))
    return F.when(hinted, let(parts, located)).otherwise(F.array().cast(_SPANS))


def personal_data(text: Column) -> Column:
    """Spans of personal data in a text, by start and then kind: an array of (start, rank,
    end, kind, score), positions in characters, end exclusive. Spans of different kinds may
    overlap. A null or empty text has none."""
    whole = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*[_spans_of(whole, i, k) for i, k in enumerate(KINDS)]))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each run of overlapping spans replaced by its first kind, as in
    ``[EMAIL]``; a text without spans, null included, as it is."""
    done = F.aggregate(
        spans, F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("out")),
        lambda a, s: F.struct(
            F.greatest(a["at"], s["end"]).alias("at"),
            F.when(s["start"] < a["at"], a["out"]).otherwise(F.concat(a["out"], F.array(
                F.substr(text, (a["at"] + 1).cast("int"), (s["start"] - a["at"]).cast("int")),
                F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))))).alias("out")))
    return F.when(F.size(spans) > 0, let(done, lambda d: F.concat(
        F.array_join(d["out"], ""), F.substr(text, (d["at"] + 1).cast("int"))))).otherwise(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts per kind, all spans, and a digest of those kinds
    that patterns and validators settle alone."""
    found = read_table(spark, data_dir, "documents").select("doc_id", personal_data(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    settled = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *[count(k) for k in BASE_KINDS],
                        F.sha2(_listed(settled), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))

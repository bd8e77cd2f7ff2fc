"""Each operator against a plain version on small texts, odd rows included.

All texts, names, addresses and numbers are made up for the tests."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from recordflow.llm import decontamination
from recordflow.llm.chat import repaired_turns
from recordflow.llm.decontamination import contaminated
from recordflow.llm.mixing import mix
from recordflow.llm.near_duplicates import ESTIMATE, SKETCH, _Forest, _spanning_links, _union_estimate, near_duplicates
from recordflow.llm.personal_data import personal_data, redacted
from recordflow.llm.quality import quality
from recordflow.llm.repeated_passages import repeated_passages
from recordflow.llm.token_counts import TokenCounter, count_tokens
from recordflow.llm.toxicity import learn_toxicity, score_toxicity, without_toxic
from recordflow.llm.warc import read_archives, write_archives
from recordflow.llm.words import hashed_words

SCHEMA = "doc_id long, text string, source string, id string, mark int"
WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "so", "ta", "vi") for b in ("bel", "dor", "fin", "gam", "hul")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


def frame(spark, texts):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, f"s{i % 2}" if i % 7 else None, "x", 1) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 120).split()
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in (5, 40, 80)]
    return [" ".join(base), *near, " ".join(base), None, "", " \t\n", "one", "one", "ONE two", prose(2, 400),
            prose(3, 60) + "\n" + " ".join(base[:70]), prose(4, 30000)]


def test_near_duplicates_equal_all_pairs(spark, texts):
    sets = [set(zip(w, w[1:])) or ({tuple(w)} if w else set()) for w in ((t or "").lower().split() for t in texts)]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = near_duplicates(frame(spark, texts), size=2).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(i, len(s), group[i], group[i] == i) for i, s in enumerate(sets)]


def test_repeated_passages_equal_a_plain_search(spark, texts):
    seen, want = {}, []
    for i, text in enumerate(texts):
        words = (text or "").split()
        gone = set()
        for at in range(len(words) - 49):
            if seen.setdefault(tuple(words[at:at + 50]), i) < i:
                gone.update(range(at, at + 50))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        want.append((i, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    rows = repeated_passages(frame(spark, texts)).orderBy("doc_id").collect()
    assert [(r[0], r[1], sum(s["end"] - s["start"] for s in r[2]), r[3]) for r in rows] == want
    assert sum(w[2] for w in want) > 200


def test_personal_data_spans_and_redaction(spark):
    cases = {
        "mail a.b@x.org_c@d.com now": [("email", 5, 14), ("email", 14, 22)],
        "é 🙂 host 10.0.0.255 and 10.0.0.256": [("ip", 9, 19)],
        "4111 1111 1111 1111 4111 1111 1111 1112": [],
        "card 4111-1111-1111-1111.": [("card", 5, 24)],
        "call +1 (555) 010-9999 x": [("phone", 5, 22)],
        "IBAN GB82 WEST 1234 5698 7654 32, not GB83 WEST 1234 5698 7654 32": [("iban", 5, 32)],
        "ssn 123-45-6789": [("ssn", 4, 15)],
        "part 123-45-6789": [], "": [], None: [], "1" * 50000: [], "a" * 50000 + "@": [],
    }
    rows = (frame(spark, list(cases)).withColumn("found", personal_data(F.col("text")))
            .withColumn("clean", redacted(F.col("text"), F.col("found"))).orderBy("doc_id").collect())
    assert [[(s["kind"], s["start"], s["end"]) for s in r["found"]] for r in rows] == list(cases.values())
    assert rows[0]["clean"] == "mail [EMAIL][EMAIL] now" and rows[9]["clean"] is None


def test_quality_counts_and_verdict(spark):
    good = [prose(i, 150).replace(" ka", ". Ka") for i in range(30)]
    junk = [" ".join(w + "&&&" for w in prose(i, 100).split()) for i in range(40, 44)]
    rows = quality(frame(spark, [*good, *junk, "a b c a b c x", None, "l\nl\n\n \nm"])).orderBy("doc_id").collect()
    assert all(r["good"] > 0.5 for r in rows[:30]) and all(r["good"] < 0.5 for r in rows[30:34])
    assert (rows[34]["n_words"], rows[34]["n_repeat_words"]) == (7, 6)
    assert rows[35]["n_words"] == rows[35]["word_chars"] == 0
    assert (rows[36]["n_lines"], rows[36]["n_dup_lines"]) == (3, 1)


def test_mix_meets_its_targets_and_repeats_itself(spark):
    docs = frame(spark, [prose(i, 20 + i % 50) for i in range(400)] + [None, ""])
    taken = mix(docs).join(docs.select("doc_id", "source"), "doc_id")
    for row in taken.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"),
                                           F.max("target").alias("target"), F.max("copies").alias("copies")).collect():
        assert abs(row["taken"] - row["target"]) <= 35 and row["copies"] <= 3
    assert sorted(mix(docs).collect()) == sorted(mix(docs).collect())
    assert mix(docs.limit(0)).count() == 0


def test_benchmark_items_are_found_and_others_are_not(spark):
    items = spark.createDataFrame([(i, prose(1000 + i, 30)) for i in range(20)] + [(20, None)], "item_id int, text string")
    item = prose(1003, 30)
    changed = " ".join("other" if i % 6 == 5 else w for i, w in enumerate(item.split()))
    docs = frame(spark, [prose(i, 200) for i in range(40)] + [f"{prose(50, 90)} {item.upper()} {prose(51, 40)}",
                                                            f"{prose(52, 77)} {changed}", None, ""])
    assert {(r[0], r[1]) for r in contaminated(docs, items).collect()} == {(40, 3), (41, 3)}
    assert contaminated(docs, items.limit(0)).count() == contaminated(docs.limit(0), items).count() == 0


def test_latent_words_are_fitted_on_every_document(spark, monkeypatch):
    fitted = []
    fit = decontamination.latent_words
    monkeypatch.setattr(decontamination, "latent_words", lambda passages, *rest: fitted.append(passages.count()) or fit(passages, *rest))
    items = spark.createDataFrame([(1, prose(1, 30))], "item_id int, text string")
    words = F.array(*map(F.lit, prose(1, 30).split()))
    docs = spark.range(9000).select(F.col("id").alias("doc_id"), F.get(words, (F.col("id") % 30).cast("int")).alias("text"))
    assert contaminated(docs, items).count() == 0 and fitted == [9000]


def test_token_counts_equal_whole_encodings(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        counter = TokenCounter(f.read(), chunk=60, overlap=8)
    rng = random.Random(5)
    parts = ["the", " ", "  ", "\n", " é", "<|endoftext|>", "'s", "12", "!!", "日本", "🙂", "a" * 90]
    odd = ["".join(rng.choice(parts) for _ in range(rng.choice([0, 5, 80]))) for _ in range(200)]
    whole = [len(e.ids) for e in counter.tokenizer.encode_batch(odd, add_special_tokens=False)]
    assert counter.count(odd) == whole
    rows = count_tokens(frame(spark, texts), path).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in rows] == [len(counter.tokenizer.encode(t or "").ids) for t in texts]


def test_toxicity_tells_held_out_texts_apart(spark):
    def text(i):
        return prose(i, 60) + (" grumbo blarg" if i % 4 == 0 else "")  # invented insults
    docs = frame(spark, [text(i) for i in range(300)] + [None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(299, None)], "doc_id long, toxic int")
    model = learn_toxicity(docs, labels)
    scores = {r[0]: r[1] for r in score_toxicity(docs, model).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(200, 300))
    assert without_toxic(docs, model).schema == docs.schema
    assert without_toxic(docs, model).count() == 302 - 75
    assert max(r[1] for r in score_toxicity(docs, learn_toxicity(docs, labels.limit(0))).collect()) < 0.5


def test_an_insult_keeps_its_evidence_beside_a_word_of_similar_hash(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = ["grumbo", *("".join(w) for w in itertools.product("xyz", letters, letters, letters, letters))]
    hashes = hashed_words(pa.array([" ".join(words)]), lower=True)[0] & np.uint64((1 << 19) - 1)
    alike = words[1 + int(np.flatnonzero(hashes[1:] == hashes[0])[0])]
    # Made-up texts: an invented insult in the toxic ones, its neighbour in all others.
    docs = frame(spark, [prose(i, 60) + (" grumbo" if i % 4 == 0 else f" {alike}") for i in range(300)])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    scores = dict(score_toxicity(docs, learn_toxicity(docs, labels)).collect())
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(200, 300))


def test_an_expression_of_ordinary_words_can_be_toxic(spark):
    # Made-up texts: all have both words, but only toxic ones have them in this order.
    docs = frame(spark, [prose(i, 60) + (" plain bread" if i % 4 == 0 else " bread plain") for i in range(300)])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    scores = dict(score_toxicity(docs, learn_toxicity(docs, labels)).collect())
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(200, 300))


def test_archives_give_back_what_went_in(spark, scratch):
    pages = spark.createDataFrame([(i, f"http://x.test/{i} a", f"<p>{prose(i % 90, 80)}</p>", 1) for i in range(3000)]
                                  + [(3000, None, None, 1), (3001, "", "", 1)], "page_id long, url string, html string, id int")
    rows = read_archives(write_archives(pages.repartition(2), scratch)).collect()
    html = {r["page_id"]: (r["html"] or "").encode() for r in pages.collect()}
    payloads = {int(r["id"]): r["payload"] for r in rows}
    assert len(rows) == 3002 and sum(r["record_type"] == "response" for r in rows) == 91
    for r in rows:
        assert html[int(r["id"])] == payloads[int(r["refers_to"] or r["id"])] and r["payload_bytes"] == len(html[int(r["id"])])


def test_archives_go_to_a_folder_named_with_or_without_its_scheme(spark, scratch):
    pages = spark.createDataFrame([(1, "http://x.test/", "<p>a</p>")], "page_id long, url string, html string")
    for folder in (f"{scratch}/a", f"file:{scratch}/b", f"file://{scratch}/c"):
        assert [r["payload"] for r in read_archives(write_archives(pages, folder)).collect()] == [b"<p>a</p>"]


def test_chats_become_legal_at_least_cost(spark):
    rng = random.Random(1)
    rows = [(c, t, rng.choice(["user", "assistant", "System ", "bot", None]), f"t{t}") for c in range(40) for t in range(c % 9 + 1)]
    rows += [(99, t, ("user", "assistant")[t % 2], "x") for t in range(2500)]
    out = repaired_turns(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()
    whole = {}
    for r in sorted(out, key=lambda r: (r["conv_id"], r["position"])):
        whole[r["conv_id"]] = whole.get(r["conv_id"], "") + r["rendered"]
    assert len(out) == len(rows)
    assert all(re.fullmatch("s?(ua)+", "".join(re.findall(r"<\|(\w)\w+\|>", t))) for t in whole.values())
    assert {r["action"] for r in out if r["conv_id"] == 99} == {"keep"}


def test_chats_that_start_with_an_unknown_role_get_a_header_and_roles(spark):
    # Conversations made up for this test.
    roles = [["bot", "user", "assistant"], ["human", "gpt", "human", "gpt"], [None], ["bot", None, "bot"]]
    rows = [(c, t, role, "x") for c, turns in enumerate(roles) for t, role in enumerate(turns)]
    out = repaired_turns(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()
    assert len(out) == len(rows) and all(r["role"] for r in out)
    assert all(r["rendered"].startswith("<|") for r in out if r["position"] == 0)
    assert [r["role"] for r in sorted(out) if r["conv_id"] == 1] == ["user", "assistant"] * 2


def test_spanning_links_connect_like_all_near_pairs():
    rng = np.random.default_rng(5)
    pool = np.sort(rng.integers(1, 2**63, (6, SKETCH), dtype=np.uint64), axis=1)
    rows = pool[rng.integers(0, 6, 90)]
    rows[np.arange(90), rng.integers(0, SKETCH, 90)] = rng.integers(1, 2**63, 90, dtype=np.uint64)
    rows = np.sort(rows, axis=1)
    x, y = np.triu_indices(90, 1)
    near = _union_estimate(rows[x], rows[y]) >= ESTIMATE

    def components(links):
        forest = _Forest(90)
        for a, b in links:
            forest.join(a, b)
        return [forest.root(i) for i in range(90)]

    links = list(_spanning_links(rows))
    assert components(links) == components(zip(x[near].tolist(), y[near].tolist(), strict=True))
    assert len(links) == 90 - len(set(components(links)))

"""Each stage of the pipeline on small documents with odd rows and clashing columns.

All texts, insults, addresses and benchmark items are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from recordflow.llm import decontamination

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "so", "ta", "vi") for b in ("bel", "dor", "fin", "gam", "hul")]
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, copies string, _id string, "
          "id string, _digest string, digest string, _found string, toxic string, component_id string")
ITEM = "the quick marble fountain sings beneath seventeen copper bridges while nobody counts the lanterns at dusk"


def prose(seed: int, n: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


def documents(spark, texts):
    """A row per (id, text), with columns named like those that the stages use inside."""
    return spark.createDataFrame([(i, t, "en", "web" if i is None or i % 2 else None, len(t or ""), *"abcdefgh")
                                  for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(100)] + [(101, None, None)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (3, "")], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return folder


def kept(frame):
    return sorted((r["doc_id"] for r in frame.collect()), key=lambda i: (i is None, i or 0))


def test_toxic_documents_go(spark, tables):
    rows = [(i, prose(i) + (" grumbo blarg" if i % 4 == 0 else "")) for i in range(120)]
    docs = documents(spark, [*rows, (200, None), (201, ""), (None, prose(300)), (None, "grumbo blarg"), (119, rows[119][1])])
    out = pipeline.drop_toxic(spark, docs, tables)
    assert out.schema == docs.schema
    assert kept(out) == sorted([i for i in range(120) if i % 4] + [119, 200, 201]) + [None]


def test_one_of_each_group_of_near_duplicates_stays(spark, tables):
    one = prose(1, 200)
    texts = [(1, one), (2, one), (3, one + " more"), (4, prose(4)), (4, prose(4)), (5, None), (5, None), (6, ""), (None, one)]
    docs = documents(spark, texts)
    out = pipeline.drop_near_duplicates(spark, docs, tables)
    assert out.columns == docs.columns and kept(out) == [1, 4, 5, 6, None]


def test_documents_with_benchmark_items_go(spark, tables):
    docs = documents(spark, [(1, prose(1) + " " + ITEM + " " + prose(2)), (2, prose(3)), (3, None), (4, ""), (2, prose(3))])
    out = pipeline.drop_contaminated(spark, docs, tables)
    assert out.columns == docs.columns and kept(out) == [2, 2, 3, 4]


def test_the_search_for_benchmark_items_learns_from_every_document(spark, tables, monkeypatch):
    fitted = []
    fit = decontamination.latent_words
    monkeypatch.setattr(decontamination, "latent_words", lambda passages, *rest: fitted.append(passages.count()) or fit(passages, *rest))
    words = F.array(*map(F.lit, ITEM.split()))
    docs = spark.range(9000).select(F.col("id").alias("doc_id"), F.get(words, (F.col("id") % 16).cast("int")).alias("text"))
    assert pipeline.drop_contaminated(spark, docs, tables).count() == fitted[0] == 9000


def test_personal_data_is_replaced_in_place(spark, tables):
    docs = documents(spark, [(1, "write to ann@mail.test now"), (2, None), (3, ""), (4, "nothing here")])
    out = {r["doc_id"]: r for r in pipeline.redact_personal_data(spark, docs, tables).collect()}
    assert "ann@" not in out[1]["text"] and out[1]["text"].startswith("write to ") and out[1]["_found"] == "f"
    assert out[1]["n_chars"] == len(out[1]["text"])
    assert [out[i]["text"] for i in (2, 3, 4)] == [None, "", "nothing here"]


def test_the_mix_counts_copies(spark, tables):
    docs = documents(spark, [(i, prose(i)) for i in range(40)] + [(50, None), (51, "")])
    out = pipeline.mix_sources(spark, docs, tables)
    assert sorted(out.columns) == sorted(docs.columns)
    copies = {r["doc_id"]: r["copies"] for r in out.collect()}
    assert set(copies.values()) <= {1, 2, 3} and len(copies.keys() & set(range(40))) > 10


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES])
def test_an_empty_table_stays_empty(spark, tables, stage):
    assert stage(spark, documents(spark, []), tables).count() == 0

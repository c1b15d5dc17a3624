"""Every pipeline stage on small made-up documents with odd rows, and on none at all."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hoodlens.llm import jobs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, label string, taken long, row string"


def _prose(rng: random.Random, words: int = 60) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """The stage functions by name, and a folder whose labels name toxic documents."""
    folder = str(tmp_path_factory.mktemp("tables"))
    # Made-up labels; ids from 500 on are the toxic documents below.
    labels = [(i, i % 2, int(i >= 500)) for i in range(600)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return dict(corpus_pipeline.STAGES), folder


@pytest.fixture(scope="module")
def documents(spark):
    """Clean prose, toxic prose (500 on), copies, and rows without an id, text, language or source."""
    rng = random.Random(4)
    rows = [(i, _prose(rng), "en", "s") for i in range(120)]
    # Insults made up for the test.
    rows += [(500 + i, _prose(rng, 30) + ". You are a stupid idiot. " + _prose(rng, 30), "en", "s") for i in range(60)]
    rows += [(200, rows[0][1], "en", "s"), rows[1], (None, _prose(rng), "en", "s"), (None, _prose(rng), None, None),
             (201, None, None, None), (202, "", "en", "s"), (203, "word " * 20_000, "en", "s"), (None, None, None, None)]
    return spark.createDataFrame([(*r, None, "clash", 7, "clash") for r in rows], SCHEMA).repartition(3).cache()


def _ids(df):
    return sorted((r.doc_id is None, r.doc_id or 0) for r in df.select("doc_id").collect())


def test_toxic_documents_go(spark, stages, documents):
    found, folder = stages
    kept = found["toxicity"](spark, documents, folder)
    assert kept.columns == documents.columns
    assert _ids(kept) == _ids(documents.where("doc_id is null or doc_id < 500"))


def test_low_quality_goes_row_by_row(spark, stages, documents):
    found, folder = stages
    kept = found["quality rules"](spark, documents, folder)
    assert kept.columns == documents.columns
    # Of the rows without an id, only the one without a text is rejected.
    assert _ids(kept) == _ids(documents.where("text is not null and (doc_id is null or doc_id not in (202, 203))"))


def test_one_document_of_each_group_stays(spark, stages, documents):
    found, folder = stages
    kept = found["near duplicates"](spark, documents, folder)
    assert kept.columns == documents.columns
    assert _ids(kept) == _ids(documents.where("doc_id is null or doc_id <> 200").dropDuplicates(["doc_id", "text"]))


def test_rows_that_share_an_id_are_compared_one_by_one(spark, stages):
    found, folder = stages
    rng = random.Random(5)
    copied, other, lone = (_prose(rng) for _ in range(3))
    docs = spark.createDataFrame([(3, copied), (5, copied), (5, other), (None, lone), (None, lone + " end")], "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in found["near duplicates"](spark, docs, folder).collect()]
    assert len(kept) == 3 and {(3, copied), (5, other)} < set(kept)


def test_mix_takes_whole_documents(spark, stages, documents):
    found, folder = stages
    mixed = found["source mix"](spark, documents, folder)
    assert mixed.columns == documents.columns
    assert mixed.where("text is not null").join(documents, "text", "left_anti").isEmpty()
    per_row = mixed.where("doc_id < 200 and doc_id <> 1").groupBy("doc_id").count()
    assert {r["count"] for r in per_row.collect()} <= {1, 2}


def test_mix_draws_rows_without_an_id_one_by_one(spark, stages):
    found, folder = stages
    docs = spark.createDataFrame([(None, f"{i} word word word", "abc"[i % 3]) for i in range(600)], "doc_id long, text string, source string")
    mixed = found["source mix"](spark, docs, folder)
    # 2400 words are mixed to 3600: the first two sources reach twice their size or their share.
    sized = jobs.sized_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    targets = {r.source: r.target for r in jobs.mix_targets(sized).collect()}
    got = {r.source: 4 * r["count"] for r in mixed.groupBy("source").count().collect()}
    assert all(abs(got[s] - targets[s]) <= 4 for s in targets)


def test_packing_keeps_every_document(spark, stages, documents):
    found, folder = stages
    pieces = found["packing"](spark, documents, folder)
    assert pieces.where("start = 0").count() == documents.count()


def test_stages_accept_no_documents(spark, stages, documents):
    found, folder = stages
    for stage in found.values():
        assert stage(spark, documents.limit(0), folder).isEmpty()


def test_run_applies_all_stages(spark, stages, documents):
    _, folder = stages
    documents.select("doc_id", "text", "lang", "source", F.length("text").alias("n_chars")) \
        .write.parquet(f"{folder}/documents.parquet")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    assert packed and packed <= set(range(120)) | {None}

"""Each stage of the corpus pipeline, and the whole of it, on small rows made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from hopsketch.sources.sinks import write_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def fresh(rng: random.Random, n: int) -> list[str]:
    return [f"w{rng.randrange(10**9)}" for _ in range(n)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with ``documents`` and ``labels``: clean texts, toxic ones, copies, near copies, a shared passage, odd rows."""
    rng, folder = random.Random(1), str(tmp_path_factory.mktemp("tables"))
    texts = {i: " ".join(fresh(rng, 80)) for i in range(200)}
    texts |= {1000 + i: " ".join(fresh(rng, 60) + ["snarkle", "grobblet"]) for i in range(60)}  # stand for insults
    texts |= {2000: texts[3], 2001: texts[3], 2002: texts[4] + " z", 2010: None, 2011: None, 2012: ""}
    passage = fresh(rng, 70)
    texts |= {2020 + i: " ".join(fresh(rng, 90) + passage + fresh(rng, 90)) for i in range(3)}
    rows = [(i, t, "en", None, len(t or "")) for i, t in texts.items()] + [(None, "no id", None, "a", 5), (7, texts[7], "en", None, 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(1000 <= i < 1060)) for i in texts if i < 1060]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def stage_results(spark, folder):
    docs, found = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES:
        docs = write_table(stage(spark, docs, folder), "test_stages")
        found.append(docs)
    return found


def test_every_stage_decides(spark, tables):
    before = {r.doc_id for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    mild, single, apart, cut, packed = stage_results(spark, tables)
    ids = [{r.doc_id for r in step.collect()} for step in (mild, single, apart, cut)]
    assert before - ids[0] == set(range(1000, 1060))
    assert ids[0] - ids[1] == {3, 2000, 2010, 2011}
    assert ids[1] - ids[2] == {2002} and ids[2] == ids[3]
    sizes = {r.doc_id: len((r.text or "").split()) for r in cut.collect()}
    assert sizes[2020] == 250 and sizes[2021] == sizes[2022] == 180 and sizes[5] == 80
    assert all(step.columns == mild.columns for step in (single, apart, cut))
    assert {r.doc_id for r in packed.collect()} == ids[3]


def test_pipeline_of_an_empty_table(spark, tables, tmp_path):
    spark.read.parquet(f"{tables}/documents.parquet").where("doc_id < 0").write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{tables}/labels.parquet").where("doc_id < 0").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

"""The stages of the corpus pipeline on a small table with odd rows and further columns."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, score string, held_out string, n_words int, component_id string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Invented texts: good ones of one vocabulary, bad ones of another, copies, near copies and a benchmark passage."""
    draw = random.Random(3)
    sentence = lambda words, n=60: " ".join(draw.choice(words) + str(draw.randrange(30)) for _ in range(n))
    good, bad = ["river", "stone", "light", "garden"], ["zzq", "xxk", "click"]
    texts = [sentence(good) for _ in range(40)] + [sentence(bad) for _ in range(40)]
    passage = " ".join(sentence(good).split()[:15])
    texts += [texts[0], texts[1] + " end", f"{texts[2]} {passage}", None, "", texts[3]]
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [(k, text, "own", "column", k, "x") for k, text in enumerate(texts)]
    spark.createDataFrame(rows + rows[4:6], COLUMNS).write.parquet(f"{root}/documents.parquet")
    labels = [(k, int(k < 40), 0) for k in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("b", passage), (None, None)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_stages_keep_columns_and_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, docs, folder).collect()
        assert {(r.score, r.held_out, r.component_id) for r in rows} == {("own", "column", "x")}
        docs = spark.createDataFrame(rows, docs.schema)
        kept.append(sorted(r.doc_id for r in rows))
    good, exact, near, clean = kept
    assert set(range(40)) <= set(good) and not set(range(40, 80)) & set(good)
    assert len(exact) == len(set(exact)) and len({0, 80} & set(exact)) == len({3, 85} & set(exact)) == 1
    assert len({1, 81} & set(near)) == 1
    # Document 82 is a near copy of 2 with the passage added; whichever stayed, no passage is left.
    assert 82 not in clean and set(near) - set(clean) <= {82}
    assert set(range(4, 40)) <= set(clean)


def test_whole_pipeline_returns_tokens(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows} >= set(range(4, 40)) and all(len(r.ids) == r.n_tokens for r in rows)


def test_stages_take_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).collect() == []

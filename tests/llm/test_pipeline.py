"""The whole corpus pipeline over a small table with odd rows, and over an empty one."""

from __future__ import annotations

from collections import defaultdict

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, sf0001, tmp_path_factory):
    """The small tables, with made-up rows added: nulls, empty texts, a repeated row, a copy and a benchmark passage."""
    path = str(tmp_path_factory.mktemp("tables"))
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{path}/{name}.parquet")
    clean = docs.where("length(text) BETWEEN 1500 AND 4000 AND lang = 'en'").orderBy("doc_id").first()
    passage = spark.read.parquet(f"{path}/benchmark.parquet").where("length(text) > 80").first().text
    rows = [(900_001, clean.text.upper()), (900_002, clean.text.upper()), (900_002, clean.text.upper()), (900_003, f"{clean.text} {passage}"),
            (900_004, None), (900_005, ""), (None, None), (None, clean.text + " and more")]
    added = spark.createDataFrame([(i, t, "en", "made-up", None) for i, t in rows], docs.schema)
    docs.union(added).write.parquet(f"{path}/documents.parquet")
    return path


def test_pipeline(spark, folder):
    stages = dict(corpus_pipeline.STAGES)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name in list(stages)[:-1]:
        kept = stages[name](spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert kept.exceptAll(docs).count() == 0, name
    packed = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in packed}
    assert 0.3 * docs.count() < len(ids) <= docs.count()
    assert 900_003 not in ids and len(ids & {900_004, 900_005}) <= 1
    assert sum(r.doc_id == 900_002 and r.piece == 0 for r in packed) <= 1
    used = defaultdict(list)
    for r in packed:
        used[r.sequence_id].append((r.offset, r.length))
    for places in used.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048


def test_no_documents(spark, folder, tmp_path):
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

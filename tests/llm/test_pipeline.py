"""The stages of the corpus pipeline, on the documents table and on odd rows."""

import pytest

import corpus_pipeline
from growthkit.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_stages_follow_each_other(spark, request, folder):
    base = request.getfixturevalue(folder)
    docs = read_table(spark, base, "documents")
    columns, count = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, base), "test")
        assert docs.columns == columns, name
        assert 0.6 * count < docs.count() <= count, name
        count = docs.count()
    final = corpus_pipeline.STAGES[-1][1](spark, docs, base)
    assert final.count() == count


def test_copies_leave_one_document(spark, sf0001):
    docs = read_table(spark, sf0001, "documents").limit(30)
    twice = docs.union(docs.selectExpr("doc_id + 1000000", *docs.columns[1:]))
    kept = corpus_pipeline.drop_near_copies(spark, twice, sf0001)
    assert kept.where("doc_id >= 1000000").count() == 0


def test_empty_documents(spark, sf0001):
    docs = read_table(spark, sf0001, "documents").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0

import os

import pytest

import corpus_pipeline
from tidemark.llm import jobs


def test_stages_keep_the_columns_and_feed_each_other(spark, root):
    docs = jobs.table(spark, root, "documents")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.schema.simpleString() == docs.schema.simpleString()
        docs = kept.persist()
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3]
    result = corpus_pipeline.run(spark, root)
    assert result.count() == sizes[-1]


STORY = " ".join(f"word{i} of a quiet story" for i in range(40))


@pytest.fixture(scope="module")
def odd_documents(documents):
    """Repeated rows, near copies, texts without words, missing ids and columns of clashing names."""
    rows = [(1, STORY), (1, STORY), (2, STORY + " end"), (3, None), (4, ""), (5, " \n "), (None, "no id here"), (None, "no id here"),
            (None, None), (6, "x" * 300_000)]
    return documents(rows).selectExpr("*", "1 AS _id", "2 AS slot", "3 AS row", "4 AS size", "5 AS n", "6 AS class_id")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_take_odd_rows_and_empty_tables(spark, root, odd_documents, name, stage):
    kept = stage(spark, odd_documents, root)
    assert kept.schema.simpleString() == odd_documents.schema.simpleString()
    assert set(map(tuple, kept.collect())) <= set(map(tuple, odd_documents.collect()))
    assert stage(spark, odd_documents.limit(0), root).count() == 0


def test_one_row_of_each_repeated_document_stays(spark, root, odd_documents):
    kept = corpus_pipeline.drop_near_duplicates(spark, odd_documents, root).select("doc_id", "text").collect()
    assert sorted((r["doc_id"] or 0, len(r["text"] or "")) for r in kept) == [
        (0, 0), (0, 10), (1, len(STORY)), (3, 0), (4, 0), (5, 3), (6, 300_000)]


def test_whole_run_over_odd_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    result = corpus_pipeline.run(spark, folder).collect()
    assert 0 < len(result)
    starts = sorted((r["start"], r["n_tokens"]) for r in result)
    assert [at for at, _ in starts] == [sum(n for _, n in starts[:i]) for i in range(len(starts))]

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table of (doc_id, text) or (doc_id, text, source) rows."""
    def make(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "s", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, DOCUMENTS)
    return make


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def corpus(request):
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)

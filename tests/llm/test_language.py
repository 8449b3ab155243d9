import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import jobs, language


def test_held_out_documents_are_told_apart(spark, root):
    found = jobs.languages(spark, root).where("held_out").join(jobs.table(spark, root, "documents").select("doc_id", "lang", "text"), "doc_id")
    found = found.where(F.col("lang").isNotNull() & (F.col("lang_pred") != "und"))
    right, rows = found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert rows > 200 and right > 0.97


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    network = language.ByteNetwork(["a", "b", "c"])
    rows, wanted = rng.integers(97, 101, (6, language.WINDOW_BYTES)).astype(np.uint8), np.array([0, 1, 2, 0, 1, 2])
    network.parts = {k: v.astype(np.float64) for k, v in network.parts.items()}

    def loss():
        return -np.log(network.chances(rows)[np.arange(6), wanted]).mean()
    for name, gradient in network.gradients(rows, wanted).items():
        place = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before = network.parts[name][place]
        network.parts[name][place] = before + 1e-6
        up = loss()
        network.parts[name][place] = before - 1e-6
        assert (up - loss()) / 2e-6 == pytest.approx(gradient[place], rel=1e-3, abs=1e-7), name
        network.parts[name][place] = before


def test_odd_texts(spark, documents):
    rows = [(1, None), (2, ""), (3, "12 + 3"), (4, "the cat and the dog " * 2000), (4, "der Hund und die Katze"), (None, "the dog"), (7, "дом")]
    network = language.fit([b"the cat and the dog sat " * 9, "der Hund und die Katze saß ".encode() * 7] * 20, ["en", "de"] * 20, epochs=60)
    got = [tuple(r) for r in language.identify(documents(rows), network).collect()]
    assert [(i, n) for i, n, _ in got[:6]] == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "de"), (None, "en")]
    assert got[6][1] in ("de", "en") and all(0 <= s <= 1 for _, _, s in got)
    assert {r["lang_pred"] for r in language.identify(documents(rows), None).collect()} == {"und"}


def test_nothing_to_learn_from(spark, documents):
    docs = documents([(1, "text")]).withColumn("lang", F.lit(None).cast("string"))
    assert language.train(docs) is None
    assert language.identify(documents([]), None).collect() == []

import numpy as np

from tidemark.llm import jobs, quality


def test_held_out_accuracy(spark, root):
    docs, labels = jobs.table(spark, root, "documents"), jobs.graded_labels(spark, root)
    model = quality.train(docs, labels.where("doc_id % 4 <> 0"), jobs.GRADES)
    rows = quality.grade(docs, model, jobs.GOOD).join(labels.where("doc_id % 4 = 0"), "doc_id").collect()
    good = [r["p_select"] >= 0.5 for r in rows if r["grade"] == jobs.GOOD]
    poor = [r["p_select"] < 0.5 for r in rows if r["grade"] < jobs.GOOD]
    assert np.mean(good) > 0.95 and np.mean(poor) > 0.5  # a few hundred texts to learn from


def test_odd_rows(spark, documents):
    # invented ratings: texts that mention "bad" are the worst
    rows = [(i, "fine words here" + " bad" * (i % 3 == 0) + f" n{i % 5}") for i in range(60)]
    ratings = spark.createDataFrame([(i, 0 if i % 3 == 0 else 1) for i in range(60)] + [(None, 1), (99, None)],
                                    "doc_id bigint, grade int")
    model = quality.train(documents(rows), ratings, 2)
    odd = documents([(1, None), (2, ""), (None, "bad"), (3, "bad fine words here"), (3, "bad fine words here"),
                     (4, "fine words here"), (5, "fine words here " * 100_000)])
    got = quality.grade(odd, model, 1).collect()
    assert len(got) == 7
    chance = {r["doc_id"]: r["p_select"] for r in got}
    assert chance[3] < 0.5 < chance[4]
    kept = quality.select(odd, model, 1)
    assert kept.columns == odd.columns and 4 in [r["doc_id"] for r in kept.collect()]
    untrained = quality.train(documents(rows), ratings.where("false"), 3)
    assert quality.grade(documents(rows), untrained, 2).where("p_select = 0.5").count() == 60
    assert quality.grade(documents([]), model, 1).count() == 0


def test_thresholds_are_ordered():
    texts = [b"a"] * 30 + [b"b"] * 30 + [b"c"] * 30
    model = quality.fit(texts, np.repeat([0, 1, 2], 30), 3)
    assert model.thresholds[0] < model.thresholds[1]
    tails = model.tails([b"a", b"b", b"c"]).sum(axis=1)
    assert tails[0] < 0.6 < tails[1] < 1.4 < tails[2]

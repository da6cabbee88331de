"""Toxicity of made-up texts in several invented languages, on held-out rows."""

import random

from pyspark.sql import functions as F

from tillcast.llm import toxicity

LANGUAGES = {"abcdefghij": None, "klmnopqrst": "mopst", "аеиоубвгдж": "бвгде"}


def text(rng, letters, stem):
    words = ["".join(rng.choice(letters) for _ in range(rng.randrange(3, 12))) for _ in range(rng.randrange(20, 400))]
    if stem:  # the stem begins a long word that is new each time
        words.insert(rng.randrange(len(words)), stem + "".join(rng.choice(letters) for _ in range(8)) + "!")
    return " ".join(words)


def test_toxic_wording_that_only_begins_words(spark):
    rng = random.Random(8)
    rows = []
    for i in range(900):
        letters, stem = list(LANGUAGES.items())[i % 3]
        toxic = int(i % 4 == 0)
        rows.append((i, text(rng, letters, (stem or "figgd") if toxic else None), toxic))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None), (5, ""), (5, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows] * 2 + [(None, 1), (7, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels, F.col("doc_id") < 600)
    scored = toxicity.score_toxicity(docs.withColumn("toxicity", F.lit("old")), model).collect()
    assert len(scored) == len(rows) + 3 and all(0 <= r.toxicity <= 1 for r in scored)
    held_out = {r.doc_id: r.toxicity >= 0.3 for r in scored if r.doc_id and r.doc_id >= 600}
    for k in range(3):
        caught = [held_out[i] for i, _, t in rows[600:] if t and i % 3 == k]
        left = [not held_out[i] for i, _, t in rows[600:] if not t and i % 3 == k]
        assert sum(caught) >= 0.95 * len(caught) and sum(left) >= 0.98 * len(left)


def test_without_both_classes(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    for toxic, share in ((None, 0), (1, 1)):
        model = toxicity.fit_toxicity(docs, spark.createDataFrame([(1, toxic)], "doc_id long, toxic int"))
        assert [r.toxicity for r in toxicity.score_toxicity(docs, model).collect()] == [share] * 2
    assert toxicity.score_toxicity(docs.where("false"), model).count() == 0

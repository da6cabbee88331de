"""Fingerprint estimates against the full shingle sets of made-up texts."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tillcast.llm import fingerprints as fp


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(900)}" for _ in range(n))


def test_small_sets_are_exact(spark):
    texts = [None, "", " \n", "One", "one", "a b c d", "a b c d e f", "A  b\tc d e f g", prose(1, 60), prose(1, 60) + " more"]
    rows = [(a, b, "mine") for a in texts for b in texts]
    docs = spark.createDataFrame(rows, "a string, b string, _words string")
    docs = fp.add_fingerprint(fp.add_fingerprint(docs, "a", "x"), "b", "y")
    x, y = F.col("x"), F.col("y")
    for r in docs.select("a", "b", "_words", fp.resemblance(x, y).alias("alike"), fp.containment(x, y).alias("within"),
                         fp.distinct_shingles(x).alias("n"), fp.as_text(x).alias("text")).collect():
        a, b = shingles(r.a), shingles(r.b)
        assert r.alike == pytest.approx(len(a & b) / len(a | b) if a | b else 1)
        assert r.within == pytest.approx(len(a & b) / len(a) if a else 1)
        assert (r.n, r["_words"], len(r.text)) == (len(a), "mine", 16 * len(a))


def test_estimates_of_long_texts(spark):
    base = prose(2, 20000)
    rows = [(base, " ".join(base.split()[:int(20000 * share)]) + " " + prose(3, int(20000 * (1 - share))))
            for share in (0, 0.25, 0.5, 0.75, 1)]
    docs = fp.add_fingerprint(fp.add_fingerprint(spark.createDataFrame(rows, "a string, b string"), "a", "x"), "b", "y")
    x, y = F.col("x"), F.col("y")
    for r in docs.select("a", "b", fp.resemblance(x, y).alias("alike"), fp.containment(x, y).alias("within"),
                         fp.distinct_shingles(x).alias("n")).collect():
        a, b = shingles(r.a), shingles(r.b)
        assert r.alike == pytest.approx(len(a & b) / len(a | b), abs=0.15)
        assert r.within == pytest.approx(len(a & b) / len(a), abs=0.25)
        assert r.n == pytest.approx(len(a), rel=0.3)


def test_merged_parts_equal_the_whole(spark):
    parts = [("big", prose(k, 40)) for k in range(60)] + [("small", "a b c d e f"), ("small", None), (None, "x"), ("none", "")]
    docs = fp.add_fingerprint(spark.createDataFrame(parts, "source string, text string"))
    got = {r.source: list(r.fingerprint) for r in fp.merge_fingerprints(docs, ["source"]).collect()}
    whole = {}
    for r in docs.collect():
        whole.setdefault(r.source, set()).update(r.fingerprint)
    assert got == {source: sorted(hashes)[:fp.SIZE] for source, hashes in whole.items()}
    assert len(got["big"]) == fp.SIZE
    assert fp.merge_fingerprints(docs.where("false"), ["source"]).count() == 0

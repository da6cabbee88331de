"""Periodic runs against a brute-force search on made-up words."""

import random

from pyspark.sql import functions as F

from tillcast.llm.periodic_runs import collapse_runs


def brute_force(words):
    runs, n = [], len(words)
    for q in range(1, n // 4 + 1):
        start = 0
        while start < n:
            end = start + q
            while end < n and words[end] == words[end - q]:
                end += 1
            part = words[start:end]
            smallest = not any(part[d:] == part[:-d] for d in range(1, q))
            if end - start >= max(6, 4 * q) and smallest:
                runs.append((start, q, end - start))
            start = max(end - q + 1, start + 1)
    return sorted(runs)


def collapsed(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, q, n in runs))


def made_up_texts():
    rng = random.Random(5)
    texts = [[rng.choice("ab") for _ in range(rng.randrange(60))] for _ in range(150)]
    for _ in range(60):  # a phrase repeated inside other words
        phrase = [rng.choice("abcdefgh") for _ in range(rng.randrange(1, 40))]
        middle = (phrase * 9)[:len(phrase) * rng.randrange(3, 9) + rng.randrange(len(phrase))]
        ends = [[rng.choice("abcdefgh") for _ in range(rng.randrange(30))] for _ in range(2)]
        texts.append(ends[0] + middle + ends[1])
    return texts + [["x"] * 3000, ["x", "y"] * 700 + ["x"] * 700]


def test_runs_match_brute_force(spark):
    texts = made_up_texts()
    rows = [(i, " ".join(w), i, "mine") for i, w in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[-40:], "doc_id long, text string, _id long, _text_hash string")
    for tile_words in (16, 4096):  # small tiles: most runs are stitched from fragments
        got = collapse_runs(docs, tile_words).collect()
        assert len(got) == len(rows) + 40
        for row in got:
            runs = brute_force(texts[row.doc_id]) if row.doc_id < len(texts) - 2 else [tuple(r) for r in row.runs]
            assert [tuple(r) for r in row.runs] == runs, texts[row.doc_id]
            assert row.collapsed == collapsed(texts[row.doc_id], runs)
            assert (row._id, row._text_hash) == (row.doc_id, "mine")
        long = {r.doc_id: [tuple(x) for x in r.runs] for r in got}
        assert long[len(texts) - 2] == [(0, 1, 3000)]
        assert long[len(texts) - 1] == [(0, 2, 1401), (1400, 1, 700)]


def test_odd_rows(spark):
    rows = [(None, None), (None, "a " * 8), (None, "b " * 7), (1, ""), (1, " \n\t"), (1, "a b a b"), (2, "a  b\n c ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.text): (len(r.runs), r.collapsed) for r in collapse_runs(docs).collect()}
    assert got == {(None, None): (0, ""), (None, "a " * 8): (1, "a"), (None, "b " * 7): (1, "b"), (1, ""): (0, ""),
                   (1, " \n\t"): (0, ""), (1, "a b a b"): (0, "a b a b"), (2, "a  b\n c "): (0, "a b c")}
    assert collapse_runs(docs.where(F.lit(False))).count() == 0

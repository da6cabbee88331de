"""The corpus pipeline from end to end, on made-up documents."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

KINDS = {"aa": "tak melo ribu sanda fuli nobe karo".split(), "bb": "grof wust klei drom stel vark huis".split()}
ITEM = "How many of the seventeen green boats in the old harbour were sold to the baker before winter came"


def text(seed, lang):
    rng = random.Random(seed)
    return " ".join(rng.choice(KINDS[lang]) + str(rng.randrange(40)) for _ in range(80))


def test_pipeline_keeps_clean_documents_and_survives_odd_rows(spark, tmp_path):
    rows = [(i, text(i, lang), lang, f"s{i % 2}") for i, lang in enumerate(["aa", "bb"] * 15)]
    rows += [(100, text(0, "aa"), "aa", "s0"), (101, text(1, "bb") + " " + ITEM, "bb", "s1"),
             (102, None, None, None), (103, "", "aa", "s0"), (104, "12 34", None, "s1"), (None, text(99, "aa"), "aa", None)]
    # Columns of the names that the operators use for their own helpers.
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumns(
        {name: F.lit("own") for name in ("_key", "_prefix", "has_letter", "_copies")})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    out = corpus_pipeline.run(spark, str(tmp_path))
    assert set(docs.columns) < set(out.columns) and "shard" in out.columns
    got = out.collect()
    ids = {r.doc_id for r in got}
    assert not ids & {100, 101, 102, 103, 104}
    assert all(r["_key"] == r["_prefix"] == r["has_letter"] == r["_copies"] == "own" for r in got)
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
    assert {r.doc_id for r in kept.select("doc_id").collect()} == {*range(30), None}


def test_pipeline_over_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

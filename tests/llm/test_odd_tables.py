"""Corpus operators on tables whose own columns have the names that helpers would take."""

from pyspark.sql import functions as F

from tillcast.llm.decontamination import decontaminate
from tillcast.llm.language_id import identify_languages
from tillcast.llm.mixing import mix_documents
from tillcast.llm.near_duplicates import drop_near_duplicates
from tillcast.llm.sharding import shard_documents

OWN = ["has_letter", "_key", "_first", "_copies", "_prefix"]


def test_own_columns_stay(spark):
    texts = [f"a text about thing number {i} and what became of it in the end" for i in range(12)] * 2 + [None, ""]
    docs = spark.createDataFrame([(i, t, "s", *[f"{c}{i}" for c in OWN]) for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in OWN))
    for result, rows in ((identify_languages(docs, {"en": b"a text"}), 26), (drop_near_duplicates(docs), 14),
                         (mix_documents(docs), None), (shard_documents(docs, 300), 26)):
        found = result.collect()
        assert found and rows in (None, len(found))
        assert all(r[c] == f"{c}{r.doc_id}" for r in found for c in OWN)


def test_short_benchmark_items(spark):
    items = [(1, "Yes"), (2, "Who wrote the blue book?")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = {1: "Yes we went there and yes it was fine.", 2: "Is it so?\nYes\nThat is what they said.", 3: "yes",
             4: "Now tell me: who wrote the blue book? Nobody knows.", 5: "Who wrote it?", 6: "so yes"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id for r in decontaminate(docs, benchmark).collect()} == {1, 5, 6}
    assert decontaminate(docs, benchmark.where(F.lit(False))).count() == len(texts)

"""Passages that repeat one phrase over and over, found at every period up to a quarter of the text.

A run is a stretch of words that equals itself shifted by its period.  Periods are
searched by octave (1, 2-3, 4-7, ...).  For each octave a text is cut into
overlapping tiles whose size grows with the period, and each tile is solved on its
own: boundaries one least period apart are compared with the words one period on
(their Z-values), and those that match long enough are followed to both sides.  A tile
yields fragments of runs; a shuffle by document and period stitches them together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.columns import unused_name
from tillcast.llm.key_filter import key_filter
from tillcast.llm.text_arrays import Words, mix, schema_with, split_words, text_runs
from tillcast.session import materialize

#: A run has at least so many words, and repeats its phrase at least so many times.
LEAST_WORDS, LEAST_REPEATS = 6, 4
#: Tiles have at least so many words, and at least so many times their least period.
TILE_WORDS, TILE_PERIODS = 4096, 16

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SPACE = " \t\n\x0b\x0c\r"


def _repeats_itself(phrase: np.ndarray) -> bool:
    """Whether a phrase is a shorter phrase, said several times."""
    parts = np.arange(1, len(phrase) // 2 + 1)
    return any(np.array_equal(phrase[n:], phrase[:-n]) for n in parts[len(phrase) % parts == 0])


def _tile_fragments(stream: np.ndarray, longest: int, tile_words: int) -> Iterator[tuple[int, int, int]]:
    """Fragments ``(period, start, end)``: each word from start to end equals the one a period later.

    ``stream`` holds the texts' word hashes, with a value of its own after each text.
    A run matches itself over at least three periods, so some boundary in it matches
    over twice the octave's least period.  Where a boundary does so at two periods of an
    octave, both only repeat a shorter phrase.
    """
    period = 1
    window = mix(stream[:-1] * _FACTOR + stream[1:])
    while LEAST_REPEATS * period <= longest:
        rows = -(-len(window) // period)
        grid = np.zeros(rows * period, np.uint64)
        grid[:len(window)] = window
        grid = grid.reshape(rows, period)
        same = grid[1:] == grid[:-1, :1]
        found = np.flatnonzero(np.count_nonzero(same, axis=1) == 1)
        size = max(tile_words, TILE_PERIODS * period)
        groups: dict[tuple[int, int], list[int]] = {}
        for boundary, shift in zip((found * period).tolist(), same[found].argmax(axis=1).tolist()):
            groups.setdefault((boundary // size, period + shift), []).append(boundary)
        for (tile, q), boundaries in groups.items():
            low = max(tile * size - 4 * period, 0)
            part = stream[low:(tile + 1) * size + 4 * period + q]
            edges = np.flatnonzero(np.diff(np.concatenate(([False], part[:-q] == part[q:], [False])).astype(np.int8)))
            place = np.searchsorted(edges, np.array(boundaries) - low, "right") - 1
            for k in np.unique(place[place % 2 == 0]).tolist():
                start, end = low + int(edges[k]), low + int(edges[k + 1])
                if not _repeats_itself(stream[start:start + q]):
                    yield q, start, end
        window = mix(window[:-2 * period] * _FACTOR + window[2 * period:])
        period *= 2


def _fragments(words: Words, tile_words: int) -> np.ndarray:
    """Fragments of a run of texts, as rows of text, period, start and end."""
    texts, n = len(words.first) - 1, len(words.hashes)
    stream = mix(np.arange(1, n + texts + 1, dtype=np.uint64))
    stream[np.arange(n) + words.rows()] = words.hashes
    begins = words.first + np.arange(texts + 1)
    found = np.array(list(_tile_fragments(stream, int(np.diff(words.first).max()), tile_words)), np.int64).reshape(-1, 3)
    text = np.searchsorted(begins, found[:, 1], "right") - 1
    found[:, 1:] -= begins[text][:, None]
    return np.column_stack([text, found])


def find_runs(docs: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """The runs of each text: ``doc_id``, ``text_hash``, ``runs``, only for texts that have any.

    ``runs`` lists ``start`` (word number, from 0), ``period`` and ``length`` in words, sorted.
    A run has at least six words and four periods, no smaller period, and cannot be
    extended.  Rows that repeat a document share one result; null and empty texts have none.
    """
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_runs(batch.column("text")):
                words = split_words(texts, lower=False)
                if len(words.hashes) < LEAST_WORDS:
                    continue
                text, *columns = _fragments(words, tile_words).T
                rows = batch.select(["doc_id", "text_hash"]).take(pa.array(text + texts.first_row))
                yield pa.RecordBatch.from_arrays([*rows.columns, *map(pa.array, columns)], names)

    keys = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    schema = schema_with(keys, period="long", start="long", end="long")
    names = schema.names
    fragments = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(solve, schema)
    one = ["doc_id", "text_hash", "period"]
    order = Window.partitionBy(*one).orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    pieces = fragments.withColumn("gap", F.coalesce((F.col("start") > reached).cast("int"), F.lit(0)))
    pieces = pieces.withColumn("piece", F.sum("gap").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = pieces.groupBy(*one, "piece").agg(
        F.min("start").alias("start"), (F.max("end") - F.min("start") + F.col("period")).alias("length"))
    runs = runs.where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_REPEATS * F.col("period")))
    return runs.groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))


def _without_repeats(text: str | None, runs: list[dict]) -> str:
    words = _WORD.findall(text or "")
    edges = np.zeros(len(words) + 1, np.int64)
    for run in runs:
        edges[run["start"] + run["period"]] += 1
        edges[run["start"] + run["length"]] -= 1
    return " ".join(word for word, inside in zip(words, np.cumsum(edges).tolist()) if not inside)


def collapse_runs(docs: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """Keep each repeated phrase once.

    Adds ``runs`` (see ``find_runs``; empty where there are none) and ``collapsed``: the
    words that are in no run after its first period, joined by single blanks.  Only texts that
    may hold runs are shuffled.  A null or empty text collapses to an empty one.  All rows stay,
    repeated ones too; columns named ``runs`` or ``collapsed`` are replaced.
    """
    docs = docs.drop("runs", "collapsed")
    found = materialize(find_runs(docs, tile_words))
    doc_id, text_hash = unused_name("_id", docs), unused_name("_text_hash", docs)
    found = found.withColumnsRenamed({"doc_id": doc_id, "text_hash": text_hash})
    hashed = docs.withColumn(text_hash, F.xxhash64("text"))
    may_match = key_filter(found.select(text_hash))(F.col(text_hash))
    schema = schema_with(docs, runs="array<struct<start:bigint,period:bigint,length:bigint>>", collapsed="string")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, runs = batch.column("text"), batch.column("runs")
            short = [_without_repeats(t.as_py(), r.as_py()) for t, r in zip(texts, runs)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(short, pa.string())], schema.names)

    none = F.array().cast(schema["runs"].dataType)
    same = hashed[text_hash] == found[text_hash]
    suspects = hashed.where(may_match).join(found, same & docs["doc_id"].eqNullSafe(found[doc_id]), "left")
    suspects = suspects.select(*[docs[c] for c in docs.columns], F.coalesce("runs", none).alias("runs"))
    plain = F.regexp_replace(F.btrim(F.coalesce("text", F.lit("")), F.lit(_SPACE)), "[ \\t-\\r]+", " ")
    others = hashed.where(~may_match).select(*docs.columns, none.alias("runs"), plain.alias("collapsed"))
    return others.union(suspects.mapInArrow(collapse, schema))

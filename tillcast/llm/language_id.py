"""Language identification by cross-parsing entropy.

A short labelled sample of each language becomes a suffix automaton.  A text is
cut greedily into the longest phrases that occur in the sample; the language
whose sample needs the fewest phrases, after normalising for sample length,
wins (the relative entropy estimate of Ziv and Merhav, 1993).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.columns import unused_name
from tillcast.llm.text_arrays import schema_with, text_runs

#: The classifier learns from at most so many rows of a language, so many characters
#: of each, and so many bytes in all.
SAMPLE_ROWS, SAMPLE_CHARS, SAMPLE_BYTES = 200, 400, 32_768
#: Texts are parsed in pieces of so many bytes; a piece adds at most one phrase.
PIECE_BYTES = 512

UNDETERMINED = "und"

_SYMBOLS = np.arange(256, dtype=np.uint8)
_SYMBOLS[65:91] += 32
_SYMBOLS[:65][_SYMBOLS[:65] < 128] = 32
_SYMBOLS[91:97] = 32
_SYMBOLS[123:128] = 32


def language_samples(docs: DataFrame, usable: Column | None = None) -> dict[str, bytes]:
    """A bounded sample of text per value of ``lang``.

    Rows are picked by a hash of their text, so the sample does not depend on
    the order or partitioning of the table.  Rows with a null label or text, and
    rows for which ``usable`` is not true, teach nothing.
    """
    rows = docs.where("lang is not null and text rlike '\\\\p{L}'")
    if usable is not None:
        rows = rows.where(usable)
    rows = rows.select("lang", F.pmod(F.xxhash64("text"), F.lit(1 << 30)).alias("pick"),
                       F.substring("text", 1, SAMPLE_CHARS).alias("text"))
    # Twice the wanted share of each language: enough rows are left unless the language has too few anyway.
    share = rows.groupBy("lang").agg((2 * SAMPLE_ROWS * float(1 << 30) / F.count("*")).alias("most"))
    # One number a language, far less than the text that the result holds of each, so it is broadcast
    # and a common language's rows stay where they are.
    picked = rows.join(F.broadcast(share), "lang").where("pick <= most").select("lang", "pick", "text").distinct()
    samples: dict[str, bytes] = {}
    for row in sorted(picked.collect()):
        if len(held := samples.get(row.lang, b"")) < SAMPLE_BYTES:
            samples[row.lang] = (held + row.text.encode() + b"\n")[:SAMPLE_BYTES]
    return samples


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    length, link, last = [0], [-1], 0
    for symbol in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at >= 0:
            to = moves[at][symbol]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy = len(moves)
                moves.append(dict(moves[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                while at >= 0 and moves[at].get(symbol) == to:
                    moves[at][symbol] = copy
                    at = link[at]
                link[to] = link[new] = copy
        last = new
    return moves


@lru_cache(maxsize=2)
def _parsers(samples: tuple[bytes, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """All automata in one table: next state times two, plus one where a phrase ends.

    Column 0 is padding and changes nothing; the last column stands for bytes
    that no sample holds.
    """
    texts = [_SYMBOLS[np.frombuffer(s, np.uint8)].tobytes() for s in samples]
    known = sorted({b for t in texts for b in t})
    column = np.full(256, len(known) + 1, np.int64)
    column[known] = np.arange(1, len(known) + 1)
    column = column[_SYMBOLS]
    width, tables, starts, base = len(known) + 2, [], [], 0
    for text in texts:
        moves = suffix_automaton(text)
        table = np.zeros((len(moves), width), np.int32)
        root = np.full(width, base, np.int64)
        for symbol, to in moves[0].items():
            root[column[symbol]] = base + to
        table[:] = 2 * root + 1
        table[:, 0] = 2 * (base + np.arange(len(moves)))
        for state, out in enumerate(moves):
            table[state, column[list(out)]] = 2 * (base + np.fromiter(out.values(), np.int64, len(out)))
        tables.append(table)
        starts.append(base)
        base += len(moves)
    return np.concatenate(tables).ravel(), np.array(starts), column, width


def _count_phrases(samples: tuple[bytes, ...], data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Phrases that each text (row) needs with each sample (column)."""
    table, starts, column, width = _parsers(samples)
    sizes = np.diff(offsets)
    pieces = -(-sizes // PIECE_BYTES)
    owner = np.repeat(np.arange(len(sizes)), pieces)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = offsets[owner] + nth * PIECE_BYTES
    size = np.minimum(offsets[owner + 1] - begin, PIECE_BYTES)
    order = np.argsort(-size, kind="stable")
    begin, size, owner = begin[order], size[order], owner[order]
    symbols = column[data]
    state = np.repeat(starts[:, None], len(owner), axis=1)
    phrases = np.ones(state.shape, np.int64)
    going = np.searchsorted(-size, -np.arange(PIECE_BYTES), "left")
    for step in range(PIECE_BYTES):
        if not (n := going[step]):
            break
        move = table[state[:, :n] * width + symbols[begin[:n] + step]]
        phrases[:, :n] += move & 1
        state[:, :n] = move >> 1
    total = np.zeros((len(sizes), len(starts)))
    for k in range(len(starts)):
        total[:, k] = np.bincount(owner, phrases[k], len(sizes))
    return total


def identify_languages(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` to documents, from their whole texts alone.

    ``lang_pred`` is a key of ``samples``, or ``und`` if the text is null or has
    no letter.  ``lang_score`` (0 to 1) tells how many phrases fewer than the
    runner-up the winner needs; it is 1 if there is no other language and 0 for
    ``und``.  Ties go to the smaller label.  Columns of these names are replaced;
    all others are kept.
    """
    langs = sorted(samples)
    texts = tuple(samples[k] for k in langs)
    docs = docs.drop("lang_pred", "lang_score")
    labels = pa.array([*langs, UNDETERMINED])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        norm = np.array([np.log2(len(t) + 1) for t in texts])
        for batch in batches:
            for run_ in text_runs(batch.column("text")):
                rows = batch.slice(run_.first_row, len(run_))
                sure = rows.column(has_letter).to_numpy(zero_copy_only=False)
                pred, score = np.full(len(run_), len(langs)), np.zeros(len(run_))
                if langs:
                    cost = _count_phrases(texts, run_.data, run_.offsets) * norm
                    ranked = np.sort(cost, axis=1)
                    pred[sure] = cost.argmin(axis=1)[sure]
                    lead = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1) if len(langs) > 1 else np.ones(len(run_))
                    score[sure] = lead[sure]
                columns = [*rows.drop_columns([has_letter]).columns, labels.take(pa.array(pred)), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, [*names, "lang_pred", "lang_score"])

    names, has_letter = docs.columns, unused_name("has_letter", docs)
    flagged = docs.withColumn(has_letter, F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False)))
    return flagged.mapInArrow(run, schema_with(docs, lang_pred="string", lang_score="double"))

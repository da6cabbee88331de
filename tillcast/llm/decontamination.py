"""Benchmark decontamination over templates.

Numbers, names and units become typed placeholders, one for each run of words of a
type, so that a question asked again with other values has the same template.  Windows of template words are
matched between documents and benchmark items, and the values in their slots must
replace each other consistently.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.key_filter import filter_bits, key_filter, passes
from tillcast.llm.text_arrays import Texts, Words, mix, split_words, text_runs
from tillcast.session import materialize

#: A window has this many template words; at most so many of them are placeholders.
WINDOW_WORDS, MOST_SLOTS = 8, 4
#: Items with fewer words than this count only where they fill a line of their own.
LEAST_INSIDE = 5
#: Windows count together if words put in or left out between them shift them by no more than this.
MOST_SHIFT = 8
#: A document is contaminated if an item shares so much of its windows with it in one alignment.
COVERED_SHARE = 0.5

UNITS = ("%", "°c", "$", "€", "£", "cm", "days", "dollars", "euros", "feet", "ft", "g", "grams", "hours", "inches", "kg",
         "km", "km/h", "liters", "litres", "m", "meters", "metres", "miles", "min", "minutes", "ml", "mm", "months",
         "mph", "pounds", "seconds", "weeks", "years")
_NUMBER, _NAME, _UNIT = (np.uint64(k) for k in (11, 12, 13))


def _hash_words(words: list[str]) -> np.ndarray:
    (texts,) = text_runs(pa.array([" ".join(words)]))
    return split_words(texts).hashes


_UNIT_HASHES = np.sort(_hash_words(list(UNITS)))


def template_words(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words with placeholders put in, and which words were replaced.

    A word with a digit is a number; one from ``UNITS`` a unit; one that starts
    with an ASCII capital, and neither begins a text or line nor follows a full
    stop, question or exclamation mark, a name.
    """
    digits = np.append(0, np.cumsum((texts.data >= 48) & (texts.data <= 57)))
    number = digits[words.ends] > digits[words.starts]
    first = texts.data[words.starts]
    before = np.append(np.uint8(46), texts.data[words.ends[:-1] - 1]) if len(words.ends) else first
    lines = np.append(0, np.cumsum(texts.data == 10))
    gap = np.append(1, lines[words.starts[1:]] - lines[words.ends[:-1]]) if len(words.ends) else first
    begins = np.isin(before, (33, 46, 58, 63)) | (gap > 0)
    begins[words.first[:-1][words.first[:-1] < len(begins)]] = True
    name = (first >= 65) & (first <= 90) & ~begins & ~number
    at = np.minimum(np.searchsorted(_UNIT_HASHES, words.hashes), len(_UNIT_HASHES) - 1)
    unit = (_UNIT_HASHES[at] == words.hashes) & ~number & ~name
    hashes = np.where(number, _NUMBER, np.where(name, _NAME, np.where(unit, _UNIT, words.hashes)))
    return hashes, number | name | unit


def _placeholders(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template words of a run of texts, with one placeholder for neighbours of one type.

    Returns their hashes, the values of placeholders (0 for other words), the
    first template word of each row, and which words begin a line.
    """
    words = split_words(texts)
    template, slots = template_words(texts, words)
    begins = np.ones(len(template), bool)
    begins[1:] = ~(slots[1:] & slots[:-1] & (template[1:] == template[:-1]))
    begins[words.first[:-1][words.first[:-1] < len(begins)]] = True
    at = np.flatnonzero(begins)
    if not len(at):
        return template, template, words.first, begins
    line = np.append(0, np.cumsum(texts.data == 10))[words.starts]
    line_start = np.append(True, line[1:] != line[:-1])
    line_start[words.first[:-1][words.first[:-1] < len(line)]] = True
    place = (np.arange(len(template)) - np.repeat(at, np.diff(np.append(at, len(template))))).astype(np.uint64)
    values = np.add.reduceat(np.where(place > 0, mix(words.hashes + place), words.hashes), at)
    return template[at], np.where(slots[at], values | np.uint64(1), np.uint64(0)), np.searchsorted(at, words.first), line_start[at]


def _windows(texts: Texts, short: list[int] | None) -> tuple[np.ndarray, ...]:
    """Windows of a run of texts: row, first word in the row, template hash, slots with their values, and width.

    An item (``short`` is None) with fewer words than a window has one window, which
    is the whole item.  Documents have windows of those widths (``short``) too; with
    fewer than ``LEAST_INSIDE`` words these must be whole lines, as anyone may say "yes".
    Windows that are mostly placeholders say too little and are left out.
    """
    template, values, bounds, line_start = _placeholders(texts)
    line_start = np.append(line_start, True)
    n, counts = len(template), np.diff(bounds)
    rows, place = np.repeat(np.arange(len(texts)), counts), np.arange(n)
    first, last = bounds[:-1][rows], bounds[1:][rows]
    filled = np.append(0, np.cumsum(values > 0))
    words = np.append(template, np.zeros(WINDOW_WORDS, np.uint64))
    slots = np.append(values, np.zeros(WINDOW_WORDS, np.uint64))
    parts = []
    for width in [*(range(1, WINDOW_WORDS) if short is None else short), WINDOW_WORDS]:
        keep = place + width <= last
        if short is None and width < WINDOW_WORDS:
            keep &= last - first == width
        elif width < LEAST_INSIDE:
            keep &= line_start[:-1] & line_start[np.minimum(place + width, n)]
        at = np.flatnonzero(keep)
        at = at[(filled[at + width] - filled[at]) * WINDOW_WORDS <= MOST_SLOTS * width]
        total = np.zeros(len(at), np.uint64)
        for k in range(WINDOW_WORDS):
            total = mix(total + (words[at + k] if k < width else np.uint64(k + 1)))
        own = slots[at[:, None] + np.arange(WINDOW_WORDS)]
        own[:, width:] = 0
        parts.append((rows[at], at - first[at], total, own, np.full(len(at), width)))
    return tuple(np.concatenate(column) for column in zip(*parts))


_TYPE = "key long, place int, window long, slots array<long>, width int"


def _template_windows(bits: np.ndarray | None, short: list[int] | None = None):
    """Rows of windows per text; with ``bits``, only those that the filter lets through."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_runs(batch.column("text")):
                columns = _windows(texts, short)
                if bits is not None:
                    near = passes(bits, columns[2])
                    columns = tuple(column[near] for column in columns)
                rows, place, window, values, width = columns
                keys = batch.column("key").slice(texts.first_row, len(texts)).take(pa.array(rows))
                offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * WINDOW_WORDS)
                yield pa.RecordBatch.from_arrays([
                    keys, pa.array(place, pa.int32()), pa.array(window.view(np.int64)),
                    pa.ListArray.from_arrays(offsets, pa.array(values.ravel().view(np.int64))), pa.array(width, pa.int32()),
                ], ["key", "place", "window", "slots", "width"])
    return run


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item whose templates match.

    Returns ``doc_id``, ``item_id``, ``n_windows`` (matching windows in the best
    alignment), ``item_windows``, ``share``, and ``exact`` (all slots hold the
    item's own values).  Windows count together if they have the same offset
    between document and item, or neighbouring ones.  Over all of them, equal values of the item must stand
    for equal values in the document, and different ones for different ones.

    Null or empty texts match nothing.  Equal ``doc_id``s count as one document,
    and so do equal ``item_id``s.  Other columns are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("key"), "text").where("key is not null").distinct()
    items = materialize(items.mapInArrow(_template_windows(None), _TYPE))
    sizes = items.groupBy("key").agg(F.count_distinct("place").alias("item_windows"))
    short = [row.width for row in items.select("width").distinct().collect() if row.width < WINDOW_WORDS]
    found = docs.select(F.col("doc_id").cast("long").alias("key"), "text").mapInArrow(
        _template_windows(filter_bits(items.select("window")), short), _TYPE)
    found = found.select(F.col("key").alias("doc_id"), F.col("place").alias("doc_place"), "window", "width",
                         F.col("slots").alias("doc_slots"))
    both = found.join(items, ["width", "window"])
    filled = F.filter(F.arrays_zip(F.col("slots").alias("a"), F.col("doc_slots").alias("b")), lambda x: x.a != 0)
    # Each offset is an alignment, and so are bands of offsets; these overlap, so that one holds any shift allowed.
    offset = F.col("doc_place") - F.col("place")
    bands = [F.struct(F.lit(k).alias("kind"), at.cast("long").alias("at")) for k, at in enumerate(
        (offset, F.floor(offset / (2 * MOST_SHIFT)), F.floor((offset + MOST_SHIFT) / (2 * MOST_SHIFT))))]
    # What an alignment gathers is bounded by its item's windows and the width of a band.
    aligned = (both.withColumns({"filled": filled, "band": F.explode(F.array(*bands))})
               .groupBy("doc_id", F.col("key").alias("item_id"), "band")
               .agg(F.count_distinct("place").alias("n_windows"),
                    F.array_distinct(F.flatten(F.collect_set("filled"))).alias("values")))
    distinct = F.size("values")
    steady = ((distinct == F.size(F.array_distinct(F.transform("values", lambda x: x.a))))
              & (distinct == F.size(F.array_distinct(F.transform("values", lambda x: x.b)))))
    aligned = aligned.where(steady).withColumn("exact", F.forall("values", lambda x: x.a == x.b))
    best = aligned.groupBy("doc_id", "item_id").agg(F.max(F.struct("n_windows", "exact")).alias("best"))
    share = F.col("n_windows") / F.col("item_windows")
    return (best.join(sizes, best.item_id == sizes.key)
            .select("doc_id", "item_id", "best.n_windows", "item_windows", "best.exact").withColumn("share", share)
            .where(F.col("share") >= COVERED_SHARE))


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold no benchmark item; rows with a null ``doc_id`` are judged as one document."""
    leaks = materialize(find_contamination(docs, benchmark).select(F.xxhash64("doc_id").alias("_leak")).distinct())
    key = F.xxhash64("doc_id")
    suspect = key_filter(leaks)(key)
    return docs.where(~suspect).unionByName(docs.where(suspect).join(leaks, key == F.col("_leak"), "left_anti"))

"""Toxicity by compression distance.

Two zstandard dictionaries are trained: one on ordinary text, and one that adds
what toxic text says and ordinary text does not.  A window of text that the
second dictionary compresses better holds toxic wording; how much better it must
be is calibrated on labelled texts.

Texts are compressed as one code per word, made from its first letters.  So inflected and
compound words match their stem in any language, and a match saves the same whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.text_arrays import Texts, mix, schema_with, split_words, text_runs

#: The classifier learns from at most about so many rows of each class, whole texts of each.
SAMPLE_ROWS = 2000
STEM_LETTERS = 5
DICTIONARY_BYTES = 8192
#: Toxic wording is so many times as common in toxic texts, and there too often to be chance: the least
#: logarithm of the odds against it (a sample has up to a million stems).
DISTINCT_RATIO, LEAST_ODDS = 8, 20
#: A word takes 16 bytes, so that even one match in a window of otherwise new words saves space.
WINDOW_BYTES = 256
SEARCH = zstandard.ZstdCompressionParameters(
    window_log=14, chain_log=13, hash_log=13, search_log=3, min_match=6, strategy=zstandard.STRATEGY_GREEDY,
    write_content_size=False, write_dict_id=False)

_NO_LETTER = np.array([byte < 128 and not chr(byte).isalpha() for byte in range(256)])


@dataclass(frozen=True)
class ToxicityModel:
    """The two dictionaries, and the toxic share of texts by their gain."""

    ordinary: bytes
    toxic: bytes
    gains: tuple[float, ...]
    shares: tuple[float, ...]


def _dictionary(samples: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: the text itself serves
        return b"\n".join(samples)[-size:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(compression_params=SEARCH)
    return zstandard.ZstdCompressor(compression_params=SEARCH, dict_data=data)


def stem_codes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code of the first letters of each word (A-Z as a-z), and the first word of each row."""
    words = split_words(texts, separators=_NO_LETTER)
    letter = np.cumsum((texts.data & 0xC0) != 0x80)
    before = np.zeros(len(letter), np.int64)
    before[words.starts] = letter[words.starts] - 1
    cut = np.where(letter - np.maximum.accumulate(before) > STEM_LETTERS, np.uint8(32), texts.data)
    return split_words(Texts(texts.first_row, cut, texts.offsets), separators=_NO_LETTER).hashes, words.first


def _coded(column: pa.Array) -> Iterator[np.ndarray]:
    """The word codes of each text of a column."""
    for texts in text_runs(column):
        codes, first = stem_codes(texts)
        yield from np.split(codes, first[1:-1])


def _written(codes: np.ndarray) -> bytes:
    return np.column_stack([codes, mix(codes)]).tobytes()


def _gain(codes: np.ndarray, plain: zstandard.ZstdCompressor, toxic: zstandard.ZstdCompressor) -> float:
    """Bytes that the toxic dictionary saves in the windows of a text: most plus mean."""
    text = _written(codes)
    windows = (text[i:i + WINDOW_BYTES] for i in range(0, max(len(text), 1), WINDOW_BYTES))
    saved = [len(plain.compress(w)) - len(toxic.compress(w)) for w in windows]
    return max(saved) + sum(saved) / len(saved)


def _rising(gains: np.ndarray, labels: np.ndarray) -> tuple[tuple[float, ...], tuple[float, ...]]:
    """Share of toxic texts as a rising step function of the gain (isotonic regression)."""
    steps: list[list[float]] = []
    for gain in np.unique(gains):
        here = labels[gains == gain]
        steps.append([gain, here.sum(), len(here)])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            _, bad, n = steps.pop()
            steps[-1][1] += bad
            steps[-1][2] += n
    return tuple(float(s[0]) for s in steps), tuple(float((s[1] + 0.05) / (s[2] + 0.1)) for s in steps)


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> ToxicityModel:
    """Learn from a bounded sample of documents whose label ``toxic`` is 0 or 1.

    Rows are picked by a hash of ``doc_id``.  Null labels, ids and texts teach
    nothing, and repeated rows count once.  Without texts of both classes, every text
    gets the share of toxic labels seen (0 without any, as with empty tables).
    """
    marked = labels.where("toxic in (0, 1) and doc_id is not null")
    if usable is not None:
        marked = marked.where(usable)
    marked = marked.select("doc_id", "toxic", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)).alias("pick"))
    share = marked.groupBy("toxic").agg((SAMPLE_ROWS * float(1 << 30) / F.count("*")).alias("most"))
    picked = marked.join(share, "toxic").where("pick <= most").select("doc_id", "toxic", "pick").distinct()
    rows = (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(picked), "doc_id")
            .groupBy("text", "toxic").agg(F.min("pick").alias("pick")).collect())
    rows = sorted(rows, key=lambda row: (row.pick, row.toxic, row.text))
    return learn_toxicity([row.text for row in rows], np.array([row.toxic for row in rows]))


def toxic_wording(toxic: Sequence[np.ndarray], ordinary: Sequence[np.ndarray]) -> np.ndarray:
    """The codes that tell toxic texts from ordinary ones."""
    counts = [np.unique(np.concatenate([np.unique(codes) for codes in texts]), return_counts=True) for texts in (toxic, ordinary)]
    (stems, bad), (others, n) = counts
    good = np.append(n, 0)[np.where(np.isin(stems, others), np.searchsorted(others, stems), len(n))]
    share = len(toxic) / (len(toxic) + len(ordinary))
    odds = bad * np.log(bad / (bad + good) / share) + good * np.log(np.maximum(good, 1) / (bad + good) / (1 - share))
    return stems[(bad * len(ordinary) >= DISTINCT_RATIO * good * len(toxic)) & (odds >= LEAST_ODDS)]


def _dictionaries(coded: Sequence[np.ndarray], marks: np.ndarray) -> tuple[bytes, bytes]:
    ordinary, toxic = ([codes for codes, mark in zip(coded, marks) if mark == k] for k in (0, 1))
    plain = _dictionary([*map(_written, ordinary)], DICTIONARY_BYTES)
    return plain, _written(toxic_wording(toxic, ordinary)) + plain


def learn_toxicity(texts: Sequence[str], marks: np.ndarray) -> ToxicityModel:
    """Learn from texts marked 0 or 1.

    The dictionaries are made from all of them.  For the calibration each half is judged by
    dictionaries of the other half.
    """
    if min(len(set(marks[::2])), len(set(marks[1::2]))) < 2:
        return ToxicityModel(b"", b"", (0.0,), (float(marks.mean()) if len(marks) else 0.0,))
    coded, gains = list(_coded(pa.array(texts, pa.string()))), np.zeros(len(marks))
    for half in (0, 1):
        pair = [_compressor(d) for d in _dictionaries(coded[1 - half::2], marks[1 - half::2])]
        gains[half::2] = [_gain(codes, *pair) for codes in coded[half::2]]
    return ToxicityModel(*_dictionaries(coded, marks), *_rising(gains, marks))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1, the share of toxic texts among those alike) from whole texts.

    A null text is scored as an empty one.  A column of this name is replaced;
    all others are kept.
    """
    docs = docs.drop("toxicity")
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _compressor(model.ordinary or b"-" * 8), _compressor(model.toxic or b"-" * 8)
        for batch in batches:
            gains = [_gain(codes, *pair) for codes in _coded(batch.column("text"))]
            step = np.maximum(np.searchsorted(model.gains, gains, "right") - 1, 0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.asarray(model.shares)[step])], [*names, "toxicity"])

    return docs.mapInArrow(run, schema_with(docs, toxicity="double"))

"""Language-model scores from a weighted backoff automaton.

Counts over the whole training text are smoothed by absolute discounting and become
the arcs of an automaton.  A state stands for the last word read.  If it has not seen
the next word, its failure arc leads to the top state, at a price, which knows every
word by its own frequency.  A text is scored in one pass from left to right, starting
and ending in the state of the text's end.

Frequent words and pairs are known in every task.  What all others add to a text's
score is kept in a table, by hash, and joined to the texts, some texts at a time, so that
shuffle files of all texts never lie on disk together.

For comparison, texts are also scored by add-0.5 word frequencies alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.text_arrays import Texts, Words, mix, split_words, text_runs
from tillcast.session import materialize, new_work_dir

#: Words, and pairs of words, that make up this share of the training text are known in
#: every task: a million of each at most.  All others are joined.
FREQUENT_SHARE = 2.0 ** -20
#: A pair of words is an arc if the training text has it so many times.
LEAST_PAIRS = 2
DISCOUNT = 0.75
#: Texts are scored in so many portions, one after the other.
PORTIONS = 3
#: A task counts about so many tokens at a time, which takes some 120 MB of memory.
COUNTED_TOKENS = 1 << 20
#: How tables are written here: their shuffle files go as soon as they are done, and joins sort no rows where every
#: partition of the joined table is small enough to be held.
WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
}
#: Number of the text's end among the frequent words; 0 stands for any other word.
_END, _ID_BITS = 1, 21


@dataclass(frozen=True)
class BackoffAutomaton:
    """States are numbers of frequent words; arrays by number hold what each state needs."""

    hashes: np.ndarray   # of frequent words, sorted
    numbers: np.ndarray  # of those words
    counts: np.ndarray   # of each numbered word
    top: np.ndarray      # its log10 probability in the top state; first, that of an unknown word
    failure: np.ndarray  # log10 price of each state's failure arc
    arcs: np.ndarray     # state and next word, as one sorted key
    logs: np.ndarray     # log10 probability on each arc

    def read(self, words: Words) -> np.ndarray:
        """The tokens of a run of texts: word numbers, with an end after each text."""
        tokens = np.full(len(words.hashes) + len(words.first) - 1, _END)
        tokens[np.arange(len(words.hashes)) + words.rows()] = number_words(self.hashes, self.numbers, words.hashes)
        return tokens

    def walk(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log10 probability of each token, other words taken as unknown, and whether it had an arc here."""
        state = np.append(_END, tokens[:-1])
        arc = (state << _ID_BITS) | tokens
        at = np.minimum(np.searchsorted(self.arcs, arc), len(self.arcs) - 1)
        found = self.arcs[at] == arc
        return np.where(found, self.logs[at], self.failure[state] + self.top[tokens]), found


def number_words(hashes: np.ndarray, numbers: np.ndarray, words: np.ndarray) -> np.ndarray:
    if not len(hashes):
        return np.zeros(len(words), np.int64)
    at = np.minimum(np.searchsorted(hashes, words), len(hashes) - 1)
    return np.where(hashes[at] == words, numbers[at], 0)


def _write(table: DataFrame, path: str) -> None:
    conf = table.sparkSession.conf
    before = {name: conf.get(name, None) for name in WRITE_SETTINGS}
    for name, value in WRITE_SETTINGS.items():
        conf.set(name, value)
    try:
        table.write.parquet(path)
    finally:
        for name, value in before.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)


def _stored(table: DataFrame, purpose: str) -> DataFrame:
    """The table, written to the shared folder and read again."""
    path = new_work_dir(table.sparkSession, purpose)
    _write(table, path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _joined(parts: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Arrays of tokens, end to end, as fewer ones of about ``COUNTED_TOKENS`` each."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += part.shape[-1]
        if size >= COUNTED_TOKENS:
            whole, held, size = np.concatenate(held, axis=-1), [], 0
            yield whole
    if held:
        yield np.concatenate(held, axis=-1)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for hashes in _joined(split_words(texts).hashes for batch in batches for texts in text_runs(batch.column("text"))):
        keys, counts = np.unique(hashes.view(np.int64), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts.astype(np.int64))], ["key", "n"])


def _named(tokens: np.ndarray, words: Words) -> np.ndarray:
    """Tokens by number if frequent, by hash if not."""
    named = tokens.copy()
    place = np.arange(len(words.hashes)) + words.rows()
    named[place] = np.where(tokens[place] > 0, tokens[place], words.hashes.view(np.int64))
    return named


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + second.view(np.uint64))


def _is_frequent(word: str) -> Column:
    return F.col(word).between(0, (1 << _ID_BITS) - 1)


def _count_pairs(automaton: BackoffAutomaton):
    """Pairs of neighbouring tokens, and how often they occur."""
    def pairs(texts: Texts) -> np.ndarray:
        words = split_words(texts)
        second = _named(automaton.read(words), words)
        return np.stack((np.append(_END, second[:-1]), second))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first, second in _joined(pairs(texts) for batch in batches for texts in text_runs(batch.column("text"))):
            _, at, counts = np.unique(_pair_keys(first, second), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(first[at]), pa.array(second[at]), pa.array(counts.astype(np.int64))], ["first", "second", "n"])
    return run


def count_pairs(train: DataFrame, automaton: BackoffAutomaton) -> DataFrame:
    """All pairs that are arcs, as a stored table: ``first``, ``second`` and ``n``."""
    pairs = (train.mapInArrow(_count_pairs(automaton), "first long, second long, n long")
             .groupBy("first", "second").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_PAIRS))
    return _stored(pairs, "word-pairs")


def _discounted(pairs: DataFrame) -> DataFrame:
    """How much of each word's count its own arcs take."""
    return pairs.groupBy("first").agg(F.sum(F.col("n") - DISCOUNT).alias("taken"))


def train_automaton(train: DataFrame, words: DataFrame, ends: int, tokens: int,
                    vocabulary: int) -> tuple[BackoffAutomaton, DataFrame]:
    """Build the automaton of frequent words and arcs from training texts and their word counts (``key``, ``n``).

    Also returns the table of all arcs.
    """
    frequent = words.where(F.col("n") >= FREQUENT_SHARE * tokens).toPandas()
    order = np.argsort(frequent["key"].to_numpy(np.int64).view(np.uint64))
    hashes = frequent["key"].to_numpy(np.int64).view(np.uint64)[order]
    counts = np.concatenate(([0.0, ends], frequent["n"].to_numpy(float)[order]))
    spare = DISCOUNT * vocabulary / tokens / (vocabulary + 1)
    top = np.log10(np.maximum(counts - DISCOUNT, 0) / tokens + spare)
    no_arcs = np.full(1, -1), np.zeros(1)
    automaton = BackoffAutomaton(hashes, np.arange(2, len(hashes) + 2), counts, top, np.zeros(len(counts)), *no_arcs)
    pairs = count_pairs(train, automaton)
    taken = _discounted(pairs).where(_is_frequent("first")).toPandas()
    left, state = np.ones(len(counts)), taken["first"].to_numpy(np.int64)
    left[state] -= taken["taken"].to_numpy(float) / counts[state]
    # The words of a frequent pair are at least as frequent, so both have numbers.
    often = pairs.where(F.col("n") >= FREQUENT_SHARE * tokens).toPandas().sort_values(["first", "second"])
    if len(often):
        state, word = often["first"].to_numpy(np.int64), often["second"].to_numpy(np.int64)
        prob = (often["n"].to_numpy(float) - DISCOUNT) / counts[state] + left[state] * 10 ** top[word]
        no_arcs = (state << _ID_BITS) | word, np.log10(prob)
    return BackoffAutomaton(hashes, automaton.numbers, counts, top, np.log10(left), *no_arcs), pairs


def _arc_gains(automaton: BackoffAutomaton):
    """What each arc adds to the log10 probability of failing to the top; ``open`` and ``top`` are of words without number."""
    open_counts, top_probs = automaton.counts * 10 ** automaton.failure, 10 ** automaton.top

    def of(numbers: np.ndarray, known: np.ndarray, joined: pa.Array) -> np.ndarray:
        here = (numbers >= 0) & (numbers < 1 << _ID_BITS)
        return np.where(here, known[np.where(here, numbers, 0)], joined.fill_null(1.0).to_numpy(zero_copy_only=False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second, n = (batch.column(k).to_numpy() for k in ("first", "second", "n"))
            back = of(first, open_counts, batch.column("open")) * of(second, top_probs, batch.column("top"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(_pair_keys(first, second).view(np.int64)), pa.array(np.log10(1 + (n - DISCOUNT) / back))],
                ["key", "model"])
    return run


def rare_gains(automaton: BackoffAutomaton, words: DataFrame, pairs: DataFrame, tokens: int, spare: float) -> DataFrame:
    """What words and arcs outside the automaton add to the scores of a text that has them.

    Returns ``key``, ``known`` (1 for a word), ``base`` and ``model``, against the scores of an unknown word.
    """
    n, rare = F.col("n"), F.col("n") < FREQUENT_SHARE * tokens
    taken = _discounted(pairs).where(~_is_frequent("first")).withColumnRenamed("first", "key")
    facts = materialize(words.where(rare).join(taken, "key", "left").select(
        "key", "n", (n - F.coalesce("taken", F.lit(0.0))).alias("open"),
        (F.greatest(n - DISCOUNT, F.lit(0.0)) / tokens + spare).alias("top")))
    single = facts.select("key", F.lit(1).alias("known"), F.log10(2 * n + 1).alias("base"),
                          (F.log10(F.col("top") / spare) + F.log10(F.col("open") / n)).alias("model"))

    arcs, none = pairs.where(rare), F.lit(None).cast("double")
    numbered = _is_frequent("first") & _is_frequent("second")

    def other(word: str) -> Column:
        # Frequent words need no row of the join; a hash of the pair keeps them from meeting in one task.
        return F.when(_is_frequent(word), F.xxhash64("first", "second")).otherwise(F.col(word))

    mixed = (arcs.where(~numbered)
             .join(facts.select(F.col("key").alias("k1"), "open"), other("first") == F.col("k1"), "left")
             .join(facts.select(F.col("key").alias("k2"), "top"), other("second") == F.col("k2"), "left"))
    columns = ["first", "second", "n", "open", "top"]
    whole = arcs.where(numbered).withColumns({"open": none, "top": none}).select(columns).unionByName(mixed.select(columns))
    return single.unionByName(whole.mapInArrow(_arc_gains(automaton), "key long, model double").select(
        "key", F.lit(0).alias("known"), F.lit(0.0).alias("base"), "model"))


def _score(automaton: BackoffAutomaton):
    """Scores of each text by the automaton, and the keys of words and pairs that it does not have."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_runs(batch.column("text")):
                words = split_words(texts)
                tokens = automaton.read(words)
                sizes = np.diff(words.first) + 1
                rows = np.repeat(np.arange(len(texts)), sizes)
                base = np.bincount(rows, np.log10(automaton.counts[tokens] + 0.5), len(texts))
                logs, found = automaton.walk(tokens)
                named = _named(tokens, words)
                pairs = _pair_keys(np.append(_END, named[:-1]), named).view(np.int64)
                # Two places for each token: its word, if that has no number, and its pair.
                wanted = np.column_stack((tokens == 0, ~found)).ravel()
                other = np.column_stack((named, pairs)).ravel()[wanted]
                ends = np.append(0, np.cumsum(np.bincount(np.repeat(rows, 2)[wanted], minlength=len(texts))))
                yield pa.RecordBatch.from_arrays([
                    *batch.drop_columns(["text"]).slice(texts.first_row, len(texts)).columns,
                    pa.array(sizes, pa.int64()), pa.array(np.bincount(rows[tokens > 0], minlength=len(texts)), pa.int64()),
                    pa.array(base), pa.array(np.bincount(rows, logs, len(texts))),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(other)),
                ], ["doc_id", "held_out", "n_tokens", "n_known", "base", "model", "other"])
    return run


def _whole_scores(docs: DataFrame, automaton: BackoffAutomaton, gains: DataFrame) -> DataFrame:
    """Scores of texts by the automaton and the table of what it does not hold."""
    scored = docs.mapInArrow(
        _score(automaton), "doc_id long, held_out boolean, n_tokens long, n_known long, base double, model double, "
        "other array<long>").withColumn("row", F.monotonically_increasing_id())
    # Each text goes through the join once by its row number, which carries its own scores, and once per key.
    own = F.struct("doc_id", "held_out", "n_tokens", "n_known", F.col("base").alias("own_base"), F.col("model").alias("own_model"))
    keys = (scored.select("*", F.explode(F.concat(F.array("row"), "other")).alias("key"))
            .select("row", "key", F.when(F.col("key") == F.col("row"), own).alias("own")))
    found = keys.join(gains, "key", "left").where("own is not null or model is not null")

    def total(own: str, gain: str) -> Column:
        return F.sum(F.coalesce(own, F.lit(0)) + F.coalesce(gain, F.lit(0)))

    return found.select("row", "own.*", "known", "base", "model").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.max("n_tokens").alias("n_tokens"),
        total("n_known", "known").alias("n_known"), total("own_base", "base").alias("base"),
        total("own_model", "model").alias("model"))


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score all documents with a model of those that are not held out.

    Returns per row: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (word
    frequencies with 0.5 added to each count and to one unknown word) and ``score``
    (the automaton's log10 probability, where likewise all unknown words are one).
    A null text counts as empty, and a null ``held_out`` as false.  Repeated rows are
    scored each; other columns are ignored.  Without training documents, scores are
    null.
    """
    docs = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    train = docs.where("not held_out").select("text")
    words = materialize(train.mapInArrow(_count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")))
    ends = train.count()
    if not ends:
        empty = F.lit(None).cast("double")
        n_tokens = F.coalesce(F.regexp_count("text", F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long") + 1
        zero = F.lit(0).cast("long")
        return docs.select("doc_id", "held_out", n_tokens.alias("n_tokens"), zero.alias("n_known"),
                           zero.alias("train_tokens"), empty.alias("base_score"), empty.alias("score"))
    seen, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, vocabulary = seen + ends, kinds + 1
    automaton, pairs = train_automaton(train, words, ends, tokens, vocabulary)
    gains = _stored(rare_gains(automaton, words, pairs, tokens, DISCOUNT * vocabulary / tokens / (vocabulary + 1)), "gains")
    path = new_work_dir(docs.sparkSession, "text-scores")
    for k in range(PORTIONS):
        whole = _whole_scores(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(PORTIONS)) == k), automaton, gains)
        _write(whole, f"{path}/portion={k}")
    whole = docs.sparkSession.read.schema(whole.schema).parquet(*(f"{path}/portion={k}" for k in range(PORTIONS)))
    return whole.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(np.log10(tokens + 0.5 * (vocabulary + 1)))).alias("base_score"),
        F.col("model").alias("score"))

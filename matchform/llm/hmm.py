"""A hidden Markov language model: latent states emit symbols, symbols stand for words.

The most frequent words are symbols of their own. All other words are grouped by length, and a word's share of
its group follows from its count. So the state model has a fixed size, while word counts grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.tokens import Words, document_sums, slices, split_words

STATES, PASSES = 8, 6
OWN = 1000  # words with a symbol of their own
HELD = 50_000  # most frequent words whose counts every task holds; the others are joined
LONGEST = 24  # bytes; longer words share a group
END = OWN + LONGEST  # the symbol of a text's end
SYMBOLS = END + 1
SEGMENT, TOGETHER = 128, 2048  # symbols of a training segment, segments trained at once


@dataclass(frozen=True)
class Vocabulary:
    """Counts over the training texts. ``words`` are the held words' hashes in order; ``symbol`` and ``count``
    belong to them. ``tokens`` and ``types`` include the end; ``group`` is count + types + 1 of each group."""

    words: np.ndarray
    symbol: np.ndarray
    count: np.ndarray
    tokens: int
    types: int
    ends: int
    group: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each word is held, and where."""
        at = np.minimum(np.searchsorted(self.words, hashes), max(len(self.words) - 1, 0))
        return (self.words[at] == hashes if len(self.words) else np.zeros(len(hashes), bool)), at


@dataclass(frozen=True)
class Model:
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # states x symbols


def _group(length: np.ndarray) -> np.ndarray:
    return np.minimum(length, LONGEST) - 1


def _each_row(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Words, pa.Array]]:
    """Ids, words and learn flags of runs of documents from batches of (doc_id, text, learn)."""
    for batch in batches:
        at = 0
        for data, bounds in slices(batch.column(1)):
            n = len(bounds) - 1
            yield batch.column(0).slice(at, n), split_words(data, bounds), batch.column(2).slice(at, n)
            at += n


def count_words(texts: DataFrame) -> DataFrame:
    """Count all words of a table (doc_id, text, learn): hash, grp (group by length) and n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(w.hashes, w.length) for _, w, _ in _each_row(iter([batch]))]
            hashes, at, n = np.unique(np.concatenate([h for h, _ in found] or [np.zeros(0, np.uint64)]),
                                      return_index=True, return_counts=True)
            length = np.concatenate([x for _, x in found] or [np.zeros(0, np.int64)])
            yield pa.record_batch([hashes.view(np.int64), _group(length[at]).astype(np.int32), n.astype(np.int64)],
                                  ["hash", "grp", "n"])

    return texts.mapInArrow(count, "hash long, grp int, n long").groupBy("hash").agg(
        F.min("grp").alias("grp"), F.sum("n").alias("n"))


def build_vocabulary(counts: DataFrame, ends: int) -> Vocabulary:
    """The bounded part of the counts that every task holds, and the totals."""
    held = counts.orderBy(F.desc("n"), "hash").limit(HELD).toArrow()
    hashes, n = np.array(held["hash"]).view(np.uint64), np.array(held["n"])
    symbol = np.where(np.arange(len(n)) < OWN, np.arange(len(n)), OWN + np.array(held["grp"]))
    group = np.ones(LONGEST)
    tokens = types = 0
    for r in counts.groupBy("grp").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("types")).collect():
        group[r["grp"]] += r["n"] + r["types"]
        tokens, types = tokens + r["n"], types + r["types"]
    own = np.array(held["grp"])[:OWN]
    group -= np.bincount(own, n[:OWN] + 1, LONGEST)  # words with their own symbol are in no group
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], symbol[order], n[order], tokens + ends, types + (ends > 0), ends, group)


def encode(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per document: learn, symbols (the end included), n_tokens, and over the words that tasks hold: n_held, the sum
    of log10(count + 1) of all words (held) and of those without an own symbol (grouped), less their groups'."""
    schema = "doc_id long, learn boolean, symbols array<short>, n_tokens long, n_held long, held double, grouped double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, words, learn in _each_row(batches):
            known, at = vocabulary.find(words.hashes)
            group = _group(words.length)
            symbol, log_count = OWN + group, np.zeros(len(group))
            symbol[known], log_count[known] = vocabulary.symbol[at[known]], np.log10(vocabulary.count[at[known]] + 1)
            grouped = np.where(symbol >= OWN, log_count - np.log10(vocabulary.group[group]), 0.0)
            n = words.counts()
            symbols = np.insert(symbol, words.first[1:], END).astype(np.int16)
            yield pa.record_batch([
                ids, learn, pa.ListArray.from_arrays((words.first + np.arange(len(n) + 1)).astype(np.int32), symbols), n + 1,
                document_sums(known, words.first).astype(np.int64), document_sums(log_count, words.first),
                document_sums(grouped, words.first)], ["doc_id", "learn", "symbols", "n_tokens", "n_held", "held", "grouped"])

    return texts.mapInArrow(run, schema)


def rare_words(texts: DataFrame, vocabulary: Vocabulary, counts: DataFrame) -> DataFrame:
    """Per document, over the words that tasks don't hold: n_rare known ones and their sum of log10(count + 1)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, words, _ in _each_row(batches):
            rare = np.flatnonzero(~vocabulary.find(words.hashes)[0])
            doc = np.searchsorted(words.first, rare, "right") - 1
            yield pa.record_batch([ids.take(pa.array(doc)), words.hashes[rare].view(np.int64)], ["doc_id", "hash"])

    return (texts.mapInArrow(run, "doc_id long, hash long").join(counts.select("hash", "n"), "hash").groupBy("doc_id")
            .agg(F.count(F.lit(1)).alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare")))


def expected_counts(symbols: np.ndarray, length: np.ndarray, model: Model) -> np.ndarray:
    """Baum-Welch counts of segments (rows of ``symbols``): starts, moves and emissions in one row."""
    rows, steps = symbols.shape
    emits = model.emits.T
    forward = np.empty((steps, rows, len(model.start)))
    live = np.arange(steps)[:, None] < length
    state = np.broadcast_to(model.start, (rows, len(model.start)))
    for t in range(steps):
        state = (state @ model.moves if t else state) * emits[symbols[:, t]]
        state = state / state.sum(1, keepdims=True)
        forward[t] = state
    moves, after = np.zeros_like(model.moves), np.ones_like(state)
    for t in range(steps - 1, -1, -1):
        if t + 1 < steps:
            ahead = after * emits[symbols[:, t + 1]]
            back = ahead @ model.moves.T
            total = (forward[t] * back).sum(1, keepdims=True)
            on = live[t + 1][:, None]
            moves += (forward[t] * on / total).T @ ahead
            after = np.where(on, back / back.sum(1, keepdims=True), 1.0)
        both = forward[t] * after
        forward[t] = both / both.sum(1, keepdims=True) * live[t][:, None]
    shown = symbols.T.ravel()
    emissions = [np.bincount(shown, forward[:, :, k].ravel(), SYMBOLS) for k in range(len(model.start))]
    return np.concatenate([forward[0].sum(0), (moves * model.moves).ravel(), np.ravel(emissions)])


def _segments(symbols: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut texts into segments of at most ``SEGMENT`` symbols, some at a time, filled up with zeros."""
    bounds = np.array(symbols.offsets)
    flat = np.append(np.array(symbols.values).astype(np.int64), np.zeros(SEGMENT, np.int64))
    start = np.concatenate([np.arange(a, b, SEGMENT) for a, b in zip(bounds[:-1], bounds[1:])] or [bounds[:0]])
    end = np.minimum(start + SEGMENT, bounds[np.searchsorted(bounds, start, "right")]) if len(start) else start
    for i in range(0, len(start), TOGETHER):
        a, n = start[i:i + TOGETHER], (end - start)[i:i + TOGETHER]
        yield flat[a[:, None] + np.arange(n.max())], n


def train(encoded: DataFrame, states: int = STATES, passes: int = PASSES) -> Model:
    """Baum-Welch over all texts: each task adds up the expected counts of its segments, Spark adds up the tasks'."""
    # Each state starts out as one text, which sets the states apart from the beginning.
    first = encoded.where("n_tokens > 100").orderBy(F.xxhash64("doc_id"), "doc_id").select(
        F.slice("symbols", 1, 5000).alias("s")).limit(states).collect()
    emits = np.full((states, SYMBOLS), 0.1)
    for k in range(states):
        emits[k] += np.bincount(first[k]["s"], minlength=SYMBOLS) if k < len(first) else np.random.default_rng(k).random(SYMBOLS)
    model = Model(np.full(states, 1 / states), 0.9 * np.eye(states) + 0.1 / states, emits / emits.sum(1, keepdims=True))
    size = states + states * states + states * SYMBOLS
    for _ in range(passes):
        now = model

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size)
            for batch in batches:
                for symbols, length in _segments(batch.column(0)):
                    total += expected_counts(symbols, length, now)
            yield pa.record_batch([np.arange(size, dtype=np.int32), total], ["i", "v"])

        sums = np.zeros(size)
        for r in encoded.select("symbols").mapInArrow(count, "i int, v double").groupBy("i").agg(F.sum("v").alias("v")).collect():
            sums[r["i"]] = r["v"]
        start, moves, emits = np.split(sums, [states, states + states * states])
        smooth = lambda x, least: (x + least) / (x + least).sum(-1, keepdims=True)
        model = replace(model, start=smooth(start, 0.1), moves=smooth(moves.reshape(states, states), 0.1),
                        emits=smooth(emits.reshape(states, SYMBOLS), 0.1))
    return model


def log_likelihoods(symbols: pa.Array, model: Model) -> np.ndarray:
    """log10 probability of each whole symbol sequence by the forward recursion, scaled at every step."""
    bounds = np.array(symbols.offsets).astype(np.int64)
    flat, length = np.array(symbols.values).astype(np.int64), np.diff(bounds)
    order = np.argsort(-length, kind="stable")
    start, length = bounds[:-1][order], length[order]
    total, emits = np.zeros(len(order)), model.emits.T
    state = np.broadcast_to(model.start, (len(order), len(model.start)))
    active = np.searchsorted(-length, -np.arange(length.max(initial=0)), "left")  # texts longer than t come first
    for t, n in enumerate(active.tolist()):
        state = (state[:n] @ model.moves if t else state[:n]) * emits[flat[start[:n] + t]]
        scale = state.sum(1)
        total[:n] += np.log10(scale)
        state = state / scale[:, None]
    out = np.empty(len(order))
    out[order] = total
    return out


def score_texts(docs: DataFrame, learn_from: Column, doc_id: str = "doc_id", text: str = "text", states: int = STATES,
                passes: int = PASSES) -> DataFrame:
    """Per document: doc_id, n_tokens, n_known, train_tokens, base_score and score (log10 probabilities).

    The model learns from the rows where ``learn_from`` holds. ``score`` is the exact probability of the whole
    text: the symbols' forward likelihood, times each grouped word's share of its group. ``base_score`` is that
    of single words with add-one counts. Null texts count as empty and consist of the end alone. Ids must be
    unique long values; other columns are ignored. Without training rows all words are unknown.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                        F.coalesce(learn_from, F.lit(False)).alias("learn"))
    training = texts.where("learn")
    counts = count_words(training).checkpoint()
    vocabulary = build_vocabulary(counts, training.count())
    encoded = encode(texts, vocabulary).checkpoint()
    model = train(encoded.where("learn"), states, passes)

    @F.arrow_udf("double")
    def likelihood(symbols: pa.Array) -> pa.Array:
        return pa.array(log_likelihoods(symbols, model))

    v = vocabulary
    known = F.col("n_held") + F.coalesce("n_rare", F.lit(0)) + int(v.ends > 0)
    rare = F.coalesce("rare", F.lit(0.0))
    base = F.col("held") + rare + float(np.log10(v.ends + 1)) - F.col("n_tokens") * float(np.log10(v.tokens + v.types + 1))
    scored = encoded.select("doc_id", "n_tokens", "n_held", "held", "grouped", likelihood("symbols").alias("likelihood"))
    return scored.join(rare_words(texts, vocabulary, counts), "doc_id", "left").select(
        "doc_id", "n_tokens", known.cast("long").alias("n_known"), F.lit(v.tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"), (F.col("likelihood") + F.col("grouped") + rare).alias("score"))

"""Passages that repeat across documents, found through compact windows of min-hashes."""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.decontaminate import weighted_similarity
from matchform.llm.tokens import Words, mix, shingles, slices, split_words

WIDTH, SIMILARITY = 5, 0.8
LEAST_WORDS = 50
HASHES, AGREE = 4, 2  # min-hash functions, and how many hits propose a pair of documents
PART = 1000  # documents with one signature that a task compares with the others at once
# Shared shingles that make up for one that is not, at least: the other side may have no shingle of its own.
MISSING = SIMILARITY / (1 - SIMILARITY)


def compact_windows(values: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """All (position, first, last) such that every run of ``least`` or more values that lies within first..last
    and holds the position has its minimum there; of equal values the leftmost counts.

    Each is a node of the values' Cartesian tree. Only the minima of runs of exactly ``least`` values have a
    wide enough window, and so do their ancestors, so the tree is built from those alone.
    """
    if len(values) < least:
        return []
    lowest = _extremes(values, least, np.minimum)
    # A value is the minimum of some run if it equals the largest of the minima of all runs that hold it.
    edge = np.zeros(least - 1, values.dtype)
    minima = np.flatnonzero(values == _extremes(np.concatenate([edge, lowest, edge]), least, np.maximum))
    out, open_, at, v = [], [], minima.tolist(), values[minima].tolist()
    for n, value in enumerate(v):
        while open_ and v[open_[-1]] > value:
            top = open_.pop()
            out.append((at[top], at[open_[-1]] + 1 if open_ else 0, at[n] - 1))
        open_.append(n)
    while open_:
        top = open_.pop()
        out.append((at[top], at[open_[-1]] + 1 if open_ else 0, len(values) - 1))
    return [(c, first, last) for c, first, last in out if last - first + 1 >= least]


def _extremes(values: np.ndarray, width: int, of: np.ufunc) -> np.ndarray:
    """The least or largest value of every run of ``width`` values, by doubling runs."""
    run = 1
    while 2 * run <= width:
        values, run = of(values[:-run], values[run:]), 2 * run
    return of(values[:len(values) - width + run], values[width - run:]) if width > run else values


def signed_windows(texts: DataFrame) -> DataFrame:
    """Compact windows of a table (doc_id, text): key (hash function and minimum), doc_id, and span, the first byte and
    end of all the document's windows with that key, packed into one number."""
    least = LEAST_WORDS - WIDTH + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for data, bounds in slices(batch.column(1)):
                words = split_words(data, bounds)
                hashes, first = shingles(words, WIDTH)
                docs, keys, spans = [], [], []
                for k in range(HASHES):
                    values = mix(hashes + np.uint64((k + 1) * 0x9E3779B97F4A7C15 % 2**64))
                    for doc in np.flatnonzero(np.diff(first) >= least).tolist():
                        windows = np.array(compact_windows(values[first[doc]:first[doc + 1]], least))
                        word = windows[:, 1:] + words.first[doc] + [0, WIDTH - 1]
                        begin = words.start[word[:, 0]] - bounds[doc]
                        end = words.start[word[:, 1]] + words.length[word[:, 1]] - bounds[doc]
                        key = values[first[doc] + windows[:, 0]]
                        order = np.argsort(key, kind="stable")
                        same = np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]))
                        keys.append(key[order[same]])
                        docs.append(np.full(len(same), at + doc))
                        spans.append(np.minimum.reduceat(begin[order], same) << 32 | np.maximum.reduceat(end[order], same))
                at += len(bounds) - 1
                if keys:
                    yield pa.record_batch([pa.array(np.concatenate(keys).view(np.int64)),
                                           batch.column(0).take(pa.array(np.concatenate(docs))),
                                           pa.array(np.concatenate(spans))], ["key", "doc_id", "span"])

    return texts.mapInArrow(run, "key long, doc_id long, span long")


def dense_runs(shared: np.ndarray, least: int, missing: float = MISSING) -> list[tuple[int, int]]:
    """The longest run [from, to) in which enough flags are set for the similarity, then the longest ones beside
    it, down to ``least`` flags. A set flag weighs 1, and one that is not set takes back ``missing``."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], shared.astype(np.int8), [0]]))).reshape(-1, 2)
    weight = np.concatenate([[0.0], np.cumsum(np.where(shared, 1.0, -missing))])
    out, waiting = [], [(0, len(edges))]
    while waiting:
        low, high = waiting.pop()
        if low >= high:
            continue
        start, end = edges[low:high].T
        # For each start the last end with at least its weight.
        later = np.maximum.accumulate(weight[end][::-1])[::-1]
        last = np.searchsorted(-later, -weight[start] + 1e-9, "right") - 1
        size = end[last] - start
        i = int(size.argmax())
        if size[i] >= least:
            out.append((int(start[i]), int(end[last[i]])))
            waiting += [(low, low + i), (low + int(last[i]) + 1, high)]
    return sorted(out)


def _nth_of_equal(values: np.ndarray) -> np.ndarray:
    """How many equal values come before each one."""
    order = np.argsort(values, kind="stable")
    new = np.concatenate([[True], np.diff(values[order]) != 0])
    nth = np.empty(len(values), np.int64)
    nth[order] = np.arange(len(values)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    return nth


def compare_pieces(a: Words, b: Words) -> Iterator[tuple[int, int, int, int, int, int, float]]:
    """Near-equal passages of the i-th documents of both: (i, a's first byte and end, b's, words, similarity)."""
    (x, x_first), (y, y_first) = shingles(a, WIDTH), shingles(b, WIDTH)

    def place(w: Words, doc: int, begin: int, end: int) -> tuple[int, int]:
        last = w.first[doc] + end + WIDTH - 2
        return int(w.start[w.first[doc] + begin] - w.bounds[doc]), int(w.start[last] + w.length[last] - w.bounds[doc])

    for i in range(len(a.bounds) - 1):
        ours, theirs = x[x_first[i]:x_first[i + 1]], y[y_first[i]:y_first[i + 1]]
        for begin, end, low, high, similarity in _similar_runs(ours, theirs):
            yield i, *place(a, i, begin, end), *place(b, i, low, high), end - begin + WIDTH - 1, similarity


def _similar_runs(ours: np.ndarray, theirs: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
    """Runs of shingles that are similar on both sides: (from, to, their from, their to, similarity)."""
    order = np.argsort(theirs, kind="stable")
    found, after = (np.searchsorted(theirs[order], ours, side) for side in ("left", "right"))
    shared, least = after > found, LEAST_WORDS - WIDTH + 1
    waiting = [(begin, end, MISSING) for begin, end in dense_runs(shared, least)]
    while waiting:
        begin, end, missing = waiting.pop()
        # Shingles that occur once on the other side tell where the passage lies there. If there are none, as
        # in one word repeated, the n-th of equal shingles is matched to the n-th.
        inside = np.flatnonzero((after - found)[begin:end] == 1) + begin
        if len(inside):
            there = order[found[inside]]
        else:
            inside = np.flatnonzero(shared[begin:end]) + begin
            there = order[np.minimum(found[inside] + _nth_of_equal(ours[inside]), after[inside] - 1)]
        shift = there - inside
        close = np.abs(shift - np.sort(shift)[len(shift) // 2]) <= (end - begin) * (1 - SIMILARITY)
        inside, there = inside[close], there[close]
        low = max(int(there[0] - inside[0]) + begin, 0)
        high = min(int(there[-1] - inside[-1]) + end, len(theirs))
        similarity = weighted_similarity(ours[begin:end], theirs[low:high])
        if similarity >= SIMILARITY:
            yield begin, end, low, high, similarity
        elif missing < end - begin:
            # The other side has more between the shared parts, or repeats a shingle less often: look for shorter,
            # denser runs, in which a shingle counts no more often than the other side has it.
            counted = _nth_of_equal(ours[begin:end]) < (after - found)[begin:end]
            waiting += [(begin + f, begin + t, 2 * missing) for f, t in dense_runs(counted, least, 2 * missing)]


def _first_byte(span: Column | str) -> Column:
    return F.shiftright(span, 32).cast("int")


def _end(span: Column | str) -> Column:
    span = F.col(span) if isinstance(span, str) else span
    return span.bitwiseAND(F.lit((1 << 31) - 1)).cast("int")


def earlier_partners(windows: DataFrame) -> DataFrame:
    """For each signature of a document every earlier document that has it: doc_id, begin, end, and partner (id, begin
    and end).

    Documents with one signature are compared part by part, so no task pairs all documents of a frequent one.
    """
    shared = windows.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / PART).alias("parts"), F.min("doc_id").alias("least"),
                                        F.max("doc_id").alias("most")).where("least < most")
    held = windows.join(shared.select(F.col("key").alias("k"), "parts").checkpoint(), F.col("key") == F.col("k")).drop("k").checkpoint()
    later = held.withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
    earlier = held.select(F.col("key").alias("k"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("p"), F.struct(
        F.col("doc_id").alias("id"), _first_byte("span").alias("begin"), _end("span").alias("end")).alias("partner"))
    return later.join(earlier, (F.col("key") == F.col("k")) & (F.col("part") == F.col("p")) & (F.col("partner.id") < F.col("doc_id"))).select(
        "doc_id", _first_byte("span").alias("begin"), _end("span").alias("end"), "partner")


def equal_texts(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text) whose text an earlier one has too, but for the case of A-Z: a row as in
    :func:`find_repeated_passages`, from the first word to the last of both, with the first document that has it."""
    space = F.lit(" \t\n\x0b\f\r")
    start = F.octet_length("text") - F.octet_length(F.ltrim("text", space))
    placed = docs.where(F.col("text").isNotNull()).select(
        "doc_id", F.sha2(F.translate("text", ascii_uppercase, ascii_lowercase), 256).alias("digest"), start.cast("int").alias("start"),
        F.octet_length(F.rtrim("text", space)).alias("end"), F.regexp_count("text", F.lit(r"[^ \t\n\x0b\f\r]+")).alias("words")).checkpoint()
    first = placed.groupBy("digest").agg(F.min("doc_id").alias("earlier_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return placed.join(first, "digest").where("doc_id > earlier_id").select(
        "doc_id", "start", "end", "earlier_id", F.col("start").alias("earlier_start"), F.col("end").alias("earlier_end"), "words",
        F.lit(1.0).alias("similarity"))


def find_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages of ``LEAST_WORDS`` or more words that nearly equal one in an earlier document (a smaller id).

    One row per passage and earlier document: doc_id, start, end, earlier_id, earlier_start, earlier_end (bytes of the
    UTF-8 texts), words and similarity (``SIMILARITY`` or more, on runs of five words without regard to the case of A-Z).
    Of equal texts only the first one is compared with other texts; each of the rest has one row, which names the first
    one and spans the whole text. Different texts are compared wherever at least ``AGREE`` signatures propose it (a
    passage that is equal has ``HASHES`` of them), so a passage that n texts share makes n * (n - 1) / 2 rows.

    Null, empty and short texts have no passages. Passages that repeat only inside one document are not
    reported. Ids must be unique long values; other columns are ignored; an empty table gives an empty result.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    copies = equal_texts(docs)
    texts = docs.join(copies.select("doc_id"), "doc_id", "left_anti")
    pairs = (earlier_partners(signed_windows(texts)).groupBy("doc_id", F.col("partner.id").alias("earlier_id"))
             .agg(F.count(F.lit(1)).alias("hits"), F.min("begin").alias("a_from"), F.max("end").alias("a_to"),
                  F.min("partner.begin").alias("b_from"), F.max("partner.end").alias("b_to"))
             .where(F.col("hits") >= AGREE).drop("hits"))

    def piece(begin: str, to: str):
        return F.substring(F.col("text").cast("binary"), F.col(begin) + 1, F.col(to) - F.col(begin))

    stored = texts.withColumnRenamed("doc_id", "id")
    pieces = (pairs.join(stored, F.col("doc_id") == F.col("id")).withColumn("a", piece("a_from", "a_to")).drop("id", "text")
              .join(stored, F.col("earlier_id") == F.col("id")).withColumn("b", piece("b_from", "b_to")))

    @F.arrow_udf("array<struct<start:int,end:int,earlier_start:int,earlier_end:int,words:int,similarity:double>>")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        rows: list[list[dict]] = [[] for _ in a]
        names = ("start", "end", "earlier_start", "earlier_end", "words", "similarity")
        for n in range(len(a)):  # one pair at a time: an earlier document may be long and have many partners
            one, other = (split_words(np.frombuffer(x[n].as_py(), np.uint8), np.array([0, len(x[n].as_py())])) for x in (a, b))
            rows[n] = [dict(zip(names, found[1:])) for found in compare_pieces(one, other)]
        return pa.array(rows, pa.list_(pa.struct([(x, pa.int32()) for x in names[:-1]] + [(names[-1], pa.float64())])))

    found = pieces.select("doc_id", "earlier_id", "a_from", "b_from", F.explode(compare("a", "b")).alias("p"))
    found = found.select("doc_id", (F.col("a_from") + F.col("p.start")).alias("start"),
                        (F.col("a_from") + F.col("p.end")).alias("end"), "earlier_id",
                        (F.col("b_from") + F.col("p.earlier_start")).alias("earlier_start"),
                        (F.col("b_from") + F.col("p.earlier_end")).alias("earlier_end"), "p.words", "p.similarity")
    return found.unionByName(copies.where(F.col("words") >= LEAST_WORDS))

"""Benchmark items inside documents: fingerprints of item-sized windows propose them, shingles confirm them."""

from __future__ import annotations

from collections import Counter
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.tokens import mix, shingles, slices, split_words

WIDTH, SIMILARITY = 5, 0.8
# Bits of 256 in which the fingerprints of texts may differ. At a similarity of 0.8 the mean is 40 and the deviation 6.
RADIUS = 63
ITEMS = 20_000  # benchmark items that tasks hold at once; a larger benchmark is searched in several passes
_FILTER_BITS = 20
_BLOCKS = 16  # of 16 bits each
# Two blocks that differ in up to 3 bits meet when one is listed with 1 of its bits changed and sought with 2.
_LISTED, _SOUGHT = (np.array([sum(1 << b for b in bits) for k in range(n + 1) for bits in combinations(range(16), k)])
                    for n in (1, 2))


def _fingerprint(hashes: np.ndarray) -> np.ndarray:
    """The blocks of a fingerprint of 256 bits: each is 1 if more than half of the shingles have it."""
    wide = mix(hashes[:, None] + np.arange(4, dtype=np.uint64))
    ones = np.unpackbits(wide.view(np.uint8), axis=1).sum(0, dtype=np.int64)
    return np.packbits(2 * ones > len(hashes)).view(np.uint16)


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared over all shingles, each with the number of times that it occurs."""
    x, y = Counter(a.tolist()), Counter(b.tolist())
    return (x & y).total() / max((x | y).total(), 1)


class ItemIndex:
    """Items with shingles of one width, found by fingerprint.

    Two fingerprints that differ in at most ``RADIUS`` bits differ in at most ``RADIUS // 16`` = 3 bits of one of
    their 16 blocks. Each item is listed under its blocks and their closest neighbours; a search looks up the
    neighbours of its own blocks, which leads to all such items and to a sixth of the others.
    """

    def __init__(self, width: int, items: list[tuple[int, np.ndarray]]):
        self.width, self.ids, self.shingles = width, [i for i, _ in items], [s for _, s in items]
        self.codes = np.array([_fingerprint(s) for s in self.shingles], np.uint16)
        keys = self._keys(self.codes, _LISTED)
        order = np.argsort(keys, axis=None, kind="stable")
        self.keys, self.listed = keys.ravel()[order], (order // keys[0].size).astype(np.int32)
        # Where a shingle lies in items, and their sizes: this tells which windows of a document to look at.
        places = np.unique(np.array([(h, at, len(s)) for s in self.shingles for at, h in enumerate(s.tolist())],
                                    np.uint64).reshape(-1, 3), axis=0)
        self.known, self.offset, self.size = places[:, 0], places[:, 1].astype(np.int64), places[:, 2].astype(np.int64)
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[self.known & np.uint64((1 << _FILTER_BITS) - 1)] = True

    @staticmethod
    def _keys(codes: np.ndarray, changes: np.ndarray) -> np.ndarray:
        blocks = codes.astype(np.int32)[..., None] ^ changes.astype(np.int32)
        return blocks + (np.arange(_BLOCKS, dtype=np.int32) << 16)[:, None]

    def proposed(self, code: np.ndarray) -> np.ndarray:
        """Items that share a listed block with the neighbours of ``code``."""
        keys = self._keys(code, _SOUGHT).ravel()
        low, high = (np.searchsorted(self.keys, keys, side) for side in ("left", "right"))
        n = high - low
        return np.unique(self.listed[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - low, n)])

    def near(self, code: np.ndarray) -> np.ndarray:
        """All items whose fingerprint lies within ``RADIUS`` of ``code``."""
        found = self.proposed(code)
        return found[np.bitwise_count(self.codes[found] ^ code).sum(1, dtype=np.int64) <= RADIUS]

    def windows(self, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Item-sized windows (document, first and last shingle) worth a fingerprint: those that could line up
        with an item by a shared shingle, and hold enough known shingles to be similar to any item at all."""
        maybe = np.flatnonzero(self.seen[hashes & np.uint64((1 << _FILTER_BITS) - 1)])
        low, high = (np.searchsorted(self.known, hashes[maybe], side) for side in ("left", "right"))
        n = high - low
        at = np.repeat(maybe, n)
        entry = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - low, n)
        doc = np.searchsorted(first, at, "right") - 1
        size = self.size[entry]
        begin = np.maximum(np.minimum(at - self.offset[entry], first[doc + 1] - size), first[doc])
        end = np.minimum(begin + size, first[doc + 1])
        hits = np.zeros(len(hashes) + 1, np.int64)
        hits[maybe[n > 0] + 1] = 1
        hits = np.cumsum(hits)
        enough = hits[end] - hits[begin] >= SIMILARITY / (1 + SIMILARITY) * (size + end - begin) - 1e-9
        return np.unique(np.column_stack([doc, begin, end])[enough], axis=0)


def build_indexes(texts: list[str | None], width: int = WIDTH) -> list[ItemIndex]:
    """Indexes of items by shingle width: items of fewer words have one shingle with all of them."""
    by_width: dict[int, list[tuple[int, np.ndarray]]] = {}
    at = 0
    for data, bounds in slices(pa.array(texts, pa.string())):
        words = split_words(data, bounds)
        hashes, first = shingles(words, width)
        for i, n in enumerate(words.counts().tolist()):
            if n:
                by_width.setdefault(min(n, width), []).append((at + i, hashes[first[i]:first[i + 1]]))
        at += len(words.counts())
    return [ItemIndex(w, items) for w, items in by_width.items()]


def match_texts(texts: pa.Array, indexes: list[ItemIndex]) -> list[list[tuple[int, int, int, float]]]:
    """For each text its items as (item, first word, words, similarity): the best window of each."""
    out: list[list[tuple[int, int, int, float]]] = []
    for data, bounds in slices(texts):
        words = split_words(data, bounds)
        best: list[dict[int, tuple[float, int, int]]] = [{} for _ in words.counts()]
        for index in indexes:
            hashes, first = shingles(words, index.width)
            for doc, begin, end in index.windows(hashes, first).tolist():
                window = hashes[begin:end]
                for n in index.near(_fingerprint(window)).tolist():
                    similarity = weighted_similarity(window, index.shingles[n])
                    if similarity >= SIMILARITY and similarity > best[doc].get(index.ids[n], (0,))[0]:
                        n_words = min(end - begin + index.width - 1, int(words.counts()[doc]))
                        best[doc][index.ids[n]] = (similarity, begin - int(first[doc]), n_words)
        out += [[(i, at, n, s) for i, (s, at, n) in sorted(x.items())] for x in best]
    return out


def find_benchmark_items(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                         item_text: str = "text", out: str = "benchmark_items") -> DataFrame:
    """Add ``out``: the items that a document holds, with first word, words and similarity.

    An item is held when a window of its length has a weighted similarity of ``SIMILARITY`` or more to it, on
    runs of five words without regard to the case of A-Z. Null or empty documents hold nothing, null or empty
    items are held by nothing, and equal items are all reported. Rows are handled one by one, so ties, repeated
    rows and other columns have no effect; an existing column ``out`` is replaced.
    """
    known = items.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).where("text is not null").distinct()
    passes = -(-known.count() // ITEMS)
    kind = known.schema["id"].dataType
    schema = f"array<struct<item_id:{kind.simpleString()},first_word:int,words:int,similarity:double>>"
    docs, none = docs.drop(out), F.array().cast(schema)
    if passes < 2:
        found = F.array_sort(F.concat(none, _matcher(known.toArrow(), schema)(F.col(text)))) if passes else none
        return docs.withColumn(out, found)
    # Each pass stores its matches by the text's digest before the next index is built, so tasks hold one at a time.
    digest, stored = F.sha2(F.col(text).cast("binary"), 256), []
    for k in range(passes):
        part = known.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == k).toArrow()
        matches = docs.select(digest.alias("__digest"), F.posexplode(_matcher(part, schema)(F.col(text))).alias("__at", "__item"))
        stored.append(matches.distinct().checkpoint())
    held = reduce(DataFrame.unionAll, stored).groupBy("__digest").agg(F.array_sort(F.collect_list("__item")).alias(out))
    return (docs.withColumn("__digest", digest).join(held, "__digest", "left").drop("__digest")
            .withColumn(out, F.coalesce(out, none)))


def _matcher(items: pa.Table, schema: str):
    ids, indexes = items["id"].combine_chunks(), build_indexes(items["text"].to_pylist())

    @F.arrow_udf(schema)
    def match(texts: pa.Array) -> pa.Array:
        rows = match_texts(texts, indexes)
        flat = [x for row in rows for x in row]
        item, at, words, similarity = zip(*flat) if flat else ((),) * 4
        fields = [ids.take(pa.array(item, pa.int64())), pa.array(at, pa.int32()), pa.array(words, pa.int32()),
                  pa.array(similarity, pa.float64())]
        bounds = np.cumsum([0, *map(len, rows)]).astype(np.int32)
        return pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(
            fields, ["item_id", "first_word", "words", "similarity"]))

    return match

"""Near-duplicate documents by SimHash fingerprints, found through an index of byte positions."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.components import connected_components
from matchform.llm.tokens import LOWER

SHINGLE, DISTANCE = 4, 4
BLOCK = 1 << 16  # shingles whose bits are unpacked at once
_LOWER = LOWER.tobytes()

# Fingerprints of 8 bytes that differ in at most 4 bits share at least 4 bytes. Among any 4 of the 8 positions
# are 3 that lie in one of these groups, or 2 in one group and 1 in the next, so 20 triples find every pair.
_GROUPS = ((0, 1, 2), (3, 4, 5), (6, 7))
TRIPLES = [t for g in _GROUPS for t in combinations(g, 3)] + [
    (*two, one) for g, after in zip(_GROUPS, _GROUPS[1:] + _GROUPS[:1]) for two in combinations(g, 2) for one in after]


def fingerprint(text: str | None, width: int = SHINGLE) -> int:
    """A bit is 1 if more than half of the shingles' hashes have it. No words: 0. Fewer than ``width`` words
    form one shingle."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    end = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    start = np.append(0, end[:-1] + 1)
    n = max(len(words) - width + 1, 1)
    cuts = list(zip(start[:n].tolist(), end[-n:].tolist()))
    digest, ones = xxhash.xxh64_digest, np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        hashes = b"".join([digest(joined[a:b], 42) for a, b in cuts[at:at + BLOCK]])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes())


def fingerprints(text: Column, width: int = SHINGLE) -> Column:
    """SimHash fingerprints of whole texts as 64-bit integers."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), width) for t in texts], np.uint64).view(np.int64))

    return of(text)


def _byte(value: Column, position: int) -> Column:
    return F.shiftrightunsigned(value, 8 * position).bitwiseAND(F.lit(255))


def links_to_representatives(codes: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Some links of distinct values ``code``: at most two for every pair of byte positions, so never more than 56 each.

    Codes that agree in all but two bytes form a group, and each is linked to the smallest and the greatest code of
    its group that lie within ``distance`` bits. In a dense cloud of fingerprints this already joins nearly all of them.
    """
    byte = [F.shiftleft(F.lit(255).cast("long"), 8 * i) for i in range(8)]
    others = [F.bitwise_not(i.bitwiseOR(j)) for i, j in combinations(byte, 2)]
    keys = F.array(*[F.struct(F.lit(n).alias("n"), F.col("code").bitwiseAND(m).alias("rest")) for n, m in enumerate(others)])
    posted = codes.select(F.struct("code", "least").alias("one"), F.explode(keys).alias("key"))
    ends = posted.groupBy("key").agg(F.min("one").alias("low"), F.max("one").alias("high")).where("low.code < high.code")
    # Spark sizes a table of exploded rows by the rows before. The merge hint keeps it from sending such a table to all tasks.
    met = posted.join(ends.select("key", F.explode(F.array("low", "high")).alias("end")).hint("merge"), "key")
    near = F.bit_count(F.col("one.code").bitwiseXOR(F.col("end.code"))) <= distance
    return met.where((F.col("one.code") != F.col("end.code")) & near).select(
        F.col("one.least").alias("a"), F.col("end.least").alias("b"))


def linked_fingerprints(codes: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) between groups ``least`` of distinct values ``code`` that differ in at most ``distance`` bits.

    Codes that already have the same ``least`` are not linked again. If each has its own, these are all pairs.

    Every code is posted under three of its bytes at a time, for all ``TRIPLES`` of positions. Codes that meet
    are counted: both must share 8 - ``distance`` bytes, the least that the distance allows, before their bits
    are compared. The join itself does this, so that only links leave it.
    """
    if not 0 <= distance <= 4:
        raise ValueError("the index finds all pairs for distances from 0 to 4")
    keys = F.array(*[F.lit(n << 24).bitwiseOR(sum(
        (F.shiftleft(_byte(F.col("code"), p), 8 * i) for i, p in enumerate(t)), F.lit(0)).cast("long"))
        for n, t in enumerate(TRIPLES)])
    a = codes.select("code", F.col("least").alias("a"), F.explode(keys).alias("key"))
    b = a.toDF("other", "b", "k")
    differ = F.col("code").bitwiseXOR(F.col("other"))
    shared = sum((F.when(_byte(differ, p) == 0, 1).otherwise(0) for p in range(8)), F.lit(0))
    # As above, the postings are many more than Spark expects.
    return a.join(b.hint("merge"), (F.col("key") == F.col("k")) & (F.col("code") < F.col("other"))
                  & (F.col("a") != F.col("b")) & (shared >= 8 - distance) & (F.bit_count(differ) <= distance)).select("a", "b")


def _named(codes: DataFrame, links: DataFrame) -> DataFrame:
    """Replace each ``least`` by the smallest one that its links reach."""
    groups = connected_components(links)
    return codes.join(groups, F.col("least") == F.col("node"), "left").select(
        "code", F.coalesce("component", "least").alias("least"))


def find_near_duplicates(docs: DataFrame, width: int = SHINGLE, distance: int = DISTANCE, doc_id: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint (hexadecimal) and component_id.

    Documents whose fingerprints differ in at most ``distance`` bits are linked; component_id is the smallest
    id reachable over links, the document's own included. Copies share a fingerprint and are linked through
    it, so a group of copies costs the search no more than one document. Fingerprints are first linked to
    representatives; the search for all others then only links groups that are still apart. Null and empty texts have fingerprint
    0 and are linked like any other. Repeated rows are returned as often as they come; other columns are
    ignored; an empty table gives an empty result. Rows that share an id count as one document, which links them.
    """
    # Fingerprints are computed once and kept in the shared checkpoint folder.
    printed = docs.select(F.col(doc_id).alias("doc_id"), fingerprints(F.col(text), width).alias("code")).checkpoint()
    codes = printed.groupBy("code").agg(F.min("doc_id").alias("least"))
    codes = _named(codes, links_to_representatives(codes, distance)).checkpoint()
    named = _named(codes, linked_fingerprints(codes, distance)).select(
        F.col("code").alias("c"), F.col("least").alias("component_id"))
    return printed.join(named, F.col("code") == F.col("c")).select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")

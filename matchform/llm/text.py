"""Column expressions shared by the text operators; all of them run inside Spark SQL."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed and return.
WORD = "[^\\x20\\x09-\\x0D]+"


def whole_text(c: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(c), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII texts take the faster ``lower``, which agrees there."""
    return (F.when(F.length(text) == F.octet_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def running_totals(lengths: Column) -> Column:
    """Inclusive running sums of an array, by doubling strides, so that thousands of entries stay cheap."""
    strides = F.filter(F.array(*[F.lit(1 << k) for k in range(30)]), lambda s: s < F.size(lengths))
    return F.aggregate(strides, lengths, lambda sums, s: F.transform(
        sums, lambda x, i: x + F.coalesce(F.when(i >= s, F.get(sums, i - s)), F.lit(0))))


def locate(text: Column, pattern: str, around: int = 48) -> Column:
    """Leftmost non-overlapping matches as structs of start and end (code points, end exclusive), the
    matched value, and up to ``around`` characters of text before and after it.

    SQL functions return matches without positions, so these follow from the lengths of the matches and of
    the pieces between them. Texts without a match are scanned once and give an empty array.
    """
    empty = F.array().cast("array<struct<start:int,end:int,value:string,before:string,after:string>>")
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.split(text, pattern, -1)

    def spans(found: Column) -> Column:
        hits, pieces = found["hits"], found["pieces"]
        ends = running_totals(F.transform(hits, lambda h, i: F.length(h) + F.length(F.get(pieces, i))))
        return F.transform(
            F.arrays_zip(hits.alias("value"), ends.alias("end")),
            lambda x, i: F.struct((x["end"] - F.length(x["value"])).alias("start"), x["end"].alias("end"),
                                  x["value"].alias("value"), F.right(F.get(pieces, i), F.lit(around)).alias("before"),
                                  F.left(F.get(pieces, i + 1), F.lit(around)).alias("after")))

    # A one-element array binds hits and pieces once for all the uses below.
    bound = F.array(F.struct(hits.alias("hits"), pieces.alias("pieces")))
    return F.when(text.rlike(pattern), F.get(F.transform(bound, spans), F.lit(0))).otherwise(empty)


def span_digest(spans: Column) -> Column:
    """SHA-256 of the comma-joined ``kind:start:end`` of an array of spans."""
    return F.sha2(span_list(spans), 256)


def span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

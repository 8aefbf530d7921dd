"""How the sources of a language differ in their words: divergence between sources, and each source's own terms."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.llm.tokens import LOWER, slices

LEAST_DOCUMENTS, MOST_TERMS = 3, 200
PARTS = 1_000_000_000  # shares are counted in parts of this whole
_BYTES = np.arange(256)
# A term is a run of letters; every character beyond ASCII counts as one.
_LETTER = ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)


def _terms(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, pa.StringArray]:
    """The terms of documents that lie one after another in ``data``, in lower case, and each one's document."""
    inside = _LETTER[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    begins[edges] = inside[edges]  # a term does not run on into the next document
    start = np.flatnonzero(begins)
    # Without what lies between them, terms follow one another.
    offsets = np.append(np.cumsum(inside)[start] - 1, inside.sum()).astype(np.int32)
    letters = pa.py_buffer(LOWER[data[inside]].tobytes())
    return (np.searchsorted(bounds, start, "right") - 1,
            pa.StringArray.from_buffers(len(start), pa.py_buffer(offsets.tobytes()), letters))


def _counted(group: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> pa.Table:
    doc, terms = _terms(data, bounds)
    coded = terms.dictionary_encode()
    types = max(len(coded.dictionary), 1)
    in_doc, n = np.unique(doc * types + np.asarray(coded.indices), return_counts=True)
    found, at = np.unique(group[in_doc // types] * types + in_doc % types, return_inverse=True)
    return pa.table({"group": found // types, "term": coded.dictionary.take(pa.array(found % types)),
                     "n": np.bincount(at, n, len(found)).astype(np.int64), "docs": np.bincount(at, minlength=len(found)).astype(np.int64)})


def count_terms(docs: DataFrame) -> DataFrame:
    """Of a table (lang, source, text) the terms of each group: lang, source, term, n occurrences, docs that have it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, source = (batch.column(i).dictionary_encode() for i in (0, 1))
            width, at, parts = max(len(source.dictionary), 1), 0, []
            group = np.asarray(lang.indices).astype(np.int64) * width + np.asarray(source.indices)
            for data, bounds in slices(batch.column(2)):
                parts.append(_counted(group[at:], data, bounds))
                at += len(bounds) - 1
            if parts:
                t = pa.concat_tables(parts).group_by(["group", "term"], use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
                g = np.asarray(t["group"])
                yield from pa.table({"lang": lang.dictionary.take(pa.array(g // width)), "source": source.dictionary.take(pa.array(g % width)),
                                     "term": t["term"], "n": t["n_sum"], "docs": t["docs_sum"]}).to_batches()

    return docs.mapInArrow(run, "lang string, source string, term string, n long, docs long").groupBy(
        "lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: Column | str, size: str, types: str = "types") -> Column:
    """A term's share of a group's terms, with one more occurrence of every term: 1 part at least."""
    count = F.col(count) if isinstance(count, str) else count
    return F.lit(1) + F.call_function("div", (count + 1).cast("decimal(28,0)") * F.lit(PARTS), F.col(size) + F.col(types))


def _surprise(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def audit_sources(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                  least_documents: int = LEAST_DOCUMENTS, most_terms: int = MOST_TERMS) -> DataFrame:
    """One row per finding: lang, source, part, item, value and rank (from 1, by value, then by item).

    A language's terms are the runs of letters that at least ``least_documents`` of its documents have. With the share p
    of a term in a source and q elsewhere, the term's value is (p - q)² / q, all in whole numbers. Part ``pair`` compares
    a source with each other source of its language, over all terms. Part ``term`` names the ``most_terms`` terms that
    a source has more often than its language.

    Terms with the same counts have the same value. So terms are grouped into cells by their counts, values are computed
    once for each cell, cells are ranked by how many terms lie above them, and only cells that reach the ranking are
    turned back into terms. Null texts, languages and sources count as empty. A source without terms is compared like
    any other. Repeated rows count each time; other columns are ignored; an empty table gives an empty result.
    """
    texts = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    # One row per term, with its count in each source that has it: as many entries as a language has sources.
    kept = (count_terms(texts).groupBy("lang", "term")
            .agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"), F.array_sort(F.collect_list(F.struct("source", "n"))).alias("counts"))
            .where(F.col("docs") >= least_documents).drop("docs").checkpoint())
    alike = kept.groupBy("lang", "total", "counts").agg(F.count(F.lit(1)).alias("terms")).checkpoint()
    cells = (alike.select("lang", "total", "terms", F.inline("counts")).groupBy("lang", "source", "n", "total")
             .agg(F.sum("terms").alias("terms")).checkpoint())

    languages = alike.groupBy("lang").agg(F.sum("terms").alias("types"), F.sum(F.col("total") * F.col("terms")).alias("lang_size"))
    sizes = cells.groupBy("lang", "source").agg(F.sum(F.col("n") * F.col("terms")).alias("size"))
    groups = (texts.select("lang", "source").distinct().join(languages, "lang", "left").join(sizes, ["lang", "source"], "left")
              .na.fill(0, ["types", "lang_size", "size"]).checkpoint())
    return _compare_pairs(alike, cells, groups).unionByName(_own_terms(kept, cells, groups, most_terms))


def _compare_pairs(alike: DataFrame, cells: DataFrame, groups: DataFrame) -> DataFrame:
    """Sum the values over all terms without listing those that one or both sources lack: all terms first count as
    absent from both, then cells of either source, and at last cells of both, correct that."""
    other = groups.select("lang", F.col("source").alias("item"), F.col("size").alias("item_size"))
    pairs = groups.drop("lang_size").join(other, "lang").where("source != item")
    none = F.lit(0)

    def value(n: Column, m: Column) -> Column:
        return _surprise(_share(n, "size"), _share(m, "item_size"))

    absent = pairs.where("types > 0").select("lang", "source", "item", (F.col("types") * value(none, none)).alias("value"))
    counts = cells.groupBy("lang", "source", "n").agg(F.sum("terms").alias("terms"))
    n, m, terms = F.col("n"), F.col("m"), F.col("terms")
    here = pairs.join(counts, ["lang", "source"]).select(
        "lang", "source", "item", (terms * (value(n, none) - value(none, none))).alias("value"))
    there = pairs.join(counts.withColumnRenamed("source", "item"), ["lang", "item"]).select(
        "lang", "source", "item", (terms * (value(none, n) - value(none, none))).alias("value"))
    shared = (alike.select("lang", "terms", "counts", F.inline("counts").alias("source", "n"))
              .select("lang", "terms", "source", "n", F.inline("counts").alias("item", "m")).where("source != item")
              .groupBy("lang", "source", "item", "n", "m").agg(F.sum("terms").alias("terms")))
    both = pairs.join(shared, ["lang", "source", "item"]).select("lang", "source", "item", (
        terms * (value(n, m) - value(n, none) - value(none, m) + value(none, none))).alias("value"))
    found = absent.union(here).union(there).union(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (pairs.select("lang", "source", "item").join(found, ["lang", "source", "item"], "left").na.fill(0, ["value"])
            .select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank.alias("rank")))


def _own_terms(kept: DataFrame, cells: DataFrame, groups: DataFrame, most: int) -> DataFrame:
    by_source = ["lang", "source"]
    p, q = _share("n", "size"), _share("total", "lang_size")
    valued = (cells.join(groups, by_source).select(*by_source, "n", "total", "terms", p.alias("p"), q.alias("q")).where("p > q")
              .select(*by_source, "n", "total", "terms", _surprise(F.col("p"), F.col("q")).alias("value")))
    # No more than ``most`` values can matter. ``above`` counts the terms of higher values.
    down = Window.partitionBy(*by_source).orderBy(F.desc("value"))
    above = F.sum("terms").over(down.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("terms")
    reached = (valued.groupBy(*by_source, "value").agg(F.sum("terms").alias("terms"))
               .withColumn("nth", F.row_number().over(down)).where(F.col("nth") <= most)
               .withColumn("above", above).where(F.col("above") < most).select(*by_source, "value", "above"))
    chosen = valued.join(reached, [*by_source, "value"]).select(*by_source, "n", "total", "value", "above")
    terms = kept.select("lang", "term", "total", F.inline("counts")).join(chosen, [*by_source, "n", "total"])
    # Tasks drop what cannot be among the first of a value before they exchange the rest.
    nth = F.row_number().over(Window.partitionBy(*by_source, "value").orderBy("term"))
    rank = F.col("above") + F.col("nth")
    return terms.withColumn("nth", nth).where(F.col("nth") <= most).where(rank <= most).select(
        *by_source, F.lit("term").alias("part"), F.col("term").alias("item"), "value", rank.cast("int").alias("rank"))

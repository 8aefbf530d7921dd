"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.llm.text import WORD, whole_text
from matchform.operators.ranking import positions

WEIGHTS = (5, 2, 1)  # of the sources in code point order, repeating
MOST_COPIES = 3
OFFSETS = 32  # random offsets of which each source takes the one that comes nearest to its target
RUN = 50_000  # documents of one source and size that one task numbers


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to a table of (source, source_size) with one row per source.

    All words are shared among the sources by weight. A share above ``most`` times the source's size stops
    there, and the excess is shared again by weight among the others until none is above. In order of the
    relative limit, that is: a source is stopped when its limit lies below its share of what the sources
    stopped before it have left over. Sources come in code point order, null last.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    w = F.get(F.array(*[F.lit(x) for x in weights]), (F.row_number().over(by_name) - 1) % len(weights))
    limited = sizes.withColumn("weight", w).withColumn("limit", most * F.col("source_size"))
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    shared = limited.withColumn("rate", left / weight_left).withColumn("stopped", F.col("limit") <= F.col("rate") * F.col("weight"))
    # The first source that is not stopped sets the rate of all that follow.
    common = F.max(F.when(~F.col("stopped"), F.col("rate"))).over(everything)
    return shared.select("source", "source_size", F.when(F.col("stopped"), F.col("limit").cast("double"))
                         .otherwise(common * F.col("weight")).alias("target"))


def draw_copies(docs: DataFrame, seed: int = 0, doc_id: str = "doc_id", text: str = "text",
                source: str = "source") -> DataFrame:
    """One row per document: doc_id, source, size (words), source_size, target, copies and taken (words).

    Every document of a source expects the same number of copies, target / source_size. Their prefix sum runs
    over the source's documents from short to long, starts at a random offset, and each integer that it passes
    emits a copy. As neighbours have nearly the same size, the words taken differ from the target by less than
    the longest document has, whatever the offset; of ``OFFSETS`` ones drawn from ``seed``, a source takes the
    one with the least difference, which the counts of its sizes tell.

    No source is gathered in one task: documents are counted by source and size, running totals of the counts
    give each size its first position, and sizes with very many documents are cut into runs that are numbered
    apart. Null texts have size 0 and take no words. Documents of a null source form a source of their own.
    Repeated rows count separately. An empty table gives an empty result.
    """
    # Counted once and read several times below.
    sized = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                        F.regexp_count(whole_text(text), F.lit(WORD)).cast("long").alias("size")).checkpoint()
    counts = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    targets = source_targets(counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")))
    plan = _choose_offsets(counts, targets, seed)

    long_runs = counts.where(F.col("n") > RUN).select(
        F.col("source").alias("s"), F.col("size").alias("z"), F.ceil(F.col("n") / RUN).alias("runs"))
    cut = sized.join(long_runs, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")), "left")
    run = F.pmod(F.xxhash64("doc_id"), F.coalesce("runs", F.lit(1)))
    placed = positions(cut.select("doc_id", "source", "size", run.alias("run")), ["doc_id"],
                       [F.col("size"), F.col("run")], ["source"])

    copies = F.coalesce(_passed(F.col("pos")) - _passed(F.col("pos") - 1), F.lit(0))
    return (placed.join(plan, F.col("source").eqNullSafe(F.col("s")))
            .select("doc_id", "source", "size", "source_size", "target", copies.cast("int").alias("copies"))
            .withColumn("taken", F.col("size") * F.col("copies")))


def _passed(position: Column, offset: Column | float | None = None) -> Column:
    """Integers that the expected copies of the first ``position`` documents of a source have passed."""
    offset = F.col("offset") if offset is None else F.lit(offset)
    return F.floor(F.col("expected") * position + offset)


def _choose_offsets(counts: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """For each source ``s``: source_size, target, expected copies of a document, and the offset to start at."""
    expected = F.least(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(float(MOST_COPIES)))
    t = targets.withColumnRenamed("source", "s").withColumn("expected", expected)
    last = F.sum("n").over(Window.partitionBy("source").orderBy("size"))
    sizes = counts.withColumn("last", last).join(t, F.col("source").eqNullSafe(F.col("s")))
    draw = random.Random(seed)
    offsets = [draw.random() for _ in range(OFFSETS)]
    misses = [F.struct(F.abs(F.sum(F.col("size") * (_passed(F.col("last"), u) - _passed(F.col("last") - F.col("n"), u)))
                             - F.first("target")).alias("miss"), F.lit(u).alias("offset")) for u in offsets]
    return (sizes.groupBy("s", "source_size", "target", "expected").agg(F.array_min(F.array(*misses)).alias("best"))
            .select("s", "source_size", "target", "expected", F.col("best.offset").alias("offset")))


def mix_sources(docs: DataFrame, seed: int = 0, doc_id: str = "doc_id", text: str = "text",
                source: str = "source") -> DataFrame:
    """The mixed corpus: every row as often as it was drawn, numbered by ``copy`` from 1; rows not drawn are gone.

    Rows that share an id are emitted as often as the one drawn most. An existing column ``copy`` is replaced.
    """
    drawn = (draw_copies(docs, seed, doc_id, text, source).where(F.col("copies") > 0)
             .groupBy(F.col("doc_id").alias("__id")).agg(F.max("copies").alias("__copies")))
    return (docs.join(drawn, F.col(doc_id).eqNullSafe(F.col("__id")))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).drop("__id", "__copies"))

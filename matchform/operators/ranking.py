"""Positions and running totals in a global order, without a single-task window.

A window with no partition key (or with a handful of keys, such as three result
classes) sends every row to one task. Instead, rows are cut into buckets by a
monotone function of the sort key (a date, a name prefix, a score range). Each
bucket is counted, the small table of bucket totals gets its running offsets,
and the offsets are added to a window evaluated inside each bucket. Only the
bucket table is ever ordered as a whole; its size grows with the number of
distinct bucket values, not with the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _names(prefix: str, n: int) -> list[str]:
    return [f"{prefix}{i}" for i in range(n)]


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Join on columns that may hold nulls, treating null as equal to null."""
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") for c in cols],
                           *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(renamed[f"__r_{c}"])
        cond = e if cond is None else cond & e
    joined = left.join(renamed, cond, "inner")
    return joined.drop(*[f"__r_{c}" for c in cols])


def _bucket_offsets(df: DataFrame, partition_cols: Sequence[str], bucket_cols: Sequence[str],
                    values: dict[str, Column]) -> DataFrame:
    """Per bucket: totals of ``values`` in all earlier buckets of the partition,
    plus the partition's grand totals."""
    sums = df.groupBy(*partition_cols, *bucket_cols).agg(
        *[F.sum(v).alias(f"__bsum_{k}") for k, v in values.items()])
    if len(bucket_cols) > 1:
        # The first bucket column is ordered as a whole, the others inside each of its values.
        first = [*partition_cols, bucket_cols[0]]
        outer = _bucket_offsets(sums, partition_cols, bucket_cols[:1], {k: F.col(f"__bsum_{k}") for k in values})
        inner = Window.partitionBy(*first).orderBy(*bucket_cols[1:]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        before = {f"__in_{k}": F.sum(f"__bsum_{k}").over(inner) - F.col(f"__bsum_{k}") for k in values}
        joined = _null_safe_join(sums.withColumns(before), outer, first)
        return joined.select(*partition_cols, *bucket_cols, *[
            c for k in values for c in ((F.col(f"__off_{k}") + F.col(f"__in_{k}")).alias(f"__off_{k}"), F.col(f"__tot_{k}"))])
    w = Window.partitionBy(*partition_cols).orderBy(*bucket_cols)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*partition_cols)
    out = [F.col(c) for c in (*partition_cols, *bucket_cols)]
    for k in values:
        s = F.col(f"__bsum_{k}")
        out.append((F.sum(s).over(upto) - s).alias(f"__off_{k}"))
        out.append(F.sum(s).over(whole).alias(f"__tot_{k}"))
    return sums.select(*out)


def positions(df: DataFrame, order_cols: Sequence[Column | str], buckets: Sequence[Column],
              partition_cols: Sequence[str] = (), out: str = "pos",
              total: str | None = None) -> DataFrame:
    """Add ``out``, the 1-based position of each row in ``order_cols`` order within
    ``partition_cols``; optionally ``total``, the partition's row count.

    ``buckets`` must be a monotone function of the order: rows of an earlier
    bucket always sort before rows of a later one. ``order_cols`` must order
    rows totally for the positions to be deterministic.
    """
    bcols = _names("__bk", len(buckets))
    tagged = df.withColumns(dict(zip(bcols, buckets)))
    offs = _bucket_offsets(tagged, partition_cols, bcols, {"n": F.lit(1).cast("long")})
    joined = _null_safe_join(tagged, offs, [*partition_cols, *bcols])
    wb = Window.partitionBy(*partition_cols, *bcols).orderBy(*order_cols)
    res = joined.withColumn(out, F.col("__off_n") + F.row_number().over(wb))
    if total:
        res = res.withColumn(total, F.col("__tot_n"))
    return res.drop(*bcols, "__off_n", "__tot_n")


def running_sums(df: DataFrame, order_cols: Sequence[Column | str], buckets: Sequence[Column],
                 values: dict[str, Column], partition_cols: Sequence[str] = (),
                 totals: bool = False) -> DataFrame:
    """Add ``cum_<name>``, the inclusive running sum of each value in
    ``order_cols`` order within ``partition_cols``, and with ``totals`` also
    ``tot_<name>``, the partition's sum. Rows must be unique in the order."""
    bcols = _names("__bk", len(buckets))
    tagged = df.withColumns(dict(zip(bcols, buckets)))
    tagged = tagged.withColumns({f"__v_{k}": v for k, v in values.items()})
    offs = _bucket_offsets(tagged, partition_cols, bcols, {k: F.col(f"__v_{k}") for k in values})
    joined = _null_safe_join(tagged, offs, [*partition_cols, *bcols])
    wb = Window.partitionBy(*partition_cols, *bcols).orderBy(*order_cols) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = {}
    for k in values:
        cols[f"cum_{k}"] = F.col(f"__off_{k}") + F.sum(f"__v_{k}").over(wb)
        if totals:
            cols[f"tot_{k}"] = F.col(f"__tot_{k}")
    res = joined.withColumns(cols)
    drop = [*bcols] + [f"__{p}_{k}" for k in values for p in ("v", "off", "tot")]
    return res.drop(*drop)


def name_prefix(c: str, n: int = 2) -> Column:
    """First ``n`` characters of a text; monotone in the text's byte order."""
    return F.substring(F.col(c), 1, n)

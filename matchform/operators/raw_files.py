"""Season CSV files held as whole texts, whose headers differ, read by column name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.operators import ingest as I

BYTE_ORDER_MARK = "\ufeff"


def _fields(line: Column) -> Column:
    """Fields of a CSV line. Quoted fields may hold commas; no field holds a quote."""
    return F.transform(F.split(line, ',(?=(?:[^"]*"[^"]*")*[^"]*$)', -1), lambda f: F.regexp_replace(f, '^"|"$', ""))


def parsed_files(raw: DataFrame) -> DataFrame:
    """file_name, header (names in file order) and lines (data lines with any text). Null counts as no text."""
    lines = F.split(F.regexp_replace(F.coalesce("content", F.lit("")), f"^{BYTE_ORDER_MARK}", ""), "\r?\n", -1)
    split = raw.select("file_name", lines.alias("all"))
    return split.select("file_name", _fields(F.get("all", F.lit(0))).alias("header"),
                        F.filter(F.slice("all", 2, F.size("all")), lambda x: x.rlike('[^,"]')).alias("lines"))


def rejected(files: DataFrame, required: Sequence[str] = I.REQUIRED_COLUMNS) -> DataFrame:
    """Every file that lacks a required column, with those columns and its number of data lines."""
    missing = I.missing_columns(F.col("header"), required)
    return files.select("file_name", missing.alias("missing_columns"), F.size("lines").cast("long").alias("n_lines")).where(
        F.size("missing_columns") > 0)


def season_lines(files: DataFrame, required: Sequence[str] = I.REQUIRED_COLUMNS) -> DataFrame:
    """Lines of the complete files as raw text, in the shape of ``season_rows``; absent columns are null."""
    whole = files.where(F.size(I.missing_columns(F.col("header"), required)) == 0)
    rows = whole.select("file_name", "header", F.posexplode("lines").alias("at", "line")).select(
        "file_name", (F.col("at") + 1).cast("long").alias("line_no"), "header", _fields(F.col("line")).alias("fields"))

    def named(name: str) -> Column:
        at = F.array_position("header", name)
        return F.when(at > 0, F.get("fields", (at - 1).cast("int"))).alias(name)

    return rows.select("file_name", "line_no", *[named(c) for c in I.RAW_COLUMNS if c not in ("file_name", "line_no")])

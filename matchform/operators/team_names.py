"""Spellings of one team that differ only in case, accents or white space, and so split its form."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions import columns as C
from matchform.operators.ingest import distinct_lines


def plain_name(name: Column) -> Column:
    """The name decomposed, without combining marks, in lower case and with single spaces.

    Spark has no function for Unicode decomposition, so this runs on Arrow batches.
    """
    @F.arrow_udf("string")
    def fold(names: pa.Array) -> pa.Array:
        def one(text: str) -> str:
            letters = (c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))
            return " ".join("".join(letters).lower().split())

        return pa.array([None if n is None else one(n) for n in names.to_pylist()], pa.string())

    return fold(name)


def team_name_variants(season_rows: DataFrame) -> DataFrame:
    """One row per league and spelling (``Div``, ``team``, ``n_uses``, ``main_name``) where a league has several
    spellings of a name. ``main_name`` is the most used one, the first in byte order on a tie.

    Uses are counted first, so only distinct names are decomposed and compared.
    """
    names = distinct_lines(season_rows).select("Div", F.explode(F.array("HomeTeam", "AwayTeam")).alias("team"))
    uses = names.where(~C.is_missing("team")).groupBy("Div", "team").agg(F.count(F.lit(1)).alias("n_uses"))
    same = Window.partitionBy("Div", "plain")
    return (uses.withColumn("plain", plain_name(F.col("team")))
            .withColumn("spellings", F.count(F.lit(1)).over(same))
            .withColumn("main_name", F.min(F.struct(-F.col("n_uses"), "team")).over(same)["team"])
            .where("spellings > 1").select("Div", "team", "n_uses", "main_name"))

"""From raw documents to a training mix: five stages, each written to the shared folder before the next.

In every stage null texts count as empty, equal texts are treated alike, and repeated rows are kept or dropped together.
Rows keep all their columns, whatever their names; only the last stage adds one, ``copy``. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm import decontaminate, exact_dedup, jobs, mixing, quality, simhash
from matchform.sources.tables import fresh_output_dir, table_path


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids, "doc_id", "left_semi")


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. It learns from the labelled documents of the table.

    Without a labelled document of each kind there is nothing to learn from, which is an error: the stage neither keeps
    nor drops documents on a guess. An empty table needs no labels.
    """
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~jobs.held_out("doc_id", 4) & F.col("quality").isin(0, 1))
    kinds = docs.select("doc_id").join(labels, "doc_id").select("quality").distinct().count()
    if kinds < 2:
        if docs.isEmpty():
            return docs
        raise ValueError(f"{table_path(data_dir, 'labels')} must mark some of the documents as good and some as bad")
    scored = quality.add_quality(docs, quality.fit(docs, labels, "quality"), out="__score")
    return scored.where(F.col("__score") >= jobs.KEEP_SCORE).drop("__score")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the largest id of each text."""
    return _only(docs, exact_dedup.find_exact_duplicates(docs, fresh_output_dir(spark, "exact-dedup")).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return _only(docs, simhash.find_near_duplicates(docs).where("doc_id = component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    found = decontaminate.find_benchmark_items(docs, spark.read.parquet(table_path(data_dir, "benchmark")), out="__items")
    return found.where(F.size("__items") == 0).drop("__items")


def mix_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source reaches its share; ``copy`` numbers the repeats."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_by_weight),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the mix."""
    out = fresh_output_dir(spark, "corpus")
    docs = jobs.read_documents(spark, data_dir)
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{out}/{n}")
        docs = spark.read.parquet(f"{out}/{n}")
    return docs

"""Each stage of the corpus pipeline on odd rows: nulls, copies, empty tables and columns with clashing names. All made up."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from prose import prose

SCHEMA = "doc_id long, text string, source string, benchmark_items string, __n int, kept string, quality int, component_id long"
LEAK = prose(900, 60)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    at = str(tmp_path_factory.mktemp("corpus"))
    good = [prose(i, 40 + i % 60).capitalize() + "." for i in range(300)]
    bad = [prose(i, 40 + i % 60).upper().replace(" ", "!! ") for i in range(300, 400)]
    texts = [*good, *bad, good[3].upper().lower(), good[7], good[7], good[8] + " indeed", f"{prose(901, 90)} {LEAK} {prose(902, 90)}", None, ""]
    rows = [(i, t, ("a", "b", None)[i % 3], "x", i, "y", 5, 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[20]], SCHEMA)
    docs.write.parquet(f"{at}/documents.parquet")
    spark.createDataFrame([(i, int(i < 300)) for i in range(400)], "doc_id long, quality int").write.parquet(f"{at}/labels.parquet")
    spark.createDataFrame([(1, LEAK), (2, None)], "item_id long, text string").write.parquet(f"{at}/benchmark.parquet")
    return at


@pytest.mark.parametrize("name", [name for name, _ in pipeline.STAGES])
def test_stage(spark, tables, name):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    stage = dict(pipeline.STAGES)[name]
    found = stage(spark, docs, tables)
    assert [c for c in found.columns if c != "copy"] == docs.columns
    assert found.drop("copy").distinct().exceptAll(docs.distinct()).count() == 0
    ids = {r.doc_id for r in found.select("doc_id").collect()}
    gone = set(range(407)) - ids
    if name == "quality":
        assert set(range(300, 400)) <= gone and len(gone & set(range(300))) < 9
    elif name == "exact copies":
        assert gone == {7, 401, 405} | ({3} if 400 in ids else set())
    elif name == "near copies":
        assert {401, 402, 406} <= gone and 7 in ids and len(gone) < 12
    elif name == "benchmark leaks":
        assert gone == {404}
    assert found.where("doc_id = 20").count() % 2 == 0 or name == "source mix"
    empty = stage(spark, docs.limit(0), tables)
    assert empty.count() == 0 and empty.columns == found.columns


def test_whole_run(spark, tables):
    mix = pipeline.run(spark, tables)
    assert 0 < mix.select("doc_id").distinct().count() < 300
    assert mix.where(F.col("text").contains("!!")).count() == 0


def test_no_labels_are_an_error(spark, tables, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    with pytest.raises(ValueError, match="must mark some"):
        pipeline.keep_good_documents(spark, spark.read.parquet(f"{tables}/documents.parquet"), str(tmp_path))

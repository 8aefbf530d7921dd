"""A folder of CSV files as a table of whole texts, each with its real file name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUFFIX = ".csv"


def read_csv_folder(spark: SparkSession, folder: str, staging: str) -> DataFrame:
    """``file_name`` and ``content`` of every file in ``folder`` whose name ends in ``.csv``.

    Executors read the files, whose size is that of one season. Spark's scans pass over files without bytes and
    over names that begin with a dot or an underscore. The former are added as empty texts; the latter are first
    copied to ``staging``, an unused folder that all executors share, under a name that a scan does not pass over.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path
    store = path(folder).getFileSystem(conf)
    target = path(staging).getFileSystem(conf)
    empty, hidden = [], 0
    for status in store.listStatus(path(folder)):
        name = status.getPath().getName()
        if not name.endswith(SUFFIX) or not status.isFile():
            continue
        if status.getLen() == 0:
            empty.append((name, ""))
        elif name[0] in "._":
            jvm.org.apache.hadoop.fs.FileUtil.copy(store, status.getPath(), target, path(f"{staging}/file{name}"), False, conf)
            hidden += 1

    def texts(where: str, prefix: int = 0) -> DataFrame:
        files = spark.read.format("binaryFile").option("pathGlobFilter", f"*{SUFFIX}").load(where)
        name = F.element_at(F.split("path", "/"), -1)
        return files.select(F.substring(name, prefix + 1, F.length(name)).alias("file_name"),
                            F.col("content").cast("string").alias("content"))

    found = texts(folder).union(spark.createDataFrame(empty, "file_name string, content string"))
    return found.union(texts(staging, len("file"))) if hidden else found

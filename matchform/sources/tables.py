"""Loading the input tables and finding the shared working folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# The tables a deployment provides, each stored as one Parquet dataset.
INPUT_TABLES = (
    "season_rows",
    "season_files",
    "leagues",
    "fixture_requests",
    "models",
    "match_forecasts",
    "raw_season_files",
    "virtual_matches",
)


def table_path(data_dir: str, name: str) -> str:
    """Path of one input table under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Outputs and checkpoints of the jobs go below it, so that any executor can
    read them after another one is lost. Where neither the session nor its
    context names one, a local session gets a fresh temporary folder; on a
    cluster, where no such folder is shared, that is an error.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("spark.checkpoint.dir is not set: name a folder that all executors share")
        d = tempfile.mkdtemp(prefix="matchform-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the file system that the path belongs to."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def fresh_output_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the shared folder for one run of ``job``."""
    base = shared_dir(spark)
    return f"{base.rstrip('/')}/matchform/{job}-{uuid.uuid4().hex[:12]}"


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a Parquet table with the table's own schema.

    A table stored as a single file is watched through a one-file glob, since
    a stream source watches a folder or a pattern.
    """
    schema = spark.read.parquet(path).schema
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    src = path
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        src = path[:-1] + f"[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(src)

"""Writing job outputs: Parquet tables, headered CSV and JSON documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchform.sources.tables import fresh_output_dir


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """The caller's folder, or a fresh one under the shared folder."""
    return out_dir or fresh_output_dir(spark, job)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return the written table,
    read back with the original column order. Reading back cuts the lineage,
    so later steps start from stable files rather than recomputing."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with headered CSV: no index column, nulls as empty
    fields, dates as yyyy-MM-dd."""
    (df.write.mode("overwrite")
       .option("header", True)
       .option("nullValue", "")
       .option("emptyValue", "")
       .option("dateFormat", "yyyy-MM-dd")
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read the columns of ``schema`` from headered CSV, found by name wherever they stand.

    All files under ``path`` share one header. Other columns are ignored; a missing one is an error naming it, and so
    is a value that does not fit its type. Strings stay exactly as written: an empty field is null, and no other text
    is taken for null.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    found = (spark.read
             .option("header", True)
             .option("nullValue", "")
             .option("ignoreLeadingWhiteSpace", False)
             .option("ignoreTrailingWhiteSpace", False)
             .option("mode", "FAILFAST")
             .csv(path))
    missing = [c for c in schema.fieldNames() if c not in found.columns]
    if missing:
        raise ValueError(f"{path} lacks columns: {', '.join(missing)}")
    return found.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def write_json(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one JSON document per row."""
    df.coalesce(1).write.mode("overwrite").json(path)

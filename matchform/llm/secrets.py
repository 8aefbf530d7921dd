"""Secret scans over all historical versions of files, each distinct content scanned once per rule version."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.text import locate, whole_text
from matchform.sources.tables import path_exists


@dataclass(frozen=True)
class Rule:
    """A pattern and the least length of its ``group``; shorter matches are dropped."""

    name: str
    pattern: str
    least: int
    group: int = 0


RULES = (
    Rule("assign", "(?i)(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 6, 2),
    Rule("access", "AKIA[A-Z0-9]{16,}", 20),
    Rule("hex", "[0-9a-f]{24,}", 24),
    Rule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----", 1),
)


def rule_version(rules: tuple[Rule, ...]) -> str:
    """A digest of the rules: changing any of them makes all contents unseen."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def find_secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """An array of (start, order, kind, end), by start, then by rule as declared."""
    def found(i: int, rule: Rule) -> Column:
        long_enough = F.filter(locate(text, rule.pattern, 0), lambda s: F.length(
            F.regexp_extract(s["value"], rule.pattern, rule.group)) >= rule.least)
        return F.transform(long_enough, lambda s: F.struct(
            s["start"].alias("start"), F.lit(i).alias("order"), F.lit(rule.name).alias("kind"), s["end"].alias("end")))

    return F.array_sort(F.concat(*[found(i, r) for i, r in enumerate(rules)]))


def scan_versions(versions: DataFrame, ledger_dir: str, text: str = "text",
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secrets`` to every version (a row: a path, commit or document with its whole text).

    Contents are addressed by SHA-256. The ledger in the shared folder ``ledger_dir`` holds the findings of
    each content and rule version; only pairs that it lacks are scanned and appended, so a further run over
    a longer history scans what is new, and a run that was stopped is repeated without harm. Findings are
    then joined back to all versions with that content. Null texts count as empty; equal rows each keep
    their findings; an empty table gives an empty result; an existing column ``secrets`` is replaced.
    """
    spark = versions.sparkSession
    version = rule_version(rules)
    ledger_path = f"{ledger_dir.rstrip('/')}/rules={version}"
    schema = "blob string, secrets array<struct<start:int,order:int,kind:string,end:int>>"
    content = whole_text(text)

    # Grouping by the text itself drops copies before the exchange, so a content that fills a third of the
    # table is sent once per task.
    blobs = versions.select(F.sha2(content, 256).alias("blob"), content.alias("content")).groupBy("blob", "content").agg(
        F.count(F.lit(1)).alias("versions"))
    if path_exists(spark, ledger_path):
        blobs = blobs.join(spark.read.schema(schema).parquet(ledger_path).select("blob").distinct(), "blob", "left_anti")
    blobs.select("blob", find_secrets(F.col("content"), rules).alias("secrets")).write.mode("append").parquet(ledger_path)

    # Contents without findings need no partner, which leaves a small side for the join.
    found = (spark.read.schema(schema).parquet(ledger_path).where(F.size("secrets") > 0).distinct()
             .select(F.col("blob").alias("__blob"), F.col("secrets").alias("__secrets")))
    rest = versions.drop("secrets").withColumn("__key", F.sha2(content, 256))
    return (rest.join(found, F.col("__key") == F.col("__blob"), "left")
            .withColumn("secrets", F.coalesce("__secrets", F.array().cast(schema.partition("secrets ")[2])))
            .drop("__key", "__blob", "__secrets"))

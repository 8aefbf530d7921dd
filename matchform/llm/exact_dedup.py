"""Exact duplicates through an extendible-hash index that is kept in shared files."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.text import lower_ascii, whole_text

CAPACITY = 1_000_000  # entries of a bucket; an overfull one is split
MAX_DEPTH = 16  # at most 2 ** 16 directory slots, whatever the size of the corpus


def slot(key: Column, depth: int) -> Column:
    """The first ``depth`` bits of a 64-bit key."""
    return F.shiftrightunsigned(key, 64 - depth).cast("int") if depth else F.lit(0)


def split_buckets(counts: Iterable[int], capacity: int) -> list[tuple[int, int]]:
    """Double the directory until no bucket is overfull, or no finer slots are known.

    ``counts`` are the entries of each slot of a full directory (a power of two of them). Gives (first slot,
    number of slots) of every bucket: a bucket that needs fewer bits than the directory owns several slots.
    """
    counts = list(counts)
    buckets, waiting = [], [(0, len(counts))]
    while waiting:
        first, width = waiting.pop()
        if width == 1 or sum(counts[first:first + width]) <= capacity:
            buckets.append((first, width))
        else:
            waiting += [(first + width // 2, width // 2), (first, width // 2)]
    return buckets


def build_index(docs: DataFrame, index_dir: str, doc_id: str = "doc_id", text: str = "text", capacity: int = CAPACITY,
                max_depth: int = MAX_DEPTH, hash_text: Callable[[Column], Column] = F.xxhash64) -> None:
    """Write one entry for each distinct text: key, text_sha256, keep_id and group_size.

    The keys of all rows are counted first, which sets the directory and its buckets. Then each key of a bucket has one
    owner task, which elects the row to keep and compares the texts' bytes: the least text of a key equals the greatest
    one if there is no collision. Keys with several texts get a chain of entries, one for each. Tasks fold their own
    copies before the exchange, so a large group of copies costs each task one row.
    """
    spark = docs.sparkSession
    content = lower_ascii(whole_text(text))
    keys = docs.select(hash_text(content).alias("key"))
    filled = {r["slot"]: r["count"] for r in keys.groupBy(slot(F.col("key"), max_depth).alias("slot")).count().collect()}
    buckets = split_buckets([filled.get(i, 0) for i in range(1 << max_depth)], capacity)
    rows = docs.select(F.col(doc_id).alias("id"), content.alias("content")).withColumn("key", hash_text(F.col("content")))
    if len(buckets) > 1:
        # The directory has at most 2 ** max_depth rows, so sending it to every task is safe at any scale.
        directory = spark.createDataFrame([(i, b) for b, (first, width) in enumerate(buckets)
                                           for i in range(first, first + width)], "slot int, bucket int")
        owned = rows.withColumn("slot", slot(F.col("key"), max_depth)).join(F.broadcast(directory), "slot").drop("slot")
    else:
        owned = rows.withColumn("bucket", F.lit(0))

    elected = [F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    digest = F.sha2("content", 256).alias("text_sha256")
    (owned.groupBy("bucket", "key").agg(F.min("content").alias("content"), F.max("content").alias("other"), *elected)
     .select("bucket", "key", digest, "keep_id", "group_size", (F.col("content") != F.col("other")).alias("collides"))
     .write.parquet(f"{index_dir}/owners"))
    owners = spark.read.parquet(f"{index_dir}/owners")
    entries, collisions = owners.where("not collides").drop("collides"), owners.where("collides").select("key")
    if not collisions.isEmpty():
        chains = owned.join(collisions, "key", "left_semi").groupBy("bucket", "key", "content").agg(*elected)
        entries = entries.unionByName(chains.select("bucket", "key", digest, "keep_id", "group_size"))
    entries.repartition(len(buckets), "bucket").write.partitionBy("bucket").parquet(f"{index_dir}/buckets")


def look_up(docs: DataFrame, index_dir: str, doc_id: str = "doc_id", text: str = "text",
            hash_text: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Each document's id with the index entry of its text. Entries of a chain are told apart by their digest.

    The index has one entry for a text, so a text with very many copies makes one side of the join uneven
    but never multiplies rows, and adaptive execution splits that side.
    """
    content = lower_ascii(whole_text(text))
    probes = docs.select(F.col(doc_id).alias("doc_id"), F.sha2(content, 256).alias("text_sha256"),
                         hash_text(content).alias("key"))
    # The index of an empty table has no file to take the columns from.
    schema = f"key long, text_sha256 string, keep_id {docs.schema[doc_id].dataType.simpleString()}, group_size long"
    index = docs.sparkSession.read.schema(schema).parquet(f"{index_dir}/buckets").drop("bucket")
    return probes.join(index, ["key", "text_sha256"])


def find_exact_duplicates(docs: DataFrame, index_dir: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest id stays. Null counts as empty text, and all empty texts are
    equal. A repeated id with the same text is one more member of its group, and each of its rows is
    returned. An empty table gives an empty result. Other columns are ignored. ``index_dir`` is an unused
    folder that all executors share.
    """
    build_index(docs, index_dir, doc_id, text)
    found = look_up(docs, index_dir, doc_id, text)
    return found.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                        "text_sha256")

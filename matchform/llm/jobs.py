"""Ready-made jobs: each applies one text operator to a whole table under ``data_dir``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm import (bpe, centroids, chat, decontaminate, divergence, exact_dedup, hmm, mixing, passages, pii, quality,
                           secrets, simhash)
from matchform.llm.text import span_digest, span_list
from matchform.sources.tables import fresh_output_dir, table_path

KEEP_SCORE = 0.7  # least quality score of a document that stays


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def held_out(doc_id: str, folds: int) -> Column:
    """Documents of one fold are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 2


def _span_counts(spans: str, kinds: tuple[str, ...]) -> list[Column]:
    def count(kind: str) -> Column:
        return F.size(F.filter(F.col(spans), lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return [count(k) for k in kinds]


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data. ``base_sha256`` covers emails, addresses, cards and phones."""
    base = ("email", "ip", "card", "phone")
    found = pii.find_personal_data(read_documents(spark, data_dir))
    return found.select("doc_id", *_span_counts("personal_data", base),
                        span_digest(F.filter("personal_data", lambda s: s["kind"].isin(*base))).alias("base_sha256"),
                        span_list(F.col("personal_data")).alias("spans"),
                        F.array_max(F.transform("personal_data", lambda s: s["score"])).alias("top_score"))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets. ``base_sha256`` covers assignments, access keys and long hex strings."""
    base = ("assign", "access", "hex")
    found = secrets.scan_versions(read_documents(spark, data_dir), fresh_output_dir(spark, "secret-ledger"))
    return found.select("doc_id", *_span_counts("secrets", base),
                        span_digest(F.filter("secrets", lambda s: s["kind"].isin(*base))).alias("base_sha256"),
                        span_list(F.col("secrets")).alias("spans"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for each text, over all documents."""
    return exact_dedup.find_exact_duplicates(read_documents(spark, data_dir), fresh_output_dir(spark, "exact-dedup"))


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by a classifier that learned from three quarters of the labels."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out("doc_id", 4))
    scored = quality.add_quality(docs.select("doc_id", "text"), quality.fit(docs, labels, "quality"), out="score")
    return scored.select("doc_id", held_out("doc_id", 4).alias("held_out"), "score",
                         (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def mix_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the mix takes each document, and its source's target."""
    return mixing.draw_copies(read_documents(spark, data_dir))


def formatted_chat_digests(rows: DataFrame) -> DataFrame:
    """Format a table with a row per turn and digest what is read back from the formatted texts."""
    made = chat.format_chats(chat.gather_conversations(rows))
    back = made.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
                       F.array_join(chat.trained_texts(F.col("pieces")), "").alias("trained"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"),
                       F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return simhash.find_near_duplicates(read_documents(spark, data_dir))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, one row for each of the two. Clean documents have no row."""
    found = decontaminate.find_benchmark_items(read_documents(spark, data_dir).select("doc_id", "text"),
                                               spark.read.parquet(table_path(data_dir, "benchmark")))
    return found.select("doc_id", F.inline("benchmark_items"))


def score_document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a language model that learned from six sevenths of them."""
    scored = hmm.score_texts(read_documents(spark, data_dir), ~held_out("doc_id", 7))
    return scored.select("doc_id", held_out("doc_id", 7).alias("held_out"), *scored.columns[1:])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 or more words that documents share with an earlier one."""
    return passages.find_repeated_passages(read_documents(spark, data_dir))


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every usable embedding, with a digest of the cluster's centroid."""
    found = centroids.cluster_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))


def encode_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the text that they decode to."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = read_documents(spark, data_dir).select("doc_id", "text")
    encoded = bpe.encode_texts(texts, vocabulary, fresh_output_dir(spark, "lexicon"))
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
                          F.sha2(bpe.decode_ids(F.col("token_ids"), vocabulary), 256).alias("decoded_sha256"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each source differs from the others of its language, and its most telling terms."""
    return divergence.audit_sources(read_documents(spark, data_dir))

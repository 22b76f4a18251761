"""The corpus operators applied to a folder of tables, one function per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aguacero.llm import (
    audit, decontamination, manifest, mixing, neighbours, packing, pii, quality, simhash, token_counts, toxicity, url_rules,
)
from aguacero.llm.samples import fold
from aguacero.sources.tables import read_table

# a document counts as toxic, or as good, from this probability on
ACCEPT = 0.7
# near-duplicates: words in a shingle, and fingerprint bits that may differ
SHINGLE, RADIUS = 4, 4


def _with_fold(scores: DataFrame, n: int, held_out: int) -> DataFrame:
    return scores.select("doc_id", (fold("doc_id", n) == held_out).alias("held_out"), "score",
                         (F.col("score") >= ACCEPT).cast("int").alias("predicted"),
                         *scores.columns[2:])


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with its offending sentences; a third of the labels is held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id", 3) != 1)
    return _with_fold(toxicity.score_documents(docs, toxicity.train(docs, labels)), 3, 1)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id", 4) != 2)
    return _with_fold(quality.score_documents(docs, quality.train(docs, labels)), 4, 2)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"), "vec_id % 100 = 0", k=10)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return simhash.group_documents(read_table(spark, data_dir, "documents"), SHINGLE, RADIUS)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, and which exceed a context of 4096 tokens."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), model, limit=4096)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to crawl: one top-level domain is blocked but for its English pages, another allows French."""
    rules = spark.sql("""
        select * from values ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
                             ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow') as rules(host, path, verdict)""")
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"), rules)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes, and into which shards."""
    return mixing.plan_mix(read_table(spark, data_dir, "documents")).drop("place")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold, exactly or with small edits."""
    return decontamination.find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of email addresses, network addresses, card and phone numbers in every document."""
    docs = read_table(spark, data_dir, "documents")
    return pii.report_personal_data(docs, pii.train(docs))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proofs of all documents, checked after a fifth of them has lost its capitals."""
    fifth = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return manifest.verify_manifest(manifest.build_manifest(read_table(spark, data_dir, "documents"), tampered=F.when(fifth, small)))


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each language, in every order of applying them."""
    return audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training windows of 1024 tokens."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), ranks)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

"""Ready-made runs of the operators over the tables under `root`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.llm import decontamination, divergence, line_dedup, mixing, pii, quality, secrets, simhash, suffix_dedup, token_counts, toxicity, warc
from kpiflow.llm.text import documents
from kpiflow.session import fresh_work_path


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the bytes left after removing every 50-byte string that an earlier document holds."""
    return suffix_dedup.digests(suffix_dedup.remove_repeats(documents(spark, root)))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, word for word or with other values."""
    return decontamination.leaked(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Spans of personal data in every document."""
    return pii.find(documents(spark, root))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """The pages written as WARC archives and read back, without payloads."""
    archives = warc.write(spark.read.parquet(f"{root}/pages.parquet"), fresh_work_path(spark, "archives"))
    return warc.read(archives).drop("payload", "url")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Spans of secrets in every document."""
    return secrets.find(documents(spark, root))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules."""
    return quality.judge(documents(spark, root))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels of those not held out."""
    return toxicity.score(documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))


def shared_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the blocks of lines that it shares with an earlier one."""
    return line_dedup.remove_shared_blocks(documents(spark, root)).select("doc_id", "lines_removed", "text")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The words that the mix takes from every document."""
    return mixing.mix(documents(spark, root))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprints of every document and the component of near-duplicates it belongs to."""
    return simhash.near_duplicates(documents(spark, root)).select("doc_id", "fingerprint", F.col("component_id"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How each source's vocabulary differs from the others of its language, and by which terms."""
    return divergence.audit(documents(spark, root))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The tokens of every document, and whether they exceed a context of 2048."""
    return token_counts.count(documents(spark, root))

"""The jobs of this package: functions of (spark, folder of tables) with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import bpe, contamination, line_dedup, ngram_join, page_text, personal_data, quality_rules, sentence_dedup, suffix_dedup


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def dedup_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the sentences of passages that an earlier document holds."""
    return sentence_dedup.dedup_passages(_table(spark, source_dir, "documents"))


def dedup_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that are at least 80% alike an earlier line."""
    return line_dedup.dedup_lines(_table(spark, source_dir, "documents"), percent=80)


def judge_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    judged = quality_rules.judge_documents(_table(spark, source_dir, "documents").select("doc_id", "text"))
    return judged.drop("text")


def encode_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    return bpe.token_digests(bpe.encode_documents(documents, bpe.word_tokenizer_path()))


def report_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document holds personal data or terms that reveal it."""
    return personal_data.personal_data_report(personal_data.find_personal_data(_table(spark, source_dir, "documents").select("doc_id", "text")))


def extract_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_pages(_table(spark, source_dir, "pages"))


def report_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document lies in 13-word phrases of the benchmark."""
    documents, benchmark = (_table(spark, source_dir, name) for name in ("documents", "benchmark"))
    return contamination.contamination_report(contamination.find_contamination(documents.select("doc_id", "text"), benchmark))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingle sets are at least 85% alike, by smallest id."""
    return ngram_join.similar_documents(_table(spark, source_dir, "documents"), words=4, percent=85)


def dedup_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier documents hold."""
    return suffix_dedup.removal_digests(suffix_dedup.find_repeats(_table(spark, source_dir, "documents"), length=50))

"""Queries that apply the operators to a directory of corpus tables. Each is a function of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, substring_index

from tallygram.llm.documents import read_corpus
from tallygram.llm.line_dedup import deduplicate_lines
from tallygram.llm.main_text import extract_main_text
from tallygram.llm.mixing import plan_mix
from tallygram.llm.packing import build_packing_manifest
from tallygram.llm.quality import score_quality
from tallygram.llm.quality_ranker import rank_by_labels
from tallygram.llm.simhash import near_duplicate_groups
from tallygram.llm.toxicity import learn_lexicon, score_toxicity
from tallygram.llm.url_filter import (
    UrlRule,
    has_spam_word,
    classify_urls,
    label_by_content,
)
from tallygram.llm.warc import extract_page_id, salvage_archives, write_archives
from tallygram.workspace import new_folder_path

URL_RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

N_FOLDS = 5


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within 3 edits or 5% of an earlier line, and report where the retained occurrences are."""
    return deduplicate_lines(read_corpus(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk after packing into 2,048-token sequences."""
    return build_packing_manifest(read_corpus(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality signals, votes, posterior quality and verdict for each document."""
    return score_quality(read_corpus(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of copies and words sampled from each document for a source mix weighted 5, 2, 1."""
    return plan_mix(read_corpus(spark, data_dir, "documents")).withColumn(
        "taken", col("copies") * col("size")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained without the labels of the 20% ``held_out`` fold."""
    docs = read_corpus(spark, data_dir, "documents")
    lexicon = learn_lexicon(
        docs, read_corpus(spark, data_dir, "labels").where(~_is_held_out())
    )
    return score_toxicity(docs, lexicon).select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a ranker trained without the labels of the 20% ``held_out`` fold."""
    train_labels = read_corpus(spark, data_dir, "labels").where(~_is_held_out())
    scores = rank_by_labels(
        read_corpus(spark, data_dir, "documents"), train_labels
    ).scores
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % N_FOLDS == 0


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allow or block, falling back to spam words and junk content if no rule matches."""
    labelled = label_by_content(read_corpus(spark, data_dir, "pages"), URL_RULES)
    return classify_urls(labelled, has_spam_word() | col("junk"), URL_RULES)


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to ``<output>/archives``, index them in ``<output>/index``, and return each record's metadata."""
    output = output or new_folder_path(spark, "archived-pages")
    write_archives(read_corpus(spark, data_dir, "pages"), f"{output}/archives")
    return salvage_archives(
        spark, f"{output}/archives", f"{output}/index", payloads=False
    ).records.select(
        extract_page_id("warc-record-id").alias("page_id"),
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        col("fields")["warc-type"].alias("record_type"),
        extract_page_id("warc-refers-to").alias("refers_to"),
    )

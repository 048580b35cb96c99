"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=hdfs:///tmp/tallygram corpus_pipeline.py DATA_DIR OUTPUT

Each stage writes a Parquet table that the next stage reads. Rerunning with the ``output`` of an interrupted run
resumes after the last completed stage, but fails if a table was built from different input or settings. Null ids and
texts, duplicate rows and empty tables are handled as documented by each stage's operator. Columns outside the
``documents`` schema are dropped.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallygram import files
from tallygram.llm.documents import read_corpus
from tallygram.llm.edit_budget import EditJoinSettings
from tallygram.llm.line_dedup import remove_repeated_lines
from tallygram.llm.mixing import MixSettings, mix_sources
from tallygram.llm.packing import (
    SEQUENCE_TOKENS,
    build_packing_manifest,
    build_training_sequences,
)
from tallygram.llm.quality import KEEP_THRESHOLD, RULES, keep_good_documents
from tallygram.llm.simhash import SimHashSettings, drop_near_duplicates
from tallygram.llm.tokens import WORD_BPE
from tallygram.session import build_session
from tallygram.sinks.publish import publishing
from tallygram.task_files import listing_digest
from tallygram.workspace import new_folder_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
ORIGIN = "_ORIGIN.json"

# Operator arguments for each stage.
SETTINGS = {
    "quality_rules": (RULES, KEEP_THRESHOLD),
    "line_dedup": (EditJoinSettings(),),
    "simhash_near_dedup": (SimHashSettings(),),
    "source_mixing": (MixSettings(),),
    "packing": (SEQUENCE_TOKENS, WORD_BPE),
}


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null, empty or very short text."""
    return keep_good_documents(docs.select(COLUMNS), *SETTINGS["quality_rules"])


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each line and recompute ``n_chars``. Documents with no lines left are dropped."""
    deduplicated_df = remove_repeated_lines(
        docs.select(COLUMNS), *SETTINGS["line_dedup"]
    )
    return deduplicated_df.withColumn("n_chars", length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of SimHash near duplicates.

    Exact duplicates form such a group, as do all texts with no words. Empty input produces empty output.
    """
    return drop_near_duplicates(docs.select(COLUMNS), *SETTINGS["simhash_near_dedup"])


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, emitting each zero to three times with its original id.

    Null counts as a separate source, and null text has no words. Duplicate rows get the same number of copies.
    Empty input produces empty output.
    """
    return mix_sources(docs.select(COLUMNS), *SETTINGS["source_mixing"])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the manifest that assigns each document chunk a position in a 2,048-token sequence.

    Each copy of a document is packed independently. Null or empty text counts as one token, null ids are passed
    through, and empty input produces empty output.
    """
    return build_packing_manifest(docs, *SETTINGS["packing"])


def fill_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the padded token id sequences for the layout produced by ``pack``."""
    return build_training_sequences(docs, *SETTINGS["packing"])


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    *,
    sequences: bool = False,
) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each under ``output`` or in the shared workspace.

    Returns the last stage's result. With ``sequences``, also writes the token ids to ``<output>/sequences``.
    """
    output = output or new_folder_path(spark, "corpus-pipeline")
    provenance = {"documents": listing_digest(spark, f"{sf_dir}/documents.parquet")}
    tables = [read_corpus(spark, sf_dir, "documents")]
    for name, stage in STAGES:
        provenance[name] = repr(SETTINGS[name])
        tables.append(
            _load_or_compute_stage(
                stage, tables[-1], sf_dir, f"{output}/{name}", provenance
            )
        )
    if sequences:
        _load_or_compute_stage(
            fill_sequences, tables[-2], sf_dir, f"{output}/sequences", provenance
        )
    return tables[-1]


def _load_or_compute_stage(
    stage: Callable[..., DataFrame],
    docs: DataFrame,
    sf_dir: str,
    table: str,
    provenance: dict,
) -> DataFrame:
    """Load a stage's table, computing it first if missing. Fails if an existing table does not match ``provenance``."""
    spark = docs.sparkSession
    if not files.exists(spark, table):
        with publishing(spark, table) as publication:
            stage(spark, docs, sf_dir).write.parquet(publication.draft)
            files.write_text(
                spark, f"{publication.draft}/{ORIGIN}", json.dumps(provenance)
            )
    provenance_path = f"{table}/{ORIGIN}"
    if (
        not files.exists(spark, provenance_path)
        or json.loads(files.read_text(spark, provenance_path)) != provenance
    ):
        raise FileExistsError(
            f"{table} was made from other documents or settings; choose another output"
        )
    return spark.read.parquet(table)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for the table of each stage")
    parser.add_argument(
        "--sequences", action="store_true", help="also write the padded token ids"
    )
    arguments = parser.parse_args()
    run(
        build_session(),
        arguments.data_dir,
        arguments.output,
        sequences=arguments.sequences,
    )

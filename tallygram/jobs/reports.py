"""The seven report jobs. Each reads text files and publishes a directory of text files.

A job is a small immutable specification of its inputs and parameters::

    report = InvertedIndex("hdfs:///titles", min_docs=10).run(spark, "hdfs:///reports/index-")

The output directory contains the report's part files, the malformed input lines under ``_rejected``
and the job configuration in ``_MANIFEST.json``.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import ClassVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallygram import files
from tallygram.functions.text import LINE_START
from tallygram.operators import blocking, index, ngrams, posts, search, terms, users
from tallygram.operators.aggregates import IdRange
from tallygram.sinks import layouts
from tallygram.sinks.publish import WriteMode, publishing
from tallygram.sinks.text import (
    format_key_value_line,
    text_sort_key,
    write_key_values,
    write_keys,
)
from tallygram.sources import dumps
from tallygram.sources.faults import rejected, validate_rows
from tallygram.sources.lines import (
    extract_name_mentions,
    parse_numbered_lines,
    read_lines,
)
from tallygram.workspace import materialize, materialize_with_stats

MANIFEST_FILE = "_MANIFEST.json"
REJECTED_DIR = "_rejected"

_HITS_PER_TASK = 1_000_000

# Default search terms and id ranges for the standard reports.
SEARCH_WORD = "The"
PROBE_NAME = "Zoéra T. Valdrimek"
STATISTICS_OWNER_RANGE = (-99, 99)
ACTIVITY_OWNER_RANGE = (20, 40)


@dataclass(frozen=True)
class Report:
    """A published report: its path, its typed rows, and the backup path of any report it replaced."""

    path: str
    rows: DataFrame
    retired: str


@dataclass(frozen=True)
class ReportJob(ABC):
    """Base class for jobs that read ``source``, a UTF-8 text file or directory. ``strict`` fails on malformed lines."""

    name: ClassVar[str]
    mode: ClassVar[WriteMode] = WriteMode.TIMESTAMPED

    source: str
    strict: bool = field(default=False, kw_only=True)

    def run(
        self, spark: SparkSession, output: str, mode: WriteMode | None = None
    ) -> Report:
        """Publish the report to ``output``. ``mode`` overrides the job's default write mode."""
        with publishing(spark, output, mode or self.mode) as target:
            inputs = self.read(spark)
            inputs_to_validate = [df for df in inputs if "fault" in df.columns]
            valid_inputs = [
                (
                    validate_rows(df, strict=self.strict)
                    if df in inputs_to_validate
                    else df
                )
                for df in inputs
            ]
            with _write_quarantine_in_background(
                [] if self.strict else inputs_to_validate, target.draft
            ):
                df = self.hold(self.compute(*valid_inputs))
                self.write(df, target.draft)
            files.write_text(spark, f"{target.draft}/{MANIFEST_FILE}", self.manifest())
        return Report(target.path, df, target.retired)

    def hold(self, df: DataFrame) -> DataFrame:
        """Materialize the result so the writer and the caller do not recompute it."""
        return materialize(df)

    def manifest(self) -> str:
        """Serialize the job name and settings to JSON."""
        return json.dumps({"job": self.name, **asdict(self)}, sort_keys=True)

    def read(self, spark: SparkSession) -> list[DataFrame]:
        """Read the inputs for ``compute``. Inputs that may contain malformed lines have a ``fault`` column."""
        return [read_lines(spark, self.source)]

    @abstractmethod
    def compute(self, *inputs: DataFrame) -> DataFrame:
        """Compute the report from the valid input rows."""

    @abstractmethod
    def write(self, df: DataFrame, path: str) -> None:
        """Write the report as text files."""


@contextmanager
def _write_quarantine_in_background(
    inputs: Sequence[DataFrame], draft: str
) -> Iterator[None]:
    """Write malformed lines in the background, using cores left idle while the ``with`` block writes ``draft``."""
    if not inputs:
        yield
        return
    rejected_df = reduce(DataFrame.union, map(rejected, inputs))
    temp_path = draft + REJECTED_DIR
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            inheritable_thread_target(rejected_df.sparkSession)(
                rejected_df.write.parquet
            ),
            temp_path,
        )
        yield
    future.result()
    files.rename(rejected_df.sparkSession, temp_path, f"{draft}/{REJECTED_DIR}")


@dataclass(frozen=True)
class DocumentFrequency(ReportJob):
    """Count the lines containing each term, or its total occurrences if ``per_record`` is false."""

    name = "document_frequency"
    mode = WriteMode.FAIL_IF_PRESENT

    per_record: bool = True

    def compute(self, lines: DataFrame) -> DataFrame:
        return terms.document_frequency(lines, per_record=self.per_record)

    def write(self, df: DataFrame, path: str) -> None:
        write_key_values(df.toDF("key", "value"), path)


@dataclass(frozen=True)
class _NumberedLinesJob(ReportJob, ABC):
    """Base class for jobs that read ``id:text`` lines. The text ends at a second colon unless ``full_text`` is set."""

    full_text: bool = field(default=False, kw_only=True)

    def lines(self, spark: SparkSession) -> DataFrame:
        return read_lines(spark, self.source)

    def read(self, spark: SparkSession) -> list[DataFrame]:
        parsed = parse_numbered_lines(self.lines(spark))
        return [
            parsed.withColumn("text", col("full_text")) if self.full_text else parsed
        ]


@dataclass(frozen=True)
class WordSearch(_NumberedLinesJob):
    """Find the ids of lines with a case-insensitive whole-word match, preserving line order within each file.

    ``files_in_order`` also orders the results by file name, at the cost of a sort.
    """

    name = "word_search"

    word: str = SEARCH_WORD
    tokenized: bool = False
    files_in_order: bool = False

    def lines(self, spark: SparkSession) -> DataFrame:
        return read_lines(spark, self.source, with_splits=True)

    def compute(self, documents: DataFrame) -> DataFrame:
        hits = search.filter_by_word(
            documents, "text", self.word, tokenized=self.tokenized
        )
        if not self.files_in_order:
            return materialize(hits.select("doc_id"))
        indexed_hits = materialize_with_stats(
            hits.selectExpr("doc_id", "split", "monotonically_increasing_id() AS row")
        )
        df = (
            indexed_hits.rows.coalesce(1)
            if indexed_hits.count <= _HITS_PER_TASK
            else indexed_hits.rows
        )
        return df.orderBy("split", "row").select("doc_id")

    def hold(self, df: DataFrame) -> DataFrame:
        """Return the result unchanged, since ``compute`` already materializes the hits."""
        return df

    def write(self, df: DataFrame, path: str) -> None:
        write_keys(df, path, "doc_id")


@dataclass(frozen=True)
class InvertedIndex(_NumberedLinesJob):
    """Build a sorted posting list for each term that occurs in at least ``min_docs`` documents."""

    name = "inverted_index"

    min_docs: int = index.MIN_DOCUMENTS

    def compute(self, documents: DataFrame) -> DataFrame:
        return index.inverted_index(documents, self.min_docs)

    def hold(self, df: DataFrame) -> DataFrame:
        """Skip materialization: posting lists can be huge, and the underlying postings are already materialized."""
        return df

    def write(self, df: DataFrame, path: str) -> None:
        df.toDF("key", "value").select(format_key_value_line()).write.text(path)


@dataclass(frozen=True)
class NameBlocking(ReportJob):
    """List the members of every author-name block that contains the probe name."""

    name = "name_blocking"

    probe: str | None = PROBE_NAME

    def compute(self, lines: DataFrame) -> DataFrame:
        return blocking.blocks_containing(extract_name_mentions(lines), self.probe)

    def write(self, df: DataFrame, path: str) -> None:
        write_key_values(df.toDF("key", "value"), path, ["key", "value"])


@dataclass(frozen=True)
class UserPostStats(ReportJob):
    """Compute six post statistics for each owner in an id range, from an XML dump."""

    name = "user_post_stats"
    mode = WriteMode.REPLACE

    id_range: IdRange | None = STATISTICS_OWNER_RANGE
    fill: float | None = posts.MISSING_VALUE
    against: str = "body_len"

    def read(self, spark: SparkSession) -> list[DataFrame]:
        dump = _read_dump(
            spark, self.source, dumps.POST_CONTENT, "owner_user_id", self.id_range
        )
        return [
            materialize(
                posts.post_features(dump, self.fill).drop("title", "body", "clean_body")
            )
        ]

    def compute(self, features: DataFrame) -> DataFrame:
        return layouts.metrics_long(
            posts.feature_statistics(
                features.where("user_id IS NOT NULL"), self.against
            )
        )

    def write(self, df: DataFrame, path: str) -> None:
        write_key_values(
            layouts.format_metrics(df),
            path,
            [text_sort_key("user_id"), layouts.metric_order()],
        )


@dataclass(frozen=True)
class UserActivity(ReportJob):
    """Report post count, mean score, name and up-votes for each owner in an id range, from two XML dumps."""

    name = "user_activity"

    users_source: str
    id_range: IdRange | None = ACTIVITY_OWNER_RANGE

    def read(self, spark: SparkSession) -> list[DataFrame]:
        return [
            materialize(
                _read_dump(
                    spark,
                    self.source,
                    (dumps.OWNER, dumps.SCORE),
                    "owner_user_id",
                    self.id_range,
                )
            ),
            materialize(
                _read_dump(
                    spark,
                    self.users_source,
                    dumps.USER_SCHEMA,
                    "user_id",
                    self.id_range,
                )
            ),
        ]

    def compute(self, post_dump: DataFrame, user_dump: DataFrame) -> DataFrame:
        activity = layouts.format_activity(users.user_activity(post_dump, user_dump))
        return activity.select(
            *users.ACTIVITY_COLUMNS, format_key_value_line().alias("report_line")
        )

    def write(self, df: DataFrame, path: str) -> None:
        write_keys(df.orderBy(text_sort_key("user_id")), path, "report_line")


@dataclass(frozen=True)
class FrequentNgrams(ReportJob):
    """Find the word n-grams that occur at least ``min_count`` times."""

    name = "frequent_ngrams"

    sizes: Sequence[int] = ngrams.SIZES
    min_count: int = ngrams.MIN_OCCURRENCES
    start: str | None = LINE_START

    def compute(self, lines: DataFrame) -> DataFrame:
        return ngrams.frequent_ngrams(
            lines, sizes=self.sizes, min_count=self.min_count, start=self.start
        )

    def write(self, df: DataFrame, path: str) -> None:
        write_key_values(layouts.format_ngrams(df), path, ["ngram"])


JOBS: dict[str, type[ReportJob]] = {
    job.name: job
    for job in (
        DocumentFrequency,
        WordSearch,
        InvertedIndex,
        NameBlocking,
        UserPostStats,
        UserActivity,
        FrequentNgrams,
    )
}


def _read_dump(
    spark: SparkSession,
    path: str,
    schema: Sequence[dumps.Attribute],
    id_column: str,
    id_range: IdRange | None,
) -> DataFrame:
    """Parse a dump, keeping rows within ``id_range`` for the report and malformed lines for quarantine."""
    parsed = dumps.parse_rows(read_lines(spark, path), schema)
    if id_range:
        parsed = parsed.where(
            col("fault").isNotNull() | col(id_column).between(*id_range)
        )
    return parsed.withColumn("line", expr("if(fault IS NULL, NULL, line)"))

"""Build a table of question-and-answer threads from an XML dump of posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, unix_millis

from tallygram.functions.numbers import parse_integer
from tallygram.sinks.publish import publishing
from tallygram.sources.archive import archive_text_files
from tallygram.sources.dumps import CREATED_AT, POST_ID, TITLE, Attribute, parse_rows
from tallygram.sources.faults import validate_rows
from tallygram.workspace import materialize

# PostTypeId values.
QUESTION, ANSWER = 1, 2

# Read these as strings so that a malformed value becomes null instead of rejecting the whole record.
_NUMERIC_ATTRIBUTES = {
    "PostTypeId": "kind",
    "ParentId": "parent_id",
    "OwnerUserId": "owner",
    "Score": "score",
}
_SCHEMA = (
    POST_ID.as_required(),
    TITLE,
    CREATED_AT,
    *(Attribute(*names) for names in _NUMERIC_ATTRIBUTES.items()),
)


def build_question_threads(records: DataFrame) -> DataFrame:
    """Return one row per question id, including ids only referenced by answers, using each post's last line.

    ``found`` indicates whether the question is in the input. The best answer has the highest score, with ties broken
    by lowest id. ``wait_ms`` is the time from the question to its earliest answer.
    """
    version = struct(
        "line_id",
        *_NUMERIC_ATTRIBUTES.values(),
        "title",
        unix_millis("created_at").alias("at"),
    )
    posts = materialize(
        records.groupBy("post_id")
        .agg(F.max(version).alias("last"))
        .select("post_id", "last.*")
    )
    questions = posts.where(f"kind = {QUESTION}").selectExpr(
        "post_id AS question_id", "true AS found", "title", "at"
    )
    answers = (
        posts.where(f"kind = {ANSWER} AND parent_id IS NOT NULL")
        .groupBy(col("parent_id").alias("question_id"))
        .agg(
            expr("count(1) AS answers"),
            expr("count(DISTINCT owner) AS answerers"),
            expr(
                "-max(struct(score, -post_id AS reversed)).reversed AS best_answer_id"
            ),
            expr("min(at) AS answered_at"),
        )
    )
    return questions.join(answers, "question_id", "full").selectExpr(
        "question_id",
        "coalesce(found, false) AS found",
        "title",
        "coalesce(answers, 0) AS answers",
        "coalesce(answerers, 0) AS answerers",
        "best_answer_id",
        "answered_at - at AS wait_ms",
    )


def publish_threads(
    lines: DataFrame, output: str, *, strict: bool = False
) -> DataFrame:
    """Publish ``threads`` and ``quarantine`` tables from a dump's lines to a new directory and return ``threads``.

    Rows that are truncated or lack an integer id are quarantined, or fail the job if ``strict`` is set.
    """
    with publishing(lines.sparkSession, output) as target:
        records = validate_rows(
            parse_rows(lines, _SCHEMA), f"{target.draft}/quarantine", strict=strict
        )
        numeric_columns = {
            name: parse_integer(col(name)) for name in _NUMERIC_ATTRIBUTES.values()
        }
        threads = build_question_threads(records.withColumns(numeric_columns))
        threads.write.parquet(f"{target.draft}/threads")
    return lines.sparkSession.read.schema(threads.schema).parquet(
        f"{target.path}/threads"
    )


def publish_threads_of_files(
    spark: SparkSession, source: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Run ``publish_threads`` on a text file or directory, numbering lines in file name order."""
    return publish_threads(archive_text_files(spark, source), output, strict=strict)

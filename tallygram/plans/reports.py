"""End-to-end report jobs, run with default settings on archived line tables.

The jobs read text files, so each query first restores those files from its source table.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallygram import files
from tallygram.jobs import reports, runner
from tallygram.jobs.revisions import StatisticsReport
from tallygram.jobs.threads import publish_threads
from tallygram.plans import sql
from tallygram.sinks.publish import publishing
from tallygram.sources.archive import restore_text_files
from tallygram.sources.tables import read_table
from tallygram.workspace import new_folder_path, scratch_folder

# Maps each job's input settings to their source tables.
JOB_INPUTS = {
    "document_frequency": {"source": "title_lines"},
    "word_search": {"source": "numbered_titles"},
    "inverted_index": {"source": "numbered_titles"},
    "name_blocking": {"source": "name_lines"},
    "user_post_stats": {"source": "post_dump"},
    "user_activity": {"source": "post_dump", "users_source": "user_dump"},
    "frequent_ngrams": {"source": "abstract_lines"},
}

# In replace_report, the first version covers the lines received before this cutoff.
FIRST_REPORT_UNTIL = datetime(2025, 7, 1, tzinfo=UTC)


def ensure_text_files(
    spark: SparkSession,
    data_dir: str,
    table: str,
    path: str | None = None,
    *,
    ordered: bool = False,
) -> str:
    """Restore a table's lines as text files and return the directory, reusing ``path`` if it already exists."""
    path = path or new_folder_path(spark, table)
    if not files.exists(spark, path):
        with publishing(spark, path) as folder:
            restore_text_files(
                read_table(spark, data_dir, table, spread=not ordered),
                folder.draft,
                ordered=ordered,
            )
    return path


def _prepare_job_settings(
    spark: SparkSession, data_dir: str, job: str, folder: str
) -> dict[str, object]:
    """Restore a job's inputs under ``folder`` and return its settings. Only word search depends on line order."""
    ordered = job == reports.WordSearch.name
    input_paths = {
        setting: ensure_text_files(
            spark,
            data_dir,
            table,
            f"{folder}/{'ordered_' * ordered}{table}",
            ordered=ordered,
        )
        for setting, table in JOB_INPUTS[job].items()
    }
    # An archived file may be split across several restored files.
    return {**input_paths, "files_in_order": True} if ordered else input_paths


def _run_job(
    job: type[reports.ReportJob], spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    with scratch_folder(spark, "restored") as folder:
        settings = _prepare_job_settings(spark, data_dir, job.name, folder)
        return (
            job(**settings).run(spark, output or new_folder_path(spark, job.name)).rows
        )


def document_frequency(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the titles that contain each term."""
    return _run_job(reports.DocumentFrequency, spark, data_dir, output)


DOCUMENT_FREQUENCY_SQL = f"""
SELECT term, count(*) AS doc_freq FROM (SELECT unnest({sql.distinct_terms("line")}) AS term FROM title_lines) GROUP BY term
"""


def word_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the ID of each numbered line containing the word "The", ignoring any text after a second colon."""
    return _run_job(reports.WordSearch, spark, data_dir, output)


WORD_SEARCH_SQL = f"SELECT doc_id FROM {sql.NUMBERED_TITLES} WHERE contains(' ' || upper(text) || ' ', ' THE ')"


def inverted_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a sorted posting list for each term that occurs in more than three documents."""
    return _run_job(reports.InvertedIndex, spark, data_dir, output)


INVERTED_INDEX_SQL = f"""
SELECT term, string_agg(doc_id::VARCHAR, ',' ORDER BY doc_id) AS doc_ids
FROM {sql.POSTINGS} GROUP BY term HAVING count(*) > 3
"""


def name_blocking(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return all names that share a blocking key with the probe name."""
    return _run_job(reports.NameBlocking, spark, data_dir, output)


NAME_BLOCKING_SQL = f"""
SELECT block_key, name FROM {sql.blocks(sql.NAMES)}
QUALIFY bool_or(name = 'Zoéra T. Valdrimek') OVER (PARTITION BY block_key)
"""


def user_post_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute six metrics from the post dump for owner IDs -99 to 99, with one row per owner and metric."""
    return _run_job(reports.UserPostStats, spark, data_dir, output)


USER_POST_STATS_SQL = f"""
WITH posts AS (SELECT * FROM {sql.DUMP_POSTS} WHERE NOT bad_content AND owner_user_id BETWEEN -99 AND 99)
SELECT * FROM {sql.unpivot_metrics(sql.owner_statistics("posts"))}
"""


def user_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the post and user dumps to report post count, mean score, name and upvotes for owner IDs 20 to 40."""
    return _run_job(reports.UserActivity, spark, data_dir, output)


USER_ACTIVITY_SQL = f"SELECT * FROM {sql.activity(sql.DUMP_POSTS, sql.DUMP_USERS)} WHERE user_id BETWEEN 20 AND 40"


def frequent_ngrams(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the 2-, 3- and 4-grams that occur more than 1,000 times in the abstracts."""
    return _run_job(reports.FrequentNgrams, spark, data_dir, output)


FREQUENT_NGRAMS_SQL = f"""
SELECT ngram, count(*) AS occurrences FROM {sql.ngrams("abstract_lines")} GROUP BY ngram HAVING count(*) > 1000
"""


def run_jobs_with_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all seven reports to one directory across two runs and return the line count of each.

    The first run stops after three jobs. The second requests all seven, skips the three completed jobs and runs
    the rest. Repeated calls with the same ``output`` are idempotent.
    """
    output_dir = output or new_folder_path(spark, "reports")
    settings = {
        job: _prepare_job_settings(spark, data_dir, job, f"{output_dir}/input")
        for job in JOB_INPUTS
    }
    runner.run_jobs(spark, dict(list(settings.items())[:3]), output_dir)
    return runner.count_report_lines(
        spark, runner.run_jobs(spark, settings, output_dir)
    )


RUN_JOBS_WITH_RESTART_SQL = f"""
SELECT 'document_frequency' AS job, count(*) AS report_lines FROM ({DOCUMENT_FREQUENCY_SQL})
UNION ALL SELECT 'word_search', count(*) FROM ({WORD_SEARCH_SQL})
UNION ALL SELECT 'inverted_index', count(*) FROM ({INVERTED_INDEX_SQL})
UNION ALL SELECT 'name_blocking', count(*) FROM ({NAME_BLOCKING_SQL})
UNION ALL SELECT 'user_post_stats', count(*) FROM ({USER_POST_STATS_SQL})
UNION ALL SELECT 'user_activity', count(*) FROM ({USER_ACTIVITY_SQL})
UNION ALL SELECT 'frequent_ngrams', count(*) FROM ({FREQUENT_NGRAMS_SQL})
"""


def replace_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all owners' statistics up to mid-2025, overwrite them using the full dump, and return the diff."""
    dump_df = read_table(spark, data_dir, "post_dump", spread=True)
    report = StatisticsReport(spark, output or new_folder_path(spark, "statistics"))
    with scratch_folder(spark, "restored") as folder:
        report.publish(
            restore_text_files(
                dump_df.where(col("received_at") < FIRST_REPORT_UNTIL),
                f"{folder}/earlier",
            )
        )
        return report.revise(restore_text_files(dump_df, f"{folder}/all"))


def question_threads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each question in the post dump with its answers, best answer and time to first answer."""
    dump_df = read_table(spark, data_dir, "post_dump", spread=True)
    return publish_threads(dump_df, output or new_folder_path(spark, "threads"))

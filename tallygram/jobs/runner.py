"""Run multiple report jobs under one root directory, with support for resuming interrupted runs.

The manifest inside a report is the job's completion marker. Both are committed by a single rename, so
a published report always has a manifest, and a manifest always indicates a complete report.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tallygram import files
from tallygram.jobs.reports import JOBS, MANIFEST_FILE, ReportJob
from tallygram.workspace import get_shared_folder


def run_jobs(
    spark: SparkSession,
    settings: Mapping[str, Mapping[str, Any]],
    root: str,
    concurrency: int = 4,
) -> dict[str, str]:
    """Run the jobs configured in ``settings`` and return their report paths by job name.

    Jobs already published under ``root`` with the same settings are skipped. The rest run in their
    default write mode, up to ``concurrency`` at a time. A failure does not stop the remaining jobs;
    all failures are raised together at the end as an ``ExceptionGroup``.
    """
    unknown_jobs = sorted(set(settings) - set(JOBS))
    if unknown_jobs:
        raise ValueError(f"unknown jobs {unknown_jobs}; choose from {sorted(JOBS)}")
    jobs = [JOBS[name](**kwargs) for name, kwargs in settings.items()]
    get_shared_folder(spark)

    def ensure_published(job: ReportJob) -> str:
        return (
            find_published_report(spark, job, root)
            or job.run(spark, f"{root}/{job.name}").path
        )

    with ThreadPoolExecutor(concurrency) as pool:
        futures = {
            job.name: pool.submit(
                inheritable_thread_target(spark)(ensure_published), job
            )
            for job in jobs
        }
    failures = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    if failures:
        raise ExceptionGroup(
            f"failed jobs: {', '.join(failures)}", list(failures.values())
        )
    return {name: future.result() for name, future in futures.items()}


def find_published_report(spark: SparkSession, job: ReportJob, root: str) -> str | None:
    """Return the report directory under ``root`` whose manifest matches ``job``, or None."""
    for name in files.list_names(spark, root):
        manifest_path = f"{root}/{name}/{MANIFEST_FILE}"
        if re.fullmatch(rf"{job.name}[0-9_]*", name) and files.exists(
            spark, manifest_path
        ):
            if files.read_text(spark, manifest_path) == job.manifest():
                return f"{root}/{name}"
    return None


def count_report_lines(
    spark: SparkSession, report_paths: Mapping[str, str]
) -> DataFrame:
    """Count the lines in each report published by ``run_jobs``, returning ``job`` and ``report_lines``."""
    counts = (
        spark.read.text(path).select(
            lit(name).alias("job"), expr("count(1) AS report_lines")
        )
        for name, path in report_paths.items()
    )
    return reduce(DataFrame.union, counts)

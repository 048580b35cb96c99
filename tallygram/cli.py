"""Command-line interface: ``python -m tallygram``, or ``spark-submit tallygram/__main__.py`` on a cluster."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import MISSING, fields
from pathlib import Path

from tallygram.jobs.reports import JOBS, ReportJob
from tallygram.jobs.runner import run_jobs
from tallygram.jobs.standing import (
    compact_history,
    extend_history,
    open_history,
    rank_posts_against_history,
    upsert_users,
    store_history,
)
from tallygram.jobs.threads import publish_threads_of_files
from tallygram.operators.bitmaps import BitmapIndex, search_bitmaps, write_bitmap_index
from tallygram.plans.catalogue import discover_queries
from tallygram.session import build_session
from tallygram.sinks.clustering import cluster_table
from tallygram.sinks.publish import WriteMode
from tallygram.sinks.text import read_key_values
from tallygram.sinks.versions import VersionedReport
from tallygram.sources.archive import archive_text_files
from tallygram.sources.gzip_lines import ingest_gzip


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Exceptions propagate, so a failure exits with a non-zero status."""
    options = _build_parser().parse_args(argv)
    options.action(options)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallygram")
    subparsers = parser.add_subparsers(dest="command", required=True)
    for job_cls in JOBS.values():
        _add_job_arguments(
            subparsers.add_parser(job_cls.name, help=_get_doc_summary(job_cls)), job_cls
        )

    run_parser = subparsers.add_parser(
        "run", help="Run several report jobs, skipping those that have finished."
    )
    run_parser.add_argument(
        "settings",
        type=Path,
        help='a local JSON file: {"<job>": {"source": "...", ...}, ...}',
    )
    run_parser.add_argument(
        "root", help="the folder under which the reports are published"
    )
    run_parser.set_defaults(action=_run_jobs)

    threads_parser = subparsers.add_parser(
        "threads", help="Join the answers of an XML dump to their questions."
    )
    threads_parser.add_argument("source")
    threads_parser.add_argument("output")
    threads_parser.add_argument("--strict", action="store_true")
    threads_parser.set_defaults(action=_threads)

    archive_parser = subparsers.add_parser(
        "archive", help="Load text files into a line table."
    )
    archive_parser.add_argument("source")
    archive_parser.add_argument("table")
    archive_parser.set_defaults(action=_archive)

    table_actions = (
        _gunzip,
        _cluster,
        _store_history,
        _standing,
        _extend_history,
        _compact_history,
    )
    for action in (
        *table_actions,
        _index,
        _search,
        _compact_index,
        _publish,
        _roll_back,
        _versions,
        _changes,
    ):
        _add_command_arguments(
            subparsers.add_parser(
                action.__name__[1:].replace("_", "-"), help=_get_doc_summary(action)
            ),
            action,
        )

    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query over a folder of Parquet tables."
    )
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument("result", help="a new folder for the result, as Parquet")
    query_parser.add_argument(
        "--output",
        help="a folder for the tables or models that the query stores, if any",
    )
    query_parser.set_defaults(action=_run_query)

    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        action=_list_queries
    )
    return parser


def _add_job_arguments(
    parser: argparse.ArgumentParser, job_cls: type[ReportJob]
) -> None:
    """Add a job's required fields as positional arguments and the rest as options.

    Boolean fields become flags; other non-string options are parsed as JSON.
    """
    for field in fields(job_cls):
        flag = "--" + field.name.replace("_", "-")
        if field.default is MISSING:
            parser.add_argument(field.name)
        elif isinstance(field.default, bool):
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=field.default
            )
        else:
            parse = str if isinstance(field.default, str) else json.loads
            default_json = json.dumps(field.default, ensure_ascii=False)
            parser.add_argument(
                flag, type=parse, default=field.default, help=f"default: {default_json}"
            )
    parser.add_argument("output")
    parser.add_argument(
        "--mode", choices=[mode.value for mode in WriteMode], default=job_cls.mode.value
    )
    parser.set_defaults(action=_run_job)


def _add_command_arguments(
    parser: argparse.ArgumentParser, action: Callable[..., None]
) -> None:
    """Add a function's parameters as positional arguments, or as options if they have a default."""
    parameters = inspect.signature(action).parameters
    for name, parameter in parameters.items():
        parser.add_argument(
            name if parameter.default is parameter.empty else f"--{name}"
        )
    parser.set_defaults(
        action=lambda options: action(
            **{name: getattr(options, name) for name in parameters}
        )
    )


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _run_job(options: argparse.Namespace) -> None:
    job_cls = JOBS[options.command]
    settings = {field.name: getattr(options, field.name) for field in fields(job_cls)}
    print(
        job_cls(**settings)
        .run(build_session(), options.output, WriteMode(options.mode))
        .path
    )


def _run_jobs(options: argparse.Namespace) -> None:
    settings = json.loads(options.settings.read_text(encoding="utf-8"))
    for name, path in run_jobs(build_session(), settings, options.root).items():
        print(name, path, sep="\t")


def _threads(options: argparse.Namespace) -> None:
    publish_threads_of_files(
        build_session(), options.source, options.output, strict=options.strict
    )


def _archive(options: argparse.Namespace) -> None:
    archive_text_files(build_session(), options.source).write.parquet(options.table)


def _gunzip(source: str, table: str, index: str | None = None) -> None:
    """Load a directory of gzip files into a table of numbered lines, using multiple tasks per file."""
    ingest_gzip(build_session(), source, table, index)


def _cluster(
    source: str, table: str, key: str, first_column: str, second_column: str
) -> None:
    """Deduplicate a Parquet table by key and cluster it so that range filters on either column read few files."""
    cluster_table(build_session(), source, table, (first_column, second_column), key)


def _store_history(posts: str, users: str, history: str) -> None:
    """Store post scores and users as history tables bucketed by user id."""
    store_history(*map(build_session().read.parquet, (posts, users)), history)


def _standing(history: str, batch: str, result: str) -> None:
    """Rank a batch of new posts against a stored history."""
    spark = build_session()
    rank_posts_against_history(
        open_history(spark, history), spark.read.parquet(batch)
    ).write.parquet(result)


def _extend_history(
    history: str, batch: str, label: str, users: str | None = None
) -> None:
    """Append new posts to a stored history and optionally upsert users. Idempotent per label."""
    spark = build_session()
    updated_history = extend_history(
        open_history(spark, history), spark.read.parquet(batch), label
    )
    if users:
        upsert_users(updated_history, spark.read.parquet(users), label)


def _compact_history(history: str, copy: str, buckets: str | None = None) -> None:
    """Write a compacted copy of a stored history, omitting files superseded by later loads."""
    compact_history(
        open_history(build_session(), history), copy, int(buckets) if buckets else None
    )


def _index(texts: str, index: str, label: str | None = None) -> None:
    """Build a bitmap index from a table of doc_id and text, or update an existing index if a label is given."""
    spark = build_session()
    if label:
        BitmapIndex(spark, index).update(label, spark.read.parquet(texts))
    else:
        write_bitmap_index(spark.read.parquet(texts), index)


def _search(index: str, searches: str, result: str) -> None:
    """Run a table of saved searches against a bitmap index."""
    spark = build_session()
    search_bitmaps(spark, index, spark.read.parquet(searches)).write.parquet(result)


def _compact_index(index: str, copy: str) -> None:
    """Write a single-segment copy of a bitmap index, omitting superseded and deleted documents."""
    BitmapIndex(build_session(), index).compact(copy)


def _publish(source: str, report: str, label: str | None = None) -> None:
    """Publish key-value text files as the next version of a report. Idempotent per label."""
    spark = build_session()
    print(
        VersionedReport(spark, report)
        .publish(read_key_values(spark, source), label=label)
        .number
    )


def _roll_back(report: str, version: str) -> None:
    """Restore a report to the content of an earlier version."""
    print(VersionedReport(build_session(), report).roll_back(int(version)).number)


def _versions(report: str) -> None:
    """List a report's versions and their files, newest first."""
    for version in VersionedReport(build_session(), report).history():
        print(version.number, *version.parts, sep="\t")


def _changes(report: str, since: str, result: str, until: str | None = None) -> None:
    """Write a table of the lines added to and removed from a report since a given version."""
    VersionedReport(build_session(), report).changes(
        int(since), int(until) if until else None
    ).write.parquet(result)


def _run_query(options: argparse.Namespace) -> None:
    query = discover_queries()[options.name]
    output_kwargs = (
        {"output": options.output}
        if "output" in inspect.signature(query).parameters
        else {}
    )
    query(build_session(), options.data_dir, **output_kwargs).write.parquet(
        options.result
    )


def _list_queries(options: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name:30}{_get_doc_summary(query)}")

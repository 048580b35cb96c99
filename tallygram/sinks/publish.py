"""Publish an output folder atomically, so that readers never see partial output."""

from __future__ import annotations

import posixpath
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from enum import Enum

from pyspark.sql import SparkSession

from tallygram import files

# yyyyMMdd_HHmmss
TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"


class WriteMode(Enum):
    """How the output path is chosen and existing output is handled."""

    FAIL_IF_PRESENT = "fail"
    TIMESTAMPED = "timestamped"
    REPLACE = "replace"


@dataclass(frozen=True)
class StagedOutput:
    """An output that is staged in ``draft`` and then published to ``path``.

    Any folder it replaces is moved to the backup path ``retired``.
    """

    draft: str
    path: str
    retired: str


@contextmanager
def publishing(
    spark: SparkSession, path: str, mode: WriteMode = WriteMode.FAIL_IF_PRESENT
) -> Iterator[StagedOutput]:
    """Yield a hidden staging folder, and rename it to the output folder if the block succeeds.

    ``FAIL_IF_PRESENT`` raises ``FileExistsError`` before any work is done. ``TIMESTAMPED`` appends the
    UTC time to the path. ``REPLACE`` replaces an existing folder once the new one is complete.

    Nothing is deleted, so a mistyped path cannot cause data loss. A replaced folder is kept beside the new
    one as ``_replaced-*`` and a failed run's staging folder as ``_draft-*``; Spark's readers ignore both.
    """
    target = (
        _timestamped_path(spark, path)
        if mode is WriteMode.TIMESTAMPED
        else path.rstrip("/")
    )
    if mode is WriteMode.FAIL_IF_PRESENT and files.exists(spark, target):
        raise FileExistsError(f"the output folder {target} already exists")
    staged = StagedOutput(
        _hidden_sibling_path(target, "draft"),
        target,
        _hidden_sibling_path(target, "replaced"),
    )
    yield staged
    if mode is WriteMode.REPLACE and files.exists(spark, target):
        files.rename(spark, target, staged.retired)
    files.rename(spark, staged.draft, target)


def resolve_readable_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or its latest backup if a replacement was interrupted between its two renames."""
    parent, name = posixpath.split(path.rstrip("/"))
    if not files.exists(spark, path):
        for sibling in reversed(files.list_names(spark, parent or ".")):
            if sibling.rpartition("-")[0] == f"_replaced-{name}":
                return posixpath.join(parent, sibling)
    return path


def _timestamped_path(spark: SparkSession, path: str) -> str:
    """Append a UTC timestamp to ``path``, waiting for the next second if that path already exists."""
    while files.exists(
        spark, target := path + datetime.now(UTC).strftime(TIMESTAMP_FORMAT)
    ):
        time.sleep(0.2)
    return target


def _hidden_sibling_path(path: str, prefix: str) -> str:
    parent, name = posixpath.split(path)
    return posixpath.join(
        parent, f"_{prefix}-{name}-{time.time_ns():016x}{uuid.uuid4().hex}"
    )

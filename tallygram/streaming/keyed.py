"""Stateful streaming operators that keep minimal per-key state, so that no batch has to read a stored table."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftright
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Post ids that differ only in these low bits share a state row. Adjacent ids arrive together in a dump, so
# bucketing them reduces calls to the state function.
_POST_BUCKET_BITS = 8

_VERSION_COLUMNS = ["post_id", "line_id", "user_id", "score", "counts"]


def emit_frequent_postings(postings: DataFrame, min_docs: int) -> DataFrame:
    """Buffer distinct (``term``, ``doc_id``) postings until the term has ``min_docs``, then emit them in update mode.

    Once a task has sent that many postings for a term, the threshold is known to be met, so its further postings
    bypass the term's state. This avoids skew, as a frequent term is never shuffled to a single task.
    """
    flagged = postings.selectExpr("binary(term) AS term", "doc_id").mapInArrow(
        partial(_mark_surplus, min_docs=min_docs),
        "term BINARY, doc_id BIGINT, surplus BOOLEAN",
    )

    def buffer_or_emit(
        key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        is_frequent, buffered_ids = state.get if state.exists else (key[0], [])
        for frame in frames:
            doc_ids = [*buffered_ids, *frame["doc_id"].tolist()]
            is_frequent = is_frequent or len(doc_ids) >= min_docs
            buffered_ids = [] if is_frequent else doc_ids
            if is_frequent:
                terms = frame["term"].to_numpy() if key[0] else frame["term"].iat[0]
                yield pd.DataFrame({"term": terms, "doc_id": doc_ids})
        if not key[0]:
            state.update((is_frequent, buffered_ids))

    group_key = expr("if(surplus, string(spark_partition_id()), hex(term))")
    grouped = flagged.withColumn("gate", group_key).groupBy("surplus", "gate")
    schemas = "term BINARY, doc_id BIGINT", "released BOOLEAN, waiting ARRAY<BIGINT>"
    emitted = grouped.applyInPandasWithState(
        buffer_or_emit, *schemas, "update", GroupStateTimeout.NoTimeout
    )
    return emitted.selectExpr("string(term) AS term", "doc_id")


def score_changes(records: DataFrame) -> DataFrame:
    """Convert a stream of post versions into a changelog of ``user_id``, ``score`` and ``sign``.

    A post's latest version is the one with the highest ``line_id``. A version with both an owner and a score is
    emitted with sign 1 when it arrives and retracted with sign -1 when it is superseded.
    """
    counted = "bigint(user_id IS NOT NULL AND score IS NOT NULL) AS counts"
    versions = records.selectExpr(
        "post_id",
        "line_id",
        "nvl(user_id, 0) AS user_id",
        "nvl(score, 0) AS score",
        counted,
    )
    # Drop superseded versions locally in each task before the shuffle.
    deduplicated = versions.mapInArrow(_keep_latest_versions, versions.schema)
    buckets = deduplicated.withColumn(
        "block", shiftright("post_id", _POST_BUCKET_BITS)
    ).groupBy("block")
    schemas = "user_id BIGINT, score BIGINT, sign BIGINT", "versions BINARY"
    return buckets.applyInPandasWithState(
        _update_version_state, *schemas, "append", GroupStateTimeout.NoTimeout
    )


def _mark_surplus(
    batches: Iterator[pa.RecordBatch], min_docs: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        term_ids = batch["term"].dictionary_encode().indices.to_pandas()
        yield batch.append_column(
            "surplus", pa.array(term_ids.groupby(term_ids).cumcount() >= min_docs)
        )


def _latest_version_indices(versions: np.ndarray) -> np.ndarray:
    """Return the index of the row with the highest ``line_id`` per post. Columns follow ``_VERSION_COLUMNS`` order."""
    order = np.lexsort([versions[:, 1], versions[:, 0]])
    post_ids = versions[order, 0]
    return order[np.r_[post_ids[1:] != post_ids[:-1], True]]


def _keep_latest_versions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(
            _latest_version_indices(
                np.column_stack([batch["post_id"], batch["line_id"]])
            )
        )


def _update_version_state(
    _: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    previous = current = np.frombuffer(
        state.get[0] if state.exists else b"", "<i8"
    ).reshape(-1, len(_VERSION_COLUMNS))
    for frame in frames:
        current = np.vstack([current, frame[_VERSION_COLUMNS].to_numpy("<i8")])
        current = current[_latest_version_indices(current)]
    state.update((current.tobytes(),))
    for sign, versions, other_versions in (
        (-1, previous, current),
        (1, current, previous),
    ):
        _, line_ids, user_ids, scores, counted = versions.T
        changed = (counted == 1) & ~np.isin(line_ids, other_versions[:, 1])
        if changed.any():
            yield pd.DataFrame(
                {"user_id": user_ids[changed], "score": scores[changed], "sign": sign}
            )

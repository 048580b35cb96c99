"""Bucket short lines so that any two within a few edits of each other share a bucket.

A bucket that is too large for one task, e.g. when many lines follow the same template, is split again, with its
segments placed at the positions where its lines differ.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from tallygram.llm.batches import map_texts, slice_text_batches
from tallygram.llm.edit_budget import EditJoinSettings, length_band
from tallygram.llm.edit_distance import to_code_points
from tallygram.llm.line_table import find_large_buckets, with_line_tags, with_lines
from tallygram.llm.signatures import CONTINUATION_BITS, SignatureBatch, find_shared_keys
from tallygram.operators.joins import lookup
from tallygram.workspace import materialize

_LAYOUT_SAMPLE = 16

# A substring's segment id, start offset, end offset, and whether the line is indexed under it.
Span = tuple[int, int, int, bool]
SpanGenerator = Callable[[pa.RecordBatch], Iterator[tuple[int, str, Sequence[Span]]]]


def bucket_short_lines(
    lines: DataFrame, n_lines: int, settings: EditJoinSettings
) -> DataFrame:
    """Return the bucket assignments (``line``, ``key``, ``indexed``) of the short lines in a materialized line table.

    ``n_lines`` is the approximate number of short lines.
    """
    short_lines = lines.where(col("length") < settings.long_from()).select(
        "tag", "line"
    )
    members = _build_buckets(
        short_lines,
        n_lines,
        partial(_generate_uniform_spans, settings=settings),
        settings,
    )
    large_buckets = find_large_buckets(members, settings.block_lines)
    if not large_buckets.count:
        return members
    with_sizes = lookup(members, large_buckets, "key", "left", weight="size")
    resegmented = _with_segment_bounds(
        materialize(with_sizes.where("size IS NOT NULL")), settings
    )
    sub_buckets = _build_buckets(
        resegmented.sortWithinPartitions(*resegmented.columns),
        large_buckets.totals["lines"],
        _generate_balanced_spans,
        settings,
    )
    return with_sizes.where("size IS NULL").drop("size").unionByName(sub_buckets)


def _probe_spans(
    segments: Sequence[tuple[int, int]], length_diff: int
) -> Iterator[Span]:
    """Yield the spans to probe for the segments of a line that is ``length_diff`` characters shorter.

    At least one segment is unedited and has no more edits than segments on either side of it.
    """
    for n_before, (start, end) in enumerate(segments):
        n_after = len(segments) - 1 - n_before
        for shift in range(
            max(-n_before, length_diff - n_after),
            min(n_before, length_diff + n_after) + 1,
        ):
            yield n_before, start + shift, end + shift, shift == length_diff == 0


def _uniform_layout(length: int, settings: EditJoinSettings) -> list[Span]:
    """Return the spans a line needs to match the segments of all lines of equal or slightly shorter length.

    Lengths with the same three leading bits share an index and a segment width, and the last segment is anchored at
    the end of the line. As a result, most probes for the different lengths are the same substrings.
    """
    spans: dict[tuple[int, int, int], bool] = {}
    length_diffs = np.arange(settings.max_edits + 1)
    for other_length in range(
        length - min(settings.max_edits, int(settings.edits(length))), length + 1
    ):
        # A line needs one more segment than the edit limit of its longest possible match.
        edit_limits = np.minimum(
            settings.edits(other_length + length_diffs), settings.max_edits
        )
        band = length_band(other_length)
        n_segments = int(edit_limits[edit_limits >= length_diffs].max()) + 1
        width = max(1, band // n_segments)
        segments = [
            *pairwise(range(0, n_segments * width, width)),
            (other_length - width, other_length),
        ]
        for segment_id, start, end, indexed in _probe_spans(
            segments, length - other_length
        ):
            spans[band * n_segments + segment_id, start, end] = indexed
    return [(*span, indexed) for span, indexed in spans.items()]


def _generate_uniform_spans(
    batch: pa.RecordBatch, settings: EditJoinSettings
) -> Iterator[tuple[int, str, Sequence[Span]]]:
    layouts = {}
    for line, tag in dict(
        zip(batch["line"].to_pylist(), batch["tag"].to_numpy().tolist())
    ).items():
        if len(line) not in layouts:
            layouts[len(line)] = _uniform_layout(len(line), settings)
        yield tag, line, layouts[len(line)]


def _with_segment_bounds(members: DataFrame, settings: EditJoinSettings) -> DataFrame:
    """Explode each member into one row per length it must probe in its bucket, with that length's segment ``bounds``."""
    indexed = members.where("indexed").withColumn("length", F.length("line"))
    # Each sampled line comes from its own hash group, so sampling even a single bucket is spread across tasks.
    line_hash = xxhash64("line")
    samples = (
        indexed.groupBy("key", "length", pmod(line_hash, lit(_LAYOUT_SAMPLE)))
        .agg(min_by("line", line_hash).alias("line"))
        .groupBy("key", "length")
        .agg(
            F.min("line").alias("one"),
            concat_ws("", sort_array(collect_list("line"))).alias("all"),
        )
    )
    layouts = map_texts(
        samples,
        partial(_compute_balanced_bounds, parts=settings.max_edits + 1),
        ["one", "all"],
        "bounds ARRAY<INT>",
    )
    lengths = sequence(F.length("line") - settings.max_edits, F.length("line"))
    probes = lookup(
        members.withColumn("length", explode(lengths)), layouts, ["key", "length"]
    )
    scope_sql = "xxhash64(key, length) >>> 1 AS scope"
    return with_line_tags(probes.selectExpr("line", scope_sql, "bounds", "indexed"))


def _compute_balanced_bounds(one: str, sample: str, parts: int) -> tuple[list[int]]:
    """Compute segment bounds that evenly divide the positions at which equal-length lines differ.

    ``sample`` is the sampled lines concatenated, and ``one`` is one of them. Any bounds would give exact results.
    """
    lines = to_code_points(sample).reshape(-1, len(one))
    parts = min(parts, len(one))
    cumulative_variation = np.cumsum(
        (lines != np.median(lines, axis=0)).mean(axis=0) ** 2 + 0.01 / len(one)
    )
    bounds = [0]
    for part in range(1, parts):
        split_point = (
            int(
                np.searchsorted(
                    cumulative_variation, cumulative_variation[-1] * part / parts
                )
            )
            + 1
        )
        bounds.append(min(max(split_point, bounds[-1] + 1), len(one) - (parts - part)))
    return ([*bounds, len(one)],)


def _generate_balanced_spans(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, str, Sequence[Span]]]:
    columns = (
        batch[name].to_pylist()
        for name in ("tag", "line", "scope", "bounds", "indexed")
    )
    for tag, line, scope, bounds, was_indexed in zip(*columns):
        probes = _probe_spans(list(pairwise(bounds)), len(line) - bounds[-1])
        yield tag, line, [
            (scope + segment, start, end, was_indexed and is_own)
            for segment, start, end, is_own in probes
        ]


def _build_buckets(
    lines: DataFrame, n_lines: int, spanner: SpanGenerator, settings: EditJoinSettings
) -> DataFrame:
    """Return ``line``, ``key`` and ``indexed`` for the signatures shared by distinct lines."""
    n_signatures = n_lines * (settings.max_edits + 1) ** 2
    return with_lines(
        find_shared_keys(
            lines, partial(_compute_signatures, spanner=spanner), n_signatures, settings
        ),
        lines,
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], spanner: SpanGenerator
) -> Iterator[SignatureBatch]:
    for batch in slice_text_batches(batches, ["line"]):
        tags, counts, digests, indexed = [], [], [], []
        for tag, line, spans in spanner(batch):
            tags.append(tag)
            counts.append(len(spans))
            digests += [
                xxh3_64_intdigest(line[start:end].encode(), seed)
                for seed, start, end, _ in spans
            ]
            indexed += [span[3] for span in spans]
        keys = np.array(digests, np.uint64) << CONTINUATION_BITS
        yield SignatureBatch(
            keys, np.repeat(np.array(tags, np.int64), counts), np.array(indexed, bool)
        )

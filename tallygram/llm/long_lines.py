"""Candidate generation for long lines: any two lines within a relative edit distance threshold share a bucket.

1. Signatures are shuffled in passes over adjacent length bands, so only a fraction of them is on disk at a time.
2. Lines in oversized buckets, such as those with common boilerplate, are split into narrower segments. Each line is
   indexed under its rarest segments, which excludes the boilerplate, and is bucketed again.
3. Most lines that share a phrase by chance are separated within their shard by the characters after it. Sketches split
   each remaining bucket into groups of possible matches, and text is fetched only for those groups.

Near-duplicates of one line produce many buckets with almost the same members. These buckets are merged before sketch
filtering, and overlapping groups are merged before fetching text, so that their pairs are generated only once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, inline, lit, struct, when

from tallygram.llm.batches import align_batches_to_groups
from tallygram.llm.bucket_pairs import (
    CHANGES_PER_EDIT,
    SKETCH_BYTES,
    changes,
    generate_pairs_by_length,
    compute_bigram_sketches,
)
from tallygram.llm.edit_budget import EditJoinSettings, length_band
from tallygram.llm.line_table import (
    group_buckets_by_tag,
    pack_lines,
    with_lines,
    deduplicate_sorted_lines,
)
from tallygram.llm.segment_keys import ALL_BANDS, SegmentSettings, compute_segment_keys
from tallygram.llm.signatures import SignatureBatch, find_shared_keys
from tallygram.operators.graphs import union_find
from tallygram.operators.joins import lookup, apply_bloom_filter, get_parallelism
from tallygram.workspace import MaterializedResult, materialize, materialize_with_stats

# Narrowed to these percentages of their width, segments can avoid boilerplate covering up to 40% and 65% of a line.
_NARROWER = (60, 35)

_MAX_WAVES = 5
_WAVE_CHARS = 64 << 20
_CHARS_PER_SIGNATURE = 3

# Sketch comparison is cheap enough for one task to process this many blocks of a bucket at once.
_SCREENED_BLOCKS = 8

# Up to this bucket size, comparing all pairs is cheaper than finding another bucket to merge into.
_FEW_LINES = 16


def bucket_long_lines(
    lines: DataFrame, chars_by_length: Mapping[int, int], settings: EditJoinSettings
) -> DataFrame:
    """Assign stored long lines to candidate buckets, returning ``line``, ``key`` and ``indexed``.

    ``chars_by_length`` is a histogram of total code points by line length.
    """
    lines = lines.where(col("length") >= settings.long_from() - settings.max_edits - 1)
    buckets_per_pass = []
    for bands, n_chars in _split_band_ranges(chars_by_length, settings):
        pass_lines = lines.where(
            col("length").between(
                bands.start - int(settings.edits(bands.start)), bands.stop - 1
            )
        )
        buckets_per_pass.append(
            _find_candidate_buckets(
                pass_lines,
                SegmentSettings(settings.edit_percent, bands=bands),
                n_chars,
                settings,
            )
        )
    bounded_buckets, initial_oversized = _split_by_bucket_size(
        _merge_overlapping(reduce(DataFrame.union, buckets_per_pass)), settings
    )

    oversized = initial_oversized
    for width_percent in _NARROWER:
        if oversized is not None:
            retry_lines = _get_oversized_bucket_lines(oversized, lines, settings)
            segment_settings = SegmentSettings(settings.edit_percent, width_percent)
            new_buckets, oversized = _split_by_bucket_size(
                _find_candidate_buckets(
                    retry_lines.rows,
                    segment_settings,
                    2 * retry_lines.size_in_bytes,
                    settings,
                ),
                settings,
            )
            bounded_buckets = bounded_buckets.union(new_buckets)

    groups = _refine_buckets_by_sketch(bounded_buckets, lines, settings)
    if oversized is not None:
        # No segment width separates these lines. Fall back to their initial buckets, which are the most selective.
        fallback_members = lookup(
            initial_oversized,
            oversized.groupBy("tag").count(),
            "tag",
            "left_semi",
            weight="count",
        )
        groups = groups.union(fallback_members.select("tag", "leader"))
    return with_lines(
        _merge_overlapping(
            materialize(groups.distinct()).withColumn("indexed", lit(True))
        ),
        lines,
    )


def _split_band_ranges(
    chars_by_length: Mapping[int, int], settings: EditJoinSettings
) -> Iterator[tuple[range, int]]:
    """Yield ranges of length bands with roughly equal code point counts, each with its count."""
    start = length_band(settings.long_from())
    chars_by_band = Counter()
    emitted_chars = 0
    pending_chars = 0
    for length, n_chars in chars_by_length.items():
        chars_by_band[length_band(length)] += n_chars * (length >= start)
    target_chars = chars_by_band.total() / min(
        _MAX_WAVES, chars_by_band.total() // _WAVE_CHARS + 1
    )
    for band, n_chars in sorted(chars_by_band.items()):
        if (
            pending_chars
            and (emitted_chars + pending_chars + n_chars / 2) // target_chars
            > (emitted_chars + pending_chars / 2) // target_chars
        ):
            yield range(start, band), pending_chars
            start = band
            emitted_chars = emitted_chars + pending_chars
            pending_chars = 0
        pending_chars += n_chars
    yield range(start, ALL_BANDS.stop), pending_chars


def _find_candidate_buckets(
    lines: DataFrame,
    segment_settings: SegmentSettings,
    n_chars: int,
    settings: EditJoinSettings,
) -> DataFrame:
    """Bucket lines by shared segment keys, returning ``key``, ``tag`` and ``indexed``.

    Near-duplicates share most keys, so buckets with the same minimum tag are merged.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[SignatureBatch]:
        for batch in deduplicate_sorted_lines(batches):
            yield compute_segment_keys(
                pack_lines(batch["line"]),
                batch["tag"].to_numpy(),
                segment_settings,
                sequels=True,
            )

    shared_keys = find_shared_keys(
        lines.select("tag", "line"),
        compute_signatures,
        n_chars // _CHARS_PER_SIGNATURE,
        settings,
    )
    return materialize(
        shared_keys.groupBy(col("leader").alias("key"), "tag").agg(
            F.max("indexed").alias("indexed")
        )
    )


def _merge_overlapping(members: DataFrame) -> DataFrame:
    """Merge each whole bucket into the ``home`` bucket of a majority of its lines, preserving all candidate pairs.

    A line's ``home`` is the smallest key it is indexed under. Buckets are keyed by their minimum tag, so
    near-duplicates usually pick the same target without needing any bucket sizes.
    """
    min_indexed_key = F.min(when(col("indexed"), col("key"))).over(
        Window.partitionBy("tag")
    )
    target_counts = (
        members.withColumn("home", min_indexed_key).groupBy("key", "home").count()
    )
    bucket_stats = target_counts.groupBy("key").agg(
        *map(expr, ["sum(count) size", "max(count) votes", "max_by(home, count) home"])
    )
    merge_targets = materialize_with_stats(
        bucket_stats.where(f"size > {_FEW_LINES} AND 2 * votes > size AND home <> key")
    )
    if not merge_targets.count:
        return members
    members_with_targets = lookup(members, merge_targets, "key", "left", weight="size")
    merged = members_with_targets.groupBy(coalesce("home", "key").alias("key"), "tag")
    return materialize(merged.agg(F.max("indexed").alias("indexed")))


def _split_by_bucket_size(
    members: DataFrame, settings: EditJoinSettings
) -> tuple[DataFrame, DataFrame | None]:
    """Return the members of buckets that fit in one task and the members of oversized buckets, if any.

    Members of oversized buckets include ``size`` and ``leader``. A large bucket with few indexed lines does not
    count as oversized: it is split into blocks, and its indexed lines are replicated to every block.
    """
    bucket_sizes = members.groupBy("key").agg(
        *map(expr, ["count(*) size", "count_if(indexed) hosts", "min(tag) leader"])
    )
    is_oversized = f"coalesce(hosts, 0) > {settings.block_lines}"
    large_buckets = materialize_with_stats(
        bucket_sizes.where(col("size") > _SCREENED_BLOCKS * settings.block_lines),
        crowded=f"any({is_oversized})",
    )
    if not large_buckets.count:
        return members, None
    members_with_sizes = lookup(members, large_buckets, "key", "left", weight="size")
    n_blocks_sql = f"ceil(nvl(size, 1) / {settings.block_lines})"
    bounded_buckets = (
        members_with_sizes.where(f"NOT {is_oversized}")
        .selectExpr(
            "*",
            f"explode(if(indexed, sequence(0, {n_blocks_sql} - 1), array(tag % {n_blocks_sql}))) AS block",
        )
        .selectExpr("xxhash64(key, block) AS key", "tag", "indexed")
    )
    return bounded_buckets, (
        members_with_sizes.where(is_oversized)
        if large_buckets.totals["crowded"]
        else None
    )


def _get_oversized_bucket_lines(
    oversized: DataFrame, lines: DataFrame, settings: EditJoinSettings
) -> MaterializedResult:
    """Fetch the lines of oversized buckets, co-located in blocks by bucket so shared boilerplate can be detected."""
    block_key = expr(
        f"xxhash64(leader, tag % ceil(size / {_SCREENED_BLOCKS * settings.block_lines}))"
    )
    block_assignments = oversized.groupBy("tag").agg(
        F.max(struct("size", block_key.alias("home")))["home"].alias("home")
    )
    assigned_lines = lookup(
        lines.select("tag", "line"), block_assignments, "tag", sparse=True
    ).distinct()
    return materialize_with_stats(
        assigned_lines.repartition(
            get_parallelism(lines.sparkSession), "home"
        ).sortWithinPartitions("home", "tag")
    )


def _refine_buckets_by_sketch(
    members: DataFrame, lines: DataFrame, settings: EditJoinSettings
) -> DataFrame:
    """Split each bucket into connected components by length and sketch similarity, returning ``tag`` and ``key``."""
    buckets = materialize_with_stats(group_buckets_by_tag(members))
    # Each task emits a line only once, so repartitioning by tag has no hot keys.
    sketches = (
        apply_bloom_filter(lines.select("tag", "length", "line"), buckets, ["tag"])
        .mapInArrow(_sketch_batches, "tag BIGINT, length INT, sketch BINARY")
        .repartition("tag")
        .distinct()
    )
    return (
        sketches.join(buckets.rows.hint("merge"), "tag")
        .select("tag", "length", "sketch", inline("buckets"))
        .repartition(get_parallelism(lines.sparkSession), "key")
        .sortWithinPartitions("key", "length", "tag")
        .mapInArrow(
            partial(_split_buckets, settings=settings), "tag BIGINT, key BIGINT"
        )
    )


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in deduplicate_sorted_lines(batches):
        sketch_buffer = pa.py_buffer(compute_bigram_sketches(pack_lines(batch["line"])))
        sketches = pa.Array.from_buffers(
            pa.binary(SKETCH_BYTES), batch.num_rows, [None, sketch_buffer]
        )
        yield batch.drop_columns("line").append_column(
            "sketch", sketches.cast(pa.binary())
        )


def _split_buckets(
    batches: Iterator[pa.RecordBatch], settings: EditJoinSettings
) -> Iterator[pa.RecordBatch]:
    for batch, bounds in align_batches_to_groups(batches, ["key"]):
        sketches = np.frombuffer(
            b"".join(batch["sketch"].to_pylist()), np.int8
        ).reshape(-1, SKETCH_BYTES)
        tags, lengths, indexed = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("tag", "length", "indexed")
        )
        max_edits = settings.edits(lengths)
        roots = np.arange(batch.num_rows)
        for left, right in generate_pairs_by_length(lengths, max_edits, bounds):
            needs_comparison = (indexed[left] | indexed[right]) & (
                roots[left] != roots[right]
            )
            left = left[needs_comparison]
            right = right[needs_comparison]
            is_similar = (
                changes(sketches, lengths, left, right)
                <= CHANGES_PER_EDIT * max_edits[left]
            )
            roots = union_find(roots, left[is_similar], right[is_similar])
        has_match = np.isin(roots, roots[tags != tags[roots]])
        yield pa.record_batch({"tag": tags[has_match], "key": tags[roots[has_match]]})

"""Build a token-level suffix array over a corpus for counting n-grams of any length.

A suffix spans from a token to the end of its line. Its first few tokens (the head) determine the sort position of
nearly every suffix. Suffixes with duplicate heads are detected by hash and first sorted separately on a longer prefix.
Remaining ties are resolved by prefix doubling with discarding (Dementiev et al., 2008): ranks of later suffixes in the
same line are compared instead of tokens, so each step multiplies the compared length without materializing full
suffixes. Each step processes only the suffixes that are still tied.

The full set of heads is therefore shuffled only once, in compressed runs, and written directly to the output.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    explode,
    expr,
    get,
    last,
    lead,
    lit,
    sequence,
    size,
    spark_partition_id,
    split,
    substring_index,
)

from tallygram.functions.arrays import common_prefix_length, long_array
from tallygram.functions.suffix_keys import (
    SEPARATOR,
    escape_tokens,
    encode_suffix_key,
    common_prefix_lengths,
    decode_suffix_key,
)
from tallygram.functions.text import tokens
from tallygram.operators.joins import (
    lookup,
    apply_bloom_filter,
    estimate_task_count,
    filter_by_keys,
)
from tallygram.operators.ordering import number_rows
from tallygram.operators.packed_sort import map_sorted_ranges
from tallygram.sinks.publish import publishing
from tallygram.workspace import (
    materialize,
    materialize_with_stats,
    releasing_shuffles,
    scratch_folder,
    materialize_compact,
)

HEAD_TOKENS = 6

# Each step costs several shuffles, so compare this many ranks per step instead of two.
GROWTH = 16

SUFFIXES_PER_TASK = 1_000_000

# Hash bits added to the bit length of the suffix count, keeping false duplicate heads below 1%.
_SPARE_HASH_BITS = 7

_TOKENS_AFTER_HEAD = 10
_PLACE = ["line_id", "start"]
_TIE = ["rank", "key", "goes_on"]


class SuffixArray(NamedTuple):
    """The stored ``suffixes`` in rank order, and the ``lines`` with their ``tokens``.

    Each suffix has a ``line_id``, a 1-based ``position`` and ``suffix_rank``, its first ``term`` and its ``head``.
    ``shared`` is the length in tokens of its longest common prefix (LCP) with the previous suffix.
    """

    suffixes: DataFrame
    lines: DataFrame


def open_suffix_array(spark: SparkSession, path: str) -> SuffixArray:
    """Read the tables published by ``write_suffix_array``."""
    return SuffixArray(
        spark.read.parquet(f"{path}/suffixes"), spark.read.parquet(f"{path}/lines")
    )


def write_suffix_array(
    texts: DataFrame, path: str, growth_factor: int = GROWTH
) -> SuffixArray:
    """Build and publish a suffix array from rows with a unique ``line_id`` and a ``line``.

    Tokens are compared bytewise. A suffix sorts before any suffix it is a prefix of, and ties are broken by ``line_id``.
    """
    if growth_factor < 2:
        raise ValueError("a step must at least double the length that is compared")
    spark = texts.sparkSession
    with publishing(spark, path) as folder, scratch_folder(
        spark, "suffixes"
    ) as scratch_dir, releasing_shuffles(spark):
        lines = materialize_compact(
            texts.select("line_id", tokens("line").alias("tokens")),
            f"{folder.draft}/lines",
        )
        lines = lines.where("size(tokens) > 0")
        suffix_count = lines.agg(F.sum(size("tokens"))).first()[0] or 0
        marked = materialize_compact(
            _mark_repeats(lines, suffix_count), f"{scratch_dir}/lines"
        )
        heads = _non_repeated_suffixes(marked).unionByName(
            _get_repeated_prefixes(marked, growth_factor, f"{scratch_dir}/repeats")
        )
        output_schema = (
            heads.select(*_PLACE, "slot", "shared", "key").schema.toNullable().toDDL()
        )
        suffixes = (
            map_sorted_ranges(
                heads,
                ["key", "slot", *_PLACE],
                suffix_count,
                SUFFIXES_PER_TASK,
                _rank_sorted_partition,
                output_schema,
            )
            .withColumn("head", split(decode_suffix_key("key"), " "))
            .selectExpr(
                "line_id",
                "start AS position",
                "slot AS suffix_rank",
                "shared",
                "head[0] AS term",
                "head",
            )
        )
        materialize_compact(suffixes, f"{folder.draft}/suffixes")
    return open_suffix_array(spark, path)


def count_phrases(suffix_array: SuffixArray, phrases: DataFrame) -> DataFrame:
    """Count ``occurrences`` of each distinct ``phrase``, including overlaps. Phrases with no tokens get 0.

    Suffixes that start with a phrase have consecutive ranks, and all but the first have an LCP of at least the phrase
    length. However often a long phrase occurs, text is therefore reconstructed only for the first suffix of each run,
    and only once for all phrases with the same head and length.
    """
    tokenized = (
        phrases.select("phrase")
        .distinct()
        .select("phrase", tokens("phrase").alias("words"))
    )
    phrase_exprs = (
        "array_join(words, ' ') AS text",
        "get(words, 0) AS term",
        "array_size(words) AS n",
    )
    with releasing_shuffles(phrases.sparkSession):
        queries = materialize_with_stats(
            tokenized.selectExpr(
                "phrase",
                *phrase_exprs,
                f"xxhash64(slice(words, 1, {HEAD_TOKENS})) AS prefix",
            )
        )
        suffixes = filter_by_keys(
            suffix_array.suffixes,
            materialize_with_stats(queries.rows.select("term").distinct()),
            ["term"],
        )
        short_counts = _count_short(
            suffixes, queries.rows.where(f"n BETWEEN 1 AND {HEAD_TOKENS}")
        )
        long_counts = _count_long(
            SuffixArray(suffixes, suffix_array.lines),
            queries.rows.where(f"n > {HEAD_TOKENS}"),
        )
    phrase_counts = queries.rows.join(short_counts.union(long_counts), "text", "left")
    return phrase_counts.selectExpr("phrase", "coalesce(occurrences, 0) AS occurrences")


def _count_short(suffixes: DataFrame, queries: DataFrame) -> DataFrame:
    """Count ``occurrences`` per ``text`` for phrases that fit in a head. May include Bloom filter false positives."""
    query_keys = materialize_with_stats(
        queries.select("prefix", "n"),
        widths="concat_ws(',', '1', collect_set(string(n)))",
    )
    prefixes = (
        suffixes.selectExpr(
            "head",
            f"explode(array_distinct(array({query_keys.totals['widths']}))) AS n",
        )
        .where("n <= size(head)")
        .selectExpr("*", "xxhash64(slice(head, 1, n)) AS prefix")
    )
    return (
        apply_bloom_filter(prefixes, query_keys, ["prefix"])
        .groupBy(expr("array_join(slice(head, 1, n), ' ') AS text"))
        .agg(expr("count(1) AS occurrences"))
    )


def _count_long(suffix_array: SuffixArray, queries: DataFrame) -> DataFrame:
    """Count ``occurrences`` per ``text`` for phrases longer than ``HEAD_TOKENS``."""
    query_lengths = queries.groupBy("prefix").agg(expr("collect_set(n) AS lengths"))
    hashed_suffixes = suffix_array.suffixes.selectExpr(
        "xxhash64(head) prefix", "suffix_rank", "shared", "line_id", "position start"
    )
    candidates = materialize(
        lookup(hashed_suffixes, query_lengths, "prefix", sparse=True)
    )
    query_keys = materialize_with_stats(queries.select("text", "prefix").distinct())
    run_starts = (
        candidates.where("shared < array_max(lengths)")
        .join(suffix_array.lines, "line_id")
        .selectExpr(
            "suffix_rank AS first",
            "tokens",
            "start",
            "explode(filter(lengths, n -> n > shared)) AS n",
        )
        .where("start + n - 1 <= size(tokens)")
        .selectExpr("first", "n", "array_join(slice(tokens, start, n), ' ') AS text")
    )
    # Each text has only one run start, so the join key is not skewed.
    first_matches = materialize(
        apply_bloom_filter(run_starts, query_keys, ["text"]).join(
            query_keys.rows, "text"
        )
    )
    matched_lengths = first_matches.groupBy("prefix").agg(
        expr("collect_set(n) AS found")
    )
    repeats = lookup(candidates, matched_lengths, "prefix").selectExpr(
        "suffix_rank", "explode(filter(found, n -> n <= shared)) n"
    )
    # Gaps and islands: rank minus row number is constant within a run of consecutive ranks.
    runs = (
        number_rows(repeats, ["n", "suffix_rank"])
        .rows.groupBy("n", col("suffix_rank") - col("position"))
        .agg(expr("min(suffix_rank) - 1 AS first"), expr("count(1) AS repeats"))
    )
    return first_matches.join(runs, ["n", "first"], "left").selectExpr(
        "text", "1 + coalesce(repeats, 0) AS occurrences"
    )


def _mark_repeats(lines: DataFrame, count: int) -> DataFrame:
    """Escape each line's tokens and list the start positions of suffixes with duplicate heads in ``repeats``.

    Only suffixes longer than a head are considered. Hash collisions add a few false positives, which do not affect ranks.
    """
    hash_bits = count.bit_length() + _SPARE_HASH_BITS
    head_hashes = (
        lines.where(f"size(tokens) > {HEAD_TOKENS}")
        .selectExpr("*", f"explode(sequence(1, size(tokens) - {HEAD_TOKENS})) AS start")
        .selectExpr(
            f"xxhash64(slice(tokens, start, {HEAD_TOKENS})) >>> {64 - hash_bits} AS hash",
            *_PLACE,
        )
    )
    output_schema = head_hashes.select(_PLACE).schema.toDDL()
    repeats = map_sorted_ranges(
        head_hashes,
        head_hashes.columns,
        count,
        SUFFIXES_PER_TASK,
        _find_adjacent_duplicates,
        output_schema,
    )
    repeats_by_line = repeats.groupBy("line_id").agg(
        expr("sort_array(collect_set(start)) AS repeats"), expr("1 AS load")
    )
    marked = lookup(
        lines, repeats_by_line, "line_id", "left", weight="load", sparse=True
    )
    return marked.select(
        "line_id",
        escape_tokens("tokens").alias("tokens"),
        expr("coalesce(repeats, array()) AS repeats"),
    )


def _find_adjacent_duplicates(rows: pa.Table, _: int) -> pa.Table:
    same_hash = np.diff(rows["hash"].to_numpy()) == 0
    return rows.select(_PLACE).filter(np.r_[same_hash, False] | np.r_[False, same_hash])


def _non_repeated_suffixes(marked: DataFrame) -> DataFrame:
    """Return suffixes not in ``repeats``. ``slot`` sorts a head-only suffix before longer ones with the same head."""
    start = explode(array_except(sequence(lit(1), size("tokens")), "repeats"))
    return marked.select("line_id", "tokens", start.alias("start")).select(
        encode_suffix_key("tokens", col("start"), HEAD_TOKENS).alias("key"),
        expr(f"bigint(size(tokens) >= start + {HEAD_TOKENS}) AS slot"),
        *_PLACE,
        lit(0).alias("shared"),
    )


def _get_repeated_prefixes(
    marked: DataFrame, growth_factor: int, table: str
) -> DataFrame:
    """Return the suffixes in ``repeats``, with ``slot`` and LCP (``shared``) computed within that subset only."""
    lines = marked.where("size(repeats) > 0")
    with scratch_folder(marked.sparkSession, "ties") as folder:
        return materialize_compact(
            _assemble_suffix_array(
                _build_refinement_steps(lines, growth_factor, folder),
                lines.drop("repeats"),
            ),
            table,
        )


def _rank_sorted_partition(rows: pa.Table, before: int) -> pa.Table:
    """Assign a global ``slot`` to each suffix in a sorted partition. An LCP can exceed a head only between repeats."""
    overlap = min(before, 1)
    keys = rows["key"].combine_chunks()
    slots = np.arange(len(rows)) + before + 1 - overlap
    lcp_lengths = np.maximum(common_prefix_lengths(keys), rows["shared"].to_numpy())
    return pa.table(
        {
            **{name: rows[name] for name in _PLACE},
            "slot": slots,
            "shared": lcp_lengths,
            "key": keys,
        }
    )[overlap:]


def _build_refinement_steps(
    lines: DataFrame, growth_factor: int, folder: str
) -> list[DataFrame]:
    """Apply ``_refine_ranks`` to ``repeats``, then to the remaining ties until none are left.

    Return one DataFrame per step, where ``reach`` is the number of tokens compared so far.
    """
    start = col("start")
    count = lines.agg(F.sum(size("repeats"))).first()[0] or 0
    steps = []
    stride = _TOKENS_AFTER_HEAD
    depth = HEAD_TOKENS + _TOKENS_AFTER_HEAD
    keyed_suffixes = (
        lines.selectExpr("line_id", "tokens", "1L AS rank", "explode(repeats) AS start")
        .withColumn("before", get("tokens", start - 2))
        .withColumn("key", encode_suffix_key("tokens", start, depth))
        .withColumn("goes_on", size("tokens") >= start + depth)
    )
    while not steps or (count := steps[-1].where("tied").count()):
        keyed_suffixes = keyed_suffixes.select(*_PLACE, *_TIE, "before")
        step = _refine_ranks(
            keyed_suffixes, count, f"{folder}/step-{depth}"
        ).withColumn("reach", lit(depth))
        steps.append(step)
        # The suffix one stride after a tied suffix was tied in the previous step, so it is present in these rows.
        # The first untied rank determines the order, regardless of which rows follow it.
        stride_window = Window.partitionBy("line_id", start % stride).orderBy("start")
        next_ranks = array(
            *(lead("rank", i + 1, 0).over(stride_window) for i in range(growth_factor))
        )
        keyed_suffixes = step.withColumns(
            {"key": next_ranks, "goes_on": lit(True)}
        ).where("tied")
        stride *= growth_factor
        depth += stride
    return steps


def _refine_ranks(suffixes: DataFrame, count: int, table: str) -> DataFrame:
    """Split each ``rank`` group by ``key`` and assign every suffix a unique ``slot`` in key order.

    Suffixes that remain ``tied`` take their lowest slot as their new rank. ``shared`` is the LCP of a key with the
    key in the previous slot; it is null unless this step broke the tie between them.
    """
    partitioned = (
        suffixes.repartitionByRange(
            estimate_task_count(suffixes.sparkSession, count, SUFFIXES_PER_TASK),
            *_TIE,
            *_PLACE,
        )
        .sortWithinPartitions(*_TIE, *_PLACE)
        .withColumns({"key": col("key").cast("string"), "part": spark_partition_id()})
    )
    extra_fields = "row INT, last BOOLEAN, in_group INT, in_tie INT, tie_goes_on BOOLEAN, shared INT"
    with_offsets = materialize_compact(
        partitioned.mapInArrow(
            _add_group_and_tie_offsets, f"{partitioned.schema.toDDL()}, {extra_fields}"
        ),
        table,
    )
    # Collect only the first and last row of each partition to the driver.
    boundary_state = _compute_boundary_state(
        sorted(
            with_offsets.where("row = 0 OR last").collect(),
            key=lambda r: (r.part, r.row),
        )
    )
    adjusted = with_offsets.withColumns(
        {
            name: long_array(values)[col("part")]
            for name, values in boundary_state.items()
        }
    )
    adjusted = adjusted.withColumns(
        {
            "in_group": expr("in_group + if(in_group = row, group_before, 0)"),
            "in_tie": expr("in_tie + if(in_tie = row, tie_before, 0)"),
        }
    )
    return adjusted.selectExpr(
        *suffixes.drop("rank", "goes_on").columns,
        "rank + in_group AS slot",
        "rank + in_group - in_tie AS rank",
        "in_tie > 0 OR tie_goes_on OR (last AND tie_after > 0) AS tied",
        "if(in_group > 0 AND in_tie = 0, int(if(row = 0, shared_before, shared)), NULL) AS shared",
    )


def _add_group_and_tie_offsets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add each row's offset within its rank group (``in_group``) and tie group (``in_tie``) in a sorted partition."""
    if batches := list(batches):
        rows = pa.concat_batches(batches)
        batches.clear()
        ranks, has_more_tokens = (
            rows[name].to_numpy(zero_copy_only=False) for name in ("rank", "goes_on")
        )
        keys = rows["key"]
        row_index = np.arange(rows.num_rows, dtype=np.int32)
        same_rank = ranks[1:] == ranks[:-1]
        is_tied = (
            same_rank
            & has_more_tokens[:-1]
            & pc.equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)
        )
        extra_columns = {
            "row": row_index,
            "last": row_index == row_index[-1],
            "in_group": row_index
            - np.maximum.accumulate(row_index * np.r_[True, ~same_rank]),
            "in_tie": row_index
            - np.maximum.accumulate(row_index * np.r_[True, ~is_tied]),
            "tie_goes_on": np.r_[is_tied, False],
            "shared": common_prefix_lengths(keys),
        }
        yield from pa.table(
            {**dict(zip(rows.schema.names, rows.columns)), **extra_columns}
        ).to_batches(1 << 16)


def _compute_boundary_state(boundary_rows: list[Row]) -> dict[str, list[int]]:
    """Compute each partition's carried-over group and tie offsets, boundary LCP, and whether its last tie continues."""
    num_partitions = boundary_rows[-1].part + 1 if boundary_rows else 1
    group_offsets, tie_offsets, tie_continues, boundary_lcps = (
        [0] * num_partitions for _ in range(4)
    )
    lcp_lengths = common_prefix_lengths(
        pa.array([row.key for row in boundary_rows], pa.string())
    ).tolist()
    for prev, curr, lcp_length in zip(
        boundary_rows, boundary_rows[1:], lcp_lengths[1:]
    ):
        if curr.part != prev.part and curr.rank == prev.rank:
            group_offsets[curr.part] = (
                prev.in_group
                + 1
                + (group_offsets[prev.part] if prev.in_group == prev.row else 0)
            )
            boundary_lcps[curr.part] = lcp_length
            if prev.goes_on and curr.key == prev.key:
                tie_offsets[curr.part] = (
                    prev.in_tie
                    + 1
                    + (tie_offsets[prev.part] if prev.in_tie == prev.row else 0)
                )
                tie_continues[prev.part] = 1
    return {
        "group_before": group_offsets,
        "tie_before": tie_offsets,
        "tie_after": tie_continues,
        "shared_before": boundary_lcps,
    }


def _assemble_suffix_array(steps: list[DataFrame], lines: DataFrame) -> DataFrame:
    """Merge the refinement steps into one row per ``slot``, with its head ``key``, final suffix and LCP (``shared``)."""
    first_step, *later_steps = steps
    head_key = substring_index("key", SEPARATOR, HEAD_TOKENS)
    heads = first_step.select("slot", head_key.alias("key"), *_PLACE, "shared", "tied")
    resolved = heads.where("NOT tied").drop("tied")
    if later_steps:
        refined = reduce(DataFrame.union, later_steps).where("NOT tied")
        partial_results = [
            heads.where("tied").select("slot", "key", "shared"),
            refined.select("slot", *_PLACE),
            _compute_deep_lcp(
                refined, first_step.where("slot > rank").select("slot"), lines
            ),
        ]
        grouped_by_slot = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            partial_results,
        ).groupBy("slot")
        resolved = resolved.union(
            grouped_by_slot.agg(
                *(F.max(column).alias(column) for column in ("key", *_PLACE, "shared"))
            )
        )
    return resolved.fillna(0, "shared")


def _compute_deep_lcp(
    refined: DataFrame, slots: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compute the LCP (``shared``) for ``slots`` whose tie with the previous slot was broken by comparing ranks.

    If both suffixes are preceded by the same token, their LCP is one less than that of the suffixes starting at that
    token (Kärkkäinen, Manzini and Puglisi, 2009). Only the remaining (irreducible) pairs are compared token by token,
    which is cheap even for periodic text.
    """
    lines = apply_bloom_filter(
        lines, materialize_with_stats(refined.select("line_id").distinct()), ["line_id"]
    )
    predecessors = refined.selectExpr(
        "slot + 1 AS slot",
        "line_id AS other_line",
        "start AS other_start",
        "before AS other",
    )
    adjacent_pairs = (
        refined.join(slots, "slot", "left_semi")
        .join(predecessors, "slot")
        .selectExpr(
            "slot",
            *_PLACE,
            "reach",
            "other_line",
            "other_start",
            "coalesce(before = other, false) AS follows",
        )
    )
    irreducible_pairs = (
        adjacent_pairs.where("NOT follows")
        .join(lines, "line_id")
        .withColumn(
            "own", expr("slice(tokens, start, int(least(reach, size(tokens))))")
        )
        .drop("tokens")
        .join(lines.toDF("other_line", "others"), "other_line")
        .withColumn(
            "end",
            col("start")
            + common_prefix_length(
                "own", expr("slice(others, other_start, size(own))")
            ),
        )
        .select(*adjacent_pairs.columns, "end")
    )
    match_end = last("end", ignorenulls=True).over(
        Window.partitionBy("line_id").orderBy("start")
    )
    all_pairs = irreducible_pairs.unionByName(
        adjacent_pairs.where("follows"), allowMissingColumns=True
    )
    return all_pairs.select("slot", (match_end - col("start")).alias("shared"))

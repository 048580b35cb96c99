"""Mine maximal frequent phrases of any length.

Nearly all such phrases are short. A small token window at every corpus position is shuffled once and sorted, so the
lines containing each short phrase can be counted in a single pass. Longer phrases can occur only within runs of text
in which every full window is frequent.

Growing phrases by one token per pass takes as many passes as the longest phrase has tokens, and enumerating
all phrases of a run is quadratic in its length. Instead, the longest frequent phrase at each position of a
run is found one base-8 digit of its length at a time: for example, first in multiples of 64 tokens, then
multiples of 8, then single tokens. The number of passes and the rows per position are logarithmic in the length.

All occurrences of a phrase that cannot be extended to the right follow the same search path, so such a phrase
is found with its exact count. Other phrases are found as well, but each is contained in a maximal one and
is removed at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number, size

from tallygram.functions.suffix_keys import (
    SEPARATOR,
    escape_tokens,
    encode_suffix_key,
    common_prefix_lengths,
    decode_suffix_key,
)
from tallygram.functions.text import tokens
from tallygram.operators.joins import lookup, get_parallelism, estimate_task_count
from tallygram.workspace import (
    MaterializedResult,
    materialize,
    materialize_with_stats,
    releasing_shuffles,
    scratch_folder,
    materialize_compact,
)

_BASE = 8
_WINDOW_TOKENS = 6
_WINDOWS_PER_TASK = 1_000_000


def maximal_frequent_phrases(
    texts: DataFrame, min_lines: int = 10, text: str = "line", key: str = "line_id"
) -> DataFrame:
    """Return each maximal ``phrase`` of ``n`` >= 2 tokens that occurs in at least ``min_lines`` distinct ``lines``.

    A frequent phrase is maximal if no longer frequent phrase contains it.
    """
    spark = texts.sparkSession
    distinct_lines = texts.groupBy(text).agg(F.min(key).alias("line_id"))
    with scratch_folder(spark, "phrases") as folder, releasing_shuffles(spark):
        lines = materialize_compact(
            distinct_lines.select(
                "line_id", escape_tokens(tokens(text)).alias("terms")
            ),
            f"{folder}/lines",
        )
        lines = lines.where("size(terms) > 1")
        frequent = materialize_compact(
            _find_short_phrases(lines, min_lines), f"{folder}/short"
        )
        runs = _find_candidate_runs(lines, frequent.where(f"n = {_WINDOW_TOKENS}"))
        short_phrases = frequent.select(
            decode_suffix_key("key").alias("phrase"), "n", "lines"
        )
        subphrases_expr = "explode(array(substring_index(phrase, ' ', n - 1), substring_index(phrase, ' ', 1 - n))) AS phrase"
        short_phrases = short_phrases.where(f"n < {_WINDOW_TOKENS}").join(
            short_phrases.selectExpr(subphrases_expr).distinct(), "phrase", "left_anti"
        )
        return materialize(
            short_phrases.union(
                _find_long_phrases(runs, min_lines, folder).withColumn(
                    "phrase", decode_suffix_key("phrase")
                )
            )
        )


def _sliding_windows(lines: DataFrame, min_tokens: int) -> DataFrame:
    """Return the window ``key`` at each 0-based ``start`` with at least ``min_tokens`` tokens remaining in the line."""
    starts_expr = f"explode(sequence(0, size(terms) - {min_tokens})) AS start"
    positions = lines.where(f"size(terms) >= {min_tokens}").selectExpr("*", starts_expr)
    return positions.select(
        "line_id",
        "start",
        encode_suffix_key("terms", col("start") + 1, _WINDOW_TOKENS).alias("key"),
    )


def _find_short_phrases(lines: DataFrame, min_lines: int) -> DataFrame:
    """Return ``key``, ``n`` and ``lines`` for all frequent phrases that fit in one window."""
    schema = f"key STRING, n INT, line_id {dict(lines.dtypes)['line_id']}, lines BIGINT"
    num_partitions = estimate_task_count(
        lines.sparkSession,
        lines.agg(F.sum(size("terms"))).first()[0] or 0,
        _WINDOWS_PER_TASK,
    )
    return (
        _sliding_windows(lines.repartition(num_partitions, "line_id"), 2)
        .drop("start")
        .repartitionByRange(num_partitions, "key", "line_id")
        .sortWithinPartitions("key")
        .mapInArrow(partial(_count_prefixes_in_range, min_lines=min_lines), schema)
        .distinct()
        .groupBy("key", "n")
        .agg(expr("sum(lines) AS lines"))
        .where(f"lines >= {min_lines}")
    )


def _count_prefixes_in_range(
    batches: Iterator[pa.RecordBatch], min_lines: int
) -> Iterator[pa.RecordBatch]:
    """Yield the frequent prefixes in a sorted partition of windows, with their counts of distinct ``lines``.

    Prefixes of the first and last window may span partitions, so they are emitted as one row per line instead.
    """
    if not (batches := list(batches)):
        return
    keys, line_ids = (
        pa.concat_arrays([batch[name] for batch in batches])
        for name in ("key", "line_id")
    )
    batches.clear()
    lcp_lengths = common_prefix_lengths(keys)
    token_counts = pc.count_substring(keys, SEPARATOR).to_numpy() + 1
    line_codes = line_ids.dictionary_encode(null_encoding="encode").indices.to_numpy()
    for n in range(2, _WINDOW_TOKENS + 1):
        phrase_ids = np.cumsum(lcp_lengths < n)
        at_boundary = (phrase_ids == 1) | (phrase_ids == phrase_ids[-1])
        row_idx = np.flatnonzero(
            (token_counts >= n)
            & (at_boundary | (np.bincount(phrase_ids)[phrase_ids] >= min_lines))
        )
        row_idx = row_idx[
            np.unique(
                phrase_ids[row_idx] << 32 | line_codes[row_idx], return_index=True
            )[1]
        ]
        boundary_idx = row_idx[at_boundary[row_idx]]
        interior_idx = row_idx[~at_boundary[row_idx]]
        _, first_idx, counts = np.unique(
            phrase_ids[interior_idx], return_index=True, return_counts=True
        )
        row_idx = np.r_[boundary_idx, interior_idx[first_idx[counts >= min_lines]]]
        prefixes = pc.list_slice(pc.split_pattern(keys.take(row_idx), SEPARATOR), 0, n)
        yield pa.record_batch(
            {
                "key": pc.binary_join(prefixes, pa.scalar(SEPARATOR, keys.type)),
                "n": np.full(len(row_idx), n, np.int32),
                "line_id": line_ids.take(row_idx),
                "lines": np.r_[np.ones_like(boundary_idx), counts[counts >= min_lines]],
            }
        )


def _find_long_phrases(
    runs: MaterializedResult, min_lines: int, folder: str
) -> DataFrame:
    """Return the maximal frequent phrases that are at least one window long."""
    step = 1
    while step * _BASE <= runs.totals["longest"]:
        step *= _BASE

    # ``best`` maps each position in the run to the longest frequent phrase found there so far.
    state = runs.rows.selectExpr(
        "*", "CAST(NULL AS MAP<INT, STRUCT<n: INT, code: STRING>>) AS best"
    )
    while step > 1:
        best_phrases = _longest_frequent(
            _generate_candidates(state.where(f"size(terms) >= {step}"), step), min_lines
        )
        best_phrases = materialize_with_stats(best_phrases, f"{folder}/{step}")
        if best_phrases.count:
            state = runs.rows.join(best_phrases.rows, "run", "left")
        step //= _BASE
    frequent = _filter_frequent(
        _generate_candidates(state, 1).where(f"n >= {_WINDOW_TOKENS}"), min_lines
    )
    return _drop_subphrases(materialize(_reconstruct_phrases(frequent, runs.rows)))


def _repartition_by_line(df: DataFrame) -> DataFrame:
    """Repartition by line before exploding, so that deduplicating within a line needs no further shuffle."""
    return df.repartition(get_parallelism(df.sparkSession), "line_id")


def _with_bigram_hashes(df: DataFrame) -> DataFrame:
    """Add ``pairs``, a hash of each bigram in ``terms``. These are used only to prune, so collisions are harmless."""
    hashes_expr = "transform(slice(terms, 2, size(terms)), (term, before) -> xxhash64(terms[before], term))"
    return df.withColumn("pairs", expr(hashes_expr))


def _find_candidate_runs(lines: DataFrame, frequent: DataFrame) -> MaterializedResult:
    """Find the token runs in which every full window is ``frequent``. Any longer frequent phrase lies within a run.

    Near-duplicate lines with identical runs are collapsed into one, with their count in ``copies``.
    """
    # A hash collision only makes a run longer than necessary.
    counts = frequent.selectExpr("xxhash64(key) AS digest", "lines")
    window_hashes = _sliding_windows(lines, _WINDOW_TOKENS).selectExpr(
        "line_id", "start", "xxhash64(key) AS digest"
    )
    # Gaps and islands: start minus row number is constant within a run.
    island = col("start") - row_number().over(
        Window.partitionBy("line_id").orderBy("start")
    )
    runs = (
        lookup(
            window_hashes, counts, "digest", "left_semi", weight="lines", sparse=True
        )
        .withColumn("island", island)
        .groupBy("line_id", "island")
        .agg(
            expr("min(start) AS start"),
            expr(f"int(count(1)) + {_WINDOW_TOKENS - 1} AS length"),
        )
        .join(lines.hint("merge"), "line_id")
        .selectExpr(
            "line_id", "array_join(slice(terms, start + 1, length), ' ') AS text"
        )
        .groupBy("line_id")
        .agg(expr("sort_array(collect_set(text)) AS texts"))
        .groupBy("texts")
        .agg(expr("min(line_id) AS line_id"), expr("count(1) AS copies"))
        .selectExpr("line_id", "copies", "explode(texts) AS text")
        .selectExpr(
            "line_id",
            "copies",
            "split(text, ' ') AS terms",
            "monotonically_increasing_id() AS run",
        )
    )
    return materialize_with_stats(runs, longest="coalesce(max(size(terms)), 0)")


def _with_block_digests(state: DataFrame, step: int) -> DataFrame:
    """Add ``blocks``, a digest of the ``step`` tokens starting at each position, built from shorter digests."""
    state, width = state.withColumn("blocks", col("terms")), 1
    while width < step:
        sub_blocks = ", ".join(f"blocks[at + {i * width}]" for i in range(_BASE))
        width *= _BASE
        digests_expr = f"transform(sequence(0, size(terms) - {width}), at -> md5(concat_ws(' ', {sub_blocks})))"
        state = state.withColumn("blocks", expr(digests_expr))
    return state


def _generate_candidates(state: DataFrame, step: int) -> DataFrame:
    """Extend each position's best phrase by zero to seven blocks, returning length ``n`` and identifying ``code``."""
    added_blocks = ", ".join(
        f"if(more > {i}, get(blocks, start + known + {i * step}), NULL)"
        for i in range(_BASE - 1)
    )
    max_blocks = f"least({_BASE - 1}, int((size(terms) - start - known) div {step}))"
    return (
        _with_block_digests(_repartition_by_line(state), step)
        .selectExpr("*", f"explode(sequence(0, size(terms) - {max(2, step)})) AS start")
        .selectExpr("*", "explode(array(best[start])) AS own")
        .selectExpr("*", "coalesce(own.n, 0) AS known")
        .selectExpr("*", f"explode(sequence(0, {max_blocks})) AS more")
        .selectExpr(
            "line_id",
            "copies",
            "run",
            "start",
            f"known + more * {step} AS n",
            f"concat_ws(' ', own.code, {added_blocks}) AS code",
        )
        .where("n > 1")
    )


def _filter_frequent(candidates: DataFrame, min_lines: int) -> DataFrame:
    """Keep candidates found in at least ``min_lines`` lines, each with the ``run`` and ``start`` of one occurrence."""
    sample_aggs = expr("min(run) AS run"), expr("min_by(start, run) AS start")
    per_line = candidates.groupBy("line_id", "copies", "n", "code").agg(*sample_aggs)
    return (
        per_line.groupBy("n", "code")
        .agg(expr("sum(copies) AS lines"), *sample_aggs)
        .where(f"lines >= {min_lines}")
    )


def _longest_frequent(candidates: DataFrame, min_lines: int) -> DataFrame:
    frequent = lookup(
        candidates,
        _filter_frequent(candidates, min_lines),
        ["n", "code"],
        "left_semi",
        weight="lines",
    )
    return (
        frequent.groupBy("line_id", "run", "start")
        .agg(expr("max(struct(n, code)) AS phrase"))
        .groupBy("line_id", "run")
        .agg(expr("map_from_entries(collect_list(struct(start, phrase))) AS best"))
        .drop("line_id")
    )


def _reconstruct_phrases(frequent: DataFrame, runs: DataFrame) -> DataFrame:
    """Rebuild the text of each phrase, dropping those whose sample occurrence is contained in another's."""
    preceding_window = (
        Window.partitionBy("run")
        .orderBy("start", desc("n"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        frequent.withColumn("covered", F.max(expr("start + n")).over(preceding_window))
        .where("start + n > coalesce(covered, 0)")
        .join(runs, "run")
        .selectExpr(
            "array_join(slice(terms, start + 1, n), ' ') AS phrase", "n", "lines"
        )
    )


def _drop_subphrases(phrases: DataFrame) -> DataFrame:
    """Drop phrases that are contained in a longer phrase."""
    tokenized = _with_bigram_hashes(
        phrases.selectExpr("md5(phrase) AS host", "n", "split(phrase, ' ') AS terms")
    )
    lengths_by_prefix = tokenized.groupBy(expr("pairs[0] AS pair")).agg(
        expr("collect_set(n) AS lengths")
    )
    subphrases = (
        lookup(
            tokenized.selectExpr("host", "posexplode(pairs) AS (start, pair)"),
            lengths_by_prefix,
            "pair",
        )
        .join(tokenized, "host")
        .selectExpr("terms", "start", "explode(lengths) AS n")
        .where("n < size(terms) AND start + n <= size(terms)")
        .selectExpr("array_join(slice(terms, start + 1, n), ' ') AS phrase")
    )
    return phrases.join(subphrases.distinct(), "phrase", "left_anti")

"""Word n-grams: consecutive tokens within one line, joined by single spaces. Every occurrence is counted."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    concat,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    row_number,
    xxhash64,
)

from tallygram.functions.text import LINE_START, split_lines, tokens
from tallygram.operators.count_min import CountMinSettings, count_frequent_ngrams
from tallygram.operators.joins import fits_broadcast, lookup, estimate_task_count
from tallygram.operators.ordering import top_k
from tallygram.workspace import MaterializedResult, materialize, materialize_with_stats

SIZES = (2, 3, 4)

# An n-gram is frequent if it occurs more than 1,000 times.
MIN_OCCURRENCES = 1001

# A context qualifies for completion if it is followed by a token more than three times.
MIN_CONTEXT = 4

# Counting takes about 100 bytes of memory per byte of text, so cap how much a task counts at once.
TEXT_BYTES_PER_TASK = 4 << 20
_ITEMS_AT_ONCE = 400_000

# In natural text, the most frequent n-grams of a language each account for far more than one in this many occurrences.
_FLOOR_ONE_IN = 1_000_000


def expand_ngrams(
    texts: DataFrame,
    text: str = "line",
    sizes: Sequence[int] = SIZES,
    *,
    start: str | None = LINE_START,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per n-gram occurrence, with the size ``n`` and the ``ngram``.

    The ``start`` marker is prepended to each line's tokens, but is never emitted as a unigram.
    """
    return _cut(_explode_positions(texts, text, start, keep), sizes, start, keep)


def _tokenize_with_marker(text: str, start: str | None) -> Column:
    return tokens(text) if start is None else concat(array(lit(start)), tokens(text))


def _explode_positions(
    texts: DataFrame, text: str, start: str | None, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per position (``place``) in a line's ``items``, with the number of tokens remaining (``room``).

    Exploding keeps the work in whole-stage codegen, where all rows of a line share its array; higher-order
    functions would be interpreted. ``posexplode_outer`` stops the optimizer from inferring a filter that would
    tokenize the line a second time.
    """
    return (
        texts.select(*keep, _tokenize_with_marker(text, start).alias("items"))
        .selectExpr("*", "posexplode_outer(items) AS (place, item)")
        .selectExpr("*", "size(items) - place AS room")
    )


def _cut(
    positions: DataFrame,
    sizes: Sequence[int],
    start: str | None,
    keep: Sequence[str] = (),
) -> DataFrame:
    if not sizes or min(sizes) < 1:
        raise ValueError("n-gram sizes must be positive")
    return (
        positions.selectExpr(
            "*", f"explode(array({', '.join(map(str, sorted(set(sizes))))})) AS n"
        )
        .where("n <= room" if start is None else "n <= room AND place + n > 1")
        .selectExpr(*keep, "n", "array_join(slice(items, place + 1, n), ' ') AS ngram")
    )


def count_ngrams(
    texts: DataFrame,
    text: str = "line",
    sizes: Sequence[int] = SIZES,
    *,
    start: str | None = LINE_START,
    by: Sequence[str] = (),
    min_context: int = 1,
) -> DataFrame:
    """Count n-grams within each ``by`` group, returning ``n``, ``ngram`` and ``occurrences``.

    Most n-grams occur once, so the aggregation state grows with the input. The input size is therefore measured
    first. Large inputs are pre-aggregated in bounded batches, and the number of merge tasks scales with the input.
    The merge may drop n-grams whose context (all tokens but the last) is continued fewer than ``min_context`` times.
    """
    expanded = expand_ngrams(texts, text, sizes, start=start, keep=by)
    text_bytes = (
        0 if texts.isStreaming else texts.agg(F.sum(octet_length(text))).first()[0] or 0
    )
    if text_bytes <= TEXT_BYTES_PER_TASK:
        return _count(expanded, *by, "n", "ngram")
    # Single-token contexts are too frequent to partition by without causing skew.
    partition_key = expr(
        "substring_index(ngram, ' ', greatest(n - 1, 2))"
        if min_context > 1
        else "ngram"
    )
    schema = expanded.schema.toNullable().add("occurrences", "long")
    return (
        texts.select(*by, _tokenize_with_marker(text, start).alias("items"))
        .mapInArrow(
            partial(_count_batches, sizes=set(sizes), marked=start is not None), schema
        )
        .repartition(
            estimate_task_count(texts.sparkSession, text_bytes, TEXT_BYTES_PER_TASK),
            *by,
            partition_key,
        )
        .mapInArrow(partial(_merge_counts, min_context=min_context), schema)
    )


def _count_batches(
    batches: Iterator[pa.RecordBatch], sizes: set[int], marked: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = (
            pc.list_value_length(batch["items"])
            .fill_null(0)
            .to_numpy()
            .astype(np.int64)
        )
        split_points = np.flatnonzero(np.diff(np.cumsum(lengths) // _ITEMS_AT_ONCE)) + 1
        for offset, chunk_lengths in zip(
            [0, *split_points], np.split(lengths, split_points)
        ):
            yield from _count_batch(
                batch.slice(offset, len(chunk_lengths)), chunk_lengths, sizes, marked
            )


def _count_batch(
    lines: pa.RecordBatch, lengths: np.ndarray, sizes: set[int], marked: bool
) -> Iterator[pa.RecordBatch]:
    """Count the n-grams in one batch.

    Each n-gram gets an integer ID from its prefix's ID and its last token, so strings are built only for distinct ones.
    """
    items = lines["items"].flatten()
    groups = lines.drop_columns("items")
    line_idx = np.arange(len(lengths)).repeat(lengths)
    term_ids = items.dictionary_encode().indices.to_numpy()
    positions = np.arange(len(items))
    ids = np.zeros_like(lengths)
    for column in groups.columns:
        ranks = pc.rank(column, tiebreaker="dense").to_numpy().astype(np.int64)
        ids = np.unique(ids << 32 | ranks, return_inverse=True)[1]
    ids = ids[line_idx]
    remaining = np.cumsum(lengths)[line_idx] - positions
    for n in range(1, max(sizes) + 1):
        in_bounds = remaining[positions] >= n
        positions = positions[in_bounds]
        unique_keys, ids = np.unique(
            ids[in_bounds] << 32 | term_ids[positions + n - 1], return_inverse=True
        )
        if n in sizes:
            mask = (
                remaining[positions] < lengths[line_idx[positions]]
                if marked and n == 1
                else slice(None)
            )
            counts, sample_positions = np.bincount(
                ids[mask], minlength=len(unique_keys)
            ), np.empty_like(unique_keys)
            sample_positions[ids] = positions
            counts, sample_positions = counts[counts > 0], sample_positions[counts > 0]
            words = (items.take(sample_positions + offset) for offset in range(n))
            ngram_columns = {
                "n": np.full(len(counts), n, np.int32),
                "ngram": pc.binary_join_element_wise(
                    *words, pa.scalar(" ", items.type)
                ),
                "occurrences": counts,
            }
            yield pa.record_batch(
                {
                    name: groups[name].take(line_idx[sample_positions])
                    for name in groups.schema.names
                }
                | ngram_columns
            )


def _merge_counts(
    batches: Iterator[pa.RecordBatch], min_context: int
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        column_names = batches[0].schema.names
        groups = pa.Table.from_batches(batches).group_by(
            column_names[:-1], use_threads=False
        )
        counts = groups.aggregate([("occurrences", "sum")]).rename_columns(column_names)
        if min_context > 1:
            parts = pc.split_pattern(
                counts["ngram"].combine_chunks(), " ", max_splits=1, reverse=True
            )
            context_ids = (
                pc.list_element(parts, 0).dictionary_encode().indices.to_numpy()
            )
            context_totals = np.bincount(context_ids, counts["occurrences"].to_numpy())[
                context_ids
            ]
            counts = counts.filter(
                (context_totals >= min_context) | (counts["n"].to_numpy() < 3)
            )
        yield from counts.to_batches(1 << 16)


def _count(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(expr("count(1) AS occurrences"))


def frequent_ngrams(
    texts: DataFrame,
    text: str = "line",
    sizes: Sequence[int] = SIZES,
    min_count: int = MIN_OCCURRENCES,
    *,
    start: str | None = LINE_START,
) -> DataFrame:
    """Return ``ngram`` and ``occurrences`` for the n-grams that occur at least ``min_count`` times.

    Most n-grams occur once, so map-side aggregation barely shrinks the shuffle. Apriori pruning does: an n-gram
    is never more frequent than a shorter one it contains. The shortest size is counted first, and longer
    candidates are generated only from its frequent n-grams. Each size is counted once, so no pass is wasted.
    If the frequent n-grams are too many to broadcast, the longer sizes fall back to ``sketched_ngrams``.
    """
    positions = _explode_positions(texts, text, start)
    is_frequent = f"occurrences >= {min_count}"
    width = min((size for size in sizes if size > 1), default=1)
    short_sizes = [size for size in sizes if size <= width]
    long_sizes = [size for size in sizes if size > width]
    frequent = _count(_cut(positions, short_sizes, start), "ngram").where(is_frequent)
    if not long_sizes:
        return frequent
    frequent = materialize(frequent)
    hashes = _hash_ngrams(frequent, width)
    if not fits_broadcast(hashes):
        return frequent.union(
            sketched_ngrams(texts, text, long_sizes, min_count, start=start)
        )
    return frequent.union(
        _count(
            _cut(
                _prune_by_known_ngrams(positions, hashes, width, long_sizes),
                long_sizes,
                start,
            ),
            "ngram",
        ).where(is_frequent)
    )


def sketched_ngrams(
    texts: DataFrame,
    text: str = "line",
    sizes: Sequence[int] = SIZES,
    min_count: int = MIN_OCCURRENCES,
    *,
    start: str | None = LINE_START,
    sketch: CountMinSettings = CountMinSettings(),
) -> DataFrame:
    """Compute exact ``frequent_ngrams`` for n >= 2, pruning with a partitioned count-min sketch, not a broadcast."""
    if not sizes or min(sizes) < 2:
        raise ValueError("sketched n-grams have at least two items")
    return count_frequent_ngrams(
        texts.select(_tokenize_with_marker(text, start).alias("items")),
        sizes,
        min_count,
        sketch,
    )


def _hash_ngrams(parts: DataFrame, width: int) -> MaterializedResult:
    words = ", ".join(f"split_part(ngram, ' ', {i + 1})" for i in range(width))
    return materialize_with_stats(parts.selectExpr(f"xxhash64({words}) AS part"))


def _prune_by_known_ngrams(
    positions: DataFrame, known: MaterializedResult, width: int, sizes: Sequence[int]
) -> DataFrame:
    """Cap each position's ``room`` to exclude the first n-gram of ``width`` tokens whose hash is not in ``known``.

    This is only an optimization, so it is skipped if there are too many hashes to broadcast.
    """
    if not fits_broadcast(known):
        return positions
    offsets = range(max(sizes) - width + 1)
    for offset in offsets:
        hash_expr = f"xxhash64({', '.join(f'get(items, place + {offset + i})' for i in range(width))})"
        join_key = (
            f"if(part_{offset - 1} IS NULL, NULL, {hash_expr})" if offset else hash_expr
        )
        positions = positions.join(
            broadcast(known.rows.toDF(f"part_{offset}")),
            expr(f"part_{offset} = {join_key}"),
            "left",
        )
    first_unknown = " ".join(
        f"WHEN part_{offset} IS NULL THEN {offset + width - 1}" for offset in offsets
    )
    return positions.withColumn("room", expr(f"least(room, CASE {first_unknown} END)"))


def frequency_spectrum(counts: DataFrame) -> DataFrame:
    """Count the n-grams of each size with exactly (``ngrams``) and at least (``ngrams_at_least``) each frequency.

    The window stays small: it has one row per distinct frequency, and T occurrences yield fewer than sqrt(2T) of those.
    """
    window = Window.partitionBy("n").orderBy(desc("occurrences"))
    spectrum = counts.groupBy("n", "occurrences").agg(expr("count(1) AS ngrams"))
    return spectrum.withColumn("ngrams_at_least", F.sum("ngrams").over(window))


def continuations(
    counts: DataFrame, k: int = 3, min_total: int = MIN_CONTEXT
) -> DataFrame:
    """Return the ``k`` most probable next terms for each ``context`` continued at least ``min_total`` times."""
    transitions = counts.selectExpr(
        "substring_index(ngram, ' ', n - 1) AS context",
        "substring_index(ngram, ' ', -1) AS next_term",
        "occurrences",
    )
    # A context has one row per next term, however often it occurs, so the counts are shuffled and sorted only once.
    # Contexts often share a prefix, so sorting by a hash first avoids expensive string comparisons.
    rank_window = Window.partitionBy("digest", "context").orderBy(
        desc("occurrences"), "next_term"
    )
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        transitions.withColumn("digest", xxhash64("context"))
        .withColumns(
            {
                "choice": row_number().over(rank_window),
                "total": F.sum("occurrences").over(total_window),
            }
        )
        .where(f"choice <= {k} AND total >= {min_total}")
        .selectExpr(
            "context",
            "choice",
            "next_term",
            "occurrences",
            "occurrences / total AS probability",
        )
    )


def collocations(
    texts: DataFrame, text: str = "line", min_count: int = 5, min_lift: int = 8
) -> DataFrame:
    """Return bigrams with at least ``min_count`` occurrences and a lift above ``min_lift``, with their ``pmi``."""
    bigrams = materialize_with_stats(
        count_ngrams(texts, text, [2], start=None).selectExpr(
            "substring_index(ngram, ' ', 1) AS first_term",
            "substring_index(ngram, ' ', -1) AS second_term",
            "occurrences",
        ),
        occurrences="coalesce(sum(occurrences), 0)",
    )
    unpivot_expr = "stack(2, first_term, occurrences, 0L, second_term, 0L, occurrences) AS (term, leads, follows)"
    marginals = materialize_with_stats(
        bigrams.rows.selectExpr(unpivot_expr)
        .groupBy("term")
        .agg(expr("sum(leads) AS leads"), expr("sum(follows) AS follows"))
        .where(f"greatest(leads, follows) >= {min_count}")
    )
    pairs = bigrams.rows.where(f"occurrences >= {min_count}")
    pairs = lookup(
        pairs,
        marginals.project("term AS first_term", "leads"),
        "first_term",
        weight="leads",
    )
    pairs = lookup(
        pairs,
        marginals.project("term AS second_term", "follows"),
        "second_term",
        weight="follows",
    )
    # Use DECIMAL because products of corpus-wide counts overflow a BIGINT.
    observed = (
        f"CAST(occurrences AS DECIMAL(18, 0)) * {bigrams.totals['occurrences']}BD"
    )
    expected = "CAST(leads AS DECIMAL(18, 0)) * CAST(follows AS DECIMAL(18, 0))"
    return pairs.where(f"{observed} > {expected} * {min_lift}").selectExpr(
        "first_term",
        "second_term",
        "occurrences",
        f"log2(double({observed}) / double({expected})) AS pmi",
    )


def trends(
    texts: DataFrame, period: str, text: str = "line", min_count: int = 4
) -> DataFrame:
    """Return counts per ``period`` for the n-grams that occur at least ``min_count`` times across all periods.

    ``share`` is the n-gram's relative frequency among n-grams of the same size in that period.
    """
    counts = materialize(count_ngrams(texts, text, by=[period]))
    period_totals = counts.groupBy(period, "n").agg(expr("sum(occurrences) AS total"))
    # An n-gram has one row per period here, so frequent n-grams do not skew the window.
    overall_count = F.sum("occurrences").over(Window.partitionBy("ngram"))
    frequent = counts.withColumn("overall", overall_count).where(
        f"overall >= {min_count}"
    )
    return lookup(frequent, period_totals, [period, "n"], weight="total").selectExpr(
        "ngram", period, "occurrences", "occurrences / total AS share"
    )


def top_ngrams(
    documents: DataFrame, by: str, k: int = 100, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Return the ``k`` most frequent n-grams per size and group of multi-line documents, with their ``doc_freq``.

    Document frequency is computed in a final pass, for the top n-grams only. Including document IDs when
    counting all n-grams would multiply the shuffle size.
    """
    lines = documents.select(key, by, explode(split_lines(text)).alias("line"))
    top_counts = materialize_with_stats(_exact_top_ngrams(lines, by, k))
    bigrams = expand_ngrams(top_counts.rows, "ngram", [2], start=None).distinct()
    positions = _prune_by_known_ngrams(
        _explode_positions(lines, "line", LINE_START, [key, by]),
        _hash_ngrams(bigrams, 2),
        2,
        SIZES,
    )
    matches = lookup(
        _cut(positions, SIZES, LINE_START, [key, by]),
        top_counts,
        [by, "n", "ngram"],
        weight="occurrences",
    )
    return matches.groupBy(by, "n", "freq_rank", "ngram", "occurrences").agg(
        count_distinct(key).alias("doc_freq")
    )


def _exact_top_ngrams(lines: DataFrame, by: str, k: int) -> DataFrame:
    """Return the exact top ``k`` per group and size, usually without counting the long tail of longer n-grams.

    An n-gram can exceed a count threshold only if all of its bigrams do, so only those candidates are counted
    at first. A group with ``k`` results for every size is complete; the remaining, small groups are recounted in full.
    """

    def rank_top_k(counts: DataFrame) -> DataFrame:
        return top_k(counts, [by, "n"], [desc("occurrences"), "ngram"], k, "freq_rank")

    bigrams = materialize_with_stats(
        count_ngrams(lines, sizes=[2], by=[by]),
        occurrences="coalesce(sum(occurrences), 0)",
    )
    above_threshold = (
        f"occurrences > {max(1, bigrams.totals['occurrences'] // _FLOOR_ONE_IN)}"
    )
    frequent_bigrams = bigrams.rows.where(above_threshold)
    positions = _prune_by_known_ngrams(
        _explode_positions(lines, "line", LINE_START, [by]),
        _hash_ngrams(frequent_bigrams.select("ngram").distinct(), 2),
        2,
        SIZES,
    )
    longer_ngrams = _count(
        _cut(positions, SIZES[1:], LINE_START, [by]), by, "n", "ngram"
    ).where(above_threshold)
    top_counts = materialize(rank_top_k(frequent_bigrams.union(longer_ngrams)))

    complete_groups = top_counts.groupBy(by).count().where(f"count = {k * len(SIZES)}")
    incomplete_groups = materialize_with_stats(
        bigrams.rows.select(by).distinct().join(complete_groups, by, "left_anti")
    )
    if not incomplete_groups.count:
        return top_counts
    recounted = rank_top_k(
        count_ngrams(lookup(lines, incomplete_groups, by, "left_semi"), by=[by])
    )
    return top_counts.join(complete_groups, by, "left_semi").union(recounted)

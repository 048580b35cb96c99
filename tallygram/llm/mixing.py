"""Resample sources to target mixture weights using only built-in Spark functions.

A source's sampling rate is its target word count divided by its actual word count. Each document is emitted
``floor(rate)`` times, plus once more if its hash, scaled to [0, 1), is less than the fractional part of the rate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    shiftrightunsigned,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallygram.llm.documents import document_key, words
from tallygram.operators.joins import lookup
from tallygram.operators.ordering import number_rows
from tallygram.workspace import materialize


@dataclass(frozen=True)
class MixSettings:
    """Settings for source mixing.

    ``weights`` is either a mapping from source to weight, defaulting to 0, or a sequence assigned round-robin to
    the sources in code point order, nulls last. The total target is ``budget`` times the corpus word count. Each
    source's target is capped at ``max_repeats`` times its size, and the excess is redistributed by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    budget: float = 1.0
    max_repeats: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(*values, self.budget, self.max_repeats) < 0:
            raise ValueError(
                "give at least one weight, and no negative weight, budget or number of repeats"
            )


def plan_mix(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target``, ``rate`` and ``copies``.

    Null is treated as its own source. A null text has size 0, and a source with no words has rate 0. The random draw
    depends only on the seed, id (which may be null) and text, so reruns are deterministic. Duplicate rows are counted
    separately and get the same number of copies. Empty input returns no rows.
    """
    word_count = size(words("text")).cast("long").alias("size")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count, _deterministic_uniform(settings))
    )
    mix_plan = _with_copy_counts(doc_sizes, compute_sampling_rates(doc_sizes, settings))
    return mix_plan.select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def mix_sources(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """Emit each row the number of times computed by ``plan_mix``, preserving all columns."""
    rates = compute_sampling_rates(
        docs.select("source", size(words("text")).alias("size")), settings
    )
    mix_plan = _with_copy_counts(
        docs.select(
            struct("*").alias("row"), "source", _deterministic_uniform(settings)
        ),
        rates,
    )
    return mix_plan.select(
        "row", explode(array_repeat(lit(True), col("copies")))
    ).select("row.*")


def compute_sampling_rates(
    doc_sizes: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute ``documents``, ``source_size``, ``target`` and ``rate`` per ``source`` from each row's ``size``.

    Sources are never collected to the driver, so this scales to high-cardinality sources such as web hosts.
    """
    source_totals = doc_sizes.groupBy("source").agg(
        count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    sources = _with_source_weights(
        materialize(source_totals), settings.weights
    ).withColumn("cap", col("source_size") * settings.max_repeats)
    target = least(
        col("cap").cast("double"),
        col("weight") * _solve_words_per_weight(sources, settings.budget),
    )
    rate = coalesce(try_divide(target, col("source_size")), lit(0.0))
    return sources.select(
        "source", "documents", "source_size", target.alias("target"), rate.alias("rate")
    )


def _with_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    ranked_sources = number_rows(sources, [asc_nulls_last("source")]).rows
    weight_index = ((col("position") - 1) % len(weights)).cast("int")
    return ranked_sources.withColumn(
        "weight", lit([float(weight) for weight in weights])[weight_index]
    )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Solve for words per unit of weight by water-filling, redistributing the excess of capped sources to the rest."""
    words_per_weight = 0.0
    while True:
        is_capped = col("cap") <= col("weight") * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("cap")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (
                next_estimate := (budget * total_words - capped_words) / uncapped_weight
            )
            <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = next_estimate


def _deterministic_uniform(settings: MixSettings) -> Column:
    return (
        shiftrightunsigned(xxhash64(lit(settings.seed), *document_key()), 11) / 2**53
    ).alias("draw")


def _with_copy_counts(df: DataFrame, rates: DataFrame) -> DataFrame:
    # Wrap the source in an array for a null-safe join: two arrays containing null compare as equal.
    join_key = array("source")
    joined_df = lookup(
        df.withColumn("key", join_key),
        rates.withColumn("key", join_key).drop("source"),
        "key",
        weight="documents",
    )
    return joined_df.withColumn(
        "copies", expr("int(floor(rate)) + int(draw < rate - floor(rate))")
    )

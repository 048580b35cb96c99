"""Skew-resistant joins between large DataFrames and lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from tallygram.functions.arrays import long_array
from tallygram.workspace import MaterializedResult, materialize, materialize_with_stats

BROADCAST_SETTING = "spark.tallygram.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20
BLOCK_ROWS = 1000

_SKEW_PROBE_FRACTION = 0.01
_MIN_HEAVY_KEY_SHARE = 0.7
_STREAM_SLICES = 16
_MAX_PUSHDOWN_KEYS = 1000
_LABELS_TRIED = 32

# Hash partitioning assigns salt buckets to tasks unevenly. Several small buckets per task balance the load.
_SLICES_PER_TASK = 8

# Each Bloom filter row holds 64 bits. At the maximum keys per row, it still rejects about 40% of non-matching rows.
_FILTER_ROW_BYTES = 32
_MAX_KEYS_PER_FILTER_ROW = 48


def get_parallelism(spark: SparkSession) -> int:
    """Return the session's shuffle partition count if set, otherwise its default parallelism."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


def estimate_task_count(spark: SparkSession, total_work: int, max_per_task: int) -> int:
    """Return ``get_parallelism``, increased if needed so that no task gets more than ``max_per_task`` units of work."""
    return max(get_parallelism(spark), -(-total_work // max_per_task))


def shard_label(spark: SparkSession, shard_key: Column, num_shards: int) -> Column:
    """Map ``shard_key`` to a label by modulo. Each label hashes to a different one of ``num_shards`` partitions."""
    candidates_by_partition = spark.range(_LABELS_TRIED * num_shards).groupBy(
        pmod(F.hash("id"), lit(num_shards))
    )
    labels = sorted(
        label for _, label in candidates_by_partition.agg(F.min("id")).collect()
    )
    return long_array(labels)[pmod(shard_key, lit(len(labels))).cast("int")]


def _broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(table: MaterializedResult) -> bool:
    """Return whether the table's size is within ``spark.tallygram.broadcastBytes``."""
    return table.size_in_bytes <= _broadcast_limit(table.rows.sparkSession)


def lookup(
    rows: DataFrame,
    table: DataFrame | MaterializedResult,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    weight: str | None = None,
    sparse: bool = False,
) -> DataFrame:
    """Run a skew-resistant ``rows.join(table, on, how)`` for ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    The table is materialized to measure its actual size. A small table is broadcast, so ``rows`` is not
    shuffled. Otherwise both sides are shuffled, and each hot key is salted across a number of tasks
    proportional to its share of the rows.

    ``weight`` names a count column in ``table`` that depends only on the join key and is roughly proportional to that
    key's row count. It avoids the pass over ``rows`` needed to detect hot keys. If the most frequent keys can be
    broadcast and cover most rows, as is typical of word frequencies, only the remaining rows are shuffled.

    Set ``sparse`` when rows are wide and most have no match. If a Bloom filter of the table's keys is small enough
    to broadcast, the rows it rejects are not shuffled. The join keys must have the same types on both sides.
    """
    keys = [on] if isinstance(on, str) else list(on)
    table = (
        table
        if isinstance(table, MaterializedResult)
        else materialize_with_stats(table)
    )
    if fits_broadcast(table):
        return rows.join(broadcast(table.rows), keys, how)
    if rows.isStreaming:
        # A stream cannot be sampled in advance, so treat every key as potentially hot.
        num_salts = lit(_STREAM_SLICES)
        return _join_on_salt(
            rows.withColumn("_slices", num_salts),
            table.rows.withColumn("_slices", num_salts),
            keys,
            how,
        )
    if sparse and (bloom_filter := _build_bloom_filter(rows, table, keys)):
        joined = lookup(
            rows.join(*bloom_filter, "left_semi"), table, keys, how, weight=weight
        )
        if how in ("inner", "left_semi"):
            return joined
        return joined.unionByName(
            rows.join(*bloom_filter, "left_anti"), allowMissingColumns=True
        )
    if not weight:
        sampled_counts = (
            rows.select(*keys)
            .sample(_SKEW_PROBE_FRACTION, seed=0)
            .groupBy(*keys)
            .count()
        )
        key_counts = materialize_with_stats(sampled_counts, total="sum(count)")
        return _salted_join(
            rows,
            table.rows,
            keys,
            how,
            _find_hot_keys(key_counts.rows, keys, "count", key_counts.totals["total"]),
        )

    total_weight, heavy_hitters = _profile_key_weights(table, weight)
    hot_keys = _find_hot_keys(table.rows, keys, weight, total_weight)
    if heavy_hitters is None:
        return _salted_join(rows, table.rows, keys, how, hot_keys)
    long_tail = _salted_join(
        rows.join(heavy_hitters, keys, "left_anti"), table.rows, keys, how, hot_keys
    )
    return (
        long_tail
        if how == "left_anti"
        else long_tail.union(
            rows.join(heavy_hitters, keys, "inner" if how == "left" else how)
        )
    )


def filter_by_keys(
    rows: DataFrame, key_table: MaterializedResult, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys appear in ``key_table``.

    For a small key set, a predicate on the first key column is pushed down to the scan. This enables data
    skipping on tables stored in key order.
    """
    if key_table.count <= _MAX_PUSHDOWN_KEYS:
        rows = rows.where(
            col(keys[0]).isin(
                {value for (value,) in key_table.rows.select(keys[0]).collect()}
            )
        )
        if len(keys) == 1:
            return rows
    return lookup(rows, key_table.project(*keys), keys, "left_semi").select(
        *rows.columns
    )


def apply_bloom_filter(
    rows: DataFrame, table: MaterializedResult, keys: Sequence[str]
) -> DataFrame:
    """Return the rows that pass a Bloom filter of the table's keys, or all rows if no filter can be broadcast."""
    bloom_filter = _build_bloom_filter(rows, table, list(keys))
    return rows.join(*bloom_filter, "left_semi") if bloom_filter else rows


def pairs_within(
    rows: DataFrame, keys: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Self-join on ``keys``, returning the keys and each ordered pair's other columns as structs ``a`` and ``b``.

    Groups larger than ``block_rows`` are split into blocks, so each pair of blocks can be joined in a separate task.
    """
    packed_rows = materialize(
        rows.select(*keys, struct(*rows.drop(*keys).columns).alias("row"))
    )
    large_groups = packed_rows.groupBy(*keys).count().where(col("count") > block_rows)
    num_blocks_sql = f"coalesce(ceil(count / {block_rows}), 1)"
    tiles = lookup(packed_rows, large_groups, keys, "left", weight="count").selectExpr(
        *keys,
        "row",
        f"pmod(xxhash64(row), {num_blocks_sql}) AS own",
        f"explode(sequence(0, {num_blocks_sql} - 1)) AS other",
    )
    tile_keys = [*keys, "_block_a", "_block_b"]
    num_partitions = get_parallelism(rows.sparkSession)
    # Tiles are small but compute-intensive, so their partitions must not be coalesced by size.
    a, b = (
        tiles.toDF(*keys, side, f"_block_{side}", f"_block_{other_side}").repartition(
            num_partitions, *tile_keys
        )
        for side, other_side in ("ab", "ba")
    )
    return a.join(b.hint("merge"), tile_keys).select(*keys, "a", "b")


def _build_bloom_filter(
    rows: DataFrame, table: MaterializedResult, keys: list[str]
) -> tuple[DataFrame, Column] | None:
    """Return a broadcast Bloom filter and the join condition that tests membership, or None if it would saturate."""
    if rows.select(*keys).dtypes != table.rows.select(*keys).dtypes:
        raise TypeError(f"a sparse lookup needs keys of one type on both sides: {keys}")
    num_words = min(
        table.count, _broadcast_limit(rows.sparkSession) // _FILTER_ROW_BYTES
    )
    if table.count >= num_words * _MAX_KEYS_PER_FILTER_ROW:
        return None
    hash_sql = f"xxhash64({', '.join(keys)})"
    word_index_sql = f"({hash_sql} >>> 12) % {num_words}"
    mask_sql = f"(1L << int({hash_sql} & 63)) | (1L << int(({hash_sql} >>> 6) & 63))"
    bitset = table.rows.groupBy(expr(f"{word_index_sql} AS _word")).agg(
        expr(f"bit_or({mask_sql}) AS _bits")
    )
    return broadcast(bitset), expr(
        f"_word = {word_index_sql} AND (({mask_sql}) & ~_bits) = 0"
    )


def _profile_key_weights(
    table: MaterializedResult, weight: str
) -> tuple[int, DataFrame | None]:
    """Return the total weight, and the heavy hitters if broadcasting them saves enough to justify a second scan."""
    # Bucket the weights by power of two, then process the buckets in descending order.
    histogram = (
        table.rows.groupBy(length(F.bin(weight)))
        .agg(count("*"), F.sum(weight))
        .collect()
    )
    row_budget = (
        table.count
        * _broadcast_limit(table.rows.sparkSession)
        // max(1, table.size_in_bytes)
    )
    total_weight = sum(bucket[2] for bucket in histogram)
    covered_weight = 0
    min_weight = 0
    for bit_length, num_keys, bucket_weight in sorted(histogram, reverse=True):
        row_budget -= num_keys
        if row_budget >= 0:
            covered_weight = covered_weight + bucket_weight
            min_weight = 1 << (bit_length - 1)
    if covered_weight <= _MIN_HEAVY_KEY_SHARE * total_weight:
        return total_weight, None
    heavy_hitters = materialize_with_stats(table.rows.where(col(weight) >= min_weight))
    return total_weight, (
        broadcast(heavy_hitters.rows) if fits_broadcast(heavy_hitters) else None
    )


def _find_hot_keys(
    key_weights: DataFrame, keys: list[str], weight: str, total_weight: int | None
) -> DataFrame:
    """Return the keys that exceed the target weight of one salt bucket, with their bucket count as ``_slices``.

    There are always fewer such keys than buckets in total, which bounds the broadcast size.
    """
    target_weight = (total_weight or 1) / (
        _SLICES_PER_TASK * get_parallelism(key_weights.sparkSession)
    )
    num_salts = ceil(col(weight) / target_weight).cast("int")
    return (
        key_weights.where(num_salts > 1)
        .groupBy(*keys)
        .agg(F.max(num_salts).alias("_slices"))
    )


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str, hot_keys: DataFrame
) -> DataFrame:
    hot_keys = broadcast(hot_keys)
    return _join_on_salt(
        rows.join(hot_keys, keys, "left"), table.join(hot_keys, keys, "left"), keys, how
    )


def _join_on_salt(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Salt each key's rows into ``_slices`` buckets (one if null), replicate the table rows per salt, and join."""
    num_salts = coalesce("_slices", lit(1))
    # Unlike a random salt, a hash is deterministic across task retries. The partition id spreads out duplicate rows.
    hashable_columns = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    row_hash = F.hash(spark_partition_id(), *hashable_columns)
    # Rows with a null join key never match, so they can go to any partition.
    has_null_key = expr(" OR ".join(f"{key} IS NULL" for key in keys))
    salt = when(has_null_key, row_hash).otherwise(pmod(row_hash, num_salts))
    salted_rows = rows.withColumn("_salt", salt).drop("_slices")
    replicated_table = table.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_rows.join(
        replicated_table.drop("_slices").hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")

"""Hash a forest of Merkle trees using time-forward processing (Chiang et al., 1995; Arge, 2003).

Nodes are keyed by ``(tree, level, index)``, so children sort before their parent. Instead of doing lookups, nodes
send messages through a priority queue, which delivers each one when the traversal reaches its key. The bottom-up pass
sends digests to parents. The top-down pass sends each child its proof suffix, from its siblings up to the root.

The priority queue uses external memory. Levels are grouped into layers, and each layer is split into blocks (subtrees
of bounded size). Messages between blocks go through Spark's on-disk shuffle and sort; only those for the current
blocks are held in a heap. All blocks in a layer run in parallel, whether they form one huge tree or many small ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from hashlib import sha256
from heapq import heappop, heappush
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, desc, get, isnull, lit, size

from tallygram.llm.batches import align_batches_to_groups
from tallygram.workspace import materialize

# Proof suffix string format, per level: the sibling digests with a placeholder for the node's own, then a separator.
OWN_PLACE, STEP_END = "_", " "

_DIGEST_CHARS = 64
_BLOCK_KEYS = ["tree", "block"]
_INNER_NODE_SCHEMA = (
    "tree BIGINT, level BIGINT, index BIGINT, height BIGINT, digest STRING, run STRING"
)


@dataclass(frozen=True)
class TreeShape:
    """Children per node (``fan_out``) and levels per block (``block_levels``, which does not affect digests)."""

    fan_out: int = 3
    block_levels: int = 6

    def __post_init__(self) -> None:
        if self.fan_out < 2 or self.block_levels < 1:
            raise ValueError(f"unusable settings: {self}")

    def height(self, leaf_count: Column) -> Column:
        """Return the number of levels above the leaves in a tree with ``leaf_count`` leaves."""
        widths = [
            self.fan_out**level for level in range(63) if self.fan_out**level < 2**63
        ]
        return size(F.filter(lit(widths), lambda width: width < leaf_count)).cast(
            "long"
        )


class _TreeLayer(NamedTuple):
    """A layer's input nodes (``entries``) at level ``base`` and the ``inner`` nodes computed from them."""

    base: int
    entries: DataFrame
    inner: DataFrame


@dataclass(frozen=True)
class MerkleForest:
    """Merkle trees stored as layers, ordered from the leaves up."""

    strata: tuple[_TreeLayer, ...]
    shape: TreeShape

    def tops(self) -> DataFrame:
        """Return ``tree``, ``height`` and the root ``digest`` of each tree. A single leaf is its own root."""
        node_dfs = [self.strata[0].entries, *(layer.inner for layer in self.strata)]
        root_dfs = (
            df.where("level = height").select("tree", "height", "digest")
            for df in node_dfs
        )
        return reduce(DataFrame.union, root_dfs)

    def sweep_down(self, roots: DataFrame) -> DataFrame:
        """Return each leaf's payload (``cargo``), ``digest``, root digest (``top``) and full proof (``suffix``).

        ``roots`` contains the rows of ``tops()``, each with a ``suffix`` holding the proof steps above that root.
        """
        root_messages = roots.selectExpr(
            "tree", "height AS level", "0L AS index", "digest AS top", "suffix"
        )
        proofs = root_messages.limit(0)
        for base_level, input_nodes, inner_nodes in reversed(self.strata):
            layer_roots = root_messages.where(
                col("level").between(
                    base_level + bool(base_level), base_level + self.shape.block_levels
                )
            )
            messages = layer_roots.union(proofs.select(*root_messages.columns))
            combined = reduce(
                partial(DataFrame.unionByName, allowMissingColumns=True),
                [input_nodes, inner_nodes, messages],
            )
            queue = _build_queue(
                combined,
                base_level,
                self.shape,
                desc("level"),
                desc("index"),
                isnull("suffix"),
            )
            proofs = queue.mapInArrow(
                partial(_propagate_suffixes, fan_out=self.shape.fan_out), queue.schema
            )
        return proofs.select("cargo", "digest", "top", "suffix")


def build_merkle_forest(
    leaves: DataFrame, max_height: int, shape: TreeShape
) -> MerkleForest:
    """Build Merkle trees from leaves with ``tree``, its ``height``, a 0-based ``index``, ``digest`` and ``cargo``."""
    input_nodes = leaves.selectExpr(
        "tree", "0L AS level", "index", "height", "digest", "cargo"
    )
    layers = []
    for base_level in range(0, max(1, max_height), shape.block_levels):
        top_level = base_level + shape.block_levels
        queue = _build_queue(
            input_nodes.where("level < height").drop("cargo"),
            base_level,
            shape,
            col("index"),
        )
        hash_blocks = partial(
            _propagate_digests, fan_out=shape.fan_out, ceiling=top_level
        )
        layers.append(
            _TreeLayer(
                base_level,
                input_nodes,
                materialize(queue.mapInArrow(hash_blocks, _INNER_NODE_SCHEMA)),
            )
        )
        input_nodes = (
            layers[-1]
            .inner.where(f"level = {top_level} AND level < height")
            .drop("run")
        )
    return MerkleForest(tuple(layers), shape)


def _build_queue(
    df: DataFrame, base_level: int, shape: TreeShape, *sort_columns: Column
) -> DataFrame:
    """Build the on-disk part of the queue by partitioning rows by block and sorting them in traversal order."""
    nodes_per_block = lit(
        [shape.fan_out**levels for levels in range(shape.block_levels, -1, -1)]
    )
    block_width = get(nodes_per_block, (col("level") - base_level).cast("int"))
    blocks = df.withColumn("block", call_function("div", col("index"), block_width))
    return blocks.repartition(*_BLOCK_KEYS).sortWithinPartitions(
        *_BLOCK_KEYS, *sort_columns
    )


def _propagate_digests(
    batches: Iterator[pa.RecordBatch], fan_out: int, ceiling: int
) -> Iterator[pa.RecordBatch]:
    for batch, _ in align_batches_to_groups(batches, _BLOCK_KEYS):
        input_nodes = zip(
            *(
                batch[name].to_pylist()
                for name in ("tree", "level", "index", "height", "digest")
            )
        )
        # The messages are already sorted, so the list satisfies the heap invariant without heapify.
        queue = [
            ((tree, level + 1, index // fan_out), index, *rest)
            for tree, level, index, *rest in input_nodes
        ]
        inner_nodes = []
        while queue:
            node_key, _, height, child_digests = heappop(queue)
            while queue and queue[0][0] == node_key:
                child_digests += heappop(queue)[-1]
            digest = sha256(child_digests.encode()).hexdigest()
            inner_nodes.append((*node_key, height, digest, child_digests))
            tree, level, index = node_key
            if level < min(height, ceiling):
                heappush(
                    queue, ((tree, level + 1, index // fan_out), index, height, digest)
                )
        columns = [pa.array(values) for values in zip(*inner_nodes)]
        yield pa.record_batch(
            columns, names=["tree", "level", "index", "height", "digest", "run"]
        )


def _propagate_suffixes(
    batches: Iterator[pa.RecordBatch], fan_out: int
) -> Iterator[pa.RecordBatch]:
    """Yield a layer's input nodes with their proof suffixes. Each block must start with the message to its root."""
    queue: list[tuple[int, int, str, str]] = []
    for batch in batches:
        output_indices = []
        root_digests = []
        suffixes = []
        rows = zip(
            *(
                batch[name].to_pylist()
                for name in ("level", "index", "run", "top", "suffix")
            )
        )
        for row_index, (level, index, child_digests, root_digest, suffix) in enumerate(
            rows
        ):
            if suffix is not None:
                heappush(queue, (-level, -index, root_digest, suffix))
                continue
            *_, root_digest, suffix = heappop(queue)
            if child_digests is None:
                output_indices.append(row_index)
                root_digests.append(root_digest)
                suffixes.append(suffix)
                continue
            for child_index, start in enumerate(
                range(0, len(child_digests), _DIGEST_CHARS), index * fan_out
            ):
                proof_step = (
                    child_digests[:start]
                    + OWN_PLACE
                    + child_digests[start + _DIGEST_CHARS :]
                    + STEP_END
                )
                heappush(
                    queue, (1 - level, -child_index, root_digest, proof_step + suffix)
                )
        if output_indices:
            output = batch.drop_columns(["top", "suffix"]).take(output_indices)
            output = output.append_column("top", pa.array(root_digests)).append_column(
                "suffix", pa.array(suffixes)
            )
            yield output.select(batch.schema.names)

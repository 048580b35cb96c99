"""Learn a per-host tree of path templates from labelled URLs to identify low-quality sections of a site.

Clearly variable segments, such as numbers and ids, are replaced with wildcards up front. The tree is then built one
level at a time. Under each node, segments too rare to represent a site section share one wildcard branch. Each remaining
segment is tested against its siblings and merged into one of three branches: significantly worse, significantly
better, or neither. A node's purity, its fraction of bad URLs, is smoothed towards its parent's, so a template is
rejected only with sufficient evidence.

The tree is stored as a table with one row per segment and is never collected to the driver. URLs are pre-aggregated by
path before any shuffle, so a host can have any number of URLs and sections.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    get,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    try_divide,
    when,
)

from tallygram.operators.joins import fits_broadcast, lookup
from tallygram.operators.ordering import top_k
from tallygram.workspace import MaterializedResult, materialize, materialize_with_stats

_NODE_KEY = ["host", "template"]
_BRANCH_KEY = [*_NODE_KEY, "kind"]
_SEGMENTS_IN_NAME = 4
_COUNT_COLUMNS = ("urls", "labelled", "bad")

# Cap the prior so that a site is never rejected without evidence of its own, however bad the rest of the crawl is.
_MAX_PRIOR = 0.5


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for fitting the template tree.

    Segments with fewer than ``min_support`` URLs become wildcards. ``significance`` is the z-score threshold for
    splitting branches. ``smoothing`` is the weight of the parent's purity, as a pseudo-count of labels. Everything
    beyond ``max_depth`` segments is treated as one final segment with the wildcard ``**``, which bounds the tree depth
    without truncating long paths.
    """

    min_support: int = 5
    significance: float = 2.0
    smoothing: float = 4.0
    max_depth: int = 8

    def __post_init__(self) -> None:
        if self.smoothing <= 0:
            raise ValueError(f"unusable settings: {self}")


@dataclass(frozen=True)
class TemplateTree:
    """A fitted tree: the ``prior`` bad URL rate, per-host rates in ``hosts``, and each node's branches by level."""

    prior: float
    hosts: MaterializedResult
    levels: tuple[MaterializedResult, ...]
    settings: TreeSettings

    def classify(self, urls: DataFrame) -> DataFrame:
        """Add the ``template`` and its ``purity`` to rows with a ``host`` and a ``path``, treating nulls as empty.

        A path with no matching branch falls back to the last node it reached. An unknown host falls back to the prior.
        """
        normalized = urls.select(
            struct("*").alias("row"), *_normalized_url_columns(self.settings)
        )
        paths = lookup(normalized, self.hosts, "host", "left", weight="urls")
        paths = paths.withColumns(
            {"template": lit(""), "purity": coalesce("purity", lit(self.prior))}
        )
        for depth, level in enumerate(self.levels):
            paths = _descend_level(
                paths.select("row", "segments", "purity", *_NODE_KEY),
                level,
                depth,
                self.settings,
            )
        suffix = (
            when(size("segments") > len(self.levels), "/**")
            .when(size("segments") == 0, "/")
            .otherwise("")
        )
        row = (
            col("row")
            .withField("template", concat("template", suffix))
            .withField("purity", col("purity"))
        )
        return paths.select(row.alias("row")).select("row.*")


def fit_template_tree(
    urls: DataFrame, settings: TreeSettings = TreeSettings()
) -> TemplateTree:
    """Fit a tree to rows with ``host``, ``path`` and ``bad``. Rows with a null label still count towards support."""
    grouped = urls.select(*_normalized_url_columns(settings), "bad").groupBy(
        "host", "segments"
    )
    paths = materialize_with_stats(
        grouped.agg(
            count("*").alias("urls"),
            count("bad").alias("labelled"),
            count_if("bad").alias("bad"),
        ),
        labelled="coalesce(sum(labelled), 0)",
        bad="coalesce(sum(bad), 0)",
        depth="coalesce(max(size(segments)), 0)",
    )
    prior = min(
        _MAX_PRIOR,
        paths.totals["bad"] / (paths.totals["labelled"] + settings.smoothing),
    )
    hosts = materialize_with_stats(
        _sum_counts(paths.rows, "host").withColumn(
            "purity", _smoothed_bad_rate(lit(prior), settings)
        )
    )

    roots = hosts.project(
        "host", "purity", "urls AS load", "struct(urls, labelled, bad) AS node"
    )
    frontier = (
        lookup(paths.rows, roots, "host", weight="load")
        .drop("load")
        .withColumn("template", lit(""))
    )
    levels = []
    for depth in range(paths.totals["depth"]):
        frontier = frontier.where(size("segments") > depth)
        levels.append(
            materialize_with_stats(_build_branches(frontier, depth, settings))
        )
        frontier = _descend_level(frontier, levels[-1], depth, settings)
    return TemplateTree(prior, hosts, tuple(levels), settings)


def _normalized_url_columns(settings: TreeSettings) -> list[Column]:
    """Return the ``host`` and path ``segments`` columns, with ids and numbers in the path replaced by wildcards."""
    id_regex = r"(?i)(?<![0-9a-z])([0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,})(?![0-9a-z])"
    masked = regexp_replace(
        regexp_replace(coalesce("path", lit("")), id_regex, "{id}"), "[0-9]+", "{n}"
    )
    normalized = array_join(array_remove(split(masked, "/"), ""), "/")
    segments = array_remove(split(normalized, "/", settings.max_depth + 1), "")
    return [coalesce("host", lit("")).alias("host"), segments.alias("segments")]


def _sum_counts(df: DataFrame, *keys: str | Column) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in _COUNT_COLUMNS)
    )


def _smoothed_bad_rate(parent_purity: Column, settings: TreeSettings) -> Column:
    return (col("bad") + settings.smoothing * parent_purity) / (
        col("labelled") + settings.smoothing
    )


def _build_branches(paths: DataFrame, depth: int, settings: TreeSettings) -> DataFrame:
    """Assign each ``segment`` to a ``branch``, with at most four per node. The wildcard branch has a null segment."""
    children = _sum_counts(
        paths, *_NODE_KEY, "node", "purity", col("segments")[depth].alias("segment")
    )
    is_rare = col("urls") < settings.min_support
    # Two-proportion z-test of a segment against all other URLs under its parent.
    rate = expr("try_divide(node.bad, node.labelled)")
    variance = (
        col("labelled")
        * rate
        * (1 - rate)
        * (1 - expr("try_divide(labelled, node.labelled)"))
    )
    z = try_divide(col("bad") - col("labelled") * rate, sqrt(variance))
    kind = (
        when(is_rare, "rare")
        .when(z >= settings.significance, "worse")
        .when(z <= -settings.significance, "better")
    )
    classified = children.withColumns(
        {"kind": kind.otherwise("alike"), "segment": when(~is_rare, col("segment"))}
    )
    members = materialize(
        _sum_counts(classified, *_BRANCH_KEY, "node", "purity", "segment")
    )

    segment_list = f"array_join(slice(firsts, 1, {_SEGMENTS_IN_NAME}), '|')"
    name = expr(
        "CASE size(firsts) WHEN 0 THEN NULL WHEN 1 THEN replace(firsts[0], '*', '%2A') "
        f"ELSE '(' || {segment_list} || if(size(firsts) > {_SEGMENTS_IN_NAME}, '|...)', ')') END"
    )
    first_segments = top_k(
        members, _BRANCH_KEY, ["segment"], _SEGMENTS_IN_NAME + 1
    ).groupBy(*_BRANCH_KEY)
    first_segments = first_segments.agg(
        sort_array(collect_list("segment")).alias("firsts")
    )
    # Exclude this branch's labels from the parent's purity to avoid counting them again at every level.
    weight = col("node.labelled") + settings.smoothing
    purity = _smoothed_bad_rate(
        (col("purity") * weight - col("bad")) / (weight - col("labelled")), settings
    )
    branch = struct(
        name.alias("name"),
        purity.alias("purity"),
        struct(*_COUNT_COLUMNS).alias("node"),
    )
    branches = _sum_counts(members, *_BRANCH_KEY, "node", "purity").join(
        first_segments, _BRANCH_KEY
    )
    branches = branches.select(
        *_BRANCH_KEY, branch.alias("branch"), col("urls").alias("size")
    )
    joined = lookup(members, branches, _BRANCH_KEY, weight="size")
    return joined.selectExpr(*_NODE_KEY, "segment", "branch")


def _descend_level(
    paths: DataFrame, level: MaterializedResult, depth: int, settings: TreeSettings
) -> DataFrame:
    """Advance each path that has another segment to the matching branch, falling back to the wildcard branch."""
    has_next = size("segments") > depth
    wildcard = lit("**" if depth == settings.max_depth else "*")
    suffix = when(
        has_next, concat(lit("/"), coalesce("branch.name", wildcard))
    ).otherwise("")
    updates = {
        "template": concat("template", suffix),
        "purity": coalesce("branch.purity", "purity"),
        "node": col("branch.node"),
    }
    with_segment = paths.withColumn("segment", get("segments", depth))
    with_branch = lookup(with_segment, level, [*_NODE_KEY, "segment"], "left")
    wildcards = level.where("segment IS NULL").project(*_NODE_KEY, "branch AS wildcard")
    advanced = (
        lookup(with_branch, wildcards, _NODE_KEY, "left")
        .withColumn("branch", when(has_next, coalesce("branch", "wildcard")))
        .withColumns(updates)
        .drop("segment", "branch", "wildcard")
    )
    # A shuffle lookup first samples its input for hot keys. Materialize to avoid recomputing earlier levels' shuffles.
    return advanced if fits_broadcast(level) else materialize(advanced)

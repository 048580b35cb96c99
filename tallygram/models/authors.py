"""Author entity resolution: block, match and cluster names, then disambiguate mentions by co-author.

Names that differ only in case, accents or punctuation share a normalized form. Forms are ranked by how well they
identify a person: first by having a full first name rather than an initial, then by having a suffix such as ``Jr.`` or
``0001``, then by mention count. Each form links to at most one higher-ranked form, its most probable match, and never
to one with a conflicting suffix. This stops ``A. Costa`` from transitively merging Ana and Abel; each of its mentions
is assigned to whichever of them has published with the co-author on that line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    nullif,
    split,
)

from tallygram.functions.edits import edit_join_keys
from tallygram.functions.names import fold_name, name_suffix
from tallygram.models import name_match
from tallygram.operators.blocking import count_names
from tallygram.operators.graphs import to_bidirectional_edges
from tallygram.operators.joins import lookup, pairs_within, estimate_task_count
from tallygram.operators.matching import cluster_names, find_similar_names
from tallygram.operators.ordering import number_rows, top_k
from tallygram.sources.lines import extract_name_lists
from tallygram.workspace import MaterializedResult, materialize, materialize_with_stats

# Maximum boost to the match odds of two forms. The boost grows with the fraction of the lower-ranked form's
# co-authors that the higher-ranked form shares. Using a raw count would link all prolific authors together.
COAUTHOR_ODDS = 20.0

# Approximate number of forms whose edit keys one task sorts. Each form has one edit key per letter.
_FORMS_PER_TASK = 50_000

# SQL expressions for the abbreviated variants of a name's ``words``. Matching ignores word order.
_SURNAME = "slice(words, -1, 1)"
_MIDDLE = "slice(words, 2, greatest(0, size(words) - 2))"
_SHORTENINGS = [
    f"concat(array({first}), {middle}, {_SURNAME})"
    for first in ("words[0]", "left(words[0], 1)")
    for middle in (_MIDDLE, f"transform({_MIDDLE}, word -> left(word, 1))", "array()")
]

# Labeled pairs come from blocks of similar surnames, so pairs with dissimilar surnames are not scored.
_SURNAMES_AGREE = (
    "(array_contains(b.words, element_at(a.words, -1)) OR array_contains(a.words, element_at(b.words, -1))"
    " OR levenshtein(element_at(a.words, -1), element_at(b.words, -1), 2)"
    " BETWEEN 0 AND length(element_at(b.words, -1)) / 2)"
)


def resolve_authors(
    lines: DataFrame, model_path: str, min_probability: float = 0.5
) -> tuple[DataFrame, DataFrame]:
    """Return the ``person_id`` and ``canonical_name`` for each mention in a line table, and for each distinct name.

    Each distinct name maps to its most probable person without line context. Person ids start at 1 and are
    ordered by canonical name, which is the person's most frequent full spelling.
    """
    mentions = _extract_mentions(lines)
    spellings, forms = _build_name_forms(count_names(mentions))
    mention_nodes = materialize(lookup(mentions, spellings, "name", weight="mentions"))
    coauthors = materialize_with_stats(
        mention_nodes.where("coauthor IS NOT NULL")
        .select("node", "coauthor")
        .distinct()
    )

    candidates = _generate_candidate_pairs(forms, coauthors)
    scored_pairs = materialize(
        name_match.score(candidates, model_path).selectExpr(
            *candidates.columns, "probability / greatest(1 - probability, 1e-9) AS odds"
        )
    )
    shared_coauthors = materialize(_common_coauthors(scored_pairs, coauthors))

    def select_best_matches(
        pairs: DataFrame, group_keys: list[str], overlap_expr: str
    ) -> DataFrame:
        matches = pairs.withColumn(
            "odds", expr(f"odds * pow({COAUTHOR_ODDS}D, {overlap_expr})")
        )
        matches = matches.where(f"odds / (1 + odds) >= {min_probability}D")
        return top_k(
            matches, group_keys, [desc("odds"), desc("mentions_b"), "name_b"], 1
        ).select(*group_keys, "node_b")

    overlap = shared_coauthors.groupBy("node_a", "node_b").agg(
        expr("count(1) / max(coauthors_a) AS company")
    )
    pairs_with_overlap = scored_pairs.join(
        overlap, ["node_a", "node_b"], "left"
    ).fillna({"company": 0})
    persons = _assign_person_ids(
        forms.rows, select_best_matches(pairs_with_overlap, ["node_a"], "company")
    )
    coauthor_matches = select_best_matches(
        shared_coauthors.where("is_ambiguous"), ["node_a", "coauthor"], "1"
    )
    resolved = lookup(
        mention_nodes,
        coauthor_matches.toDF("node", "coauthor", "meant"),
        ["node", "coauthor"],
        "left",
    )
    resolved = resolved.selectExpr(
        "line_id", "position", "name", "coalesce(meant, node) AS node"
    )
    person_columns = ["person_id", "canonical_name"]
    return (
        lookup(resolved, persons, "node", weight="uses").select(
            "line_id", "position", "name", *person_columns
        ),
        lookup(spellings.rows, persons, "node").select(
            "name", "mentions", *person_columns
        ),
    )


def _common_coauthors(pairs: DataFrame, coauthors: MaterializedResult) -> DataFrame:
    """Return one row per form pair and shared ``coauthor``, with the first form's co-author count as ``coauthors_a``.

    A common abbreviation has many co-authors and many candidate pairs, so join from the form with fewer co-authors.
    """
    degrees = materialize_with_stats(coauthors.rows.groupBy("node").count())
    counted_pairs = pairs
    for side in "ab":
        side_degrees = degrees.project(
            f"node AS node_{side}", f"count AS coauthors_{side}"
        )
        counted_pairs = lookup(
            counted_pairs, side_degrees, f"node_{side}", weight=f"coauthors_{side}"
        )
    a_has_fewer = "coauthors_a <= coauthors_b"
    node_exprs = (
        f"if({a_has_fewer}, node_a, node_b) AS node",
        f"if({a_has_fewer}, node_b, node_a) AS other",
    )
    counted_pairs = materialize(counted_pairs.selectExpr("*", *node_exprs))
    candidates = lookup(counted_pairs.select("node", "other"), coauthors, "node")
    common = lookup(
        candidates,
        coauthors.project("node AS other", "coauthor"),
        ["other", "coauthor"],
        sparse=True,
    )
    return counted_pairs.join(common, ["node", "other"]).select(
        *pairs.columns, "coauthors_a", "coauthor"
    )


def _extract_mentions(lines: DataFrame) -> DataFrame:
    """Return each ``name`` with its line's ``coauthor``, reduced to initial and surname so spelling variants match."""
    return (
        extract_name_lists(lines)
        .selectExpr("line_id", "names", "posexplode(names) AS (place, name)")
        .where("name <> ''")
        .withColumn("other", fold_name(expr("nullif(get(names, 1 - place), name)")))
        .selectExpr(
            "line_id",
            "place + 1 AS position",
            "name",
            "nullif(left(other, 1) || substring_index(other, ' ', -1), '') AS coauthor",
        )
    )


def _build_name_forms(
    names: DataFrame,
) -> tuple[MaterializedResult, MaterializedResult]:
    """Return names with their form's ``node`` id, and forms with their most frequent ``name`` and ``standing`` sort key."""
    # A name with no letters gets its own form.
    form_keys = {
        "folded": coalesce(nullif(fold_name("name"), lit("")), "name"),
        "suffix": name_suffix("name"),
    }
    normalized = materialize(names.withColumns(form_keys))
    forms = materialize_with_stats(
        normalized.groupBy(*form_keys)
        .agg(
            expr("max(struct(mentions, name)).name AS name"),
            expr("sum(mentions) AS mentions"),
        )
        .withColumns(
            {"node": monotonically_increasing_id(), "words": split("folded", " ")}
        )
        .withColumn("full", expr("size(words) > 1 AND length(words[0]) > 1"))
        .withColumn(
            "standing",
            expr(
                "struct(full, suffix <> '' AS marked, mentions, name, node, words, suffix)"
            ),
        )
    )
    spellings = lookup(normalized, forms.project(*form_keys, "node"), list(form_keys))
    return materialize_with_stats(spellings.select("name", "mentions", "node")), forms


def _generate_candidate_pairs(
    forms: MaterializedResult, coauthors: MaterializedResult
) -> DataFrame:
    """Pair each form ``a`` with higher-ranked forms ``b`` where one is an abbreviation or close spelling of the other.

    Each form generates a few variants, which are equi-joined to the existing forms. This compares an abbreviation
    with every full name in its block without comparing the full names with each other.
    """
    similar_pairs = find_similar_names(
        forms.rows.selectExpr("folded AS name").distinct()
    ).select("name_a", "name_b")
    # A typo in the initial or the start of the surname changes the blocking key, so such pairs need a shared co-author.
    coauthor_forms = lookup(
        coauthors.rows,
        forms.project("node", "folded", "mentions"),
        "node",
        weight="mentions",
    )
    edit_keys = _shared_edit_keys_by_coauthor(
        coauthor_forms.select("coauthor", "folded"), coauthors
    )
    cross_block_pairs = (
        pairs_within(edit_keys, ["coauthor", "key"])
        .where("a < b")
        .select("a.folded", "b.folded")
    )
    misspellings = to_bidirectional_edges(
        similar_pairs.union(cross_block_pairs).distinct()
    ).selectExpr("source AS folded", "split(target, ' ') AS variant")

    abbreviations_expr = f"explode(if(size(words) > 1, array_distinct(array({', '.join(_SHORTENINGS)})), array(words)))"
    variants = (
        forms.rows.selectExpr("standing", "suffix", f"{abbreviations_expr} AS variant")
        .union(
            forms.rows.join(misspellings, "folded").select(
                "standing", "suffix", "variant"
            )
        )
        .selectExpr(
            "standing",
            "sort_array(variant) AS key",
            "explode(array_distinct(array(suffix, ''))) AS suffix",
        )
    )
    return materialize(
        lookup(
            variants,
            forms.project("sort_array(words) AS key", "suffix", "standing AS found"),
            ["key", "suffix"],
        )
        .selectExpr("least(standing, found) AS a", "greatest(standing, found) AS b")
        .where(f"a < b AND a.suffix IN ('', b.suffix) AND {_SURNAMES_AGREE}")
        .selectExpr(
            *(
                f"{side}.{field} AS {field}_{side}"
                for side in "ab"
                for field in ("name", "node", "mentions")
            ),
            "b.full AND (NOT a.full OR a.marked < b.marked) AS is_ambiguous",
        )
        .distinct()
    )


def _shared_edit_keys_by_coauthor(
    forms: DataFrame, coauthors: MaterializedResult
) -> DataFrame:
    """Return each ``coauthor`` and ``folded`` form with every edit ``key`` another form with that co-author may share.

    Most keys are unique to one form. These are dropped before being shuffled, unless the co-author has too many
    forms for a single task.
    """
    hot_keys = materialize_with_stats(
        coauthors.rows.groupBy("coauthor").count().where(f"count > {_FORMS_PER_TASK}")
    )
    regular, skewed = (
        lookup(forms, hot_keys, "coauthor", how, weight="count")
        for how in ("left_anti", "left_semi")
    )
    columns = "coauthor", explode(edit_join_keys("folded", 1)).alias("key"), "folded"
    shared_keys = (
        regular.repartition(
            estimate_task_count(forms.sparkSession, coauthors.count, _FORMS_PER_TASK),
            "coauthor",
        )
        .select(*columns)
        .withColumn("holders", count("*").over(Window.partitionBy("key", "coauthor")))
        .where("holders > 1")
        .drop("holders")
    )
    return shared_keys.union(skewed.select(*columns)) if hot_keys.count else shared_keys


def _assign_person_ids(forms: DataFrame, links: DataFrame) -> MaterializedResult:
    """Cluster linked forms and return each form's ``node``, ``uses``, ``person_id`` and ``canonical_name``."""
    canonical_name_expr = "max(struct(full, mentions, name)).name"
    clustered = cluster_names(
        forms.select("node", "full", "mentions", "name"), links, canonical_name_expr
    )
    canonical = clustered.where("name = canonical_name").select(
        "canonical_name", "cluster_size"
    )
    person_ids = number_rows(canonical, ["canonical_name"]).rows
    persons = lookup(
        clustered.drop("cluster_size"),
        person_ids,
        "canonical_name",
        weight="cluster_size",
    )
    return materialize_with_stats(
        persons.selectExpr(
            "node", "mentions AS uses", "position AS person_id", "canonical_name"
        )
    )


def pairwise_quality(resolved: DataFrame, judgements: DataFrame) -> DataFrame:
    """Return one row with ``pair_precision`` and ``pair_recall`` over the labeled ``pairs`` of resolved names."""
    persons = materialize_with_stats(resolved.select("name", "person_id"))
    labeled = judgements.where("same_person IS NOT NULL")
    for side in "ab":
        labeled = lookup(
            labeled,
            persons.project(f"name AS name_{side}", f"person_id AS {side}"),
            f"name_{side}",
        )
    return labeled.selectExpr(
        "count(1) AS pairs",
        "try_divide(count_if(a = b AND same_person), count_if(a = b)) AS pair_precision",
        "try_divide(count_if(a = b AND same_person), count_if(same_person)) AS pair_recall",
    )

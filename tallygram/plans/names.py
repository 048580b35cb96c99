"""Blocking, matching and co-author graph queries over author names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygram.jobs.reports import PROBE_NAME
from tallygram.operators import blocking, coauthors, matching, meta_blocking
from tallygram.plans import sql
from tallygram.sinks.tables import write_table
from tallygram.sources.lines import extract_name_lists, extract_name_mentions
from tallygram.sources.tables import read_table
from tallygram.workspace import new_folder_path


def _read_name_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "name_lines", spread=True)


def _read_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_name_mentions(_read_name_lines(spark, data_dir))


def name_blocks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the full block table: every name under both blocking rules, with its mention count and block size."""
    blocks = blocking.name_blocks(
        extract_name_mentions(_read_name_lines(spark, data_dir), keep_empty=True)
    )
    return write_table(blocks, output or new_folder_path(spark, "blocks"))


NAME_BLOCKS_SQL = f"""
SELECT block_key, name, count(*) AS mentions, count(*) OVER (PARTITION BY block_key) AS block_size
FROM {sql.blocks(sql.MENTIONS)} GROUP BY block_key, name
"""


def normalized_name_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the blocks after normalizing names to ignore case, digits, hyphens and periods."""
    return blocking.normalized_name_blocks(_read_mentions(spark, data_dir))


NORMALIZED_NAME_BLOCKS_SQL = f"""
WITH normalized AS (
    SELECT trim(regexp_replace(lower(regexp_replace(name, '[0-9]', '', 'g')), '[-. ]+', ' ', 'g'), ' ') AS name
    FROM {sql.NAMES})
SELECT block_key, name, count(*) AS spellings FROM {sql.blocks("normalized")} WHERE name <> '' GROUP BY ALL
"""


def block_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the block size distribution and pairwise comparison counts for each blocking rule."""
    return blocking.block_size_profile(_read_mentions(spark, data_dir))


BLOCK_SIZE_PROFILE_SQL = f"""
SELECT block_key[1:2] AS rule, block_size, count(*) AS blocks,
       count(*) * block_size * (block_size - 1) // 2 AS comparisons, min(block_key) AS first_key
FROM (SELECT block_key, count(*) AS block_size FROM {sql.blocks(sql.NAMES)} GROUP BY block_key)
GROUP BY rule, block_size
"""


def batch_name_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each probe name, return all members of the blocks that contain it."""
    return blocking.probe_blocks(
        _read_mentions(spark, data_dir), read_table(spark, data_dir, "name_probes")
    )


BATCH_NAME_PROBES_SQL = f"""
WITH members AS {sql.blocks(sql.NAMES)}
SELECT probe_id, block_key, other.name
FROM name_probes JOIN members own ON own.name = probe_name JOIN members other USING (block_key)
"""


def candidate_name_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the distinct candidate name pairs. Oversized blocks are skipped and written separately."""
    output = output or new_folder_path(spark, "candidates")
    pairs, oversized_blocks = blocking.candidate_pairs(_read_mentions(spark, data_dir))
    write_table(oversized_blocks, f"{output}/oversized_blocks")
    return write_table(pairs, f"{output}/pairs")


CANDIDATE_NAME_PAIRS_SQL = f"""
WITH members AS (SELECT * FROM {sql.blocks(sql.NAMES)} QUALIFY count(*) OVER (PARTITION BY block_key) <= 100)
SELECT a.name AS name_a, b.name AS name_b, if(count(*) = 2, 'both', min(block_key[1:2])) AS rules
FROM members a JOIN members b USING (block_key) WHERE a.name < b.name GROUP BY a.name, b.name
"""


def sorted_neighbour_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each name with the next three in surname order, so common surnames cannot inflate the comparison count."""
    return blocking.sorted_neighbours(_read_mentions(spark, data_dir))


SORTED_NEIGHBOUR_PAIRS_SQL = f"""
WITH placed AS (SELECT *, row_number() OVER (ORDER BY surname, name) AS place FROM {sql.with_block_keys(sql.NAMES)})
SELECT a.name AS name_a, b.name AS name_b, b.place - a.place AS gap, a.surname = b.surname AS same_surname
FROM placed a JOIN placed b ON b.place BETWEEN a.place + 1 AND a.place + 3
"""


def blocking_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the recall and precision of each blocking rule against the labelled name pairs."""
    return blocking.blocking_recall(read_table(spark, data_dir, "name_judgements"))


BLOCKING_RECALL_SQL = f"""
WITH a AS (SELECT pair_id, {sql.trim_name("name_a")} AS name, same_person FROM name_judgements
), b AS (SELECT pair_id, {sql.trim_name("name_b")} AS name FROM name_judgements
), pairs AS (
    SELECT same_person, a.name <> '' AND a.surname_key = b.surname_key AS s1, a.prefix_key = b.prefix_key AS s2
    FROM {sql.with_block_keys("a")} a JOIN {sql.with_block_keys("b")} b USING (pair_id)
), tallies AS (
    SELECT rule, count(*) FILTER (same_person) AS matches, count(*) FILTER (kept AND same_person) AS matches_kept,
           count(*) FILTER (kept AND NOT same_person) AS non_matches_kept
    FROM (SELECT unnest(['s1', 's2', 'either']) AS rule)
    LEFT JOIN (
        SELECT same_person, unnest(['s1', 's2', 'either']) AS rule, unnest([s1, s2, s1 OR s2]) AS kept FROM pairs)
    USING (rule) GROUP BY rule)
SELECT *, matches_kept / nullif(matches, 0) AS pair_recall,
       matches_kept / nullif(matches_kept + non_matches_kept, 0) AS pair_precision
FROM tallies
"""


def similar_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name pairs that share a block (of any size) and a first initial, with an edit distance of at most two."""
    return matching.find_similar_names(
        blocking.count_names(_read_mentions(spark, data_dir))
    )


SIMILAR_NAME_PAIRS_SQL = f"""
WITH members AS {sql.blocks(sql.NAMES)}, pairs AS (
    SELECT DISTINCT a.name AS name_a, b.name AS name_b FROM members a JOIN members b USING (block_key)
    WHERE a.name < b.name AND a.name[1] = b.name[1])
SELECT * FROM (SELECT *, {sql.edit_distance("name_a", "name_b")} AS distance FROM pairs) WHERE distance <= 2
"""


def name_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster similar names into connected components, using the most frequent spelling as the canonical name."""
    clusters = matching.name_clusters(
        blocking.count_names(_read_mentions(spark, data_dir))
    )
    return write_table(clusters, output or new_folder_path(spark, "name-clusters"))


NAME_CLUSTERS_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([name_a, name_b]) AS near, unnest([name_b, name_a]) AS far FROM ({SIMILAR_NAME_PAIRS_SQL})
), reach(name, member) AS (
    SELECT name, name FROM {sql.NAMES} UNION SELECT name, far FROM reach JOIN links ON near = member)
SELECT reach.name, first(member ORDER BY mentions DESC, member) AS canonical_name, count(*) AS cluster_size
FROM reach JOIN {sql.NAMES} counted ON counted.name = member GROUP BY reach.name
"""


def abbreviated_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each name abbreviated with initials to its most likely full name and count the candidates."""
    return matching.resolve_abbreviations(
        blocking.count_names(_read_mentions(spark, data_dir))
    )


ABBREVIATED_NAME_RESOLUTION_SQL = f"""
WITH shaped AS (
    SELECT *, length(words[1]) = 2 AND words[1][2] = '.' AS short, [word[1] FOR word IN words[2:-2]] AS middle
    FROM (SELECT *, [word FOR word IN string_split(name, ' ') IF word <> ''] AS words FROM {sql.NAMES})
    WHERE len(words) > 1)
SELECT a.name, count(f.name) AS candidates, first(f.name ORDER BY f.mentions DESC, f.name) AS best_name
FROM (SELECT * FROM shaped WHERE short) a LEFT JOIN (SELECT * FROM shaped WHERE NOT short) f
  ON a.name[1] = f.name[1] AND a.words[-1] = f.words[-1] AND (len(a.middle) = 0 OR a.middle = f.middle)
GROUP BY a.name
"""


def shared_coauthor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name pairs that share a block and at least two co-authors, which suggests they refer to the same person."""
    return coauthors.shared_coauthor_pairs(
        extract_name_lists(_read_name_lines(spark, data_dir))
    )


SHARED_COAUTHOR_PAIRS_SQL = f"""
WITH links AS (SELECT *, count(*) OVER (PARTITION BY name) AS degree FROM {sql.with_block_keys(sql.COAUTHORS)})
SELECT a.name AS name_a, b.name AS name_b, count(*) AS shared, count(*) / (a.degree + b.degree - count(*)) AS overlap
FROM links a JOIN links b USING (coauthor)
WHERE a.name < b.name AND (a.surname_key = b.surname_key OR a.prefix_key = b.prefix_key)
GROUP BY a.name, b.name, a.degree, b.degree HAVING count(*) >= 2
"""


def coauthor_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path distance, in hops, from the probe name to each name in the co-author graph."""
    return coauthors.coauthor_distance(
        extract_name_lists(_read_name_lines(spark, data_dir)), PROBE_NAME
    )


COAUTHOR_DISTANCE_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED {sql.COAUTHORS}, reached(name, hops) USING KEY (name) AS (
    SELECT 'Zoéra T. Valdrimek', 0
    UNION ALL
    SELECT DISTINCT coauthor, hops + 1 FROM reached JOIN links USING (name)
    WHERE coauthor NOT IN (SELECT name FROM recurring.reached))
SELECT name, hops FROM {sql.NAMES} LEFT JOIN reached USING (name)
"""


def coauthor_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each name's centrality in the co-author graph using 15 iterations of PageRank."""
    return coauthors.coauthor_rank(
        extract_name_lists(_read_name_lines(spark, data_dir))
    )


COAUTHOR_RANK_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED {sql.COAUTHORS}, total AS (SELECT count(DISTINCT name) AS n FROM links
), ranks(step, name, coauthors, centrality) AS (
    SELECT 0, name, count(*), 1 / (SELECT n FROM total) FROM links GROUP BY name
    UNION ALL
    SELECT step + 1, coauthor, count(*), 0.15 / (SELECT n FROM total) + 0.85 * sum(centrality / coauthors)
    FROM ranks JOIN links USING (name) WHERE step < 15 GROUP BY step, coauthor)
SELECT name, coauthors, centrality FROM ranks WHERE step = 15
"""


def pruned_name_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Prune candidate pairs to the top five per name using meta-blocking, and write them with a recall report."""
    labelled_pairs = read_table(spark, data_dir, "name_judgements")
    output = output or new_folder_path(spark, "pruned-pairs")
    pairs, _ = meta_blocking.publish_pruned_pairs(
        _read_mentions(spark, data_dir), labelled_pairs, output
    )
    return pairs

"""Queries that validate raw input files and load them into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallygram.jobs import ingest
from tallygram.operators import dump_audit
from tallygram.plans import sql
from tallygram.sinks.tables import write_table
from tallygram.sources.tables import read_table
from tallygram.workspace import new_folder_path


def ingest_posts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the post dump into a typed table, quarantining truncated rows and rows with invalid numbers."""
    lines = read_table(spark, data_dir, "post_dump", spread=True)
    return ingest.ingest_dump(lines, output or new_folder_path(spark, "posts"))


INGEST_POSTS_SQL = f"""
SELECT line_id, post_id, owner_user_id, score, view_count, title, body, created_at
FROM {sql.DUMP_POSTS} WHERE NOT bad_id AND NOT bad_content
"""


def ingest_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the user dump, deduplicating to one complete row per user and decoding XML entities in display names."""
    lines = read_table(spark, data_dir, "user_dump", spread=True)
    return ingest.ingest_users(lines, output or new_folder_path(spark, "users"))


INGEST_USERS_SQL = f"""
WITH pieces AS (
    SELECT * EXCLUDE (parts), unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, regexp_extract_all(display_name, '&(lt|gt|amp|quot|apos|#[0-9]+|#x[0-9a-fA-F]+);|(?s:.)') AS parts
          FROM {sql.deduplicate_users(sql.DUMP_USERS)})
), coded AS (
    SELECT *, CASE WHEN piece LIKE '&#%' THEN TRY_CAST('0' || piece[3:-2] AS INTEGER) END AS code FROM pieces)
SELECT user_id, string_agg(CASE
           WHEN code IN (9, 10, 13) OR code BETWEEN 32 AND 55295 OR code BETWEEN 57344 AND 65533
                OR code BETWEEN 65536 AND 1114111 THEN chr(code)
           WHEN piece = '&lt;' THEN '<' WHEN piece = '&gt;' THEN '>' WHEN piece = '&amp;' THEN '&'
           WHEN piece = '&quot;' THEN '"' WHEN piece = '&apos;' THEN '''' ELSE piece END, '' ORDER BY place
       ) AS display_name, up_votes, records
FROM coded GROUP BY user_id, up_votes, records
"""


def ingest_numbered_titles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load ``id:text`` lines and return each with its status: ok, truncated at a second colon, or a quarantine reason."""
    output = output or new_folder_path(spark, "titles")
    loaded = ingest.ingest_numbered_lines(
        read_table(spark, data_dir, "numbered_titles"), output
    )
    quarantined = ingest.read_quarantine(spark, output).selectExpr(
        "line_id", "reason AS status"
    )
    return loaded.unionByName(quarantined, allowMissingColumns=True)


INGEST_NUMBERED_TITLES_SQL = f"""
WITH judged AS (
    SELECT line_id, CASE WHEN NOT contains(line, ':') THEN 'no_colon'
                         WHEN NOT regexp_matches(line, '^-?[0-9]{{1,18}}:') THEN 'bad_id'
                         WHEN regexp_full_match(line, '[^:]*:+') THEN 'no_text'
                         WHEN line LIKE '%:%:%' THEN 'cut' ELSE 'ok' END AS status
    FROM numbered_titles)
SELECT judged.line_id, status, doc_id, text, full_text
FROM judged LEFT JOIN {sql.NUMBERED_TITLES} parsed ON judged.line_id = parsed.line_id AND status IN ('cut', 'ok')
"""


def ingest_name_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the name lists as one row per mention with its blocking keys, quarantining lines with too many fields."""
    lines = read_table(spark, data_dir, "name_lines", spread=True)
    return ingest.ingest_name_lists(lines, output or new_folder_path(spark, "mentions"))


INGEST_NAME_LISTS_SQL = f"SELECT line_id, position, name, surname_key, prefix_key FROM {sql.with_block_keys(sql.MENTIONS)}"


def _read_combined_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    posts, users = (
        read_table(spark, data_dir, table, spread=True).withColumn("dump", lit(table))
        for table in ("post_dump", "user_dump")
    )
    return posts.union(users)


_BOTH_DUMPS = f"""(
    SELECT 'post_dump' AS dump, * FROM {sql.dump_lines("post_dump")}
    UNION ALL SELECT 'user_dump', * FROM {sql.dump_lines("user_dump")})"""


def dump_attribute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the attributes of both dumps, including how often each occurs and how many of its values are integers."""
    return dump_audit.attribute_profile(_read_combined_dumps(spark, data_dir))


DUMP_ATTRIBUTE_PROFILE_SQL = f"""
WITH records AS (
    SELECT dump, attrs, count(*) OVER (PARTITION BY dump) AS total FROM {_BOTH_DUMPS} WHERE opens AND closes)
SELECT dump, attribute, count(*) AS records, total - count(*) AS absent, count(*) FILTER (text = '') AS empty_values,
       count({sql.parse_integer("text")}) AS integer_values, count(DISTINCT text) AS distinct_values,
       max(length(text)) AS max_length
FROM (SELECT dump, total, unnest(map_keys(attrs)) AS attribute, unnest(map_values(attrs)) AS text FROM records)
GROUP BY dump, attribute, total
"""


def dump_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate every line of both dumps and write the line counts per file and validation status."""
    return write_table(
        dump_audit.validate(_read_combined_dumps(spark, data_dir)),
        output or new_folder_path(spark, "validation"),
    )


DUMP_VALIDATION_SQL = f"""
WITH faults AS (
    SELECT dump, file_name, line_id, {sql.number("Id")} AS id,
           CASE WHEN NOT opens THEN 'not_row' WHEN NOT closes THEN 'cut_short'
                WHEN {sql.bad_number("Id", "OwnerUserId", "Score", "ViewCount", "UpVotes")} THEN 'bad_number'
                WHEN coalesce(attrs['Id'], '') = '' THEN 'no_id' END AS fault
    FROM {_BOTH_DUMPS}
), verdicts AS (
    SELECT *, coalesce(fault, if(line_id > min(line_id) OVER (PARTITION BY dump, fault, id), 'repeated_id', 'ok'))
              AS verdict
    FROM faults)
SELECT dump, file_name, verdict, count(*) AS lines, min(line_id) AS first_line_id FROM verdicts GROUP BY ALL
"""

"""Shared DuckDB SQL fragments for the ``*_SQL`` reference queries.

The queries define the expected results and favor simplicity over performance. They avoid the
library's constants so that an incorrect constant surfaces as a result mismatch.
"""

from __future__ import annotations


def tokens(text: str) -> str:
    separators = r"""[ \t\r\n\f"!''?()\-.:;=,\[\]]"""
    return f"list_filter(regexp_split_to_array(lower({text}), '{separators}'), lambda piece: piece <> '')"


def distinct_terms(text: str) -> str:
    return f"list_distinct({tokens(text)})"


def parse_integer(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]{{1,18}}') THEN TRY_CAST({text} AS BIGINT) END"


def timestamp(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_strptime({text}, '%Y-%m-%dT%H:%M:%S.%g') END"


def cleaned(body: str) -> str:
    for literal in ("&lt", "p&gt", "&#xA", "code&gt", "&gt", "&quot", ";", "/"):
        body = f"replace({body}, '{literal}', '')"
    return body


def trim_name(name: str) -> str:
    return rf"regexp_replace({name}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def edit_distance(a: str, b: str) -> str:
    """Return edit distance SQL. Non-ASCII pairs are remapped to single bytes, as ``levenshtein`` counts bytes."""
    alphabet = f"list_sort(list_distinct(string_split({a} || {b}, '')))"
    encoded_a, encoded_b = (
        f"array_to_string([chr(list_position({alphabet}, letter)) FOR letter IN string_split({text}, '')], '')"
        for text in (a, b)
    )
    is_ascii = f"strlen({a} || {b}) = length({a} || {b})"
    return f"CASE WHEN {is_ascii} THEN levenshtein({a}, {b}) ELSE levenshtein({encoded_a}, {encoded_b}) END"


def pearson(x: str, y: str) -> str:
    non_null_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    has_variance = f"count(DISTINCT {x}) {non_null_filter} > 1 AND count(DISTINCT {y}) {non_null_filter} > 1"
    return f"CASE WHEN {has_variance} AND abs(corr({x}, {y})) >= 1e-9 THEN corr({x}, {y}) ELSE 0 END"


def ngrams(table: str, key_cols: str = "line_id") -> str:
    """Return a subquery with one row per n-gram occurrence: the line's ``key_cols``, ``n`` and ``ngram``."""
    return f"""(
    SELECT {key_cols}, n, ngram FROM (
        SELECT {key_cols}, unnest([2, 3, 4]) AS n, unnest([
            item || ' ' || b, item || ' ' || b || ' ' || c, item || ' ' || b || ' ' || c || ' ' || d]) AS ngram
        FROM (
            SELECT *, lead(item, 1) OVER w AS b, lead(item, 2) OVER w AS c, lead(item, 3) OVER w AS d
            FROM (SELECT {key_cols}, unnest(items) AS item, generate_subscripts(items, 1) AS place
                  FROM (SELECT {key_cols}, ['#'] || {tokens("line")} AS items FROM {table}))
            WINDOW w AS (PARTITION BY {key_cols} ORDER BY place)))
    WHERE ngram IS NOT NULL)"""


def dump_lines(table: str) -> str:
    """Return a subquery adding ``opens``, ``closes`` and an ``attrs`` map (last value per key) to each dump line."""
    return f"""(
    WITH pairs AS (
        SELECT line_id, unnest(names) AS name, unnest(texts) AS text, generate_subscripts(names, 1) AS place
        FROM (SELECT line_id, regexp_extract_all(line, '([^ \\t="]+)="([^"]*)"', 1) AS names,
                     regexp_extract_all(line, '([^ \\t="]+)="([^"]*)"', 2) AS texts FROM {table})
    ), maps AS (
        SELECT line_id, map_from_entries(list((name, text))) AS attrs
        FROM (SELECT line_id, name, arg_max(text, place) AS text FROM pairs GROUP BY ALL) GROUP BY line_id)
    SELECT *, starts_with(trim(line, ' ' || chr(9)), '<row ') AS opens,
           ends_with(trim(line, ' ' || chr(9)), '/>') AS closes
    FROM {table} LEFT JOIN maps USING (line_id))"""


def number(attribute: str) -> str:
    return parse_integer(f"attrs['{attribute}']")


def bad_number(*attributes: str) -> str:
    return " OR ".join(
        f"(coalesce(attrs['{name}'], '') <> '' AND {number(name)} IS NULL)"
        for name in attributes
    )


def deduplicate_users(users: str) -> str:
    return f"""(
    SELECT user_id, display_name, up_votes, count(*) OVER (PARTITION BY user_id) AS records
    FROM {users} WHERE user_id IS NOT NULL AND display_name <> '' AND up_votes IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY display_name DESC, up_votes DESC) = 1)"""


def owner_statistics(posts: str) -> str:
    return f"""(
    SELECT user_id, count(*) AS posts, avg(title_len) AS title_mean, median(title_len) AS title_median,
           min(title_len) AS title_min, max(title_len) AS title_max,
           {pearson("score", "body_len")} AS corr_score_body_len
    FROM {features(posts)} WHERE user_id IS NOT NULL GROUP BY user_id)"""


def features(posts: str) -> str:
    return f"""(
    SELECT post_id, owner_user_id AS user_id, {cleaned("body")} AS clean_body,
           coalesce(length(title)::DOUBLE, 0.5) AS title_len, coalesce(score::DOUBLE, 0.5) AS score,
           coalesce(CASE WHEN view_count IS NOT NULL THEN length({cleaned("body")})::DOUBLE END, 0.5) AS body_len
    FROM {posts})"""


def unpivot_metrics(statistics: str) -> str:
    return f"""(
    SELECT user_id,
           unnest(['countPosting', 'average', 'median', 'minimal', 'maximal', 'corScoreViewCount']) AS metric,
           unnest([posts::DOUBLE, title_mean, title_median, title_min, title_max, corr_score_body_len]) AS value
    FROM {statistics})"""


def activity(posts: str, users: str) -> str:
    return f"""(
    SELECT user_id, display_name AS name, posts, total / posts AS avg_score, up_votes,
           'id: ' || user_id || chr(9) || coalesce('Name:' || display_name, '') || ' Posts: ' || posts
           || ' AVGScore:' || if(total < 0, '-', '') || (hundredths // 100) || '.'
           || lpad((hundredths % 100)::VARCHAR, 2, '0') || '  ' || coalesce('UpVotes:' || up_votes, '') AS report_line
    FROM (SELECT owner_user_id AS user_id, count(*) AS posts, sum(score) AS total,
                 (200 * abs(sum(score)) + count(*)) // (2 * count(*)) AS hundredths
          FROM {posts} WHERE owner_user_id IS NOT NULL AND score IS NOT NULL GROUP BY 1)
    LEFT JOIN {deduplicate_users(users)} USING (user_id))"""


def with_block_keys(names: str) -> str:
    return f"""(
    SELECT *, 's1_' || surname AS surname_key,
           CASE WHEN length(surname) >= 3 THEN 's2_' || name[1] || surname[1:3] END AS prefix_key
    FROM (SELECT *, string_split(name, ' ')[-1] AS surname FROM {names}))"""


def blocks(names: str) -> str:
    return f"""(
    SELECT * FROM (SELECT *, unnest([surname_key, prefix_key]) AS block_key FROM {with_block_keys(names)})
    WHERE block_key IS NOT NULL)"""


NUMBERED_TITLES = f"""(
    SELECT line_id, received_at, {parse_integer("split_part(line, ':', 1)")} AS doc_id,
           split_part(line, ':', 2) AS text, line[strpos(line, ':') + 1:] AS full_text
    FROM numbered_titles WHERE contains(line, ':') AND doc_id IS NOT NULL)"""

POSTINGS = (
    f"(SELECT DISTINCT unnest({tokens('text')}) AS term, doc_id FROM {NUMBERED_TITLES})"
)

FULL_TEXT_POSTINGS = f"(SELECT DISTINCT unnest({tokens('full_text')}) AS term, doc_id FROM {NUMBERED_TITLES})"

ABSTRACT_TOKENS = f"""(
    SELECT line_id, unnest(terms) AS term, generate_subscripts(terms, 1) AS place
    FROM (SELECT line_id, {tokens("line")} AS terms FROM abstract_lines))"""

NAME_LISTS = f"""(
    SELECT line_id, received_at, list_transform(fields, lambda field: {trim_name("field")}) AS names
    FROM (SELECT *, CASE WHEN regexp_full_match(line, ',+') THEN []
                         ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields FROM name_lines)
    WHERE len(fields) <= 2)"""

MENTIONS = f"""(
    SELECT line_id, received_at, generate_subscripts(names, 1) AS position, unnest(names) AS name
    FROM {NAME_LISTS})"""

NAMES = f"(SELECT name, count(*) AS mentions FROM {MENTIONS} WHERE name <> '' GROUP BY name)"

COAUTHORS = f"""(
    SELECT DISTINCT a.name, b.name AS coauthor FROM {MENTIONS} a JOIN {MENTIONS} b USING (line_id)
    WHERE a.name <> b.name AND a.name <> '' AND b.name <> '')"""

DUMP_POSTS = f"""(
    SELECT line_id, {number("Id")} AS post_id, {number("OwnerUserId")} AS owner_user_id,
           {number("Score")} AS score, {number("ViewCount")} AS view_count,
           attrs['Title'] AS title, attrs['Body'] AS body,
           {timestamp("attrs['CreationDate']")} AS created_at,
           {timestamp("attrs['LastActivityDate']")} AS active_at,
           {bad_number("Id")} AS bad_id, {bad_number("OwnerUserId", "Score", "ViewCount")} AS bad_content
    FROM {dump_lines("post_dump")} WHERE opens AND closes)"""

DUMP_USERS = f"""(
    SELECT {number("Id")} AS user_id, attrs['DisplayName'] AS display_name, {number("UpVotes")} AS up_votes,
           {bad_number("Id", "UpVotes")} AS bad
    FROM {dump_lines("user_dump")} WHERE opens AND closes)"""

POSTS = "(SELECT DISTINCT *, owner_user_id AS user_id FROM forum_posts)"

SCORED_POSTS = (
    f"(SELECT * FROM {POSTS} WHERE user_id IS NOT NULL AND score IS NOT NULL)"
)

USERS = deduplicate_users("forum_users")

SEARCHES = f"""(
    SELECT query_id, {tokens("query_text")} AS wanted, {tokens("coalesce(exclude_text, '')")} AS unwanted
    FROM search_queries WHERE len({tokens("query_text")}) > 0)"""

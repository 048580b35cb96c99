"""Test data builders and pure-Python reference implementations of the basic text rules."""

from __future__ import annotations

import io
import random
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallygram.operators.graphs import TASK_EDGES_SETTING
from tallygram.operators.joins import BROADCAST_SETTING
from tallygram.sources.tables import LINE_SCHEMA, SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def large_scale_session(spark: SparkSession, partitions: int) -> SparkSession:
    """Return a session that plans small tables like large ones, with no broadcast joins or partition coalescing.

    The session time zone is far from UTC, which must not affect results.
    """
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "-1")
    session.conf.set(TASK_EDGES_SETTING, "4")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", str(partitions))
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_line_rows(
    lines: Iterable[str], first_id: int = 1, received_at: datetime | None = None
) -> list[tuple]:
    """Build rows for a line table. By default, arrival times are scattered across 2025 and not ordered by ID."""
    return [
        (
            line_id,
            f"file{line_id % 3}.txt",
            received_at or utc(2025, 1, 1, 23) + timedelta(line_id * 101 % 365),
            line,
        )
        for line_id, line in enumerate(lines, first_id)
    ]


def make_lines_df(
    spark: SparkSession,
    lines: Iterable[str],
    first_id: int = 1,
    received_at: datetime | None = None,
) -> DataFrame:
    return make_df(spark, make_line_rows(lines, first_id, received_at), LINE_SCHEMA)


def make_post(
    post_id,
    owner,
    score=1,
    views=None,
    title=None,
    body="",
    created=utc(2022, 5, 1),
    active=None,
    loaded=None,
):
    return post_id, owner, score, views, title, body, created, active, loaded or created


def make_posts_df(spark: SparkSession, posts: Iterable[tuple]) -> DataFrame:
    return make_df(spark, posts, SCHEMAS["forum_posts"])


def make_xml_row(**attributes: object) -> str:
    pairs = "".join(
        f'{name}="{value}" ' for name, value in attributes.items() if value is not None
    )
    return f"  <row {pairs}/>"


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every table to `folder` as Parquet and return the path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def write_text_file(path: Path, lines: Iterable[str]) -> str:
    path.write_text("\n".join(lines), encoding="utf-8")
    return str(path)


def read_report_lines(folder: Path | str) -> list[str]:
    """Read the lines of a report's part files in filename order."""
    text = "".join(
        part.read_text(encoding="utf-8") for part in sorted(Path(folder).glob("part-*"))
    )
    return text.split("\n")[:-1]


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def track_shuffle_bytes(spark: SparkSession) -> Callable[[], int]:
    """Return a function that reports the shuffle bytes written by the application since this call."""
    executor_source = (
        spark.sparkContext._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    counter = executor_source.metricRegistry().counter("shuffleBytesWritten")
    baseline = counter.getCount()
    return lambda: counter.getCount() - baseline


def random_lines(n_lines: int, words_per_line: int, vocabulary: int) -> list[str]:
    rng = random.Random(n_lines)
    words = [f"word{i}" for i in range(vocabulary)]
    return [" ".join(rng.choices(words, k=words_per_line)) for _ in range(n_lines)]


def plain_tokens(text: str | None) -> list[str]:
    normalized = "".join(
        " " if char in "\t\r\n\f\"!'?()-.:;=,[]" else char
        for char in (text or "").lower()
    )
    return [token for token in normalized.split(" ") if token]


def reference_ngrams(text: str, n: int) -> list[str]:
    tokens = ["#"] * (n > 1) + plain_tokens(text)
    return [" ".join(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]


def reference_clean_body(body: str) -> str:
    for literal in "&lt p&gt &#xA code&gt &gt &quot ; /".split():
        body = body.replace(literal, "")
    return body


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def misspell(word: str, max_edits: int, rng: random.Random) -> str:
    """Apply up to `max_edits` random insertions, deletions and substitutions to `word`."""
    for _ in range(max_edits):
        pos = rng.randint(0, len(word))
        word = word[:pos] + rng.choice(["", "x", "a"]) + word[pos + rng.randint(0, 1) :]
    return word

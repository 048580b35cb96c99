"""Streaming jobs over incoming forum posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when
from pyspark.sql.streaming import DataStreamWriter

from tallygram.functions.dates import utc_date
from tallygram.functions.numbers import exact_sum, parse_integer
from tallygram.operators.users import ACTIVITY_COLUMNS, activity_from_totals
from tallygram.sinks.deliveries import AppendTable, UpsertTable
from tallygram.sources.dumps import OWNER, POST_ID, SCORE, Attribute, parse_rows
from tallygram.sources.faults import filter_valid_rows
from tallygram.sources.tables import SCHEMAS
from tallygram.streaming.base import (
    StreamJob,
    foreach_batch_writer,
    deduplicate_stream,
    table_stream_writer,
)
from tallygram.streaming.keyed import score_changes
from tallygram.workspace import materialize_with_stats


class UserActivityStream(StreamJob):
    """Maintains each owner's post count and mean score from dump lines, using the latest version of each post.

    Each batch emits a retraction for every superseded version and an addition for every new one, so the
    work per owner is proportional to the number of changes rather than to their total number of posts.
    Versions and totals are held in keyed state, so a batch upserts only the affected owners and reads no table.
    """

    # Read owner and score as strings so that a version with malformed values still supersedes the previous one.
    _SCHEMA = (
        POST_ID.as_required(),
        Attribute(OWNER.name, "owner"),
        Attribute(SCORE.name, "score"),
    )

    def __init__(self, spark: SparkSession, folder: str, users: DataFrame) -> None:
        super().__init__(spark, folder)
        self.users = users
        schema = "user_id BIGINT, posts BIGINT, total_score DECIMAL(38, 0)"
        self.activity = UpsertTable(spark, f"{folder}/activity", schema, ["user_id"])

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        parsed = parse_rows(stream, self._SCHEMA)
        numeric_cols = {
            "user_id": parse_integer(col("owner")),
            "score": parse_integer(col("score")),
        }
        records = (
            filter_valid_rows(parsed)
            .withColumns(numeric_cols)
            .select("post_id", "line_id", "user_id", "score")
        )
        deltas = score_changes(records).selectExpr(
            "user_id", "sign", "sign * score AS score"
        )
        totals = deltas.groupBy("user_id").agg(
            expr("sum(sign) AS posts"), exact_sum("score").alias("total_score")
        )
        return {
            "activity": table_stream_writer(totals, self.activity),
            "quarantine": self._set_aside(parsed),
        }

    def result(self) -> DataFrame:
        """Return activity and user details for owners who currently have a scored post.

        Owners with no scored posts left are excluded, but remain in the table with a count of 0.
        """
        return activity_from_totals(
            self.activity.read().where("posts > 0"), self.users
        ).select(*ACTIVITY_COLUMNS)


class DailyPostStream(StreamJob):
    """Maintains score statistics per UTC creation date and appends late-arriving posts to a separate table.

    Redelivered posts are deduplicated no matter how much later they arrive, so post ids are never evicted from state.
    """

    def __init__(self, spark: SparkSession, folder: str, grace_hours: int = 24) -> None:
        super().__init__(spark, folder)
        self.grace_hours = grace_hours
        schema = (
            "post_day DATE, posts BIGINT, late_posts BIGINT, scored BIGINT, total_score DECIMAL(38, 0),"
            " min_score BIGINT, max_score BIGINT"
        )
        self.days = UpsertTable(spark, f"{folder}/days", schema, ["post_day"])
        self.late_posts = AppendTable(
            spark, f"{folder}/late_posts", SCHEMAS["forum_posts"]
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        is_late = expr(
            f"unix_micros(loaded_at) - unix_micros(created_at) > {self.grace_hours * 3_600_000_000}L"
        )
        day = utc_date("created_at")
        on_time_score = when(~is_late, col("score"))
        posts = stream.select(
            "post_id",
            day.alias("post_day"),
            is_late.alias("late"),
            on_time_score.alias("score"),
        )
        return {
            "days": foreach_batch_writer(deduplicate_stream(posts), self._count),
            "late_posts": table_stream_writer(
                deduplicate_stream(stream.where(is_late), "post_id"), self.late_posts
            ),
        }

    def _count(self, label: str, posts: DataFrame) -> None:
        batch_stats = materialize_with_stats(
            posts.groupBy("post_day").agg(
                expr("count_if(NOT late) AS posts"),
                expr("count_if(late) AS late_posts"),
                expr("count(score) AS scored"),
                exact_sum("score").alias("total_score"),
                expr("min(score) AS min_score"),
                expr("max(score) AS max_score"),
            )
        )
        sum_exprs = (
            F.sum(column).alias(column)
            for column in ("posts", "late_posts", "scored", "total_score")
        )
        min_max_exprs = expr("min(min_score) AS min_score"), expr(
            "max(max_score) AS max_score"
        )
        combined_stats = batch_stats.rows.unionByName(
            self.days.matching(batch_stats, before=label)
        )
        self.days.deliver(
            label, combined_stats.groupBy("post_day").agg(*sum_exprs, *min_max_exprs)
        )

    def result(self) -> DataFrame:
        avg_sql = "try_divide(double(total_score), scored) AS avg_score"
        return self.days.read().selectExpr(
            "post_day", "posts", "late_posts", avg_sql, "min_score", "max_score"
        )

"""A streaming job over line tables of author names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from tallygram.operators.blocking import assign_blocks, block_sizes
from tallygram.sinks.deliveries import AppendTable, UpsertTable
from tallygram.sources.lines import extract_name_mentions
from tallygram.streaming.base import StreamJob, deduplicate_stream, table_stream_writer


class NameBlockStream(StreamJob):
    """Appends each distinct name to its blocks once and maintains each block's mention count and first-seen time.

    No state row holds a block's full member list: one query keeps state per name, and the other keeps two
    aggregates per block.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "block_key STRING, mentions BIGINT, first_seen TIMESTAMP"
        self.tallies = UpsertTable(spark, f"{folder}/tallies", schema, ["block_key"])
        self.members = AppendTable(
            spark, f"{folder}/members", "block_key STRING, name STRING"
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        mentions = extract_name_mentions(stream, keep_empty=True)
        new_members = assign_blocks(deduplicate_stream(mentions.select("name")))
        by_block = assign_blocks(mentions).groupBy("block_key")
        stats = by_block.agg(
            expr("count(1) AS mentions"), expr("min(received_at) AS first_seen")
        )
        return {
            "members": table_stream_writer(new_members, self.members),
            "tallies": table_stream_writer(stats, self.tallies),
        }

    def result(self) -> DataFrame:
        return (
            block_sizes(self.members.read())
            .toDF("block_key", "members")
            .join(self.tallies.read(), "block_key")
        )

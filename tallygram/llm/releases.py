"""Read, write and diff the Merkle manifests of dataset releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

from tallygram import files
from tallygram.llm.manifest import Manifest
from tallygram.operators.joins import lookup
from tallygram.sinks.publish import publishing

ROOT_FILE = "ROOT"


def write_manifest(manifest: Manifest, path: str) -> Manifest:
    """Publish a new directory with the ``sources`` and ``proofs`` tables and a text file holding the Merkle root."""
    spark = manifest.proofs.sparkSession
    with publishing(spark, path) as folder:
        manifest.sources.write.parquet(f"{folder.draft}/sources")
        manifest.proofs.write.parquet(f"{folder.draft}/proofs", compression="zstd")
        files.write_text(
            spark, f"{folder.draft}/{ROOT_FILE}", f"{manifest.root or ''}\n"
        )
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Read a manifest published by ``write_manifest``."""
    root = files.read_text(spark, f"{path}/{ROOT_FILE}").strip()
    return Manifest(
        root or None,
        spark.read.parquet(f"{path}/sources"),
        spark.read.parquet(f"{path}/proofs"),
    )


def find_changed_documents(old: Manifest, new: Manifest) -> DataFrame:
    """Return each ``doc_id`` whose rows differ between two releases, with its ``change`` type. No text is read.

    An id that only gained rows, even duplicates, is ``added``. One that only lost rows is ``removed``, and any other
    is ``changed``. All null ids are treated as a single id, and either release may be empty.

    Sources with the same subroot in both releases are skipped, so only the leaves of changed sources are shuffled.
    """
    leaves = _leaves_of_changed_sources(old, new, -1).union(
        _leaves_of_changed_sources(new, old, 1)
    )
    unmatched = (
        leaves.groupBy("doc_id", "leaf")
        .agg(F.sum("sign").alias("gained"))
        .where("gained <> 0")
    )
    change_type = (
        when(F.min("gained") > 0, "added")
        .when(F.max("gained") < 0, "removed")
        .otherwise("changed")
    )
    return unmatched.groupBy("doc_id").agg(change_type.alias("change"))


def _leaves_of_changed_sources(
    manifest: Manifest, other: Manifest, sign: int
) -> DataFrame:
    changed = manifest.sources.join(other.sources, "subroot", "left_anti")
    leaves = lookup(
        manifest.proofs.select("doc_id", "leaf", "subroot"),
        changed,
        "subroot",
        weight="n_documents",
    )
    return leaves.select("doc_id", "leaf", lit(sign).alias("sign"))

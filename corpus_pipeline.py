"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, and is stored before
the next begins, so a stopped run loses one stage at most. All but the last return
the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorflow.llm import jaccard_join, packing, quality_rules, secret_scan, source_mixing
from factorflow.sources.store import StageStore


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break the base rules or read unlike trusted text."""
    trusted = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1").select("doc_id")
    return quality_rules.kept_documents(docs, quality_rules.cell_ratios(docs, trusted))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id, null ids last.

    Rows are told apart by a key of their own, so that copies under one id, or under none, count as copies.
    """
    store = StageStore.fresh(spark, "one-of-each")
    keyed = store.write("keyed", docs.select(F.monotonically_increasing_id().alias("row_key"), F.struct("*").alias("row")))
    groups = store.write("groups", jaccard_join.near_duplicates(keyed.select("row_key", "row.text"), "row_key"))
    rank = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), F.col("row.doc_id").alias("doc_id"), "row_key")
    linked = groups.where("row_key <> component_id").select("component_id").distinct()
    members = store.write("members", groups.join(linked, "component_id").join(keyed.select("row_key", rank.alias("rank")), "row_key").select("component_id", "rank"))
    kept = members.groupBy("component_id").agg(F.min("rank").alias("first"))
    dropped = members.join(kept, "component_id").where("rank.row_key <> first.row_key").select("rank.row_key")
    return keyed.join(jaccard_join.broadcast_up_to(dropped, jaccard_join.BROADCAST_ROWS), "row_key", "left_anti").select("row.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return secret_scan.redact_secrets(docs, secret_scan.fit(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents so that sources meet their target weights."""
    return source_mixing.mixed_documents(source_mixing.mix_sources(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the mix into sequences of 1024 tokens, with the ids of the tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("quality rules", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("secret scans", hide_secrets),
    ("mixing sources to target weights", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    store = StageStore.fresh(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store.write(name.replace(" ", "-"), stage(spark, docs, sf_dir))
    return docs

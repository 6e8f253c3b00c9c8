"""The operators applied to whole landed tables: one function of (spark, folder) each.

The folder holds documents.parquet and, where a job needs them, labels.parquet and
pages.parquet. Tokenizer files are read from the folder that the environment
variable TOKENIZER_DIR names, on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorflow.llm import (
    collocations,
    jaccard_join,
    language_evidence,
    line_runs,
    packing,
    paragraph_sketch,
    periodic_runs,
    personal_data,
    quality_classifier,
    quality_rules,
    secret_scan,
    source_mixing,
    token_prefixes,
)

TOKEN_LIMIT = 2048
LEAST_QUALITY = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _trusted(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "labels").where("quality = 1").select("doc_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Base measures of every document, its likeness to trusted text and whether to keep it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    ratios = quality_rules.cell_ratios(docs, _trusted(spark, folder))
    return quality_rules.judge(docs, ratios).select("row.doc_id", *quality_rules.VERDICT)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Plain and disguised personal data in every document."""
    return personal_data.find_personal_data(_table(spark, folder, "documents"))


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and its edited text, and how near they and the next document are."""
    return paragraph_sketch.compare_edits(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document."""
    mixed = source_mixing.mix_sources(_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("row.doc_id", F.col("words").alias("size"), "source_size", "target", (F.col("whole") * F.col("words") + F.col("part")).cast("long").alias("taken"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, whether they pass the limit, and how much text fits in it."""
    counted = token_prefixes.count_tokens(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), [TOKEN_LIMIT])
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"), f"chars_within_{TOKEN_LIMIT}")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    docs = _table(spark, folder, "documents")
    return secret_scan.find_secrets(docs, secret_scan.fit(docs))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality of every document; a fifth of them is held out from learning."""
    docs = _table(spark, folder, "documents")
    scored = quality_classifier.score_quality(docs, quality_classifier.fit(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", quality_classifier.held_out("doc_id").alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near duplicates of every document."""
    return jaccard_join.near_duplicates(_table(spark, folder, "documents"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page, learned from the documents' languages."""
    languages, model = language_evidence.learn_languages(_table(spark, folder, "documents"))
    return language_evidence.identify_languages(_table(spark, folder, "pages"), languages, model)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines every document loses to earlier ones, and a digest of what stays."""
    kept = line_runs.drop_seen_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def run_report(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the one that repeats most, and digests of all and of what stays.

    A run repeats length / period times; equal ones are told apart by the smaller start, then the smaller period.
    """
    repeats_more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    most = F.reduce("runs", F.get("runs", 0), lambda best, run: F.when(repeats_more(run, best), run).otherwise(best))
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.array_join(F.transform(listed, lambda r: F.concat(r, F.lit("\n"))), "")
    return periodic_runs.find_runs(docs).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length DIV most.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def collocation_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases that hold together most in each language."""
    return collocations.mine_collocations(_table(spark, folder, "documents"))

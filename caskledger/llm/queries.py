"""The operators applied to whole tables of a folder, with the settings for production."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caskledger.llm import (decontaminate, infilling, lm_scoring, mixing, near_dedup, packing,
                            quality, resampling, token_files, toxicity, url_filter)
from caskledger.llm.storage import read_table, stored
from caskledger.llm.tokens import tokenizer_json
from caskledger.operators.identity import assign_dense_ids
from caskledger.session import scratch_path

#: Rows whose id hashes to 0 of so many folds never lend their label to the toxicity scores.
FOLDS = 5


def in_held_out_fold() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(False))


def benchmark_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return decontaminate.find_contained(
        read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark")).drop("text_hash")


def corpus_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the corpus as token files and list the documents in them."""
    path = scratch_path(spark, f"token-files-{uuid.uuid4().hex}")
    token_files.write_token_files(read_table(spark, base_dir, "documents"), path, tokenizer_json())
    return token_files.with_checksum(token_files.read_token_files(spark, path))


def likeness_to_good_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents scored by how much they read like those labelled as good."""
    good = read_table(spark, base_dir, "labels").where("quality = 1")
    return lm_scoring.score_by_models(read_table(spark, base_dir, "documents"), good)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every document in training sequences."""
    return packing.pack_documents(read_table(spark, base_dir, "documents"), tokenizer_json())


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labels outside the held-out fold."""
    labels = read_table(spark, base_dir, "labels").where(~in_held_out_fold())
    return toxicity.score_toxicity(read_table(spark, base_dir, "documents"), labels).select(
        "doc_id", in_held_out_fold().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which web pages to allow, by their addresses."""
    return url_filter.judge_addresses(read_table(spark, base_dir, "pages"), url_filter.site_rules(spark), url_filter.pattern_rules(spark))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that are nearly the same."""
    return near_dedup.group_near_duplicates(read_table(spark, base_dir, "documents")).drop("text_hash")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality figures and verdicts for all documents."""
    return quality.judge_quality(read_table(spark, base_dir, "documents"))


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much a mix of all sources takes of each document. The sources, in the order of their
    names, weigh 1, 2, 3, 1, 2, 3 and so on."""
    measured = stored(mixing.measure(read_table(spark, base_dir, "documents")).drop("text"), "measured")
    names = assign_dense_ids(measured.select("source").distinct(), [F.col("source").isNull(), "source"], "number")
    plan = mixing.plan_mix(measured, names.select("source", ((F.col("number") - 1) % 3 + 1).alias("weight")))
    return mixing.take_mix(measured, plan).select("doc_id", "size", "source_size", "target", "taken", "copies", "part")


def infilling_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents rearranged for infilling and restored, as digests."""
    digests = infilling.digest_infilling(infilling.assemble(read_table(spark, base_dir, "documents")))
    return digests.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")


def likest_to_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents drawn by their likeness to the benchmark's texts."""
    return resampling.resample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")

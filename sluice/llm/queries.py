"""The package's queries over a folder of tables; each takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import decontamination, exact_dedup, language_id, lm_scoring, mixing, near_dedup, secret_scan, token_alignment, toxicity, warc
from sluice.llm.shared import fold


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays, for every document."""
    groups = exact_dedup.duplicate_groups(_table(spark, tables_dir, "documents"), digest_all=True)
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the plain ones, and all spans."""
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in secret_scan.BASE_KINDS],
        F.sha2(secret_scan.as_text(F.col("base")), 256).alias("base_sha256"),
        secret_scan.as_text(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item they hold."""
    return decontamination.contained_items(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in an order that mixes their sources by the square roots of their sizes."""
    docs = _table(spark, tables_dir, "documents")
    return mixing.interleave(docs, mixing.weights_by_size(docs))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its WARC record tells it, after writing all pages to archives and reading them back."""
    pages = _table(spark, tables_dir, "pages").select(
        F.col("page_id").alias("id"), F.col("url").alias("target_uri"), F.col("html").cast("binary").alias("payload"))
    files = warc.write_archives(warc.with_revisits(pages), warc.archive_folder(spark), "urn:page:")
    number = lambda name: F.expr(f"try_cast(substring({name}, {len('urn:page:') + 1}) AS BIGINT)")
    return warc.read_archives(files, payloads=False).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of similar documents of every document, by pairs of neighbouring words."""
    found = near_dedup.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=2)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of the documents is held out from training."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", fold("doc_id", 4) == 2)
    model = language_id.fit_labelled(docs.where("NOT held_out"))
    return language_id.identify(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document; a fifth of the documents is held out from training."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", fold("doc_id", 5) == 0)
    model = toxicity.fit_labelled(docs.where("NOT held_out"), _table(spark, tables_dir, "labels"))
    return toxicity.score_documents(docs, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likelihood of every document under the spelling model and under word counts; a fifth is held out."""
    docs = _table(spark, tables_dir, "documents").withColumn("fitted", fold("doc_id", 5) != 1)
    return lm_scoring.score_texts(docs, "fitted").select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_agreement(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document, and how usual their links are.

    ``tokenizer_dir`` holds the two vocabularies; without it, the environment variable ``TOKENIZER_DIR`` names it.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align(_table(spark, tables_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise(F.lit(""))
    scored = token_alignment.with_agreement(aligned.withColumn("groups", digest))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))

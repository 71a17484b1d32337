"""A training corpus from raw documents: the stages in order, and a function that runs them.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is written
as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import decontamination, exact_dedup, mixing, near_dedup, toxicity
from sluice.llm.shared import without_rows, written


def _number() -> Column:
    """A document's number in a stage: rows that share an id, or have none, are told apart by their texts."""
    return F.xxhash64("doc_id", "text")


def _numbered(docs: DataFrame) -> DataFrame:
    return docs.select(_number().alias("number"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that a model fitted on ``labels`` does not find toxic."""
    model = toxicity.fit_labelled(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    score = "toxicity"
    while score in map(str.lower, docs.columns):
        score += "_"
    return toxicity.score_documents(docs, model, out=score).where(F.col(score) < 0.5).drop(score)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return exact_dedup.without_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    groups = near_dedup.near_duplicates(_numbered(docs), "number")
    return _without(docs, groups.where("number <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    return _without(docs, decontamination.contained_items(_numbered(docs), spark.read.parquet(f"{tables_dir}/benchmark.parquet"), "number"))


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    return without_rows(docs, {"number": _number()}, written(found.select("number").distinct(), "dropped-documents"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All remaining documents, ordered so that sources follow their target weights throughout."""
    return mixing.interleave(docs, mixing.weights_by_size(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

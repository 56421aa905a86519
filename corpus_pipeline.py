"""Cleaning of a text corpus for language-model training, from raw documents to tokens.

``STAGES`` names the stages in order. Each takes a session, the documents that
the stage before kept, and the data folder, and returns documents of the same
columns; the last one adds their tokens. ``run`` applies all of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import bpe, decontamination, near_duplicates, passages, queries, toxicity
from orderlens.plans.workspace import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the limit; null and empty texts are not toxic."""
    score = toxicity.toxicity(F.col("text"), queries.toxicity_model(spark, sf_dir))["score"]
    return docs.where(score < queries.TOXIC)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal or nearly equal texts."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every long passage that documents share is cut from all but one; ``n_chars`` follows the text."""
    cut = passages.drop_copies(docs)
    return cut.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    return decontamination.drop_leaks(docs, queries.read(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their ``token_ids`` and ``n_tokens``; ``round_trip`` tells whether these decode to the text."""
    definition = bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))
    encoded = bpe.encode_documents(docs, definition)
    return encoded.withColumn("round_trip", F.col("decoded") == F.coalesce("text", F.lit(""))).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``; each stage's result is written to the shared folder and read again."""
    docs = queries.read(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

"""Prepare a training corpus: each stage works on the documents that the one before it kept.

Every stage takes the session, the documents and the folder of the tables, and returns documents;
the last returns their tokens. Stages are written as Parquet in between, so a lost executor never
sets back more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketspark.llm import bpe, decontaminate, line_dedup, ngram_join, quality_model
from marketspark.sources.scratch import Scratch


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on all labelled ones, does not reject."""
    scored = quality_model.score_quality(docs, _table(spark, sf_dir, "labels"))
    return scored.where("predicted = 1").select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document has; `n_chars` follows the text."""
    cleaned = line_dedup.drop_repeated_lines(docs)
    return cleaned.selectExpr(*[f"char_length(text) AS {c}" if c == "n_chars" else f"`{c}`" for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that of the smallest id."""
    return ngram_join.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.remove_contaminated(docs, _table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, and whether decoding them gives its text back."""
    vocabulary = bpe.read_vocabulary(spark, f"file://{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    decoded = bpe.round_trip(docs.select("doc_id", "text"), vocabulary)
    return decoded.selectExpr("doc_id", "token_ids", "decoded = coalesce(text, '') AS exact")


STAGES = [
    ("quality", keep_good),
    ("lines", drop_shared_lines),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    scratch = Scratch(spark, "corpus")
    docs = _table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir), name)
    return docs

"""Corpus jobs over a folder of Parquet tables, one dataset per table.

Each takes the session and the folder, runs with its production settings over whole tables, and
returns its result as a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketspark.llm import (
    bpe,
    decontaminate,
    html_text,
    language_model,
    line_dedup,
    ngram_join,
    quality_model,
    quality_rules,
    source_mix,
    warc,
    word_pieces,
)
from marketspark.session import new_output_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(spark: SparkSession) -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return bpe.read_vocabulary(spark, f"file://{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(_table(spark, folder, "pages").select("page_id", "html")).select("page_id", "text")


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that documents lose because an earlier document has them."""
    return line_dedup.line_dedup_digests(_table(spark, folder, "documents"))


def word_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and word pieces of every document, to plan batches without encoding the corpus."""
    pieces = word_pieces.vocabulary_pieces(_vocabulary(spark))
    counted = word_pieces.count_pieces(_table(spark, folder, "documents").select("doc_id", "text"), pieces)
    return counted.select("doc_id", "n_words", "n_pieces")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return ngram_join.near_copies(_table(spark, folder, "documents"))


def archived_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to an archive and read back, equal payloads stored once."""
    return warc.archive_pages(_table(spark, folder, "pages"), new_output_dir(spark, "archives"))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each text is to a model of the others; a tenth of them is held out."""
    held_out = "crc32(cast(cast(doc_id AS string) AS binary)) % 10 = 0"
    return language_model.score_texts(_table(spark, folder, "documents"), held_out)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind them."""
    return quality_rules.judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from labelled ones."""
    return quality_model.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with where they stand and how similar they are."""
    return decontaminate.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to tokens and decoded again, as counts and digests."""
    return bpe.token_digests(_table(spark, folder, "documents"), _vocabulary(spark))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of all sources by weight takes of each document."""
    return source_mix.mix_sources(_table(spark, folder, "documents")).taken()

"""Every corpus job on empty tables, clashing column names, repeated rows and very long texts."""

import os

import pytest

import corpus_pipeline
from marketspark.llm import (
    decontaminate,
    html_text,
    language_model,
    line_dedup,
    ngram_join,
    quality_model,
    quality_rules,
    warc,
    word_pieces,
)
from marketspark.session import new_output_dir

CLASHES = ["stats", "score", "shard", "levels", "keys", "n_lines", "n_words", "stratum", "language", "item_id", "component_id"]
SCHEMA = ", ".join(["doc_id long, text string, lang string", *(f"{name} string" for name in CLASHES)])


def jobs(spark, labels, benchmark):
    return {
        "html": lambda d: html_text.extract_text(d.withColumnRenamed("text", "html")),
        "lines": line_dedup.drop_repeated_lines,
        "pieces": lambda d: word_pieces.count_pieces(d, [b"a", b"##b"]),
        "near": ngram_join.near_copies,
        "archive": lambda d: warc.archive_pages(
            d.selectExpr("doc_id AS page_id", "lang AS url", "text AS html", "stats"), new_output_dir(spark, "archives")
        ),
        "likelihood": lambda d: language_model.score_texts(d, "doc_id % 10 = 0"),
        "rules": lambda d: quality_rules.judge_quality(d, labels),
        "quality": lambda d: quality_model.score_quality(d, labels),
        "benchmark": lambda d: decontaminate.remove_contaminated(d, benchmark),
    }


@pytest.fixture(scope="module")
def odd(spark):
    extra = ["x"] * len(CLASHES)
    long = " ".join(f"w{i % 9973}" for i in range(150_000)) + "\n" + "z" * 300_000
    rows = [(1, long, "en"), (2, None, None), (3, "", "en"), (4, "same words in a row here", "en"), (4, "same words in a row here", "en"),
            (None, "no id for this text at all", "de")]
    return spark.createDataFrame([(*row, *extra) for row in rows], SCHEMA)


@pytest.mark.parametrize(
    "name", ["html", "lines", "pieces", "near", "archive", "likelihood", "rules", "quality", "benchmark"]
)
def test_odd_and_empty_tables(spark, odd, name):
    labels = spark.createDataFrame([(3, 0), (4, 1), (None, 1)], "doc_id long, quality int")
    benchmark = spark.createDataFrame([(7, "nothing like this stands in any text")], "item_id long, text string")
    job = jobs(spark, labels, benchmark)[name]
    found = job(odd)
    assert found.count() == odd.count()
    if name in ("quality", "lines", "benchmark"):
        assert set(odd.columns) <= set(found.columns)
        assert {r.stats for r in found.select("stats").collect()} == {"x"}
    assert job(odd.limit(0)).count() == 0


def test_pipeline_keeps_clean_documents(spark, data_dir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    folder = new_output_dir(spark, "tables")
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{data_dir}/sf0.01/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    item = spark.read.parquet(f"{folder}/benchmark.parquet").where("length(text) > 100").first().text
    good = docs.join(spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1 AND toxic = 0"), "doc_id")
    clean = good.where("n_chars > 2000").orderBy("doc_id").select(docs.columns).first()
    # Made up for the test: a good text again, and the same text around a passage of the benchmark.
    words = clean.text.split(" ")
    turned = " ".join(words[len(words) // 2 :] + [item] + words[: len(words) // 2])
    rows = [clean, clean.__class__(*(10**9 if c == "doc_id" else v for c, v in zip(docs.columns, clean)))]
    rows.append(tuple(10**9 + 1 if c == "doc_id" else turned if c == "text" else v for c, v in zip(docs.columns, clean)))
    spark.createDataFrame(rows, docs.schema).write.parquet(f"{folder}/small/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    small = spark.read.parquet(f"{folder}/small/documents.parquet")
    assert {r.doc_id for r in stages["near_copies"](spark, small, folder).collect()} >= {clean.doc_id}
    assert {r.doc_id for r in stages["benchmark"](spark, small, folder).collect()} == {clean.doc_id, 10**9}
    kept = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()}
    n_good = good.count()
    assert kept <= {r.doc_id for r in docs.select("doc_id").collect()}
    assert good.where(good.doc_id.isin(*kept)).count() > 0.5 * n_good

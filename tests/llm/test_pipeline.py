"""Tests that each pipeline stage filters or redacts its targets and preserves clean documents."""

import hashlib

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    make_documents,
    replace_words,
    sorted_rows,
    random_text,
    stated,
)
from tests.support import data_folder as sample_folder
from touchline.llm import statements
from touchline.runtime import materialize

ITEM = random_text("item", 20)
CLEAN = [(doc_id, random_text(doc_id, 150)) for doc_id in range(40)]
CLEAN += [(None, random_text("nameless", 150)), (40, random_text("long", 50_000))]
LOW_QUALITY = [(50, None), (51, ""), (52, random_text(52, 150).replace(" ", "$$$ "))]
DUPLICATES = [CLEAN[0], (60, CLEAN[1][1]), (61, replace_words(CLEAN[2][1], 0, 1))]
CONTAMINATED = [(70, f"{random_text(70, 150)} {ITEM}")]
# This password is synthetic test data.
SECRET = [(80, f"{random_text(80, 150)} password=hunter2hunter2")]
REDACTED = [(80, f"{random_text(80, 150)} password=[SECRET]")]


def write_input_tables(spark, folder, rows, labels, benchmark_items):
    tables = {
        "documents": make_documents(spark, rows).withColumn(
            "n_chars", F.length("text").cast("long")
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            benchmark_items, "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_stage_produces_expected_rows(spark, tmp_path):
    labels = [*((doc_id, 1) for doc_id in range(30)), (52, 0)]
    rows = CLEAN + LOW_QUALITY + DUPLICATES + CONTAMINATED + SECRET
    folder = write_input_tables(spark, tmp_path, rows, labels, [(1, ITEM)])
    docs_df = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    remaining_by_stage = [
        DUPLICATES + CONTAMINATED + SECRET,
        CONTAMINATED + SECRET,
        SECRET,
        REDACTED,
    ]
    for (name, stage), remaining_rows in zip(
        corpus_pipeline.STAGES, remaining_by_stage
    ):
        docs_df = materialize(stage(spark, docs_df, folder))
        expected = [
            (doc_id, text, len(text)) for doc_id, text in CLEAN + remaining_rows
        ]
        assert docs_df.dtypes == input_df.dtypes, name
        assert sorted_rows(
            docs_df.select("doc_id", "text", "n_chars").collect()
        ) == sorted_rows(expected)
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder).select(
        "doc_id", "decoded_sha256"
    )
    digests = [
        (n, hashlib.sha256(text.encode()).hexdigest()) for n, text in CLEAN + REDACTED
    ]
    assert sorted_rows(encoded_df.collect()) == sorted_rows(digests)


def test_handles_empty_input_tables(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, [], [], [])
    )
    assert result_df.collect() == [] and "token_ids" in result_df.columns


def test_redact_preserves_schema(spark):
    docs_df = make_documents(spark, SECRET)
    assert corpus_pipeline.redact(spark, docs_df, "").dtypes == docs_df.dtypes


def test_pipeline_retains_most_documents_and_drops_duplicates_and_benchmark_leaks(
    spark,
):
    folder = sample_folder("sf0.001")
    output_digests = dict(
        corpus_pipeline.run(spark, folder).select("doc_id", "decoded_sha256").collect()
    )
    input_digests = (
        stated(folder, "SELECT doc_id, sha256(text) FROM documents")
        .to_pydict()
        .values()
    )
    input_digests = dict(zip(*input_digests))
    assert (
        len(input_digests) / 2
        < len(output_digests)
        == len({input_digests[doc_id] for doc_id in output_digests})
    )
    assert sum(
        digest == input_digests[doc_id] for doc_id, digest in output_digests.items()
    ) > 0.9 * len(output_digests)
    assert output_digests.keys().isdisjoint(
        stated(folder, statements.BENCHMARK_LEAKS_SQL)["doc_id"].to_pylist()
    )

"""Predefined corpus jobs. Each applies one operator to full tables in a data directory."""

import hashlib
import logging
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import (
    bpe,
    extraction,
    fill_in_middle,
    merge_rounds,
    pii,
    secret_scan,
    warc,
)
from touchline.llm.decontamination import find_contained_items
from touchline.llm.near_dedup import near_duplicate_classes
from touchline.llm.paragraph_dedup import remove_repeated_paragraphs
from touchline.llm.quality import assess_quality
from touchline.llm.suffix_dedup import remove_repeated_strings
from touchline.runtime import new_folder

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.touchline.pseudonym.secret"
DEMO_KEY = "public key for trial runs"

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document has at least 80% of the item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contained_items(docs, benchmark)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC to the shared directory, then read back and summarize each record."""
    archive_dir = new_folder(spark, "archives")
    warc.write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    headers = F.col("headers")
    is_revisit = F.col("record_type") == "revisit"
    content_length = F.col("http_headers")["content-length"].cast("long")
    records = warc.read_warc(spark, archive_dir).filter(
        F.col("record_type") != "metadata"
    )
    return records.select(
        warc.page_id_in(headers["warc-record-id"]).alias("page_id"),
        F.when(is_revisit, content_length)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        "record_type",
        warc.page_id_in(headers["warc-refers-to"]).alias("refers_to"),
    )


def _tokenizer_path(filename: str, directory: str | None) -> str:
    return f"{directory or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{filename}"


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's ``token_ids``, with digests of the ids and the decoded bytes.

    The vocabulary is read from ``tokenizer_dir``, which defaults to the local directory in the
    ``TOKENIZER_DIR`` environment variable.
    """
    path = _tokenizer_path(VOCABULARY_FILE, tokenizer_dir)
    vocabulary = bpe.read_vocabulary(docs.sparkSession, path)
    token_count = F.size("token_ids").cast("long").alias("n_tokens")
    digest_cols = ["ids_sha256", "decoded_sha256"]
    return bpe.round_trip(docs, vocabulary).select(
        "doc_id", token_count, *digest_cols, "token_ids"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and both digests."""
    return tokenize(read_table(spark, data_dir, "documents")).drop("token_ids")


def quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and isolation forest."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    result_cols = ["base_failed", "kept", "anomaly_score"]
    return assess_quality(docs, labels).select("doc_id", *count_cols, *result_cols)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for secrets, treating each document as a repository and its source as the owner.

    Spans for base patterns cover the full match, so an assignment's span includes the name.
    """
    kinds = F.lit([kind.name for kind in secret_scan.SECRET_PATTERNS])
    base_kinds = [kind.name for kind in secret_scan.BASE_PATTERNS]

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def count_secrets(field: str, value: str) -> Column:
        return F.size(filter_secrets(field, value)).cast("long").alias(f"n_{value}")

    def to_span(secret: Column) -> Column:
        kind = secret["kind"]
        start = F.when(kind.isin(base_kinds), secret["match_start"]).otherwise(
            secret["start"]
        )
        rank = F.array_position(kinds, kind).alias("rank")
        return F.struct(
            start.alias("start"), rank, kind.alias("kind"), secret["end"].alias("end")
        )

    def format_spans(secrets: Column | str) -> Column:
        spans = F.sort_array(F.transform(secrets, to_span))
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return secret_scan.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_secrets("kind", kind) for kind in base_kinds),
        F.sha2(format_spans(filter_secrets("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans("secrets").alias("spans"),
        count_secrets("verdict", "live"),
        count_secrets("verdict", "example"),
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by 50-byte substrings of earlier documents."""
    deduplicated = remove_repeated_strings(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on synthetic layouts of the corpus."""
    pages = read_table(spark, data_dir, "pages")
    model = extraction.fit_content_model(extraction.synthesize_labelled_pages(pages))
    extracted = extraction.extract_main_text(pages, model)
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate paragraphs and long passages, keeping the first occurrence."""
    return remove_repeated_paragraphs(read_table(spark, data_dir, "documents"))


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document using the key from the session config."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    rows = pii.pseudonymize(
        read_table(spark, data_dir, "documents"), (key or DEMO_KEY).encode()
    )
    return rows.withColumn("n_replaced", F.size("spans").cast("long"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def tokenizer_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with a merge list, returning digests of the ids and text.

    Token ids are hashed as little-endian unsigned 32-bit integers, the format used for training.
    """

    @F.arrow_udf("string")
    def hash_token_ids(token_ids: pa.Array) -> pa.Array:
        packed = (np.asarray(ids.values, "<u4") for ids in token_ids)
        return pa.array(
            [hashlib.sha256(ids).hexdigest() for ids in packed], pa.string()
        )

    tokenizer = merge_rounds.read_tokenizer(
        spark, _tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    )
    encoded = merge_rounds.encode(
        read_table(spark, data_dir, "documents"), tokenizer, decoded=True
    )
    return encoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        hash_token_ids("token_ids").alias("ids_sha256"),
        "decoded_sha256",
    )


def fill_in_middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each document's FIM example, returning digests of the output and the restored text."""
    examples = fill_in_middle.transform(read_table(spark, data_dir, "documents"))
    restored = fill_in_middle.restore_text(F.col("output"), F.col("form"))
    return examples.select(
        *("doc_id", "n", "form", "prefix_chars", "middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )

"""Test BPE encoding against tiktoken, and the encode/decode round trip."""

import hashlib
import os
import random
import struct

import pyarrow as pa
import pytest
import regex
import tiktoken

from tests.llm.corpus import make_documents, sorted_rows, random_text, stated
from tests.support import data_folder
from touchline.llm import bpe, jobs


@pytest.fixture(scope="module")
def vocabulary(spark):
    return bpe.read_vocabulary(
        spark, f"{os.environ['TOKENIZER_DIR']}/{jobs.VOCABULARY_FILE}"
    )


def tiktoken_encoder(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    options = {
        "pat_str": vocabulary.pattern,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


def test_edge_case_rows_round_trip(spark, vocabulary):
    rows = [
        (1, None),
        (2, ""),
        (None, "It's <|endoftext|>"),
        (3, "twice"),
        (3, "twice"),
    ]
    rows += [
        (4, "a" * 5001),
        (5, random_text(5, 50_000)),
        (6, "日本語 🙂\0\x1c\x85\xa0  \r\n\n x "),
    ]
    encoded = bpe.encode(make_documents(spark, rows), vocabulary)
    actual = encoded.select(
        "*", bpe.decode_token_ids("token_ids", vocabulary).cast("string")
    ).collect()
    encode = tiktoken_encoder(vocabulary)
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, encode(text or ""), text or "") for doc_id, text in rows
    )


def test_random_text_encoding_matches_tiktoken(vocabulary):
    rng = random.Random(0)
    alphabet = [
        *map(chr, range(0x800)),
        *map(chr, range(0x2000, 0x2070)),
        *" \n's" * 200,
    ]
    text = "".join(rng.choices(alphabet, k=30_000))
    pieces = pa.array(regex.findall(vocabulary.pattern, text))
    assert bpe.Encoder(vocabulary).encode(
        pieces
    ).flatten().to_pylist() == tiktoken_encoder(vocabulary)(text)


@pytest.mark.parametrize("seed", range(5))
def test_rank_ties_and_unreachable_tokens_match_tiktoken(seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(300)]
    merged_tokens = dict.fromkeys(
        word[: rng.randint(2, 6)].encode() for word in words[:40] if word[1:]
    )
    vocabulary = bpe.Vocabulary(
        (*(bytes([byte]) for byte in range(256)), *merged_tokens)
    )
    actual = bpe.Encoder(vocabulary).encode(pa.array(words)).to_pylist()
    assert actual == [*map(tiktoken_encoder(vocabulary), words)]


def test_handles_null_and_empty_input(spark, vocabulary):
    ids_df = spark.createDataFrame([(None,), ([],)], "ids array<int>").coalesce(1)
    assert [
        data
        for (data,) in ids_df.select(bpe.decode_token_ids("ids", vocabulary)).collect()
    ] == [None, b""]
    empty_digest = hashlib.sha256().hexdigest()
    assert jobs.tokenize(make_documents(spark, [(1, None)])).collect() == [
        (1, 0, empty_digest, empty_digest, [])
    ]
    assert jobs.tokenize(make_documents(spark, [])).collect() == []


def test_job_hashes_token_ids_and_decoded_text(spark, vocabulary):
    data_dir = data_folder("sf0.01")
    encode = tiktoken_encoder(vocabulary)
    expected = []
    for row in stated(data_dir, "SELECT doc_id, text FROM documents").to_pylist():
        ids = encode(row["text"])
        payloads = [struct.pack(f"<{len(ids)}I", *ids), row["text"].encode()]
        digests = [hashlib.sha256(data).hexdigest() for data in payloads]
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted_rows(jobs.bpe_round_trip(spark, data_dir).collect()) == sorted_rows(
        expected
    )

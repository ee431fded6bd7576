"""Test merge-round BPE encoding and decoding against the Hugging Face tokenizers library."""

import hashlib
import os
import random
import struct
from itertools import product

import pyarrow as pa
import pytest
import tokenizers

from tests.llm.corpus import make_documents, sorted_rows, random_text, stated
from tests.support import data_folder
from touchline.llm import jobs, merge_rounds

TOKENIZER_PATH = f"{os.environ['TOKENIZER_DIR']}/{jobs.TOKENIZER_FILE}"
REFERENCE_TOKENIZER = tokenizers.Tokenizer.from_file(TOKENIZER_PATH)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return merge_rounds.read_tokenizer(spark, TOKENIZER_PATH)


def ids_of(text, reference=REFERENCE_TOKENIZER):
    return reference.encode(text or "", add_special_tokens=False).ids


def test_edge_case_rows_round_trip(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (None, "It's  <|endoftext|><|endoftext|>'s <|endof"),
        (3, "twice"),
    ]
    rows += [(3, "twice"), (4, "a" * 5001), (5, random_text(5, 50_000)), (7, "=" * 333)]
    rows += [
        (6, "日本語 🙂\0\x1c\x85\xa0  \r\n\n x "),
        (8, random_text(8, 4000).replace(" ", "")),
    ]
    encoded = merge_rounds.encode(make_documents(spark, rows), tokenizer, decoded=True)
    assert sorted_rows(encoded.collect()) == sorted_rows(
        (doc_id, ids_of(text), text or "") for doc_id, text in rows
    )
    decoded = merge_rounds.decode(
        merge_rounds.encode(make_documents(spark, rows), tokenizer), tokenizer
    )
    assert sorted_rows(decoded.collect()) == sorted_rows(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_unicode_pre_tokenization_matches_reference(tokenizer):
    characters = [
        chr(codepoint)
        for codepoint in range(0x40000)
        if not 0xD800 <= codepoint < 0xE000
    ]
    for text in ("".join(characters), "'s".join(characters[::7])):
        expected = [
            text[start:end]
            for _, (start, end) in REFERENCE_TOKENIZER.pre_tokenizer.pre_tokenize_str(
                text
            )
        ]
        assert tokenizer.split(text) == expected


def test_batched_texts_are_encoded_independently(tokenizer):
    parts = ["'", "s", "l", "re", "7", "!", " ", "\n", "\u2003", "é", "<|endoftext|>"]
    texts = [
        "".join(combo) for size in range(5) for combo in product(parts, repeat=size)
    ]
    texts += ["<|endof", "text|>", "'", "ll", "'l"]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [*map(ids_of, texts)]


def test_added_tokens_use_leftmost_longest_match():
    vocabulary = {
        token: token_id for token_id, token in enumerate(merge_rounds.CHAR_TO_BYTE)
    }
    custom_tokenizer = merge_rounds.Tokenizer(
        vocabulary, [], {"é b": 300, "é b's": 301, "s c": 302}
    )
    assert custom_tokenizer.split("x  é b's c é bs c") == [
        "x",
        "  ",
        "é b's",
        " c",
        " ",
        "é b",
        "s c",
    ]


def test_random_text_encoding_matches_reference(tokenizer):
    rng = random.Random(0)
    alphabet = [*map(chr, range(0x900)), *" \n'stell" * 200, *["<|endoftext|>"] * 9]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 200))) for _ in range(300)]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [*map(ids_of, texts)]


@pytest.mark.parametrize("seed", range(8))
def test_shuffled_merges_match_reference(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    for _ in range(25):
        merges.append(
            tuple(rng.choices([token for token in tokens if len(token) < 4], k=2))
        )
        tokens.append("".join(merges[-1]))
    rng.shuffle(merges)
    unique_tokens = dict.fromkeys([*merge_rounds.CHAR_TO_BYTE, *tokens])
    vocabulary = {token: token_id for token_id, token in enumerate(unique_tokens)}
    reference = tokenizers.Tokenizer(tokenizers.models.BPE(vocabulary, merges))
    words = ["".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(300)]
    actual = merge_rounds.Tokenizer(vocabulary, merges).encode(pa.array(words))
    assert actual.to_pylist() == [ids_of(word, reference) for word in words]


def test_decoding_arbitrary_ids_matches_reference(spark, tokenizer):
    rng = random.Random(1)
    id_lists = [
        rng.choices([*range(400), 50256, 99_999], k=size) for size in range(300)
    ]
    rows = [*enumerate(id_lists), (300, None), (301, [None, -1, 0])]
    encoded = spark.createDataFrame(rows, "doc_id long, token_ids array<long>")
    expected = [
        REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False) for ids in id_lists
    ] + [None, "!"]
    assert sorted(merge_rounds.decode(encoded, tokenizer).collect()) == [
        *enumerate(expected)
    ]


def test_special_tokens_can_be_encoded_as_plain_text(spark):
    reference = tokenizers.Tokenizer.from_file(TOKENIZER_PATH)
    text = "a <|endoftext|> b"
    reference.encode_special_tokens = True
    plain_tokenizer = merge_rounds.read_tokenizer(
        spark, TOKENIZER_PATH, special_tokens=False
    )
    assert plain_tokenizer.encode(pa.array([text])).to_pylist() == [
        ids_of(text, reference)
    ]


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="normalizer.*end_of_word_suffix"):
        merge_rounds.read_tokenizer(
            spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
        )


def test_handles_empty_input_and_null_text(spark, tokenizer):
    assert merge_rounds.encode(make_documents(spark, []), tokenizer).collect() == []
    encoded_null = merge_rounds.encode(
        make_documents(spark, [(1, None)]), tokenizer, decoded=True
    )
    assert encoded_null.collect() == [(1, [], "")]


def test_job_hashes_token_ids_and_decoded_text(spark):
    data_dir, expected = data_folder("sf0.01"), []
    for row in stated(data_dir, "SELECT doc_id, text FROM documents").to_pylist():
        ids = ids_of(row["text"])
        text = REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False)
        payloads = [struct.pack(f"<{len(ids)}I", *ids), text.encode()]
        digests = [hashlib.sha256(data).hexdigest() for data in payloads]
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted_rows(
        jobs.tokenizer_round_trip(spark, data_dir).collect()
    ) == sorted_rows(expected)

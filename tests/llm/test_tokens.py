"""Test token counting, encoding and decoding against the tokenizers library."""

import hashlib
import json
import random
import struct
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mapslice.llm import bpe, queries
from mapslice.llm.token_counts import TokenCounter, count_tokens
from mapslice.llm.vocabulary import Vocabulary, tokenizer_path
from mapslice.runtime import literal_table
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_own_columns_kept,
    edge_case_rows,
    documents,
    with_clashing_columns,
)

TOKENIZER_FILES = (queries.COUNTING_TOKENIZER, queries.ENCODING_TOKENIZER)
FRAGMENTS = [
    "a",
    "e",
    "th",
    "The",
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    " ",
    "é",
    "1",
    "!",
    ".",
    "Σ",
    "<|endoftext|>",
]


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def kernels(name: str) -> tuple[TokenCounter, bpe.Encoder, bpe.Decoder]:
    vocabulary = Vocabulary.load(tokenizer_path(name))
    return TokenCounter(vocabulary), bpe.Encoder(vocabulary), bpe.Decoder(vocabulary)


def expected_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def expected_text(name: str, ids: list[int]) -> str:
    return library(name).decode(ids, skip_special_tokens=False)


def assert_kernels_agree(name: str, texts: list[str]) -> None:
    counter, encoder, decoder = kernels(name)
    expected = [expected_ids(name, text) for text in texts]
    column = pa.array(["skipped", *texts], pa.string())[1:]
    ids = encoder.encode(column)
    assert ids.to_pylist() == expected
    assert counter.count(column).to_pylist() == list(map(len, expected))
    assert decoder.decode(ids).to_pylist() == [
        expected_text(name, row) for row in expected
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_arbitrary_text(name, texts):
    assert_kernels_agree(name, texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_long_words_and_repeated_characters(name):
    letters = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=20_000))
    assert_kernels_agree(
        name,
        [
            letters,
            "a" * 50_001,
            "=" * 10_000,
            " " * 10_000 + "x",
            *filter(None, EDGE_CASE_TEXTS),
        ],
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_randomly_concatenated_tokens(name):
    rng = random.Random(1)
    tokens = [
        token.strip("Ġ").removesuffix("</w>")
        for token in sorted(library(name).get_vocab())
    ]
    assert_kernels_agree(
        name, [" ".join("".join(rng.choices(tokens, k=3)) for _ in range(10_000))]
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_all_latin1_character_pairs(name):
    assert_kernels_agree(
        name, [" ".join(chr(a) + chr(b) for b in range(256)) for a in range(256)]
    )


def test_sample_corpus_token_counts(spark, data_dir, sample_texts):
    counts = {
        doc_id: len(expected_ids(TOKENIZER_FILES[0], text))
        for doc_id, text in sample_texts.items()
    }
    expected = [
        (doc_id, len(sample_texts[doc_id].encode()), n, n > 512)
        for doc_id, n in counts.items()
    ]
    assert_same_rows(queries.count_document_tokens(spark, data_dir), expected)


def test_sample_corpus_checksums(spark, data_dir, sample_texts):
    def build_expected_row(doc_id: int, ids: list[int]) -> tuple:
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = expected_text(TOKENIZER_FILES[1], ids).encode()
        return (
            doc_id,
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(decoded).hexdigest(),
        )

    expected = [
        build_expected_row(doc_id, expected_ids(TOKENIZER_FILES[1], text))
        for doc_id, text in sample_texts.items()
    ]
    assert_same_rows(queries.encode_and_decode(spark, data_dir), expected)


def test_edge_case_token_counts(spark):
    rows = edge_case_rows()
    result = count_tokens(
        with_clashing_columns(documents(spark, rows)),
        tokenizer_path(TOKENIZER_FILES[0]),
    )
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(expected_ids(TOKENIZER_FILES[0], text)),
        )
        for doc_id, text, _ in rows
    ]
    assert_same_rows(result.select("doc_id", "n_bytes", "n_tokens"), expected)
    assert_own_columns_kept(result, ["n_bytes", "n_tokens"])


def test_byte_level_round_trip_preserves_edge_cases(spark):
    rows = edge_case_rows()
    path = tokenizer_path(TOKENIZER_FILES[0])
    decoded = bpe.decode(
        bpe.encode(with_clashing_columns(documents(spark, rows)), path), path
    )
    assert_same_rows(
        decoded.select("doc_id", "decoded"),
        [(doc_id, text or "") for doc_id, text, _ in rows],
    )
    assert_own_columns_kept(decoded, ["token_ids", "n_tokens", "decoded"])


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    partial_char_ids = expected_ids(TOKENIZER_FILES[0], "𝒳")[:1]
    rows = [(0, None), (1, []), (2, [None, 64, -1, 10**6, 65]), (3, partial_char_ids)]
    df = literal_table(spark, rows, "number int, token_ids array<int>")
    decoded = bpe.decode(df, tokenizer_path(TOKENIZER_FILES[0])).select(
        "number", "decoded"
    )
    assert_same_rows(
        decoded,
        [
            (0, ""),
            (1, ""),
            (2, "ab"),
            (3, expected_text(TOKENIZER_FILES[0], partial_char_ids)),
        ],
    )


def test_empty_input(spark):
    empty_docs = documents(spark, [])
    assert count_tokens(empty_docs, tokenizer_path(TOKENIZER_FILES[0])).collect() == []
    assert queries.encode_with_checksums(empty_docs).collect() == []


def test_rejects_options_that_would_change_token_ids(tmp_path):
    for section, option in (
        ("model", "ignore_merges"),
        ("pre_tokenizer", "add_prefix_space"),
    ):
        config = json.loads(Path(tokenizer_path(TOKENIZER_FILES[0])).read_text())
        config[section][option] = True
        (tmp_path / f"{option}.json").write_text(json.dumps(config))
        with pytest.raises(ValueError):
            Vocabulary.load(str(tmp_path / f"{option}.json"))

"""Tests for batched, split-text encoding against each tokenizer library's encoding of the full text."""

from __future__ import annotations

import json
import os
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelrank.llm import queries
from reelrank.llm.kernels import tokens
from reelrank.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from reelrank.llm.token_counts import count_tokens
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
)

PIECE_MODEL = "piece_bpe_32k.model"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\v.,'sa1ΣÉ€<|\0\x1c\x85\xa0́   　日🙂",
    "  ",
    "'ll",
    "word",
    "<|endoftext|>",
]
EDGE_CASE_FRAGMENTS += ["\u2581", "<s>", " the"]


def definition(name: str) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


@cache
def library(name: str):
    """Return a reference function that encodes a full text to token IDs using the tokenizer library."""
    if name.endswith(".model"):
        return SentencePieceProcessor(model_proto=definition(name)).encode
    tokenizer = Tokenizer.from_buffer(definition(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def small_batch_encoder(name: str) -> tokens.Encoder:
    return tokens.Encoder(definition(name), batch_bytes=37)


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER, PIECE_MODEL])
@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=60).map("".join),
        max_size=4,
    )
)
def test_splitting_and_batching_preserve_token_ids(name, texts):
    encoder = small_batch_encoder(name)
    expected = list(map(library(name), texts))
    token_ids, counts = encoder.encode(pa.array(texts, pa.string()))
    assert encoder.can_cut
    assert token_ids.tolist() == sum(expected, [])
    assert (
        counts.tolist()
        == encoder.count(pa.array(texts, pa.string())).tolist()
        == list(map(len, expected))
    )


def test_add_prefix_space_disables_splitting():
    config = json.loads(definition(COUNTING_TOKENIZER))
    config["pre_tokenizer"]["add_prefix_space"] = True
    assert not tokens.Encoder(json.dumps(config).encode()).can_cut


def test_sentencepiece_whitespace_normalization_disables_splitting():
    # Appending these bytes to the model proto enables the normalizer's remove_extra_whitespaces option.
    model_proto = definition(PIECE_MODEL) + b"\x1a\x02\x20\x01"
    text = "  one   two "
    encoder = tokens.Encoder(model_proto)
    expected = SentencePieceProcessor(model_proto=model_proto).encode(text)
    assert (
        not encoder.can_cut and encoder.encode(pa.array([text]))[0].tolist() == expected
    )


def test_full_segment_cache_does_not_affect_counts(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", 9_000)
    text = generate_text(5_000, seed=1)
    encoder = tokens.Encoder(definition(COUNTING_TOKENIZER), batch_bytes=500)
    assert encoder.count(pa.array([text])).tolist() == [
        len(library(COUNTING_TOKENIZER)(text))
    ]


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PIECE_MODEL])
def test_counts_tokens_for_edge_case_rows(spark, name):
    rows = make_edge_case_rows(
        [generate_text(80, seed=2), generate_text(30_000, seed=3), "z" * 20_000]
    )
    actual = count_tokens(
        documents(spark, rows, clashing=["n_bytes", "n_tokens"]), name
    )
    expected = [
        (i, text, len((text or "").encode()), len(library(name)(text or "")))
        for i, text in rows
    ]
    assert_same_rows(actual, expected)


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, []), COUNTING_TOKENIZER).collect() == []


def test_document_lengths_query_on_sample_data(spark, sample_dir):
    rows = load_sample_rows(sample_dir, "documents", "doc_id", "text")
    counts = [
        (doc_id, len(text.encode()), len(library(COUNTING_TOKENIZER)(text)))
        for doc_id, text in rows
    ]
    assert_same_rows(
        queries.document_lengths(spark, sample_dir),
        [(*row, row[2] > 512) for row in counts],
    )

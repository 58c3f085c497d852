"""Test that vectorized BPE encoding exactly matches the `tokenizers` library."""

import os
import random
import string

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowmart.llm.queries import token_counts
from flowmart.llm.tokens import BpeEncoder, count_tokens
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    load_reference_tokenizer,
    generate_text,
    read_records,
)

ENCODER = BpeEncoder.from_file()
LIBRARY = load_reference_tokenizer()
EDGE_CASE_FRAGMENTS = [
    *"ab st'lrevdm 12!\n\t\xa0　é中😀\x1c\x85",
    "<|endoftext|>",
    "<|endof",
    "text|>",
    "  ",
    "aaaa",
    "'ll",
]


def expected_ids(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


def assert_same_ids(texts):
    expected = list(map(expected_ids, texts))
    assert [
        np.frombuffer(ids, "<u4").tolist()
        for ids in ENCODER.encode(pa.array(texts)).to_pylist()
    ] == expected
    assert ENCODER.count(pa.array(texts)).to_pylist() == list(map(len, expected))


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_token_ids_match_reference_for_arbitrary_texts(texts):
    assert_same_ids(texts)


def test_token_ids_match_reference_for_long_character_runs():
    long_word = "".join(random.Random(1).choices(string.ascii_lowercase, k=100_000))
    assert_same_ids(
        [long_word, "a" * 50_001, " " * 9_999 + "x", "=" * 20_000, "7" * 10_001]
    )


def test_token_counts_on_sample_corpus(spark, data_dir):
    counts_by_doc = collect_by_doc_id(token_counts(spark, data_dir))
    for doc in read_records(data_dir):
        n_tokens = len(expected_ids(doc["text"]))
        assert list(counts_by_doc.pop(doc["doc_id"]).values())[1:] == [
            len(doc["text"].encode()),
            n_tokens,
            n_tokens > 512,
        ]
    assert not counts_by_doc


def test_token_counts_for_edge_cases_and_text_exceeding_batch_size(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 600) * 900, "after"]
    counts_by_doc = collect_by_doc_id(
        count_tokens(documents(spark, texts)).drop("text")
    )
    assert [
        (row["n_bytes"], row["n_tokens"]) for _, row in sorted(counts_by_doc.items())
    ] == [(len((text or "").encode()), len(expected_ids(text))) for text in texts]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="plain byte-level"):
        BpeEncoder.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )

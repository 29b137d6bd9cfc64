"""Tests for word splitting, hashing and token encoding against plain Python references."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import tokens
from skyledger.llm.tokens import ID_TYPE, Encoder, Vocabulary, encoder_for
from skyledger.llm.words import WordIndex
from tests.llm.corpora import make_edge_case_rows, generate_text, token_ids, split_words

TEXTS = st.lists(
    st.text(" \t\n\x0b\x1c\x00\x01aAé😀'.1\u0301\u00a0Σ", max_size=90),
    min_size=1,
    max_size=5,
)


@given(TEXTS, st.integers(1, 3))
def test_window_hashes_match_iff_words_match(texts, width):
    word_index = WordIndex([text.encode() for text in texts])
    tokenized_docs = [split_words(text) for text in texts]
    windows = [
        tuple(words[start : start + width])
        for words in tokenized_docs
        for start in range(len(words) - width + 1)
    ]
    hashes = word_index.rolling_hashes(word_index.window_starts(width), width).tolist()
    assert word_index.counts.tolist() == [len(words) for words in tokenized_docs]
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_word_hash_depends_on_every_byte():
    variants = {b"a" * size for size in range(1, 50)}
    variants |= {
        b"a" * prefix_len + b"b" + b"a" * suffix_len
        for prefix_len in range(45)
        for suffix_len in range(45)
    }
    assert len(set(WordIndex([b" ".join(variants)]).hashes)) == len(variants)


@settings(deadline=None)
@given(texts=TEXTS)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, texts):
    encoded = encoder_for(vocabulary).encode([text.encode() for text in texts])
    assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in encoded] == [
        token_ids(text, vocabulary) for text in texts
    ]


@pytest.mark.parametrize("file_name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_matches_tokenizer_under_cache_eviction(monkeypatch, file_name):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 20)
    vocabulary = Vocabulary.named(file_name)
    encoder = Encoder(vocabulary)
    for _, text in [*make_edge_case_rows(), (0, generate_text(1))]:
        (ids,) = encoder.encode([(text or "").encode()])
        assert np.frombuffer(ids, ID_TYPE).tolist() == token_ids(text, vocabulary)

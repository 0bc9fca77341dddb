"""Tests that word caching never changes the tokenizer's output."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from headcount.llm import subwords
from headcount.llm.subwords import Vocabulary
from headcount.llm.word_numbers import WordIndexer
from headcount.llm.words import split_words
from headcount.llm.workers import split_by_size
from tests.llm.corpus import EDGE_CASE_TEXTS, vocabulary

EDGE_CASE_TEXT_STRATEGY = st.text(
    "aAzÉéÿßΣİ'st.,!?-\"<|>1 \t\n\x0b\x1c\x85\xa0́ ", max_size=30
)


def assert_matches_reference_tokenizer(
    vocab: Vocabulary, tokenizer: Tokenizer, texts
) -> None:
    encoded = vocab.encode(pa.array(["skipped", *texts], pa.string())[1:]).packed()
    for text, packed in zip(texts, encoded, strict=True):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(packed, vocab.dtype).tolist() == [
            *expected,
            vocab.end_id,
        ], text


@pytest.mark.parametrize("remembered_bytes", [0, 1 << 30])
def test_token_ids_match_reference_tokenizer(monkeypatch, remembered_bytes):
    monkeypatch.setattr(subwords, "_REMEMBERED_BYTES", remembered_bytes)
    tokenizer = Tokenizer.from_str(vocabulary().definition)

    @settings(max_examples=150, deadline=None, database=None)
    @given(st.lists(st.text() | EDGE_CASE_TEXT_STRATEGY, max_size=20))
    def check(texts):
        assert_matches_reference_tokenizer(vocabulary(), tokenizer, texts)

    check()
    latin_chars_text = " ".join(
        f"{chr(code)}a{chr(code)}. A{chr(code)}!" for code in range(0x180)
    )
    edge_cases = [*EDGE_CASE_TEXTS, "<|ENDOFTEXT|>.", latin_chars_text]
    assert_matches_reference_tokenizer(vocabulary(), tokenizer, edge_cases)


def test_case_and_whitespace_sensitive_tokenizer_encodes_full_texts():
    vocab = Vocabulary.load(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", end_id=70_000
    )
    assert_matches_reference_tokenizer(
        vocab, Tokenizer.from_str(vocab.definition), ["A  b.\n", None]
    )


@given(st.lists(st.none() | EDGE_CASE_TEXT_STRATEGY))
@settings(deadline=None, database=None)
def test_splits_words_on_ascii_whitespace_only(texts):
    unique_words, word_ids = split_words(pa.array(texts, pa.string()))
    expected = [(text or "").encode().split() for text in texts]
    assert word_ids.lengths.tolist() == [len(words) for words in expected]
    assert unique_words.take(word_ids.values).cast(pa.binary()).to_pylist() == sum(
        expected, []
    )


def test_word_ids_are_stable_as_index_grows():
    rng, indexer, seen_words = random.Random(1), WordIndexer(), []
    for _ in range(3):
        words = [
            "".join(rng.choices("ab\0é", k=rng.randrange(1, 30))) for _ in range(70_000)
        ]
        word_ids, new_words = indexer.number(
            pa.array([None, words[0], "", "\r\n".join(words[1:])])
        )
        seen_words += new_words.to_pylist()
        assert word_ids.lengths.tolist() == [0, 1, 0, len(words) - 1]
        assert [seen_words[word_id] for word_id in word_ids.values] == words
    assert len(seen_words) == len(set(seen_words)) == indexer.count


@pytest.mark.parametrize(
    ("sizes", "bounds"),
    [([], []), ([0, 0], [(0, 2)]), ([3, 50, 2, 4, 9, 1], [(0, 2), (2, 5), (5, 6)])],
)
def test_split_by_size_covers_every_item_once(sizes, bounds):
    assert [
        (span.start, span.stop) for span in split_by_size(np.array(sizes, int), 10)
    ] == bounds

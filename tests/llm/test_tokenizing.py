"""Tests that per-word encoding yields the same IDs as running `tokenizers` on the full text."""

from random import Random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from arrearflow.llm import words
from arrearflow.llm.batches import RaggedArray
from arrearflow.llm.tokenizing import Encoder
from tests.llm.corpus import get_reference_token_ids, generate_text

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u2028\u3000\ufeff\u0301\u0338.,!?'\"$<=×÷éßΣİ中😀aZs19",
    *["  ", "\n\n", "'s", "'ll", "the", "<|endoftext|>", "<|startoftext|>"],
]


def rows(ids: RaggedArray) -> list[list[int]]:
    return ids.to_lists().to_pylist()


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_matches_reference_on_random_whitespace_and_symbols(name):
    encoder = Encoder.from_file(name, end_id=1)
    rng = Random(0)
    for n_texts in (0, 1, 5000, 5000, 10_000):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(n_texts)
        ]
        encoded = rows(encoder.encode(pa.array(texts, pa.string())))
        assert len(encoded) == n_texts
        assert not [
            text
            for text, ids in zip(texts, encoded)
            if ids != get_reference_token_ids(name, text, 1)
        ]


def test_full_word_cache_does_not_affect_token_ids(monkeypatch):
    monkeypatch.setattr(words, "CACHED_WORDS", 50)
    encoder = Encoder.from_file(TOKENIZER_FILES[0], end_id=7)
    for seed in (1, 2, 1, 3):
        text = generate_text(seed, 40)
        assert rows(encoder.encode(pa.array([text]))) == [
            get_reference_token_ids(TOKENIZER_FILES[0], text, 7)
        ]


def test_special_tokens_can_be_encoded_as_plain_text():
    texts = pa.array(["a<|endoftext|>"])
    assert 50256 in Encoder.from_file(TOKENIZER_FILES[0], 0).encode(texts).values
    assert (
        50256
        not in Encoder.from_file(TOKENIZER_FILES[0], 0, special_as_text=True)
        .encode(texts)
        .values
    )


def test_falls_back_to_full_text_when_tokens_span_words(tmp_path):
    full_text_model = models.WordLevel(
        {"?": 0, "a b": 1, "a": 2, " b": 3}, unk_token="?"
    )
    Tokenizer(full_text_model).save(str(tmp_path / "whole.json"))
    encoder = Encoder.from_file("whole.json", 70_000, folder=str(tmp_path))
    assert rows(encoder.encode(pa.array(["a b"]))) == [[1, 70_000]]
    assert encoder.greatest_id() == 70_000

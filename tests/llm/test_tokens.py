"""Piecewise encoding against encoding each whole text."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tenantwatch.llm.tokens import TextEncoder, tokenizer_spec

NAMES = ("byte_bpe_50k.json", "word_bpe_49k.json")
ENCODERS = {name: TextEncoder(tokenizer_spec(name), cached=20) for name in NAMES}
PLAIN = {name: Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name)) for name in NAMES}

# Texts made up for the test: odd white space, contractions, accents, special-token names, no spaces.
TEXTS = [
    "", " ", "a", " a", "a ", "a  b", "a\t  b\n\n c \n", "it's  'S we'll go　on", "x\x1c y\x85z", "é ̈a",
    "<|endoftext|> a <|endoftext|>", "a  <|endoftext|>b\n<|endoftext|>\n c <|startoftext|>|. <|endoftext|>!", "İstanbul ΣΑΣ ﬁ", "a" * 500, "漢字かな交じり文", "1234 56.7%%% !!! \r\n\r\n", "\n a", "a \n",
]


@pytest.mark.parametrize("name", NAMES)
def test_same_ids_as_whole_texts(name):
    for text, ids in zip(TEXTS, ENCODERS[name].encode(TEXTS)):
        assert np.frombuffer(ids, "<u4").tolist() == PLAIN[name].encode(text, add_special_tokens=False).ids, repr(text)


def assert_same_ids(texts):
    for name, e in ENCODERS.items():
        for text, ids in zip(texts, e.encode(texts)):
            assert np.frombuffer(ids, "<u4").tolist() == PLAIN[name].encode(text, add_special_tokens=False).ids


@settings(max_examples=150, deadline=None)
@given(st.lists(st.lists(st.sampled_from([*" \n\tab.|<1", "<|endoftext|>"]), max_size=10).map("".join), max_size=4))
def test_random_texts_with_special_tokens(texts):
    assert_same_ids(texts)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.sampled_from(" \t\n\r  ab'sÉ1.!́\x1c\x85ß漢"), max_size=14), max_size=4))
def test_random_texts(texts):
    assert_same_ids(texts)


def test_a_word_is_kept_once():
    e = TextEncoder(tokenizer_spec("word_bpe_49k.json"))
    list(e.encode(["one word, word and word."]))
    assert "word" in e.spaced and not {"word", " word"} & set(e.plain)

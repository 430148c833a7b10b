"""Tests for encoding texts with character runs that are too long for the tokenizer's regex."""

import pytest

from intakehouse.llm.vocabulary import encode, load_encoding

# One token per byte plus one merged pair, so splitting a run at an odd offset adds one token.
ENCODING = load_encoding({bytes([byte]): byte for byte in range(256)} | {b"yy": 256})


@pytest.mark.parametrize("start", [0, 1, 499, 500, 501, 999])
def test_long_run_is_split_losslessly_at_any_start_offset(start):
    text = " " * start + "x" + "y" * 1000
    tokens = encode(ENCODING, text)
    assert ENCODING.decode(tokens) == text
    assert len(tokens) == len(ENCODING.encode_ordinary(text)) + 1


@pytest.mark.parametrize("text", ["", "yy " * 2000, "y" * 999 + " " * 999])
def test_text_without_long_runs_is_not_split(text):
    assert encode(ENCODING, text) == ENCODING.encode_ordinary(text)

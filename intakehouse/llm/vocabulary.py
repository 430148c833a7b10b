"""Load a byte-level BPE vocabulary in tiktoken format once and broadcast it to the executors."""

import os
import re
from base64 import b64decode
from pathlib import Path

import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

DEFAULT_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that splits the text before BPE merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_FILE_BYTES = 32 << 20

# The tokenizer's regex engine overflows on very long runs, so these are encoded in chunks.
_MAX_RUN_LENGTH = 1000
_LONG_RUN = re.compile(rf"(\S{{{_MAX_RUN_LENGTH}}}|\s{{{_MAX_RUN_LENGTH}}})")
_HALF_RUN = re.compile(rf"\S{{{_MAX_RUN_LENGTH // 2}}}|\s{{{_MAX_RUN_LENGTH // 2}}}")


def broadcast_ranks(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast the token ranks read from ``path``, by default ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "name a vocabulary file, or set TOKENIZER_DIR to the folder that has one"
        )
    vocab_file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    if vocab_file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{vocab_file} is too large to be a vocabulary")
    entries = map(bytes.split, vocab_file.read_bytes().splitlines())
    return spark.sparkContext.broadcast(
        {b64decode(token): int(rank) for token, rank in entries}
    )


def load_encoding(
    ranks: dict[bytes, int], special_tokens: tuple[str, ...] = ()
) -> tiktoken.Encoding:
    """Build a tokenizer from ``ranks``, assigning special tokens the ids after the highest rank."""
    special_token_ids = {
        token: rank
        for rank, token in enumerate(special_tokens, max(ranks.values()) + 1)
    }
    return tiktoken.Encoding(
        "corpus",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_token_ids,
    )


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Encode a text of any length as token ids, never emitting special tokens."""
    # Any long run contains a half-length run starting at one of these offsets, so check only those.
    if not any(
        _HALF_RUN.match(text, offset)
        for offset in range(0, len(text), _MAX_RUN_LENGTH // 2)
    ):
        return encoding.encode_ordinary(text)
    return [
        token
        for chunk in _LONG_RUN.split(text)
        for token in encoding.encode_ordinary(chunk)
    ]

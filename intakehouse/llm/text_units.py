"""Byte-level and word-level tokenization of UTF-8 text into a sequence of symbols."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from intakehouse.llm.documents import split_words


class Bytes:
    """Treats each byte as a symbol."""

    def symbols(self, data: Column) -> Column:
        """Return the text as the symbol sequence that ``cut`` expects."""
        return data

    def cut(self, symbols: Column, start: Column, size: Column | int) -> Column:
        """Return a slice of symbols as bytes, which are equal if and only if the symbols are."""
        return F.substring(symbols, start + 1, size)

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Map each symbol to one byte, deterministically across tasks. Collisions are allowed."""
        return texts

    def numbered(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated symbols as ids (one per distinct symbol) and the segment lengths."""
        symbol_ids = np.frombuffer(b"".join(segments.to_pylist()), np.uint8)
        return symbol_ids, pc.binary_length(segments).to_numpy()


class Words:
    """Treats each word as a symbol, ignoring whitespace. Has the same interface as ``Bytes``."""

    def symbols(self, data: Column) -> Column:
        return split_words(data.cast("string"))

    def cut(self, symbols: Column, start: Column, size: Column | int) -> Column:
        return F.array_join(F.slice(symbols, start + 1, size), " ").cast("binary")

    def sketch(self, texts: pa.Array) -> pa.Array:
        hashes = (
            np.fromiter(map(crc32, text.as_py().split()), np.uint32) for text in texts
        )
        return pa.array(
            [word_hashes.astype(np.uint8).tobytes() for word_hashes in hashes],
            pa.binary(),
        )

    def numbered(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.split_pattern(segments, " ")
        symbol_ids = words.flatten().dictionary_encode().indices.to_numpy()
        return symbol_ids, pc.list_value_length(words).to_numpy()


Unit = Bytes | Words

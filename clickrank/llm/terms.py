"""Vectorized word tokenization for batches of texts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickrank.llm.batches import (
    offsets_from_lengths,
    to_binary_array,
    list_offsets,
    to_byte_buffer,
)

LETTERS = string.ascii_letters
LETTERS_AND_DIGITS = string.ascii_letters + string.digits


def tokenize_lowercase(texts: pa.Array, alphabet: str) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, lowercasing ASCII only, and return the flattened words with per-text offsets.

    A word is a run of characters that are either in `alphabet` or non-ASCII. Null texts produce no words.
    """
    translation_table = bytes(
        code if code > 0x7F or chr(code) in alphabet else 0x20 for code in range(256)
    ).lower()
    data, offsets = to_byte_buffer(texts)
    normalized = to_binary_array(
        np.frombuffer(data.tobytes().translate(translation_table), np.uint8), offsets
    )
    word_lists = pc.ascii_split_whitespace(
        normalized.cast(pa.binary()).view(pa.string())
    )
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_word),
        offsets_from_lengths(is_word)[list_offsets(word_lists)],
    )

"""Token ID encoding with the `tokenizers` library, encoding each distinct word once when that gives identical output.

Token IDs are stored as binary values of little-endian uint32, the fastest representation for Arrow's `take`.
"""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from clickrank.llm.batches import (
    offsets_from_lengths,
    to_binary_array,
    list_offsets,
    to_byte_buffer,
    text_slices,
)

ID_TYPE = np.dtype("<u4")

_BYTES_PER_CALL = 8 << 10
_MAX_CACHED_PARTS = 2_000_000
# A plain word consists of Latin, Greek or Cyrillic letters with optional trailing punctuation. The dotted capital I
# is excluded because its lowercase form ends in a combining mark, which is not a letter.
_LETTERS = "^[A-Za-zÀ-ÖØ-öø-įı-ɏΑ-ΡΣ-ωЀ-ҁ]+$"
_TRAILING_MARKS = '!"#$%&)*,.:;?'
# Synthetic text that detects whether a tokenizer is whitespace- or case-sensitive, or merges words with punctuation.
_PROBE_TEXT = " It's  THE\tend,\nof\x0bthe\x0c12th\r\nDay... Ça va ? " + " ".join(
    f"Né{mark}" for mark in _TRAILING_MARKS
)


class WordEncoder:
    """Encodes texts exactly as `tokenizer.encode(text, add_special_tokens=False)` does.

    If the tokenizer ignores whitespace, folds case and uses an end-of-word suffix, each word's letters and trailing
    punctuation can be encoded separately and concatenated. The token IDs of these parts are kept in a bounded
    cache. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer
        self._known_parts = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.large_binary())
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        probe = pa.array([_PROBE_TEXT])
        self._by_word = bool(suffix) and self._from_words(*split_words(probe)).equals(
            self._each(probe)
        )

    def encode(
        self, texts: pa.Array, words: pa.DictionaryArray, offsets: np.ndarray
    ) -> pa.Array:
        """Return the token IDs of each text, given the `words` and `offsets` from `split_words(texts)`."""
        return self._from_words(words, offsets) if self._by_word else self._each(texts)

    def _from_words(self, words: pa.DictionaryArray, offsets: np.ndarray) -> pa.Array:
        unique_words = words.dictionary
        stripped = pc.ascii_rtrim(words.dictionary, _TRAILING_MARKS)
        is_plain = pc.match_substring_regex(stripped, _LETTERS)
        data, word_offsets = to_byte_buffer(
            pc.if_else(is_plain, pc.ascii_lower(unique_words), unique_words)
        )
        part_offsets = np.repeat(word_offsets, 2)[:-1]
        part_offsets[1::2] += pc.if_else(
            is_plain, pc.binary_length(stripped), pc.binary_length(unique_words)
        ).to_numpy()
        parts = (
            to_binary_array(data, part_offsets).cast(pa.string()).dictionary_encode()
        )
        encoded_words = _joined(
            self._of_parts(parts.dictionary).take(parts.indices),
            np.arange(0, len(part_offsets), 2),
        )
        return _joined(encoded_words.take(words.indices), offsets)

    def _of_parts(self, parts: pa.Array) -> pa.Array:
        part_indices = pc.index_in(self._known_parts, parts)
        cache_indices = np.full(len(parts), -1)
        cache_indices[part_indices.drop_null().to_numpy()] = np.flatnonzero(
            part_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_alpha = pc.match_substring_regex(parts.take(misses), _LETTERS).to_numpy(
            zero_copy_only=False
        )
        alpha_parts = parts.take(misses[is_alpha])
        other_parts = parts.take(misses[~is_alpha])
        cache_indices[np.append(misses[is_alpha], misses[~is_alpha])] = len(
            self._known_parts
        ) + np.arange(len(misses))
        alpha_ids = (
            self._together(alpha_parts[chunk])
            for chunk in text_slices(alpha_parts, _BYTES_PER_CALL)
        )
        all_ids = pa.concat_arrays(
            [self._known_ids, *alpha_ids, self._each(other_parts)]
        )
        if len(self._known_parts) < _MAX_CACHED_PARTS:
            self._known_parts, self._known_ids = (
                pa.concat_arrays([self._known_parts, alpha_parts, other_parts]),
                all_ids,
            )
        return all_ids.take(cache_indices)

    def _together(self, words: pa.Array) -> pa.Array:
        """Encode the words as a single text for speed, then split the result at end-of-word tokens."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            [" ".join(words.to_pylist())], add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        end_offsets = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            to_binary_array(ids, np.append(0, end_offsets))
            if len(end_offsets) == len(words)
            else self._each(words)
        )

    def _each(self, texts: pa.Array) -> pa.Array:
        encoded = []
        for chunk in text_slices(texts, _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
            ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
            )
            encoded.append(
                to_binary_array(ids, offsets_from_lengths(list(map(len, encodings))))
            )
        return pa.concat_arrays(encoded)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened, dictionary-encoded words and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    return word_lists.flatten().dictionary_encode(), list_offsets(word_lists)


def _joined(values: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    data, value_offsets = to_byte_buffer(values)
    return to_binary_array(data, value_offsets[group_offsets])

"""Tokenise text with a published byte-level BPE vocabulary."""

import base64
import os
import re
from array import array
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import tiktoken

from jamline.llm.arrays import to_binary_array, to_text_buffer

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenisation regex for byte-level BPE. Trailing whitespace is matched without backtracking.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""

# SPLIT_PATTERN always splits before the last whitespace preceding a word. U+001C to U+001F are not whitespace to it.
_LAST_WHITESPACE_REGEX = re.compile(r"(?=[^\S\x1c-\x1f][\S\x1c-\x1f])")
_LONG_RUN = 4096


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from byte strings to token ids. The first unused id is the end-of-text and padding token."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a rank file, defaulting to ``DEFAULT_VOCABULARY`` in the ``TOKENIZER_DIR`` directory."""
        rank_file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        entries = map(bytes.split, rank_file.read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    @property
    def end_id(self) -> int:
        """The end-of-text token id."""
        return len(self.ranks)

    @property
    def dtype(self) -> np.dtype:
        """The little-endian dtype used to store token ids."""
        return np.dtype("<u2" if self.end_id < 1 << 16 else "<u4")

    def encoding(self) -> tiktoken.Encoding:
        """Build a tiktoken encoding with no special tokens."""
        return tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )


def encode_texts(
    texts: pa.Array, encoding: tiktoken.Encoding, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and offsets of valid UTF-8 texts. Each distinct word is encoded only once."""
    data, text_offsets = to_text_buffer(texts)
    word_offsets = _find_word_boundaries(data, text_offsets)
    words = to_binary_array(data, word_offsets).view(pa.string()).dictionary_encode()
    distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
    encoded_words = [
        array(dtype.char, _encode_chunk(word, encoding)).tobytes()
        for word in distinct_words
    ]
    token_bytes, encoded_offsets = to_text_buffer(
        pa.array(encoded_words, pa.large_binary()).take(words.indices)
    )
    return (
        token_bytes.view(dtype),
        encoded_offsets[np.searchsorted(word_offsets, text_offsets)] // dtype.itemsize,
    )


def _encode_chunk(chunk: str, encoding: tiktoken.Encoding) -> list[int]:
    """Encode a chunk. Long ones are split at whitespace, as a huge mid-text whitespace run would overflow the encoder's stack."""
    if len(chunk) < _LONG_RUN:
        return encoding.encode_ordinary(chunk)
    return [
        token
        for part in _LAST_WHITESPACE_REGEX.split(chunk)
        for token in encoding.encode_ordinary(part)
    ]


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets where ``SPLIT_PATTERN`` always splits: text boundaries and spaces next to a visible ASCII character."""
    is_visible_ascii = data - 0x21 < 0x5E
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == 0x20) & (
        is_visible_ascii[:-2] | is_visible_ascii[2:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)

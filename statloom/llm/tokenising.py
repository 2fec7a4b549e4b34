"""Batched byte-level BPE tokenisation using a file of merge ranks."""

import base64
import os
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenisation pattern used by the public byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE merging is quadratic in word length, so longer words are encoded in chunks.
MAX_WORD_BYTES = 2**13

# True for bytes that cannot be the last UTF-8 byte of a whitespace character.
_ENDS_WORD = np.ones(256, bool)
_ENDS_WORD[
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()]
] = False


class ByteBpe:
    """A byte-level BPE tokeniser that uses the id after the highest rank for end-of-text."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.end_of_text = max(ranks.values()) + 1
        self.dtype = np.dtype("<u2" if self.end_of_text < 2**16 else "<u4")

    @classmethod
    def from_file(cls, path: str | None = None) -> "ByteBpe":
        """Load one Base64 token and its rank per line, by default from ``TOKENIZER_DIR``."""
        rank_file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
        entries = map(bytes.split, rank_file.read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token ids of each text, treating special-token strings as ordinary text.

        No token spans a word and its trailing whitespace, so texts are split at those boundaries.
        Each distinct word is encoded once, which is several times faster than encoding them all.
        """
        encoded = [text.encode() for text in texts]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        text_ends = np.cumsum([0, *map(len, encoded)])
        is_boundary = _word_ends(data)
        is_boundary[text_ends] = True
        boundaries = _split_long_words(data, np.flatnonzero(is_boundary))
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
        words = words.dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        id_ends = ids.offsets.to_numpy()[np.searchsorted(boundaries, text_ends)]
        return np.split(ids.values.to_numpy(), id_ends)[1:-1]

    def decode(self, ids: Sequence[int]) -> str:
        return self._encoding.decode(ids)

    def _encode_words(self, words: pa.LargeBinaryArray) -> pa.LargeListArray:
        """Encode adjacent words together where no token can span them, then split ids by word."""
        boundaries = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1)
        data = np.frombuffer(words.buffers()[2], np.uint8, boundaries[-1])
        split_offsets = boundaries[~_word_ends(data)[boundaries]]
        chunks = (str(part, "utf-8") for part in np.split(data, split_offsets))
        encode = self._encoding.encode_to_numpy
        ids = np.concatenate([encode(chunk, disallowed_special=()) for chunk in chunks])
        offsets = np.searchsorted(
            np.cumsum(self._token_bytes.take(ids)), boundaries, "right"
        )
        return pa.LargeListArray.from_arrays(offsets, ids.astype(self.dtype))

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        lengths = np.zeros(self.end_of_text, np.int64)
        lengths[list(self.ranks.values())] = list(map(len, self.ranks))
        return lengths

    def __reduce__(self) -> tuple:
        return ByteBpe, (self.ranks,)


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Flag the offsets from 0 to ``len(data)`` where a word ends before a space or newline."""
    is_word_end = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero((data[1:] == ord(" ")) | (data[1:] == ord("\n")))
    is_word_end[1:][candidates] = _ENDS_WORD.take(data.take(candidates))
    return is_word_end


def _split_long_words(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    splits = []
    for i in np.flatnonzero(np.diff(boundaries) > MAX_WORD_BYTES):
        for offset in range(
            boundaries[i] + MAX_WORD_BYTES, boundaries[i + 1], MAX_WORD_BYTES
        ):
            while data[offset] & 0xC0 == 0x80:
                offset -= 1
            splits.append(offset)
    return (
        np.insert(boundaries, np.searchsorted(boundaries, splits), splits)
        if splits
        else boundaries
    )

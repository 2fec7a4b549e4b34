"""Vectorised word hashing for batches of texts, without allocating a Python object per word."""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

CHUNK_CHARS = 2**18

_OTHER, _LETTER, _DIGIT, _SYLLABLE = range(4)

# Kana and Han characters are written without spaces, so each one counts as a word.
_UNSPACED_RANGES = ((0x3041, 0x3100), (0x3400, 0xA000), (0x20000, 0x32400))

# Odd multipliers from the SplitMix64 generator.
_BASE = 0x9E3779B97F4A7C15
_SCRAMBLER = np.uint64(0xBF58476D1CE4E5B9)


class Words(NamedTuple):
    """The words of a batch of texts in reading order, stored as parallel arrays.

    ``row`` is the index of a word's source text and ``gap`` is its distance from the previous word.
    ``hashes`` has one row for the full words and one for each requested prefix length.
    """

    row: np.ndarray
    gap: np.ndarray
    hashes: np.ndarray
    numeric: np.ndarray
    capitalised: np.ndarray


def split_words(texts: Sequence[str], prefixes: Sequence[int] = ()) -> Words:
    """Tokenise texts into runs of letters or runs of digits, and hash them case-insensitively."""
    texts = [text.replace("ß", "ss") for text in texts]
    tokenised = [
        _tokenise_chunk(chunk, offset, prefixes)
        for offset, chunk in iter_text_chunks(" ".join(texts))
    ]
    starts, ends, *features = (
        np.concatenate(arrays, axis=-1) for arrays in zip(*tokenised)
    )
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    n_words = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    return Words(
        np.repeat(np.arange(len(texts)), n_words), starts - np.roll(ends, 1), *features
    )


def iter_text_chunks(text: str) -> Iterator[tuple[int, str]]:
    """Yield ``(offset, chunk)`` with bounded chunk length, splitting before a space if possible."""
    start = 0
    while len(text) - start > CHUNK_CHARS:
        last_space = text.rfind(" ", start + 1, start + CHUNK_CHARS)
        end = last_space if last_space > 0 else start + CHUNK_CHARS
        yield start, text[start:end]
        start = end
    yield start, text[start:]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a hash finaliser that spreads each value's entropy across all 64 bits."""
    values = (values ^ (values >> np.uint64(31))) * _SCRAMBLER
    return values ^ (values >> np.uint64(29))


@cache
def lower_case_letters() -> np.ndarray:
    """Build a code point table mapping letters and accents to lowercase and the rest to a space."""
    char_types, lower = _character_tables()
    return np.where(
        (char_types == _LETTER) | (char_types == _SYLLABLE), lower, np.uint32(ord(" "))
    )


def _tokenise_chunk(
    chunk: str, offset: int, prefixes: Sequence[int]
) -> tuple[np.ndarray, ...]:
    type_table, lower_table = _character_tables()
    codes = code_points(f" {chunk} ").astype(np.intp)
    char_types = type_table.take(codes)
    lower = lower_table.take(codes)
    boundaries = (
        np.flatnonzero(
            (char_types[1:] != char_types[:-1]) | (char_types[1:] == _SYLLABLE)
        )
        + 1
    )
    start_indices = np.flatnonzero(char_types.take(boundaries))
    starts = boundaries.take(start_indices)
    ends = boundaries.take(start_indices + 1)

    # Polynomial rolling hash: any substring's hash comes from the difference of two prefix sums.
    powers, inverse_powers = _hash_base_powers()
    prefix_sums = np.cumsum(lower * powers[: len(lower)])
    start_sums = prefix_sums.take(starts - 1)
    start_inverses = inverse_powers.take(starts)
    stops = np.stack(
        [ends, *(np.minimum(ends, starts + length) for length in prefixes)]
    )
    salts = np.arange(len(stops), dtype=np.uint64)[:, None] << np.uint64(32)
    hashes = mix_bits(
        (prefix_sums.take(stops - 1) - start_sums) * start_inverses + salts
    )

    is_upper = lower != codes
    capitalised = (
        is_upper.take(starts) & ~is_upper.take(starts + 1) & (ends - starts > 1)
    )
    return (
        starts + offset,
        ends + offset,
        hashes,
        char_types.take(starts) == _DIGIT,
        capitalised,
    )


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build the character type and lowercase lookup tables for all code points."""
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = codes.view("U1")
    char_types = np.where(np.strings.isalpha(characters), _LETTER, _OTHER).astype(
        np.uint8
    )
    for start, end in _UNSPACED_RANGES:
        char_types[start:end][char_types[start:end] == _LETTER] = _SYLLABLE
    char_types[
        [code for code in range(2**16) if unicodedata.category(chr(code))[0] == "M"]
    ] = _LETTER
    char_types[np.strings.isdecimal(characters)] = _DIGIT
    lower = codes.copy()
    for code in np.flatnonzero(np.strings.isupper(characters)):
        lower[code] = ord(chr(code).lower()[0])
    return char_types, lower


@cache
def _hash_base_powers() -> tuple[np.ndarray, ...]:
    bases = _BASE, pow(_BASE, -1, 2**64)
    return tuple(
        np.cumprod(np.full(CHUNK_CHARS + 2, base, np.uint64)) for base in bases
    )

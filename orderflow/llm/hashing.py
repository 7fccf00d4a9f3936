"""Vectorised hashing of words and word shingles over Arrow text batches.

Words are the maximal runs of characters other than ASCII white space
(space and U+0009 to U+000D).  All functions work on whole texts; a batch is
cut into pieces of bounded size between texts, never inside one.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 21

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = _U(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _byte_codes(lower: bool) -> np.ndarray:
    """A random code for each byte; white space has none, so that it adds nothing to a sum."""
    of = np.arange(256, dtype=np.uint64)
    if lower:
        of[65:91] += _U(32)
    codes = mix(of + _U(0xA5A5A5A5)) | _U(1)
    codes[[32, 9, 10, 11, 12, 13]] = 0
    return codes


_CODES = {lower: _byte_codes(lower) for lower in (False, True)}
_POWERS: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base of all rolling hashes, and those of its inverse."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, PIECE_BYTES)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def text_pieces(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cuts a text column into (first row, row count, bytes, text starts with the final end) of about PIECE_BYTES."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, side="right")) - 1)
        yield row, end - row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def _unspaced_letters() -> np.ndarray:
    """For each character up to U+FFFF, whether a word begins there though no white space precedes it.

    These are all ideographs and kana, and one in four letters of Thai, Lao,
    Tibetan, Burmese and Khmer, whose words have about four.
    """
    found = np.zeros(1 << 16, dtype=bool)
    for low, high, every in ((0x0E00, 0x109F, 4), (0x1780, 0x17FF, 4), (0x3040, 0x30FF, 1), (0x3400, 0x4DBF, 1), (0x4E00, 0x9FFF, 1), (0xF900, 0xFAFF, 1)):
        for code in range(low, high + 1):
            found[code] = code % every == 0 and unicodedata.category(chr(code)) == "Lo"
    return found


_UNSPACED = _unspaced_letters()


def unspaced_words(data: np.ndarray) -> np.ndarray:
    """The bytes at which words of scripts without spaces begin."""
    at = np.flatnonzero(data >= 0xE0)
    first, second, third = (data[at + k].astype(np.int32) for k in range(3))
    short = _UNSPACED[(first & 15) << 12 | (second & 63) << 6 | third & 63]
    return at[np.where(first < 0xF0, short, (first == 0xF0) & (second >= 0xA0))]


def word_hashes(data: np.ndarray, starts: np.ndarray, lower: bool = True, unspaced: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of every word, its first byte, and for each text where its words start in that list (with the final end).

    With ``unspaced``, runs of characters are also cut where :func:`unspaced_words` begin.
    """
    codes = _CODES[lower][data]
    inside = codes != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = starts[:-1][starts[:-1] < starts[1:]]
    begins[first] = inside[first]
    if unspaced:
        begins[unspaced_words(data)] = True
    at = np.flatnonzero(begins)
    bounds = np.searchsorted(at, starts)
    if not len(at):
        return np.zeros(0, dtype=np.uint64), at, bounds
    up, down = powers(len(data))
    codes *= up[:len(data)]
    return mix(np.add.reduceat(codes, at) * down[at]), at, bounds


def run_hashes(items: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of n consecutive items."""
    total = np.zeros(max(0, len(items) - n + 1), dtype=np.uint64)
    for k in range(n):
        total = (total + items[k:k + len(total)]) * _BASE
    return mix(total + _U(n))


def shingle_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """For each text its sorted distinct n-word shingles as 64-bit hashes.

    A text of fewer words has one shingle, its whole sequence; one without
    words (or null) has none.
    """
    for _, rows, data, starts in text_pieces(column):
        words, _, bounds = word_hashes(data, starts)
        runs = run_hashes(words, n)
        for a, b in zip(bounds[:rows].tolist(), bounds[1:].tolist()):
            if b - a >= n:
                yield np.unique(runs[a:b - n + 1])
            else:
                yield run_hashes(words[a:b], b - a) if b > a else words[:0]

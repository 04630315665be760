"""Hashed word shingles of whole texts, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Random odd or full-width constants; equal texts give equal hashes in every task and run.
_random = np.random.default_rng(20240607)
BYTE_VALUES = _random.integers(1, 2**64, 256, np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
PLACES = _random.integers(1, 2**64, 16, np.uint64) | np.uint64(1)

#: Bytes that are hashed in one go; a text may be cut between its words.
PART_BYTES = 1 << 21

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


_FORWARD, _BACK = _powers(BASE, PART_BYTES + 1), _powers(INVERSE, PART_BYTES + 1)


def _part_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash and first byte's place of each word: a polynomial over its bytes, from running sums."""
    codes = np.frombuffer(data, np.uint8)
    inside = np.concatenate([[False], ~SPACE[codes], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    forward, back = (_FORWARD, _BACK) if len(codes) <= PART_BYTES else (_powers(BASE, len(codes)), _powers(INVERSE, len(codes)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[codes] * forward[: len(codes)], dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * back[starts]), starts


def word_hashes(texts: Iterable[bytes]) -> Iterator[np.ndarray]:
    """The hashes of each text's words ``[^\\x20\\x09-\\x0D]+``, text by text."""
    group: list[bytes] = []
    size = 0

    def hashed() -> Iterator[np.ndarray]:
        hashes, starts = _part_words(b" ".join(group))
        bounds = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in group]))
        yield from np.split(hashes, bounds[:-1])

    for text in texts:
        if size + len(text) >= PART_BYTES and group:
            yield from hashed()
            group, size = [], 0
        if len(text) >= PART_BYTES:
            parts, low = [], 0
            while low < len(text):
                high = low + PART_BYTES
                if high < len(text):  # go back to a space, or on to the next one within a huge word
                    spaces = np.flatnonzero(SPACE[np.frombuffer(text, np.uint8, PART_BYTES, low)])
                    while not len(spaces) and high < len(text):
                        spaces = np.flatnonzero(SPACE[np.frombuffer(text, np.uint8, min(PART_BYTES, len(text) - high), high)]) + (high - low)
                        high += PART_BYTES
                    high = low + int(spaces[-1 if high == low + PART_BYTES else 0]) + 1 if len(spaces) else len(text)
                parts.append(_part_words(text[low:high])[0])
                low = high
            yield np.concatenate(parts)
        else:
            group.append(text)
            size += len(text) + 1
    if group:
        yield from hashed()


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """The sorted distinct hashes of ``width`` words in a row.

    Fewer words make one shingle, all of them together; no words make none.
    """
    count = len(words)
    if count == 0:
        return words
    short = min(count, width)
    total = np.full(count - short + 1, short, np.uint64)
    for place in range(short):
        total += words[place : count - short + 1 + place] * PLACES[place]
    return np.unique(mix(total))

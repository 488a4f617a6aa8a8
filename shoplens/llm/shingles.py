"""Hashed word shingles of whole texts, computed for many documents at once with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

WIDTH = 5
PART = 1 << 21
_SPACE = b" \t\n\x0b\x0c\r"
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that equal inputs alone give equal outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    lower = np.frombuffer(bytes(range(256)).lower(), np.uint8)
    return mix(lower.astype(np.uint64) + np.uint64(1))


@lru_cache(maxsize=1)
def _is_space() -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(_SPACE, np.uint8))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_parts(text: bytes) -> Iterator[bytes]:
    """A text in parts of bounded size, cut at white space."""
    at = 0
    while at < len(text):
        end = at + PART
        while end < len(text) and text[end] not in _SPACE:
            end += 1
        yield text[at:end]
        at = end


def _word_hashes(joined: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte's position of every word."""
    raw = np.frombuffer(joined, np.uint8)
    edge = np.diff(_is_space()[raw].astype(np.int8), prepend=1, append=1)
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_byte_values()[raw] * _powers(_MULTIPLIER, len(raw)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(raw))[starts]), starts


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, ASCII letters lower-cased, and the number of words before each text."""
    hashes, counts = [], []
    group: list[bytes] = []

    def flush() -> None:
        if group:
            offsets = np.cumsum([0] + [len(t) + 1 for t in group])
            found, starts = _word_hashes(b"\n".join(group) + b"\n")
            hashes.append(found)
            counts.extend(np.diff(np.searchsorted(starts, offsets)))
            group.clear()

    size = 0
    for text in texts:
        if size + len(text) > PART:
            flush()
            size = 0
        if len(text) > PART:
            parts = [_word_hashes(p)[0] for p in text_parts(text)]
            hashes.extend(parts)
            counts.append(sum(map(len, parts)))
        else:
            group.append(text)
            size += len(text) + 1
    flush()
    return (np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)), np.cumsum([0, *counts])


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """For each text the sorted array of its distinct shingle hashes.

    A text with fewer than five words has its whole sequence as one shingle;
    one without words has none.
    """
    words, offsets = word_hashes(texts)
    factors = _powers(0xD6E8FEB86659FD93, WIDTH + 1)[1:]
    full = np.zeros(max(0, len(words) - WIDTH + 1), np.uint64)
    for k in range(WIDTH):
        full += words[k:k + len(full)] * factors[k]
    full = mix(full)
    out = []
    for start, end in zip(offsets[:-1], offsets[1:]):
        if end - start >= WIDTH:
            out.append(np.unique(full[start:end - WIDTH + 1]))
        elif end > start:
            few = (words[start:end] * factors[:end - start]).sum(dtype=np.uint64) + np.uint64(end - start)
            out.append(mix(np.array([few], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out

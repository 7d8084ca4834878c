"""Word shingles of whole texts as 64-bit hashes, computed for a block of texts at once.

A word is a run of characters other than ASCII white space, with A-Z lower-cased.
Texts are hashed as UTF-8 bytes with NumPy, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BLOCK_BYTES = 1 << 20  # texts are hashed in blocks of about this size; one longer text is a block of its own

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit words (the splitmix finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# One random 64-bit value for each byte; white space adds nothing to a word's hash.
_BYTE_VALUES = np.where(_SPACES, np.uint64(0), mix64(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER))


def blocks(texts: Sequence[str | None], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(index of the first text, lower-cased UTF-8 texts) for blocks of about ``limit`` bytes."""
    start, size, block = 0, 0, []
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass").lower()
        if block and size + len(data) > limit:
            yield start, block
            start, size, block = i, 0, []
        block.append(data)
        size += len(data)
    if block:
        yield start, block


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, index of its text), in order."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    space = _SPACES[data]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    spans = np.diff(starts, append=len(data))
    powers = np.cumprod(np.full(int(spans.max()) + int(starts[0]) + 1, _MULTIPLIER | np.uint64(1)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    values = _BYTE_VALUES[data[starts[0]:]] * powers[place]
    ends = np.cumsum([len(t) + 1 for t in texts])
    return mix64(np.add.reduceat(values, starts - starts[0])), np.searchsorted(ends, starts, side="right")


def shingle_sets(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``words`` words for each text of a block.

    Returns (hashes, bounds): text i has the ascending hashes
    ``hashes[bounds[i]:bounds[i + 1]]``.  A text with fewer words has its whole
    word sequence as its one shingle; a text without words has none.
    """
    hashed, owner = word_hashes(texts)
    counts = np.bincount(owner, minlength=len(texts))
    first = np.concatenate(([0], np.cumsum(counts)))[:-1]
    n = len(hashed)
    grams, owners = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if n >= words:
        grams = np.full(n - words + 1, words, dtype=np.uint64)
        for k in range(words):
            grams = mix64(grams * _MULTIPLIER + hashed[k:n - words + 1 + k])
        inside = owner[:n - words + 1] == owner[words - 1:]
        grams, owners = grams[inside], owner[:n - words + 1][inside]
    short = np.flatnonzero((counts > 0) & (counts < words))
    if len(short):
        whole = counts[short].astype(np.uint64)
        for k in range(words - 1):
            has = counts[short] > k
            at = np.minimum(first[short] + k, n - 1)
            whole = np.where(has, mix64(whole * _MULTIPLIER + hashed[at]), whole)
        grams, owners = np.concatenate((grams, whole)), np.concatenate((owners, short))
    order = np.lexsort((grams, owners))
    grams, owners = grams[order], owners[order]
    if len(grams):
        keep = np.concatenate(([True], (grams[1:] != grams[:-1]) | (owners[1:] != owners[:-1])))
        grams, owners = grams[keep], owners[keep]
    return grams, np.concatenate(([0], np.cumsum(np.bincount(owners, minlength=len(texts)))))

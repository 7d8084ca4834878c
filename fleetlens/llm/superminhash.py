"""SuperMinHash signatures for many sets at once.

Each element visits the signature's slots in a random order of its own and
offers slot number j of that order the value j + r, r uniform in [0, 1).  A
slot keeps the smallest offer.  Two sets agree in a slot with a probability
equal to their Jaccard similarity, and the agreements of different slots are
negatively correlated, so the estimate varies less than that of independent
permutations.  A set is finished as soon as no later offer can beat what its
slots hold, which for large sets is after a few of the orders' steps.
"""

from __future__ import annotations

import numpy as np

from fleetlens.llm.shingles import mix64

_STEP = np.uint64(0xD1B54A32D192ED03)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_FRACTION_BITS = np.uint64(48)


def signatures(elements: np.ndarray, bounds: np.ndarray, slots: int) -> np.ndarray:
    """Signatures (sets x slots, uint64) of the sets ``elements[bounds[i]:bounds[i + 1]]``.

    An empty set keeps the largest value in every slot.
    """
    sizes = np.diff(bounds)
    held = np.full((len(sizes), slots), _EMPTY)
    flat = held.reshape(-1)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    rows = np.arange(len(elements))
    order = np.tile(np.arange(slots, dtype=np.uint8 if slots <= 256 else np.uint16), (len(elements), 1)).reshape(-1)
    for j in range(slots):
        random = mix64(elements[rows] + np.uint64((j + 1) * int(_STEP) % 2**64))
        swap = j + ((random & np.uint64(0xFFFF)) * np.uint64(slots - j) >> np.uint64(16)).astype(np.int64)
        base = rows * slots
        slot = order[base + swap]
        order[base + swap] = order[base + j]
        np.minimum.at(flat, owner[rows] * slots + slot, (np.uint64(j) << _FRACTION_BITS) | (random >> np.uint64(16)))
        open_sets = held.max(axis=1) >= (np.uint64(j + 1) << _FRACTION_BITS)
        rows = rows[open_sets[owner[rows]]]
        if not len(rows):
            break
    return held


def band_keys(held: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each set and band of consecutive slots."""
    sets, slots = held.shape
    rows = held.reshape(sets, bands, slots // bands)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (sets, bands)).copy()
    for k in range(slots // bands):
        keys = mix64(keys * _STEP + rows[:, :, k])
    return keys

"""SuperMinHash signatures of hashed sets.

Every element draws one random rank per signature slot, but the slots follow a random permutation
of the element's own: its first draw lies in [0, 1), its second in [1, 2), and so on. The draws of
one element are thereby spread over the slots, which lowers the variance against independent
minima. Once every slot of a set holds a value below the next whole number, later draws cannot
change its signature, so sets much larger than the signature stop after a draw or two per element.
"""

from __future__ import annotations

import numpy as np

from cohortforge.llm.words import mix

_STEP = 0x9E3779B97F4A7C15
_UNSET = np.iinfo(np.uint64).max


def signatures(elements: np.ndarray, owner: np.ndarray, sets: int, slots: int) -> np.ndarray:
    """One row of ``slots`` values for each of ``sets`` sets of distinct 64-bit hashes.

    ``owner`` names the set (0 to sets - 1) of each element. A value is the draw's number in its high half and
    32 random bits in its low half. The share of equal slots of two rows estimates the sets'
    Jaccard similarity. An empty set keeps the largest value in every slot.
    """
    best = np.full(sets * slots, _UNSET, np.uint64)
    order = None  # the permutation of each element still drawing; made when a second draw is needed
    for draw in range(slots):
        random = mix(elements + np.uint64((draw + 1) * _STEP & (1 << 64) - 1))
        rank = np.uint64(draw << 32) | (random >> np.uint64(32))
        place = ((random & np.uint64(0xFFFFFFFF)) * np.uint64(slots - draw) >> np.uint64(32)).astype(np.int64) + draw
        if order is None:
            slot = place
        else:
            rows = np.arange(len(elements))
            slot = order[rows, place].astype(np.int64)
            order[rows, place] = order[:, draw]
        np.minimum.at(best, owner * slots + slot, rank)
        drawing = (best.reshape(sets, slots).max(axis=1) >> np.uint64(32) > draw)[owner]
        if not drawing.any():
            break
        elements, owner = elements[drawing], owner[drawing]
        if order is None:
            order = np.tile(np.arange(slots, dtype=np.int16), (len(elements), 1))
            order[np.arange(len(elements)), slot[drawing]] = 0
        else:
            order = order[drawing]
    return best.reshape(sets, slots)


def band_keys(values: np.ndarray, rows: int) -> np.ndarray:
    """A 64-bit key for each band of ``rows`` signature slots; a band's place is part of its key."""
    grid = mix(values).reshape(len(values), -1, rows)
    keys = np.broadcast_to(np.arange(grid.shape[1], dtype=np.uint64), grid.shape[:2])
    for column in range(rows):
        keys = mix(keys * np.uint64(_STEP) + grid[:, :, column])
    return keys

"""SuperMinHash signatures (Ertl, 2017) of many sets at once, with numpy.

Every element walks through a random permutation of the signature's slots and
offers slot ``p[j]`` the value ``j + r`` with ``r`` in [0, 1). Values offered in
step ``j`` are at least ``j``, so a set stops after the first step by which all
its slots hold smaller values: large sets need one or two steps.
"""

from __future__ import annotations

import numpy as np

from trailmap.llm.wordhash import mix

_FRACTION_BITS = np.uint64(56)
_EMPTY = np.uint64((1 << 64) - 1)


def signatures(row: np.ndarray, element: np.ndarray, n_rows: int, slots: int) -> np.ndarray:
    """One row of ``slots`` values per set; two sets share a value in a slot with their Jaccard similarity's chance.

    ``row`` (ascending) names each element's set. Empty sets keep the largest
    value in every slot. At most 255 slots.
    """
    held = np.full(n_rows * slots, _EMPTY, np.uint64)
    order = np.tile(np.arange(slots, dtype=np.uint8), (len(row), 1))
    for step in range(slots):
        if not len(row):
            break
        draw = mix(element, step)
        pick = step + ((draw & np.uint64(0xFFFFFFFF)) % np.uint64(slots - step)).astype(np.int64)
        each = np.arange(len(row))
        slot = order[each, pick]
        order[each, pick] = order[:, step]
        value = (np.uint64(step) << _FRACTION_BITS) | (mix(draw, 101) >> np.uint64(8))
        np.minimum.at(held, row * slots + slot, value)
        open_rows = held.reshape(n_rows, slots).max(axis=1) >= np.uint64(step + 1) << _FRACTION_BITS
        going = open_rows[row]
        if not going.all():
            row, element, order = row[going], element[going], order[going]
    return held.reshape(n_rows, slots)


def band_keys(signature: np.ndarray, rows_per_band: int) -> np.ndarray:
    """One 64-bit key per band of ``rows_per_band`` slots; the band's number is part of its key."""
    n, slots = signature.shape
    bands = slots // rows_per_band
    parts = signature[:, : bands * rows_per_band].reshape(n, bands, rows_per_band)
    key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (n, bands)).copy()
    for i in range(rows_per_band):
        key = mix(key * np.uint64(0xD6E8FEB86659FD93) + parts[:, :, i])
    return key

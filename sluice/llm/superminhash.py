"""SuperMinHash signatures of many sets at once.

Every element walks its own random permutation of the signature's components;
step ``j`` offers component ``p[j]`` a rank in ``[j, j + 1)`` and each component
keeps its lowest rank.  Ranks of one element are thus correlated across components,
which lowers the variance of the similarity estimate, and a set is finished as soon
as all its components hold a rank below the next step: a few steps for long sets.
"""

from __future__ import annotations

import numpy as np

from sluice.llm.wordhash import mix

_STEP = 0xD1342543DE82EF95
_ALL = 0xFFFFFFFFFFFFFFFF
_LOW = np.uint64(0xFFFFFFFF)


def signatures(sets: list[np.ndarray], length: int) -> np.ndarray:
    """One row of ``length`` ranks per set; an empty set keeps the highest value everywhere."""
    out = np.full((len(sets), length), np.iinfo(np.uint64).max, dtype=np.uint64)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    items = np.concatenate(sets) if len(sets) else np.zeros(0, np.uint64)
    flat = out.reshape(-1)
    swaps: list[np.ndarray] = []
    for j in range(length):
        if not len(items):
            break
        drawn = mix(items + np.uint64((j + 1) * _STEP & _ALL))
        swap = (((drawn >> np.uint64(32)) * np.uint64(length - j)) >> np.uint64(32)).astype(np.int16)
        swap += j
        place = swap.copy()
        for i in range(j - 1, -1, -1):  # undo the earlier swaps to see what stands there now
            place[swaps[i] == place] = i
        np.minimum.at(flat, owner * length + place, (np.uint64(j) << np.uint64(32)) | (drawn & _LOW))
        swaps.append(swap)
        open_sets = out.max(axis=1) >= (np.uint64(j + 1) << np.uint64(32))
        left = open_sets[owner]
        if not left.all():
            items, owner, swaps = items[left], owner[left], [s[left] for s in swaps]
    return out

"""Fast similarity sketches, based on Dahlgaard, Knudsen and Thorup (FOCS 2017).

A sketch has t bins. In each of the first t rounds, every element is hashed to a bin and a value,
and each bin keeps its minimum. Later rounds always produce higher values, so a sketch is complete
once its bins are full. This takes about t * log(t) + n hashes, versus t * n for classic MinHash.
Another t rounds assign all elements to each bin in turn, so even a singleton set fills every bin.

Two sets match in a bin with probability equal to their Jaccard similarity, and the fraction of
matching bins obeys the Chernoff bounds for t independent trials, regardless of set size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from offerlake.llm.words import mix64

EMPTY_BIN = np.uint64(2**64 - 1)

# A bin value holds the round number in its high bits, followed by this many hash bits.
_VALUE_BITS = 48
MAX_BINS = 2 ** (64 - _VALUE_BITS) // 2 - 1


def sketch_sets(sets: Sequence[np.ndarray], bins: int, seed: int = 0) -> np.ndarray:
    """Sketch each set of uint64 hashes as a row of `bins` values. Only empty sets leave empty bins."""
    sketches = np.full((len(sets), bins), EMPTY_BIN)
    sizes = np.array([len(elements) for elements in sets])
    active_sets = np.flatnonzero(sizes)
    elements, row_offsets = np.concatenate(sets), np.repeat(
        np.arange(len(sets)) * bins, sizes
    )
    salts = mix64(
        mix64(np.full(2 * bins, seed + 1, np.uint64))
        + np.arange(2 * bins, dtype=np.uint64)
    )
    for round_idx, salt in enumerate(salts):
        if not len(active_sets):
            break
        hashes = mix64(elements + salt)
        bin_idx = (
            ((hashes >> 32) * bins >> 32).view(np.int64)
            if round_idx < bins
            else round_idx - bins
        )
        values = hashes & np.uint64(2**_VALUE_BITS - 1) | np.uint64(
            round_idx << _VALUE_BITS
        )
        np.minimum.at(sketches.ravel(), row_offsets + bin_idx, values)

        has_empty_bins = sketches[active_sets].max(axis=1) == EMPTY_BIN
        if not has_empty_bins.all():
            mask = np.repeat(has_empty_bins, sizes[active_sets])
            active_sets, elements, row_offsets = (
                active_sets[has_empty_bins],
                elements[mask],
                row_offsets[mask],
            )
    return sketches


def band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """Return one LSH key per band of each sketch, hashing the band's index and all its bins."""
    keys = np.arange(bands, dtype=np.uint64)
    for values in sketches.reshape(len(sketches), bands, -1).transpose(2, 0, 1):
        keys = mix64(mix64(keys) + values)
    return keys

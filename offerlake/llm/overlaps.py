"""Per-tile steps of the Jaccard join: count partial overlaps per fragment, then aggregate them.

Overlaps are encoded relative to the fragment's core set; see `tiles`. Most pairs share no
differences from the core, so only pairs with a nonzero count are emitted for aggregation.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from offerlake.llm.tiles import MEMBER_COLUMNS, TILE, Tile

PARTIAL_SCHEMA = f"""
    left_block long, right_block long,
    members array<struct<{", ".join(f"{name}:long" for name in MEMBER_COLUMNS)}>>,
    core_size long, held array<long>, pairs array<long>, shared_departures array<long>
"""


def count_in_fragment(segments: pa.Table) -> pa.Table:
    """Return a single row with the partial overlap counts of a tile's pairs in one fragment."""
    segments = segments.sort_by("set_id")
    tile = Tile(segments)
    core_size, core_overlaps, shared_diffs = tile.relative_to_core(segments["segment"])
    pair_indices = np.flatnonzero(shared_diffs)
    return pa.table(
        {
            **{name: segments[name][:1] for name in TILE},
            "members": _to_single_list_array(tile.members),
            "core_size": [core_size],
            "held": _to_single_list_array(core_overlaps),
            "pairs": _to_single_list_array(pair_indices),
            "shared_departures": _to_single_list_array(
                shared_diffs.ravel()[pair_indices]
            ),
        }
    )


def aggregate_overlap_links(partials: pa.Table, threshold: Fraction) -> pa.Table:
    """Sum a tile's partial overlaps per pair, and return its `Tile.links`."""
    tile = Tile(partials, partials["members"][0].values)
    overlap = np.zeros((len(tile.left), len(tile.right)), np.int64)
    for fragment in range(len(partials)):
        core_overlaps, pair_indices, shared_diffs = (
            partials[name][fragment].values.to_numpy()
            for name in ("held", "pairs", "shared_departures")
        )
        overlap += tile.by_pair(core_overlaps) - partials["core_size"][fragment].as_py()
        overlap.ravel()[pair_indices] += shared_diffs
    return tile.links(overlap, threshold)


def _to_single_list_array(values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)

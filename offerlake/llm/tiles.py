"""Pairwise similarity within a *tile*: the sets of one or two blocks, compared in a single task.

Near-duplicates share most shingles, so overlaps are computed relative to a *core*: the shingles
present in a majority of the tile's sets. The intersection size of two sets is

    core_overlap(x) + core_overlap(y) - core_size + (shingles where both deviate from the core).

Only the last term is computed per pair, as a product of small matrices.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

TILE = ("left_block", "right_block")
MEMBER_COLUMNS = ("set_id", "block", "cell", "n_shingles", "copies")
LINK_SCHEMA = "cell long, root long, n_links long"

# Number of shingles per matrix product, which bounds a task's memory use.
_PRODUCT_COLUMNS = 2048


class Tile:
    """The `members` of the tile containing `rows`, with the member indices of each side.

    Both sides may be the same block. One side is empty if a set was a candidate for the other block
    as a whole, but not for any of its individual sets.
    """

    def __init__(self, rows: pa.Table, members: pa.StructArray | None = None) -> None:
        if members is None:
            members = rows.select(MEMBER_COLUMNS).to_struct_array().combine_chunks()
        self.members = members
        blocks = self._column("block")
        self.left, self.right = (
            np.flatnonzero(blocks == rows[name][0].as_py()) for name in TILE
        )

    def relative_to_core(
        self, shingles: pa.ChunkedArray
    ) -> tuple[int, np.ndarray, np.ndarray]:
        """Return the core size, each member's core overlap, and each pair's shared deviation count."""
        shingle_lists = shingles.combine_chunks()
        n_members = len(self.members)
        member_idx = shingle_lists.value_parent_indices().to_numpy()
        _, shingle_idx, frequencies = np.unique(
            shingle_lists.flatten(), return_inverse=True, return_counts=True
        )
        in_core = 2 * frequencies > n_members

        shared_deviations = np.zeros((len(self.left), len(self.right)), np.int64)
        varying_shingles = np.flatnonzero(
            np.minimum(frequencies, n_members - frequencies) > 1
        )
        for start in range(0, len(varying_shingles), _PRODUCT_COLUMNS):
            columns = varying_shingles[start : start + _PRODUCT_COLUMNS]
            in_batch = np.isin(shingle_idx, columns)
            incidence = np.zeros((n_members, len(columns)), bool)
            incidence[
                member_idx[in_batch], np.searchsorted(columns, shingle_idx[in_batch])
            ] = True
            deviations = (incidence != in_core[columns]).astype(np.float32)
            shared_deviations += (
                deviations[self.left] @ deviations[self.right].T
            ).astype(np.int64)
        core_overlap = np.bincount(
            member_idx[in_core[shingle_idx]], minlength=n_members
        )
        return int(in_core.sum()), core_overlap, shared_deviations

    def by_pair(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of the two members' values for every left-right pair."""
        return np.add.outer(values[self.left], values[self.right])

    def links(self, overlap: np.ndarray, threshold: Fraction) -> pa.Table:
        """Link the pairs whose `overlap` gives a Jaccard similarity of at least `threshold`.

        Returns each linked member's `cell`, the cell of the first member of its connected component
        in this tile (`root`), and the number of documents its neighbours represent (`n_links`).
        """
        numerator, denominator = threshold.as_integer_ratio()
        union = self.by_pair(self._column("n_shingles")) - overlap
        adjacency = (overlap * denominator >= union * numerator) & np.not_equal.outer(
            self.left, self.right
        )
        cells = self._column("cell")
        copies = self._column("copies")
        n_links = np.zeros(len(cells), np.int64)
        n_links[self.left] = adjacency @ copies[self.right]
        n_links[self.right] = copies[self.left] @ adjacency
        roots = cells[self._first_connected(adjacency)]
        return pa.table({"cell": cells, "root": roots, "n_links": n_links}).filter(
            n_links > 0
        )

    def _column(self, name: str) -> np.ndarray:
        return self.members.field(name).to_numpy()

    def _first_connected(self, adjacency: np.ndarray) -> np.ndarray:
        n_members = len(self.members)
        left = self.left
        right = self.right
        roots, previous_roots = np.arange(n_members), None
        while not np.array_equal(roots, previous_roots):
            previous_roots = roots.copy()
            for src, dst, edges in (
                (left, right, adjacency),
                (right, left, adjacency.T),
            ):
                min_roots = np.where(edges, roots[dst], n_members).min(
                    axis=1, initial=n_members
                )
                np.minimum.at(roots, roots[src], min_roots)
            roots = roots[roots]
        return roots

"""Connected components of similar sets, skipping comparisons between already connected sets.

Two sets are candidates if they share a blocking *key*, such as a rare shingle or a sketch band.
A hot key may cover a third of all sets, so its pairs are never materialized as rows. Instead, sets
are partitioned into *blocks* of bounded size, and each task compares one *tile*: a single block or
a pair of blocks.

1. Sets that share keys are assigned to the same blocks and compared within each block. Each
   resulting local component is a *cell*.
2. A key is resolved once its sets are in one component or have all shared a block. For an
   unresolved key, the sets outside its largest component are *outliers*, counted in `strays`.
3. While any key has many outliers, the unresolved sets are repartitioned and compared again. Each
   pass shuffles a set once and mixes the cells enough that a connected group merges in one or two
   passes. Sets that overlap too little with the rest to link with any of them are pruned.
4. Finally, each set is compared with every block that has a candidate in another component, so no
   link between components is missed. For a key with m sets and s outliers, this shuffles
   2 * m * s / `tile_sets` sets, which is cheap unless very many sets are similar but not connected.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    nvl,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from offerlake.frames import create_empty_df
from offerlake.llm.shingle_sets import with_unshared_count
from offerlake.llm.tiles import MEMBER_COLUMNS
from offerlake.operators.components import connected_components
from offerlake.operators.skew import join_salted, look_up
from offerlake.sources.scratch import materialize

# Within-block passes need no replication, so their blocks are smaller by this factor.
_SMALL_BLOCKS = 8
# When the outliers fill this many tiles, the final step costs about as much as another pass.
_FALSE_POSITIVE_TILES = 2
# If a pass fails to halve the outliers, scale the stopping threshold by this factor per pass.
_PATIENCE = 16
# Maximum number of edges between cells for a single task. Larger graphs use iterative shuffles.
_EDGES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class SimilarityLinker:
    """Selects the sets to compare. `compare` determines every link, at the `similarity` threshold.

    `compare` takes tile rows, including their `shingles`, and returns `Tile.links` for each tile.
    Each side of a tile is limited to roughly `tile_sets` sets or `tile_shingles` shingles.

    Both public methods take a materialized DataFrame of `set_id`, `n_shingles`, `copies`, `keys`
    and `shingles`. Shingles that are unique to one set may be omitted from `shingles`.
    """

    similarity: Fraction
    compare: Callable[[DataFrame], DataFrame]
    tile_sets: int
    tile_shingles: int

    def components(self, sets: DataFrame) -> DataFrame:
        """Return the `component` of each linked `set_id`, identified by one of its member sets."""
        assigned = self._dealt(
            _get_unresolved_sets(self._apart(sets), 0), 0, _SMALL_BLOCKS
        )
        cells = materialize(
            self._within_blocks(sets, assigned).selectExpr("cell AS set_id", "root")
        )
        assigned = assigned.join(cells, "set_id", "left").withColumn(
            "cell", nvl("root", "set_id")
        )
        state = assigned.withColumn("component", F.col("cell"))
        edges = create_empty_df(sets.sparkSession, "a long, b long")
        merged = edges.toDF("cell", "joined")
        n_outliers = math.inf
        for iteration in count(1):
            unresolved = _get_unresolved_sets(state, iteration)
            prev_outliers = n_outliers
            n_outliers = unresolved.agg(F.max("strays")).first()[0]
            if n_outliers is None:
                break
            threshold_scale = (
                _PATIENCE ** (iteration - 1) if 2 * n_outliers > prev_outliers else 1
            )
            is_final_pass = (
                n_outliers <= self.tile_sets * _FALSE_POSITIVE_TILES * threshold_scale
            )
            if is_final_pass:
                links = self._across_blocks(sets, unresolved)
            else:
                state = self._dealt(unresolved, iteration, _SMALL_BLOCKS)
                links = self._within_blocks(sets, state)
            edges = edges.union(
                materialize(links.where("cell != root").drop("n_links").distinct())
            )
            merged = compute_components(edges).toDF("cell", "joined")
            if is_final_pass:
                break
            state = _with_component(self._with_reach_among(state, sets), merged)
        linked = _with_component(assigned, merged).where(
            "root IS NOT NULL OR joined IS NOT NULL"
        )
        return linked.select("set_id", "component")

    def link_counts(self, sets: DataFrame) -> DataFrame:
        """Return each linked `set_id` with `n_links`, the total copies of the sets it matches.

        Compares all candidate pairs.
        """
        links = self._across_blocks(sets, _get_unresolved_sets(self._apart(sets), 0))
        return links.groupBy("cell").sum("n_links").toDF("set_id", "n_links")

    def _apart(self, sets: DataFrame) -> DataFrame:
        """Initialize each set as its own cell, component and block."""
        ids = dict.fromkeys(["cell", "component", "block"], F.col("set_id"))
        return sets.withColumns({**ids, "reach": self._reach("size(shingles)")}).drop(
            "shingles"
        )

    def _reach(self, max_overlap: str) -> Column:
        """Return the maximum size of a matching set, given an overlap of at most `max_overlap`."""
        num, denom = self.similarity.as_integer_ratio()
        return expr(f"bigint({max_overlap}) * {num + denom} div {num} - n_shingles")

    def _with_reach_among(self, state: DataFrame, sets: DataFrame) -> DataFrame:
        """Tighten each `reach` bound by excluding shingles that no other set in `state` has."""
        active_sets = sets.join(state.select("set_id").hint("merge"), "set_id", "semi")
        bound = self._reach("size(shingles) - n_unshared").alias("reach")
        bounds = with_unshared_count(active_sets, active_sets, "shingles").select(
            "set_id", bound
        )
        return state.drop("reach").join(materialize(bounds), "set_id")

    def _dealt(
        self, unresolved: DataFrame, seed: int, split_factor: int = 1
    ) -> DataFrame:
        """Hash-partition each group (`party`) into as many `blocks` as its size requires."""
        load = greatest(
            F.count("*") / self.tile_sets, F.sum("n_shingles") / self.tile_shingles
        )
        groups = unresolved.groupBy("party").agg(
            F.count("*").alias("sets"), ceil(load * split_factor).alias("blocks")
        )
        sized = look_up(
            unresolved, groups.where("blocks > 1"), ["party"], "sets", F.col("set_id")
        )
        block_index = pmod(xxhash64("set_id", lit(seed), "party"), F.col("blocks"))
        block_id = xxhash64("party", block_index)
        return materialize(sized.fillna(1, "blocks").withColumn("block", block_id))

    def _within_blocks(self, sets: DataFrame, assigned: DataFrame) -> DataFrame:
        return self._compared(sets, assigned, F.col("block"))

    def _across_blocks(self, sets: DataFrame, unresolved: DataFrame) -> DataFrame:
        """Compare each set with all blocks of every group (`party`) that has a candidate for it.

        Large components get their own groups, so their sets need not be compared with each other.
        """
        is_large_component = F.col("main_holders") * _SMALL_BLOCKS > self.tile_sets
        group_key = xxhash64("party", when(is_large_component, F.col("component")))
        probes = self._dealt(unresolved.withColumn("party", group_key), 0)
        probes = probes.withColumn("key", explode("keys")).drop("keys")
        index = probes.groupBy("key", F.col("party").alias("other"), "blocks").agg(
            F.min("component").alias("lowest"),
            F.max("component").alias("highest"),
            F.min("n_shingles").alias("smallest"),
            F.max("reach").alias("farthest"),
        )
        key_counts = probes.groupBy("key").count()
        assigned = (
            join_salted(probes.drop("blocks"), index, key_counts, F.col("set_id"))
            .where("component != lowest OR component != highest")
            .where("reach >= smallest AND n_shingles <= farthest")
            .select("set_id", "cell", "block", "other", "blocks")
            .distinct()
        )
        block_indices = sequence(lit(0).cast("long"), F.col("blocks") - 1)
        other_blocks = explode(transform(block_indices, lambda i: xxhash64("other", i)))
        return self._compared(sets, assigned, other_blocks)

    def _compared(
        self, sets: DataFrame, assigned: DataFrame, other_block: Column
    ) -> DataFrame:
        rows = assigned.drop("n_shingles", "keys").join(sets.hint("merge"), "set_id")
        return self.compare(
            rows.withColumn("other_block", other_block).select(
                least("block", "other_block").alias("left_block"),
                greatest("block", "other_block").alias("right_block"),
                *MEMBER_COLUMNS,
                "shingles",
            )
        )


def compute_components(edges: DataFrame) -> DataFrame:
    """Compute connected components from materialized edges between integer node ids.

    Small graphs are processed in a single task to avoid a shuffle.
    """
    if edges.count() > _EDGES_PER_TASK:
        return materialize(connected_components(edges))
    return materialize(
        edges.coalesce(1).mapInArrow(
            _compute_local_components, "node long, component long"
        )
    )


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Union each tree with its smallest adjacent root and compress paths until convergence."""
    endpoints = [np.stack([batch["a"], batch["b"]]) for batch in batches]
    nodes, edges = np.unique_inverse(
        np.hstack([np.empty((2, 0), np.int64), *endpoints])
    )
    roots = np.arange(len(nodes))
    while (roots[edges[0]] != roots[edges[1]]).any():
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    yield pa.record_batch([nodes, nodes[roots]], ["node", "component"])


def _get_unresolved_sets(state: DataFrame, seed: int) -> DataFrame:
    """Return the sets with unresolved `keys` and the maximum outlier count (`strays`) of those keys.

    A set's group (`party`) is the minimum hash of any set it shares a key with, so near-duplicates
    usually get the same group. `main_holders` is the maximum number of sets its component has for
    any key where it is the largest component.
    """
    set_cols = ["set_id", "n_shingles", "reach", "cell", "component"]
    postings = state.select(*set_cols, "block", explode("keys").alias("key"))
    aggs = {
        "lead": (F.min, xxhash64("set_id", lit(seed))),
        "smallest": (F.min, "n_shingles"),
        "farthest": (F.max, "reach"),
        "first_block": (F.min, "block"),
        "last_block": (F.max, "block"),
    }
    unresolved_keys = (
        postings.groupBy("key", "component")
        .agg(
            F.count("*").alias("sets"),
            *(fn(col).alias(name) for name, (fn, col) in aggs.items()),
        )
        .groupBy("key")
        .agg(
            F.sum("sets").alias("holders"),
            F.max("sets").alias("largest"),
            max_by("component", "sets").alias("main"),
            *(fn(name).alias(name) for name, (fn, _) in aggs.items()),
        )
        .where(
            "holders > largest AND first_block != last_block AND smallest <= farthest"
        )
        .drop("first_block", "last_block")
    )
    return materialize(
        look_up(
            postings.drop("block"), unresolved_keys, ["key"], "holders", F.col("set_id")
        )
        .where("reach >= smallest AND n_shingles <= farthest")
        .groupBy(set_cols)
        .agg(
            collect_list("key").alias("keys"),
            F.min("lead").alias("party"),
            expr("max(holders - largest) AS strays"),
            expr("max(if(component = main, largest, 0)) AS main_holders"),
        )
    )


def _with_component(state: DataFrame, merged: DataFrame) -> DataFrame:
    """Assign each set its cell's component. A cell fits in one block, so no join key is hot."""
    return state.join(merged, "cell", "left").withColumn(
        "component", nvl("joined", "cell")
    )

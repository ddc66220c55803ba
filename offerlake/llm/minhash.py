"""Near-duplicate detection with MinHash LSH, verifying candidate pairs by exact Jaccard similarity.

For most documents only the band keys are shuffled, and their number is independent of text length.
Shingles are recomputed for documents that share a band with another. Buckets are not capped:
`linking` splits large buckets across tasks and skips only pairs that are otherwise connected.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from offerlake.llm.linking import SimilarityLinker
from offerlake.llm.shingle_sets import (
    SummaryFunction,
    build_shingle_rows,
    deduplicate_sets,
    select_keyed_texts,
    filter_by_document_keys,
    shuffles_released,
    with_representative,
    with_shingles,
    with_unshared_count,
)
from offerlake.llm.sketching import MAX_BINS, band_keys, sketch_sets
from offerlake.llm.tiles import LINK_SCHEMA, TILE, Tile
from offerlake.sources.scratch import materialize, materialize_job_result


@dataclass(frozen=True)
class MinHashDedup:
    """Links documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than `shingle_words`
    words forms a single shingle. Each sketch has `bands` bands of `band_bins` bins. There are no
    false positives, and `miss_chance` estimates the false negative rate. `block_sets` and
    `block_shingles` only affect task size: they are approximate limits on the number of sets and
    shingles per block.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_bins: int = 5
    seed: int = 0
    block_sets: int = 1024
    block_shingles: int = 2_000_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_bins) < 1
        ):
            raise ValueError(
                "need 0 < threshold <= 1, and at least one word, band and bin"
            )
        if self.bands * self.band_bins > MAX_BINS:
            raise ValueError(f"a sketch has {MAX_BINS} bins at most")

    @property
    def miss_chance(self) -> float:
        """Approximate probability that a pair exactly at the threshold shares no band."""
        return (1 - self.threshold**self.band_bins) ** self.bands

    def components(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

        `component_id` is the smallest ID in the row's connected component, and `kept` is true for
        rows with that ID. Null texts and texts without words have no shingles and no links.
        Duplicate rows are linked like any identical texts and get the same result. `component_id`
        is null only if every ID in the component is null. Texts are never truncated, other columns
        are ignored, and empty input produces empty output.
        """
        return self._labelled(docs).selectExpr(
            "document.doc_id",
            "n_shingles",
            "first.doc_id AS component_id",
            "document.doc_id <=> first.doc_id AS kept",
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the representative row of each connected component, unchanged."""
        return filter_by_document_keys(
            docs, self._labelled(docs).where("document = first")
        )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _labelled(self, docs: DataFrame) -> DataFrame:
        with shuffles_released(docs.sparkSession):
            return materialize_job_result(
                docs.sparkSession, lambda: self._label(select_keyed_texts(docs))
            )

    def _label(self, texts: DataFrame) -> DataFrame:
        """Return each text's `document` key, `n_shingles` and component representative, `first`."""
        shingle_rows = build_shingle_rows(texts, self.shingle_words, self._banding())
        sets = materialize(
            deduplicate_sets(shingle_rows, "summary").withColumnRenamed(
                "summary", "keys"
            )
        )
        band_matches = with_unshared_count(sets, sets, "keys").where(
            col("n_unshared") < self.bands
        )
        candidates = with_shingles(
            band_matches.drop("digest", "n_unshared"), texts, self.shingle_words
        )

        linker = SimilarityLinker(
            self._ratio, self._confirmed, self.block_sets, self.block_shingles
        )
        labelled = with_representative(
            shingle_rows, sets, linker.components(candidates)
        )
        return labelled.selectExpr(
            "document", "n_shingles", "nvl(first, document) AS first"
        )

    def _banding(self) -> SummaryFunction:
        bands = self.bands
        bins = self.bands * self.band_bins
        seed = self.seed
        return lambda sets: list(band_keys(sketch_sets(sets, bins, seed), bands))

    def _confirmed(self, tiles: DataFrame) -> DataFrame:
        """Verify each tile's candidate pairs by exact set intersection and return their links."""
        threshold = self._ratio

        def verify_candidates(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("set_id")
            tile = Tile(rows)
            core_size, core_overlaps, shared_diffs = tile.relative_to_core(
                rows["shingles"]
            )
            return tile.links(
                tile.by_pair(core_overlaps) - core_size + shared_diffs, threshold
            )

        return tiles.groupBy(*TILE).applyInArrow(verify_candidates, LINK_SCHEMA)

"""An exact Jaccard self-join on word shingles, using vertical partitioning.

Based on Rong et al., "Fast and scalable distributed set similarity joins for big data analytics"
(ICDE 2017). The global shingle ordering, here by hash, is partitioned into *fragments*, which
splits every set into segments. Overlaps are counted per fragment and summed per pair, and every
link between distinct sets is determined by that sum.

Four exact filters prune the candidate pairs:

1. Identical sets are deduplicated into one set with a copy count.
2. A set with too many unique shingles cannot match any other. For most documents a prefix of the
   ordering is enough to detect this, so their remaining shingles are never shuffled.
3. Linked sets must share one of their rarest shingles and be of similar size.
4. Sets that are already connected need not be compared; see `linking`.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    nvl,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
)

from offerlake.llm import overlaps
from offerlake.llm.linking import SimilarityLinker, compute_components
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
from offerlake.llm.tiles import LINK_SCHEMA, TILE
from offerlake.operators.skew import look_up
from offerlake.sources.scratch import materialize, materialize_job_result


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. A text with fewer than
    `shingle_words` words forms a single shingle. The other settings only affect task size: a block
    holds at most roughly `block_sets` sets or `block_shingles` shingles.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    fragments: int = 4
    block_sets: int = 1024
    block_shingles: int = 2_000_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.fragments) < 1:
            raise ValueError(
                "need 0 < threshold <= 1, and at least one word and one fragment"
            )

    def components(self, docs: DataFrame, count_links: bool = False) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id` for each input row.

        `component_id` is the smallest id in the row's connected component, including its own. With
        `count_links`, `n_links` is the number of other rows directly linked to it. Unlike finding
        components, this requires comparing every pair in a group of near-duplicates.

        A text that is null or has no words has an empty set and no links. Repeated rows are linked
        like any other duplicates, and `component_id` is null only if all ids in the component are
        null. Texts are never truncated, other columns are ignored, and empty input returns no rows.
        """
        return self._labelled(
            select_keyed_texts(docs), count_links=count_links
        ).selectExpr(
            "document.doc_id",
            "n_shingles",
            "nvl(first, document).doc_id AS component_id",
            *(["nvl(n_links, 0) AS n_links"] if count_links else []),
        )

    def deduplicate(
        self, docs: DataFrame, former_texts: DataFrame | None = None
    ) -> DataFrame:
        """Return the representative row of each connected component, unchanged.

        `former_texts` (`doc_id`, `text`) holds the original text of documents trimmed by an earlier
        step. Documents are also linked through these texts, so that what remains of a trimmed
        near-duplicate is removed as well.
        """
        texts = select_keyed_texts(docs)
        if former_texts is not None:
            # This key sorts after its own document's key, so it never represents a component.
            former_key = col("document").withField("unnamed", lit(True))
            with_ids = former_texts.where("doc_id IS NOT NULL")
            texts = texts.union(
                select_keyed_texts(with_ids).withColumn("document", former_key)
            )
        labelled = self._labelled(texts, has_former=former_texts is not None)
        representatives = labelled.where("nvl(first, document) = document")
        if former_texts is not None:
            representatives = _merge_component_representatives(
                representatives, labelled
            )
        return filter_by_document_keys(docs, representatives.select("document"))

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _labelled(self, texts: DataFrame, **options: bool) -> DataFrame:
        """Return each text's `document` key, `n_shingles`, `component` and, if linked, `first`."""
        with shuffles_released(texts.sparkSession):
            return materialize_job_result(
                texts.sparkSession, lambda: self._join(texts, **options)
            )

    def _join(
        self, texts: DataFrame, count_links: bool = False, has_former: bool = False
    ) -> DataFrame:
        rows = build_shingle_rows(texts, self.shingle_words, self._leading_part())
        # Tag versions so that shingles shared only by a text and its former text count as unshared.
        tag = (
            expr("xxhash64(document.doc_id) ^ -int(document.unnamed)")
            if has_former
            else None
        )
        sets = materialize(
            with_unshared_count(deduplicate_sets(rows), rows, "summary", tag)
        )
        candidates = sets.where(col("n_unshared") <= self._slack()).drop(
            "digest", "n_unshared"
        )
        ordered = materialize(
            self._ordered(with_shingles(candidates, texts, self.shingle_words))
        )

        linker = SimilarityLinker(
            self._ratio, self._links, self.block_sets, self.block_shingles
        )
        labelled = with_representative(rows, sets, linker.components(ordered))
        if count_links:
            counts = sets.join(
                linker.link_counts(ordered), "set_id", "left"
            ).selectExpr(
                "digest", "copies AS weight", "nvl(n_links, 0) + copies - 1 AS n_links"
            )
            counts = counts.where("n_links > 0")
            labelled = look_up(labelled, counts, ["digest"], "weight", col("set_id"))
        return labelled.drop("digest", "set_id")

    def _leading_part(self) -> SummaryFunction:
        """Return a function that extracts each set's prefix in hash order.

        The prefix covers twice the fraction of shingles that may go unmatched, which is enough to
        prune any set in which half of the shingles are unique.
        """
        prefix_fraction = min(2 * (1 - self._ratio), 1)
        max_hash = np.uint64(max(int(prefix_fraction * 2**64) - 1, 0))
        return lambda sets: [
            hashes[: hashes.searchsorted(max_hash, "right")] for hashes in sets
        ]

    def _slack(self) -> Column:
        """Return the maximum number of a set's shingles that a matching set may be missing."""
        max_distance = 1 - self._ratio
        return expr(
            f"n_shingles * {max_distance.numerator} div {max_distance.denominator}"
        )

    def _ordered(self, whole: DataFrame) -> DataFrame:
        """Return the candidate sets with only their shared `shingles`, rarest first.

        `keys` holds those of a set's `slack + 1` rarest shingles that also occur in other sets.
        """
        cols = ["set_id", "n_shingles", "copies"]
        postings = whole.select(*cols, explode("shingles").alias("shingle"))
        frequencies = postings.groupBy("shingle").count().where("count > 1")
        shared = look_up(postings, frequencies, ["shingle"], "count", col("set_id"))
        by_rarity = sort_array(collect_list(struct("count", "shingle")))["shingle"]
        ordered = (
            shared.where("count IS NOT NULL")
            .groupBy(*cols)
            .agg(by_rarity.alias("shingles"))
        )
        n_keys = (self._slack() + 1 - (col("n_shingles") - size("shingles"))).cast(
            "int"
        )
        return ordered.where(n_keys > 0).withColumn(
            "keys", F.slice("shingles", 1, n_keys)
        )

    def _links(self, tiles: DataFrame) -> DataFrame:
        """Count overlaps per tile and fragment, then link pairs based on their total overlap."""
        threshold = self._ratio

        def get_segment(fragment: Column) -> Column:
            def is_in_fragment(shingle: Column) -> Column:
                scaled = shiftrightunsigned(shingle, 32) * self.fragments
                return shiftrightunsigned(scaled, 32) == fragment

            return F.filter("shingles", is_in_fragment)

        segment_array = transform(
            sequence(lit(0), lit(self.fragments - 1)), get_segment
        )
        segments = tiles.select(
            "*", posexplode(segment_array).alias("fragment", "segment")
        )
        by_fragment = segments.drop("shingles").groupBy(*TILE, "fragment")
        partials = by_fragment.applyInArrow(
            overlaps.count_in_fragment, overlaps.PARTIAL_SCHEMA
        )
        return partials.groupBy(*TILE).applyInArrow(
            lambda table: overlaps.aggregate_overlap_links(table, threshold),
            LINK_SCHEMA,
        )


def _merge_component_representatives(
    representatives: DataFrame, labelled: DataFrame
) -> DataFrame:
    """Merge the components of each document's current and former text.

    Return one representative for each resulting component.
    """
    texts = labelled.selectExpr("document.*", "first", "component")
    former = texts.where("unnamed AND doc_id IS NOT NULL AND first IS NOT NULL")
    current = (
        texts.where("NOT unnamed").selectExpr("doc_id", "component AS b").distinct()
    )
    prior = former.selectExpr("doc_id", "component AS a").distinct()
    edges = materialize(
        prior.join(current.hint("merge"), "doc_id").where("a != b").drop("doc_id")
    )
    merged = compute_components(edges).toDF("component", "joined").hint("merge")
    groups = representatives.join(merged, "component", "left").groupBy(
        nvl("joined", "component")
    )
    return groups.agg(F.min("document").alias("document"))

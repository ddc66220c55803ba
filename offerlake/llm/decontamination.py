"""Benchmark contamination detection using a prefix-filtered set similarity join.

Each window of a benchmark item is a set of positional shingles. Text that contains `needed` of a
window's `n` shingles must contain at least one of any `n - needed + 1` of them, so only that many
are joined, choosing the rarest in the corpus. A matching shingle determines the window's candidate
position. If the window is within the document's bounds, the match is verified on the actual words.

The corpus is scanned twice and never shuffled. Only a fixed-size Bloom filter of the benchmark is
broadcast. Its false positive rate is about 1% with 3 million distinct benchmark shingles and 7% with
10 million; false positives slow down the join but do not affect the result.

Items often share an identical instruction, so each window identifies its items by their count and
hash (`item_set`). Item ids are collected once for all documents that match the same item sets.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrow_udf,
    asc_nulls_first,
    bit_or,
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from offerlake.functions.lists import let
from offerlake.llm.documents import document_key, pack_rows, unpack_rows, text_or_empty
from offerlake.llm.expressions import merge_overlaps
from offerlake.llm.words import ALPHANUMERIC, TokenizedTexts, offsets, iter_text_chunks
from offerlake.operators.skew import join_salted, look_up
from offerlake.sources.scratch import materialize

# The Bloom filter has 2 ** 20 64-bit cells (8 MB), regardless of the number of shingles.
SIEVE_CELL_BITS = 20

_PROBES_SCHEMA = (
    "array<struct<shingle:long, position:long, words_before:long, context:binary>>"
)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    containment: float = 1.0,
    about_items: Callable[[Column], list[Column]] = lambda ids: [ids.alias("item_ids")],
) -> DataFrame:
    """Find spans in each document (`doc_id`, `text`) that match a benchmark item (`item_id`, `text`).

    Words are runs of letters and digits, with A-Z lowercased. A window is `window_words` consecutive
    words of an item, or the whole item if shorter. It matches an equally long document span that
    contains at least the fraction `containment` of its shingles at the same positions; a value of 1
    requires an exact match.

    Returns one row per input row, including duplicates and null ids: `doc_id`, `n_words`, the
    matched word `spans` (zero-based, end exclusive), their total length `n_hit`, and the sorted,
    distinct, non-null `item_ids`. `about_items` can replace that list with smaller summary columns
    before it is joined back to the document rows.

    Null or empty text has no words, and such an item has no windows. An empty benchmark matches
    nothing, and empty input gives empty output. Text is never truncated; other columns are ignored.
    """
    doc_spans, members = _find_contaminated_spans(
        docs, benchmark, window_words, shingle_words, containment
    )
    doc_spans = materialize(doc_spans.withColumn("combination", xxhash64("item_sets")))
    items = _items(doc_spans, members).select(
        "combination", "rows", *about_items(col("item_ids"))
    )
    enriched = look_up(
        doc_spans.drop("item_sets"), items, ["combination"], "rows", col("row")
    )
    return enriched.drop("row", "combination", "rows")


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, **match_options: float
) -> DataFrame:
    """Drop the rows of `docs` that contain a benchmark passage and return the rest unchanged."""
    keyed_docs = docs.select(document_key().alias("doc_id"), "text")
    matches, _ = _find_contaminated_spans(keyed_docs, benchmark, **match_options)
    matches = materialize(
        matches.where("n_hit > 0").select(col("doc_id").alias("document"))
    )
    return unpack_rows(
        pack_rows(docs, document=document_key()).join(matches, "document", "left_anti")
    )


def _find_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    containment: float = 1.0,
) -> tuple[DataFrame, DataFrame]:
    """Return the spans and `item_sets` per `row`, and the mapping from `item_set` to `item_id`."""
    if not 0 < containment <= 1 or not 1 <= shingle_words <= window_words:
        raise ValueError(
            "need 0 < containment <= 1 and 1 <= shingle_words <= window_words"
        )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    item_windows = _build_item_windows(benchmark, window_words)
    windows = materialize(_deduplicate_windows(item_windows, shingle_words))
    widths = sorted(row.width for row in windows.select("width").distinct().collect())
    shingles = windows.select("*", posexplode("shingles").alias("offset", "shingle"))
    frequencies = _count_shingle_frequencies(texts, _BloomFilter.of(shingles, widths))
    prefixes = materialize(
        _build_prefix_index(shingles, frequencies, Fraction(str(containment)))
    )

    scanned = _build_probes(
        texts, _BloomFilter.of(prefixes, widths), window_words, shingle_words
    )
    scanned = materialize(scanned.withColumn("row", monotonically_increasing_id()))
    matches = (
        _match_windows(scanned, prefixes)
        .groupBy("row")
        .agg(
            merge_overlaps(sort_array(collect_set(struct("start", "end")))).alias(
                "spans"
            ),
            sort_array(collect_set("item_set")).alias("item_sets"),
        )
    )
    spans = coalesce("spans", array())
    n_hit = aggregate(
        spans, lit(0), lambda total, span: total + span["end"] - span["start"]
    )
    doc_spans = scanned.join(matches, "row", "left").select(
        "row",
        "doc_id",
        "n_words",
        n_hit.cast("long").alias("n_hit"),
        spans.alias("spans"),
        coalesce("item_sets", array()).alias("item_sets"),
    )
    representative_windows = windows.groupBy("item_set").agg(
        F.min("words").alias("words")
    )
    return doc_spans, representative_windows.join(item_windows, "words").drop("words")


def _items(doc_spans: DataFrame, members: DataFrame) -> DataFrame:
    """Return the row count (`rows`) and `item_ids` for each `combination` of item sets."""
    item_sets = doc_spans.groupBy("combination", "item_sets").agg(
        count("*").alias("rows")
    )
    item_sets = item_sets.select(
        "combination", "rows", explode_outer("item_sets").alias("item_set")
    )
    join_sizes = item_sets.groupBy("item_set").agg(
        F.sum("item_set.items").alias("count")
    )
    return (
        join_salted(item_sets, members, join_sizes, col("combination"), "left")
        .groupBy("combination", "rows")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )


@dataclass(frozen=True)
class _BloomFilter:
    """A Bloom filter applied to shingles before the join: no false negatives, few false positives."""

    cells: Broadcast
    widths: list[int]

    @staticmethod
    def of(shingles: DataFrame, widths: list[int]) -> _BloomFilter:
        bits = expr(
            "shiftleft(1L, int(shingle & 63)) | shiftleft(1L, int(shingle >> 6 & 63))"
        )
        cell = shiftrightunsigned("shingle", 64 - SIEVE_CELL_BITS).alias("cell")
        cell_masks = shingles.groupBy(cell).agg(bit_or(bits).alias("bits")).toArrow()
        cells = np.zeros(1 << SIEVE_CELL_BITS, np.int64)
        cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
        return _BloomFilter(
            shingles.sparkSession.sparkContext.broadcast(cells.view(np.uint64)), widths
        )

    def passing(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starting word index, width and hash of each filter hit, sorted by index."""
        hits_by_width = [np.empty((3, 0), np.int64)]
        for width in self.widths:
            shingles = words.shingles(width)
            cells = self.cells.value[(shingles >> 64 - SIEVE_CELL_BITS).view(np.int64)]
            both_bits_set = (
                (cells >> (shingles & 63)) & (cells >> (shingles >> 6 & 63)) & 1
            )
            idx = np.flatnonzero(
                both_bits_set.astype(bool) & (words.remaining >= width)
            )
            hits_by_width.append(
                np.stack([idx, np.full(len(idx), width), shingles[idx].view(np.int64)])
            )
        hits = np.concatenate(hits_by_width, axis=1)
        return tuple(hits[:, np.argsort(hits[0])])


def _build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one (`item_id`, `words`) row per distinct sliding window of each item."""

    def sliding_windows(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - window_words + 1, lit(1)))
        return transform(starts, lambda start: F.slice(words, start, window_words))

    lowercased = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    windows = let(regexp_extract_all(lowercased, lit(ALPHANUMERIC), 0), sliding_windows)
    item_windows = benchmark.select("item_id", explode(windows).alias("words"))
    return item_windows.where(size("words") > 0).distinct()


def _deduplicate_windows(item_windows: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per distinct window with its `words`, `item_set` and ordered `shingles`."""

    @arrow_udf("array<long>")
    def hash_shingles(passages: pa.Array) -> pa.Array:
        words = TokenizedTexts(
            passages.cast(pa.large_binary()).to_pylist(), ALPHANUMERIC
        )
        width = np.minimum(words.counts, shingle_words)
        by_width = np.stack([words.shingles(w + 1) for w in range(shingle_words)])
        idx = np.flatnonzero(words.remaining >= width[words.owner])
        shingles = by_width[width[words.owner[idx]] - 1, idx].view(np.int64)
        return pa.ListArray.from_arrays(offsets(words.counts - width + 1), shingles)

    item_set = struct(
        count("*").alias("items"), bit_xor(xxhash64("item_id")).alias("hash")
    )
    return (
        item_windows.groupBy("words")
        .agg(item_set.alias("item_set"))
        .withColumn("width", least(size("words"), lit(shingle_words)))
        .withColumn("shingles", hash_shingles(array_join("words", " ")))
    )


def _count_shingle_frequencies(
    texts: DataFrame, bloom_filter: _BloomFilter
) -> DataFrame:
    """Count corpus-wide occurrences of each shingle that passes the Bloom filter."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                _, _, shingles = bloom_filter.passing(
                    TokenizedTexts(chunk, ALPHANUMERIC, lower=True)
                )
                yield pa.record_batch(
                    [*np.unique_counts(shingles)], ["shingle", "frequency"]
                )

    counts = texts.select("text").mapInArrow(
        count_shingles, "shingle long, frequency long"
    )
    return counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))


def _build_prefix_index(
    shingles: DataFrame, frequencies: DataFrame, containment: Fraction
) -> DataFrame:
    """Select each window's rarest shingles, enough that any match must contain at least one."""
    ceil_numerator = (
        size("shingles") * containment.numerator + containment.denominator - 1
    )
    by_frequency = Window.partitionBy("words").orderBy(
        asc_nulls_first("frequency"), "offset"
    )
    return (
        shingles.join(frequencies, "shingle", "left")
        .withColumn("needed", floor(ceil_numerator / containment.denominator))
        .withColumn("rank", row_number().over(by_frequency))
        .where("rank <= size(shingles) - needed + 1 AND frequency > 0")
        .select("shingle", "offset", "words", "width", "needed", "item_set")
    )


def _build_probes(
    texts: DataFrame, bloom_filter: _BloomFilter, window_words: int, shingle_words: int
) -> DataFrame:
    """Return each document's Bloom filter hits, with the surrounding text a window could cover."""

    def extract_probes(words: TokenizedTexts) -> pa.StructArray:
        idx, width, shingles = bloom_filter.passing(words)
        # A shingle shorter than `shingle_words` is a whole window, so it needs no extra context.
        radius = np.where(width == shingle_words, window_words - width, 0)
        words_before = np.minimum(radius, words.position[idx])
        last_idx = idx + np.minimum(width + radius, words.remaining[idx]) - 1
        contexts = [
            words.data[a:b]
            for a, b in zip(words.starts[idx - words_before], words.ends[last_idx])
        ]
        probes = pa.StructArray.from_arrays(
            [
                shingles,
                words.position[idx],
                words_before,
                pa.array(contexts, pa.binary()),
            ],
            ["shingle", "position", "words_before", "context"],
        )
        probe_offsets = offsets(
            np.bincount(words.owner[idx], minlength=len(words.counts))
        )
        columns = [words.counts, pa.ListArray.from_arrays(probe_offsets, probes)]
        return pa.StructArray.from_arrays(columns, ["n_words", "probes"])

    @arrow_udf(f"struct<n_words:long, probes:{_PROBES_SCHEMA}>")
    def scan_batch(batch: pa.Array) -> pa.Array:
        chunks = (
            TokenizedTexts(chunk, ALPHANUMERIC, lower=True)
            for chunk in iter_text_chunks(batch)
        )
        return pa.concat_arrays([extract_probes(words) for words in chunks])

    return texts.select("doc_id", scan_batch("text").alias("scan")).select(
        "doc_id", "scan.*"
    )


def _match_windows(scanned: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join probes to prefixes, keep windows within the document's bounds, and verify the words.

    A passage may appear in a large part of the corpus, so the join is salted: shingles with more
    probes are spread across more tasks.
    """
    probes = scanned.select("row", "n_words", inline("probes"))
    counts = (
        scanned.select(explode("probes.shingle").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    length, width = size("words"), col("width")
    start = (col("position") - col("offset")).cast("int")
    in_bounds = (
        (length <= col("n_words")) & (start >= 0) & (start + length <= col("n_words"))
    )

    def count_matching_shingles(doc_words: Column) -> Column:
        def matches_at(i: Column) -> Column:
            return F.slice(doc_words, i, width) == F.slice("words", i, width)

        return size(F.filter(sequence(lit(1), length - width + 1), matches_at))

    context = regexp_extract_all(col("context").cast("string"), lit(ALPHANUMERIC), 0)
    n_skipped = (col("words_before") - col("offset")).cast("int")
    overlap = when(
        n_skipped >= 0,
        let(F.slice(context, n_skipped + 1, length), count_matching_shingles),
    )
    return (
        join_salted(probes, prefixes, counts, struct("row", "position"))
        .where(in_bounds & (overlap >= col("needed")))
        .select("row", start.alias("start"), (start + length).alias("end"), "item_set")
    )

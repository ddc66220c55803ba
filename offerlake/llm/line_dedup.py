"""Deduplication of repeated runs of lines by winnowing, using only Spark expressions.

Winnowing is from Schleimer, Wilkerson and Aiken (SIGMOD 2003). A *window* is the shortest run
starting at a given line that is long enough to remove, and its *fingerprint* is its line with the
minimum hash. A duplicate run contains a full window, so all its occurrences share a fingerprint.

A self-join on the fingerprint would be quadratic for common lines. Instead, each occurrence of a
shared fingerprint is extended in both directions, up to the window length, and joined to the
earliest occurrence with the same extension. Longer runs are built by merging overlapping matches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from offerlake.functions.lists import let
from offerlake.llm.documents import document_key, pack_rows, unpack_rows, text_or_empty
from offerlake.llm.expressions import merge_overlaps
from offerlake.operators.skew import look_up
from offerlake.sources.scratch import materialize, materialize_job_result

_WHITE_SPACE = " \t\r\v\f"


@dataclass(frozen=True)
class LineDedup:
    """Removes repeats of any run of at least `min_lines` lines or `min_chars` characters.

    Lines are trimmed and compared by 64-bit hash and length, with one extra character counted for
    the line break. Blank lines are ignored and do not break a run. With the defaults, any passage
    of over 50 words on its own lines meets the threshold.
    """

    min_lines: int = 3
    min_chars: int = 100

    def apply(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate runs from `text`, preserving all rows and columns of `docs`.

        Adds or replaces `removed_runs` (zero-based line numbers, end exclusive) and
        `n_removed_lines`. The first occurrence of every line is kept, ordering by `doc_id` (nulls
        last) and then by position in the text. Rows with the same id and text are treated as one
        document and get the same result. Null and empty texts are unchanged, long texts are never
        truncated, and empty input gives empty output.
        """
        # Removals grow with the corpus, so avoid broadcasting them even when they are small.
        removals = materialize_job_result(
            docs.sparkSession, lambda: self._removals(docs)
        )
        rows = pack_rows(docs, document=document_key())
        rows = rows.join(removals.hint("merge"), "document", "left")

        runs = coalesce("runs", array())
        removed = flatten(
            transform(runs, lambda run: sequence(run["start"], run["end"] - 1))
        )

        def drop_duplicate_lines(lines: Column) -> Column:
            retained = array_except(transform(lines, lambda _, i: i), removed)
            return array_join(transform(retained, lambda i: lines[i]), "\n")

        text = col("row.text").cast("string")
        cleaned = let(split(text, "\n"), drop_duplicate_lines)
        return unpack_rows(
            rows,
            text=when(col("runs").isNull(), text).otherwise(cleaned),
            n_removed_lines=size(removed).cast("long"),
            removed_runs=runs,
        )

    def _removals(self, docs: DataFrame) -> DataFrame:
        fingerprints = materialize(self._fingerprints(docs))
        return _find_duplicate_runs(materialize(self._extensions(fingerprints)))

    @property
    def _match_lines(self) -> int:
        """Maximum match length in lines. At least two, so that matches can overlap and merge."""
        return max(self.min_lines, 2)

    def _is_long(self, run: Column) -> Column:
        return (size(run) >= self.min_lines) | (_count_chars(run) >= self.min_chars)

    def _fingerprints(self, docs: DataFrame) -> DataFrame:
        """Return each fingerprint with its context lines (`around`) and index in them (`at`)."""

        def find_min_index(window: Column) -> Column:
            """Return the index of the window's minimum hash, or null if too little text remains."""
            lengths = sequence(lit(1), size(window))
            length = array_min(
                F.filter(lengths, lambda n: self._is_long(F.slice(window, 1, n)))
            )
            min_hash = array_min(F.slice(window["hash"], 1, length))
            return array_position(window["hash"], min_hash).cast("int") - 1

        def winnow(lines: Column) -> Column:
            def select_line_index(_: Column, i: Column) -> Column:
                return i + let(F.slice(lines, i + 1, self.min_lines), find_min_index)

            def build_fingerprint(i: Column) -> Column:
                offset = least(i, lit(self._match_lines - 1))
                context = F.slice(lines, i - offset + 1, offset + self._match_lines)
                return struct(
                    lines[i]["hash"].alias("fingerprint"), offset.alias("at"), context
                )

            indices = array_distinct(array_compact(transform(lines, select_line_index)))
            return transform(indices, build_fingerprint)

        lines = transform(
            transform(
                split(text_or_empty(), "\n"), lambda x: btrim(x, lit(_WHITE_SPACE))
            ),
            lambda line, line_number: struct(
                line_number.alias("number"),
                xxhash64(line).alias("hash"),
                (F.length(line) + 1).alias("chars"),
            ),
        )
        fingerprints = let(F.filter(lines, lambda line: line["chars"] > 1), winnow)
        return docs.select(document_key().alias("document"), "text").select(
            "document", inline(fingerprints).alias("fingerprint", "at", "around")
        )

    def _extensions(self, fingerprints: DataFrame) -> DataFrame:
        """Extend each recurring fingerprint into all runs that meet the length threshold."""
        recurring = fingerprints.groupBy("fingerprint").count().where("count > 1")
        joined = look_up(
            fingerprints, recurring, ["fingerprint"], "count", col("document")
        )
        runs = [
            when(
                col("at") >= left,
                F.slice("around", col("at") - left + 1, left + 1 + right),
            )
            for left in range(self._match_lines)
            for right in range(self._match_lines - left)
        ]
        run = col("run")
        return (
            joined.where("count IS NOT NULL")
            .select("document", explode(array_distinct(array(*runs))).alias("run"))
            .where(self._is_long(run))
            .select(
                xxhash64(run["hash"]).alias("hash"),
                _count_chars(run).alias("chars"),
                struct("document", array_min(run["number"]).alias("start")).alias(
                    "position"
                ),
                (array_max(run["number"]) + 1).alias("end"),
            )
        )


def get_original_texts(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return `doc_id` and `text` for the `originals` that appear in `docs` with lines removed.

    Null ids and ids that map to multiple distinct texts in `docs` are excluded.
    """
    line_hashes = transform(split(text_or_empty(), "\n"), lambda line: xxhash64(line))
    remaining = (
        docs.select("doc_id", line_hashes.alias("lines"))
        .groupBy("doc_id")
        .agg(F.min("lines").alias("remaining"), F.max("lines").alias("other"))
        .where("remaining = other")
    )

    def has_removed_lines(original_hashes: Column) -> Column:
        is_subset = size(array_except("remaining", original_hashes)) == 0
        return (size(original_hashes) > size("remaining")) & is_subset

    joined = originals.select("doc_id", "text").join(remaining.hint("merge"), "doc_id")
    return joined.where(let(line_hashes, has_removed_lines)).select("doc_id", "text")


def _count_chars(run: Column) -> Column:
    return aggregate(run, lit(0), lambda acc, line: acc + line["chars"])


def _find_duplicate_runs(extensions: DataFrame) -> DataFrame:
    """Return each document's merged `runs` of lines that duplicate an earlier occurrence."""
    earliest = extensions.groupBy("hash", "chars").agg(
        F.min("position").alias("earliest"), count("*").alias("count")
    )
    joined = look_up(
        extensions,
        earliest.where("count > 1"),
        ["hash", "chars"],
        "count",
        col("position"),
    )
    spans = sort_array(collect_set(struct("position.start", "end")))
    duplicates = joined.where("position > earliest")
    return duplicates.groupBy("position.document").agg(
        merge_overlaps(spans).alias("runs")
    )

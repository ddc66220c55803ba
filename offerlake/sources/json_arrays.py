"""Read JSON array files in parallel without loading a whole file into memory.

Spark's JSON reader assigns such a file to a single task, which materialises the whole array. The
text reader can split a file into byte ranges and supports every file system Spark is configured
for, so the files are read as text with the closing brace as the line separator.

The first pass computes each range's change in nesting depth. This gives each range's initial parser
state and shows whether its file is balanced. The second pass splits the ranges of balanced files at
the commas between elements. Elements that span any number of ranges are reassembled by shuffling
only their fragments. Parsing the elements themselves is left to Spark.
"""

from __future__ import annotations

import re
from codecs import BOM_UTF8
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    btrim,
    col,
    collect_list,
    every,
    expr,
    lit,
    sort_array,
    struct,
    try_validate_utf8,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from offerlake.frames import create_local_df
from offerlake.session import clone_session
from offerlake.sources.folder import FileInfo, Folder
from offerlake.sources.scratch import materialize

RANGE_BYTES = 16 << 20
# Range states are broadcast, so the range size is increased as needed to cap their count.
MAX_RANGES = 100_000

_STATE_DELTA_TYPE = pa.struct(
    dict.fromkeys(["nesting", "comma_depth", "commas"], pa.int64())
    | {"is_sound": pa.bool_()}
)
_RANGE_SCHEMA = pa.schema(
    {"file_name": pa.string(), "effects": pa.list_(_STATE_DELTA_TYPE)}
    | dict.fromkeys(["file_size", "offset", "size", "quotes"], pa.int64())
)
_FRAGMENT_SCHEMA = """
    file_name string, position long, offset long, stretch long, whole boolean, body binary
"""
_WHITE_SPACE = b" \t\r\n"
_IS_DELIMITER = bytes(code in b'"[]{},' for code in range(256))
_MAY_FOLLOW_STRING = np.array([code in b",:]}" + _WHITE_SPACE for code in range(256)])
# The reader strips any byte order mark, and a brace is appended to every chunk, even the last.
_BYTES_NOT_SEEN = (-1, len(BOM_UTF8) - 1)


def array_elements(
    spark: SparkSession, files: Sequence[FileInfo], range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Return each element's `file_name`, `position` and text (`body`). File names must be unique.

    A file is a valid array if and only if each body is a single JSON value. A file with unbalanced
    brackets or quotes yields one null body. A body that is not valid UTF-8 is also null.
    """
    file_names_df = create_local_df(
        spark, "file_name string", [{"file_name": file.name} for file in files]
    )
    placeholders_df = file_names_df.selectExpr(
        "file_name", "0L AS position", "string(NULL) AS body"
    )
    range_bytes = max(range_bytes, sum(file.length for file in files) // MAX_RANGES)
    candidate_files = [
        file
        for file in files
        if file.length <= range_bytes or _may_be_terminated(spark, file)
    ]
    if not candidate_files:
        return placeholders_df

    chunks_df = _read_chunks(spark, candidate_files, range_bytes)
    start_states_df = materialize(_get_range_start_states(chunks_df), spark)
    split_df = chunks_df.join(
        broadcast(start_states_df), ["file_name", "offset"]
    ).mapInArrow(_split_elements, _FRAGMENT_SCHEMA)
    body_text = col("body").cast("string")
    body_text = when(col("whole"), try_validate_utf8(body_text)).otherwise(body_text)
    fragments_df = materialize(split_df.withColumn("body", body_text), spark)

    sorted_fragments = sort_array(collect_list(struct("offset", "stretch", "body")))[
        "body"
    ]
    merged_body = btrim(
        try_validate_utf8(array_join(sorted_fragments, "")), lit(_WHITE_SPACE.decode())
    )
    merged_df = (
        fragments_df.where("NOT whole")
        .groupBy("file_name", "position")
        .agg(merged_body)
    )
    remaining_df = placeholders_df.join(
        start_states_df, "file_name", "left_anti"
    ).union(merged_df)
    return (
        fragments_df.where("whole")
        .select(remaining_df.columns)
        .union(materialize(remaining_df))
    )


def _may_be_terminated(spark: SparkSession, file: FileInfo) -> bool:
    """Check if the file may end in `]`. A truncated one could hold a chunk too large for memory."""
    tail = Folder(spark, file.folder).read_end(file.name).rstrip(_WHITE_SPACE)
    return tail[-1:] in (b"]", b"")


def _read_chunks(
    spark: SparkSession, files: Sequence[FileInfo], range_bytes: int
) -> DataFrame:
    """Read the chunks between closing braces in order, each with the `offset` of its range."""
    settings = {
        # Both passes must get the same ranges, even if executors are added or removed in between.
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism),
        "spark.sql.files.maxPartitionBytes": str(range_bytes),
        "spark.sql.files.openCostInBytes": str(range_bytes // 64),
        "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": str(len(files)),
    }
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.path) for file in files]
    lines_df = clone_session(spark, settings).read.text(escaped_paths, lineSep="}")
    return lines_df.selectExpr(
        "_metadata.file_name",
        "_metadata.file_size",
        "_metadata.file_block_start AS offset",
        "binary(value) AS piece",
    )


def _get_range_start_states(chunks_df: DataFrame) -> DataFrame:
    """Compute the initial `in_string`, `depth` and element `position` of balanced files' ranges."""
    ranges_df = chunks_df.mapInArrow(
        _compute_state_deltas, from_arrow_schema(_RANGE_SCHEMA)
    )
    file_window = Window.partitionBy("file_name")
    preceding_window = file_window.orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_balanced = (
        every(expr("effect.is_sound AND (effect.commas = 0 OR comma_depth > 0)")).over(
            file_window
        )
        & (F.sum("quotes").over(file_window) % 2 == 0)
        & (F.sum("effect.nesting").over(file_window) == -1)
        & (col("file_size") - F.sum("size").over(file_window)).isin(*_BYTES_NOT_SEEN)
    )
    separator_count = when(col("comma_depth") == 1, col("effect.commas"))
    return (
        ranges_df.withColumn(
            "in_string", zeroifnull(F.sum("quotes").over(preceding_window) % 2)
        )
        .withColumn("effect", expr("effects[int(in_string)]"))
        .withColumn("depth", zeroifnull(F.sum("effect.nesting").over(preceding_window)))
        .withColumn("comma_depth", col("depth") + col("effect.comma_depth"))
        .withColumns(
            {
                "position": zeroifnull(F.sum(separator_count).over(preceding_window)),
                "closes": is_balanced,
            }
        )
        .where("closes")
        .select("file_name", "offset", "in_string", "depth", "position")
    )


@dataclass
class _ParserState:
    """JSON parser state. `is_sound` becomes False once an invalid character follows a string."""

    in_string: int
    depth: int = 0
    is_sound: bool = True

    def advance(self, segment: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Consume a segment and return the offsets and depths of commas outside strings."""
        masked = segment.replace(b"\\\\", b"__").replace(b'\\"', b"__")
        byte_values = np.frombuffer(masked, np.uint8)
        offsets = np.flatnonzero(np.frombuffer(masked.translate(_IS_DELIMITER), bool))
        delimiters = byte_values[offsets]
        outside_string = (np.cumsum(delimiters == ord('"')) + self.in_string) % 2 == 0
        depth_deltas = np.isin(delimiters, list(b"[{")).astype(np.int8) - np.isin(
            delimiters, list(b"]}")
        )
        depths = self.depth + np.cumsum(depth_deltas * outside_string)
        bytes_after_strings = byte_values[
            offsets[outside_string & (delimiters == ord('"'))] + 1
        ]
        self.is_sound &= bool(_MAY_FOLLOW_STRING[bytes_after_strings].all())
        self.in_string, self.depth = int(not outside_string[-1]), int(depths[-1])
        is_comma = outside_string & (delimiters == ord(","))
        return offsets[is_comma], depths[is_comma]


def _iter_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[bytes]]]:
    """Yield each range's metadata and its bytes as brace-terminated segments of up to one batch."""

    def iter_segments() -> Iterator[tuple[dict, bytes]]:
        for batch in batches:
            encoded_columns = (
                compute.run_end_encode(batch[name]) for name in ("file_name", "offset")
            )
            boundaries = {
                end for column in encoded_columns for end in column.run_ends.to_pylist()
            }
            for start, end in pairwise([0, *sorted(boundaries)]):
                (metadata,) = batch.drop_columns("piece").slice(start, 1).to_pylist()
                yield metadata, b"}".join([*batch["piece"][start:end].to_pylist(), b""])

    for metadata, group in groupby(iter_segments(), key=lambda item: item[0]):
        yield metadata, (segment for _, segment in group)


def _compute_state_deltas(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each range's state delta for both initial states: outside and inside a string.

    Only a range's outermost commas are counted, since no others can separate array elements.
    """
    for metadata, segments in _iter_ranges(batches):
        size, scans = 0, [(_ParserState(in_string), Counter()) for in_string in (0, 1)]
        for segment in segments:
            size += len(segment)
            for state, comma_counts in scans:
                _, depths = state.advance(segment)
                if len(depths):
                    comma_counts[int(depths.min())] += int(
                        (depths == depths.min()).sum()
                    )
        state_deltas = [
            (state.depth, *min(comma_counts.items(), default=(0, 0)), state.is_sound)
            for state, comma_counts in scans
        ]
        range_stats = {
            "size": size,
            "quotes": scans[0][0].in_string,
            "effects": state_deltas,
        }
        yield pa.RecordBatch.from_pylist([metadata | range_stats], _RANGE_SCHEMA)


def _split_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each segment into elements. The first and last may span other segments."""
    for metadata, segments in _iter_ranges(batches):
        state = _ParserState(metadata["in_string"], metadata["depth"])
        position = metadata["position"]
        for segment_index, segment in enumerate(segments):
            comma_offsets, depths = state.advance(segment)
            boundaries = [-1, *comma_offsets[depths == 1].tolist(), len(segment)]
            opens_array = metadata["offset"] == segment_index == 0 and segment.lstrip(
                _WHITE_SPACE
            ).startswith(b"[")
            closes_array = state.depth == -1 and segment[:-1].rstrip(
                _WHITE_SPACE
            ).endswith(b"]")
            if opens_array:
                boundaries[0] = segment.index(b"[")
            if closes_array:
                boundaries[-1] = segment.rindex(b"]")
            bodies = [segment[start + 1 : end] for start, end in pairwise(boundaries)]
            if (
                opens_array
                and closes_array
                and len(bodies) == 1
                and not bodies[0].strip(_WHITE_SPACE)
            ):
                continue
            bodies[1:-1] = [body.strip(_WHITE_SPACE) for body in bodies[1:-1]]
            indices = np.arange(len(bodies))
            last_index = len(bodies) - 1
            yield pa.record_batch(
                {
                    "file_name": pa.repeat(metadata["file_name"], len(bodies)),
                    "position": position + indices,
                    "offset": pa.repeat(metadata["offset"], len(bodies)),
                    "stretch": pa.repeat(segment_index, len(bodies)),
                    "whole": (0 < indices) & (indices < last_index),
                    "body": bodies,
                }
            )
            position += last_index

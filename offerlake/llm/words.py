"""Tokenization and shingle hashing for batches of texts, using flat arrays."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

NON_WHITESPACE = r"[^\x20\x09-\x0D]+"
# Digits, a-z and all non-ASCII characters. A-Z act as separators, so lowercase the text first.
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A-Z, a-z and all non-ASCII characters.
LETTERS = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"

# Process about a megabyte of text at a time to keep the working arrays in the CPU cache.
CHUNK_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int | None = None
) -> Iterator[list[bytes]]:
    """Yield consecutive chunks of whole texts as UTF-8 bytes, treating nulls as empty."""
    chunk, size = [], 0
    for text in texts.cast(pa.large_binary()):
        if size >= (chunk_bytes or CHUNK_BYTES):
            yield chunk
            chunk, size = [], 0
        chunk.append(text.as_py() or b"")
        size += len(chunk[-1])
    if chunk:
        yield chunk


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and position in that run, given consecutive run lengths."""
    run_idx = np.repeat(np.arange(len(lengths)), lengths)
    return run_idx, np.arange(len(run_idx)) - offsets(lengths)[run_idx]


def is_repeated(hashes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occur at least twice in their group."""
    keys = hashes + mix64(groups.astype(np.uint64))
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated = np.zeros(len(keys), bool)
    repeated[order[duplicate_idx]] = repeated[order[duplicate_idx + 1]] = True
    return repeated


class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively across the batch.

    `data` holds the concatenated texts, each preceded by a newline. Word `i` is
    `data[starts[i]:ends[i]]`, at index `position[i]` in text `owner[i]`. That text has
    `counts[owner[i]]` words, of which `remaining[i]` are at or after word `i`.
    """

    def __init__(
        self, texts: Sequence[bytes], pattern: str, lower: bool = False
    ) -> None:
        data = b"\n".join([b"", *texts, b"\n" * 8])
        self.data = data.lower() if lower else data
        self.text_starts = offsets(np.array([len(text) + 1 for text in texts])) + 1
        in_word = np.frombuffer(
            self.data.translate(_build_word_byte_table(pattern)), bool
        )
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.counts = np.diff(np.searchsorted(self.starts, self.text_starts))
        self.owner, self.position = enumerate_runs(self.counts)
        self.remaining = self.counts[self.owner] - self.position
        self.hashes = self._hash_words()

    def _hash_words(self) -> np.ndarray:
        """Compute a 64-bit hash of each word over all its bytes, eight at a time."""
        uint64_view = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) // 8
        run_idx, block_idx = enumerate_runs(n_tail_blocks)
        word_idx = long_words[run_idx]
        offset = 8 * (block_idx + 1)
        mask = _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        tail_hashes = mix64(
            mix64(uint64_view[self.starts[word_idx] + offset] & mask)
            + offset.astype(np.uint64)
        )
        hashes[long_words] += np.add.reduceat(tail_hashes, offsets(n_tail_blocks)[:-1])
        return mix64(hashes + lengths.astype(np.uint64))

    def spellings(self) -> pa.BinaryArray:
        """Return the bytes of each word."""
        boundaries = np.append(
            np.stack([self.starts, self.ends], axis=1), len(self.data)
        )
        buffers = [
            None,
            pa.py_buffer(boundaries.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        words_and_separators = pa.Array.from_buffers(
            pa.binary(), len(boundaries) - 1, buffers
        )
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def shingles(self, width: int) -> np.ndarray:
        """Hash the `width`-word shingle starting at each word, truncated at the end of its text."""
        shingles = self.hashes.copy()
        for offset in range(1, width):
            shingles = mix64(shingles)
            shingles[:-offset] += self.hashes[offset:] * (
                self.remaining[:-offset] > offset
            )
        return shingles

    def in_repeated_window(self, width: int) -> np.ndarray:
        """Return a mask of the words covered by a `width`-word window that repeats in their text."""
        window_starts = np.flatnonzero(self.remaining >= width)
        repeat_starts = window_starts[
            is_repeated(self.shingles(width)[window_starts], self.owner[window_starts])
        ]
        covered = np.zeros(len(self.starts), bool)
        for offset in range(width):
            covered[repeat_starts + offset] = True
        return covered

    def byte_counts(self, bounds: np.ndarray) -> np.ndarray:
        """Return a 256-bin byte histogram for each slice of `data` between consecutive `bounds`."""
        byte_values = np.frombuffer(self.data, np.uint8)[bounds[0] : bounds[-1]]
        bin_idx = (
            np.repeat(np.arange(len(bounds) - 1) * 256, np.diff(bounds)) + byte_values
        )
        return np.bincount(bin_idx, minlength=(len(bounds) - 1) * 256).reshape(-1, 256)


def _build_word_byte_table(pattern: str) -> bytes:
    """Build a lookup table of word bytes. Every pattern matches all multi-byte UTF-8 characters."""
    return bytes(bool(re.fullmatch(pattern, chr(code))) for code in range(256))

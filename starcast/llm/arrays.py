"""Flat NumPy views of a task's texts. Row ``i`` is the slice ``offsets[i]:offsets[i + 1]``."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def blocks(
    batch: pa.RecordBatch, row_sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into balanced slices, each with a total size of at most ``limit`` plus one row."""
    if not batch.num_rows:
        return
    offsets = lengths_to_offsets(row_sizes + 1)
    n_blocks = -(-offsets[-1] // limit)
    starts = run_starts(offsets[:-1] * n_blocks // offsets[-1])
    for start, end in pairwise([*starts, batch.num_rows]):
        yield batch.slice(start, end - start)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``text`` so memory usage is independent of row count."""
    for batch in batches:
        yield from blocks(
            batch, pc.binary_length(batch["text"]).to_numpy(), block_bytes
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to cumulative offsets, starting at zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def lookup_indices(
    keys: np.ndarray | pa.Array, value_set: np.ndarray | pa.Array
) -> np.ndarray:
    """Return the index of each key in ``value_set``, or -1 if not found."""
    return pc.index_in(keys, value_set=pa.array(value_set)).fill_null(-1).to_numpy()


def flat_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flat_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of a string array, which must not contain nulls."""
    utf32_bytes = str(flat_bytes(texts)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def strings_from_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType | None = None
) -> pa.Array:
    """Build a string (or large binary) array from bytes and offsets without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        data_type or pa.large_string(), len(offsets) - 1, buffers
    )


def character_offsets(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the code points in UTF-8 data."""
    return np.flatnonzero(np.append((data & 0xC0) != 0x80, True))


def mix64(keys: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit keys with the bijective SplitMix64 finalizer."""
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)


def combine_hashes(
    prefix_hashes: np.ndarray, next_hashes: np.ndarray | int
) -> np.ndarray:
    """Compute a sequence's 64-bit hash from the hashes of its prefix and its last element."""
    return mix64(prefix_hashes * _ODD_MULTIPLIER + next_hashes)


def encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase ASCII letters, split on ASCII whitespace and dictionary-encode the words.

    Returns a dictionary code per word, the word offsets of the texts, and a 64-bit hash per code.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    # Leading or trailing whitespace produces an empty word.
    empty_indices = np.flatnonzero(pc.binary_length(words).to_numpy() == 0)
    offsets = word_lists.offsets.to_numpy()
    codes = np.delete(encoded.indices.to_numpy(), empty_indices)
    return codes, offsets - np.searchsorted(empty_indices, offsets), hashes

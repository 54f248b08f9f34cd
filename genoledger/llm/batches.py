"""Vectorized helpers for processing Arrow batches of text inside tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 << 20


def split_by_budget(costs: np.ndarray, budget: float) -> Iterator[tuple[int, int]]:
    """Split a sequence into ``(start, stop)`` ranges that each cost at most ``budget``, excluding their last item."""
    split_points = np.flatnonzero(np.diff((np.cumsum(costs) - costs) // budget)) + 1
    return pairwise([0, *split_points.tolist(), len(costs)] if len(costs) else [])


def chunks(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows with about ``chunk_bytes`` of text in ``column``, to bound a task's working memory."""
    for batch in batches:
        for start, stop in split_by_budget(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), chunk_bytes
        ):
            yield batch.slice(start, stop - start)


def with_memory_release(
    func: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap ``func`` to release unused memory to the OS before and after it processes a task's batches.

    Workers are reused across stages, and the Arrow and libc allocators would otherwise each retain their peak memory.
    """

    def wrapper(batches: Iterator) -> Iterator:
        _release_memory()
        yield from func(batches)
        _release_memory()

    return wrapper


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(sizes)[run_indices],
    )


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers between consecutive offsets. An empty run sums to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def byte_view(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of an array of non-null strings."""
    strings = strings.cast(pa.large_binary())
    offsets = np.frombuffer(strings.buffers()[1], np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(strings.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the raw bytes of ``values`` between consecutive offsets."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(values.ravel())],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def rehash(hashes: np.ndarray, counters: np.ndarray) -> np.ndarray:
    """Derive an independent hash from each pair of a hash and a small integer counter."""
    return mix64(hashes + (counters.astype(np.uint64) + 1) * 0x9E3779B97F4A7C15)


class WordBatch(NamedTuple):
    """The flattened, dictionary-encoded words of a batch of texts. String operations run once per word in ``distinct``."""

    distinct: pa.StringArray
    codes: np.ndarray
    text_of: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        """Split texts on ASCII whitespace. A null text has no words."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        non_empty = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(non_empty).dictionary_encode()
        text_indices = pc.list_parent_indices(word_lists).to_numpy()[non_empty]
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_indices,
            np.bincount(text_indices, minlength=len(texts)),
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word ``values`` for each text."""
        return np.bincount(self.text_of, values, len(self.counts))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and 64-bit hash of each n-gram of ``width`` words. A shorter text is a single n-gram."""
        word_hashes = map(
            xxhash.xxh3_64_intdigest, as_list(self.distinct.cast(pa.binary()))
        )
        padded = np.zeros(len(self.codes) + width * len(self.counts), np.uint64)
        padded_indices = np.arange(len(self.codes)) + width * self.text_of
        padded[padded_indices] = np.fromiter(
            word_hashes, np.uint64, len(self.distinct)
        )[self.codes]
        hashes = padded.copy()
        for shift in range(1, width):
            hashes = mix64(hashes[:-1]) + padded[shift:]
        text_indices, positions = expand_runs(
            np.maximum(self.counts - width + 1, self.counts > 0)
        )
        starts = sizes_to_offsets(self.counts)[text_indices] + positions
        return starts, hashes[padded_indices[starts]]

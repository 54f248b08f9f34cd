"""Executor-side steps of near-duplicate detection: compute signatures, find candidate pairs per tile, verify them."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from genoledger.llm.batches import (
    WordBatch,
    as_list,
    binary_array,
    chunks,
    sizes_to_offsets,
)
from genoledger.llm.darts import compute_dart_signatures

SIGNATURE_SCHEMA = (
    "doc_id long, text_hash long, content binary, weight long, sketch binary"
)
REQUEST_SCHEMA = "job long, node long, label long, partners array<long>"
LINK_SCHEMA = "label long, other long"
POSTING_SCHEMA = "shingle long, node long, private long"
SHINGLE_COUNT_SCHEMA = "node long, shingle long, count long"

# Approximate per-chunk limits. A verification job holds the shingles of two chunks of texts in memory.
MAX_CHUNK_WEIGHT = 1_000_000
MAX_CHUNK_TEXTS = 200

# The low bits of a bucket id hold its LSH band, or NO_BAND if the bucket did not come from banding.
BAND_BITS = 8
NO_BAND = 2**BAND_BITS - 1

_ROWS_PER_BATCH = 2048


class SimilarityConfig(NamedTuple):
    """Texts are near duplicates if the weighted Jaccard similarity of their shingle counts is at least ``threshold``.

    The defaults miss about 3 in 10,000 pairs at the threshold, and fewer than 1 in a million at 0.85 or above.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 36
    band_width: int = 7

    @property
    def coordinates(self) -> int:
        return self.bands * self.band_width

    @property
    def least_agreement(self) -> float:
        """Minimum matching coordinates: four standard deviations below the expected count at the threshold."""
        expected = self.coordinates * self.threshold
        return expected - 4 * math.sqrt(expected * (1 - self.threshold))


class Shingles(NamedTuple):
    """The sorted hashes of a text's distinct shingles, their counts, and the total count."""

    hashes: np.ndarray
    counts: np.ndarray
    weight: int

    def similarity(self, other: Shingles) -> float:
        if not (self.weight and other.weight):
            return 0.0
        indices = np.minimum(
            other.hashes.searchsorted(self.hashes), len(other.hashes) - 1
        )
        intersection = int(
            np.minimum(self.counts, other.counts[indices])
            @ (other.hashes[indices] == self.hashes)
        )
        return intersection / (self.weight + other.weight - intersection)


def compute_shingles(texts: pa.Array, width: int) -> list[Shingles]:
    """Hash and count the shingles of ``width`` words in each text."""
    words = WordBatch.of(texts)
    window_starts, hashes = words.windows(width)
    offsets = sizes_to_offsets(
        np.bincount(words.text_of[window_starts], minlength=len(texts))
    ).tolist()
    hashes_by_text = (hashes[start:end] for start, end in pairwise(offsets))
    return [
        Shingles(*np.unique(text_hashes, return_counts=True), len(text_hashes))
        for text_hashes in hashes_by_text
    ]


def sign(
    batches: Iterator[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield a 128-bit hash of each text's shingle counts, their total, and one byte per signature coordinate."""
    for chunk in chunks(batches, "text"):
        for start in range(0, len(chunk), _ROWS_PER_BATCH):
            rows = chunk.slice(start, _ROWS_PER_BATCH)
            hashes, counts, weights = zip(
                *compute_shingles(rows["text"], rule.shingle_words)
            )
            sizes = np.fromiter(map(len, hashes), np.int64)
            signatures = compute_dart_signatures(
                np.concatenate(hashes), np.concatenate(counts), sizes, rule.coordinates
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "text_hash": rows["text_hash"],
                    "content": [
                        xxhash.xxh3_128_digest(h.tobytes() + n.tobytes())
                        for h, n in zip(hashes, counts)
                    ],
                    "weight": weights,
                    "sketch": binary_array(
                        signatures.astype(np.uint8),
                        rule.coordinates * np.arange(len(rows) + 1),
                    ),
                }
            )


def holdings(
    batches: Iterator[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield a posting per distinct shingle in each chunk. ``private`` is its count if unique to a ``node``, else 0."""
    for chunk in chunks(batches, "text"):
        hashes, counts, _ = zip(*compute_shingles(chunk["text"], rule.shingle_words))
        distinct, first_idx, doc_freq = np.unique(
            np.concatenate(hashes), return_index=True, return_counts=True
        )
        nodes = np.repeat(chunk["node"].to_numpy(), list(map(len, hashes)))
        private_counts = np.concatenate(counts)[first_idx] * (doc_freq == 1)
        yield pa.record_batch(
            {
                "shingle": distinct.view(np.int64),
                "node": nodes[first_idx],
                "private": private_counts,
            }
        )


def counted(
    batches: Iterator[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the count of each shingle per ``node``."""
    for chunk in chunks(batches, "text"):
        hashes, counts, _ = zip(*compute_shingles(chunk["text"], rule.shingle_words))
        nodes = np.repeat(chunk["node"].to_numpy(), list(map(len, hashes)))
        shingles = np.concatenate(hashes)
        yield pa.record_batch(
            {
                "node": nodes,
                "shingle": shingles.view(np.int64),
                "count": np.concatenate(counts),
            }
        )


def request_likely_pairs(
    batches: Iterator[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield comparison requests for pairs with similar sketches. Input must be sorted by bucket and tile pair."""
    rows = (row for batch in batches for row in zip(*map(as_list, batch.columns)))
    requests = (
        request
        for group_key, members in groupby(rows, itemgetter(0, 1, 2))
        for request in _iter_comparison_requests(
            group_key, [member[3:] for member in members], rule
        )
    )
    return _to_record_batches(
        requests,
        job=pa.int64(),
        node=pa.int64(),
        label=pa.int64(),
        partners=pa.list_(pa.int64()),
    )


def _iter_comparison_requests(
    group_key: tuple[int, int, int], members: list[tuple], rule: SimilarityConfig
) -> Iterator[tuple]:
    """Yield one row per job and text, listing its candidates. A pair is emitted only for its first matching band."""
    bucket, left_tile, right_tile = group_key
    tiles, nodes, labels, sides, weights, sketches = zip(*members)
    tile, label, side, weight = map(np.array, (tiles, labels, sides, weights))
    sketch = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(members), -1)
    chunk_ids = (
        sizes_to_offsets(np.maximum(weight, MAX_CHUNK_WEIGHT // MAX_CHUNK_TEXTS))
        // MAX_CHUNK_WEIGHT
    ).tolist()
    band = bucket % 2**BAND_BITS
    partners = defaultdict(list)
    for i in range(1, len(members)):
        is_eligible = (label[:i] != label[i]) & (side[:i] != side[i])
        candidates = np.flatnonzero(
            is_eligible & ((tile[:i] != tile[i]) | (left_tile == right_tile))
        )
        matches = sketch[candidates] == sketch[i]
        similar_idx = np.flatnonzero(matches.sum(axis=1) >= rule.least_agreement)
        if len(similar_idx):
            first_band = (
                matches[similar_idx]
                .reshape(-1, rule.bands, rule.band_width)
                .all(axis=2)
                .argmax(axis=1)
            )
            for j in candidates[
                similar_idx[(first_band == band) | (band == NO_BAND)]
            ].tolist():
                partners[chunk_ids[i], chunk_ids[j], i].append(nodes[j])
                partners.setdefault((chunk_ids[i], chunk_ids[j], j), [])
    for (*chunk_pair, member_idx), partner_nodes in partners.items():
        yield hash((*group_key, *chunk_pair)), nodes[member_idx], labels[
            member_idx
        ], partner_nodes


def verify(
    batches: Iterator[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield links connecting the labels of confirmed near duplicates. Requests must have text and be sorted by job."""
    rows = (
        row
        for chunk in chunks(batches, "text")
        for row in zip(
            *(as_list(chunk[name]) for name in ("job", "node", "label", "partners")),
            compute_shingles(chunk["text"], rule.shingle_words),
        )
    )
    links = (
        link
        for _, job_rows in groupby(rows, itemgetter(0))
        for link in _find_spanning_links(list(job_rows), rule.threshold)
    )
    return _to_record_batches(links, label=pa.int64(), other=pa.int64())


def _find_spanning_links(
    job_rows: list[tuple], threshold: float
) -> Iterator[tuple[int, int]]:
    """Link the labels of similar texts, using union-find to skip pairs already connected within the job."""
    texts_by_node = {
        node: (label, shingles) for _, node, label, _, shingles in job_rows
    }
    parent = {label: label for label, _ in texts_by_node.values()}

    def find_root(label: int) -> int:
        while parent[label] != label:
            parent[label] = parent[parent[label]]
            label = parent[label]
        return label

    for _, _, label, partners, shingles in job_rows:
        for other_label, other_shingles in map(texts_by_node.get, partners.tolist()):
            if (
                find_root(label) != find_root(other_label)
                and shingles.similarity(other_shingles) >= threshold
            ):
                parent[find_root(label)] = find_root(other_label)
                yield label, other_label


def _to_record_batches(
    rows: Iterable[tuple], **types: pa.DataType
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*batch_rows))), pa.schema(types))

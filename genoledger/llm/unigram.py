"""Encode and decode with SentencePiece's unigram model, which finds the most probable segmentation of a text.

Candidate pieces are matched with a double-array trie, and the Viterbi algorithm picks the path with the highest sum
of log scores. Out-of-vocabulary characters fall back to byte pieces. No normalization is applied, so every text
round-trips exactly, even one that contains the word boundary marker itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from genoledger.llm.batches import (
    as_list,
    binary_array,
    byte_view,
    chunks,
    sizes_to_offsets,
    sum_runs,
    split_by_budget,
)
from genoledger.llm.corpus import select_hashed_texts
from genoledger.llm.double_array import DoubleArrayTrie
from genoledger.llm.vocabularies import (
    SENTENCEPIECE_FILE,
    FragmentEncoder,
    read_vocabulary,
    with_leading_space,
)

WORD_BOUNDARY_MARKER = "▁"

_BYTE_PIECES = {f"<0x{byte:02X}>": byte for byte in range(256)}
_FALLBACK_PENALTY = 10.0
_IDS_PER_BATCH = 1_000_000
# Segments longer than this many bytes are rare enough that a scalar loop finishes them faster.
_VECTORIZATION_THRESHOLD = 64


class UnigramModel(NamedTuple):
    """A unigram vocabulary: the log score and bytes of each id, the id of each raw byte, and the trie of pieces.

    ``joins`` marks the byte pairs that are adjacent in some piece. Text can be safely split between any other pair.
    """

    scores: np.ndarray
    spellings: pa.BinaryArray
    byte_ids: np.ndarray
    trie: DoubleArrayTrie
    joins: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[str], scores: Sequence[float]) -> UnigramModel:
        """Build from pieces in id order, which must include ``<0x00>`` to ``<0xFF>``. Pass control pieces as ``""``."""
        piece_to_id = {
            piece: piece_id for piece_id, piece in enumerate(pieces) if piece
        }
        if not _BYTE_PIECES.keys() <= piece_to_id.keys():
            raise ValueError("the vocabulary has no byte fallback")
        piece_bytes = [
            (
                bytes([_BYTE_PIECES[piece]])
                if piece in _BYTE_PIECES
                else piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
            )
            for piece in pieces
        ]
        byte_ids = np.array(
            [piece_to_id.pop(piece) for piece in _BYTE_PIECES], np.int32
        )
        scores = np.array(scores, np.float64)
        # Byte fallback scores lower than any piece. Only a character's first byte carries the penalty.
        fallback_score = (
            scores[list(piece_to_id.values())].min(initial=0) - _FALLBACK_PENALTY
        )
        scores[byte_ids] = np.where(np.arange(256) >> 6 == 0b10, 0, fallback_score)
        bytes_to_id = {
            piece_bytes[piece_id]: piece_id for piece_id in piece_to_id.values()
        }
        joins = np.zeros((256, 256), bool)
        for first, second in {pair for key in bytes_to_id for pair in pairwise(key)}:
            joins[first, second] = True
        return cls(
            scores,
            pa.array(piece_bytes, pa.binary()),
            byte_ids,
            DoubleArrayTrie.of(bytes_to_id),
            joins,
        )

    def encoder(self) -> FragmentEncoder:
        """Return an encoder for texts that already have their leading space."""
        return FragmentEncoder(
            self._best_paths, lambda data: ~self.joins[data[:-1], data[1:]]
        )

    def _best_paths(self, fragments: pa.Array) -> pa.ListArray:
        data, offsets = byte_view(fragments)
        start, end, piece = self.trie.find_all(
            data, np.repeat(offsets[1:], np.diff(offsets))
        )
        fallback_idx = np.delete(np.arange(len(data)), start[end == start + 1])
        start, end, piece = map(
            np.concatenate,
            (
                [start, fallback_idx],
                [end, fallback_idx + 1],
                [piece, self.byte_ids[data[fallback_idx]]],
            ),
        )

        # Every path visits the boundaries that no piece crosses, so Viterbi can be vectorized across segments.
        positions = np.arange(len(data) + 1)
        max_end = np.zeros(len(data) + 1, np.int64)
        np.maximum.at(max_end, start + 1, end)
        is_boundary = np.maximum.accumulate(max_end) == positions
        depth = (positions - np.maximum.accumulate(positions * is_boundary))[start]
        edges_by_depth = np.argsort(depth, kind="stable")
        best_score = np.full(len(positions), -np.inf)
        backpointers = np.zeros(len(positions), np.int64)
        level_offsets = sizes_to_offsets(np.bincount(depth)[:_VECTORIZATION_THRESHOLD])
        for level_start, level_end in pairwise(level_offsets):
            edges = edges_by_depth[level_start:level_end]
            path_score = self.scores[piece[edges]] + (
                best_score[start[edges]] if level_start else 0
            )
            improved = path_score > best_score[end[edges]]
            best_score[end[edges[improved]]], backpointers[end[edges[improved]]] = (
                path_score[improved],
                edges[improved],
            )
        tail_edges = edges_by_depth[level_offsets[-1] :]
        for edge, source, target, score in zip(
            tail_edges,
            start[tail_edges],
            end[tail_edges],
            self.scores[piece[tail_edges]],
        ):
            if (path_score := best_score[source] + score) > best_score[target]:
                best_score[target], backpointers[target] = path_score, edge

        on_path = np.zeros(len(positions), bool)
        cursors = np.flatnonzero(is_boundary)[1:]
        while len(cursors):
            on_path[cursors] = True
            cursors = start[backpointers[cursors]]
            cursors = cursors[~is_boundary[cursors]]
        return pa.ListArray.from_arrays(
            np.cumsum(on_path)[offsets], piece[backpointers[on_path]]
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode ids, with markers as spaces and the leading one dropped. Invalid UTF-8 and unknown ids become U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        piece_bytes = pa.concat_arrays([self.spellings, pa.array(["\ufffd".encode()])])
        unknown_id = len(self.spellings)
        data, offsets = byte_view(
            piece_bytes.take(
                np.where(
                    (0 <= flat_ids) & (flat_ids < unknown_id), flat_ids, unknown_id
                )
            )
        )
        texts = as_list(
            binary_array(
                data,
                offsets[sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
            )
        )
        return pa.array(
            [text.removeprefix(b" ").decode(errors="replace") for text in texts],
            pa.string(),
        )


def load_unigram(model_file: str | None = None) -> UnigramModel:
    """Load pieces and scores from a SentencePiece model file with byte fallback.

    A BPE model stores integer merge ranks instead of log probabilities. These are converted to log probabilities
    using Zipf's law. The model's ids are preserved, but the segmentation differs from what its merges would produce.
    """
    processor = sentencepiece.SentencePieceProcessor(
        model_proto=read_vocabulary(model_file, SENTENCEPIECE_FILE)
    )
    ids = list(range(len(processor)))
    is_special = (
        np.array(processor.is_control(ids))
        | processor.is_unknown(ids)
        | processor.is_unused(ids)
    )
    pieces = [
        "" if special else piece
        for piece, special in zip(processor.id_to_piece(ids), is_special)
    ]
    scores = np.array(processor.get_score(ids))
    if (scores == scores.round()).all():
        normal_ids = np.flatnonzero(~is_special & ~np.array(processor.is_byte(ids)))
        frequency = 1 / np.arange(1, len(normal_ids) + 1)
        scores[normal_ids[np.argsort(-scores[normal_ids], kind="stable")]] = np.log(
            frequency / frequency.sum()
        )
    return UnigramModel.of(pieces, scores)


def encode(documents_df: DataFrame, model: UnigramModel) -> DataFrame:
    """Tokenize each row without a shuffle.

    Returns ``doc_id``, ``ids``, ``n_pieces``, ``n_byte_pieces``, ``log_score`` and ``round_trip``, which is true if
    decoding the ids reproduces the text. Null or empty text has no ids. Ties between segmentations go to the one with
    the longer last piece. Null document ids and duplicate rows are processed normally, and empty input gives no rows.
    """
    schema = "doc_id long, ids array<int>, n_pieces long, n_byte_pieces long, log_score double, round_trip boolean"
    return (
        select_hashed_texts(documents_df)
        .select("doc_id", "text")
        .mapInArrow(partial(_encode, model=model), schema)
    )


def decode(encoded_df: DataFrame, model: UnigramModel) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``. Null, empty and control ids give empty text."""
    ids_df = encoded_df.selectExpr("CAST(doc_id AS long)", "CAST(ids AS array<long>)")
    return ids_df.mapInArrow(
        partial(_decode_batches, model=model), "doc_id long, text string"
    )


def _encode(
    batches: Iterator[pa.RecordBatch], model: UnigramModel
) -> Iterator[pa.RecordBatch]:
    encoder = model.encoder()
    is_byte = np.isin(np.arange(len(model.scores)), model.byte_ids)
    for chunk in chunks(batches, "text"):
        ids = encoder(with_leading_space(chunk["text"]))
        flat_ids = ids.values.to_numpy()
        offsets = ids.offsets.to_numpy().astype(np.int64)
        log_scores = np.bincount(
            pc.list_parent_indices(ids).to_numpy(), model.scores[flat_ids], len(ids)
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "ids": ids,
                "n_pieces": np.diff(offsets),
                "n_byte_pieces": sum_runs(is_byte[flat_ids], offsets),
                "log_score": log_scores.astype(np.float64),
                "round_trip": pc.equal(
                    model.decode(ids), chunk["text"].cast(pa.string())
                ),
            }
        )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], model: UnigramModel
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in split_by_budget(
            batch["ids"].value_lengths().fill_null(0).to_numpy(), _IDS_PER_BATCH
        ):
            rows = batch[start:stop]
            yield pa.record_batch(
                {"doc_id": rows["doc_id"], "text": model.decode(rows["ids"])}
            )

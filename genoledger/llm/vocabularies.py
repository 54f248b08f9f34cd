"""Tokenize texts with public vocabularies, caching results so that cost scales with the number of distinct words."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from genoledger.llm.batches import (
    as_list,
    binary_array,
    byte_view,
    sizes_to_offsets,
    split_by_budget,
)

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"

TOKEN_IDS_TYPE = pa.list_(pa.int32())

_MAX_CACHE_BYTES = 24 << 20
_FRAGMENTS_PER_CALL = 128
_ENCODE_BATCH_BYTES = 256 << 10


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read a vocabulary file on the submitting machine, defaulting to ``default_name`` in ``TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


class FragmentEncoder:
    """Splits texts at boundaries that no token can cross and caches the token ids of each fragment.

    ``find_boundaries`` returns, for each pair of adjacent bytes, whether to split between them. The cache is
    bounded and is cleared when full.
    """

    def __init__(
        self,
        encode: Callable[[pa.Array], pa.ListArray],
        find_boundaries: Callable[[np.ndarray], np.ndarray],
    ):
        self._encode = encode
        self._free_cuts = find_boundaries
        self._forget()

    def _forget(self) -> None:
        self._known, self._ids = pa.array([], pa.binary()), pa.array([], TOKEN_IDS_TYPE)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must not be null."""
        data, offsets = byte_view(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._free_cuts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = binary_array(data, boundaries).dictionary_encode()
        ids = self._ids_of(fragments.dictionary).take(fragments.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(boundaries, offsets)), ids.values
        )

    def _ids_of(self, fragments: pa.Array) -> pa.ListArray:
        if self._known.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        matches = pc.index_in(self._known, fragments)
        cache_indices = np.full(len(fragments), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._known) + np.arange(len(misses))
            uncached = fragments.take(misses)
            slices = split_by_budget(
                pc.binary_length(uncached).to_numpy(), _ENCODE_BATCH_BYTES
            )
            self._ids = pa.concat_arrays(
                [
                    self._ids,
                    *(self._encode(uncached[start:stop]) for start, stop in slices),
                ]
            )
            self._known = pa.concat_arrays([self._known, uncached])
        return self._ids.take(cache_indices)


def create_byte_bpe_encoder(definition: bytes) -> FragmentEncoder:
    """Create an encoder from a ``tokenizers`` byte-level BPE file. Special tokens are encoded as ordinary text."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(definition)
    splitter = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_standard = (
        isinstance(splitter, tokenizers.pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
    )
    if (
        not is_standard
        or tokenizer.normalizer is not None
        or not all(token.special for token in added_tokens)
    ):
        raise ValueError(
            "expected a byte-level BPE vocabulary without a normalizer, prefix space or added words"
        )
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(fragments: pa.Array) -> pa.ListArray:
        # Call overhead exceeds the cost of encoding a word, so concatenate fragments that meet at a safe boundary.
        data, offsets = byte_view(fragments)
        split_mask = np.ones(len(offsets), bool)
        split_mask[1:-1] = ~_find_byte_bpe_boundaries(data)[offsets[1:-1] - 1]
        split_mask[::_FRAGMENTS_PER_CALL] = True
        chunks = as_list(binary_array(data, offsets[split_mask]).cast(pa.string()))
        encodings = tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(sizes_to_offsets(token_bytes[ids]), offsets), ids
        )

    return FragmentEncoder(encode, _find_byte_bpe_boundaries)


def _find_byte_bpe_boundaries(data: np.ndarray) -> np.ndarray:
    """Find guaranteed splits: before a word's leading space, and where an ASCII non-letter follows an ASCII letter."""
    is_letter = (data | 0x20) - ord("a") < 26
    is_boundary = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    # In UTF-8, whitespace starts with a byte up to 0x20, with 0xC2, or with 0xE1 to 0xE3.
    is_non_space = (data > 0x20) & (data != 0xC2) & (data - 0xE1 > 2)
    is_boundary[:-1] |= (data[1:-1] == 0x20) & is_non_space[2:]
    return is_boundary


def create_sentencepiece_encoder(model: bytes) -> Callable[[pa.Array], pa.ListArray]:
    """Create a SentencePiece encoder. The model must preserve whitespace and have no pieces that span two words."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    space_ids = [processor.piece_to_id("▁")]

    def encode(words: pa.Array) -> pa.ListArray:
        # The processor restores the stripped leading space, unless the rest of the word is empty.
        encoded = processor.encode(
            [word[1:] for word in as_list(words.cast(pa.string()))], num_threads=1
        )
        return pa.array([ids or space_ids for ids in encoded], TOKEN_IDS_TYPE)

    encoder = FragmentEncoder(encode, _find_word_boundaries)
    return lambda texts: encoder(with_leading_space(texts))


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark a boundary before every run of spaces."""
    return (data[:-1] != 0x20) & (data[1:] == 0x20)


def with_leading_space(texts: pa.Array) -> pa.Array:
    """Prepend a space to each non-empty text, so that its first word is tokenized like the others."""
    data, offsets = byte_view(texts)
    non_empty = np.diff(offsets) > 0
    return binary_array(
        np.insert(data, offsets[:-1][non_empty], 0x20),
        offsets + sizes_to_offsets(non_empty),
    )

"""Dense features of whole texts: lexicon densities, second-person proximity, capitals, punctuation, obfuscation."""

from __future__ import annotations

import re
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from genoledger.llm.batches import WordBatch, as_list, byte_view, sum_runs

# Second-person words in English, German, French and Spanish.
SECOND_PERSON_WORDS = """you your yours yourself yourselves youre u ur du dich dir dein deine euch tu toi te ton tes vous
    votre tú usted ustedes vosotros""".split()

_STEM_LENGTHS = (4, 5, 6, 7)
_STRENGTH_THRESHOLDS = (0.1, 0.3, 0.45, 0.6, 0.75, 0.9)
_PROXIMITY_WINDOW = 4

FEATURES = (
    *(f"density_from_{strength}" for strength in _STRENGTH_THRESHOLDS),
    "strongest_term",
    "lexicon_mass",
    "second_person_rate",
    "second_person_proximity",
    "capitals_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "obfuscated_lexicon_density",
    "log_words",
)

_PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…"
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", "._-*'’")
_OBFUSCATION_PATTERN = re.compile(
    r"[^\W\d_][013457@$!*]|[013457@$*][^\W\d_]|^(?:[^\W\d_][._-]){3}|([^\W\d_])\1\1"
)
_REPEATED_LETTER_PATTERN = re.compile(r"([^\W\d_])\1{2,}+")


class Lexicon(NamedTuple):
    """Terms and their strengths from 0 to 1. A term is a stem, or a whole word followed by a space."""

    terms: pa.StringArray
    strengths: np.ndarray


def normalize_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase, trim punctuation and deobfuscate (``1d!0t``, ``i.d.i.o.t``). Return words and an obfuscation mask."""
    trimmed = pc.utf8_ltrim(
        pc.utf8_rtrim(pc.utf8_lower(words), _PUNCTUATION),
        re.sub("[@$]", "", _PUNCTUATION),
    )
    trimmed = trimmed.cast(pa.string())
    data, offsets = byte_view(trimmed)
    repeat_starts = np.flatnonzero((data[:-2] == data[1:-1]) & (data[1:-1] == data[2:]))
    is_candidate = ~_to_numpy_mask(pc.utf8_is_alpha(trimmed))
    is_candidate[np.searchsorted(offsets, repeat_starts, "right") - 1] = True
    candidates = as_list(trimmed.filter(is_candidate))
    is_obfuscated = np.zeros(len(words), bool)
    is_obfuscated[is_candidate] = [
        bool(_OBFUSCATION_PATTERN.search(word)) for word in candidates
    ]
    deobfuscated = [
        _REPEATED_LETTER_PATTERN.sub(r"\1", word.translate(_LEETSPEAK_TABLE))
        for word in candidates
    ]
    return (
        pc.replace_with_mask(
            trimmed, pa.array(is_candidate), pa.array(deobfuscated, pa.string())
        ),
        is_obfuscated,
    )


def extract_terms(words: pa.Array) -> list[pa.Array]:
    """Return whole-word terms plus prefix stems of several lengths, so inflected forms of a word share evidence."""
    whole_words = pc.binary_join_element_wise(words, "", " ")
    return [
        whole_words,
        *(pc.utf8_slice_codeunits(whole_words, 0, length) for length in _STEM_LENGTHS),
    ]


def extract_dense_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Texts with no words get all zeros."""
    words = WordBatch.of(texts)
    normalized, is_obfuscated = normalize_words(words.distinct)
    strength_lookup = np.append(lexicon.strengths, 0)
    term_indices = [
        pc.index_in(terms, lexicon.terms).fill_null(-1).to_numpy()
        for terms in extract_terms(normalized)
    ]
    strength = strength_lookup[np.array(term_indices)].max(axis=0)[words.codes]
    is_second_person = _to_numpy_mask(
        pc.is_in(normalized, pa.array(SECOND_PERSON_WORDS))
    )[words.codes]
    data, offsets = byte_view(words.distinct)
    hits = np.flatnonzero(strength)
    num_words = np.maximum(words.counts, 1)

    def sum_hits_by_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.text_of[hits], values, len(texts))

    def compute_char_rate(chars: str) -> np.ndarray:
        return (
            words.total(
                sum_runs(np.isin(data, list(chars.encode())), offsets)[words.codes]
            )
            / num_words
        )

    max_strength = np.zeros(len(texts))
    np.maximum.at(max_strength, words.text_of[hits], strength[hits])
    return np.column_stack(
        [
            *(
                sum_hits_by_text(strength[hits] >= threshold) / num_words
                for threshold in _STRENGTH_THRESHOLDS
            ),
            max_strength,
            sum_hits_by_text(strength[hits] ** 4) / np.sqrt(num_words),
            words.total(is_second_person) / num_words,
            sum_hits_by_text(
                strength[hits]
                * _proximity_scores(hits, is_second_person, words.text_of)
            )
            / np.sqrt(num_words),
            words.total(_to_numpy_mask(pc.utf8_is_upper(words.distinct))[words.codes])
            / num_words,
            compute_char_rate("!?"),
            compute_char_rate(string.punctuation),
            words.total(is_obfuscated[words.codes]) / num_words,
            sum_hits_by_text(strength[hits] * is_obfuscated[words.codes[hits]])
            / num_words,
            np.log1p(words.counts),
        ]
    )


def _proximity_scores(
    positions: np.ndarray, is_target: np.ndarray, text_idx: np.ndarray
) -> np.ndarray:
    """Return each position's inverse distance to the nearest target word in its text, or 0 if none is in the window."""
    scores = np.zeros(len(positions))
    for distance in range(_PROXIMITY_WINDOW, 0, -1):
        for neighbors in (positions - distance, positions + distance):
            clipped = neighbors.clip(0, len(is_target) - 1)
            scores[
                (clipped == neighbors)
                & is_target[clipped]
                & (text_idx[clipped] == text_idx[positions])
            ] = (1 / distance)
    return scores


def _to_numpy_mask(values: pa.BooleanArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)

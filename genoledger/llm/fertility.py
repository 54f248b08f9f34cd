"""Filter texts that are outliers for their language by tokenizer fertility, byte fallback and token entropy.

Each text is tokenized in full with two public vocabularies. Acceptance bands are then fitted on the whole corpus per
language, script and length bucket: the quartiles, extended by three times the interquartile range (IQR) or a fixed
margin, whichever is larger. All-caps text, garbled bytes and repetition loops fall outside the bands regardless of the
language's typical fertility. A run of symbols becomes a single word-length token and leaves fertility unchanged, so
the fraction of such tokens has its own band.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoledger.llm.batches import WordBatch, byte_view, chunks, sum_runs
from genoledger.llm.corpus import (
    ROW_KEY,
    optional_text,
    row_key_condition,
    select_hashed_texts,
)
from genoledger.llm.vocabularies import (
    BYTE_BPE_FILE,
    SENTENCEPIECE_FILE,
    create_byte_bpe_encoder,
    create_sentencepiece_encoder,
    read_vocabulary,
)
from genoledger.operators.spreading import with_join_hint
from genoledger.storage.workspace import write_scratch_table

SCRIPTS = "Latin Cyrillic Greek Arabic Hebrew Devanagari Bengali Tamil Thai Hangul Hiragana Katakana Han".split()

# Sentence punctuation used by these scripts, and the Unicode categories for dashes and quotation marks.
_SENTENCE_MARKS = ".,;:!?'\"()¡¿…„‚·。、，；：！？（）「」『』《》،؛؟।॥"
_SENTENCE_CATEGORIES = ("Pd", "Pi", "Pf")

_WINDOW_WORDS = 5
_IQR_MULTIPLIER = 3
# At 4,096 characters and above, the metrics barely depend on length.
_MAX_LENGTH_CLASS = 12
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Grouping keys for fitting bands, from most to least specific.
_LANGUAGE_SCOPE = ["lang", "script", "length_class"]
_SCOPES = (_LANGUAGE_SCOPE, ["script", "length_class"], ["script"])


class _Margins(NamedTuple):
    """Minimum distance from the quartiles to a band's bounds, in the metric's unit. None leaves that side unbounded."""

    below: float | None
    above: float | None
    at_any_length: bool = False


_MEASURES = {
    "chars_per_piece": _Margins(0.25, 0.5),
    "chars_per_bpe_token": _Margins(0.25, 0.5),
    "byte_fallback_share": _Margins(None, 0.1, at_any_length=True),
    "symbol_piece_share": _Margins(None, 0.1, at_any_length=True),
    "token_entropy": _Margins(0.75, None),
}


def measure_texts(
    documents: DataFrame,
    sentencepiece_file: str | None = None,
    bpe_file: str | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``lang``, main ``script``, word and repeat counts and token metrics per row."""
    vocabularies = {
        "pieces": read_vocabulary(sentencepiece_file, SENTENCEPIECE_FILE),
        "byte_bpe": read_vocabulary(bpe_file, BYTE_BPE_FILE),
    }
    processor = sentencepiece.SentencePieceProcessor(model_proto=vocabularies["pieces"])
    token_masks = {
        "is_fallback": _build_fallback_mask(processor),
        "is_symbol": _build_symbol_mask(processor),
    }
    metric_fields = [
        *(f"{name} long" for name in _COUNT_COLUMNS),
        *(f"{name} double" for name in _MEASURES),
    ]
    texts = select_hashed_texts(
        documents, optional_text(documents, "lang").alias("lang")
    )
    schema = ", ".join(
        ["doc_id long, text_hash long, lang string, script string", *metric_fields]
    )
    return texts.mapInArrow(
        partial(_measure_batches, **vocabularies, **token_masks), schema
    )


def fit_bands(metrics: DataFrame, min_texts: int = 20) -> DataFrame:
    """Materialize each metric's ``quartiles`` for every group with at least ``min_texts`` distinct texts.

    ``metrics`` is the output of :func:`measure_texts`; rows that fail the base rules are excluded. Quartiles are
    computed from a histogram of rounded values, so the data per group does not grow with the corpus.
    """
    valid_texts = (
        _classify_texts(metrics)
        .filter("NOT base_failed")
        .select(*_LANGUAGE_SCOPE, "word_chars", *_MEASURES)
        .distinct()
    )
    bin_cols = ["measure", "value"]
    group_cols = [*_LANGUAGE_SCOPE, "scope"]
    return write_scratch_table(
        valid_texts.unpivot(_LANGUAGE_SCOPE, list(_MEASURES), *bin_cols)
        .withColumn("value", F.rint(F.col("value") * 1000) / 1000)
        .groupingSets(
            [scope + bin_cols for scope in _SCOPES], *_LANGUAGE_SCOPE, *bin_cols
        )
        .agg(
            F.count("*").alias("texts"),
            (F.grouping("lang") + F.grouping("length_class")).alias("scope"),
        )
        .groupBy(*group_cols, "measure")
        .agg(
            F.percentile("value", [0.25, 0.75], F.col("texts")).alias("ends"),
            F.sum("texts").alias("texts"),
        )
        .filter(F.col("texts") >= min_texts)
        .groupBy(*group_cols, "texts")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("measure", "ends"))).alias(
                "quartiles"
            )
        )
    )


def evaluate_quality(
    documents: DataFrame,
    sentencepiece_file: str | None = None,
    bpe_file: str | None = None,
    min_texts: int = 20,
    bands: DataFrame | None = None,
) -> DataFrame:
    """Return :func:`measure_texts` output plus ``base_failed``, ``kept`` and ``outside`` (the out-of-band metrics).

    A text fails the base rules if it has fewer than ten words (including null and empty texts) or more than 20% of its
    words are in repeated 5-grams. Unless ``bands`` from an earlier corpus are given, they are fitted on the remaining
    texts, counting duplicates once. If a language has fewer than ``min_texts`` in a length bucket, or ``lang`` is null
    or missing, the script's bands are used instead. If the script also has too few texts of that length, only the byte
    fallback and symbol bands are checked; if it has too few overall, only the base rules apply. Band bounds are
    inclusive. Every row gets a result, and empty input returns no rows.
    """
    metrics = write_scratch_table(
        measure_texts(documents, sentencepiece_file, bpe_file)
    )
    bands = fit_bands(metrics, min_texts) if bands is None else bands
    classified = _classify_texts(metrics)
    num_bands = bands.count()
    for scope, join_keys in enumerate(_SCOPES):
        scope_bands = bands.filter(F.col("scope") == scope).select(
            *join_keys, F.col("quartiles").alias(f"quartiles_{scope}")
        )
        classified = classified.join(
            with_join_hint(scope_bands, num_bands), join_keys, "left"
        )
    return (
        classified.withColumn(
            "outside",
            F.array_compact(
                F.array(*(F.when(_is_outside_band(name), name) for name in _MEASURES))
            ),
        )
        .withColumn("kept", F.expr("NOT base_failed AND size(outside) = 0"))
        .select(
            "doc_id",
            *_COUNT_COLUMNS,
            "base_failed",
            "kept",
            "lang",
            "script",
            *_MEASURES,
            "outside",
            "text_hash",
        )
    )


def drop_rejected(documents: DataFrame, quality_results: DataFrame) -> DataFrame:
    """Drop rows rejected by :func:`evaluate_quality`, preserving all columns. Duplicate rows share the same outcome."""
    rejected = write_scratch_table(
        quality_results.filter("NOT kept").select(*ROW_KEY, "lang").distinct()
    )
    same_language = optional_text(documents, "lang").eqNullSafe(rejected["lang"])
    join_condition = (
        row_key_condition(documents["doc_id"], documents["text"], rejected)
        & same_language
    )
    return documents.join(
        with_join_hint(rejected, rejected.count()), join_condition, "left_anti"
    )


def _classify_texts(metrics: DataFrame) -> DataFrame:
    return metrics.withColumns(
        {
            "base_failed": F.expr(
                "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
            ),
            "length_class": F.least(
                F.length(F.bin("word_chars")) - 1, F.lit(_MAX_LENGTH_CLASS)
            ),
        }
    )


def _is_outside_band(metric: str) -> Column:
    lower_margin, upper_margin, at_any_length = _MEASURES[metric]
    scopes = (
        scope
        for scope, keys in enumerate(_SCOPES)
        if at_any_length or "length_class" in keys
    )
    quartiles = F.coalesce(*(f"quartiles_{scope}" for scope in scopes))[metric]
    iqr_margin = _IQR_MULTIPLIER * (quartiles[1] - quartiles[0])
    is_outlier = F.lit(False)
    if lower_margin is not None:
        is_outlier |= F.col(metric) < quartiles[0] - F.greatest(
            iqr_margin, F.lit(lower_margin)
        )
    if upper_margin is not None:
        is_outlier |= F.col(metric) > quartiles[1] + F.greatest(
            iqr_margin, F.lit(upper_margin)
        )
    return is_outlier


def _measure_batches(
    batches: Iterator[pa.RecordBatch],
    pieces: bytes,
    byte_bpe: bytes,
    is_fallback: np.ndarray,
    is_symbol: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    encode_pieces = create_sentencepiece_encoder(pieces)
    encode_bpe = create_byte_bpe_encoder(byte_bpe)
    for chunk in chunks(batches, "text"):
        texts = chunk["text"]
        words, (data, offsets) = WordBatch.of(texts), byte_view(texts)
        word_chars = pc.utf8_length(words.distinct).to_numpy()[words.codes]
        n_chars, ids = pc.utf8_length(texts).to_numpy(), encode_pieces(texts)
        n_pieces, n_bpe_tokens = (
            np.maximum(tokens.value_lengths().to_numpy(), 1)
            for tokens in (ids, encode_bpe(texts))
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text_hash": chunk["text_hash"],
                "lang": chunk["lang"],
                "script": _detect_main_scripts(words, word_chars),
                "n_words": words.counts,
                "word_chars": words.total(word_chars).astype(np.int64),
                "n_symbols": sum_runs(np.isin(data, list(b"#*$%&|<>")), offsets),
                "n_dup_lines": _count_duplicate_lines(texts),
                "n_repeat_words": _count_repeated_words(words),
                "chars_per_piece": n_chars / n_pieces,
                "chars_per_bpe_token": n_chars / n_bpe_tokens,
                "byte_fallback_share": sum_runs(
                    is_fallback[ids.values.to_numpy()], ids.offsets.to_numpy()
                )
                / n_pieces,
                "symbol_piece_share": sum_runs(
                    is_symbol[ids.values.to_numpy()], ids.offsets.to_numpy()
                )
                / n_pieces,
                "token_entropy": _entropy(ids, len(is_fallback)),
            }
        )


def _build_fallback_mask(processor: sentencepiece.SentencePieceProcessor) -> np.ndarray:
    """Return a mask of byte fallback token ids, excluding line breaks and tabs, which do not indicate low quality."""
    is_byte = np.array(processor.is_byte(list(range(len(processor)))))
    is_byte[processor.piece_to_id([f"<0x{byte:02X}>" for byte in b"\t\n\r"])] = False
    return is_byte


def _build_symbol_mask(processor: sentencepiece.SentencePieceProcessor) -> np.ndarray:
    """Return a mask of pieces with no alphanumeric characters and a symbol other than sentence punctuation."""

    def is_symbol_char(char: str) -> bool:
        category = unicodedata.category(char)
        return (
            category[0] in "PS"
            and category not in _SENTENCE_CATEGORIES
            and char not in _SENTENCE_MARKS
        )

    pieces = (
        piece.replace("▁", "")
        for piece in processor.id_to_piece(list(range(len(processor))))
    )
    return np.array(
        [
            not any(map(str.isalnum, piece)) and any(map(is_symbol_char, piece))
            for piece in pieces
        ]
    )


def _entropy(ids: pa.ListArray, vocab_size: int) -> np.ndarray:
    """Compute the Shannon entropy of each text's token frequencies, in bits per token."""
    pairs = pc.list_parent_indices(ids).to_numpy() * vocab_size + ids.values.to_numpy()
    pairs, counts = np.unique(pairs, return_counts=True)
    probs = counts / ids.value_lengths().to_numpy()[pairs // vocab_size]
    return np.bincount(pairs // vocab_size, -probs * np.log2(probs), len(ids)).astype(
        np.float64
    )


def _detect_main_scripts(words: WordBatch, word_chars: np.ndarray) -> pa.Array:
    """Return the script whose words cover the most characters in each text, or ``Other`` if no known script matches."""
    names = ["Other", *SCRIPTS]
    script_ids = np.zeros(len(words.distinct), np.int64)
    unmatched = np.arange(len(words.distinct))
    for script_id, name in enumerate(SCRIPTS, 1):
        is_match = pc.match_substring_regex(
            words.distinct.take(unmatched), rf"\p{{{name}}}"
        ).to_numpy(zero_copy_only=False)
        script_ids[unmatched[is_match]], unmatched = script_id, unmatched[~is_match]
    script_ids = script_ids[words.codes]
    char_counts = np.bincount(
        words.text_of * len(names) + script_ids,
        word_chars * (script_ids > 0),
        len(words.counts) * len(names),
    )
    return pa.array(names).take(char_counts.reshape(-1, len(names)).argmax(axis=1))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines that duplicate an earlier line in the same text."""
    lines = pc.split_pattern(texts, "\n")
    encoded = lines.flatten().dictionary_encode()
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )
    line_ids = encoded.indices.to_numpy().astype(np.int64)
    pairs = np.sort(
        (line_ids * len(texts) + pc.list_parent_indices(lines).to_numpy())[
            has_word[line_ids]
        ]
    )
    return np.bincount(
        pairs[1:][np.diff(pairs) == 0] % len(texts), minlength=len(texts)
    )


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    """Count each text's words in repeated n-grams. Candidates are found by hash and verified word by word."""
    starts, hashes = words.windows(_WINDOW_WORDS)
    starts = starts[_is_duplicated(hashes + words.text_of[starts].astype(np.uint64))]
    starts = starts[words.counts[words.text_of[starts]] >= _WINDOW_WORDS]
    positions = starts[:, None] + np.arange(_WINDOW_WORDS)
    ngram_keys = np.column_stack(
        [words.text_of[starts], words.codes[positions]]
    ).astype(np.int32)
    covered = np.zeros(len(words.codes), bool)
    covered[
        positions[
            _is_duplicated(ngram_keys.view(f"V{4 * (_WINDOW_WORDS + 1)}").ravel())
        ]
    ] = True
    return words.total(covered).astype(np.int64)


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1

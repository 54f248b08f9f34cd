"""Score texts for toxicity with gradient-boosted trees over dense features and isotonic calibration.

The feature lexicon is learned from the labels, so it adapts to whatever languages they cover. Training features
use out-of-fold lexicons to prevent target leakage; otherwise the trees would overfit to terms that only memorize
individual texts. Scoring is a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoledger.llm.batches import WordBatch, chunks, with_memory_release
from genoledger.llm.boosting import CalibratedTrees, fit_calibrated
from genoledger.llm.corpus import bound_text_batches, select_hashed_texts
from genoledger.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    extract_dense_features,
    normalize_words,
    extract_terms,
)
from genoledger.operators.spreading import with_join_hint
from genoledger.storage.workspace import write_scratch_table

TOXICITY_THRESHOLD = 0.5

_NUM_FOLDS = 4
_MIN_TERM_STRENGTH = 0.3
# Weaker terms, such as insults quoted in clean texts, must occur in this many more toxic texts than expected by chance.
_WEAK_STRENGTH, _WEAK_EVIDENCE = 0.1, 20
# Additive smoothing: a pseudocount of clean texts that keeps the strength of rare terms low.
_STRENGTH_SMOOTHING = 4
_COUNT_COLUMNS = [
    f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(_NUM_FOLDS)
]


class ToxicityModel(NamedTuple):
    """The fitted state needed for scoring. It can be pickled and reused on another corpus."""

    lexicon: Lexicon
    trees: CalibratedTrees


def is_held_out(doc_id: Column) -> Column:
    """Flag the holdout set excluded from training: one fifth of the documents, plus those with a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def fit_toxicity(
    documents_df: DataFrame,
    labels_df: DataFrame,
    max_training_rows: int = 30_000,
    num_trees: int = 40,
    depth: int = 3,
) -> ToxicityModel:
    """Fit a model on up to ``max_training_rows`` labeled documents outside the holdout set, sampled by id hash.

    ``labels_df`` has ``doc_id`` and ``toxic``. Null labels are ignored. Duplicate texts count once and are toxic if
    any copy is. If an id has several texts, the first in sort order is used. With only one class, every text scores
    as that class; with no labels, as 0. The lexicon keeps every informative term in the sampled documents.
    """
    texts_df = select_hashed_texts(documents_df)
    train_labels_df = labels_df.select(
        "doc_id", F.col("toxic").cast("boolean").cast("int").alias("toxic")
    ).dropna()
    train_labels_df = (
        train_labels_df.filter(~is_held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    matched_df = train_labels_df.join(texts_df.select("doc_id").distinct(), "doc_id")
    sampled_df = matched_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_training_rows
    )
    examples_df = write_scratch_table(
        texts_df.join(with_join_hint(sampled_df, max_training_rows), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS)))
    )
    *out_of_fold_lexicons, lexicon = _learn_lexicons(examples_df)
    feature_table = examples_df.mapInArrow(
        partial(_describe, lexicons=out_of_fold_lexicons), "example array<double>"
    ).toArrow()
    matrix = (
        feature_table["example"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, 2 + len(FEATURES))
    )
    matrix = matrix[np.lexsort(matrix.T)]
    return ToxicityModel(
        lexicon,
        fit_calibrated(matrix[:, 2:], matrix[:, 0], matrix[:, 1], num_trees, depth),
    )


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Return the probability that the whole text is toxic. Null is scored as empty text."""

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        text_chunks = chunks([pa.record_batch({"text": texts})], "text")
        scores = [
            model.trees.probability(
                extract_dense_features(chunk["text"], model.lexicon)
            )
            for chunk in text_chunks
        ]
        return pa.array(np.concatenate([np.zeros(0), *scores]))

    return toxicity(text.cast("string"))


def score_toxicity(documents_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``held_out``, ``score`` and ``predicted`` (0 or 1) for every row, including duplicates."""
    held_out = is_held_out(F.col("doc_id"))
    score = toxicity_score(model, F.col("text"))
    scored_df = select_hashed_texts(documents_df).select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def drop_toxic(documents_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep the rows that score below ``TOXICITY_THRESHOLD``, preserving all columns."""
    bound_text_batches(documents_df.sparkSession)
    return documents_df.filter(
        toxicity_score(model, documents_df["text"]) < TOXICITY_THRESHOLD
    )


def _learn_lexicons(examples_df: DataFrame) -> list[Lexicon]:
    """Return each out-of-fold lexicon, then one fitted on all folds. Strength is a term's lift in the toxic rate."""
    base_rate = min(examples_df.agg(F.avg("toxic")).first()[0] or 0, 0.99)
    counts_schema = ", ".join(
        ["term string", *(f"{name} long" for name in _COUNT_COLUMNS)]
    )
    partial_counts_df = examples_df.mapInArrow(
        with_memory_release(_count_terms), counts_schema
    )
    counts_df = partial_counts_df.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )

    def compute_strength(excluded_fold: int) -> Column:
        clean, toxic = (
            sum(
                F.col(f"{label}_{fold}")
                for fold in range(_NUM_FOLDS)
                if fold != excluded_fold
            )
            for label in ("clean", "toxic")
        )
        excess = toxic - clean * base_rate / (1 - base_rate)
        lift = excess / (toxic + clean + _STRENGTH_SMOOTHING)
        min_strength = F.when(excess >= _WEAK_EVIDENCE, _WEAK_STRENGTH).otherwise(
            _MIN_TERM_STRENGTH
        )
        return F.when(lift >= min_strength, lift).otherwise(0.0)

    strengths_df = counts_df.select(
        "term",
        F.array(*map(compute_strength, range(_NUM_FOLDS + 1))).alias("strengths"),
    )
    lexicon_table = (
        strengths_df.filter(F.array_max("strengths") > 0).toArrow().sort_by("term")
    )
    terms = lexicon_table["term"].combine_chunks().cast(pa.string())
    strength_matrix = (
        lexicon_table["strengths"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FOLDS + 1)
    )
    return [
        Lexicon(terms.filter(strengths > 0), strengths[strengths > 0])
        for strengths in strength_matrix.T
    ]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency per chunk, by label and fold."""
    for chunk in chunks(batches, "text"):
        words = WordBatch.of(chunk["text"])
        forms = extract_terms(normalize_words(words.distinct)[0])
        terms = pa.concat_arrays(forms).dictionary_encode()
        codes = terms.indices.to_numpy().astype(np.int64).reshape(len(forms), -1)
        word_idx, text_idx = np.divmod(
            _sorted_unique(words.codes.astype(np.int64) * len(chunk) + words.text_of),
            len(chunk),
        )
        term_idx, text_idx = np.divmod(
            _sorted_unique(codes[:, word_idx] * len(chunk) + text_idx), len(chunk)
        )
        column_idx = chunk["toxic"].to_numpy() * _NUM_FOLDS + chunk["fold"].to_numpy()
        counts = np.bincount(
            column_idx[text_idx] * len(terms.dictionary) + term_idx,
            None,
            len(_COUNT_COLUMNS) * len(terms.dictionary),
        )
        yield pa.record_batch(
            [terms.dictionary, *counts.reshape(len(_COUNT_COLUMNS), -1)],
            ["term", *_COUNT_COLUMNS],
        )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values, axis=None)
    return values[np.diff(values, prepend=-1) > 0]


def _describe(
    batches: Iterator[pa.RecordBatch], lexicons: list[Lexicon]
) -> Iterator[pa.RecordBatch]:
    """Yield the label, fold and out-of-fold features of each example."""
    for chunk in chunks(batches, "text"):
        for fold, lexicon in enumerate(lexicons):
            fold_rows = chunk.filter(chunk["fold"].to_numpy() == fold)
            matrix = np.column_stack(
                [
                    fold_rows["toxic"],
                    fold_rows["fold"],
                    extract_dense_features(fold_rows["text"], lexicon),
                ]
            )
            yield pa.record_batch(
                {"example": pa.array(list(matrix), pa.list_(pa.float64()))}
            )

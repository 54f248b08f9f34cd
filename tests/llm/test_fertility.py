"""Tests for text and token metrics against a Python reference and for quality filtering of corrupted texts."""

import math
import re
from collections import Counter

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from genoledger.llm.corpus import read_table
from genoledger.llm.fertility import (
    drop_rejected,
    fit_bands,
    evaluate_quality,
    measure_texts,
)
from genoledger.llm.queries import fertility_verdicts
from genoledger.llm.vocabularies import BYTE_BPE_FILE, SENTENCEPIECE_FILE
from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_words, vocabulary
from tests.support import assert_same_rows, to_sorted_tuples


def reference_metrics(rows):
    sp_model = sentencepiece.SentencePieceProcessor(vocabulary(SENTENCEPIECE_FILE))
    bpe = Tokenizer.from_file(vocabulary(BYTE_BPE_FILE))
    bpe.encode_special_tokens = True
    for doc_id, text in rows:
        text = text or ""
        words, ids = re.findall(r"[^\x20\x09-\x0D]+", text), sp_model.encode(text)
        lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
        ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        counts = Counter(ngrams)
        repeated = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
        n_fallback = sum(
            sp_model.is_byte(id_)
            and sp_model.id_to_piece(id_) not in "<0x09><0x0A><0x0D>"
            for id_ in ids
        )
        yield {
            "doc_id": doc_id,
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": len(re.findall("[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(repeated),
            "base_failed": len(words) < 10 or 100 * len(repeated) > 20 * len(words),
            "chars_per_piece": len(text) / max(len(ids), 1),
            "chars_per_bpe_token": len(text) / max(len(bpe.encode(text).ids), 1),
            "byte_fallback_share": n_fallback / max(len(ids), 1),
            "token_entropy": sum(
                (n / len(ids) * math.log2(len(ids) / n) for n in Counter(ids).values()),
                0.0,
            ),
        }


def test_metrics_match_python_reference(spark):
    edge_cases = [
        "a a a a a a",
        "a b c d e",
        "x\n\n \nx\nx \n \nx\r\nx",
        "#a* $%&|<>\n" * 3,
        "same start",
        "same start",
    ]
    boundary_cases = [
        " ".join([*"abcde", *map(str, range(n_unique)), *"abcde"])
        for n_unique in (39, 40)
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(edge_cases + boundary_cases)]
    expected = list(reference_metrics(rows))
    quality_df = evaluate_quality(documents(spark, rows))
    assert_same_rows(quality_df.select(*expected[0]), expected)
    assert all(
        kept != failed
        for kept, failed in to_sorted_tuples(quality_df, "kept", "base_failed")
    ), "too few texts for any band"


def test_bands_are_fitted_per_language_and_ignore_duplicates(scattered):
    def make_text(seed, transform=str):
        return " ".join(map(transform, generate_words(seed, 150)))

    normal_rows = [(n, make_text(n)) for n in range(100)] + [
        (n, make_text("copied")) for n in range(100, 300)
    ]
    uppercase_rows = [
        (n, make_text(n, lambda word: "-".join(word.upper()[:3])))
        for n in range(300, 325)
    ]
    corrupted = {
        400: make_text(0, lambda word: "-".join(word.upper()[:3])),
        401: make_text(1, lambda word: word.replace("a", "\ue000")),
        402: " ".join(
            np.random.default_rng(0).choice(
                "the water house green table river stone".split(), 150
            )
        ),
        403: make_text(3, lambda word: "-".join(word.upper()[:3])),
    }
    lang = F.expr(
        "CASE WHEN doc_id BETWEEN 300 AND 399 THEN 'loud' WHEN doc_id NOT IN (0, 403) THEN 'usual' END"
    )
    quality_df = evaluate_quality(
        documents(
            scattered, [*normal_rows, *uppercase_rows, *corrupted.items()]
        ).withColumn("lang", lang)
    )
    rejected = dict(
        to_sorted_tuples(quality_df.filter("NOT kept"), "doc_id", "outside")
    )
    assert rejected.keys() == corrupted.keys()
    assert "chars_per_piece" in rejected[400] and "chars_per_piece" in rejected[403]
    assert "byte_fallback_share" in rejected[401] and "token_entropy" in rejected[402]


def test_rejects_symbol_separators_but_allows_punctuation(spark):
    separators = {-1: " | ", -2: "### ", -3: " → "}
    noisy_rows = [
        (n, separator.join(generate_words(n, 150)))
        for n, separator in separators.items()
    ]
    price_row = (-4, " ".join([*generate_words(-4, 150), "costs $5 & 10% more"]))
    punctuation_row = (-5, "“Well – no!” (she said); it's «so», ¿no? 好。")
    quality_df = evaluate_quality(
        documents(
            spark,
            [
                *((n, " ".join(generate_words(n, 150))) for n in range(60)),
                *noisy_rows,
                price_row,
            ],
        )
    )
    assert to_sorted_tuples(
        quality_df.filter("array_contains(outside, 'symbol_piece_share')"), "doc_id"
    ) == [(-3,), (-2,), (-1,)]
    assert quality_df.filter("NOT kept").count() == len(noisy_rows)
    metrics_df = measure_texts(documents(spark, [punctuation_row, (-6, "a | b | c")]))
    assert to_sorted_tuples(metrics_df, "doc_id", "symbol_piece_share") == [
        (-6, 0.4),
        (-5, 0),
    ]


def test_saved_bands_filter_mostly_noisy_batch(spark, tmp_path):
    baseline_df = documents(
        spark, [(n, " ".join(generate_words(n, 150))) for n in range(40)]
    )
    fit_bands(measure_texts(baseline_df)).write.parquet(f"{tmp_path}/bands")
    clean_rows = [(doc_id, " ".join(generate_words(1, 150))) for doc_id in (0, 0, None)]
    noisy_rows = [
        (doc_id, " | ".join(generate_words(doc_id, 150)))
        for doc_id in [*range(30), None]
    ]
    batch_df = documents(spark, [*clean_rows, *noisy_rows, (-1, None), (-2, "")])
    filtered_df = drop_rejected(
        batch_df,
        evaluate_quality(batch_df, bands=spark.read.parquet(f"{tmp_path}/bands")),
    )
    assert (
        filtered_df.columns == batch_df.columns
        and to_sorted_tuples(filtered_df, "doc_id", "text") == clean_rows
    )


def test_handles_empty_input_without_language_column(spark):
    empty_df = documents(spark, []).drop("lang")
    quality_df = evaluate_quality(empty_df)
    assert (
        to_sorted_tuples(quality_df)
        == to_sorted_tuples(drop_rejected(empty_df, quality_df))
        == []
    )


def test_keeps_high_quality_and_rejects_low_quality_sample_texts(spark, medium):
    quality_df = fertility_verdicts(spark, medium).join(
        read_table(spark, medium, "labels"), "doc_id"
    )
    kept, labels = np.array(
        to_sorted_tuples(quality_df.filter("NOT base_failed"), "kept", "quality")
    ).T
    assert kept[labels == 1].mean() > 0.98 and kept[labels == 0].mean() < 0.2

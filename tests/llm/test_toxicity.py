"""Tests for the toxicity classifier, evaluated on held-out data. The toxic texts are synthetic."""

import random
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from genoledger.llm.boosting import fit_calibrated, fit_isotonic, fit_trees
from genoledger.llm.corpus import read_table
from genoledger.llm.queries import toxicity_scores
from genoledger.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from genoledger.llm.toxicity_features import FEATURES, Lexicon, extract_dense_features
from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_words
from tests.support import create_df, to_sorted_tuples

INSULTS = ["dimwit", "numbskull", "nitwit", "blockhead"]
LABELS = {doc_id: int(doc_id % 4 == 0) for doc_id in range(400)}


def text_of(doc_id):
    rng = random.Random(doc_id)
    words = generate_words(doc_id, 10 + doc_id % 90)
    for insult in rng.choices(INSULTS, k=3 * LABELS[doc_id]):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def is_held_out(doc_id):
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % 5 == 0


def labels(spark, rows):
    return create_df(spark, "doc_id bigint, toxic bigint", rows)


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark, [*((doc_id, text_of(doc_id)) for doc_id in LABELS), *EDGE_CASE_ROWS]
    )


EDGE_CASE_LABELS = [(None, 1), (1, None), (2, 0), (-1, 0), (-2, 0), (-5, 0), (9999, 1)]


@pytest.fixture(scope="module")
def model(spark, corpus):
    return fit_toxicity(corpus, labels(spark, [*LABELS.items(), *EDGE_CASE_LABELS]))


def test_held_out_texts_are_classified_correctly_and_edge_cases_are_non_toxic(
    corpus, model
):
    rows = to_sorted_tuples(score_toxicity(corpus, model))
    assert len(rows) == len(LABELS) + len(EDGE_CASE_ROWS)
    for doc_id, held_out, score, predicted in rows:
        assert held_out == is_held_out(doc_id)
        assert 0 <= score <= 1 and predicted == (score >= 0.5) == LABELS.get(doc_id, 0)


def test_training_is_independent_of_held_out_labels_and_partitioning(
    spark, corpus, model
):
    flipped_labels = [
        (doc_id, 1 - toxic if is_held_out(doc_id) else toxic)
        for doc_id, toxic in LABELS.items()
    ]
    retrained_model = fit_toxicity(
        corpus.repartition(5), labels(spark, [*flipped_labels, *EDGE_CASE_LABELS])
    )
    assert to_sorted_tuples(
        score_toxicity(corpus, retrained_model)
    ) == to_sorted_tuples(score_toxicity(corpus, model))


def test_drops_documents_with_obfuscated_inflected_or_trailing_insults(spark, model):
    endings = [
        "D1MW!T!!! n.i.t.w.i.t bl0ckhead",
        "dimwits, numbskulled nitwittery",
        "kind regards",
    ]
    texts = [" ".join([*generate_words(0, 30), ending]) for ending in endings] + [
        " ".join(generate_words(1, 30_000) + INSULTS * 400)
    ]
    input_df = documents(spark, enumerate(texts))
    filtered_df = drop_toxic(input_df, model)
    assert filtered_df.columns == input_df.columns and to_sorted_tuples(
        filtered_df, "doc_id", "score"
    ) == [(2, "mine")]


def test_ambiguous_word_is_toxic_in_second_person_context(spark):
    phrases = [
        "you are trash",
        *["take out the trash"] * 3,
        *["thank you"] * 3,
        *["good morning"] * 5,
    ]
    rows = [
        (
            n,
            " ".join(
                [*generate_words(n, 20), phrases[n % 12], *generate_words(-n, 20)]
            ),
        )
        for n in range(960)
    ]
    input_df = documents(spark, rows)
    scored_df = score_toxicity(
        input_df,
        fit_toxicity(input_df, labels(spark, [(n, int(n % 12 == 0)) for n, _ in rows])),
    )
    assert all(
        predicted == (n % 12 == 0)
        for n, predicted in to_sorted_tuples(
            scored_df.filter("held_out"), "doc_id", "predicted"
        )
    )


def test_empty_labels_score_zero_and_empty_corpus_returns_no_rows(spark, corpus):
    assert set(
        to_sorted_tuples(
            score_toxicity(corpus, fit_toxicity(corpus, labels(spark, []))), "score"
        )
    ) == {(0.0,)}
    empty_df = documents(spark, [])
    assert (
        to_sorted_tuples(
            score_toxicity(
                empty_df, fit_toxicity(empty_df, labels(spark, LABELS.items()))
            )
        )
        == []
    )


def test_dense_features_match_hand_computed_values():
    lexicon = Lexicon(pa.array(["dimw", "dull "]), np.array([1.0, 0.5]))
    feature_matrix = extract_dense_features(
        pa.array(["dull", "YOU utter d1mwit!! dullness", None, "you"]), lexicon
    )
    features = dict(zip(FEATURES, feature_matrix[1]))
    assert (
        features["density_from_0.3"]
        == features["density_from_0.9"]
        == features["obfuscation_rate"]
        == 0.25
    )
    assert (features["capitals_rate"], features["exclamation_rate"]) == (0.25, 0.5)
    assert features["second_person_proximity"] == 1 / 2 / 2
    assert (
        dict(zip(FEATURES, feature_matrix[0]))["second_person_proximity"] == 0
        and not feature_matrix[2].any()
    )


def test_trees_learn_an_interaction_and_are_calibrated():
    rng = np.random.default_rng(0)
    features = rng.random((8000, 3))
    probability = np.where((features[:, 0] > 0.3) & (features[:, 1] > 0.6), 0.8, 0.1)
    classifier = fit_calibrated(
        features,
        (rng.random(8000) < probability) * 1.0,
        np.arange(8000) % 4,
        trees=30,
        depth=3,
    )
    assert np.abs(classifier.probability(features) - probability).mean() < 0.03


def test_isotonic_curve_pools_violators_and_ties():
    curve = fit_isotonic(np.array([1.0, 2, 3, 4, 4, 5]), np.array([0.0, 1, 0, 0, 1, 1]))
    assert np.interp([0, 1, 2, 4, 5, 6], *curve).tolist() == [0, 0, 0.5, 0.5, 1, 1]


def test_sample_corpus_has_high_held_out_precision_and_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    predicted, toxic = np.array(to_sorted_tuples(scored_df, "predicted", "toxic")).T
    assert predicted[toxic == 1].mean() > 0.9 and toxic[predicted == 1].mean() > 0.9


def test_lexicon_retains_all_predictive_terms(spark):
    insults = list(
        map(
            "".join,
            product("cghjqw", "abcdefghij", "klmnopqrst", "abcdefghij", "klmnopqrst"),
        )
    )
    rows = [
        (n, " ".join([*generate_words(n, 5), *(insults if n < 8 else [])]))
        for n in range(40)
    ]
    model = fit_toxicity(
        documents(spark, rows), labels(spark, [(n, int(n < 8)) for n in range(40)])
    )
    assert {f"{insult} " for insult in insults} <= set(model.lexicon.terms.to_pylist())


@pytest.mark.parametrize("seed", range(3))
def test_trees_match_exhaustive_split_search(seed):
    def compute_leaf_values(node_mask, depth):
        def compute_gain(left_mask):
            return sum(
                residuals[side].sum() ** 2 / (hessians[side].sum() + 1)
                for side in (node_mask & left_mask, node_mask & ~left_mask)
            )

        if not depth:
            return (
                node_mask
                * 0.2
                * residuals[node_mask].sum()
                / (hessians[node_mask].sum() + 1)
            )
        left_mask = max(
            (
                column <= threshold
                for column in features.T
                for threshold in np.unique(column)
            ),
            key=compute_gain,
        )
        return compute_leaf_values(
            node_mask & left_mask, depth - 1
        ) + compute_leaf_values(node_mask & ~left_mask, depth - 1)

    rng = np.random.default_rng(seed)
    features = rng.integers(0, 30, (400, 4)).astype(float)
    toxic = (features[:, 0] * features[:, 1] + rng.normal(0, 80, 400) > 250).astype(
        float
    )
    log_odds = np.full(400, np.log((toxic.sum() + 0.5) / (400.5 - toxic.sum())))
    for _ in range(6):
        probability = 1 / (1 + np.exp(-log_odds))
        residuals, hessians = toxic - probability, probability * (1 - probability)
        log_odds += compute_leaf_values(np.ones(400, bool), 3)
    assert fit_trees(features, toxic, trees=6, depth=3).log_odds(
        features
    ) == pytest.approx(log_odds)


def test_isotonic_calibration_matches_max_min_formula():
    toxic = (np.random.default_rng(0).random(40) < np.linspace(0, 1, 40)).astype(float)
    means = [
        [toxic[low : high + 1].mean() if low <= high else 1 for high in range(40)]
        for low in range(40)
    ]
    expected = [max(min(row[i:]) for row in means[: i + 1]) for i in range(40)]
    assert np.interp(
        np.arange(40), *fit_isotonic(np.arange(40), toxic)
    ) == pytest.approx(expected)

"""Check trie search and Viterbi segmentation against brute force, and verify that encoding round-trips exactly."""

from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from genoledger.llm.double_array import DoubleArrayTrie
from genoledger.llm.queries import unigram_ids
from genoledger.llm.unigram import UnigramModel, decode, encode, load_unigram
from genoledger.llm.vocabularies import SENTENCEPIECE_FILE
from tests.llm.texts import EDGE_CASE_ROWS, documents, vocabulary
from tests.support import assert_same_rows, get_physical_plan, to_sorted_tuples

BYTE_TOKENS = [f"<0x{byte:02X}>" for byte in range(256)]


@pytest.fixture(scope="module")
def model():
    return load_unigram()


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.sets(st.text("ab\x00é", min_size=1, max_size=4)),
    st.text("ab\x00éc", max_size=20),
)
def test_trie_finds_every_occurrence_of_every_key(words, text):
    values = {word.encode(): value for value, word in enumerate(sorted(words))}
    data = text.encode()
    matches = DoubleArrayTrie.of(values).find_all(
        np.frombuffer(data, np.uint8), np.full(len(data), len(data))
    )
    expected = (
        (offset, key)
        for key in values
        for offset in range(len(data))
        if data.startswith(key, offset)
    )
    assert sorted(zip(*matches)) == sorted(
        (offset, offset + len(key), values[key]) for offset, key in expected
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=4), st.integers(-9, -1), min_size=1
    ),
    st.lists(
        st.text("ab é語", max_size=14)
        | st.text("ab", max_size=2).map(lambda part: part * 75),
        max_size=3,
    ),
)
def test_viterbi_finds_optimal_segmentation(scores, texts):
    scores_by_text = {piece.replace("▁", " "): score for piece, score in scores.items()}

    @cache
    def compute_best_score(text):
        if not text:
            return 0
        candidates = [
            score + compute_best_score(text[len(piece) :])
            for piece, score in scores_by_text.items()
            if text.startswith(piece)
        ]
        return max(
            [*candidates, min(scores.values()) - 10 + compute_best_score(text[1:])]
        )

    model = UnigramModel.of([*BYTE_TOKENS, *scores], [0] * 256 + list(scores.values()))
    for text, ids in zip(
        texts, model.encoder()(pa.array(texts, pa.string())).to_pylist(), strict=True
    ):
        assert b"".join(model.spellings[id_].as_py() for id_ in ids) == text.encode()
        assert model.scores[ids].sum() == compute_best_score(text)


def test_segmentation_of_long_run_without_forced_boundary_depends_on_suffix():
    model = UnigramModel.of([*BYTE_TOKENS, "a", "aa", "ab"], [0] * 256 + [-5, -1, -1])
    even_ids, odd_ids = model.encoder()(
        pa.array(["a" * 200 + "b", "a" * 201 + "b"])
    ).to_pylist()
    assert (even_ids, odd_ids) == ([256, *[257] * 99, 258], [*[257] * 100, 258])


def test_tie_break_prefers_longer_last_piece():
    model = UnigramModel.of([*BYTE_TOKENS, "a", "bc", "ab", "c"], [0] * 256 + [-1] * 4)
    assert model.encoder()(pa.array(["abc"])).to_pylist() == [[256, 257]]


def test_edge_cases_round_trip_and_match_sentencepiece_decoding(spark, model):
    encoded_df = encode(documents(spark, EDGE_CASE_ROWS), model)
    assert_same_rows(
        decode(encoded_df, model),
        [{"doc_id": doc_id, "text": text or ""} for doc_id, text in EDGE_CASE_ROWS],
    )
    processor = sentencepiece.SentencePieceProcessor(vocabulary(SENTENCEPIECE_FILE))
    texts = {text or "" for _, text in EDGE_CASE_ROWS}
    for ids, n_pieces, n_byte_pieces, round_trip in to_sorted_tuples(
        encoded_df, "ids", "n_pieces", "n_byte_pieces", "round_trip"
    ):
        assert (
            round_trip
            and n_pieces == len(ids)
            and n_byte_pieces == sum(map(processor.is_byte, ids))
        )
        assert processor.decode(ids) in texts


def test_common_words_are_single_pieces_and_unknown_characters_use_byte_fallback(
    spark, model
):
    ((ids,),) = to_sorted_tuples(
        encode(documents(spark, [(1, "the world\ue000")]), model), "ids"
    )
    pieces = sentencepiece.SentencePieceProcessor(
        vocabulary(SENTENCEPIECE_FILE)
    ).id_to_piece(ids)
    assert pieces == ["▁the", "▁world", "<0xEE>", "<0x80>", "<0x80>"]


def test_decode_handles_null_control_unknown_and_invalid_ids(spark, model):
    lead_byte_id = int(model.byte_ids[0xC3])
    table = pa.table(
        {
            "doc_id": [1, 2, 3, 4],
            "ids": [None, [], [1, 2], [lead_byte_id, None, -1, 10**12]],
        }
    )
    assert to_sorted_tuples(decode(spark.createDataFrame(table), model)) == [
        (1, ""),
        (2, ""),
        (3, ""),
        (4, "\ufffd" * 4),
    ]


def test_empty_input_returns_no_rows(spark, model):
    assert to_sorted_tuples(decode(encode(documents(spark, []), model), model)) == []


def test_sample_corpus_round_trips_without_a_shuffle(spark, small):
    encoded_df = unigram_ids(spark, small)
    assert set(to_sorted_tuples(encoded_df, "round_trip")) == {
        (True,)
    } and "Exchange" not in get_physical_plan(encoded_df)

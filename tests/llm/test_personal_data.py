"""Test seed entities against reference regexes, and bootstrapping on injected identifiers. All data is synthetic."""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from genoledger.llm.personal_data import (
    IdentifierConfig,
    bootstrap_instances,
    find_mentions,
    find_personal_data,
    locate_personal_data,
    redact,
)
from genoledger.llm.queries import personal_data_spans
from genoledger.operators import spreading
from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_words
from tests.support import assert_same_rows, get_physical_plan, to_sorted_tuples


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_redaction(doc_id, text):
    spans = sorted(
        (match.start(), order, kind, match.end())
        for order, (kind, (pattern, is_valid)) in enumerate(REFERENCE_DETECTORS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = {
        f"n_{kind}": sum(span[2] == kind for span in spans)
        for kind in REFERENCE_DETECTORS
    }
    return {
        "doc_id": doc_id,
        **counts,
        "base_sha256": hashlib.sha256(serialized_spans.encode()).hexdigest(),
    }, serialized_spans


def test_seed_entities_match_reference_regexes_on_random_text(spark, tmp_path, medium):
    fragments = [
        "a@b.c",
        "_d@e.f",
        "1.2.3.4",
        "256",
        "0255",
        "4111 1111-1111 1111",
        "+1 (555) 010-9999",
        "+30569309025904",
    ]
    fragments += [*".. -+@(\né\U0001f600x70", "word "]
    rng = random.Random(0)
    rows = [
        (10_000 + index, "".join(rng.choices(fragments, k=rng.randint(1, 14))))
        for index in range(1500)
    ]
    rows += [
        *EDGE_CASE_ROWS[:-1],
        *zip(*pq.read_table(f"{medium}/documents.parquet")[:300].to_pydict().values()),
    ]
    table = pa.table(
        {"doc_id": [row[0] for row in rows], "text": [row[1] for row in rows]}
    )
    pq.write_table(table, tmp_path / "documents.parquet")

    actual = personal_data_spans(spark, str(tmp_path)).toArrow()
    expected = [reference_redaction(*row[:2]) for row in rows]
    assert_same_rows(actual.drop_columns("spans"), [row for row, _ in expected])
    assert all(
        sum(row[f"n_{kind}"] for row, _ in expected) > 50
        for kind in REFERENCE_DETECTORS
    )
    spans = dict(zip(actual["doc_id"].to_pylist(), actual["spans"].to_pylist()))
    assert all(
        set(seed_spans.split(",")) <= {"", *spans[row["doc_id"]].split(",")}
        for row, seed_spans in expected
    )


@pytest.fixture(scope="module")
def planted():
    lines = [f"reach me at person{n}@example.org" for n in range(120)]
    lines += [
        f"{cue} user_{n}" for n in range(20) for cue in ("reach me at", "chat handle")
    ]
    lines += [f"please ring +44 20 7946 0{n:03}" for n in range(12)]
    lines += [
        f"order number {value}"
        for value in ["+44 20 7946 0999", *(f"A{n}00B7" for n in range(30))]
    ]
    lines += ["reach me at 2024-01-01", *["dated 2024-01-01"] * 30, "reach me at home"]
    lines += [
        "reach me at kim[at]example[dot]org",
        "please ring (020) 7946 0018",
        "chat handle night_owl",
    ]
    return [
        (n, " ".join([*generate_words(n, 6), line, *generate_words(-n, 6)]))
        for n, line in enumerate(lines)
    ]


@pytest.mark.parametrize(
    ("rounds", "second_hand"), [(1, {}), (3, {"night_owl": "email"})]
)
def test_reliable_patterns_find_unseen_identifiers_iteratively(
    scattered, planted, rounds, second_hand
):
    spans_df = find_personal_data(documents(scattered, planted), rounds).selectExpr(
        "document.text", "inline(spans)"
    )
    learned = {
        text[start:end]: kind
        for text, start, end, kind, *_ in to_sorted_tuples(spans_df.where("learned"))
    }
    first_round_matches = {
        "kim[at]example[dot]org": "email",
        "(020) 7946 0018": "phone",
    }
    assert learned == {
        **{f"user_{n}": "email" for n in range(20)},
        **first_round_matches,
        **second_hand,
    }


def test_mentions_are_counted_once_across_reliable_patterns_and_duplicate_texts(
    scattered,
):
    # The cues, addresses and handles are synthetic.
    cues = [f"cue{letter}" for letter in "abcdefghijkl"]
    lines = [f"{cue} person{n}@example.org" for cue in cues for n in range(12)]
    lines += [f"write to person{n}@example.org right now" for n in range(12)]
    lines += [f"{cue} spread_out" for cue in cues]
    lines += ["cuea much_copied", *["signed much_copied"] * 50]
    lines += [
        *["write to 2024-01-01 right now"] * 50,
        *(f"dated 2024-01-01 page {n}" for n in range(15)),
    ]
    spans_df = find_personal_data(documents(scattered, [*enumerate(lines)])).selectExpr(
        "document.text", "inline(spans)"
    )
    learned = [
        text[start:end]
        for text, start, end, *_ in to_sorted_tuples(spans_df.where("learned"))
    ]
    assert sorted(learned) == ["much_copied"] * 51 + ["spread_out"] * 12


def test_redaction_merges_overlapping_spans_and_preserves_other_rows(spark):
    pii_dense_text = "\U0001f600 " + "write to a@example.org or é 10.0.0.1\n" * 8_000
    redactions = {
        "+30569309025904@example.org!": "[EMAIL]!",
        "pay 4111 1111 1111 1111.2.3.4 now": "pay [CARD].2.3.4 now",
        pii_dense_text: pii_dense_text.replace("a@example.org", "[EMAIL]").replace(
            "10.0.0.1", "[IP]"
        ),
    }
    pathological_rows = [
        (20, "1" * 100_000),
        (21, "1 " * 50_000),
        (22, "a" * 100_000 + "@"),
        (23, "+1" + "(" * 100_000),
    ]
    input_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            *pathological_rows,
            *zip([1, None, 2], redactions),
            (1, next(iter(redactions))),
        ],
    )
    redacted_df = redact(input_df)
    assert redacted_df.dtypes == input_df.dtypes
    updates = {
        old: {"text": new, "n_chars": len(new)} for old, new in redactions.items()
    }
    assert_same_rows(
        redacted_df,
        [row | updates.get(row["text"], {}) for row in input_df.toArrow().to_pylist()],
    )
    assert not re.search(
        "Python|Pandas|Arrow|UDF",
        get_physical_plan(redacted_df) + get_physical_plan(find_mentions(input_df)),
    )


def test_locates_spans_above_broadcast_threshold_without_shuffling_text(
    scattered, monkeypatch
):
    monkeypatch.setattr(spreading, "BROADCAST_ROWS", 0)
    rows = [
        (1, "to a@example.org"),
        (1, "to a@example.org"),
        (1, "nobody"),
        (None, "10.0.0.1"),
        (None, None),
    ]
    result_df = locate_personal_data(documents(scattered, rows))
    assert to_sorted_tuples(result_df, "doc_id", "spans.start") == [
        (1, []),
        (1, [3]),
        (1, [3]),
        (None, []),
        (None, [0]),
    ]
    exchanges = [
        node
        for node in get_physical_plan(result_df).split("\n\n")[1:]
        if ") Exchange" in node
    ]
    assert exchanges and not any(
        re.search(r"\b(text|document)#", node) for node in exchanges
    )


def test_empty_input_returns_no_rows(spark):
    assert to_sorted_tuples(redact(documents(spark, []))) == []


def test_bootstrapping_matches_reference_on_random_graph(spark):
    rng = random.Random(0)
    seeds = {
        n: ("email", "phone")[n >= 150]
        for n in range(300)
        if rng.random() < 1.3 - n % 150 / 110
    }
    mentions = [
        (n, [f"p{n // 25}", f"q{(n + rng.randrange(12)) // 20}"])
        for n in range(300)
        for _ in range(2)
    ]
    mentions += [(n, [f"elsewhere{n}"]) for n in range(0, 300, 9) for _ in range(25)]
    labels = {n: (1.0, kind) for n, kind in seeds.items()}
    label_counts = []
    for _ in range(3):
        reliable = {}
        for pattern in {pattern for _, patterns in mentions for pattern in patterns}:
            matches = [
                labels.get(n, (0, None))
                for n in {n for n, patterns in mentions if pattern in patterns}
            ]
            support = {
                kind: sum(
                    confidence
                    for confidence, match_kind in matches
                    if match_kind == kind
                )
                for kind in REFERENCE_DETECTORS
            }
            if (
                best := max(
                    (round(total / (len(matches) + 3), 9), kind)
                    for kind, total in support.items()
                )
            )[0] >= 0.5:
                reliable[pattern] = best
        for n in set(range(300)) - set(labels):
            votes = [
                [reliable[candidate] for candidate in patterns if candidate in reliable]
                for instance, patterns in mentions
                if instance == n
            ]
            if sum(map(bool, votes)) >= 0.1 * len(votes):
                labels[n] = max(sum(votes, []))
        label_counts.append(len(labels))

    indexed_mentions = enumerate(mentions)
    rows = [
        dict(instance=n, patterns=patterns, kind=seeds.get(n), text_hash=n, start=start)
        for start, (n, patterns) in indexed_mentions
    ]
    result_df = bootstrap_instances(
        spark.createDataFrame(pa.Table.from_pylist(rows)), 3, 0.5
    ).where("kind IS NOT NULL")
    expected = [
        {"instance": n, "confidence": confidence, "kind": kind}
        for n, (confidence, kind) in labels.items()
    ]
    assert_same_rows(result_df.drop("n_rows"), expected)
    assert len(seeds) < label_counts[0] < label_counts[1] < 300


def test_custom_config_detects_short_and_long_identifiers_and_preserves_unrelated_n_chars(
    spark,
):
    lines = [
        f"reach me at {identifier}"
        for identifier in (
            "k9",
            "x" * 80 + "7",
            *(f"person{n}@example.org" for n in range(20)),
        )
    ]
    input_df = documents(spark, enumerate(lines)).withColumn("n_chars", F.lit(["mine"]))
    assert to_sorted_tuples(redact(input_df), "doc_id", "text")[:2] == list(
        enumerate(lines[:2])
    )
    redacted_df = redact(
        input_df, identifiers=IdentifierConfig(shortest=2, sign_within=100)
    )
    assert to_sorted_tuples(redacted_df, "text", "n_chars") == [
        ("reach me at [EMAIL]", ["mine"])
    ] * len(lines)

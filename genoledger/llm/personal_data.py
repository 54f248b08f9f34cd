"""Detect and redact personal data (PII) by bootstrapping from seed entities, using only DataFrame functions.

The seeds are validated email addresses, IP addresses, card numbers and phone numbers. The words around each seed or
other identifier-like token form context patterns, giving a bipartite graph of patterns and instances. A pattern is
reliable when most of its distinct instances are of one PII kind. Instances that match reliable patterns are accepted
and count as evidence for more patterns in the next round, weighted by the confidence of the pattern that found them.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genoledger.llm.corpus import ROW_KEY, row_key_condition, select_hashed_texts
from genoledger.llm.skew import join_skewed_groups
from genoledger.llm.spans import let, find_matches, replace_spans, extract_words
from genoledger.operators.spreading import with_join_hint
from genoledger.storage.workspace import write_scratch_table


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_card(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        terms = F.transform(
            F.split(F.reverse(digits), ""),
            lambda digit, i: F.when(i % 2 == 0, digit).otherwise(
                F.translate(digit, "0123456789", "0246813579")
            ),
        )
        return (
            F.aggregate(terms, F.lit(0), lambda total, term: total + term.cast("int"))
            % 10
            == 0
        )

    return let(
        _extract_digits(value),
        lambda digits: F.when(F.length(digits).between(14, 19), passes_luhn(digits)),
    )


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


class _SeedPattern(NamedTuple):
    sign: str
    pattern: str
    is_valid: Callable[[Column], Column]


# A pattern only runs on texts that contain its ``sign`` substring. Possessive quantifiers and lookbehinds do not change
# the matches; they prevent quadratic backtracking and stack overflows on long runs of digits or letters.
_SEED_PATTERNS = {
    "email": _SeedPattern(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    "ip": _SeedPattern(".", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip),
    "card": _SeedPattern("", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    "phone": _SeedPattern(
        "+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
}
PII_KINDS = tuple(_SEED_PATTERNS)


class IdentifierConfig(NamedTuple):
    """Criteria for the candidate tokens that can be learned as PII. Seed detection is unaffected.

    A candidate has at least ``shortest`` characters, with a digit, at sign, underscore or bracket after at most
    ``sign_within`` other characters. This lookahead runs at every word, so it is bounded to limit the cost.
    """

    shortest: int = 5
    sign_within: int = 64

    @property
    def pattern(self) -> str:
        """The regex for candidate tokens, which allows spaces between groups of digits."""
        return (
            rf"(?<![\p{{L}}0-9_@])(?=[\p{{L}}.+(-]{{0,{self.sign_within}}}+[0-9@_\[])[+(]?[\p{{L}}0-9_@]++"
            r"(?:(?:[.+/\[\]-]|(?<=[0-9])(?:\) ?| \(?)(?=[0-9]))[\p{L}0-9_@]++)*+"
        )


# Pseudocount of unlabelled instances added to each pattern, so that a few chance matches do not make it reliable.
_CONFIDENCE_SMOOTHING = 3
# Minimum fraction of an instance's mentions in reliable patterns, so one stray match cannot label e.g. a common number.
_MIN_MENTION_FRACTION = 0.1


def find_mentions(
    documents: DataFrame, identifiers: IdentifierConfig = IdentifierConfig()
) -> DataFrame:
    """Return seeds (with their ``kind``) and candidate tokens that overlap no seed, each with context ``patterns``."""
    text = F.col("text")

    def label_valid_matches(
        matches: Column, kind: str | None, is_valid: Callable[[Column], Column]
    ) -> Column:
        valid_matches = F.filter(matches, lambda match: is_valid(match["value"]))
        return F.transform(
            valid_matches,
            lambda match: match.withField("kind", F.lit(kind).cast("string")),
        )

    seeds = [
        label_valid_matches(
            F.when(
                text.contains(seed.sign), find_matches(text, seed.pattern)
            ).otherwise(F.array()),
            kind,
            seed.is_valid,
        )
        for kind, seed in _SEED_PATTERNS.items()
    ]
    candidates = label_valid_matches(
        find_matches(text, identifiers.pattern),
        None,
        lambda value: F.length(value) >= identifiers.shortest,
    )
    all_matches = select_hashed_texts(documents).select(
        *ROW_KEY, F.inline(F.concat(*seeds, candidates))
    )
    mentions = all_matches.select(
        *ROW_KEY,
        "start",
        "end",
        "kind",
        F.unhex(F.md5(F.lower("value"))).alias("instance"),
        let(F.reverse(extract_words(F.col("before"))), _build_context_patterns).alias(
            "patterns"
        ),
    ).distinct()

    text_window = Window.partitionBy(*ROW_KEY)
    is_seed = F.col("kind").isNotNull()
    prev_seed_end = F.max(F.when(is_seed, F.col("end"))).over(
        text_window.orderBy("start")
    )
    next_seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        text_window.orderBy(F.desc("start"))
    )
    overlaps_seed = F.coalesce(
        (prev_seed_end > F.col("start")) | (next_seed_start < F.col("end")),
        F.lit(False),
    )
    return (
        mentions.withColumn("overlaps", overlaps_seed)
        .filter(is_seed | ~F.col("overlaps"))
        .drop("overlaps")
    )


def _build_context_patterns(left: Column) -> Column:
    """Build context patterns such as ``call _``, ``please call _``, ``call _ today`` and ``_ today or``.

    ``left`` holds the words before the mention, nearest first.
    """

    def build_patterns(right: Column) -> Column:
        placeholder, (prev_word, second_prev_word), (next_word, second_next_word) = (
            F.lit("_"),
            *((F.get(side, 0), F.get(side, 1)) for side in (left, right)),
        )
        ngrams = F.array(
            F.array(prev_word, placeholder),
            F.array(second_prev_word, prev_word, placeholder),
            F.array(prev_word, placeholder, next_word),
            F.array(placeholder, next_word, second_next_word),
        )
        complete_ngrams = F.filter(
            ngrams, lambda words: F.forall(words, lambda word: word.isNotNull())
        )
        return F.transform(complete_ngrams, lambda words: F.array_join(words, " "))

    return let(extract_words(F.col("after")), build_patterns)


def bootstrap_instances(
    mentions: DataFrame, rounds: int, min_confidence: float
) -> DataFrame:
    """Return the count ``n_rows``, ``kind`` (or null) and ``confidence`` per ``instance`` in materialized ``mentions``.

    An instance is accepted based on the fraction of its mentions that match any reliable pattern. Duplicate texts
    count once towards that fraction.
    """
    counts = F.count("*").alias("n_rows"), F.count_distinct("text_hash", "start").alias(
        "mentions"
    )
    contexts = write_scratch_table(
        mentions.groupBy("instance", "patterns").agg(
            *counts, F.min("kind").alias("kind")
        )
    )
    totals = (F.sum(name).alias(name) for name in ("n_rows", "mentions"))
    initial_instances = contexts.groupBy("instance").agg(
        *totals, F.min("kind").alias("kind")
    )
    instances = write_scratch_table(
        initial_instances.withColumn(
            "confidence", F.when(F.col("kind").isNotNull(), 1.0)
        )
    )
    pattern_matches = contexts.select(
        "instance", "patterns", "mentions", F.explode("patterns").alias("pattern")
    )
    edges = write_scratch_table(
        pattern_matches.groupBy("pattern", "instance").agg(
            F.count("*").alias("contexts")
        )
    )
    for _ in range(rounds):
        patterns = write_scratch_table(
            _find_reliable_patterns(edges, instances, min_confidence)
        )
        if patterns.isEmpty():
            break
        # Count each mention once, even if it matches several reliable patterns.
        votes = (
            join_skewed_groups(
                pattern_matches, patterns, "pattern", F.struct("instance", "patterns")
            )
            .groupBy("instance", "patterns")
            .agg(F.max("verdict").alias("verdict"), F.max("mentions").alias("mentions"))
            .groupBy("instance")
            .agg(F.max("verdict").alias("verdict"), F.sum("mentions").alias("cued"))
        )
        is_accepted = F.col("kind").isNull() & (
            F.col("cued") >= _MIN_MENTION_FRACTION * F.col("mentions")
        )
        prediction = F.when(is_accepted, F.col("verdict"))
        updated_columns = [
            F.coalesce(name, prediction[name]).alias(name)
            for name in ("kind", "confidence")
        ]
        instances_with_votes = instances.join(votes, "instance", "left")
        instances = write_scratch_table(
            instances_with_votes.select(
                "instance",
                "n_rows",
                "mentions",
                *updated_columns,
                is_accepted.alias("is_new"),
            )
        )
        if instances.filter("is_new").isEmpty():
            break
    return instances.drop("mentions", "is_new")


def _find_reliable_patterns(
    edges: DataFrame, instances: DataFrame, min_confidence: float
) -> DataFrame:
    """Return reliable patterns that still match an unlabelled instance, with kind and confidence in ``verdict``."""

    def score_kind(kind: str) -> Column:
        support = F.sum(
            F.when(F.col("kind") == kind, F.col("confidence")).otherwise(0.0)
        )
        return F.struct(
            F.round(support / (F.count("*") + _CONFIDENCE_SMOOTHING), 9).alias(
                "confidence"
            ),
            F.lit(kind).alias("kind"),
        )

    prediction = F.greatest(*map(score_kind, PII_KINDS)).alias("verdict")
    return (
        join_skewed_groups(edges, instances, "instance", "pattern")
        .groupBy("pattern")
        .agg(
            F.sum("contexts").alias("n_rows"),
            F.count_if(F.isnull("kind")).alias("unknown"),
            prediction,
        )
        .filter(
            (F.col("verdict.confidence") >= min_confidence) & (F.col("unknown") > 0)
        )
        .drop("unknown")
    )


def find_personal_data(
    documents: DataFrame,
    rounds: int = 3,
    min_confidence: float = 0.6,
    identifiers: IdentifierConfig = IdentifierConfig(),
) -> DataFrame:
    """Return every input row as a ``document`` struct, along with its PII ``spans``.

    A span has ``start``, ``end``, ``kind``, ``learned`` and ``confidence``. Spans are sorted by start, with ties broken
    by ``PII_KINDS`` order. Seeds of different kinds may overlap; learned spans never do. A null or empty text has no
    spans, duplicate rows each get their own spans, ids may be null, and empty input returns no rows.
    """
    spans_per_text = _collect_spans_per_text(
        documents, rounds, min_confidence, identifiers
    )
    join_condition = row_key_condition(
        F.col("document.doc_id"), F.col("document.text"), spans_per_text
    )
    joined = documents.select(F.struct("*").alias("document")).join(
        spans_per_text, join_condition, "left"
    )
    return joined.select("document", F.coalesce("spans", F.array()).alias("spans"))


def locate_personal_data(
    documents: DataFrame,
    rounds: int = 3,
    min_confidence: float = 0.6,
    identifiers: IdentifierConfig = IdentifierConfig(),
) -> DataFrame:
    """Like :func:`find_personal_data`, but return only ``doc_id`` and ``spans`` to avoid shuffling any text."""
    row_keys = select_hashed_texts(documents).drop("text")
    spans_per_text = _collect_spans_per_text(
        documents, rounds, min_confidence, identifiers
    )
    joined = row_keys.join(
        spans_per_text,
        [row_keys[name].eqNullSafe(spans_per_text[name]) for name in ROW_KEY],
        "left",
    )
    return joined.select(
        row_keys["doc_id"], F.coalesce("spans", F.array()).alias("spans")
    )


def _collect_spans_per_text(
    documents: DataFrame,
    rounds: int,
    min_confidence: float,
    identifiers: IdentifierConfig,
) -> DataFrame:
    """Return the sorted ``spans`` for each ``doc_id`` and ``text_hash`` that has any, with a join hint applied."""
    mentions = write_scratch_table(find_mentions(documents, identifiers))
    accepted_instances = bootstrap_instances(mentions, rounds, min_confidence).filter(
        "kind IS NOT NULL"
    )
    span_key = [*ROW_KEY, "start", "end"]
    seeds = mentions.filter("kind IS NOT NULL").selectExpr(
        *span_key, "kind", "false AS learned", "1D AS confidence"
    )
    unlabelled = mentions.filter("kind IS NULL").select(*span_key, "instance")
    learned = join_skewed_groups(
        unlabelled, accepted_instances, "instance", F.struct(*span_key)
    )
    spans = seeds.union(learned.selectExpr(*span_key, "kind", "true", "confidence"))
    kind_order = F.array_position(F.lit(list(PII_KINDS)), F.col("kind")).alias("order")
    sortable_span = F.struct(
        "start",
        kind_order,
        F.struct("start", "end", "kind", "learned", "confidence").alias("span"),
    )
    spans_per_text = write_scratch_table(
        spans.groupBy(*ROW_KEY).agg(
            F.sort_array(F.collect_list(sortable_span))["span"].alias("spans")
        )
    )
    return with_join_hint(
        spans_per_text, spans_per_text.agg(F.sum(F.size("spans"))).first()[0] or 0
    )


def redact(
    documents: DataFrame,
    rounds: int = 3,
    min_confidence: float = 0.6,
    identifiers: IdentifierConfig = IdentifierConfig(),
) -> DataFrame:
    """Replace each PII span with a placeholder for its kind, such as ``[EMAIL]``, preserving all rows and columns.

    An ``n_chars`` column is recomputed from the redacted text if it is an int or long, and is otherwise unchanged.
    Rows without spans, including those with null text, are returned unchanged.
    """

    def build_placeholder(span: Column) -> Column:
        return F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))

    document = F.col("document")
    spans = F.col("spans")
    redacted_text = F.when(
        F.size(spans) > 0, replace_spans(document["text"], spans, build_placeholder)
    )
    annotated = find_personal_data(
        documents, rounds, min_confidence, identifiers
    ).withColumn("redacted", redacted_text)
    updated_columns = {"text": F.col("redacted")}
    if dict(documents.dtypes).get("n_chars") in ("int", "bigint"):
        updated_columns["n_chars"] = F.length("redacted")
    columns = {field.name: document[field.name] for field in documents.schema}
    for name in updated_columns:
        columns[name] = F.coalesce(
            updated_columns[name].cast(documents.schema[name].dataType), columns[name]
        )
    return annotated.select(*(column.alias(name) for name, column in columns.items()))

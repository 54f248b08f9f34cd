"""Detect credentials in text and filter false positives with a random forest, using only DataFrame functions.

A permissive regex matches long tokens and assigned values. Each candidate's features are its length, character
transitions, dictionary coverage, path and surrounding words. The forest is fitted with Spark ML on a bounded sample of
labelled findings and then applied as a SQL expression. The texts are read once and never shuffled; only the candidates
are joined to the dictionary, which can be a table of any size.
"""

from __future__ import annotations

import json
import re
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoledger.llm.corpus import optional_text, select_hashed_texts
from genoledger.llm.spans import let, find_matches, extract_words
from genoledger.operators.spreading import with_join_hint
from genoledger.storage.workspace import write_scratch_table

_SECRET_NAME = r"(?i:password|passwd|passphrase|pwd|secret|token|key)"
_CANDIDATE_PATTERN = "|".join(
    [
        # The password in a URL.
        r"(?<=:)[^\s\"'/:@]++(?=@)",
        # A long token with a digit or an uppercase letter after its first character.
        r"(?<![\w+/-])(?=[\w+/-]{16})[\w+/-][a-z_+/-]*+[A-Z0-9][\w+/-]*+(?:==?(?![\w\"']))?",
        # A value of any length that is assigned to a name or follows a phrase such as "password is".
        rf"(?<=[=\"']|[=:s] )(?<==|= |[=:][\"']|[=:] [\"']|{_SECRET_NAME}(?::| is:?) [\"']?)[^\s\"'=,;]++={{0,2}}",
    ]
)

# Words that are common in placeholders and source code identifiers.
CODE_WORDS = """access account admin auth change client config data default dummy example fake file handler here host
    insert name null pass password path place holder private public replace request sample secret server service string
    test token user value your""".split()

# Matched against an identifier's words, so that ``latest`` does not match ``test``, nor ``monkey`` ``key``.
_SECRET_WORDS = r"\b(api|access)?keys?\b|token|secret|\bpass(w|phrase|\b)|pwd|\bo?auth(\b|oriz|ent)|bearer|credential"
_NON_SECRET_WORDS = r"commit|\bsha\b|hash|checksum|digest|\bmd\b|\b(uu|gu)?id\b|etag|revision|version|integrity"
_PLACEHOLDER_WORDS = (
    r"\b(example|sample|dummy|fake|test(ing|data)?|placeholder|mock)s?\b"
)
_PLACEHOLDER_PATHS = rf"{_PLACEHOLDER_WORDS}|\b(fixtures?|docs?|readme)\b"
_CONFIG_PATHS = (
    r"\b(env|config|setting|secret|credential|deploy|ya?ml|ini|properties)s?\b"
)
_GENERATED_PATHS = r"\b(lock|sum|min|svg|vendor)\b"

# Shorter words would match by chance.
_MIN_WORD_LENGTH = 4


class SecretModel(NamedTuple):
    """A materialized ``word`` dictionary and the forest's trees. Nodes are in pre-order, and leaves have feature -1."""

    dictionary: DataFrame
    trees: list[list[dict]]


def extract_corpus_words(documents: DataFrame) -> DataFrame:
    """Build a dictionary of every distinct standalone ``word`` of four or more ASCII letters in the corpus."""
    words = F.regexp_extract_all(
        "text", F.lit(r"(?<![\p{L}0-9_+/=\"'])[A-Za-z][a-z]{3,}+(?![\p{L}0-9_+/])"), 0
    )
    return (
        select_hashed_texts(documents).select(F.explode(words).alias("word")).distinct()
    )


def find_candidates(documents: DataFrame, path_column: str = "path") -> DataFrame:
    """Return ``doc_id``, ``path``, ``start``, ``end``, ``value``, ``before`` and ``after`` for each candidate secret."""
    texts = select_hashed_texts(
        documents, optional_text(documents, path_column).alias("path")
    )
    return texts.select(
        "doc_id", "path", F.inline(find_matches(F.col("text"), _CANDIDATE_PATTERN))
    )


def fit_secret_filter(
    findings: DataFrame,
    words: DataFrame | None = None,
    max_training_rows: int = 10_000,
    trees: int = 30,
    max_depth: int = 10,
) -> SecretModel:
    """Train the model on at most ``max_training_rows`` distinct findings, sampled by hash.

    ``findings`` are reviewed candidates: ``value``, ``before``, ``after``, ``path`` and ``is_secret``. Rows without
    a value or a label are ignored. If none remain, the model flags every candidate. The dictionary combines
    ``words``, such as the output of :func:`extract_corpus_words`, with words that are common in source code.
    """
    builtin_words = findings.sparkSession.range(1).select(
        F.explode(F.lit(CODE_WORDS)).alias("word")
    )
    all_words = (
        builtin_words
        if words is None
        else builtin_words.union(words.select(F.lower("word")))
    )
    dictionary = write_scratch_table(
        all_words.filter(F.length("word") >= _MIN_WORD_LENGTH).distinct()
    )
    label = F.col("is_secret").cast("boolean").cast("double").alias("label")
    valid_findings = findings.select("value", "before", "after", "path", label).filter(
        "value != '' AND label IS NOT NULL"
    )
    sample = (
        valid_findings.distinct()
        .orderBy(F.xxhash64(*valid_findings.columns))
        .limit(max_training_rows)
    )
    examples = write_scratch_table(
        _with_features(sample, dictionary).select("features", "label")
    )
    if examples.isEmpty():
        return SecretModel(dictionary, [[{"feature": -1, "value": 1.0, "right": 0}]])
    # Regression on 0/1 labels gives the same splits as Gini impurity, and each leaf predicts its fraction of secrets.
    forest = RandomForestRegressor(
        numTrees=trees, maxDepth=max_depth, featureSubsetStrategy="sqrt", seed=0
    )
    return SecretModel(
        dictionary,
        export_trees(
            forest.fit(examples.withColumn("features", array_to_vector("features")))
        ),
    )


def export_trees(forest: RandomForestRegressionModel) -> list[list[dict]]:
    """Return the nodes of each tree in a fitted forest."""
    return [_nodes(tree.toDebugString) for tree in forest.trees]


def build_forest_score(trees: list[list[dict]], features: Column) -> Column:
    """Build a SQL expression for the forest's prediction on a feature array."""
    forest = F.from_json(
        F.lit(json.dumps(trees)),
        "array<array<struct<feature:int,value:double,right:int>>>",
    )
    steps = F.sequence(F.lit(0), F.lit(max(map(_tree_depth, trees))))

    def predict_tree(tree: Column) -> Column:
        def descend(place: Column, _: Column) -> Column:
            node = tree[place]
            goes_left = features[node["feature"]] <= node["value"]
            return (
                F.when(node["feature"] < 0, place)
                .when(goes_left, place + 1)
                .otherwise(node["right"])
            )

        return tree[F.aggregate(steps, F.lit(0), descend)]["value"]

    return F.aggregate(
        forest, F.lit(0.0), lambda total, tree: total + predict_tree(tree)
    ) / len(trees)


def score_candidates(candidates: DataFrame, model: SecretModel) -> DataFrame:
    """Add ``score``, the mean of the tree predictions, between 0 and 1."""
    score = F.explode(F.array(build_forest_score(model.trees, F.col("features"))))
    return (
        _with_features(candidates, model.dictionary)
        .withColumn("score", score)
        .drop("features")
    )


def scan_secrets(
    documents: DataFrame, model: SecretModel, path_column: str = "path"
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``end``, ``score``, ``is_secret``, ``preview`` and ``value_sha256`` per candidate.

    A candidate is a secret if it scores at least 0.5. Its raw value is never returned. Offsets are in code points, with
    an exclusive end. Null or empty texts and empty tables yield no candidates, a null or missing path gives no signal,
    and rows with a null or duplicate id are each scanned. Candidates remain in the scratch directory until the session ends.
    """
    return score_candidates(find_candidates(documents, path_column), model).selectExpr(
        "doc_id",
        "start",
        "end",
        "score",
        "score >= 0.5 AS is_secret",
        "concat(left(value, least(4, int(length(value) / 5))), '…') AS preview",
        "sha2(value, 256) AS value_sha256",
    )


def _with_features(candidates: DataFrame, dictionary: DataFrame) -> DataFrame:
    value = F.col("value")
    path = F.array_join(_split_identifier_words("path"), " ")
    preceding_words = F.array_join(
        F.slice(F.reverse(_split_identifier_words("before")), 1, 3), " "
    )
    context_words = F.concat_ws(
        " ",
        preceding_words,
        F.array_join(F.slice(_split_identifier_words("after"), 1, 3), " "),
    )

    def match_ratio(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / F.length(value)

    features = [
        F.length(value),
        *map(match_ratio, ("[0-9]", "[A-Z]", "[a-z]", "[0-9a-fA-F]", "[^0-9A-Za-z]")),
        *map(
            match_ratio,
            ("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])", "[a-z](?=[A-Z])", r"(.)(?=\1)"),
        ),
        match_ratio("(?i)[^aeiou\\W\\d_](?=[^aeiou\\W\\d_])"),
        let(
            F.transform(F.split(value, ""), lambda char: F.ascii(char)),
            _sequential_char_ratio,
        ),
        F.col("coverage"),
        *(
            path.rlike(pattern)
            for pattern in (_PLACEHOLDER_PATHS, _CONFIG_PATHS, _GENERATED_PATHS)
        ),
        *(
            preceding_words.rlike(pattern)
            for pattern in (_SECRET_WORDS, _NON_SECRET_WORDS)
        ),
        context_words.rlike(_PLACEHOLDER_WORDS),
        F.col("before").rlike("([=:]| is) ?[\"']?$"),
        F.col("before").rlike(r"://[^\s/]*:$") & F.col("after").startswith("@"),
    ]
    feature_array = F.array(
        *(F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features)
    )
    # The explode prevents Catalyst from inlining the feature expressions into every tree traversal step.
    return (
        with_dictionary_coverage(candidates, dictionary)
        .withColumn("features", F.explode(F.array(feature_array)))
        .drop("coverage")
    )


def _split_identifier_words(column: str) -> Column:
    """Split text into words, including at camelCase boundaries as in ``accessKey``."""
    return extract_words(F.regexp_replace(column, "(?<=[a-z])(?=[A-Z])", " "))


def _sequential_char_ratio(codes: Column) -> Column:
    """Return the fraction of characters whose code is one above the previous character's, as in ``abcd1234``."""
    return F.size(
        F.filter(codes, lambda code, i: code == F.get(codes, i - 1) + 1)
    ) / F.size(codes)


def with_dictionary_coverage(candidates: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``coverage``, the fraction of each ``value`` covered by any ``word`` of a materialized dictionary, ignoring case.

    Each offset in a run of letters is first joined on its prefix to find possible word lengths. Only substrings of
    those lengths are then looked up.
    """
    indexed = write_scratch_table(
        candidates.withColumn("candidate", F.monotonically_increasing_id())
    )
    lengths = dictionary.groupBy(F.left("word", F.lit(_MIN_WORD_LENGTH))).agg(
        F.collect_set(F.length("word"))
    )
    prefix_index = write_scratch_table(lengths.toDF("head", "lengths"))
    n_words = dictionary.count()
    runs = F.regexp_extract_all(
        F.lower("value"), F.lit(rf"\p{{L}}{{{_MIN_WORD_LENGTH},}}+"), 0
    )
    prefixes = F.regexp_extract_all("run", F.lit(f"(?=(.{{{_MIN_WORD_LENGTH}}}))."), 1)
    letter_runs = indexed.select(
        "candidate", F.posexplode(runs).alias("run_no", "run")
    ).withColumn("heads", prefixes)
    lookup_spans = (
        letter_runs.selectExpr(
            "candidate",
            "run_no",
            "length(run) AS letters",
            "posexplode(heads) AS (place, head)",
        )
        .join(with_join_hint(prefix_index, n_words), "head")
        .selectExpr(
            "candidate",
            "run_no",
            "place",
            "explode(filter(lengths, own -> place + own <= letters)) AS length",
        )
        .groupBy("candidate", "run_no")
        .agg(F.collect_list(F.struct("place", "length")).alias("spans"))
    )
    substrings_sql = "transform(spans, own -> struct(own.place, substring(run, own.place + 1, own.length) AS word))"
    covered_counts = (
        letter_runs.join(lookup_spans, ["candidate", "run_no"])
        .selectExpr("candidate", "run_no", f"inline({substrings_sql}) AS (place, word)")
        .join(with_join_hint(dictionary, n_words), "word", "left_semi")
        .selectExpr(
            "candidate",
            "run_no",
            "explode(sequence(place, place + length(word) - 1)) AS letter",
        )
        .groupBy("candidate")
        .agg(F.count_distinct("run_no", "letter").alias("coverage"))
    )
    coverage_ratio = F.coalesce(F.col("coverage") / F.length("value"), F.lit(0.0))
    return (
        indexed.join(covered_counts, "candidate", "left")
        .withColumn("coverage", coverage_ratio)
        .drop("candidate")
    )


def _nodes(debug_string: str) -> list[dict]:
    """Parse a Spark ML tree's debug string. A left child follows its parent, which stores the right child's index."""
    nodes, pending_parents = [], []
    for feature, threshold, prediction in re.findall(
        r"If \(feature (\d+) <= (\S+)\)|Else|Predict: (\S+)", debug_string
    ):
        if feature or prediction:
            nodes.append(
                {
                    "feature": int(feature or -1),
                    "value": float(threshold or prediction),
                    "right": 0,
                }
            )
            pending_parents += nodes[-1:] if feature else []
        else:
            pending_parents.pop()["right"] = len(nodes)
    return nodes


def _tree_depth(tree: list[dict], place: int = 0) -> int:
    node = tree[place]
    return (
        0
        if node["feature"] < 0
        else 1 + max(_tree_depth(tree, place + 1), _tree_depth(tree, node["right"]))
    )

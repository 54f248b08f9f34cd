"""Tests of the skew-resistant operators against brute force, with limits lowered to force the distributed paths."""

import random
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from genoledger.operators import graph as graphs
from genoledger.operators.close_sets import find_close_cliques
from genoledger.operators.crowded_joins import tiled_skew_join, tiled_join
from genoledger.operators.edit_distance import join_within_one_edit
from genoledger.operators.graph import breadth_first_search, connected_components
from genoledger.operators.nearest_sets import find_nearest_sets
from genoledger.operators.ordering import (
    with_row_number,
    with_previous_row,
    with_running_total,
)
from genoledger.operators.pairs import generate_member_pairs
from genoledger.operators.reshape import melt, pivot
from tests.support import assert_same_rows, create_df, to_sorted_tuples


def test_row_numbers_are_consecutive_across_partitions_with_ties_and_nulls(scattered):
    keys = random.Random(1).choices([None, "hot", "hot", "hot", *"abcdefg"], k=300)
    numbered = with_row_number(
        create_df(scattered, "key string", zip(keys)),
        [F.asc_nulls_last("key")],
        "place",
        start=5,
    )
    sorted_keys = sorted(keys, key=lambda key: (key is None, key))
    assert to_sorted_tuples(numbered, "place", "key") == list(enumerate(sorted_keys, 5))


def test_running_totals_and_previous_rows_span_block_boundaries(scattered):
    rng = random.Random(2)
    rows = sorted(
        (rng.choice("aaab"), time, rng.choice([None, 1, 2]))
        for time in rng.sample(range(-50, 200), 90)
    )
    df = create_df(scattered, "key string, at bigint, value bigint", rows).withColumn(
        "block", F.shiftright("at", 4)
    )
    totals = with_running_total(
        df, ["key"], ["block"], ["at"], "total", weight="coalesce(value, 0)"
    )
    result = with_previous_row(totals, ["key"], ["block"], ["at"], ["at", "value"])

    expected = []
    for key, time, value in rows:
        preceding = [row[1:] for row in rows if row[0] == key and row[1] < time]
        total = sum(prior_value or 0 for _, prior_value in preceding) + (value or 0)
        expected.append(
            (key, time, total, *(preceding[-1] if preceding else (None, None)))
        )
    assert (
        to_sorted_tuples(
            result.selectExpr(
                "key", "at", "total", "previous.at AS then", "previous.value AS was"
            )
        )
        == expected
    )


def test_melt_and_pivot_round_trip(spark):
    attributes = {"a": "qc.score", "b": "it's", "group": "QC.SCORE"}
    wide = create_df(
        spark,
        "id bigint, a string, b string, group string",
        [(1, "x,y", "", None), (2, None, None, None)],
    )
    assert melt(wide, ["id"], attributes).count() == 6
    assert_same_rows(pivot(melt(wide, ["id"], attributes), ["id"], attributes), wide)


def test_tiling_generates_each_pair_exactly_once(scattered):
    groups = {
        member_id: "hot" if member_id < 25 else f"g{member_id % 4}"
        for member_id in range(36)
    }
    members = create_df(scattered, "id bigint, team string", groups.items())
    links = create_df(
        scattered, "one string, other string", [("hot", "hot"), ("g1", "hot")]
    )
    id_exprs = "a.id AS low", "b.id AS high"

    within_group_pairs = generate_member_pairs(
        members, "team", "id", tile_rows=4
    ).selectExpr(*id_exprs)
    assert to_sorted_tuples(within_group_pairs) == [
        (a, b) for a, b in combinations(groups, 2) if groups[a] == groups[b]
    ]
    linked_pairs = generate_member_pairs(
        members, "team", "id", links, tile_rows=4
    ).selectExpr(*id_exprs)
    assert to_sorted_tuples(linked_pairs) == [
        (a, b)
        for a, b in combinations(groups, 2)
        if a < 25 and groups[b] in ("hot", "g1")
    ]


@pytest.mark.parametrize("how", ["inner", "full"])
def test_tiled_join_matches_standard_join(scattered, how):
    sizes = {
        "both": (9, 7),
        "left": (8, 0),
        "right": (0, 8),
        "lopsided": (1, 9),
        "few": (1, 2),
        None: (5, 5),
    }
    left, right = (
        create_df(
            scattered,
            f"key string, {name} bigint",
            [(k, n // 2) for k in sizes for n in range(sizes[k][side])],
        )
        for side, name in enumerate("xy")
    )
    assert_same_rows(
        tiled_join(left, right, ["key"], how, tile_rows=2), left.join(right, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_tiled_skew_join_matches_standard_join_with_wrong_size_estimates(
    scattered, how
):
    actual_sizes = {
        "over": (2, 1),
        "under": (9, 9),
        "left": (3, 0),
        "right": (0, 3),
        "unlisted": (5, 5),
        None: (2, 2),
    }
    estimated_sizes = [
        ("over", 20, 20),
        ("under", 3, 0),
        ("left", 20, 1),
        ("right", 0, 20),
        ("absent", 1, 1),
        (None, 9, 9),
    ]
    left, right = (
        create_df(
            scattered,
            f"key string, {name} bigint",
            [(k, n // 2) for k in actual_sizes for n in range(actual_sizes[k][side])],
        )
        for side, name in enumerate("xy")
    )
    sizes_df = create_df(
        scattered, "key string, left_rows bigint, right_rows bigint", estimated_sizes
    )
    joined = tiled_skew_join(
        left.selectExpr("*", "map(1, x) AS unhashable"),
        right,
        ["key"],
        how,
        sizes_df,
        tile_rows=2,
    )
    assert_same_rows(joined.drop("unhashable"), left.join(right, "key", how))


def test_edit_distance_join_returns_exactly_the_pairs_within_one_edit(spark):
    texts = [
        "".join(letters)
        for length in range(5)
        for letters in product("ab", repeat=length)
    ]

    def is_one_edit_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        shorter, longer = sorted((a, b), key=len)
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    left, right = (
        create_df(spark, f"{name} string, text string", zip(texts, texts))
        for name in "xy"
    )
    expected = sorted(
        (a, b, int(a != b))
        for a, b in product(texts, texts)
        if a == b or is_one_edit_apart(a, b)
    )
    assert (
        to_sorted_tuples(
            join_within_one_edit(left, right, "text"), "x", "y", "distance"
        )
        == expected
    )


def generate_related_sets(seed, count, size):
    """Generate distinct sets by adding or removing a few items from earlier sets, then append a few tiny sets."""
    rng = random.Random(seed)
    universe = [f"m{i}" for i in range(3 * size)]
    sets = [frozenset(rng.sample(universe, size))]
    while len(sets) < count:
        candidate = rng.choice(sets) ^ frozenset(
            rng.sample(universe, rng.randint(1, 4))
        )
        if candidate and candidate not in sets:
            sets.append(candidate)
    return [*sets, *map(frozenset, ("x", "y", "xy", "xyz", "wxyz"))]


def sets_to_df(spark, sets):
    df = create_df(
        spark,
        "node bigint, text string",
        [(node, ",".join(items)) for node, items in enumerate(sets)],
    )
    return df.selectExpr("node", "sort_array(split(text, ',')) AS items")


@pytest.mark.parametrize("size", [4, 300])
def test_close_sets_share_exactly_one_clique(scattered, size):
    sets = generate_related_sets(3, 150, size)
    members = to_sorted_tuples(
        find_close_cliques(sets_to_df(scattered, sets)), "clique", "node", "extra"
    )
    actual_pairs = [
        (a[1], b[1], a[2] + b[2]) for a, b in combinations(members, 2) if a[0] == b[0]
    ]
    distances = (
        (a, b, len(sets[a] ^ sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    assert sorted(actual_pairs) == [pair for pair in distances if pair[2] <= 2]


@pytest.mark.parametrize(
    ("size", "margin", "tile_rows"), [(8, 0.0, 256), (20, 0.05, 256), (8, 0.0, 2)]
)
def test_nearest_sets_are_within_margin_of_best_jaccard_similarity(
    scattered, size, margin, tile_rows
):
    sets = generate_related_sets(4, 250, size)
    matches = {
        node: rest
        for node, *rest in to_sorted_tuples(
            find_nearest_sets(sets_to_df(scattered, sets), 0.8, margin, tile_rows)
        )
    }
    for node, items in enumerate(sets):
        similarities = [
            len(items & other) / len(items | other) if other != items else -1
            for other in sets
        ]
        if max(similarities) >= 0.8:
            similarity, nearest = matches[node]
            assert similarity == similarities[nearest] >= max(similarities) - margin


@pytest.fixture(scope="module")
def graph():
    """A long shuffled chain, a large clique and random triangles, with each node's expected component and depth."""
    rng = random.Random(5)
    chain = rng.sample(range(200), 200)
    cliques = [
        *zip(chain, chain[1:]),
        range(300, 340),
        *(rng.sample(range(335, 400), 3) for _ in range(30)),
    ]
    neighbours = {node: set() for clique in cliques for node in clique}
    for clique in cliques:
        for node in clique:
            neighbours[node].update(clique)
    visited = {}
    for source in sorted(neighbours):
        frontier, depth = {source} - visited.keys(), 0
        while frontier:
            visited.update(dict.fromkeys(frontier, (source, depth)))
            frontier = set().union(*map(neighbours.get, frontier)) - visited.keys()
            depth = depth + 1
    return (
        [
            (clique_id, node)
            for clique_id, clique in enumerate(cliques)
            for node in clique
        ],
        neighbours,
        visited,
    )


def test_connected_components_converge_when_graph_spans_multiple_tasks(
    scattered, graph
):
    memberships, _, expected = graph
    scattered.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "8")
    result = connected_components(
        create_df(scattered, "clique bigint, node bigint", memberships), task_edges=16
    )
    assert to_sorted_tuples(result) == sorted(
        (node, source) for node, (source, _) in expected.items() if node != source
    )


@pytest.mark.parametrize(
    ("lowest_node", "limits"), [(0, [1000]), (300, [5]), (300, [20, 1])]
)
def test_breadth_first_search_within_and_across_tasks(
    spark, graph, lowest_node, limits
):
    memberships, neighbours, expected = graph
    expected = {
        node: source_and_depth
        for node, source_and_depth in expected.items()
        if node >= lowest_node
    }
    labels = {node: str(node)[::-1] for node in expected}
    nodes = create_df(
        spark,
        "node bigint, component bigint, label string",
        [(n, expected[n][0], labels[n]) for n in expected],
    )
    cliques = create_df(spark, "clique bigint, node bigint", memberships)
    result = breadth_first_search(
        cliques, nodes.selectExpr("*", "node = component AS is_source"), *limits
    )
    assert to_sorted_tuples(result, "node", "depth", "via") == [
        (
            node,
            depth,
            min(
                (
                    labels[neighbour]
                    for neighbour in neighbours[node]
                    if expected[neighbour][1] < depth
                ),
                default=None,
            ),
        )
        for node, (_, depth) in sorted(expected.items())
    ]


def test_breadth_first_search_needs_far_fewer_passes_than_chain_depth(
    spark, monkeypatch
):
    def spy_merge_blocks(*args, original_merge=graphs._merge_blocks):
        merge_calls.append(None)
        return original_merge(*args)

    chain = random.Random(6).sample(range(2001), 2001)
    merge_calls = []
    monkeypatch.setattr(graphs, "_merge_blocks", spy_merge_blocks)
    cliques = create_df(
        spark,
        "clique bigint, node bigint",
        [*enumerate(chain[:-1]), *enumerate(chain[1:])],
    )
    nodes = spark.range(2001).selectExpr(
        "id AS node", "0 AS component", "string(id) AS label"
    )
    result = breadth_first_search(
        cliques,
        nodes.withColumn("is_source", F.col("node") == chain[0]),
        2000,
        plain_steps=2,
    )
    assert to_sorted_tuples(result, "depth", "node", "via") == list(
        zip(range(2001), chain, [None, *map(str, chain)])
    )
    assert len(merge_calls) < 30

"""Numeric kernels that run in Python on the executors, each on an input of bounded size.

The module is pickled by value with the tasks that use it, so executors need NumPy and Arrow but not this package.
"""

from __future__ import annotations

import heapq
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNREACHED = 2**31 - 1


def contract_edges(
    batches: Iterator[pa.RecordBatch], chunk_edges: int
) -> Iterator[pa.RecordBatch]:
    """Link each node to the minimum node of its connected component within each chunk of ``(node, parent)`` edges."""
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(batch)
        edge_count += batch.num_rows
        if edge_count >= chunk_edges:
            yield _link_to_min_node(pa.Table.from_batches(buffer))
            buffer, edge_count = [], 0
    if edge_count:
        yield _link_to_min_node(pa.Table.from_batches(buffer))


def _link_to_min_node(edges: pa.Table) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        [edges["node"].to_numpy(), edges["parent"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_child = nodes[roots] != nodes
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[roots][is_child]})


def bfs_components(components: pa.ListArray) -> pa.ListArray:
    """Run a multi-source breadth-first search on each list of ``(clique, node, label, is_source)``.

    Returns each reached node with its ``depth`` and the minimum label among its predecessors (``via``).
    """
    traversals = list(map(_bfs_from_sources, _as_tuples(components)))
    return pa.array(
        traversals,
        pa.list_(
            pa.struct({"node": pa.int64(), "depth": pa.int32(), "via": pa.string()})
        ),
    )


def _as_tuples(lists: pa.ListArray) -> Iterator[list[tuple]]:
    rows = zip(
        *(
            field.to_numpy(zero_copy_only=False).tolist()
            for field in lists.flatten().flatten()
        )
    )
    return (list(islice(rows, size)) for size in lists.value_lengths().to_pylist())


def _bfs_from_sources(memberships: Iterable[tuple]) -> list[tuple]:
    cliques_by_node, nodes_by_clique, labels, frontier = (
        defaultdict(list),
        defaultdict(list),
        {},
        set(),
    )
    for clique, node, label, is_source in memberships:
        cliques_by_node[node].append(clique)
        nodes_by_clique[clique].append(node)
        labels[node] = label
        if is_source:
            frontier.add(node)
    visited = {node: (0, None) for node in frontier}
    while frontier:
        current_level, frontier = sorted(frontier, key=labels.get), set()
        for node in current_level:
            for neighbour in (
                member
                for clique in cliques_by_node[node]
                for member in nodes_by_clique.pop(clique, ())
            ):
                if neighbour not in visited:
                    visited[neighbour] = (visited[node][0] + 1, labels[node])
                    frontier.add(neighbour)
    return [(node, depth, via) for node, (depth, via) in visited.items()]


def relax_depths_in_blocks(blocks: pa.ListArray) -> pa.ListArray:
    """Relax shortest-path depths in each list of ``(clique, node, depth, entered)``.

    Returns the nodes whose depth decreased, with their new ``depth``. ``entered`` is the minimum depth across the
    whole clique, including members outside the list.
    """
    updates = list(map(_relax_depths, _as_tuples(blocks)))
    return pa.array(
        updates, pa.list_(pa.struct({"node": pa.int64(), "depth": pa.int32()}))
    )


def _relax_depths(memberships: list[tuple]) -> list[tuple]:
    cliques_by_node = defaultdict(list)
    nodes_by_clique = defaultdict(list)
    depths = {}
    updates = []
    for clique, node, depth, _ in memberships:
        cliques_by_node[node].append(clique)
        nodes_by_clique[clique].append(node)
        depths[node] = depth
    heap = sorted(
        {
            (clique_depth, clique)
            for clique, _, _, clique_depth in memberships
            if clique_depth < UNREACHED
        }
    )
    while heap:
        clique_depth, clique = heapq.heappop(heap)
        for node in nodes_by_clique.pop(clique, ()):
            if clique_depth + 1 < depths[node]:
                depths[node] = clique_depth + 1
                updates.append((node, clique_depth + 1))
                for next_clique in cliques_by_node[node]:
                    heapq.heappush(heap, (clique_depth + 1, next_clique))
    return updates


def summarise_cells(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Aggregate each batch by ``keys`` into total and non-null cell counts and the minimum and maximum value."""
    aggregations = [
        ([], "count_all"),
        ("attr_val", "count"),
        ("attr_val", "min"),
        ("attr_val", "max"),
    ]
    aliases = dict(
        count_all="cells",
        attr_val_count="filled_cells",
        attr_val_min="lowest",
        attr_val_max="highest",
    )
    for batch in batches:
        summary = (
            pa.table(batch).group_by(keys, use_threads=False).aggregate(aggregations)
        )
        yield from summary.select([*keys, *aliases]).rename_columns(
            aliases
        ).to_batches()


def fit_logistic_line(
    x: np.ndarray, successes: np.ndarray, trials: np.ndarray, precision: float
) -> np.ndarray:
    """Fit the intercept and slope of a binomial logistic regression with a normal prior, using damped Newton steps."""
    design = np.column_stack([np.ones_like(x), x])

    def loss(coefs: np.ndarray) -> float:
        logits = design @ coefs
        return (
            trials @ np.logaddexp(0, logits)
            - successes @ logits
            + precision * (coefs @ coefs) / 2
        )

    coefs = np.zeros(2)
    for _ in range(200):
        probs = np.exp(-np.logaddexp(0, -(design @ coefs)))
        gradient = design.T @ (trials * probs - successes) + precision * coefs
        hessian = design.T @ (
            design * (trials * probs * (1 - probs))[:, None]
        ) + precision * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        while np.abs(step).max() > 1e-4 and loss(coefs - step) > loss(coefs):
            step /= 2
        coefs -= step
        if np.abs(step).max() < 1e-12:
            break
    return coefs


class _LineageCandidates:
    """Candidate lineages that share a branch with a sample, ranked within each sample by descending fit score.

    A sample is a list of branches ``(seen, share, rank, markers)``, where ``rank`` and ``markers`` have one entry per
    lineage containing the branch. The score is the share-weighted count of observed markers minus the count of
    missing markers. Ties are broken by highest rank.
    """

    def __init__(self, samples: pa.ListArray):
        seen, share, ranks, markers = samples.flatten().flatten()
        self.branch_seen = seen.to_numpy()
        self.branch_share = share.to_numpy()
        self.branch_sample = np.repeat(np.arange(len(samples)), samples.value_lengths())
        # Each link pairs a branch with a candidate lineage that contains it.
        self.link_branch = np.repeat(np.arange(len(ranks)), ranks.value_lengths())
        link_keys = (
            self.branch_sample[self.link_branch] << 32 | ranks.flatten().to_numpy()
        )
        candidate_keys, first_links, self.link_candidate = np.unique(
            link_keys, return_index=True, return_inverse=True
        )
        self.sample, self.rank = np.divmod(candidate_keys, 1 << 32)
        self.markers, self.seen = markers.flatten().to_numpy()[
            first_links
        ], self._total(self.branch_seen)
        scores = self._total(self.branch_seen * self.branch_share) - (
            self.markers - self.seen
        )
        # Round so that floating-point summation order cannot break ties between equal scores.
        self.order = np.lexsort((-self.rank, -scores.round(9), self.sample))
        self.best = self.order[np.searchsorted(self.sample, np.arange(len(samples)))]

    def telling(self, min_markers: int, min_dilution: float) -> np.ndarray:
        """Return a mask selecting each sample's best candidate and any that could form a mixture with it.

        All of a sample's candidates are excluded if its best candidate has too few observed markers.
        """
        is_best = np.bincount(self.best, minlength=len(self.rank)) > 0
        in_best = np.bincount(self.link_branch, is_best[self.link_candidate]) > 0
        max_share = np.zeros(len(self.best))
        np.maximum.at(
            max_share, self.branch_sample[in_best], self.branch_share[in_best]
        )
        diluted = self.branch_seen * (
            in_best & (self.branch_share < max_share[self.branch_sample] - min_dilution)
        )
        missing_diluted = np.bincount(self.branch_sample, diluted)[
            self.sample
        ] - self._total(diluted)
        gain = (
            self._total(self.branch_seen * ~in_best)
            + missing_diluted
            - (self.markers - self.seen)
        )
        has_enough_markers = (self.seen >= np.minimum(min_markers, self.markers))[
            self.best
        ]
        return has_enough_markers[self.sample] & (is_best | (gain >= min_markers))

    def _total(self, branch_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.link_candidate, branch_values[self.link_branch])


def find_best_lineages(samples: pa.ListArray) -> pa.Array:
    """Return the rank of the best-fitting lineage for each sample's list of branches."""
    candidates = _LineageCandidates(samples)
    return pa.array(candidates.rank[candidates.best])


def unmix_samples(
    samples: pa.ListArray, min_markers: int, min_dilution: float
) -> pa.ListArray:
    """Deconvolve each sample's branches into lineages with their ``rank``, ``proportion`` and ``markers_seen``."""
    candidates = _LineageCandidates(samples)
    is_eligible = candidates.telling(min_markers, min_dilution)
    branches = defaultdict(list)
    candidates_by_sample = defaultdict(list)
    link_mask = is_eligible[candidates.link_candidate]
    for index, branch in zip(
        candidates.link_candidate[link_mask].tolist(),
        candidates.link_branch[link_mask].tolist(),
    ):
        seen = candidates.branch_seen.item(branch)
        share = candidates.branch_share.item(branch)
        branches[index].append({"branch": branch, "seen": seen, "share": share})
    for index in candidates.order[is_eligible[candidates.order]].tolist():
        counts = {
            "markers": int(candidates.markers[index]),
            "seen": int(candidates.seen[index]),
        }
        candidates_by_sample[candidates.sample[index]].append(
            {"rank": int(candidates.rank[index]), "branches": branches[index], **counts}
        )
    mixtures = [[] for _ in range(len(samples))]
    for sample, lineages in candidates_by_sample.items():
        for component in unmix(lineages, min_markers, min_dilution):
            mixtures[sample].append(
                (
                    lineages[component["place"]]["rank"],
                    component["proportion"],
                    lineages[component["place"]]["seen"],
                )
            )
    fields = {
        "rank": pa.int64(),
        "proportion": pa.float64(),
        "markers_seen": pa.int64(),
    }
    return pa.array(mixtures, pa.list_(pa.struct(fields)))


def unmix(candidates: list[dict], min_markers: int, min_dilution: float) -> list[dict]:
    """Select the lineages that explain a sample's markers and fit least-squares proportions summing to at most 1.

    The first candidate is always selected. Others are added greedily by gain: the markers they newly explain minus
    their markers missing from the sample. A lineage explains a marker by having it, or by lacking one that is diluted.
    """
    candidate_branches = [
        {branch["branch"]: branch for branch in candidate["branches"]}
        for candidate in candidates
    ]
    selected = [0]
    explained = dict(candidate_branches[0])
    dilution_threshold = (
        max(branch["share"] for branch in explained.values()) - min_dilution
    )

    def compute_gain(index: int) -> int:
        newly_explained = [
            branch
            for key, branch in candidate_branches[index].items()
            if key not in explained
        ]
        shared_keys = set.intersection(
            *(set(candidate_branches[selected_index]) for selected_index in selected)
        )
        newly_explained += [
            explained[key]
            for key in shared_keys - candidate_branches[index].keys()
            if explained[key]["share"] < dilution_threshold
        ]
        return sum(branch["seen"] for branch in newly_explained) - (
            candidates[index]["markers"] - candidates[index]["seen"]
        )

    while (
        compute_gain(best := max(range(len(candidates)), key=compute_gain))
        >= min_markers
    ):
        selected.append(best)
        explained.update(candidate_branches[best])
    weights = np.sqrt([branch["seen"] for branch in explained.values()])
    design = (
        np.array(
            [
                [key in candidate_branches[index] for key in explained]
                for index in selected
            ]
        )
        * weights
    )
    shares = np.array([branch["share"] for branch in explained.values()]) * weights
    proportions = np.linalg.lstsq(design.T, shares, rcond=None)[0].clip(min=0)
    proportions /= max(proportions.sum(), 1)
    return [
        {"place": index, "proportion": proportion}
        for index, proportion in zip(selected, proportions)
        if proportion > 0
    ]

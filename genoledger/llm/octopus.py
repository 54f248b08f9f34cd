"""Per-batch Merkle multiproof computation (the Octopus algorithm of Aumasson and Endignoux, 2018).

The paths of neighbouring leaves merge quickly. At each level, a batch can compute the nodes on its own paths and only
needs to fetch their remaining siblings to derive the next level. Each shared node is hashed once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from hashlib import sha256

import pyarrow as pa

FANOUT = 16

# Id of the top-level tree, whose leaf n is the subroot of tree n.
TOP_TREE = -1

COORDINATE_SCHEMA = "tree long, level int, index long"
PROOF_SCHEMA = "doc_id long, presented string, leaf string, subroot string, before array<string>, after array<string>"

_COORDINATE_LIST_TYPE = pa.list_(
    pa.struct({"tree": pa.int64(), "level": pa.int32(), "index": pa.int64()})
)
_PROOF_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        **dict.fromkeys(("presented", "leaf", "subroot"), pa.string()),
        **dict.fromkeys(("before", "after"), pa.list_(pa.string())),
    }
)
_DIGEST_CHARS = 64

Coordinate = tuple[int, int, int]


def level_widths(num_leaves: int) -> list[int]:
    """Return the number of nodes at each level of a tree, from the leaves to the root."""
    widths = [num_leaves]
    while widths[-1] > 1:
        widths.append(-(-widths[-1] // FANOUT))
    return widths


def find_missing_nodes(
    leaf_positions: Iterable[tuple[int, int, int]], sources: int
) -> Iterator[Coordinate]:
    """Yield the minimal set of nodes needed to compute the root from leaves given as (tree, tree size, index)."""
    indices_by_tree = defaultdict(set)
    for tree, size, index in leaf_positions:
        indices_by_tree[tree, size].add(index)
        indices_by_tree[TOP_TREE, sources].add(tree)
    for (tree, size), known_indices in indices_by_tree.items():
        for level, width in enumerate(level_widths(size)[:-1]):
            parents = {index // FANOUT for index in known_indices}
            for parent in parents:
                yield from (
                    (tree, level, index)
                    for index in _child_range(parent, width)
                    if index not in known_indices
                )
            known_indices = parents


def _child_range(parent: int, width: int) -> range:
    return range(parent * FANOUT, min((parent + 1) * FANOUT, width))


class PartialTree:
    """A partial Merkle tree reconstructed from a subset of its ``leaves`` and the fetched ``proof_nodes``."""

    def __init__(
        self,
        tree: int,
        size: int,
        leaves: Mapping[int, str],
        proof_nodes: Mapping[Coordinate, str],
    ):
        self._runs: list[dict[int, str]] = []
        known_digests = leaves
        for level, width in enumerate(level_widths(size)[:-1]):
            child_digests = {
                parent: "".join(
                    [
                        known_digests.get(index) or proof_nodes[tree, level, index]
                        for index in _child_range(parent, width)
                    ]
                )
                for parent in {index // FANOUT for index in known_digests}
            }
            known_digests = {
                parent: sha256(concatenated.encode()).hexdigest()
                for parent, concatenated in child_digests.items()
            }
            self._runs.append(child_digests)
        self.root = known_digests[0]

    def proof(self, index: int) -> tuple[list[str], list[str]]:
        """Return the concatenated sibling digests before and after a leaf's path, one entry per level."""
        before, after = [], []
        for child_digests in self._runs:
            index, position = divmod(index, FANOUT)
            before.append(child_digests[index][: position * _DIGEST_CHARS])
            after.append(child_digests[index][(position + 1) * _DIGEST_CHARS :])
        return before, after


def find_missing_nodes_per_batch(batches: pa.ListArray, sources: int) -> pa.ListArray:
    """Apply :func:`find_missing_nodes` to each list of leaf positions."""
    return pa.array(
        [
            list(find_missing_nodes(_as_tuples(leaf_positions), sources))
            for leaf_positions in batches
        ],
        _COORDINATE_LIST_TYPE,
    )


def expand_batches(
    batches: Iterator[pa.RecordBatch], may_be_damaged: bool = False
) -> Iterator[pa.RecordBatch]:
    """Expand multiproofs into per-leaf proofs, one multiproof at a time to bound memory use.

    A multiproof with a missing node raises ``ValueError``, or is skipped if ``may_be_damaged`` is set.
    """
    for batch in batches:
        for sources, claims, nodes in zip(
            batch["sources"].to_pylist(), batch["claims"], batch["nodes"]
        ):
            proof_nodes = {
                (tree, level, index): digest.hex()
                for tree, level, index, digest in _as_tuples(nodes)
            }
            try:
                proofs = list(
                    _iter_proofs(list(_as_tuples(claims)), proof_nodes, sources)
                )
            except KeyError as missing_node:
                if may_be_damaged:
                    continue
                raise ValueError(
                    f"a multiproof lacks the node {missing_node}"
                ) from None
            yield pa.record_batch(list(map(list, zip(*proofs))), _PROOF_ARROW_SCHEMA)


def _iter_proofs(
    claims: list[tuple], proof_nodes: Mapping[Coordinate, str], sources: int
) -> Iterator[tuple]:
    leaves_by_tree = defaultdict(dict)
    for tree, size, index, leaf, *_ in claims:
        leaves_by_tree[tree, size][index] = leaf.hex()
    trees = {
        tree: PartialTree(tree, size, leaves, proof_nodes)
        for (tree, size), leaves in leaves_by_tree.items()
    }
    top_tree = PartialTree(
        TOP_TREE,
        sources,
        {tree: subtree.root for tree, subtree in trees.items()},
        proof_nodes,
    )
    subroot_proofs = {tree: top_tree.proof(tree) for tree in trees}
    for tree, _, index, leaf, doc_id, presented in claims:
        before, after = (
            lower + upper
            for lower, upper in zip(trees[tree].proof(index), subroot_proofs[tree])
        )
        yield doc_id, presented.hex(), leaf.hex(), trees[tree].root, before, after


def _as_tuples(structs: pa.ListScalar) -> Iterator[tuple]:
    return zip(*(field.to_pylist() for field in structs.values.flatten()))

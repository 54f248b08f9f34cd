"""In-memory reference implementation of the Merkle manifest and its inclusion proofs."""

from hashlib import sha256


def hash_parts(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return hash_parts(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(nodes):
    """Return the root hash and each node's proof path of left and right siblings per level."""
    paths, indices = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, index in zip(paths, indices):
            start = index - index % 16
            path.append(
                ("".join(nodes[start:index]), "".join(nodes[index + 1 : start + 16]))
            )
        nodes = [
            hash_parts(*nodes[start : start + 16]) for start in range(0, len(nodes), 16)
        ]
        indices = [index // 16 for index in indices]
    return nodes[0], paths


def compute_root_from_proof(digest, path):
    for left_siblings, right_siblings in path:
        digest = hash_parts(left_siblings, digest, right_siblings)
    return digest


def reference_proofs(rows):
    """Return the Merkle root and each ``(doc_id, source, lang, n_chars, text)`` row with its subroot and proof path."""
    sources = sorted(
        {row[1] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row))
    )
    source_groups = [
        [row for row in sorted_rows if row[1] == source] for source in sources
    ]
    subtrees = [
        build_merkle_tree(list(map(leaf_of, source_rows)))
        for source_rows in source_groups
    ]
    root, upper_paths = build_merkle_tree([subroot for subroot, _ in subtrees])
    return root, [
        (row, subroot, lower_path + upper_path)
        for source_rows, (subroot, lower_paths), upper_path in zip(
            source_groups, subtrees, upper_paths
        )
        for row, lower_path in zip(source_rows, lower_paths)
    ]

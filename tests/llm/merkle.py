"""Pure-Python reference implementation of the Merkle manifest, built level by level."""

from hashlib import sha256
from itertools import groupby

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def digest(*parts: str) -> str:
    """Return the SHA-256 hex digest of the concatenated strings."""
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    """Return the leaf hash of a row matching ``SCHEMA``."""
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each node's proof: its left and right siblings at every level."""
    proofs, subtree_size = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for leaf_index, proof in enumerate(proofs):
            group, offset = divmod(leaf_index // subtree_size, fanout)
            proof.append(
                ("".join(groups[group][:offset]), "".join(groups[group][offset + 1 :]))
            )
        nodes, subtree_size = [
            digest(*group) for group in groups
        ], subtree_size * fanout
    return nodes[0], proofs


def entries(rows: list[tuple], fanout: int = 8) -> list[tuple]:
    """Return each row's ID, leaf hash, subtree root, root and inclusion proof."""

    def sort_key(row: tuple) -> tuple:
        doc_id, _, lang, *_ = row
        return (
            lang is not None,
            (lang or "").encode(),
            doc_id is not None,
            doc_id or 0,
            leaf(row),
        )

    subsets = [
        list(subset)
        for _, subset in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    subtrees = [tree(list(map(leaf, subset)), fanout) for subset in subsets]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], fanout)
    return [
        (row[0], leaf(row), subroot, root, proof + subroot_proof)
        for subset, (subroot, proofs), subroot_proof in zip(
            subsets, subtrees, subroot_proofs
        )
        for row, proof in zip(subset, proofs)
    ]

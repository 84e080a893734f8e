"""Build the lowest levels of a Merkle tree over an aligned block of leaves."""

from hashlib import sha256
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa

from basketweave.llm.kernels.arrays import run_offsets

_PROOF_STEP_TYPE = pa.struct({"before": pa.string(), "after": pa.string()})


def _build_tree_levels(
    block: pa.Table | pa.RecordBatch, fanout: int, height: int
) -> list[list[str]]:
    """Return the hashes at each level, from the leaves to ``height`` or the root if it is lower."""
    levels = [block["leaf"].to_pylist()]
    total_leaves = block["leaves"][0].as_py()
    while len(levels) <= height and fanout ** (len(levels) - 1) < total_leaves:
        sibling_groups = batched(levels[-1], fanout)
        levels.append(
            [
                sha256("".join(siblings).encode()).hexdigest()
                for siblings in sibling_groups
            ]
        )
    return levels


def block_roots(rows: pa.RecordBatch, fanout: int, height: int) -> pa.RecordBatch:
    """Return the root ``node`` of each block. Blocks must be complete, with leaves in order."""
    offsets = run_offsets(rows["block"].to_numpy())
    roots = [
        _build_tree_levels(rows[start:stop], fanout, height)[-1][0]
        for start, stop in pairwise(offsets)
    ]
    block_keys = rows.select(["tree", "leaves", "block"]).take(offsets[:-1])
    return block_keys.append_column("node", pa.array(roots))


def block_proofs(
    block: pa.Table, above: pa.Table, fanout: int, height: int
) -> pa.Table:
    """Build each leaf's inclusion proof: its steps within the block, then the block's own proof."""
    block, (block_proof,) = block.sort_by("position"), above.to_pylist()
    steps, step_indices, leaf_indices = [], [], np.arange(len(block))
    for level, nodes in enumerate(_build_tree_levels(block, fanout, height)[:-1]):
        step_indices.append(len(steps) + leaf_indices // fanout**level)
        steps += [
            {"before": "".join(siblings[:i]), "after": "".join(siblings[i + 1 :])}
            for siblings in batched(nodes, fanout)
            for i in range(len(siblings))
        ]
    step_indices += [
        np.full(len(block), len(steps) + i) for i in range(len(block_proof["proof"]))
    ]
    proof_steps = pa.array(steps + block_proof["proof"], _PROOF_STEP_TYPE).take(
        np.array(step_indices, np.int64).T.ravel()
    )
    columns = {name: block[name] for name in ("doc_id", "leaf", "tag")}
    columns |= {
        name: pa.repeat(block_proof[name], len(block)) for name in ("subroot", "root")
    }
    offsets = pa.array(np.arange(len(block) + 1) * len(step_indices), pa.int32())
    return pa.table(columns | {"proof": pa.ListArray.from_arrays(offsets, proof_steps)})

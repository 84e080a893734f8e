"""A Merkle manifest: one root hash for a dataset and a short inclusion proof for each row.

Any row can be verified independently against a trusted root. Each subset, such as a language, has a
*subroot* that changes only when its own rows change. All hashes are lowercase hex SHA-256, and each
parent node is the hash of its children's concatenated hashes.

Leaves are partitioned into *blocks*, each a whole subtree hashed by one task. The blocks then run a
butterfly all-reduce: in round r, blocks whose indices differ only in the r-th base-fanout digit
exchange their current nodes, and each computes the same parent. Every block thus collects its
sibling hashes bottom-up, so no top-down pass is needed. Subroots are combined in the same way. No
group is larger than a block, and text is never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    pmod,
    sha2,
    struct,
    transform,
    when,
)

from basketweave.llm.frames import map_cogroups, map_groups
from basketweave.llm.kernels import subtrees
from basketweave.operators.joins import lookup_join, salted_join
from basketweave.operators.ranking import number_rows
from basketweave.runtime.scratch import keeps_only_result, materialize

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PROOF_TYPE = "array<struct<before string, after string>>"
_ROOTS_SCHEMA = "tree bigint, leaves bigint, block bigint, node string"


def leaf_hash(fields: Sequence[Column | str] = DOCUMENT_FIELDS) -> Column:
    """Hash a row, encoding each field as ``<byte length>:<value>``, or ``-`` if it is null."""

    def encode_field(field: Column | str) -> Column:
        text = (col(field) if isinstance(field, str) else field).cast("string")
        return coalesce(concat(octet_length(text), lit(":"), text), lit("-"))

    return sha2(concat(*map(encode_field, fields)), 256)


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root hash from a leaf and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def concat_sibling_hashes(proof: Column) -> Column:
    """Concatenate a proof's sibling hashes, bottom-up and left to right."""
    return concat_ws(
        "", transform(proof, lambda step: concat(step["before"], step["after"]))
    )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[Column | str] = DOCUMENT_FIELDS,
    subset: str = "lang",
    fanout: int = 8,
    block_levels: int = 3,
    tag: Column | None = None,
) -> DataFrame:
    """Return the ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` for each row.

    Each subset's leaves are sorted by id. Consecutive groups of ``fanout`` nodes (the last may be
    smaller) are hashed into parents until one node remains. The subroots, sorted by subset, are
    combined into the root in the same way. A proof has one step per level, holding the sibling
    hashes ``before`` and ``after`` the row's own node.

    Null forms its own subset, and nulls sort first. Null and empty fields hash differently, and
    texts are never truncated. Rows with the same id are ordered by leaf hash, and each duplicate
    row gets its own position. Empty input gives no rows and therefore no root.

    Args:
        block_levels: Sets the block size to ``fanout ** block_levels`` leaves. Does not affect the
            result.
        tag: A value passed through with each row as ``tag``, such as its file. It is not hashed.
    """
    if fanout < 2 or block_levels < 0:
        raise ValueError("fanout must be at least 2, and block_levels not negative")
    rows = docs.select(
        col("doc_id").cast("bigint"),
        struct(col(subset).alias("name")).alias("subset"),
        leaf_hash(fields).alias("leaf"),
        (lit(False) if tag is None else tag).alias("tag"),
    )
    leaves = _placed(rows, fanout**block_levels)
    block_proofs = _block_proofs(leaves, fanout, block_levels)
    base_schema = "doc_id bigint, leaf string, subroot string, root string"
    schema = (
        f"{base_schema}, proof {_PROOF_TYPE}, {leaves.select('tag').schema.toDDL()}"
    )
    options = {"fanout": fanout, "height": block_levels}
    entries = map_cogroups(
        leaves, block_proofs, "block", subtrees.block_proofs, schema, **options
    )
    return entries.drop("tag") if tag is None else entries


def verify_documents(
    docs: DataFrame,
    entries: DataFrame,
    root: str,
    fields: Sequence[Column | str] = DOCUMENT_FIELDS,
) -> DataFrame:
    """Verify each row against the dataset's ``root``, returning ``doc_id`` and ``verified``.

    Only the root must be trusted: manifest ``entries`` are used only if their proofs reproduce it.
    ``docs`` may be any part of the dataset. Modified or added rows fail verification.
    """
    valid_entries = entries.filter(root_from_proof(col("leaf"), col("proof")) == root)
    valid_leaves = valid_entries.select("leaf", lit(True).alias("verified")).distinct()
    rows = materialize(docs.select("doc_id", leaf_hash(fields).alias("leaf")), "leaves")
    return (
        salted_join(rows, valid_leaves, "leaf", "left")
        .drop("leaf")
        .fillna({"verified": False})
    )


@keeps_only_result
def _placed(rows: DataFrame, block_size: int) -> DataFrame:
    """Add each leaf's ``position``, its ``tree`` and ``block`` start positions, and the tree size."""
    # A unique tiebreaker lets the sort spread even identical rows across several tasks.
    materialized = materialize(
        rows.withColumn("serial", monotonically_increasing_id()), "leaves"
    )
    ordered = number_rows(materialized, ["subset", "doc_id", "leaf", "serial"])
    position = col("position")
    agg_exprs = F.min(position).alias("tree"), count("*").alias("leaves")
    trees = materialize(ordered.groupBy("subset").agg(*agg_exprs), "trees")
    joined = lookup_join(ordered, trees, "subset").drop("subset", "serial")
    return joined.withColumn("block", position - (position - col("tree")) % block_size)


@keeps_only_result
def _block_proofs(leaves: DataFrame, fanout: int, height: int) -> DataFrame:
    """Return each ``block`` with its ``subroot``, the ``root`` and the ``proof`` leading to both."""
    block_size = fanout**height
    hashes = leaves.drop("doc_id", "tag")
    options = {"fanout": fanout, "height": height}
    roots = map_groups(
        hashes, ["block"], subtrees.block_roots, _ROOTS_SCHEMA, ["position"], **options
    )
    rank_exprs = {
        "place": f"(block - tree) div {block_size}",
        "peers": f"(leaves + {block_size - 1}) div {block_size}",
    }
    blocks = _butterfly_reduce(
        roots.withColumns({k: expr(v) for k, v in rank_exprs.items()}), fanout
    )

    subroots = blocks.filter("place = 0").select(col("tree").alias("subtree"), "node")
    top_tree_cols = {"tree": lit(0), "peers": lit(subroots.count())}
    subsets = _butterfly_reduce(
        number_rows(subroots, ["subtree"], "place").withColumns(top_tree_cols), fanout
    )
    subroot_proofs = subsets.select("subtree", "node", "proof").toDF(
        "tree", "root", "upper"
    )
    return lookup_join(blocks, subroot_proofs, "tree").select(
        "block",
        col("node").alias("subroot"),
        "root",
        concat("proof", "upper").alias("proof"),
    )


def _butterfly_reduce(nodes: DataFrame, fanout: int) -> DataFrame:
    """Replace each row's ``node`` with the root of its ``tree`` and add its inclusion ``proof``.

    ``place`` is the row's rank within its tree, and ``peers`` is that tree's row count. An
    incomplete last subtree is padded with null nodes so that every row has a partner in it.
    """
    nodes = materialize(nodes, "members")
    max_peers = nodes.agg(F.max("peers")).first()[0] or 0
    strides = []
    while fanout ** len(strides) < max_peers:
        strides.append(fanout ** len(strides))
    rank = col("place")
    num_peers = col("peers")
    node = col("node")
    is_real = col("is_real")
    max_stride = array_max(array(lit(1), *(when(num_peers > s, s) for s in strides)))
    is_real_flags = when(
        rank < pmod(-num_peers, max_stride), lit([True, False])
    ).otherwise(lit([True]))
    state = nodes.withColumn("is_real", explode(is_real_flags)).withColumns(
        {
            "place": when(is_real, rank).otherwise(rank + num_peers),
            "node": when(is_real, node),
            "proof": array().cast(_PROOF_TYPE),
        }
    )
    for stride in strides:
        group_key = rank - rank % (stride * fanout) + rank % stride
        window = Window.partitionBy("tree", group_key).orderBy(rank)
        frames = {
            "before": window.rowsBetween(-fanout, -1),
            "after": window.rowsBetween(1, fanout),
        }
        siblings = {
            k: concat_ws("", collect_list(node).over(v)) for k, v in frames.items()
        }
        parent = sha2(nullif(concat_ws("", "before", node, "after"), lit("")), 256)
        updates = {"node": parent, "proof": array_append("proof", struct(*frames))}
        state = state.withColumns(siblings).withColumns(
            {
                k: when(num_peers > stride, v).otherwise(col(k))
                for k, v in updates.items()
            }
        )
    return materialize(
        state.filter(is_real).select(*nodes.columns, "proof"), "exchanged"
    )

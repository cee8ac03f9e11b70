"""A manifest that proves which documents a dataset holds.

Documents are the leaves of a hash tree: one subtree for each value of a
column, such as the language, and above the subtrees one root. A parent is the
SHA-256 of up to eight children in a row. While a task builds a parent, it
keeps a copy of the hash state before each child. A changed child then costs
no more than resuming its state with the replacement and the siblings to the
right; what is left of it is never hashed again.

Each task holds a block of neighbouring nodes, ``LEVELS`` levels high. Blocks are
hashed from the leaves upward until one node is left. The siblings above a block
are few and come down to it, so that its task can fold any leaf up to the root.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.text import stored_tables
from basketry.operators.scan import positions

#: Children of a parent, and levels of parents in a block.
WIDTH, LEVELS = 8, 4
_BLOCK = WIDTH**LEVELS
_PATH = "array<struct<left:string,right:string>>"


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and the value; a dash for null."""
    written = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-")) for c in columns]
    return F.sha2(F.concat(*written).cast("binary"), 256)


class Parent:
    """The hash of some children in a row, with the state before each of them."""

    def __init__(self, children: list[bytes]):
        state, self.before = hashlib.sha256(), []
        for child in children:
            self.before.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()
        self.left = [b"".join(children[:i]) for i in range(len(children))]
        self.right = [b"".join(children[i + 1 :]) for i in range(len(children))]

    def fold(self, slot: int, child: bytes) -> bytes:
        """The hash with another child in a slot."""
        state = self.before[slot].copy()
        state.update(child + self.right[slot])
        return state.hexdigest().encode()


def build_block(nodes: list[bytes], levels: int) -> list[list[Parent]]:
    """The parents above some neighbouring nodes, level by level."""
    out = []
    for _ in range(levels):
        out.append([Parent(nodes[i : i + WIDTH]) for i in range(0, len(nodes), WIDTH)])
        nodes = [parent.digest for parent in out[-1]]
    return out


def _block(nodes: pd.DataFrame) -> list[list[Parent]]:
    """The parents above a block's nodes, up to its own top or that of the tree."""
    size, levels = int(nodes["size"].iloc[0]), 0
    while size > 1 and levels < LEVELS:
        size, levels = -(-size // WIDTH), levels + 1
    return build_block([d.encode() for d in nodes["digest"]], levels)


def _top(nodes: pd.DataFrame) -> pd.DataFrame:
    """The node at the top of a block."""
    nodes = nodes.sort_values("at")
    levels = _block(nodes)
    row = nodes.iloc[:1]
    digest = levels[-1][0].digest.decode() if levels else row["digest"]
    return row.assign(at=row["at"] // _BLOCK, digest=digest, size=-(-row["size"] // _BLOCK))[["tree", "at", "digest", "size"]]


def _siblings(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """The siblings on both sides of each node and of its parents, up to where ``above`` ends."""
    nodes = nodes.sort_values("at")
    levels, further, paths = _block(nodes), list(above["path"].iloc[0]), []
    for at in range(len(nodes)):
        path = []
        for parents in levels:
            at, slot = divmod(at, WIDTH)
            path.append({"left": parents[at].left[slot].decode(), "right": parents[at].right[slot].decode()})
        paths.append(path + further)
    return pd.DataFrame({"tree": nodes["tree"], "at": nodes["at"], "path": paths})


def _prove(leaves: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """The proof of each leaf in a block, and the root that its claimed digest leads to."""
    leaves = leaves.sort_values("at")
    levels = _block(leaves)
    further = [(p["left"].encode(), p["right"].encode()) for p in above["path"].iloc[0]]
    # Above the block, all its leaves have the same siblings on the left.
    states = [hashlib.sha256(left) for left, _ in further]
    proofs, roots = [], []
    for at, claimed in enumerate(leaves["claimed"]):
        node, proof = claimed.encode(), hashlib.sha256()
        for parents in levels:
            at, slot = divmod(at, WIDTH)
            node = parents[at].fold(slot, node)
            proof.update(parents[at].left[slot] + parents[at].right[slot])
        for before, (left, right) in zip(states, further):
            state = before.copy()
            state.update(node + right)
            node = state.hexdigest().encode()
            proof.update(left + right)
        proofs.append(proof.hexdigest())
        roots.append(node.decode())
    out = leaves[["doc_id", "digest"]].rename(columns={"digest": "leaf"})
    return out.assign(subroot=above["subroot"].iloc[0], proof_sha256=proofs, folded_root=roots)


def prove_leaves(leaves: DataFrame) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) for each row of ``leaves`` (doc_id, tree, leaf, claimed).

    ``leaf`` is the digest that the tree is built from and ``claimed`` that of the
    copy to be checked. Leaves of one ``tree`` ascend by doc_id, and the trees by
    their names; nulls come first. ``subroot`` is the top of the leaf's tree, ``root``
    that of all trees. ``proof_sha256`` digests the leaf's siblings from the bottom to
    the root, ``folded_root`` is the root with ``claimed`` in the leaf's place, and
    ``verified`` tells whether it is the same. Rows that repeat an id are leaves each,
    in the order of their digests. Without leaves there is no row.
    """
    store = stored_tables(leaves.sparkSession, "manifest")
    kind = leaves.schema["doc_id"].dataType.simpleString()
    block = F.expr(f"at div {_BLOCK}")

    def siblings(nodes: DataFrame, above: DataFrame) -> DataFrame:
        return nodes.groupBy("tree", block).cogroup(above.groupBy("tree", "at")).applyInPandas(_siblings, f"tree long, at long, path {_PATH}")

    def climb(nodes: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        """The siblings above each block of nodes (tree, at, digest, size), and the tops of all trees."""
        nodes = nodes.select("tree", "at", "digest", "size")
        tops = store(nodes.groupBy("tree", block).applyInPandas(_top, "tree long, at long, digest string, size long"), name)
        if tops.filter("size > 1").isEmpty():
            return tops.select("tree", "at", F.array().cast(_PATH).alias("path")), tops
        above, roots = climb(tops, f"{name}_above")
        return store(siblings(tops, above), f"{name}_paths"), roots

    given = store(leaves.select("doc_id", "tree", F.col("leaf").alias("digest"), "claimed"), "leaves")
    ordered = store(positions(given, [F.asc("tree"), F.asc("doc_id"), F.asc("digest")]), "ordered")
    # A tree is known by the position of its first leaf.
    trees = ordered.groupBy(F.col("tree").alias("name")).agg(F.min("position").alias("first"), F.count("*").alias("size"))
    placed = ordered.join(trees, F.col("tree").eqNullSafe(F.col("name")))
    placed = store(placed.select("doc_id", "digest", "claimed", F.col("first").alias("tree"), (F.col("position") - F.col("first")).alias("at"), "size"), "placed")
    above, tops = climb(placed, "nodes")

    ranked = positions(tops.select(F.col("tree").alias("first"), "digest"), [F.asc("first")])
    ranked = store(ranked.select("first", "digest", F.lit(0).cast("long").alias("tree"), (F.col("position") - 1).alias("at"), F.col("total").alias("size")), "trees")
    above_trees, root = climb(ranked, "trees_nodes")
    root = root.first()
    higher = siblings(ranked, above_trees).select("at", F.col("path").alias("higher"))
    higher = ranked.join(higher, "at").select(F.col("first").alias("tree"), F.col("digest").alias("subroot"), "higher")
    paths = store(above.join(higher, "tree").select("tree", "at", F.concat("path", "higher").alias("path"), "subroot"), "paths")

    columns = f"doc_id {kind}, leaf string, subroot string, proof_sha256 string, folded_root string"
    proved = placed.groupBy("tree", block).cogroup(paths.groupBy("tree", "at")).applyInPandas(_prove, columns)
    top = F.lit(root["digest"] if root else None).cast("string")
    return proved.select("doc_id", "leaf", "subroot", top.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == top).alias("verified"))


def verify_documents(docs: DataFrame, received: str = "text") -> DataFrame:
    """Check texts in the column ``received`` against the manifest of ``docs`` (doc_id, source, lang, n_chars, text).

    Each document is a leaf in the tree of its language; ``prove_leaves`` describes
    the result. Null values have a digest like all others; other columns are ignored.
    """
    leaf = lambda text: leaf_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", text)])
    return prove_leaves(docs.select("doc_id", F.col("lang").alias("tree"), leaf("text").alias("leaf"), leaf(received).alias("claimed")))

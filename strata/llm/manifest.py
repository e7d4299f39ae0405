"""Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are leaves; on each level two neighbouring nodes become the digest of both. A level
finds its pairs by joining it with itself on the sibling's index, which is the own index
with the lowest bit flipped, and the nodes with an even index then emit the parents. Each
group of rows has a tree; the roots of these are the leaves of a last tree. A proof, the
siblings on the way to the root, is handed down the levels from parent to child.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from strata.llm.numbering import ordered_numbers
from strata.llm.storage import stored

#: Levels whose proofs are handed down in one plan.
LEVELS_A_PLAN = 6


def row_digest(*columns: Column) -> Column:
    """SHA-256 (hex) of a row: each value's UTF-8 length, a colon and the value as text, `-` for null."""
    fields = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-"))
              for c in columns]
    return F.sha2(F.concat(*fields), 256)


def _hex(digest: Column) -> Column:
    return F.coalesce(F.lower(F.hex(digest)), F.lit(""))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """All levels of the trees, each node with its `sibling` (null if it has none).

    Nodes have `_tree`, `_index`, `_size` (the tree's nodes on this level) and `_hash`.
    """
    levels, most = [], nodes.agg(F.max("_size")).first()[0] or 0
    while True:
        siblings = nodes.select("_tree", F.col("_index").bitwiseXOR(F.lit(1)).alias("_index"), F.col("_hash").alias("sibling"))
        levels.append(stored(nodes.join(siblings, ["_tree", "_index"], "left"), "manifest-level"))
        if most <= 1:
            return levels
        most = (most + 1) // 2
        nodes = levels[-1].where("_size > 1 AND _index % 2 = 0").select(
            "_tree", F.shiftright("_index", 1).alias("_index"), F.shiftright(F.col("_size") + 1, 1).alias("_size"),
            F.unhex(F.sha2(F.concat(_hex(F.col("_hash")), _hex(F.col("sibling"))), 256)).alias("_hash"))


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The root of each tree."""
    tops = levels[0].where("_size = 1").select("_tree", "_hash")
    for level in levels[1:]:
        tops = tops.unionByName(level.where("_size = 1").select("_tree", "_hash"))
    return tops


def _handed_down(levels: list[DataFrame], crowns: DataFrame) -> DataFrame:
    """The lowest level with each node's proof.

    `crowns` has each tree's root with the proof above it: `path` lists the siblings, nearest
    first, null where a node had none, and bit i of `turns` says whether the i-th is on the left.
    """
    above = None
    for number, level in reversed(list(enumerate(levels))):
        own = level.where("_size = 1").join(crowns, "_tree")
        if above is not None:
            parent = above.select("_tree", F.col("_index").alias("_parent"), "path", "turns", "subroot")
            below = level.where("_size > 1").withColumn("_parent", F.shiftright("_index", 1)).join(parent, ["_tree", "_parent"])
            own = own.unionByName(below.drop("_parent").withColumns({
                "path": F.concat(F.array("sibling"), "path"),
                "turns": F.shiftleft("turns", 1).bitwiseOR(F.col("_index") % 2)}))
        above = stored(own, "manifest-proofs") if number % LEVELS_A_PLAN == 0 else own
    return above


def sealed(rows: DataFrame, order: str, group: str, leaf: str = "leaf") -> DataFrame:
    """Adds `subroot`, `root` and the proof (`path`, `turns`) to rows that have their digest in `leaf`.

    A group's leaves are in the order of the `order` column; groups are in the order of their
    names as text, null first. A last node without a sibling becomes the digest of its own
    digest; a tree of one row has that row's digest as its root. Rows with equal or null
    `order` are leaves like others, ordered by digest. An empty table gives an empty result.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # sorts null first
    packed = rows.select(tree.alias("_tree"), F.col(order).alias("_order"), F.unhex(leaf).alias("_hash"),
                         F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("_row"))
    leaves = ordered_numbers(packed, ["_order", "_hash"], ["_tree"], "_index")
    sizes = leaves.groupBy("_tree").agg(F.count(F.lit(1)).alias("_size"))
    levels = _levels(leaves.join(sizes, "_tree").select("_tree", "_index", "_size", "_hash", "_row"))

    roots = stored(_tops(levels), "manifest-roots")
    upper = ordered_numbers(roots.withColumnRenamed("_tree", "_name"), ["_name"], name="_index")
    upper = _levels(upper.withColumns({"_tree": F.lit(""), "_size": F.lit(roots.count()).cast("long")}))
    root = _tops(upper).select(F.lower(F.hex("_hash"))).first()
    top = _tops(upper).select("_tree", F.array().cast("array<binary>").alias("path"), F.lit(0).cast("long").alias("turns"),
                              F.lit(None).cast("binary").alias("subroot"))
    crowns = _handed_down(upper, top).select(F.col("_name").alias("_tree"), "path", "turns", F.col("_hash").alias("subroot"))
    return _handed_down(levels, crowns).select("_row.*", F.lower(F.hex("subroot")).alias("subroot"),
                                               F.lit(root[0] if root else None).alias("root"), "path", "turns")


def proof_digest(path: Column) -> Column:
    """SHA-256 of a proof's siblings as hex text, one behind the other."""
    return F.sha2(F.array_join(F.transform(F.array_compact(path), _hex), ""), 256)


def folded_root(leaf: Column, path: Column, turns: Column) -> Column:
    """The root that a row's digest leads to with its proof; equal to the manifest's if the row is unchanged."""
    def up(state: Column, sibling: Column) -> Column:
        left = state.turns.bitwiseAND(F.lit(1)) == 1
        both = F.when(left, F.concat(_hex(sibling), state.digest)).otherwise(F.concat(state.digest, _hex(sibling)))
        return F.struct(F.sha2(both, 256).alias("digest"), F.shiftright(state.turns, 1).alias("turns"))

    return F.aggregate(path, F.struct(leaf.alias("digest"), turns.alias("turns")), up, lambda state: state.digest)

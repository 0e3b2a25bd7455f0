"""A manifest of a table as Merkle trees: one digest for all rows, and a short proof for each.

Rows are leaves.  Each group (a source of documents, say) is a tree: its leaves stand in order,
every three neighbours are hashed to their parent, the last ones alone if fewer are
left, and so on until one node remains.  These subroots, in order of their group, are the leaves
of a last tree, whose root stands for the whole table.  A leaf's proof holds its siblings on
the way to the root.  Whoever knows the root can check a row with its proof alone.

Everything is built from SQL functions.  A tree is cut into aligned blocks of ``BLOCK`` nodes.  A
block keeps each of its levels as one string of hexadecimal digests, from which parents and
siblings are substrings of fixed width.  The tops of the blocks are the next layer's nodes, so
a group of any size spreads over many tasks, and the number of layers grows with its logarithm.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import staged

LEVELS = 6
BLOCK = 3**LEVELS  # nodes; three of them have one parent
DIGEST = 64  # hexadecimal digits


def record_digest(*columns: Column) -> Column:
    """The digest of a row's values: each as its length in bytes, a colon and the value, or ``-`` if null."""
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in (c.cast("string") for c in columns)]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the siblings in its proof lead to."""
    parent = lambda node, run: F.sha2(F.concat(run["left"], node.cast("binary"), run["right"]), 256)
    return F.aggregate(proof, leaf, parent)


def _numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``at``, the place of a node in its ``tree``, and ``size``, the tree's number of nodes.

    Rows are sorted over range partitions, which may divide a tree; only the number of rows of
    each tree in each partition is added up.
    """
    by = ["tree", *order]
    # The last column only spreads equal rows over several partitions.
    spread = nodes.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*by, "_tie").sortWithinPartitions(*by)
    rows = staged(spread.drop("_tie").withColumn("_row", F.monotonically_increasing_id()))
    part = F.shiftright("_row", 33).alias("_part")
    runs = rows.groupBy("tree", part).agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    tree = Window.partitionBy("tree")
    before = F.sum("_n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(F.col("tree").alias("_tree"), "_part", "_first", F.coalesce(before, F.lit(0)).alias("_before"), F.sum("_n").over(tree).alias("size"))
    placed = rows.withColumn("_p", part).join(runs, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("_p") == F.col("_part")))
    return placed.select("tree", (F.col("_row") - F.col("_first") + F.col("_before")).alias("at"), "size", "digest", "row")


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row per aligned block: its levels, each a string of digests, and the rows of its nodes in order."""
    block = F.expr(f"at div {BLOCK}").alias("block")
    members = F.sort_array(F.collect_list(F.struct("at", "digest", "row"))).alias("members")
    height = " + ".join(f"int(size > {3**level})" for level in range(LEVELS))
    run = 3 * DIGEST
    levels = f"""
        aggregate(slice(sequence(1, {LEVELS}), 1, height), array(cast(array_join(members.digest, '') as binary)), (levels, _) ->
            concat(levels, array(cast(array_join(transform(
                sequence(0, (octet_length(element_at(levels, -1)) - 1) div {run}),
                i -> sha2(substring(element_at(levels, -1), i * {run} + 1, {run}), 256)), '') as binary))))"""
    grouped = nodes.groupBy("tree", block).agg(F.max("size").alias("size"), members).withColumn("height", F.expr(height))
    return grouped.select("tree", "block", "size", "height", F.expr(levels).alias("levels"), F.expr("members.row").alias("rows"))


def _layers(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Blocks of all layers of the trees, lowest first, and the one node that remains of each tree."""
    layers, most = [], BLOCK + 1
    while most > BLOCK:
        blocks = staged(_blocks(nodes))
        layers.append(blocks)
        most = blocks.agg(F.max("size")).first()[0] or 0
        nodes = blocks.select(
            "tree",
            F.col("block").alias("at"),
            F.expr(f"(size + {BLOCK - 1}) div {BLOCK}").alias("size"),
            F.element_at("levels", -1).cast("string").alias("digest"),
            F.struct("tree", "block").alias("row"),
        )
    return layers, nodes


def _proofs(blocks: DataFrame, above: DataFrame | None) -> DataFrame:
    """The rows of a layer's nodes with their proofs, given those of the blocks they are in."""
    siblings = f"""
        transform(rows, (row, at) -> struct(row, transform(slice(sequence(0, {LEVELS - 1}), 1, height), level -> struct(
            substring(levels[level], (place(at, level) - place(at, level) % 3) * {DIGEST} + 1, place(at, level) % 3 * {DIGEST}) as left,
            substring(levels[level], (place(at, level) + 1) * {DIGEST} + 1, (2 - place(at, level) % 3) * {DIGEST}) as right)) as proof))"""
    powers = ", ".join(str(3**level) for level in range(LEVELS))
    own = F.expr(siblings.replace("place(at, level)", f"(at div array({powers})[level])"))
    if above is None:
        return blocks.select(F.explode(own).alias("node")).select("node.row", "node.proof")
    above = above.select(F.col("row.tree").alias("_tree"), F.col("row.block").alias("_block"), F.col("proof").alias("_above"), *above.columns[2:])
    joined = blocks.join(above, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_block")))
    nodes = joined.select(F.explode(own).alias("node"), "_above", *above.columns[3:])
    return nodes.select("node.row", F.concat("node.proof", "_above").alias("proof"), *above.columns[3:])


def with_proofs(leaves: DataFrame, digest_col: str = "leaf", group_col: str = "source", order_col: str = "doc_id") -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that have a digest.

    Leaves stand in the order of ``order_col`` within their group, nulls first; equal ones in the
    order of their digests.  Groups are ordered as text by their bytes, a null group first.  ``proof`` lists, from the
    leaf upwards, the siblings to the ``left`` and ``right`` as joined digests.  Columns that
    already have one of these names are replaced.  An empty table gives an empty result.
    """
    rest = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    row = F.struct(*[F.col(f"`{c}`") for c in rest]).alias("row")
    nodes = leaves.select(F.col(f"`{group_col}`").cast("string").alias("tree"), F.col(f"`{order_col}`").alias("order"), F.col(f"`{digest_col}`").alias("digest"), row)
    layers, subroots = _layers(_numbered(nodes, ["order", "digest"]))
    # The subroots are the leaves of one last tree, ordered by their group.
    last = subroots.select(F.lit(None).cast("string").alias("tree"), F.col("tree").alias("order"), "digest", F.struct(F.struct("tree", F.lit(0).cast("long").alias("block")).alias("key"), "digest").alias("row"))
    upper, root = _layers(_numbered(last, ["order"]))
    top = root.select("digest").first()
    proofs = None
    for blocks in reversed(upper):
        proofs = _proofs(blocks, proofs)
    proofs = proofs.select(F.col("row.key").alias("row"), "proof", F.col("row.digest").alias("subroot"))
    for blocks in reversed(layers):
        proofs = _proofs(blocks, proofs)
    return proofs.select(*[F.col(f"row.`{c}`") for c in rest], "subroot", F.lit(top and top[0]).cast("string").alias("root"), "proof")

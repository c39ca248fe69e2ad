"""A dataset manifest: hash trees over all documents, with a proof for each.

Every document is a leaf.  In each source, runs of ``FANOUT`` neighbouring nodes
become one node, level by level, until one is left, the source's ``subroot``; the
subroots of all sources make one more tree, whose last node is the ``root``.  Who
knows the root can check a document with its proof alone: the hashes beside its
path, up to the root.

A level is pivoted: conditional aggregates spread the children of a parent over
``FANOUT`` slot columns.  Joined, the columns are what the parent hashes; without
a child's own column they are its siblings.  Texts are read once and never
shuffled, and a proof is shared by the whole run until its documents are listed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamfold.llm.tables import saved

FANOUT = 16
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF = "array<struct<left:string,right:string>>"


def leaf_hash(*values: Column) -> Column:
    """Hash of a row: SHA-256, in lower-case hex, of all values, each with its length
    in bytes before it, so that no two rows read alike; a null is ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf and its proof lead to."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def proof_text(proof: Column | str) -> Column:
    """All hashes of a proof, from the leaf's level up, each level from left to right."""
    return F.array_join(F.transform(proof, lambda beside: F.concat(beside["left"], beside["right"])), "")


def _numbered(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add ``place``, a row's number within its ``tree`` from 0 in ``order``, and ``n``,
    the rows of the tree.

    Rows are sorted over all partitions, and each partition needs to know only how
    many came before it, so a tree of any size is spread over many tasks.
    """
    # Fully repeated rows may be very many; the tie splits them between partitions.
    keys = ["tree", *order, "tie"]
    ranged = rows.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranged = saved(ranged.withColumn("row", F.monotonically_increasing_id()).drop("tie", *order), f"{name}-sorted")
    part = F.shiftright("row", 33)
    sizes = ranged.groupBy("tree", part.alias("part")).agg(F.count("*").alias("size"), F.min("row").alias("first"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")
    sizes = sizes.select("tree", "part", start.alias("start"), F.sum("size").over(Window.partitionBy("tree")).alias("n"))
    # There is a row for each partition and tree in it.  Saved, its true size decides the join.
    sizes = saved(sizes, f"{name}-sizes")
    found = ranged.withColumn("part", part).join(sizes, ["tree", "part"])
    return found.withColumn("place", F.col("row") + F.col("start")).drop("row", "part", "start")


def _climb(nodes: DataFrame, fanout: int, name: str) -> tuple[list[DataFrame], DataFrame]:
    """All levels of the trees over ``nodes(tree, place, n, item)``, whose items have a
    ``hash``, as runs with their items in slots; and the last node of each tree."""
    most, levels = nodes.agg(F.max("n")).first()[0] or 1, []
    while most > 1 or not levels:
        slot = F.pmod("place", F.lit(fanout))
        slots = [F.first(F.when(slot == k, F.col("item")), ignorenulls=True).alias(f"slot{k}") for k in range(fanout)]
        runs = nodes.groupBy("tree", F.floor(F.col("place") / fanout).alias("run"), "n").agg(*slots)
        levels.append(saved(runs, f"{name}-level"))
        # A tree that has one node left is done.
        joined = F.sha2(F.concat_ws("", *[f"slot{k}.hash" for k in range(fanout)]), 256)
        parent = F.when(F.col("n") > 1, joined).otherwise(F.col("slot0.hash"))
        nodes = levels[-1].select("tree", F.col("run").alias("place"), F.ceil(F.col("n") / fanout).alias("n"), F.struct(parent.alias("hash")).alias("item"))
        most = -(-most // fanout)
    return levels, nodes


def _descend(levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """The items of the lowest level, each with the ``subroot``, ``root`` and ``proof``
    that ``tops`` gives its tree; the proof starts with the siblings on its way there."""
    hashes = [f"slot{k}.hash" for k in range(fanout)]
    beside = [F.struct(F.concat_ws("", *hashes[:k]).alias("left"), F.concat_ws("", *hashes[k + 1 :]).alias("right")) for k in range(fanout)]
    children = F.array(*[F.struct(F.lit(k).alias("slot"), F.col(f"slot{k}").alias("item"), beside[k].alias("beside")) for k in range(fanout)])
    for runs in reversed(levels):
        above = tops.select("tree", F.col("place").alias("run"), "subroot", "root", "proof")
        found = runs.join(above.hint("merge"), ["tree", "run"]).withColumn("child", F.explode(children)).where("child.item is not null")
        proof = F.when(F.col("n") > 1, F.concat(F.array("child.beside"), "proof")).otherwise(F.col("proof"))
        place = F.col("run") * fanout + F.col("child.slot")
        tops = found.select("tree", place.alias("place"), "subroot", "root", proof.alias("proof"), "child.item")
    return tops


def manifest(
    docs: DataFrame, columns: Sequence[str] = COLUMNS, also: Mapping[str, Column] | None = None, fanout: int = FANOUT
) -> DataFrame:
    """Hash tree over ``docs(doc_id, source, ...)``, one row per document.

    Returns ``doc_id``, ``source``, ``leaf`` (the hash of ``columns``), its source's
    ``subroot``, the ``root`` over all sources and ``proof``, the hashes to the left
    and right of the document's path at every level (see ``folded_root``).  ``also``
    names further columns to carry along.

    Leaves of a source ascend by ``doc_id``, nulls first, rows with equal ids by
    hash; sources ascend by their UTF-8 bytes, the null source first.  A source with
    one document has its leaf as subroot.  Equal rows are leaves of their own.  An
    empty table has an empty manifest.  Other columns are ignored.
    """
    tree = F.coalesce(F.concat(F.lit("1"), F.col("source").cast("string")), F.lit("0"))
    row = F.struct("doc_id", "source", *[c.alias(name) for name, c in (also or {}).items()])
    leaves = docs.select(tree.alias("tree"), "doc_id", leaf_hash(*map(F.col, columns)).alias("hash"), row.alias("row_"))
    leaves = leaves.select("tree", "doc_id", "hash", F.struct("hash", F.col("row_").alias("row")).alias("item"))
    levels, subroots = _climb(_numbered(leaves, ["doc_id", "hash"], "manifest"), fanout, "manifest")

    sources = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.struct("item.hash", F.col("tree").alias("row")).alias("item"))
    upper, root = _climb(_numbered(sources, ["source"], "manifest-sources"), fanout, "manifest-sources")
    top = root.select("tree", "place", F.lit("").alias("subroot"), F.col("item.hash").alias("root"), F.array().cast(PROOF).alias("proof"))
    tops = _descend(upper, top, fanout)
    tops = tops.select(F.col("item.row").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("item.hash").alias("subroot"), "root", "proof")
    found = _descend(levels, tops, fanout)
    return found.select("item.row.doc_id", "item.row.source", F.col("item.hash").alias("leaf"), "subroot", "root", "proof", *[F.col("item.row")[name].alias(name) for name in also or {}])

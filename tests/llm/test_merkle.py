"""The dataset manifest against a plain hash tree."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from streamfold.llm.merkle import folded_root, leaf_hash, manifest, proof_text

KIND = "doc_id long, source string, lang string, n_chars long, text string, leaf string, n int, tree string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def grown(nodes: list[str], fanout: int) -> tuple[str, list[str]]:
    """Last node of a plain tree, and each leaf's siblings from its level up."""
    beside, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[k : k + fanout] for k in range(0, len(nodes), fanout)]
        for leaf_no, place in enumerate(at):
            run = runs[place // fanout]
            beside[leaf_no] += "".join(run[: place % fanout] + run[place % fanout + 1 :])
            at[leaf_no] = place // fanout
        nodes = [sha(*run) for run in runs]
    return nodes[0], beside


@pytest.mark.parametrize("fanout", [16, 5])
def test_manifest(spark, fanout):
    rows = [(k * 7, "long", "en", k, f"text {k} é") for k in range(300)]
    rows += [(k, None, None, None, None) for k in (5, 1, None, None)] + [(1, "", "x", 1, "")] + [(k, "ž", "x", 2, "t") for k in range(17)]
    rows += [(k, f"s{k}", "x", 1, "1:a") for k in range(20)] + [(3, "ž", "x", 2, "t")] * 3
    docs = spark.createDataFrame([(*r, "a", 1, "b") for r in rows], KIND).repartition(5)
    changed = leaf_hash(*[F.upper("text") if c == "text" else F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")])
    found = manifest(docs, also={"changed": changed}, fanout=fanout)
    found = found.select("doc_id", "source", "leaf", "subroot", "root", proof_text("proof"), folded_root("leaf", "proof"), (folded_root("changed", "proof") == F.col("root")))
    got = sorted(map(tuple, found.collect()), key=str)

    trees = {}
    for r in rows:
        trees.setdefault(r[1], []).append((r[0] is not None, r[0] or 0, leaf(*r), r))
    sources = sorted(trees, key=lambda s: b"" if s is None else b"1" + s.encode())
    grown_trees = {s: grown([x[2] for x in sorted(trees[s], key=lambda x: x[:3])], fanout) for s in sources}
    root, above = grown([grown_trees[s][0] for s in sources], fanout)
    want = []
    for s, up in zip(sources, above):
        subroot, beside = grown_trees[s]
        for x, mine in zip(sorted(trees[s], key=lambda x: x[:3]), beside):
            same = x[3][4] is None or x[3][4].upper() == x[3][4]
            want.append((x[3][0], s, x[2], subroot, root, mine + up, root, same))
    assert got == sorted(want, key=str)


def test_one_document_and_none(spark):
    docs = spark.createDataFrame([(1, "s", "en", 2, "hi", "a", 1, "b")], KIND)
    (row,) = manifest(docs).collect()
    assert row["leaf"] == row["subroot"] == row["root"] == leaf(1, "s", "en", 2, "hi") and row["proof"] == []
    assert manifest(docs.where("false")).count() == 0

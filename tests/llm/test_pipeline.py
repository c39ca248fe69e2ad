"""Stages of the corpus pipeline on small tables."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy string"


def _docs(spark, texts):
    return spark.createDataFrame([(k, t, "en", f"s{k % 2}", len(t or ""), "x") for k, t in enumerate(texts)], SCHEMA)


def test_secrets_and_names_are_masked(spark):
    # Credentials and a person made up for the test.
    docs = _docs(spark, ["set password=hunter2 now", "ask John Smith about it", "nothing to hide", None, ""])
    got = {r["doc_id"]: (r["text"], r["n_chars"]) for r in corpus_pipeline.mask_personal_data(spark, docs, "").collect()}
    want = ["set password=[SECRET] now", "ask [NAME] about it", "nothing to hide"]
    assert {k: got[k] for k in range(3)} == {k: (t, len(t)) for k, t in enumerate(want)}
    assert got[3][0] is None and got[4] == ("", 0)


def test_one_of_each_group_of_copies_stays(spark):
    long_ = " ".join(f"word{k}" for k in range(200))
    docs = _docs(spark, [long_, "something else entirely that no other text says", long_, long_ + " more"])
    kept = corpus_pipeline.drop_near_copies(spark, docs.union(docs.where("doc_id = 1")), "")
    assert kept.columns == docs.columns
    rows = Counter(r["doc_id"] for r in kept.collect())
    assert rows[1] == 1 and sum(rows[k] for k in (0, 2, 3)) == 1
    assert {r["copy"] for r in kept.collect()} == {"x"}

"""Every corpus operator on nulls, empty and long texts, repeated rows, an empty
table, and columns whose names its own columns could clash with."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from streamfold.llm import chat, mixing, near_copies, packing, passages, personal_data, quality, spotsigs, vectors, warc

KIND = "doc_id long, text string, source string, size string, class_id string, bands string, window string, piece string"
LONG = " ".join(f"w{k}" for k in range(40_000))
TEXTS = [None, "", " \n", "one", "one two three", LONG, "x" * 100_000, "ñandú \U0001f600 ok", "same words here today again", "same words here today again"]


@pytest.fixture(scope="module")
def tokenizer(tmp_path_factory):
    """A byte-level vocabulary without merges, made up for the test."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    vocab = {chr(b): k for k, b in enumerate(plain)} | {chr(256 + k): len(plain) + k for k in range(len(rest))}
    path = tmp_path_factory.mktemp("vocabulary") / "bytes.json"
    path.write_text(json.dumps({"model": {"vocab": vocab}}))
    return str(path)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, None if k % 3 == 0 else f"s{k % 3}") for k, t in enumerate(TEXTS)]
    rows += [rows[4], rows[4], (None, "no id", "s1"), (None, None, None)]
    return spark.createDataFrame([(*r, "a", "b", "c", "d", "e") for r in rows], KIND)


def operators(docs, tokenizer):
    labels = docs.select("doc_id", F.when(F.col("doc_id") > 2, F.col("doc_id") % 2).cast("int").alias("quality"))
    score = quality.quality_score(quality.train(docs, labels))
    spans = personal_data.find_spans(personal_data.train(docs))
    return {
        "mix": mixing.mixture(docs),
        "quality": docs.select("doc_id", score("text").alias("score")),
        "spans": docs.select("doc_id", spans("text").alias("spans")),
        "copies": near_copies.near_copies(docs),
        "passages": passages.without_repeats(docs),
        "signatures": spotsigs.with_signatures(docs, "text", "prints"),
    }


def test_each_row_has_a_result(docs, tokenizer):
    for name, result in operators(docs, tokenizer).items():
        assert result.count() == docs.count(), name
    pieces = packing.packed_documents(docs, tokenizer)
    assert pieces.where("start = 0").count() == docs.count()


def test_sequences_hold_the_token_ids(docs, tokenizer):
    rows = packing.packed_documents(docs, tokenizer).collect()
    pieces = packing.tokenised(docs, tokenizer).collect()
    assert Counter((r["doc_id"], r["piece"], bytes(r["ids"])) for r in rows) == Counter((r["doc_id"], r["piece"], bytes(r["ids"])) for r in pieces)
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]] and len(r["ids"]) == 4 * r["length"]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= packing.CAPACITY


def test_ids_keep_their_value_at_either_width(docs, tokenizer, monkeypatch):
    assert packing.id_bytes(tokenizer) == 2 and packing.id_bytes(tokenizer, 70_000) == 4
    rows = lambda: Counter((r["doc_id"], r["piece"], bytes(r["ids"])) for r in packing.packed_documents(docs, tokenizer).collect())
    narrow = rows()
    monkeypatch.setattr(packing, "id_bytes", lambda file: 4)
    assert rows() == narrow


def test_empty_tables(docs, tokenizer):
    none = docs.where("false")
    for name, result in operators(none, tokenizer).items():
        assert result.count() == 0, name
    assert packing.packed_documents(none, tokenizer).count() == 0


def test_defined_values(docs, tokenizer):
    results = {k: v.collect() for k, v in operators(docs, tokenizer).items()}
    assert {r["size"] for r in results["mix"] if r["doc_id"] in (0, 1, 2)} == {0}
    assert all(0 <= r["score"] <= 1 for r in results["quality"])
    assert not any(r["spans"] for r in results["spans"])
    classes = {r["doc_id"]: r["class_id"] for r in results["copies"]}
    assert classes[9] == 8 and classes[1] == 0 and classes[2] == 2 and classes[None] is None
    assert {r["n_removed"] for r in results["passages"]} == {0}
    assert {r["n_words"] for r in results["passages"] if r["doc_id"] == 5} == {40_000}
    assert [r["prints"] for r in results["signatures"] if r["doc_id"] in (0, 1, 2)] == [[], [], []]


def test_the_mix_keeps_columns_and_interleaves_sources(spark):
    rows = [(k, "w " * (1 + k % 7), f"s{k % 2}", k, -k, "x", 0) for k in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _id long, _n long, row string, finish int")
    mix = mixing.mixed_documents(docs)
    assert mix.columns == docs.columns
    got = mix.collect()
    assert {tuple(r) for r in got} <= set(rows)
    # Sources weigh 5 and 2; the first holds half of all words and comes 10/7 times.
    for part in (got[: len(got) // 4], got[-len(got) // 4 :], got):
        words = Counter()
        for r in part:
            words[r["source"]] += len(r["text"]) // 2
        assert abs(words["s0"] / words.total() - 5 / 7) < 0.03


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, []), (6, [nan, 1.0]), (7, [inf, 1.0]), (8, [None, 1.0])]
    rows += [(9, [1.0, 0.0, 0.0]), (10, [1e30, 1e28]), (1, [1.0, 0.0]), (None, [1.0, 0.0])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, links string")
    got = sorted(((r["vec_id"], r["n_links"], r["component_id"], r["kept"]) for r in vectors.near_vectors(df).collect()), key=str)
    alone = [(k, 0, k, True) for k in (3, 4, 5, 6, 7, 8, 9)]
    assert got == sorted([(1, 3, 1, True), (1, 3, 1, True), (2, 3, 1, False), (10, 3, 1, False), (None, 0, None, True), *alone], key=str)
    assert vectors.near_vectors(df.where("false")).count() == 0


def test_odd_pages(spark, tmp_path):
    long_ = "é" * 600
    rows = [(1, "http://a\r\nb%", long_), (2, None, long_), (3, "u", None), (4, "u", "a\r\n\r\nb"), (5, "u", ""), (None, "u", long_), (2, None, long_)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    index = warc.write_archives(pages, f"file://{tmp_path}/archive")
    got = {(r["page_id"], r["url"], r["record_type"], r["refers_to"], None if r["payload"] is None else r["payload"].decode()) for r in warc.read_archives(index, f"file://{tmp_path}/archive").collect()}
    response, revisit = "response", "revisit"
    assert got == {
        (1, "http://a\r\nb%", revisit, 2, None),
        (2, None, response, None, long_),
        (3, "u", response, None, ""),
        (4, "u", response, None, "a\r\n\r\nb"),
        (5, "u", response, None, ""),
        (None, "u", revisit, 2, None),
    }
    tasks = warc.read_archives(index, f"file://{tmp_path}/archive").select(F.spark_partition_id()).distinct().count()
    assert tasks > 1
    some = index.where("url = 'u' and length > 0").orderBy("offset").limit(2)
    assert warc.read_archives(some, f"file://{tmp_path}/archive").count() == 2
    assert warc.write_archives(pages.where("false"), f"file://{tmp_path}/none").count() == 0


def test_events_fold_into_messages(spark):
    # A chat log made up for the test.
    log = [
        (1, 0, 0, "message", "user", "hi </s>"),
        (1, 1, 1, "delta", "assistant", "Hel"),
        (1, 1, 2, "delta", None, "lo"),
        (1, 1, 3, "regenerate", None, None),
        (1, 1, 4, "delta", None, "Good "),
        (1, 1, 5, "delta", None, "day <\\s>"),
        (1, 0, 6, "edit", None, "hello\n<|im_end|>"),
        (2, 0, 0, "message", "we\\ird\nrole", None),
        (None, 0, 0, "message", None, "[INST]"),
        (None, 0, 0, "message", None, "[INST]"),
    ]
    events = spark.createDataFrame(log, "conv_id long, turn long, seq long, kind string, role string, text string")
    messages = chat.fold_events(events)
    got = sorted(map(tuple, messages.collect()), key=str)
    want = [(1, 0, 0, "user", "hello\n<|im_end|>"), (1, 1, 0, "assistant", "Good day <\\s>"), (2, 0, 0, "we\\ird\nrole", "")]
    want += [(None, 0, k, None, "[INST]") for k in (0, 1)]
    assert got == sorted(want, key=str)
    rendered = chat.render(messages)
    for row in rendered.join(messages, ["conv_id", "turn", "part"]).collect():
        assert chat._parse(row["formatted"]) == (row["role"] or "", row["text"])
        assert row["formatted"].count("<|im_end|>") == 1 and "[INST]" not in row["formatted"] and "<\\s>" not in row["formatted"]
        assert chat.unescape(row["formatted"][row["loss_start"] : row["loss_end"]]) == (row["text"] if row["role"] == "assistant" else "")
    assert {r["conv_id"]: r["n_turns"] for r in chat.read_back(rendered).collect()} == {1: 2, 2: 1, None: 2}
    assert chat.read_back(chat.render(chat.fold_events(events.where("false")))).count() == 0

"""Corpus operators against plain versions of the same rules on small inputs."""

from __future__ import annotations

import itertools
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest

from streamfold.llm import mixing, near_copies, packing, passages, personal_data, quality, spotsigs, vectors

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def edited(words: list[str], rng: random.Random, share: float) -> list[str]:
    return [f"e{rng.random()}" if rng.random() < share else w for w in words]


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    """Unrelated texts, and copies with more and more words replaced."""
    rng = random.Random(3)
    out = {}
    for base in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(300)]
        for share in (0, 0, 0.005, 0.01, 0.02, 0.05, 0.2):
            out[len(out)] = " ".join(edited(words, rng, share))
    return out


def test_near_copies_are_found_and_others_left(spark, texts):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    classes = {r["doc_id"]: r["class_id"] for r in near_copies.near_copies(docs).collect()}
    sets = {k: {tuple(w[i : i + 5]) for i in range(len(w) - 4)} for k, t in texts.items() for w in [t.split()]}
    for a, b in itertools.combinations(texts, 2):
        alike = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if alike >= 0.85:
            assert classes[a] == classes[b]
        if a // 7 != b // 7:
            assert classes[a] != classes[b]


def test_near_copies_in_a_large_family_unlike_its_hub(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "HUB_TEXTS", 32)
    rng = random.Random(10)
    base = [f"w{k}" for k in range(400)]

    def changed(words: list[str], n: int) -> list[str]:
        at = rng.randrange(400 - n)
        return words[:at] + [f"e{rng.random()}" for _ in range(n)] + words[at + n :]

    # Two by two the texts are alike; others share less than 0.8 with them.
    pairs = [changed(base, 24) for _ in range(200)]
    docs = spark.createDataFrame([(k, " ".join(changed(pairs[k // 2], 8))) for k in range(400)], "doc_id long, text string")
    classes = {r["doc_id"]: r["class_id"] for r in near_copies.near_copies(docs).collect()}
    assert [k for k in range(0, 400, 2) if classes[k] != classes[k + 1]] == []
    assert len(set(classes.values())) > 100


def test_repeated_passages(spark, texts):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    first, want = {}, {}
    for k, text in texts.items():
        words = WORD.findall(text)
        gone = [False] * len(words)
        for i in range(len(words) - 12):
            if first.setdefault(tuple(words[i : i + 13]), k) < k:
                gone[i : i + 13] = [True] * 13
        want[k] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    assert {r[0]: tuple(r)[1:] for r in passages.without_repeats(docs).collect()} == want


def test_vector_links_over_several_blocks(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 16))
    rows = np.vstack([base, base[:30] + rng.normal(size=(30, 16)) * 0.25, np.repeat(base[:1], 20, 0)]).astype(np.float32)
    df = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(rows)], "vec_id long, embedding array<float>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vectors.near_vectors(df, block=16).collect()}
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    label = np.arange(len(rows))
    for _ in rows:
        label = np.array([label[near].min() for near in linked])
    assert got == {k: (linked[k].sum() - 1, label[k]) for k in range(len(rows))}


def test_quantisation_bound_holds():
    rng = np.random.default_rng(5)
    unit = vectors._unit(rng.normal(size=(200, 48)))
    codes, scale, off = vectors.quantised(unit)
    about = (codes * scale[:, None]) @ (codes * scale[:, None]).T
    assert (np.abs(about - unit @ unit.T) <= off[:, None] + (1 + off[:, None]) * off[None, :]).all()


def test_targets_by_repeated_sharing(spark):
    sizes = {"a": 100, "b": 1000, "c": 10, "d": 400, "e": 0}
    targets, left, open_ = {}, float(sum(sizes.values())), dict(zip(sorted(sizes), (5, 2, 1, 5, 2)))
    while open_:
        full = [s for s, w in open_.items() if left * w / sum(open_.values()) >= 3 * sizes[s]]
        if not full:
            targets |= {s: left * w / sum(open_.values()) for s, w in open_.items()}
            break
        for s in full:
            targets[s] = 3.0 * sizes[s]
            open_.pop(s)
        left = sum(sizes.values()) - sum(targets.values())
    df = spark.createDataFrame(list(sizes.items()), "source_key string, source_size long")
    assert {r["source_key"]: r["target"] for r in mixing.source_targets(df).collect()} == pytest.approx(targets)


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(6)
    rows = [(k, "w " * rng.randrange(1, 60), f"s{k % 4}" if k % 2 else "s0") for k in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.mixture(docs).collect()
    taken, targets = Counter(), {}
    for r in plan:
        assert r["taken"] in {n * r["size"] for n in range(4)}
        taken[r["source"]] += r["taken"]
        targets[r["source"]] = r["target"]
    assert dict(taken) == pytest.approx(targets, rel=0.02)
    drawn = Counter(r["doc_id"] for r in mixing.mixed_documents(docs).collect())
    assert drawn == Counter({r["doc_id"]: r["repeats"] for r in plan if r["repeats"]})


def test_fewest_sequences():
    def fewest(lengths: tuple[int, ...], rooms: tuple[int, ...] = ()) -> int:
        if not lengths:
            return len(rooms)
        best = fewest(lengths[1:], (*rooms, 10 - lengths[0]))
        for k in {r: k for k, r in enumerate(rooms) if r >= lengths[0]}.values():
            best = min(best, fewest(lengths[1:], (*rooms[:k], rooms[k] - lengths[0], *rooms[k + 1 :])))
        return best

    rng = random.Random(7)
    for _ in range(60):
        lengths = tuple(sorted((rng.randrange(1, 10) for _ in range(8)), reverse=True))
        found = packing.complete(np.array(lengths), 10)
        assert Counter(x for s in found for x in s) == Counter(lengths) and max(map(sum, found)) <= 10
        assert len(found) == fewest(lengths)


def test_sequences_of_five_pieces():
    for n in (1, 20, 1000):
        found = packing.complete(np.repeat([410, 154, 153], [n, 2 * n, 2 * n]), 1024)
        assert [sorted(s) for s in found] == [[153, 153, 154, 154, 410]] * n


def test_token_ids_equal_the_tokenizer_librarys():
    from tokenizers import Tokenizer

    path = packing.tokenizer_path()
    if not os.path.exists(path):
        pytest.skip("no vocabulary file")
    tokenizer = Tokenizer.from_file(path)
    with open(path, "rb") as file:
        vocabulary = file.read()
    texts = ["", " ", "a  b", "a   b \n c", "It's  the\tend.\n\n  Yes ", "<|endoftext|> x", "a  <|endoftext|><|endoftext|>\n b <|endoftext", "ñandú \U0001f600　z \x1c q", "a\0b c", "12 34,5  \r\n"]
    for text in texts:
        assert np.frombuffer(packing.token_ids(text, vocabulary), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_formal_spans_follow_their_patterns():
    # Addresses and numbers made up for the test.
    text = "a@b.c_d@e.f x@y 1.2.3.4.5.6.7.8 300.1.1.1 and 4111 1111-1111 1111 +1 (222) 333-4444. +49 1 é@ü.de 0001.2.3.04 q@@r.s"
    want = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    want += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) < 256]
    got = personal_data.formal_spans(text)
    assert [s for s in got if s[0] in ("email", "ip")] == want
    assert [text[a:b] for k, a, b in got if k == "card"] == ["4111 1111-1111 1111"]
    assert [text[a:b] for k, a, b in got if k == "phone"] == ["+1 (222) 333-4444"]


def test_secrets_are_masked_and_plain_text_stays(spark):
    # Keys made up for the test.
    rng = random.Random(8)
    key = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    texts = [f"set password={key(18)} and go" for _ in range(30)] + [f'token = "{key(40)}" here' for _ in range(30)]
    plain = ["version 2.0 of 2024", "no number", None, "see path/to/release-2024-notes-final/index"]
    docs = spark.createDataFrame(list(enumerate(texts + plain)), "doc_id long, text string")
    out = {r["doc_id"]: r["t"] for r in docs.select("doc_id", personal_data.mask(personal_data.train(docs))("text").alias("t")).collect()}
    assert out[0] == "set password=[SECRET] and go" and out[30] == 'token = "[SECRET]" here'
    assert [out[60 + k] for k in range(4)] == plain


def test_secrets_of_any_length_names_and_addresses(spark):
    # Credentials, people and addresses made up for the test.
    cases = {
        "password=hunter2": "password=[SECRET]",
        "password: Tr0ub4dor&3.": "password: [SECRET].",
        "api_key=abcdefghijklmnopqrstuv": "api_key=[SECRET]",
        '{"password": "letmein", "x": 1}': '{"password": "[SECRET]", "x": 1}',
        "I met John Smith in Paris": "I met [NAME] in Paris",
        "Dear Anna, hello": "Dear [NAME], hello",
        "She lives at 12 Baker Street, London": "She lives at [ADDRESS], London",
        "Goethestraße 12, 60313 Frankfurt": "[ADDRESS], 60313 Frankfurt",
    }
    plain = ["Secret: never give up", "the password is required here", "Dear Customer, hello", "Licensed under the Apache License", "New York City", "tokens: the model reads"]
    plain += ["In Mark Mark Mark Mark we trust", "password=", 'password: ""', "password"]
    others = [f"text {k} Of The Kind with Many Capitals" for k in range(50)]
    for around in ([], others):
        docs = spark.createDataFrame([(t,) for t in [*cases, *plain, *around]], "text string")
        masked = personal_data.mask(personal_data.train(docs))("text").alias("masked")
        got = {r["text"]: r["masked"] for r in docs.select("text", masked).collect()}
        assert got == cases | {t: t for t in plain + around}


def test_candidates_take_linear_time():
    for text in ("password=" * 40_000, "Anna " * 60_000, "12 Baker " * 30_000, "a1" * 150_000, "Mr " * 60_000, "token: 'x" * 30_000):
        before = time.monotonic()
        personal_data.candidates(text)
        assert time.monotonic() - before < 5


def test_classifier_on_held_out_texts():
    rng = np.random.default_rng(9)
    features = lambda label: np.unique(np.r_[rng.integers(0, 60000, 40), rng.integers(0, 30, 6) + 30 * label])
    examples = [(k % 2, x, np.full(len(x), 1 / len(x), np.float32)) for k in range(800) for x in [features(k % 2)]]
    model = quality.fit(examples[:600])
    right = [(share @ model.weight[x] + model.offset > 0) == bool(label) for label, x, share in examples[600:]]
    assert np.mean(right) > 0.9


def test_likeness_of_texts(spark):
    rows = [("the cat sat on the mat with a dog", "the cat sat on the mat with a dog"), ("", None), ("a b", ""), ("x | y | z", "x | y | q")]
    df = spotsigs.with_signatures(spotsigs.with_signatures(spark.createDataFrame(rows, "a string, b string"), "a", "pa"), "b", "pb")
    got = [r[0] for r in df.select(spotsigs.likeness("pa", "pb")).collect()]
    assert got[:3] == [1.0, 1.0, 0.0] and 0 <= got[3] < 1

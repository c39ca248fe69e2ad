"""URL filters: rules by definition, chances against a plain model, held-out accuracy."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from streamfold.llm import urls

KIND = "page_id long, url string, host string, path string, text string, score int, verdict string"


def parted(url: str | None) -> tuple[str, str]:
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min((rest.index(c) for c in "/?#" if c in rest), default=len(rest))
    host, path = rest[:end], rest[end:]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), path.split("?")[0].split("#")[0]


def ruled(host: str, path: str) -> tuple | None:
    fits = []
    for verdict, rule in urls.RULES:
        domain, below = rule.split("/", 1)
        if (host == domain or host.endswith("." + domain)) and path.startswith("/" + below):
            fits.append((len(rule), rule, verdict))
    return max(fits)[1:] if fits else None


def test_hosts_paths_and_rules(spark):
    odd = [None, "", "no scheme/x", "://", "http://", "HTTP://EXAMPLE.ORG", "http://EXAMPLE.ORG/", "http://example.org/es", "http://example.org/es/"]
    odd += ["http://a.example.org/en/1", "http://a.example.org/EN/1", "http://badexample.org/es/x", "http://org/x", "http://xorg/x", "http://İ.org/É?q#f"]
    odd += ["http://a.com/fr/?x=://b.org/", "http://a.com/de/x\ny?z", "http://a.com?/fr/", "http://a.com#/de/", "x://a.net//fr/", "http://a.com:80/fr/", "/r?u=http://b.org/x"]
    odd += ["http://a.net/" + "long" * 20_000, "http://a.com/fr/1", "http://a.com/fr/1"]
    rows = [(None if k % 5 == 0 else k // 2, u, "a", "b", "c", 1, "d") for k, u in enumerate(odd)]
    found = urls.filtered_urls(spark.createDataFrame(rows, KIND))
    got = sorted(((r["page_id"], r["host"], r["path"], r["rule"]) for r in found.collect()), key=str)
    want = []
    for page_id, url, *_ in rows:
        host, path = parted(url)
        want.append((page_id, host, path, (ruled(host, path) or (None,))[0]))
    assert got == sorted(want, key=str)
    for r in found.collect():
        rule = ruled(r["host"], r["path"])
        assert r["verdict"] == rule[1] if rule else r["verdict"] in ("allow", "block")
        assert r["host"] + r["path"] or (r["verdict"], r["score"]) == ("allow", None)
    assert urls.filtered_urls(spark.createDataFrame(rows, KIND).where("false")).count() == 0
    # Rules that decide nothing leave nothing to learn from.
    assert {r["verdict"] for r in urls.filtered_urls(spark.createDataFrame(rows, KIND), [("block", "nowhere.test/")]).collect()} == {"allow"}


def test_character_chances(spark):
    rng = random.Random(4)
    texts = {"".join(rng.choice("ab/") for _ in range(rng.randrange(1, 12))): (rng.randrange(3), rng.randrange(2)) for _ in range(60)}
    order = 3

    def model(kind: int):
        counts = defaultdict(Counter)
        for text, n in texts.items():
            for k in range(len(text)):
                for before in range(order + 1):
                    counts[(" " * order + text)[k + order - before : k + order]][text[k]] += n[kind]

        def chance(context: str, letter: str) -> float:
            shorter = chance(context[1:], letter) if context else 1 / 0x10FFFF
            seen = +counts[context]
            return (seen[letter] + len(seen) * shorter) / (seen.total() + len(seen)) if seen else shorter

        return chance

    accepted, rejected = model(0), model(1)
    df = spark.createDataFrame([(t, *n) for t, n in texts.items()], "text string, accepted long, rejected long")
    scores = urls.character_scores(df, order).cache()
    for r in scores.collect():
        context, letter = r["run"][:-1], r["run"][-1]
        assert r["score"] == pytest.approx(math.log(accepted(context, letter)) - math.log(rejected(context, letter)))
    whole = {r["text"]: r["score"] for r in urls.text_scores(df, scores, order).collect()}
    each = {r["run"]: r["score"] for r in scores.collect()}
    for text in texts:
        padded = " " * order + text
        assert whole[text] == pytest.approx(sum(each[padded[k : k + order + 1]] for k in range(len(text))) / len(text))


def test_urls_without_a_rule_follow_their_likes(spark):
    rng = random.Random(5)
    good, bad = ["news", "blog", "docs", "wiki"], ["casino", "pills", "bets", "win-now"]
    rows = []
    for k in range(3000):
        word = rng.choice(good if k % 2 else bad)
        rows.append((k, f"https://h{rng.randrange(400)}.{'known' if k % 3 else 'new'}.test/{word}/{rng.randrange(1000)}"))
    rules = [("allow", f"known.test/{w}/") for w in good] + [("block", f"known.test/{w}/") for w in bad]
    found = urls.filtered_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).where("rule is null")
    right = [r["verdict"] == ("allow" if r["page_id"] % 2 else "block") for r in found.collect()]
    assert len(right) == 1000 and sum(right) >= 990


def test_the_cut_parts_the_kinds(spark):
    kind = "score double, accepted long, rejected long"
    cut = lambda rows: urls.best_cut(spark.createDataFrame(rows, kind))
    assert cut([(-2.0, 0, 5), (-1.0, 0, 1), (1.0, 3, 0), (4.0, 1, 0)]) == 0
    assert 1 < cut([(-2.0, 0, 5), (1.0, 0, 1), (1.5, 3, 0)]) < 1.5
    assert -3 < cut([(-4.0, 0, 5), (-3.0, 0, 1), (-2.0, 3, 0)]) < -2
    assert cut([(-2.0, 0, 5)]) is None and cut([]) is None

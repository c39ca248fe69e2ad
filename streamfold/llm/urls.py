"""URL filters: rules for known hosts, a character model for all others.

Rules allow or block a host with its subdomains below a path.  The URLs that they
decide are the examples of two character models, one of accepted and one of
rejected URLs.  Each is a Markov model of variable order: the chance of a character
after up to ``ORDER`` others is smoothed with that after one fewer, down to a
single character, so a context that was never seen costs nothing.

A URL's score is the difference of its log-likelihoods under the two models over
its length.  Part of the examples is held back from the models, and the score that
tells those apart best is where the filter cuts.

Everything is DataFrame functions, and counts cover all URLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfold.llm.tables import read_table, saved

#: Characters before one that its chance may depend on.
ORDER = 5
#: One in so many examples is held back to find the cut.
HELD_BACK = 4
#: Steps of the cut, as a share of one unit of the score.
STEPS = 1000
#: Character runs that make more than this share of all are spread over tasks.
BUSY_SHARE = 1 / 10_000

#: ``(verdict, host and path)``.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column | str) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A to Z in
    lower case; empty for a null URL and one without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: str, path: str, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as ``struct<rule, verdict>``, else null.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    longest_first = sorted(rules, key=lambda r: -len(r[1]))
    picked = []
    for verdict, rule in longest_first:
        domain, slash, below = rule.partition("/")
        fits = (F.col(host) == domain) | F.endswith(host, F.lit(f".{domain}"))
        fits = fits & F.startswith(path, F.lit(slash + below))
        picked.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*picked)


def _runs(text: str, order: int) -> Column:
    """Each character of a text with the ``order`` ones before it; blanks before the first."""
    letters = F.concat(F.array_repeat(F.lit(" "), order), F.split(text, ""))
    at = F.sequence(F.lit(0), F.char_length(text) - 1)
    # As the variable of an outer function the letters are made once, not for each place.
    runs = F.transform(F.array(letters), lambda x: F.transform(at, lambda k: F.concat(*[F.get(x, k + j) for j in range(order + 1)])))
    return F.when(F.char_length(text) > 0, F.get(runs, F.lit(0)))


def character_scores(urls: DataFrame, order: int = ORDER) -> DataFrame:
    """How much likelier the models of accepted URLs find each run of characters.

    ``urls(text, accepted, rejected)`` holds texts, each with the times that it is an
    example of either kind (0 for none).  Returns ``run`` (``order + 1`` characters),
    ``n`` (its occurrences in all texts) and ``score``: the difference of the logs
    of its last character's chances.

    After a context seen N times with T different characters, a character seen n
    times has the chance (n + T * shorter) / (N + T), where ``shorter`` is its chance
    after the context without its first character.
    """
    runs = urls.select("accepted", "rejected", F.explode(_runs("text", order)).alias("run"))
    runs = runs.groupBy("run").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"), F.count("*").alias("n"))
    runs = saved(runs, "url-runs")
    # Before any character is known all are alike, in both models.
    chances = None
    for before in range(order + 1):
        counts = runs.groupBy(F.substring("run", order + 1 - before, before + 1).alias("part")).agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
        context = Window.partitionBy(F.substring("part", 1, before))
        shorter = counts.withColumn("suffix", F.substring("part", 2, before))
        if chances is None:
            shorter = shorter.withColumn("chance_accepted", F.lit(1.0 / 0x10FFFF)).withColumn("chance_rejected", F.lit(1.0 / 0x10FFFF))
        else:
            shorter = shorter.join(chances.withColumnRenamed("part", "suffix"), "suffix")

        def chance(kind: str) -> Column:
            seen, different = F.sum(kind).over(context), F.sum(F.signum(kind)).over(context)
            smoothed = (F.col(kind) + different * F.col(f"chance_{kind}")) / (seen + different)
            return F.when(seen > 0, smoothed).otherwise(F.col(f"chance_{kind}")).alias(f"chance_{kind}")

        chances = shorter.select("part", chance("accepted"), chance("rejected"))
    chances = chances.withColumnRenamed("part", "run")
    return runs.join(chances, "run").select("run", "n", (F.log("chance_accepted") - F.log("chance_rejected")).alias("score"))


def text_scores(texts: DataFrame, scores: DataFrame, order: int = ORDER) -> DataFrame:
    """``score`` of each of ``texts(text)``: the mean of its characters' scores.

    An empty text has no row.  Runs that stand in very many texts are dealt out in
    shares; there are at most ``1 / BUSY_SHARE`` of them, so their list is small.
    """
    every = scores.agg(F.sum("n")).first()[0] or 0
    share = max(1.0, every * BUSY_SHARE)
    scores = scores.withColumn("shares", F.ceil(F.col("n") / F.lit(share)))
    busy = F.broadcast(scores.where("shares > 1").select("run", "shares"))
    placed = texts.select("text", F.explode(_runs("text", order)).alias("run")).join(busy, "run", "left")
    placed = placed.withColumn("share", F.pmod(F.xxhash64("text"), F.coalesce("shares", F.lit(1)))).drop("shares")
    dealt = scores.select("run", "score", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share"))
    return placed.join(dealt, ["run", "share"]).groupBy("text").agg(F.avg("score").alias("score"))


def best_cut(scored: DataFrame) -> float | None:
    """The score from which on ``scored(score, accepted, rejected)`` are best called
    accepted: where the shares of both kinds on their right sides add up to most.
    None without examples of both kinds."""
    steps = scored.groupBy(F.round(F.col("score") * STEPS).alias("step")).agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
    # One row for each step of the score, whatever the number of URLs.
    below, everything = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    missed = F.coalesce(F.sum("accepted").over(below), F.lit(0)) / F.nullif(F.sum("accepted").over(everything), F.lit(0))
    caught = F.coalesce(F.sum("rejected").over(below), F.lit(0)) / F.nullif(F.sum("rejected").over(everything), F.lit(0))
    gaps = steps.select(F.lag("step").over(Window.orderBy("step")).alias("low"), F.col("step").alias("high"), (caught - missed).alias("gain"))
    # A cut anywhere between two neighbouring scores is as good; no difference at all is the natural one.
    near = F.greatest(F.coalesce(F.col("low") + 0.5, F.col("high") - 0.5), F.least(F.col("high") - 0.5, F.lit(0.0)))
    found = gaps.where("gain is not null").select("gain", near.alias("cut")).orderBy(F.desc("gain"), F.abs("cut"), "cut").first()
    return found and found["cut"] / STEPS


def filtered_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Verdict on each of ``pages(page_id, url)``.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest that fits, else
    null), ``score`` and ``verdict``: ``allow`` or ``block``, the rule's where there is
    one and else the models'.  ``score`` is null where host and path are empty, as for
    null URLs; such URLs are allowed, and so is every URL without a rule when the rules
    decide none, or all decided ones alike.  Repeated rows and ids each keep their
    row.  Other columns are ignored.
    """
    rows = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    rows = rows.withColumn("found", matching_rule("host", "path", rules)).withColumn("text", F.concat("host", "path"))
    rows = saved(rows, "url-rules")
    kinds = [F.sum((F.coalesce("found.verdict", F.lit("")) == verdict).cast("long")).alias(kind) for verdict, kind in (("allow", "accepted"), ("block", "rejected"))]
    texts = saved(rows.where("text <> ''").groupBy("text").agg(*kinds), "url-texts")
    held_back = F.pmod(F.xxhash64("text"), F.lit(HELD_BACK)) == 0
    examples = texts.select("text", *[F.when(held_back, 0).otherwise(F.col(k)).alias(k) for k in ("accepted", "rejected")])
    scores = saved(character_scores(examples), "url-scores")
    scored = saved(texts.join(text_scores(texts, scores), "text"), "url-texts-scored")
    cut = best_cut(scored.where(held_back))
    judged = F.when(F.col("score") < F.lit(cut), "block").otherwise("allow")
    found = rows.join(scored.select("text", "score"), "text", "left")
    return found.select("page_id", "host", "path", "found.rule", "score", F.coalesce("found.verdict", judged).alias("verdict"))


def page_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host and path, the rule that decides it, and the verdict."""
    return filtered_urls(read_table(spark, data_dir, "pages")).select("page_id", "host", "path", "rule", "verdict", "score")

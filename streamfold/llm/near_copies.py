"""Near-duplicate documents by weighted MinHash.

A text is the set of its runs of five words, each weighted by how often it
occurs there and how few documents hold it.  Improved consistent weighted
sampling draws samples of that weighted set which two texts share with the
probability of their weighted Jaccard similarity.  Texts that agree on a band of
samples are compared in full.

Equal texts are one text throughout.  In a bucket each text meets the bucket's
hub, the one that shares most buckets with others, so a bucket costs as many
comparisons as it has texts; a text unlike the hub is compared with the others
that came to that hub.  Where those are many, they come in shares, and the texts
that are still apart from most of them then meet the other shares too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.llm.tables import components, read_table, saved
from streamfold.llm.words import blocks, mixed, windows, word_hashes

SHINGLE = 5
THRESHOLD = 0.8
BANDS, BAND_SAMPLES = 12, 3
#: Document frequencies are counted in so many hash buckets, whatever the corpus.
FREQUENCY_BITS = 16
#: Texts that one task compares with a hub at most, on average.
HUB_TEXTS = 1024

_DRAW_BITS = 15


def _shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each row of a block: hashes, counts and rows, in order.
    A text of fewer than five words has one shingle, all of them."""
    words, first = word_hashes(data, bounds)
    full, inside = windows(words, first, SHINGLE)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    hashes, rows = full[inside], row[inside]
    few = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < SHINGLE))
    if len(few):
        whole = [int(mixed(np.array([sum((k + 2) * int(w) for k, w in enumerate(words[first[r] : first[r + 1]])) % 2**64], np.uint64))[0]) for r in few]
        hashes, rows = np.r_[hashes, np.array(whole, np.uint64)], np.r_[rows, few]
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    at = np.flatnonzero(new)
    return hashes[at], np.diff(np.r_[at, len(hashes)]), rows[at]


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """Weight of each frequency bucket, from the shingles of all of ``docs(text)``.

    Every task counts its documents into a table of fixed size, and the tables are
    added up.  What other shingles put into a bucket on average is taken off.  The
    rarest shingles weigh 4 and one in every document 3: copies in a large group
    share shingles that are common by nature, and must not lose by it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, documents = np.zeros(1 << FREQUENCY_BITS, np.int64), 0
        for batch in batches:
            documents += batch.num_rows
            for _, _, data, bounds in blocks(batch.column(0)):
                hashes, _, _ = _shingles(data, bounds)
                table += np.bincount((hashes >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64), minlength=len(table))
        at = np.flatnonzero(table)
        yield pa.record_batch([pa.array(np.r_[-1, at]), pa.array(np.r_[documents, table[at]])], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    held = dict(zip(rows["bucket"].to_pylist(), rows["n"].to_pylist()))
    documents = max(2, held.pop(-1, 0))
    table = np.zeros(1 << FREQUENCY_BITS)
    table[list(held)] = list(held.values())
    frequency = np.clip(table - np.median(table), 1, documents)
    return (4 - np.log(frequency) / np.log(documents)).astype(np.float32)


def _weighted(data: np.ndarray, bounds: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes, counts, rows = _shingles(data, bounds)
    return hashes, counts * weights[(hashes >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)], rows


def _draws(samples: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each sample a table of random draws, which shingles enter by hash: r and
    ln c of Gamma(2, 1), and beta uniform."""
    rng = np.random.default_rng(20)
    size = 1 << _DRAW_BITS
    return [
        tuple(x.astype(np.float32) for x in (rng.gamma(2, 1, size) + 1e-6, np.log(rng.gamma(2, 1, size) + 1e-30), rng.random(size)))
        for _ in range(samples)
    ]


def band_values(weights: np.ndarray, bands: int = BANDS, per_band: int = BAND_SAMPLES):
    """Column function: one hash for each band of consistent weighted samples of a
    text; no bands for a text without words."""
    draws = _draws(bands * per_band)
    factors = np.random.default_rng(21).integers(1, 2**63, bands * per_band, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(text: pa.Array) -> pa.Array:
        out, sizes = [], []
        for begin, after, data, bounds in blocks(text):
            hashes, weight, rows = _weighted(data, bounds, weights)
            present, start = np.unique(rows, return_index=True)
            log_weight = np.log(weight).astype(np.float32)
            values = np.zeros((len(present), bands), np.uint64)
            for k, (r, log_c, beta) in enumerate(draws) if len(present) else ():
                own = hashes * factors[k]
                at = (own >> np.uint64(64 - _DRAW_BITS)).astype(np.int32)
                rate, shift = r[at], beta[at]
                level = np.floor(log_weight / rate + shift)
                # ln a = ln c - r (t - beta) - r; the smallest wins, and names its shingle and level t.
                score = log_c[at] - rate * (level - shift + 1)
                bits = score.view(np.int32)
                ordered = (bits ^ ((bits >> 31) & 0x7FFFFFFF)).astype(np.int64) + (1 << 31)
                name = (own + level.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) & np.uint64(0xFFFFFFFF)
                least = np.minimum.reduceat((ordered.view(np.uint64) << np.uint64(32)) | name, start)
                band = k // per_band
                values[:, band] = mixed(values[:, band] + least + np.uint64(k + 1))
            out.append(values.ravel())
            sizes.append(np.bincount(present, minlength=after - begin) * bands)
        ends = np.r_[0, np.cumsum(np.concatenate(sizes))] if sizes else np.zeros(1)
        flat = np.concatenate(out) if out else np.zeros(0, np.uint64)
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat.view(np.int64)))

    return F.arrow_udf(run, "array<long>")


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], least: float = 0.0) -> float:
    """Weighted Jaccard similarity of two sorted weighted sets; 0 where their total
    weights alone show that it is under ``least``."""
    total_a, total_b = a[1].sum(dtype=np.float64), b[1].sum(dtype=np.float64)
    if min(total_a, total_b) < least * max(total_a, total_b) or not len(a[0]) or not len(b[0]):
        return 0.0
    at = np.minimum(np.searchsorted(a[0], b[0]), len(a[0]) - 1)
    same = a[0][at] == b[0]
    shared = np.minimum(a[1][at[same]], b[1][same]).sum(dtype=np.float64)
    return float(shared / (total_a + total_b - shared))


def _compare(weights: np.ndarray, threshold: float):
    """Links among the texts sent to one hub.  Rows come by hub and share, the hub
    first.  Two texts that both link to the hub need no comparison."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, like, unlike = None, [], []
        for batch in batches:
            a, b = [], []
            hubs, shares, ids = (batch[c].to_pylist() for c in ("hub", "share", "doc_id"))
            for begin, after, data, bounds in blocks(batch["text"]):
                hashes, weight, rows = _weighted(data, bounds, weights)
                ends = np.searchsorted(rows, np.arange(after - begin + 1))
                for k in range(begin, after):
                    part = slice(ends[k - begin], ends[k - begin + 1])
                    text = ids[k], (hashes[part].copy(), weight[part].copy())
                    if (hubs[k], shares[k]) != group:
                        group, like, unlike = (hubs[k], shares[k]), [text], []
                        continue
                    to_hub = similarity(like[0][1], text[1], threshold) >= threshold
                    others = unlike if to_hub else like[1:] + unlike
                    found = [x[0] for x in others if similarity(x[1], text[1], threshold) >= threshold]
                    found += [like[0][0]] * to_hub
                    (like if to_hub else unlike).append(text)
                    a += [text[0]] * len(found)
                    b += found
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def _compare_apart(weights: np.ndarray, threshold: float):
    """Links between a block of texts (place 0, first) and a share of those that came
    to the same hub, where they are in different components."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held, index = None, [], None
        for batch in batches:
            a, b = [], []
            hubs, shares, parts, places, ids, components_ = (batch[c].to_pylist() for c in ("hub", "share", "block", "place", "doc_id", "component"))
            for begin, after, data, bounds in blocks(batch["text"]):
                hashes, weight, rows = _weighted(data, bounds, weights)
                ends = np.searchsorted(rows, np.arange(after - begin + 1))
                for k in range(begin, after):
                    part = slice(ends[k - begin], ends[k - begin + 1])
                    own, own_weight = hashes[part], weight[part]
                    if (hubs[k], shares[k], parts[k]) != group:
                        group, held, index = (hubs[k], shares[k], parts[k]), [], None
                    if places[k] == 0:
                        held.append((ids[k], components_[k], own.copy(), own_weight.copy()))
                        continue
                    if not held:
                        continue
                    if index is None:
                        every = np.concatenate([x[2] for x in held])
                        order = np.argsort(every, kind="stable")
                        owner = np.repeat(np.arange(len(held)), [len(x[2]) for x in held])[order]
                        totals = np.array([x[3].sum(dtype=np.float64) for x in held])
                        index = every[order], owner, np.concatenate([x[3] for x in held])[order], totals, np.array([x[1] for x in held])
                    every, owner, every_weight, totals, component = index
                    first = np.searchsorted(every, own)
                    n = np.searchsorted(every, own, side="right") - first
                    at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
                    shared = np.bincount(owner[at], np.minimum(every_weight[at], np.repeat(own_weight, n)), len(held))
                    alike = shared >= threshold * (totals + own_weight.sum(dtype=np.float64) - shared)
                    found = np.flatnonzero(alike & (component != components_[k])).tolist()
                    a += [ids[k]] * len(found)
                    b += [held[x][0] for x in found]
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def _joined_shares(known: DataFrame, met: DataFrame, shares: DataFrame, classes: DataFrame, weights: np.ndarray, threshold: float) -> DataFrame:
    """``classes(id, component)`` with the links between different shares of a hub.

    Two texts of one component need no comparison, so of each hub's texts only those
    outside the largest component meet all shares.
    """
    wide = met.join(shares.where("shares > 1"), "hub").join(classes.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    wide = wide.select("hub", "doc_id", "shares", F.coalesce("component", "doc_id").alias("component"))
    sizes = wide.groupBy("hub", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("hub").agg(F.max(F.struct("n", "component")).alias("most"), F.sum("n").alias("all"))
    largest = largest.select("hub", F.col("most.component").alias("main"), F.ceil((F.col("all") - F.col("most.n")) / HUB_TEXTS).cast("int").alias("blocks"))
    wide = saved(wide.join(largest.where("blocks > 0"), "hub"), "copies-apart")
    if wide.isEmpty():
        return classes
    dealt = lambda n: F.pmod(F.xxhash64("doc_id"), n).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    apart = wide.where("component <> main").select("hub", each("shares").alias("share"), dealt("blocks").alias("block"), F.lit(0).alias("place"), "doc_id", "component")
    others = wide.select("hub", dealt("shares").alias("share"), each("blocks").alias("block"), F.lit(1).alias("place"), "doc_id", "component")
    sent = known.join(apart.union(others).hint("merge"), "doc_id").repartition("hub", "share", "block").sortWithinPartitions("hub", "share", "block", "place")
    links = sent.select("hub", "share", "block", "place", "doc_id", "component", "text").mapInArrow(_compare_apart(weights, threshold), "a long, b long")
    return components(links.union(classes.select("id", "component")), "copies-links")


def near_copies(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Classes of near-duplicates among ``docs(doc_id, text)``.

    Returns one row per row of ``docs``: ``doc_id``, ``class_id`` (the smallest id
    reachable over links of similarity >= ``threshold``) and ``kept`` (it is that
    smallest one).  Equal texts are always linked, and null is equal to the empty
    text; texts without words link with nothing but their equals.  Rows with a null
    id are classes of their own.  Columns other than the two are ignored.
    """
    known = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    weights = shingle_weights(known)
    bands = band_values(weights)
    signed = known.select("doc_id", F.xxhash64("text").alias("key"), F.xxhash64(F.lit(1), "text").alias("key2"), bands("text").alias("bands"))
    signed = saved(signed, "copies-bands")
    texts = saved(signed.groupBy("key", "key2").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")), "copies-texts")

    rows = texts.select("doc_id", F.posexplode("bands").alias("band", "value"))
    sizes = rows.groupBy("band", "value").agg(F.count("*").alias("n")).where("n > 1")
    rows = saved(rows.join(sizes, ["band", "value"]), "copies-buckets")
    shared = rows.groupBy("doc_id").agg(F.sum("n").alias("shared"))
    # The hub of a bucket; of equals the smallest id.
    best = F.max(F.struct("shared", (-F.col("doc_id")).alias("id"))).alias("best")
    hubs = rows.join(shared, "doc_id").groupBy("band", "value").agg(best).select("band", "value", (-F.col("best.id")).alias("hub"))
    met = rows.join(hubs, ["band", "value"]).where("doc_id <> hub").select("hub", "doc_id").distinct()
    met = saved(met, "copies-met")

    shares = met.groupBy("hub").agg(F.ceil(F.count("*") / HUB_TEXTS).cast("int").alias("shares"))
    members = met.join(shares, "hub").select("hub", F.pmod(F.xxhash64("doc_id"), "shares").cast("int").alias("share"), "doc_id", F.lit(1).alias("place"))
    leads = shares.select("hub", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), F.col("hub").alias("doc_id"), F.lit(0).alias("place"))
    # The texts are shuffled at every size: whether the few that meet would fit a broadcast depends on the corpus.
    sent = known.join(members.union(leads).hint("merge"), "doc_id").repartition("hub", "share").sortWithinPartitions("hub", "share", "place", "doc_id")
    links = sent.select("hub", "share", "doc_id", "text").mapInArrow(_compare(weights, threshold), "a long, b long")
    classes = _joined_shares(known, met, shares, components(links, "copies-links"), weights, threshold).withColumnRenamed("id", "first")

    firsts = texts.select("key", "key2", F.col("doc_id").alias("first")).join(classes, "first", "left")
    firsts = firsts.select("key", "key2", F.coalesce("component", "first").alias("class_id"))
    found = signed.select("doc_id", "key", "key2").join(firsts, ["key", "key2"]).select("doc_id", "class_id")
    alone = docs.where("doc_id is null").select("doc_id", F.lit(None).cast(docs.schema["doc_id"].dataType).alias("class_id"))
    return found.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the class of its near-duplicates and whether it stays."""
    return near_copies(read_table(spark, data_dir, "documents"))

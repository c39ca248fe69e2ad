"""Quality scores from supervised subword embeddings.

A text is the average of learned vectors of its hashed words and character
n-grams; a softmax over that average gives the chance of each label.  The
vectors are trained by stochastic gradient descent in numpy.  Since averaging
and the output layer are both linear, scoring needs one learned number for
each hash bucket, and whole texts are scored on their Arrow buffers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.llm.tables import read_table
from streamfold.llm.words import blocks, mixed, word_hashes

BUCKET_BITS = 16
NGRAMS = (2, 4)
#: The classifier is fitted on at most this many labelled documents.
TRAINING_DOCUMENTS = 3000

#: A text's average counts in full only well above this many features.
FEW_FEATURES = 60.0

_GRAM_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class QualityModel:
    """``weight`` of each hash bucket for label 1 over label 0, and their offset."""

    weight: np.ndarray
    offset: float


def _features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash bucket and row of every word and character n-gram of a block.

    A word that follows itself adds one feature more, the same for all words."""
    shift = np.uint64(64 - BUCKET_BITS)
    words, first = word_hashes(data, bounds)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    again = (words[1:] == words[:-1]) & (row[1:] == row[:-1])
    buckets, rows = [words >> shift, np.zeros(again.sum(), np.uint64)], [row, row[1:][again]]
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32).astype(np.uint64)
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    edges = np.searchsorted(starts, bounds)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(edges))
    for n in NGRAMS:
        if len(points) >= n:
            gram = points[: len(points) - n + 1].copy()
            for k in range(1, n):
                gram = gram * _GRAM_STEP + points[k : len(points) - n + 1 + k]
            whole = row[: len(gram)] == row[n - 1 :]
            buckets.append(mixed(gram + np.uint64(n))[whole] >> shift)
            rows.append(row[: len(gram)][whole])
    return np.concatenate(buckets).astype(np.int64), np.concatenate(rows)


def text_features(text: pa.Array) -> pa.Array:
    """Distinct hash buckets of each text, and each one's weight in its average."""
    sizes, buckets, shares = [], [], []
    for first, after, data, bounds in blocks(text):
        bucket, row = _features(data, bounds)
        key, count = np.unique((row << BUCKET_BITS) | bucket, return_counts=True)
        row = key >> BUCKET_BITS
        per_row = np.bincount(row, minlength=after - first)
        total = np.bincount(row, count, minlength=after - first)
        sizes.append(per_row)
        buckets.append((key & ((1 << BUCKET_BITS) - 1)).astype(np.int32))
        shares.append((count / (total[row] + FEW_FEATURES)).astype(np.float32))
    ends = np.r_[0, np.cumsum(np.concatenate(sizes))].astype(np.int32) if sizes else np.zeros(1, np.int32)
    lists = [
        pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(x) if x else np.zeros(0, kind)))
        for x, kind in ((buckets, np.int32), (shares, np.float32))
    ]
    return pa.StructArray.from_arrays(lists, ["buckets", "shares"])


def fit(
    examples: list[tuple[int, np.ndarray, np.ndarray]], dims: int = 12, epochs: int = 12, rate: float = 0.3, seed: int = 5
) -> QualityModel:
    """Train on ``(label, buckets, shares)`` examples by stochastic gradient descent.

    Without examples of both labels every text scores the share of label 1 among
    them, or 0.5 where there are none.
    """
    labels = np.array([x[0] for x in examples])
    share = (labels.sum() + 1) / (len(labels) + 2) if len(labels) else 0.5
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(1 << BUCKET_BITS, np.float32), float(np.log(share / (1 - share))))
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (1 << BUCKET_BITS, dims)).astype(np.float32)
    output = rng.normal(0, 0.1, (dims, 2)).astype(np.float32)
    bias = np.log(np.array([1 - share, share], np.float32))
    steps, done = epochs * len(examples), 0
    for _ in range(epochs):
        for k in rng.permutation(len(examples)):
            label, buckets, shares = examples[k]
            speed, done = rate * (1 - done / steps), done + 1
            if not len(buckets):
                continue
            vector = shares @ vectors[buckets]
            odds = np.exp((z := vector @ output + bias) - z.max())
            error = odds / odds.sum()
            error[label] -= 1
            back = output @ error
            output -= speed * np.outer(vector, error)
            bias -= 0.1 * speed * error
            # Divided by the shares' square sum, a step moves the average by the full gradient.
            vectors[buckets] -= (speed / (shares @ shares)) * np.outer(shares, back)
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Fit a model on ``labels(doc_id, quality)`` of ``docs(doc_id, text)``.

    At most ``most`` labelled documents are used, in an order that a hash fixes;
    that bound makes the sample small enough to send to every task.  Documents
    with several labels take the most frequent (1 on a tie); null labels and
    labels of unknown documents are ignored.
    """
    chosen = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.avg("quality").alias("share"))
    chosen = chosen.select("doc_id", (F.col("share") >= 0.5).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    features = F.arrow_udf(text_features, "struct<buckets:array<int>,shares:array<float>>")
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", features("text").alias("f"))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        if table.num_rows:
            rows = zip(table["label"].to_pylist(), table["buckets"], table["shares"], strict=True)
            model = fit([(label, b.values.to_numpy(), s.values.to_numpy()) for label, b, s in rows])
            yield pa.record_batch([pa.array([model.weight.tobytes()], pa.binary()), pa.array([model.offset])], ["weight", "offset"])

    # One task trains, on the bounded sample; only the weights come back.
    sample = found.select("doc_id", "label", "f.buckets", "f.shares").repartition(1).sortWithinPartitions("doc_id", "label")
    row = sample.select("label", "buckets", "shares").mapInArrow(learn, "weight binary, offset double").first()
    return QualityModel(np.frombuffer(row["weight"], np.float32), row["offset"]) if row else fit([])


def quality_score(model: QualityModel):
    """Column function: the chance of label 1 for a text, from 0 to 1.  Null counts
    as empty; a text without features scores by the model's offset."""
    weight, offset = model.weight.astype(np.float32), model.offset

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        out = np.zeros(len(text))
        for first, after, data, bounds in blocks(text):
            bucket, row = _features(data, bounds)
            count = np.bincount(row, minlength=after - first)
            out[first:after] = np.bincount(row, weight[bucket], minlength=after - first) / (count + FEW_FEATURES)
        return pa.array(1 / (1 + np.exp(-np.clip(out + offset, -60, 60))))

    return score


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a third of all, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, as a classifier sees it that learnt from the
    labelled documents outside the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    score = quality_score(train(docs, labels.where(~held_out())))
    scored = docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

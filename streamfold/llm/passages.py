"""Remove passages that repeat across documents, by level-wise doubling.

A long passage can only repeat where its parts repeat.  So short windows of
words are looked up first, one representative for every stretch of the wanted
length; those that occur in one document alone end there, and only the others
are extended to more than twice their length.  Windows that repeat at the wanted
length are what is removed.

Windows travel as 64-bit hashes with a document id.  At each level they are
shuffled once, by hash, and both the count and the look-up read that shuffle, row
by row, so a window found in very many documents is never held in memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.llm.tables import read_table
from streamfold.llm.words import blocks, mixed, windows, word_hashes

LENGTH = 13
SHORT = 5


def _lists(values: list[np.ndarray], sizes: list[np.ndarray]) -> pa.Array:
    ends = np.r_[0, np.cumsum(np.concatenate(sizes))] if sizes else np.zeros(1)
    flat = np.concatenate(values) if values else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat.view(np.int64)))


def _by_row(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes told apart by row."""
    return mixed(hashes + rows.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))


def _representatives(words: np.ndarray, first: np.ndarray, length: int, short: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of all windows of ``length`` words, their rows, and for each the
    smallest hash of the ``short`` windows in it.  Equal windows have equal ones,
    and neighbours mostly share theirs."""
    _, inside = windows(words, first, length)
    at = np.flatnonzero(inside)
    if not len(at):
        return at, at, np.zeros(0, np.uint64)
    low, _ = windows(words, first, short)
    width, wanted = 1, length - short + 1
    while width < wanted:
        step = min(width, wanted - width)
        low = np.minimum(low[: len(low) - step], low[step:])
        width += step
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    return at, row[at], low[at]


def short_windows(length: int, short: int):
    """Column function: the distinct short windows that stand for a text's windows."""

    def run(text: pa.Array) -> pa.Array:
        values, sizes = [], []
        for begin, after, data, bounds in blocks(text):
            words, first = word_hashes(data, bounds)
            _, row, low = _representatives(words, first, length, short)
            order = np.lexsort((low, row))
            row, low = row[order], low[order]
            new = np.ones(len(low), dtype=bool)
            new[1:] = (low[1:] != low[:-1]) | (row[1:] != row[:-1])
            values.append(low[new])
            sizes.append(np.bincount(row[new], minlength=after - begin))
        return _lists(values, sizes)

    return F.arrow_udf(run, "array<long>")


def _known(repeated: pa.Array, begin: int, after: int) -> np.ndarray:
    part = repeated.slice(begin, after - begin)
    sizes = np.diff(part.offsets.to_numpy()) if len(part) else np.zeros(0, np.int64)
    return _by_row(part.flatten().to_numpy().view(np.uint64), np.repeat(np.arange(after - begin), sizes))


def _filled(lists: pa.Array) -> pa.Array:
    """Lists without nulls: null becomes the empty list."""
    sizes = np.array([0 if n is None else n for n in pa.compute.list_value_length(lists).to_pylist()], np.int64)
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)), lists.flatten())


def extended_windows(length: int, short: int):
    """Column function: the text's distinct windows of ``length`` words whose short
    window is among the repeated ones."""

    def run(text: pa.Array, repeated: pa.Array) -> pa.Array:
        values, sizes, repeated = [], [], _filled(repeated)
        for begin, after, data, bounds in blocks(text):
            words, first = word_hashes(data, bounds)
            at, row, low = _representatives(words, first, length, short)
            full, _ = windows(words, first, length)
            kept = np.isin(_by_row(low, row), _known(repeated, begin, after))
            row, full = row[kept], full[at[kept]]
            order = np.lexsort((full, row))
            row, full = row[order], full[order]
            new = np.ones(len(full), dtype=bool)
            new[1:] = (full[1:] != full[:-1]) | (row[1:] != row[:-1])
            values.append(full[new])
            sizes.append(np.bincount(row[new], minlength=after - begin))
        return _lists(values, sizes)

    return F.arrow_udf(run, "array<long>")


def kept_words(length: int):
    """Column function: a text's words, and those that no window of ``repeated`` covers."""
    kind = "struct<n_words:long,n_removed:long,kept:string>"

    def run(text: pa.Array, repeated: pa.Array) -> pa.Array:
        counts, removed, kept, repeated = [], [], [], _filled(repeated)
        for begin, after, data, bounds in blocks(text):
            words, first = word_hashes(data, bounds)
            full, inside = windows(words, first, length)
            row = np.repeat(np.arange(after - begin), np.diff(first))
            hit = np.zeros(len(words) + length, np.int32)
            known = _known(repeated, begin, after)
            if len(known):
                at = np.flatnonzero(inside)
                at = at[np.isin(_by_row(full[at], row[at]), known)]
                hit[at] += 1
                np.subtract.at(hit, at + length, 1)
            stays = np.cumsum(hit)[: len(words)] == 0
            counts.append(np.diff(first))
            removed.append(np.bincount(row[~stays], minlength=after - begin))
            raw = data.tobytes().translate(bytes.maketrans(b"\t\n\v\f\r", b"     "))
            for k in range(after - begin):
                found = raw[bounds[k] : bounds[k + 1]].split()
                mask = stays[first[k] : first[k + 1]]
                kept.append(b" ".join(found if mask.all() else [w for w, stay in zip(found, mask.tolist()) if stay]))
        flat = [pa.array(np.concatenate(x).astype(np.int64)) if x else pa.array([], pa.int64()) for x in (counts, removed)]
        return pa.StructArray.from_arrays([*flat, pa.array(kept, pa.binary()).cast(pa.string())], ["n_words", "n_removed", "kept"])

    return F.arrow_udf(run, kind)


def without_repeats(docs: DataFrame, length: int = LENGTH, short: int = SHORT) -> DataFrame:
    """Texts of ``docs(doc_id, text)`` without what documents before them hold.

    Each word goes that a window of ``length`` consecutive words covers which also
    starts in a document with a smaller ``doc_id``.  Windows are judged on the
    input, not on what is left.  Returns ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept``, the words that stay joined by one space.

    Words are runs of characters other than ASCII white space.  A null text has
    none.  A null id is neither before nor after another: such rows keep all
    words.  Rows with equal ids are one document in this comparison.  Columns
    other than the two are ignored.
    """
    known = docs.where("doc_id is not null").select("doc_id", "text")
    texts = known.repartition("doc_id")
    short_rows = known.select("doc_id", F.explode(short_windows(length, short)("text")).alias("window")).repartition("window")
    counted = short_rows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    shared = short_rows.join(counted.where("first < last").select("window"), "window")
    shared = shared.groupBy("doc_id").agg(F.collect_list("window").alias("repeated"))

    longer = texts.join(shared, "doc_id")
    rows = longer.select("doc_id", F.explode(extended_windows(length, short)("text", "repeated")).alias("window")).repartition("window")
    first = rows.groupBy("window").agg(F.min("doc_id").alias("first"))
    later = rows.join(first, "window").where("doc_id > first")
    later = later.groupBy("doc_id").agg(F.collect_set("window").alias("repeated"))

    left = texts.join(later, "doc_id", "left").select("doc_id", "text", "repeated")
    alone = docs.where("doc_id is null").select("doc_id", "text", F.array().cast("array<long>").alias("repeated"))
    return left.union(alone).select("doc_id", kept_words(length)("text", "repeated").alias("out")).select("doc_id", "out.*")


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word count, the words removed as repeated passages, and a
    digest of the rest."""
    found = without_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

"""Near-duplicate embeddings by quantised tile products.

Vectors are scaled to length 1 and dealt into blocks of bounded size; every two
blocks meet in one task, a tile.  There the vectors are rounded to 8-bit
integers, whose products are exact, and the rounding error of each vector bounds
how far a product can be from the true cosine.  Only pairs whose bounds leave
the answer open are computed again in double precision.

A tile returns the number of links of each vector and a spanning forest of the
links, not the links, so its result is no larger than its input however many
vectors are alike.  Equal vectors are one vector with a count throughout.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.llm.tables import components, read_table, saved

#: Vectors in a block on average; a tile holds two blocks.
BLOCK = 8192
STRIPE = 512

_TILE_SCHEMA = "vec_id long, other long, links long"


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; first to a largest component of 1, so that no
    square over- or underflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of unit vectors, the scale of each, and the length of what
    rounding took away."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.sqrt(((unit - codes * scale[:, None]) ** 2).sum(axis=1)) + 1e-12


def forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``n`` nodes over the edges ``a, b``."""
    label = np.arange(n)
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        open_ = low < high
        if not open_.any():
            return label
        np.minimum.at(label, high[open_], low[open_])
        while (label[label] != label).any():
            label = label[label]


def _links(left: np.ndarray, right: np.ndarray, same: bool, threshold: float):
    """Index pairs of linked rows of two blocks of unit vectors, stripe by stripe;
    of one block with itself each pair once."""
    (a, a_scale, a_off), (b, b_scale, b_off) = quantised(left), quantised(right)
    b_codes = b.astype(np.float32).T  # products of codes stay below 2**24 for 1040 components: exact
    kind = np.float32 if left.shape[1] <= 1040 else np.float64
    b_codes = b_codes.astype(kind)
    for at in range(0, len(left), STRIPE):
        rows = slice(at, at + STRIPE)
        product = a[rows].astype(kind) @ b_codes
        product *= b_scale.astype(kind)
        # |cosine - product| <= |a - a'| |b| + |a'| |b - b'|, and |a'| <= 1 + |a - a'|; a little more covers single precision.
        slack = a_off[rows].max() + (1 + a_off[rows].max()) * b_off.max() + 1e-5
        i, j = np.nonzero(product >= ((threshold - slack) / a_scale[rows]).astype(kind)[:, None])
        if same:
            i, j = i[j > i + at], j[j > i + at]
        about = product[i, j] * a_scale[rows][i]
        bound = a_off[rows][i] + (1 + a_off[rows][i]) * b_off[j] + 1e-5
        sure = about - bound >= threshold
        unsure = np.flatnonzero(~sure & (about + bound >= threshold))
        for k in range(0, len(unsure), 1 << 16):
            part = unsure[k : k + (1 << 16)]
            sure[part] = (left[i[part] + at] * right[j[part]]).sum(axis=1) >= threshold
        yield i[sure] + at, j[sure]


def _tile(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        ids, copies = table["vec_id"].to_numpy(), table["copies"].to_numpy()
        vectors = table["vector"].combine_chunks()
        unit = _unit(vectors.values.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1))
        own = table["block"].to_numpy() == table["low"].to_numpy()
        first, second = np.flatnonzero(own), np.flatnonzero(~own)
        same = table["low"][0].as_py() == table["high"][0].as_py()
        second = first if same else second
        links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
        if len(first) and len(second):
            for i, j in _links(unit[first], unit[second], same, threshold):
                i, j = first[i], second[j]
                links += np.bincount(i, copies[j], len(ids)).astype(np.int64) + np.bincount(j, copies[i], len(ids)).astype(np.int64)
                joined = forest(len(ids), np.r_[i, np.arange(len(ids))], np.r_[j, label])
                label = joined
        kept = (links > 0) | (label != np.arange(len(ids)))
        return pa.table({"vec_id": ids[kept], "other": ids[label[kept]], "links": links[kept]})

    return run


def near_vectors(vectors: DataFrame, threshold: float = 0.95, block: int = BLOCK) -> DataFrame:
    """Links of ``vectors(vec_id, embedding)`` with cosine >= ``threshold``.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable over links, its own
    included) and ``kept`` (it is that smallest one).

    Vectors that are null, empty, zero or hold null or non-finite components link
    with nothing, nor do vectors of different lengths.  Repeated rows count as
    vectors of their own.  Columns other than the two are ignored.
    """
    value = F.transform("embedding", lambda x: x.cast("double"))
    rows = vectors.select("vec_id", value.alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(sound & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull(), F.lit(False))
    # Adding 0.0 makes -0.0 and 0.0 one value.
    rows = rows.withColumn("vector", F.when(usable, F.transform("vector", lambda x: x + 0.0)))
    classes = rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    classes = saved(classes.withColumn("size", F.size("vector")), "vector-classes")

    counts = {r["size"]: r["n"] for r in classes.groupBy("size").agg(F.count("*").alias("n")).collect()}
    blocks = {size: max(1, -(-n // block)) for size, n in counts.items()}
    if not blocks:
        alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
        return alone.withColumn("kept", F.lit(True))
    per_size = F.create_map(*[F.lit(x) for item in blocks.items() for x in item])
    dealt = classes.withColumn("blocks", per_size[F.col("size")]).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    met = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select("size", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "block", "vec_id", "copies", "vector")
    tiles = saved(met.groupBy("size", "low", "high").applyInArrow(_tile(threshold), _TILE_SCHEMA), "vector-tiles")

    linked = tiles.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = components(tiles.select(F.col("vec_id").alias("a"), F.col("other").alias("b")), "vector-links")
    found = classes.join(linked, "vec_id", "left").join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
    found = found.select(
        "vector",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    )
    out = rows.join(found, "vector", "left")
    out = out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its near-duplicates counted and the one that stays."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))

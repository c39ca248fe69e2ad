"""Mix the sources of a corpus to target weights by weighted fair queueing.

Each source sends its documents, in a shuffled order that a seed fixes, into
one queue.  A document's virtual finish time is the number of its source's
words sent so far over the source's target, so sources advance in proportion
to their targets.  The mix is the queue in order of finish time, cut at time 1:
there every source has sent its target, and the word budget, the sum of the
targets, is used up.  A source whose target exceeds its size starts over, up to
``most_repeats`` times.

Everything is DataFrame functions.  Running totals are taken in fixed slices of
the shuffled order, and what is known of a source reaches its documents by slice
too, so that no source, however large, is sorted, summed or joined in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfold.llm.tables import read_table, saved

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)


def word_count(text: str = "text") -> Column:
    """Words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def _sent(units: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``sent``, the words that a source has sent up to and with each document,
    and the columns of ``targets``, one row for each source."""
    # 4096 slices of each source's shuffled order.
    units = units.withColumn("slice", F.shiftright("place", 52))
    earlier = Window.partitionBy("source_key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = units.groupBy("source_key", "slice").agg(F.sum("weighs").alias("words"))
    slices = slices.withColumn("earlier", F.coalesce(F.sum("words").over(earlier), F.lit(0))).drop("words").join(targets, "source_key")
    within = Window.partitionBy("source_key", "slice").orderBy("place", "doc_id", "text_key").rowsBetween(Window.unboundedPreceding, 0)
    sent = F.col("earlier") + F.sum("weighs").over(within)
    return units.join(slices, ["source_key", "slice"]).withColumn("sent", sent).drop("slice", "place", "earlier")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: int = 3) -> DataFrame:
    """Targets of the sources ``sizes(source_key, source_size)``, one row each.

    Sources in the order of their keys take ``weights`` in turn and share the
    size of all; a target stops at ``most_repeats`` times its source's size and
    the excess is shared by weight among the rest, until none is above.

    In order of size over weight the sources that stop come first.  The share of
    one unit of weight, if just the sources before some place stop, is largest at
    the true place; so one pass over the catalogue of sources (not over documents)
    settles all targets.
    """
    turn = (F.row_number().over(Window.orderBy("source_key")) - 1) % len(weights)
    listed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    listed = listed.withColumn("most", F.lit(float(most_repeats)) * F.col("source_size"))
    by_room = Window.orderBy(F.col("most") / F.col("weight"), "source_key")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    listed = listed.withColumn("unit", left / F.sum("weight").over(after))
    share = F.max("unit").over(everything) * F.col("weight")
    return listed.withColumn("target", F.least("most", share)).drop("most", "unit")


def mixture(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: int = 3, seed: int = 17) -> DataFrame:
    """How often the mix takes each document of ``docs(doc_id, text, source)``.

    Returns one row per document: ``doc_id``, ``text_key`` (a hash that with
    ``doc_id`` and ``source`` names the row), ``source``, ``size`` (words),
    ``source_size``, ``target`` (words the mix should take from the source),
    ``repeats`` (times taken, at most ``most_repeats``), ``taken`` (words),
    ``finish`` (virtual time of the first turn) and ``round`` (time between turns).

    Documents are taken whole.  As the cut leaves a source short of its target,
    the one further document whose size comes nearest to the gap is added if that
    brings the source nearer.  Null or empty texts have size 0
    and are taken with the first round; a null source is a source of its own,
    the last; fully repeated rows are taken together; an empty table gives an
    empty mix.  Columns other than the three are ignored.
    """
    key = F.when(F.col("source").isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), "source"))
    rows = docs.select("doc_id", "source", key.alias("source_key"), F.xxhash64("text").alias("text_key"), word_count().alias("size"))
    rows = saved(rows, "mix-sizes")
    place = F.xxhash64(F.lit(seed), "doc_id", "text_key")
    unit = ["doc_id", "source_key", "text_key"]
    units = rows.groupBy(*unit).agg(F.max("size").alias("size"), F.sum("size").alias("weighs"))
    sizes = rows.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, most_repeats).select("source_key", "source_size", "target")
    queue = _sent(units.withColumn("place", place), targets)
    queue = queue.withColumn("finish", F.coalesce(F.try_divide("sent", "target"), F.lit(0.0)))
    queue = queue.withColumn("round", F.coalesce(F.try_divide("source_size", "target"), F.lit(0.0)))
    # A source that just meets its target may finish a rounding error after 1.
    turns = sum((F.col("finish") + F.lit(k) * F.col("round") <= 1 + 1e-9).cast("int") for k in range(most_repeats))
    queue = saved(queue.withColumn("repeats", F.when(F.col("weighs") == 0, F.lit(1)).otherwise(turns)), "mix-queue")

    gaps = queue.groupBy("source_key").agg((F.first("target") - F.sum(F.col("repeats") * F.col("weighs"))).alias("gap"))
    # One document for each size is enough to look for the nearest.
    spare = queue.where((F.col("repeats") < most_repeats) & (F.col("weighs") > 0))
    spare = spare.groupBy("source_key", "weighs").agg(F.min(F.struct("doc_id", "text_key")).alias("unit")).join(gaps, "source_key")
    off = F.abs(F.col("gap") - F.col("weighs"))
    added = spare.where(off < F.abs("gap")).groupBy("source_key").agg(F.min(F.struct(off.alias("off"), "unit")).alias("near"))
    added = added.select(F.col("source_key").alias("added_source"), "near.unit.*").toDF("added_source", "added_id", "added_key")
    is_added = (F.col("source_key") == F.col("added_source")) & F.col("doc_id").eqNullSafe(F.col("added_id")) & (F.col("text_key") == F.col("added_key"))
    drawn = queue.join(added, is_added, "left").withColumn("repeats", F.col("repeats") + F.col("added_key").isNotNull().cast("int"))

    known = drawn.select(F.struct("doc_id", "source_key", "text_key").alias("unit"), "source_size", "target", "repeats", "finish", "round")
    same = F.col("doc_id").eqNullSafe(F.col("unit.doc_id")) & (F.col("source_key") == F.col("unit.source_key")) & (F.col("text_key") == F.col("unit.text_key"))
    taken = (F.col("repeats") * F.col("size")).alias("taken")
    return rows.join(known, same).select(
        rows["doc_id"], rows["text_key"], "source", "size", "source_size", "target", "repeats", taken, "finish", "round"
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``mixture`` takes it,
    in all its columns and in order of finish time, so that any stretch of the mix
    has its sources near their target shares.  Documents that the mix doesn't reach
    are absent."""
    plan = mixture(docs, **settings).where("repeats > 0").select("doc_id", "text_key", "source", "repeats", "finish", "round").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("row_key"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("row_key") == F.col("text_key")) & F.col("row.source").eqNullSafe(F.col("source"))
    drawn = rows.join(plan, same).withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("repeats") - 1)))
    return drawn.orderBy(F.col("finish") + F.col("turn") * F.col("round"), "doc_id", "text_key").select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its size, its source's size and target, and the words
    that the training mix takes from it."""
    return mixture(read_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "repeats")

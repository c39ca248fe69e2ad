"""Tables kept up to date by streaming jobs: merge by key, append new messages.

A micro-batch handler (``foreachBatch``) merges each batch into a stored
table.  The table is cut into parts by a hash of the key.  A batch reads and
writes only the parts that its keys fall in, each as a new version below
``data/v=<batch id>``, and then writes a manifest that names the version of every
part; readers take the newest complete manifest (the one with Spark's ``_SUCCESS``
marker).  A batch that Spark runs again after a failure rewrites the same version
from the same previous manifest, so a restart neither loses nor repeats a change.
Deleted keys stay in their part as tombstones (hidden from readers), so a late,
older message cannot bring a deleted key back, and applying the log in any number
of batches gives the same table.

Versions that neither of the last two manifests names are removed by the run that
wrote them.  What an earlier run left stays until someone removes it.

``append_new`` instead appends only messages whose id the table lacks,
which keeps a de-duplicated log without rewriting it.

Paths go through Hadoop's FileSystem API, so the same code works on local
disk, HDFS or object stores.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.operators.upsert import latest_per_key
from streamfold.session import file_system
from streamfold.sources.topics import distinct_messages

DELETED = "_deleted"
PART = "_part"
#: Parts of a new table; each is written by one task.
PARTS = 64

# Version folders that this process wrote, by table.
_written: dict[str, set[str]] = defaultdict(set)


def snapshots(spark: SparkSession, root: str) -> list[int]:
    """Batch ids of the complete manifests of the table at ``root``, ascending."""
    fs, manifests = file_system(spark, f"{root}/manifest")
    if not fs.exists(manifests):
        return []
    complete = lambda folder: fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"))
    folders = [status.getPath() for status in fs.listStatus(manifests)]
    return sorted(int(f.getName()[2:]) for f in folders if f.getName().startswith("v=") and complete(f))


def _manifest(spark: SparkSession, root: str, batch_id: int) -> dict[int, int]:
    """Version of each part as of a batch, and under -1 the number of parts."""
    rows = spark.read.schema("part int, version long").parquet(f"{root}/manifest/v={batch_id:012d}")
    return {r["part"]: r["version"] for r in rows.collect()}


def _folder(root: str, part: int, version: int) -> str:
    return f"{root}/data/v={version:012d}/{PART}={part}"


def read_snapshot(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest complete state (older than batch ``before`` if given), tombstones included."""
    root = root.rstrip("/")
    ids = [i for i in snapshots(spark, root) if before is None or i < before]
    parts = _manifest(spark, root, ids[-1]) if ids else {}
    folders = [_folder(root, part, version) for part, version in parts.items() if part >= 0]
    return spark.read.parquet(*folders) if folders else None


def read_table(spark: SparkSession, root: str) -> DataFrame | None:
    """Current rows of a merged table (tombstones removed)."""
    snap = read_snapshot(spark, root)
    return snap and snap.where(~F.col(DELETED)).drop(DELETED)


def merge_by_key(
    spark: SparkSession,
    root: str,
    batch: DataFrame,
    batch_id: int,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    deleted: str | None = None,
    parts: int = PARTS,
) -> None:
    """Merge one batch into the table at ``root`` (last by ``order`` wins).

    ``parts`` counts when the table is new; later batches keep its number.
    """
    root = root.rstrip("/")
    earlier = [i for i in snapshots(spark, root) if i < batch_id]
    known = _manifest(spark, root, earlier[-1]) if earlier else {-1: parts}
    cols = [c for c in batch.columns if c != deleted]
    part = F.pmod(F.xxhash64(*keys), F.lit(known[-1])).cast("int")
    changes = latest_per_key(batch.select(*cols, (F.col(deleted) if deleted else F.lit(False)).alias(DELETED)), list(keys), list(order))
    # The batch is read twice: for the parts that it touches, at most ``parts`` numbers, and to merge it.
    changes = changes.withColumn(PART, part).persist()
    touched = [r[PART] for r in changes.select(PART).distinct().collect()]
    if touched:
        merged, old = changes.drop(PART), [_folder(root, p, known[p]) for p in touched if p in known]
        if old:
            merged = latest_per_key(spark.read.parquet(*old).select(*merged.columns).unionByName(merged), list(keys), list(order))
        merged.withColumn(PART, part).repartition(len(touched), PART).write.mode("overwrite").partitionBy(PART).parquet(f"{root}/data/v={batch_id:012d}")
    changes.unpersist()
    now = known | {p: batch_id for p in touched}
    spark.createDataFrame(list(now.items()), "part int, version long").coalesce(1).write.mode("overwrite").parquet(f"{root}/manifest/v={batch_id:012d}")
    _written[root] |= {_folder(root, p, batch_id) for p in touched}
    named = {_folder(root, p, version) for m in (known, now) for p, version in m.items() if p >= 0}
    for folder in _written[root] - named:
        fs, path = file_system(spark, folder)
        fs.delete(path, True)
        _written[root].discard(folder)


def append_new(
    spark: SparkSession, root: str, batch: DataFrame, batch_id: int, *, key: str = "msg_id"
) -> None:
    """Append the batch's messages that the table at ``root`` lacks (by ``key``).

    Rerunning a batch (after a failure, or an overlapping replay) finds its
    messages stored already and appends nothing, so each message is stored
    once.  ``batch_id`` is unused: the table itself is the idempotence key.
    """
    fresh = distinct_messages(batch, key)
    fs, hroot = file_system(spark, root)
    if fs.exists(hroot):
        fresh = fresh.join(spark.read.parquet(root).select(key), key, "left_anti")
    fresh.write.mode("append").parquet(root)

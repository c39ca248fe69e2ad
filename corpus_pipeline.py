"""From raw documents to packed training sequences, in five stages.

Each stage is a function ``(spark, docs, data_dir) -> DataFrame`` that works on
all documents the one before it kept.  Its result is written as Parquet and read
again, so a stage that fails can be run again alone.  All but the last return
the columns of the documents that they get.

    python corpus_pipeline.py /data/corpus /data/out/sequences
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfold.llm import mixing, near_copies, packing, personal_data, quality
from streamfold.llm.tables import read_table, saved


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.train(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return docs.where(quality.quality_score(model)("text") >= 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one of repeated rows."""
    classes = near_copies.near_copies(docs).where("doc_id is not null")
    dropped = classes.groupBy("doc_id").agg(F.max("kept").alias("kept")).where(~F.col("kept")).select("doc_id")
    left = docs.join(dropped, "doc_id", "left_anti").select(F.struct(*docs.columns).alias("row"))
    same = Window.partitionBy("row.doc_id", F.xxhash64("row.text")).orderBy(F.lit(0))
    left = left.withColumn("copy", F.row_number().over(same))
    return left.where((F.col("copy") == 1) | F.col("row.doc_id").isNull()).select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and secrets in the texts by their kinds."""
    masked = docs.withColumn("text", personal_data.mask(personal_data.train(docs))("text"))
    return masked.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents so that sources have their target shares; some come repeatedly."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut documents into tokens and place them, with their ids, in sequences."""
    return packing.packed_documents(docs, packing.tokenizer_path())


STAGES = [
    ("quality", keep_good),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"stage-{name.replace(' ', '-')}")
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])

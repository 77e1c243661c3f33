"""Raw documents to packed training sequences, one stage after another."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.llm import decontaminate, jobs, lines, packing, quality, simhash
from flowlab.llm.common import read_table
from flowlab.workspace import run_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.quality_column(F.col("text"), model) >= jobs.QUALITY_THRESHOLD)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that repeat earlier text."""
    cut = lines.drop_repeats(docs)
    return cut.withColumn("n_chars", F.when(F.col("cut_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(
        docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.drop_leaked(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document's tokens in sequences of 2048."""
    return packing.pack(docs, jobs.tokenizer_path())


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", cut_repeats),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", keep_clean),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder; each stage's result is written before the next reads it."""
    folder = f"{run_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs

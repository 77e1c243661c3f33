"""Each text operator applied to the tables of a folder; every job takes (spark, table_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.llm import (
    decontaminate,
    html,
    licences,
    lines,
    mixing,
    neighbours,
    packing,
    quality,
    resampling,
    simhash,
    toxicity,
    warc,
    whitening,
)
from flowlab.llm.common import held_out, read_table

QUALITY_THRESHOLD = 0.3
TOKENIZER = "word_bpe_49k.json"


def tokenizer_path() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def licence_scan(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every licence statement in the documents, with its family."""
    docs = read_table(spark, table_dir, "documents")
    return licences.licence_paragraphs(docs, licences.fit_licences(docs))


def _scored(docs: DataFrame, score, threshold: float) -> DataFrame:
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Toxicity score of every document; ``held_out`` marks those whose label was never used."""
    docs = read_table(spark, table_dir, "documents")
    model = toxicity.fit_toxicity(docs, read_table(spark, table_dir, "labels"))
    return _scored(docs, toxicity.toxicity_column(F.col("text"), model), 0.5)


def quality_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quality score of every document; ``held_out`` marks those whose label was never used."""
    docs = read_table(spark, table_dir, "documents")
    model = quality.fit_quality(docs, read_table(spark, table_dir, "labels"))
    return _scored(docs, quality.quality_column(F.col("text"), model), QUALITY_THRESHOLD)


def page_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Main text of every page."""
    return html.main_text(read_table(spark, table_dir, "pages")).select("page_id", "url", "text", "n_chars")


def without_repeats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document without the passages that repeat earlier text."""
    return lines.drop_repeats(read_table(spark, table_dir, "documents"))


def nearest_vectors(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all vectors."""
    return neighbours.nearest(read_table(spark, table_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def benchmark_leaks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the place and the number of edits."""
    return decontaminate.leaks(read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "benchmark"))


def archived_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """All pages written to web archives and read back through their index."""
    folder = warc.archive_folder(spark)
    index = warc.write_archives(read_table(spark, table_dir, "pages"), folder)
    return warc.read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_sequences(spark: SparkSession, table_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048."""
    return packing.pack(read_table(spark, table_dir, "documents"), tokenizer_path())


def near_duplicate_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, table_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def importance_resampling(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank if it is among the tenth drawn by it."""
    return resampling.importance_ranks(read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "benchmark"))


def source_mixture(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 5, 2 and 1 in turn."""
    docs = read_table(spark, table_dir, "documents")
    return mixing.mix(docs, mixing.cyclic_weights(docs, (5, 2, 1))).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def whitened_vectors(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every vector along the first four whitened components, one row for each."""
    found = whitening.whiten(read_table(spark, table_dir, "embeddings"))
    rows = found.select("*", F.posexplode("whitened").alias("k", "place"))
    return rows.select("vec_id", (F.col("k") + 1).alias("component"), "n", "deviation", F.col("place").alias("whitened"),
                       F.get("explained", F.col("k")).alias("explained"), "identity_error")

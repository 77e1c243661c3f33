"""The whole pipeline over the small tables."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_works_on_what_the_last_one_kept(spark, small_dir):
    docs = source = spark.read.parquet(f"{small_dir}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).checkpoint()
        assert docs.columns == source.columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[1] < counts[0] and counts[2] == counts[1]
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.select("doc_id").distinct().count() == counts[-1]


def _tables(spark, small_dir, folder, documents):
    """A table folder with these documents and the other small tables."""
    documents.write.parquet(f"{folder}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_odd_rows_pass_through_all_stages(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").withColumn("_id", F.lit("extra")).withColumn("numbers", F.lit(1))
    texts = F.when(F.col("doc_id") % 10 == 0, F.lit(None)).when(F.col("doc_id") % 10 == 1, "").when(
        F.col("doc_id") % 10 == 2, F.repeat(F.concat("text", F.lit(" ")), 50)).otherwise(F.col("text"))
    odd = docs.withColumn("text", texts)
    without_id = docs.limit(3).withColumn("doc_id", F.lit(None).cast(docs.schema["doc_id"].dataType))
    folder = _tables(spark, small_dir, tmp_path / "odd", odd.unionByName(odd.where("doc_id < 20")).unionByName(without_id))
    packed = corpus_pipeline.run(spark, folder)
    fill = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert fill.count() and not fill.where("n > 2048 or n != end").count()


def test_no_documents(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    assert corpus_pipeline.run(spark, _tables(spark, small_dir, tmp_path / "none", docs)).count() == 0

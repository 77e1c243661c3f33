"""Draw the documents that resemble a target collection: importance resampling over hashed word runs."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlab.llm.common import as_bytes, stored

# What each byte of a UTF-8 text becomes: ASCII letters in lower case, other ASCII but digits a blank.
_PLAIN = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))


def word_runs(text: bytes, longest: int) -> tuple[int, list[int]]:
    """(words, checksums): the CRC-32 of every run of 1 to ``longest`` words joined by a blank, repeats included.

    A run's checksum is the seed for the run that is one word longer.
    """
    words = text.translate(_PLAIN).split()
    found = runs = list(map(crc32, words))
    for k in range(1, longest):
        runs = [crc32(b" " + w, seed) for seed, w in zip(runs, words[k:])]
        found = found + runs
    return len(words), found


def bucket_counts(texts: DataFrame, column: str, longest: int, buckets: int) -> Counter:
    """How many word runs of all texts fall into each hash bucket; tasks send one count for each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for b in batches:
            for text in as_bytes(b.column(0)):
                total.update([x % buckets for x in word_runs(text, longest)[1]])
        yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.int64()) for x in (total.keys(), total.values())], ["bucket", "n"])

    found = texts.select(column).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    return Counter({r["bucket"]: r["n"] for r in found.collect()})


def bucket_gains(source: Counter, target: Counter, buckets: int) -> list[int]:
    """Thousandths of the log ratio by which each bucket is commoner in the target, one run added to each."""
    many, few = source.total() + buckets, target.total() + buckets
    return [floor(1000 * log((target[k] + 1) * many / ((source[k] + 1) * few))) for k in range(buckets)]


def weight_column(text: Column, gains: list[int], longest: int) -> Column:
    """struct<n_words, n_features, weight> of each whole text."""
    kind = pa.struct([("n_words", pa.int64()), ("n_features", pa.int64()), ("weight", pa.int64())])

    @F.arrow_udf("struct<n_words:long,n_features:long,weight:long>")
    def weights(texts: pa.Array) -> pa.Array:
        out, size = [], len(gains)
        for t in as_bytes(texts):
            words, runs = word_runs(t, longest)
            out.append({"n_words": words, "n_features": len(runs), "weight": sum([gains[x % size] for x in runs])})
        return pa.array(out, kind)

    return weights(text)


def gumbel_noise(id_column: Column, seed: int) -> Column:
    """Thousandths of a standard Gumbel draw that depends on the seed and the id only."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), id_column.cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def importance_ranks(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     target_text: str = "text", percent: int = 10, min_words: int = 20, longest: int = 1,
                     buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every document; the rank is null for documents not drawn.

    The weight is how much likelier the text's word runs are in the target than
    among all documents. With Gumbel noise added, the highest scores are a
    random draw without replacement by these weights: ``percent`` of the
    documents with ``min_words`` words at least, ties to the smaller id. Null
    and empty texts have weight 0. A row without an id has no score and is never
    drawn; repeated rows are ranked one after another.

    Scores are sorted by range over all tasks. Only bucket counts and the
    number of rows in each range come to the driver or go to every task.
    """
    gains = bucket_gains(bucket_counts(docs, text_column, longest, buckets), bucket_counts(target, target_text, longest, buckets),
                         buckets)
    rows = docs.select(F.col(id_column).alias("doc_id"), weight_column(F.col(text_column), gains, longest).alias("x"))
    rows = stored(rows.select("doc_id", "x.*", (F.col("x.weight") + gumbel_noise(F.col("doc_id"), seed)).alias("score")))
    able = (F.col("n_words") >= min_words) & F.col("doc_id").isNotNull()
    drawn = rows.where(able).count() * percent // 100
    order = [F.desc("score"), F.col("doc_id"), F.col("weight"), F.col("n_features")]
    # The new column holds the range's number in its upper bits and the place in the range in the lower 33.
    placed = stored(rows.where(able).repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))  # one row for each range
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = placed.withColumn("part", part).join(F.broadcast(sizes.select("part", before.alias("before"))), "part")
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(rank <= drawn, rank).alias("rank")).unionByName(
        rows.where(~able).select(*columns, F.lit(None).cast("long").alias("rank")))


def resample(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The drawn documents with all their columns (see ``importance_ranks``); rows that share an id stay together."""
    drawn = importance_ranks(docs, target, id_column, **options).where("rank is not null").select(F.col("doc_id").alias(id_column))
    return docs.join(drawn.distinct(), id_column, "left_semi").select(docs.columns)

"""Frequency dictionaries kept as a table, for features with any number of values.

They number values as ``indexing.value_dictionary`` does: by record count
descending, then by value. But the numbers are given and looked up by Spark;
no list of values comes to the driver or becomes part of a model. So hosts and
ports can be features too, not only protocols and states.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.operators.indexing import index_column
from flowlab.operators.ranking import totals_before
from flowlab.workspace import ensure_checkpoint_dir


class Dictionaries:
    """(feature, value, n, idx) and the number of values of each feature.

    The ``frequent`` first values of a feature are looked up in a table that
    goes to every task. Any other value has less than one in ``frequent`` of
    all records, so the shuffle that looks it up has no hot key.
    """

    def __init__(self, table: DataFrame, frequent: int = 10_000):
        self.table, self.frequent = table, frequent
        self.sizes = {r["feature"]: r["n"] for r in table.groupBy("feature").agg(F.count(F.lit(1)).alias("n")).collect()}

    @classmethod
    def fit(cls, records: DataFrame, columns: Sequence[str], frequent: int = 10_000) -> Dictionaries:
        """Count and number the values of ``columns``; nulls are left out."""
        pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in columns])
        counts = records.select(F.inline(pairs)).where("value is not null").groupBy("feature", "value").agg(
            F.count(F.lit(1)).alias("n"))
        numbered = totals_before(counts.withColumn("one", F.lit(1)), "feature", [F.desc("n"), F.col("value")], ["one"])
        ensure_checkpoint_dir(records.sparkSession)
        return cls(numbered.select("feature", "value", "n", F.col("before_one").cast("double").alias("idx")).checkpoint(), frequent)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Dictionaries:
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> None:
        self.table.write.parquet(path)

    def apply(self, records: DataFrame, columns: Sequence[str], invalid: str = "skip", id_col: str = "id") -> DataFrame:
        """Add the index of each of ``columns``; ``invalid`` is for null and unknown values.

        'skip' drops the record, 'keep' gives the index after all others, 'error' fails the job.
        """
        if invalid not in ("skip", "keep", "error"):
            raise ValueError("invalid must be 'skip', 'keep' or 'error'")
        for c in columns:
            index, size = index_column(c), self.sizes.get(c, 0)
            own = self.table.where(F.col("feature") == c).select(F.col("value").alias("_value"), F.col("idx").alias(index))
            records = records.join(F.broadcast(own.where(F.col(index) < self.frequent)), F.col(c) == F.col("_value"), "left").drop("_value")
            if size > self.frequent:
                rare = own.where(F.col(index) >= self.frequent).select("_value", F.col(index).alias("_rare"), F.lit(0).cast("long").alias("_none"))
                # Records that need no look-up go anywhere, each by a number of its own.
                deal = F.when(F.col(index).isNull() & F.col(c).isNotNull(), F.lit(0)).otherwise(F.xxhash64(id_col).bitwiseOR(F.lit(1)))
                found = records.withColumn("_deal", deal).withColumn("_key", F.coalesce(F.col(c), F.lit("")))
                found = found.join(rare, (F.col("_key") == F.col("_value")) & (F.col("_deal") == F.col("_none")), "left")
                records = found.withColumn(index, F.coalesce(F.col(index), "_rare")).drop("_deal", "_key", "_value", "_rare", "_none")
            if invalid == "skip":
                records = records.where(F.col(index).isNotNull())
            else:
                other = F.lit(float(size)) if invalid == "keep" else F.raise_error(
                    F.concat(F.lit(f"no index for this value of '{c}': "), F.coalesce(F.col(c), F.lit("null")))).cast("double")
                records = records.withColumn(index, F.coalesce(F.col(index), other))
        return records

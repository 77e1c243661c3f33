"""Helpers for joins and the aggregations before them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What a dimension table may hold at most to be broadcast to every task.
BROADCAST_MAX_ROWS = 100_000
BROADCAST_MAX_BYTES = 64 << 20


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows`` rows and, written as JSON, ``max_bytes``.

    Above either bound the plain DataFrame is returned and Spark plans a shuffle
    join (or converts it at run time with adaptive execution).
    """
    length = F.octet_length(F.to_json(F.struct("*")))
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.coalesce(F.sum(length), F.lit(0))).first()
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df


# Narrow rows that one task may hold to line them up by a key, up to about 600 bytes each with all it sorts.
ROWS_IN_TASK = 300_000


def parts_for(table: DataFrame) -> int:
    """How many parts keep about ``ROWS_IN_TASK`` rows of ``table`` in each; at least the session's own number.

    Spark merges the parts of a shuffle by their compressed size, and 64 MB of
    narrow rows can take gigabytes to sort. It keeps a number that is asked for.
    Parquet files state their row counts, so counting a whole table reads no rows.
    """
    return max(int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-table.count() // ROWS_IN_TASK))


def dealt(df: DataFrame, *keys: str, parts: int | None = None) -> DataFrame:
    """``df`` dealt evenly over tasks by ``keys``, to be aggregated by them.

    A compressed column file holds tens of millions of narrow rows, and a task that
    reads it would sort them all at once to combine those of equal keys. Dealt
    first, they are sorted in parts whose size Spark bounds. Where a row was
    read counts too, so that the copies of a very frequent key still meet in many tasks first.
    Without ``parts`` Spark chooses their number.
    """
    return df.repartition(*([parts] if parts else []), *keys, F.spark_partition_id())

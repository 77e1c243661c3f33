"""Helpers shared by the text operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.workspace import ensure_checkpoint_dir, stored


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from that copy."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def free_names(df: DataFrame, *names: str) -> list[str]:
    """Each name with as many underscores in front as keep it apart from the columns of ``df``."""
    taken, out = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name = "_" + name
        out.append(name)
    return out


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the fold that no classifier learns from (a null id is never held out)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))


def as_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null becomes empty."""
    return [x or b"" for x in texts.cast(pa.large_binary()).to_pylist()]


def as_strings(texts: pa.Array) -> list[str]:
    return [x or "" for x in texts.to_pylist()]


def row_budget(df: DataFrame, rows_per_part: int) -> int:
    """How many parts of about ``rows_per_part`` rows ``df`` falls into; at least one."""
    return 1 + df.count() // rows_per_part

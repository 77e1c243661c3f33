"""Running totals over rows in order, with no task that sorts a whole group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlab.workspace import ensure_checkpoint_dir


def totals_before(rows: DataFrame, group: str, order: Sequence[Column], values: Sequence[str]) -> DataFrame:
    """``rows`` with the sum of each of ``values`` over earlier rows of the group, in columns named ``before_<value>``.

    Rows are dealt out by range, so a group may stretch over many tasks; each
    task then adds what the ranges before it hold. ``order`` must tell all rows
    of a group apart.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    dealt = rows.repartitionByRange(F.col(group), *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("_range", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy(group, "_range").agg(*[F.sum(v).alias(f"_s_{v}") for v in values])
    starts = sums.select(group, "_range", *[F.coalesce(F.sum(f"_s_{v}").over(earlier), F.lit(0)).alias(f"_s_{v}") for v in values])
    # One row for each range, and one more for each group.
    out = dealt.join(F.broadcast(starts), [group, "_range"])
    totals = {f"before_{v}": F.col(f"_s_{v}") + F.coalesce(F.sum(v).over(inside), F.lit(0)) for v in values}
    return out.withColumns(totals).select(*rows.columns, *totals)

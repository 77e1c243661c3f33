"""Mix text sources to target weights, none of them repeated too often."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlab.llm.common import free_names, saved
from flowlab.operators.joins import broadcast_if_small

BLANKS = " \t\n\x0b\f\r"
_WORD = r"[^\x20\x09-\x0D]+"
PLAN_COLUMNS = ("size", "source_size", "target", "copies", "rest", "taken")


def word_count(text: Column) -> Column:
    """Number of words between blanks; 0 for null."""
    return F.coalesce(F.length(F.translate(F.regexp_replace(text, _WORD, "x"), BLANKS, "")), F.lit(0)).cast("long")


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word."""
    text = F.regexp_replace(text, r"^[\x20\x09-\x0D]+", "")
    after = F.coalesce(F.get(F.split(text, r"[\x20\x09-\x0D]+", (n + 1).cast("int")), n.cast("int")), F.lit(""))
    return F.rtrim(F.left(text, F.length(text) - F.length(after)), F.lit(BLANKS))


def cyclic_weights(docs: DataFrame, weights: Sequence[float], source_column: str = "source") -> DataFrame:
    """(source, weight): the sources in code point order, null last, weigh ``weights`` in turn."""
    names = docs.select(F.col(source_column).alias("source")).distinct()  # one row for each source
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return names.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights) + 1))


def water_level(sources: DataFrame, words: float) -> float:
    """Words for each unit of weight, so that ``sources`` (weight, cap) take ``words`` in all and none exceeds its cap.

    Sources above their cap are held there, and what they leave is shared among
    the others by weight, until none is above. Only sums come to the driver.
    """
    level, held = 0.0, -1
    while True:
        full = F.col("weight") * level >= F.col("cap")
        found = sources.agg(F.coalesce(F.sum(F.when(full, F.col("cap"))), F.lit(0.0)),
                            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)), F.count(F.when(full, 1))).first()
        if found[2] <= held or not found[1]:
            return level
        level, held = (words - found[0]) / found[1], found[2]


def mix(docs: DataFrame, weights: DataFrame, share: float = 1.0, max_epochs: float = 3.0, seed: int = 17,
        id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
        rows_per_part: int = 1000) -> DataFrame:
    """``docs`` with how often each text is taken: size, source_size, target, copies, rest, taken (all in words but copies).

    The mix takes ``share`` of all words, from each source by its weight, but no
    source more than ``max_epochs`` times. All texts of a source are taken
    ``copies`` times in whole. What its target then lacks comes from its texts
    in a random order that depends on the seed and the id; the last of these
    gives only its first ``rest`` words. So each source meets its target to the
    word. Null and empty texts have no words. A null source is one of its own;
    a source that ``weights`` (source, weight) lacks weighs nothing. Repeated
    rows count like any others. Columns of ``docs`` with the new names are replaced.

    A source is cut into parts of about ``rows_per_part`` rows by hash, so one
    that holds most documents is never sorted in one task.
    """
    docs = docs.drop(*PLAN_COLUMNS)
    own, weight, cap, parts, part, draw, ahead, before = free_names(
        docs, "own", "weight", "cap", "parts", "part", "draw", "ahead", "before")
    sized = docs.withColumn("size", word_count(F.col(text_column)))
    sums = sized.groupBy(F.col(source_column).alias(own)).agg(
        F.sum("size").alias("source_size"), (1 + F.floor(F.count(F.lit(1)) / rows_per_part)).alias(parts))
    named = weights.select(F.col("source").alias("source"), F.col("weight").cast("double").alias("weight"))
    sources = saved(sums.join(named, F.col(own).eqNullSafe(F.col("source")), "left").select(
        F.col(own), "source_size", F.col(parts), F.coalesce("weight", F.lit(0.0)).alias(weight),
        (F.col("source_size") * float(max_epochs)).alias(cap)))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = water_level(sources.select(F.col(weight).alias("weight"), F.col(cap).alias("cap")), share * total)
    sources = broadcast_if_small(sources.select(own, "source_size", parts, F.least(F.col(cap), F.col(weight) * level).alias("target")))

    def placed(rows: DataFrame) -> DataFrame:
        rows = rows.join(sources, F.col(source_column).eqNullSafe(F.col(own)))
        rows = rows.withColumn(draw, F.xxhash64(F.lit(seed), F.col(id_column), "size"))
        return rows.withColumn(part, F.pmod(F.col(draw), F.col(parts)))

    sizes = placed(sized.select(id_column, source_column, "size")).groupBy(own, part).agg(F.sum("size").alias(ahead))
    up_to = Window.partitionBy(own).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(F.col(own).alias(cap), F.col(part).alias(parts), F.coalesce(F.sum(ahead).over(up_to), F.lit(0)).alias(ahead))
    inside = Window.partitionBy(own, part).orderBy(draw, id_column).rowsBetween(Window.unboundedPreceding, -1)
    rows = placed(sized).drop(parts).withColumn(before, F.coalesce(F.sum("size").over(inside), F.lit(0)))
    rows = rows.join(sizes, F.col(own).eqNullSafe(F.col(cap)) & (F.col(part) == F.col(parts)))
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))).otherwise(0)
    lacks = F.floor(F.col("target") - copies * F.col("source_size")) - F.col(ahead) - F.col(before)
    rest = F.greatest(F.least("size", lacks), F.lit(0))
    return rows.withColumns({"copies": copies.cast("int"), "rest": rest.cast("long"),
                             "taken": (copies * F.col("size") + rest).cast("long")}).select(*docs.columns, *PLAN_COLUMNS)


def repeated_texts(mixed: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of the mix itself: each text ``copies`` times in whole, then its first ``rest`` words."""
    whole = mixed.withColumn("copies", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
    cut = mixed.where("rest > 0").withColumn(text_column, first_words(F.col(text_column), F.col("rest")))
    return whole.unionByName(cut).drop(*PLAN_COLUMNS)

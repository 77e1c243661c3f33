"""Frequency dictionaries for the class label and the discrete features.

A dictionary gives each distinct non-null value of a column an index: values
are ordered by record count descending, then by value ascending (code point
order), and numbered from 0. All columns are counted in one pass: the columns
are stacked into (feature, value) pairs and aggregated with map-side partial
counts, so the shuffle carries one row per distinct value per partition.

The fitted dictionaries become a Spark ML ``StringIndexerModel`` so they can
be saved, loaded and used inside ML pipelines; the published dictionary tables
and the model hold the same order by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LABEL_COLUMN = "labelName"
LABEL_INDEX = "labelIndex"


def index_column(name: str) -> str:
    """Output column of a dictionary: ``labelName`` -> ``labelIndex``, ``Proto`` -> ``ProtoIndex``."""
    return LABEL_INDEX if name == LABEL_COLUMN else f"{name}Index"


def value_dictionary(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(feature, value, n, idx) for every column and distinct non-null value."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in columns])
    counts = (
        records.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .groupBy("feature", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    order = Window.partitionBy("feature").orderBy(F.col("n").desc(), F.col("value").asc())
    return counts.withColumn("idx", (F.row_number().over(order) - 1).cast("double"))


def dictionary_arrays(dictionary: DataFrame, columns: Sequence[str]) -> list[list[str]]:
    """Ordered value lists per column, fetched to the driver (one entry per value)."""
    rows = dictionary.groupBy("feature").agg(
        F.sort_array(F.collect_list(F.struct("idx", "value"))).alias("entries")
    ).collect()
    found = {r["feature"]: [e["value"] for e in r["entries"]] for r in rows}
    return [found.get(c, []) for c in columns]


def indexers_from_dictionary(dictionary: DataFrame, columns: Sequence[str],
                             handle_invalid: str = "skip") -> list[StringIndexerModel]:
    """One single-column StringIndexerModel per column, in the published order."""
    arrays = dictionary_arrays(dictionary, columns)
    empty = [c for c, a in zip(columns, arrays) if not a]
    if empty:
        raise ValueError(f"no non-null values to index in {empty}")
    return [
        StringIndexerModel.from_labels(labels, inputCol=c, outputCol=index_column(c), handleInvalid=handle_invalid)
        for c, labels in zip(columns, arrays)
    ]


def fit_indexers(records: DataFrame, columns: Sequence[str], handle_invalid: str = "skip") -> PipelineModel:
    """Fit the dictionaries of ``columns`` on ``records`` as one saveable model.

    Under skip mode each stage drops rows whose value is null or unseen, so
    the chain keeps exactly the rows valid in every column.
    """
    return PipelineModel(stages=indexers_from_dictionary(value_dictionary(records, columns), columns, handle_invalid))


def indexers(model: PipelineModel) -> list[StringIndexerModel]:
    """The string indexer stages of a fitted feature model."""
    found = [stage for stage in model.stages if isinstance(stage, StringIndexerModel)]
    if not found:
        raise ValueError("model holds no string indexer")
    return found


def model_dictionary_sizes(model: PipelineModel) -> dict[str, int]:
    """Number of indexed values per input column of a fitted feature model."""
    return {stage.getInputCol(): len(stage.labels) for stage in indexers(model)}


def select_indexers(model: PipelineModel, columns: Sequence[str], handle_invalid: str) -> PipelineModel:
    """A model holding only the dictionaries of ``columns``, in a given invalid mode."""
    picked = [
        StringIndexerModel.from_labels(stage.labels, inputCol=stage.getInputCol(), outputCol=stage.getOutputCol(),
                                       handleInvalid=handle_invalid)
        for stage in indexers(model) if stage.getInputCol() in columns
    ]
    return PipelineModel(stages=picked)


def strict_index(column: str) -> Column:
    """Fail the job on a null value, naming the column (error mode)."""
    return F.when(
        F.col(column).isNull(),
        F.raise_error(F.lit(f"null value in column '{column}': error mode does not skip missing labels")),
    )


def apply_keep(model: PipelineModel, records: DataFrame) -> DataFrame:
    """Index in keep mode: a null value gets index k, k = dictionary size."""
    out = records
    for stage in indexers(model):
        c, o, labels = stage.getInputCol(), stage.getOutputCol(), stage.labels
        keep = StringIndexerModel.from_labels(labels, inputCol=c, outputCol=o, handleInvalid="keep")
        out = keep.transform(out).withColumn(o, F.when(F.col(c).isNull(), F.lit(float(len(labels)))).otherwise(F.col(o)))
    return out

"""Labelled set: class index, class name and a nine-slot feature vector.

Slots, in order: Dur, ProtoIndex, DirIndex, StateIndex, sTos, dTos, TotPkts,
TotBytes, SrcBytes. Continuous slots read missing text (null or '') as 0.0,
number text as its value and bad text as 0.0 (zero mode) or fail the job
(fail mode). Discrete slots hold the frequency index of the value. Records
whose class name or a discrete value is null, or unseen by the fitted
dictionaries, are skipped.

Everything is a column expression: the vector is an ``array<double>`` built by
``array()`` and converted to an ML vector with ``array_to_vector`` only where
a learner needs one, so no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import VectorIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param.shared import HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlab.functions.labels import DEFAULT_CLASS_PATTERNS, collapse_label
from flowlab.functions.numeric import is_bad_number, is_missing_text, number_or_zero, parse_number
from flowlab.operators.dictionaries import Dictionaries
from flowlab.operators.indexing import LABEL_COLUMN, apply_keep, fit_indexers, index_column, select_indexers
from flowlab.sources.flows import DEFAULT_FEATURES, DISCRETE_FEATURES, distinct_records

INDEXED_COLUMNS = (LABEL_COLUMN, *DISCRETE_FEATURES)
CONTINUOUS_FEATURES = tuple(f for f in DEFAULT_FEATURES if f not in DISCRETE_FEATURES)


def labelled_records(flows: DataFrame, patterns=DEFAULT_CLASS_PATTERNS, label_col: str = "Label") -> DataFrame:
    """Distinct records with ``id`` and the collapsed ``labelName`` added."""
    return distinct_records(flows).select(
        F.col("flow_id").alias("id"), "*", collapse_label(label_col, patterns).alias(LABEL_COLUMN)
    )


def fit_feature_model(records: DataFrame, discrete: Sequence[str] = DISCRETE_FEATURES) -> PipelineModel:
    """Fit label and discrete dictionaries on ``records`` (skip mode)."""
    return fit_indexers(records, (LABEL_COLUMN, *discrete), handle_invalid="skip")


def slot_value(name: str, discrete: Sequence[str], on_bad: str = "zero") -> Column:
    """Column for one feature slot."""
    if name in discrete:
        return F.col(index_column(name)).cast("double")
    if on_bad == "zero":
        return number_or_zero(name)
    if on_bad == "fail":
        return F.when(
            is_bad_number(name),
            F.raise_error(F.concat(F.lit(f"bad number in column '{name}': "), F.col(name))),
        ).otherwise(F.coalesce(parse_number(name), F.lit(0.0)))
    raise ValueError("on_bad must be 'zero' or 'fail'")


def feature_array(features: Sequence[str] = DEFAULT_FEATURES, discrete: Sequence[str] = DISCRETE_FEATURES,
                  on_bad: str = "zero") -> Column:
    """The feature vector as ``array<double>`` in slot order."""
    return F.array(*[slot_value(f, discrete, on_bad) for f in features])


def build_labelled_set(records: DataFrame, model: PipelineModel | Dictionaries, features: Sequence[str] = DEFAULT_FEATURES,
                       discrete: Sequence[str] = DISCRETE_FEATURES, on_bad: str = "zero", invalid: str = "skip",
                       carry: Sequence[str] = ()) -> DataFrame:
    """(id, labelIndex, labelName, features) of the records the model keeps, and the columns to ``carry`` along.

    ``invalid`` says what becomes of a record whose class or a discrete value is
    null: 'skip' drops it, 'keep' gives the null an index after all others, and
    'error' fails the job.
    """
    if isinstance(model, Dictionaries):
        indexed = model.apply(records, (LABEL_COLUMN, *discrete), invalid)
    elif invalid == "keep":
        indexed = apply_keep(model, records)
    elif invalid == "skip":
        indexed = model.transform(records)
    else:
        indexed = select_indexers(model, (LABEL_COLUMN, *discrete), invalid).transform(records)
    # As the one element of an exploded array, the features are computed once a row. A plain column
    # would be computed again in every filter on it, and parsing its texts is most of the work.
    return indexed.select(
        "id", F.col("labelIndex").cast("double").alias("labelIndex"), LABEL_COLUMN,
        F.explode(F.array(feature_array(features, discrete, on_bad))).alias("features"), *carry,
    )


def finite_features(col: str = "features") -> Column:
    """True when every slot is a finite number."""
    return F.forall(F.col(col), lambda x: ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))


def non_negative_features(col: str = "features") -> Column:
    return F.forall(F.col(col), lambda x: x >= 0)


def with_vector(df: DataFrame, array_col: str = "features", vector_col: str = "vector") -> DataFrame:
    """Add an ML dense vector column built from the feature array."""
    return df.withColumn(vector_col, array_to_vector(F.col(array_col)))


def sparse_parts(features: Sequence[str] = DEFAULT_FEATURES, discrete: Sequence[str] = DISCRETE_FEATURES) -> Column:
    """struct(size, indices, values) of the sparse form of the feature vector.

    A discrete slot is always stored; a continuous slot is stored unless its
    text is null or '' (so an explicit '0' is stored as 0.0).
    """
    slots = F.array(*[
        F.struct(
            F.lit(i).alias("i"),
            slot_value(f, discrete).alias("v"),
            (F.lit(True) if f in discrete else ~is_missing_text(f)).alias("stored"),
        )
        for i, f in enumerate(features)
    ])
    stored = F.filter(slots, lambda s: s["stored"])
    return F.struct(
        F.lit(len(features)).alias("size"),
        F.transform(stored, lambda s: s["i"]).alias("indices"),
        F.transform(stored, lambda s: s["v"]).alias("values"),
    )


def assemble_sparse(records: DataFrame, model: PipelineModel) -> DataFrame:
    """(id, size, indices, values): sparse vectors of the labelled records."""
    indexed = model.transform(records)
    return indexed.select("id", sparse_parts().alias("s")).select("id", "s.size", "s.indices", "s.values")


def vector_index(labelled: DataFrame, max_categories: int = 10) -> DataFrame:
    """Recode slots holding at most ``max_categories`` distinct values.

    Uses Spark ML's VectorIndexer: each partition keeps at most
    ``max_categories + 1`` distinct values per slot, so fitting is bounded in
    memory whatever the row count. 0.0 gets category 0; other values follow in
    ascending order, NaN last. -0.0 counts as 0.0, and NaN as one value: slots
    are recoded by SQL equality, in which NaN equals NaN.
    """
    plain = labelled.withColumn("features", F.transform("features", lambda x: x + F.lit(0.0)))
    vectors = with_vector(plain)
    model = VectorIndexer(inputCol="vector", outputCol="indexed", maxCategories=max_categories,
                          handleInvalid="keep").fit(vectors)
    found = {int(slot): list(values) for slot, values in dict(model.categoryMaps).items()}
    categorical = sorted(found)

    def recoded(slot: int) -> Column:
        value = F.col("features")[slot]
        if slot not in found:
            return value
        order = sorted(found[slot], key=lambda v: (v != v, v != 0, v))
        return (F.array_position(F.array(*[F.lit(float(v)) for v in order]), value) - 1).cast("double")

    return plain.select(
        "id",
        F.array(*[recoded(slot) for slot in range(model.numFeatures)]).alias("features"),
        F.array(*[F.lit(i) for i in categorical]).cast("array<int>").alias("categorical"),
    )


class FlowFeatureAssembler(Transformer, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage: raw continuous text plus discrete indexes to the ML vector.

    Reads the nine study features (continuous slots from their text, discrete
    slots from the ``<name>Index`` columns of preceding indexers), keeps rows
    whose slots are all finite, and writes a dense vector. It is a pure column
    expression, so it runs inside Spark's code generation; it saves and loads
    with the rest of a pipeline.
    """

    def __init__(self, outputCol: str = "vector"):
        super().__init__()
        self._setDefault(outputCol="vector")
        self._set(outputCol=outputCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        arr = feature_array()
        out = dataset.withColumn("_slots", arr).where(finite_features("_slots"))
        return out.withColumn(self.getOutputCol(), array_to_vector(F.col("_slots"))).drop("_slots")

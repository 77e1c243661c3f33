"""Jobs that collapse labels, fit dictionaries and build the labelled set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlab.functions.labels import DEFAULT_CLASS_PATTERNS, class_patterns, collapse_label, usable_pattern
from flowlab.operators.dictionaries import Dictionaries
from flowlab.operators.features import (
    INDEXED_COLUMNS,
    assemble_sparse,
    build_labelled_set,
    finite_features,
    fit_feature_model,
    labelled_records,
    non_negative_features,
    vector_index,
)
from flowlab.operators.indexing import (
    LABEL_COLUMN,
    apply_keep,
    select_indexers,
    strict_index,
    value_dictionary,
)
from flowlab.operators.split import exact_split
from flowlab.plans import common
from flowlab.sources.flows import DEFAULT_FEATURES, DISCRETE_FEATURES, distinct_records
from flowlab.plans.records import _sql_value
from flowlab.workspace import stored

# ---- reference SQL (DuckDB dialect) -------------------------------------------------

_SQL_LABEL = ("CASE WHEN regexp_matches(Label, 'Bot') THEN 'bot' WHEN regexp_matches(Label, 'Normal') THEN 'normal' "
              "WHEN regexp_matches(Label, 'Background') THEN 'background' ELSE Label END")
_SQL_RECORDS = f"SELECT DISTINCT *, flow_id AS id, {_SQL_LABEL} AS labelName FROM netflows"


def _sql_dict(col: str, name: str, source: str = "r") -> str:
    return (f"{name} AS (SELECT {col} AS v, count(*) AS n, "
            f"CAST(row_number() OVER (ORDER BY count(*) DESC, {col}) - 1 AS DOUBLE) AS idx "
            f"FROM {source} WHERE {col} IS NOT NULL GROUP BY {col})")


_SQL_DICTS = ", ".join([_sql_dict("labelName", "dl"), _sql_dict("Proto", "dp"), _sql_dict("Dir", "dd"),
                        _sql_dict("State", "ds")])
_SQL_FEATURES = ("[" + ", ".join(
    {"Proto": "dp.idx", "Dir": "dd.idx", "State": "ds.idx"}.get(f, f"coalesce({_sql_value('r.' + f)}, 0.0)")
    for f in DEFAULT_FEATURES) + "]")

LABEL_COLLAPSE_SQL = f"SELECT DISTINCT flow_id AS id, Label AS label, {_SQL_LABEL} AS labelName FROM netflows"

LABEL_COLLAPSE_PATTERNS_SQL = """
SELECT DISTINCT flow_id AS id, Label AS label,
       CASE WHEN regexp_matches(Label, '(?:From-Botnet|To-Botnet)') THEN 'bot'
            WHEN regexp_matches(Label, 'Background') THEN 'background' ELSE Label END AS labelName
FROM netflows
"""

LABEL_PASSTHROUGH_SQL = """
SELECT Label AS label, count(*) AS n FROM (SELECT DISTINCT flow_id, Label FROM netflows)
WHERE Label IS NOT NULL AND NOT regexp_matches(Label, 'Bot') AND NOT regexp_matches(Label, 'Normal')
  AND NOT regexp_matches(Label, 'Background')
GROUP BY Label
"""

LABEL_DICTIONARY_SQL = f"""
WITH r AS ({_SQL_RECORDS}), {_sql_dict('labelName', 'dl')}
SELECT idx AS labelIndex, v AS labelName, n FROM dl
"""

INDEX_LABEL_SQL = f"""
WITH r AS ({_SQL_RECORDS}), {_sql_dict('labelName', 'dl')}
SELECT r.id, r.labelName, dl.idx AS labelIndex FROM r JOIN dl ON r.labelName = dl.v
"""

INDEX_DISCRETE_SQL = f"""
WITH r AS ({_SQL_RECORDS}), {_SQL_DICTS}
SELECT r.id, dp.idx AS ProtoIndex, dd.idx AS DirIndex, ds.idx AS StateIndex
FROM r JOIN dp ON r.Proto = dp.v JOIN dd ON r.Dir = dd.v JOIN ds ON r.State = ds.v
"""

STRING_INDEX_SQL = f"""
WITH r AS ({_SQL_RECORDS}), {_SQL_DICTS}
SELECT 'Proto' AS feature, v AS value, n, idx FROM dp
UNION ALL SELECT 'Dir', v, n, idx FROM dd
UNION ALL SELECT 'State', v, n, idx FROM ds
"""

INVALID_SKIP_SQL = f"""
WITH r AS ({_SQL_RECORDS})
SELECT id, concat_ws(',', CASE WHEN labelName IS NULL THEN 'labelName' END, CASE WHEN Proto IS NULL THEN 'Proto' END,
                         CASE WHEN Dir IS NULL THEN 'Dir' END, CASE WHEN State IS NULL THEN 'State' END) AS missing
FROM r WHERE labelName IS NULL OR Proto IS NULL OR Dir IS NULL OR State IS NULL
"""

INVALID_KEEP_SQL = f"""
WITH r AS ({_SQL_RECORDS}), {_SQL_DICTS}
SELECT r.id, coalesce(dp.idx, (SELECT count(*) FROM dp)) AS ProtoIndex,
       coalesce(dd.idx, (SELECT count(*) FROM dd)) AS DirIndex, coalesce(ds.idx, (SELECT count(*) FROM ds)) AS StateIndex
FROM r LEFT JOIN dp ON r.Proto = dp.v LEFT JOIN dd ON r.Dir = dd.v LEFT JOIN ds ON r.State = ds.v
"""

LABELLED_SET_SQL = f"""
WITH r AS ({_SQL_RECORDS}), {_SQL_DICTS}
SELECT r.id, dl.idx AS labelIndex, r.labelName, {_SQL_FEATURES} AS features
FROM r JOIN dl ON r.labelName = dl.v JOIN dp ON r.Proto = dp.v JOIN dd ON r.Dir = dd.v JOIN ds ON r.State = ds.v
"""

LABELLED_SET_OPTIONS_SQL = f"""
WITH r AS ({_SQL_RECORDS}), {_sql_dict("labelName", "dl")}, {_sql_dict("Proto", "dp")}, {_sql_dict("Dport", "dt")}
SELECT r.id, coalesce(dl.idx, (SELECT count(*) FROM dl)) AS labelIndex, r.labelName,
       [coalesce({_sql_value("r.Dur")}, 0.0), coalesce(dp.idx, (SELECT count(*) FROM dp)),
        coalesce(dt.idx, (SELECT count(*) FROM dt)), coalesce({_sql_value("r.TotPkts")}, 0.0),
        coalesce({_sql_value("r.SrcBytes")}, 0.0)] AS features
FROM r LEFT JOIN dl ON r.labelName = dl.v LEFT JOIN dp ON r.Proto = dp.v LEFT JOIN dt ON r.Dport = dt.v
"""

NB_PARAMETERS_SQL = f"""
WITH r AS ({_SQL_RECORDS}), {_SQL_DICTS},
ls AS (SELECT dl.idx AS labelIndex, {_SQL_FEATURES} AS f
       FROM r JOIN dl ON r.labelName = dl.v JOIN dp ON r.Proto = dp.v JOIN dd ON r.Dir = dd.v JOIN ds ON r.State = ds.v),
ok AS (SELECT * FROM ls WHERE list_bool_and(list_transform(f, lambda x: NOT isnan(x) AND NOT isinf(x) AND x >= 0))),
s AS (SELECT labelIndex, j, sum(f[j + 1]) AS s_cj FROM ok, range(9) t(j) GROUP BY labelIndex, j),
c AS (SELECT labelIndex, count(*) AS n_c FROM ok GROUP BY labelIndex),
tot AS (SELECT count(*) AS n, count(DISTINCT labelIndex) AS k FROM ok),
sc AS (SELECT labelIndex, sum(s_cj) AS s_c FROM s GROUP BY labelIndex)
SELECT s.labelIndex, CAST(s.j AS INTEGER) AS j, ln(c.n_c + 1.0) - ln(tot.n + tot.k * 1.0) AS pi,
       ln(s.s_cj + 1.0) - ln(sc.s_c + 9 * 1.0) AS theta
FROM s JOIN c USING (labelIndex) JOIN sc USING (labelIndex), tot
"""

# ---- jobs ---------------------------------------------------------------------------


def label_collapse(spark: SparkSession, table_dir: str) -> DataFrame:
    """id, raw label and collapsed labelName per record (default patterns)."""
    return common.records(spark, table_dir).select("id", F.col("Label").alias("label"), LABEL_COLUMN)


def label_collapse_patterns(spark: SparkSession, table_dir: str, bot: str = "From-Botnet|To-Botnet",
                            normal: str | None = "", background: str = "Background") -> DataFrame:
    """Collapse with caller-given patterns; a blank pattern switches its class off."""
    recs = distinct_records(common.tables(spark, table_dir).netflows)
    patterns = class_patterns(bot, normal, background)
    return recs.select(F.col("flow_id").alias("id"), F.col("Label").alias("label"),
                       collapse_label("Label", patterns).alias(LABEL_COLUMN))


def label_passthrough(spark: SparkSession, table_dir: str) -> DataFrame:
    """Raw label texts that match no class pattern, with their record counts."""
    flows = common.tables(spark, table_dir).netflows.select("flow_id", "Label")
    matched = None
    for _, pattern in DEFAULT_CLASS_PATTERNS:
        if usable_pattern(pattern):
            cond = F.col("Label").rlike(f"(?:{pattern})")
            matched = cond if matched is None else (matched | cond)
    passing = distinct_records(flows.where(F.col("Label").isNotNull() & ~matched))
    return passing.groupBy(F.col("Label").alias("label")).agg(F.count(F.lit(1)).alias("n"))


def label_dictionary(spark: SparkSession, table_dir: str) -> DataFrame:
    """labelIndex, labelName, n: classes by falling frequency."""
    return common.label_dictionary(spark, table_dir)


def index_label(spark: SparkSession, table_dir: str) -> DataFrame:
    """id, labelName, labelIndex of every record with a class (skip mode)."""
    return common.truth(spark, table_dir).select("id", "labelName", "labelIndex")


def index_label_strict(spark: SparkSession, table_dir: str) -> DataFrame:
    """id, labelName, indexedLabel; evaluation fails if any class is null (error mode)."""
    recs = common.records(spark, table_dir)
    dictionary = common.label_dictionary_to_join(spark, table_dir).withColumnRenamed("labelIndex", "indexedLabel")
    checked = recs.select("id", F.coalesce(strict_index(LABEL_COLUMN).cast("string"), F.col(LABEL_COLUMN)).alias(
        LABEL_COLUMN))
    return checked.join(dictionary, LABEL_COLUMN, "left").select("id", LABEL_COLUMN, "indexedLabel")


def index_discrete(spark: SparkSession, table_dir: str) -> DataFrame:
    """id and the frequency indexes of Proto, Dir, State; records with a null among them dropped."""
    recs = common.records(spark, table_dir)
    model = fit_feature_model(recs)
    return select_indexers(model, DISCRETE_FEATURES, "skip").transform(recs).select(
        "id", "ProtoIndex", "DirIndex", "StateIndex")


def string_index(spark: SparkSession, table_dir: str) -> DataFrame:
    """feature, value, n, idx: the fitted dictionary of each discrete feature."""
    return value_dictionary(common.records(spark, table_dir), DISCRETE_FEATURES).select("feature", "value", "n", "idx")


def invalid_skip(spark: SparkSession, table_dir: str) -> DataFrame:
    """Records the skip mode removes, with the null columns that remove them."""
    names = [F.when(F.col(c).isNull(), F.lit(c)) for c in INDEXED_COLUMNS]
    any_null = F.col("Label").isNull()  # only a null label has no class name
    for c in DISCRETE_FEATURES:
        any_null = any_null | F.col(c).isNull()
    recs = labelled_records(common.tables(spark, table_dir).netflows.where(any_null))
    return recs.select("id", F.concat_ws(",", *names).alias("missing"))


def invalid_keep(spark: SparkSession, table_dir: str) -> DataFrame:
    """Discrete indexes in keep mode: null gets index k, nothing is dropped."""
    recs = common.records(spark, table_dir)
    model = select_indexers(fit_feature_model(recs), DISCRETE_FEATURES, "keep")
    return apply_keep(model, recs).select("id", "ProtoIndex", "DirIndex", "StateIndex")


def labelled_set(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fit and save the feature model, write the labelled set, return it."""
    recs = common.records(spark, table_dir)
    model = fit_feature_model(recs)
    common.save_models(spark, table_dir, "labelled_set", features=model)
    out = common.workspace(spark, table_dir, "labelled_set")
    build_labelled_set(recs, model).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def labelled_set_options(spark: SparkSession, table_dir: str,
                         features: Sequence[str] = ("Dur", "Proto", "Dport", "TotPkts", "SrcBytes"),
                         discrete: Sequence[str] = ("Proto", "Dport"), invalid: str = "keep") -> DataFrame:
    """The labelled set of chosen features; by default records with missing values stay (see ``build_labelled_set``)."""
    recs = common.records(spark, table_dir)
    return build_labelled_set(recs, Dictionaries.fit(recs, (LABEL_COLUMN, *discrete)), features, discrete, invalid=invalid)


def labelled_rows(spark: SparkSession, table_dir: str, recs: DataFrame | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """The labelled set computed in place (no model or table written); ``recs`` are its records, if they are at hand."""
    recs = common.records(spark, table_dir) if recs is None else recs
    return build_labelled_set(recs, fit_feature_model(recs), carry=carry)


def assemble_sparse_vectors(spark: SparkSession, table_dir: str) -> DataFrame:
    """id, size, indices, values: sparse form of each labelled record."""
    recs = common.records(spark, table_dir)
    return assemble_sparse(recs, fit_feature_model(recs))


def vector_index_slots(spark: SparkSession, table_dir: str) -> DataFrame:
    """Feature vectors with low-cardinality slots recoded as categories."""
    return vector_index(labelled_rows(spark, table_dir))


def features_from_saved(spark: SparkSession, table_dir: str, fit_captures=(11, 12, 13, 14, 15, 16)) -> DataFrame:
    """Fit on earlier captures, save, load back, apply to every record."""
    recs = common.records(spark, table_dir)
    early = common.tables(spark, table_dir).netflows.where(F.col("capture_id").isin(list(fit_captures)))
    common.save_models(spark, table_dir, "features_early_captures", features=fit_feature_model(labelled_records(early)))
    loaded, = common.load_models(spark, table_dir, "features_early_captures", "features")
    return build_labelled_set(recs, loaded)


def labelled_set_train_fit(spark: SparkSession, table_dir: str, seed: int = common.DEFAULT_SEED) -> DataFrame:
    """Dictionaries fitted on the train part only; test rows with unseen values dropped."""
    columns = ("id", LABEL_COLUMN, *DEFAULT_FEATURES)
    # Copies are dropped once. The split then takes the raw fields along, so its parts need no join with the records.
    recs = stored(common.records(spark, table_dir).select(*columns))
    labelled = stored(labelled_rows(spark, table_dir, recs, carry=DEFAULT_FEATURES).select(*columns))
    parted = exact_split(labelled, seed=seed).where("id is not null")
    model = fit_feature_model(parted.where(F.col("part") == "train"))
    return build_labelled_set(parted, model, carry=("part",)).select("id", "part", "labelIndex", LABEL_COLUMN, "features")


def nb_parameters(spark: SparkSession, table_dir: str, smoothing: float = 1.0) -> DataFrame:
    """Multinomial naive Bayes priors and log-probabilities as one aggregation."""
    rows = labelled_rows(spark, table_dir).where(finite_features() & non_negative_features())
    d = len(DEFAULT_FEATURES)
    per_class = rows.groupBy("labelIndex").agg(
        F.count(F.lit(1)).alias("n_c"),
        *[F.sum(F.col("features")[j]).alias(f"s{j}") for j in range(d)],
    )
    # Class count and total row count over the per-class table (one row per class).
    everything = Window.partitionBy(F.lit(0))
    s_c = sum((F.col(f"s{j}") for j in range(d)), F.lit(0.0))
    per_class = per_class.withColumns({
        "n": F.sum("n_c").over(everything), "k": F.count(F.lit(1)).over(everything), "s_c": s_c})
    pi = F.log(F.col("n_c") + smoothing) - F.log(F.col("n") + F.col("k") * smoothing)
    slots = F.array(*[F.struct(F.lit(j).alias("j"), F.col(f"s{j}").alias("s_cj")) for j in range(d)])
    return per_class.select("labelIndex", pi.alias("pi"), "s_c", F.inline(slots)).select(
        "labelIndex", "j", "pi", (F.log(F.col("s_cj") + smoothing) - F.log(F.col("s_c") + d * smoothing)).alias("theta")
    )




def _sql_slots() -> str:
    """DuckDB list of {i, v, s} per slot: index, value, and whether the slot is stored."""
    parts = []
    for i, f in enumerate(DEFAULT_FEATURES):
        if f in DISCRETE_FEATURES:
            alias = {"Proto": "dp", "Dir": "dd", "State": "ds"}[f]
            parts.append(f"{{'i': {i}, 'v': {alias}.idx, 's': true}}")
        else:
            parts.append(f"{{'i': {i}, 'v': coalesce({_sql_value('r.' + f)}, 0.0), "
                         f"'s': r.{f} IS NOT NULL AND r.{f} <> ''}}")
    return "[" + ", ".join(parts) + "]"


ASSEMBLE_SPARSE_SQL = f"""
WITH r AS ({_SQL_RECORDS}), {_SQL_DICTS},
ls AS (SELECT r.id, {_sql_slots()} AS slots
       FROM r JOIN dl ON r.labelName = dl.v JOIN dp ON r.Proto = dp.v JOIN dd ON r.Dir = dd.v JOIN ds ON r.State = ds.v)
SELECT id, CAST(9 AS INTEGER) AS size,
       CAST(list_transform(list_filter(slots, lambda x: x.s), lambda x: x.i) AS INTEGER[]) AS indices,
       list_transform(list_filter(slots, lambda x: x.s), lambda x: x.v) AS "values"
FROM ls
"""

FEATURES_FROM_SAVED_SQL = f"""
WITH r AS ({_SQL_RECORDS}), rf AS (SELECT * FROM r WHERE capture_id BETWEEN 11 AND 16),
{", ".join([_sql_dict("labelName", "dl", "rf"), _sql_dict("Proto", "dp", "rf"), _sql_dict("Dir", "dd", "rf"),
            _sql_dict("State", "ds", "rf")])}
SELECT r.id, dl.idx AS labelIndex, r.labelName, {_SQL_FEATURES} AS features
FROM r JOIN dl ON r.labelName = dl.v JOIN dp ON r.Proto = dp.v JOIN dd ON r.Dir = dd.v JOIN ds ON r.State = ds.v
"""

VECTOR_INDEX_SQL = f"""
WITH ls AS ({LABELLED_SET_SQL}),
x AS (SELECT id, CAST(j AS INTEGER) AS j, features[j + 1] AS v FROM ls, range(9) t(j)),
d AS (SELECT DISTINCT j, v FROM x),
cat AS (SELECT j FROM d GROUP BY j HAVING count(*) <= 10),
z AS (SELECT j, bool_or(v = 0.0) AS has_zero FROM d WHERE j IN (SELECT j FROM cat) GROUP BY j),
codes AS (SELECT d.j, d.v, CASE WHEN d.v = 0.0 THEN 0.0
                 ELSE CAST(row_number() OVER (PARTITION BY d.j, d.v = 0.0 ORDER BY d.v) - 1
                           + CASE WHEN z.has_zero THEN 1 ELSE 0 END AS DOUBLE) END AS code
          FROM d JOIN z USING (j)),
cl AS (SELECT CAST(coalesce(list(j ORDER BY j), []) AS INTEGER[]) AS categorical FROM cat)
SELECT x.id, list(coalesce(codes.code, x.v) ORDER BY x.j) AS features, any_value(cl.categorical) AS categorical
FROM x LEFT JOIN codes ON codes.j = x.j AND codes.v = x.v, cl
GROUP BY x.id
"""

"""Dictionaries, invalid modes, the labelled set and sparse vectors on built rows."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from flowlab.operators.features import (
    assemble_sparse,
    build_labelled_set,
    fit_feature_model,
    vector_index,
)
from flowlab.operators.indexing import apply_keep, fit_indexers, strict_index, value_dictionary

COLS = "id long, labelName string, Proto string, Dir string, State string, Dur string, sTos string, " \
       "dTos string, TotPkts string, TotBytes string, SrcBytes string"


def _rows(spark):
    # Made-up flow fields for the test, including nulls, '' and bad numbers.
    data = [
        (1, "bot", "tcp", "->", "CON", "1.5", "0", "", "3", "100", "50"),
        (2, "bot", "udp", "<->", "CON", None, "0", "0", "2", "80", "40"),
        (3, "normal", "tcp", "->", "FIN", "0x1F", "", None, "1", "60", "30"),
        (4, "background", "tcp", "->", "CON", " 0.25 ", "  ", "1", "5", "500", "250"),
        (5, None, "tcp", "->", "CON", "1", "0", "0", "1", "1", "1"),
        (6, "bot", None, "->", "CON", "1", "0", "0", "1", "1", "1"),
        (7, "bot", "icmp", "", "ECO", "nan", "0", "0", "1", "1", "1"),
    ]
    return spark.createDataFrame(data, COLS)


def test_frequency_order_breaks_ties_by_value(spark):
    df = spark.createDataFrame([("a",), ("b",), ("c",), ("c",), (None,)], "v string")
    d = {r["value"]: (r["n"], r["idx"]) for r in value_dictionary(df, ["v"]).collect()}
    assert d == {"c": (2, 0.0), "a": (1, 1.0), "b": (1, 2.0)}


def test_dictionary_counts_every_record(spark):
    df = _rows(spark)
    d = value_dictionary(df, ["labelName", "Proto"])
    labels = {r["value"]: r["idx"] for r in d.where("feature = 'labelName'").collect()}
    assert labels == {"bot": 0.0, "background": 1.0, "normal": 2.0}
    protos = {r["value"]: r["n"] for r in d.where("feature = 'Proto'").collect()}
    assert protos == {"tcp": 4, "udp": 1, "icmp": 1}


def test_skip_drops_null_and_unseen(spark):
    df = _rows(spark)
    model = fit_feature_model(df.where("id <= 4"))
    kept = sorted(r["id"] for r in build_labelled_set(df, model).collect())
    assert kept == [1, 2, 3, 4]


def test_keep_mode_puts_null_at_k(spark):
    df = _rows(spark)
    model = fit_indexers(df, ["Proto"], handle_invalid="keep")
    got = {r["id"]: r["ProtoIndex"] for r in apply_keep(model, df).collect()}
    assert got[6] == 3.0 and got[1] == 0.0 and len(got) == 7


def test_strict_mode_fails_naming_column(spark):
    df = _rows(spark).select("id", F.coalesce(strict_index("labelName").cast("string"), F.col("labelName")))
    with pytest.raises(Exception, match="labelName"):
        df.collect()


def test_labelled_set_values(spark, tmp_path):
    df = _rows(spark)
    model = fit_feature_model(df)
    path = str(tmp_path / "features")
    model.write().overwrite().save(path)
    rows = {r["id"]: r for r in build_labelled_set(df, PipelineModel.load(path)).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 7]
    assert rows[1]["features"] == [1.5, 0.0, 0.0, 0.0, 0.0, 0.0, 3.0, 100.0, 50.0]
    # bad text reads as 0.0, padded number is trimmed, blank is bad
    assert rows[3]["features"][0] == 0.0
    assert rows[4]["features"][0] == 0.25 and rows[4]["features"][4] == 0.0
    assert rows[7]["features"][2] == 1.0  # "" sorts before "<->" on a count tie


def test_fail_mode_raises_on_bad_text(spark):
    df = _rows(spark).where("id = 3")
    model = fit_feature_model(df)
    with pytest.raises(Exception, match="bad number"):
        build_labelled_set(df, model, on_bad="fail").collect()


def test_sparse_stores_explicit_zero_and_skips_missing(spark):
    df = _rows(spark)
    got = {r["id"]: r for r in assemble_sparse(df, fit_feature_model(df)).collect()}
    assert got[1]["indices"] == [0, 1, 2, 3, 4, 6, 7, 8]
    assert got[2]["indices"] == [1, 2, 3, 4, 5, 6, 7, 8]
    assert got[3]["indices"] == [0, 1, 2, 3, 6, 7, 8] and got[3]["values"][0] == 0.0
    dense = build_labelled_set(df, fit_feature_model(df)).collect()
    for r in dense:
        s = got[r["id"]]
        expanded = [0.0] * s["size"]
        for i, v in zip(s["indices"], s["values"]):
            expanded[i] = v
        assert [x if x == x else "nan" for x in expanded] == [x if x == x else "nan" for x in r["features"]]


def test_vector_index_codes(spark):
    rows = [(i, [float(v), float(i)]) for i, v in enumerate([0, -1, 3, 3, 0, 5])]
    df = spark.createDataFrame(rows, "id long, features array<double>")
    out = {r["id"]: r for r in vector_index(df, max_categories=4).collect()}
    assert out[0]["categorical"] == [0]
    assert [out[i]["features"][0] for i in range(6)] == [0.0, 1.0, 2.0, 2.0, 0.0, 3.0]
    assert [out[i]["features"][1] for i in range(6)] == [float(i) for i in range(6)]

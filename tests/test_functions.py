"""Numeric text parsing, start times and label collapse, on rows built here."""

import math

import pytest
from pyspark.sql import functions as F

from flowlab.functions.labels import class_patterns, collapse_label, usable_pattern
from flowlab.functions.numeric import (
    is_bad_number,
    is_valid_start_time,
    number_or_zero,
    parse_number,
    parse_start_time,
)
from flowlab.operators.features import vector_index

NUMBER_CASES = [
    # text, value (None = null), bad?
    (None, None, False),
    ("", None, False),
    ("0", 0.0, False),
    ("-1", -1.0, False),
    (" 0.5 ", 0.5, False),
    ("1.2e3", 1200.0, False),
    ("1.8e19", 1.8e19, False),
    (".5", 0.5, False),
    ("5.", 5.0, False),
    ("+3", 3.0, False),
    ("nan", float("nan"), False),
    ("NaN", float("nan"), False),
    ("inf", float("inf"), False),
    ("-Infinity", float("-inf"), False),
    ("  ", None, True),
    ("0x1F", None, True),
    ("n/a", None, True),
    ("1d", None, True),
    ("1.2.3", None, True),
    ("e5", None, True),
    ("\t-1.5e3\n", -1500.0, False),
    (" INF ", float("inf"), False),
    ("5 x", None, True),
    ("x 5", None, True),
    ("1 2", None, True),
    ("\n", None, True),
]


def test_number_parsing(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(NUMBER_CASES)], "i int, t string")
    rows = {r["i"]: r for r in df.select("i", parse_number("t").alias("v"), number_or_zero("t").alias("z"),
                                         is_bad_number("t").alias("bad")).collect()}
    for i, (text, value, bad) in enumerate(NUMBER_CASES):
        got = rows[i]
        assert got["bad"] == bad, text
        if value is None:
            assert got["v"] is None, text
            assert got["z"] == 0.0, text
        elif math.isnan(value):
            assert math.isnan(got["v"]) and math.isnan(got["z"]), text
        else:
            assert got["v"] == value and got["z"] == value, text


def test_start_time(spark):
    cases = [("2026/03/02 02:00:39.134813", True), ("2026/03/02 02:00:39", True), ("2026/13/02 02:00:39", False),
             ("2026-03-02 02:00:39", False), ("", False), (None, False), (" 2026/03/02 02:00:39", False)]
    df = spark.createDataFrame(cases, "t string, ok boolean")
    for r in df.select("t", "ok", is_valid_start_time("t").alias("got"), parse_start_time("t").alias("ts")).collect():
        assert r["got"] == r["ok"], r["t"]
        assert (r["ts"] is not None) == r["ok"]


LABELS = [
    (1, "flow=From-Botnet-V1", "bot"),
    (2, "flow=Background-Web", "background"),
    (3, "flow=To-Normal-x", "normal"),
    (4, "flow=NORMAL-x", "flow=NORMAL-x"),
    (5, "flow=background-x", "flow=background-x"),
    (6, "  flow=Background  ", "background"),
    (7, "flow=Botnet-then-Normal", "bot"),
    (8, "", ""),
    (9, None, None),
    (10, "flow=Unlabelled", "flow=Unlabelled"),
    (11, "flow=Ünlabelled-é", "flow=Ünlabelled-é"),
]


def test_collapse_defaults(spark):
    df = spark.createDataFrame([(i, t) for i, t, _ in LABELS], "i int, t string")
    got = {r["i"]: r["c"] for r in df.select("i", collapse_label("t").alias("c")).collect()}
    assert got == {i: want for i, _, want in LABELS}


def test_collapse_is_idempotent(spark):
    df = spark.createDataFrame([(i, t) for i, t, _ in LABELS], "i int, t string")
    once = df.select("i", collapse_label("t").alias("c"))
    twice = once.select("i", collapse_label("c").alias("c"))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_custom_patterns_group_alternations_and_switch_off(spark):
    rows = [(1, "x To-Botnet y"), (2, "flow=Bot"), (3, "flow=Normal"), (4, "a From-Botnet"), (5, "Background z")]
    df = spark.createDataFrame(rows, "i int, t string")
    patterns = class_patterns("From-Botnet|To-Botnet", "", "Background")
    got = {r["i"]: r["c"] for r in df.select("i", collapse_label("t", patterns).alias("c")).collect()}
    assert got == {1: "bot", 2: "flow=Bot", 3: "flow=Normal", 4: "bot", 5: "background"}


@pytest.mark.parametrize("pattern,usable", [("", False), ("  ", False), (None, False), ("a*", False),
                                            ("x|", False), ("Bot", True), ("(?:a|b)", True)])
def test_usable_pattern(pattern, usable):
    assert usable_pattern(pattern) == usable


def test_empty_matching_pattern_never_matches(spark):
    df = spark.createDataFrame([(1, "abc")], "i int, t string")
    got = df.select(collapse_label("t", class_patterns("z*", None, None)).alias("c")).first()["c"]
    assert got == "abc"


def test_collapse_stays_in_codegen(spark):
    df = spark.createDataFrame([(1, "flow=Bot")], "i int, t string").select(collapse_label(F.col("t")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_signed_nan_and_trailing_newline_are_bad(spark):
    texts = ["nan", "NaN", "-nan", "+nan", "-inf", " 1.5 ", "1.5\n", "x"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r[0]: r[1] for r in df.select("t", is_bad_number("t")).collect()}
    assert [t for t in texts if got[t]] == ["-nan", "+nan", "x"]
    times = spark.createDataFrame([("2026/03/02 02:00:00",), ("2026/03/02 02:00:00\n",)], "t string")
    assert [r[0] for r in times.select(is_valid_start_time("t")).collect()] == [True, False]


def test_vector_index_treats_zeros_and_nans_as_one_value(spark):
    nan = float("nan")
    rows = [(1, [0.0, 0.0, 1.0]), (2, [-0.0, 5.0, 2.0]), (3, [5.0, nan, 3.0]), (4, [-2.0, nan, 4.0])]
    out = vector_index(spark.createDataFrame(rows, "id long, features array<double>"), max_categories=3).collect()
    assert {r["id"]: r["features"] for r in out} == {1: [0, 0, 1], 2: [0, 1, 2], 3: [2, 2, 3], 4: [1, 2, 4]}
    assert out[0]["categorical"] == [0, 1]

"""Flow readers: CSV exports with and without a header line read as the Parquet rows do."""

import datetime
import gzip

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlab.operators.features import build_labelled_set, fit_feature_model, labelled_records
from flowlab.sources.exports import load_exports, read_by_header
from flowlab.sources.flows import FLOW_TEXT_FIELDS, NETFLOW_SCHEMA, preview, read_collector_csv, read_flows
from tests.compare import dealt_before_aggregation

T0 = datetime.datetime(2026, 3, 2, 2, 0, 0, 188327)


def _rows():
    base = ["2026/03/02 02:00:00.188327", "4.34", "tcp", "10.0.0.1", "232", "<->", "198.18.0.2", "3389",
            "SR_SA", "0", "0", "2", "2974", "2974", "flow=Background-Web"]
    odd = list(base)
    odd[1] = None            # missing duration
    odd[9] = "n/a"           # bad number text
    odd[14] = "flow=From-Botnet, \"quoted\" part"  # separator and quotes inside a field
    blank = list(base)
    blank[10] = " 7 "        # number with outer blanks
    return [(1, 11, T0, *base), (2, 11, T0, *odd), (3, 12, T0, *blank), (1, 11, T0, *base)]


@pytest.mark.parametrize("header", [True, False])
def test_csv_reads_like_parquet(spark, tmp_path, header):
    df = spark.createDataFrame(_rows(), NETFLOW_SCHEMA)
    df.write.parquet(str(tmp_path / "p"))
    # the CSV writer keeps only milliseconds of a timestamp and trims blanks unless told otherwise
    (df.write.option("header", header).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(str(tmp_path / "c")))
    from_parquet = read_flows(spark, str(tmp_path / "p"))
    from_csv = read_flows(spark, str(tmp_path / "c"), fmt="csv", header=header)
    assert from_csv.schema == NETFLOW_SCHEMA
    assert sorted(from_csv.collect()) == sorted(from_parquet.collect())
    assert from_csv.where("flow_id = 3").first()["dTos"] == " 7 "  # blanks kept as delivered


def test_preview_is_smallest_ids_without_copies(spark):
    df = spark.createDataFrame(_rows(), NETFLOW_SCHEMA)
    got = [r["flow_id"] for r in preview(df, n=2).collect()]
    assert got == [1, 2]
    assert preview(df).columns == ["flow_id", "capture_id", "received_at", *FLOW_TEXT_FIELDS]


def test_csv_rejects_malformed_rows(spark, tmp_path):
    path = tmp_path / "bad.csv"
    path.write_text("not-a-number,11,2026-03-02T02:00:00," + ",".join(["x"] * len(FLOW_TEXT_FIELDS)) + "\n")
    with pytest.raises(Exception):
        read_flows(spark, str(path), fmt="csv", header=False).select(F.col("flow_id")).collect()


@pytest.mark.parametrize("header", [True, False])
def test_collector_export_gets_stable_ids(spark, tmp_path, header):
    # Made-up export: fifteen columns, no record number, one line twice.
    line = "2026/03/02 02:00:00,4.34,tcp,10.0.0.1,232,  ->,198.18.0.2,3389,SR_SA,0,,2,2974,2974,"
    lines = [line + "flow=From-Botnet", line + '"flow=Normal, ""quoted""\nnext"', line, line + "flow=From-Botnet"]
    head = [",".join(FLOW_TEXT_FIELDS)] if header else []
    for name, part in (("a", lines), ("b", lines[::-1])):
        (tmp_path / name).mkdir()
        (tmp_path / name / "x.csv").write_text("\n".join(head + part) + "\n")
    a, b = ({r["id"]: r for r in read_collector_csv(spark, str(tmp_path / n), header=header).collect()} for n in "ab")
    assert a == b and len(a) == 3
    assert {r["Label"] for r in a.values()} == {"flow=From-Botnet", 'flow=Normal, "quoted"\nnext', None}
    assert {(r["Dir"], r["dTos"]) for r in a.values()} == {("  ->", None)}
    assert read_collector_csv(spark, str(tmp_path / "a"), keys=["SrcAddr"], header=header).count() == 1
    assert dealt_before_aggregation(read_collector_csv(spark, str(tmp_path / "a"), header=header), "Label")


def test_collector_export_leads_to_a_labelled_set(spark, tmp_path):
    line = "2026/03/02 02:00:00,{k},tcp,10.0.0.1,232,->,198.18.0.2,3389,SR_SA,0,0,2,2974,2974,flow=Normal-x"
    (tmp_path / "x.csv").write_text("\n".join(line.format(k=k) for k in range(5)) + "\n")
    flows = read_collector_csv(spark, str(tmp_path / "x.csv"), header=False).withColumnRenamed("id", "flow_id")
    records = labelled_records(flows)
    rows = build_labelled_set(records, fit_feature_model(records)).collect()
    assert sorted(r["features"][0] for r in rows) == [0, 1, 2, 3, 4] and {r["labelName"] for r in rows} == {"normal"}


def _lines(order, rows):
    """CSV text with a header; every field quoted, empty ones bare. The rows are made up."""
    quote = lambda v: '"' + v.replace('"', '""') + '"' if v else ""
    return "\n".join([",".join(order), *[",".join(quote(r.get(n, "")) for n in order) + r.get("+", "") for r in rows]]) + "\n"


def test_exports_of_any_layout_load_as_one_table(spark, tmp_path):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("Dur", T.StringType()), T.StructField("Label", T.StringType())])
    rows = [{"id": "1", "Dur": " 0.5 ", "Label": 'a, "b"\nç'}, {"id": "2", "Dur": "", "Label": "x"}, {"id": "3", "Dur": "7", "+": ",more"},
            {"id": "four", "Dur": "1", "Label": "x"}]
    (tmp_path / "a.csv").write_text(_lines(["id", "Dur", "Label"], rows))
    (tmp_path / "b.csv").write_text(_lines(["LABEL", "extra", "ID"], [dict(r, LABEL=r.get("Label", ""), ID=str(10 * k)) for k, r in enumerate(rows)]))
    with gzip.open(tmp_path / "c.csv.gz", "wt") as f:
        f.write(_lines(["dur", "id"], [{"dur": "9", "id": "99"}]))
    (tmp_path / "empty.csv").write_text("")
    found, bad = load_exports(spark, str(tmp_path), schema, str(tmp_path / "out"))
    label = 'a, "b"\nç'
    assert sorted(map(tuple, found.collect())) == [(0, None, label), (1, " 0.5 ", label), (2, None, "x"), (10, None, "x"), (30, None, "x"), (99, "9", None)]
    assert sorted((r["file"].rsplit("/")[-1], r["line"].strip()) for r in bad.collect()) == [
        ("a.csv", '"3","7",,more'), ("a.csv", '"four","1","x"'), ("b.csv", ',,"20",more')]
    direct = read_by_header(spark, str(tmp_path / "b.csv"), schema, keep_malformed=True).collect()
    assert sum(r["line"] is None for r in direct) == 3 and len(direct) == 4
    with pytest.raises(Exception, match="MALFORMED"):
        read_by_header(spark, str(tmp_path / "a.csv"), schema).collect()
    (tmp_path / "twice.csv").write_text("id,ID\n1,2\n")
    with pytest.raises(ValueError, match="twice"):
        read_by_header(spark, str(tmp_path / "twice.csv"), schema)


def test_flows_load_whatever_the_column_order(spark, tmp_path):
    df = spark.createDataFrame(_rows(), NETFLOW_SCHEMA)
    (df.select(*reversed(df.columns)).write.option("header", True).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(str(tmp_path / "c")))
    assert sorted(read_flows(spark, str(tmp_path / "c"), fmt="csv").collect()) == sorted(df.collect())

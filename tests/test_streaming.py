"""Streaming jobs on a landing folder filled here, stopped and restarted between deliveries."""

import datetime
import os

from pyspark.sql import functions as F

from flowlab.plans import studies
from flowlab.sources.flows import FLOW_SCORES_SCHEMA, NETFLOW_SCHEMA, FlowTables
from flowlab.streaming.alarms import current_alarms, start_host_alarms
from flowlab.streaming import flows, start_ingest, start_scoring
from flowlab.streaming.flows import _merge_new

T = datetime.datetime(2026, 3, 2, 2, 0, 0)


def _flow(fid, hours_late=0, label="flow=Background", dur="1.0"):
    # Made-up flow record for the test.
    return (fid, 11, T + datetime.timedelta(hours=hours_late, seconds=fid), "2026/03/02 02:00:00.5", dur, "tcp",
            "10.0.0.1", "80", "  ->", "10.0.0.2", "443", "CON", "0", "", "1", "60", "40", label)


DELIVERIES = [
    [_flow(1), _flow(2, label="flow=From-Botnet"), _flow(3, dur="0x1F")],
    [_flow(2, label="flow=From-Botnet"), _flow(4, label=None), _flow(5, label="flow=Normal-x")],
    [_flow(1), _flow(6, hours_late=70), _flow(3, dur="0x1F")],  # late copies and a late record
]


def test_ingest_validates_a_batch_once(spark, tmp_path, monkeypatch):
    merged = []

    def merge_new(rows, path, keys, *args, **options):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        merged.append((keys, "InMemoryRelation" in plan, "infinity" in plan.split("InMemoryRelation")[0]))
        _merge_new(rows, path, keys, *args, **options)

    monkeypatch.setattr(flows, "_merge_new", merge_new)
    # Made-up records: missing fields, a copy, and an id that comes once with valid and once with failing fields.
    bare = (7, None, None, "2026/03/02 02:00:00", *[None] * 14)
    deliveries = [[_flow(1), _flow(1), _flow(2), _flow(2, dur="n/a"), bare], [bare, (8, *[None] * 17), _flow(2), _flow(2, dur="n/a"), _flow(3)]]
    landing, typed, quarantine = (str(tmp_path / x) for x in ("landing", "typed", "quarantine"))
    for rows in deliveries:
        spark.createDataFrame(rows, NETFLOW_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        start_ingest(spark, landing, typed, quarantine, str(tmp_path / "ck")).awaitTermination()
    assert sorted(r["flow_id"] for r in spark.read.parquet(typed).collect()) == [1, 2, 3, 7]
    failing = {tuple(r) for r in spark.read.parquet(quarantine).select("flow_id", "column", "value").collect()}
    assert failing == {(2, "Dur", "n/a"), (8, "StartTime", None)}
    typed_plans = [(cached, again) for keys, cached, again in merged if keys == ("flow_id",)]
    assert typed_plans == [(True, False)] * 2  # number texts are matched below the kept batch, not above it


def test_streamed_scores_equal_batch_scores(spark, small_dir, tmp_path):
    features, tree = studies.stored_models(spark, small_dir, "train_dt")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "scores")
    for part in FlowTables(spark, small_dir).netflows.randomSplit([1.0, 1.0], 3):
        part.write.mode("append").parquet(landing)
        start_scoring(spark, landing, features, tree, out, str(tmp_path / "ck")).awaitTermination()
    got = spark.read.parquet(out).select("id", "labelName", "prediction")
    want = studies.score_loaded(spark, small_dir).select("id", "labelName", "prediction")
    assert sorted(got.collect()) == sorted(want.collect())


def test_host_alarms_rise_and_fall_across_restarts(spark, tmp_path):
    # Made-up flows of one host and their predictions, which come before or after the flows, some twice.
    flows, scores = str(tmp_path / "flows"), str(tmp_path / "scores")
    rounds = [([1, 2], [(1, 1.0), (3, 0.0)]), ([2, 3], [(1, 1.0), (2, 0.0)]), ([4, 5], [(4, 1.0), (5, 1.0), (9, 1.0)])]
    seen = []
    for ids, predicted in rounds:
        spark.createDataFrame([_flow(k) for k in ids], NETFLOW_SCHEMA).write.mode("append").parquet(flows)
        spark.createDataFrame([("r", "dt", k, p, T) for k, p in predicted], FLOW_SCORES_SCHEMA).write.mode("append").parquet(scores)
        start_host_alarms(spark, flows, scores, str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
        seen.append([tuple(r) for r in current_alarms(spark, str(tmp_path / "out")).collect()])
    hour = ("r", "10.0.0.1", datetime.datetime(2026, 3, 2, 2))
    assert seen == [[(*hour, 1, 1)], [], [(*hour, 5, 3)]]


def test_host_alarms_keep_no_rows_in_the_streams_state(spark, tmp_path):
    # Made-up flows and predictions, delivered again in every round. State would grow with all that ever arrived.
    flows, scores, out, checkpoint = (str(tmp_path / x) for x in ("flows", "scores", "out", "ck"))
    for _ in range(3):
        spark.createDataFrame([_flow(k) for k in (1, 2, 3)], NETFLOW_SCHEMA).write.mode("append").parquet(flows)
        spark.createDataFrame([("r", "dt", k, 1.0, T) for k in (1, 2)], FLOW_SCORES_SCHEMA).write.mode("append").parquet(scores)
        start_host_alarms(spark, flows, scores, out, checkpoint).awaitTermination()
        assert [tuple(r)[3:] for r in current_alarms(spark, out).collect()] == [(2, 2)]
    assert os.path.isdir(checkpoint + "/offsets") and not os.path.exists(checkpoint + "/state")


def test_host_alarms_read_each_delivery_once(spark, tmp_path):
    # Made-up flows and predictions; some miss their host or hour, others come twice.
    flows, scores, out, checkpoint = (str(tmp_path / x) for x in ("flows", "scores", "out", "ck"))
    no_host, no_hour = list(_flow(3)), list(_flow(4))
    no_host[6], no_hour[3] = None, "n/a"
    for _ in range(2):
        spark.createDataFrame([_flow(1), _flow(1), no_host, no_hour], NETFLOW_SCHEMA).write.mode("append").parquet(flows)
        spark.createDataFrame([("r", "dt", k, 1.0, T) for k in (1, 3, 3, 4, 5)], FLOW_SCORES_SCHEMA).write.mode("append").parquet(scores)
        query = start_host_alarms(spark, flows, scores, out, checkpoint)
        query.awaitTermination()
        assert sum(p["numInputRows"] for p in query.recentProgress) == 9
        assert sorted((r["host"] or "", r["flows"], r["bot_flows"]) for r in current_alarms(spark, out).collect()) == [("", 1, 1), ("10.0.0.1", 1, 1)]


def test_host_alarms_go_on_from_one_table_for_each_kind(spark, tmp_path):
    # Made-up flows and predictions. The first batch is put where older outputs keep it.
    flows, scores, out, checkpoint = (str(tmp_path / x) for x in ("flows", "scores", "out", "ck"))
    for ids, predicted in [([1, 2], [1, 3]), ([1, 3], [1, 2])]:
        spark.createDataFrame([_flow(k) for k in ids], NETFLOW_SCHEMA).write.mode("append").parquet(flows)
        spark.createDataFrame([("r", "dt", k, 1.0, T) for k in predicted], FLOW_SCORES_SCHEMA).write.mode("append").parquet(scores)
        start_host_alarms(spark, flows, scores, out, checkpoint).awaitTermination()
        if ids == [1, 2]:
            batch = spark.read.parquet(f"{out}/arrived/batch=0").localCheckpoint()
            batch.where("not scored").select("flow_id", "host", "hour").write.parquet(f"{out}/flows/batch=0")
            batch.where("scored").select("flow_id", "run_id", "prediction").write.parquet(f"{out}/predictions/batch=0")
            batch.where("false").write.mode("overwrite").parquet(f"{out}/arrived/batch=0")
    assert [tuple(r)[3:] for r in current_alarms(spark, out).collect()] == [(3, 3)]

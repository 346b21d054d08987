import os

import pytest
from pyspark.sql import functions as F

from botsight.plans import detection as DT
from botsight.sources import libsvm, sinks


def test_libsvm_round_trip_is_exact(spark, scratch_dir):
    rows = [(0.0, [0.5, 0.0, 1.0 / 3]), (1.0, [0.0, 0.0, 0.0]), (1.0, [2.25, 1e-9, 7.0])]
    df = spark.createDataFrame(rows, "label double, rates array<double>")
    libsvm.write_libsvm(df, scratch_dir, num_files=2)
    text = spark.read.text(scratch_dir).collect()
    assert any(line["value"].startswith("1.0 1:0.0 2:0.0 3:0.0") for line in text)
    back = libsvm.read_libsvm(spark, scratch_dir, 3).collect()
    assert sorted((r["label"], tuple(r["rates"])) for r in back) == sorted((l, tuple(v)) for l, v in rows)


def test_report_rerun_replaces_only_its_partitions(spark, scratch_dir):
    def report(run, value):
        return spark.createDataFrame([("m", "accuracy", value, run)], "model string, metric string, value double, run_id string")
    sinks.write_metric_reports(report("20160101000000", 0.5), scratch_dir)
    sinks.write_metric_reports(report("20160102000000", 0.6), scratch_dir)
    sinks.write_metric_reports(report("20160101000000", 0.7), scratch_dir)
    stored = {r["run_id"]: r["value"] for r in sinks.read_metric_reports(spark, scratch_dir).collect()}
    assert stored == {"20160101000000": 0.7, "20160102000000": 0.6}


def test_events_by_day_overwrites_only_rewritten_days(spark, scratch_dir):
    import datetime
    d1, d2 = datetime.date(2016, 3, 1), datetime.date(2016, 3, 2)
    first = spark.createDataFrame([(1, "a", d1), (2, "b", d2)], "line_id long, actor_id string, day date")
    sinks.write_events_by_day(first, scratch_dir)
    sinks.write_events_by_day(spark.createDataFrame([(3, "c", d2)], "line_id long, actor_id string, day date"), scratch_dir)
    stored = sorted((r["line_id"], str(r["day"])) for r in spark.read.parquet(scratch_dir).collect())
    assert stored == [(1, "2016-03-01"), (3, "2016-03-02")]


def test_detection_run_restart_gives_one_report_per_model(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.01")
    first = DT.detection_run(spark, data_dir, scratch_dir, run_id="20160502093011").collect()
    export = sorted(map(tuple, spark.read.text(f"{scratch_dir}/features/20160502093011/libsvm").collect()))
    again = DT.detection_run(spark, data_dir, scratch_dir, run_id="20160502093011")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first))
    assert sorted(map(tuple, spark.read.text(f"{scratch_dir}/features/20160502093011/libsvm").collect())) == export
    stored = spark.read.schema(sinks.REPORT_SCHEMA).parquet(f"{scratch_dir}/reports")
    per_model = stored.groupBy("model", "run_id").agg(F.count(F.lit(1)).alias("n")).collect()
    assert {r["model"] for r in per_model} == {"svm", "logistic", "tree", "forest", "bayes"}
    assert all(r["n"] == (2 if r["model"] in ("svm", "logistic") else 4) for r in per_model)
    assert {r["run_id"] for r in first} == {"20160502093011"}


def test_missing_login_code_stops_the_run_before_any_output(spark, scratch_dir):
    from botsight.operators.dictionary import DictionaryError
    from botsight.plans.context import DetectionInputs
    from fixtures import flagged_frame, log_frame
    op_codes = spark.createDataFrame([(1, "5300035", 0, None)], "line_no int, op_id string, actor_idx int, op_name string")
    ctx = DetectionInputs(spark, action_log=log_frame(spark), op_codes=op_codes, flagged=flagged_frame(spark))
    with pytest.raises(DictionaryError):
        DT.run_detection(ctx, scratch_dir, "20160101000000")
    assert not os.path.exists(os.path.join(scratch_dir, "features"))


def test_run_refuses_an_input_without_needed_columns(spark, scratch_dir):
    from botsight.plans.context import DetectionInputs
    from botsight.sources.tables import InputError
    data_dir = os.path.join(scratch_dir, "inputs")
    spark.createDataFrame([(1, "x")], "line_id long, text string").write.parquet(f"{data_dir}/action_log.parquet")
    with pytest.raises(InputError, match="line"):
        DT.run_detection(DetectionInputs(spark, data_dir), os.path.join(scratch_dir, "out"), "20160101000000")

import datetime
import glob
import os

import pytest
from fixtures import dictionary_frame, flagged_frame
from pyspark.sql import functions as F

from botsight.operators import features as FT
from botsight.plans import feature_reports as FR
from botsight.plans import incremental as I
from botsight.plans.context import DetectionInputs
from botsight.sources.tables import ACTION_LOG_SCHEMA


def _rows(df):
    return sorted(map(tuple, df.select("actor_id", "day", "online_hours", "is_flagged", "label", "rates").collect()))


def test_daily_upsert_resumes_after_a_stop_and_reruns_change_nothing(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    full = DetectionInputs(spark, data_dir)
    days = sorted({r["d"] for r in full.action_log.select(F.to_date("received_at").alias("d")).distinct().collect()})
    # A run stopped after the first half of the receipt days...
    early = full.action_log.where(F.to_date("received_at") <= F.lit(days[len(days) // 2]))
    I.run_daily_upsert(DetectionInputs(spark, data_dir, action_log=early), scratch_dir)
    # ...resumes from the next batch once all lines are there.
    first = I.run_daily_upsert(DetectionInputs(spark, data_dir), scratch_dir)
    assert _rows(first) == _rows(full.features)
    again = I.run_daily_upsert(DetectionInputs(spark, data_dir), scratch_dir)
    assert _rows(again) == _rows(full.features)
    progress = spark.read.parquet(f"{scratch_dir}/progress")
    assert progress.count() == progress.distinct().count() == len(days)


def test_on_time_build_sees_only_lines_received_within_an_hour(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    ctx = DetectionInputs(spark, data_dir)
    on_time = I.on_time_events(ctx.parsed)
    late = ctx.parsed.join(on_time.select("line_id"), "line_id", "left_anti")
    deadline = F.col("day").cast("timestamp_ntz") + F.expr("INTERVAL 25 HOURS")
    assert late.where(F.col("received_at") < deadline).count() == 0
    changed = I.late_data_restatement(spark, data_dir)
    assert changed.where(F.col("on_time_hours").isNull() & F.col("final_hours").isNull()).count() == 0


def test_duplicate_impact_counts_extra_copies(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    out = I.duplicate_impact(spark, data_dir)
    assert out.where("n_repeats < 0").count() == 0
    assert out.count() > 0


def _made_up(spark, lines, flagged=None):
    """Inputs from (receipt day of March 2016, line); the lines are made up for the tests."""
    rows = [(i, "gs01", datetime.datetime(2016, 3, day), line) for i, (day, line) in enumerate(lines)]
    return DetectionInputs(spark, action_log=spark.createDataFrame(rows, ACTION_LOG_SCHEMA), op_codes=dictionary_frame(spark), flagged=flagged_frame(spark, flagged))


SESSION = [(2, "2016-03-01 10:00:00 LOGIN|[5300030]p5,s"), (2, "2016-03-01 12:00:00 LOGIN|[5300035]p5,s")]


def test_day_whose_last_row_stops_qualifying_becomes_empty(spark, scratch_dir):
    assert I.run_daily_upsert(_made_up(spark, SESSION), scratch_dir).count() == 1
    later = _made_up(spark, [*SESSION, (3, "2016-03-01 13:00:00 LOGIN|[5300030]p5,s")])
    assert I.run_daily_upsert(later, scratch_dir).count() == later.features.count() == 0


def test_lines_are_parsed_once_and_count_from_their_receipt_day_on(spark, scratch_dir, monkeypatch):
    """All new receipt days are stored in one pass; a run stopped between two of them shows only the first."""
    late = (3, "2016-03-01 13:00:00 LOGIN|[5300030]p5,s")
    ctx, first_day = _made_up(spark, [*SESSION, late]), _made_up(spark, SESSION)
    merge, write, stores = I.merge_batch, I.sinks.write_partitioned, []

    def stop_at_second(ctx, batch_day, *args):
        if batch_day.day == 3:
            raise InterruptedError
        merge(ctx, batch_day, *args)

    monkeypatch.setattr(I.sinks, "write_partitioned", lambda df, path, *args: (stores.append(path), write(df, path, *args)))
    monkeypatch.setattr(I, "merge_batch", stop_at_second)
    with pytest.raises(InterruptedError):
        I.run_daily_upsert(ctx, scratch_dir)
    assert stores.count(f"{scratch_dir}/events") == 1
    assert _rows(I.current.features(spark, f"{scratch_dir}/actor_days", ctx.flagged)) == _rows(first_day.features) != []
    monkeypatch.setattr(I, "merge_batch", merge)
    assert _rows(I.run_daily_upsert(ctx, scratch_dir)) == _rows(ctx.features) == []


def test_labels_follow_the_current_flagged_list(spark, scratch_dir):
    assert [r["label"] for r in I.run_daily_upsert(_made_up(spark, SESSION), scratch_dir).collect()] == [1.0]
    grown = _made_up(spark, SESSION, [("2016-03-01", "p5")])
    assert [r["label"] for r in I.run_daily_upsert(grown, scratch_dir).collect()] == [0.0]


def test_first_day_without_a_parsed_line(spark, scratch_dir):
    ctx = _made_up(spark, [(1, "noise"), *SESSION])
    assert _rows(I.run_daily_upsert(ctx, scratch_dir)) == _rows(ctx.features)


def test_unreadable_table_stops_the_merge(spark, scratch_dir):
    I.run_daily_upsert(_made_up(spark, SESSION), scratch_dir)
    day, = glob.glob(f"{scratch_dir}/actor_days/day=*")
    with open(f"{day}/part-damaged.parquet", "w") as f:
        f.write("deliberately no parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        I.run_daily_upsert(_made_up(spark, [*SESSION, (3, SESSION[0][1])]), scratch_dir)
    assert len(glob.glob(f"{day}/*.parquet")) > 1


def test_failed_rebuild_leaves_the_last_export(spark, scratch_dir):
    FR.export_features(_made_up(spark, SESSION), scratch_dir)
    uncovered = [(2, line.replace("2016-03-01", "2016-03-02")) for _, line in SESSION]
    with pytest.raises(Exception, match="no entry for day"):
        FR.export_features(_made_up(spark, uncovered), scratch_dir)
    assert spark.read.parquet(f"{scratch_dir}/table").count() == 1
    with pytest.raises(FT.UnflaggedDayError):
        FT.check_flagged_coverage(_made_up(spark, uncovered).rated, flagged_frame(spark))

import datetime as dt
import os

from pyspark.sql import functions as F

from botsight.operators import current
from botsight.operators import dictionary as D
from botsight.operators import parse as PA
from botsight.plans import play_sql as PQ
from botsight.plans.context import DetectionInputs
from botsight.sources import tables as T
from botsight.streaming import jobs as J
from botsight.streaming.batches import latest_rows
from botsight.streaming.sources import flag_stream, log_stream
from oracle import assert_matches_sql


def _split_log(spark, data_dir, folder, parts=4):
    """Write the log as ``parts`` files in line_id order, to arrive one by one."""
    log = T.read_action_log(spark, T.table_path(data_dir, "action_log"))
    bounds = log.agg(F.min("line_id"), F.max("line_id")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    paths = []
    for k in range(parts):
        path = os.path.join(folder, f"part{k}")
        log.where((F.col("line_id") >= lo + k * step) & (F.col("line_id") < lo + (k + 1) * step)) \
            .coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(path, inbox):
    for name in os.listdir(path):
        if name.endswith(".parquet"):
            os.link(os.path.join(path, name), os.path.join(inbox, f"{os.path.basename(path)}-{name}"))


def test_event_stream_keeps_no_batch_in_memory(spark, data_root, scratch_dir, monkeypatch):
    plans = []
    write = J.write_batch
    monkeypatch.setattr(J, "write_batch", lambda df, *args: (plans.append(df._jdf.queryExecution().executedPlan().toString()), write(df, *args)))
    assert J.streaming_event_parse(spark, os.path.join(data_root, "sf0.001"), scratch_dir).count() > 0
    assert len(plans) == 2 and not any("InMemoryTableScan" in plan for plan in plans)


def test_event_stream_survives_restarts_exactly_once(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    parts = _split_log(spark, data_dir, os.path.join(scratch_dir, "parts"))
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    dictionary, _ = J._dictionary(spark, T.table_path(data_dir, "op_codes"))
    out, checkpoint = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    for part in parts[:2]:
        _arrive(part, inbox)
    J.parse_stream(log_stream(spark, inbox, max_files_per_trigger=1), dictionary, out, checkpoint)
    # Restart with the same checkpoint after more files arrived, then once more with nothing new.
    for part in parts[2:]:
        _arrive(part, inbox)
    J.parse_stream(log_stream(spark, inbox, max_files_per_trigger=1), dictionary, out, checkpoint)
    J.parse_stream(log_stream(spark, inbox, max_files_per_trigger=1), dictionary, out, checkpoint)
    events = spark.read.parquet(f"{out}/events")
    bad = spark.read.parquet(f"{out}/quarantine")
    expected = DetectionInputs(spark, data_dir).events
    assert events.count() == events.select("line_id").distinct().count()
    assert sorted(map(tuple, events.select(*PA.EVENT_COLUMNS).collect())) == sorted(map(tuple, expected.collect()))
    total = T.read_action_log(spark, T.table_path(data_dir, "action_log")).count()
    assert events.count() + bad.count() == total


def test_feature_stream_matches_batch_build_across_restarts(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    parts = _split_log(spark, data_dir, os.path.join(scratch_dir, "parts"), parts=3)
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    dictionary, info = J._dictionary(spark, T.table_path(data_dir, "op_codes"))
    flagged = T.read_flagged(spark, T.table_path(data_dir, "flagged_players"))
    out, checkpoint = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    for part in parts:
        _arrive(part, inbox)
        J.actor_day_feature_stream(log_stream(spark, inbox, max_files_per_trigger=1), dictionary, info.n_ops, out, checkpoint)
    streamed = current.features(spark, f"{out}/actor_days", flagged).select(*J.FEATURE_COLUMNS)
    totals = spark.read.parquet(f"{out}/op_totals")
    assert totals.count() == totals.select("actor_id", "day", "op_id").distinct().count()  # one current row per key
    batch = DetectionInputs(spark, data_dir).features
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_watermark_closes_days_once_and_drops_late_lines(spark, scratch_dir):
    # Made-up lines: day 1 closes when day 3 events arrive; a late day-1 line comes after.
    dictionary = D.load_op_dictionary(spark.createDataFrame(
        [(1, "5300030", 0, None), (2, "5300035", 0, None), (3, "5300102", 0, None)], T.OP_CODES_SCHEMA))
    flagged = spark.createDataFrame([(d, "nobody") for d in
                                     [__import__("datetime").date(2016, 3, k) for k in (1, 2, 3)]],
                                    T.FLAGGED_SCHEMA)
    batches = [
        ["2016-03-01 10:00:00 LOGIN|[5300030]p1", "2016-03-01 11:00:00 PLAYER|[5300102]p1",
         "2016-03-01 12:00:00 LOGIN|[5300035]p1"],
        ["2016-03-03 10:00:00 LOGIN|[5300030]p2", "2016-03-03 12:00:00 LOGIN|[5300035]p2"],
        ["2016-03-01 13:00:00 PLAYER|[5300102]p1"],
    ]
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    out, checkpoint = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    line_id = 0
    for k, lines in enumerate(batches):
        rows = []
        for text in lines:
            line_id += 1
            rows.append((line_id, "gs01", None, text))
        spark.createDataFrame(rows, T.ACTION_LOG_SCHEMA).coalesce(1).write.parquet(os.path.join(inbox, f"b{k}"))
        stream = log_stream(spark, os.path.join(inbox, "*"), max_files_per_trigger=1)
        J.closed_day_feature_stream(stream, dictionary, 3, flagged, out, checkpoint, lateness="1 hour")
    closed = spark.read.parquet(f"{out}/features").collect()
    assert [(r["actor_id"], str(r["day"])) for r in closed] == [("p1", "2016-03-01")]
    assert closed[0]["online_hours"] == 2.0
    assert closed[0]["rates"] == [0.5, 0.5, 0.5]


def test_flag_labels_match_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root, folder)
        assert_matches_sql(J.streaming_flag_labels(spark, data_dir), PQ.LATE_FLAG_LABELS_SQL, data_dir)


def test_flag_labels_do_not_depend_on_the_streams_speed(spark, scratch_dir):
    """Made-up lines and flags arrive in either order, with a restart after each file and days long past."""
    dictionary = D.load_op_dictionary(spark.createDataFrame([(1, "5300102", 0, None)], T.OP_CODES_SCHEMA))

    def day(n, hours=0):
        return dt.datetime(2016, 1, 1) + dt.timedelta(days=n, hours=hours)

    def line(n, actor, received):
        return (0, "gs01", received, f"{day(n):%Y-%m-%d} 10:00:00 PLAYER|[5300102]{actor}")

    lines = [[line(0, "a", day(0, 11)), line(0, "a", day(0, 11)), line(0, "slow", day(5))], [line(0, "b", day(4, 23))],
             [line(150, "c", day(150, 11))], [line(151, "d", day(151, 11))]]
    flags = [[(1, day(2), day(0).date(), "a"), (2, day(1), day(0).date(), "b"), (3, day(1), day(0).date(), "slow")],
             [(4, day(44, 23), day(0).date(), "b"), (5, day(45), day(0).date(), "a")],
             [(6, day(160), day(150).date(), "c"), (7, day(160), day(150).date(), "c")], [(8, day(196), day(151).date(), "d")]]
    expected = {("a", day(0).date(), day(2)), ("b", day(0).date(), day(1)), ("c", day(150).date(), day(160))}
    for name, order in {"lines": "LLLLFFFF", "flags": "FFFFLLLL", "mixed": "LFLFFLFL"}.items():
        folders = {side: os.path.join(scratch_dir, name, side) for side in "LF"}
        for folder in folders.values():
            os.makedirs(folder)
        out = os.path.join(scratch_dir, name, "out")
        waiting = {"L": [(rows, T.ACTION_LOG_SCHEMA) for rows in lines], "F": [(rows, T.FLAG_ENTRIES_SCHEMA) for rows in flags]}
        for k, side in enumerate(order):
            rows, schema = waiting[side].pop(0)
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folders[side], f"f{k}"))
            J.flag_label_stream(log_stream(spark, os.path.join(folders["L"], "*")), flag_stream(spark, os.path.join(folders["F"], "*")),
                                dictionary, out, os.path.join(out, "checkpoint"))
        found = latest_rows(spark, f"{out}/labels", J.KEY, J.LABELS_SCHEMA)
        assert sorted(map(tuple, found.collect())) == sorted(expected), name
    # One run over both streams, file by file, forgets the first day once both are far past it.
    query = J.flag_label_stream(log_stream(spark, os.path.join(folders["L"], "*"), 1), flag_stream(spark, os.path.join(folders["F"], "*"), 1),
                                dictionary, f"{out}-again", f"{out}-again/checkpoint")
    assert sorted(map(tuple, latest_rows(spark, f"{out}-again/labels", J.KEY, J.LABELS_SCHEMA).collect())) == sorted(expected)
    state = [p["stateOperators"][0] for p in query.recentProgress if p["stateOperators"]]
    assert state[-1]["numRowsTotal"] == 2 and sum(s["numRowsRemoved"] for s in state) == 3

import datetime

import pytest

from botsight.operators import dictionary as D
from botsight.operators import parse as PA
from fixtures import EXPECTED_REASONS, dictionary_frame, log_frame


@pytest.fixture()
def dictionary(spark):
    return D.load_op_dictionary(dictionary_frame(spark))


def test_dictionary_last_line_wins_and_slots_follow_op_order(spark, dictionary):
    rows = {r["op_id"]: r for r in dictionary.collect()}
    assert rows["5300101"]["actor_idx"] == 1
    assert rows["5300101"]["n_lines"] == 2
    assert [rows[o]["feature_idx"] for o in sorted(rows)] == list(range(5))


def test_missing_login_code_fails(spark):
    bad = D.load_op_dictionary(dictionary_frame(spark, [(1, "5300035", 0, None)]))
    with pytest.raises(D.DictionaryError):
        D.require_session_ops(D.inspect_dictionary(bad))


def test_golden_log_parses_first_fifteen_lines(spark, dictionary):
    events = PA.parse_action_log(log_frame(spark), dictionary).orderBy("line_id").collect()
    assert [e["line_id"] for e in events] == list(range(1, 16))
    second = events[1]
    assert second["actor_id"] == "p1" and second["op_id"] == "5300101"
    assert second["ts"] == datetime.datetime(2016, 3, 1, 10, 10, 0)
    assert events[3]["actor_id"] == "p1"  # zone marker before the arguments
    assert events[11]["day"] == datetime.date(2016, 3, 2)


def test_each_bad_line_gets_its_first_reason(spark, dictionary):
    bad = PA.quarantine_bad_lines(log_frame(spark), dictionary).collect()
    assert {r["line_id"]: r["reason"] for r in bad} == EXPECTED_REASONS


def test_parsed_and_quarantined_lines_partition_the_input(spark, dictionary):
    lines = log_frame(spark)
    parsed = {r["line_id"] for r in PA.parse_action_log(lines, dictionary).collect()}
    bad = {r["line_id"] for r in PA.quarantine_bad_lines(lines, dictionary).collect()}
    assert not parsed & bad
    assert parsed | bad == set(range(1, lines.count() + 1))


def test_actor_trimming_keeps_no_break_space_and_drops_controls(spark, dictionary):
    lines = ["2016-03-01 10:00:00 PLAYER|[5300102]\t p7 \x01,x",
             "2016-03-01 10:00:00 PLAYER|[5300102]p8\u00a0,x",
             "2016-03-01 10:00:00 PLAYER|[5300102]p9]]"]
    actors = [r["actor_id"] for r in PA.parse_action_log(log_frame(spark, lines), dictionary).orderBy("line_id").collect()]
    assert actors == ["p7", "p8\u00a0", "p9"]


def test_year_can_be_opened_up(spark, dictionary):
    lines = ["2017-03-01 09:00:00 PLAYER|[5300102]p1"]
    assert PA.parse_action_log(log_frame(spark, lines), dictionary).count() == 0
    assert PA.parse_action_log(log_frame(spark, lines), dictionary, year=None).count() == 1


def test_parse_plan_broadcasts_dictionary_and_has_no_python(spark, dictionary):
    plan = PA.parse_action_log(log_frame(spark), D.localize(dictionary)[0])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "Python" not in plan and "ArrowEval" not in plan

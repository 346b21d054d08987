"""Reports on ways of playing: against SQL, and on rows made up for the test."""

import datetime as dt
import math
import os
from collections import Counter

import pytest

from botsight.operators import lookalikes as L
from botsight.operators import sequences as SQ
from botsight.plans import play_reports as PR
from botsight.plans import play_sql as PQ
from oracle import assert_matches_sql, duckdb_rows

DAY = dt.date(2016, 4, 10)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sequences_match_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_matches_sql(PR.flagged_action_sequences(spark, data_dir), PQ.ACTION_SEQUENCES_SQL, data_dir)


def test_lookalikes_name_true_pairs_and_miss_few(spark, sf001):
    _, pairs = duckdb_rows(PQ.ALL_LOOKALIKES_SQL, sf001)
    true = {row[:4]: row[4] for row in pairs}
    found = [tuple(r) for r in PR.flagged_lookalikes(spark, sf001).collect()]
    assert all(math.isclose(true[row[:4]], row[4], abs_tol=1e-9) for row in found)
    expected = {row[:2] for row in true}
    assert len(found) == len({row[:2] for row in found}) >= len(expected) - math.ceil(len(expected) / 10)


@pytest.mark.parametrize("block_events", [3, 5, 1000])
def test_sequences_cross_blocks_but_not_sessions(spark, block_events):
    """Runs end at logins, logouts and other actors, wherever the blocks are cut."""
    played = {"a": "x I A A B A A O A B I C", "b": "A B", "c": "I A B C D I O I D C", "d": "I A"}
    codes = {"I": "5300030", "O": "5300035"}
    events = [(actor, op) for actor, ops in played.items() for op in ops.split()]
    rows = [(i + 1, actor, dt.datetime(2016, 4, 10), i, codes.get(op, op)) for i, (actor, op) in enumerate(events)]
    placed = spark.createDataFrame(rows, "place long, actor_id string, ts timestamp_ntz, line_id long, op_id string")
    found = Counter(r["ops"] for r in SQ.session_sequences(placed, block_events=block_events).collect())
    assert found == Counter(["A A", "A B", "B A", "A A B", "A B A", "B A A", "A A B A", "A B A A",
                             "A B", "B C", "C D", "A B C", "B C D", "A B C D", "D C"])


def test_lookalikes_in_a_large_group_and_beside_it(spark):
    """Many equal rows share every bucket; a row that only a rarer flagged row resembles is still found."""
    def unit(*values):
        length = math.sqrt(sum(v * v for v in values))
        return [v / length for v in values]

    common, near, rare = unit(1, 1, 0, 0), unit(1, 1, 0.9, 0), unit(1, 1, 0.95, 0)
    rows = [(f"n{i}", DAY, False, common) for i in range(300)] + [(f"f{i}", DAY, True, common) for i in range(50)]
    rows += [("near", DAY, False, near), ("z", DAY, True, rare), ("far", DAY, False, unit(0, 0, 0, 1))]
    frame = spark.createDataFrame(rows, "actor_id string, day date, is_flagged boolean, features array<double>")
    found = {r["actor_id"]: r for r in L.flagged_lookalikes(frame, 4).collect()}
    assert set(found) == {f"n{i}" for i in range(300)} | {"near"}
    assert found["near"]["flagged_actor_id"] == "z"
    assert L.flagged_lookalikes(frame.where("NOT is_flagged"), 4).count() == 0


def _alike_but_not_enough(spark, n):
    """Flagged and other rows, n of each, that share buckets though no two of them are near enough."""
    return spark.createDataFrame([(f"{side}{i}", DAY, side == "f", [0.8, 0.6] if side == "f" else [0.3, math.sqrt(0.91)]) for side in "fn" for i in range(n)],
                                 "actor_id string, day date, is_flagged boolean, features array<double>")


def test_rows_sent_for_lookalikes_grow_with_the_rows_not_their_pairs(spark):
    sent = [L.in_blocks(_alike_but_not_enough(spark, n), 2).count() for n in (20, 200)]
    assert 0 < sent[1] == 10 * sent[0]
    assert L.flagged_lookalikes(_alike_but_not_enough(spark, 20), 2).count() == 0


def test_blocks_of_a_large_bucket_compare_every_pair(spark):
    rows = L.in_blocks(_alike_but_not_enough(spark, 30), 2, block_rows=7).collect()
    cells = Counter((r["bucket"], r["block"], r["flagged_block"], r["is_flagged"]) for r in rows)
    met = Counter()
    for (*cell, is_flagged), n in cells.items():
        if is_flagged:
            met[cell[0]] += n * cells[(*cell, False)]
    assert met and set(met.values()) == {30 * 30}


def test_more_events_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(SQ, "TASK_EVENTS", 10)
    rows = [(i + 1, "a", dt.datetime(2016, 4, 10), i, "A" if i else "5300030") for i in range(45)]
    placed = spark.createDataFrame(rows, "place long, actor_id string, ts timestamp_ntz, line_id long, op_id string")
    assert SQ.session_sequences(placed).rdd.getNumPartitions() == 5

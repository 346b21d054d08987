"""A hot actor writing a third of all lines is counted exactly, wherever its lines land."""

import collections
import random

from botsight.plans.context import DetectionInputs
from fixtures import dictionary_frame, flagged_frame, log_frame


def test_hot_actor_counts_match_a_brute_force(spark):
    rng = random.Random(11)
    # Made-up lines: one bot plus 40 ordinary actors, all on one day, shuffled.
    lines = []
    for actor in ["bot"] * 600 + [f"p{i}" for i in range(40) for _ in range(30)]:
        minute = rng.randrange(60 * 20)
        op = rng.choice(["5300101", "5300102"])
        field = f"item,{actor}" if op == "5300101" else actor
        lines.append(f"2016-03-01 {minute // 60 + 2:02d}:{minute % 60:02d}:00 PLAYER|[{op}]{field}")
    for actor in ["bot"] + [f"p{i}" for i in range(40)]:
        lines += [f"2016-03-01 01:00:00 LOGIN|[5300030]{actor}", f"2016-03-01 23:00:00 LOGIN|[5300035]{actor}"]
    rng.shuffle(lines)
    ctx = DetectionInputs(spark, action_log=log_frame(spark, lines).repartition(16), op_codes=dictionary_frame(spark),
                          flagged=flagged_frame(spark))
    got = {r["actor_id"]: r for r in ctx.activity.collect()}
    expected = collections.Counter(line.split("]")[-1].split(",")[-1] for line in lines)
    assert {a: r["n_events"] for a, r in got.items()} == dict(expected)
    assert got["bot"]["online_seconds"] == 22 * 3600
    rates = {r["actor_id"]: r["rates"] for r in ctx.features.collect()}
    assert round(sum(rates["bot"]) * 22) == expected["bot"]

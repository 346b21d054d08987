"""Spark's parser against a direct Python statement of the same rules, on generated lines.

All lines are made up by the generator; they imitate the log format only.
"""

import datetime
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from botsight.operators import dictionary as D
from botsight.operators import parse as PA
from fixtures import log_frame

OPS = {"5300030": 0, "5300035": 0, "5300101": 1, "5300102": 2}
DICTIONARY = [(i + 1, op, idx, None) for i, (op, idx) in enumerate(OPS.items())]
EDGE = "".join(chr(c) for c in range(0x21))


def python_parse(line: str):
    """(actor_id, ts) for a line that parses, else None."""
    head = line[:19]
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", head) or not head.startswith("2016"):
        return None
    try:
        ts = datetime.datetime.strptime(head, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    m = re.search(r"(?:PLAYER|LOGIN)\|\[([0-9]{7})\]", line)
    if not m or m.group(1) not in OPS:
        return None
    args = line[m.end():].rstrip("]").split("]")[-1]
    fields = args.split(",")
    idx = OPS[m.group(1)]
    if idx >= len(fields):
        return None
    actor = fields[idx].strip(EDGE)
    return (actor, ts) if actor else None


piece = st.sampled_from(["p1", " p2 ", "\tp3", "p4 ", "", "x", "[z7]", "]", "]]", ",", "銀鱗", "😀", "a,b"])
# Valid parts are listed several times so that about half of the lines parse.
marker = st.sampled_from(["PLAYER|["] * 4 + ["LOGIN|["] * 3 + ["SYSTEM|[", "player|[", "PLAYER|"])
code = st.sampled_from(["5300030", "5300035", "5300101", "5300102"] * 3 + ["9999999", "53001020", "530010"])
stamp = st.sampled_from(["2016-03-01 10:00:00"] * 5 + ["2016-12-31 23:59:59"] * 3 + [
    "2016-02-30 10:00:00", "2016-04-04 24:00:00", "2017-03-01 10:00:00", "2016-03-01T10:00:00",
    "[gs01] 2016-03-01 10:00:00"])


@st.composite
def log_line(draw):
    parts = [draw(stamp), " "]
    for _ in range(draw(st.integers(1, 2))):
        parts += [draw(st.sampled_from(["", "", "😀 |[", "𝒳"])), draw(marker), draw(code), "]"] + draw(st.lists(piece, max_size=4))
    return "".join(parts)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(log_line(), min_size=20, max_size=60))
def test_spark_parse_equals_python_rules(spark, lines):
    dictionary = D.load_op_dictionary(spark.createDataFrame(DICTIONARY, "line_no int, op_id string, actor_idx int, op_name string"))
    got = {r["line_id"]: (r["actor_id"], r["ts"]) for r in PA.parse_action_log(log_frame(spark, lines), dictionary).collect()}
    expected = {i + 1: p for i, line in enumerate(lines) if (p := python_parse(line)) is not None}
    assert got == expected

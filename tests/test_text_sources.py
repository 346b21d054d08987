import os

import pytest

from botsight.plans.context import DetectionInputs
from botsight.sources import tables as T
from fixtures import DICTIONARY, FLAGGED, LOG


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return folder


def test_text_inputs_give_the_same_features(spark, scratch_dir):
    # The same made-up fixtures as plain text files: headerless CSV lookups and a raw log.
    dictionary = _write(os.path.join(scratch_dir, "dict"), "ops.txt",
                        [f"{op},{idx},extra" for _, op, idx, _ in DICTIONARY])
    flagged = _write(os.path.join(scratch_dir, "flagged"), "flags.txt", [f"{d},{a}" for d, a in FLAGGED])
    log = _write(os.path.join(scratch_dir, "log"), "part-0.log", LOG)
    ops = T.read_op_codes_text(spark, dictionary)
    assert {(r["op_id"], r["actor_idx"]) for r in ops.where("line_no = 6").collect()} == {("5300101", 1)}
    flags = T.read_flagged_text(spark, flagged).collect()
    assert " p2" in {r["actor_id"] for r in flags}
    ctx = DetectionInputs(spark, action_log=T.read_log_text(spark, log), op_codes=ops,
                          flagged=T.read_flagged_text(spark, flagged))
    rows = {r["actor_id"]: r for r in ctx.features.collect()}
    assert set(rows) == {"p1", "p2"}
    assert rows["p1"]["rates"] == pytest.approx([0.5, 0.5, 1.0, 0.5, 0.0])


def test_strict_parsing_fails_on_malformed_actor_fields(spark):
    from botsight.operators import dictionary as D
    from botsight.operators import parse as PA
    from fixtures import dictionary_frame, log_frame
    dictionary = D.load_op_dictionary(dictionary_frame(spark))
    clean = log_frame(spark, LOG[:15])
    assert PA.parse_action_log(clean, dictionary, strict=True).count() == 15
    with pytest.raises(Exception, match="malformed log line"):
        PA.parse_action_log(log_frame(spark), dictionary, strict=True).collect()

"""The operation dictionary: which argument holds the actor, and vector slots."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..constants import LOGIN_OP, LOGOUT_OP


class DictionaryError(ValueError):
    """The dictionary cannot drive the job, e.g. it lacks the login code."""


def load_op_dictionary(op_codes: DataFrame) -> DataFrame:
    """One row per op: the position in force, its vector slot and line count.

    The line with the highest ``line_no`` is in force.  ``feature_idx`` is
    the 0-based rank of ``op_id`` in binary string order, so slots have no
    gaps.  The dictionary is bounded (a few hundred ops, it does not grow
    with the log), so the global window runs over a tiny table.
    """
    per_op = op_codes.groupBy("op_id").agg(
        F.max_by("actor_idx", "line_no").alias("actor_idx"),
        F.max_by("op_name", "line_no").alias("op_name"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    slot = F.row_number().over(Window.orderBy("op_id")) - 1
    return per_op.select(
        "op_id",
        F.col("actor_idx").cast("int").alias("actor_idx"),
        slot.cast("int").alias("feature_idx"),
        "n_lines",
        "op_name",
    )


def dictionary_conflicts(op_codes: DataFrame) -> DataFrame:
    """Every line of an op listed more than once, marking the line in force."""
    per_op = op_codes.groupBy("op_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max("line_no").alias("last_line_no"),
    ).where(F.col("n_lines") > 1)
    return (op_codes.join(per_op, "op_id", "inner")
            .select("line_no", "op_id", "actor_idx", "n_lines",
                    (F.col("line_no") == F.col("last_line_no")).alias("in_force")))


@dataclass(frozen=True)
class DictionaryInfo:
    """Facts about the dictionary that shape the plan."""

    n_ops: int
    has_login: bool
    has_logout: bool


def inspect_dictionary(dictionary: DataFrame) -> DictionaryInfo:
    """One small aggregate over the loaded dictionary (not over the log)."""
    row = dictionary.agg(
        F.count(F.lit(1)).alias("n"),
        F.max((F.col("op_id") == LOGIN_OP).cast("int")).alias("login"),
        F.max((F.col("op_id") == LOGOUT_OP).cast("int")).alias("logout"),
    ).first()
    return DictionaryInfo(int(row["n"]), bool(row["login"]), bool(row["logout"]))


def localize(dictionary: DataFrame) -> tuple[DataFrame, DictionaryInfo]:
    """The dictionary as a local table, with its facts.

    It lists the game's operations, one slot of every feature vector each, and
    does not grow with the log.  Joins with a local table need no hint: Spark knows its size.
    """
    rows = dictionary.toArrow()
    ops = set(rows["op_id"].to_pylist())
    info = DictionaryInfo(len(rows), LOGIN_OP in ops, LOGOUT_OP in ops)
    return dictionary.sparkSession.createDataFrame(rows, dictionary.schema), info


def require_session_ops(info: DictionaryInfo) -> None:
    """Fail early: without login and logout codes no actor-day can qualify."""
    missing = [code for code, ok in ((LOGIN_OP, info.has_login), (LOGOUT_OP, info.has_logout)) if not ok]
    if missing:
        raise DictionaryError(f"operation dictionary lacks session op(s): {', '.join(missing)}")


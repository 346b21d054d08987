"""Short action sequences of play sessions, and those typical of flagged ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..constants import LOGIN_OP, LOGOUT_OP
from .ranking import global_rank
from .sessions import first_copies

SEQUENCE_LENGTHS = (2, 3, 4)
# Events ordered together in one window; how many there are changes no result.
BLOCK_EVENTS = 100_000
# Events per task: a longer log gets more tasks, not larger ones.
TASK_EVENTS = 500_000


def tasks_for(n_events: int) -> int:
    """How many tasks share that many events."""
    return n_events // TASK_EVENTS + 1


def placed_events(lines: DataFrame, parts: int | None = None) -> DataFrame:
    """Each actor's events in order, numbered over all actors: ``place`` has no gaps.

    The order comes from a range-partitioned sort, so a bot that writes a tenth of
    all lines is spread over as many tasks as its events need.
    """
    events = first_copies(lines, parts).select("actor_id", "ts", "line_id", "op_id")
    return global_rank(events, [F.col(c) for c in ("actor_id", "ts", "line_id")], "place", parts)


def session_sequences(placed: DataFrame, lengths: tuple[int, ...] = SEQUENCE_LENGTHS, block_events: int = BLOCK_EVENTS) -> DataFrame:
    """(login_line_id, ops): the distinct runs of neighbouring actions within each play session.

    Events are dealt to blocks of neighbouring places.  The first events of a block also
    close the block before, so no run is cut; the session open at a block's start
    comes from one row per actor and block.
    """
    parts = tasks_for(placed.count())
    index = F.floor((F.col("place") - 1) / block_events)
    overlap = (F.pmod(F.col("place") - 1, F.lit(block_events)) < max(lengths) - 1) & (index > 0)
    blocks = placed.withColumn("own", index).withColumn(
        "block", F.explode(F.when(overlap, F.array(F.col("own"), F.col("own") - 1)).otherwise(F.array("own"))))
    is_session = F.col("op_id").isin(LOGIN_OP, LOGOUT_OP)
    mark = F.when(is_session, F.struct("place", "line_id", "op_id"))
    order = Window.partitionBy("actor_id", "block").orderBy("place")
    blocks = blocks.repartition(parts, "actor_id", "block")
    blocks = blocks.withColumns({"action": F.when(~is_session, F.col("op_id")), "mark": mark})
    following = {f"next_{i}": F.lead("action", i).over(order) for i in range(1, max(lengths))}
    blocks = blocks.withColumns({**following, "open": F.last("mark", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))})
    blocks = blocks.where("block = own AND action IS NOT NULL")

    before = Window.partitionBy("actor_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = placed.groupBy("actor_id", index.alias("block")).agg(F.max(mark).alias("last"))
    carried = carried.select("actor_id", "block", F.last("last", ignorenulls=True).over(before).alias("carried")).where("carried IS NOT NULL")
    blocks = blocks.join(carried, ["actor_id", "block"], "left").withColumn("open", F.coalesce("open", "carried"))

    steps = [F.col("action"), *[F.col(name) for name in following]]
    # A sum of texts is null as soon as one step is missing.
    runs = [F.concat(*[part for step in steps[:n] for part in (F.lit(" "), step)][1:]) for n in lengths]
    found = blocks.where(F.col("open.op_id") == LOGIN_OP).select(
        F.col("open.line_id").alias("login_line_id"), F.explode(F.array_compact(F.array(*runs))).alias("ops"))
    return found.repartition(parts, "login_line_id").distinct()


def typical_sequences(placed: DataFrame, flagged: DataFrame, min_share: float = 0.05, min_ratio: float = 2.0) -> DataFrame:
    """Sequences held by at least ``min_share`` of the flagged sessions and ``min_ratio`` times the share of the others.

    A session is flagged when its actor is on the list for the day of the login.
    """
    pairs = flagged.select("day", "actor_id").distinct().withColumn("flagged", F.lit(True))
    logins = placed.where(F.col("op_id") == LOGIN_OP).select(F.col("line_id").alias("login_line_id"), "actor_id", F.to_date("ts").alias("day"))
    sessions = logins.join(pairs, ["day", "actor_id"], "left").select("login_line_id", F.coalesce("flagged", F.lit(False)).alias("flagged"))
    counts = (F.count_if("flagged").alias("n_flagged"), F.count_if(~F.col("flagged")).alias("n_other"))
    total = sessions.agg(*counts).first()

    def share(column):
        return F.col(column) / F.lit(total[column]) if total[column] else F.lit(0.0)

    found = session_sequences(placed).join(sessions, "login_line_id").groupBy("ops").agg(*counts)
    found = found.withColumns({"flagged_share": share("n_flagged"), "other_share": share("n_other")})
    return found.where((F.col("flagged_share") >= min_share) & (F.col("flagged_share") >= min_ratio * F.col("other_share")))

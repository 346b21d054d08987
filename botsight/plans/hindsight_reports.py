"""Reports on what earlier runs knew, each a function of (spark, data_dir)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..constants import FLAGGED_LABEL, NORMAL_LABEL
from ..operators import curves as CV
from ..operators import features as FT
from ..operators import hindsight as HS
from ..operators import models as M
from ..operators import sessions as S
from ..sources import tables as T
from .context import DetectionInputs
from .model_reports import KEY, materialized


def stale_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actor-days that earlier exports held as normal and that were flagged since: their runs' models need new training."""
    runs = T.read_model_scores(spark, T.table_path(data_dir, "model_scores")).select("run_id").distinct()
    # A run id is the time of its export; others, like 30 February, name none.
    written = F.regexp_replace("run_id", "^([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})$", "$1-$2-$3 $4:$5:$6")
    runs = runs.where(F.length("run_id") == 14).withColumn("at", written.try_cast("timestamp_ntz"))
    exports = [(r["run_id"], r["at"]) for r in runs.where("at IS NOT NULL").orderBy("at").collect()]  # one row a run
    entries = T.read_flag_entries(spark, T.table_path(data_dir, "flag_entries"))
    return HS.stale_labels(DetectionInputs(spark, data_dir).parsed, entries, exports)


def week_start(day) -> F.Column:
    """The Monday of a date's or timestamp's week."""
    day = F.to_date(day)
    return F.date_sub(day, F.weekday(day))


BACKTEST_SCHEMA = "week_start date, n_train bigint, n_train_flagged bigint, n_scored bigint, n_flagged bigint, area_roc double"


def backtest_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a model trained on what was known each Monday ranks the plugin users of that week.

    A week trains on the lines received and flags entered before its Monday, and is judged by all
    lines and flags.  The log is parsed once, into totals split by the week in which their lines came.
    """
    ctx = DetectionInputs(spark, data_dir)
    ctx.require_session_ops()
    flags = HS.first_flags(T.read_flag_entries(spark, T.table_path(data_dir, "flag_entries")))

    def examples(totals: DataFrame, counts) -> DataFrame:
        """Unit-length features of the kept actor-days; a flag counts if ``counts`` holds for it."""
        activity = S.positive_activity(S.activity_from_ops(HS.merged_totals(totals), ctx.dictionary))
        rated = FT.normalize(FT.with_rates(activity, ctx.n_ops)).join(flags, list(KEY), "left")
        label = F.when(F.col("flagged_at").isNotNull() & counts, FLAGGED_LABEL).otherwise(NORMAL_LABEL)
        return rated.select(*KEY, "features", label.alias("label"))

    def counted(rows: DataFrame) -> tuple[int, int]:
        return tuple(rows.agg(F.count("*"), F.count_if(F.col("label") == FLAGGED_LABEL)).first())

    report, scores = [], []
    with materialized(HS.totals_by_receipt(ctx.parsed, F.date_add(week_start("received_at"), 7))) as totals:
        with materialized(examples(totals, F.lit(True)).withColumn("week_start", week_start("day"))) as judged:
            for monday in sorted(r[0] for r in judged.select("week_start").distinct().collect()):  # one row a week
                week = judged.where(F.col("week_start") == F.lit(monday))
                with materialized(examples(totals.where(F.col("known") <= F.lit(monday)), F.col("flagged_at") < F.lit(monday).cast("timestamp_ntz"))) as train:
                    (n_train, n_train_flagged), (n_scored, n_flagged) = counted(train), counted(week)
                    report.append((monday, n_train, n_train_flagged, n_scored, n_flagged))
                    if 0 < n_train_flagged < n_train and 0 < n_flagged < n_scored:
                        scores.append(M.score(M.fit("logistic", train), week, "logistic").select("week_start", "label", "score"))
            weeks = spark.createDataFrame(report, BACKTEST_SCHEMA.rpartition(",")[0])
            if not scores:
                return weeks.withColumn("area_roc", F.lit(None).cast("double"))
            # The area is the same whichever class is the positive one.
            areas = CV.score_metrics(reduce(DataFrame.unionByName, scores), ["week_start"]).select("week_start", "area_roc")
            return weeks.join(areas, "week_start", "left").checkpoint()

"""The detection job's chain of DataFrames over one set of inputs.

``DetectionInputs`` reads the inputs once and builds each stage lazily on
first use, so a report that needs only the parsed events never plans the
models, and one that needs several stages shares their plans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..constants import LOG_YEAR
from ..operators import dictionary as D
from ..operators import features as FT
from ..operators import parse as PA
from ..operators import sessions as S
from ..sources import tables as T

FEATURE_COLUMNS = ("actor_id", "day", "online_hours", "is_flagged", "label", "rates")


class DetectionInputs:
    """Raw inputs and the stages derived from them.

    Either give a ``data_dir`` holding ``action_log``, ``op_codes`` and
    ``flagged_players`` parquet tables, or pass DataFrames directly.  Given
    ``events`` (actor_id, day, ts, op_id) replace the parsed log, so the
    feature stages also run on events that never were log lines.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None = None, *,
                 action_log: DataFrame | None = None, op_codes: DataFrame | None = None,
                 flagged: DataFrame | None = None, events: DataFrame | None = None,
                 year: int | None = LOG_YEAR, on_missing_day: str = "error"):
        self.spark = spark
        self.data_dir = data_dir
        self._action_log = action_log
        self._op_codes = op_codes
        self._flagged = flagged
        self._events = events
        self.year = year
        self.on_missing_day = on_missing_day

    def _path(self, name: str) -> str:
        if self.data_dir is None:
            raise ValueError(f"no DataFrame given for {name} and no data_dir")
        return T.table_path(self.data_dir, name)

    @cached_property
    def action_log(self) -> DataFrame:
        return self._action_log if self._action_log is not None else T.read_action_log(self.spark, self._path("action_log"))

    @cached_property
    def op_codes(self) -> DataFrame:
        return self._op_codes if self._op_codes is not None else T.read_op_codes(self.spark, self._path("op_codes"))

    @cached_property
    def flagged(self) -> DataFrame:
        return self._flagged if self._flagged is not None else T.read_flagged(self.spark, self._path("flagged_players"))

    @cached_property
    def _localized(self) -> tuple[DataFrame, D.DictionaryInfo]:
        return D.localize(D.load_op_dictionary(self.op_codes))

    @cached_property
    def dictionary(self) -> DataFrame:
        """The dictionary in force, as a local table."""
        return self._localized[0]

    @cached_property
    def dictionary_info(self) -> D.DictionaryInfo:
        return self._localized[1]

    def require_session_ops(self) -> None:
        D.require_session_ops(self.dictionary_info)

    def validate(self) -> None:
        """Check the stored inputs' schemas, then the dictionary's session codes."""
        if self.data_dir is not None:
            checks = ((self._action_log, "action_log", T.ACTION_LOG_SCHEMA),
                      (self._op_codes, "op_codes", T.OP_CODES_SCHEMA),
                      (self._flagged, "flagged_players", T.FLAGGED_SCHEMA))
            for given, name, schema in checks:
                if given is None:
                    T.require_columns(self.spark, self._path(name), schema)
        self.require_session_ops()

    @property
    def n_ops(self) -> int:
        return self.dictionary_info.n_ops

    @cached_property
    def classified(self) -> DataFrame:
        return PA.classify_lines(self.action_log, self.dictionary, self.year)

    @cached_property
    def parsed(self) -> DataFrame:
        """Parsed lines with their lineage columns (source, received_at, line)."""
        return self.classified.where(F.col("reason").isNull()).drop("reason")

    @cached_property
    def events(self) -> DataFrame:
        if self._events is not None:
            return self._events
        return self.parsed.select(*PA.EVENT_COLUMNS)

    def with_lines(self, action_log: DataFrame) -> "DetectionInputs":
        """The same dictionary and flagged list over other raw lines."""
        other = DetectionInputs(self.spark, self.data_dir, action_log=action_log,
                                op_codes=self.op_codes, flagged=self.flagged,
                                year=self.year, on_missing_day=self.on_missing_day)
        other.__dict__["_localized"] = self._localized
        return other

    def with_events(self, events: DataFrame) -> "DetectionInputs":
        """The same dictionary and flagged list over another set of events."""
        other = DetectionInputs(self.spark, self.data_dir, action_log=self._action_log,
                                op_codes=self.op_codes, flagged=self.flagged, events=events,
                                year=self.year, on_missing_day=self.on_missing_day)
        other.__dict__["_localized"] = self._localized
        return other

    @cached_property
    def quarantine(self) -> DataFrame:
        return (self.classified.where(F.col("reason").isNotNull())
                .select("line_id", "source", "reason", "line"))

    @cached_property
    def activity(self) -> DataFrame:
        return S.daily_activity(self.events, self.dictionary)

    @cached_property
    def positive(self) -> DataFrame:
        return S.positive_activity(self.activity)

    @cached_property
    def rated(self) -> DataFrame:
        """Positive actor-days with dense ``counts`` and ``rates``."""
        self.require_session_ops()
        return FT.with_rates(self.positive, self.n_ops)

    @cached_property
    def labelled(self) -> DataFrame:
        """Rated actor-days with ``is_flagged`` and ``label``."""
        return FT.attach_labels(self.rated, self.flagged, self.on_missing_day)

    @cached_property
    def features(self) -> DataFrame:
        """The labelled feature table of the job."""
        return self.labelled.select(*FEATURE_COLUMNS)

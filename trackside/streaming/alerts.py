"""Order-dependent alerts for delayed trains and inactive boards.

Messages don't arrive in snapshot order, so both jobs first aggregate with a watermark, which
emits each snapshot time once and in order. They then combine the result with the state carried
over from earlier micro-batches. Log rows and state rows are committed atomically, so a retry
neither duplicates nor loses an alert.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    first,
    lag,
    lead,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from trackside.functions.times import MINUTE_S, plus_seconds, seconds_between
from trackside.operators.parsing import (
    explode_board_entries,
    explode_board_counts,
    with_header,
)
from trackside.schemas import (
    DEPARTURE,
    INSTANT,
    INT,
    LATE_THRESHOLD_S,
    TEXT,
    make_struct,
)
from trackside.scratch import cached
from trackside.sources.batch_log import BatchLog
from trackside.sources.tables import KeyedTable
from trackside.streaming.live_tables import compact_periodically
from trackside.streaming.runtime import (
    PROCESSING_TIME_TRIGGER,
    EVENT_TIME,
    LATENESS_S,
    Trigger,
    for_each_batch,
    apply_watermark,
)

_LOGGED, _CARRIED = "logged", "carried"


class _StatefulBatchLog:
    """A batch log that stores each batch's output together with the state for the next batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._log = BatchLog(spark, path, schema, divided_by="part")

    def logged(self) -> DataFrame:
        return self._log.read(part=_LOGGED)

    def carried_into(self, batch_id: int) -> DataFrame:
        return self._log.read(batch_id - 1, _CARRIED)

    def carried_now(self) -> DataFrame:
        return self.carried_into(self._log.latest() + 1)

    def write(self, df: DataFrame, batch_id: int) -> None:
        self._log.write(df.select(*self._log.schema.names, "part"), batch_id)
        # A retry of this batch needs the previous batch's state; older state can be deleted.
        for expired_folder in self._log.folders(batch_id - 2, _CARRIED):
            self._log.discard(expired_folder)


class DelayAlerts:
    """Raises an alert when a departure's delay reaches a threshold, and clears it at a lower one.

    Delays between the two thresholds leave the state unchanged, which prevents flapping. An alert
    for a train that departs late is never cleared; with ``forget_after_s``, it expires that long
    after its last reading. Alert state is stored in a table partitioned by listed date. Each
    micro-batch reads only the dates it contains and upserts only the departures it contains.
    """

    _DEPARTURE = ("id", "vehicle", "timedep")
    _ACTION = make_struct(
        id=TEXT,
        vehicle=TEXT,
        timedep=INSTANT,
        timestamp=INSTANT,
        action=TEXT,
        delaydep=INT,
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        raise_at_s: int = LATE_THRESHOLD_S,
        clear_at_s: int = 180,
        forget_after_s: int | None = None,
        lateness_s: int = LATENESS_S,
    ) -> None:
        self._journal = _StatefulBatchLog(spark, f"{path}/log", self._ACTION)
        self._states = KeyedTable(
            spark,
            f"{path}/states",
            self._ACTION,
            self._DEPARTURE,
            "service_date",
            col("timedep"),
        )
        self._raise_at_s = raise_at_s
        self._clear_at_s = clear_at_s
        self._forget_after_s = forget_after_s
        self._lateness_s = lateness_s

    def start(
        self,
        messages: DataFrame,
        checkpoint: str,
        trigger: Trigger = PROCESSING_TIME_TRIGGER,
    ) -> StreamingQuery:
        """Start appending alert actions to the log."""
        columns = ["timestamp", "id", "vehicle", "listed_at", "delay_s"]
        delay = col("delaydep")
        action = when(delay >= self._raise_at_s, "raised").when(
            delay <= self._clear_at_s, "cleared"
        )
        readings = (
            apply_watermark(
                explode_board_entries(messages, columns, [DEPARTURE]),
                columns,
                self._lateness_s,
            )
            .withColumnRenamed("listed_at", "timedep")
            .groupBy(*self._DEPARTURE, "timestamp", EVENT_TIME)
            .agg(F.max("delay_s").alias("delaydep"))
            .withColumn("action", action)
            .filter(col("action").isNotNull())
            .select(*self._ACTION.names)
        )
        return for_each_batch(readings, self._advance, checkpoint, trigger)

    def read(self) -> DataFrame:
        """Return the log of all alerts raised and cleared so far."""
        return self._journal.logged()

    def open_alerts(self) -> DataFrame:
        """Return the departures with an open alert, each with its latest confirming reading."""
        states = self._states.read()
        max_timestamp = states.agg(F.max("timestamp")).scalar()
        return states.filter(
            self._is_open(struct("action", "timestamp"), max_timestamp)
        ).drop("action")

    def _is_open(self, state: Column, as_of: Column) -> Column:
        is_raised = state["action"].eqNullSafe("raised")
        if self._forget_after_s is None:
            return is_raised
        return is_raised & (
            plus_seconds(state["timestamp"], self._forget_after_s) >= as_of
        )

    def _advance(self, readings: DataFrame, batch_id: int) -> None:
        departure_window = Window.partitionBy(*self._DEPARTURE).orderBy("timestamp")
        previous_state = lag(struct("action", "timestamp")).over(departure_window)
        is_raised = col("action") == "raised"
        is_transition = col("is_new") & (
            is_raised != self._is_open(previous_state, col("timestamp"))
        )
        is_last = lead("action").over(departure_window).isNull()
        should_store = is_last & (is_raised | ~first("is_new").over(departure_window))
        parts = array_compact(
            array(when(is_transition, _LOGGED), when(should_store, _CARRIED))
        )
        with cached(readings):
            stored_states = self._states.read(self._states.dates_of(readings))
            stored_states = stored_states.join(
                readings, list(self._DEPARTURE), "left_semi"
            )
            output_df = (
                readings.withColumn("is_new", lit(True))
                .unionByName(
                    stored_states.filter(is_raised).withColumn("is_new", lit(False))
                )
                .withColumn("parts", parts)
                .withColumn("part", explode("parts"))
            )
            self._journal.write(output_df, batch_id)
        self._states.upsert(self._journal.carried_into(batch_id + 1))
        compact_periodically(self._states, batch_id)


class SilenceAlerts:
    """Detects gaps longer than ``silence_s`` in the messages from a station's board.

    An empty board counts as activity. The current time is the latest snapshot time of any station.
    """

    _GAP = make_struct(id=TEXT, direction=TEXT, silent_from=INSTANT, resumed_at=INSTANT)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        silence_s: int = 180,
        lateness_s: int = LATENESS_S,
    ) -> None:
        self._journal = _StatefulBatchLog(spark, path, self._GAP)
        self._silence_s = silence_s
        self._lateness_s = lateness_s

    def start(
        self,
        messages: DataFrame,
        checkpoint: str,
        trigger: Trigger = PROCESSING_TIME_TRIGGER,
    ) -> StreamingQuery:
        """Start monitoring board activity."""
        headers = with_header(messages, "timestamp", "id", count_entries=True)
        # A window is too short to contain a reportable gap, so its min and max timestamps suffice.
        window = F.window(EVENT_TIME, f"{min(MINUTE_S, self._silence_s)} seconds")
        activity = (
            apply_watermark(
                headers.select("*", explode_board_counts()),
                ["id", "entries"],
                self._lateness_s,
            )
            .groupBy("id", "direction", window)
            .agg(
                F.min("timestamp").alias("active_from"),
                F.max("timestamp").alias("silent_from"),
            )
            .drop("window")
        )
        return for_each_batch(activity, self._advance, checkpoint, trigger)

    def read(self) -> DataFrame:
        """Return all gaps so far.

        An ongoing gap has a null ``resumed_at`` and is measured up to the latest snapshot time.
        """
        last_activity = self._journal.carried_now()
        max_timestamp = last_activity.agg(F.max("silent_from")).scalar()
        return (
            self._journal.logged()
            .unionByName(last_activity)
            .withColumn(
                "silent_s",
                seconds_between("silent_from", coalesce("resumed_at", max_timestamp)),
            )
            .filter(col("silent_s") > self._silence_s)
        )

    def _advance(self, activity: DataFrame, batch_id: int) -> None:
        board_window = Window.partitionBy("id", "direction").orderBy("silent_from")
        part = when(col("resumed_at").isNull(), _CARRIED).when(
            seconds_between("silent_from", "resumed_at") > self._silence_s, _LOGGED
        )
        gaps = (
            activity.unionByName(
                self._journal.carried_into(batch_id), allowMissingColumns=True
            )
            .withColumn("resumed_at", lead("active_from").over(board_window))
            .withColumn("part", part)
        )
        self._journal.write(gaps.filter(col("part").isNotNull()), batch_id)

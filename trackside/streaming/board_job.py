"""The main streaming job, which loads board messages into the keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds, when
from pyspark.sql.streaming import StreamingQuery

from trackside.functions.times import MINUTE_S
from trackside.operators.pairing import deduplicate_entries, pair_deduplicated_entries
from trackside.operators.parsing import preparse, find_rejects
from trackside.operators.upserts import find_rejected_writes, deduplicate_writes
from trackside.schemas import (
    BOARD_KEY,
    BOOLEAN,
    INSTANT,
    INT,
    MESSAGE,
    SHARED_STRUCT,
    SIDE_STRUCT,
    TEXT,
    extended,
    make_struct,
)
from trackside.scratch import cached
from trackside.sources.batch_log import BatchLog
from trackside.sources.tables import Table
from trackside.sources.topics import is_end_record
from trackside.streaming.open_minutes import (
    MinuteWindowBuffer,
    seen_before,
    get_timestamped_entries,
)
from trackside.streaming.runtime import (
    PROCESSING_TIME_TRIGGER,
    LATENESS_S,
    Trigger,
    for_each_batch,
)

_REJECT_SCHEMA = extended(MESSAGE, direction=TEXT, entry_no=INT, reason=TEXT)
_BEST_ENTRY_SCHEMA = extended(
    SHARED_STRUCT,
    direction=TEXT,
    side=make_struct(
        is_listed=BOOLEAN, **{field.name: field.dataType for field in SIDE_STRUCT}
    ),
    loaded_at_df=INSTANT,
    loaded_at=INSTANT,
)


def start_board_job(
    messages: DataFrame,
    table: Table,
    rejects_path: str,
    checkpoint: str,
    lateness_s: int = LATENESS_S,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    pairs_at_once: bool = False,
) -> StreamingQuery:
    """Pair entries from a message stream into ``table``, writing rejects to ``rejects_path``.

    Each message is read and parsed once. Entries are deduplicated and buffered until both
    directions are ``lateness_s`` past their minute window. The whole window is then paired, so
    each key is written once with its final values. A board that arrives after its window has
    closed is rejected as ``late``.

    With ``pairs_at_once``, a pair is written by the micro-batch that completes it, and rewritten
    while its window remains buffered. Unmatched entries are written one minute after the allowed
    lateness has elapsed.

    Restarting with the same ``checkpoint`` restores the source offsets and the buffered entries.
    Retrying a micro-batch is idempotent.
    """
    spark = messages.sparkSession
    buffer_path = f"{checkpoint}/waiting"
    loader = _MicroBatchLoader(
        spark, table, rejects_path, buffer_path, lateness_s, pairs_at_once
    )
    return for_each_batch(messages, loader.load, f"{checkpoint}/rows", trigger)


class _MicroBatchLoader:
    """Parses, buffers, pairs and upserts each micro-batch of the main job."""

    def __init__(
        self,
        spark: SparkSession,
        table: Table,
        rejects_path: str,
        buffer_path: str,
        lateness_s: int,
        pairs_at_once: bool,
    ) -> None:
        retention_s = MINUTE_S if pairs_at_once else 0
        self._minutes = MinuteWindowBuffer(
            spark, buffer_path, _BEST_ENTRY_SCHEMA, lateness_s, retention_s
        )
        self._rejects = BatchLog(spark, rejects_path, _REJECT_SCHEMA)
        self._table = table
        self._pairs_at_once = pairs_at_once

    def load(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_closed_s = self._minutes.progress(batch_id - 1).closed_s()
        is_late = seen_before(previous_closed_s)
        with cached(preparse(batch_df, is_late)) as parsed_messages:
            self._rejects.write(
                find_rejects(parsed_messages.filter(~is_end_record()), is_late),
                batch_id,
            )
            new_entries = get_timestamped_entries(parsed_messages).filter(~is_late)
            entries = self._minutes.advance(
                batch_id,
                lambda buffered: deduplicate_entries(new_entries, earlier=buffered),
                _get_watermark_limit_s(batch_df),
            )
        entries = entries.dropna(subset=BOARD_KEY)
        progress = self._minutes.progress(batch_id)
        if self._pairs_at_once:
            should_emit_unmatched = seen_before(progress.watermark_s - MINUTE_S)
            self._table.upsert(
                pair_deduplicated_entries(entries, should_emit_unmatched)
            )
        elif progress.closed_s() > previous_closed_s:
            self._table.upsert(
                pair_deduplicated_entries(
                    entries.filter(seen_before(progress.closed_s()))
                )
            )


def _get_watermark_limit_s(batch_df: DataFrame) -> int | None:
    """Return the watermark of an upstream ``LateMessageSplitter``, or None if there is no splitter.

    This caps the job's watermark, so that no window closes before the splitter has closed it.
    """
    if "watermark_at" not in batch_df.columns:
        return None
    limit = when(is_end_record(), col("appended_at")).otherwise(col("watermark_at"))
    return batch_df.agg(F.max(unix_seconds(limit))).first()[0] or 0


def start_table_sink(
    writes: DataFrame,
    table: Table,
    rejects_path: str,
    checkpoint: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
) -> StreamingQuery:
    """Upsert a stream of ``BOARD_WRITE`` rows, writing those without a key to ``rejects_path``.

    With a ``versioned_board_table``, neither duplicates nor delivery order affect the result.
    """
    reject_log = BatchLog(
        writes.sparkSession, rejects_path, find_rejected_writes(writes).schema
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        reject_log.write(find_rejected_writes(batch_df), batch_id)
        table.upsert(deduplicate_writes(batch_df))

    return for_each_batch(writes, upsert_batch, checkpoint, trigger)

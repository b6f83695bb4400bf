"""Backfill the board table from retained messages in a single batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from trackside.operators.pairing import board_rows
from trackside.operators.parsing import explode_board_entries, preparse, find_rejects
from trackside.scratch import cached
from trackside.sources.batch_log import BatchLog
from trackside.sources.tables import Table


def backfill(
    messages: DataFrame, table: Table, rejects_path: str, clock: Column | None = None
) -> None:
    """Upsert the rows parsed from ``messages`` and log the rejects as one batch per run.

    The table may be empty or populated. Replayed rows overwrite existing ones and no keys are
    deleted, so a rerun changes only the processing timestamps, which come from ``clock`` if given.
    """
    with cached(preparse(messages)) as parsed_df:
        rejected_df = find_rejects(parsed_df)
        BatchLog(messages.sparkSession, rejects_path, rejected_df.schema).write(
            rejected_df
        )
        table.upsert(board_rows(explode_board_entries(parsed_df), clock))

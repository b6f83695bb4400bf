"""Process small groups in batches to avoid the overhead of one Python call per group."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def map_whole_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to tables of complete groups, sorted by the non-null numeric column ``key``.

    Each table holds at most one Arrow batch plus one group, so the caller must limit group sizes.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            keys = batch[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or (
                pending and pending[-1][key][0].as_py() != keys[-1]
            ):
                yield from func(
                    pa.Table.from_batches([*pending, batch[:last_group_start]])
                )
                pending = []
            pending.append(batch[last_group_start:])
        if pending:
            yield from func(pa.Table.from_batches(pending))

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )

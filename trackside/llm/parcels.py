"""Codecs that pack many small records into one row per bucket.

One Spark row per word costs several times the size of the text itself. Instead, each task groups
its records by bucket and emits one packed row per bucket, with each field serialized as a binary
array. Spark shuffles these rows by ``bucket``. The bucket count is chosen to keep buckets small,
and tasks pre-aggregate records by key before packing, so hot keys do not cause skew.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import SparkSession

from trackside.llm.arrays import change_mask, argsort_hashes, run_bounds
from trackside.llm.blocks import TextBlock, binary_array
from trackside.session import shuffle_partitions

# Target amount of input text per bucket: about a million words.
TEXT_BYTES_PER_BUCKET = 6 << 20


def bucket_count(spark: SparkSession, text_bytes: int) -> int:
    """Return a bucket count sized for one record per word, at least two per shuffle partition."""
    return max(2 * shuffle_partitions(spark), text_bytes // TEXT_BYTES_PER_BUCKET)


def assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Bucket 64-bit hashes into equal ranges, so that sorted hashes are also sorted by bucket."""
    shift = np.uint64(32)
    return (((hashes >> shift) * np.uint64(n_buckets)) >> shift).view(np.int64)


class RecordCodec:
    """Packs and unpacks records using a schema of field names and NumPy dtypes."""

    def __init__(self, **fields: DTypeLike) -> None:
        self._fields = fields
        self.schema = ", ".join(["bucket long", *[f"{name} binary" for name in fields]])

    def pack(self, buckets: np.ndarray, *columns: np.ndarray) -> pa.Table:
        """Pack records into one row per bucket, preserving their order within each bucket."""
        order = argsort_hashes(buckets.byteswap().view(np.uint64))
        sorted_buckets = buckets[order]
        starts, _ = run_bounds(change_mask(sorted_buckets))
        bounds = np.append(starts, len(order))
        packed = {
            name: binary_array(column.astype(dtype, copy=False)[order], bounds)
            for (name, dtype), column in zip(self._fields.items(), columns, strict=True)
        }
        return pa.table({"bucket": sorted_buckets[starts], **packed})

    def unpack(self, table: pa.Table) -> list[np.ndarray]:
        """Unpack all records in the table into one array per field."""
        return [
            TextBlock(table[name]).data.view(dtype)
            for name, dtype in self._fields.items()
        ]


class CompressedRecordCodec:
    """Like ``RecordCodec``, for records of small or frequent values that compress to a few bytes.

    Records are byte-shuffled before compression: all first bytes, then all second bytes, and so on.
    """

    schema = "bucket long, size long, planes binary"

    def __init__(self, **fields: DTypeLike) -> None:
        self._record = np.dtype(list(fields.items()))

    def pack(self, buckets: np.ndarray, *columns: np.ndarray) -> pa.Table:
        """Pack records into one row per bucket. The input must be sorted by bucket."""
        records = np.rec.fromarrays(columns, self._record)
        planes = np.frombuffer(records, np.uint8).reshape(-1, self._record.itemsize).T
        starts, ends = run_bounds(change_mask(buckets))
        compress = pa.Codec("zstd", 1).compress
        # Use one frame per byte plane, so each is entropy-coded with its own byte frequencies.
        payloads = [
            b"".join(map(compress, planes[:, start:end].copy()))
            for start, end in zip(starts, ends, strict=True)
        ]
        columns = [buckets[starts], ends - starts, pa.array(payloads, pa.binary())]
        return pa.table(columns, names=["bucket", "size", "planes"])

    def unpack(self, table: pa.Table) -> list[np.ndarray]:
        """Unpack all records in the table into one array per field."""
        sizes = table["size"].to_pylist()
        width = self._record.itemsize
        codec = pa.Codec("zstd")
        records = np.empty((sum(sizes), width), np.uint8)
        offset = 0
        for size, payload in zip(sizes, table["planes"], strict=True):
            planes = np.frombuffer(
                codec.decompress(payload.as_buffer(), size * width), np.uint8
            )
            records[offset : offset + size] = planes.reshape(width, size).T
            offset += size
        return [records.view(self._record)[name].ravel() for name in self._record.names]

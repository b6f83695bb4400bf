"""Counts keyed by 64-bit hash, stored as sorted arrays in files that workers memory-map."""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping, Sequence
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from trackside.llm.arrays import (
    GOLDEN_RATIO_64,
    HashGroups,
    change_mask,
    mix64,
    run_bounds,
)
from trackside.llm.parcels import assign_buckets

_MOUNTED_SCHEME = "file"


class HashArrayStore:
    """Lookup tables on shared storage. Each is a subfolder with one Arrow file per hash range.

    Each entry takes eight bytes: the hash in the high bits, and in the low bits an index into the
    file's small dictionary of count combinations. With a million hashes, about 50 bits remain for
    the hash, giving a false positive rate of about one in a billion for absent keys.

    On a mounted file system the files are memory-mapped in place. Otherwise, Spark copies them to
    each executor once. Either way, workers on the same machine share one copy in the page cache.
    """

    def __init__(self, folder: str, buckets: int, tag: str) -> None:
        """``folder`` must have a URI scheme. ``tag`` keeps subfolder names unique on an executor."""
        self.folder = folder.rstrip("/")
        self.buckets = buckets
        self.tag = tag
        uri = urlparse(self.folder)
        self._mounted_at = uri.path if uri.scheme == _MOUNTED_SCHEME else None
        self._mapped: dict[tuple[str, int], dict[str, np.ndarray]] = {}

    def _subfolder(self, table: str) -> str:
        return f"{table}-{self.tag}"

    def _stretched(self, keys: np.ndarray) -> np.ndarray:
        """Rescale the keys to drop the high bits already implied by their bucket."""
        return keys * np.uint64(self.buckets)

    def path(self, table: str) -> str:
        """Return the table's folder, which must exist before the table is written."""
        return f"{self.folder}/{self._subfolder(table)}"

    def write(
        self,
        table: str,
        bucket: int,
        keys: np.ndarray,
        counts: Mapping[str, np.ndarray],
    ) -> None:
        """Write a bucket's sorted keys and counts atomically, so that task retries are safe."""
        combination_hashes = GOLDEN_RATIO_64
        for column in counts.values():
            combination_hashes = mix64(combination_hashes + column.astype(np.uint64))
        codes = pa.array(combination_hashes).dictionary_encode().indices.to_numpy()
        frequencies = np.bincount(codes)
        row_by_code = np.empty(len(frequencies), np.int64)
        row_by_code[codes] = np.arange(len(codes))
        entries = self._stretched(keys) & ~_combination_mask(
            frequencies
        ) | codes.astype(np.uint64)
        entries.sort(kind="stable")
        arrays = {"uses": frequencies} | {
            name: array[row_by_code] for name, array in counts.items()
        }
        arrays = {
            name: array.astype(np.min_scalar_type(array.max()))
            for name, array in arrays.items()
        }
        arrays["entries"] = entries
        list_arrays = [
            pa.LargeListArray.from_arrays([0, len(array)], array)
            for array in arrays.values()
        ]
        batch = pa.record_batch(list_arrays, names=list(arrays))
        if self._mounted_at:
            fs, folder = LocalFileSystem(), self._mounted_at
        else:
            fs, folder = FileSystem.from_uri(self.folder)
        folder = f"{folder}/{self._subfolder(table)}"
        temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as out, pa.ipc.new_file(
            out, batch.schema
        ) as writer:
            writer.write_batch(batch)
        fs.move(temp_path, f"{folder}/{bucket}.arrow")

    def distribute(self, spark: SparkSession, tables: Sequence[str]) -> None:
        """Make the tables available to workers. They must be fully written first."""
        for table in [] if self._mounted_at else tables:
            spark.sparkContext.addFile(self.path(table), recursive=True)

    def columns(self, table: str, bucket: int) -> dict[str, np.ndarray]:
        """Return a bucket's ``entries``, count combinations and their frequencies (``uses``).

        The result is empty if the bucket has no file.
        """
        if (table, bucket) not in self._mapped:
            folder = f"{self._mounted_at or SparkFiles.getRootDirectory()}/{self._subfolder(table)}"
            if not os.path.isdir(folder):
                raise FileNotFoundError(f"This machine does not see {self.folder}")
            path, arrays = f"{folder}/{bucket}.arrow", {}
            if os.path.exists(path):
                with pa.memory_map(path) as source:
                    batch = pa.ipc.open_file(source).get_batch(0)
                arrays = {
                    name: batch[name].values.to_numpy() for name in batch.column_names
                }
            self._mapped[table, bucket] = arrays
        return self._mapped[table, bucket]

    def lookup(self, table: str, keys: HashGroups, names: Sequence[str]) -> np.ndarray:
        """Return one row per name in ``names``, with each distinct key's value, or 0 if absent.

        The keys are sorted, so the searches make a single forward pass over each file.
        """
        values = np.zeros((len(names), len(keys.keys)), np.int64)
        buckets = assign_buckets(keys.keys, self.buckets)
        for low, high in zip(*run_bounds(change_mask(buckets)), strict=True):
            if arrays := self.columns(table, int(buckets[low])):
                entries = arrays["entries"]
                code_mask = _combination_mask(arrays["uses"])
                search_keys = self._stretched(keys.keys[low:high]) & ~code_mask
                codes = (
                    entries[np.searchsorted(entries[:-1], search_keys)] ^ search_keys
                )
                hits = np.flatnonzero(codes <= code_mask)
                codes = codes[hits].view(np.int64)
                for row, name in zip(values, names, strict=True):
                    row[low:high][hits] = arrays[name][codes]
        return values


def _combination_mask(combinations: np.ndarray) -> np.uint64:
    return np.uint64((1 << len(combinations).bit_length()) - 1)

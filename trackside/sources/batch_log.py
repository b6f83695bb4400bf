"""An append-only Parquet log of numbered batches, each committed atomically."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from trackside.scratch import write_parquet
from trackside.sources.files import Folder

_COMMITS_DIR = "_commits"
_BATCH_GLOB = "batch=*/attempt=*"
_MAX_CONCURRENT_COMMIT_READS = 16


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


class Batch(NamedTuple):
    """A batch's directory, partition values (``parts``) and writer-defined metadata (``notes``).

    If the metadata extends that of an earlier batch, ``continues`` is that parent batch's number.
    """

    number: int
    folder: str
    parts: list[str]
    notes: Any = None
    continues: int | None = None


class BatchLog:
    """A single-writer log of batches stored in ``<path>/batch=<number>``.

    Each write attempt gets its own directory. A batch is committed once a small file in
    ``_commits`` references that directory, so a crash leaves no partial batch, even on an object
    store. If ``divided_by`` is set, batches are partitioned into subdirectories by that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        divided_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.folder = Folder(spark, path)
        self._divided_by = divided_by
        self._own_folders: set[str] = set()

    def latest(self) -> int:
        """Return the highest committed batch number, or -1 if the log is empty.

        Batch numbers are contiguous from 0, so an exponential search avoids listing a large log.
        """
        upper = 0
        while self._has(upper):
            upper = 2 * upper + 1
        return (
            bisect_left(range(upper), True, upper // 2, key=lambda n: not self._has(n))
            - 1
        )

    def batch(self, number: int) -> Batch | None:
        """Return the batch with this number, or None if it has not been committed."""
        if not self._has(number):
            return None
        return Batch(**json.loads(self.folder.read_text(f"{_COMMITS_DIR}/{number}")))

    def chain(self, number: int | None) -> list[Batch]:
        """Return a batch and its ancestors, linked by ``continues``, oldest first."""
        batch = None if number is None else self.batch(number)
        return [*self.chain(batch.continues), batch] if batch else []

    def write(self, df: DataFrame, number: int | None = None, notes: Any = None) -> int:
        """Append a batch and return its number, which defaults to the next available one.

        Writing an already committed number is a no-op, so micro-batch retries are idempotent.
        """
        number = self.latest() + 1 if number is None else number
        if self.batch(number):
            # A stateful stream commits its state only when the micro-batch is consumed.
            df.write.format("noop").mode("append").save()
        else:
            self.commit(self.stage(df, number)._replace(notes=notes))
        return number

    def stage(self, df: DataFrame, number: int) -> Batch:
        """Write a batch's files. They stay uncommitted until the result is passed to ``commit``."""
        # The letter prefix stops Spark from inferring a numeric partition value.
        attempt_id = f"x{uuid.uuid4().hex}"
        batch_dir = f"batch={number}/attempt={attempt_id}"
        partition_columns = [self._divided_by] if self._divided_by else []
        if self.folder.renames_atomically():
            write_parquet(df, self.folder / f"_{attempt_id}", partition_columns)
            self.folder.rename(f"_{attempt_id}", batch_dir)
        else:
            write_parquet(df, self.folder / batch_dir, partition_columns)
        self._own_folders.add(batch_dir)
        partitions = [
            path.rpartition("=")[2] for path in self.folder.glob(f"{batch_dir}/*=*")
        ]
        return Batch(number, batch_dir, partitions)

    def commit(self, batch: Batch) -> None:
        """Commit a staged batch. Fails if another writer has already committed its number."""
        if batch.number > 0 and not self._has(batch.number - 1):
            raise ValueError(
                f"{self.folder.path} lacks batch {batch.number - 1};"
                " a stream's output and its checkpoint must be started together"
            )
        self.folder.write_text(
            f"{_COMMITS_DIR}/{batch.number}", json.dumps(batch._asdict())
        )

    def folder_of(self, batch: Batch, part: str | None = None) -> str:
        """Return the relative directory of a batch, or of one of its partitions."""
        return (
            batch.folder
            if part is None
            else f"{batch.folder}/{self._divided_by}={part}"
        )

    def folders(self, number: int | None = None, part: str | None = None) -> list[str]:
        """List committed directories, optionally filtered by batch number and partition."""
        batches = self._all_batches() if number is None else [self.batch(number)]
        return [
            self.folder_of(batch, part)
            for batch in batches
            if batch and (part is None or part in batch.parts)
        ]

    def stored_parts(self) -> list[str]:
        """List all partition directories in storage, including those from failed attempts."""
        return self.folder.glob(f"{_BATCH_GLOB}/{self._divided_by}=*")

    def read(self, number: int | None = None, part: str | None = None) -> DataFrame:
        """Read committed rows, optionally filtered by batch number and partition."""
        return self.read_folders(self.folders(number, part))

    def read_folders(self, names: Sequence[str]) -> DataFrame:
        """Read the rows in the given subdirectories."""
        if not names:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*[self.folder / name for name in names]).select(
            *self.schema.names
        )

    def stream(self, part: str | None = None) -> DataFrame:
        """Stream rows starting from the first batch, with at-least-once delivery.

        The file source relies on file listings. It sees complete batches if directory renames are
        atomic. On an object store it may see partial batches while they are being written.
        """
        self.folder.create()
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        partition_glob = f"{_BATCH_GLOB}/{self._divided_by}={part}"
        return reader.parquet(
            self.folder.path if part is None else self.folder / partition_glob
        )

    def discard(self, name: str) -> bool:
        """Delete a subdirectory only if this instance wrote it. Return whether it was deleted."""
        if "/".join(name.split("/")[:2]) not in self._own_folders:
            return False
        self.folder.remove(name)
        return True

    def _all_batches(self) -> list[Batch | None]:
        with ThreadPoolExecutor(_MAX_CONCURRENT_COMMIT_READS) as pool:
            return list(pool.map(self.batch, range(self.latest() + 1)))

    def _has(self, number: int) -> bool:
        return self.folder.has(f"{_COMMITS_DIR}/{number}")

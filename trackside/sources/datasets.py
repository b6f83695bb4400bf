"""Parquet input datasets for plans. Each is a file or directory, ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trackside import schemas
from trackside.operators.polling import build_run_requests
from trackside.sources.api import RecordedApi
from trackside.sources.files import Folder

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20
# Board documents compress about 20x, so this many compressed bytes justify a separate task.
_JSON_TASK_BYTES = 256 << 10
_STREAMED_BYTES_PER_CORE = 256 << 20


@dataclass(frozen=True)
class Dataset:
    """A named input with a declared schema.

    Set ``spread_by`` for datasets that contain JSON. Parsing costs far more than reading, so a
    dataset with too few input splits to use all cores is first repartitioned by these columns.
    """

    name: str
    schema: StructType
    spread_by: tuple[str, ...] = ()

    def path(self, data_dir: str) -> str:
        """Return the dataset's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def scan(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read all rows without repartitioning."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read all rows, repartitioning for parallelism if needed."""
        return self._spread(self.scan(spark, data_dir), data_dir)

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Stream all rows in micro-batches of bounded size, in no particular order."""
        max_bytes = _STREAMED_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        reader = spark.readStream.schema(self.schema).option(
            "maxBytesPerTrigger", max_bytes
        )
        # The streaming file source accepts a directory or a glob, but not a plain file path.
        return self._spread(
            reader.parquet(f"{data_dir}/{{{self.name}}}.parquet"), data_dir
        )

    def _spread(self, df: DataFrame, data_dir: str) -> DataFrame:
        if not self.spread_by:
            return df
        num_files, size = Folder(df.sparkSession, self.path(data_dir)).usage()
        num_tasks = min(
            size // _JSON_TASK_BYTES, df.sparkSession.sparkContext.defaultParallelism
        )
        num_splits = max(num_files, size // _MIN_SPLIT_BYTES + 1)
        return (
            df.repartition(num_tasks, *self.spread_by)
            if num_tasks >= 2 * num_splits
            else df
        )


STATION_LIST = Dataset("station_list", schemas.STATION_LIST)
RESPONSES = Dataset("poll_responses", schemas.POLL_RESPONSE, spread_by=("response_id",))
MESSAGES = Dataset("board_messages", schemas.MESSAGE, spread_by=schemas.MESSAGE_ID)
HISTORY = Dataset("board_history", schemas.BOARD_ROW)
WRITES = Dataset("board_writes", schemas.BOARD_WRITE)


def load_recorded_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, RecordedApi]:
    """Return the requests of all logged runs and a ``RecordedApi`` that replays their responses."""
    requests = build_run_requests(
        STATION_LIST.read(spark, data_dir), RESPONSES.scan(spark, data_dir)
    )
    return requests, RecordedApi(RESPONSES.read(spark, data_dir))

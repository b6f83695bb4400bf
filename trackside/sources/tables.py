"""Keyed tables backed by Cassandra, or by date-partitioned Parquet if no database is available."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, unix_micros, when
from pyspark.sql.types import StructType

from trackside.functions.times import in_time_range, utc_date
from trackside.operators.upserts import WRITE_PREFERENCE
from trackside.schemas import BOARD_KEY, BOARD_ROW, LONG, extended
from trackside.session import small_task_settings, temporary_settings
from trackside.sources.batch_log import Batch, BatchLog


class Table(Protocol):
    """A table with upsert semantics: a written row replaces the stored row with the same key."""

    def upsert(self, df: DataFrame) -> object:
        """Insert or replace the rows in ``df``, which must have unique keys."""

    def read(self) -> DataFrame:
        """Read the current rows."""


def cluster_by_time(
    df: DataFrame, date_col: str, timestamp_col: Column | str
) -> DataFrame:
    """Rebalance by date and sort by time, for few output files and narrow row group time ranges."""
    return df.hint("rebalance", date_col).sortWithinPartitions(date_col, timestamp_col)


class Layout(NamedTuple):
    """A table's directories. Only ``overlapping`` ones share keys, and only within ``span_us``."""

    separate: list[str]
    overlapping: list[str]
    span_us: tuple[int, int]


class _Layer(NamedTuple):
    """One upsert's files in one date partition, with the time range of the entire upsert."""

    date: str
    first_us: int
    last_us: int
    folder: str


def _find_overlaps(layers: Iterable[_Layer]) -> Iterator[tuple[_Layer, _Layer]]:
    """Yield ``(earlier, layer)`` for each layer that overlaps an earlier one on the same date."""
    latest_ending = None
    for layer in sorted(layers):
        same_date = latest_ending is not None and latest_ending.date == layer.date
        if same_date and layer.first_us <= latest_ending.last_us:
            yield latest_ending, layer
        if not same_date or layer.last_us > latest_ending.last_us:
            latest_ending = layer


def _build_layout(layers: Sequence[_Layer]) -> Layout:
    overlaps = list(_find_overlaps(layers))
    overlapping_dirs = {layer.folder for pair in overlaps for layer in pair}
    first_us = min((later.first_us for _, later in overlaps), default=0)
    last_us = max(
        (min(earlier.last_us, later.last_us) for earlier, later in overlaps), default=0
    )
    disjoint_dirs = {layer.folder for layer in layers} - overlapping_dirs
    return Layout(sorted(disjoint_dirs), sorted(overlapping_dirs), (first_us, last_us))


def _build_commit(
    batch: Batch, layers: list[_Layer], replaced_dates: set[str], chain: list[Batch]
) -> Batch:
    """Build a commit that adds ``layers`` to ``chain`` and drops old layers of ``replaced_dates``.

    Earlier commits' layer lists are merged in until the next is more than twice as long as the
    merged list. With n layers, each is listed about log n times and a reader opens about log n
    commits.
    """
    while chain and (replaced_dates or len(chain[-1].notes) <= 2 * len(layers)):
        *chain, parent = chain
        parent_layers = map(_Layer._make, parent.notes)
        layers = [
            *(layer for layer in parent_layers if layer.date not in replaced_dates),
            *layers,
        ]
    return batch._replace(notes=layers, continues=chain[-1].number if chain else None)


class KeyedTable:
    """A merge-on-read Parquet table partitioned by ``date_col``, the UTC date of ``timestamp_col``.

    Upserts only append files, so their cost is proportional to the new rows. Reads deduplicate by
    key only where upserts overlap in time. Everything else, such as consecutive minutes written
    by a stream, is a plain scan. Run ``compact`` on a partition once it has stopped changing.

    ``timestamp_col`` must be determined by the key. Deduplication keeps the row that ranks highest
    on the SQL expressions in ``preference``, breaking ties by latest write. Dates are passed as
    ISO strings.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        date_col: str,
        timestamp_col: Column,
        preference: Sequence[str] = (),
    ) -> None:
        self._log = BatchLog(
            spark, path, extended(schema, batch=LONG), divided_by=date_col
        )
        self._columns = schema.names
        self._key = key
        self._date_name = date_col
        self._date = utc_date(timestamp_col).alias(date_col)
        self._instant = timestamp_col
        self.preference = preference

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace the rows in ``df``, which must have unique keys."""
        self.replace_dates([], df)

    def replace_dates(
        self, dates: Iterable[str], df: DataFrame, base_version: int | None = None
    ) -> None:
        """Atomically clear the given date partitions and upsert ``df``.

        If ``df`` was read from this table, pass that ``version`` as ``base_version``. The commit
        then fails instead of overwriting rows that another writer has added since.
        """
        version = self.version() if base_version is None else base_version
        replaced_dates = set(dates)
        time_range = Observation()
        timestamp_us = unix_micros(self._instant)
        bounds = F.min(timestamp_us).alias("first_us"), F.max(timestamp_us).alias(
            "last_us"
        )
        dated_df = df.select(*self._columns, self._date).observe(time_range, *bounds)
        clustered_df = cluster_by_time(dated_df, self._date_name, self._instant)
        with temporary_settings(df.sparkSession, small_task_settings(df.sparkSession)):
            batch = self._log.stage(clustered_df, version + 1)
        if not batch.parts and not replaced_dates:
            self._log.discard(batch.folder)
            return
        folders = {date: self._log.folder_of(batch, date) for date in batch.parts}
        added = [
            _Layer(date, **time_range.get, folder=folder)
            for date, folder in folders.items()
        ]
        self._log.commit(
            _build_commit(batch, added, replaced_dates, self._log.chain(version))
        )

    def version(self) -> int:
        """Return the latest commit number, or -1 for a new table."""
        return self._log.latest()

    def dates(self) -> list[str]:
        """List the non-empty date partitions."""
        return sorted({layer.date for layer in self._layers()})

    def dates_of(self, df: DataFrame) -> list[str]:
        """List the distinct partition dates of the rows in ``df``."""
        return [
            row[0] for row in df.select(self._date.cast("string")).distinct().collect()
        ]

    def read(self, dates: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot, optionally limited to ``dates``. Later writes do not affect it."""
        return self._read_with_batches(self._layers(dates)).select(*self._columns)

    def layout(self) -> Layout:
        """Return the current layout with full paths, for readers that do not use this class."""
        *groups, span_us = _build_layout(self._layers())
        return Layout(
            *[[self._log.folder / name for name in group] for group in groups], span_us
        )

    def read_changes(self, since_version: int) -> DataFrame:
        """Read current rows with the ``action`` since that version: inserted, replaced or kept."""
        action = (
            when(col("batch") <= since_version, "kept")
            .when(col("first_batch") <= since_version, "replaced")
            .otherwise("inserted")
        )
        df = self._read_with_batches(self._layers())
        return df.select(*self._columns, action.alias("action"))

    def compact(self, dates: Iterable[str] | None = None) -> None:
        """Rewrite each partition written by multiple upserts as a single layer of large files."""
        version = self.version()
        layer_counts = Counter(layer.date for layer in self._layers(dates))
        if dates_to_compact := [
            date for date, count in layer_counts.items() if count > 1
        ]:
            self.replace_dates(dates_to_compact, self.read(dates_to_compact), version)

    def vacuum(self) -> list[str]:
        """Delete superseded directories written by this instance and return the paths of the rest.

        This invalidates DataFrames that were read before those directories were superseded.
        """
        superseded = set(self._log.stored_parts()) - {
            layer.folder for layer in self._layers()
        }
        remaining = [name for name in sorted(superseded) if not self._log.discard(name)]
        return [self._log.folder / name for name in remaining]

    def _layers(self, dates: Iterable[str] | None = None) -> list[_Layer]:
        commits = self._log.chain(self.version())
        layers = [_Layer(*layer) for commit in commits for layer in commit.notes]
        selected_dates = (
            {layer.date for layer in layers} if dates is None else set(dates)
        )
        return [layer for layer in layers if layer.date in selected_dates]

    def _read_with_batches(self, layers: Sequence[_Layer]) -> DataFrame:
        """Read current rows, with the ``batch`` that wrote each and its key's ``first_batch``."""
        layout = _build_layout(layers)
        if not layout.overlapping:
            return self._scan(layout.separate)
        df = self._scan(layout.overlapping)
        in_overlap = in_time_range(self._instant, *layout.span_us)
        return (
            self._scan(layout.separate)
            .unionByName(df.filter(~in_overlap))
            .unionByName(self._winners(df.filter(in_overlap)))
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        return self._log.read_folders(folders).withColumn("first_batch", col("batch"))

    def _winners(self, df: DataFrame) -> DataFrame:
        sort_order = [
            F.expr(expr).desc_nulls_last() for expr in (*self.preference, "batch")
        ]
        window = Window.partitionBy(*self._key).orderBy(*sort_order)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked_df = df.withColumns(
            {
                "first_batch": F.min("batch").over(full_window),
                "choice": row_number().over(window),
            }
        )
        return ranked_df.filter("choice = 1").drop("choice")


def board_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the Parquet board table, partitioned by snapshot date, with last-write-wins upserts."""
    return KeyedTable(
        spark, path, BOARD_ROW, BOARD_KEY, "snapshot_date", col("timestamp")
    )


def versioned_board_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open a board table that keeps the highest ``batch_id`` per key, regardless of write order."""
    schema = extended(BOARD_ROW, batch_id=LONG)
    timestamp = col("timestamp")
    return KeyedTable(
        spark, path, schema, BOARD_KEY, "snapshot_date", timestamp, WRITE_PREFERENCE
    )


@dataclass(frozen=True)
class CassandraTable:
    """The board table in Cassandra. Requires the Spark Cassandra connector on the classpath.

    Hosts and credentials come from the session's ``spark.cassandra.*`` settings or ``options``.
    """

    spark: SparkSession
    keyspace: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    source: str = "org.apache.spark.sql.cassandra"

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace the rows in ``df``. Every Cassandra write is an upsert."""
        writer = df.select(*BOARD_ROW.names).write.format(self.source)
        writer.options(**self._options()).mode("append").save()

    def read(self) -> DataFrame:
        """Read the current rows."""
        df = self.spark.read.format(self.source).options(**self._options()).load()
        return df.select(*BOARD_ROW.names)

    def create_statement(self) -> str:
        """Return the CQL ``CREATE TABLE`` statement."""
        columns = "".join(
            f"  {column.name} {column.dataType.simpleString().replace('string', 'text')},\n"
            for column in BOARD_ROW
        )
        return (
            f"CREATE TABLE IF NOT EXISTS {self.keyspace}.{self.name} (\n"
            f"{columns}  PRIMARY KEY ({', '.join(BOARD_KEY)})\n)"
        )

    def _options(self) -> dict[str, str]:
        return {"keyspace": self.keyspace, "table": self.name, **self.options}


def open_board_table(spark: SparkSession, uri: str) -> Table:
    """Open a board table from a ``cassandra://<keyspace>/<table>`` URI or a Parquet path."""
    parts = urlsplit(uri)
    if parts.scheme == "cassandra":
        return CassandraTable(spark, parts.netloc, parts.path.strip("/"))
    return board_table(spark, uri)

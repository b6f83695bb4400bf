"""Serve the board table to SQL clients."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession

from trackside.functions.times import DAY_S, MICROS_PER_S, utc_date
from trackside.schemas import BOARD_KEY, BOARD_ROW
from trackside.session import PARQUET_TIMESTAMPS, temporary_settings
from trackside.sources.tables import KeyedTable, cluster_by_time

_COLUMNS = ", ".join(BOARD_ROW.names)
_VERSION_PROPERTY = "trackside.edition"

# Dashboard query for recent rows. The date predicate enables partition pruning.
ROWS_SINCE_SQL = f"""
SELECT {_COLUMNS}
FROM IDENTIFIER(:by_date)
WHERE snapshot_date >= date_from_unix_date(:since_day) AND timestamp > timestamp_micros(:since_us)
"""

# Monitoring query for checking that each station's data is being ingested.
STATION_TOTALS_SQL = """
SELECT id, count(*) AS observations, count(timearr, timedep) AS paired,
       coalesce(sum(delayarr), 0) AS delayarr_sum_s, coalesce(sum(delaydep), 0) AS delaydep_sum_s,
       max(timestamp) AS last_seen
FROM IDENTIFIER(:table)
GROUP BY id
"""

_LATEST_SNAPSHOT_SQL = """
SELECT unix_micros(max(timestamp))
FROM IDENTIFIER(:by_date)
WHERE snapshot_date = (SELECT max(snapshot_date) FROM IDENTIFIER(:by_date))
"""


def publish_table(df: DataFrame, name: str, path: str) -> None:
    """Write board rows to the new directory ``path`` and register them in the catalog as ``name``.

    ``name`` exposes the 21 board columns. Files are partitioned by date, so a ``timestamp`` range
    filter reads no rows from other dates. ``<name>_by_date`` also exposes ``snapshot_date``;
    filtering on it prunes other partitions before their files are listed.

    Both names are views. Republishing points them at the new version and drops the previous one
    from the catalog without deleting its files.
    """
    spark = df.sparkSession
    new_table = f"{name}_{uuid.uuid4().hex}"
    dated = df.select(*BOARD_ROW.names, utc_date("timestamp").alias("snapshot_date"))
    with temporary_settings(spark, PARQUET_TIMESTAMPS):
        writer = cluster_by_time(dated, "snapshot_date", "timestamp").write
        writer.saveAsTable(new_table, "parquet", partitionBy="snapshot_date", path=path)
    exists = spark.catalog.tableExists(name)
    old_table = exists and dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(
        _VERSION_PROPERTY
    )
    spark.sql(f"CREATE OR REPLACE VIEW {name}_by_date AS SELECT * FROM {new_table}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{_VERSION_PROPERTY}' = '{new_table}')"
        f" AS SELECT {_COLUMNS} FROM {new_table}"
    )
    if old_table:
        spark.sql(f"DROP TABLE IF EXISTS {old_table}")


class CatalogTable:
    """A Parquet board table exposed as a catalog view that reflects every committed upsert.

    The view reads the table's files directly and is redefined atomically after each upsert.
    """

    def __init__(self, spark: SparkSession, table: KeyedTable, name: str) -> None:
        self._spark = spark
        self._table = table
        self._name = name
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {self._current_rows()}")

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df`` into the table and refresh the view."""
        self._table.upsert(df)
        self._spark.sql(f"ALTER VIEW {self._name} AS {self._current_rows()}")

    def read(self) -> DataFrame:
        """Read the table through the view that clients query."""
        return self._spark.table(self._name)

    def _current_rows(self) -> str:
        disjoint, overlapping, (first_us, last_us) = self._table.layout()
        null_cols = [
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in BOARD_ROW
        ]
        selects = [f"SELECT {', '.join(null_cols)} WHERE false"]
        if disjoint:
            selects.append(f"SELECT {_COLUMNS} FROM {_parquet_source_sql(disjoint)}")
        if overlapping:
            source = _parquet_source_sql(overlapping)
            in_overlap = (
                f"BETWEEN timestamp_micros({first_us}) AND timestamp_micros({last_us})"
            )
            batch_id = (
                "bigint(regexp_extract(_metadata.file_path, '.*/batch=([0-9]+)/'))"
            )
            order_by = ", ".join(
                f"{term} DESC" for term in (*self._table.preference, "batch")
            )
            window = f"PARTITION BY {', '.join(BOARD_KEY)} ORDER BY {order_by}"
            candidates = f"SELECT *, {batch_id} AS batch FROM {source} WHERE timestamp {in_overlap}"
            ranked = (
                f"SELECT *, row_number() OVER ({window}) AS choice FROM ({candidates})"
            )
            selects.append(
                f"SELECT {_COLUMNS} FROM {source} WHERE timestamp NOT {in_overlap}"
            )
            selects.append(f"SELECT {_COLUMNS} FROM ({ranked}) WHERE choice = 1")
        return " UNION ALL ".join(selects)


def _parquet_source_sql(paths: Sequence[str]) -> str:
    """Build a SQL table reference that reads the given Parquet directories with a single glob."""
    root = commonprefix(paths).rpartition("/")[0]
    relative_paths = ",".join(path.removeprefix(f"{root}/") for path in paths)
    return f"parquet.`{root}/{{{relative_paths}}}`"


def query_recent(
    spark: SparkSession, name: str, statement: str = ROWS_SINCE_SQL, span_s: int = DAY_S
) -> DataFrame:
    """Run a SQL ``statement`` over the ``span_s`` seconds up to the table's latest snapshot.

    The statement can use the parameters ``:table`` and ``:by_date`` (the two view names),
    ``:since_day`` (epoch days) and ``:since_us`` (epoch microseconds). They are bound as literals,
    so Spark can use them for pruning.
    """
    view_names = {"table": name, "by_date": f"{name}_by_date"}
    (latest_us,) = spark.sql(_LATEST_SNAPSHOT_SQL, view_names).first()
    since_us = (latest_us or 0) - span_s * MICROS_PER_S
    since_day = since_us // (DAY_S * MICROS_PER_S)
    return spark.sql(
        statement, view_names | {"since_day": since_day, "since_us": since_us}
    )

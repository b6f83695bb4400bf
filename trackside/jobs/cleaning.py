"""Write a cleaned copy of the board table for reporting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    get,
    row_number,
    sort_array,
    struct,
    when,
)

from trackside.functions.labels import (
    normalize_label,
    normalize_platform,
    is_assigned_platform,
)
from trackside.functions.times import DAY_S, utc_date, within_seconds
from trackside.operators.skew import SkewAwareLookup
from trackside.reports.stations import station_versions
from trackside.reports.table_health import PLAUSIBLE_DELAYS_S
from trackside.schemas import BOARD_ROW, LISTED_TIME_COLUMNS, STATION_DESCRIPTION
from trackside.scratch import write_and_reload


def clean_history(history: DataFrame, path: str) -> DataFrame:
    """Normalize train ids, platforms and station attributes, then write and return the result.

    Implausible delays and listed times are set to null, and ``repaired`` lists the changed columns.
    Cleaned rows are written to ``<path>/collided=false``. If normalization creates duplicate keys,
    the row whose train id was already normalized is kept, or else the one with the smallest
    original train id. The other rows are written unchanged to ``collided=true``.
    """
    exprs = _cleaning_expressions()
    key_window = Window.partitionBy("timestamp", "id", exprs["vehicle"])
    dedup_window = key_window.orderBy(exprs["vehicle"] != col("vehicle"), "vehicle")
    output_cols = {
        name: when(col("collided"), col(name)).otherwise(exprs[name])
        for name in BOARD_ROW.names
        if name in exprs
    }
    changed = [
        when(~value.eqNullSafe(col(name)), name) for name, value in output_cols.items()
    ]
    df = (
        _with_station_version(history)
        .withColumn("collided", row_number().over(dedup_window) > 1)
        .withColumns(output_cols | {"repaired": array_compact(array(*changed))})
        .select(*BOARD_ROW.names, "repaired", "collided")
    )
    return (
        write_and_reload(df, path, partition_by=["collided"])
        .filter("NOT collided")
        .drop("collided")
    )


def _cleaning_expressions() -> dict[str, Column]:
    platform = normalize_platform(col("platform"))
    version = col("version")
    station_cols = {
        name: when(version.isNull(), col(name)).otherwise(version[name])
        for name in STATION_DESCRIPTION
    }
    range_checks = {
        name: within_seconds("timestamp", name, DAY_S) for name in LISTED_TIME_COLUMNS
    }
    for name in ("delayarr", "delaydep"):
        range_checks[name] = col(name).between(*PLAUSIBLE_DELAYS_S)
    return {
        "vehicle": normalize_label(col("vehicle")),
        "platform": when(is_assigned_platform(platform), platform),
        **station_cols,
        **{name: when(in_range, col(name)) for name, in_range in range_checks.items()},
    }


def _with_station_version(history: DataFrame) -> DataFrame:
    """Add ``version``: station attributes as of the row's date; null before the first version."""
    # A station has at most one version per day.
    versions = sort_array(
        collect_list(struct("valid_from", *STATION_DESCRIPTION)), asc=False
    )
    lookup = SkewAwareLookup(
        station_versions(history).groupBy("id").agg(versions.alias("versions")), ["id"]
    )
    eligible = F.filter(
        "versions", lambda version: version["valid_from"] <= utc_date("timestamp")
    )
    return (
        lookup.join_to(history, "left")
        .withColumn("version", get(eligible, 0))
        .drop("versions")
    )

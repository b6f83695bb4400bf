"""Station reports: directory, change history and station list validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lag,
    lead,
    lit,
    lower,
    row_number,
    stack,
    struct,
    trim,
    unix_micros,
    when,
)

from trackside.functions.labels import is_valid_position
from trackside.functions.times import utc_date
from trackside.operators.skew import SkewAwareLookup
from trackside.schemas import STATION_DESCRIPTION
from trackside.scratch import materialize


def station_directory(history: DataFrame) -> DataFrame:
    """Return the latest name and position of every polled, origin or destination station."""
    station_cols = ("id", *STATION_DESCRIPTION)
    station_structs = [
        struct(
            *[col(name + suffix).alias(name) for name in station_cols], lit(not suffix)
        )
        for suffix in ("", "arr", "dep")
    ]
    last_seen_desc = (-unix_micros("last_seen")).alias("age")
    name_candidate = when(col("name").isNotNull(), struct(last_seen_desc, "name"))
    position_candidate = when(
        is_valid_position(col("locationx"), col("locationy")),
        struct(last_seen_desc, "locationx", "locationy"),
    )
    return (
        history.select(
            "timestamp", inline(array(*station_structs)).alias(*station_cols, "polled")
        )
        .filter(col("id").isNotNull())
        .groupBy(*station_cols, "polled")
        .agg(count("*").alias("mentions"), F.max("timestamp").alias("last_seen"))
        .groupBy("id")
        .agg(
            F.min(name_candidate)["name"].alias("name"),
            F.min(position_candidate)["locationx"].alias("locationx"),
            F.min(position_candidate)["locationy"].alias("locationy"),
            F.max("polled").alias("polled"),
            F.sum("mentions").alias("mentions"),
        )
    )


def station_versions(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each station's name and position.

    Uses each day's most frequent description, so a one-off misspelling does not create a version.
    """
    description = struct(*STATION_DESCRIPTION).alias("description")
    most_frequent = F.min(struct(-col("count"), description))["description"]
    date_window = Window.partitionBy("id").orderBy("valid_from")
    return (
        history.dropna(subset=["name"])
        .filter(col("locationx").isNotNull() & col("locationy").isNotNull())
        .groupBy("id", utc_date("timestamp").alias("valid_from"), *STATION_DESCRIPTION)
        .count()
        .groupBy("id", "valid_from")
        .agg(most_frequent.alias("description"))
        .withColumn("day_before", lag("description").over(date_window))
        .filter(~col("description").eqNullSafe(col("day_before")))
        .select(
            "id",
            row_number().over(date_window).alias("version_no"),
            "description.*",
            "valid_from",
            lead("valid_from").over(date_window).alias("valid_to"),
        )
    )


def station_list_audit(station_list: DataFrame, history: DataFrame) -> DataFrame:
    """Find invalid or duplicate entries in the hand-edited station lists and suggest correct ids.

    A ``finding`` is ``blank``, ``misspelled_id`` (case or spaces), ``name_for_id`` or ``unknown``,
    or ``repeated`` for a valid id that is duplicated within a list. ``suggested_id`` is null
    unless exactly one station matches.
    """

    def normalize(column: str) -> Column:
        return lower(trim(column))

    directory = materialize(station_directory(history).select("id", "name"))
    known_ids = directory.select(
        col("id").alias("station_id"), lit(True).alias("is_known")
    )
    stack_args = (
        lit("misspelled_id"),
        normalize("id"),
        lit("name_for_id"),
        normalize("name"),
    )
    unambiguous_id = when(F.min("id") == F.max("id"), F.min("id"))
    spellings = (
        directory.select("id", stack(lit(2), *stack_args).alias("mistake", "spelling"))
        .filter(col("spelling") != "")
        .groupBy("spelling")
        .agg(F.min("mistake").alias("mistake"), unambiguous_id.alias("meant_id"))
    )
    entries = station_list.groupBy("poller_id", "station_id").agg(
        count("*").alias("entries")
    )
    entries = SkewAwareLookup(known_ids, ["station_id"]).join_to(entries, "left")
    entries = entries.withColumn("spelling", coalesce(normalize("station_id"), lit("")))
    finding = (
        when(col("spelling") == "", "blank")
        .when(col("is_known").isNull(), coalesce("mistake", lit("unknown")))
        .when(col("entries") > 1, "repeated")
    )
    suggested_id = when(col("is_known").isNull(), col("meant_id")).alias("suggested_id")
    return (
        SkewAwareLookup(spellings, ["spelling"])
        .join_to(entries, "left")
        .select(
            "poller_id", "station_id", "entries", finding.alias("finding"), suggested_id
        )
        .filter(col("finding").isNotNull())
    )

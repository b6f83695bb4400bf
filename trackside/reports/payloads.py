"""Reports on the topic's raw message payloads, including fields not stored in the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    struct,
    unix_seconds,
    when,
)

from trackside.functions.casts import is_number
from trackside.functions.documents import undeclared_fields
from trackside.functions.times import MINUTE_S, format_local_time, utc_offset_s
from trackside.operators.ordering import with_overlapping_periods
from trackside.operators.pairing import JOIN_KEY, with_minute
from trackside.operators.parsing import explode_board_entries
from trackside.operators.stops import EVENT_KEY
from trackside.schemas import ARRIVAL, BOARD_DOCUMENT, BOARD_KEY, MESSAGE_ID

DISPLAY_ZONE = "Europe/Paris"


def cast_audit(messages: DataFrame) -> DataFrame:
    """Count payload numbers that cast cleanly, are truncated or become null, with examples."""
    field_mapping = {"timestamp": "timestamp", "delay": "delay_s", "time": "listed_at"}
    entries = explode_board_entries(
        messages, [*field_mapping.values(), *[f"{name}_text" for name in field_mapping]]
    )
    cast_results = [
        struct(
            lit(name).alias("field_name"),
            col(f"{name}_text").alias("text"),
            col(typed_col).isNotNull().alias("converts"),
        )
        for name, typed_col in field_mapping.items()
    ]
    raw_value = col("text")
    cast_status = (
        when(col("converts"), when(raw_value.contains("."), "cut").otherwise("ok"))
        .when(raw_value.isNull(), "missing")
        .when(is_number("text"), "out_of_range")
        .otherwise("not_a_number")
    )
    # Count by raw value first: that uses a hash aggregation, whereas min() on strings needs a sort.
    return (
        entries.select("direction", inline(array(*cast_results)))
        .groupBy("direction", "field_name", "text", "converts")
        .count()
        .groupBy("direction", "field_name", cast_status.alias("verdict"))
        .agg(F.sum("count").alias("entries"), F.min(raw_value).alias("example"))
    )


def local_board_times(messages: DataFrame, time_zone: str = DISPLAY_ZONE) -> DataFrame:
    """Format listed times in ``time_zone``, with the UTC offset to disambiguate DST overlaps."""
    event_keys = explode_board_entries(messages, ["id", "vehicle", "listed_at"]).select(
        *EVENT_KEY
    )
    return (
        event_keys.dropna()
        .distinct()
        .withColumn("listed_local", format_local_time("listed_at", time_zone))
        .withColumn("utc_offset_s", utc_offset_s("listed_at", time_zone))
    )


def payload_schema_drift(messages: DataFrame) -> DataFrame:
    """Report fields not in the declared schema, with message counts and first/last seen times."""
    paths = undeclared_fields("value", BOARD_DOCUMENT)
    return (
        messages.select("appended_at", explode(paths).alias("field_path"))
        .groupBy("field_path")
        .agg(
            count("*").alias("messages"),
            F.min("appended_at").alias("first_seen"),
            F.max("appended_at").alias("last_seen"),
        )
    )


def half_row_causes(messages: DataFrame) -> DataFrame:
    """Count paired entries, and unpaired entries by cause, per station and direction.

    Duplicates are collapsed into counts first, then rows are aggregated across platforms once
    pairing is resolved. This leaves at most six rows per train, station and second, and no window
    partition spans more than an hour.
    """
    is_arrival = col("direction") == ARRIVAL

    def has_counterpart(window: WindowSpec, condition: Column | bool = True) -> Column:
        return when(is_arrival, F.max(~is_arrival & condition).over(window)).otherwise(
            F.max(is_arrival & condition).over(window)
        )

    no_platform = col("no_platform")
    period_window = Window.partitionBy("id", "vehicle", "period")
    minute_window = Window.partitionBy("id", "vehicle", "period", "minute")
    sliding_window = period_window.orderBy(unix_seconds("timestamp")).rangeBetween(
        -MINUTE_S, MINUTE_S
    )
    same_minute_cause = (
        when(col("paired"), "paired")
        .when(
            no_platform | has_counterpart(minute_window, no_platform), "null_platform"
        )
        .otherwise("platform_differs")
    )
    cause = (
        when(has_counterpart(minute_window), same_minute_cause)
        .when(has_counterpart(sliding_window), "minute_boundary")
        .otherwise("no_counterpart")
    )
    by_platform = (
        explode_board_entries(messages, [*BOARD_KEY, "platform"])
        .dropna(subset=BOARD_KEY)
        .groupBy(*BOARD_KEY, "platform", "direction")
        .count()
    )
    by_second = (
        with_minute(by_platform)
        .withColumn("no_platform", col("platform").isNull())
        .withColumn(
            "paired", ~no_platform & has_counterpart(Window.partitionBy(*JOIN_KEY))
        )
        .groupBy(*BOARD_KEY, "minute", "direction", "no_platform", "paired")
        .agg(F.sum("count").alias("entries"))
    )
    return (
        with_overlapping_periods(by_second, "timestamp", MINUTE_S)
        .repartition("id", "vehicle", "period")
        .withColumn("cause", cause)
        .filter(~col("is_copy"))
        .groupBy("id", "direction", "cause")
        .agg(F.sum("entries").alias("entries"))
    )


def cancellation_rates(messages: DataFrame) -> DataFrame:
    """Count trains whose latest entry is cancelled, extra or moved, per station and direction."""
    required_cols = [*BOARD_KEY, "listed_at"]
    flag_cols = ["canceled", "is_extra", "usual_platform"]
    return (
        explode_board_entries(messages, [*required_cols, *flag_cols])
        .dropna(subset=required_cols)
        .groupBy(*EVENT_KEY)
        .agg(
            F.max(struct("timestamp", *MESSAGE_ID, "entry_no", *flag_cols)).alias(
                "last"
            )
        )
        .groupBy("id", "direction")
        .agg(
            count("*").alias("trains"),
            count_if("last.canceled").alias("canceled"),
            count_if("last.is_extra").alias("extra"),
            count_if(~col("last.usual_platform")).alias("moved"),
        )
        .withColumn("cancel_rate", col("canceled") / col("trains"))
    )


def service_alerts(messages: DataFrame) -> DataFrame:
    """Return distinct alerts with mention, station and train counts and first/last seen times."""
    alert_key = ["header", "description"]
    # Alert texts are long, so pre-aggregate per train and station before the two distinct
    # counts expand the rows.
    return (
        explode_board_entries(messages, [*BOARD_KEY, "alerts"])
        .select(*BOARD_KEY, explode("alerts").alias("alert"))
        .select(*BOARD_KEY, "alert.header", "alert.description")
        .filter(col("header").isNotNull())
        .fillna({"description": ""})
        .groupBy(*alert_key, "id", "vehicle")
        .agg(
            count("*").alias("mentions"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .groupBy(*alert_key)
        .agg(
            F.sum("mentions").alias("mentions"),
            count_distinct("id").alias("stations"),
            count_distinct("vehicle").alias("vehicles"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )

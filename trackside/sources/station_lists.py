"""Read and write station lists as hand-editable JSON or CSV, or as Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    lit,
    ltrim,
    raise_error,
    regexp_extract,
    size,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from trackside.functions.documents import parse_object
from trackside.schemas import STATION_LIST, TEXT, make_struct

TEXT_FORMATS = ("json", "csv")
# Used when a station list does not specify a poller.
DEFAULT_POLLER_ID = 0

# Spreadsheet-style CSV. Whitespace in IDs is preserved.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_station_list(
    spark: SparkSession, path: str | None, default: Sequence[str] = ()
) -> DataFrame:
    """Read ``STATION_LIST`` rows from a file or directory, inferring the format from its extension.

    A ``.json`` file holds one array of IDs, assigned to poller ``n`` if the file is under a
    ``poller_id=n`` directory. A ``.csv`` file has a header and the three schema columns. Anything
    else is read as Parquet. Malformed input fails the job that reads it. If ``path`` is None, the
    station IDs in ``default`` are used.
    """
    if path is None:
        return spark.createDataFrame(
            [(station_id, DEFAULT_POLLER_ID, None) for station_id in default],
            STATION_LIST,
        )
    if _infer_format(path) == "json":
        return _read_json(spark, path)
    reader = spark.read.schema(STATION_LIST)
    if _infer_format(path) == "csv":
        strict_reader = reader.options(
            mode="FAILFAST", unescapedQuoteHandling="RAISE_ERROR"
        )
        return strict_reader.options(
            **_CSV_OPTIONS, enforceSchema=False, multiLine=True
        ).csv(path)
    return reader.parquet(path)


def write_station_list(station_list: DataFrame, path: str) -> None:
    """Write station lists to a new directory that ``read_station_list`` can read back."""
    df = station_list.select(*STATION_LIST.names)
    if _infer_format(path) == "json":
        # Wrap IDs in a struct so that collect_list keeps nulls.
        ids = sort_array(collect_list(struct("station_id")))["station_id"]
        df.groupBy("poller_id").agg(to_json(ids)).write.partitionBy("poller_id").text(
            path
        )
    elif _infer_format(path) == "csv":
        df.write.options(**_CSV_OPTIONS, quoteAll=True).csv(path)
    else:
        df.write.parquet(path)


def _infer_format(path: str) -> str:
    return path.rstrip("/").rpartition(".")[2].lower()


def _read_json(spark: SparkSession, path: str) -> DataFrame:
    files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    text_without_bom = ltrim("value", lit("\ufeff"))
    wrapped_json = concat(lit('{"lists":['), text_without_bom, lit("]}"))
    lists = parse_object("wrapped", make_struct(lists=ArrayType(ArrayType(TEXT))))[
        "lists"
    ]
    parse_error = raise_error(concat(lit("Not a JSON array of station ids: "), "path"))
    ids = coalesce(when(size("lists") == 1, get("lists", 0)), parse_error)
    poller_id = regexp_extract("path", r"/poller_id=(-?\d+)/", 1).try_cast("long")
    return (
        files_df.select(
            col("_metadata.file_path").alias("path"), wrapped_json.alias("wrapped")
        )
        .withColumn("lists", lists)
        .select(
            explode(ids).alias("station_id"),
            coalesce(poller_id, lit(DEFAULT_POLLER_ID)).alias("poller_id"),
            lit(None).cast("string").alias("description"),
        )
    )

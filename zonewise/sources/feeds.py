"""Typed loading of monthly trip files whose column types drifted.

Two entry points:

* `type_rideshare` / `file_status` work on a table that already carries
  the monthly file name of each row (`source_file`): a file is bad when
  any of its fee values is text that is not a number, and a bad file is
  skipped whole.
* `ingest_with_fallback` loads monthly Parquet files, each with the types it
  stores, and casts them to the target types; a file that cannot be read or
  holds unreadable values is skipped whole and reported.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonewise.operators.joins import checked_broadcast

# Integer or decimal text, after trimming ('2', '2.50', '-1', '.5').
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
TRUE_FLAGS = ["Y", "1"]
FALSE_FLAGS = ["N", "0"]


def fee_is_bad(fee: Column) -> Column:
    """A non-null fee text that is not a number after trimming."""
    return fee.isNotNull() & ~F.coalesce(F.trim(fee).rlike(NUMBER_TEXT), F.lit(False))


def fee_value(fee: Column) -> Column:
    return F.when(F.trim(fee).rlike(NUMBER_TEXT), F.trim(fee).try_cast("double"))


def flag_value(flag: Column) -> Column:
    return (F.when(flag.isin(*TRUE_FLAGS), F.lit(True))
            .when(flag.isin(*FALSE_FLAGS), F.lit(False)))


def rideshare_era(source_file: Column) -> Column:
    return F.when(source_file.rlike(r"_2019-[0-9]{2}"), F.lit("fhvhv_2019")).otherwise(F.lit("fhvhv_2024"))


def file_status(raw: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Per monthly file: rows, rows with unreadable fee text and whether it loads.

    One row per file after a map-side combined count, so joining it back
    is a join against a table with one row per delivered file.
    """
    return (raw.groupBy(file_col)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(F.when(fee_is_bad(F.col("airport_fee")), 1).otherwise(0)).alias("bad_values"))
            .select(file_col, "rows", F.col("bad_values").cast("bigint").alias("bad_values"),
                    (F.col("bad_values") == 0).alias("loaded")))


TYPED_COLUMNS = ["era", "source_file", "hvfhs_license_num", "dispatching_base_num", "pickup_datetime",
                 "dropoff_datetime", "pulocationid", "dolocationid", "trip_miles", "base_passenger_fare",
                 "airport_fee", "wav_match_flag"]


def type_rideshare(raw: DataFrame, status: DataFrame) -> DataFrame:
    """Typed rideshare rows of the loadable files; every row of a bad file is left out.

    `status` is the saved result of `file_status`. Only the names of bad files
    are joined, so the trips of a month stay where they were read.
    """
    bad = checked_broadcast(status.where(~F.col("loaded")).select("source_file"))
    kept = raw.where(F.col("source_file").isNotNull()).join(bad, "source_file", "left_anti")
    return kept.select(
        rideshare_era(F.col("source_file")).alias("era"), "source_file", "hvfhs_license_num",
        "dispatching_base_num", "pickup_datetime", "dropoff_datetime",
        F.col("pulocationid").cast("bigint"), F.col("dolocationid").cast("bigint"),
        F.col("trip_miles").cast("double"), F.col("base_passenger_fare").cast("double"),
        fee_value(F.col("airport_fee")).alias("airport_fee"),
        flag_value(F.col("wav_match_flag")).alias("wav_match_flag"))


# Error conditions of a file whose content is damaged or no Parquet. Others,
# such as a store that doesn't answer or forbids access, stop the load.
DAMAGED = ("FAILED_READ_FILE", "CANNOT_READ_FILE_FOOTER", "UNABLE_TO_INFER_SCHEMA")


def _typed(df: DataFrame, target: T.StructType) -> tuple[list[Column], Column]:
    """Columns cast to `target`, missing ones null, and whether any value was lost by that."""
    columns, lost = [], F.lit(False)
    for field in target.fields:
        if field.name not in df.columns:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        value = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            text = isinstance(df.schema[field.name].dataType, T.StringType)
            typed = (F.trim(value) if text else value).try_cast(field.dataType)
            if text and isinstance(field.dataType, T.NumericType):  # a cast alone would also take 'NaN' or '1d'
                typed = F.when(F.trim(value).rlike(NUMBER_TEXT), typed)
            lost, value = lost | (value.isNotNull() & typed.isNull()), typed
        columns.append(value.alias(field.name))
    return columns, lost


def _read_file(spark: SparkSession, name: str, path: str, target: T.StructType) -> DataFrame:
    """One monthly file in `target` types, with `source_file` and whether a value of the row is unreadable."""
    raw = spark.read.parquet(path)
    columns, lost = _typed(raw, target)
    return raw.select(F.lit(name).alias("source_file"), *columns, lost.alias("_lost"))


def _count_rows(files: dict[str, DataFrame]) -> dict[str, tuple[int, int]]:
    """Rows and unreadable rows per file, from reading all their values once."""
    every = functools.reduce(DataFrame.unionByName, files.values())
    values = F.xxhash64(*[c for c in every.columns if c not in ("source_file", "_lost")])
    counts = every.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"), F.count_if("_lost").alias("bad"), F.max(values))
    found = {r["source_file"]: (r["rows"], r["bad"]) for r in counts.collect()}
    return {name: found.get(name, (0, 0)) for name in files}


def _unless_damaged(action: Callable[[], Any]) -> tuple[Any, str | None]:
    """The result of reading a file, or the error if the file is damaged."""
    try:
        return action(), None
    except Exception as error:
        if not any(condition in str(error) for condition in DAMAGED):
            raise
        return None, str(error).splitlines()[0][:200]


def ingest_with_fallback(spark: SparkSession, files: dict[str, str], target: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Load monthly Parquet files, given as name and path, into one table of `target` types.

    All files are checked in one job; only if that meets a damaged one, file
    by file. A file is skipped whole if it can't be read or if any non-null
    value has no counterpart in the target type, such as 'n/a' for a number.
    Columns that a file lacks are null. Returns the table, with `source_file`,
    and a row per file: source_file, status (loaded, bad_values or
    unreadable), rows in the table, bad_values (rows with such a value), error.
    """
    opened = {name: _unless_damaged(lambda: _read_file(spark, name, path, target)) for name, path in files.items()}
    errors = {name: error for name, (_, error) in opened.items() if error}
    readable = {name: df for name, (df, error) in opened.items() if not error}
    counts, error = _unless_damaged(lambda: _count_rows(readable)) if readable else ({}, None)
    if error:
        each = {name: _unless_damaged(lambda: _count_rows({name: df})) for name, df in readable.items()}
        errors |= {name: error for name, (_, error) in each.items() if error}
        counts = {name: found[name] for name, (found, error) in each.items() if not error}
    status = [(name, "unreadable", 0, 0, errors[name]) if name in errors else
              (name, "bad_values", 0, counts[name][1], None) if counts[name][1] else
              (name, "loaded", counts[name][0], 0, None) for name in files]
    none = spark.createDataFrame([], T.StructType([T.StructField("source_file", T.StringType()), *target.fields]))
    loaded = [readable[name].drop("_lost") for name, state, *_ in status if state == "loaded"]
    return functools.reduce(DataFrame.unionByName, loaded, none), spark.createDataFrame(
        status, "source_file string, status string, rows long, bad_values long, error string")

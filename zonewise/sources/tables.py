"""Declared schemas of the raw tables and the scan helper.

Schemas are declared rather than inferred so that a monthly file whose
column types drifted fails loudly at read time instead of silently
changing the type of a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_D = T.DoubleType()
_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


VERTEX = T.StructType([T.StructField("lon", _D, True), T.StructField("lat", _D, True)])
# parts -> rings -> vertices; the first ring of a part is its outer boundary.
GEOMETRY = T.ArrayType(T.ArrayType(T.ArrayType(VERTEX)))

SCHEMAS: dict[str, T.StructType] = {
    "coord_trips": _schema(
        ("trip_id", _L), ("vendor_id", _S),
        ("pickup_datetime", _TS), ("dropoff_datetime", _TS),
        ("pickup_longitude", _D), ("pickup_latitude", _D),
        ("dropoff_longitude", _D), ("dropoff_latitude", _D),
        ("passenger_count", _I), ("trip_distance", _D), ("fare_amount", _D),
        ("payment_type", _I), ("tip_amount", _D), ("total_amount", _D)),
    "green_trips": _schema(
        ("vendor_id", _S), ("pickup_datetime", _TS), ("dropoff_datetime", _TS),
        ("pickup_location_id", _S), ("dropoff_location_id", _S),
        ("passenger_count", _I), ("trip_distance", _D), ("fare_amount", _D)),
    "yellow_trips": _schema(
        ("vendorid", _I), ("tpep_pickup_datetime", _TS), ("tpep_dropoff_datetime", _TS),
        ("passenger_count", _D), ("trip_distance", _D),
        ("pulocationid", _L), ("dolocationid", _L),
        ("fare_amount", _D), ("airport_fee", _D)),
    "rideshare_trips": _schema(
        ("hvfhs_license_num", _S), ("dispatching_base_num", _S), ("source_file", _S),
        ("pickup_datetime", _TS), ("dropoff_datetime", _TS),
        ("pulocationid", _L), ("dolocationid", _L),
        ("trip_miles", _D), ("base_passenger_fare", _D),
        ("airport_fee", _S), ("wav_match_flag", _S)),
    "taxi_zones": _schema(
        ("zone_id", _S), ("zone_name", _S), ("borough", _S), ("zone_geom", GEOMETRY)),
    "centroid_sets": _schema(
        ("set_name", _S), ("period", _S), ("k", _I), ("cluster_id", _I),
        ("centroid_lat", _D), ("centroid_lon", _D), ("trip_count", _L),
        ("saved_at", _TS)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None,
                 columns: list[str] | None = None) -> DataFrame:
    """Read a Parquet file or glob, optionally with a declared schema, keeping `columns`.

    Selecting early lets the scan's ReadSchema carry only those columns.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.select(*columns) if columns else df


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Scan one of the raw tables of a data folder with its declared schema."""
    return scan_parquet(spark, table_path(data_dir, name), SCHEMAS.get(name), columns)

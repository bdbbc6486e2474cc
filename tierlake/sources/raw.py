"""Readers for the raw feeds and the lake's metadata tables.

Every input is read with a declared schema. Before reading, the file's own
schema (from its Parquet footer) is compared with the declaration, and a
mismatch in names, order or types fails the job instead of silently reading
NULLs for a renamed or retyped column.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlake.sources.files import list_parquet_files, with_footers

_S, _L, _I, _D, _DT = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.DateType()
_TS, _NTZ = T.TimestampType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_KV = T.ArrayType(T.StructType([T.StructField("key", _S, True), T.StructField("value", _S, True)]), True)
_COLS = T.ArrayType(T.StructType([
    T.StructField("physical", _S, True), T.StructField("name", _S, True),
    T.StructField("type", _S, True)]), True)

SCHEMAS: dict[str, T.StructType] = {
    "raw_customer": _schema(
        ("custkey", _L), ("name", _S), ("address", _S), ("nationkey", _I), ("phone", _S),
        ("acctbal", _D), ("mktsegment", _S), ("comment", _S)),
    "raw_orders": _schema(
        ("orderkey", _L), ("custkey", _L), ("orderstatus", _S), ("totalprice", _D),
        ("orderdate", _DT), ("orderpriority", _S), ("clerk", _S), ("shippriority", _I),
        ("comment", _S)),
    "raw_lineitem": _schema(
        ("orderkey", _L), ("partkey", _L), ("suppkey", _L), ("linenumber", _I),
        ("quantity", _D), ("extendedprice", _D), ("discount", _D), ("tax", _D),
        ("returnflag", _S), ("linestatus", _S), ("shipdate", _DT), ("commitdate", _DT),
        ("receiptdate", _DT), ("shipinstruct", _S), ("shipmode", _S), ("comment", _S)),
    "order_changes": _schema(
        ("change_id", _L), ("orderkey", _L), ("op", _S), ("orderstatus", _S),
        ("orderpriority", _S), ("totalprice", _D), ("shippriority", _I),
        ("changed_at", _NTZ), ("received_at", _NTZ)),
    "table_catalog": _schema(
        ("table_id", _L), ("layer", _S), ("namespace", _S), ("table_name", _S), ("codec", _S),
        ("created_at", _TS), ("properties", _KV)),
    "table_events": _schema(
        ("table_id", _L), ("seq", _L), ("event", _S), ("snapshot_id", _L), ("parent_id", _L),
        ("committed_at", _TS), ("data_path", _S), ("columns", _COLS), ("summary", _KV)),
    "table_inputs": _schema(("table_id", _L), ("input_id", _L)),
    "nation": _schema(("n_nationkey", _I), ("n_name", _S), ("n_regionkey", _I)),
    "data_files": _schema(
        ("file_path", _S), ("table_id", _L), ("snapshot_id", _L),
        ("removed_in", T.ArrayType(_L, True)), ("content", _I), ("file_format", _S),
        ("codec", _S), ("record_count", _L), ("file_size_in_bytes", _L)),
    "query_log": _schema(
        ("query_id", _S), ("source", _S), ("user_name", _S), ("query", _S), ("state", _S),
        ("error_code", _S), ("created", _NTZ), ("started", _NTZ), ("end", _NTZ),
        ("output_rows", _L)),
}

# The three order feeds and the Bronze table each one lands in.
ORDER_FEEDS = {"customer": "raw_customer", "orders": "raw_orders", "lineitem": "raw_lineitem"}


class SchemaMismatch(ValueError):
    """A file's schema differs from the one declared for its table."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    def norm(dt: T.DataType) -> str:
        # Nullability does not matter; names and types do.
        return dt.simpleString()
    return [(f.name, norm(f.dataType)) for f in schema.fields]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read one input table ``<base_dir>/<name>.parquet`` with its declared schema."""
    declared = SCHEMAS[name]
    path = table_path(base_dir, name)
    if check:
        try:
            # A Spark job reads the footers of all files; one odd file changes the merged schema.
            found = spark.read.option("mergeSchema", "true").parquet(path).schema
        except Py4JJavaError as error:
            if "CANNOT_MERGE_SCHEMAS" not in str(error):
                raise
            raise SchemaMismatch(f"{path}: files differ in their schemas: {error}") from error
        if _shape(found) != _shape(declared):
            raise SchemaMismatch(
                f"{path}: expected {declared.simpleString()}, found {found.simpleString()}")
        files = list_parquet_files(spark, path)
        if files.limit(2).count() > 1:  # merging hides a column that only some of the files lack
            fewer = with_footers(files).where(F.col("columns") != F.lit([f.name for f in declared.fields])).first()
            if fewer:
                raise SchemaMismatch(f"{fewer.file_path}: expected the columns of {declared.simpleString()}, found {fewer.columns}")
    return spark.read.schema(declared).parquet(path)


def read_order_feeds(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The customer, orders and lineitem feeds keyed by their Bronze table name."""
    return {tbl: read_table(spark, base_dir, raw) for tbl, raw in ORDER_FEEDS.items()}

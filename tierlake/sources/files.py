"""File listings and Parquet footers, read by Spark tasks.

Listing uses the ``binaryFile`` source without its ``content`` column, so no
file body is read. Footers (row counts and compression codec) are read on
the executors with pyarrow, one small range read per file, in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FOOTER_SCHEMA = "file_path string, file_size_in_bytes bigint, record_count bigint, codec string, columns array<string>"


def list_parquet_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Every ``*.parquet`` file under ``path`` (partition folders included): path and size."""
    return (spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.parquet")
            .option("recursiveFileLookup", "true")
            .load(path)
            .select(F.col("path").alias("file_path"),
                    F.col("length").alias("file_size_in_bytes")))


def with_footers(listing: DataFrame) -> DataFrame:
    """Add each file's row count, compression codec and columns (as named in its footer).

    The per-batch function is defined here, not at module level, so Spark
    ships it by value: executors need pyarrow, not this package.
    """

    def open_file(path: str):
        import pyarrow.fs as pafs
        if path.startswith("file:"):
            local = path[len("file:"):]
            while local.startswith("//"):
                local = local[1:]
            return pafs.LocalFileSystem().open_input_file(local)
        fs, inner = pafs.FileSystem.from_uri(path)
        return fs.open_input_file(inner)

    def footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow.parquet as pq
        for pdf in batches:
            counts, codecs, columns = [], [], []
            for path in pdf["file_path"]:
                with open_file(path) as handle:
                    footer = pq.ParquetFile(handle)
                    meta = footer.metadata
                    columns.append(footer.schema_arrow.names)
                names = {meta.row_group(i).column(j).compression
                         for i in range(meta.num_row_groups) for j in range(meta.num_columns)}
                counts.append(meta.num_rows)
                codecs.append(",".join(sorted(names)) if names else None)
            yield pdf.assign(record_count=counts, codec=codecs, columns=columns)[
                ["file_path", "file_size_in_bytes", "record_count", "codec", "columns"]]

    return listing.select("file_path", "file_size_in_bytes").mapInPandas(footers, FOOTER_SCHEMA)

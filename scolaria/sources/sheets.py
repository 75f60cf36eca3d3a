"""Delivered spreadsheet data: the file register and the raw sheet lines.

Raw lines arrive as 17 text cells tagged with their file, line number and load
time. Files are checked before cleaning: a file lacking one of the 17 headers is
rejected as a whole, because its missing column would silently read as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scolaria.schema import REQUIRED_HEADERS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a table folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def missing_headers(headers: Column) -> Column:
    """Required headers absent from ``headers`` (exact match), in required order."""
    required = F.array(*[F.lit(h) for h in REQUIRED_HEADERS])
    return F.filter(required, lambda h: ~F.coalesce(F.array_contains(headers, h), F.lit(False)))


def accepted_files(files: DataFrame) -> DataFrame:
    """file_id of the files carrying every required header."""
    return files.where(F.size(missing_headers(F.col("headers"))) == 0).select("file_id")


def validate_files(files: DataFrame, rows: DataFrame) -> DataFrame:
    """One verdict per delivered file: data rows, missing headers, status, and
    whether the sender's announced row count is wrong."""
    counts = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("data_rows"))
    v = files.join(counts, "file_id", "left").withColumn(
        "data_rows", F.coalesce(F.col("data_rows"), F.lit(0)).cast("long")
    )
    missing = missing_headers(F.col("headers"))
    return v.select(
        "file_id",
        "file_name",
        "data_rows",
        missing.alias("missing_headers"),
        F.when(F.col("data_rows") == 0, F.lit("no_data"))
        .when(F.size(missing) > 0, F.lit("missing_columns"))
        .otherwise(F.lit("ok"))
        .alias("status"),
        (F.col("declared_rows").isNotNull() & (F.col("declared_rows") != F.col("data_rows"))).alias(
            "declared_mismatch"
        ),
    )


def accepted_rows(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Sheet lines of accepted files, with the source-order column ``_ord``.

    Source order is (loaded_at, file_id, sheet_row), with row_id as the last tie
    breaker; it is captured before any shuffle so that "first value" rules do
    not depend on how Spark partitions the data.
    """
    kept = rows.join(accepted_files(files), "file_id", "left_semi")
    return with_source_order(kept)


def with_source_order(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "_ord", F.struct(F.col("loaded_at"), F.col("file_id"), F.col("sheet_row"), F.col("row_id"))
    )

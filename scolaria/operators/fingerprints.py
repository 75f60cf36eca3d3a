"""Whole-file content comparison without gathering a file into one value.

A file's content is the ordered list of its rows. Each row is hashed together
with its position (rank in sheet order) by two independent 64-bit hashes, and
a file's fingerprint is (row count, sum of each hash): an order-aware 128-bit
multiset hash computed by plain aggregation. Files with equal fingerprints are
then verified row by row against the earliest file of the group with a join
on position, so a hash collision can never report a false repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scolaria.schema import RECORD_COLUMNS


def _row_image(columns) -> list:
    # A null marker per cell, so null and the text "null" hash differently.
    return [x for c in columns for x in (F.col(c).isNull(), F.coalesce(F.col(c), F.lit("")))]


def ranked_rows(rows: DataFrame, columns=RECORD_COLUMNS) -> DataFrame:
    """file_id, position in sheet order, and the cells."""
    w = Window.partitionBy("file_id").orderBy("sheet_row", "row_id")
    return rows.select("file_id", "sheet_row", "row_id", *columns).withColumn(
        "_pos", F.row_number().over(w)
    )


def file_fingerprints(ranked: DataFrame, columns=RECORD_COLUMNS) -> DataFrame:
    image = _row_image(columns)
    h1 = F.xxhash64(F.col("_pos"), *image)
    h2 = F.xxhash64(F.lit("second"), F.col("_pos"), *image)
    # Sums wrap around in 64 bits; decimal sums would not, so cast to decimal first.
    return ranked.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(h1.cast("decimal(38,0)")).alias("_f1"),
        F.sum(h2.cast("decimal(38,0)")).alias("_f2"),
    )


def repeated_files(files: DataFrame, rows: DataFrame, columns=RECORD_COLUMNS) -> DataFrame:
    """Files with data rows whose content equals that of an earlier file
    (received_at, then smaller file_id): file_id, file_name,
    original_file_id (the earliest such file) and n_rows."""
    ranked = ranked_rows(rows, columns)
    prints = file_fingerprints(ranked, columns).join(
        files.select("file_id", "file_name", "received_at"), "file_id"
    )
    w = Window.partitionBy("n_rows", "_f1", "_f2").orderBy("received_at", "file_id")
    grouped = prints.withColumn("original_file_id", F.first("file_id").over(w)).where(
        F.col("original_file_id") != F.col("file_id")
    )
    # Verify: every row of the file equals the original's row at the same position.
    a = ranked.alias("a")
    b = ranked.alias("b")
    pairs = grouped.select("file_id", "original_file_id")
    aligned = (
        pairs.join(a, F.col("a.file_id") == pairs["file_id"])
        .join(
            b,
            (F.col("b.file_id") == pairs["original_file_id"]) & (F.col("b._pos") == F.col("a._pos")),
            "left",
        )
    )
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    checked = aligned.groupBy(pairs["file_id"]).agg(
        F.bool_and(F.coalesce(same & F.col("b.file_id").isNotNull(), F.lit(False))).alias("_equal")
    )
    return (
        grouped.join(checked.where("_equal"), "file_id")
        .select("file_id", "file_name", "original_file_id", F.col("n_rows").cast("long"))
    )

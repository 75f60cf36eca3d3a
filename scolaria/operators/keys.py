"""Dense surrogate keys 1..n for a distributed table.

A single global ``row_number()`` window would pull the whole table into one
task. Instead, rows are tagged inside their partition (partition id and
position), the tagged table is materialised so the tags are stable, and each
partition's offset is the running count of the partitions before it. The
offset table has one row per partition, so broadcasting it is bounded by the
partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scolaria.storage import write_then_read

#: Characters of a text that decide its range. Ranges are found from a sample of
#: rows on the driver, which so never holds whole texts.
RANGE_CHARS = 100

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def content_digest(*columns: Column | str) -> Column:
    """16 bytes (of a SHA-256) that stand for the values of ``columns`` together.

    Nulls are values of their own. Rows that only need to know whether such values
    are equal can be joined and grouped by it, without moving long texts.
    """
    parts = []
    for c in columns:
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        # With its length before it, no value runs into the next one.
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.substring(F.sha2(F.concat(*parts), 256), 1, 32))


def _range_part(df: DataFrame, column: str) -> Column:
    """What decides a row's range: a text sorts as its start does, or within it."""
    c = F.col(column)
    return F.substring(c, 1, RANGE_CHARS) if dict(df.dtypes)[column] == "string" else c


def dense_keys(
    df: DataFrame,
    key: str,
    work_path: str,
    order: Sequence[str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """``df`` with ``key`` numbering its rows 1..n without gaps.

    Without ``order`` the existing partitioning is kept (after a distinct or
    aggregate, no extra shuffle) and which row gets which number is open. With
    ``order`` (column names, ascending, nulls last) the rows are range-partitioned
    and sorted, so keys follow it.
    The tagged rows are written to ``work_path``, which must be a shared folder.
    """
    spark: SparkSession = df.sparkSession
    staged = df
    if order:
        # Without an explicit count, adaptive execution may merge small ranges.
        ranges = [F.asc_nulls_last(_range_part(df, c)) for c in order]
        ranged = df.repartitionByRange(partitions, *ranges) if partitions else df.repartitionByRange(*ranges)
        staged = ranged.sortWithinPartitions(*[F.asc_nulls_last(c) for c in order])
    tagged = staged.withColumns(
        {"_part": F.spark_partition_id(), "_pos": F.monotonically_increasing_id()}
    )
    tagged = write_then_read(tagged, work_path)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    position = F.col("_pos").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    keyed = tagged.join(F.broadcast(offsets), "_part").withColumn(
        key, (F.col("_offset") + position + 1).cast("long")
    )
    return keyed.select(key, *df.columns)

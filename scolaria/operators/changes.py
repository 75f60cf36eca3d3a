"""What changed between two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_records(old: DataFrame, new: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Rows of ``new`` that ``old`` lacks or has with other values.

    Rows are matched on ``keys``, which are unique in each table and where nulls
    are equal. Returns ``columns`` of the new row, ``change`` (added or changed)
    and ``changed_columns``, in the order of ``columns``. Values are compared
    exactly: an empty text differs from null, two nulls do not differ.
    """
    before = old.select(*[F.col(k).alias(f"_key_{k}") for k in keys], F.struct(*columns).alias("_old"))
    same_key = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys])
    both = new.select(*dict.fromkeys([*keys, *columns])).join(before, same_key, "left")
    differs = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_old")[c]), F.lit(c)) for c in columns]), lambda name: name.isNotNull()
    )
    added = F.col("_old").isNull()
    compared = both.select(
        *columns,
        F.when(added, F.lit("added")).otherwise(F.lit("changed")).alias("change"),
        F.when(added, F.array().cast("array<string>")).otherwise(differs).alias("changed_columns"),
    )
    return compared.where((F.col("change") == "added") | (F.size("changed_columns") > 0))

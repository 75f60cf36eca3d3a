"""Dimensional-modelling operators: key lookups, list explosion, collated lists
and insert-if-absent.

Lookups are left joins where each key part is either strict (null never
matches) or null-safe (null matches null). A lookup is one join. Rows that
cannot match, because a strict part is null, are often a third of all rows with
one key; a further key column gives each of them a value that no member has,
which spreads them over all tasks. Other hot keys are left to adaptive
execution, which splits them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Values over which rows without a possible match are spread.
SPREAD = 10_000


def _eq(left: Column, right: Column, null_safe: bool) -> Column:
    return left.eqNullSafe(right) if null_safe else (left == right)


def lookup_key(
    rows: DataFrame,
    dim: DataFrame,
    key: str,
    on: Sequence[tuple[str, str, bool]],
    how: str = "left",
) -> DataFrame:
    """Add ``key`` from ``dim`` to ``rows``.

    ``on`` lists (row column, dimension column, null_safe). With ``how="left"``
    unmatched rows keep a null key; with ``"inner"`` they are dropped. Several
    matching members give several rows.
    """
    member = dim.select(
        F.col(key).alias("_lk_key"), *[F.col(d).alias(f"_lk_{i}") for i, (_, d, _) in enumerate(on)],
        F.lit(0).alias("_lk_spread"),
    )
    strict = [F.col(r).isNull() for r, _, null_safe in on if not null_safe]
    cannot_match = reduce(lambda a, b: a | b, strict, F.lit(False))
    spread = F.when(cannot_match, F.lit(1) + F.pmod(F.xxhash64(*rows.columns), F.lit(SPREAD))).otherwise(0)
    same = [_eq(F.col(r), F.col(f"_lk_{i}"), True) for i, (r, _, _) in enumerate(on)]
    joined = rows.withColumn("_spread", spread.cast("int")).join(
        member, reduce(lambda a, b: a & b, same, F.col("_spread") == F.col("_lk_spread")), how
    )
    return joined.select(*rows.columns, F.col("_lk_key").alias(key))


def split_list(c: Column | str, sep_pattern: str = r"\s*;\s*") -> Column:
    """Split a list on the separator and its surrounding white space; trim the
    pieces and drop empty ones. A null list gives an empty array."""
    col = F.col(c) if isinstance(c, str) else c
    pieces = F.transform(F.split(F.coalesce(col, F.lit("")), sep_pattern), lambda x: F.trim(x))
    return F.filter(pieces, lambda x: x != "")


def explode_list(df: DataFrame, column: str, item_no: str | None = None, sep_pattern: str = r"\s*;\s*") -> DataFrame:
    """One row per list piece; with ``item_no`` the 1-based position among kept pieces."""
    arr = split_list(column, sep_pattern)
    if item_no:
        return df.select(
            *[c for c in df.columns if c != column],
            F.posexplode(arr).alias("_pos", column),
        ).withColumn(item_no, (F.col("_pos") + 1).cast("int")).drop("_pos")
    return df.withColumn(column, F.explode(arr))


def collated_list(values: Column, sep: str = "; ", collation: str = "UNICODE") -> Column:
    """Join a distinct-value array sorted under a collation (root collation by
    default: Chimie; Économie; Histoire), returned in the default collation."""
    ordered = F.array_sort(F.transform(values, lambda x: F.collate(x, collation)))
    return F.collate(F.array_join(ordered, sep), "UTF8_BINARY")


def insert_if_absent(
    existing: DataFrame, candidates: DataFrame, key: str, name: str, work_path: str
) -> DataFrame:
    """Append candidate names absent from ``existing``, numbered consecutively
    from its maximum + 1. Existing rows are unchanged; running again on the
    result adds nothing."""
    from scolaria.operators.keys import dense_keys

    new = candidates.select(name).distinct().join(existing.select(name), name, "left_anti")
    top = existing.agg(F.max(key)).first()[0] or 0
    numbered = dense_keys(new, "_rank", work_path, order=[name])
    added = numbered.select((F.lit(top) + F.col("_rank")).cast("long").alias(key), name)
    return existing.select(key, name).unionByName(added)

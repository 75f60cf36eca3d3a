"""Merge duplicate records into one per key, with one rule per column.

Every rule is a built-in aggregate with a partial (map-side) phase, so a key
holding a large share of all rows is combined inside each map task before the
shuffle and never gathered whole into one task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = Callable[[str, Column], Column]


def first_non_null(c: str, order: Column) -> Column:
    """First non-null value in source order (an empty string counts as a value)."""
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order))


def longest_text(c: str, order: Column) -> Column:
    """Longest non-empty text in code points; the earliest wins a tie; null if none."""
    return F.min_by(
        F.col(c), F.when(F.length(F.col(c)) > 0, F.struct(-F.length(F.col(c)), order))
    )


def any_true(c: str, order: Column) -> Column:
    """True if any is true, else false if any is false, else null."""
    return F.bool_or(F.col(c))


def distinct_list(sep: str = "; ") -> Rule:
    """Distinct non-empty values sorted by code point and joined; null if none."""

    def rule(c: str, order: Column) -> Column:
        values = F.array_sort(F.collect_set(F.nullif(F.col(c), F.lit(""))))
        return F.nullif(F.array_join(values, sep), F.lit(""))

    return rule


def earliest(c: str, order: Column) -> Column:
    return F.min(F.col(c))


def latest(c: str, order: Column) -> Column:
    return F.max(F.col(c))


# Merge rule of each clean-record column.
RECORD_RULES: Mapping[str, Rule] = {
    "nom": first_non_null,
    "prenom": first_non_null,
    "date_naissance": first_non_null,
    "annee": first_non_null,
    "nationalite": first_non_null,
    "ecole": first_non_null,
    "matiere": distinct_list("; "),
    "projet": first_non_null,
    "description_projet": longest_text,
    "publie": any_true,
    "entreprise": first_non_null,
    "pays_entreprise": first_non_null,
    "date_embauche": latest,
    "stage_entreprise": first_non_null,
    "stage_pays": first_non_null,
    "stage_debut": earliest,
    "stage_fin": latest,
}


def consolidate(
    df: DataFrame,
    keys: Sequence[str],
    rules: Mapping[str, Rule],
    order: str = "_ord",
    keep_keys: bool = False,
) -> DataFrame:
    """One row per key (nulls equal), each column merged by its own rule."""
    o = F.col(order)
    aggs = [rule(c, o).alias(c) for c, rule in rules.items()]
    out = df.groupBy(*keys).agg(*aggs)
    return out if keep_keys else out.select(*rules.keys())

"""Warehouse audit: key, reference and uniqueness checks, and staging lines
that yield no fact.

Each check is one aggregate or anti-join over whole tables; the result is one
row per check with its violation count. Integrity checks (keys, references,
unique school names, non-null year) block publishing; the two data checks
(ambiguous student keys, staging lines without a fact) are reported only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scolaria.operators.modelling import split_list
from scolaria.schema import PRIMARY_KEYS

FOREIGN_KEYS = (
    ("fait_annee", "id_ecole", "dimension_ecole"),
    ("fait_annee", "id_stage", "dimension_info_stage"),
    ("fait_annee", "id_etudiant", "dimension_etudiant"),
    ("fait_annee", "id_projet", "dimension_projet"),
    ("fait_annee", "id_matiere", "dimension_matiere"),
    ("dimension_etudiant", "id_employe", "dimension_employe"),
)
DATA_CHECKS = ("ambiguous_student_key", "staging_without_fact")


def _check(name: str, count: DataFrame) -> DataFrame:
    return count.select(F.lit(name).alias("check_name"), F.col("n").cast("long").alias("violations"))


def pk_violations(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is null or shared with another row."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
    return per_key.agg(
        F.coalesce(
            F.sum(F.when(F.col(key).isNull() | (F.col("c") > 1), F.col("c"))), F.lit(0)
        ).alias("n")
    )


def fk_violations(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Non-null child keys absent from the parent."""
    orphans = child.where(F.col(column).isNotNull()).join(
        parent.select(F.col(parent_key).alias(column)), column, "left_anti"
    )
    return orphans.agg(F.count(F.lit(1)).alias("n"))


def ambiguous_keys(students: DataFrame) -> DataFrame:
    """(nom, prenom, date_naissance) groups, nulls equal, held by 2+ students."""
    g = students.groupBy("nom", "prenom", "date_naissance").agg(F.count(F.lit(1)).alias("c"))
    return g.agg(F.count_if(F.col("c") > 1).alias("n"))


def staging_without_fact_count(staging: DataFrame) -> DataFrame:
    cond = (
        F.col("annee").isNull()
        | F.col("nom").isNull()
        | F.col("prenom").isNull()
        | (F.size(split_list("matiere")) == 0)
    )
    return staging.agg(F.count_if(cond).alias("n"))


def audit(tables: dict[str, DataFrame], staging: DataFrame) -> DataFrame:
    checks = [
        _check(f"pk_{t}", pk_violations(tables[t], k)) for t, k in PRIMARY_KEYS.items()
    ]
    for child, col, parent in FOREIGN_KEYS:
        checks.append(
            _check(f"fk_{child}_{col}", fk_violations(tables[child], col, tables[parent], PRIMARY_KEYS[parent]))
        )
    schools = tables["dimension_ecole"]
    dup_names = schools.groupBy("nom_ecole").agg(F.count(F.lit(1)).alias("c")).agg(
        F.coalesce(F.sum(F.when(F.col("c") > 1, F.col("c"))), F.lit(0)).alias("n")
    )
    checks.append(_check("unique_nom_ecole", dup_names))
    checks.append(
        _check("annee_not_null", tables["fait_annee"].agg(F.count_if(F.col("annee").isNull()).alias("n")))
    )
    checks.append(_check("ambiguous_student_key", ambiguous_keys(tables["dimension_etudiant"])))
    checks.append(_check("staging_without_fact", staging_without_fact_count(staging)))
    return reduce(lambda a, b: a.unionByName(b), checks)


def blocking_violations(report: DataFrame) -> dict[str, int]:
    """An audit's integrity checks with violations (the data checks never block)."""
    rows = report.where(~F.col("check_name").isin(*DATA_CHECKS)).collect()
    return {r["check_name"]: r["violations"] for r in rows if r["violations"]}


def require_integrity(report: DataFrame) -> None:
    """Raise unless all integrity checks of an audit passed."""
    bad = blocking_violations(report)
    if bad:
        raise RuntimeError(f"warehouse audit failed, not published: {bad}")


# Reference SQL (DuckDB, with each table as a view under its name).
def _check_constraints_sql() -> str:
    from scolaria.plans.warehouse import warehouse_sql

    parts = [
        f"SELECT 'pk_{t}' AS check_name, (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM {t} "
        f"GROUP BY {k} HAVING count(*) > 1 OR {k} IS NULL) d)::BIGINT AS violations"
        for t, k in PRIMARY_KEYS.items()
    ]
    parts += [
        f"SELECT 'fk_{child}_{col}', (SELECT count(*) FROM {child} c WHERE c.{col} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM {parent} p WHERE p.{PRIMARY_KEYS[parent]} = c.{col}))::BIGINT"
        for child, col, parent in FOREIGN_KEYS
    ]
    parts += [
        "SELECT 'unique_nom_ecole', (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM dimension_ecole "
        "GROUP BY nom_ecole HAVING count(*) > 1) d)::BIGINT",
        "SELECT 'annee_not_null', (SELECT count(*) FROM fait_annee WHERE annee IS NULL)::BIGINT",
        "SELECT 'ambiguous_student_key', (SELECT count(*) FROM (SELECT 1 FROM dimension_etudiant "
        "GROUP BY nom, prenom, date_naissance HAVING count(*) > 1) d)::BIGINT",
        "SELECT 'staging_without_fact', (SELECT count(*) FROM staging WHERE annee IS NULL OR nom IS NULL "
        "OR prenom IS NULL OR NOT EXISTS (SELECT 1 FROM unnest(regexp_split_to_array(coalesce(matiere, ''), "
        "'\\s*;\\s*')) t(m) WHERE trim(m) <> ''))::BIGINT",
    ]
    return warehouse_sql(" UNION ALL ".join(parts))


CHECK_CONSTRAINTS_SQL = _check_constraints_sql()

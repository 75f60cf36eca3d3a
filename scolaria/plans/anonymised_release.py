"""Student-years released for research, so coarse that each stands for several people.

A row is released at the first level on which enough people share its values.
All rows with one year, school, nationality and year of birth go at the same
level, so levels are found for these cells and not for single rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scolaria.functions import sql_expressions as q
from scolaria.functions.text import fold_accents, name_case
from scolaria.plans.star import star_flatten
from scolaria.plans.warehouse import warehouse_sql
from scolaria.storage import new_run_dir, write_then_read

#: People that a released row must stand for.
LEAST_PEOPLE = 5
#: What rows are grouped by, from the finest level on.
LEVELS = (
    ("annee", "nom_ecole", "nationalite", "birth_year"),
    ("annee", "nom_ecole", "nationalite", "birth_decade"),
    ("annee", "nom_ecole", "birth_decade"),
    ("annee", "nom_ecole"),
    ("annee",),
)
CELL = (*LEVELS[0], "birth_decade")


def _join_same(left: DataFrame, right: DataFrame, on: Sequence[str], how: str) -> DataFrame:
    """Join where ``on`` is equal, nulls too; only ``left`` keeps those columns."""
    named = right.withColumnsRenamed({c: f"_{c}" for c in on})
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in on])
    return left.join(named, same, how).drop(*[f"_{c}" for c in on])


def release_levels(cells: DataFrame, least: int, folder: str) -> DataFrame:
    """(``CELL``, level) for the cells that can be released. ``cells`` has each
    person of each cell once."""
    found = []
    for level, keys in enumerate(LEVELS, 1):
        enough = cells.groupBy(*keys).agg(F.count_distinct("person").alias("people")).where(F.col("people") >= least)
        enough = write_then_read(enough.select(*keys), f"{folder}/level_{level}")
        found.append(_join_same(cells, enough, keys, "left_semi").select(*CELL, F.lit(level).alias("level")).distinct())
        cells = _join_same(cells, enough, keys, "left_anti")
    return reduce(lambda a, b: a.unionByName(b), found)


def release(flat: DataFrame, least: int = LEAST_PEOPLE) -> DataFrame:
    """Rows of the flat warehouse view with what their level shows; the others are withheld."""
    folder = new_run_dir(flat.sparkSession, "anonymised_release")
    person = F.struct(fold_accents(name_case("nom")), fold_accents(name_case("prenom")), "date_naissance")
    year = F.year("date_naissance")
    rows = flat.select(
        "annee", "nom_ecole", "nationalite", year.alias("birth_year"), (F.floor(year / 10) * 10).cast("int").alias("birth_decade"),
        "stage_pays", "publier", person.alias("person"),
    )
    rows = write_then_read(rows, f"{folder}/rows")
    levels = release_levels(rows.select(*CELL, "person").distinct(), least, folder)
    level = F.col("level")
    first = F.when(level == 1, F.col("birth_year")).when(level <= 3, F.col("birth_decade"))
    return _join_same(rows, levels, CELL, "inner").select(
        "level", "annee", F.when(level <= 4, F.col("nom_ecole")).alias("nom_ecole"),
        F.when(level <= 2, F.col("nationalite")).alias("nationalite"),
        first.alias("birth_from"), F.when(level == 1, first).otherwise(first + 9).alias("birth_to"), "stage_pays", "publier",
    )


def anonymised_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The released rows, written as a table."""
    return write_then_read(release(star_flatten(spark, tables_dir)), new_run_dir(spark, "released"))


# Reference SQL (DuckDB, with each table as a view under its name): level by level over single rows.
def _sql() -> str:
    person = f"struct_pack(a := {q.fold(q.name_case('nom'))}, b := {q.fold(q.name_case('prenom'))}, c := date_naissance)"
    steps = [
        f"left_1 AS (SELECT annee, nom_ecole, nationalite, year(date_naissance)::INTEGER AS birth_year, "
        f"(year(date_naissance) // 10 * 10)::INTEGER AS birth_decade, stage_pays, publier, {person} AS person FROM star_flat)"
    ]
    parts = []
    for level, keys in enumerate(LEVELS, 1):
        group = ", ".join(keys)
        steps.append(f"sized_{level} AS (SELECT *, people >= {LEAST_PEOPLE} AS enough FROM left_{level} JOIN (SELECT {group}, "
                     f"count(DISTINCT person) AS people FROM left_{level} GROUP BY ALL) g ON "
                     + " AND ".join(f"left_{level}.{k} IS NOT DISTINCT FROM g.{k}" for k in keys) + ")")
        columns = "annee, nom_ecole, nationalite, birth_year, birth_decade, stage_pays, publier, person"
        steps.append(f"left_{level + 1} AS (SELECT {columns} FROM sized_{level} WHERE NOT enough)")
        birth = next((k for k in keys if k.startswith("birth")), "NULL")
        parts.append(
            f"SELECT {level} AS level, annee, {'nom_ecole' if 'nom_ecole' in keys else 'NULL'} AS nom_ecole, "
            f"{'nationalite' if 'nationalite' in keys else 'NULL'} AS nationalite, {birth} AS birth_from, "
            f"{birth}{' + 9' if birth == 'birth_decade' else ''} AS birth_to, stage_pays, publier FROM sized_{level} WHERE enough"
        )
    return warehouse_sql(" UNION ALL ".join(parts), ", ".join(steps))


ANONYMISED_RELEASE_SQL = _sql()

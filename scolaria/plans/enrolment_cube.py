"""Every subtotal of enrolment figures for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scolaria.plans.star import star_flatten
from scolaria.plans.warehouse import warehouse_sql
from scolaria.storage import new_run_dir, write_then_read

DIMENSIONS = ("annee", "nom_ecole", "nationalite", "stage_pays")
PERSON = ("nom", "prenom", "date_naissance")


def enrolment_cube_of(flat: DataFrame) -> DataFrame:
    """Facts, students, internships and publications for each subset of ``DIMENSIONS``
    and each combination of their values.

    Facts are first added up for each person and combination, so the cube expands
    people rather than facts. A null is a value; where a subset leaves a
    dimension out it is null too, and ``grouped_by`` tells the two apart.
    """
    people = flat.groupBy(*DIMENSIONS, F.struct(*PERSON).alias("person")).agg(
        F.count(F.lit(1)).alias("facts"),
        F.count("stage_entreprise").alias("internships"),
        F.count_if("publier").alias("published"),
    )
    used = F.array_compact(F.array(*[F.when(F.grouping(c) == 0, F.lit(c)) for c in DIMENSIONS]))
    cube = people.cube(*DIMENSIONS).agg(
        F.array_join(used, ",").alias("grouped_by"),
        F.sum("facts").alias("facts"),
        F.count_distinct("person").alias("students"),
        F.sum("internships").alias("internships"),
        F.sum("published").alias("published"),
    )
    return cube.select("grouped_by", *DIMENSIONS, "facts", "students", "internships", "published")


def enrolment_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cube over the flat warehouse view, written as a table."""
    return write_then_read(enrolment_cube_of(star_flatten(spark, tables_dir)), new_run_dir(spark, "enrolment_cube"))


# Reference SQL (DuckDB, with each table as a view under its name).
_USED_SQL = ", ".join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in DIMENSIONS)
ENROLMENT_CUBE_SQL = warehouse_sql(f"""
SELECT concat_ws(',', {_USED_SQL}) AS grouped_by, {', '.join(DIMENSIONS)}, count(*) AS facts,
  count(DISTINCT struct_pack({', '.join(f'{c} := {c}' for c in PERSON)})) AS students,
  count(stage_entreprise) AS internships, count(*) FILTER (WHERE publier) AS published
FROM star_flat GROUP BY CUBE ({', '.join(DIMENSIONS)})
HAVING count(*) > 0
""")

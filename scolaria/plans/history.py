"""Students with their history: one lasting person, and a dated version for each
change of nationality or employer.

A person is known by folded names and birth date, so neither accents nor case
split anyone. The last line of each year tells the person's state in it. Years
in a row with one state make a version, valid until the next one begins, and
every fact belongs to the version that is valid in its year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scolaria.functions import sql_expressions as q
from scolaria.functions.text import fold_accents, name_case
from scolaria.operators.keys import dense_keys
from scolaria.operators.modelling import collated_list, explode_list
from scolaria.plans.staging import STAGING_LINES_SQL
from scolaria.plans.star import staged_build
from scolaria.plans.warehouse import WarehouseBuild, fact_attributes, with_member_keys

PERSON = ("key_nom", "key_prenom", "date_naissance")
STATE = ("nationalite", "entreprise", "pays_entreprise", "date_embauche")
VERSION_COLUMNS = (*PERSON, "version", *STATE, "valid_from", "valid_to")
VERSIONS, SUBJECTS, FACTS = "etudiant_versions", "matiere_versions", "fait_annee_versions"


def named_lines(staging: DataFrame) -> DataFrame:
    """Staged lines with a year and names, and the folded names that identify a person."""
    known = F.col("annee").isNotNull() & F.col("nom").isNotNull() & F.col("prenom").isNotNull()
    return staging.where(known).withColumns({f"key_{c}": fold_accents(name_case(c)) for c in ("nom", "prenom")})


def student_versions(lines: DataFrame) -> DataFrame:
    """Versions of every person in ``named_lines``."""
    yearly = lines.groupBy(*PERSON, "annee").agg(F.max_by(F.struct(*STATE), "line_no").alias("state"))
    # A person has one row a year from here on, however many lines there are.
    by_year = Window.partitionBy(*PERSON).orderBy("annee")
    begins = F.lag("annee").over(by_year).isNull() | ~F.col("state").eqNullSafe(F.lag("state").over(by_year))
    return (
        yearly.withColumn("begins", begins)
        .where("begins")
        .select(
            *PERSON,
            F.row_number().over(by_year).alias("version"),
            "state.*",
            F.col("annee").alias("valid_from"),
            (F.lead("annee").over(by_year) - 1).alias("valid_to"),
        )
    )


def at_version(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """``lines`` with the ``id_version`` of their person that is valid in their year."""
    valid = versions.select("id_version", "valid_from", "valid_to", *[F.col(c).alias(f"_{c}") for c in PERSON])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PERSON]
    within = (F.col("annee") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("annee") <= F.col("valid_to")))
    return lines.join(valid, [*same, within]).select("id_version", *[c for c in lines.columns if c not in PERSON])


def version_subjects(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """One list of subjects for each person and year that has any."""
    taken = explode_list(lines.select(*PERSON, "annee", "matiere"), "matiere").distinct()
    listed = at_version(taken, versions).groupBy("id_version", "annee")
    return listed.agg(collated_list(F.collect_set("matiere")).alias("nom_matiere"))


def version_facts(lines: DataFrame, versions: DataFrame, subjects: DataFrame, build: WarehouseBuild) -> DataFrame:
    """Distinct yearly facts of lines whose person and year have subjects."""
    facts = at_version(fact_attributes(lines, PERSON), versions)
    facts = facts.join(subjects.select("id_version", "annee", "id_matiere"), ["id_version", "annee"])
    facts = with_member_keys(facts, build.schools, build.projects, build.internships)
    return facts.select("annee", "id_version", "id_ecole", "id_stage", "id_projet", "id_matiere").distinct()


def build_history(build: WarehouseBuild) -> None:
    """Write and publish the versions, their subject lists and facts, with the
    schools, projects and internships that the facts refer to."""
    store, version = build.store, build.version
    lines = named_lines(build.staging)

    def keyed(table: str, rows: DataFrame, key: str, order: list[str], by_year: bool = False) -> DataFrame:
        numbered = dense_keys(rows, key, f"{build.work}/{table}", order=order)
        return store.write(version, table, numbered, partition_by=["annee"] if by_year else [])

    versions = keyed(VERSIONS, student_versions(lines), "id_version", [*PERSON, "version"])
    subjects = keyed(SUBJECTS, version_subjects(lines, versions), "id_matiere", ["id_version", "annee"])
    facts = version_facts(lines, versions, subjects, build)
    keyed(FACTS, facts, "id_template", ["annee", "id_version", "id_ecole", "id_stage", "id_projet"], by_year=True)
    store.publish(version, [VERSIONS, SUBJECTS, FACTS, "dimension_ecole", "dimension_projet", "dimension_info_stage"])


def student_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions of all students in the clean export lines."""
    build = staged_build(spark, tables_dir, "student_history")
    build_history(build)
    return build.store.read(VERSIONS).select(*VERSION_COLUMNS)


# Reference SQL (DuckDB, with each table as a view under its name).
_STATE_SQL = ", ".join(f"{c} := {c}" for c in STATE)
STUDENT_HISTORY_SQL = f"""
WITH yearly AS (
  SELECT {q.fold(q.name_case('nom'))} AS key_nom, {q.fold(q.name_case('prenom'))} AS key_prenom, date_naissance, annee,
    arg_max(struct_pack({_STATE_SQL}), line_no) AS state
  FROM ({STAGING_LINES_SQL}) WHERE annee IS NOT NULL AND nom IS NOT NULL AND prenom IS NOT NULL GROUP BY ALL
),
starts AS (
  SELECT * FROM yearly
  WINDOW person AS (PARTITION BY key_nom, key_prenom, date_naissance ORDER BY annee)
  QUALIFY row_number() OVER person = 1 OR state IS DISTINCT FROM lag(state) OVER person
)
SELECT key_nom, key_prenom, date_naissance, (row_number() OVER person)::INTEGER AS version, state.nationalite, state.entreprise,
  state.pays_entreprise, state.date_embauche, annee AS valid_from, (lead(annee) OVER person - 1)::INTEGER AS valid_to
FROM starts WINDOW person AS (PARTITION BY key_nom, key_prenom, date_naissance ORDER BY annee)
"""

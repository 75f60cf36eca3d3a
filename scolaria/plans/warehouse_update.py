"""Load new staging lines into an existing warehouse, keeping its surrogate keys.

Existing rows keep their keys and attributes; new members are appended with
keys from the current maximum + 1, in natural-key order. Only the people
named in the new lines are recomputed: their subject lists (a list whose
subjects grew keeps its key and gets the new text) and their facts (old lines
of those people are included, since a new student row can multiply the facts
of an existing person-year, exactly as a full rebuild would). The result
equals a full rebuild up to the key values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scolaria.operators.keys import dense_keys
from scolaria.plans.audit import audit, require_integrity
from scolaria.plans.staging import load_staging_into
from scolaria.plans.warehouse import (
    WarehouseBuild,
    employer_members,
    fact_rows,
    internship_members,
    project_attrs,
    school_members,
    student_members,
    subject_list_members,
)
from scolaria.schema import WAREHOUSE_TABLES
from scolaria.sources.sheets import read_table
from scolaria.sources.tables import TableStore
from scolaria.storage import new_run_dir

NATURAL = {
    "dimension_employe": ("id_employe", ["date_embauche", "entreprise", "pays"]),
    "dimension_etudiant": ("id_etudiant", ["nom", "prenom", "date_naissance", "nationalite", "id_employe"]),
    "dimension_ecole": ("id_ecole", ["nom_ecole"]),
    "dimension_projet": ("id_projet", ["nom_projet", "description", "publier"]),
    "dimension_info_stage": ("id_stage", ["pays", "entreprise", "date_debut", "date_fin"]),
    "fait_annee": ("id_template", ["annee", "id_etudiant", "id_ecole", "id_stage", "id_projet", "id_matiere"]),
}


def _same(a: DataFrame, b: DataFrame, cols) -> list:
    return [a[c].eqNullSafe(b[c]) for c in cols]


def extend(existing: DataFrame, candidates: DataFrame, key: str, natural: list[str], work: str) -> DataFrame:
    """Existing rows unchanged, plus candidates not present, keyed above the maximum."""
    cand = candidates.select(*natural).distinct()
    new = cand.join(existing.select(*natural), _same(cand, existing.select(*natural), natural), "left_anti")
    top = existing.agg(F.max(key)).first()[0] or 0
    numbered = dense_keys(new, "_rank", work, order=natural)
    added = numbered.select((F.lit(top) + F.col("_rank")).cast("long").alias(key), *natural)
    return existing.select(key, *natural).unionByName(added)


def update_warehouse(
    spark: SparkSession, tables: dict[str, DataFrame], old_staging: DataFrame, new_staging: DataFrame, root: str
) -> dict[str, DataFrame]:
    """New versions of the warehouse tables (and subject-list map) after loading ``new_staging``."""
    store = TableStore(spark, root)
    version = store.new_version()
    work = f"{root}/work/{version}"
    out: dict[str, DataFrame] = {}

    def keep(name: str, df: DataFrame) -> DataFrame:
        out[name] = store.write(version, name, df)
        return out[name]

    key, nat = NATURAL["dimension_employe"]
    employers = keep("dimension_employe", extend(tables["dimension_employe"], employer_members(new_staging), key, nat, f"{work}/e"))
    for name, members in (
        ("dimension_ecole", school_members(new_staging)),
        ("dimension_projet", project_attrs(new_staging)),
        ("dimension_info_stage", internship_members(new_staging)),
    ):
        key, nat = NATURAL[name]
        keep(name, extend(tables[name], members, key, nat, f"{work}/{name}"))
    key, nat = NATURAL["dimension_etudiant"]
    students = keep(
        "dimension_etudiant",
        extend(tables["dimension_etudiant"], student_members(new_staging, employers), key, nat, f"{work}/s"),
    )

    # Lines of the people named in the new lines, old and new.
    people = new_staging.select("nom", "prenom", "date_naissance").distinct()
    everyone = old_staging.unionByName(new_staging)
    affected = everyone.join(people, _same(everyone, people, ["nom", "prenom", "date_naissance"]), "left_semi")

    lists = subject_list_members(affected, students)
    old_lists = tables["subject_lists"]
    pair = ["id_etudiant", "annee"]
    updated = old_lists.drop("nom_matiere").join(lists, pair, "inner").select(
        "id_matiere", "nom_matiere", "id_etudiant", "annee"
    )
    unchanged = old_lists.join(lists.select(*pair), pair, "left_anti").select(
        "id_matiere", "nom_matiere", "id_etudiant", "annee"
    )
    fresh = lists.join(old_lists.select(*pair), pair, "left_anti")
    top = old_lists.agg(F.max("id_matiere")).first()[0] or 0
    numbered = dense_keys(fresh, "_rank", f"{work}/m", order=["id_etudiant", "annee"])
    added = numbered.select(
        (F.lit(top) + F.col("_rank")).cast("long").alias("id_matiere"), "nom_matiere", "id_etudiant", "annee"
    )
    subject_lists = keep("subject_lists", reduce(lambda a, b: a.unionByName(b), [unchanged, updated, added]))
    keep("dimension_matiere", subject_lists.select("id_matiere", "nom_matiere"))

    facts = fact_rows(
        affected, students, out["dimension_ecole"], out["dimension_projet"], out["dimension_info_stage"], subject_lists
    )
    key, nat = NATURAL["fait_annee"]
    keep("fait_annee", extend(tables["fait_annee"], facts, key, nat, f"{work}/f"))
    require_integrity(audit(out, old_staging.unionByName(new_staging)))
    store.publish(version, list(out))
    return out


def incremental_warehouse_load(spark: SparkSession, tables_dir: str, first_new_year: int = 2022) -> DataFrame:
    """Build the warehouse from the lines of years before ``first_new_year`` (and
    lines without a readable year), then load the later years' lines into it.
    Returns table_name and row_count of the updated warehouse."""
    lines = read_table(spark, tables_dir, "staged_records")
    run = new_run_dir(spark, "incremental_warehouse_load")
    staging = load_staging_into(spark, lines, f"{run}/ods")
    is_new = F.coalesce(F.col("annee") >= first_new_year, F.lit(False))
    old, new = staging.where(~is_new), staging.where(is_new)
    build = WarehouseBuild(spark, old, f"{run}/dwh")
    tables = build.tables()
    tables["subject_lists"] = build.subject_lists
    build.publish()
    updated = update_warehouse(spark, tables, old, new, f"{run}/dwh_updated")
    parts = [
        updated[t].agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t in WAREHOUSE_TABLES
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)

"""Warehouse jobs over a table folder: load staging, build, audit, flatten, export.

Each function takes (spark, tables_dir), writes into a fresh folder under the
cluster's shared directory and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scolaria.operators.modelling import explode_list
from scolaria.plans.audit import audit
from scolaria.plans.staging import load_staging_into
from scolaria.plans.warehouse import WarehouseBuild, flatten
from scolaria.schema import WAREHOUSE_TABLES
from scolaria.sources.files import as_csv_text, write_csv
from scolaria.sources.sheets import read_table
from scolaria.storage import completed, new_run_dir, note_write


def staged_build(spark: SparkSession, tables_dir: str, job: str) -> WarehouseBuild:
    """Load staging from the clean export lines and open a warehouse build."""
    root = new_run_dir(spark, job)
    staging = load_staging_into(spark, read_table(spark, tables_dir, "staged_records"), f"{root}/ods")
    return WarehouseBuild(spark, staging, f"{root}/dwh")


def dim_employer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employer dimension: distinct hire date, company and country."""
    return staged_build(spark, tables_dir, "dim_employer").replace("dimension_employe")


def dim_student(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student dimension: distinct names, birth date, nationality and employer key."""
    return staged_build(spark, tables_dir, "dim_student").replace("dimension_etudiant")


def dim_school(spark: SparkSession, tables_dir: str) -> DataFrame:
    """School dimension: distinct non-empty school names."""
    return staged_build(spark, tables_dir, "dim_school").replace("dimension_ecole")


def dim_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project dimension: distinct name, description and published flag."""
    return staged_build(spark, tables_dir, "dim_project").replace("dimension_projet")


def dim_internship(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Internship dimension: distinct country, company and period."""
    return staged_build(spark, tables_dir, "dim_internship").replace("dimension_info_stage")


def dim_subject_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subject list per student-year, with its key and the student-year map."""
    b = staged_build(spark, tables_dir, "dim_subject_list")
    b.replace("dimension_matiere")
    return b.subject_lists.select("id_matiere", "nom_matiere", "id_etudiant", "annee")


def fact_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly fact, laid out by year and sorted by student."""
    return staged_build(spark, tables_dir, "fact_year").replace("fait_annee").select(
        "id_template", "annee", "id_ecole", "id_stage", "id_etudiant", "id_projet", "id_matiere"
    )


def published_build(spark: SparkSession, tables_dir: str, job: str) -> WarehouseBuild:
    b = staged_build(spark, tables_dir, job)
    b.tables()
    b.publish()
    return b


def build_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the warehouse, publish it after an audit, report table sizes."""
    return published_build(spark, tables_dir, "build_warehouse").row_counts()


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violation count per integrity and data check of a built warehouse."""
    b = staged_build(spark, tables_dir, "check_constraints")
    return audit(b.tables(), b.staging)


def star_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact joined to its dimensions, one ordered flat row per fact."""
    b = published_build(spark, tables_dir, "star_flatten")
    return flatten({t: b.store.read(t) for t in WAREHOUSE_TABLES})


def export_tables(tables: dict[str, DataFrame], flat: DataFrame, out_dir: str) -> DataFrame:
    """Write each table and the flat view as CSV (a folder of part files named
    ``<table>.csv``); return file_name and data rows written. Files that a
    stopped run finished in ``out_dir`` are kept.

    Rows are counted in the tables, whose files know their number; the flat view
    has a row for each fact."""
    counts = []
    for name, df in [*tables.items(), ("dwh_flat", flat)]:
        path = f"{out_dir}/{name}.csv"
        if not completed(df.sparkSession, path):
            write_csv(as_csv_text(df, bool_null=""), path)
            note_write(df.sparkSession, path)
        counts.append((f"{name}.csv", tables.get(name, tables["fait_annee"]).count()))
    return flat.sparkSession.createDataFrame(counts, "file_name string, row_count long")


def export_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the seven tables and the flat view as CSV files."""
    b = published_build(spark, tables_dir, "export_warehouse")
    tables = {t: b.store.read(t) for t in WAREHOUSE_TABLES}
    return export_tables(tables, flatten(tables), f"{b.store.root}/exports")


def explode_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per subject of each staged subject list, with its position."""
    staging = load_staging_into(
        spark, read_table(spark, tables_dir, "staged_records"), new_run_dir(spark, "explode_subjects")
    )
    return explode_list(staging.select("line_no", "matiere"), "matiere", item_no="item_no").select(
        "line_no", "item_no", "matiere"
    )

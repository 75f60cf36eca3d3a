"""Per-row views of the cell cleaners over every raw sheet line.

Each is one projection of built-in expressions over the sheet lines: no
shuffle, only the needed columns are read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scolaria.functions import sql_expressions as q
from scolaria.functions.parsing import parse_boolean, parse_date, parse_integer
from scolaria.functions.text import clean_text, name_case
from scolaria.operators.cleaning import fill_from, match_keys_of_raw, parse_typed_cells, repair_interval
from scolaria.schema import DATE_COLUMNS, TEXT_COLUMNS
from scolaria.sources.sheets import read_table


def _rows(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The needed columns of the sheet lines."""
    rows = read_table(spark, tables_dir, "sheet_rows")
    return rows.select(*columns) if columns else rows


def clean_text_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven free-text cells with white space normalised."""
    return _rows(spark, tables_dir, "row_id", *TEXT_COLUMNS).select(
        "row_id", *[clean_text(F.col(c)).alias(c) for c in TEXT_COLUMNS]
    )


def name_case_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surname and given name in name case with lower-case particles."""
    return _rows(spark, tables_dir, "row_id", "nom", "prenom").select(
        "row_id", name_case(F.col("nom")).alias("nom"), name_case(F.col("prenom")).alias("prenom")
    )


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four date cells read from mixed formats."""
    rows = _rows(spark, tables_dir, "row_id", *DATE_COLUMNS)
    return parse_typed_cells(rows, {c: parse_date for c in DATE_COLUMNS})


def parse_booleans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published flag as a three-valued boolean."""
    return parse_typed_cells(_rows(spark, tables_dir, "row_id", "publie"), {"publie": parse_boolean})


def parse_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The year cell as a nullable whole number."""
    return parse_typed_cells(_rows(spark, tables_dir, "row_id", "annee"), {"annee": parse_integer})


def repair_internship_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Internship start and end, swapped where the end comes first."""
    rows = _rows(spark, tables_dir, "row_id", "stage_debut", "stage_fin")
    dates = parse_typed_cells(rows, {"stage_debut": parse_date, "stage_fin": parse_date})
    return repair_interval(dates, "stage_debut", "stage_fin")


def fill_internship_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Internship company, or the employer when it is blank."""
    return _rows(spark, tables_dir, "row_id", "stage_entreprise", "entreprise").select(
        "row_id",
        fill_from(clean_text(F.col("stage_entreprise")), clean_text(F.col("entreprise"))).alias(
            "stage_entreprise"
        ),
    )


def match_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person-year merge key of every raw line."""
    return match_keys_of_raw(_rows(spark, tables_dir, "row_id", "nom", "prenom", "date_naissance", "annee"))


# Reference SQL (DuckDB, with each table as a view under its name).
CLEAN_TEXT_CELLS_SQL = "SELECT row_id, " + ", ".join(
    f"{q.clean_text(c)} AS {c}" for c in TEXT_COLUMNS
) + " FROM sheet_rows"

NAME_CASE_SQL = f"SELECT row_id, {q.name_case('nom')} AS nom, {q.name_case('prenom')} AS prenom FROM sheet_rows"

PARSE_DATES_SQL = "SELECT row_id, " + ", ".join(
    f"{q.parse_date(c)} AS {c}" for c in DATE_COLUMNS
) + " FROM sheet_rows"

PARSE_BOOLEANS_SQL = f"SELECT row_id, {q.parse_boolean('publie')} AS publie FROM sheet_rows"

PARSE_YEARS_SQL = f"SELECT row_id, {q.parse_integer('annee')} AS annee FROM sheet_rows"

REPAIR_INTERNSHIP_PERIODS_SQL = f"""
SELECT row_id,
  CASE WHEN d IS NOT NULL AND f IS NOT NULL AND f < d THEN f ELSE d END AS stage_debut,
  CASE WHEN d IS NOT NULL AND f IS NOT NULL AND f < d THEN d ELSE f END AS stage_fin
FROM (SELECT row_id, {q.parse_date('stage_debut')} AS d, {q.parse_date('stage_fin')} AS f FROM sheet_rows)
"""

FILL_INTERNSHIP_COMPANY_SQL = f"""
SELECT row_id, coalesce(NULLIF({q.clean_text('stage_entreprise')}, ''), NULLIF({q.clean_text('entreprise')}, ''))
  AS stage_entreprise
FROM sheet_rows
"""

MATCH_KEYS_SQL = f"""
SELECT row_id, {q.fold(q.name_case('nom'))} AS key_nom, {q.fold(q.name_case('prenom'))} AS key_prenom,
  {q.parse_date('date_naissance')} AS key_naissance, {q.parse_integer('annee')} AS key_annee
FROM sheet_rows
"""

"""The cleaning job: delivered sheet lines -> one clean record per person and year.

Plan: scan the lines (only the columns used) -> semi-join the accepted files
-> one projection of column cleaners and the match key (built-in expressions)
-> partial aggregate per map task -> one shuffle on the four key parts -> final
aggregate -> write. The clean table, its CSV text, the list of rejected files
and the quality report are written into the run folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scolaria.functions import sql_expressions as q
from scolaria.functions.formatting import format_boolean, format_date
from scolaria.operators.cleaning import clean_cells, with_match_keys
from scolaria.operators.consolidation import RECORD_RULES, consolidate
from scolaria.schema import DATE_COLUMNS, MATCH_KEY, RECORD_COLUMNS, REQUIRED_HEADERS
from scolaria.sources.files import as_csv_text, write_csv, write_json_document
from scolaria.sources.sheets import accepted_rows, read_table, validate_files
from scolaria.storage import completed, new_run_dir, note_write


def cleaned_lines(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Accepted sheet lines with cleaned cells, source order and match key."""
    lines = accepted_rows(rows, files).select("_ord", "file_id", "row_id", *RECORD_COLUMNS)
    return with_match_keys(clean_cells(lines))


def consolidate_records(lines: DataFrame, keep_keys: bool = False) -> DataFrame:
    """Merge cleaned lines into one record per person-year key."""
    return consolidate(lines, MATCH_KEY, RECORD_RULES, keep_keys=keep_keys)


def clean_sheet_rows(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Clean records from raw sheet lines and the file register."""
    return consolidate_records(cleaned_lines(rows, files))


def report_counts() -> dict[str, Column]:
    """The counts behind a quality report; those of parts of a table add up."""
    p = F.col("publie")
    return {
        "n": F.count(F.lit(1)),
        "t": F.count_if(p),
        "f": F.count_if(~p),
        "u": F.count_if(p.isNull()),
        **{f"null_{c}": F.count_if(F.col(c).isNull()) for c in DATE_COLUMNS},
    }


def quality_report_of(clean: DataFrame) -> DataFrame:
    """One row: clean row count, published-flag distribution (only non-zero
    entries) and missing-value count of each date column."""
    return report_of_counts(clean.agg(*[count.alias(name) for name, count in report_counts().items()]))


def report_of_counts(row: DataFrame) -> DataFrame:
    """The quality report from one row of ``report_counts``."""
    publie = F.map_filter(
        F.create_map(
            F.lit("True"), F.col("t"), F.lit("False"), F.col("f"), F.lit("NULL"), F.col("u")
        ),
        lambda k, v: v > 0,
    )
    dates = F.create_map(*[x for c in DATE_COLUMNS for x in (F.lit(c), F.col(f"null_{c}"))])
    return row.select(
        F.col("n").cast("long").alias("nb_lignes_sortie"),
        F.transform_values(publie, lambda k, v: v.cast("long")).alias("compte_publie"),
        F.transform_values(dates, lambda k, v: v.cast("long")).alias("dates_vides"),
    )


def clean_csv_text(clean: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean table as export text: publie True/False/NULL, dates ISO or empty.

    The columns ``keep`` come first, as they are."""
    cols = [F.col(c) for c in keep]
    for c in RECORD_COLUMNS:
        if c == "publie":
            cols.append(format_boolean(F.col(c), "NULL").alias(c))
        elif c in DATE_COLUMNS:
            cols.append(format_date(F.col(c), "").alias(c))
        else:
            cols.append(F.col(c).cast("string").alias(c))
    return clean.select(*cols)


@dataclass(frozen=True)
class CleaningOutputs:
    run_dir: str
    clean_table: str
    clean_csv: str
    rejected_files: str
    quality_report: str


def cleaning_outputs(run_dir: str) -> CleaningOutputs:
    """Where a cleaning run in ``run_dir`` writes."""
    return CleaningOutputs(run_dir, *[f"{run_dir}/{name}" for name in ("clean_table", "clean_csv", "rejected_files", "quality_report")])


def write_clean(spark: SparkSession, tables_dir: str, out: CleaningOutputs) -> None:
    """Write the rejected files, the clean table and its quality report.

    Outputs that an earlier, stopped run finished are kept.
    """
    rows = read_table(spark, tables_dir, "sheet_rows")
    files = read_table(spark, tables_dir, "sheet_files")
    if not completed(spark, out.rejected_files):
        rejected = validate_files(files, rows).where(F.col("status") != "ok")
        rejected.write.mode("overwrite").parquet(out.rejected_files)
        note_write(spark, out.rejected_files)
    if not completed(spark, out.clean_table):
        clean_sheet_rows(rows, files).write.mode("overwrite").parquet(out.clean_table)
        note_write(spark, out.clean_table)
    if not completed(spark, out.quality_report):
        write_json_document(quality_report_of(spark.read.parquet(out.clean_table)), out.quality_report)
        note_write(spark, out.quality_report)


def write_clean_csv(spark: SparkSession, out: CleaningOutputs) -> None:
    """Write the clean table as CSV, unless that is done."""
    if not completed(spark, out.clean_csv):
        write_csv(clean_csv_text(spark.read.parquet(out.clean_table)), out.clean_csv)
        note_write(spark, out.clean_csv)


def run_cleaning(spark: SparkSession, tables_dir: str) -> CleaningOutputs:
    """Run the cleaning stage and write all its outputs into a new folder."""
    out = cleaning_outputs(new_run_dir(spark, "clean_records"))
    write_clean(spark, tables_dir, out)
    write_clean_csv(spark, out)
    return out


def clean_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean records of all delivered sheet lines (written, then read back)."""
    out = run_cleaning(spark, tables_dir)
    return spark.read.parquet(out.clean_table)


def read_quality_report(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(
        "nb_lignes_sortie long, compte_publie map<string,long>, dates_vides map<string,long>"
    ).json(path)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality report of all delivered sheet lines, without writing the clean table."""
    path = f"{new_run_dir(spark, 'quality_report')}/quality_report"
    write_json_document(quality_report_of(clean_records_frame(spark, tables_dir)), path)
    return read_quality_report(spark, path)


def validate_sheet_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict per delivered file: accepted, or why it is rejected."""
    return validate_files(
        read_table(spark, tables_dir, "sheet_files"), read_table(spark, tables_dir, "sheet_rows")
    )


def clean_records_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean records as a lazy DataFrame, without writing (for derived reports)."""
    return clean_sheet_rows(
        read_table(spark, tables_dir, "sheet_rows"), read_table(spark, tables_dir, "sheet_files")
    )


# Reference SQL (DuckDB, with each table as a view under its name).
_REQUIRED_SQL = "[" + ", ".join(f"'{h}'" for h in REQUIRED_HEADERS) + "]"

VALIDATE_SHEET_FILES_SQL = f"""
SELECT f.file_id, f.file_name, coalesce(c.n, 0)::BIGINT AS data_rows,
  list_filter({_REQUIRED_SQL}, lambda h: NOT coalesce(list_contains(f.headers, h), false)) AS missing_headers,
  CASE WHEN coalesce(c.n, 0) = 0 THEN 'no_data'
       WHEN len(list_filter({_REQUIRED_SQL}, lambda h: NOT coalesce(list_contains(f.headers, h), false))) > 0
       THEN 'missing_columns' ELSE 'ok' END AS status,
  (f.declared_rows IS NOT NULL AND f.declared_rows <> coalesce(c.n, 0)) AS declared_mismatch
FROM sheet_files f LEFT JOIN (SELECT file_id, count(*) AS n FROM sheet_rows GROUP BY file_id) c USING (file_id)
"""

# Cleaned lines of accepted files, with source order and match key.
CLEAN_LINES_SQL = f"""
WITH ok AS (
  SELECT file_id FROM sheet_files
  WHERE len(list_filter({_REQUIRED_SQL}, lambda h: NOT coalesce(list_contains(headers, h), false))) = 0
), p AS (
  SELECT row_id, file_id, sheet_row, (loaded_at, file_id, sheet_row, row_id) AS ord,
    {q.name_case('nom')} AS nom, {q.name_case('prenom')} AS prenom,
    {q.parse_date('date_naissance')} AS date_naissance, {q.parse_integer('annee')} AS annee,
    {q.clean_text('nationalite')} AS nationalite, {q.clean_text('ecole')} AS ecole,
    {q.clean_text('matiere')} AS matiere, {q.clean_text('projet')} AS projet,
    {q.clean_text('description_projet')} AS description_projet, {q.parse_boolean('publie')} AS publie,
    {q.clean_text('entreprise')} AS entreprise, {q.clean_text('pays_entreprise')} AS pays_entreprise,
    {q.parse_date('date_embauche')} AS date_embauche, {q.clean_text('stage_entreprise')} AS own_stage_entreprise,
    {q.clean_text('stage_pays')} AS stage_pays,
    {q.parse_date('stage_debut')} AS d0, {q.parse_date('stage_fin')} AS f0
  FROM sheet_rows WHERE file_id IN (SELECT file_id FROM ok)
)
SELECT *, coalesce(NULLIF(own_stage_entreprise, ''), NULLIF(entreprise, '')) AS stage_entreprise,
  CASE WHEN d0 IS NOT NULL AND f0 IS NOT NULL AND f0 < d0 THEN f0 ELSE d0 END AS stage_debut,
  CASE WHEN d0 IS NOT NULL AND f0 IS NOT NULL AND f0 < d0 THEN d0 ELSE f0 END AS stage_fin,
  {q.fold('nom')} AS key_nom, {q.fold('prenom')} AS key_prenom,
  date_naissance AS key_naissance, annee AS key_annee
FROM p
"""


def _first(c: str) -> str:
    return f"arg_min({c}, ord) FILTER (WHERE {c} IS NOT NULL) AS {c}"


CLEAN_RECORDS_SQL = f"""
WITH l AS ({CLEAN_LINES_SQL})
SELECT {_first('nom')}, {_first('prenom')}, {_first('date_naissance')}, {_first('annee')},
  {_first('nationalite')}, {_first('ecole')},
  NULLIF(array_to_string(list_sort(list_distinct(list(matiere) FILTER (WHERE matiere <> ''))), '; '), '') AS matiere,
  {_first('projet')},
  arg_min(description_projet, (-length(description_projet), ord)) FILTER (WHERE length(description_projet) > 0)
    AS description_projet,
  bool_or(publie) AS publie, {_first('entreprise')}, {_first('pays_entreprise')},
  max(date_embauche) AS date_embauche, {_first('stage_entreprise')}, {_first('stage_pays')},
  min(stage_debut) AS stage_debut, max(stage_fin) AS stage_fin
FROM l GROUP BY key_nom, key_prenom, key_naissance, key_annee
"""

def records_with_keys_sql(lines: str = "true") -> str:
    """Clean records, after their match key, of the sheet lines that meet a condition."""
    records = CLEAN_RECORDS_SQL.replace("FROM sheet_rows WHERE", f"FROM sheet_rows WHERE {lines} AND", 1)
    lines_part, _, values = records.rpartition("\nSELECT ")
    return f"{lines_part}\nSELECT {', '.join(MATCH_KEY)}, {values}"


QUALITY_REPORT_SQL = f"""
WITH c AS ({CLEAN_RECORDS_SQL})
SELECT count(*)::BIGINT AS nb_lignes_sortie,
  map_from_entries(list_filter([
    {{'key': 'True', 'value': count_if(publie)::BIGINT}},
    {{'key': 'False', 'value': count_if(NOT publie)::BIGINT}},
    {{'key': 'NULL', 'value': count_if(publie IS NULL)::BIGINT}}], lambda e: e.value > 0)) AS compte_publie,
  MAP {{'date_naissance': count_if(date_naissance IS NULL)::BIGINT,
       'date_embauche': count_if(date_embauche IS NULL)::BIGINT,
       'stage_debut': count_if(stage_debut IS NULL)::BIGINT,
       'stage_fin': count_if(stage_fin IS NULL)::BIGINT}} AS dates_vides
FROM c
"""

__all__ = [
    "as_csv_text",
    "clean_records",
    "clean_records_frame",
    "clean_sheet_rows",
    "quality_report",
    "run_cleaning",
    "validate_sheet_files",
]

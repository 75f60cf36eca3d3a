"""Records that a swapped, missing or unreadable date had split, put together again.

Birth dates and years are repaired from other lines of the same names before
lines are merged. A date written with slashes may be month first: it is read so
if only that agrees with a date of the same names that leaves no doubt. A missing
date is the only such date of the names, and a missing year that of most lines
of its file, if the person is known in that year.

What the other lines say is reduced to distinct names and dates first, so a name
that very many lines share adds few rows to each lookup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scolaria.functions.text import trim_white_space
from scolaria.operators.cleaning import clean_cells, with_match_keys
from scolaria.plans.clean import CLEAN_LINES_SQL, CLEAN_RECORDS_SQL, consolidate_records, quality_report_of
from scolaria.schema import RECORD_COLUMNS
from scolaria.sources.files import write_json_document
from scolaria.sources.sheets import accepted_rows, read_table
from scolaria.storage import new_run_dir, write_then_read

NAMES = ["key_nom", "key_prenom"]
SLASHED = r"^\d{1,2}/\d{1,2}/\d{4}$"


def _slashed(form: str) -> Column:
    cell = trim_white_space(F.col("_cell"))
    return F.when(cell.rlike(SLASHED), F.try_to_date(cell, form))


def _with(lines: DataFrame, found: DataFrame, on: Sequence[str], name: str) -> DataFrame:
    """``lines`` with the column ``name`` of the one row of ``found`` that equals them in ``on``."""
    other = found.select(*[F.col(c).alias(f"_{c}") for c in on], name)
    return lines.join(other, [F.col(c) == F.col(f"_{c}") for c in on], "left").drop(*[f"_{c}" for c in on])


def repair_dates(lines: DataFrame) -> DataFrame:
    """Cleaned lines, whose ``_cell`` is the birth date as written, with repaired
    birth dates and years; ``read_birth`` and ``read_year`` are those from before."""
    month_first = _slashed("M/d/yyyy")
    doubtful = month_first.isNotNull() & (month_first != F.coalesce(_slashed("d/M/yyyy"), month_first))
    named = (F.col("key_nom") != "") & (F.col("key_prenom") != "")
    lines = lines.withColumns(
        {"read_birth": F.col("date_naissance"), "read_year": F.col("annee"), "named": named, "other": F.when(doubtful & named, month_first)}
    )
    sure = lines.where("named and other is null and read_birth is not null").select(*NAMES, F.col("read_birth").alias("sure")).distinct()
    doubts = lines.where("other is not null").select(*NAMES, "read_birth", "other").distinct()
    swapped = doubts.join(sure.withColumnRenamed("sure", "other"), [*NAMES, "other"], "left_semi").join(
        sure.withColumnRenamed("sure", "read_birth"), [*NAMES, "read_birth"], "left_anti"
    )
    lines = _with(lines, swapped.withColumn("swapped", F.col("other")), [*NAMES, "read_birth", "other"], "swapped")
    only = sure.groupBy(*NAMES).agg(F.min("sure").alias("only"), F.count(F.lit(1)).alias("n")).where("n = 1")
    # Lines that need no date get no name to look up, which spares the common names.
    wanted = F.when(F.col("named") & F.col("read_birth").isNull(), F.col("key_nom"))
    lines = lines.withColumn("wanted", wanted)
    lines = _with(lines, only.withColumnRenamed("key_nom", "wanted"), ["wanted", "key_prenom"], "only").drop("wanted")
    lines = lines.withColumn("date_naissance", F.coalesce("swapped", "read_birth", "only"))

    years = lines.where("read_year is not null").groupBy("file_id", "read_year").agg(F.count(F.lit(1)).alias("n"))
    most = years.groupBy("file_id").agg(F.max_by("read_year", "n").alias("usual"), F.max("n").alias("top"), F.sum("n").alias("n"))
    lines = _with(lines, most.where("2 * top > n"), ["file_id"], "usual")
    seen = lines.where("named and date_naissance is not null and read_year is not null").select(
        *NAMES, "date_naissance", F.col("read_year").alias("usual")
    )
    lines = lines.withColumn("usual", F.when(F.col("named") & F.col("read_year").isNull(), F.col("usual")))
    known = seen.distinct().withColumn("known", F.col("usual"))
    lines = _with(lines, known, [*NAMES, "date_naissance", "usual"], "known")
    return lines.withColumn("annee", F.coalesce("read_year", "known")).drop("named", "other", "swapped", "only", "usual", "known")


def reunite_split_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean records with repaired dates; also writes the quality report and the repaired lines."""
    run = new_run_dir(spark, "reunite_split_records")
    rows = accepted_rows(read_table(spark, tables_dir, "sheet_rows"), read_table(spark, tables_dir, "sheet_files"))
    lines = rows.select("_ord", "row_id", "file_id", F.col("date_naissance").alias("_cell"), *RECORD_COLUMNS)
    repaired = write_then_read(repair_dates(with_match_keys(clean_cells(lines))), f"{run}/lines")
    differs = ~F.col("date_naissance").eqNullSafe(F.col("read_birth")) | ~F.col("annee").eqNullSafe(F.col("read_year"))
    repaired.where(differs).select("row_id", "read_birth", "date_naissance", "read_year", "annee").write.parquet(f"{run}/repairs")
    clean = write_then_read(consolidate_records(with_match_keys(repaired)), f"{run}/clean_table")
    write_json_document(quality_report_of(clean), f"{run}/quality_report")
    return clean


# Reference SQL (DuckDB, with each table as a view under its name).
_FIRST_SQL = "CASE WHEN regexp_full_match(trim(cell), '\\d{1,2}/\\d{1,2}/\\d{4}') THEN try_strptime(trim(cell), '%s/%%Y')::DATE END"
_SAME_NAMES_SQL = "o.key_nom = r.key_nom AND o.key_prenom = r.key_prenom"
_REPAIRED_LINES_SQL = f"""
WITH read AS MATERIALIZED (
  SELECT c.*, {_FIRST_SQL % '%d/%m'} AS by_day, {_FIRST_SQL % '%m/%d'} AS by_month, c.key_nom <> '' AND c.key_prenom <> '' AS named
  FROM ({CLEAN_LINES_SQL}) c JOIN (SELECT row_id, date_naissance AS cell FROM sheet_rows) USING (row_id)
),
sure AS MATERIALIZED (
  SELECT DISTINCT key_nom, key_prenom, key_naissance AS born FROM read
  WHERE named AND key_naissance IS NOT NULL AND (by_day IS NULL OR by_month IS NULL OR by_day = by_month)
),
born AS MATERIALIZED (
  SELECT r.* REPLACE (CASE
    WHEN NOT named THEN key_naissance
    WHEN by_day <> by_month AND EXISTS (FROM sure o WHERE {_SAME_NAMES_SQL} AND o.born = by_month)
      AND NOT EXISTS (FROM sure o WHERE {_SAME_NAMES_SQL} AND o.born = by_day) THEN by_month
    WHEN key_naissance IS NULL AND (SELECT count(*) FROM sure o WHERE {_SAME_NAMES_SQL}) = 1
      THEN (SELECT min(born) FROM sure o WHERE {_SAME_NAMES_SQL})
    ELSE key_naissance END AS key_naissance)
  FROM read r
),
usual AS (
  SELECT file_id, annee AS usual FROM (
    SELECT file_id, annee, count(*) AS n, sum(count(*)) OVER (PARTITION BY file_id) AS all_years
    FROM read WHERE annee IS NOT NULL GROUP BY file_id, annee
  ) WHERE 2 * n > all_years
),
dated AS (
  SELECT r.* REPLACE (CASE WHEN annee IS NULL AND named AND EXISTS (
    FROM born o WHERE {_SAME_NAMES_SQL} AND o.key_naissance = r.key_naissance AND o.annee = usual) THEN usual ELSE annee END AS key_annee)
  FROM born r LEFT JOIN usual USING (file_id)
)
SELECT * REPLACE (key_naissance AS date_naissance, key_annee AS annee) FROM dated
"""
REUNITE_SPLIT_RECORDS_SQL = CLEAN_RECORDS_SQL.replace(CLEAN_LINES_SQL, _REPAIRED_LINES_SQL, 1)

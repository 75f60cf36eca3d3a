"""What became of every delivered sheet line: its clean record, and the warehouse
facts that came of it or why none did.

Lines are not carried through the chain. A clean record keeps its match key, so
each line finds its record again by the key it was merged under, and facts are
counted once for each record. Both are joins, in which adaptive execution can
spread a person with a large share of all lines over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scolaria.operators.modelling import lookup_key
from scolaria.plans.clean import (
    CLEAN_LINES_SQL,
    CLEAN_RECORDS_SQL,
    clean_csv_text,
    cleaned_lines,
    consolidate_records,
    records_with_keys_sql,
)
from scolaria.plans.loading import CSV_ROUNDTRIP_CLEAN_SQL, drop_reason
from scolaria.plans.staging import STAGING_LINES_SQL, load_staging_into
from scolaria.plans.warehouse import STUDENT_LOOKUP, WAREHOUSE_CTES, WarehouseBuild
from scolaria.schema import CLEAN_KEY, MATCH_KEY
from scolaria.sources.sheets import accepted_files, read_table
from scolaria.storage import new_run_dir, write_then_read


def facts_by_line(staging: DataFrame, students: DataFrame, subject_lists: DataFrame) -> DataFrame:
    """(line_no, facts) for staged lines that yield facts: one for each student
    with the line's names and birth date who has subjects in its year."""
    named = staging.where(F.col("annee").isNotNull()).select("line_no", "nom", "prenom", "date_naissance", "annee")
    matched = lookup_key(named, students, "id_etudiant", STUDENT_LOOKUP, how="inner")
    taught = matched.join(subject_lists.select("id_etudiant", "annee"), ["id_etudiant", "annee"], "left_semi")
    return taught.groupBy("line_no").agg(F.count(F.lit(1)).alias("facts"))


def trace_rows(spark: SparkSession, rows: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """(row_id, outcome, record key, facts) for every sheet line; works under ``root``."""
    lines = write_then_read(cleaned_lines(rows, files).select("row_id", *MATCH_KEY), f"{root}/keys")
    records = consolidate_records(cleaned_lines(rows, files), keep_keys=True)
    records = write_then_read(records.withColumn("line_no", F.monotonically_increasing_id()), f"{root}/records")
    staging = load_staging_into(spark, clean_csv_text(records, keep=["line_no"]), f"{root}/ods")
    build = WarehouseBuild(spark, staging, f"{root}/dwh")
    facts = facts_by_line(staging, build.students, build.subject_lists)
    outcomes = staging.join(facts, "line_no", "left").select(
        "line_no",
        F.when(F.col("facts") > 0, F.lit("fact")).otherwise(drop_reason()).alias("outcome"),
        F.coalesce("facts", F.lit(0)).alias("facts"),
    )
    traced = records.select("line_no", *CLEAN_KEY, *[F.col(k).alias(f"_{k}") for k in MATCH_KEY]).join(outcomes, "line_no")
    same_key = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in MATCH_KEY])
    accepted = lines.join(traced, same_key).select("row_id", "outcome", *CLEAN_KEY, "facts")
    rejected = rows.join(accepted_files(files), "file_id", "left_anti")
    left_out = rejected.select("row_id", F.lit("rejected_file").alias("outcome"), F.lit(0).cast("bigint").alias("facts"))
    return accepted.unionByName(left_out, allowMissingColumns=True)


def raw_row_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean record and the number of facts of every delivered sheet line."""
    rows, files = read_table(spark, tables_dir, "sheet_rows"), read_table(spark, tables_dir, "sheet_files")
    return trace_rows(spark, rows, files, new_run_dir(spark, "raw_row_lineage"))


# Reference SQL (DuckDB, with each table as a view under its name).
_STAGED_SQL = CSV_ROUNDTRIP_CLEAN_SQL.replace(f"({CLEAN_RECORDS_SQL})", "records", 1).replace("SELECT ", "SELECT line_no, ", 1)
RAW_ROW_LINEAGE_SQL = f"""
WITH records AS MATERIALIZED (SELECT row_number() OVER () AS line_no, * FROM ({records_with_keys_sql()})),
{WAREHOUSE_CTES.replace(STAGING_LINES_SQL, _STAGED_SQL, 1)},
yielded AS (
  SELECT line_no, count(*) AS facts FROM dated JOIN subject_lists USING (id_etudiant, annee) GROUP BY line_no
)
SELECT row_id, CASE WHEN r.line_no IS NULL THEN 'rejected_file' WHEN facts > 0 THEN 'fact' WHEN s.annee IS NULL THEN 'no_year'
    WHEN NOT s.named THEN 'no_name' WHEN trim(replace(coalesce(s.matiere, ''), ';', '')) = '' THEN 'no_subject'
    ELSE 'no_subject_list' END AS outcome,
  r.nom, r.prenom, r.date_naissance, r.annee, coalesce(facts, 0)::BIGINT AS facts
FROM sheet_rows
LEFT JOIN ({CLEAN_LINES_SQL}) l USING (row_id)
LEFT JOIN records r ON l.row_id IS NOT NULL AND {' AND '.join(f'l.{k} IS NOT DISTINCT FROM r.{k}' for k in MATCH_KEY)}
LEFT JOIN lines s USING (line_no)
LEFT JOIN yielded USING (line_no)
"""

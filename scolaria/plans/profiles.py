"""Profiles of the raw sheet lines and diagnostics of the cleaning merge.

Column profiles unpivot the 17 cells into (column, value) rows with one
``stack`` and aggregate them once, instead of one job per column. The merge
diagnostics group lines exactly as the cleaning job does (the four match-key
parts) and rely only on aggregates with a map-side phase.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scolaria.functions import sql_expressions as q
from scolaria.functions.parsing import parse_boolean, parse_date, parse_integer
from scolaria.functions.text import clean_text, fold_accents, name_case, trim_white_space
from scolaria.operators.cleaning import parse_typed_cells
from scolaria.operators.consolidation import first_non_null
from scolaria.plans.clean import cleaned_lines, clean_records_frame
from scolaria.schema import CLEAN_KEY, DATE_COLUMNS, MATCH_KEY, RECORD_COLUMNS
from scolaria.sources.sheets import accepted_rows, read_table


def unpivot(df: DataFrame, columns, keep=()) -> DataFrame:
    """(keep..., column_name, value) rows, one per listed column."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return df.selectExpr(*keep, f"stack({len(columns)}, {pairs}) as (column_name, value)")


def column_null_profile_of(rows: DataFrame) -> DataFrame:
    # Each value is counted and cleaned once; what follows works on distinct values.
    values = unpivot(rows.select(*RECORD_COLUMNS), RECORD_COLUMNS).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    cleaned = values.groupBy("column_name", clean_text(F.col("value")).alias("text")).agg(
        F.sum("n").alias("n"), F.count("value").alias("spellings")
    )

    def cells(kind: Column) -> Column:
        return F.coalesce(F.sum(F.when(kind, F.col("n"))), F.lit(0))

    return cleaned.groupBy("column_name").agg(
        cells(F.col("text").isNull()).alias("nulls"),
        cells(F.col("text") == "").alias("blanks"),
        cells(F.col("text") != "").alias("filled"),
        F.sum("spellings").alias("distinct_raw"),
        F.count_if(F.col("text") != "").alias("distinct_clean"),
    ).select(
        "column_name", *[F.col(c).cast("long") for c in ("nulls", "blanks", "filled", "distinct_raw", "distinct_clean")]
    )


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null, blank and filled cells and distinct values of every raw cell column."""
    return column_null_profile_of(read_table(spark, tables_dir, "sheet_rows"))


def date_format_profile_of(rows: DataFrame) -> DataFrame:
    from scolaria.functions.parsing import date_format_name

    cells = unpivot(rows.select(*DATE_COLUMNS), DATE_COLUMNS).where(F.col("value").isNotNull())
    trimmed = cells.withColumn("value", trim_white_space(F.col("value")))
    return (
        trimmed.withColumn("date_format", date_format_name(F.col("value"), trimmed=True))
        .groupBy("column_name", "date_format")
        .agg(F.count(F.lit(1)).alias("cells"))
    )


def date_format_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of each raw date column per written format, empty or unreadable."""
    return date_format_profile_of(read_table(spark, tables_dir, "sheet_rows"))


def boolean_token_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct spelling of the published flag, its count and its reading."""
    rows = read_table(spark, tables_dir, "sheet_rows").where(F.col("publie").isNotNull())
    g = rows.groupBy(F.col("publie").alias("token")).agg(F.count(F.lit(1)).alias("cells"))
    return g.select("token", "cells", parse_boolean(F.col("token")).alias("parsed"))


def duplicate_sheet_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical lines (all 17 cells, nulls equal) inside one file."""
    rows = read_table(spark, tables_dir, "sheet_rows")
    g = rows.groupBy("file_id", *RECORD_COLUMNS).agg(
        F.min("sheet_row").alias("first_sheet_row"), F.count(F.lit(1)).alias("copies")
    )
    return g.where(F.col("copies") >= 2).select("file_id", "first_sheet_row", "copies")


def late_rows_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows loaded on or after 1 April of the year after their school year."""
    rows = parse_typed_cells(
        read_table(spark, tables_dir, "sheet_rows").select("annee", "loaded_at"), {"annee": parse_integer}
    ).where(F.col("annee").isNotNull())
    # A typed year may be any number; one beyond what a timestamp holds has no deadline.
    following = F.when(F.abs(F.col("annee").cast("long")) < 200_000, F.col("annee") + 1)
    deadline = F.try_make_timestamp(following, F.lit(4), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    late = rows.withColumn("_deadline", deadline).where(F.col("loaded_at") >= F.col("_deadline"))
    days = F.floor(
        (F.unix_micros(F.col("loaded_at")) - F.unix_micros(F.col("_deadline"))) / F.lit(86_400_000_000)
    )
    utc_day = F.floor(F.unix_micros(F.col("loaded_at")) / F.lit(86_400_000_000)).cast("int")
    return late.groupBy(
        "annee", F.year(F.date_add(F.lit("1970-01-01").cast("date"), utc_day)).alias("load_year")
    ).agg(F.count(F.lit(1)).alias("late_rows"), F.max(days).cast("long").alias("max_days_late"))


def file_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: data rows and cells that fail to parse."""
    files = read_table(spark, tables_dir, "sheet_files")
    rows = read_table(spark, tables_dir, "sheet_rows").select(
        "file_id", "nom", "prenom", "annee", "publie", *DATE_COLUMNS
    )
    parsers = {"annee": parse_integer, "publie": parse_boolean, **{c: parse_date for c in DATE_COLUMNS}}
    trimmed = rows.withColumns({c: trim_white_space(F.col(c)) for c in parsers})
    parsed = trimmed.withColumns({f"_p_{c}": f(F.col(c), trimmed=True) for c, f in parsers.items()})

    def bad(c: str):
        return F.col(c).isNotNull() & (F.col(c) != "") & F.col(f"_p_{c}").isNull()

    per_file = parsed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.sum(sum(bad(c).cast("long") for c in DATE_COLUMNS)).alias("bad_dates"),
        F.count_if(bad("annee")).alias("bad_years"),
        F.count_if(bad("publie")).alias("bad_flags"),
        F.count_if(
            F.coalesce(clean_text(F.col("nom")), F.lit("")).eqNullSafe("")
            | F.coalesce(clean_text(F.col("prenom")), F.lit("")).eqNullSafe("")
        ).alias("blank_names"),
    )
    out = files.select("file_id").join(per_file, "file_id", "left")
    return out.select(
        "file_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("data_rows", "bad_dates", "bad_years", "bad_flags", "blank_names")],
    )


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose rows, in sheet order, repeat a file received earlier."""
    from scolaria.operators.fingerprints import repeated_files

    return repeated_files(read_table(spark, tables_dir, "sheet_files"), read_table(spark, tables_dir, "sheet_rows"))


# --- merge diagnostics over the cleaning groups -----------------------------


def _clean_names(order: str = "_ord"):
    o = F.col(order)
    return [first_non_null(c, o).alias(c) for c in CLEAN_KEY]


def merge_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year: raw rows, person-years, merged and conflicting groups, largest group."""
    rows = read_table(spark, tables_dir, "sheet_rows")
    files = read_table(spark, tables_dir, "sheet_files")
    lines = cleaned_lines(rows, files).withColumnRenamed("parsed_stage_debut", "_raw_debut")
    groups = lines.groupBy(*MATCH_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.nullif(F.col("projet"), F.lit(""))).alias("_projets"),
        F.count_distinct("_raw_debut").alias("_debuts"),
    )
    return groups.groupBy(F.col("key_annee").alias("annee")).agg(
        F.sum("n").cast("long").alias("raw_rows"),
        F.count(F.lit(1)).alias("person_years"),
        F.count_if(F.col("n") >= 2).alias("merged_groups"),
        F.max("n").cast("long").alias("largest_group"),
        F.count_if((F.col("_projets") > 1) | (F.col("_debuts") > 1)).alias("conflicting_groups"),
    )


def publication_flag_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person-years whose raw rows say both published and not published."""
    lines = cleaned_lines(read_table(spark, tables_dir, "sheet_rows"), read_table(spark, tables_dir, "sheet_files"))
    p = F.col("publie")
    g = lines.groupBy(*MATCH_KEY).agg(
        *_clean_names(),
        F.count_if(p).alias("true_rows"),
        F.count_if(~p).alias("false_rows"),
        F.count_if(p.isNull()).alias("unknown_rows"),
    )
    return g.where((F.col("true_rows") > 0) & (F.col("false_rows") > 0)).select(
        *CLEAN_KEY, "true_rows", "false_rows", "unknown_rows"
    )


def masked_internship_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean records whose internship company came from the employer while a
    row of the group named a different, real internship company."""
    rows = read_table(spark, tables_dir, "sheet_rows")
    files = read_table(spark, tables_dir, "sheet_files")
    lines = cleaned_lines(rows, files).withColumnRenamed("own_stage_entreprise", "_own")
    o = F.col("_ord")
    filled_first = F.when(F.col("stage_entreprise").isNotNull(), o)
    groups = lines.groupBy(*MATCH_KEY).agg(
        *_clean_names(),
        F.min_by("stage_entreprise", filled_first).alias("filled_company"),
        F.min_by(F.coalesce(F.col("_own"), F.lit("")), filled_first).alias("_own_at_first"),
    )
    # First two distinct non-empty own companies of each group, by first appearance.
    owns = (
        lines.where(F.length("_own") > 0)
        .groupBy(*MATCH_KEY, "_own")
        .agg(F.min("_ord").alias("_first"))
    )
    w = Window.partitionBy(*MATCH_KEY).orderBy("_first")
    top2 = owns.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= 2)
    firsts = top2.groupBy(*MATCH_KEY).agg(
        F.max(F.when(F.col("_rank") == 1, F.col("_own"))).alias("_o1"),
        F.max(F.when(F.col("_rank") == 2, F.col("_own"))).alias("_o2"),
    )
    cond = [groups[k].eqNullSafe(firsts[k]) for k in MATCH_KEY]
    j = groups.join(firsts, cond)
    differing = F.when(F.col("_o1") != F.col("filled_company"), F.col("_o1")).otherwise(F.col("_o2"))
    return j.where(
        F.col("filled_company").isNotNull() & (F.col("_own_at_first") == "") & differing.isNotNull()
    ).select(*CLEAN_KEY, "filled_company", differing.alias("own_company"))


def employer_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People whose employer differs between years in the clean records."""
    clean = clean_records_frame(spark, tables_dir)
    c = clean.select(
        fold_accents("nom").alias("key_nom"), fold_accents("prenom").alias("key_prenom"),
        "date_naissance", "annee",
        F.lower(F.trim(F.col("entreprise"))).alias("_emp"),
    ).where((F.col("key_nom") != "") & (F.col("key_prenom") != "") & F.col("date_naissance").isNotNull())
    person = ["key_nom", "key_prenom", "date_naissance"]
    emps = c.where(F.length("_emp") > 0).select(*person, "_emp").distinct()
    e = emps.groupBy(*person).agg(
        F.count(F.lit(1)).alias("employers"), F.array_sort(F.collect_list("_emp")).alias("employer_list")
    ).where(F.col("employers") >= 2)
    years = c.groupBy(*person).agg(F.count_distinct("annee").alias("years"))
    return e.join(years, person).select(
        *person, F.col("employers").cast("long"), F.col("years").cast("long"), "employer_list"
    )


def unregistered_schools(spark: SparkSession, tables_dir: str) -> DataFrame:
    """School names of clean records missing from the register, with any
    registered name that differs only in case, accents or spacing."""
    clean = clean_records_frame(spark, tables_dir)
    schools = read_table(spark, tables_dir, "school_dim")
    names = clean.where(F.length("ecole") > 0).groupBy("ecole").agg(F.count(F.lit(1)).alias("clean_rows"))
    missing = names.join(schools.select(F.col("nom_ecole").alias("ecole")), "ecole", "left_anti")
    folded = schools.groupBy(fold_accents(clean_text(F.col("nom_ecole"))).alias("_fold")).agg(
        F.min("nom_ecole").alias("folded_match")
    )
    return missing.withColumn("_fold", fold_accents(clean_text(F.col("ecole")))).join(
        folded, "_fold", "left"
    ).select("ecole", "clean_rows", "folded_match")


def review_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of clean records for manual review.

    Each record is kept when a seeded hash of its key falls below the
    fraction, so the same seed keeps the same records whatever the
    partitioning, and each record is drawn independently.
    """
    clean = clean_records_frame(spark, tables_dir)
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in CLEAN_KEY], F.isnull("date_naissance"), F.isnull("annee"))
    u = (F.abs(h % F.lit(1 << 53)).cast("double")) / float(1 << 53)
    return clean.where(u < F.lit(fraction)).select(*RECORD_COLUMNS)


def name_variant_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings of each folded name across raw rows."""
    rows = read_table(spark, tables_dir, "sheet_rows").select("nom", "prenom")
    c = rows.select(
        clean_text("nom").alias("nom"), clean_text("prenom").alias("prenom"),
        name_case("nom").alias("_cn"), name_case("prenom").alias("_cp"),
    )
    k = c.select(
        fold_accents("_cn").alias("key_nom"), fold_accents("_cp").alias("key_prenom"),
        F.concat(F.coalesce("nom", F.lit("")), F.lit("|"), F.coalesce("prenom", F.lit(""))).alias("_sp"),
    ).where((F.col("key_nom") != "") | (F.col("key_prenom") != ""))
    per = k.groupBy("key_nom", "key_prenom", "_sp").agg(F.count(F.lit(1)).alias("_n"))
    g = per.groupBy("key_nom", "key_prenom").agg(
        F.sum("_n").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("variants"),
        F.array_sort(F.collect_list("_sp")).alias("spellings"),
    )
    return g.where(F.col("variants") > 1)


# Reference SQL (DuckDB, with each table as a view under its name).
def _unpivot_sql(columns) -> str:
    return " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM sheet_rows" for c in columns)


COLUMN_NULL_PROFILE_SQL = f"""
SELECT column_name, count_if(value IS NULL)::BIGINT AS nulls, count_if(c = '')::BIGINT AS blanks,
  count_if(c <> '')::BIGINT AS filled, count(DISTINCT value)::BIGINT AS distinct_raw,
  count(DISTINCT NULLIF(c, ''))::BIGINT AS distinct_clean
FROM (SELECT column_name, value, {q.clean_text('value')} AS c FROM ({_unpivot_sql(RECORD_COLUMNS)}) u) s
GROUP BY 1
"""

DATE_FORMAT_PROFILE_SQL = f"""
SELECT column_name, {q.date_format_name('value')} AS date_format, count(*)::BIGINT AS cells
FROM ({_unpivot_sql(DATE_COLUMNS)}) u WHERE value IS NOT NULL GROUP BY 1, 2
"""

BOOLEAN_TOKEN_PROFILE_SQL = f"""
SELECT publie AS token, count(*)::BIGINT AS cells, any_value({q.parse_boolean('publie')}) AS parsed
FROM sheet_rows WHERE publie IS NOT NULL GROUP BY publie
"""

DUPLICATE_SHEET_LINES_SQL = f"""
SELECT file_id, min(sheet_row) AS first_sheet_row, count(*)::BIGINT AS copies
FROM sheet_rows GROUP BY file_id, {", ".join(RECORD_COLUMNS)} HAVING count(*) >= 2
"""

LATE_ROWS_BY_YEAR_SQL = f"""
SELECT annee, CAST(year(loaded_at) AS INTEGER) AS load_year, count(*)::BIGINT AS late_rows,
  CAST(max(floor((epoch_us(loaded_at) - epoch_us(deadline)) / 86400000000.0)) AS BIGINT) AS max_days_late
FROM (SELECT {q.parse_integer('annee')} AS annee, loaded_at,
        make_timestamptz({q.parse_integer('annee')} + 1, 4, 1, 0, 0, 0, 'UTC') AS deadline FROM sheet_rows) s
WHERE annee IS NOT NULL AND loaded_at >= deadline GROUP BY 1, 2
"""


def _bad_sql(c: str, parsed: str) -> str:
    return f"({c} IS NOT NULL AND {q.trim_ws(c)} <> '' AND {parsed} IS NULL)"


FILE_QUALITY_SUMMARY_SQL = f"""
SELECT f.file_id, coalesce(r.data_rows, 0)::BIGINT AS data_rows, coalesce(r.bad_dates, 0)::BIGINT AS bad_dates,
  coalesce(r.bad_years, 0)::BIGINT AS bad_years, coalesce(r.bad_flags, 0)::BIGINT AS bad_flags,
  coalesce(r.blank_names, 0)::BIGINT AS blank_names
FROM sheet_files f LEFT JOIN (
  SELECT file_id, count(*) AS data_rows,
    sum({" + ".join(f"CAST({_bad_sql(c, q.parse_date(c))} AS INTEGER)" for c in DATE_COLUMNS)}) AS bad_dates,
    count_if({_bad_sql('annee', q.parse_integer('annee'))}) AS bad_years,
    count_if({_bad_sql('publie', q.parse_boolean('publie'))}) AS bad_flags,
    count_if(coalesce({q.clean_text('nom')}, '') = '' OR coalesce({q.clean_text('prenom')}, '') = '') AS blank_names
  FROM sheet_rows GROUP BY file_id
) r USING (file_id)
"""


def _clean_lines_sql() -> str:
    from scolaria.plans.clean import CLEAN_LINES_SQL

    return CLEAN_LINES_SQL


MERGE_STATISTICS_SQL = f"""
WITH l AS ({_clean_lines_sql()}),
g AS (SELECT key_annee, count(*) AS n, count(DISTINCT NULLIF(projet, '')) AS projets, count(DISTINCT d0) AS debuts
      FROM l GROUP BY key_nom, key_prenom, key_naissance, key_annee)
SELECT key_annee AS annee, sum(n)::BIGINT AS raw_rows, count(*)::BIGINT AS person_years,
  count_if(n >= 2)::BIGINT AS merged_groups, max(n)::BIGINT AS largest_group,
  count_if(projets > 1 OR debuts > 1)::BIGINT AS conflicting_groups
FROM g GROUP BY 1
"""


def _first_sql(c: str) -> str:
    return f"arg_min({c}, ord) FILTER (WHERE {c} IS NOT NULL) AS {c}"


PUBLICATION_FLAG_CONFLICTS_SQL = f"""
WITH l AS ({_clean_lines_sql()})
SELECT * FROM (
  SELECT {", ".join(_first_sql(c) for c in CLEAN_KEY)}, count_if(publie)::BIGINT AS true_rows,
    count_if(NOT publie)::BIGINT AS false_rows, count_if(publie IS NULL)::BIGINT AS unknown_rows
  FROM l GROUP BY key_nom, key_prenom, key_naissance, key_annee
) g WHERE true_rows > 0 AND false_rows > 0
"""

MASKED_INTERNSHIP_COMPANY_SQL = f"""
WITH l AS ({_clean_lines_sql()}),
g AS (
  SELECT key_nom, key_prenom, key_naissance, key_annee, {", ".join(_first_sql(c) for c in CLEAN_KEY)},
    arg_min(stage_entreprise, ord) FILTER (WHERE stage_entreprise IS NOT NULL) AS filled_company,
    arg_min(coalesce(own_stage_entreprise, ''), ord) FILTER (WHERE stage_entreprise IS NOT NULL) AS own_at_first
  FROM l GROUP BY key_nom, key_prenom, key_naissance, key_annee
),
d AS (
  SELECT g.key_nom, g.key_prenom, g.key_naissance, g.key_annee,
    arg_min(l.own_stage_entreprise, l.ord) AS own_company
  FROM g JOIN l ON l.key_nom = g.key_nom AND l.key_prenom = g.key_prenom
   AND l.key_naissance IS NOT DISTINCT FROM g.key_naissance AND l.key_annee IS NOT DISTINCT FROM g.key_annee
  WHERE length(l.own_stage_entreprise) > 0 AND l.own_stage_entreprise <> g.filled_company
  GROUP BY 1, 2, 3, 4
)
SELECT g.nom, g.prenom, g.date_naissance, g.annee, g.filled_company, d.own_company
FROM g JOIN d ON d.key_nom = g.key_nom AND d.key_prenom = g.key_prenom
 AND d.key_naissance IS NOT DISTINCT FROM g.key_naissance AND d.key_annee IS NOT DISTINCT FROM g.key_annee
WHERE g.filled_company IS NOT NULL AND g.own_at_first = ''
"""


def _clean_records_sql() -> str:
    from scolaria.plans.clean import CLEAN_RECORDS_SQL

    return CLEAN_RECORDS_SQL


EMPLOYER_CHANGES_SQL = f"""
WITH c AS (
  SELECT {q.fold('nom')} AS key_nom, {q.fold('prenom')} AS key_prenom, date_naissance, annee,
    lower(trim(entreprise)) AS emp
  FROM ({_clean_records_sql()}) r
  WHERE {q.fold('nom')} <> '' AND {q.fold('prenom')} <> '' AND date_naissance IS NOT NULL
)
SELECT key_nom, key_prenom, date_naissance, count(DISTINCT NULLIF(emp, ''))::BIGINT AS employers,
  count(DISTINCT annee)::BIGINT AS years, list_sort(list_distinct(list(NULLIF(emp, '')))) AS employer_list
FROM c GROUP BY 1, 2, 3 HAVING count(DISTINCT NULLIF(emp, '')) >= 2
"""

UNREGISTERED_SCHOOLS_SQL = f"""
WITH c AS ({_clean_records_sql()}),
names AS (SELECT ecole, count(*)::BIGINT AS clean_rows FROM c WHERE length(ecole) > 0 GROUP BY 1),
reg AS (SELECT {q.fold(q.clean_text('nom_ecole'))} AS k, min(nom_ecole) AS folded_match FROM school_dim GROUP BY 1)
SELECT n.ecole, n.clean_rows, reg.folded_match
FROM names n LEFT JOIN reg ON reg.k = {q.fold(q.clean_text('n.ecole'))}
WHERE n.ecole NOT IN (SELECT nom_ecole FROM school_dim)
"""

NAME_VARIANT_CLUSTERS_SQL = f"""
WITH k AS (
  SELECT {q.fold(q.name_case('nom'))} AS key_nom, {q.fold(q.name_case('prenom'))} AS key_prenom,
    coalesce({q.clean_text('nom')}, '') || '|' || coalesce({q.clean_text('prenom')}, '') AS sp
  FROM sheet_rows
)
SELECT key_nom, key_prenom, count(*)::BIGINT AS row_count, count(DISTINCT sp)::BIGINT AS variants,
  list_sort(list_distinct(list(sp))) AS spellings
FROM k WHERE key_nom <> '' OR key_prenom <> '' GROUP BY 1, 2 HAVING count(DISTINCT sp) > 1
"""

REDELIVERED_FILES_SQL = f"""
WITH r AS (
  SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY sheet_row, row_id) AS pos, {", ".join(RECORD_COLUMNS)}
  FROM sheet_rows
),
n AS (SELECT file_id, count(*) AS n_rows FROM r GROUP BY 1),
f AS (SELECT s.file_id, s.file_name, s.received_at, n.n_rows FROM sheet_files s JOIN n USING (file_id)),
same AS (
  SELECT a.file_id, b.file_id AS original_file_id
  FROM f a JOIN f b ON a.n_rows = b.n_rows AND (b.received_at, b.file_id) < (a.received_at, a.file_id)
  WHERE NOT EXISTS (
    SELECT 1 FROM r ra JOIN r rb ON rb.file_id = b.file_id AND rb.pos = ra.pos
    WHERE ra.file_id = a.file_id AND NOT ({" AND ".join(f"ra.{c} IS NOT DISTINCT FROM rb.{c}" for c in RECORD_COLUMNS)})
  )
)
SELECT f.file_id, f.file_name, arg_min(same.original_file_id, (o.received_at, o.file_id)) AS original_file_id,
  any_value(f.n_rows)::BIGINT AS n_rows
FROM same JOIN f USING (file_id) JOIN f o ON o.file_id = same.original_file_id
GROUP BY f.file_id, f.file_name
"""

"""One spelling for each country, company, school and subject of the clean table.

Spellings that differ only in case or accents are one value. Each gets the
registered school name or its most frequent spelling. Only the spellings that
give way are looked up in the records, which are few however large the table is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scolaria.functions import sql_expressions as q
from scolaria.functions.text import fold_accents, name_case
from scolaria.operators.modelling import split_list
from scolaria.plans.clean import CLEAN_RECORDS_SQL, clean_records_frame
from scolaria.schema import RECORD_COLUMNS
from scolaria.sources.sheets import read_table
from scolaria.storage import new_run_dir, write_then_read

VOCABULARIES = {
    "country": ("nationalite", "pays_entreprise", "stage_pays"),
    "company": ("entreprise", "stage_entreprise"),
    "school": ("ecole",),
    "subject": ("matiere",),
}


def _folded(value: Column) -> Column:
    return fold_accents(name_case(value))


def spellings(records: DataFrame, schools: DataFrame) -> DataFrame:
    """(vocabulary, spelling, chosen) for spellings that another one replaces."""
    cells = F.array(
        *[
            F.struct(F.lit(name).alias("vocabulary"), (F.array_distinct(split_list(c)) if name == "subject" else F.array(c)).alias("own"))
            for name, columns in VOCABULARIES.items()
            for c in columns
        ]
    )
    listed = records.select(F.explode(cells).alias("c")).select("c.vocabulary", F.explode("c.own").alias("spelling"))
    counted = listed.where("spelling != ''").groupBy("vocabulary", "spelling").agg(F.count(F.lit(1)).alias("n"))
    registered = schools.where("nom_ecole != ''").select(
        F.lit("school").alias("vocabulary"), F.col("nom_ecole").alias("spelling"), F.lit(None).cast("long").alias("n")
    )
    # A registered name comes before all counts.
    rank = F.struct(F.coalesce(-F.col("n"), F.lit(-(1 << 62))), F.col("spelling"))
    both = counted.unionByName(registered).withColumn("value", _folded(F.col("spelling")))
    chosen = both.groupBy("vocabulary", "value").agg(F.min_by("spelling", rank).alias("chosen"))
    return both.join(chosen, ["vocabulary", "value"]).where("spelling != chosen").select("vocabulary", "spelling", "chosen").distinct()


def harmonise(records: DataFrame, replaced: DataFrame) -> DataFrame:
    """``records`` with the chosen spellings, nulls and empty texts as they are."""
    out = records
    for name, columns in VOCABULARIES.items():
        own = replaced.where(F.col("vocabulary") == name)
        for c in columns if name != "subject" else ():
            to = own.select(F.col("spelling").alias("_from"), F.col("chosen").alias("_to"))
            out = out.join(to, F.col(c) == F.col("_from"), "left").withColumn(c, F.coalesce("_to", c)).drop("_from", "_to")
    lists = records.select("matiere").distinct().select("matiere", F.explode(split_list("matiere")).alias("spelling"))
    subjects = lists.join(replaced.where("vocabulary = 'subject'"), "spelling", "left")
    subjects = subjects.groupBy(F.col("matiere").alias("_from")).agg(
        F.array_join(F.array_sort(F.collect_set(F.coalesce("chosen", "spelling"))), "; ").alias("_to")
    )
    return out.join(subjects, F.col("matiere") == F.col("_from"), "left").withColumn("matiere", F.col("_to")).select(*RECORD_COLUMNS)


def harmonise_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean table with one spelling for each value, written back."""
    folder = new_run_dir(spark, "harmonise_spellings")
    records = write_then_read(clean_records_frame(spark, tables_dir), f"{folder}/records")
    replaced = write_then_read(spellings(records, read_table(spark, tables_dir, "school_dim")), f"{folder}/replaced")
    return write_then_read(harmonise(records, replaced), f"{folder}/clean_table")


# Reference SQL (DuckDB, with each table as a view under its name).
def _sql() -> str:
    pieces = "list_distinct(list_filter(list_transform(string_split({c}, ';'), lambda x: trim(x)), lambda x: x <> ''))"
    cells = " UNION ALL ".join(
        f"SELECT '{name}' AS vocabulary, {f'unnest({pieces.format(c=c)})' if name == 'subject' else c} AS spelling FROM c"
        for name, columns in VOCABULARIES.items()
        for c in columns
    )
    to = "coalesce((SELECT chosen FROM chosen WHERE vocabulary = '{v}' AND value = {fold}), {c})"
    columns = {c: name for name, own in VOCABULARIES.items() for c in own}
    pick = lambda c: to.format(v=columns[c], fold=q.fold(q.name_case(f"c.{c}")), c=f"c.{c}")
    plain = ", ".join(
        "s.matiere" if c == "matiere" else f"CASE WHEN c.{c} = '' THEN '' ELSE {pick(c)} END AS {c}" if c in columns else f"c.{c}"
        for c in RECORD_COLUMNS
    )
    return f"""
WITH c AS MATERIALIZED (SELECT row_number() OVER () AS n, * FROM ({CLEAN_RECORDS_SQL})),
cells AS ({cells}),
counted AS (
  SELECT vocabulary, spelling, count(*) AS n FROM cells WHERE spelling <> '' GROUP BY ALL
  UNION ALL SELECT 'school', nom_ecole, 1000000000 FROM school_dim WHERE nom_ecole <> ''
),
chosen AS MATERIALIZED (
  SELECT vocabulary, {q.fold(q.name_case('spelling'))} AS value, arg_min(spelling, (-n, spelling)) AS chosen FROM counted GROUP BY ALL
),
taken AS (SELECT n, unnest({pieces.format(c='matiere')}) AS spelling FROM c),
s AS (
  SELECT taken.n, array_to_string(list_sort(list(DISTINCT chosen)), '; ') AS matiere
  FROM taken JOIN chosen ON vocabulary = 'subject' AND value = {q.fold(q.name_case('spelling'))} GROUP BY taken.n
)
SELECT {plain} FROM c LEFT JOIN s USING (n)
"""


HARMONISE_SPELLINGS_SQL = _sql()

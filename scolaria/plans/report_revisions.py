"""How each school year's figures changed month by month as deliveries came in.

A record's merged values only ever gain from later lines, so the months in which
it appeared, was first marked published or not, and first had an internship tell
its part in every month's figures. One grouped minimum finds them; figures are
then running sums over months, of which a year has few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scolaria.plans.clean import CLEAN_LINES_SQL, cleaned_lines
from scolaria.schema import MATCH_KEY
from scolaria.sources.sheets import read_table

FIGURES = ("person_years", "published", "unpublished", "with_internship")


def revisions_of(lines: DataFrame) -> DataFrame:
    """Figures of each year after each month with new lines, from cleaned lines."""
    # Months of the calendar in UTC, whatever the session's time zone.
    month = F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("_ord.loaded_at") / 86_400).cast("int")), "month")
    dated = lines.withColumn("month", month)

    def first(kind: Column) -> Column:
        return F.min(F.when(kind, F.col("month")))

    records = dated.groupBy(*MATCH_KEY).agg(
        F.min("month").alias("seen"), first(F.col("publie")).alias("yes"), first(~F.col("publie")).alias("no"),
        first(F.col("stage_debut").isNotNull()).alias("internship"),
    )

    def event(at: str, figure: str, by: int = 1) -> Column:
        return F.struct(F.col(at).alias("month"), *[F.lit(by if f == figure else 0).alias(f) for f in FIGURES])

    was_no = F.col("no").isNotNull() & (F.col("yes").isNull() | (F.col("no") < F.col("yes")))
    events = F.array(
        event("seen", "person_years"), event("yes", "published"), event("internship", "with_internship"),
        F.when(was_no, event("no", "unpublished")), F.when(was_no, event("yes", "unpublished", -1)),
    )
    changes = records.select(F.col("key_annee").alias("annee"), F.explode(events).alias("e")).where("e.month is not null")
    months = dated.select(F.col("key_annee").alias("annee"), "month", *[F.lit(0).alias(f) for f in FIGURES]).distinct()
    by_month = changes.select("annee", "e.*").unionByName(months).groupBy("annee", "month").agg(*[F.sum(f).alias(f) for f in FIGURES])
    until = Window.partitionBy("annee").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return by_month.select("annee", "month", *[F.sum(f).over(until).cast("long").alias(f) for f in FIGURES])


def report_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revisions of the figures from all delivered sheet lines."""
    return revisions_of(cleaned_lines(read_table(spark, tables_dir, "sheet_rows"), read_table(spark, tables_dir, "sheet_files")))


# Reference SQL (DuckDB, with each table as a view under its name): the records as of every month.
REPORT_REVISIONS_SQL = f"""
WITH l AS (SELECT date_trunc('month', (ord[1])::TIMESTAMP)::DATE AS month, * FROM ({CLEAN_LINES_SQL}) c),
months AS (SELECT DISTINCT key_annee, month FROM l),
records AS (
  SELECT m.key_annee AS annee, m.month, bool_or(publie) AS publie, min(stage_debut) AS since
  FROM months m JOIN l ON l.key_annee IS NOT DISTINCT FROM m.key_annee AND l.month <= m.month
  GROUP BY m.key_annee, m.month, key_nom, key_prenom, key_naissance
)
SELECT annee, month, count(*) AS person_years, count(*) FILTER (WHERE publie) AS published, count(*) FILTER (WHERE NOT publie) AS unpublished,
  count(since) AS with_internship
FROM records GROUP BY annee, month
"""

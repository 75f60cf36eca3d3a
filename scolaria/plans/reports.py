"""Reports over a built warehouse: subjects, schools, internships, students.

Each report is a few grouped aggregates over the warehouse tables. Counts of
distinct people use (nom, prenom, date_naissance) with nulls equal, counted as
a struct so that a null part does not drop the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scolaria.functions.text import fold_accents
from scolaria.operators.modelling import explode_list, split_list
from scolaria.plans.star import published_build, staged_build
from scolaria.functions import sql_expressions as q
from scolaria.plans.warehouse import WarehouseBuild, flatten, warehouse_sql
from scolaria.schema import WAREHOUSE_TABLES

def person() -> "F.Column":
    """A person as (nom, prenom, date_naissance); a struct, so null parts compare equal."""
    return F.struct("nom", "prenom", "date_naissance")


def _tables(b: WarehouseBuild) -> dict[str, DataFrame]:
    return {t: b.table(t) for t in WAREHOUSE_TABLES}


def _flat(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    b = published_build(spark, tables_dir, job)
    return flatten({t: b.store.read(t) for t in WAREHOUSE_TABLES})


def subject_items(subject_lists: DataFrame) -> DataFrame:
    """(id_matiere, id_etudiant, annee, matiere) for every subject of every list."""
    return explode_list(
        subject_lists.select("id_matiere", "id_etudiant", "annee", "nom_matiere"),
        "nom_matiere",
        sep_pattern="; ",
    ).withColumnRenamed("nom_matiere", "matiere")


def subject_popularity(subject_lists: DataFrame) -> DataFrame:
    items = subject_items(subject_lists)
    per = items.groupBy("annee", "matiere").agg(F.count_distinct("id_etudiant").alias("students"))
    totals = subject_lists.groupBy("annee").agg(F.count_distinct("id_etudiant").alias("_total"))
    return per.join(totals, "annee").select(
        "annee", "matiere", F.col("students").cast("long"),
        (F.col("students") / F.col("_total")).alias("share"),
    )


def subject_popularity_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students taking each subject in each year, and their share of the year."""
    return subject_popularity(staged_build(spark, tables_dir, "subject_popularity").subject_lists)


def subject_pairs(subject_lists: DataFrame) -> DataFrame:
    """Lists holding both subjects of each pair, and the pair's lift.

    Equal list texts are counted first, so pairs are generated once per
    distinct list (a list holds a handful of subjects), weighted by its count.
    """
    lists = subject_lists.groupBy("nom_matiere").agg(F.count(F.lit(1)).alias("_lists"))
    subjects = lists.select(
        "_lists", F.array_sort(F.array_distinct(split_list("nom_matiere", "; "))).alias("_s")
    )
    singles = subjects.select("_lists", F.explode("_s").alias("subject")).groupBy("subject").agg(
        F.sum("_lists").alias("_with")
    )
    pairs = subjects.select(
        "_lists",
        F.explode(
            F.flatten(
                F.transform(
                    F.col("_s"),
                    lambda a, i: F.transform(
                        F.slice(F.col("_s"), i + 2, F.size(F.col("_s"))),
                        lambda b: F.struct(a.alias("subject_a"), b.alias("subject_b")),
                    ),
                )
            )
        ).alias("_p"),
    ).groupBy(F.col("_p.subject_a").alias("subject_a"), F.col("_p.subject_b").alias("subject_b")).agg(
        F.sum("_lists").alias("together")
    )
    n_lists = subject_lists.count()
    sa = singles.select(F.col("subject").alias("subject_a"), F.col("_with").alias("_wa"))
    sb = singles.select(F.col("subject").alias("subject_b"), F.col("_with").alias("_wb"))
    return pairs.join(sa, "subject_a").join(sb, "subject_b").select(
        "subject_a", "subject_b", F.col("together").cast("long"),
        (F.col("together") * F.lit(n_lists) / (F.col("_wa") * F.col("_wb"))).alias("lift"),
    )


def subject_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often two subjects share a student-year list, with lift."""
    return subject_pairs(staged_build(spark, tables_dir, "subject_pairs").subject_lists)


def students_per_school_year_of(flat: DataFrame) -> DataFrame:
    return flat.groupBy("nom_ecole", "annee").agg(
        F.count(F.lit(1)).alias("facts"),
        F.count_distinct(person()).alias("students"),
        F.count_if(F.col("stage_entreprise").isNotNull()).alias("with_internship"),
        F.count_if(F.col("nom_projet").isNotNull()).alias("with_project"),
    )


def students_per_school_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts, distinct students, and facts with internship or project per school and year."""
    return students_per_school_year_of(_flat(spark, tables_dir, "students_per_school_year"))


def publication_rate_of(flat: DataFrame) -> DataFrame:
    p = F.col("publier")
    g = flat.where(F.col("nom_ecole").isNotNull()).groupBy("nom_ecole", "annee").agg(
        F.count_if(p).alias("published"),
        F.count_if(~p).alias("unpublished"),
        F.count_if(p.isNull()).alias("unknown"),
    )
    known = F.col("published") + F.col("unpublished")
    return g.withColumn("rate", F.when(known > 0, F.col("published") / known))


def publication_rate_by_school_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of published projects per school and year."""
    return publication_rate_of(_flat(spark, tables_dir, "publication_rate"))


def internship_durations(internships: DataFrame) -> DataFrame:
    days = F.datediff("date_fin", "date_debut")
    return internships.groupBy("pays").agg(
        F.count(F.lit(1)).alias("internships"),
        F.count(days).alias("with_dates"),
        F.avg(days).alias("avg_days"),
        F.min(days).alias("min_days"),
        F.max(days).alias("max_days"),
    )


def internship_duration_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Internship count and length statistics per host country."""
    return internship_durations(staged_build(spark, tables_dir, "internship_duration").internships)


def top_companies_of(flat: DataFrame, k: int = 10) -> DataFrame:
    per = flat.where(F.col("stage_entreprise").isNotNull()).groupBy("annee", "stage_entreprise").agg(
        F.count_distinct(person()).alias("interns")
    )
    w = Window.partitionBy("annee").orderBy(F.desc("interns"), F.asc("stage_entreprise"))
    return (
        per.withColumn("company_rank", F.row_number().over(w))
        .where(F.col("company_rank") <= k)
        .select("annee", "company_rank", "stage_entreprise", F.col("interns").cast("long"))
    )


def top_internship_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten companies hosting the most interns in each year."""
    return top_companies_of(_flat(spark, tables_dir, "top_internship_companies"))


def internship_at_employer_of(t: dict[str, DataFrame]) -> DataFrame:
    f = t["fait_annee"].alias("f")
    et = t["dimension_etudiant"].alias("et")
    em = t["dimension_employe"].alias("em")
    st = t["dimension_info_stage"].alias("st")
    j = (
        f.join(st, F.col("f.id_stage") == F.col("st.id_stage"))
        .join(et, F.col("f.id_etudiant") == F.col("et.id_etudiant"))
        .join(em, F.col("et.id_employe") == F.col("em.id_employe"))
        .where(F.lower(F.trim(F.col("st.entreprise"))) == F.lower(F.trim(F.col("em.entreprise"))))
    )
    hired_after = F.when(
        F.col("em.date_embauche").isNotNull() & F.col("st.date_fin").isNotNull(),
        F.col("em.date_embauche") > F.col("st.date_fin"),
    )
    return j.select(
        F.col("et.nom").alias("nom"), F.col("et.prenom").alias("prenom"),
        F.col("et.date_naissance").alias("date_naissance"), F.col("f.annee").alias("annee"),
        F.col("em.entreprise").alias("entreprise"), hired_after.alias("hired_after"),
    ).distinct()


def internship_at_employer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students who interned at their employer, and whether the hiring came after."""
    return internship_at_employer_of(_tables(staged_build(spark, tables_dir, "internship_at_employer")))


def student_history_of(t: dict[str, DataFrame]) -> DataFrame:
    per = t["fait_annee"].groupBy("id_etudiant").agg(
        F.min("annee").alias("first_year"),
        F.max("annee").alias("last_year"),
        F.count_distinct("annee").alias("years"),
        F.count_distinct("id_ecole").alias("schools"),
    )
    return t["dimension_etudiant"].join(per, "id_etudiant").select(
        "nom", "prenom", "date_naissance", "nationalite", "id_employe", "first_year", "last_year",
        F.col("years").cast("long"),
        (F.col("last_year") - F.col("first_year") + 1 - F.col("years")).cast("long").alias("gaps"),
        F.col("schools").cast("long"),
    )


def student_year_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last year, year count, gaps and schools of each student."""
    return student_history_of(_tables(staged_build(spark, tables_dir, "student_year_history")))


def cohort_retention_of(facts: DataFrame) -> DataFrame:
    years = facts.select("id_etudiant", "annee").distinct()
    cohorts = years.groupBy("id_etudiant").agg(F.min("annee").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    back = years.join(cohorts, "id_etudiant").groupBy(
        "cohort", (F.col("annee") - F.col("cohort")).alias("year_offset")
    ).agg(F.count(F.lit(1)).alias("students"))
    return back.join(sizes, "cohort").select(
        "cohort", F.col("year_offset").cast("int"), "students", "cohort_size",
        (F.col("students") / F.col("cohort_size")).alias("retention"),
    )


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students of each first-year cohort seen again in each following year."""
    return cohort_retention_of(staged_build(spark, tables_dir, "cohort_retention").facts)


def nationality_by_school_of(flat: DataFrame) -> DataFrame:
    pairs = flat.groupBy("nom_ecole", "nationalite").agg(F.count_distinct(person()).alias("students"))
    schools = flat.groupBy("nom_ecole").agg(F.count_distinct(person()).alias("_school"))
    return pairs.join(schools, pairs["nom_ecole"].eqNullSafe(schools["nom_ecole"])).select(
        pairs["nom_ecole"], "nationalite", F.col("students").cast("long"),
        (F.col("students") / F.col("_school")).alias("share"),
    )


def nationality_by_school(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct students per nationality and school, and their share of the school."""
    return nationality_by_school_of(_flat(spark, tables_dir, "nationality_by_school"))


def shared_projects_of(flat: DataFrame) -> DataFrame:
    g = flat.where(F.col("nom_projet").isNotNull()).groupBy("nom_projet").agg(
        F.count_distinct(person()).alias("students"),
        F.count_distinct("annee").alias("years"),
        F.bool_or("publier").alias("published_any"),
    )
    return g.where(F.col("students") >= 2).select(
        "nom_projet", F.col("students").cast("long"), F.col("years").cast("long"), "published_any"
    )


def shared_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project names worked on by two or more students."""
    return shared_projects_of(_flat(spark, tables_dir, "shared_projects"))


def active_by_month(internships: DataFrame) -> DataFrame:
    """Internships running in each calendar month (months are generated per
    internship, so the work is proportional to total internship length)."""
    ok = internships.where(
        F.col("date_debut").isNotNull() & F.col("date_fin").isNotNull()
        & (F.col("date_debut") <= F.col("date_fin"))
    )
    months = ok.select(
        F.explode(
            F.sequence(F.trunc("date_debut", "month"), F.trunc("date_fin", "month"), F.expr("interval 1 month"))
        ).alias("month_start"),
        F.trunc("date_debut", "month").alias("_start"),
    )
    return months.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(F.col("_start") == F.col("month_start")).alias("starting"),
    )


def active_internships_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of internships running, and starting, in each calendar month."""
    return active_by_month(staged_build(spark, tables_dir, "active_internships").internships)


def internship_overlaps_of(t: dict[str, DataFrame]) -> DataFrame:
    """Pairs of distinct internships of one student whose periods share a day.

    A range join without all pairs: each internship is listed under every
    calendar month it covers, and candidates meet only under a shared month
    of the same student; the overlap test then runs on those candidates.
    """
    f = t["fait_annee"].select("id_etudiant", "id_stage").where(F.col("id_stage").isNotNull())
    st = t["dimension_info_stage"].where(
        F.col("date_debut").isNotNull() & F.col("date_fin").isNotNull()
    )
    et = t["dimension_etudiant"].select("id_etudiant", "nom", "prenom", "date_naissance")
    held = (
        f.join(et, "id_etudiant")
        .join(st, "id_stage")
        .select(
            person().alias("person"), "id_stage", "pays", "entreprise", "date_debut", "date_fin"
        )
        .distinct()
    )
    lo = F.least("date_debut", "date_fin")
    hi = F.greatest("date_debut", "date_fin")
    bucketed = held.withColumn(
        "_month", F.explode(F.sequence(F.trunc(lo, "month"), F.trunc(hi, "month"), F.expr("interval 1 month")))
    )
    a = bucketed.alias("a")
    b = bucketed.alias("b")
    order_a = F.struct(F.col("a.date_debut"), F.col("a.date_fin"), F.col("a.entreprise"), F.col("a.pays"), F.col("a.id_stage"))
    order_b = F.struct(F.col("b.date_debut"), F.col("b.date_fin"), F.col("b.entreprise"), F.col("b.pays"), F.col("b.id_stage"))
    cand = a.join(
        b,
        (F.col("a.person") == F.col("b.person")) & (F.col("a._month") == F.col("b._month"))
        & (order_a < order_b),
    )
    start = F.greatest(F.col("a.date_debut"), F.col("b.date_debut"))
    end = F.least(F.col("a.date_fin"), F.col("b.date_fin"))
    pairs = cand.where(start <= end).select(
        F.col("a.person").alias("person"),
        F.col("a.entreprise").alias("first_company"), F.col("a.date_debut").alias("first_start"),
        F.col("b.entreprise").alias("second_company"), F.col("b.date_debut").alias("second_start"),
        (F.datediff(end, start) + 1).alias("overlap_days"),
        F.col("a.id_stage").alias("_a"), F.col("b.id_stage").alias("_b"),
    ).distinct()
    return pairs.select(
        F.col("person.nom").alias("nom"), F.col("person.prenom").alias("prenom"),
        F.col("person.date_naissance").alias("date_naissance"),
        "first_company", "first_start", "second_company", "second_start",
        F.col("overlap_days").cast("int"),
    )


def internship_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students holding two internships whose periods overlap."""
    return internship_overlaps_of(_tables(staged_build(spark, tables_dir, "internship_overlaps")))


def accent_splits_of(students: DataFrame) -> DataFrame:
    s = students.select(
        fold_accents("nom").alias("key_nom"), fold_accents("prenom").alias("key_prenom"),
        "date_naissance",
        F.concat_ws("|", F.coalesce("nom", F.lit("")), F.coalesce("prenom", F.lit(""))).alias("_spelling"),
        F.struct("nom", "prenom").alias("_pair"),
    )
    g = s.groupBy("key_nom", "key_prenom", "date_naissance").agg(
        F.count(F.lit(1)).alias("students"),
        F.count_distinct("_pair").alias("_pairs"),
        F.array_sort(F.collect_set("_spelling")).alias("spellings"),
    )
    return g.where(F.col("_pairs") >= 2).select(
        "key_nom", "key_prenom", "date_naissance", F.col("students").cast("long"), "spellings"
    )


def accent_split_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People split into several students only by accents or case."""
    return accent_splits_of(staged_build(spark, tables_dir, "accent_split_students").students)


def ambiguous_keys_of(students: DataFrame) -> DataFrame:
    g = students.groupBy("nom", "prenom", "date_naissance").agg(
        F.count(F.lit(1)).alias("students"),
        F.count_distinct("id_employe").alias("employers"),
        F.count_distinct("nationalite").alias("nationalities"),
    )
    return g.where(F.col("students") >= 2).select(
        "nom", "prenom", "date_naissance", F.col("students").cast("long"),
        F.col("employers").cast("long"), F.col("nationalities").cast("long"),
    )


def ambiguous_student_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name and birth-date keys shared by several students."""
    return ambiguous_keys_of(staged_build(spark, tables_dir, "ambiguous_student_keys").students)


def orphan_employers_of(employers: DataFrame, students: DataFrame) -> DataFrame:
    linked = students.select("id_employe").where(F.col("id_employe").isNotNull())
    orphans = employers.join(linked, "id_employe", "left_anti")
    return orphans.select(
        "date_embauche", "entreprise", "pays",
        F.when(F.col("entreprise").isNull(), F.lit("no_company"))
        .when(F.col("pays").isNull(), F.lit("no_country"))
        .otherwise(F.lit("unmatched")).alias("reason"),
    )


def orphan_employers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employer rows no student links to, with the reason."""
    b = staged_build(spark, tables_dir, "orphan_employers")
    return orphan_employers_of(b.employers, b.students)


# Reference SQL (DuckDB, with each table as a view under its name).
_ITEMS = "(SELECT id_matiere, id_etudiant, annee, unnest(string_split(nom_matiere, '; ')) AS matiere FROM subject_lists)"
_PERSON = "(nom, prenom, date_naissance)"

SUBJECT_POPULARITY_BY_YEAR_SQL = warehouse_sql(f"""
SELECT p.annee, p.matiere, p.students, p.students / t.total AS share
FROM (SELECT annee, matiere, count(DISTINCT id_etudiant)::BIGINT AS students FROM {_ITEMS} i GROUP BY 1, 2) p
JOIN (SELECT annee, count(DISTINCT id_etudiant) AS total FROM subject_lists GROUP BY 1) t USING (annee)
""")

SUBJECT_PAIR_COUNTS_SQL = warehouse_sql(
    """
SELECT a.matiere AS subject_a, b.matiere AS subject_b, count(*)::BIGINT AS together,
  count(*) * (SELECT lists FROM n_lists) / (any_value(wa.lists) * any_value(wb.lists)) AS lift
FROM items a JOIN items b ON a.id_matiere = b.id_matiere AND a.matiere < b.matiere
JOIN with_subject wa ON wa.matiere = a.matiere JOIN with_subject wb ON wb.matiere = b.matiere
GROUP BY 1, 2
""",
    f"""items AS (SELECT DISTINCT id_matiere, matiere FROM {_ITEMS} i),
n_lists AS (SELECT count(*) AS lists FROM subject_lists),
with_subject AS (SELECT matiere, count(*) AS lists FROM items GROUP BY 1)""",
)

STUDENTS_PER_SCHOOL_YEAR_SQL = warehouse_sql(f"""
SELECT nom_ecole, annee, count(*)::BIGINT AS facts, count(DISTINCT {_PERSON})::BIGINT AS students,
  count_if(stage_entreprise IS NOT NULL)::BIGINT AS with_internship,
  count_if(nom_projet IS NOT NULL)::BIGINT AS with_project
FROM star_flat GROUP BY 1, 2
""")

PUBLICATION_RATE_BY_SCHOOL_YEAR_SQL = warehouse_sql("""
SELECT nom_ecole, annee, count_if(coalesce(publier, false))::BIGINT AS published,
  count_if(coalesce(NOT publier, false))::BIGINT AS unpublished, count_if(publier IS NULL)::BIGINT AS unknown,
  CASE WHEN count_if(publier IS NOT NULL) > 0 THEN count_if(coalesce(publier, false)) / count_if(publier IS NOT NULL) END
    AS rate
FROM star_flat WHERE nom_ecole IS NOT NULL GROUP BY 1, 2
""")

INTERNSHIP_DURATION_BY_COUNTRY_SQL = warehouse_sql("""
SELECT pays, count(*)::BIGINT AS internships, count(date_fin - date_debut)::BIGINT AS with_dates,
  avg(date_fin - date_debut) AS avg_days, CAST(min(date_fin - date_debut) AS INTEGER) AS min_days,
  CAST(max(date_fin - date_debut) AS INTEGER) AS max_days
FROM dimension_info_stage GROUP BY 1
""")

TOP_INTERNSHIP_COMPANIES_SQL = warehouse_sql(f"""
SELECT annee, CAST(company_rank AS INTEGER) AS company_rank, stage_entreprise, interns FROM (
  SELECT annee, stage_entreprise, interns,
    row_number() OVER (PARTITION BY annee ORDER BY interns DESC, stage_entreprise) AS company_rank
  FROM (SELECT annee, stage_entreprise, count(DISTINCT {_PERSON})::BIGINT AS interns
        FROM star_flat WHERE stage_entreprise IS NOT NULL GROUP BY 1, 2) c
) r WHERE company_rank <= 10
""")

INTERNSHIP_AT_EMPLOYER_SQL = warehouse_sql("""
SELECT DISTINCT et.nom, et.prenom, et.date_naissance, f.annee, em.entreprise,
  CASE WHEN em.date_embauche IS NOT NULL AND st.date_fin IS NOT NULL THEN em.date_embauche > st.date_fin END
    AS hired_after
FROM fait_annee f JOIN dimension_info_stage st ON st.id_stage = f.id_stage
JOIN dimension_etudiant et ON et.id_etudiant = f.id_etudiant
JOIN dimension_employe em ON em.id_employe = et.id_employe
WHERE lower(trim(st.entreprise)) = lower(trim(em.entreprise))
""")

STUDENT_YEAR_HISTORY_SQL = warehouse_sql("""
SELECT et.nom, et.prenom, et.date_naissance, et.nationalite, et.id_employe, min(f.annee) AS first_year,
  max(f.annee) AS last_year, count(DISTINCT f.annee)::BIGINT AS years,
  (max(f.annee) - min(f.annee) + 1 - count(DISTINCT f.annee))::BIGINT AS gaps,
  count(DISTINCT f.id_ecole)::BIGINT AS schools
FROM dimension_etudiant et JOIN fait_annee f USING (id_etudiant)
GROUP BY et.id_etudiant, et.nom, et.prenom, et.date_naissance, et.nationalite, et.id_employe
""")

COHORT_RETENTION_SQL = warehouse_sql(
    """
SELECT c.cohort, CAST(y.annee - c.cohort AS INTEGER) AS year_offset, count(*)::BIGINT AS students,
  any_value(s.cohort_size) AS cohort_size, count(*) / any_value(s.cohort_size) AS retention
FROM years y JOIN cohorts c USING (id_etudiant) JOIN sizes s USING (cohort)
GROUP BY 1, 2
""",
    """years AS (SELECT DISTINCT id_etudiant, annee FROM fait_annee),
cohorts AS (SELECT id_etudiant, min(annee) AS cohort FROM years GROUP BY 1),
sizes AS (SELECT cohort, count(*)::BIGINT AS cohort_size FROM cohorts GROUP BY 1)""",
)

NATIONALITY_BY_SCHOOL_SQL = warehouse_sql(f"""
SELECT p.nom_ecole, p.nationalite, p.students, p.students / s.total AS share
FROM (SELECT nom_ecole, nationalite, count(DISTINCT {_PERSON})::BIGINT AS students FROM star_flat GROUP BY 1, 2) p
JOIN (SELECT nom_ecole, count(DISTINCT {_PERSON}) AS total FROM star_flat GROUP BY 1) s
  ON p.nom_ecole IS NOT DISTINCT FROM s.nom_ecole
""")

SHARED_PROJECTS_SQL = warehouse_sql(f"""
SELECT nom_projet, count(DISTINCT {_PERSON})::BIGINT AS students, count(DISTINCT annee)::BIGINT AS years,
  bool_or(publier) AS published_any
FROM star_flat WHERE nom_projet IS NOT NULL GROUP BY 1 HAVING count(DISTINCT {_PERSON}) >= 2
""")

ACTIVE_INTERNSHIPS_BY_MONTH_SQL = warehouse_sql("""
SELECT CAST(m AS DATE) AS month_start, count(*)::BIGINT AS active,
  count_if(date_trunc('month', date_debut) = m)::BIGINT AS starting
FROM (SELECT date_debut, unnest(generate_series(date_trunc('month', date_debut), date_trunc('month', date_fin),
        INTERVAL 1 MONTH)) AS m
      FROM dimension_info_stage
      WHERE date_debut IS NOT NULL AND date_fin IS NOT NULL AND date_debut <= date_fin) s
GROUP BY 1
""")

INTERNSHIP_OVERLAPS_SQL = warehouse_sql(
    """
SELECT a.nom, a.prenom, a.date_naissance, a.entreprise AS first_company, a.date_debut AS first_start,
  b.entreprise AS second_company, b.date_debut AS second_start,
  CAST(least(a.date_fin, b.date_fin) - greatest(a.date_debut, b.date_debut) + 1 AS INTEGER) AS overlap_days
FROM held a JOIN held b
  ON a.nom IS NOT DISTINCT FROM b.nom AND a.prenom IS NOT DISTINCT FROM b.prenom
 AND a.date_naissance IS NOT DISTINCT FROM b.date_naissance
 AND (a.date_debut, a.date_fin, a.entreprise, a.pays, a.id_stage) < (b.date_debut, b.date_fin, b.entreprise, b.pays, b.id_stage)
WHERE greatest(a.date_debut, b.date_debut) <= least(a.date_fin, b.date_fin)
""",
    """held AS (
  SELECT DISTINCT et.nom, et.prenom, et.date_naissance, st.id_stage, st.pays, st.entreprise, st.date_debut, st.date_fin
  FROM fait_annee f JOIN dimension_etudiant et USING (id_etudiant) JOIN dimension_info_stage st USING (id_stage)
  WHERE st.date_debut IS NOT NULL AND st.date_fin IS NOT NULL)""",
)

ACCENT_SPLIT_STUDENTS_SQL = warehouse_sql(f"""
SELECT {q.fold('nom')} AS key_nom, {q.fold('prenom')} AS key_prenom, date_naissance, count(*)::BIGINT AS students,
  list_sort(list_distinct(list(coalesce(nom, '') || '|' || coalesce(prenom, '')))) AS spellings
FROM dimension_etudiant GROUP BY 1, 2, 3 HAVING count(DISTINCT (nom, prenom)) >= 2
""")

AMBIGUOUS_STUDENT_KEYS_SQL = warehouse_sql("""
SELECT nom, prenom, date_naissance, count(*)::BIGINT AS students, count(DISTINCT id_employe)::BIGINT AS employers,
  count(DISTINCT nationalite)::BIGINT AS nationalities
FROM dimension_etudiant GROUP BY 1, 2, 3 HAVING count(*) >= 2
""")

ORPHAN_EMPLOYERS_SQL = warehouse_sql("""
SELECT date_embauche, entreprise, pays,
  CASE WHEN entreprise IS NULL THEN 'no_company' WHEN pays IS NULL THEN 'no_country' ELSE 'unmatched' END AS reason
FROM dimension_employe e
WHERE NOT EXISTS (SELECT 1 FROM dimension_etudiant s WHERE s.id_employe = e.id_employe)
""")

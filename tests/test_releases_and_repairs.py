"""Subtotals, anonymous rows, monthly figures, spellings and repaired dates, with
expected results for a few made-up people."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from scolaria.operators.cleaning import clean_cells, with_match_keys
from scolaria.plans.anonymised_release import release
from scolaria.plans.enrolment_cube import enrolment_cube_of
from scolaria.plans.report_revisions import revisions_of
from scolaria.plans.spellings import harmonise, spellings
from scolaria.plans.split_records import repair_dates
from scolaria.schema import RECORD_COLUMNS, RECORD_DDL

FLAT = (
    "annee int, nom string, prenom string, date_naissance date, nom_ecole string, nationalite string, stage_pays string, "
    "stage_entreprise string, publier boolean"
)


def day(text: str | None) -> dt.date | None:
    return dt.date.fromisoformat(text) if text else None


def flat(spark, *rows: tuple):
    return spark.createDataFrame([(*r[:3], day(r[3]), *r[4:]) for r in rows], FLAT)


def test_cube_has_each_subtotal_once(spark):
    rows = flat(
        spark,
        (2020, "Doe", "Ann", "2000-01-01", "Nord", "France", "Mali", "A", True),
        (2020, "Doe", "Ann", "2000-01-01", "Sud", "France", None, None, False),
        (2021, "Roe", "Bob", None, "Nord", None, None, "B", None),
    )
    cube = {tuple(r)[:5]: tuple(r)[5:] for r in enrolment_cube_of(rows).collect()}
    assert cube["", None, None, None, None] == (3, 2, 2, 1)
    assert cube["annee", 2020, None, None, None] == (2, 1, 1, 1)
    assert cube["nationalite", None, None, None, None] == (1, 1, 1, 0)
    assert cube["nom_ecole,stage_pays", None, "Nord", None, None] == (1, 1, 1, 0)
    assert len({k[0] for k in cube}) == 16
    assert enrolment_cube_of(rows.limit(0)).collect() == []


def test_rows_are_released_when_enough_people_share_them(spark):
    person = lambda name, born, school, nation: (2020, name, "X", born, school, nation, "Mali", None, True)
    rows = flat(
        spark,
        person("A", "2000-01-01", "Nord", "France"), person("B", "2000-05-05", "Nord", "France"),
        person("Á", "2000-01-01", "Nord", "France"),  # the same person as the first
        person("C", "2001-01-01", "Nord", "France"), person("D", "2009-01-01", "Nord", "France"),
        person("E", "2003-01-01", "Nord", "Italie"), person("F", None, "Nord", "Italie"),
        person("G", "1990-01-01", "Sud", None), person("G", "1990-01-01", "Sud", None),
    )
    got = sorted((tuple(r)[:6] for r in release(rows, least=2).collect()), key=str)
    assert got == [
        *[(1, 2020, "Nord", "France", 2000, 2000)] * 3,
        *[(2, 2020, "Nord", "France", 2000, 2009)] * 2,
        *[(4, 2020, "Nord", None, None, None)] * 2,
    ]


def lines(spark, *cells: dict):
    """Cleaned lines loaded on the day ``at`` from the file ``file``."""
    base = {"nom": "Doe", "prenom": "Ann", "date_naissance": "2000-05-01", "annee": "2020"}
    rows = [
        (c.get("at", dt.datetime(2020, 1, 1)), c.get("file", 1), i, i, *[{**base, **c}.get(x) for x in RECORD_COLUMNS])
        for i, c in enumerate(cells)
    ]
    ddl = "loaded_at timestamp, file_id long, sheet_row int, row_id long, " + ", ".join(f"{c} string" for c in RECORD_COLUMNS)
    raw = spark.createDataFrame(rows, ddl).withColumn("_cell", F.col("date_naissance"))
    return with_match_keys(clean_cells(raw.withColumn("_ord", F.struct("loaded_at", "file_id", "sheet_row", "row_id"))))


def test_figures_of_each_month(spark):
    at = lambda month, day=1: dt.datetime(2020, month, day, 23, 30)
    got = revisions_of(lines(
        spark,
        {"at": at(1, 31), "publie": "non"}, {"at": at(3), "publie": "oui", "stage_debut": "2020-02-02"},
        {"at": at(3), "prenom": "Bob"}, {"at": at(4), "prenom": "Bob"}, {"at": at(2), "annee": "?"},
    )).collect()
    assert sorted(map(tuple, got), key=str) == [
        (2020, dt.date(2020, 1, 1), 1, 0, 1, 0), (2020, dt.date(2020, 3, 1), 2, 1, 0, 1), (2020, dt.date(2020, 4, 1), 2, 1, 0, 1),
        (None, dt.date(2020, 2, 1), 1, 0, 0, 0),
    ]


def test_one_spelling_for_each_value(spark):
    schools = spark.createDataFrame([("École du Nord",)], "nom_ecole string")
    base = {"ecole": "ECOLE DU NORD", "nationalite": "Bénin", "matiere": "Art; art; Chimie"}
    rows = [base, {**base, "pays_entreprise": "BENIN", "matiere": "ART"}, {"stage_pays": "BENIN", "nationalite": "", "matiere": "ART"}]
    records = spark.createDataFrame([tuple(r.get(c) for c in RECORD_COLUMNS) for r in rows], RECORD_DDL)
    once = harmonise(records, spellings(records, schools))
    got = [tuple(r) for r in once.select("ecole", "nationalite", "pays_entreprise", "stage_pays", "matiere").collect()]
    assert sorted(got, key=str) == sorted([
        ("École du Nord", "BENIN", None, None, "ART; Chimie"), ("École du Nord", "BENIN", "BENIN", None, "ART"),
        (None, "", None, "BENIN", "ART"),
    ], key=str)
    assert spellings(once, schools).where("vocabulary != 'school'").collect() == []


def test_dates_are_repaired_from_other_lines(spark):
    got = repair_dates(lines(
        spark,
        {"date_naissance": "2000-05-01"},
        {"date_naissance": "05/01/2000"},  # 1 May, written month first
        {"date_naissance": None, "nom": "DOÉ"}, {"date_naissance": "junk", "annee": None},
        {"nom": "Roe", "date_naissance": "03/04/2001"}, {"nom": "Roe", "date_naissance": "2001-04-03"},
        {"nom": "Roe", "date_naissance": "2001-03-04"}, {"nom": "Roe", "date_naissance": None},  # two dates: none is certain
        {"nom": None, "date_naissance": None}, {"nom": "Poe", "annee": "?"},  # nobody of this name in 2020
        {"annee": "?", "file": 2}, {"annee": "2021", "file": 2}, {"annee": "2020", "file": 2},  # no usual year
    )).select("row_id", "date_naissance", "annee").collect()
    may = dt.date(2000, 5, 1)
    roe = dt.date(2001, 4, 3)
    assert {r.row_id: tuple(r)[1:] for r in got} == {
        0: (may, 2020), 1: (may, 2020), 2: (may, 2020), 3: (may, 2020), 4: (roe, 2020), 5: (roe, 2020), 6: (dt.date(2001, 3, 4), 2020),
        7: (None, 2020), 8: (None, 2020), 9: (may, None), 10: (may, None), 11: (may, 2021), 12: (may, 2020),
    }

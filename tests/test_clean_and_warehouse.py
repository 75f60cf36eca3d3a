"""Merging raw lines, and warehouse rules, on small tables built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from scolaria.operators.keys import dense_keys
from scolaria.plans.clean import clean_sheet_rows, quality_report_of
from scolaria.schema import RECORD_COLUMNS, RECORD_DDL, REQUIRED_HEADERS
from scolaria.storage import new_run_dir

RAW_DDL = "row_id long, file_id long, sheet_row int, loaded_at timestamp, " + ", ".join(
    f"{c} string" for c in RECORD_COLUMNS
)


def raw_rows(spark, rows):
    out = []
    for i, r in enumerate(rows):
        vals = [r.get(c) for c in RECORD_COLUMNS]
        out.append((i + 1, 1, i + 2, dt.datetime(2020, 1, 1, 0, 0, i)) + tuple(vals))
    return spark.createDataFrame(out, RAW_DDL)


def files(spark, headers=REQUIRED_HEADERS):
    return spark.createDataFrame(
        [(1, "a.xlsx", "Feuil1", dt.datetime(2020, 1, 1), "office", list(headers), None)],
        "file_id long, file_name string, sheet_name string, received_at timestamp, uploaded_by string, "
        "headers array<string>, declared_rows int",
    )


def test_three_lines_merge_into_one(spark):
    # People, companies and dates in these tests are made up.
    rows = [
        dict(nom=" LE  GALL ", prenom="zoé", date_naissance="2000-02-03", annee="2020", matiere="Histoire",
             description_projet="abc", publie="non", entreprise="Acme"),
        dict(nom="le gall", prenom="ZOE", date_naissance="03/02/2000", annee="2020.0", matiere="Économie",
             projet="P1", description_projet="xyz", publie="oui", entreprise="Acme", stage_entreprise="Hôte",
             stage_debut="2020-06-30", stage_fin="2020-04-01"),
        dict(nom="Le Gall", prenom="Zoé", date_naissance="03-02-2000", annee="2020", matiere="Chimie",
             projet="P2", description_projet="ab", stage_debut="2020-03-01", stage_fin="2020-05-01"),
    ]
    out = clean_sheet_rows(raw_rows(spark, rows), files(spark)).collect()
    assert len(out) == 1
    r = out[0].asDict()
    assert r["nom"] == "le Gall" and r["prenom"] == "Zoé"
    assert r["date_naissance"] == dt.date(2000, 2, 3) and r["annee"] == 2020
    assert r["matiere"] == "Chimie; Histoire; Économie"
    assert r["projet"] == "P1" and r["description_projet"] == "abc" and r["publie"] is True
    # The employer fills the first line's blank internship company before merging.
    assert r["stage_entreprise"] == "Acme"
    assert r["stage_debut"] == dt.date(2020, 3, 1) and r["stage_fin"] == dt.date(2020, 6, 30)


def test_first_value_follows_source_order_not_partitioning(spark):
    rows = [dict(nom="A", prenom="b", annee="2020", ecole=f"school {i}") for i in range(50)]
    df = raw_rows(spark, rows).repartition(7)
    out = clean_sheet_rows(df, files(spark)).collect()
    assert [r["ecole"] for r in out] == ["school 0"]


def test_file_missing_a_header_is_left_out(spark):
    rows = [dict(nom="A", prenom="b", annee="2020")]
    out = clean_sheet_rows(raw_rows(spark, rows), files(spark, REQUIRED_HEADERS[:-1]))
    assert out.count() == 0


def test_quality_report(spark):
    clean = spark.createDataFrame(
        [(True, None), (None, dt.date(2020, 1, 1)), (None, None)], "publie boolean, date_naissance date"
    ).select(
        "publie", "date_naissance", *[F.lit(None).cast("date").alias(c) for c in ("date_embauche", "stage_debut", "stage_fin")]
    )
    r = quality_report_of(clean).collect()[0]
    assert r["nb_lignes_sortie"] == 3
    assert r["compte_publie"] == {"True": 1, "NULL": 2}
    assert r["dates_vides"] == {"date_naissance": 2, "date_embauche": 3, "stage_debut": 3, "stage_fin": 3}


def test_dense_keys_are_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("v")).repartition(13)
    keyed = dense_keys(df, "k", new_run_dir(spark, "test_keys"), order=["v"]).collect()
    assert sorted(r["k"] for r in keyed) == list(range(1, 1001))
    assert all(r["k"] == r["v"] + 1 for r in keyed)


def staging(spark, rows):
    """Staging lines of one made-up person, changed per case."""
    full = []
    for i, r in enumerate(rows):
        base = dict(nom="Doe", prenom="Jo", date_naissance=dt.date(2000, 1, 1), annee=2020, nationalite="FR",
                    ecole="S1", matiere="Chimie", projet="P", description_projet="D", publie=True,
                    entreprise="Acme", pays_entreprise="France", date_embauche=dt.date(2019, 1, 1),
                    stage_entreprise="Host", stage_pays="France", stage_debut=dt.date(2020, 3, 1),
                    stage_fin=dt.date(2020, 6, 1))
        base.update(r)
        full.append((i + 1,) + tuple(base[c] for c in RECORD_COLUMNS))
    return spark.createDataFrame(full, "line_no long, " + RECORD_DDL)

"""Buckets that split, deliveries taken back in any order, and what new ones change."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from scolaria.operators.changes import changed_records
from scolaria.schema import RECORD_COLUMNS, REQUIRED_HEADERS

SHEET = "row_id long, file_id long, sheet_row int, loaded_at timestamp, " + ", ".join(f"{c} string" for c in RECORD_COLUMNS)


def deliveries(spark, seed: int, n: int = 200):
    """Lines of a few made-up people in ten files, the last of which lacks a header."""
    rng = random.Random(seed)
    pick = lambda *values: rng.choice(values)
    rows = []
    for i in range(n):
        cells = {
            "nom": pick("Doe", "doé", "Roe", None), "prenom": pick("Ann", "ANN"), "annee": pick("2020", "2021", "?"),
            "date_naissance": pick("2000-01-01", None), "matiere": pick("Art", "Chimie", "", None), "publie": pick("oui", "non", None),
            "description_projet": "x" * rng.randint(0, 4), "entreprise": pick("A", "B", "", None),
            "date_embauche": pick("2019-01-01", "2020-01-01", None), "ecole": pick("Nord", None),
        }
        rows.append((i, rng.randint(1, 10), i, dt.datetime(2020, 1, 1) + dt.timedelta(i), *[cells.get(c) for c in RECORD_COLUMNS]))
    files = [(f, list(REQUIRED_HEADERS)[f == 10 :]) for f in range(1, 11)]
    return spark.createDataFrame(rows, SHEET), spark.createDataFrame(files, "file_id long, headers array<string>")


def content(df) -> list[tuple]:
    return sorted(map(tuple, df.select(*RECORD_COLUMNS).collect()), key=repr)


def test_changes_compare_nulls_exactly(spark):
    ddl = "k string, a string, b int"
    old = spark.createDataFrame([(None, None, 1), ("x", "", 1), ("y", "1", 1)], ddl)
    new = spark.createDataFrame([(None, "", 1), ("x", None, 2), ("y", "1", 1), ("z", None, None)], ddl)
    got = {r.k: (r.change, r.changed_columns) for r in changed_records(old, new, ["k"], ["k", "a", "b"]).collect()}
    assert got == {None: ("changed", ["a"]), "x": ("changed", ["a", "b"]), "z": ("added", [])}

"""Student versions, lines traced to facts, erased people and stable keys, on
invented people and on restarted runs."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from scolaria.plans import history, lineage
from scolaria.schema import RECORD_COLUMNS, RECORD_DDL, REQUIRED_HEADERS
from scolaria.storage import new_run_dir

BORN = dt.date(2000, 5, 1)
FILES = (
    "file_id long, file_name string, sheet_name string, received_at timestamp, uploaded_by string, "
    "headers array<string>, declared_rows int"
)
SHEET = "row_id long, file_id long, sheet_row int, loaded_at timestamp, " + ", ".join(f"{c} string" for c in RECORD_COLUMNS)


def staged(spark, *lines: dict):
    """Staged lines of made-up people; each has a subject unless it says otherwise."""
    base = {"nom": "Doe", "prenom": "Ann", "date_naissance": BORN, "matiere": "Chimie", "ecole": "Nord"}
    rows = [(i, *[({**base, **line}).get(c) for c in RECORD_COLUMNS]) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_no long, " + RECORD_DDL)


def test_versions_follow_runs_of_equal_states(spark):
    lines = staged(
        spark,
        {"annee": 2015, "nationalite": "France"},
        {"annee": 2015, "nationalite": "Italie"},  # the later line tells the year's state
        {"annee": 2018, "nationalite": "Italie", "nom": "DOÉ", "prenom": "ann"},  # missing years do not end a version
        {"annee": 2019, "nationalite": None},
        {"annee": 2021, "nationalite": "Italie"},  # a state that comes back is a new version
        {"annee": 2021, "nationalite": "Italie", "date_naissance": None},
        {"annee": None, "nationalite": "Espagne"},
        {"annee": 2022, "nationalite": "Espagne", "prenom": None},
    )
    got = history.student_versions(history.named_lines(lines)).select(
        "date_naissance", "version", "nationalite", "valid_from", "valid_to"
    )
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [
            (BORN, 1, "Italie", 2015, 2018),
            (BORN, 2, None, 2019, 2020),
            (BORN, 3, "Italie", 2021, None),
            (None, 1, "Italie", 2021, None),
        ],
        key=str,
    )


def test_versions_leave_no_gap_and_never_overlap(spark, small):
    spans = defaultdict(list)
    for r in history.student_history(spark, small).collect():
        spans[r.key_nom, r.key_prenom, r.date_naissance].append((r.version, r.valid_from, r.valid_to))
    for own in spans.values():
        own.sort()
        assert [v for v, *_ in own] == list(range(1, len(own) + 1)) and own[-1][2] is None
        assert all(until + 1 == start for (_, _, until), (_, start, _) in zip(own, own[1:]))


def sheets(spark, folder: str, lines: list[tuple[int, dict]]) -> str:
    """A table folder with sheet lines of made-up people, given as (file, cells)."""
    at = dt.datetime(2020, 1, 1)
    rows = [(i, f, i + 2, at + dt.timedelta(seconds=i), *[cells.get(c) for c in RECORD_COLUMNS]) for i, (f, cells) in enumerate(lines)]
    spark.createDataFrame(rows, SHEET).write.parquet(f"{folder}/sheet_rows.parquet")
    files = [
        (f, f"{f}.xlsx", "Feuil1", at, "office", [h for h in REQUIRED_HEADERS if f != 9 or h != "Nom"], None)
        for f in sorted({f for f, _ in lines})
    ]
    spark.createDataFrame(files, FILES).write.parquet(f"{folder}/sheet_files.parquet")
    return folder


ANN = {"nom": "Doe", "prenom": "Ann", "date_naissance": "2000-05-01", "annee": "2020", "matiere": "Art"}
LINES = [
    (1, ANN),
    (2, {**ANN, "nom": "DOE", "projet": "P"}),
    (1, {**ANN, "annee": "2021", "nationalite": "Italie"}),  # a second student of this name
    (1, {**ANN, "annee": "x"}),
    (1, {**ANN, "prenom": None}),
    (1, {**ANN, "prenom": "Bob", "matiere": None}),
    (9, ANN),
    (1, {**ANN, "prenom": "Bob", "date_naissance": None}),
]


def test_every_line_is_traced(spark):
    folder = sheets(spark, new_run_dir(spark, "t_lineage"), LINES)
    got = {r.row_id: (r.outcome, r.annee, r.facts) for r in lineage.raw_row_lineage(spark, folder).collect()}
    # Both lines of 2020 are one record. Each year's record matches both students,
    # who have subjects in both years.
    assert got == {
        0: ("fact", 2020, 2), 1: ("fact", 2020, 2), 2: ("fact", 2021, 2), 3: ("no_year", None, 0), 4: ("no_name", 2020, 0),
        5: ("no_subject", 2020, 0), 6: ("rejected_file", None, 0), 7: ("fact", 2020, 1),
    }

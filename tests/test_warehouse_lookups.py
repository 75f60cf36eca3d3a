"""What the warehouse build moves through its lookups. All lines are made up for the tests."""

from __future__ import annotations

import datetime as dt

from scolaria.operators.keys import content_digest
from scolaria.schema import RECORD_COLUMNS, RECORD_DDL

BORN = dt.date(2000, 1, 2)


def staged(spark, *lines):
    blank = dict.fromkeys(RECORD_COLUMNS) | {"nom": "Test", "prenom": "Ada", "date_naissance": BORN, "annee": 2020}
    rows = [tuple((blank | line)[c] for c in RECORD_COLUMNS) for line in lines]
    return spark.createDataFrame(rows, RECORD_DDL)


def test_digests_tell_nulls_and_borders_of_values_apart(spark):
    rows = [("ab", "c"), ("a", "bc"), (None, "c"), ("", "c"), ("-", "c"), ("c", None), ("1:a", ""), ("ab", "c")]
    found = spark.createDataFrame(rows, "a string, b string").select(content_digest("a", "b").alias("d")).collect()
    assert len({bytes(r.d) for r in found}) == len(set(rows))
    assert found[0].d == found[-1].d

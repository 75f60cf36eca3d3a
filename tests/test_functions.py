"""Column functions on small hand-made values, including odd ones."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata

import pytest
from pyspark.sql import functions as F
from scolaria.functions.parsing import (
    date_format_name,
    parse_boolean,
    parse_date,
    parse_integer,
    parse_number_flag,
    strict_boolean,
    strict_date,
    strict_integer,
)
from scolaria.functions.text import clean_text, fold_accents, name_case, null_sentinels
from scolaria.operators.cleaning import clean_cells
from scolaria.operators.modelling import split_list
from scolaria.schema import RECORD_COLUMNS


def one(spark, values, fn, ddl="s string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn(F.col(df.columns[0]))).collect()]


def test_clean_text(spark):
    got = one(spark, [" a \t b ", "x y", "  ", None, "a\u001cb", "l1\nl2\r\nl3"], clean_text)
    assert got == ["a b", "x y", "", None, "a b", "l1 l2 l3"]


def test_clean_text_sees_every_kind_of_white_space(spark):
    got = one(spark, ["a\tb", "a\u00a0b", " \u3000", "a \u2009b c", "a\u2028\x85b", "\u202fa b"], clean_text)
    assert got == ["a b", "a b", "", "a b c", "a b", "a b"]


def test_the_jvm_compiles_the_code_that_cleans_lines(spark, capsys):
    lines = spark.range(9).select(*[F.concat(F.lit(c), F.col("id").cast("string")).alias(c) for c in RECORD_COLUMNS])
    clean_cells(lines).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # bytes of a method; longer ones are interpreted


def test_clean_text_is_idempotent(spark):
    values = [" a  b ", " x　y ", "", None]
    once = one(spark, values, clean_text)
    assert one(spark, once, clean_text) == once


def test_fold_accents(spark):
    got = one(spark, ["Hélène", "Cœur", "Søren", None, "ﬁn", "ZOE", " zoé", "Straße"], fold_accents)
    assert got == ["helene", "cœur", "søren", "", "fin", "zoe", " zoe", "straße"]


def test_fold_matches_unicode_nfkd(spark):
    # Every code point below U+3400 with a decomposition, checked against Python's NFKD.
    chars = [chr(c) for c in range(0x20, 0x3400) if unicodedata.decomposition(chr(c))]
    text = ["".join(chars[i:i + 40]) for i in range(0, len(chars), 40)]

    def ref(s):
        return "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c)).lower()

    got = one(spark, text, fold_accents)
    bad = [(t, g) for t, g in zip(text, got) if g != ref(t)]
    assert not bad


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("JEAN-PIERRE", "Jean-Pierre"), ("D'ARC", "d'Arc"), ("o'neil", "O'Neil"),
        ("DE LA TOUR", "de la Tour"), ("leduc", "Leduc"), ("léa", "Léa"), ("jean d.", "Jean d."),
        (" LE  GALL ", "le Gall"), ("", ""), (None, None), ("de1", "De1"), ("les-la", "les-la"),
    ],
)
def test_name_case(spark, raw, expected):
    assert one(spark, [raw], name_case) == [expected]


def test_name_case_laws(spark):
    values = ["JEAN-PIERRE de LA tour", "ÉLODIE  d'ALMEIDA", "mc-donald o'brien", "x"]
    once = one(spark, values, name_case)
    assert one(spark, once, name_case) == once
    assert [o.lower() for o in once] == [v.lower() for v in one(spark, values, clean_text)]


def test_parse_boolean_text(spark):
    t = [" OUI ", "x", "✓", "1.00", "Publié", "TRUE"]
    f = ["Non publié", "×", "0.0", "non", "N", "unpublished"]
    n = ["2", "publie", "", "?", None, "non  publié"]
    assert one(spark, t + f + n, parse_boolean) == [True] * 6 + [False] * 6 + [None] * 6


def test_parse_number_flag(spark):
    got = one(spark, [2.0, -1.0, 0.6, 0.0, 0.5, float("nan"), float("inf"), 1.5, 2.5], parse_number_flag, "x double")
    assert got == [True, True, True, False, False, None, None, True, True]


def test_parse_date(spark):
    values = ["2020-04-03", "3/4/2020", "03-04-2020", "2020/04/03", "04/25/2020", "31/02/2020", "",
              None, " 2020-4-3 ", "2020-04-03 10:20:30", "2020-04-03T10:20", "3.4.2020", "20200403",
              "2020-04-03 25:00:00", "03/04/20", "junk", "29/02/2021", "29/02/2024"]
    d = dt.date(2020, 4, 3)
    assert one(spark, values, parse_date) == [
        d, d, d, d, dt.date(2020, 4, 25), None, None, None, d, d, d, d, d, None, None, None, None,
        dt.date(2024, 2, 29),
    ]


def test_date_format_name(spark):
    values = ["2020-04-03", "3/4/2020", "04/25/2020", "2020-04-03 00:00:00", "", "junk", None]
    assert one(spark, values, date_format_name) == [
        "yyyy-M-d", "d/M/yyyy", "M/d/yyyy", "datetime", "empty", "unreadable", None,
    ]


def test_parse_integer(spark):
    values = ["2020", "2020.0", " 2020 ", "abc", "2020.5", "", None, "+12", "-3", "99999999999", "2020."]
    assert one(spark, values, parse_integer) == [2020, 2020, 2020, None, None, None, None, 12, -3, None, 2020]


def test_null_sentinels(spark):
    assert one(spark, ["", " NULL ", "Null", " a ", None, "nullx"], null_sentinels) == [
        None, None, None, "a", None, "nullx",
    ]


def test_strict_readers(spark):
    assert one(spark, ["True", " False ", "true", "1", "NULL", None], strict_boolean) == [
        True, False, None, None, None, None,
    ]
    assert one(spark, ["2020-04-03", "2020-4-3", "2020-02-30", None], strict_date) == [
        dt.date(2020, 4, 3), None, None, None,
    ]
    assert one(spark, ["2020", "+1", "2020.0", "x", "99999999999"], strict_integer) == [2020, 1, None, None, None]


def test_split_list(spark):
    got = one(spark, ["a ; b;;c;", None, " ; ", "x"], lambda c: split_list(c))
    assert got == [["a", "b", "c"], [], [], ["x"]]

"""Queries without reference SQL, against brute-force versions and their error bounds."""

from __future__ import annotations

import math
import os
import random
import unicodedata
from collections import Counter, defaultdict

import pytest

from pyspark.sql import functions as F

from scolaria.plans import approx, impute, profiles
from scolaria.plans.cells import match_keys
from scolaria.plans.clean import clean_records_frame
from scolaria.storage import new_run_dir


@pytest.fixture(params=["sf0.001", "odd"])
def small_and_odd(request, data_dir):
    """The smallest scale and the odd tables (nulls, repeated rows and keys),
    for checks whose brute force is linear in the rows."""
    return os.path.join(data_dir, request.param)


def fold(s):
    s = s or ""
    return "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c)).lower()


class Union:
    def __init__(self):
        self.p = {}

    def find(self, x):
        self.p.setdefault(x, x)
        while self.p[x] != x:
            self.p[x] = self.p[self.p[x]]
            x = self.p[x]
        return x

    def join(self, a, b):
        self.p[self.find(a)] = self.find(b)


def edit1(a, b):
    if a == b:
        return True
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_approx_distinct_persons_within_bounds(spark, small_and_odd):
    keys = match_keys(spark, small_and_odd).join(
        spark.read.parquet(f"{small_and_odd}/sheet_rows.parquet").select("row_id", "ecole"), "row_id"
    ).collect()
    from scolaria.functions.text import clean_text

    school = {r["row_id"]: r["s"] for r in spark.read.parquet(f"{small_and_odd}/sheet_rows.parquet").select(
        "row_id", clean_text(F.col("ecole")).alias("s")).collect()}
    exact = defaultdict(set)
    for r in keys:
        exact[(r["key_annee"], school[r["row_id"]])].add((r["key_nom"], r["key_prenom"], r["key_naissance"]))
    got = {(r["annee"], r["school"]): r["persons"] for r in approx.approx_distinct_persons_by_year(spark, small_and_odd).collect()}
    assert set(got) == set(exact)
    for k, people in exact.items():
        n = len(people)
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_description_quantiles_within_rank_error(spark, small_and_odd):
    from scolaria.functions.parsing import parse_integer
    from scolaria.functions.text import clean_text

    rows = spark.read.parquet(f"{small_and_odd}/sheet_rows.parquet").select(
        parse_integer(F.col("annee")).alias("a"), F.length(clean_text(F.col("description_projet"))).alias("n")
    ).where("n > 0").collect()
    per = defaultdict(list)
    for r in rows:
        per[r["a"]].append(r["n"])
    got = {r["annee"]: r for r in approx.approx_description_length_quantiles(spark, small_and_odd).collect()}
    for year, lengths in per.items():
        lengths.sort()
        n = len(lengths)
        assert got[year]["n"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
            v = got[year][col]
            lo = sum(x < v for x in lengths)
            hi = sum(x <= v for x in lengths)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_top_companies_are_exact_counts(spark, small_and_odd):
    got = approx.approx_top_companies(spark, small_and_odd).collect()
    from scolaria.functions.text import clean_text

    cells = spark.read.parquet(f"{small_and_odd}/sheet_rows.parquet").select(
        F.lower(clean_text(F.col("entreprise"))).alias("a"), F.lower(clean_text(F.col("stage_entreprise"))).alias("b")
    ).collect()
    counts = Counter(v for r in cells for v in (r["a"], r["b"]) if v)
    total = sum(counts.values())
    assert len(got) == min(20, len(counts))
    for r in got:
        assert r["mentions"] == counts[r["company"]]
    names = {r["company"] for r in got}
    assert all(c in names for c, n in counts.items() if n > 0.01 * total)


def test_review_sample_is_reproducible_and_within_bounds(spark, small_and_odd):
    a = {tuple(r) for r in profiles.review_sample(spark, small_and_odd, 0.2, 11).collect()}
    b = {tuple(r) for r in profiles.review_sample(spark, small_and_odd, 0.2, 11).collect()}
    clean = clean_records_frame(spark, small_and_odd).collect()
    assert a == b and a <= {tuple(r) for r in clean}
    per = Counter(r["ecole"] for r in clean)
    kept = Counter(r[5] for r in a)
    for school, n in per.items():
        f = 0.2
        assert abs(kept[school] - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1


def test_published_flag_model_beats_nothing_worse_than_majority(spark, small):
    acc, base = impute.held_out_accuracy(clean_records_frame(spark, small))
    assert acc >= base - 0.1


def test_published_flag_model_learns_what_the_text_says(spark):
    from scolaria.schema import RECORD_COLUMNS, RECORD_DDL

    # Made-up projects: one word of each description tells whether it was published.
    rng = random.Random(5)
    records = []
    for i in range(400):
        published = rng.random() < 0.5
        words = [rng.choice(["étude", "ville", "carte", "bois", "eau"]) for _ in range(8)] + ["revue" if published else "brouillon"]
        known = {"nom": f"N{i}", "annee": 2020, "ecole": "Nord", "description_projet": " ".join(words), "publie": published if i % 10 else None}
        records.append(tuple(known.get(c) for c in RECORD_COLUMNS))
    clean = spark.createDataFrame(records, RECORD_DDL)
    accuracy, majority = impute.held_out_accuracy(clean)
    assert accuracy > 0.95 > majority
    text = {r.nom: r.description_projet for r in clean.collect()}
    got = impute.impute_flags(clean, new_run_dir(spark, "t_flags")).collect()
    assert len(got) == 40 and all(r.publie_predicted == ("revue" in text[r.nom]) for r in got)


def test_match_weights_equal_pair_counting(spark, small):
    from itertools import combinations

    from scolaria.functions.text import clean_text
    from scolaria.operators.cleaning import match_keys_of_raw
    from scolaria.plans.match_weights import IDENTITY, OWN_KEY, match_weight_estimation
    from scolaria.schema import RECORD_COLUMNS

    rows = spark.read.parquet(f"{small}/sheet_rows.parquet")
    keyed = match_keys_of_raw(rows, keep=("row_id",)).join(
        rows.select("row_id", *[F.nullif(F.lower(clean_text(F.col(c))), F.lit("")).alias(c) for c in RECORD_COLUMNS]),
        "row_id",
    ).collect()
    got = {r["column_name"]: r for r in match_weight_estimation(spark, small).collect()}
    for c in ("nom", "ecole", "publie", "date_naissance"):
        vals = [r for r in keyed if r[c] is not None]
        agree = sum(1 for a, b in combinations(vals, 2) if a[c] == b[c])
        pairs = len(vals) * (len(vals) - 1) // 2
        assert abs(got[c]["u"] - agree / pairs) < 1e-12
        block = [k for k in IDENTITY if k != OWN_KEY.get(c)]
        groups = defaultdict(list)
        for r in vals:
            if all((r[k] != "") if k in ("key_nom", "key_prenom") else (r[k] is not None) for k in block):
                groups[tuple(r[k] for k in block)].append(r[c])
        agree = sum(sum(1 for x, y in combinations(g, 2) if x == y) for g in groups.values())
        pairs = sum(len(g) * (len(g) - 1) // 2 for g in groups.values())
        assert abs(got[c]["m"] - agree / pairs) < 1e-12

"""Ranked search against scores of every document."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

import pytest
from pyspark.sql import functions as F

from scolaria.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall((text or "").translate(LOWER)))


def all_scores(docs: list, items: list, k: int) -> list[tuple[int, int, int, int]]:
    counts = {i: terms(text) for i, text in docs if terms(text)}
    n_docs, n_words = len(counts), sum(c.total() for c in counts.values())
    standing = Counter(t for c in counts.values() for t in c)
    ranked = []
    for item in {i for i, _ in items if i is not None}:
        asked = set().union(*(terms(text) for i, text in items if i == item))
        scores = []
        for doc_id, count in counts.items():
            m = 100 - 90 + 90 * count.total() * n_docs // n_words
            score = sum(
                floor(1000 * log((2 * n_docs + 2) / (2 * standing[t] + 1))) * (1_000_000_000 * count[t] // (1000 * count[t] + 8 * m))
                for t in asked & count.keys()
            )
            if score > 0:
                scores.append((-score, doc_id))
        ranked += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(ranked)


def invented(seed: int) -> tuple[list, list]:
    rng = random.Random(seed)
    topics = [[f"w{t}x{i}" for i in range(60)] + ["the", "of", "É", "9"] for t in range(5)]
    text = lambda n: "".join(rng.choice(topic).upper() + rng.choice([" ", ", ", "\n", "-"]) for topic in [rng.choice(topics)] for _ in range(n))
    docs = [(i, text(int(rng.lognormvariate(3, 1)))) for i in range(900)]
    docs += [(1000 + i, docs[7][1]) for i in range(200)] + [(2000, None), (2001, ""), (2002, "?!"), (2003, "the " * 50_000)]
    items = [(i, text(rng.randint(1, 20))) for i in range(40)]
    items += [(50, docs[7][1]), (51, None), (52, "unheard"), (53, ""), (1, "the w2x1"), (None, "the")]
    return docs, items


@pytest.mark.parametrize("postings, questions", [(1 << 20, 2000), (500, 15)])
def test_same_ranks_as_scoring_every_document(spark, monkeypatch, postings, questions):
    monkeypatch.setattr(ranked_search, "POSTINGS", postings)
    monkeypatch.setattr(ranked_search, "QUESTIONS", questions)
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", 8)
    docs, items = invented(4)
    table = spark.createDataFrame(docs, DOCS).withColumn("n", F.lit("clashing name")).repartition(3)
    got = ranked_search.best_documents(table, spark.createDataFrame(items, ITEMS), k=10)
    assert sorted(map(tuple, got.collect())) == all_scores(docs, items, 10)


def test_blocks_below_the_tenth_score_are_skipped(monkeypatch):
    """The bounds do spare documents, or the blocks would serve nothing."""
    import numpy as np
    import pyarrow as pa

    docs, items = invented(5)
    counts = [terms(text) for _, text in docs]
    vocabulary = sorted({t for c in counts for t in c})
    number = {t: i for i, t in enumerate(vocabulary)}
    asked = np.array(sorted(number[t] for t in terms(items[0][1]) if t in number))
    sizes = np.array([len(c) for c in counts])
    numbers = np.array([number[t] for c in counts for t in c])
    impacts = np.array([1000 * n // (n + 1) for c in counts for n in c.values()])
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", 8)
    lists = ranked_search.PostingLists(np.arange(len(docs)), sizes, numbers, impacts, [asked] * len(vocabulary))
    scored = []
    score = lists._with
    monkeypatch.setattr(lists, "_with", lambda best, found, *rest: scored.extend(found) or score(best, found, *rest))
    empty = np.zeros(0, dtype=np.int64)
    best = lists.search(asked, np.full(len(asked), 7), (empty, empty), 10)
    total = [7 * sum(1000 * n // (n + 1) for t, n in c.items() if number[t] in asked) for c in counts]
    assert best[0].tolist() == sorted(total, reverse=True)[:10]
    assert len(scored) < sum(x > 0 for x in total)
    assert ranked_search.text_terms(pa.array([], pa.string()))[0].to_pylist() == []


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a")], DOCS), spark.createDataFrame([(1, "a")], ITEMS)
    assert ranked_search.best_documents(docs.limit(0), items).collect() == []
    assert ranked_search.best_documents(docs, items.limit(0)).collect() == []
    assert len(ranked_search.best_documents(docs, items).collect()) == 1

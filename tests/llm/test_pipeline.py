"""The stages from documents to sequences: stopped runs, odd rows and columns."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from scolaria.llm import simhash
from scolaria.llm.connected import connected_keys


def tables(spark, folder: str) -> str:
    """Made-up documents: clean ones, copies, one of repeated words, one with a benchmark item."""
    text = lambda i: " ".join(f"word{(i * 7 + k * k) % 997}" for k in range(60))
    rows = [(i, text(i), "en") for i in range(20)] + [(30, text(3), "en"), (31, "again " * 80, "en"), (32, None, None), (33, "", "en")]
    rows += [(34, text(50) + " the quick question of this benchmark is made up", "en"), (35, text(51) + " mail ann@example.org", "fr")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("length", F.lit("clashing name"))
    docs.write.parquet(f"{folder}/documents.parquet")
    items = spark.createDataFrame([(1, "The quick question of this benchmark is made up")], "item_id long, text string")
    items.write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_a_stopped_run_goes_on_where_it_stopped(spark, tmp_path, monkeypatch):
    folder, name, calls = tables(spark, str(tmp_path)), uuid.uuid4().hex, []

    def counted(stage, function):
        return stage, lambda *args: calls.append(stage) or function(*args)

    def stop(*_):
        raise KeyboardInterrupt

    stages = [counted(*x) for x in corpus_pipeline.STAGES]
    for n in range(1, len(stages)):
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:n] + [("stop", stop)])
        with pytest.raises(KeyboardInterrupt):
            corpus_pipeline.run(spark, folder, name)
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    pieces = corpus_pipeline.run(spark, folder, name)
    assert calls == [stage for stage, _ in stages]
    assert {r.doc_id for r in pieces.collect()} == {*range(20), 35}


@pytest.mark.parametrize("max_bits", [0, 1, 3])
def test_any_distance_finds_its_links(spark, max_bits):
    texts = ["a b c d e", "a b c d e", "a b c d f", "", None]
    prints = [simhash.text_fingerprint(t, 1) for t in texts]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= max_bits) for p in prints]
    got = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(rows, 1, max_bits).collect()}
    assert got == dict(enumerate(group))
    high = 1 << 63  # the highest bit is the sign of a long
    pairs = spark.createDataFrame([(high - high,), (-high,), (1 - high,), (5,)], "fingerprint long")
    found = {(r.a, r.b) for r in simhash.linked_fingerprints(pairs, max_bits, 1).collect()}
    near = lambda a, b: 0 < ((a ^ b) & (2 * high - 1)).bit_count() <= max_bits
    values = [0, -high, 1 - high, 5]
    assert found == {(a, b) for a in values for b in values if a < b and near(a, b)}


def test_dense_groups_give_few_links(spark):
    """Near copies of one text by the hundred: all pairs would be 45,000."""
    base = 0x0123456789ABCDEF
    prints = [base ^ (1 << i) ^ (1 << j) for i in range(20) for j in range(i)] + [base ^ (1 << i) for i in range(60)] + [~base]
    rows = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    first = simhash.first_links(rows, 4, 3)
    begun = dict(map(tuple, connected_keys(first).collect()))
    table = spark.createDataFrame([(p, begun.get(p, p)) for p in prints], "fingerprint long, begun long")
    links = simhash.linked_fingerprints(table, 4, 3, group="begun")
    assert first.count() + links.count() < 10 * len(prints)
    groups = dict(map(tuple, connected_keys(links).collect()))
    assert len({groups.get(g, g) for g in begun.values()}) == 1 and ~base not in begun


def test_lookups_are_never_broadcast(spark):
    """A table that looks small gives some seventy times as many lookups."""
    rows = spark.range(100).select(F.xxhash64("id").alias("fingerprint"))
    for links in (simhash.first_links(rows, 4, 3), simhash.linked_fingerprints(rows, 4, 3)):
        plan = links._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_connected_keys(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 400)] + [(7, 7), (None, 3), (500, 501), (501, 500)]
    got = dict(map(tuple, connected_keys(spark.createDataFrame(chain, "x long, y long")).collect()))
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 400)}, 500: 500, 501: 500}
    assert connected_keys(spark.createDataFrame([], "x string, y string")).collect() == []

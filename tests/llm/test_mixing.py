"""Mixing of sources: shares, exact quotas, repeats and shards."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from scolaria.llm import mixing

DOCS = "doc_id long, text string, source string"


def corpus(n: int, seed: int) -> list[tuple[int, str | None, str | None]]:
    rng = random.Random(seed)
    sources = ["big"] * 6 + ["é", "tiny", None, "z"]
    rows = [(i, "w\t" * int(rng.lognormvariate(3, 1.5)), rng.choice(sources)) for i in range(n)]
    return rows + [(n, None, "big"), (n + 1, "", "only empty"), (n + 2, "a " * 5000, "z")]


def test_shares_refill_until_none_is_above_its_limit():
    sizes, weights = [10, 100, 1000, 0], [5, 2, 1, 5]
    shares = mixing.share_out(sum(sizes), sizes, weights, 3)
    assert shares == [30, 300, 780, 0]
    assert mixing.share_out(90, [100, 100], [2, 1], 3) == [60, 30]
    assert mixing.share_out(0, [], [], 3) == []


def test_blocks_are_dealt_once_and_in_exact_numbers():
    quotas, shards = [700, 41, 0, 259], 7
    source = np.repeat(np.arange(4), quotas)
    block = np.concatenate([np.arange(q) for q in quotas])
    found = mixing.deal_blocks(source, block, quotas, shards, seed=3)
    sizes = np.bincount(found, minlength=shards)
    assert sizes.sum() == 1000 and sizes.max() - sizes.min() <= 2
    for i, quota in enumerate(quotas):
        own = found[source == i]
        assert (np.diff(own) >= 0).all() and len(own) == quota
    share = np.bincount(found[source == 0], minlength=shards) / sizes
    assert abs(share - 0.7).max() < 0.15
    mixed = np.random.default_rng(1).permutation(1000)[:50]
    assert (mixing.deal_blocks(source[mixed], block[mixed], quotas, shards, seed=3) == found[mixed]).all()


def test_sources_come_near_their_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_DOCS", 60)
    rows = corpus(3000, 1)
    docs = spark.createDataFrame(rows, DOCS).withColumn("size", F.lit("clashing name")).withColumn("taken", F.lit(1))
    got = mixing.mixed_documents(docs.repartition(5)).collect()
    assert len(got) == len(rows)
    size = {i: len((text or "").split()) for i, text, _ in rows}
    source = {i: s for i, _, s in rows}
    total, taken = Counter(), Counter()
    for r in got:
        total[source[r.doc_id]] += size[r.doc_id]
        taken[source[r.doc_id]] += r.taken
        assert r["size"] == size[r.doc_id] and r.taken in [n * r["size"] for n in range(4)]
    names = sorted(total, key=lambda s: (s is None, s or ""))
    targets = mixing.share_out(sum(total.values()), [total[s] for s in names], [(5, 2, 1)[i % 3] for i in range(len(names))], 3)
    for r in got:
        assert r.target == targets[names.index(source[r.doc_id])] and r.source_size == total[source[r.doc_id]]
    for name, target in zip(names, targets):
        assert abs(taken[name] - target) <= 5 + target / 1000
    assert sorted(got) == sorted(mixing.mixed_documents(docs.repartition(3)).collect())


def test_shards_hold_each_taken_copy(spark, tmp_path):
    rows = corpus(800, 2)
    docs = spark.createDataFrame(rows, DOCS)
    mix = mixing.mix_sources(docs, lambda names: [1] * len(names), block_words=100, shard_words=4000)
    mixing.write_shards(docs, mix, str(tmp_path / "shards"))
    shards = spark.read.parquet(str(tmp_path / "shards"))
    wanted = Counter((r.doc_id, shard) for r in mix.collect() for shard in r.shards)
    assert Counter((r.doc_id, r["shard"]) for r in shards.collect()) == wanted
    assert len({shard for _, shard in wanted}) > 5
    assert set(shards.columns) == {"doc_id", "text", "source", "shard"}


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "x")] * 5 + [(None, "c", None), (2, "a", "y")], DOCS)
    got = mixing.mixed_documents(docs).collect()
    assert len(got) == 7 and len({r.taken for r in got if r.doc_id == 1}) == 1
    assert mixing.mixed_documents(docs.limit(0)).collect() == []

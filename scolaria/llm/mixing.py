"""Sources mixed to target weights, in shards that each hold the whole mix.

A source's documents are permuted by a keyed hash and cut into blocks of about
equal size. The mix reads a source's blocks in that order, as many times over as
its target needs: so many whole passes, then a part of one more. That gives an
exact number of blocks for each source.

The blocks are dealt to output shards by a tree. At each node, a draw from the
multivariate hypergeometric distribution decides how many of each source's
blocks go to the left half of the shards, which take the first of them; the rest
go right. Draws are seeded by node, so every task finds the shard of any block
by itself, and shards have disjoint blocks. A shard is then shuffled alone.

No document is moved to plan a mix. Where the last pass of a source ends is
found from sums over ever smaller ranges of hashes; the driver only sees one
row for each source and range, and at most ``RANGE_DOCS`` documents of each source.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scolaria.storage import new_run_dir, write_then_read

BLOCK_WORDS = 1 << 14
SHARD_WORDS = 1 << 24
#: The last documents of a source are chosen one by one from a range with at most so many.
RANGE_DOCS = 1000
HASH_BITS = 63
#: A range of hashes is halved so many times at once.
STEP_BITS = 4

SOURCES = (
    "source_no bigint, mixed_source string, source_size bigint, target double, "
    "passes bigint, until bigint, extra array<bigint>, pass_blocks bigint"
)


def word_count(text: Column) -> Column:
    """Words separated by spaces, tabs and line ends; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def share_out(budget: float, sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """``budget`` shared by weight, no share above ``most`` times its size; what a
    full one cannot take is shared among the others."""
    shares, left = [most * float(size) for size in sizes], float(budget)
    free = list(range(len(sizes)))
    while free:
        total = sum(weights[i] for i in free)
        each = left / total if total else 0.0
        within = [i for i in free if each * weights[i] <= shares[i]]
        if len(within) == len(free):
            for i in free:
                shares[i] = each * weights[i]
            break
        left -= sum(shares[i] for i in set(free) - set(within))
        free = within
    return shares


def deal_blocks(
    source: np.ndarray, block: np.ndarray, quotas: Sequence[int], shards: int, seed: int
) -> np.ndarray:
    """Shard of each block, given by its source's number and its own number in the
    source, where source i has ``quotas[i]`` blocks."""
    found, left_of = np.zeros(len(block), dtype=np.int64), block.astype(np.int64)
    nodes = [(np.arange(len(block)), np.asarray(quotas, dtype=np.int64), 0, shards)]
    while nodes:
        rows, drawn, low, high = nodes.pop()
        if high - low == 1:
            found[rows] = low
        elif len(rows):
            middle = (low + high) // 2
            n = int(drawn.sum()) * (middle - low) // (high - low)
            left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(drawn, n)
            first = left_of[rows] < left[source[rows]]
            nodes.append((rows[first], left, low, middle))
            rest = rows[~first]
            left_of[rest] -= left[source[rest]]
            nodes.append((rest, drawn - left, middle, high))
    return found


def _hash(doc_id: Column, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 64 - HASH_BITS)


def _block(hashed: Column, pass_blocks: Column) -> Column:
    return F.shiftright(F.shiftright(hashed, 32) * pass_blocks, HASH_BITS - 32)


@dataclass
class _Range:
    """Hashes of a source that begin with ``prefix``: the last pass ends in it."""

    rest: float  # words that the last pass takes
    before: int = 0  # words of the source before the range
    prefix: int = 0
    bits: int = 0


def _nearest_sum(sizes: Sequence[int], wanted: float) -> list[int]:
    """Which of ``sizes`` to take, in their order, for a sum near ``wanted``: each
    that still fits, then the one exchange that comes nearest."""
    taken, passed = [], []
    for i, size in enumerate(sizes):
        fits = size <= wanted
        (taken if fits else passed).append(i)
        wanted -= size * fits
    out = np.array([0] + [sizes[i] for i in taken])
    into = np.array([0] + [sizes[i] for i in passed])
    drop, add = divmod(int(np.abs(wanted + out[:, None] - into).argmin()), len(into))
    return [i for n, i in enumerate(taken, 1) if n != drop] + ([passed[add - 1]] if add else [])


def _last_pass(sized: DataFrame, rests: dict[int, float], counts: dict[int, int]) -> dict[int, tuple[int, int, list[int]]]:
    """For each source: all hashes below the first number are taken, and those
    listed, which lie below the second."""
    spark = sized.sparkSession
    ranges = {i: _Range(rest) for i, rest in rests.items()}
    wide = {i: r for i, r in ranges.items() if counts[i] > RANGE_DOCS}

    def inside(chosen: dict[int, _Range]) -> DataFrame:
        rows = [(i, r.prefix, r.bits) for i, r in chosen.items()]
        # One row for each source.
        table = spark.createDataFrame(rows, "no bigint, prefix bigint, bits int")
        begins = F.expr(f"shiftright(hashed, {HASH_BITS} - bits) = prefix")
        return sized.join(F.broadcast(table), (F.col("source_no") == F.col("no")) & begins)

    while wide:
        part = F.expr(f"shiftright(hashed, {HASH_BITS - STEP_BITS} - bits)").alias("part")
        sums = inside(wide).groupBy("no", part).agg(
            F.sum("size").alias("size"), F.count("*").alias("n"), F.min("hashed").alias("low"), F.max("hashed").alias("high")
        )
        found: dict[int, list] = {}
        for row in sums.orderBy("no", "part").collect():
            found.setdefault(row.no, []).append(row)
        for i, parts in found.items():
            at, chosen = wide[i], parts[-1]
            for chosen in parts:
                if at.before + chosen["size"] > at.rest or chosen is parts[-1]:
                    break
                at.before += chosen["size"]
            at.prefix, at.bits = chosen.part, at.bits + STEP_BITS
            if chosen.n <= RANGE_DOCS or chosen.low == chosen.high or at.bits + STEP_BITS > HASH_BITS:
                del wide[i]

    last: dict[int, list[tuple[int, int]]] = {i: [] for i in ranges}
    if ranges:
        for row in inside(ranges).groupBy("no", "hashed").agg(F.sum("size").alias("size")).collect():
            last[row.no].append((row.hashed, row["size"]))
    result = {}
    for i, at in ranges.items():
        choice = sorted(last[i])
        extra = [choice[k][0] for k in _nearest_sum([size for _, size in choice], at.rest - at.before)]
        width = HASH_BITS - at.bits
        result[i] = (at.prefix << width, (at.prefix + 1) << width, extra)
    return result


def mix_sources(
    docs: DataFrame,
    weigh: Callable[[list[str | None]], Sequence[float]],
    most: int = 3,
    seed: int = 0,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """(doc_id, source, size, source_size, target, shards) for every row of ``docs``.

    ``weigh`` gets the sources' names, in order of code points and null last, and
    gives their weights. Together the sources fill the size of the whole corpus,
    but none is repeated more than ``most`` times. ``shards`` lists the shard of
    each time that the mix takes the document, so it is empty for one left out.

    Rows with one doc_id and source are taken together. Documents without words
    belong to the mix like others; an empty table gives an empty result. Sources
    are listed on the driver, as their weights are.
    """
    spark = docs.sparkSession
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _hash(F.col("doc_id"), seed).alias("hashed"))
    sized = write_then_read(sized, new_run_dir(spark, "mixing") + "/sizes")
    sums = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sizes, counts = {r.source: r["size"] for r in sums}, {r.source: r.n for r in sums}
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    budget = sum(sizes.values())
    targets = share_out(budget, [sizes[x] for x in names], weigh(names), most)
    passes = [int(target // sizes[x]) if sizes[x] else 0 for x, target in zip(names, targets)]
    rests = {i: t - p * sizes[x] for i, (x, t, p) in enumerate(zip(names, targets, passes))}
    numbers = spark.createDataFrame([(i, x) for i, x in enumerate(names)], "source_no bigint, mixed_source string")
    same = F.col("source").eqNullSafe(F.col("mixed_source"))
    ends = _last_pass(
        sized.join(F.broadcast(numbers), same),
        {i: rest for i, rest in rests.items() if round(rest) > 0},
        {i: counts[x] for i, x in enumerate(names)},
    )

    plan, quotas = [], []
    for i, (name, target, whole) in enumerate(zip(names, targets, passes)):
        blocks = max(1, -(-sizes[name] // block_words))
        until, end, extra = ends.get(i, (0, 0, []))
        plan.append((i, name, sizes[name], target, whole, until, extra, blocks))
        quotas.append(whole * blocks + (((end - 1 >> 32) * blocks >> HASH_BITS - 32) + 1 if end else 0))
    shards = max(1, -(-budget // shard_words))

    @F.arrow_udf("array<bigint>")
    def dealt(source: pa.Array, blocks: pa.Array) -> pa.Array:
        ends = blocks.offsets.to_numpy().astype(np.int64)
        number = blocks.flatten().to_numpy().astype(np.int64)
        owner = np.repeat(source.to_numpy().astype(np.int64), np.diff(ends))
        found = deal_blocks(owner, number, quotas, shards, seed)
        return pa.ListArray.from_arrays(pa.array(ends - ends[0], pa.int32()), pa.array(found))

    again = (F.col("hashed") < F.col("until")) | F.array_contains("extra", F.col("hashed"))
    times = F.col("passes") + again.cast("int")
    block = _block(F.col("hashed"), F.col("pass_blocks"))
    blocks = F.when(
        times > 0, F.transform(F.sequence(F.lit(0), times - 1), lambda turn: turn * F.col("pass_blocks") + block)
    ).otherwise(F.array().cast("array<bigint>"))
    # One row for each source, with at most RANGE_DOCS hashes.
    return sized.join(F.broadcast(spark.createDataFrame(plan, SOURCES)), same).select(
        "doc_id", "source", "size", "source_size", "target", dealt("source_no", blocks).alias("shards")
    )


def write_shards(docs: DataFrame, mix: DataFrame, path: str, seed: int = 0) -> None:
    """Write the mixed documents, a folder for each shard, shuffled within it.

    ``mix`` comes from ``mix_sources`` over the same ``docs``.
    """
    taken = mix.select("doc_id", F.col("source").alias("_source"), "shards").dropDuplicates(["doc_id", "_source"])
    same = docs["doc_id"].eqNullSafe(taken["doc_id"]) & docs["source"].eqNullSafe(taken["_source"])
    copies = docs.join(taken, same).select(docs["*"], F.posexplode("shards").alias("_turn", "shard"))
    order = F.xxhash64(F.lit(seed + 1), docs["doc_id"], "_turn")
    spread = copies.withColumn("_order", order).repartition("shard").sortWithinPartitions("shard", "_order")
    spread.drop("_turn", "_order").write.partitionBy("shard").parquet(path)


def mixed_documents(docs: DataFrame, cycle: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh ``cycle``, repeating."""
    mix = mix_sources(docs, lambda names: [cycle[i % len(cycle)] for i in range(len(names))])
    taken = F.col("size") * F.size("shards")
    return mix.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "shards")

"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; bit i is 1 when more than half of the text's shingle
hashes have it. Near copies differ in few bits. To find them without comparing
all pairs, fingerprints are cut into segments: two that differ in d bits agree
on some segment up to d / segments bits. So each fingerprint looks up, in a
table per segment, its own segment value and every value in a small Hamming
ball around it, and the whole distance of each match is checked.

Equal fingerprints are one entry from the start, so thousands of exact copies
cost no more than one document. Documents without words share fingerprint zero.
Near copies by the thousand are grouped before the lookups: each fingerprint is
compared with the smallest one that has the same segment value. Lookups then only
ask which groups are linked, so a dense group never gives all its pairs.

A fingerprint gives several segment values and some seventy lookups. Estimated
sizes leave out that growth, so the joins on segments ask for a merge join: a
broadcast would bring all lookups into the driver's memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scolaria.llm.connected import connected_keys
from scolaria.storage import new_run_dir, write_then_read

BITS = 64
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
HASH_SEED = 42
#: Shingle hashes whose bits are counted at once.
BLOCK = 1 << 15


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text: A-Z lower-cased, runs of ``shingle_words`` words joined by spaces."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(shingle_words, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[s:e], HASH_SEED) for s, e in zip(starts.tolist(), last)), dtype="<u8", count=len(last)
    )
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[i : i + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash of a text column as a long (the 64 bits, signed)."""

    @F.arrow_udf("bigint")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            values = [text_fingerprint(t.as_py(), shingle_words) for t in texts]
            yield pa.array(np.array(values, dtype=np.uint64).view(np.int64))

    return simhash(text)


def _signed(bits: int) -> int:
    """64 bits as a long."""
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _masks(width: int, radius: int) -> list[int]:
    return [_signed(sum(1 << i for i in c)) for r in range(radius + 1) for c in combinations(range(width), r)]


def _probe(segment: int, value: Column, mask: Column) -> Column:
    return F.struct(F.lit(segment).alias("segment"), value.bitwiseXOR(mask).alias("value"))


def segment_count(n: int, max_bits: int) -> int:
    """Into how many segments to cut ``n`` fingerprints, for the least lookups and matches.

    Fewer, longer segments need larger balls but share their values with fewer
    other fingerprints, which pays from some ten million on. All find the same links.
    """

    def work(segments: int) -> float:
        width = BITS // segments
        ball = sum(comb(width, r) for r in range(max_bits // segments + 1))
        return segments * ball * (1 + n / 2**width)

    return min(range(1, max(1, max_bits) + 1), key=work)


def _segments(fingerprint: Column, segments: int) -> list[tuple[int, Column]]:
    """Width and value of each segment."""
    edges = [BITS * i // segments for i in range(segments + 1)]
    return [
        (high - low, F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit(_signed((1 << (high - low)) - 1))))
        for low, high in zip(edges, edges[1:])
    ]


def _entries(segments: int) -> Column:
    """Where a fingerprint stands in the tables of the segments."""
    values = enumerate(_segments(F.col("fingerprint"), segments))
    return F.array(*[F.struct(F.lit(i).alias("segment"), value.alias("value")) for i, (_, value) in values])


def _differing_bits(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def first_links(distinct: DataFrame, max_bits: int, segments: int) -> DataFrame:
    """(a, b) for each fingerprint and the smallest with the same value of a segment, if they are near."""
    table = distinct.select(F.col("fingerprint").alias("a"), F.explode(_entries(segments)).alias("key"))
    first = table.groupBy("key").agg(F.min("a").alias("b"))
    return table.join(first.hint("merge"), "key").where(_differing_bits("a", "b").between(1, max_bits)).select("a", "b")


def linked_fingerprints(distinct: DataFrame, max_bits: int, segments: int, group: str = "fingerprint") -> DataFrame:
    """(a, b) for all fingerprints in the column ``fingerprint`` (each once) that
    differ in 1 to ``max_bits`` bits; a pair may come more than once.

    With another column as ``group``, a and b are the groups of linked
    fingerprints, where these are not the same.
    """
    radius, probes = max_bits // segments, []
    for i, (width, value) in enumerate(_segments(F.col("fingerprint"), segments)):
        ball = F.lit(_masks(width, radius)).cast("array<bigint>")
        probes.append(F.transform(ball, partial(_probe, i, value)))
    own = F.col(group)
    table = distinct.select(F.col("fingerprint").alias("x"), own.alias("a"), F.explode(_entries(segments)).alias("key"))
    asked = distinct.select(F.col("fingerprint").alias("y"), own.alias("b"), F.explode(F.concat(*probes)).alias("key"))
    table, asked = table.select("x", "a", "key.*"), asked.select("y", "b", "key.*")
    near = (F.col("a") != F.col("b")) & (F.col("x") < F.col("y")) & (_differing_bits("x", "y") <= max_bits)
    same_key = (table["segment"] == asked["segment"]) & (table["value"] == asked["value"])
    return table.join(asked.hint("merge"), same_key & near).select("a", "b")


def _with_component(rows: DataFrame, key: str, components: DataFrame) -> DataFrame:
    """``rows`` with the component of their ``key``; one without links is its own."""
    found = rows.join(components.withColumnRenamed("key", "_key"), F.col(key) == F.col("_key"), "left")
    return found.select(*rows.columns, F.coalesce("component", key).alias("component"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id among all documents reachable over links
    of ``max_bits`` or fewer differing bits. Repeated rows are repeated in the
    result. Rows without an id are grouped too, but never name a group.
    """
    folder = new_run_dir(docs.sparkSession, "near_duplicates")
    prints = write_then_read(
        docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")),
        f"{folder}/fingerprints",
    )
    distinct = write_then_read(
        prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), f"{folder}/distinct"
    )
    segments = segment_count(distinct.count(), max_bits)
    begun = _with_component(distinct, "fingerprint", connected_keys(first_links(distinct, max_bits, segments)))
    begun = write_then_read(begun.withColumnRenamed("component", "begun"), f"{folder}/begun")
    links = linked_fingerprints(begun, max_bits, segments, group="begun").distinct()
    grouped = _with_component(begun, "begun", connected_keys(links))
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_per_group(
    docs: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row for each group of near duplicates: that with the smallest id.

    Rows without an id cannot be told apart and are all kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits, id_col, text_col)
    first = groups.where(F.col(id_col) == F.col("component_id")).select(F.col(id_col)).distinct()
    named = docs.join(first, id_col, "left_semi").dropDuplicates([id_col])
    return named.unionByName(docs.where(F.col(id_col).isNull()))


def document_fingerprints(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Fingerprint as 16 hexadecimal digits and group of every document."""
    return near_duplicate_groups(docs, shingle_words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )

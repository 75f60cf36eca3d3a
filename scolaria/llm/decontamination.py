"""Benchmark passages in documents, found by the q-gram lemma.

A passage of w characters that stands in a text with at most e edits shares at
least w + 1 - q (e + 1) character q-grams with it, all on neighbouring
diagonals (place in the text minus place in the passage). So q-grams shared
with the benchmark are counted in overlapping diagonal bands, and only bands
that reach the bound are aligned, inside the band, to count the edits.

Texts are compared with A-Z lower-cased and white space as spaces. An edited copy
of a passage under ``MIN_CHARS`` need not share any q-gram, so those are looked
for as exact copies between word boundaries. The benchmark goes to tasks in
blocks of bounded size, one pass each, and one block is held at a time.

Null texts hold no passage and null items are not looked for. Repeated documents
and items each count by themselves; empty tables give empty results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scolaria.llm.repeated_spans import ODD, range_hashes
from scolaria.llm.words import runs
from scolaria.storage import new_run_dir, write_then_read

Q = 8
MIN_CHARS = 16
#: Edits that a passage may have, as a share of its length.
MAX_EDITS = 0.08
#: Benchmark characters that one pass over the documents looks for.
BLOCK_CHARS = 4_000_000
#: Windows of this length are checked for enough shared q-grams of any kind first.
SIEVE = 128
TABLE_BITS = 22
#: Bands aligned at once.
ALIGNED = 2048

FOLD = bytes.maketrans(bytes(range(65, 91)) + b"\t\n\v\f\r", bytes(range(97, 123)) + b"     ")

MATCHES = "array<struct<item:bigint,edits:int,end_char:bigint>>"
_MATCHES = pa.list_(pa.struct([("item", pa.int64()), ("edits", pa.int32()), ("end_char", pa.int64())]))


def _characters(text: bytes) -> np.ndarray:
    """Code points of a UTF-8 text, A-Z lower-cased and white space as spaces."""
    return np.frombuffer(text.translate(FOLD).decode().encode("utf-32-le"), dtype=np.uint32)


def _grams(codes: np.ndarray) -> np.ndarray:
    """Hash of the q characters from each place on, by doubling from 1 to Q."""
    odd, value, n = 0x9E3779B1, codes * np.uint32(0x85EBCA6B), 1
    while n < Q:
        value = value[:-n] * np.uint32(pow(odd, n, 1 << 32)) + value[n:]
        n *= 2
    return value


@dataclass
class Passages:
    """Benchmark passages with their q-grams, and hashes of the short ones by length; blank items are left out."""

    items: list[tuple[int, str]]
    max_edits: float = MAX_EDITS
    ids: np.ndarray = field(init=False)

    def __post_init__(self):
        coded = [(i, _characters(t.encode())) for i, t in self.items if t is not None and len(t) >= MIN_CHARS]
        self.short = self._short_items()
        self.items = []
        self.ids = np.array([i for i, _ in coded], dtype=np.int64)
        self.codes = [c for _, c in coded]
        self.length = np.array([len(c) for c in self.codes], dtype=np.int64)
        self.edits = (self.length * self.max_edits).astype(np.int64)
        self.least = np.maximum(1, self.length + 1 - Q * (self.edits + 1))
        grams = [_grams(c) for c in self.codes]
        gram = np.concatenate(grams) if grams else np.zeros(0, dtype=np.uint32)
        item = np.repeat(np.arange(len(grams)), [len(g) for g in grams]).astype(np.int64)
        place = np.concatenate([np.arange(len(g)) for g in grams]) if grams else np.zeros(0, dtype=np.int64)
        by = np.argsort(gram, kind="stable")
        self.gram, self.item, self.place = gram[by], item[by], place[by]
        self.table = np.zeros(1 << TABLE_BITS, dtype=bool)
        self.table[self.gram >> np.uint32(32 - TABLE_BITS)] = True
        blocks = -(-(self.length + self.edits) // SIEVE)
        #: A region with enough q-grams has a window of SIEVE characters with this many.
        self.dense = int((-(-self.least // np.maximum(1, blocks))).min(initial=1 << 30))
        #: Width of a band, the same for all passages.
        self.band = int(self.edits.max(initial=0)) + 1

    def _short_items(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Length: (sorted hashes, items) of passages under MIN_CHARS."""
        by_length: dict[int, list[tuple[int, int]]] = {}
        for i, text in self.items:
            if text is not None and len(text) < MIN_CHARS:
                codes = _characters(text.encode().translate(FOLD).strip(b" "))
                if len(codes):
                    whole = range_hashes(codes.astype(np.uint64), np.array([0]), np.array([len(codes)]), ODD)
                    by_length.setdefault(len(codes), []).append((int(whole[0]), i))
        return {
            n: (np.array([h for h, _ in sorted(pairs)], dtype=np.uint64), np.array([i for _, i in sorted(pairs)], dtype=np.int64))
            for n, pairs in by_length.items()
        }


def _dense(shared: np.ndarray, least: int, reach: int) -> np.ndarray:
    """Places of shared q-grams within ``reach`` characters of a window of SIEVE
    characters that holds ``least`` of them, counted in steps of 8 characters."""
    count = np.bitwise_count(np.packbits(shared)).astype(np.int32)
    steps = SIEVE // 8 + 1
    total = np.concatenate([np.zeros(steps, np.int32), np.cumsum(count), np.full(steps, count.sum())])
    ending = total[steps:] - total[:-steps] >= least  # windows by their last step
    near = np.flatnonzero(ending)
    if not len(near):
        return near
    beside = -(-reach // 8)
    edge = np.bincount(np.maximum(near - steps + 1 - beside, 0), minlength=len(count) + steps + 1)
    edge -= np.bincount(np.minimum(near + 1 + beside, len(edge) - 1), minlength=len(edge))
    chosen = np.flatnonzero(np.cumsum(edge)[: len(count)] > 0)
    at = (chosen[:, None] * 8 + np.arange(8)).ravel()
    at = at[at < len(shared)]
    return at[shared[at]]


def _align(text: np.ndarray, low: np.ndarray, high: np.ndarray, first: np.ndarray, item: np.ndarray, p: Passages):
    """Least edits of each passage in its band, and where that alignment ends.

    ``first`` is the band's first diagonal; characters outside [low, high) match nothing.
    """
    longest, width = int(p.length[item].max()), 2 * p.band + 2 * int(p.edits.max())
    pattern = np.zeros((len(item), longest), dtype=np.uint32)
    for row, i in enumerate(item):
        pattern[row, : p.length[i]] = p.codes[i]
    across = np.arange(width)
    cost = np.zeros((len(item), width), dtype=np.int32)
    best, end = np.zeros(len(item), dtype=np.int32), np.zeros(len(item), dtype=np.int64)
    for i in range(longest):
        at = first[:, None] + i + across
        inside = (at >= low[:, None]) & (at < high[:, None])
        equal = inside & (text[np.clip(at, 0, len(text) - 1)] == pattern[:, i, None])
        up = np.concatenate([cost[:, 1:], np.full((len(item), 1), longest, dtype=np.int32)], axis=1)
        step = np.minimum(cost + ~equal, up + 1)
        cost = np.minimum.accumulate(step - across, axis=1) + across
        done = np.flatnonzero(p.length[item] == i + 1)
        if len(done):
            ends = cost[done].argmin(axis=1)
            best[done] = cost[done, ends]
            end[done] = first[done] + i + 1 + ends
    return best, end


def _word_boundaries(codes: np.ndarray) -> np.ndarray:
    """Whether a word can start or end before each character, and at the end. Scripts
    that put no spaces between words have a boundary everywhere."""
    letter = ((codes >= 0x30) & (codes <= 0x39)) | ((codes >= 0x61) & (codes <= 0x7A)) | ((codes >= 0xC0) & (codes < 0xE00))
    return ~(np.append(letter, False) & np.insert(letter, 0, False))


def _add_short(found: list[list[dict]], joined: np.ndarray, start: np.ndarray, p: Passages) -> None:
    """Adds the first exact copy of each short passage in each text."""
    boundary = _word_boundaries(joined)
    places, values = np.flatnonzero(boundary[:-1]), joined.astype(np.uint64)
    for n, (hashes, items) in p.short.items():
        low = places[places + n <= len(joined)]
        low = low[boundary[low + n]]
        own = range_hashes(values, low, low + n, ODD)
        left, right = np.searchsorted(hashes, own, side="left"), np.searchsorted(hashes, own, side="right")
        hit = np.flatnonzero(right > left)
        doc = np.searchsorted(start, low[hit], side="right") - 1
        # Equal passages have one range of items, so its start stands for all of them.
        for j in np.unique(doc * len(hashes) + left[hit], return_index=True)[1]:
            at, text = hit[j], doc[j]
            end = int(low[at] + n - start[text])
            found[text] += [{"item": int(i), "edits": 0, "end_char": end} for i in items[left[at] : right[at]]]


def find_passages(texts: pa.Array, p: Passages) -> list[list[dict]]:
    """For each text the passages in it, each once at its best place."""
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    joined = _characters(b"\0".join(texts.cast(pa.binary()).to_pylist()) + b"\0")
    size = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    start = np.cumsum(size + 1) - size - 1
    if p.short:
        _add_short(found, joined, start, p)
    if not len(p.ids) or len(joined) < Q:
        return found
    grams = _grams(joined)
    at = _dense(p.table[grams >> np.uint32(32 - TABLE_BITS)], p.dense, int((p.length + p.edits).max()))
    left, right = np.searchsorted(p.gram, grams[at], side="left"), np.searchsorted(p.gram, grams[at], side="right")
    n = right - left
    at = np.repeat(at, n)
    entry = np.repeat(left - np.cumsum(n) + n, n) + np.arange(len(at))
    item = p.item[entry]
    doc = np.searchsorted(start, at, side="right") - 1
    diagonal = at - p.place[entry] + int(p.length.max())
    # Bands overlap by half, so any run of neighbouring diagonals lies in one.
    bands = int((len(joined) + p.length.max()) // p.band + 2)
    key = (doc * len(p.ids) + item) * bands + diagonal // p.band
    keys, counts = np.unique(np.concatenate([key, key - 1]), return_counts=True)
    item = keys // bands % len(p.ids)
    enough = counts >= p.least[item]
    keys, item = keys[enough], item[enough]
    doc = keys // bands // len(p.ids)
    first = keys % bands * p.band - int(p.length.max()) - int(p.edits.max())
    for i in range(0, len(keys), ALIGNED):
        part = slice(i, i + ALIGNED)
        d, k = doc[part], item[part]
        edits, end = _align(joined, start[d], start[d] + size[d], first[part], k, p)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for j in np.flatnonzero(edits <= p.edits[k]):
            place = (int(edits[j]), int(min(end[j], start[d[j]] + size[d[j]]) - start[d[j]]))
            best[d[j], k[j]] = min(place, best.get((d[j], k[j]), place))
        for (text, which), (cost, end_char) in best.items():
            old = next((x for x in found[text] if x["item"] == p.ids[which]), None)
            if old is None:
                found[text].append({"item": int(p.ids[which]), "edits": cost, "end_char": end_char})
            elif cost < old["edits"]:
                old |= {"edits": cost, "end_char": end_char}
    return found


def passage_matches(text: Column, passages: Passages) -> Column:
    """Array of (item, edits, end_char) for each text of a column."""

    @F.arrow_udf(MATCHES)
    def matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([m for run in runs(texts) for m in find_passages(run, passages)], type=_MATCHES)

    return matches(text)


def benchmark_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[Passages]:
    """The benchmark's passages in blocks of about ``block_chars`` characters."""
    total = benchmark.agg(F.sum(F.char_length("text"))).first()[0] or 0
    n = max(1, ceil(total / block_chars))
    for i in range(n):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i).select("item_id", "text")
        yield Passages([(r.item_id, r.text) for r in rows.collect() if r.item_id is not None])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, columns unchanged."""
    folder = new_run_dir(docs.sparkSession, "decontamination")
    for i, block in enumerate(benchmark_blocks(benchmark)):
        if i:  # what the blocks before have left
            docs = write_then_read(docs, f"{folder}/{i}")
        found = docs.select(F.struct("*").alias("row"), passage_matches(F.col(text_col), block).alias("matches"))
        docs = found.where(F.size("matches") == 0).select("row.*")
    return docs


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each benchmark passage in a document: edits, and where it ends."""
    folder = new_run_dir(docs.sparkSession, "decontamination")
    for i, block in enumerate(benchmark_blocks(benchmark)):
        found = docs.select("doc_id", F.explode(passage_matches(F.col("text"), block)).alias("m"))
        found.select("doc_id", F.col("m.item").alias("item_id"), "m.edits", "m.end_char").write.parquet(f"{folder}/block={i}")
    return docs.sparkSession.read.schema("doc_id bigint, item_id bigint, edits int, end_char bigint").parquet(f"{folder}/block=*")

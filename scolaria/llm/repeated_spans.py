"""Word spans that stand in an earlier document, found by fixed-block anchors.

Every document is cut into blocks of ``BLOCK`` words that do not overlap, and
the blocks are an index. All runs of ``BLOCK`` words at any place look
themselves up in it. Two texts that share ``WINDOW`` words share a whole block of either, so
each shared span has a hit. Around the hits, windows of ``WINDOW`` words are
compared as a whole; neighbouring windows that match join to maximal repeats.
Every word of a window that also starts earlier in the corpus is removed.

Lookups travel as packed arrays, sorted into slices by hash: a row holds the
hashes that one task has for one slice. A passage that a third of all documents
share adds one entry a document to its slice, and never a pair of documents.
Answers travel back the same way, to the part of the documents they concern.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scolaria.llm.words import runs, split_words

WINDOW = 20
BLOCK = WINDOW // 2
#: Text that one slice of the documents or of their lookups stands for.
SLICE_BYTES = 16 << 20
LAST = np.iinfo(np.int64).max
ODD, ODD_WORD = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95

PACKED = "part int, docs binary, sizes binary, keys binary"
KEPT = "doc_id bigint, n_words bigint, n_removed bigint, kept string"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(values: np.ndarray, low: np.ndarray, high: np.ndarray, odd: int) -> np.ndarray:
    """Hash of each range of ``values`` from prefix sums of a polynomial modulo 2^64."""
    power = np.full(len(values) + 1, odd, dtype=np.uint64)
    power[0] = 1
    back = np.full(len(values) + 1, pow(odd, -1, 1 << 64), dtype=np.uint64)
    back[0] = 1
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * np.cumprod(power)[:-1], dtype=np.uint64)])
    return _mixed((total[high] - total[low]) * np.cumprod(back)[low])


class HashedWords:
    """Words of a run of texts, and hashes of windows of them."""

    def __init__(self, texts: pa.Array):
        words, self.offsets = split_words(texts)
        words = words.cast(pa.large_binary())
        ends = np.frombuffer(words.buffers()[1], dtype=np.int64)[words.offset : words.offset + len(words) + 1]
        data = np.frombuffer(words.buffers()[2] or b"", dtype=np.uint8)[ends[0] : ends[-1]] if len(words) else np.zeros(0, np.uint8)
        ends = ends - ends[0]
        self.words = range_hashes(data.astype(np.uint64) + np.uint64(1), ends[:-1], ends[1:], ODD)
        self.text_of = np.repeat(np.arange(len(texts)), np.diff(self.offsets))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all windows inside one text, and the windows' hashes."""
        first = np.flatnonzero(np.arange(len(self.words)) + size <= self.offsets[1:][self.text_of])
        return first, range_hashes(self.words, first, first + size, ODD_WORD)


def _ids(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Document ids; a missing one counts as later than all others."""
    return column.fill_null(int(LAST)).to_numpy().astype(np.int64)


def _part_of(doc_id: np.ndarray, parts: int) -> np.ndarray:
    return (doc_id ^ (doc_id >> 7) ^ (doc_id >> 17)) % parts


def part_of(doc_id: Column, parts: int) -> Column:
    """The same as a column."""
    known = F.coalesce(doc_id.cast("bigint"), F.lit(int(LAST)))
    return F.pmod(known.bitwiseXOR(F.shiftright(known, 7)).bitwiseXOR(F.shiftright(known, 17)), F.lit(parts)).cast("int")


def _pack(part: np.ndarray, docs: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """A row for each part, with its keys grouped by document."""
    by = np.argsort(part.astype(np.uint16 if part.max(initial=0) < 1 << 16 else np.int64), kind="stable")
    part, docs, keys = part[by], docs[by], keys[by]
    cuts = np.flatnonzero(np.diff(part, prepend=-1)).tolist() + [len(part)]
    rows = []
    for low, high in zip(cuts, cuts[1:]):
        own = docs[low:high]
        new = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        sizes = np.diff(new, append=high - low).astype(np.uint32)
        rows.append((int(part[low]), own[new].tobytes(), sizes.tobytes(), keys[low:high].tobytes()))
    columns = list(zip(*rows)) or [()] * 4
    kinds = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(c, type=t) for c, t in zip(columns, kinds)], names=["part", "docs", "sizes", "keys"]
    )


def _unpack(rows: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Documents and keys of packed rows, one for each key."""
    read = lambda name, t: np.frombuffer(b"".join(rows.column(name).to_pylist()), dtype=t)
    return np.repeat(read("docs", np.int64), read("sizes", np.uint32)), read("keys", kind)


def _anchors(slices: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Runs of BLOCK words at every place; the last bit of a key marks an indexed block."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, done = _ids(batch.column("doc_id")), 0
            for texts in runs(batch.column("text")):
                words = HashedWords(texts)
                first, hashes = words.windows(BLOCK)
                text = words.text_of[first]
                indexed = (first - words.offsets[text]) % BLOCK == 0
                keys = (hashes >> np.uint64(32)).astype(np.uint32) & ~np.uint32(1) | indexed.astype(np.uint32)
                yield _pack((hashes % np.uint64(slices)).astype(np.int64), ids[done + text], keys)
                done += len(texts)

    return look_up


def _hits(parts: int) -> Callable[[pa.Table], pa.Table]:
    """Keys of a slice that an indexed block and another place share."""

    def match(rows: pa.Table) -> pa.Table:
        docs, keys = _unpack(rows, np.uint32)
        value, count = np.unique(keys >> np.uint32(1), return_counts=True)
        indexed = np.zeros(len(value), dtype=bool)
        place = np.searchsorted(value, keys >> np.uint32(1))
        indexed[place[(keys & np.uint32(1)) > 0]] = True
        shared = (indexed & (count > 1))[place]
        docs, keys = docs[shared], keys[shared] >> np.uint32(1)
        return pa.Table.from_batches([_pack(_part_of(docs, parts), docs, keys)])

    return match


def _tagged(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    return _mixed(keys.astype(np.uint64) ^ _mixed(docs.astype(np.uint64)))


def _candidates(slices: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Windows of WINDOW words around the hits of each document."""

    def extend(docs: pa.Table, hits: pa.Table) -> pa.Table:
        hit = np.unique(_tagged(*_unpack(hits, np.uint32)[::-1]))
        ids, done, packed = _ids(docs.column("doc_id")), 0, []
        for texts in runs(docs.column("text").combine_chunks()) if len(hit) else ():
            words = HashedWords(texts)
            first, hashes = words.windows(BLOCK)
            keys = (hashes >> np.uint64(33)).astype(np.uint32)
            found = np.isin(_tagged(keys, ids[done + words.text_of[first]]), hit)
            before = np.zeros(len(words.words) + 1, dtype=np.int64)
            before[first[found] + 1] = 1
            before = np.cumsum(before)
            first, hashes = words.windows(WINDOW)
            near = before[first + WINDOW - BLOCK + 1] > before[first]
            owner = ids[done + words.text_of[first[near]]]
            packed.append(_pack((hashes[near] % np.uint64(slices)).astype(np.int64), owner, hashes[near]))
            done += len(texts)
        return pa.Table.from_batches(packed or [_pack(*[np.zeros(0, np.int64)] * 3)])

    return extend


def _later(parts: int) -> Callable[[pa.Table], pa.Table]:
    """Windows of a slice in documents after the first that has them."""

    def compare(rows: pa.Table) -> pa.Table:
        docs, keys = _unpack(rows, np.uint64)
        value, place = np.unique(keys, return_inverse=True)
        first = np.full(len(value), LAST)
        np.minimum.at(first, place, docs)
        later = docs > first[place]
        docs, keys = docs[later], keys[later]
        return pa.Table.from_batches([_pack(_part_of(docs, parts), docs, keys)])

    return compare


def _remove(docs: pa.Table, later: pa.Table) -> pa.Table:
    """Documents without the words of windows that start earlier elsewhere or in themselves."""
    seen = np.unique(_tagged(*_unpack(later, np.uint64)[::-1]))
    ids, done, rows = _ids(docs.column("doc_id")), 0, []
    for texts in runs(docs.column("text").combine_chunks()):
        words = HashedWords(texts)
        first, hashes = words.windows(WINDOW)
        text = words.text_of[first]
        own = _mixed(hashes ^ _mixed(text.astype(np.uint64)))
        again = np.ones(len(own), dtype=bool)
        again[np.unique(own, return_index=True)[1]] = False
        again |= np.isin(_tagged(hashes, ids[done + text]), seen)
        edge = np.zeros(len(words.words) + 1, dtype=np.int64)
        edge[first[again]] += 1
        edge[first[again] + WINDOW] -= 1
        keep = np.cumsum(edge)[:-1] == 0
        for i, (low, high) in enumerate(zip(words.offsets, words.offsets[1:])):
            parts = texts[i].as_py().encode().split()
            kept = keep[low:high]
            n = int(kept.sum())
            if n < len(parts):
                parts = compress(parts, kept.tolist())
            rows.append((int(high - low), int(high - low) - n, b" ".join(parts).decode()))
        done += len(texts)
    n_words, n_removed, kept_text = zip(*rows) if rows else ((), (), ())
    return pa.table(
        {
            "doc_id": docs.column("doc_id").cast(pa.int64()),
            "n_words": pa.array(n_words, pa.int64()),
            "n_removed": pa.array(n_removed, pa.int64()),
            "kept": pa.array(kept_text, pa.string()),
        }
    )


def remove_repeated_spans(docs: DataFrame, slices: int | None = None) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every row of ``docs``.

    ``kept`` has the words that stay, joined by spaces. Rows with one doc_id are
    versions of one document and do not count as earlier than each other; rows
    without an id come last. Null texts have no words. ``slices`` is how finely
    lookups and documents are divided; by default it grows with the texts, so
    that a task holds a slice of bounded size however large the corpus is.
    """
    if slices is None:
        size = docs.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
        slices = 64 + size // SLICE_BYTES
    n = int(slices)
    texts = docs.select(part_of(F.col("doc_id"), n).alias("part"), "doc_id", "text")
    hits = texts.select("doc_id", "text").mapInArrow(_anchors(n), PACKED).groupBy("part").applyInArrow(_hits(n), PACKED)
    around = texts.groupBy("part").cogroup(hits.groupBy("part")).applyInArrow(_candidates(n), PACKED)
    later = around.groupBy("part").applyInArrow(_later(n), PACKED)
    return texts.groupBy("part").cogroup(later.groupBy("part")).applyInArrow(_remove, KEPT)


def documents_without_repeats(docs: DataFrame) -> DataFrame:
    """Words of every document, how many repeat earlier text, and a digest of the rest."""
    return remove_repeated_spans(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

"""How two tokenizers cut the same texts: a byte-level BPE and a sentencepiece model.

Both tokenizers say which characters a token spans. Those spans are coarse cuts:
a character of several bytes may be shared by tokens, and a byte-fallback token
has no span of its own. There the token's decoded bytes tell where it ends. Byte
offsets where tokens of both end cut a text into groups, and tokens whose bytes
overlap are linked. Between two neighbouring ends of either tokenizer lies
exactly one token of each, so every stretch between them is one link.

No token reaches over a single space into the next word, so a text's alignment
is that of its space-separated parts put together, and a task aligns each
distinct part once. Texts with other spacing are aligned as a whole.

How often a pair of ids is linked, counted in documents, is looked up in two
ways. Pairs with at least 1 / ``FREQUENT`` of all document-pair entries are at
most ``FREQUENT`` and go to every task; entries of the others are joined, and
none of those pairs is frequent enough to burden one task.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, count
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from scolaria.llm.words import runs
from scolaria.storage import new_run_dir, write_then_read

#: Texts aligned together, in bytes.
RUN_BYTES = 2 << 20
#: Parts encoded in one call.
JOINED = 512
#: Distinct parts that a task remembers.
REMEMBERED = 3 << 18
FREQUENT = 1 << 19

ALIGNED = (
    "row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
    "groups string, pairs binary, links binary"
)


def _byte_letters() -> dict[str, int]:
    """The letter by which a byte-level vocabulary writes each byte: itself if it
    is printable, else the next letter from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _piece_bytes(model: SentencePieceProcessor, i: int) -> bytes:
    piece = model.id_to_piece(i)
    return bytes([int(piece[3:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()


def _ends(span_starts: np.ndarray, span_ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Byte offsets where tokens end: those of their spans, or, where a span is not
    as long as the token's bytes, counted on by bytes from the last sure end."""
    counted, sure = np.cumsum(lengths), span_ends - span_starts == lengths
    last = np.maximum.accumulate(np.where(sure, np.arange(1, len(sure) + 1), 0))
    ahead = np.concatenate([[0], span_ends - counted])[last]
    return counted + ahead


@dataclass
class Aligned:
    """Alignment of a run of parts; ``pairs`` lists the linked ids of all parts in
    order, ``n_links`` of them for each."""

    counts: np.ndarray  # tokens of A, tokens of B, groups and links of each part
    groups: list[str]
    pairs: np.ndarray
    whole: np.ndarray  # whether both tokenizers give back the part's bytes


class Aligner:
    """Aligns texts, each after a space, by tokenizer files of a folder."""

    def __init__(self, folder: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        letters = _byte_letters()
        tokens = [self.a.id_to_token(i) for i in range(self.a.get_vocab_size())]
        self.bytes_a = [bytes(map(letters.get, t)) if set(t) <= letters.keys() else t.encode() for t in tokens]
        self.bytes_b = [_piece_bytes(self.b, i) for i in range(self.b.get_piece_size())]
        self.lengths_a = np.array([len(x) for x in self.bytes_a])
        self.lengths_b = np.array([len(x) for x in self.bytes_b])
        self.names = [str(i) for i in range(max(len(self.bytes_a), len(self.bytes_b)))]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.memory: list[Aligned] = []

    def align_parts(self, parts: Sequence[str]) -> Aligned:
        """Alignment of each part. Several parts must not begin or end in white space."""
        text = " ".join(parts)
        data = f" {text}".encode()
        coded = self.a.encode(f" {text}", add_special_tokens=False)
        ids_a = np.array(coded.ids, dtype=np.int64)
        pieces = list(self.b.encode(text.encode(), return_type="proto").pieces)
        ids_b, begins, ends = (
            np.fromiter(map(attrgetter(name), pieces), np.int64, len(pieces)) for name in ("id", "begin", "end")
        )
        if any(b"".join(map(known.__getitem__, ids.tolist())) != data for known, ids in ((self.bytes_a, ids_a), (self.bytes_b, ids_b))):
            if len(parts) > 1:
                return _together([self.align_parts([part]) for part in parts])
            return Aligned(np.zeros((1, 4), dtype=np.int64), [""], np.zeros(0, dtype=np.int64), np.array([False]))

        letters = np.append(np.flatnonzero(np.frombuffer(data, dtype=np.uint8) & 0xC0 != 0x80), len(data))
        spans = letters[np.fromiter(chain.from_iterable(coded.offsets), np.int64, 2 * len(ids_a)).reshape(-1, 2)]
        a = _ends(spans[:, 0], spans[:, 1], self.lengths_a[ids_a])
        # Spans of pieces do not count the space before the text.
        b = _ends(begins + 1, ends + 1, self.lengths_b[ids_b])
        either, both = np.union1d(a, b), np.intersect1d(a, b, assume_unique=True)
        pairs = ids_a[np.searchsorted(a, either)] * len(self.bytes_b) + ids_b[np.searchsorted(b, either)]

        names_a, names_b = ([self.names[i] for i in ids.tolist()] for ids in (ids_a, ids_b))
        to_a, to_b = (np.searchsorted(x, both, side="right").tolist() for x in (a, b))
        groups = [
            f"{','.join(names_a[i:j])}|{','.join(names_b[k:m])}"
            for i, j, k, m in zip([0, *to_a], to_a, [0, *to_b], to_b)
        ]
        part_ends = np.cumsum([len(part.encode()) + 1 for part in parts])
        upto = np.array([np.searchsorted(x, part_ends, side="right") for x in (a, b, both, either)]).T
        cuts = upto[:, 2].tolist()
        texts = [";".join(groups[i:j]) for i, j in zip([0, *cuts], cuts)]
        return Aligned(np.diff(upto, axis=0, prepend=0), texts, pairs, np.ones(len(parts), dtype=bool))

    def _remember(self, parts: list[str]) -> np.ndarray:
        """Numbers of ``parts`` in memory."""
        numbers = list(map(self.known.get, parts))
        new = [part for part, number in zip(parts, numbers) if number is None]
        fresh = count(len(self.known))
        for i in range(0, len(new), JOINED):
            self.memory.append(self.align_parts(new[i : i + JOINED]))
        self.known.update(zip(new, count(len(self.known))))
        if len(self.memory) > 1:
            self.memory = [_together(self.memory)]
        return np.array([next(fresh) if number is None else number for number in numbers], dtype=np.int64)

    def align(self, texts: pa.Array) -> tuple[Aligned, np.ndarray, np.ndarray]:
        """Alignments, and the numbers of those that make up each text: text i has [o[i], o[i+1])."""
        if len(self.known) > REMEMBERED:
            self._forget()
        split = pc.split_pattern(texts, " ")
        offsets = split.offsets.to_numpy().astype(np.int64)
        coded = split.flatten().dictionary_encode()
        codes, parts = coded.indices.to_numpy(), coded.dictionary
        plain = pc.and_(pc.equal(pc.utf8_trim_whitespace(parts), parts), pc.greater(pc.binary_length(parts), 0))
        odd = ~plain.to_numpy(zero_copy_only=False)
        before = np.concatenate([[0], np.cumsum(odd[codes])])
        alone = np.diff(before[offsets - offsets[0]]) > 0
        places = np.full(len(parts), -1, dtype=np.int64)
        places[~odd] = self._remember(parts.filter(plain).to_pylist())
        own = [self.align_parts([texts[int(i)].as_py()]) for i in np.flatnonzero(alone)]
        n_known = len(self.known)
        sizes = np.where(alone, 1, np.diff(offsets))
        ends = np.concatenate([[0], np.cumsum(sizes)])
        numbers = np.empty(ends[-1], dtype=np.int64)
        is_own = np.repeat(alone, sizes)
        numbers[is_own] = n_known + np.arange(len(own))
        numbers[~is_own] = places[codes[np.repeat(~alone, np.diff(offsets))]]
        return _together(self.memory + own), numbers, ends


def _together(runs_of_parts: list[Aligned]) -> Aligned:
    if len(runs_of_parts) == 1:
        return runs_of_parts[0]
    counts = [x.counts for x in runs_of_parts] or [np.zeros((0, 4), dtype=np.int64)]
    return Aligned(
        np.concatenate(counts),
        [text for x in runs_of_parts for text in x.groups],
        np.concatenate([x.pairs for x in runs_of_parts] or [np.zeros(0, dtype=np.int64)]),
        np.concatenate([x.whole for x in runs_of_parts] or [np.zeros(0, dtype=bool)]),
    )


def _aligned_rows(aligner: Aligner, texts: pa.Array) -> Iterator[tuple]:
    """Counts, groups, linked pairs and how often each, for every text."""
    parts, numbers, ends = aligner.align(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(ends))
    known = np.bincount(owner, ~parts.whole[numbers], len(texts)) == 0
    known &= pc.binary_length(texts).to_numpy(zero_copy_only=False) > 0
    counts = np.array([np.bincount(owner, parts.counts[numbers, i], len(texts)) for i in range(4)]).astype(np.int64).T

    n = parts.counts[numbers, 3]
    first = np.cumsum(parts.counts[:, 3]) - parts.counts[:, 3]
    at = np.repeat(first[numbers] - np.cumsum(n) + n, n) + np.arange(n.sum())
    ids = len(aligner.bytes_a) * len(aligner.bytes_b)
    found, links = np.unique(np.repeat(owner, n) * ids + parts.pairs[at], return_counts=True)
    cuts = np.searchsorted(found, np.arange(len(texts) + 1) * ids).tolist()
    found, links, numbers, ends = found % ids, links, numbers.tolist(), ends.tolist()
    for i, row in enumerate(counts.tolist()):
        if known[i]:
            text = ";".join([parts.groups[k] for k in numbers[ends[i] : ends[i + 1]]])
            yield *row, text, found[cuts[i] : cuts[i + 1]], links[cuts[i] : cuts[i + 1]]
        else:
            yield 0, 0, 0, 0, "", found[:0], links[:0]


def align_documents(docs: DataFrame, tokenizer_dir: str, digest: bool = False) -> DataFrame:
    """Alignment of every document: its tokens, groups and links.

    ``groups`` lists token ids as ``a1,a2|b1;a3|b2,b3``, or is their SHA-256 if
    ``digest`` is set. ``pairs`` holds the distinct linked pairs as numbers
    a * (ids of B) + b, ``links`` how often each is linked (both little-endian,
    8 and 4 bytes a number). ``row`` tells rows with one doc_id apart. Null and
    empty texts, and those that a tokenizer does not give back byte for byte,
    have no tokens.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, row = Aligner(tokenizer_dir), TaskContext.get().partitionId() << 40
        for batch in batches:
            done = 0
            for texts in runs(batch.column("text"), RUN_BYTES):
                rows = []
                for *counts, groups, pairs, links in _aligned_rows(aligner, texts):
                    if digest and groups:
                        groups = hashlib.sha256(groups.encode()).hexdigest()
                    rows.append((*counts, groups, pairs.astype("<u8").tobytes(), links.astype("<u4").tobytes()))
                kinds = [pa.int64()] * 4 + [pa.string(), pa.binary(), pa.binary()]
                doc_ids = batch.column("doc_id").slice(done, len(texts)).cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + len(texts))), doc_ids]
                    + [pa.array(x, type=t) for x, t in zip(zip(*rows), kinds)],
                    names=["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "links"],
                )
                row, done = row + len(texts), done + len(texts)

    return docs.select("doc_id", "text").mapInArrow(align, ALIGNED)


def _entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place in the batch, pair and links of each entry."""
    pairs, links = (
        np.frombuffer(b"".join(batch.column(name).to_pylist()), dtype=kind).astype(np.int64)
        for name, kind in (("pairs", "<u8"), ("links", "<u4"))
    )
    sizes = pc.binary_length(batch.column("pairs")).to_numpy(zero_copy_only=False) // 8
    return np.repeat(np.arange(batch.num_rows), sizes), pairs, links


def pair_counts(aligned: DataFrame, ids_b: int) -> DataFrame:
    """(pair, n, best): in how many documents a pair of ids is linked, and whether
    that is the most for its id of the first tokenizer."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair, n = np.unique(_entries(batch)[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], names=["pair", "n"])

    counts = aligned.select("pairs", "links").mapInArrow(tally, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = write_then_read(counts, new_run_dir(aligned.sparkSession, "alignment") + "/counts")
    most = counts.groupBy(F.expr(f"pair div {ids_b}").alias("a")).agg(F.max("n").alias("most"))
    return counts.join(most, F.expr(f"pair div {ids_b}") == F.col("a")).select(
        "pair", "n", (F.col("n") == F.col("most")).alias("best")
    )


def link_agreement(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """(row, n_best, count_sum) for every row of ``aligned``: its links that are the
    best of their first id, and the sum of its links' counts."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = F.col("n") * FREQUENT >= total
    # At most FREQUENT rows, since their counts add up to no more than the total.
    table = counts.where(frequent).toArrow().sort_by("pair")
    pair, n, best = (table.column(c).to_numpy() for c in ("pair", "n", "best"))

    def place(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(pair, pairs), max(0, len(pair) - 1))
        return at, pair[at] == pairs if len(pair) else np.zeros(len(pairs), dtype=bool)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, pairs, links = _entries(batch)
            at, known = place(pairs)
            owner, at, links = owner[known], at[known], links[known]
            sums = [np.zeros(batch.num_rows, dtype=np.int64) for _ in range(2)]
            np.add.at(sums[0], owner, links * best[at])
            np.add.at(sums[1], owner, links * n[at])
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, sums)], names=["row", "n_best", "count_sum"])

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, pairs, links = _entries(batch)
            rare = ~place(pairs)[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(owner[rare])), pa.array(pairs[rare]), pa.array(links[rare])],
                names=["row", "pair", "links"],
            )

    entries = aligned.select("row", "pairs", "links")
    rare = entries.mapInArrow(others, "row bigint, pair bigint, links bigint").join(counts.where(~frequent), "pair")
    parts = entries.mapInArrow(add_up, "row bigint, n_best bigint, count_sum bigint").union(
        rare.select("row", F.col("links") * F.col("best").cast("int"), F.col("links") * F.col("n"))
    )
    return parts.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def aligned_documents(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Counts of every document's alignment, and how usual its links are in the corpus."""
    folder = new_run_dir(docs.sparkSession, "alignment")
    aligned = write_then_read(align_documents(docs, tokenizer_dir, digest=True), f"{folder}/aligned")
    ids_b = SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, "piece_bpe_32k.model")).get_piece_size()
    counts = write_then_read(pair_counts(aligned, ids_b), f"{folder}/pairs")
    return aligned.join(link_agreement(aligned, counts), "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256")
    )

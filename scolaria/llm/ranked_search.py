"""The best documents for each of many questions, by weighted words in common.

A document's score sums, over a question's words, the word's rarity times its
impact in the document, which grows with its occurrences and falls with the
document's length. Scores are whole numbers, so they are equal on any machine.

Tasks keep posting lists of the words that questions ask for. Each list is cut
into blocks of similar documents: some of its documents lead, the others join
the nearest leader. A block stores the largest impact of every word that is
asked together with the list's own. Those maxima bound the score of any document
in the block, so a block whose bound is below the tenth best score so far is
skipped, and so are all lists left when their sum of largest impacts is. Nothing
else is skipped: results are those of scoring every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scolaria.llm.words import runs, split_words
from scolaria.storage import new_run_dir, write_then_read

#: Letters and digits, lower-cased; other ASCII characters become spaces.
FOLDED = "".join(chr(b).lower() if chr(b).isalnum() else " " for b in range(128)).encode() + bytes(range(128, 256))
#: Questions handled in one pass over the documents.
QUESTIONS = 2000
#: Postings indexed at once, which bounds a task's memory.
POSTINGS = 1 << 20
BLOCK_DOCS = 64
SKETCH = 16
LENGTH_SHARE = 90

COUNTED = "doc_id bigint, n bigint, terms binary, times binary"
FOUND = "item_id bigint, doc_id bigint, score bigint"


def text_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Terms of all texts (strings without nulls) in order, and each text's range of them."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = memoryview(texts.buffers()[2] or b"")[offsets[0] : offsets[-1]] if len(texts) else b""
    own = pa.py_buffer((offsets - offsets[0]).astype(np.int32) if len(texts) else np.zeros(1, np.int32))
    folded = pa.StringArray.from_buffers(len(texts), own, pa.py_buffer(bytes(data).translate(FOLDED)))
    return split_words(folded)


def _counted(docs: DataFrame, terms: list[str]) -> DataFrame:
    """Length of every document, and how often it has each of ``terms`` (by number)."""
    wanted = pa.array(terms, pa.string())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in runs(batch.column("text")):
                words, offsets = text_terms(texts)
                coded = words.dictionary_encode()
                number = pc.index_in(coded.dictionary, wanted).fill_null(-1).to_numpy().astype(np.int64)
                number = number[coded.indices.to_numpy()]
                owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
                key, times = np.unique((owner * len(terms) + number)[number >= 0], return_counts=True)
                owner, number = np.divmod(key, max(1, len(terms)))
                cuts = (np.searchsorted(owner, np.arange(len(texts) + 1)) * 4).tolist()
                number, times = number.astype("<u4").tobytes(), times.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(done, len(texts)).cast(pa.int64()),
                        pa.array(np.diff(offsets)),
                        pa.array([number[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary()),
                        pa.array([times[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary()),
                    ],
                    names=["doc_id", "n", "terms", "times"],
                )
                done += len(texts)

    return docs.select("doc_id", "text").mapInArrow(count, COUNTED)


def _joined(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<u4").astype(np.int64)


def _document_counts(counted: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each term stands."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, dtype=np.int64)
        for batch in batches:
            total += np.bincount(_joined(batch.column("terms")), minlength=n_terms)
        term = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(total[term])], names=["term", "n"])

    rows = counted.select("terms").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    found = np.zeros(n_terms, dtype=np.int64)
    for row in rows.collect():
        found[row.term] = row.n
    return found


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of several ranges, one after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


class PostingLists:
    """Documents by term, in blocks that are made when a question first needs them.

    ``partners[t]`` are the terms, sorted, that questions with term t ask for.
    """

    def __init__(self, doc_ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray, partners: list[np.ndarray]):
        self.doc_ids, self.sizes, self.terms, self.impacts, self.partners = doc_ids, sizes, terms, impacts, partners
        self.starts = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(sizes)), sizes)
        by_term = np.argsort(terms, kind="stable")
        self.listed = owner[by_term]
        self.bounds = np.searchsorted(terms[by_term], np.arange(len(partners) + 1))
        self.peak = np.zeros(len(partners), dtype=np.int64)
        np.maximum.at(self.peak, terms, impacts)
        # Random directions keep inner products: similar documents have similar sketches.
        ways = np.random.default_rng(0).standard_normal((SKETCH, len(partners)))
        sketch = np.array([np.bincount(owner, way[terms] * impacts, len(sizes)) for way in ways], dtype=np.float32).T
        self.sketch = sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1e-9)
        self.made: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A term's documents by block, the blocks' ends, and their largest impacts of ``partners[term]``."""
        if term not in self.made:
            docs = self.listed[self.bounds[term] : self.bounds[term + 1]]
            leaders = docs[:: max(1, min(BLOCK_DOCS, len(docs)))]
            nearest = (self.sketch[docs] @ self.sketch[leaders].T).argmax(axis=1)
            by = np.argsort(nearest, kind="stable")
            docs = docs[by]
            block = np.cumsum(np.diff(nearest[by], prepend=nearest[by[0]]) > 0)
            ends = np.flatnonzero(np.diff(block, append=block[-1] + 1)) + 1
            columns = self.partners[term]
            at = _spans(self.starts[docs], self.sizes[docs])
            place = np.searchsorted(columns, self.terms[at])
            asked = columns[np.minimum(place, len(columns) - 1)] == self.terms[at]
            largest = np.zeros(len(ends) * len(columns), dtype=np.int64)
            cell = np.repeat(block, self.sizes[docs]) * len(columns) + place
            np.maximum.at(largest, cell[asked], self.impacts[at[asked]])
            self.made[term] = docs, ends, largest.reshape(len(ends), -1)
        return self.made[term]

    def search(self, terms: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """``best`` (scores and document ids, highest first) after these documents."""
        weight = np.zeros(len(self.partners), dtype=np.int64)
        weight[terms] = weights
        most = weights * self.peak[terms]
        by = np.argsort(-most, kind="stable")
        by = by[most[by] > 0]
        left = np.cumsum(most[by][::-1])[::-1]
        seen = np.zeros(len(self.sizes), dtype=bool)
        for term, possible in zip(terms[by].tolist(), left.tolist()):
            if possible < self._least(best, k):
                break
            docs, ends, largest = self.blocks(term)
            bound = largest[:, np.searchsorted(self.partners[term], terms)] @ weights
            order, done, step = np.argsort(-bound, kind="stable"), 0, 1
            while done < len(order) and bound[order[done]] >= self._least(best, k):
                chosen = order[done : done + step]
                chosen = chosen[bound[chosen] >= self._least(best, k)]
                done, step = done + step, 2 * step
                starts = np.concatenate([[0], ends[:-1]])[chosen]
                found = docs[_spans(starts, ends[chosen] - starts)]
                found = found[~seen[found]]
                seen[found] = True
                best = self._with(best, found, weight, k)
        return best

    @staticmethod
    def _least(best: tuple[np.ndarray, np.ndarray], k: int) -> int:
        return int(best[0][-1]) if len(best[0]) == k else 1

    def _with(self, best: tuple[np.ndarray, np.ndarray], docs: np.ndarray, weight: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        at = _spans(self.starts[docs], self.sizes[docs])
        total = np.concatenate([[0], np.cumsum(weight[self.terms[at]] * self.impacts[at])])
        ends = np.cumsum(self.sizes[docs])
        scores = np.concatenate([best[0], total[ends] - total[ends - self.sizes[docs]]])
        ids = np.concatenate([best[1], self.doc_ids[docs]])
        first = np.lexsort((ids, -scores))[:k]
        first = first[scores[first] > 0]
        return scores[first], ids[first]


def _search_pass(docs: DataFrame, questions: dict[int, set[str]], k: int, folder: str) -> DataFrame:
    """(item_id, doc_id, score): the best of each task for each question."""
    vocabulary = sorted(set().union(*questions.values()))
    number = {term: i for i, term in enumerate(vocabulary)}
    counted = write_then_read(_counted(docs, vocabulary), f"{folder}/counts")
    # Documents without a word count neither in N nor in L.
    n_docs, n_words = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    rarity = np.array(
        [floor(1000 * log((2 * n_docs + 2) / (2 * n + 1))) for n in _document_counts(counted, len(vocabulary)).tolist()],
        dtype=np.int64,
    )
    asked = {item: np.array(sorted(number[t] for t in terms), dtype=np.int64) for item, terms in questions.items()}
    together: list[set[int]] = [set() for _ in vocabulary]
    for terms in asked.values():
        for term in terms.tolist():
            together[term].update(terms.tolist())
    partners = [np.array(sorted(x), dtype=np.int64) for x in together]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, dtype=np.int64)
        best = {item: (nothing, nothing) for item in asked}
        held: list[tuple[np.ndarray, ...]] = []

        def index_held() -> None:
            columns = [np.concatenate(x) for x in zip(*held)]
            held.clear()
            lists = PostingLists(*columns, partners)
            for item, terms in asked.items():
                best[item] = lists.search(terms, rarity[terms], best[item], k)

        for batch in batches:
            sizes = pc.binary_length(batch.column("terms")).to_numpy(zero_copy_only=False).astype(np.int64) // 4
            times, n = _joined(batch.column("times")), batch.column("n").to_numpy().astype(np.int64)
            length = 100 - LENGTH_SHARE + LENGTH_SHARE * n * n_docs // max(1, n_words)
            impacts = 1_000_000_000 * times // (1000 * times + 8 * np.repeat(length, sizes))
            held.append((batch.column("doc_id").to_numpy().astype(np.int64), sizes, _joined(batch.column("terms")), impacts))
            if sum(len(x[2]) for x in held) >= POSTINGS:
                index_held()
        if held:
            index_held()
        rows = [(item, doc, score) for item, (scores, ids) in best.items() for doc, score in zip(ids.tolist(), scores.tolist())]
        columns = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item_id", "doc_id", "score"])

    return counted.where(F.col("doc_id").isNotNull()).mapInArrow(search, FOUND)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` highest-scoring documents of every item.

    Equal scores rank by doc_id. Rows of one item_id are one item, with the words
    of all; items or documents without words, or without an id, get no rank, and
    an item has fewer ranks if fewer documents share a word with it. Items are
    taken in blocks of about ``QUESTIONS``, each a pass over the documents, and
    only one block's words are held at a time.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "search")
    asked = items.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select("item_id", "text")
    blocks = max(1, -(-asked.count() // QUESTIONS))
    for i in range(blocks):
        questions: dict[int, set[str]] = {}
        for row in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i).collect():
            terms = text_terms(pa.array([row.text], pa.string()))[0].to_pylist()
            questions.setdefault(row.item_id, set()).update(terms)
        found = _search_pass(docs, questions, k, f"{folder}/{i}")
        order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ranked.select("item_id", "rank", "doc_id", "score").write.mode("append").parquet(f"{folder}/ranked")
    return spark.read.schema("item_id bigint, rank int, doc_id bigint, score bigint").parquet(f"{folder}/ranked")

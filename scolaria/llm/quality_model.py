"""Document quality from supervised subword embeddings.

A document is the average of learned vectors: one for each word, one for each
run of 3 to 5 characters in it, and one for each pair of neighbouring words, all
hashed into a table of fixed size, and one that every document has. Pairs are
hashed by the difference of their words, so all pairs of a word with itself
share a vector. A softmax over a linear layer gives the label.
Vectors and layer are trained together by stochastic gradient descent in numpy.

The model learns from a bounded sample of labelled rows (``SAMPLE``), which
reach the driver as hashed counts, never as texts. Scores are computed in tasks
over whole texts; null and empty texts get the score of the shared vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scolaria.llm.words import runs, split_words

#: Vectors of words and runs of characters, and of pairs.
BUCKETS, PAIRS = 1 << 16, 1 << 12
#: The vector that every document has comes last.
SHARED = BUCKETS + PAIRS
CHARACTERS = (3, 4, 5)
#: Labelled documents to learn from, at most; taken by a hash of their id.
SAMPLE = 2500
SIZE, EPOCHS, BATCH, RATE = 8, 6, 16, 4.0
SEED = 7


def word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word's features in order, and offsets by word.

    Words are marked at both ends, so a run of characters at the start of a word
    differs from the same inside it. The first feature is the word itself.
    """
    n = len(words)
    if not n:
        return np.zeros(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)
    joined = pc.binary_join(pa.ListArray.from_arrays([0, n], words), ">\n<")[0].as_py()
    codes = np.frombuffer(f"<{joined}>\n".encode("utf-32-le"), dtype=np.uint32)
    length = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 2
    start = np.cumsum(length + 1) - length - 1
    odd = np.uint32(0x01000193)
    place = np.arange(len(codes)) - np.repeat(start, length + 1)
    power = np.cumprod(np.full(int(length.max()) + 1, odd, dtype=np.uint32), dtype=np.uint32)
    whole = np.add.reduceat(codes * power[place], start, dtype=np.uint32)
    hashes, owner = [whole], [np.arange(n)]
    word_of = np.repeat(np.arange(n), length + 1)
    for size in CHARACTERS:
        inside = np.flatnonzero(place + size <= length[word_of])
        value = np.full(len(inside), size, dtype=np.uint32)
        for i in range(size):
            value = (value ^ codes[inside + i]) * odd
        hashes.append(value)
        owner.append(word_of[inside])
    owner = np.concatenate(owner)
    by = np.argsort(owner, kind="stable")
    value = np.concatenate(hashes)[by]
    buckets = (value ^ (value >> np.uint32(15))) % np.uint32(BUCKETS)
    return buckets, np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))])


def pair_features(words: np.ndarray) -> np.ndarray:
    """Buckets of neighbouring words, given the bucket of each word itself."""
    return BUCKETS + (words[1:].astype(np.int64) - words[:-1]) * 0x9E3779B1 % (1 << 32) % PAIRS


def _counts(text: str | None) -> dict:
    """Buckets of one text with their shares."""
    words, _ = split_words(pa.array([text or ""]))
    distinct = words.dictionary_encode()
    codes = distinct.indices.to_numpy()
    times = np.bincount(codes, minlength=len(distinct.dictionary))
    buckets, offsets = word_features(distinct.dictionary)
    total = np.bincount(buckets, weights=np.repeat(times, np.diff(offsets)), minlength=SHARED + 1)
    total += np.bincount(pair_features(buckets[offsets[:-1]][codes]), minlength=SHARED + 1)
    total[SHARED] = 1
    used = np.flatnonzero(total)
    share = total[used] / total.sum()
    return {"buckets": used.astype("<u4").tobytes(), "shares": share.astype("<f4").tobytes()}


def hashed_counts(text: Column) -> Column:
    """Buckets and shares of each text of a column."""

    @F.arrow_udf("struct<buckets:binary,shares:binary>")
    def counts(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("buckets", pa.binary()), ("shares", pa.binary())])
        return pa.array([_counts(t.as_py()) for t in texts], type=kind)

    return counts(text)


@dataclass
class QualityModel:
    """``weights`` has one number per bucket: its vector's part of the log odds of label 1."""

    weights: np.ndarray

    @classmethod
    def train(cls, bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> QualityModel:
        """Learn from documents given as buckets and their shares."""
        rng = np.random.default_rng(SEED)
        vectors = rng.uniform(-1 / SIZE, 1 / SIZE, (SHARED + 1, SIZE)).astype(np.float32)
        layer = np.zeros((SIZE, 2), dtype=np.float32)
        steps, done = EPOCHS * -(-len(bags) // BATCH), 0
        for _ in range(EPOCHS):
            order = rng.permutation(len(bags))
            for i in range(0, len(order), BATCH):
                batch = order[i : i + BATCH]
                rate = RATE * (1 - done / steps)
                done += 1
                hidden = np.stack([bags[d][1] @ vectors[bags[d][0]] for d in batch])
                odds = np.exp(hidden @ layer - (hidden @ layer).max(axis=1, keepdims=True))
                error = odds / odds.sum(axis=1, keepdims=True)
                error[np.arange(len(batch)), labels[batch]] -= 1
                back = error @ layer.T
                layer -= rate / len(batch) * hidden.T @ error
                for d, step in zip(batch, back):
                    # Buckets of one document are distinct, so plain indexing adds all of them.
                    vectors[bags[d][0]] -= rate * bags[d][1][:, None] * step
        return cls((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text."""
        words, offsets = split_words(texts)
        distinct = words.dictionary_encode()
        buckets, bounds = word_features(distinct.dictionary)
        total = np.concatenate([[0.0], np.cumsum(self.weights[buckets], dtype=np.float64)])
        codes = distinct.indices.to_numpy()
        value = np.concatenate([[0.0], np.cumsum((total[bounds[1:]] - total[bounds[:-1]])[codes])])
        count = np.concatenate([[0], np.cumsum(np.diff(bounds)[codes])])
        # A text of n words has n - 1 pairs, which begin at all its words but the last.
        pairs = np.concatenate([[0.0], np.cumsum(self.weights[pair_features(buckets[bounds[:-1]][codes])], dtype=np.float64)])
        n_pairs = np.maximum(np.diff(offsets) - 1, 0)
        first = np.minimum(offsets[:-1], len(pairs) - 1)
        summed = value[offsets[1:]] - value[offsets[:-1]] + self.weights[SHARED] + pairs[first + n_pairs] - pairs[first]
        return 1 / (1 + np.exp(-summed / (count[offsets[1:]] - count[offsets[:-1]] + 1 + n_pairs)))


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Learn from the texts of at most ``sample`` labelled documents.

    ``labels`` has doc_id and quality (0 or 1); other labels are ignored. Without
    any label every document scores one half.
    """
    chosen = (
        labels.where("quality in (0, 1) and doc_id is not null")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(sample)
        .select("doc_id", "quality")
    )
    rows = (
        docs.select("doc_id", "text")
        .join(chosen, "doc_id")
        .select("doc_id", "quality", hashed_counts(F.col("text")).alias("bag"))
        .select("doc_id", "quality", "bag.*")
        .collect()
    )
    if not rows:
        return QualityModel(np.zeros(SHARED + 1, dtype=np.float32))
    rows.sort(key=lambda r: (r.doc_id, r.quality, bytes(r.buckets)))
    bags = [(np.frombuffer(r.buckets, "<u4"), np.frombuffer(r.shares, "<f4")) for r in rows]
    return QualityModel.train(bags, np.array([r.quality for r in rows]))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score of each text of a column, from 0 to 1."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [model.score(run) for run in runs(texts)]
            yield pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return score(text)


def held_out(doc_id: Column) -> Column:
    """The third of all documents that is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality score of every document, from a model that has not seen the held-out third."""
    model = fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score")
    ).withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))

"""Words of whole texts as Arrow and numpy arrays, a batch at a time.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; other Unicode white space stays inside words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in runs of about this many bytes, which bounds a task's memory.
RUN_BYTES = 1 << 20


def runs(texts: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of ``texts`` (nulls as empty texts) of about ``run_bytes``;
    a longer text gets a slice of its own."""
    texts = pc.fill_null(texts, "")
    size = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = size[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(size, before + run_bytes, side="right")))
        yield texts.slice(start, end - start)
        start = end


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in order, and offsets: words of text i are [o[i], o[i+1])."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    starts = parts.offsets.to_numpy().astype(np.int64)
    starts -= starts[0]
    real = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False), dtype=np.int64)])
    return words.filter(real), before[starts]


def word_codes(words: pa.Array) -> np.ndarray:
    """A number per word, equal for equal words of this batch."""
    return words.dictionary_encode().indices.to_numpy().astype(np.int64)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` in each range of ``offsets``."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]

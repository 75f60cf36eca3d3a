"""Quality rules on repetition inside a document, from a suffix array of its words.

Sorting all suffixes of a text by their words brings equal passages together:
neighbours in that order share a common prefix, and where the prefix cannot be
longer on either side it is a maximal repeated passage. The spans of all
repeats of a least length are united, so nested and overlapping repeats count
once. A document fails when too much of it is covered or one repeat is too long.

Every text is judged whole. A null or empty text has no words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scolaria.llm.words import runs, split_words, sums, word_codes

SYMBOLS = b"#*$%&|<>"

STATS = (
    "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
    "n_repeat_words:bigint,longest_repeat:bigint>"
)


@dataclass(frozen=True)
class Limits:
    """What a document may have at most (and the words it must have at least)."""

    min_words: int = 10
    max_repeat_percent: int = 20
    #: Longest passage that may stand twice, in words, as a share of the text ...
    max_longest_percent: int = 15
    #: ... unless it is shorter than this many words, as a repeated title or refrain is.
    refrain_words: int = 50


def repeats(codes: np.ndarray, offsets: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """For texts given as word codes: which words lie in a passage of ``least`` or
    more words that stands twice in its text, and each text's longest such passage.

    Prefix doubling orders the suffixes of all texts at once. Each text ends in a
    mark of its own, so passages never match across texts or run past an end.
    Only suffixes still tied are sorted again, so plain prose needs few rounds.
    """
    n_texts = len(offsets) - 1
    text_of = np.repeat(np.arange(n_texts), np.diff(offsets) + 1)
    n = len(text_of)
    ends = offsets[1:] + np.arange(n_texts)
    symbols = np.zeros(n, dtype=np.int64)
    inner = np.ones(n, dtype=bool)
    inner[ends] = False
    symbols[inner] = codes + 1
    key = text_of * (int(symbols.max(initial=0)) + 1) + symbols

    order = np.zeros(n, dtype=np.int64)
    rank = np.zeros(n, dtype=np.int64)
    levels = []
    tied, group = np.arange(n), np.zeros(n, dtype=np.int64)
    length = 1
    while len(tied):
        by = np.argsort(key)
        tied, key, group = tied[by], key[by], group[by]
        at = np.arange(len(tied))
        first = np.concatenate([[True], group[1:] != group[:-1]])
        slot = group + at - np.maximum.accumulate(np.where(first, at, 0))
        order[slot] = tied
        new = np.concatenate([[True], key[1:] != key[:-1]])
        start = np.maximum.accumulate(np.where(new, at, 0))
        rank[tied] = slot[start]
        levels.append(rank.astype(np.int32))
        alone = new & np.concatenate([new[1:], [True]])
        tied, group = tied[~alone], slot[start][~alone]
        key = group * n + rank[np.minimum(tied + length, n - 1)]
        length *= 2

    # Common prefixes of neighbours, from the ranks kept at each doubling.
    a, b = order[:-1], order[1:]
    near = int(np.log2(least))
    if len(levels) <= near:
        return np.zeros(len(codes), dtype=bool), np.zeros(n_texts, dtype=np.int64)
    same = levels[near][a] == levels[near][b]
    a, b = a[same], b[same]
    common = np.zeros(len(a), dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        equal = levels[k][np.minimum(a + common, n - 1)] == levels[k][np.minimum(b + common, n - 1)]
        common += np.where(equal, 1 << k, 0)
    long = common >= least
    a, b, common = a[long], b[long], common[long]
    edge = np.zeros(n + 1, dtype=np.int64)
    for start in (a, b):
        np.add.at(edge, start, 1)
        np.add.at(edge, start + common, -1)
    longest = np.zeros(n_texts, dtype=np.int64)
    np.maximum.at(longest, text_of[a], common)
    return np.cumsum(edge[:-1])[inner] > 0, longest


def _symbol_counts(texts: pa.Array) -> np.ndarray:
    wanted = np.zeros(256, dtype=np.uint8)
    wanted[list(SYMBOLS)] = 1
    offsets = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)])
    joined = b"".join(texts.cast(pa.binary()).to_pylist())
    return sums(wanted[np.frombuffer(joined, dtype=np.uint8)], offsets)


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines holding a word that equal an earlier line of their text."""
    lines = pc.split_pattern(texts, "\n")
    text_of = np.repeat(np.arange(len(texts)), pc.list_value_length(lines).to_numpy(zero_copy_only=False))
    lines = lines.flatten()
    filled = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0)
    text_of = text_of[filled.to_numpy(zero_copy_only=False)]
    codes = word_codes(lines.filter(filled))
    distinct = np.unique(text_of * (int(codes.max(initial=0)) + 1) + codes) // (int(codes.max(initial=0)) + 1)
    return np.bincount(text_of, minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


def _stats(texts: pa.Array, least: int) -> pa.StructArray:
    words, offsets = split_words(texts)
    covered, longest = repeats(word_codes(words), offsets, least)
    columns = {
        "n_words": np.diff(offsets),
        "word_chars": sums(pc.utf8_length(words).to_numpy(zero_copy_only=False), offsets),
        "n_symbols": _symbol_counts(texts),
        "n_dup_lines": _repeated_lines(texts),
        "n_repeat_words": sums(covered, offsets),
        "longest_repeat": longest,
    }
    return pa.StructArray.from_arrays(
        [pa.array(v, type=pa.int64()) for v in columns.values()], names=list(columns)
    )


def repetition_stats(text: Column, least: int = 5) -> Column:
    """Struct of counts for each text; ``least`` is the shortest repeat that counts, in words."""

    @F.arrow_udf(STATS)
    def stats(texts: pa.Array) -> pa.Array:
        parts = [_stats(run, least) for run in runs(texts)]
        return pa.concat_arrays(parts) if parts else _stats(texts, least)

    return stats(text)


def base_failed(s: Column, limits: Limits = Limits()) -> Column:
    """Too few words, or too many of them in repeated passages."""
    return (s["n_words"] < limits.min_words) | (
        F.lit(100) * s["n_repeat_words"] > F.lit(limits.max_repeat_percent) * s["n_words"]
    )


def passes(s: Column, limits: Limits = Limits()) -> Column:
    """Within all limits: covered share, longest repeat, least length."""
    too_long = (s["longest_repeat"] >= limits.refrain_words) & (
        F.lit(100) * s["longest_repeat"] > F.lit(limits.max_longest_percent) * s["n_words"]
    )
    return ~base_failed(s, limits) & ~too_long


def keep_unrepetitive(docs: DataFrame, text_col: str = "text", limits: Limits = Limits()) -> DataFrame:
    """The rows of ``docs`` whose text passes the rules, columns unchanged."""
    judged = docs.select(F.struct("*").alias("row"), repetition_stats(F.col(text_col)).alias("stats"))
    return judged.where(passes(F.col("stats"), limits)).select("row.*")


def document_repetition(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Counts and verdict for every document."""
    s = F.col("stats")
    return docs.select("doc_id", repetition_stats(F.col("text")).alias("stats")).select(
        "doc_id", "stats.n_words", "stats.word_chars", "stats.n_symbols", "stats.n_dup_lines",
        "stats.n_repeat_words", base_failed(s, limits).alias("base_failed"), passes(s, limits).alias("kept"),
        "stats.longest_repeat",
    )

"""Token ids of whole texts by a public byte-level BPE tokenizer.

A token never spans the single space between two words' last and first letters,
so a text's ids are the ids of its space-separated parts put together. Parts
repeat a lot: each distinct one of a batch is encoded once. Texts with other
spacing, or with the text of a special token, are encoded as they are.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

#: How the tokenizer splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts encoded together, in bytes: more of them share more parts.
RUN_BYTES = 4 << 20


class TextEncoder:
    """Encodes with ``byte_bpe_50k`` from a folder of tokenizer files."""

    def __init__(self, folder: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        self.special = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.parts = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        #: Tokens that begin with a space; parts hold no space, so these begin a part.
        self.opens = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self.opens[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True

    def _after_space(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct parts, each after a space, how many each has, and which
        parts must be encoded with what surrounds them instead."""
        trimmed = pc.equal(pc.utf8_trim_whitespace(parts), parts)
        plain = pc.and_(trimmed, pc.greater(pc.binary_length(parts), 0))
        for special in self.special:
            plain = pc.and_not(plain, pc.match_substring(parts, special))
        kept = parts.filter(plain)
        plain = plain.to_numpy(zero_copy_only=False)
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(kept)], kept), " ")[0].as_py()
        joined = " " + joined if len(kept) else ""
        ids = self.parts.encode_to_numpy(joined, disallowed_special=())
        size = np.zeros(len(parts), dtype=np.int64)
        size[plain] = np.diff(np.flatnonzero(self.opens[ids]), append=len(ids))
        return ids, size, ~plain

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and offsets: ids of text i are [o[i], o[i+1])."""
        split = pc.split_pattern(texts, " ")
        bounds = split.offsets.to_numpy().astype(np.int64)
        bounds -= bounds[0]
        coded = split.flatten().dictionary_encode()
        codes = coded.indices.to_numpy().astype(np.int64)
        pool, size, odd = self._after_space(coded.dictionary)
        first = np.cumsum(size) - size

        # A text's first part has no space before it, so it is encoded by itself.
        n = size[codes]
        heads = bounds[:-1]
        odd_before = np.concatenate([[0], np.cumsum(odd[codes], dtype=np.int64)])
        whole = odd_before[bounds[1:]] > odd_before[bounds[:-1]]
        own = [
            self.whole.encode(texts[i].as_py(), add_special_tokens=False).ids
            if whole[i]
            else self.parts.encode_ordinary(coded.dictionary[int(codes[heads[i]])].as_py())
            for i in range(len(texts))
        ]
        n[heads] = 0
        n[np.repeat(whole, np.diff(bounds))] = 0
        before = np.concatenate([[0], np.cumsum(n)])
        rest = pool[np.repeat(first[codes] - before[:-1], n) + np.arange(before[-1])]
        rest_bounds = before[bounds]
        own_size = np.array([len(x) for x in own], dtype=np.int64)
        offsets = np.concatenate([[0], np.cumsum(own_size + np.diff(rest_bounds))])
        ids = np.empty(offsets[-1], dtype=np.uint32)
        is_own = np.zeros(offsets[-1] + 1, dtype=np.int32)
        np.add.at(is_own, offsets[:-1], 1)
        np.add.at(is_own, offsets[:-1] + own_size, -1)
        is_own = np.cumsum(is_own[:-1]) > 0
        ids[is_own] = [i for x in own for i in x]
        ids[~is_own] = rest
        return ids, offsets

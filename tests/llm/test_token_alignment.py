"""Alignment of two tokenizers against tokens compared one by one."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from scolaria.llm import token_alignment

DOCS = "doc_id long, text string"


def token_ranges(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum([len(t) for t in tokens]).tolist()
    return list(zip([0, *ends], ends))


class OneByOne:
    """Encodes whole texts and takes every token's bytes from its vocabulary."""

    def __init__(self, folder: str):
        self.a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        letters = sorted(range(256), key=lambda b: (not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174), b))
        self.letter = {chr(b if n < 188 else 256 + n - 188): b for n, b in enumerate(letters)}

    def __call__(self, text: str | None) -> tuple[int, int, list[str], list[tuple[int, int]]] | None:
        data = f" {text}".encode()
        coded = self.a.encode(f" {text}", add_special_tokens=False)
        ids = self.b.encode(text, return_type=int) if text else []
        pieces = [self.b.id_to_piece(i) for i in ids]
        a = [bytes(self.letter[c] for c in t) for t in coded.tokens]
        b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids, pieces)]
        if not text or b"".join(a) != data or b"".join(b) != data:
            return None
        at_a, at_b = token_ranges(a), token_ranges(b)
        links = [
            (x, y) for x, (s, e) in zip(coded.ids, at_a) for y, (t, f) in zip(ids, at_b) if max(s, t) < min(e, f)
        ]
        groups, low = [], 0
        for cut in sorted({e for _, e in at_a} & {e for _, e in at_b}):
            sides = [[str(i) for i, (s, _) in zip(own, at) if low <= s < cut] for own, at in ((coded.ids, at_a), (ids, at_b))]
            groups.append("|".join(map(",".join, sides)))
            low = cut
        return len(a), len(b), groups, links


def expected(docs: list, folder: str) -> list[tuple]:
    align = OneByOne(folder)
    found = [(doc_id, align(text)) for doc_id, text in docs]
    count = Counter(link for _, x in found if x for link in set(x[3]))
    most = Counter()
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    rows = []
    for doc_id, x in found:
        if x is None:
            rows.append((doc_id, 0, 0, 0, 0, 0, 0, ""))
            continue
        n_a, n_b, groups, links = x
        best = sum(count[link] == most[link[0]] for link in links)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        rows.append((doc_id, n_a, n_b, len(groups), len(links), best, sum(count[link] for link in links), digest))
    return sorted(rows)


def test_alignment_of_odd_texts(spark, monkeypatch):
    rng = random.Random(6)
    plain = ["the", "ing", "École", "中文", "😀", "é", "'s", "1", ".", "<|endoftext|>", "<s>", "<0x0A>", "́", "\x00"]
    spaces = [" ", " ", " ", " ", "  ", "\n", "\t", "\r\n", " ", "　"]
    pick = lambda i: rng.choice(plain + spaces[: 10 if i % 3 else 1] + ["▁"] * (i % 10 == 0))
    docs = [(i, "".join(pick(i) for _ in range(rng.randint(0, 14)))) for i in range(500)]
    docs += [(900, None), (901, " "), (902, "naïve café 中 " * 300), (903, docs[4][1])]
    table = spark.createDataFrame(docs, DOCS).withColumn("row", F.lit("clashing name")).repartition(2)
    wanted = expected(docs, os.environ["TOKENIZER_DIR"])
    assert 10 < sum(not row[1] for row in wanted) < 100
    got = token_alignment.aligned_documents(table, os.environ["TOKENIZER_DIR"]).collect()
    assert sorted(map(tuple, got)) == wanted
    monkeypatch.setattr(token_alignment, "FREQUENT", 20)
    got = token_alignment.aligned_documents(table, os.environ["TOKENIZER_DIR"]).collect()
    assert sorted(map(tuple, got)) == wanted


def test_memory_is_emptied_between_runs(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(token_alignment, "REMEMBERED", 3)
    monkeypatch.setattr(token_alignment, "JOINED", 2)
    aligner = token_alignment.Aligner(os.environ["TOKENIZER_DIR"])
    texts = pa.array(["one two three four five", "  two", "six seven one"])
    first, again = (list(token_alignment._aligned_rows(aligner, texts)) for _ in range(2))
    assert [x[:5] for x in first] == [x[:5] for x in again]
    align = OneByOne(os.environ["TOKENIZER_DIR"])
    assert [x[4].split(";") for x in first] == [align(t)[2] for t in texts.to_pylist()]


def test_groups_as_text_and_empty_table(spark):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([(1, "hello there"), (None, "x")], DOCS)
    texts = {r.doc_id: r.groups for r in token_alignment.align_documents(docs, folder).collect()}
    assert texts[1] == ";".join(OneByOne(folder)("hello there")[2])
    assert token_alignment.aligned_documents(docs.limit(0), folder).collect() == []

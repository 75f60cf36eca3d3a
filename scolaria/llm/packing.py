"""Documents packed into token sequences of a fixed size, as few as can be.

Only the number of documents of each length matters for a packing, so the plan
is made from that histogram, which has at most as many rows as a sequence has
tokens, however large the corpus:

1. large lengths are sorted and cut into groups of equal count, and each is
   rounded up to the largest of its group (linear grouping);
2. the few sizes left are combined into the fullest configurations, each used
   as often as its sizes last;
3. actual documents take the places of their group, longest first, which frees
   what rounding had added;
4. small documents go where they fit best.

For some histograms, best fit for all documents needs fewer sequences; then that
plan is taken.

Places that hold documents of one length in a row of sequences are one line of
the plan. Spark numbers the documents of each length and looks up their place.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scolaria.llm.tokens import RUN_BYTES, TextEncoder
from scolaria.llm.words import runs
from scolaria.storage import new_run_dir, write_then_read

END_OF_TEXT = 2
#: Documents up to this share of a sequence count as small.
SMALL = 1 / 8
GROUPS = 128

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary, task bigint, number bigint"


def _grouped(counts: Mapping[int, int], small: int, groups: int) -> dict[int, list[list[int]]]:
    """Rounded size: [length, first number, count] of its documents, longest first."""
    total = sum(n for length, n in counts.items() if length > small)
    each = max(1, -(-total // groups))
    result: dict[int, list[list[int]]] = {}
    size, room = 0, 0
    for length in sorted((x for x in counts if x > small), reverse=True):
        first, left = 0, counts[length]
        if left >= each:  # as common as a group: not rounded up with longer ones
            room = 0
        while left:
            if not room:
                size, room = length, each
            n = min(left, room)
            result.setdefault(size, []).append([length, first, n])
            first, left, room = first + n, left - n, room - n
    return result


def _fullest(largest: int, left: Mapping[int, int], capacity: int) -> dict[int, int]:
    """The fullest configuration that holds the largest size: size -> how many."""
    reached: dict[int, tuple[int, int] | None] = {largest: None}  # fill: (size added, fill before)
    for size in sorted(left, reverse=True):
        copies = min(left[size] - (size == largest), (capacity - largest) // size)
        fresh = list(reached)
        for _ in range(copies):
            fresh = [f + size for f in fresh if f + size <= capacity and f + size not in reached]
            if not fresh:
                break
            for f in fresh:
                reached[f] = (size, f - size)
        if capacity in reached:
            break
    used, fill = defaultdict(int, {largest: 1}), max(reached)
    while reached[fill]:
        size, fill = reached[fill]
        used[size] += 1
    return used


def _draw(queue: list[list[int]], n: int) -> list[tuple[int, int, int, int]]:
    """The next ``n`` documents of a group, as (length, first number, start, end) runs."""
    drawn, start = [], 0
    while start < n:
        length, first, rest = queue[0]
        take = min(rest, n - start)
        drawn.append((length, first, start, start + take))
        queue[0] = [length, first + take, rest - take]
        if rest == take:
            queue.pop(0)
        start += take
    return drawn


Plan = list[tuple[int, int, int, int, int]]


def plan_packing(counts: Mapping[int, int], capacity: int, groups: int = GROUPS) -> Plan:
    """Rows (length, first, count, sequence, offset): the documents of ``length``
    numbered from ``first`` on stand at ``offset`` in the sequences from ``sequence`` on.

    ``counts`` has the number of documents of each length from 1 to ``capacity``.
    """
    grouped = _plan(counts, capacity, groups, small=int(capacity * SMALL))
    return min(grouped, _plan(counts, capacity, groups, small=capacity), key=sequences_used)


def sequences_used(plan: Plan) -> int:
    return max((sequence + count for _, _, count, sequence, _ in plan), default=0)


def _plan(counts: Mapping[int, int], capacity: int, groups: int, small: int) -> Plan:
    """A plan where documents of up to ``small`` tokens go where they fit best."""
    queues = _grouped(counts, small, groups)
    left = {size: sum(x[2] for x in queue) for size, queue in queues.items()}
    plan: Plan = []
    open_at: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: (first sequence, how many)
    sequences = 0
    while left:
        used = _fullest(max(left), left, capacity)
        times = min(left[size] // n for size, n in used.items())
        slots = [size for size, n in used.items() for _ in range(n)]
        for size, n in used.items():
            left[size] -= n * times
            if not left[size]:
                del left[size]
        draws = [_draw(queues[size], times) for size in slots]
        cuts = sorted({0} | {end for draw in draws for *_, end in draw})
        for low, high in zip(cuts, cuts[1:]):
            offset = 0
            for draw in draws:
                while draw[0][3] <= low:
                    draw.pop(0)
                length, first, start, _ = draw[0]
                plan.append((length, first + low - start, high - low, sequences + low, offset))
                offset += length
            open_at[capacity - offset].append((sequences + low, high - low))
        sequences += times
    for length in sorted((x for x in counts if x <= small), reverse=True):
        first, rest = 0, counts[length]
        while rest:
            room = min((r for r, spans in open_at.items() if spans and r >= length), default=None)
            if room is None:
                fresh = -(-rest // (capacity // length))
                open_at[capacity].append((sequences, fresh))
                sequences, room = sequences + fresh, capacity
            start, n = open_at[room].pop()
            take = min(n, rest)
            plan.append((length, first, take, start, capacity - room))
            open_at[room - length].append((start, take))
            if n > take:
                open_at[room].append((start + take, n - take))
            first, rest = first + take, rest - take
    return plan


def document_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int) -> DataFrame:
    """Token ids of every document, ended by ``END_OF_TEXT`` and cut to ``capacity``.

    A longer document gives full pieces after a shorter first one. ``ids`` holds
    32-bit little-endian numbers; ``task`` and ``number`` count the pieces of a
    length within one task. A null text is an empty one.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = TextEncoder(tokenizer_dir), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            done = 0
            for texts in runs(batch.column("text"), RUN_BYTES):
                ids, offsets = encoder.encode(texts)
                rows = []
                doc_ids = batch.column("doc_id").slice(done, len(texts)).to_pylist()
                done += len(texts)
                for doc_id, low, high in zip(doc_ids, offsets[:-1].tolist(), offsets[1:].tolist()):
                    own = np.append(ids[low:high], np.uint32(END_OF_TEXT)).astype("<u4")
                    start, piece = 0, 0
                    while start < len(own):
                        length = (len(own) - start - 1) % capacity + 1
                        number = int(seen[length])
                        seen[length] += 1
                        rows.append((doc_id, piece, start, length, own[start : start + length].tobytes(), task, number))
                        start, piece = start + length, piece + 1
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, type=t) for x, t in zip(zip(*rows), kinds)],
                    names=["doc_id", "piece", "start", "length", "ids", "task", "number"],
                )

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with sequence_id and offset in place of task and number.

    The pieces are written to the shared folder first, since their numbers hold
    for one run of the tasks that made them.
    """
    spark = pieces.sparkSession
    written = write_then_read(pieces, new_run_dir(spark, "packing") + "/pieces")
    by_task = written.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(
        plan_packing(counts, capacity), "plan_length bigint, first bigint, count bigint, sequence bigint, offset bigint"
    )
    number = F.col("before") + F.col("number")
    here = (F.col("length") == F.col("plan_length")) & (number >= F.col("first")) & (number < F.col("first") + F.col("count"))
    # The plan's size depends on the capacity alone.
    return (
        written.join(before, ["length", "task"])
        .join(F.broadcast(plan), here)
        .withColumn("sequence_id", F.col("sequence") + number - F.col("first"))
        .select(*[c for c in written.columns if c not in ("task", "number")], "sequence_id", "offset")
    )


def packed_documents(docs: DataFrame, tokenizer_dir: str, capacity: int = 1024) -> DataFrame:
    """Place of every document's pieces, with a checksum of their ids."""
    pieces = document_pieces(docs, tokenizer_dir, capacity)
    digest = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(digest, capacity).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )

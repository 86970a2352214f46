"""Packing tokenised documents into training sequences of a fixed size, with little left empty.

How pieces combine depends on their lengths alone, and there are no more lengths than tokens in
a sequence.  So the plan is made from the number of pieces of each length: the longest piece
left over is joined by one, two or three others that fill its sequence exactly, as often as
pieces of these lengths last.  Where nothing fits exactly, the best fit is taken.  Every piece
then finds its place from its length and its number among pieces of that length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.vocabulary import ENGLISH, PATTERN, load_byte_level, vocabulary_path
from quarry.session import work_path
from quarry.sources.tables import load_table

CAPACITY = 1024


class LengthSums:
    """Available lengths, and which one, two or three of them add up to a given sum."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        for length, count in counts.items():
            self.counts[length] = count

    def longest(self, most: int) -> int:
        """The longest available length up to ``most``, or 0."""
        found = np.flatnonzero(self.counts[: most + 1])
        return int(found[-1]) if len(found) else 0

    def pair(self, total: int) -> tuple[int, ...]:
        """Two available lengths that add up to ``total``, the longest possible first."""
        if total < 2:
            return ()
        there = self.counts[: total + 1] > 0
        both = there & there[::-1]
        both[0] = both[total] = False
        if total % 2 == 0 and self.counts[total // 2] < 2:
            both[total // 2] = False
        found = np.flatnonzero(both)
        return (int(found[-1]), total - int(found[-1])) if len(found) else ()

    def exact(self, total: int, most: int = 3) -> tuple[int, ...]:
        """Up to ``most`` available lengths, three at most, that add up to ``total``; as few as possible."""
        if most and self.counts[total]:
            return (total,)
        if most > 1 and (found := self.pair(total)):
            return found
        for longest in np.flatnonzero(self.counts[:total])[::-1].tolist() if most > 2 else []:
            if 3 * longest < total:
                break
            self.counts[longest] -= 1
            found = self.pair(total - longest)
            self.counts[longest] += 1
            if found:
                return (longest, *found)
        return ()

    def best_fit(self, room: int) -> tuple[int, ...]:
        """Available lengths taken one by one, always the longest that still fits."""
        taken: Counter = Counter()
        while length := self.longest(room):
            taken[length] += 1
            self.counts[length] -= 1
            room -= length
        for length, n in taken.items():
            self.counts[length] += n
        return tuple(taken.elements())


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths, each with the number of sequences filled that way.

    Exact fillings can use up the short pieces that the best fit would need later on.  So the
    plan is made for up to three, two, one and no pieces in a filling; the shortest is taken.
    """
    plans = [_plan(LengthSums(counts, capacity), capacity, most) for most in (3, 2, 1, 0)]
    return min(plans, key=lambda plan: sum(times for _, times in plan))


def _plan(left: LengthSums, capacity: int, most: int) -> list[tuple[tuple[int, ...], int]]:
    """Every combination is used until one of its lengths has run out, so there are few of them."""
    plan = []
    while top := left.longest(capacity):
        left.counts[top] -= 1
        others = left.exact(capacity - top, most) or left.best_fit(capacity - top)
        left.counts[top] += 1
        needed = Counter((top, *others))
        times = min(int(left.counts[length]) // n for length, n in needed.items())
        for length, n in needed.items():
            left.counts[length] -= n * times
        plan.append(((top, *others), times))
    return plan


def places(plan: list[tuple[tuple[int, ...], int]]) -> dict[str, np.ndarray]:
    """The plan by length: pieces ``first`` and on of ``length`` go to ``sequence`` and on, at ``offset``."""
    used: Counter = Counter()
    rows, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    columns = np.array(sorted(rows), np.int64).reshape(-1, 4).T
    return dict(zip(("length", "first", "sequence", "offset"), columns))


def cut_into_pieces(df: DataFrame, path: str | None, end_id: int, capacity: int) -> DataFrame:
    """Token counts and checksums of each document's pieces, and each piece's number.

    ``nth`` counts the pieces of one length within ``part``, a partition of ``df``.
    """
    ranks, special = load_byte_level(path)
    with open(path or vocabulary_path(ENGLISH), encoding="utf-8") as file:
        whole_vocabulary = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        part, numbers, slower = TaskContext.get().partitionId(), Counter(), []

        def encode(text: str) -> np.ndarray:
            try:
                return encoding.encode_to_numpy(text, allowed_special="all")
            except ValueError:  # white space without end is too much for its pattern matching
                slower[:] = slower or [Tokenizer.from_str(whole_vocabulary)]
                return np.array(slower[0].encode(text, add_special_tokens=False).ids, np.uint32)

        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), end_id).astype("<u4")
                start, end = 0, len(ids) % capacity or capacity
                piece = 0
                while start < len(ids):
                    length = end - start
                    rows.append((row, piece, start, length, zlib.crc32(ids[start:end]), numbers[length]))
                    numbers[length] += 1
                    start, end, piece = end, end + capacity, piece + 1
            columns = np.array(rows, np.int64).reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(columns[0])), pa.array(columns[1].astype(np.int32)), *map(pa.array, columns[2:]), pa.array(np.full(len(rows), part))],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "nth", "part"],
            )

    kind = df.schema["doc_id"].dataType.simpleString()
    return df.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, nth long, part long")


def pack_documents(df: DataFrame, path: str | None = None, end_id: int = 2, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Each text is encoded with the byte-level vocabulary in ``path`` and followed by ``end_id``;
    a null text is empty.  Only documents of more than ``capacity`` tokens are cut, into pieces
    of that size behind a first one that may be shorter.  Pieces lie in their sequence without
    gaps, from 0 on.  Rows may repeat and may lack an id: each is packed for itself.
    """
    spark = df.sparkSession
    stored = work_path(spark, "pieces")
    cut_into_pieces(df, path, end_id, capacity).write.parquet(stored)
    pieces = spark.read.parquet(stored)

    by_part = pieces.groupBy("length", "part").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    numbered = pieces.join(by_part.select("length", "part", F.coalesce(before, F.lit(0)).alias("before")), ["length", "part"])

    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    table = places(plan_sequences(counts, capacity))

    # Rows of the table in order of length and first number, as one key.
    opens = table["length"] << 45 | table["first"]
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column(5).to_numpy()
            at = np.searchsorted(opens, batch.column(3).to_numpy() << 45 | number, "right") - 1
            sequence = table["sequence"][at] + number - table["first"][at]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(table["offset"][at])], names=names)

    numbered = numbered.select(*names[:5], (F.col("before") + F.col("nth")).alias("number"))
    kind = df.schema["doc_id"].dataType.simpleString()
    return numbered.mapInArrow(place, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def document_packing_job(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(load_table(spark, folder, "documents", spread_narrow=True), vocabulary)

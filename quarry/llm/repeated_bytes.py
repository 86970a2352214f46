"""Removal of passages that stand earlier in the corpus, byte by byte exact.

A suffix array of all texts would show equal passages side by side, but holds an entry for
every byte.  Here a cover sample stands for it: of every stretch of ``length`` bytes the
32-byte string with the smallest hash is a sample position.  The choice depends on nothing but
the stretch, so equal stretches have their sample at the same place, wherever they occur.

1. Neighbouring stretches with one sample position make a block.  Equal blocks are ranked by
   place; all stretches of all but the first are repeats.
2. Where *different* blocks share a sampled string, their stretches may still be equal in
   part.  Only these blocks are compared in full, one bucket of sampled strings at a time.
3. Buckets too large for that (a passage that very many documents share, each with other words
   around it) are compared stretch by stretch in a shuffle, which has no large groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.batches import map_values
from quarry.session import checkpoint_root
from quarry.sources.tables import load_table

LENGTH = 100
SAMPLE = 32
BUCKET_BYTES = 4 << 20
# Blocks with one sampled string that are still compared in one place.
CROWD = 10_000
# Long texts are cut into blocks piece by piece, so that memory does not grow with them.
PIECE = 1 << 18
# Low bits of a sort key that hold the position: Spark strings have less than 2**31 bytes.
PLACE = np.uint64(2**31 - 1)
# Low bits of a block's hash: the number of its stretches, and whether it is known to repeat.
COUNT, KNOWN = 2**12 - 1, 2**12


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ values >> np.uint64(29)


class Hashes:
    """Hashes of any stretch of one byte string, from sums over its beginnings."""

    letters = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    base = 0x5851F42D4C957F2D
    powers = inverses = np.ones(1, np.uint64)

    def __init__(self, raw: np.ndarray):
        if len(self.powers) <= len(raw):
            grown = np.full(2 * len(raw) + 1, self.base, np.uint64)
            back = np.full(2 * len(raw) + 1, pow(self.base, -1, 2**64), np.uint64)
            grown[0] = back[0] = 1
            Hashes.powers, Hashes.inverses = np.multiply.accumulate(grown), np.multiply.accumulate(back)
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(self.letters[raw] * self.powers[: len(raw)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mix((self.sums[ends] - self.sums[starts]) * self.inverses[starts])


def blocks(raw: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Sampled string, block hash (with the number of stretches) and first stretch of every block.

    A block ends where a piece of a long text does; what it has in common with a longer one is
    found where blocks are compared in full.
    """
    pieces = []
    for begin in range(0, max(1, len(raw) - length + 1), PIECE):
        sampled, block, start = _blocks_of_piece(raw[begin : begin + PIECE + length - 1], length)
        pieces.append((sampled, block, start + np.int32(begin)))
    return tuple(map(np.concatenate, zip(*pieces)))


def _blocks_of_piece(raw: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    stretches = len(raw) - length + 1
    if stretches < 1:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int32))
    hashes = Hashes(raw)
    strings = _mix((hashes.sums[SAMPLE:] - hashes.sums[:-SAMPLE]) * hashes.inverses[: len(raw) - SAMPLE + 1])
    # Sliding minimum over the strings of a stretch, in doubling steps; the leftmost wins a tie.
    least, span, width = strings & ~PLACE | np.arange(len(strings), dtype=np.uint64), 1, length - SAMPLE + 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    sampled = (least & PLACE).astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], sampled[1:] != sampled[:-1]]))
    counts = np.diff(np.append(starts, stretches))
    at = sampled[starts]
    whole = hashes.of(starts, starts + counts - 1 + length)
    whole = _mix(whole + counts.astype(np.uint64) * hashes.letters[1] + (at - starts).astype(np.uint64) * hashes.letters[2])
    whole = whole & ~np.uint64(COUNT | KNOWN) | counts.astype(np.uint64)
    return strings[at].view(np.int64), whole.view(np.int64), starts.astype(np.int32)


def settle_known(ids: pa.Array, sampled: np.ndarray, block: np.ndarray, start: np.ndarray) -> None:
    """Mark the blocks that stand earlier among these rows, and deal them out evenly.

    So each batch sends one row per distinct block to the place where blocks are compared,
    however often the block occurs.
    """
    rank = pc.rank(ids, tiebreaker="dense").to_numpy().astype(np.int64)
    order = np.lexsort((start, rank, block, sampled))
    same = (sampled[order[1:]] == sampled[order[:-1]]) & (block[order[1:]] == block[order[:-1]])
    later = np.flatnonzero(same)
    # The first place of a run of equal blocks, and the rows that merely repeat it, stay.
    opens = np.concatenate([[0], np.flatnonzero(~same) + 1])
    leader = opens[np.searchsorted(opens, later + 1, side="right") - 1]
    at_leader = (rank[order[later + 1]] == rank[order[leader]]) & (start[order[later + 1]] == start[order[leader]])
    known = order[later[~at_leader] + 1]
    block[known] |= KNOWN
    sampled[known] = _mix(sampled[known].view(np.uint64) + start[known].astype(np.uint64) + rank[known].astype(np.uint64)).view(np.int64)


def stretch_keys(table: pa.Table | pa.RecordBatch, length: int) -> tuple[np.ndarray, ...]:
    """For every stretch of the blocks in ``table``: its row, its place in the block, its hash."""
    sampled, counts = table.column("sampled").to_numpy(), table.column("stretches").to_numpy().astype(np.int64)
    content = table.column("content").to_pylist()
    offsets = np.cumsum([0, *map(len, content)])[:-1]
    hashes = Hashes(np.frombuffer(b"".join(content), np.uint8))
    row = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = offsets[row] + within
    return row, within, _mix(hashes.of(at, at + length) + sampled.view(np.uint64)[row] * hashes.letters[3])


def repeats_in_bucket(table: pa.Table, length: int) -> pa.RecordBatch:
    """Runs of stretches that stand earlier in the bucket; rows are in order of place."""
    starts = table.column("start").to_numpy().astype(np.int64)
    row, within, keys = stretch_keys(table, length)
    order = np.argsort(keys, kind="stable")
    repeated = np.zeros(len(row), bool)
    repeated[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    first = repeated & ~np.concatenate([[False], repeated[:-1] & (row[1:] == row[:-1])])
    last = repeated & ~np.concatenate([repeated[1:] & (row[1:] == row[:-1]), [False]])
    begins, ends = np.flatnonzero(first), np.flatnonzero(last)
    found = row[begins]
    return pa.RecordBatch.from_arrays(
        [
            table.column("id").combine_chunks().take(pa.array(found)),
            pa.array((starts[found] + within[begins]).astype(np.int32)),
            pa.array((ends - begins + 1).astype(np.int32)),
        ],
        names=["id", "start", "stretches"],
    )


def repeats_in_crowd(content: DataFrame, length: int) -> DataFrame:
    """``id, start, stretches``: the stretches of ``content`` that stand earlier, one a row.

    Equal stretches are settled within each batch first, as blocks are.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                row, within, keys = stretch_keys(batch, length)
                ids, keys, known = batch.column("id").take(pa.array(row)), keys.view(np.int64), np.zeros(len(row), np.int64)
                start = (batch.column("start").to_numpy()[row] + within).astype(np.int32)
                settle_known(ids, keys, known, start)
                yield pa.RecordBatch.from_arrays([ids, pa.array(start), pa.array(keys), pa.array(known > 0)], names=["id", "start", "key", "known"])

    id_type = content.schema["id"].dataType.simpleString()
    rows = content.mapInArrow(hashed, f"id {id_type}, start int, key long, known boolean")
    place = F.struct("id", "start")
    first = rows.withColumn("first", F.min(place).over(Window.partitionBy("key")))
    return first.filter(F.col("known") | (place != F.col("first"))).select("id", "start", F.lit(1).alias("stretches"))


def repeated_stretches(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """``id, start, stretches``: runs of stretches of ``docs(id, text)`` that stand earlier.

    "Earlier" is a smaller id, or the same id and a smaller start.  ``crowd`` says how many
    blocks may be compared in one place; the result does not depend on it.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [blocks(np.frombuffer((text or "").encode(), np.uint8), length) for text in batch.column(1).to_pylist()]
            rows = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, t) for t in ("i8", "i8", "i4")]
            ids = batch.column(0).take(pa.array(rows, pa.int64()))
            if len(rows):
                settle_known(ids, *columns)
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names=["id", "sampled", "block", "start"])

    id_type = docs.schema["id"].dataType.simpleString()
    found = docs.filter("id is not null").mapInArrow(sample, f"id {id_type}, sampled long, block long, start int")
    place = F.struct("id", "start")
    ranked = found.withColumn("first", F.min(place).over(Window.partitionBy("sampled", "block")))
    alike = Window.partitionBy("sampled")
    ranked = ranked.withColumn("contested", F.min("block").over(alike) != F.max("block").over(alike))
    ranked = ranked.withColumn("crowded", F.count("*").over(alike) > crowd)
    repeated = (place != F.col("first")) | (F.col("block").bitwiseAND(F.lit(KNOWN)) != 0)
    stretches = F.col("block").bitwiseAND(F.lit(COUNT)).cast("int").alias("stretches")
    checkpoint_root(docs.sparkSession)
    judged = ranked.filter(repeated | F.col("contested")).select("id", "start", stretches, "sampled", "crowded", repeated.alias("repeated"))
    judged = judged.checkpoint()
    whole = judged.filter("repeated").select("id", "start", "stretches")
    partly = judged.filter("not repeated").groupBy("id")
    partly = partly.agg(F.collect_set(F.struct("start", "stretches", "sampled", "crowded")).alias("parts"))
    # An outer join like the one that removes the passages: the two share one shuffle of the texts.
    content = (
        docs.join(partly, "id", "left").select("id", F.encode("text", "utf-8").alias("raw"), F.explode_outer("parts").alias("p"))
        .filter("p is not null").select("id", "p.*", F.substring("raw", F.col("p.start") + 1, F.col("p.stretches") + length - 1).alias("content"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size >= BUCKET_BYTES:
                table = pa.Table.from_batches(held)
                strings = table.column("sampled").to_numpy()
                changes = np.flatnonzero(strings[1:] != strings[:-1])
                if len(changes):
                    yield repeats_in_bucket(table.slice(0, changes[-1] + 1), length)
                    held = table.slice(changes[-1] + 1).to_batches()
                    size = sum(b.nbytes for b in held)
        if held:
            yield repeats_in_bucket(pa.Table.from_batches(held), length)

    buckets = content.filter("not crowded").repartition("sampled").dropDuplicates(["sampled", "id", "start"]).sortWithinPartitions("sampled", "id", "start")
    partial = buckets.mapInArrow(compare, f"id {id_type}, start int, stretches int")
    return whole.union(partial).union(repeats_in_crowd(content.filter("crowded"), length))


def remove_repeats(
    df: DataFrame, length: int = LENGTH, text: str = "text", key: str = "doc_id", crowd: int = CROWD
) -> DataFrame:
    """Columns ``key, n_bytes, n_removed, n_spans, kept``: the texts without repeated passages.

    Removed is every byte inside a string of ``length`` bytes that also starts earlier, in a
    document with a smaller key or further up in the same one.  ``kept`` holds the other
    bytes, which may cut a character of several bytes.  A null text counts as empty.  Texts
    without a key are neither searched nor changed; rows that share key and text are one.
    """
    if not 2 * SAMPLE <= length <= COUNT:
        raise ValueError(f"length must be from {2 * SAMPLE} to {COUNT}")
    docs = df.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    runs = repeated_stretches(docs, length, crowd).groupBy("id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("stretches").alias("stretches")
    )
    value = F.struct("text", "starts", "stretches").alias("value")

    def make():
        def cut(v: dict):
            raw = np.frombuffer(v["text"].encode(), np.uint8)
            edges = np.zeros(len(raw) + 1, np.int64)
            starts = np.array(v["starts"] or [], np.int64)
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + np.array(v["stretches"] or [], np.int64) - 1 + length, -1)
            removed = edges.cumsum()[:-1] > 0
            spans = np.count_nonzero(removed[1:] & ~removed[:-1]) + int(removed[:1].sum())
            return len(raw), int(removed.sum()), spans, raw[~removed].tobytes()

        return cut

    # Both lists come from one pass over the same rows, so their order agrees.
    joined = docs.join(runs, "id", "left").select("id", value)
    return map_values(joined, "value", "n_bytes long, n_removed long, n_spans long, kept binary", make, "id").withColumnRenamed("id", key)


def document_repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """What the removal of repeated 100-byte strings takes from every document and leaves."""
    docs = load_table(spark, folder, "documents", spread_narrow=True)
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

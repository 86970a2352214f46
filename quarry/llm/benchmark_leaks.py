"""Benchmark items that occur in documents, also with words changed, inserted or left out.

An edit spoils three of an item's 3-word windows at most, so a document that holds the item
still has the others, close together.  Where it has enough of them, the item is aligned to the
words around, with free start and end.  Items too short for that have windows of two words or
one, so none is missed, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import Memo
from quarry.sources.tables import load_table

MIN_SIMILARITY = 0.8
WINDOW = 3
WORD = r"[\p{L}\p{N}]+"


class Items:
    """Benchmark items prepared for the search: word hashes and an index of their windows."""

    def __init__(self, texts: dict, min_similarity: float = MIN_SIMILARITY):
        self.words = regex.compile(WORD)
        self.hashes = Memo(lambda word: xxhash.xxh64_intdigest(word))
        hashed = {item: self.hash_words(text) for item, text in texts.items()}
        self.ids, self.items = [i for i, words in hashed.items() if len(words)], [words for words in hashed.values() if len(words)]
        self.limits = [int((1 - min_similarity) * len(i) + 1e-9) for i in self.items]
        # The widest windows of which the edits leave at least one.
        self.widths = [min(WINDOW, len(i) // (d + 1)) for i, d in zip(self.items, self.limits)]
        self.least_shared = [len(i) - w + 1 - w * d for i, w, d in zip(self.items, self.widths, self.limits)]
        self.places = [(_places(i.tolist()), _places(i[::-1].tolist())) for i in self.items]
        self.indexes = {width: self._index(width) for width in set(self.widths)}

    def _index(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows in order, each once for every item that has it; their items; a quick test."""
        owners = [n for n, w in enumerate(self.widths) if w == width]
        windows = [np.unique(_windows(self.items[n], width)) for n in owners]
        joined = np.concatenate(windows)
        order = np.argsort(joined, kind="stable")
        seen = np.zeros(1 << 20, bool)
        seen[joined >> np.uint64(44)] = True
        return joined[order], np.repeat(owners, list(map(len, windows)))[order], seen

    def hash_words(self, text: str | None) -> np.ndarray:
        self.hashes.trim()
        words = self.words.findall((text or "").lower())
        return np.fromiter(map(self.hashes.__getitem__, words), np.uint64, len(words))

    def regions(self, doc: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Item, start and end of the parts of a document that may hold the item."""
        for width, (known, owners, seen) in self.indexes.items():
            if len(doc) >= width:
                yield from self._regions(_windows(doc, width), width, known, owners, seen)

    def _regions(self, windows: np.ndarray, width: int, known: np.ndarray, owners: np.ndarray, seen: np.ndarray) -> Iterator[tuple[int, int, int]]:
        maybe = np.flatnonzero(seen[windows >> np.uint64(44)])
        low, high = (np.searchsorted(known, windows[maybe], side) for side in ("left", "right"))
        counts = high - low
        at = np.repeat(maybe, counts)
        items = owners[np.arange(len(at)) - np.repeat(counts.cumsum() - counts, counts) + np.repeat(low, counts)]
        order = np.argsort(items, kind="stable")
        at, items = at[order], items[order]
        for item in np.unique(items).tolist():
            hits = at[np.searchsorted(items, item) : np.searchsorted(items, item, "right")]
            reach, least = len(self.items[item]) + self.limits[item], self.least_shared[item]
            first, last = hits[: max(0, len(hits) - least + 1)], hits[least - 1 :]
            close = last - first <= reach - width
            start = end = None
            for begin, stop in zip((last[close] + width - reach).clip(0).tolist(), (first[close] + reach).tolist()):
                if end is not None and begin > end:
                    yield item, start, end
                    start = None
                start, end = begin if start is None else start, stop
            if end is not None:
                yield item, start, end

    def search(self, docs: list[np.ndarray]) -> Iterator[tuple[int, int, float, int]]:
        """Best find of each item in each document: document, item, similarity, first word."""
        for n, doc in enumerate(docs):
            best: dict[int, tuple[int, int]] = {}
            for item, start, end in self.regions(doc):
                found = self.align(item, doc[start:end].tolist())
                if found:
                    best[item] = min((found[0], start + found[1]), best.get(item, (len(doc), 0)))
            for item, (distance, first) in best.items():
                yield n, item, 1 - distance / len(self.items[item]), first

    def align(self, item: int, words: list[int]) -> tuple[int, int] | None:
        """Fewest edits between the item and any part of ``words``, and where that part begins.

        Among equals it is the part whose length is nearest to the item's, then the first.
        """
        length, (forward, backward) = len(self.items[item]), self.places[item]
        distances = list(_distances(forward, length, words, free_start=True))
        distance = min(distances, default=length)
        if distance > self.limits[item]:
            return None
        parts = []
        for end in (i + 1 for i, d in enumerate(distances) if d == distance):
            before = words[max(0, end - length - distance) : end][::-1]
            sizes = [n for n, d in enumerate(_distances(backward, length, before), 1) if d == distance]
            parts += [(abs(n - length), end - n) for n in sizes]
        return distance, min(parts)[1]


def _places(words: list[int]) -> dict[int, int]:
    """For each word the positions at which it stands, as bits."""
    places: dict[int, int] = {}
    for i, word in enumerate(words):
        places[word] = places.get(word, 0) | 1 << i
    return places


def _distances(places: dict[int, int], length: int, words: list[int], free_start: bool = False) -> Iterator[int]:
    """Edit distance of an item to ``words`` up to each word, from the first or from any word on.

    The vertical differences of a column of the distance table are the bits of two integers.
    """
    mask, top = (1 << length) - 1, 1 << length - 1
    plus, minus, distance = mask, 0, length
    for word in words:
        found = places.get(word, 0)
        same = (((found & plus) + plus) ^ plus) | found | minus
        right_plus, right_minus = (minus | ~(same | plus)) & mask, plus & same
        distance += bool(right_plus & top) - bool(right_minus & top)
        right_plus, right_minus = right_plus << 1 | (not free_start), right_minus << 1
        below = found | minus
        plus, minus = (right_minus | ~(below | right_plus)) & mask, right_plus & below & mask
        yield distance


def _windows(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` neighbouring words."""
    mixed = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for i in range(width):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + words[i : len(words) - width + 1 + i]
    return (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def find_leaks(
    df: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY, max_benchmark_bytes: int = 64 << 20
) -> DataFrame:
    """``doc_id, item_id, similarity, first_word`` for each benchmark item found in a document.

    An item is found if a passage of the document, of whatever length, is few enough word edits
    away: ``similarity`` is one less the edits per word of the item, and at least
    ``min_similarity``.  Case and punctuation don't count.  The best passage is reported, the
    first among equals.  Null and empty texts hold nothing and are not found.

    The benchmark goes to every executor, so its size is checked first: one of more than
    ``max_benchmark_bytes`` is searched for in parts of about that size, one after the other.
    """
    items = benchmark.filter("text is not null and item_id is not null").select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // max_benchmark_bytes) or 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    return reduce(DataFrame.union, [_find_part(df, items.filter(part == n), min_similarity) for n in range(parts)])


def _find_part(df: DataFrame, items: DataFrame, min_similarity: float) -> DataFrame:
    # An id that repeats keeps all its texts.
    texts = {(row.item_id, n): row.text for n, row in enumerate(items.collect())}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Items(texts, min_similarity)
        for batch in batches:
            ids = batch.column(0)
            docs = [search.hash_words(text) for text in batch.column(1).to_pylist()]
            found = list(search.search(docs))
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(pa.array([f[0] for f in found], pa.int64())).cast(pa.int64()),
                    pa.array([search.ids[f[1]][0] for f in found], pa.int64()),
                    pa.array([f[2] for f in found], pa.float64()),
                    pa.array([f[3] for f in found], pa.int64()),
                ],
                names=["doc_id", "item_id", "similarity", "first_word"],
            )

    return df.select("doc_id", "text").mapInArrow(run, "doc_id long, item_id long, similarity double, first_word long")


def drop_leaking(df: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``df`` without the documents that hold a benchmark item; rows without an id stay."""
    leaking = find_leaks(df, benchmark).select("doc_id").distinct()
    return df.join(leaking, "doc_id", "left_anti").select(df.columns)


def benchmark_leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item in every document that holds it."""
    docs = load_table(spark, folder, "documents", spread_narrow=True)
    return find_leaks(docs, load_table(spark, folder, "benchmark"))

"""Packing: plans against exhaustive search, placed pieces against the tokenizers library."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm.packing import pack_documents, places, plan_sequences
from quarry.llm.vocabulary import ENGLISH, vocabulary_path

COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]


def fewest(lengths, capacity):
    """Fewest sequences by trying every subset as one sequence."""

    @cache
    def left(items):
        if not items:
            return 0
        first, rest = items[0], items[1:]
        best = len(items)
        for chosen in range(1 << len(rest)):
            others = [rest[i] for i in range(len(rest)) if chosen >> i & 1]
            if first + sum(others) <= capacity:
                best = min(best, 1 + left(tuple(rest[i] for i in range(len(rest)) if not chosen >> i & 1)))
        return best

    return left(tuple(sorted(lengths, reverse=True)))


def used(plan):
    found = Counter()
    for lengths, times in plan:
        for length in lengths:
            found[length] += times
    return found


@pytest.mark.parametrize("seed", range(30))
def test_small_plans_are_optimal(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(1, 20) for _ in range(9)]
    plan = plan_sequences(Counter(lengths), 20)
    assert used(plan) == Counter(lengths) and all(sum(c) <= 20 for c, _ in plan)
    assert sum(times for _, times in plan) <= fewest(lengths, 20)


def test_exact_complements_fill_every_sequence():
    # Singles, pairs and triples fit the long pieces; nothing may stay empty.
    counts = {900: 5, 100: 5, 800: 4, 150: 4, 50: 4, 700: 3, 120: 3, 90: 6}
    assert sum(times for _, times in plan_sequences(counts, 1000)) == 12


def test_plan_stays_short_for_many_pieces():
    counts = {length: 10**9 + length for length in range(1, 1025)}
    plan = plan_sequences(counts)
    assert used(plan) == counts and len(plan) < 5000
    assert sum(t for _, t in plan) <= 1.001 * sum(length * n for length, n in counts.items()) / 1024


def test_places_are_taken_once():
    counts = Counter(random.Random(4).choices(range(1, 65), k=500))
    table = places(plan_sequences(counts, 64))
    for length, n in counts.items():
        rows = table["length"] == length
        assert table["first"][rows][0] == 0 and (np.diff(table["first"][rows]) > 0).all() and table["first"][rows][-1] < n


def test_packed_pieces(spark):
    long = "Many words follow each other here, 1 after 2. " * 60
    texts = [None, "", "a", "<|endoftext|>", long, long, "  two  spaces\n\n", "漢字かな", "word " * 900, "x" * 5000, "\n" * 1_200_000]
    texts += [f"text number {i} " * (i % 50) for i in range(300)]
    rows = [(i if i != 3 else None, t, i, 0) for i, t in enumerate(texts)] + [(5, long, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int, piece int").repartition(5)
    got = pack_documents(docs, capacity=256)
    assert got.columns == COLUMNS
    got = got.collect()

    tokenizer = Tokenizer.from_file(vocabulary_path(ENGLISH))
    want = Counter()
    for doc_id, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        edges = [0, *range(len(ids) % 256 or 256, len(ids) + 1, 256)]
        want.update((doc_id, n, a, b - a, zlib.crc32(ids[a:b])) for n, (a, b) in enumerate(zip(edges, edges[1:])))
    assert Counter(tuple(r)[:5] for r in got) == want

    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []

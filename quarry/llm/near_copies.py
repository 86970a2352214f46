"""Near copies of documents by Order MinHash, checked by banded alignment.

A document's shingles (five words each) are labelled with their occurrence number, so that
repeats count.  For each of several hash functions the two smallest labelled shingles, in the
order in which they stand in the text, make a key.  Documents that share a key are candidates:
the more of one text remains in the other *in order*, the more keys they share.  Candidates
count as near copies if the word edit distance leaves a similarity of at least 0.8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import Memo, map_values
from quarry.llm.components import connected_components
from quarry.session import checkpoint_root
from quarry.sources.tables import load_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# With one word in ten changed, two texts still share over 0.4 of their shingles, and miss each
# other in all of 48 keys with probability 0.0001.
KEYS = 48
# Documents of a crowded bucket are compared block against block.
BLOCK = 500
BINS = 256


def _odd_numbers(n: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def order_keys(words: np.ndarray, keys: int = KEYS, width: int = SHINGLE_WORDS) -> np.ndarray:
    """The keys of a text given as 64-bit word hashes; a text shorter than a shingle is one."""
    n = max(1, len(words) - width + 1)
    shingles = np.zeros(n, np.uint64)
    for offset, factor in zip(range(min(width, len(words))), _odd_numbers(width, 1)):
        shingles += words[offset : offset + n] * factor
    shingles ^= shingles >> np.uint64(31)
    order = np.argsort(shingles, kind="stable")
    in_order = shingles[order]
    first = np.concatenate([[True], in_order[1:] != in_order[:-1]])
    occurrence = np.empty(n, np.uint64)
    occurrence[order] = np.arange(n) - np.maximum.accumulate(np.where(first, np.arange(n), 0))
    labelled = shingles + occurrence * np.uint64(0x9E3779B97F4A7C15)
    labelled ^= labelled >> np.uint64(29)
    found = np.empty(keys, np.uint64)
    if n < 3:
        found[:] = (shingles * _FACTORS[:n]).sum()
        return (found * _odd_numbers(keys, 2)).view(np.int64)
    factors = _odd_numbers(keys, 2)
    step = max(1, 2**20 // n)  # so that long texts need no more memory
    for k in range(0, keys, step):
        values = factors[k : k + step, None] * labelled
        one = values.argmin(1)
        values[np.arange(len(one)), one] = 2**64 - 1
        two = values.argmin(1)
        found[k : k + step] = shingles[np.minimum(one, two)] * _FACTORS[0] + shingles[np.maximum(one, two)] * _FACTORS[1]
    return (found * factors).view(np.int64)


_FACTORS = _odd_numbers(2, 3)


def edit_distance(a: list, b: list, limit: int) -> int | None:
    """Edit distance of two sequences if it is at most ``limit``, else None.

    Works on the band of ``limit`` cells to both sides of the diagonal, one column at a time,
    with the vertical differences of a column as the bits of two integers.
    """
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > limit:
        return None
    if limit == 0 or a == b:
        return 0 if a == b else None
    if limit >= len(a):  # the band would reach over the corner
        return _edit_distance_unbanded(a, b, limit)
    places: dict = {}
    for i, item in enumerate(a):
        places[item] = places.get(item, 0) | 1 << i
    width = 2 * limit + 1
    mask, top = (1 << width) - 1, 1 << (width - 1)
    plus, minus, distance = mask ^ ((1 << limit) - 1), 0, limit
    along = top >> 1
    for column, item in enumerate(b):
        start = column - limit
        found = places.get(item, 0)
        found = (found >> start if start >= 0 else found << -start) & mask
        same = ((((found & plus) + plus) ^ plus) | found | minus) & mask
        right_plus, right_minus = (minus | ~(same | plus)) & mask, same & plus
        if column < len(a) - limit:
            distance += not same & top
        else:
            distance += bool(right_plus & along) - bool(right_minus & along)
            along >>= 1
        plus, minus = (right_minus | ~(same >> 1 | right_plus)) & mask, same >> 1 & right_plus
    return distance if distance <= limit else None


def _edit_distance_unbanded(a: list, b: list, limit: int) -> int | None:
    row = list(range(len(a) + 1))
    for j, item in enumerate(b, 1):
        last, row[0] = row[0], j
        for i, other in enumerate(a, 1):
            last, row[i] = row[i], min(row[i] + 1, row[i - 1] + 1, last + (item != other))
    return row[-1] if row[-1] <= limit else None


def similar(a: list, b: list, min_similarity: float = MIN_SIMILARITY) -> bool:
    """Whether the edit distance is at most ``1 - min_similarity`` of the longer length."""
    limit = int((1 - min_similarity) * max(len(a), len(b)) + 1e-9)
    # Most near copies differ little: a narrow band finds them, and a wide one settles the rest.
    return any(edit_distance(a, b, band) is not None for band in ((limit // 8, limit) if limit >= 64 else (limit,)))


def word_bins(words: np.ndarray) -> bytes:
    """How many words fall into each of 256 bins, up to 255."""
    return np.minimum(np.bincount((words & np.uint64(BINS - 1)).astype(np.int64), minlength=BINS), 255).astype(np.uint8).tobytes()


def maybe_similar(one: np.ndarray, other: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Which rows of bins can belong to texts at most ``limits`` edits apart.

    An edit takes one word from a bin at most and adds one to a bin at most, so no near copy
    is refused.
    """
    common = np.minimum(one, other)
    return np.maximum((one - common).sum(1, dtype=np.int64), (other - common).sum(1, dtype=np.int64)) <= limits


def copy_classes(df: DataFrame, text: str = "text", key: str = "doc_id", min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Columns ``key`` and ``class_id``: the smallest key among a document's near copies.

    A class is a set joined by links of near copies, so its outer members may differ more.
    Letter case and the kind of white space don't count.  Texts without words (null, empty)
    and rows without a key are in no class but their own.  Rows may repeat.

    Equal texts are reduced to one representative first.  Within a key's bucket every
    document is compared with a leader, the one that meets most others in all its buckets:
    an original is near its copies even where they are not near each other.  That joins most
    near copies with work that grows with the rows.  Then all documents that share a bucket
    but no class are compared with each other, in the one task that has their texts.
    """
    checkpoint_root(df.sparkSession)
    docs = df.select(F.col(key).alias("id"), F.col(text).alias("text"))

    def make():
        hashes = Memo(lambda word: xxhash.xxh64_intdigest(word))

        def sign(value: str | None):
            words = (value or "").lower().split()
            if not words:
                return None, 0, None, None
            hashes.trim()
            hashed = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
            return xxhash.xxh3_128_digest(hashed.tobytes()), len(words), order_keys(hashed).tolist(), word_bins(hashed)

        return sign

    signed = map_values(docs, "text", "digest binary, n_words int, keys array<long>, bins binary", make, "id").checkpoint()
    same = signed.filter("id is not null and digest is not null").groupBy("digest")
    firsts = same.agg(F.min("id").alias("first"), *(F.first(c).alias(c) for c in ("n_words", "keys", "bins"))).checkpoint()

    entries = firsts.select(F.explode(F.array_distinct("keys")).alias("bucket"), "first", "n_words")
    crowds = entries.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    entries = entries.join(crowds, "bucket").checkpoint()
    reach = entries.groupBy("first").agg(F.sum("n").alias("reach"))
    leaders = (
        entries.join(reach, "first").groupBy("bucket")
        .agg(F.min(F.struct(-F.col("reach"), "first", "n_words")).alias("leader"))
    )
    shorter, longer = F.least("n_words", "leader.n_words"), F.greatest("n_words", "leader.n_words")
    led = (
        entries.join(leaders, "bucket")
        .filter((F.col("first") != F.col("leader.first")) & (shorter >= min_similarity * longer - 1e-9))
        .select(F.least("leader.first", "first").alias("a"), F.greatest("leader.first", "first").alias("b"))
        .distinct().checkpoint()
    )
    classes = connected_components(_near_pairs(led, docs, min_similarity), "a", "b").toDF("first", "component")
    classes = classes.checkpoint()
    groups = _groups_between_classes(entries, classes, firsts.select("first", "bins", "keys"), min_similarity).checkpoint()
    links = _links_in_groups(groups, docs, min_similarity).union(classes)
    classes = connected_components(links, "a", "b").toDF("first", "component")
    named = firsts.select("digest", "first").join(classes, "first", "left")
    named = named.select("digest", F.coalesce("component", "first").alias("class_id"))
    found = signed.select("id", "digest").join(named, "digest", "left")
    own = F.when(F.col("id").isNull(), F.col("id")).otherwise(F.coalesce("class_id", "id"))
    return found.select(F.col("id").alias(key), own.alias("class_id"))


def _texts_of(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """One text for each of ``ids``."""
    return docs.join(ids.distinct().toDF("id"), "id").dropDuplicates(["id"]).checkpoint()


def _near_pairs(pairs: DataFrame, docs: DataFrame, min_similarity: float) -> DataFrame:
    """Those of ``pairs(a, b)`` whose texts are near copies."""
    texts = _texts_of(pairs.select("a").union(pairs.select("b")), docs)
    both = (
        pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
        .select(F.struct("a", "b").alias("pair"), F.struct("text_a", "text_b").alias("texts"))
    )

    def compare():
        words = lambda value: value.lower().split()
        return lambda t: (similar(words(t["text_a"]), words(t["text_b"]), min_similarity),)

    return map_values(both, "texts", "near boolean", compare, "pair").filter("near").select("pair.a", "pair.b")


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows in order of ``key``, in tables that cut no group of equal keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        if held and len(keys) and keys[0] != held[-1].column(key)[-1].as_py():
            yield pa.Table.from_batches(held)
            held = []
        changes = np.flatnonzero(keys[1:] != keys[:-1])
        if len(changes):
            yield pa.Table.from_batches([*held, batch.slice(0, changes[-1] + 1)])
            held, batch = [], batch.slice(changes[-1] + 1)
        if batch.num_rows:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _groups_between_classes(entries: DataFrame, classes: DataFrame, known: DataFrame, min_similarity: float) -> DataFrame:
    """``part, id, others``: with which ``others`` of its part a document must be compared.

    These are the documents that share a bucket with it, are in another class and may be a
    near copy.  A pair stands in one part only, at one of its two documents.  A bucket of many
    documents is dealt out in pairs of blocks, so no task gets it whole.
    """
    named = entries.join(classes, "first", "left").withColumn("component", F.coalesce("component", "first"))
    mixed = named.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    blocks = F.ceil(F.col("n") / BLOCK)
    rows = (
        named.join(mixed.filter("low <> high").select("bucket"), "bucket").join(known, "first")
        .withColumn("block", F.pmod(F.xxhash64("first"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select(
            F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("part"), "bucket",
            (F.col("block") <= F.col("other")).alias("left"), (F.col("block") >= F.col("other")).alias("right"),
            "first", "component", "n_words", "bins", "keys",
        )
        .repartition("part").sortWithinPartitions("part")
    )
    kind = entries.schema["first"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "part"):
            yield from _compare_groups(table, min_similarity)

    return rows.mapInArrow(run, f"part long, id {kind}, others array<{kind}>")


def _compare_groups(table: pa.Table, min_similarity: float) -> Iterator[pa.RecordBatch]:
    """Row ``i`` with row ``i + distance``, for all parts at once, as far as the parts reach."""
    part, bucket, left, right, n_words = (table[c].to_numpy() for c in ("part", "bucket", "left", "right", "n_words"))
    component = pa.chunked_array([table["component"].combine_chunks()]).dictionary_encode().chunk(0).indices.to_numpy()
    bins = np.frombuffer(b"".join(table["bins"].to_pylist()), np.uint8).reshape(-1, BINS)
    keys = np.array(table["keys"].to_pylist(), np.int64)
    at, distance, pairs = np.arange(len(part)), 0, []
    while len(at):
        distance += 1
        at = at[at + distance < len(part)]
        at = at[part[at] == part[at + distance]]
        to = at + distance
        longer = np.maximum(n_words[at], n_words[to])
        open_ = (component[at] != component[to]) & (left[at] & right[to] | right[at] & left[to])
        open_ &= np.minimum(n_words[at], n_words[to]) >= min_similarity * longer - 1e-9
        one, other = at[open_], to[open_]
        limits = ((1 - min_similarity) * longer[open_] + 1e-9).astype(np.int64)
        found = maybe_similar(bins[one], bins[other], limits)
        one, other = one[found], other[found]
        for start in range(0, len(one), 2048):
            a, b = one[start : start + 2048], other[start : start + 2048]
            here = _least_common(keys[a], keys[b]) == bucket[a]
            pairs.append((a[here], b[here]))
    one, other = (np.concatenate([p[i] for p in pairs]) for i in (0, 1)) if pairs else (at, at)
    if len(one):
        order = np.argsort(one, kind="stable")
        one, other = one[order], other[order]
        members = np.union1d(one, other)
        ids, offsets = table["first"].combine_chunks(), np.append(np.searchsorted(one, members), len(one)).astype(np.int32)
        others = pa.ListArray.from_arrays(pa.array(offsets), ids.take(pa.array(other)))
        yield pa.RecordBatch.from_arrays([pa.array(part[members]), ids.take(pa.array(members)), others], names=["part", "id", "others"])


def _least_common(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each two rows of keys the least that both have: the bucket in which they are compared."""
    common = (one[:, :, None] == other[:, None, :]).any(2)
    return np.where(common, one, np.iinfo(np.int64).max).min(1)


def _links_in_groups(groups: DataFrame, docs: DataFrame, min_similarity: float) -> DataFrame:
    """``a, b``: near copies that join the documents of each part, fewer than it has documents.

    Every pair is compared unless others have joined its documents before.
    """
    kind = groups.schema["id"].dataType.simpleString()
    rows = groups.join(_texts_of(groups.select("id"), docs), "id").select("part", "id", "others", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "part"):
            words = {}
            columns = [table[c].to_pylist() for c in ("part", "id", "others", "text")]
            for part, id_, _, text in zip(*columns):
                words[part, id_] = text.lower().split()
            root, links = {key: key for key in words}, []

            def top(key: tuple) -> tuple:
                while root[key] != key:
                    root[key] = key = root[root[key]]
                return key

            for part, id_, others, _ in zip(*columns):
                for other in others:
                    a, b = top((part, id_)), top((part, other))
                    if a != b and similar(words[part, id_], words[part, other], min_similarity):
                        root[a] = b
                        links.append((id_, other))
            kinds = table.schema.field("id").type
            yield pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], kinds) for i in (0, 1)], names=["a", "b"])

    return rows.repartition("part").sortWithinPartitions("part").mapInArrow(run, f"a {kind}, b {kind}")


def keep_first_of_class(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``df`` without the documents that are near copies of one with a smaller key.

    Rows that share a key stand or fall together; rows without a key stay.
    """
    copies = copy_classes(df, text, key).filter(F.col("class_id") != F.col(key)).select(key).distinct()
    return df.join(copies, key, "left_anti").select(df.columns)


def document_copy_classes_job(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of every document."""
    return copy_classes(load_table(spark, folder, "documents", spread_narrow=True))

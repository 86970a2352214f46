"""Which tokens of two vocabularies cover the same bytes of a text.

Both tokenisations are lists of byte offsets at which tokens end.  As long as one token stands
opposite one token, the lists agree at a fixed distance between their indices.  Such a stretch
is measured by comparing slices of doubling length and skipped at once.  Where the lists differ,
tokens are stepped over one by one until both end at the same byte; that changes the distance.

No token of either vocabulary reaches from a letter over a space, so a text falls into words
that are aligned on their own, and frequent words are remembered.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.batches import SLICE
from quarry.llm.vocabulary import ENGLISH, PATTERN, PIECES, load_byte_level, vocabulary_path
from quarry.session import work_path
from quarry.sources.tables import load_table

# A space behind anything but white space: tokens end before it in both vocabularies.
WORD_END = re.compile(r"(?<=\S) ")
# Words are remembered until they have so many characters together.
HELD_CHARACTERS = 4_000_000
# Pairs of ids whose counts may be sent to every executor, at some 50 bytes each.
SENT_PAIRS = 2_000_000


def same_ends(a: list[int], b: list[int], i: int, j: int) -> int:
    """For how many tokens from ``i`` and ``j`` on the two lists agree, which they do there."""
    run, step = 1, 1
    while i + run < len(a) and a[i + run : i + run + step] == b[j + run : j + run + step]:
        run += step
        step *= 2
    while step > 1:  # the first difference lies within the last slice
        step //= 2
        if a[i + run : i + run + step] == b[j + run : j + run + step]:
            run += step
    return min(run, len(a) - i)


def align(a: list[int], b: list[int]) -> tuple[list[tuple[int, int]], list[int], list[int]]:
    """Groups and links of two lists of ends that rise to the same last end.

    A group is given by the numbers of tokens before its end.  Link ``k`` joins the ``k``-th
    elements of the other two lists: two tokens with a byte in common.
    """
    groups, left, right = [], [], []
    i = j = 0
    while i < len(a):
        if a[i] == b[j]:
            run = same_ends(a, b, i, j)
            left += range(i, i + run)
            right += range(j, j + run)
            groups += zip(range(i + 1, i + run + 1), range(j + 1, j + run + 1))
            i, j = i + run, j + run
            continue
        while a[i] != b[j]:
            left.append(i)
            right.append(j)
            if a[i] < b[j]:
                i += 1
            else:
                j += 1
        left.append(i)
        right.append(j)
        i, j = i + 1, j + 1
        groups.append((i, j))
    return groups, left, right


class Aligner:
    """Encodes words with both vocabularies, aligns the results and remembers them."""

    def __init__(self, ranks: dict[bytes, int], vocabulary: str, model: bytes):
        self.byte_level = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.vocabulary, self.slower = vocabulary, None
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a_bytes = {i: token for token, i in ranks.items()}
        piece = self.pieces.id_to_piece
        self.b_bytes = [
            bytes([int(piece(i)[3:5], 16)]) if self.pieces.is_byte(i) else piece(i).replace("▁", " ").encode()
            for i in range(self.pieces.vocab_size())
        ]
        self.space = [self.pieces.piece_to_id("▁")]
        self.words: dict[str, tuple | None] = {}
        self.held = 0

    def encode(self, text: str) -> list[int]:
        try:
            return self.byte_level.encode_ordinary(text)
        except ValueError:  # white space without end is too much for its pattern matching
            if not self.slower:
                self.slower = Tokenizer.from_str(self.vocabulary)
                self.slower.encode_special_tokens = True
            return self.slower.encode(text, add_special_tokens=False).ids

    def learn(self, words: set[str]) -> None:
        """Align those of ``words`` that are new."""
        if self.held > HELD_CHARACTERS:
            self.words.clear()
            self.held = 0
        new = list(words.difference(self.words))
        self.held += sum(map(len, new))
        for word, b in zip(new, self.pieces.encode(new, num_threads=1)):
            self.words[word] = self.word(word, self.encode(f" {word}"), b if word else self.space)

    def word(self, word: str, a: list[int], b: list[int]) -> tuple[str, bytes, int, int, int] | None:
        """Groups as text, links as pairs of ids, and the numbers of tokens and groups.

        None if a vocabulary does not give back the word and the space before it.
        """
        in_a, in_b = list(map(self.a_bytes.__getitem__, a)), list(map(self.b_bytes.__getitem__, b))
        if not b"".join(in_a) == b"".join(in_b) == f" {word}".encode():
            return None
        groups, left, right = align(list(accumulate(map(len, in_a))), list(accumulate(map(len, in_b))))
        written, i, j = [], 0, 0
        for k, m in groups:
            single = k - i == 1 and m - j == 1
            written.append(f"{a[i]}|{b[j]}" if single else f"{','.join(map(str, a[i:k]))}|{','.join(map(str, b[j:m]))}")
            i, j = k, m
        links = array("q", [a[i] << 32 | b[j] for i, j in zip(left, right)])
        return ";".join(written), links.tobytes(), len(a), len(b), len(groups)

    def texts(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, str, np.ndarray]]:
        """Numbers of tokens and groups, digest of the groups, links; all empty without tokens."""
        split = [WORD_END.split(text) if text else [] for text in texts]
        self.learn(set(chain.from_iterable(split)))
        for words in split:
            found = list(map(self.words.__getitem__, words))
            if not found or None in found:
                yield 0, 0, 0, "", np.empty(0, np.int64)
                continue
            written, links, n_a, n_b, n_groups = zip(*found)
            digest = hashlib.sha256(";".join(written).encode()).hexdigest()
            yield sum(n_a), sum(n_b), sum(n_groups), digest, np.frombuffer(b"".join(links), np.int64)


def align_texts(df: DataFrame, vocabulary: str | None = None, pieces: str | None = None) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, groups_sha256, links`` for every row of ``df``.

    ``links`` holds each linked pair of ids once, with its number of links in the text.
    """
    ranks, _ = load_byte_level(vocabulary)
    with open(vocabulary or vocabulary_path(ENGLISH), encoding="utf-8") as file:
        written = file.read()
    with open(pieces or vocabulary_path(PIECES), "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ranks, written, model)
        for batch in (whole.slice(i, SLICE) for whole in batches for i in range(0, whole.num_rows, SLICE)):
            n_a, n_b, n_groups, digests, links = zip(*aligner.texts(batch.column(1).to_pylist()))
            pairs, counts = zip(*(np.unique(link, return_counts=True) for link in links))
            offsets = pa.array(np.cumsum([0, *map(len, pairs)]).astype(np.int32))
            pair, count = np.concatenate(pairs), np.concatenate(counts)
            columns = [(pair >> 32).astype(np.int32), (pair & 0xFFFFFFFF).astype(np.int32), count.astype(np.int32)]
            distinct = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(list(map(pa.array, columns)), names=["a", "b", "n"]))
            numbers = [pa.array(n, pa.int64()) for n in (n_a, n_b, n_groups, list(map(len, links)))]
            names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *numbers, pa.array(digests, pa.string()), distinct], names=names)

    kind = df.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<struct<a: int, b: int, n: int>>"
    return df.select("doc_id", "text").mapInArrow(run, schema)


def alignment_report(df: DataFrame, vocabulary: str | None = None, pieces: str | None = None, sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """How each text's tokens correspond, and how usual that is in all of ``df``.

    A pair of ids counts once for every row that links it.  ``n_best`` is the number of a
    text's links whose count is the highest that their first id has, ``count_sum`` the sum of
    the counts over all its links.  Null and empty texts, and texts that a vocabulary cannot
    give back byte by byte, have no tokens: their numbers are 0 and their digest is empty.
    Rows may repeat and may lack an id.

    The counts go to every executor if there are at most ``sent_pairs`` pairs; if there are
    more, the links are shuffled to them.
    """
    spark = df.sparkSession
    stored = work_path(spark, "alignment")
    align_texts(df, vocabulary, pieces).withColumn("row", F.monotonically_increasing_id()).write.parquet(stored)
    aligned = spark.read.parquet(stored)
    links = aligned.select("row", F.explode("links").alias("link")).select("row", "link.*")
    counts = links.groupBy("a", "b").agg(F.count("*").alias("n_rows")).checkpoint()
    highest = counts.groupBy("a").agg(F.max("n_rows").alias("highest"))
    counts = counts.join(highest, "a").select("a", "b", "n_rows", (F.col("n_rows") == F.col("highest")).alias("best"))
    counts = F.broadcast(counts) if counts.count() <= sent_pairs else counts
    sums = links.join(counts, ["a", "b"]).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("n"))).alias("n_best"), F.sum(F.col("n") * F.col("n_rows")).alias("count_sum")
    )
    return aligned.drop("links").join(sums, "row", "left").fillna(0, ["n_best", "count_sum"]).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def document_alignment_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in the English byte-level and the sentencepiece vocabulary."""
    return alignment_report(load_table(spark, folder, "documents", spread_narrow=True))

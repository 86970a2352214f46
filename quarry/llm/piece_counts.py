"""Token counts by greedy longest match, in one pass over the bytes and without building tokens.

The vocabulary becomes a trie.  A node that has no way on with the next byte leads, by its
failure link, to the node where matching continues, after a known number of tokens has been
cut off ("popped").  Both are worked out once, so counting looks at each byte once and never
starts a word again.
"""

from __future__ import annotations

from collections.abc import Iterable

import regex
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.batches import Memo, map_values
from quarry.llm.vocabulary import PATTERN, load_ranks
from quarry.sources.tables import load_table

ROOT = 0


class LongestMatch:
    """Counts the tokens into which greedy longest match cuts a word.

    Every single byte counts as a token, also where the vocabulary lacks it, so each word can
    be cut and every failure link leads somewhere.
    """

    def __init__(self, tokens: Iterable[bytes]):
        self.steps: list[dict[int, int]] = [{}]
        ends = set()
        for token in {*tokens, *(bytes([b]) for b in range(256))} - {b""}:
            node = ROOT
            for byte in token:
                if byte not in self.steps[node]:
                    self.steps[node][byte] = len(self.steps)
                    self.steps.append({})
                node = self.steps[node][byte]
            ends.add(node)
        self.fail = [ROOT] * len(self.steps)
        self.popped = [0] * len(self.steps)
        level = [ROOT]
        while level:  # nearest nodes first: a link leads to a node nearer to the root
            below = []
            for parent in level:
                for byte, node in self.steps[parent].items():
                    below.append(node)
                    if node in ends:
                        self.popped[node] = 1
                    else:
                        self.fail[node], self.popped[node] = self._advance(self.fail[parent], byte, self.popped[parent])
            level = below

    def _advance(self, node: int, byte: int, popped: int) -> tuple[int, int]:
        while byte not in self.steps[node]:
            popped += self.popped[node]
            node = self.fail[node]
        return self.steps[node][byte], popped

    def count(self, word: bytes) -> int:
        node, tokens = ROOT, 0
        for byte in word:
            node, tokens = self._advance(node, byte, tokens)
        while node != ROOT:
            tokens += self.popped[node]
            node = self.fail[node]
        return tokens


def count_pieces(df: DataFrame, tokens: Iterable[bytes], text: str = "text", keep: str = "doc_id") -> DataFrame:
    """Columns ``keep``, ``n_words`` (pieces of the split pattern) and ``n_tokens``.

    A null text counts like an empty one: no words and no tokens.
    """
    vocabulary = list(tokens)

    def make():
        matcher, words = LongestMatch(vocabulary), regex.compile(PATTERN)
        lengths = Memo(lambda word: matcher.count(word.encode()))

        def count(value: str | None):
            lengths.trim()
            found = words.findall(value or "")
            return len(found), sum(map(lengths.__getitem__, found))

        return count

    return map_values(df, text, "n_words long, n_tokens long", make, keep)


def document_piece_counts_job(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Words and greedy longest-match tokens of every document."""
    return count_pieces(load_table(spark, folder, "documents", spread_narrow=True), load_ranks(vocabulary))

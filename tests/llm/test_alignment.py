"""Token alignment against a byte-by-byte recount."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from quarry.llm.alignment import align, alignment_report
from quarry.llm.vocabulary import ENGLISH, PIECES, byte_of_character, vocabulary_path


def random_ends(rng, length):
    return sorted({*rng.sample(range(1, length), rng.randint(0, length // 2)), length})


@pytest.mark.parametrize("seed", range(200))
def test_align_equals_recount(seed):
    rng = random.Random(seed)
    a, b = random_ends(rng, 80), random_ends(rng, 80)
    shared = list(range(81, 81 + rng.randint(0, 70)))  # a long stretch of single tokens
    a, b = a + shared, b + shared
    groups, left, right = align(a, b)
    token = lambda ends, byte: sum(end <= byte for end in ends)
    assert list(zip(left, right)) == sorted({(token(a, byte), token(b, byte)) for byte in range(a[-1])})
    assert groups == [(a.index(end) + 1, b.index(end) + 1) for end in a if end in set(b)]


def recount(texts):
    tokenizer = Tokenizer.from_file(vocabulary_path(ENGLISH))
    tokenizer.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path(PIECES))
    stands_for = byte_of_character()
    found, n_texts = [], Counter()
    for text in texts:
        a = tokenizer.encode(" " + (text or ""), add_special_tokens=False)
        b = pieces.encode(text or "")
        in_a = [bytes(stands_for[c] for c in token) for token in a.tokens]
        in_b = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(pieces.id_to_piece, b))]
        if not text or b"".join(in_a) != (" " + text).encode() or b"".join(in_b) != (" " + text).encode():
            found.append(None)
            continue
        at_a = [n for n, token in enumerate(in_a) for _ in token]
        at_b = [n for n, token in enumerate(in_b) for _ in token]
        links = sorted(set(zip(at_a, at_b)))
        groups, start = [], 0
        for byte in range(1, len(at_a) + 1):
            if byte == len(at_a) or (at_a[byte] != at_a[byte - 1] and at_b[byte] != at_b[byte - 1]):
                ids = [[str(list_[n]) for n in sorted(set(at[start:byte]))] for list_, at in ((a.ids, at_a), (b, at_b))]
                groups.append("|".join(map(",".join, ids)))
                start = byte
        pairs = [(a.ids[i], b[j]) for i, j in links]
        n_texts.update(set(pairs))
        found.append((len(a.ids), len(b), len(groups), pairs, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    highest = defaultdict(int)
    for (a, _), n in n_texts.items():
        highest[a] = max(highest[a], n)
    return [
        (n_a, n_b, n_groups, len(pairs), sum(n_texts[p] == highest[p[0]] for p in pairs), sum(n_texts[p] for p in pairs), digest)
        for n_a, n_b, n_groups, pairs, digest in (f or (0, 0, 0, [], "") for f in found)
    ]


@pytest.mark.parametrize("sent_pairs", [0, 2_000_000])
def test_report_equals_recount(spark, sent_pairs):
    rng = random.Random(5)
    parts = ["the", "ing", " ", " ", "  ", "\n", "\r\n", ");\r", "\t", "é", "漢字", "'s", "12", "\x00", "<s>", "<0x41>", "<|endoftext|>", "Wörter", "　", "🙂"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(150)]
    texts += [None, "", " ", "ends with a space ", "an escape ▁ inside", "漢" * 3000, "word " * 2000, "same", "same"]
    rows = [(i % 150, text, "x", 1) for i, text in enumerate(texts)]  # some ids repeat
    docs = spark.createDataFrame(rows, "doc_id long, text string, links string, n_a int").repartition(4)
    got = alignment_report(docs, sent_pairs=sent_pairs)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert Counter(map(tuple, got.collect())) == Counter((i % 150, *want) for i, want in enumerate(recount(texts)))


def test_no_documents(spark):
    assert alignment_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []

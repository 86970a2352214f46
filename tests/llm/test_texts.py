"""Operators on document texts, against plain Python on small rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken

from quarry.llm import benchmark_leaks, byte_bpe, language, near_copies, piece_counts, quality, repeated_bytes, surrogates, vocabulary

SCHEMA = "doc_id long, text string, words string, row string, value string, id string"
WORDS = "the of and river stone walks under night green paper sings over cold bright house seven".split()


def made_up(seed, n):
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) + str(rnd.randrange(40)) for _ in range(n))


ODD = [None, "", " \n\t ", "a", "x" * 5000, "é😀\u0000ß " * 30, "the the the\n\nthe the the\nthe", made_up(1, 3000), "| # a\r\nb"]


def frame(spark, texts, ids=None):
    """Extra columns carry the names that the operators use inside."""
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, "w", "r", "v", "i") for i, t in zip(ids, texts)], SCHEMA)


def test_quality_measures_match_plain_counting(spark):
    for row in quality.measure(frame(spark, ODD)).collect():
        text = ODD[row.row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (row.n_lines, row.n_dup_lines) == (len(lines), len(lines) - len(set(lines)))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text)


def test_good_documents_keep_all_columns(spark):
    good = " ".join(f"the {word}" for word in made_up(2, 100).split())
    kept = quality.keep_good(frame(spark, [*ODD, good, good]))
    assert kept.columns == frame(spark, [""]).columns and [r.doc_id for r in kept.collect()] == [len(ODD), len(ODD) + 1]


def test_encoding_equals_tiktoken_and_decodes_back(spark):
    ranks = vocabulary.load_ranks()
    reference = tiktoken.Encoding("own", pat_str=vocabulary.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.decode(byte_bpe.encode(frame(spark, ODD), ranks), ranks).collect():
        text = ODD[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == reference.encode_ordinary(text)
        assert row.decoded == text.encode()


def test_longest_match_counts():
    tokens = [b"a", b"ab", b"abcd", b"bc", b"cde", b"dd"]
    counter, known = piece_counts.LongestMatch(tokens), {*tokens, *(bytes([b]) for b in range(256))}
    rnd = random.Random(3)
    for _ in range(3000):
        word = bytes(rnd.choice(b"abcdez") for _ in range(rnd.randrange(12)))
        rest, n = word, 0
        while rest:
            rest, n = rest[max(k for k in range(1, 5) if rest[:k] in known) :], n + 1
        assert counter.count(word) == n


def test_language_by_compression(spark):
    words = {"aa": WORDS, "bb": [w[::-1] for w in WORDS]}
    rnd = random.Random(4)
    texts = [(k, " ".join(rnd.choices(words[k], k=80))) for k in ("aa", "bb") * 30]
    docs = spark.createDataFrame([(i, t, k) for i, (k, t) in enumerate(texts)], "doc_id long, text string, lang string")
    samples = language.sample_texts(docs.filter("doc_id < 30"))
    got = {r.doc_id: r for r in language.classify(docs, samples).collect()}
    assert all(got[i].lang_pred == k and 0 <= got[i].score <= 1 for i, (k, _) in enumerate(texts))
    odd = language.classify(frame(spark, [None, "", "12 !", "été"]), samples).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in odd] == [True, True, True, False]


def test_edit_distance_against_the_full_table():
    def full(a, b):
        row = list(range(len(a) + 1))
        for j, y in enumerate(b, 1):
            last, row[0] = row[0], j
            for i, x in enumerate(a, 1):
                last, row[i] = row[i], min(row[i] + 1, row[i - 1] + 1, last + (x != y))
        return row[-1]

    rnd = random.Random(5)
    for _ in range(3000):
        a = [rnd.randrange(4) for _ in range(rnd.randrange(14))]
        b = [x for x in a if rnd.random() > 0.1] + [rnd.randrange(4) for _ in range(rnd.randrange(3))]
        limit, distance = rnd.randrange(8), full(a, b)
        assert near_copies.edit_distance(a, b, limit) == (distance if distance <= limit else None)


def test_near_copies_share_a_class(spark):
    rnd = random.Random(6)
    texts = []
    for group in range(40):  # an original, a copy in capitals, copies with 8 and with 20 words changed
        words = made_up(100 + group, 200).split()

        def change(n):
            places = set(rnd.sample(range(200), n))
            return " ".join(f"new{rnd.random()}" if i in places else w for i, w in enumerate(words))

        texts += [" ".join(words), " ".join(words).upper(), change(8), change(20)]
    docs = frame(spark, [*texts, None, "", "", "one", "one"], [*range(160), 160, 161, 162, 163, 164])
    got = {r.doc_id: r.class_id for r in near_copies.copy_classes(docs.union(docs.limit(3))).collect()}
    assert got == {**{i: i // 4 * 4 for i in range(160)}, 160: 160, 161: 161, 162: 162, 163: 163, 164: 163}
    kept = near_copies.keep_first_of_class(docs)
    assert kept.columns == docs.columns and kept.count() == 44


def test_copies_far_from_each_other_join_their_original(spark):
    rnd = random.Random(8)
    words = made_up(77, 200).split()
    texts = []
    for _ in range(299):  # two of them differ in about 45 of 200 words, which is over the limit
        places = set(rnd.sample(range(200), 24))
        texts.append(" ".join(f"new{rnd.random()}" if i in places else w for i, w in enumerate(words)))
    texts.insert(150, " ".join(words))
    sizes = near_copies.copy_classes(frame(spark, texts, [*range(300)])).groupBy("class_id").count().collect()
    assert max(r["count"] for r in sizes) >= 298


@pytest.mark.parametrize("block", [7, 1000])
def test_all_pairs_of_a_bucket_between_classes_are_candidates(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK", block)
    bins = near_copies.word_bins(np.arange(50, dtype=np.uint64))
    entries = spark.createDataFrame([(b, i, 50, 60) for b in (1, 2) for i in range(60)], "bucket long, first long, n_words int, n long")
    classes = spark.createDataFrame([(i, i // 20 * 20) for i in range(40)], "first long, component long")
    known = spark.createDataFrame([(i, bytearray(bins), [2, 1, 2]) for i in range(60)], "first long, bins binary, keys array<long>")
    rows = near_copies._groups_between_classes(entries, classes, known, 0.8).collect()
    got = [(min(r.id, other), max(r.id, other)) for r in rows for other in r.others]
    assert sorted(got) == [(a, b) for a in range(60) for b in range(a + 1, 60) if a >= 40 or a // 20 != b // 20]


def test_benchmark_items_are_found_with_edits(spark):
    rnd = random.Random(7)
    items = [made_up(300 + i, 30) for i in range(60)]
    docs = []
    for item in items:
        words = item.split()
        for place in rnd.sample(range(30), 3):
            words[place] = "other"
        docs.append(f"{made_up(rnd.random(), 100)}. {' '.join(words).upper()}! {made_up(rnd.random(), 50)}")
    clean = [made_up(900 + i, 200) for i in range(20)]
    benchmark = spark.createDataFrame([*enumerate(items), (99, None), (None, "x")], "item_id long, text string")
    found = benchmark_leaks.find_leaks(frame(spark, [*docs, *clean, *ODD]), benchmark).collect()
    assert all(r.doc_id == r.item_id and r.similarity == pytest.approx(0.9) and r.first_word == 100 for r in found)
    assert len(found) >= 0.95 * len(items)
    in_parts = benchmark_leaks.find_leaks(frame(spark, [*docs, *clean, *ODD]), benchmark, max_benchmark_bytes=5000)
    assert Counter(in_parts.collect()) == Counter(found)
    none = benchmark_leaks.find_leaks(frame(spark, ODD), benchmark.limit(0))
    assert none.count() == 0
    assert benchmark_leaks.find_leaks(frame(spark, []), benchmark).count() == 0
    docs = frame(spark, [docs[0], docs[0], clean[0], None], [1, 1, 2, 3])
    assert [r.doc_id for r in benchmark_leaks.drop_leaking(docs, benchmark).orderBy("doc_id").collect()] == [2, 3]


@pytest.mark.parametrize("length", [1, 2, 5, 6, 9, 10, 15, 40])
@pytest.mark.parametrize("edit", ["insert", "delete", "mixed"])
def test_benchmark_items_are_found_at_the_limit(length, edit):
    rnd = random.Random(f"{length}{edit}")
    texts = {i: made_up(2000 + i, length) for i in range(60)}
    search = benchmark_leaks.Items(texts)
    docs = []
    for text in texts.values():
        words = text.split()
        for n, place in enumerate(sorted(rnd.sample(range(1, length - 1), length // 5), reverse=True)):
            kind = edit if edit != "mixed" else ("insert", "delete", "change")[n % 3]
            words[place : place + (kind != "insert")] = [] if kind == "delete" else ["other"]
        docs.append(search.hash_words(" ".join([made_up(rnd.random(), 70), *words, made_up(rnd.random(), 50)])))
    found = list(search.search(docs))
    found = found if length >= 10 else [f for f in found if f[0] == f[1]]  # short items also stand elsewhere
    assert [f[:2] for f in found] == [(i, i) for i in range(60)]
    assert all(f[2] >= 0.8 - 1e-9 and (abs(f[3] - 70) <= length // 5 or length < 10) for f in found)


def test_alignment_matches_a_plain_table():
    rnd = random.Random(12)
    for _ in range(300):
        item, words = ([rnd.randrange(4) for _ in range(n)] for n in (rnd.randrange(1, 12), rnd.randrange(1, 30)))
        for free in (True, False):
            column, expected = list(range(len(item) + 1)), []
            for n, word in enumerate(words, 1):
                last, column[0] = column[0], 0 if free else n
                for i, other in enumerate(item, 1):
                    last, column[i] = column[i], min(column[i] + 1, column[i - 1] + 1, last + (word != other))
                expected.append(column[-1])
            assert list(benchmark_leaks._distances(benchmark_leaks._places(item), len(item), words, free)) == expected


@pytest.mark.parametrize("crowd, piece", [(repeated_bytes.CROWD, repeated_bytes.PIECE), (2, 1000)])
def test_repeated_passages_against_a_plain_scan(spark, monkeypatch, crowd, piece):
    monkeypatch.setattr(repeated_bytes, "PIECE", piece)
    rnd = random.Random(8)
    passages = [made_up(50 + i, 30) for i in range(5)]
    texts = [made_up(400 + i, 20) + "".join(p[rnd.randrange(60) :] for p in rnd.choices(passages, k=3)) for i in range(40)]
    texts += [*ODD, ODD[4], ODD[7], "é" * 300, "é" * 49, passages[0]]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = set()
        for at in range(len(raw) - 99):
            gone.update(range(at, at + 100) if raw[at : at + 100] in seen else ())
            seen.add(raw[at : at + 100])
        spans = sum(b - 1 not in gone for b in gone)
        want[i] = (len(raw), len(gone), spans, bytes(c for k, c in enumerate(raw) if k not in gone))
    rows = repeated_bytes.remove_repeats(frame(spark, texts), crowd=crowd).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows}
    assert {i: (g[0], g[1], hashlib.md5(g[3]).digest()) for i, g in got.items()} == {
        i: (w[0], w[1], hashlib.md5(w[3]).digest()) for i, w in want.items()
    }
    assert all(g[2] == want[i][2] for i, g in got.items())


# Personal data made up for the test.
PERSONAL = ["ann.lee+x@mail.example.com", "+1 (643) 555-5742", "4371290084125426", "106.158.249.239",
            "e51a5499e3950eabef3742d6cf40b27b4e61a74a", "Mr John Smith", "Frau Anna Weiß", "иван.п@почта.example"]


def test_surrogates_keep_form_and_identity(spark):
    texts = [f"Write to {e}, or again {e}." for e in PERSONAL] + ["Nothing here, 12 apples at 3.50.", None, ""]
    docs = frame(spark, texts)
    rows = {r.doc_id: r for r in surrogates.replace_entities(docs, "k").collect()}
    form = lambda s: re.sub(r"[^\W\d_]", "a", re.sub(r"\d", "9", s))
    for i, entity in enumerate(PERSONAL):
        new, again = re.fullmatch(r"Write to (.*), or again (.*)\.", rows[i].text).groups()
        assert new == again != entity
        if i not in (3, 4, 5, 6):
            assert form(new) == form(entity)
    assert rows[5].text.split()[3] in surrogates.GIVEN_NAMES["male"] and rows[6].text.split()[3] in surrogates.GIVEN_NAMES["female"]
    assert [rows[i].text for i in (8, 9, 10)] == texts[8:] and rows[0].words == "w"


def test_surrogates_are_distinct(spark):
    addresses = spark.range(3000).selectExpr("concat('10.0.', id div 250, '.', id % 250) AS text")
    key = surrogates.distinct_key(addresses, "k")
    assert surrogates.replace_entities(addresses, key).distinct().count() == 3000


def test_empty_tables(spark):
    empty, ranks = frame(spark, []), vocabulary.load_ranks()
    results = [
        quality.keep_good(empty), byte_bpe.encode(empty, ranks), piece_counts.count_pieces(empty, ranks),
        near_copies.copy_classes(empty), repeated_bytes.remove_repeats(empty), surrogates.replace_entities(empty, "k"),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_languages_learned_from_texts_of_any_length(spark):
    # Labelled texts made up for the test.
    rows = [(i, "the cat and the dog are here", "en") for i in range(5)] + [(i, "der Hund und die Katze sind hier", "de") for i in range(5, 10)]
    rows += [(10, "die Katze und der Hund", None), (11, None, "en"), (12, "", "fr"), (13, "123", None), (14, "the dog " * 20_000, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    samples = language.sample_texts(docs)
    assert set(samples) == {"en", "de"}
    got = {r.doc_id: r.lang_pred for r in language.classify(docs, samples).collect()}
    assert [got[i] for i in (0, 5, 10, 11, 12, 13, 14)] == ["en", "de", "de", "und", "und", "und", "en"]
    assert {(r.lang_pred, r.score) for r in language.classify(docs, {}).collect()} == {("und", 0.0)}


def test_surrogates_with_leading_zeros_and_no_key(spark):
    docs = frame(spark, ["10.0.0.1 10.0.0.01 10.0.0.1"])
    old, new = docs.first().text.split(), surrogates.replace_entities(docs, surrogates.distinct_key(docs)).first().text.split()
    assert new[0] == new[2] != old[0] and new[1] == old[1]  # an octet has no leading zero


def test_numbers_that_are_not_personal_stay(spark):
    # The first card and phone numbers are made up for the test; the other numbers are none.
    texts = ["4539578763621486 calls (555) 123-4567 or 555-123-4567", "ISBN 978-3-16-148410-0, 2024-03-01, 1234567890123, 12,500.00, v1.2.3"]
    new = [r.text for r in surrogates.replace_entities(frame(spark, texts), "k").orderBy("doc_id").collect()]
    assert new[1] == texts[1]
    assert all(a != b for a, b in zip(texts[0].split(), new[0].split()) if any(c.isdigit() for c in a))


def test_known_names_are_exchanged_by_key():
    names = {n for group in surrogates.GIVEN_NAMES.values() for n in group}
    found = {tuple(sorted(surrogates.exchanged_names(str(key)).items())) for key in range(200)}
    assert len(found) == 200 and all({b for _, b in f} == names and all(a != b for a, b in f) for f in found)

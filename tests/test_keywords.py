"""Keywords of documents, however many words are scored in place."""

import math
import random
from collections import Counter

from quarry.plans.text import document_keywords


def test_same_keywords_with_few_and_many_words_scored_in_place(spark):
    rng = random.Random(4)
    # Texts made up for the test; one document comes in two rows.
    texts = [(i % 59, " ".join(f"w{int(80 * rng.random() ** 3)}" for _ in range(30)) + " all") for i in range(60)]
    counts = {}
    for doc, text in texts:
        counts.setdefault(doc, Counter()).update(text.split())
    df = Counter(w for c in counts.values() for w in c)
    want = set()
    for doc, c in counts.items():
        scored = sorted((-round(n * math.log(59 / df[w]), 6), w, n) for w, n in c.items() if df[w] < 59)
        want |= {(doc, i, w, n, -s) for i, (s, w, n) in enumerate(scored[:5], 1)}
    documents = spark.createDataFrame([*texts, (100, None), (101, " ,")], "doc_id long, text string")
    for known in (1, 12, 1000):
        assert {tuple(r) for r in document_keywords(documents, known=known).collect()} == want

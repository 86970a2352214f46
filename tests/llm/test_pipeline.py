"""The whole corpus pipeline on documents made up for the test."""

import numpy as np
import tiktoken

import corpus_pipeline
from quarry.llm import vocabulary
from tests.llm.test_texts import ODD, made_up


def test_pipeline_keeps_one_good_copy_of_each_document(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("SURROGATE_KEY", "k")
    good = lambda seed, n=150: " ".join(f"the {word}" for word in made_up(seed, n).split())
    item = made_up(77, 30)
    texts = {
        1: good(1), 2: good(1), 3: good(1).replace("the", "The", 1), 4: good(2) + " Write to ann@example.com.",
        5: f"{good(3)} {item} {good(4)}", 6: "too short", 7: " ".join(f"the river{i}" for i in range(20_000)), 8: good(6), 9: good(5, 20_000),  # 9 repeats itself
    }
    rows = [*texts.items(), (8, texts[8]), *((100 + i, text) for i, text in enumerate(ODD) if text is None or len(text) < 3000)]
    docs = spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    stage = docs
    for _, function in corpus_pipeline.STAGES[:-1]:
        stage = function(spark, stage, str(tmp_path)).checkpoint()
        assert stage.columns == docs.columns
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {1, 4, 7, 8} == {r.doc_id for r in stage.collect()}
    encoding = tiktoken.Encoding("own", pat_str=vocabulary.PATTERN, mergeable_ranks=vocabulary.load_ranks(), special_tokens={})
    ids = {i: np.frombuffer(r.token_ids, "<u4").tolist() for i, r in found.items()}
    assert ids[7] == encoding.encode_ordinary(texts[7]) and found[7].n_tokens == len(ids[7])
    assert "@" in encoding.decode(ids[4]) and "ann@example" not in encoding.decode(ids[4])

"""Language labels by compression: the language whose sample text compresses a document best.

Each language has a zstandard dictionary made of raw sample text.  A document is compressed
with every dictionary, in blocks so that long documents lean on the dictionary throughout
and not on themselves, and gets the language with the smallest total.
"""

from __future__ import annotations

from collections.abc import Mapping

import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import map_values
from quarry.sources.tables import load_table

UNKNOWN = "und"
BLOCK_BYTES = 2048
LEVEL = 3


def sample_texts(df: DataFrame, texts: int = 64, max_bytes: int = 4096, text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """Lower-cased sample text per language, to compress against.

    At most ``texts`` texts per language, of each the first ``max_bytes`` characters.  The
    choice depends on nothing but the texts: in each of ``texts`` hash classes one of 200
    bytes or more if there is any, with the smallest hash.  These two parameters bound what
    the driver receives.
    """
    order = F.struct((F.octet_length(text) < 200).alias("short"), F.xxhash64(text).alias("hash"))
    rows = (
        df.select(F.col(lang).alias("lang"), F.left(F.col(text), F.lit(max_bytes)).alias("text"), order.alias("order"))
        .filter("lang is not null and text <> ''")
        .groupBy("lang", F.pmod("order.hash", F.lit(texts)).alias("hash_class"))
        .agg(F.min_by("text", "order").alias("text"))
        .orderBy("lang", "hash_class")
        .collect()
    )
    found: dict[str, list[bytes]] = {}
    for row in rows:
        found.setdefault(row.lang, []).append(row.text.lower().encode())
    return {name: b"\n".join(parts) for name, parts in found.items()}


def classify(
    df: DataFrame, samples: Mapping[str, bytes], min_margin: float = 0.02, text: str = "text", keep: str = "doc_id"
) -> DataFrame:
    """Columns ``keep``, ``lang_pred``, ``score`` and ``reliable``.

    ``score`` is the share by which the best language compresses smaller than the next one
    (1 if there is just one language); ``reliable`` is false where it is under
    ``min_margin``.  A text that is null or has no letter gets ``und`` and score 0, and so does
    every text if there are no ``samples``.
    """
    samples = dict(samples)

    def make():
        letter = regex.compile(r"\p{L}")
        packers = {}
        for name, sample in sorted(samples.items()):
            dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            packers[name] = zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_checksum=False)

        def predict(value: str | None):
            if not packers or value is None or not letter.search(value):
                return UNKNOWN, 0.0, False
            raw = value.lower().encode()
            blocks = [raw[i : i + BLOCK_BYTES] for i in range(0, len(raw), BLOCK_BYTES)]
            sizes = sorted((sum(len(p.compress(b)) for b in blocks), name) for name, p in packers.items())
            score = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
            return sizes[0][1], score, score >= min_margin

        return predict

    return map_values(df, text, "lang_pred string, score double, reliable boolean", make, keep)


def document_language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    Documents whose ``crc32(doc_id)`` leaves 2 when divided by 4 are held out of the samples.
    """
    docs = load_table(spark, folder, "documents", spread_narrow=True)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = classify(docs, sample_texts(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "reliable")

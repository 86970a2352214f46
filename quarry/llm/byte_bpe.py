"""Byte-level BPE encoding and decoding with a sentencepiece model built from a rank file.

The vocabulary is serialised as a sentencepiece BPE model: each byte stands as one printable
character, a token's score is its negative rank and normalisation is the identity.  Merging
the best-scored neighbours is then the same as merging by lowest rank.
"""

from __future__ import annotations

import struct

import numpy as np
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import Memo, map_values
from quarry.llm.vocabulary import PATTERN, load_ranks
from quarry.sources.tables import load_table

# Byte b is written as the character 256 + b: one letter each, none of them white space.
CHARACTER = {b: chr(256 + b) for b in range(256)}


def _field(number: int, payload: bytes | int | float) -> bytes:
    """One field of a protocol-buffer message."""

    def varint(n: int) -> bytes:
        out = b""
        while n > 127:
            out += bytes([n & 127 | 128])
            n >>= 7
        return out + bytes([n])

    if isinstance(payload, float):
        return varint(number << 3 | 5) + struct.pack("<f", payload)
    if isinstance(payload, int):
        return varint(number << 3) + varint(payload)
    return varint(number << 3 | 2) + varint(len(payload)) + payload


def build_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece model whose piece ids follow the order of the ranks."""
    bpe, normal, unknown = 2, 1, 2
    pieces = [
        _field(1, _field(1, _as_characters(token).encode()) + _field(2, float(-rank)) + _field(3, normal))
        for token, rank in sorted(ranks.items(), key=lambda item: item[1])
    ]
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown)))
    trainer = _field(3, bpe) + _field(4, len(pieces)) + _field(40, len(pieces) - 1)
    # No dummy prefix, no removal of extra spaces, no escaping of spaces.
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, normalizer)


def _as_characters(token: bytes) -> str:
    return token.decode("latin-1").translate(CHARACTER)


def encode(df: DataFrame, ranks: dict[bytes, int], text: str = "text", keep: str = "doc_id") -> DataFrame:
    """Columns ``keep`` and ``token_ids``: the ids as little-endian unsigned 32-bit integers.

    A piece of the split pattern that is itself a token takes its id; the others are merged.
    A null text encodes like an empty one, to no ids.
    """
    model = build_model(ranks)

    def make():
        merger = sentencepiece.SentencePieceProcessor(model_proto=model)
        in_order = np.array(sorted(ranks.values()), dtype="<u4")

        def encode_piece(piece: str) -> bytes:
            raw = piece.encode()
            if raw in ranks:
                return struct.pack("<I", ranks[raw])
            return in_order[merger.encode(_as_characters(raw))].tobytes()

        pieces, known = regex.compile(PATTERN), Memo(encode_piece)

        def encode_text(value: str | None):
            known.trim()
            return (b"".join(map(known.__getitem__, pieces.findall(value or ""))),)

        return encode_text

    return map_values(df, text, "token_ids binary", make, keep)


def decode(df: DataFrame, ranks: dict[bytes, int], keep: str = "doc_id") -> DataFrame:
    """Columns ``keep``, ``token_ids`` and ``decoded``: the bytes that the ids stand for."""

    def make():
        tokens = {rank: token for token, rank in ranks.items()}

        def decode_ids(ids: bytes | None):
            return ids, b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", dtype="<u4").tolist()))

        return decode_ids

    return map_values(df, "token_ids", "token_ids binary, decoded binary", make, keep)


def document_tokens_job(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the decoded bytes."""
    ranks = load_ranks(vocabulary)
    docs = load_table(spark, folder, "documents", spread_narrow=True)
    return decode(encode(docs, ranks), ranks).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

"""Vocabulary files: byte-level ones stored as ranks or as JSON, and their split pattern."""

from __future__ import annotations

import base64
import json
import os

MULTILINGUAL = "byte_bpe_multi_50k.tiktoken"
ENGLISH = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"

# The pattern that cuts a text into the pieces which are encoded one by one.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes -> rank, from lines ``<base64 bytes> <rank>``.  The default file is multilingual."""
    with open(path or vocabulary_path(MULTILINGUAL), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_of_character() -> dict[str, int]:
    """What each character in a byte-level JSON vocabulary stands for.

    Printable bytes stand for themselves, the others, in order, for the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


def load_byte_level(path: str | None = None) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ranks and special tokens of a byte-level BPE in the JSON format of the tokenizers library.

    Its merges must stand in the order of their ids, so that ids can serve as ranks.
    """
    with open(path or vocabulary_path(ENGLISH), encoding="utf-8") as file:
        found = json.load(file)
    special = {token["content"]: token["id"] for token in found["added_tokens"]}
    ids, stands_for = found["model"]["vocab"], byte_of_character()
    merged = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in found["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the merges don't stand in the order of their ids")
    return {bytes(map(stands_for.__getitem__, token)): i for token, i in ids.items() if token not in special}, special

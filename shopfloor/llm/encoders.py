"""Loading public tokenizer files inside Python workers, once per worker."""

from __future__ import annotations

import json
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE vocabularies split text before merging: the pattern published with GPT-2.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies spell printable bytes as themselves and the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> tiktoken.Encoding:
    """A byte-level BPE ``tokenizer.json`` as a fast encoder that gives the same ids.

    Added special tokens are found in texts when ``allowed_special="all"`` is given,
    as the file's own library does by default.  Files whose merges are not in the
    order of their ids, or that split or normalise text differently, are refused.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, split = spec["model"], spec["pre_tokenizer"] or {}
    if (model["type"], split.get("type"), spec["normalizer"], split.get("add_prefix_space")) != ("BPE", "ByteLevel", None, False):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"the merges of {path} are not in the order of their ids")
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    byte = _byte_of_character()
    ranks = {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def plain_encoder(path: str) -> Tokenizer:
    """A ``tokenizer.json`` as its own library reads it: slower, but without limits."""
    return Tokenizer.from_file(path)

"""Byte-level vocabularies of the ``tokenizers`` library as rank tables, which encode faster."""

from __future__ import annotations

import json
from itertools import pairwise
from math import inf

import tiktoken
from tokenizers import Tokenizer


def byte_level_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it prints, else one from U+0100 on."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(0x100 + i): b for i, b in enumerate(others)}


def ranked(tokenizer: Tokenizer, normalizer: dict | None, splits: dict, pattern: str) -> tiktoken.Encoding | None:
    """An encoder with the ids of ``tokenizer``, or None if its vocabulary or other settings rule that out.

    ``normalizer`` and ``splits`` are the settings that ``pattern`` stands for.  If the vocabulary
    marks the ends of words, each match of the pattern must end with a space, which is that mark.
    """
    settings = json.loads(tokenizer.to_str())
    model = settings["model"]
    odd = ("dropout", "unk_token", "continuing_subword_prefix", "fuse_unk", "byte_fallback", "ignore_merges")
    if settings["normalizer"] != normalizer or settings["pre_tokenizer"] != splits or model["type"] != "BPE":
        return None
    if any(map(model.get, odd)) or not all(t["special"] for t in settings["added_tokens"]):
        return None
    ranks = _ranks(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")
    return ranks and tiktoken.Encoding("ranked", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def _ranks(vocabulary: dict[str, int], merges: list[list[str]], word_end: str) -> dict[bytes, int] | None:
    """The bytes and the id of each token, or None if the ids don't tell the merges.

    An encoder by ranks joins any neighbours whose bytes are a token, the smallest id first.  It
    makes the same merges if every token, put together from tokens with smaller ids, comes
    from the two parts that its own merge names.
    """
    parts = {letter: bytes([byte]) for letter, byte in byte_level_letters().items()}
    parts |= {letter + word_end: byte + b" " for letter, byte in parts.items() if word_end}
    if not parts.keys() <= vocabulary.keys():
        return None
    ranks, last = {byte: vocabulary[letter] for letter, byte in parts.items()}, max(map(vocabulary.get, parts))
    for first, second in merges:
        token, rank = parts[first] + parts[second], vocabulary[first + second]
        if rank <= last or token in ranks or _merged(token, ranks) != [parts[first], parts[second]]:
            return None
        parts[first + second], ranks[token], last = token, rank, rank
    return ranks


def _merged(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """What is left of the bytes of ``token`` when no neighbours can be joined any more."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        found = [ranks.get(a + b, inf) for a, b in pairwise(parts)]
        place = found.index(min(found))
        if found[place] == inf:
            break
        parts[place : place + 2] = [parts[place] + parts[place + 1]]
    return parts

"""Pack tokenised documents into fixed-length sequences with little padding.

Documents are cut into pieces of the sequence length.  What is left of each goes first-fit
decreasing into the sequences of its randomised group of documents, found by descending a
tournament tree of free capacities.  A null or empty text is its end mark alone.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from payrecon.llm.merges import ranked

SEQUENCE_TOKENS = 2048
END_ID = 1
END_BYTES = END_ID.to_bytes(4, "little")
DOCUMENTS_PER_GROUP = 4096
#: Words whose ids a task remembers; it starts anew when there are more.
REMEMBERED_WORDS = 1_000_000
_SEPARATORS = re.compile("[\x1c-\x1f]")
_BEYOND_LATIN_1 = re.compile("[^\x00-\xff]")
#: Settings of a tokenizer that lower-cases, drops white space and cuts words from marks and digits.
LOWER_CASE = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}
    ],
}
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_SPLITS = {
    "type": "Sequence",
    "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": WORD_PATTERN}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    ],
}


def _latin_1(kind: str) -> str:
    return "".join(c for c in map(chr, range(256)) if unicodedata.category(c)[0] == kind)


_LETTERS, _DIGITS, _SPACES = _latin_1("L"), _latin_1("N"), r"\t-\r\x85\xa0"
_MARKS = rf"[^{_LETTERS}{_DIGITS}{_SPACES}\x20]"
#: What that pattern finds in lower-case Latin-1 texts besides words, and white space other than the space.  The search is
#: fast because one set holds all first characters.
_APART = re.compile(
    rf"[^{_LETTERS}\x20](?:(?<=')(?:s|t|re|ve|m|ll|d)|(?<={_MARKS}){_MARKS}*|(?<=[{_SPACES}])[{_SPACES}]*|)"
)
PIECE_COLUMNS = (
    "doc_id {id}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


class WordTokenizer:
    """Ids, as little-endian 32-bit numbers, from a tokenizer that drops white space.

    Such a tokenizer joins nothing across white space, and it lower-cases.  So the ids of a text
    are those of its words in order.  Latin-1 words are encoded by ranks, others by the tokenizer
    itself, which is slower.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        if ids("One  TWO,\n") != [*ids("one"), *ids("two"), *ids(",")]:
            raise ValueError(f"{path} keeps case or white space, so the ids of a text are not those of its words")
        self.ranked = ranked(self.tokenizer, LOWER_CASE, WORD_SPLITS, r"\S+ ")
        self.words: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        """The ids of the whole text and the end mark."""
        text = text or ""
        if self._has_ranks(text):
            return self._by_ranks(text) + END_BYTES
        # str.split() also cuts at the separators U+001C to U+001F, which are no white space
        words = text.split(" ") if _SEPARATORS.search(text) else text.split()
        runs = groupby(words, self._has_ranks)
        return b"".join([*(self._by_ranks(" ".join(run)) if plain else self._by_word([*run]) for plain, run in runs), END_BYTES])

    def _has_ranks(self, text: str) -> bool:
        return self.ranked is not None and (text.isascii() or not _BEYOND_LATIN_1.search(text))

    def _by_ranks(self, text: str) -> bytes:
        # every word, mark and digit gets a space behind it, which stands for its end
        apart = _APART.sub(r" \g<0> ", text.lower()) + " "
        return np.array(self.ranked.encode_ordinary(apart), "<u4").tobytes()

    def _by_word(self, words: list[str]) -> bytes:
        if new := {w for w in words if w not in self.words}:
            if len(self.words) + len(new) > REMEMBERED_WORDS:
                self.words, new = {}, set(words)
            new = sorted(new)
            for word, encoded in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
                self.words[word] = np.array(encoded.ids, "<u4").tobytes()
        return b"".join(map(self.words.__getitem__, words))


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer a worker process, so that tasks share the words it remembers."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path)


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece; longer pieces go first, each into the first bin with room.

    ``free`` is a complete binary tree whose leaves are the bins' free capacities and whose
    inner nodes hold the larger of their two children, so a bin is found in log(bins) steps.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    free = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            if free[node] < length:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - free[node]
        free[node] -= length
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def cut(df: DataFrame, tokenizer_path: str, text: str = "text", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of each document: start, length, CRC-32 of its ids, and of all the document's ids."""
    id_type = dict(df.dtypes)["doc_id"]

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(tokenizer_path)
        for batch in batches:
            out = []
            for doc_id, value in zip(batch["doc_id"], batch["text"]):
                ids = tokenizer.encode(value)
                document_crc32 = zlib.crc32(ids)
                for start in range(0, len(ids) // 4, capacity):
                    piece = ids[4 * start : 4 * (start + capacity)]
                    out.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, document_crc32))
            yield pd.DataFrame(out, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "document_crc32"])

    schema = f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, document_crc32 long"
    return df.select("doc_id", F.col(text).cast("string").alias("text")).mapInPandas(pieces, schema)


def pack(pieces: DataFrame, groups: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place pieces into sequences; the documents are dealt at random into ``groups`` packed apart."""
    schema = PIECE_COLUMNS.format(id=dict(pieces.dtypes)["doc_id"])
    # values of the document alone, so that a task that runs again deals its pieces to the same groups
    seed = F.xxhash64("doc_id", "document_crc32", "doc_tokens")

    def place(group: pd.DataFrame) -> pd.DataFrame:
        order = ["length", "ids_crc32", "doc_id", "start", "document_crc32"]
        group = group.sort_values(order, ascending=False, ignore_index=True)
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), capacity)
        group["sequence_id"], group["offset"] = group["group"].astype("int64") * (1 << 32) + bins, offsets
        return group.drop(columns=["group", "document_crc32"])

    return pieces.withColumn("group", F.pmod(seed, F.lit(groups))).groupBy("group").applyInPandas(place, schema)


def pack_documents(
    df: DataFrame, tokenizer_path: str, text: str = "text", documents_per_group: int = DOCUMENTS_PER_GROUP
) -> DataFrame:
    """Tokenise, cut and pack a table with ``doc_id`` and a text; other columns are not read."""
    groups = max(1, -(-df.count() // documents_per_group))
    return pack(cut(df, tokenizer_path, text), groups)

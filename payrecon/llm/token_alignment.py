"""How the tokens of two tokenizers correspond, text by text.

Both tokenizers cut the same bytes.  Where their cuts coincide a group ends, and two tokens are
linked if they share bytes.  Tokens are placed by their own bytes; where a SentencePiece token
holds part of a character, the spans that the model reports give the cuts between characters.
``link_counts`` also tells, for every text, how common its links are in the whole table: texts are stored in blocks that list their distinct links once, so that only these lists
are counted and joined back.

A text that is null or empty, or that a tokenizer doesn't give back byte by byte (one that
folds or replaces characters), has no tokens here.  Rows with equal or null ids stay apart.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from payrecon.llm.byte_bpe import PATTERN
from payrecon.llm.common import stored
from payrecon.llm.merges import byte_level_letters, ranked

#: Texts are tokenised together up to this many characters, and share a block up to this many.
BATCH_CHARS, BLOCK_CHARS = 1_000_000, 24_000_000
#: Settings of a byte-level tokenizer that cuts texts by the usual pattern.
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


class Alignment(NamedTuple):
    """Ids of both tokenizers, the byte where each token ends, the ends that they share, and all ends."""

    a_ids: np.ndarray
    a_ends: np.ndarray
    b_ids: np.ndarray
    b_ends: np.ndarray
    shared: np.ndarray
    cuts: np.ndarray

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each pair of tokens with common bytes: one pair ends at every cut."""
        return self.a_ids[np.searchsorted(self.a_ends, self.cuts)], self.b_ids[np.searchsorted(self.b_ends, self.cuts)]


def _holds_part(token: bytes) -> bool:
    """Whether a token starts or ends within a character."""
    try:
        token.decode()
    except UnicodeDecodeError:
        return True
    return False


class Aligner:
    """Aligns a byte-level tokenizer (``tokenizers``) with a SentencePiece model that puts a space before the text."""

    def __init__(self, a_path: str, b_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a, self.b = Tokenizer.from_file(a_path), sentencepiece.SentencePieceProcessor(model_file=b_path)
        self.a.encode_special_tokens = True
        self.a_ranked = ranked(self.a, None, BYTE_LEVEL, PATTERN)
        letters, vocabulary = byte_level_letters(), self.a.get_vocab(with_added_tokens=False)
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(map(letters.__getitem__, token))
        pieces = [(self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(len(self.b))]
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if fallback else p.replace("▁", " ").encode() for p, fallback in pieces]
        self.b_partial = np.array([*map(_holds_part, self.b_bytes)])
        self.a_lengths, self.b_lengths = (np.array([*map(len, t)]) for t in (self.a_bytes, self.b_bytes))
        # ids as text, followed by each of the marks that may come next
        self.written = [f"{i}{mark}" for i in range(max(len(self.a_bytes), len(self.b_bytes))) for mark in ",|;"]

    def align(self, texts: list[str]) -> Iterator[Alignment | None]:
        """The alignment of each text, None for one without tokens."""
        for text, a, b_ids in zip(texts, self._a_ids(texts), self.b.encode(texts, return_type="numpy", num_threads=1)):
            whole = (" " + text).encode()
            a_ids = np.fromiter(a, np.int64, len(a))
            if not text or not self._gives_back(a_ids, whole):
                yield None
            elif b"".join(map(self.b_bytes.__getitem__, b_ids.tolist())) != whole:
                yield None
            else:
                a_ends, b_ends = np.cumsum(self.a_lengths[a_ids]), np.cumsum(self.b_lengths[b_ids])
                # a token of whole characters is as long as its span, so spans are only asked for where one isn't
                if self.b_partial[b_ids].any():
                    b_ends = self._piece_ends(text, self.b_partial[b_ids], b_ends)
                ends = np.zeros(len(whole) + 1, np.int8)
                ends[a_ends] += 1
                ends[b_ends] += 1
                yield Alignment(a_ids, a_ends, b_ids, b_ends, np.flatnonzero(ends == 2), np.flatnonzero(ends))

    def _a_ids(self, texts: list[str]) -> Iterator[list[int]]:
        if self.a_ranked:
            return (self.a_ranked.encode_ordinary(" " + t) for t in texts)
        return (found.ids for found in self.a.encode_batch_fast([" " + t for t in texts], add_special_tokens=False))

    def _gives_back(self, a_ids: np.ndarray, whole: bytes) -> bool:
        # without a normaliser a byte-level tokenizer changes no byte, but it may leave out unknown ones
        if self.a.normalizer is None:
            return self.a_lengths[a_ids].sum() == len(whole)
        return b"".join(map(self.a_bytes.__getitem__, a_ids.tolist())) == whole

    def _piece_ends(self, text: str, partial: np.ndarray, own: np.ndarray) -> np.ndarray:
        spans = np.array([piece.end for piece in self.b.encode(text, return_type="proto").pieces])
        return np.where(partial, own, spans + 1)

    def groups(self, found: Alignment) -> str:
        """The groups of an alignment: ``a1,a2|b1;a3|b2,b3``."""
        a_group, b_group = (np.searchsorted(found.shared, ends) for ends in (found.a_ends, found.b_ends))
        a_sizes, b_sizes = (np.bincount(g, minlength=len(found.shared)) for g in (a_group, b_group))
        keys = np.empty(len(a_group) + len(b_group), np.int64)
        keys[np.arange(len(a_group)) + (np.cumsum(b_sizes) - b_sizes)[a_group]] = (
            3 * found.a_ids + np.append(a_group[1:] != a_group[:-1], True)
        )
        keys[np.arange(len(b_group)) + np.cumsum(a_sizes)[b_group]] = (
            3 * found.b_ids.astype(np.int64) + 2 * np.append(b_group[1:] != b_group[:-1], True)
        )
        return "".join(map(self.written.__getitem__, keys.tolist()))[:-1]


@lru_cache(maxsize=1)
def _aligner(a_path: str, b_path: str) -> Aligner:
    """One for each worker process."""
    return Aligner(a_path, b_path)


def _in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of consecutive rows, up to BATCH_CHARS unless one text is longer."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"].to_pylist()):
            ids.append(doc_id)
            texts.append(text or "")
            size += len(texts[-1])
            if size >= BATCH_CHARS:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _rows(df: DataFrame, text: str) -> tuple[DataFrame, str]:
    return df.select("doc_id", F.col(text).cast("string").alias("text")), dict(df.dtypes)["doc_id"]


def align_texts(df: DataFrame, a_path: str, b_path: str, text: str = "text") -> DataFrame:
    """Per text: ``doc_id``, the ids and byte ends of both tokenizers, and ``groups`` as text."""
    rows, id_type = _rows(df, text)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(a_path, b_path)
        for ids, texts in _in_batches(batches):
            found = [f and (*f[:4], aligner.groups(f)) for f in aligner.align(texts)]
            columns = [*zip(*(f or ([], [], [], [], "") for f in found))]
            ends = pa.list_(pa.int64())
            arrays = [pa.array([i.as_py() for i in ids], ids[0].type), *(pa.array(c, ends) for c in columns[:4]), pa.array(columns[4])]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "a_ids", "a_ends", "b_ids", "b_ends", "groups"])

    arrays = ", ".join(f"{c} array<long>" for c in ("a_ids", "a_ends", "b_ids", "b_ends"))
    return rows.mapInArrow(align, f"doc_id {id_type}, {arrays}, groups string")


def _blocks(rows: DataFrame, id_type: str, a_path: str, b_path: str, block_chars: int) -> DataFrame:
    """One row per text with its distinct links, as places in the list that its block's first row holds."""
    fixed = [("block", pa.int64()), *[(c, pa.int64()) for c in COUNTS], ("groups_sha256", pa.string()),
             ("places", pa.binary()), ("times", pa.binary()), ("pairs", pa.list_(pa.int64())), ("holders", pa.list_(pa.int64()))]

    def describe(aligner: Aligner, found: Alignment | None) -> tuple[tuple, np.ndarray, np.ndarray]:
        if found is None:
            return (0, 0, 0, 0, ""), np.empty(0, np.int64), np.empty(0, np.int64)
        a, b = found.links()
        digest = hashlib.sha256(aligner.groups(found).encode()).hexdigest()
        pairs, times = np.unique(a.astype(np.int64) << 32 | b, return_counts=True)
        return (len(found.a_ids), len(found.b_ids), len(found.shared), len(a), digest), pairs, times

    def block_rows(block: int, ids: list, texts: list[tuple]) -> pa.RecordBatch:
        figures, pairs, times = zip(*texts)
        distinct, places, holders = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
        parts = np.split(places.astype("<i4"), np.cumsum([len(p) for p in pairs])[:-1])
        rest = [None] * (len(ids) - 1)
        columns = [[block] * len(ids), *zip(*figures), [p.tobytes() for p in parts], [t.astype("<i4").tobytes() for t in times],
                   [distinct, *rest], [holders, *rest]]
        arrays = [pa.array(c, kind) for c, (_, kind) in zip(columns, fixed)]
        return pa.RecordBatch.from_arrays([*arrays, pa.array([i.as_py() for i in ids], ids[0].type)], [*[n for n, _ in fixed], "doc_id"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = _aligner(a_path, b_path), TaskContext.get().partitionId() << 32
        ids, found, size = [], [], 0
        for some_ids, texts in _in_batches(batches):
            ids += some_ids
            found += [describe(aligner, f) for f in aligner.align(texts)]
            size += sum(map(len, texts))
            if size >= block_chars:
                yield block_rows(block, ids, found)
                block, ids, found, size = block + 1, [], [], 0
        if ids:
            yield block_rows(block, ids, found)

    counts = ", ".join(f"{c} long" for c in COUNTS)
    return rows.mapInArrow(run, f"block long, {counts}, groups_sha256 string, places binary, times binary, "
                                f"pairs array<long>, holders array<long>, doc_id {id_type}")


def link_counts(df: DataFrame, a_path: str, b_path: str, text: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Per text, its numbers of tokens, groups and links, and how common its links are in the table.

    A pair of ids counts once for every text that holds it linked.  ``n_best`` is the number of
    links whose count no other pair with the same first id exceeds, ``count_sum`` the sum of the counts over all
    links, and ``groups_sha256`` the digest of the groups as text (empty without tokens).
    """
    rows, id_type = _rows(df, text)
    blocks = stored(_blocks(rows, id_type, a_path, b_path, block_chars), "alignments")
    listed = blocks.where("pairs is not null").select(
        F.col("block").alias("in_block"), F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "link")
    ).select("in_block", "place", F.col("link.pairs").alias("pair"), F.col("link.holders").alias("holders"))
    same_a = Window.partitionBy(F.shiftright("pair", 32))
    counts = listed.groupBy("pair").agg(F.sum("holders").alias("count"))
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(same_a))
    known = listed.drop("holders").join(counts, "pair").drop("pair")
    kept = ["doc_id", *COUNTS, "groups_sha256"]

    def look_up(texts: pa.Table, links: pa.Table) -> pa.Table:
        count, best = np.zeros(len(links), np.int64), np.zeros(len(links), np.int64)
        at = links["place"].to_numpy()
        count[at], best[at] = links["count"].to_numpy(), links["best"].to_numpy()
        places, times = (np.frombuffer(b"".join(texts[c].to_pylist()), "<i4") for c in ("places", "times"))
        ends = np.cumsum([len(p) // 4 for p in texts["places"].to_pylist()])
        found = texts.select(kept)
        for name, value in (("n_best", best), ("count_sum", count)):
            sums = np.append(0, np.cumsum(value[places] * times.astype(np.int64)))[np.append(0, ends)]
            found = found.append_column(name, pa.array(np.diff(sums)))
        return found

    types = f"doc_id {id_type}, {', '.join(f'{c} long' for c in COUNTS)}, groups_sha256 string, n_best long, count_sum long"
    texts = blocks.select("block", *kept, "places", "times")
    return texts.groupBy("block").cogroup(known.groupBy("in_block")).applyInArrow(look_up, types)

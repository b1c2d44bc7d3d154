"""Byte-level BPE encoding and decoding of a table, with one merge run per distinct word.

``encode`` cuts every text into words, shuffles the distinct ones of the whole table so that
each is encoded once, and joins their ids back to the texts.  To keep the shuffles small, texts
travel in blocks: a block lists its distinct words, packed in buckets, and its texts hold only
places in that list.  ``decode`` looks ids up in the table of token bytes.
"""

from __future__ import annotations

import base64
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A block ends with the text that takes it past this many characters.
BLOCK_CHARS = 12_000_000
#: Equal words of all blocks meet in one of these.
BUCKETS = 512
#: Words of a bucket whose ids a task remembers; it starts anew when there are more.
REMEMBERED_WORDS = 1_000_000
#: So many rows are worked on at a time, so that a task holds few texts beside the batches that it gets.
PART_ROWS = 500
#: Where a cut before a space could part white space that the split pattern keeps together.
_UNCUT = regex.compile(r"\0|\s (?:\s|$)")


def read_ranks(path: str) -> dict[bytes, int]:
    """The token-byte table: bytes of each token and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> pa.Array:
    """The bytes of each token, at the place of its id."""
    tokens = {rank: token for token, rank in read_ranks(path).items()}
    return pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.binary())


def cut_words(text: str) -> list[str]:
    """Parts of a text that the split pattern never joins: from one space to the next, as a rule."""
    if _UNCUT.search(text):
        return regex.findall(PATTERN, text)
    return text.replace(" ", "\0 ").split("\0")


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers, the bytes of equal weight together, compressed."""
    return zstandard.compress(numbers.astype("<u4").view("u1").reshape(-1, 4).T.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), "u1").reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[at : at + PART_ROWS] for batch in batches for at in range(0, batch.num_rows, PART_ROWS))


def _blocks(
    batches: Iterator[pa.RecordBatch], pack: Callable[[np.ndarray], bytes | None]
) -> Iterator[tuple[int, dict[str, int], pa.Array, list[bytes | None]]]:
    """(block, places of its distinct words so far, ids of some documents, their packed places) in the table's order."""
    block, size = TaskContext.get().partitionId() << 32, 0
    # a word gets the next place at its first use, which is the same each time the table is read
    places: dict[str, int] = defaultdict(count().__next__)
    for part in _parts(batches):
        packed, start = [], 0
        for end, text in enumerate(part["text"].to_pylist(), 1):
            found = cut_words(text or "")
            packed.append(pack(np.fromiter(map(places.__getitem__, found), "<u4", len(found))))
            size += len(text or "")
            if size >= BLOCK_CHARS:
                yield block, places, part["doc_id"][start:end], packed
                block, places, packed, start, size = block + 1, defaultdict(count().__next__), [], end, 0
        if packed:
            yield block, places, part["doc_id"][start:], packed


def _buckets(places: dict[str, int]) -> Iterator[tuple[int, bytes, bytes]]:
    """(bucket, places, words) of a block's words; no UTF-8 text holds the byte between two words."""
    words = [word.encode() for word in places]
    bucket = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % BUCKETS
    order = np.argsort(bucket, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
        listed = b"\xff".join(map(words.__getitem__, part.tolist()))
        yield int(bucket[part[0]]), _pack(np.diff(part, prepend=0)), zstandard.compress(listed, 3)


def _encoded(batches: Iterator[pa.RecordBatch], merge: Callable[[str], list[int]]) -> Iterator[pa.RecordBatch]:
    """The packed ids of listed words and how many each has; only the words of one bucket are remembered at a time."""
    last, known = None, {}
    for part in _parts(batches):
        lengths, ids = [], []
        for bucket, packed in zip(part["bucket"].to_pylist(), part["words"].to_pylist()):
            words = zstandard.decompress(packed).split(b"\xff")
            if bucket != last or len(known) > REMEMBERED_WORDS:
                last, known = bucket, {}
            for word in words:
                if word not in known:
                    known[word] = np.array(merge(word.decode()), "<u4").tobytes()
            found = [*map(known.__getitem__, words)]
            lengths.append(_pack(np.fromiter(map(len, found), np.int64, len(found)) // 4))
            ids.append(_pack(np.frombuffer(b"".join(found), "<u4")))
        yield pa.record_batch({"block": part["block"], "places": part["places"], "lengths": lengths, "ids": ids})


def encode(df: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """One row per document: its other columns' ``doc_id`` and ``ids``, the token ids in order.

    The table is read twice and must give the same rows in the same order each time, as files
    do.  A null or empty text has no ids.  Rows with equal or null ``doc_id`` stay apart.
    """
    rows = df.select("doc_id", F.col(text).cast("string").alias("text"))
    id_type = dict(rows.dtypes)["doc_id"]

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, parts in groupby(_blocks(batches, lambda _: None), itemgetter(0)):
            for _, places, _, _ in parts:
                pass
            bucket, at, words = zip(*_buckets(places))
            columns = {"bucket": pa.array(bucket, pa.int32()), "places": pa.array(at, pa.binary())}
            columns |= {"words": pa.array(words, pa.binary()), "block": pa.array([block] * len(bucket), pa.int64())}
            yield pa.record_batch(columns)

    def place_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, doc_ids, packed in _blocks(batches, _pack):
            yield pa.record_batch({"block": pa.array([block] * len(packed)), "doc_id": doc_ids, "places": packed})

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encoded(batches, _encoding(ranks_path).encode_ordinary)

    def reassemble(words: pa.Table, documents: pa.Table) -> pa.Table:
        # Arrow keeps what earlier tasks of this process have freed
        pa.default_memory_pool().release_unused()
        at, length, ids = (
            np.concatenate([f(_unpack(p)) for p in words[c].to_pylist()]).astype(np.int64)
            for c, f in (("places", np.cumsum), ("lengths", np.asarray), ("ids", np.asarray))
        )
        starts, lengths = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        starts[at], lengths[at] = np.cumsum(length) - length, length
        lists = []
        for part in _parts(documents.to_batches()):
            found = []
            for places in map(_unpack, part["places"].to_pylist()):
                sizes = lengths[places]
                shift = starts[places] - (np.cumsum(sizes) - sizes)
                found.append(ids[np.repeat(shift, sizes) + np.arange(sizes.sum())].astype(np.int32))
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            lists.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found))))
        return pa.table({"doc_id": documents["doc_id"], "ids": pa.chunked_array(lists)})

    # equal words meet in one task, one bucket after the other; each comes once per block, however frequent
    listed = rows.mapInArrow(list_words, "bucket int, places binary, words binary, block long")
    met = listed.repartition("bucket").sortWithinPartitions("bucket")
    known = met.mapInArrow(encode_words, "block long, places binary, lengths binary, ids binary")
    placed = rows.mapInArrow(place_words, f"block long, doc_id {id_type}, places binary")
    return (
        known.groupBy("block")
        .cogroup(placed.groupBy("block"))
        .applyInArrow(reassemble, f"doc_id {id_type}, ids array<int>")
    )


def decode(df: DataFrame, ranks_path: str, ids: str = "ids") -> DataFrame:
    """``df`` with ``decoded``, the bytes of its token ids; null ids give null."""

    def joined(lists: pa.Array) -> pa.Array:
        lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        ends = pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32))
        tokens = _token_bytes(ranks_path).take(lists.flatten())
        found = pc.binary_join(pa.ListArray.from_arrays(ends, tokens), b"")
        return pc.if_else(lists.is_null(), pa.scalar(None, pa.binary()), found)

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            pa.default_memory_pool().release_unused()
            for at in range(0, len(lists), PART_ROWS):
                yield joined(lists[at : at + PART_ROWS])

    return df.withColumn("decoded", decoded(ids))

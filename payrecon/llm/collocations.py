"""Phrases whose words stand together more often than their parts would suggest.

Frequent phrases are mined relationally, one length after the other.  The occurrence relation
says which frequent phrase starts at each position; it is stored in blocks, sorted by piece and
position.  A longer phrase is the join of two occurrences at adjacent positions of a piece.
Each round counts these pairs over the whole table, keeps the frequent ones, and joins them back
to the blocks, so that only frequent phrases are extended.

A piece is the text between two punctuation marks or line breaks, and phrases never cross one.
Everything is counted per language.  A null text has no words, a null language counts as
``und``, and repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrecon.llm.common import persisted, stored

UNDETERMINED = "und"
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
#: Stands for the end of a piece among words; no UTF-8 text holds this byte.
END = b"\xff"
#: A block ends with the text that takes it past this many words.
BLOCK_WORDS = 4_000_000
#: Bits that number the blocks of a task (one per language, and more for many words), and the groups of a block.
BLOCK_BITS, PLACE_BITS = 16, 27
LOWERED = bytes.maketrans(bytes(range(65, 91)) + PIECE_ENDS, bytes(range(97, 123)) + END * len(PIECE_ENDS))

BLOCK_TYPES = "block long, lang string, words array<string>, counts array<long>, codes binary"
RELATION_TYPES = "block long, codes binary, ids binary"


def split_words(text: str) -> list[bytes]:
    """The words of a text with A to Z in lower case, and ``END`` after every piece."""
    return (text.encode().translate(LOWERED) + END).replace(END, b" " + END + b" ").split()


def occurrence_blocks(df: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Blocks of one language: distinct words, their counts, and the word at every position.

    ``codes`` holds 32-bit numbers: the place of the word in ``words``, from 1, or 0 at the end
    of a piece.
    """

    def block_rows(number: int, found: dict[str, tuple[dict[bytes, int], list[np.ndarray]]]) -> pa.RecordBatch:
        rows = []
        if (number + len(found)) >> BLOCK_BITS != number >> BLOCK_BITS:
            raise ValueError(f"a task has texts in more than {1 << BLOCK_BITS} blocks; use smaller partitions")
        for lang, (places, parts) in found.items():
            codes = np.concatenate(parts)
            counts = np.bincount(codes, minlength=len(places))[1:]
            words = [w.decode() for w in places if w != END]
            rows.append({"block": number + len(rows), "lang": lang, "words": words, "counts": counts,
                         "codes": codes.astype("<i4").tobytes()})
        return pa.RecordBatch.from_pylist(rows, schema)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def empty() -> tuple[dict[bytes, int], list[np.ndarray]]:
            places = defaultdict(count().__next__)
            places[END]
            return places, []

        found, size, number = defaultdict(empty), 0, TaskContext.get().partitionId() << BLOCK_BITS
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                words = split_words(text)
                places, parts = found[lang]
                parts.append(np.fromiter(map(places.__getitem__, words), np.int32, len(words)))
                size += len(words)
                if size >= block_words:
                    yield block_rows(number, found)
                    found, size, number = defaultdict(empty), 0, number + len(found)
        if found:
            yield block_rows(number, found)

    schema = pa.schema([("block", pa.int64()), ("lang", pa.string()), ("words", pa.list_(pa.string())),
                        ("counts", pa.list_(pa.int64())), ("codes", pa.binary())])
    return df.where("text is not null").mapInArrow(collect, BLOCK_TYPES)


def adjacent(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Positions whose occurrence is followed by another, and the distinct pairs that these form.

    Returns the positions, the place of each one's pair among the distinct pairs, the pairs
    (left code in the upper half) and their counts.
    """
    at = np.flatnonzero((codes[:-1] > 0) & (codes[1:] > 0))
    joined = codes[at].astype(np.int64) << 32 | codes[at + 1]
    pairs, places, counts = np.unique(joined, return_inverse=True, return_counts=True)
    return at, places, pairs, counts


def _kept(previous: DataFrame, frequent: DataFrame, places_of: Callable[[np.ndarray], tuple]) -> DataFrame:
    """The relation of frequent groups; ``places_of`` gives positions and the group's place at each."""

    def keep(blocks: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for block, packed in zip(blocks["block"], blocks["codes"]):
            old = np.frombuffer(packed, "<i4")
            at, places = places_of(old)
            new_code = np.zeros(places.max(initial=0) + 1, np.int32)
            new_code[groups["place"].to_numpy()] = np.arange(1, len(groups) + 1)
            codes = np.zeros(len(old), "<i4")
            codes[at] = new_code[places]
            rows.append((block, codes.tobytes(), groups["id"].to_numpy("<i8").tobytes()))
        return pd.DataFrame(rows, columns=["block", "codes", "ids"])

    return (
        previous.select("block", "codes").groupBy("block")
        .cogroup(frequent.select(F.col("block").alias("in_block"), "place", "id").groupBy("in_block"))
        .applyInPandas(keep, RELATION_TYPES)
    )


def _word_places(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.flatnonzero(codes)
    return at, codes[at] - 1


def _pair_places(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return adjacent(codes)[:2]


def extensions(relation: DataFrame) -> DataFrame:
    """Per block, every distinct pair of groups at adjacent positions: ``left``, ``right``, ``n`` and its place."""

    def join_next(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed, packed_ids in zip(*(batch[c].to_pylist() for c in ("block", "codes", "ids"))):
                _, _, pairs, counts = adjacent(np.frombuffer(packed, "<i4"))
                ids = np.frombuffer(packed_ids, "<i8")
                left, right = ids[(pairs >> 32) - 1], ids[(pairs & 0xFFFFFFFF) - 1]
                for start in range(0, len(pairs), 100_000):
                    part = slice(start, start + 100_000)
                    places = np.arange(start, start + len(left[part]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(places), block)), *map(pa.array, (places, left[part], right[part], counts[part]))],
                        ["block", "place", "left", "right", "n"],
                    )

    return relation.mapInArrow(join_next, "block long, place long, left long, right long, n long")


def _number() -> Column:
    """A number for every listing of a group in a block."""
    return F.shiftleft("block", PLACE_BITS) + F.col("place")


def _members(listed: DataFrame, keys: Sequence[str], min_count: int) -> DataFrame:
    """The listings of frequent groups: ``block``, ``place`` and the ``id`` of the group.

    Counting and keeping the frequent ones share one shuffle.  A group is numbered by its first
    listing; that row alone also holds the group's keys and its count ``a``.
    """
    group = Window.partitionBy(*keys)
    counted = listed.select("*", F.sum("n").over(group).alias("a"), F.min(_number()).over(group).alias("id"))
    first = _number() == F.col("id")
    return counted.where(F.col("a") >= min_count).select(
        "block", "place", "id", *[F.when(first, F.col(c)).alias(c) for c in (*keys, "a")]
    )


def frequent_phrases(df: DataFrame, max_words: int = 3, min_count: int = 10, text: str = "text", lang: str = "lang",
                     block_words: int = BLOCK_WORDS) -> list[DataFrame]:
    """Phrases of 1, 2, ... ``max_words`` words that occur ``min_count`` times or more, one table per length.

    Columns: ``id``, ``lang``, ``words``, ``a`` (occurrences), ``heads`` and ``tails`` (occurrences of
    the phrase's first and last 1, 2, ... words), ``left`` and ``right`` (ids of the phrases without the
    last and without the first word), and ``n``, all words of the language.
    """
    texts = df.select(
        F.coalesce(F.col(lang).cast("string"), F.lit(UNDETERMINED)).alias("lang"), F.col(text).cast("string").alias("text")
    )
    blocks = stored(occurrence_blocks(texts, block_words), "occurrences")
    listed = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "word")).select(
        "block", "lang", F.col("place").cast("long").alias("place"), F.col("word.words").alias("word"),
        F.col("word.counts").alias("n"),
    )
    total = F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda x, y: x + y)).alias("n")
    members, none = stored(_members(listed, ["lang", "word"], min_count), "members"), F.array().cast("array<bigint>")
    words = members.where("a is not null").join(blocks.groupBy("lang").agg(total), "lang").select(
        "id", "lang", F.array("word").alias("words"), "a", none.alias("heads"), none.alias("tails"),
        F.lit(None).cast("long").alias("left"), F.lit(None).cast("long").alias("right"), "n",
    )
    levels, relation = [words], _kept(blocks, members, _word_places)
    for length in range(2, max_words + 1):
        relation = stored(relation, "occurrences")
        listed = extensions(relation)
        if length < max_words:
            members = stored(_members(listed, ["left", "right"], min_count), "members")
            groups = members.where("a is not null").select("id", "left", "right", "a")
            relation = _kept(relation, members, _pair_places)
        else:
            counted = listed.groupBy("left", "right").agg(F.sum("n").alias("a"), F.min(_number()).alias("id"))
            groups = persisted(counted.where(F.col("a") >= min_count))
        levels.append(_described(groups, levels[-1]))
    return levels


def _described(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """Frequent groups with the words and counts that follow from their two parts."""
    left = parts.select(F.col("id").alias("left"), "lang", "n", F.col("words").alias("_words"),
                        F.array_append("heads", F.col("a")).alias("heads"))
    right = parts.select(F.col("id").alias("right"), F.element_at("words", -1).alias("_last"),
                         F.array_append("tails", F.col("a")).alias("tails"))
    return pairs.join(left, "left").join(right, "right").select(
        "id", "lang", F.array_append("_words", F.col("_last")).alias("words"), "a", "heads", "tails", "left", "right", "n"
    )


def weakest_cut() -> Column:
    """The cut of a phrase in two with the lowest score, the earliest of equal ones: score, k, l and r.

    The score is a million times the squared count of the phrase, divided by the counts of both
    parts and rounded down; decimals keep it exact.
    """
    exact = "decimal(19,0)"
    square = F.col("a").cast(exact) * F.col("a").cast(exact) * F.lit(1_000_000).cast("decimal(7,0)")

    def cut(head: Column, k: Column) -> Column:
        tail = F.element_at("tails", (-k - 1).cast("int"))
        score = F.call_function("div", square, head.cast(exact) * tail.cast(exact))
        return F.struct(score.alias("score"), k.alias("k"), head.alias("l"), tail.alias("r"))

    return F.array_min(F.transform("heads", cut))


def collocations(df: DataFrame, max_words: int = 3, min_count: int = 10, covered_percent: int = 50, top: int = 2000,
                 **columns) -> DataFrame:
    """The ``top`` phrases of each language by score: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase is left out if a longer frequent phrase that holds it occurs at least
    ``covered_percent`` as often.  Ties go to the more frequent phrase, then by the bytes of the text.
    """
    levels = frequent_phrases(df, max_words, min_count, **columns)
    found = []
    for phrases, longer in zip(levels[1:], [*levels[2:], None]):
        if longer is not None:
            # a phrase inside one that is longer by two words or more is also inside one that is longer by one
            inside = longer.select(F.explode(F.array("left", "right")).alias("id"), F.col("a").alias("longer"))
            phrases = phrases.join(inside.groupBy("id").agg(F.max("longer").alias("longer")), "id", "left").where(
                F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered_percent)
            )
        found.append(phrases.select("lang", "words", "a", "n", weakest_cut().alias("cut")))
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.unionByName(more)
    scored = phrases.select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = scored.withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

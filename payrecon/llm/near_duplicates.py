"""Near-duplicate documents: a Jaccard join on word shingles with signature trees.

Two documents link if the sets of their five-word shingles overlap by 75 % or more.

* Documents with equal sets become one representative before anything is compared.
* Representatives meet in groups that share a pair of minimum hashes.  With 32 such pairs, two
  documents at the threshold share none with a probability of 3e-12, and less above it.
* Signature trees thin out the groups: every node holds the combined bitmap of its documents'
  shingles and their range of sizes, and pairs of nodes that cannot reach the threshold, or are
  connected already, are left out.  Only sizes and bitmaps travel up to here.
* What remains falls into sets of documents that may be similar.  Most sets come from several
  hash pairs at once; each is compared exactly once, and only then are texts fetched.
* The first pass works on few of the hash pairs and connects most copies.  The second takes
  every group that still holds more than one component, and compares large ones block by block.

Only links that connect something are written, so many copies of one text give as many links,
not their square.  Texts without words have no shingles and link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrecon.llm.common import persisted, stored
from payrecon.llm.graph import connected_components

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BANDS, FIRST_BANDS = 32, 4
#: Documents, and shingles of them all, that one task compares at once; larger groups are compared in blocks.
BLOCK_DOCUMENTS = 1024
BLOCK_SHINGLES = 4_000_000
#: Parts that the copies of one text are dealt to when they get its representative.
COPY_SLICES = 256
BITMAP_BITS = 1024
FAN_OUT = 8
_RANDOM = np.random.default_rng(20_240_229)
_PERMUTATIONS = _RANDOM.integers(0, 1 << 63, (2 * BANDS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _RANDOM.integers(0, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; fewer words than a shingle are one together."""
    # bytes.lower() and bytes.split() know ASCII letters and white space only
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    windows = np.lib.stride_tricks.sliding_window_view(hashes, width)
    return np.unique(_mixed((windows * _PLACES[:width]).sum(axis=1, dtype=np.uint64) + np.uint64(width)))


def band_keys(found: np.ndarray) -> list[int]:
    """One key per band, a hash of two minimum hashes."""
    least = np.full(2 * BANDS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(found), 4096):
        np.minimum(least, (found[start : start + 4096] * _PERMUTATIONS).min(axis=1), out=least)
    band = np.arange(BANDS, dtype=np.uint64)
    keys = _mixed(_mixed(least[::2] + band) + least[1::2])
    # the lowest bits name the band, so that the first pass can tell its keys
    return ((keys & ~np.uint64(31)) | band).view(np.int64).tolist()


def bitmap(found: np.ndarray) -> bytes:
    """The shingles of a set, each as one of BITMAP_BITS bits."""
    bits = np.zeros(BITMAP_BITS, bool)
    bits[(found >> np.uint64(54)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    if 100 * min(len(a), len(b)) < SIMILAR_PERCENT * max(len(a), len(b)):
        return False
    common = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * common >= SIMILAR_PERCENT * (len(a) + len(b) - common)


class _Components:
    def __init__(self, labels: list):
        first: dict = {}
        self.parent = [first.setdefault(label, i) for i, label in enumerate(labels)]

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i


class SignatureTree:
    """Levels of nodes over documents in a given order, from single documents up to a few roots."""

    def __init__(self, bitmaps: list[bytes], sizes: np.ndarray, components: np.ndarray):
        bits = np.frombuffer(b"".join(bitmaps), np.uint64).reshape(len(bitmaps), -1)
        hidden = sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        level = {
            "bitmap": bits, "least": sizes, "most": sizes, "hidden": hidden, "first": components, "last": components
        }
        self.levels = [level]
        combine = {"bitmap": np.bitwise_or, "least": np.minimum, "first": np.minimum}
        while len(level["least"]) > FAN_OUT:
            starts = np.arange(0, len(level["least"]), FAN_OUT)
            level = {k: combine.get(k, np.maximum).reduceat(v, starts, axis=0) for k, v in level.items()}
            self.levels.append(level)

    def pairs(self) -> np.ndarray:
        """Pairs of documents from different components that may reach the threshold."""
        top = np.arange(len(self.levels[-1]["least"]))
        found = np.stack(np.triu_indices(len(top)), axis=1)
        for depth in range(len(self.levels) - 1, -1, -1):
            kept = [part[self._possible(depth, part)] for part in np.array_split(found, len(found) // 100_000 + 1)]
            found = np.concatenate(kept)
            if depth:
                below = len(self.levels[depth - 1]["least"])
                child = np.arange(FAN_OUT)
                a = (found[:, :1] * FAN_OUT + child)[:, :, None]
                b = (found[:, 1:] * FAN_OUT + child)[:, None, :]
                both = np.stack(np.broadcast_arrays(a, b), axis=-1).reshape(-1, 2)
                found = both[(both[:, 0] <= both[:, 1]) & (both[:, 1] < below)]
        return found[found[:, 0] != found[:, 1]]

    def _possible(self, depth: int, pairs: np.ndarray) -> np.ndarray:
        """Whether documents below two nodes can share enough shingles.

        Common shingles fill common bits, and each further one hides behind a bit of its own document.
        """
        a, b = ({k: v[side] for k, v in self.levels[depth].items()} for side in pairs.T)
        common = np.bitwise_count(a["bitmap"] & b["bitmap"]).sum(axis=1, dtype=np.int64)
        common = np.minimum(common + np.minimum(a["hidden"], b["hidden"]), np.minimum(a["most"], b["most"]))
        needed = SIMILAR_PERCENT * (a["least"] + b["least"])
        one = (a["first"] == a["last"]) & (b["first"] == b["last"]) & (a["first"] == b["first"])
        return ((100 + SIMILAR_PERCENT) * common >= needed) & ~one


def connecting_links(components: list, sets: list[np.ndarray]) -> list[tuple]:
    """(component, other component) for components of one group that similar documents connect."""
    joined, links = _Components(components), []

    def compare(i: int, j: int) -> None:
        a, b = joined.find(i), joined.find(j)
        if a != b and similar(sets[i], sets[j]):
            low, high = sorted((a, b), key=components.__getitem__)
            joined.parent[high] = low
            links.append(high)

    order = sorted(range(len(sets)), key=lambda i: (len(sets[i]), components[i]))
    for i, j in zip(order, order[1:]):
        compare(i, j)
    middle = order[len(order) // 2]
    for i in order:
        compare(i, middle)
    order.sort(key=lambda i: (joined.find(i), len(sets[i])))
    if joined.find(order[0]) != joined.find(order[-1]) and len(order) > 2:
        sizes, found = np.array([len(sets[i]) for i in order]), np.array([joined.find(i) for i in order])
        for a, b in SignatureTree([bitmap(sets[i]) for i in order], sizes, found).pairs().tolist():
            compare(order[a], order[b])
    # every merged component names the smallest one it ended in, which keeps the graph flat
    return [(components[i], components[joined.find(i)]) for i in links]


def possible_sets(bitmaps: list[bytes], sizes: np.ndarray, components: np.ndarray) -> list[np.ndarray]:
    """Places of the documents of one group that pairs of possibly similar ones hold together, set by set."""
    order = np.lexsort((sizes, components))
    a, b = order[SignatureTree([bitmaps[i] for i in order], sizes[order], components[order]).pairs()].T
    least, before = np.arange(len(order)), None
    while before is None or (least != before).any():
        before = least.copy()
        np.minimum.at(least, a, before[b])
        np.minimum.at(least, b, before[a])
        least = least[least]
    by_set = np.argsort(least, kind="stable")
    parts = np.split(by_set, np.flatnonzero(np.diff(least[by_set])) + 1)
    return [part for part in parts if len(part) > 1]


def _candidates(members: DataFrame, marks: DataFrame) -> DataFrame:
    """Sets of documents to compare, each once: its digest, and its documents with their components.

    ``members`` holds groups (key, part) of documents and their components so far.
    """

    def thin_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, group in groupby(rows, key=itemgetter(0, 1)):
            _, _, documents, components, sizes, bitmaps = zip(*group)
            if len(documents) < 2:
                continue
            documents, components = np.array(documents), np.array(components)
            for places in possible_sets(bitmaps, np.array(sizes), components):
                found = np.sort(documents[places])
                digest = xxhash.xxh3_128_digest(found.tobytes())
                columns = [pa.array([digest] * len(places)), pa.array(documents[places]), pa.array(components[places])]
                yield pa.RecordBatch.from_arrays(columns, ["together", "document", "component"])

    grouped = members.join(marks, "document").select("key", "part", "document", "component", "n_shingles", "bitmap")
    thinned = grouped.repartition("key", "part").sortWithinPartitions("key", "part")
    return thinned.mapInArrow(thin_out, "together binary, document long, component long").distinct()


def _compare(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) between the components that similar documents of one set connect."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, group in groupby(rows, key=itemgetter(0)):
            components, sets = zip(*((component, shingles(text)) for _, component, text in group))
            if links := connecting_links(components, sets):
                yield pa.RecordBatch.from_pydict({"a": [a for a, _ in links], "b": [b for _, b in links]})

    grouped = candidates.join(texts, "document").select("together", "component", "text")
    return grouped.repartition("together").sortWithinPartitions("together").mapInArrow(compare, "a long, b long")


def _groups(postings: DataFrame) -> DataFrame:
    """Members of the keys that hold two components or more, with the number of blocks of each key."""
    keys = postings.groupBy("key").agg(
        F.min("component").alias("lo"), F.max("component").alias("hi"),
        F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES).alias("full"),
    )
    return postings.join(keys.where("lo < hi").select("key", F.ceil("full").cast("int").alias("blocks")), "key")


def describe(df: DataFrame, text: str = "text") -> DataFrame:
    """doc_id, n_shingles, and of the set of shingles a digest, the bitmap and the band keys; no digest without shingles."""

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets],
                "digest": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "bitmap": [bitmap(s) for s in sets],
                "keys": [band_keys(s) if len(s) else [] for s in sets],
            })

    rows = df.where("doc_id IS NOT NULL").select("doc_id", F.col(text).cast("string").alias("text"))
    return rows.mapInPandas(described, "doc_id long, n_shingles long, digest binary, bitmap binary, keys array<long>")


def find_components(df: DataFrame, text: str = "text") -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links lead to, for every document.

    ``doc_id`` is a whole number that names one document.  Rows without one can't be linked and are left out.
    """
    described = stored(describe(df, text), "shingles")
    # copies of one text may be a large part of the table, so they meet in slices of their group
    slice_of = F.pmod(F.xxhash64("doc_id"), F.lit(COPY_SLICES)).alias("slice")
    copies = described.select("doc_id", "n_shingles", "digest", slice_of)
    slices = copies.where("digest IS NOT NULL").groupBy("digest", "slice").agg(F.min("doc_id").alias("document"))
    slices = persisted(slices)
    classes = persisted(slices.groupBy("digest").agg(F.min("document").alias("document")))
    named = slices.drop("document").join(classes, "digest")
    placed = copies.join(named, ["digest", "slice"], "left")
    first = described.join(classes.select("document"), F.col("doc_id") == F.col("document"), "left_semi")
    first = first.withColumnRenamed("doc_id", "document")
    marks = first.select("document", "bitmap")
    postings = first.select(F.explode("keys").alias("key"), "document", "n_shingles")
    groups = stored(_groups(postings.withColumn("component", F.col("document"))), "groups")

    # every key deals its documents anew, so that the blocks of one large group connect over several keys
    part = F.pmod(F.xxhash64("key", "document"), F.col("blocks")).cast("int")
    some = groups.where(F.col("key").bitwiseAND(31) < FIRST_BANDS).withColumn("part", part)
    compared = persisted(_candidates(some, marks))
    rows = df.select(F.col("doc_id").alias("document"), F.col(text).cast("string").alias("text"))
    known = persisted(connected_components(_compare(compared, rows)).withColumnRenamed("node", "document"))

    placed_again = groups.drop("component", "blocks").join(known, "document", "left")
    left = _groups(placed_again.withColumn("component", F.coalesce("component", "document"))).withColumn("own", part)
    # each two blocks of a group meet in one part, and each block meets itself
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = left.withColumn("other", other).withColumn(
        "part", F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")
    )
    new = _candidates(met, marks).join(compared.select("together").distinct(), "together", "left_anti")
    merged = connected_components(_compare(new, rows)).select(F.col("node").alias("first"), F.col("component").alias("last"))

    found = placed.join(known, "document", "left").withColumn("first", F.coalesce("component", "document"))
    return found.join(merged, "first", "left").select(
        "doc_id", "n_shingles", F.coalesce("last", "first", "doc_id").alias("component_id")
    )

"""Mixes meet their targets, and the splitting tree draws without replacement."""

import collections
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from payrecon.llm.mixing import hypergeometric, mix, split_quotas, training_order

WEIGHT = "element_at(array(5, 2, 1), (place - 1) % 3 + 1)"


def plain_targets(sizes):
    """Share 150 % of all words by weight, again and again with what is above twice a source."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    targets, free, rest = dict.fromkeys(order, 0.0), set(order), 1.5 * sum(sizes.values())
    while free and rest > 1e-9:
        whole = sum(weights[s] for s in free)
        for s in free:
            targets[s] += rest * weights[s] / whole
        over = {s for s in free if targets[s] >= 2 * sizes[s]}
        rest = sum(targets[s] - 2 * sizes[s] for s in over)
        targets |= {s: 2.0 * sizes[s] for s in over}
        free -= over
    return targets


def documents(n=600):
    rng = random.Random(8)
    rows = [(None, "a b", "web"), (1, None, "web"), (2, "", None), (3, " \t\n", "empty"), (4, "w " * 20_000, "books")]
    rows += [(None, "same words here", "web")] * 200
    names = ["web"] * 8 + ["books", "code", "a", "Z", None, "é"]
    return rows + [(i, "word " * int(rng.paretovariate(1.2) * 5), rng.choice(names)) for i in range(10, n)]


@pytest.mark.parametrize("block_words, shard_blocks", [(300, 7), (1_000_000, 16)])
def test_sources_meet_their_targets(spark, block_words, shard_blocks):
    rows = documents()
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, size int").repartition(4)
    mixed = mix(df, WEIGHT, block_words=block_words, shard_blocks=shard_blocks)
    found = mixed.collect()
    assert len(found) == len(rows)
    sizes, taken = collections.Counter(), collections.Counter()
    for _, text, source in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    targets = plain_targets(sizes)
    sources = {doc_id: source for doc_id, _, source in rows}
    for r in found:
        assert r.taken <= 2 * r.size and r.taken == sum(p.words for p in r.parts)
        assert r.source_size == sizes[sources[r.doc_id]] and r.target == pytest.approx(targets[sources[r.doc_id]])
        taken[sources[r.doc_id]] += r.taken
    assert all(targets[s] - 1.001 <= taken[s] <= targets[s] + 0.001 for s in sizes)
    again = mix(df.repartition(2), WEIGHT, block_words=block_words, shard_blocks=shard_blocks)
    key = lambda r: (r.doc_id or 0, r.size, r.taken, sorted(map(tuple, r.parts)))
    assert sorted(map(key, found)) == sorted(map(key, again.collect()))
    if block_words == 300:
        shards = collections.Counter()
        for r in training_order(mixed).collect():
            shards[r.shard] += r.words
        assert len(shards) > 8 and sorted(shards.values())[len(shards) // 2] == pytest.approx(2100, rel=0.7)


def test_an_empty_table_gives_an_empty_mix(spark):
    assert mix(spark.createDataFrame([], "doc_id long, text string, source string"), WEIGHT).count() == 0


def test_every_shard_gets_its_part_and_every_quota_is_used_up(spark):
    quotas = [700, 0, 41, 3, 1]
    leaves = split_quotas(spark.createDataFrame([(quotas,)], "quotas array<long>"), 13).collect()
    assert sorted(r.shard for r in leaves) == list(range(13))
    assert [sum(q) for q in zip(*(r.quotas for r in leaves))] == quotas
    assert {sum(r.quotas) for r in leaves} <= {56, 57, 58}


@pytest.mark.parametrize("total, marked, drawn", [(10, 4, 5), (50, 3, 20), (9, 9, 4), (1, 0, 1), (30, 29, 28)])
def test_draws_have_hypergeometric_frequencies(spark, total, marked, drawn):
    n = 20_000
    draw = hypergeometric(*(F.lit(v).cast("long") for v in (total, marked, drawn)), F.col("id"))
    found = {r.x: r["count"] for r in spark.range(n).groupBy(draw.alias("x")).count().collect()}
    for x in range(max(0, drawn + marked - total), min(marked, drawn) + 1):
        p = math.comb(marked, x) * math.comb(total - marked, drawn - x) / math.comb(total, drawn)
        assert abs(found.pop(x, 0) - n * p) < 5 * math.sqrt(n * p * (1 - p)) + 3
    assert not found

"""Mix sources of text to target weights and deal the mix to shards of equal size.

Every source gets a share of words by its weight, up to a multiple of its own size.  Its
documents are dealt at random into blocks of about equal size, and the mix takes its blocks in
turn, again from the first after the last, until the share is reached; the last document is cut.

Which shard a block goes to is drawn with a splitting tree.  The root holds the number of blocks
that each source gives.  A node splits its shards in two and draws without replacement how many
blocks of each source the left half gets (a multivariate hypergeometric draw), so that every leaf
is a random sample of the mix and all quotas are met exactly.  The shards then take disjoint runs of
each source's blocks, and ``training_order`` shuffles each shard by itself.

All random choices are hashes of the rows themselves, so a rerun gives the same mix.
Documents without words are never taken.  Equal rows are taken one after the other, a null source
is a source of its own, and an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrecon.llm.common import WORD_CLASS, bound, stored

#: Words of a block, and blocks of a shard.
BLOCK_WORDS, SHARD_BLOCKS = 1_000_000, 16


def source_targets(sized: DataFrame, weight: str, share: float, most: float) -> DataFrame:
    """One row per source: ``place`` in code-point order (null last), words, documents and the ``target`` in words.

    The targets share ``share`` times all words by weight; none exceeds ``most`` times its source.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    placed = sources.withColumn("place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
    weighed = placed.withColumn("weight", F.expr(weight).cast("double")).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    # sources reach their caps in the order of cap per weight; the level at which the others
    # share the rest is the highest that any prefix of capped sources leaves
    earlier = Window.orderBy(F.col("cap") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rest = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    leveled = weighed.withColumn("level", rest / left)
    target = F.least("cap", F.col("weight") * F.max("level").over(everything))
    return leveled.select("source", "place", "source_size", "documents", target.alias("target"))


def _uniform(*values: Column) -> Column:
    """A number from 0 to below 1 that depends on the values alone."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) * F.lit(2.0**-53)


def _steps(first: Column, last: Column, step: int) -> Column:
    nothing = F.array().cast("array<bigint>")
    return F.when((last - first) * step >= 0, F.sequence(first, last, F.lit(step).cast("long"))).otherwise(nothing)


def hypergeometric(total: Column, marked: Column, drawn: Column, *seed: Column) -> Column:
    """How many of ``marked`` among ``total`` blocks are in a random draw of ``drawn`` without replacement.

    Outcomes are visited from the likeliest upwards, then downwards.  Each replaces the choice so far
    with its share of the probability seen so far, which leaves every one chosen with its own.
    Outcomes further away than 12 standard deviations have no measurable probability.
    """
    zero = F.lit(0).cast("long")
    low, high = F.greatest(zero, drawn + marked - total), F.least(marked, drawn)
    likeliest = F.greatest(low, F.least(high, F.floor((drawn + 1.0) * (marked + 1.0) / (total + 2.0)).cast("long")))
    part = marked / F.greatest(total, F.lit(1))
    spread = F.sqrt(F.abs(drawn * part * (1 - part) * (total - drawn) / F.greatest(total - 1, F.lit(1))))
    reach = F.ceil(spread * 12).cast("long") + 40

    def from_likeliest(start: Column) -> Column:
        def visit(up: bool):
            def step(state: Column, x: Column) -> Column:
                # the probability of x relative to that of its neighbour, visited before
                y = x - 1 if up else x
                ratio = (marked - y) * (drawn - y * 1.0) / ((y + 1.0) * (total - marked - drawn + y + 1))
                p = state["p"] * (ratio if up else 1 / ratio)
                return bound(p, lambda q: F.struct(
                    q.alias("p"), (state["seen"] + q).alias("seen"),
                    F.when(_uniform(*seed, x) * (state["seen"] + q) < q, x).otherwise(state["x"]).alias("x"),
                ))

            return step

        first = F.struct(F.lit(1.0).alias("p"), F.lit(1.0).alias("seen"), start.alias("x"))
        above = F.aggregate(_steps(start + 1, F.least(high, start + reach), 1), first, visit(True))
        below = lambda s: F.aggregate(
            _steps(start - 1, F.greatest(low, start - reach), -1),
            F.struct(F.lit(1.0).alias("p"), s["seen"].alias("seen"), s["x"].alias("x")), visit(False),
        )
        return bound(above, below)["x"]

    return bound(likeliest, from_likeliest)


def split_quotas(quotas: DataFrame, shards: int) -> DataFrame:
    """Deal block quotas to ``shards`` shards: one row per ``shard`` with its ``quotas``.

    ``quotas`` has one row with the array ``quotas``, the blocks that each source gives.
    """
    nodes = quotas.select(F.lit(0).cast("long").alias("shard"), F.lit(shards).cast("long").alias("shards"), "quotas")
    total = F.aggregate("quotas", F.lit(0).cast("long"), lambda x, y: x + y)

    def draw(state: Column, quota: Column) -> Column:
        x = hypergeometric(state["total"], quota, state["drawn"], F.col("shard"), F.col("shards"), F.size(state["quotas"]))
        return bound(x, lambda n: F.struct(
            F.array_append(state["quotas"], n).alias("quotas"), (state["total"] - quota).alias("total"),
            (state["drawn"] - n).alias("drawn"),
        ))

    for _ in range((shards - 1).bit_length()):
        half = F.floor(F.col("shards") / 2).cast("long")
        # both halves get their part of the blocks; a node with one shard is a leaf and gives all to its right half
        drawn = F.floor(total * half / F.col("shards")).cast("long")
        start = F.struct(F.array().cast("array<bigint>").alias("quotas"), total.alias("total"), drawn.alias("drawn"))
        split = nodes.select("*", half.alias("half"), F.aggregate("quotas", start, draw)["quotas"].alias("left"))
        right = F.zip_with("quotas", "left", lambda q, x: q - x)
        children = F.array(
            F.struct(F.col("shard"), F.col("half").alias("shards"), F.col("left").alias("quotas")),
            F.struct((F.col("shard") + F.col("half")).alias("shard"), (F.col("shards") - F.col("half")).alias("shards"),
                     right.alias("quotas")),
        )
        nodes = split.select(F.inline(children)).where("shards > 0")
    return nodes.select("shard", "quotas")


def mix(df: DataFrame, weight: str, share: float = 1.5, most: int = 2, text: str = "text", source: str = "source",
        block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """What a mix of all sources takes of every document.

    ``weight`` is a SQL expression, computed for each source from ``source``, ``source_size`` and ``place``, its place
    among the sources in code-point order.  Together the sources give ``share`` times all words, and none
    more than ``most`` times its own.

    Returns ``doc_id``, ``size`` in words, ``source_size``, ``target`` (the source's share), ``taken`` (words
    taken, repeats counted) and ``parts``: for every time that the document is taken, the ``shard``, a random ``turn``
    in it, and how many ``words`` from the start.
    """
    words = F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(WORD_CLASS + "+")), F.lit(0)).cast("long")
    sized = stored(df.select("doc_id", F.col(source).cast("string").alias("source"), words.alias("size")), "sizes")
    # stored, so that Spark knows the table's bytes and broadcasts it only while it is small
    sources = stored(source_targets(sized, weight, share, most), "sources")
    named = sources.select(F.col("source").alias("_source"), "place", "source_size", "documents")
    blocks = F.ceil((F.col("source_size") + F.col("documents")) / block_words)
    block = F.pmod(F.xxhash64("doc_id", "size", F.lit("block")), blocks)
    dealt = sized.join(named, F.col("source").eqNullSafe(F.col("_source"))).select("place", block.alias("block"), "doc_id", "size")
    # equal rows meet here as one, so that even a row which fills a third of the table weighs little
    rows = stored(dealt.groupBy("place", "block", "doc_id", "size").agg(F.count(F.lit(1)).alias("copies")), "dealt")

    turns = stored(_turns(rows, sources, most), "turns")
    owners = _owners(turns, sources, max(1, -(-turns.count() // shard_blocks)))
    draws = turns.join(owners, ["place", "turn"]).groupBy("place", "block").agg(
        F.collect_list(F.struct("at", "shard")).alias("draws")
    )
    within = Window.partitionBy("place", "block").orderBy(F.xxhash64("doc_id", "size"), "doc_id", "size")
    earlier = F.sum(F.col("size") * F.col("copies")).over(within.rowsBetween(Window.unboundedPreceding, -1))
    placed = rows.withColumn("start", F.coalesce(earlier, F.lit(0))).join(draws, ["place", "block"], "left")
    each = placed.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).join(
        sources.select("place", "source_size", "target"), "place"
    )
    start = F.col("start") + (F.col("copy") - 1) * F.col("size")
    parts = F.transform(F.coalesce("draws", F.array().cast("array<struct<at:bigint,shard:bigint>>")), lambda d: F.struct(
        d["shard"].alias("shard"), F.xxhash64("doc_id", "size", "copy", d["at"]).alias("turn"),
        F.least("size", F.floor("target") - d["at"] - start).alias("words"),
    ))
    taken = F.aggregate("parts", F.lit(0).cast("long"), lambda total, part: total + part["words"])
    return each.withColumn("parts", F.filter(parts, lambda p: p["words"] > 0)).select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"), "parts"
    )


def _turns(rows: DataFrame, sources: DataFrame, most: int) -> DataFrame:
    """The blocks that each source gives, in ``turn`` from 1, and the word ``at`` which each starts."""
    filled = rows.groupBy("place", "block").agg(F.sum(F.col("size") * F.col("copies")).alias("words")).where("words > 0")
    before = F.sum("words").over(Window.partitionBy("place").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    rounds = F.explode(F.sequence(F.lit(0), F.lit(most - 1))).alias("round")
    lined_up = filled.withColumn("first", F.coalesce(before, F.lit(0))).join(sources, "place").select("*", rounds)
    started = lined_up.withColumn("at", F.col("first") + F.col("round") * F.col("source_size"))
    turn = F.row_number().over(Window.partitionBy("place").orderBy("at")).cast("long")
    return started.where(F.col("at") < F.floor("target")).select("place", "block", "at", turn.alias("turn"))


def _owners(turns: DataFrame, sources: DataFrame, shards: int) -> DataFrame:
    """The ``shard`` of every source's turns: each takes as many in a row as the splitting tree gives it."""
    given = sources.select("place").join(turns.groupBy("place").agg(F.count(F.lit(1)).alias("quota")), "place", "left")
    quota = F.coalesce("quota", F.lit(0).cast("long")).alias("quota")
    root = given.agg(F.sort_array(F.collect_list(F.struct("place", quota))).getField("quota").alias("quotas"))
    leaves = split_quotas(root, shards).select("shard", F.posexplode("quotas").alias("source", "quota")).where("quota > 0")
    last = F.sum("quota").over(Window.partitionBy("source").orderBy("shard"))
    runs = leaves.withColumn("last", last)
    return runs.select(
        (F.col("source") + 1).alias("place"), "shard",
        F.explode(F.sequence(F.col("last") - F.col("quota") + 1, F.col("last"))).alias("turn"),
    )


def training_order(mixed: DataFrame) -> DataFrame:
    """The mix as it is read in training: ``shard``, ``doc_id`` and ``words``, each shard shuffled in one partition."""
    parts = mixed.select("doc_id", F.inline("parts"))
    return parts.repartition("shard").sortWithinPartitions("shard", "turn").select("shard", "doc_id", "words")

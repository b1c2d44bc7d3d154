"""Personal data and the terms that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  A term that isn't
personal by itself can still reveal one of these: if most documents that use it also hold the
same address or number, reading it tells whose text this is.  The co-occurrence of words and
protected values in whole documents, over the whole corpus, measures that, and terms above the
disclosure threshold are found, and removed, like the values themselves.

Everything is built from Spark's own functions.  A null text has no spans.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrecon.llm.common import bound, persisted, small

#: A term must stand together with a value in this many different texts: copies of one text are no evidence.
LEAST_TEXTS = 3
#: Least share of the different texts with a term that hold the same value.
DISCLOSURE = 0.5
#: Least gain in information about the value, in bits.
LEAST_BITS = 3.0
BROADCAST_ROWS = 100_000
TERM = "term"
_SPANS = "array<struct<start:int,end:int,value:string>>"
_WORD = r"\p{L}{3,}"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _octets(value: Column) -> Column:
    part = lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "")
    return F.forall(F.split(value, r"\."), lambda p: (F.length(part(p)) <= 3) & (part(p).try_cast("int") <= 255))


def _luhn(value: Column) -> Column:
    """13 to 19 digits whose weighted sum is a multiple of ten."""

    def weighted(d: Column, i: Column) -> Column:
        digit = d.cast("int") * (F.lit(1) + i % 2)
        return F.when(digit > 9, digit - 9).otherwise(digit)

    def passes(digits: Column) -> Column:
        each = F.transform(F.split(F.reverse(digits), "(?!^)(?!$)"), weighted)
        total = F.aggregate(each, F.lit(0), lambda a, x: a + x)
        return F.when(F.length(digits).between(13, 19), total % 10 == 0).otherwise(False)

    return bound(_digits(value), passes)


@dataclass(frozen=True)
class Kind:
    """A pattern, a cheap test that a text may hold it, and what its matches must pass."""

    name: str
    pattern: str
    needs: str
    passes: Callable[[Column], Column]


#: The patterns start where a run of their characters does and never step back into it, so
#: that they find the same matches in time that grows with the text's length only.
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda v: F.lit(True),
    ),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", _octets),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9][\x20-]?[0-9]", _luhn),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", lambda v: F.length(_digits(v)).between(9, 15)),
)


def _pieces(text: Column, pattern: Column) -> Column:
    """The text as (gap, match) pairs; the last match is null."""
    return F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")),
    )


def _spans(text: Column, pattern: Column, passes: Callable[[Column], Column]) -> Column:
    """Code point offsets (end exclusive) and values of the matches that pass."""

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), piece["match"].alias("value"))
        holds = piece["match"].isNotNull() & F.coalesce(passes(piece["match"]), F.lit(False))
        more = F.concat(state["spans"], F.array(span))
        return F.struct(
            end.cast("int").alias("at"), F.when(holds, more).otherwise(state["spans"]).cast(_SPANS).alias("spans")
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    return F.aggregate(_pieces(text, pattern), start, step)["spans"]


def find(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with one array column per kind, named ``<kind>_spans``: start, end, value.

    Columns of those names are replaced.
    """
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in {f"{k.name}_spans" for k in KINDS}]
    value = F.col(text).cast("string")
    none = F.array().cast(_SPANS)
    return df.select(*kept, *[
        F.when(value.rlike(k.needs), _spans(value, F.lit(k.pattern), k.passes)).otherwise(none).alias(f"{k.name}_spans")
        for k in KINDS
    ])


def _terms() -> Column:
    """The distinct terms of a text outside its addresses, the only protected values with letters."""
    email = next(k for k in KINDS if k.name == "email")
    outside = F.when(F.size("email_spans") > 0, F.regexp_replace("text", email.pattern, " ")).otherwise(F.col("text"))
    return F.array_distinct(F.regexp_extract_all(F.lower(outside), F.lit(_WORD), F.lit(0)))


def _repeated_values(found: DataFrame, texts: int) -> DataFrame:
    """digest and values of each text with protected values that can have revealing terms.

    A value is its hash and ``with_value``, the number of different texts that hold it.
    """
    spans = F.concat(*[f"{k.name}_spans" for k in KINDS])
    hashes = F.array_distinct(F.transform(spans, lambda s: F.xxhash64(F.lower(s["value"]))))
    held = persisted(found.where(F.size(spans) > 0).select("digest", F.explode(hashes).alias("value")).distinct())
    counts = held.groupBy("value").agg(F.count("*").alias("with_value"))
    # a value in more texts than this gains too few bits from any term
    most = texts / 2**LEAST_BITS
    counts = persisted(counts.where(F.col("with_value").between(LEAST_TEXTS, most)))
    values = F.collect_list(F.struct("value", "with_value")).alias("values")
    return persisted(held.join(small(counts, BROADCAST_ROWS), "value").groupBy("digest").agg(values))


def revealing_terms(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Terms above the disclosure threshold, and the documents that use them: (term), (doc_id, term).

    ``found`` is what ``find`` returns for the whole corpus.  Each of n equal texts weighs 1 / n,
    so that sums of weights count different texts and are combined before they are shuffled.
    """
    found = found.select("doc_id", "text", *[f"{k.name}_spans" for k in KINDS], F.xxhash64("text").alias("digest"))
    copies = persisted(found.groupBy("digest").agg(F.count("*").alias("copies")))
    texts = copies.count()
    repeated = _repeated_values(found, texts)
    most = repeated.agg(F.max(F.array_max("values.with_value"))).first()[0]
    if most is None:
        none = found.limit(0).select("doc_id", F.lit("").alias("term"))
        return none.select("term"), none

    copies = small(copies.where("copies > 1"), BROADCAST_ROWS)
    weight = F.lit(1.0) / F.coalesce("copies", F.lit(1))
    weighed = found.join(copies, "digest", "left").withColumn("weight", weight)
    number = F.round(F.sum("weight")).cast("long")
    counts = weighed.select("weight", F.explode(_terms()).alias("term")).groupBy("term").agg(number.alias("with_term"))
    # terms outside these bounds can't reach the least number of texts or the threshold with any value
    counts = persisted(counts.where(F.col("with_term").between(LEAST_TEXTS, most / DISCLOSURE)))

    holders = weighed.where(F.size(F.concat(*[f"{k.name}_spans" for k in KINDS])) > 0)
    holders = holders.select("digest", "weight", _terms().alias("terms")).join(small(repeated, BROADCAST_ROWS), "digest")
    used = holders.select("weight", "values", F.explode("terms").alias("term")).join(small(counts, BROADCAST_ROWS), "term")
    reachable = F.filter("values", lambda v: v["with_value"] >= DISCLOSURE * F.col("with_term"))
    pairs = used.select("term", "with_term", "weight", F.inline(reachable))
    together = pairs.groupBy("term", "with_term", "value", "with_value").agg(number.alias("both"))
    share = F.col("both") / F.col("with_term")
    bits = F.log2(share * texts / F.col("with_value"))
    revealing = together.where((F.col("both") >= LEAST_TEXTS) & (share >= DISCLOSURE) & (bits >= LEAST_BITS))
    revealing = persisted(revealing.select("term").distinct())
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_WORD), F.lit(0)))
    users = found.select("doc_id", F.explode(words).alias("term"))
    return revealing, users.join(small(revealing, BROADCAST_ROWS), "term", "left_semi")


def find_all(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the spans of every kind and ``term_spans``, the revealing terms of its text.

    Columns of those names are replaced; ``__terms`` lists the terms themselves.
    """
    found = find(df, text)
    _, users = revealing_terms(found.withColumn("text", F.col(text).cast("string")))
    terms = persisted(users.groupBy("doc_id").agg(F.collect_set("term").alias("__terms")))
    terms = small(terms, BROADCAST_ROWS).withColumnRenamed("doc_id", "__doc_id")
    joined = found.join(terms, found["doc_id"].eqNullSafe(F.col("__doc_id")), "left")
    spans = _spans(F.col(text).cast("string"), _terms_pattern(), lambda v: F.lit(True))
    return joined.withColumn(
        "term_spans", F.when(F.col("__terms").isNotNull(), spans).otherwise(F.array().cast(_SPANS))
    ).drop("__doc_id")


def _terms_pattern() -> Column:
    """Any of the column ``__terms`` as a whole word; terms hold letters alone."""
    return F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("__terms", "|"), F.lit(r")(?!\p{L})"))


def described(columns: list[str]) -> Column:
    """Spans as text: kind:start:end, by kind in the given order and then by start, joined by commas."""

    def labelled(name: str) -> Column:
        return F.transform(f"{name}_spans", lambda s: F.concat_ws(":", F.lit(name), s["start"], s["end"]))

    return F.array_join(F.concat(*map(labelled, columns)), ",")


def _generalised(text: Column, kind: Kind) -> Column:
    """The text with each match of a kind that passes replaced by the kind's name."""

    def shown(piece: Column) -> Column:
        kept = F.coalesce(piece["match"], F.lit(""))
        return F.concat(piece["gap"], F.when(kind.passes(piece["match"]), f"<{kind.name.upper()}>").otherwise(kept))

    pieces = _pieces(text, F.lit(kind.pattern))
    # the last piece has no match, and so nothing to replace
    return F.array_join(F.transform(pieces, lambda p: F.when(p["match"].isNull(), p["gap"]).otherwise(shown(p))), "")


def sanitise(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with personal data in its text generalised to its kind, and revealing terms removed."""
    others = [c for c in df.columns if c not in ("doc_id", text)]
    # other columns wait in one struct, where their names can't clash with those of spans
    kept = F.struct(F.lit(True), *[F.col(f"`{c}`") for c in others]).alias("__others")
    found = find_all(df.select("doc_id", text, kept), text)
    value = F.col(text)
    # a phone number may hold the digits of a card or an address, so it goes first
    for kind in sorted(KINDS, key=lambda k: ["email", "phone", "card", "ip"].index(k.name)):
        clean = _generalised(value, kind)
        found = found.withColumn(text, F.when(F.size(f"{kind.name}_spans") > 0, clean).otherwise(value))
    found = found.withColumn(text, F.when(F.size("term_spans") > 0, F.regexp_replace(value, _terms_pattern(), "")).otherwise(value))
    return found.select(*[F.col("__others")[c].alias(c) if c in others else F.col(f"`{c}`") for c in df.columns])

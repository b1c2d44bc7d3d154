"""Document quality rules: a threshold table compiled into one Spark projection.

``measure`` computes every measure of a text with built-in functions alone, and ``judge``
turns a table of thresholds into one column per document: the names of the rules that it
breaks.  A null text has no words, no lines and no symbols, like an empty one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrecon.llm.common import SPACE_CLASS, WORD_CLASS, bound

#: Words of a window whose repetition within a text counts.
WINDOW_WORDS = 5

#: Frequent function words by language.
STOP_WORDS = {
    "en": ("the", "and", "of", "to", "in", "is", "that", "for", "with", "was", "this", "be", "on", "are", "it", "as"),
    "de": ("der", "die", "das", "und", "den", "von", "zu", "mit", "sich", "auf", "nicht", "ein", "eine"),
    "fr": ("le", "la", "les", "des", "et", "un", "une", "est", "que", "pour", "dans", "qui", "par", "pas"),
    "es": ("el", "los", "las", "de", "en", "y", "del", "por", "con", "para", "su", "no"),
}


@dataclass(frozen=True)
class Threshold:
    """A document breaks the rule if the measure lies below ``least`` or above ``most``.

    The rule is tested only for texts of at least ``from_words`` words.
    """

    rule: str
    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0


#: Rules for any prose: enough words, and few words in repeated passages.
BASE_RULES = (
    Threshold("too_few_words", "n_words", least=10),
    Threshold("repeated_passages", "repeat_share", most=0.2),
)
#: Further rules, wide enough for lists, tables of contents and quoted code within prose.
PROSE_RULES = (
    Threshold("word_length", "mean_word_chars", least=2, most=15, from_words=10),
    Threshold("symbols", "symbols_per_word", most=0.5, from_words=10),
    Threshold("stop_words", "stop_word_share", least=0.01, from_words=50),
    Threshold("repeated_lines", "duplicate_line_share", most=0.5, from_words=10),
)


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur at least twice; each window is (text, position)."""
    same = lambda a, b: F.coalesce(a["w"] == b["w"], F.lit(False))

    def twice(ordered: Column) -> Column:
        return F.filter(ordered, lambda x, i: same(x, F.get(ordered, i - 1)) | same(x, F.get(ordered, i + 1)))

    def covered(starts: Column) -> Column:
        reach = F.transform(
            starts, lambda p, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW_WORDS)))
        )
        return F.aggregate(reach, F.lit(0).cast("long"), lambda a, x: a + x)

    return bound(
        F.sort_array(windows), lambda o: bound(F.sort_array(F.transform(twice(o), lambda x: x["i"])), covered)
    )


def _repeats(words: Column) -> Column:
    """Words in repeated windows; texts whose windows all hash differently are done without comparing any."""
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    hashed = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW_WORDS)]))

    def placed() -> Column:
        window = lambda i: F.array_join(F.slice(words, i + 1, WINDOW_WORDS), " ")
        return F.transform(starts, lambda i: F.struct(window(i).alias("w"), i.alias("i")))

    all_differ = bound(hashed, lambda h: F.size(F.array_distinct(h)) == F.size(h))
    return (
        F.when(F.size(words) < WINDOW_WORDS, F.lit(0).cast("long"))
        .when(all_differ, F.lit(0).cast("long"))
        .otherwise(_repeated_words(placed()))
    )


def measures(text: str = "text", lang: Column | None = None) -> Column:
    """All measures of a text as one struct, which a query computes once wherever it uses them.

    The share of stop words is null, and so breaks no rule, unless ``lang`` is a language whose stop words are known.
    """
    listed = F.lit(False) if lang is None else F.coalesce(F.lower(lang.cast("string")).isin(*STOP_WORDS), F.lit(False))
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    words = F.filter(F.split(value, f"{SPACE_CLASS}+"), lambda w: w != "")
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(WORD_CLASS))
    counts = bound(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeats(w).alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(*chain(*STOP_WORDS.values())))).cast("long").alias("n_stop_words"),
        ),
    )
    by_line = bound(
        lines,
        lambda found: F.struct(
            F.size(found).cast("long").alias("n_lines"),
            (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        ),
    )
    symbols = F.length(F.regexp_replace(value, r"[^#*$%&|<>]+", "")).cast("long")
    share = lambda part, whole: part / F.greatest(whole, F.lit(1))

    def described(m: Column) -> Column:
        c, line = m["c"], m["l"]
        return F.struct(
            *[c[x].alias(x) for x in ("n_words", "word_chars", "n_repeat_words", "n_stop_words")],
            *[line[x].alias(x) for x in ("n_lines", "n_dup_lines")],
            m["n_symbols"].alias("n_symbols"),
            share(c["n_repeat_words"], c["n_words"]).alias("repeat_share"),
            share(c["word_chars"], c["n_words"]).alias("mean_word_chars"),
            share(m["n_symbols"], c["n_words"]).alias("symbols_per_word"),
            F.when(m["listed"], share(c["n_stop_words"], c["n_words"])).alias("stop_word_share"),
            share(line["n_dup_lines"], line["n_lines"]).alias("duplicate_line_share"),
        )

    return bound(F.struct(counts.alias("c"), by_line.alias("l"), symbols.alias("n_symbols"), listed.alias("listed")), described)


def broken_rules(measured: Column, thresholds: Sequence[Threshold]) -> Column:
    """The threshold table as one column over a struct of measures: the names of the broken rules."""

    def broken(t: Threshold) -> Column:
        value = measured[t.measure]
        outside = F.lit(False)
        if t.least is not None:
            outside = outside | (value < t.least)
        if t.most is not None:
            outside = outside | (value > t.most)
        return F.when(outside & (measured["n_words"] >= t.from_words), F.lit(t.rule))

    return F.array_compact(F.array(*[broken(t) for t in thresholds]).cast("array<string>"))


def judge(df: DataFrame, thresholds: Sequence[Threshold] = BASE_RULES + PROSE_RULES, text: str = "text") -> DataFrame:
    """``df`` with ``measures`` and ``broken``; a document is kept if ``broken`` is empty.

    Columns of those names are replaced.  The column ``lang``, if there is one, says whose stop words a text needs.
    """
    # one expression for both: a filter on ``broken`` moves below the projection and takes along
    # a copy of the measures for each time that it names them
    both = bound(
        measures(text, F.col("lang") if "lang" in df.columns else None),
        lambda m: F.struct(m.alias("measures"), broken_rules(m, thresholds).alias("broken"))
    )
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in ("measures", "broken")]
    return df.select(*kept, both.alias("__judged")).select(*kept, "__judged.measures", "__judged.broken")

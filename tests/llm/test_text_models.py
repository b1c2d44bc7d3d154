"""Language, toxicity and quality models: held-out accuracy, exact inference, brute force."""

import collections
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from payrecon.llm import language_id, quality_rules, toxicity
from payrecon.llm.common import held_out
from tests.conftest import data_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(str(data_root() / "sf0.01/documents.parquet")).withColumn("out", held_out(F.col("doc_id")))


def test_language_of_held_out_documents(documents):
    model = language_id.fit(documents.where("NOT out"))
    found = language_id.predict(documents.where("out"), model).select("lang", "lang_pred", "score").collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.95 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_language_of_odd_texts(spark, documents):
    model = language_id.fit(documents.where("NOT out"))
    rows = [(None, "x"), ("", "x"), ("12 !?", "x"), ("the and of " * 200_000, "x")]
    odd = spark.createDataFrame(rows, "text string, score string")
    assert [r.lang_pred for r in language_id.predict(odd, model).collect()] == ["und", "und", "und", "en"]
    nothing = language_id.fit(odd.limit(0).withColumn("lang", F.lit("en")))
    assert {r.lang_pred for r in language_id.predict(odd, nothing).collect()} == {"und"}


def test_marginals_equal_the_sum_over_all_taggings():
    rng = np.random.default_rng(1)
    emission, start, transition = rng.normal(size=7), rng.normal(size=2), rng.normal(size=(2, 2))
    starts = np.array([1, 0, 0, 1, 0, 0, 0], bool)
    total, toxic = 0.0, np.zeros(7)
    for tags in itertools.product((0, 1), repeat=7):
        steps = [start[t] if s else transition[tags[i - 1], t] for i, (s, t) in enumerate(zip(starts, tags))]
        weight = np.exp(emission @ np.array(tags) + sum(steps))
        total, toxic = total + weight, toxic + weight * np.array(tags)
    assert np.allclose(toxicity.marginals(emission, starts, start, transition)[0], toxic / total)


def test_toxic_spans_and_scores(spark):
    # made-up insults in made-up text
    rng = random.Random(1)
    words = [a + b for a in "bdfgklmn" for b in ("ala", "ero", "ino", "uta")]
    clean = [(" ".join(rng.choices(words, k=12)), 0) for _ in range(200)]
    toxic = [(" ".join([*rng.choices(words, k=rng.randint(0, 9)), "grobnik", *rng.choices(words, k=4)]), 1) for _ in range(80)]
    model = toxicity.fit(spark.createDataFrame(clean + toxic, "text string, toxic int"))
    odd = [("Hello Grobnik, hi",), ("Hello there",), ("",), (None,), ("x " * 50_000 + "grobnik",)]
    found = toxicity.score(spark.createDataFrame(odd, "text string"), model).collect()
    assert [r.score >= 0.5 for r in found] == [True, False, False, False, True]
    assert [(s.start, s.end) for s in found[0].toxic_spans] == [(6, 13)]
    assert [(s.start, s.end) for s in found[4].toxic_spans] == [(100_000, 100_007)]


def test_a_rare_insult_is_found(spark):
    # made-up insults in made-up text: one of them stands in 1 % of the toxic texts
    rng = random.Random(2)
    words = [a + b for a in "bdfgklmn" for b in ("ala", "ero", "ino", "uta")]
    text = lambda *more: " ".join(rng.sample([*rng.choices(words, k=14), *more], 14 + len(more)))
    labels = [0] * 1500 + [1] * 1000
    texts = [text(*(["zwipnik"] if i % 100 == 7 else ["grobnik"]) * label) for i, label in enumerate(labels)]
    documents = spark.createDataFrame([*enumerate(texts), (None, "grobnik")], "doc_id long, text string")
    marks = spark.createDataFrame([*enumerate(labels), (7, None), (None, 1)], "doc_id long, toxic int")
    sample, totals = toxicity.labelled_sample(documents, marks)
    assert totals == {0: 1500, 1: 1001}
    model = toxicity.fit(sample, totals=totals)
    new = spark.createDataFrame([(i, text(*["zwipnik"] * (i < 50))) for i in range(300)], "id int, text string")
    found = {r.id: r.score >= 0.3 for r in toxicity.score(new, model).collect()}
    assert sum(found[i] for i in range(50)) >= 48 and sum(found[i] for i in range(50, 300)) <= 5


def measured(text):
    """The measures worked out word by word."""
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = collections.Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_match_brute_force(spark, documents):
    odd = ["", None, " ", "a\n\na\r\nb\na", "a b c d e f a b c d e a b c d e", "w " * 30_000, "é😀 # x y"]
    texts = spark.createDataFrame([(t,) for t in odd], "text string").unionByName(documents.select("text"))
    for row in quality_rules.judge(texts).collect():
        m = row.measures
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == measured(row.text)


def test_quality_rules_keep_prose(spark):
    prose = " ".join(f"the word{i} is in place{i}" for i in range(40))
    rows = [(prose,), ("too short",), ("### *** " * 30,), ("one two three four five six\n" * 20,)]
    found = [r.broken for r in quality_rules.judge(spark.createDataFrame(rows, "text string")).collect()]
    assert found[0] == [] and found[1] == ["too_few_words"]
    assert "symbols" in found[2] and "repeated_passages" in found[3]


def test_a_filter_on_broken_rules_measures_each_text_once(spark):
    rows = spark.createDataFrame([("too short", "old")], "text string, broken string")
    judged = quality_rules.judge(rows)
    assert judged.columns == ["text", "measures", "broken"]
    plan = judged.where(F.size("broken") == 0).select("text")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == 1

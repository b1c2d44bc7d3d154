"""Collocations against a plain count of every phrase."""

import collections
import random
import re

import pytest

from payrecon.llm.collocations import collocations


def plain_collocations(rows, max_words, top):
    counts, words = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            found = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, max_words + 1):
                counts[lang].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, f in counts.items():
        ranked = []
        frequent = {p for p, a in f.items() if a >= 10 and len(p) > 1}
        covered = {p[i:j] for p in frequent for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if (i, j) != (0, len(p)) and 100 * f[p] >= 50 * f[p[i:j]]}
        for p in frequent - covered:
            a = f[p]
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def texts(n):
    rng = random.Random(5)
    vocabulary = ["the", "The", "of", "new", "york", "city", "Éa", "éa", "x\x1cy", "\x00", "\U0001f600", "�", "a", "b"]
    rows = [(None, "lone word"), ("en", None), ("en", ""), (None, None), ("de", " \t\n.,"), ("en", "New York city " * 5000)]
    for _ in range(n):
        words = rng.choices(vocabulary, [9, 2, 8, 2, 2, 2, 1, 1, 1, 1, 1, 1, 5, 5], k=rng.randint(1, 40))
        joined = "".join(w + rng.choice([" ", " ", "  ", "\t", " ", ". ", ",", "\n", "\r\n", " new york city "]) for w in words)
        rows += [(rng.choice(["en", "en", "de", None, ""]), joined)] * rng.choice([1, 1, 1, 12])
    return rows


@pytest.mark.parametrize("max_words, block_words", [(3, 300), (4, 1_000_000)])
def test_collocations_match_a_plain_count(spark, max_words, block_words):
    rows = texts(150)
    df = spark.createDataFrame([(*r, "other") for r in rows], "lang string, text string, words string").repartition(3)
    found = collocations(df, max_words=max_words, top=40, block_words=block_words)
    assert sorted(tuple(r) for r in found.collect()) == plain_collocations(rows, max_words, 40)


def test_no_texts_have_no_collocations(spark):
    nothing = spark.createDataFrame([], "lang string, text string")
    assert collocations(nothing).count() == 0

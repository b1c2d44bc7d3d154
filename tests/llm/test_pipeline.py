"""The corpus pipeline, stage by stage, on small tables with odd rows."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
#: Names that the stages use for columns of their own.
CLASHING = ("terms", "copies", "email_spans", "measures", "component", "n_shingles", "bitmap", "score", "start")
ENGLISH = "the a river of stone and moss under tall trees with birds that sing in early morning light was here".split()
GERMAN = "der alte wald und die kleine stadt mit dem hohen turm nicht weit von einem stillen see ist ruhig".split()
RUSSIAN = "старый лес и маленький город с высокой башней недалеко от тихого озера где живут птицы".split()


def documents():
    rng = random.Random(9)
    rows = []
    for i in range(90):
        lang, words = (("en", ENGLISH), ("de", GERMAN), ("ru", RUSSIAN))[i % 3]
        rows.append((i, " ".join(rng.choice(words) + rng.choice(("", "", "x", "y")) for _ in range(60)), lang, "a", 1))
    rows += [(100 + i, rows[0][1], None, None, None) for i in range(5)]
    # a made-up address in a copy of a document
    rows += [(200, rows[1][1] + " bob@x.org", "de", "b", 1), rows[2]]
    return rows + [(300, None, None, None, None), (301, "", "en", "a", 0), (302, "<<< >>> " * 40, "en", "a", 9), (None, None, None, None, None)]


def test_every_stage_on_odd_rows(spark):
    docs = spark.createDataFrame(documents(), COLUMNS)
    docs = docs.select("*", *[F.lit(name).alias(name) for name in CLASHING])
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        for table in (docs.limit(0), docs):
            found = stage(spark, table, "")
            if name != "packing":
                assert found.columns == docs.columns
            rows = found.collect()
        kept[name] = rows
        if name != "packing":
            docs = spark.createDataFrame(rows, docs.schema)
    ids = {name: {r.doc_id for r in rows} for name, rows in kept.items()}
    assert ids["quality rules"] == {*range(90), *range(100, 105), 200}
    assert ids["language identification"] == ids["quality rules"]
    assert ids["near duplicates"] == ids["personal data"] == ids["packing"] == set(range(90))
    assert all(r.terms == "terms" and r.n_chars == len(r.text) for r in kept["personal data"])


def test_clashing_columns_survive_sanitising(spark):
    rows = [(1, "write to bob@x.org now", "mine", None)]  # a made-up address
    docs = spark.createDataFrame(rows, "doc_id long, text string, email_spans string, __terms string")
    found = corpus_pipeline.disclosure.sanitise(docs).collect()
    assert [tuple(r) for r in found] == [(1, "write to <EMAIL> now", "mine", None)]

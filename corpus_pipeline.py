"""Prepare a document table for language-model training.

Low-quality documents and those without a recognisable language go, one document of each group
of near-duplicates stays, personal data is generalised, and what is left is packed into
training sequences.  Every stage takes the session, the documents and the tables' folder; all
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.llm import disclosure, language_id, near_duplicates, packing, quality_rules
from payrecon.llm.common import scratch_path, tokenizer_file

#: A document whose language is less certain than this has none.
LANGUAGE_FROM = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that break no quality rule."""
    return quality_rules.judge(docs).where(F.size("broken") == 0).select(docs.columns)


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a recognisable language; the model learns from the labelled ones among them."""
    predicted = language_id.predict(docs, language_id.fit(docs))
    known = (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LANGUAGE_FROM)
    return predicted.where(known).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; documents without an id stay."""
    components = near_duplicates.find_components(docs)
    copies = components.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def generalise_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind, revealing terms removed and lengths renewed."""
    clean = disclosure.sanitise(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents and their places in training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("language identification", keep_known_language),
    ("near duplicates", keep_one_of_near_duplicates),
    ("personal data", generalise_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet and read by the next."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), scratch_path(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs

"""Ready-made jobs over the text, page and vector tables.

Each takes the session and the folder that holds ``<table>.parquet`` and returns one row per
document, page, vector or piece, for the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.llm import (
    byte_bpe,
    collocations,
    disclosure,
    language_id,
    mixing,
    near_duplicates,
    packing,
    quality_rules,
    token_alignment,
    toxicity,
    url_filter,
    vector_search,
    warc,
)
from payrecon.llm.common import held_out, scratch_path, tokenizer_file
from payrecon.llm.url_filter import UrlRule

#: Weights of the sources of a mix, in the order of their names and repeated.
SOURCE_WEIGHT = "element_at(array(5, 2, 1), (place - 1) % 3 + 1)"
#: Documents with at least this score count as toxic.
TOXIC_FROM = 0.3
URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    judged = quality_rules.judge(table(spark, tables_dir, "documents").select("doc_id", "text", "lang"))
    base = [t.rule for t in quality_rules.BASE_RULES]
    m = F.col("measures")
    return judged.select(
        "doc_id",
        *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        F.arrays_overlap("broken", F.lit(base)).alias("base_failed"),
        (F.size("broken") == 0).alias("kept"),
        "broken",
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from those outside the held-out fold."""
    documents = table(spark, tables_dir, "documents").withColumn("held_out", held_out(F.col("doc_id")))
    model = language_id.fit(documents.where(~F.col("held_out")))
    return language_id.predict(documents.select("doc_id", "held_out", "text"), model).drop("text")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score, the decision and the toxic spans of every document, learned outside the held-out fold."""
    documents = table(spark, tables_dir, "documents").withColumn("held_out", held_out(F.col("doc_id")))
    labels = table(spark, tables_dir, "labels").select("doc_id", "toxic")
    sample, totals = toxicity.labelled_sample(documents, labels.where(~held_out(F.col("doc_id"))))
    model = toxicity.fit(sample, totals=totals)
    scored = toxicity.score(documents.select("doc_id", "held_out", "text"), model)
    return scored.select(
        "doc_id", "held_out", "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "toxic_spans"
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, by rule or through its aliases."""
    return url_filter.decide(table(spark, tables_dir, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors, by inner product, of every 20th vector."""
    vectors = table(spark, tables_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as found in the archives that this job writes and reads back."""
    folder = scratch_path(spark, "warc")
    found = warc.archive_and_read(table(spark, tables_dir, "pages"), F.col("html"), folder)
    return found.select(
        F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long")
    )


def byte_bpe_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's byte-level BPE ids, and the digest of what they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    encoded = byte_bpe.encode(table(spark, tables_dir, "documents"), ranks)
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of shingles of every document and the group of near-duplicates it belongs to."""
    return near_duplicates.find_components(table(spark, tables_dir, "documents"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data or terms that reveal it."""
    found = disclosure.find_all(table(spark, tables_dir, "documents").select("doc_id", "text"))
    kinds = [k.name for k in disclosure.KINDS]
    return found.select(
        "doc_id",
        *[F.size(f"{k}_spans").cast("long").alias(f"n_{k}") for k in kinds],
        F.sha2(disclosure.described(kinds).cast("binary"), 256).alias("base_sha256"),
        disclosure.described([*kinds, disclosure.TERM]).alias("spans"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    path = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    return packing.pack_documents(table(spark, tables_dir, "documents"), path)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 most telling phrases of two and three words of each language, with their counts and score."""
    return collocations.collocations(table(spark, tables_dir, "documents"))


def token_alignments(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the byte-level and the SentencePiece tokens of every document correspond, and how usual that is."""
    a, b = (tokenizer_file(name, tokenizer_dir) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return token_alignment.link_counts(table(spark, tables_dir, "documents"), a, b)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, and the shards that they go to."""
    return mixing.mix(table(spark, tables_dir, "documents"), SOURCE_WEIGHT)

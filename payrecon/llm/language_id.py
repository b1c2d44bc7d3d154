"""Language identification: multinomial naive Bayes over hashed character n-grams.

``fit`` counts the n-grams of labelled texts per language on Spark and turns the sums into
a log-probability matrix of ``buckets`` rows; ``predict`` broadcasts it and scores every
whole text.  A text that is null or has no letter gets the language ``und`` and score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrecon.llm.common import bounded_sample

UNDETERMINED = "und"
ORDERS = (1, 2, 3)
BUCKETS = 1 << 15
SAMPLE_PER_LANGUAGE = 4_000
MAX_LANGUAGES = 200
#: Code points scored at once; a longer text is scored in overlapping windows of this size.
WINDOW = 1 << 20
_MULTIPLIERS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35))


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of ``buckets`` hashed n-grams for each language, and the priors."""

    languages: tuple[str, ...]
    log_prob: np.ndarray
    log_prior: np.ndarray


def ngram_buckets(codes: np.ndarray, buckets: int) -> list[np.ndarray]:
    """Buckets of the 1-, 2- and 3-grams of a text's code points."""
    mixed = codes * _MULTIPLIERS[0]
    shift = np.uint32(32 - int(buckets).bit_length() + 1)
    found, running = [], mixed
    for order in ORDERS:
        if order > 1:
            if len(codes) < order:
                break
            running = (running[:-1] ^ (running[:-1] >> np.uint32(15))) * _MULTIPLIERS[order - 1] + mixed[order - 1 :]
        found.append((running * _MULTIPLIERS[0]) >> shift)
    return found


def bucket_counts(text: str, buckets: int) -> np.ndarray:
    """How often each bucket occurs in a lower-cased text, window by window."""
    counts = np.zeros(buckets, np.int64)
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    for start in range(0, len(codes), WINDOW):
        for ids in ngram_buckets(codes[start : start + WINDOW + ORDERS[-1] - 1], buckets):
            counts += np.bincount(ids, minlength=buckets)
    return counts


def fit(
    labelled: DataFrame,
    text: str = "text",
    language: str = "lang",
    per_language: int = SAMPLE_PER_LANGUAGE,
    buckets: int = BUCKETS,
) -> LanguageModel:
    """Learn from rows with both a text and a language.

    At most about ``per_language`` rows of each of the ``MAX_LANGUAGES`` commonest languages
    are counted.  An empty table gives a model without languages.
    """
    rows = labelled.select(F.col(language).cast("string").alias("lang"), F.col(text).alias("text")).dropna()
    sample = bounded_sample(rows, "lang", per_language, MAX_LANGUAGES)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, value in zip(batch["lang"], batch["text"]):
                sums[lang] = sums.get(lang, 0) + bucket_counts(value, buckets)
        for lang, total in sums.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": total[used]})

    totals = (
        sample.mapInPandas(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    ).toPandas()
    languages = tuple(sorted(totals["lang"].unique()))
    counts = np.zeros((len(languages), buckets))
    index = {lang: i for i, lang in enumerate(languages)}
    counts[totals["lang"].map(index).to_numpy(int), totals["bucket"].to_numpy(int)] = totals["n"]
    smoothed = counts + 0.5
    prior = np.full(len(languages), -np.log(max(1, len(languages))))
    return LanguageModel(languages, np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).T.astype(np.float32), prior)


def _score(model: LanguageModel, text: str | None) -> tuple[str, float]:
    if text is None or not model.languages or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    total = model.log_prior.copy()
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    for start in range(0, len(codes), WINDOW):
        for ids in ngram_buckets(codes[start : start + WINDOW + ORDERS[-1] - 1], len(model.log_prob)):
            if len(ids) < len(model.log_prob):
                total += model.log_prob[ids].sum(axis=0, dtype=np.float64)
            else:
                total += np.bincount(ids, minlength=len(model.log_prob)) @ model.log_prob
    best = int(total.argmax())
    return model.languages[best], float(1.0 / np.exp(total - total[best]).sum())


def predict(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``df`` with ``lang_pred`` and ``score``, the posterior of the predicted language.

    Columns of those names are replaced; all others are kept as they are.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([_score(shared.value, value) for value in batch], columns=["lang_pred", "score"])

    kept = [c for c in df.columns if c.lower() not in ("lang_pred", "score")]
    found = df.withColumn("__language", scored(F.col(text).cast("string")))
    return found.select(*[F.col(f"`{c}`") for c in kept], "__language.lang_pred", "__language.score")

"""Toxic spans and document scores from a linear-chain conditional random field.

Training starts from document labels.  A token counts as toxic where its word stands in many
different contexts of toxic documents and in few of others; a two-state chain is fitted to
these labelled tokens, and a logistic regression turns sums and maxima of its forward-backward
marginals into a document score.  ``score`` runs over every whole text.  A null or empty text
has no tokens and gets the score of a document without any toxic token.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrecon.llm.common import bounded_sample, persisted

SAMPLE_PER_LABEL = 3_000
#: Longer texts are left out of the training sample, which bounds what the driver reads.
SAMPLE_MAX_CHARS = 20_000
#: Texts of the sample that the chain is fitted to; the document regression uses all of it.
CHAIN_TEXTS = 1_000
#: Contexts in toxic texts that a word needs to count as toxic, whatever the size of the sample.
SEED_CONTEXTS = 3
SPAN_MARGINAL = 0.5
TOKENS_AT_ONCE = 1 << 20
_TOKEN = re.compile(r"\w+")


@dataclass(frozen=True)
class ToxicityModel:
    """Token weights (0 stands for any other word), chain potentials and the document regression."""

    words: dict[str, int]
    weights: np.ndarray
    start: np.ndarray
    transition: np.ndarray
    document: np.ndarray


def hash_order(text: str) -> int:
    """A place in an order that no property of the text decides."""
    return zlib.crc32(text.encode("utf-8", "surrogatepass"))


def word_ids(text: str | None, words: dict[str, int]) -> np.ndarray:
    found = _TOKEN.findall(text or "")
    known = words.get
    return np.fromiter((known(w, 0) for w in map(str.lower, found)), np.int32, len(found))


def marginals(emission: np.ndarray, starts: np.ndarray, start: np.ndarray, transition: np.ndarray):
    """P(toxic) of each token and of each pair of neighbours, for texts laid end to end.

    ``emission`` holds the log-odds of each token and ``starts`` marks the first token of each
    text.  All texts advance together, one token a step; only the ratio of the two states'
    potentials is carried, so nothing over- or underflows.
    """
    odds = np.exp(np.clip(emission, -30, 30))
    (t00, t01), (t10, t11) = np.exp(transition)
    first = np.flatnonzero(starts)
    lengths = np.diff([*first, len(odds)])
    order = np.argsort(-lengths, kind="stable")
    first, lengths = first[order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), side="right")
    forward, backward = np.empty_like(odds), np.ones_like(odds)
    forward[first] = state = odds[first] * np.exp(start[1] - start[0])
    for i in range(1, lengths[0]):
        at = first[: active[i]] + i
        state = state[: active[i]]
        state = odds[at] * (t01 + t11 * state) / (t00 + t10 * state)
        forward[at] = state
    for i in range(lengths[0] - 1, 0, -1):
        at = first[: active[i]] + i
        later = odds[at] * backward[at]
        backward[at - 1] = (t10 + t11 * later) / (t00 + t01 * later)
    token = forward * backward
    later = odds[1:] * backward[1:]
    pair = np.stack([np.full(len(later), t00), t01 * later, t10 * forward[:-1], t11 * forward[:-1] * later], axis=1)
    return token / (1 + token), pair / pair.sum(axis=1, keepdims=True)


def _seed_words(texts: list[list[str]], toxic: np.ndarray) -> set[str]:
    """Words in many different contexts of toxic texts and rarely elsewhere; copies of a text count once."""
    contexts = [set(), set()]
    for words, label in zip(texts, toxic):
        contexts[label].update(zip(words, ["", *words], [*words[1:], ""]))
    inside, outside = (Counter(w for w, _, _ in contexts[label]) for label in (1, 0))
    n_in, n_out = max(1, int(toxic.sum())), max(1, int((toxic == 0).sum()))
    return {w for w, n in inside.items() if n >= SEED_CONTEXTS and n / n_in > 10 * (outside[w] + 0.5) / n_out}


def _fit_chain(ids: np.ndarray, starts: np.ndarray, labels: np.ndarray, n_words: int, rounds: int = 60):
    """Gradient ascent (Adam) on the penalised log-likelihood of the labelled tokens."""
    sizes = (n_words, 2, 4)
    value, first, second = np.zeros(sum(sizes)), np.zeros(sum(sizes)), np.zeros(sum(sizes))
    value[: sizes[0]] = -2.0
    inner = ~starts[1:]
    hot = np.eye(2)[labels]
    seen_pairs = np.bincount((labels[:-1] * 2 + labels[1:])[inner], minlength=4)
    seen_words = np.bincount(ids, labels, n_words)
    for k in range(1, rounds + 1):
        weights, start, transition = np.split(value, np.cumsum(sizes)[:-1])
        token, pair = marginals(weights[ids], starts, start, transition.reshape(2, 2))
        expected = np.stack([1 - token, token], axis=1)
        gradient = np.concatenate([
            seen_words - np.bincount(ids, token, n_words),
            (hot[starts] - expected[starts]).sum(axis=0),
            seen_pairs - pair[inner].sum(axis=0),
        ]) - 0.05 * value
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        value = value + 0.3 * (first / (1 - 0.9**k)) / (np.sqrt(second / (1 - 0.99**k)) + 1e-8)
    weights, start, transition = np.split(value, np.cumsum(sizes)[:-1])
    return weights, start, transition.reshape(2, 2)


def document_features(token: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Constant, log of the expected number of toxic tokens, and the largest marginal, per text."""
    first = np.flatnonzero(starts)
    return np.stack([
        np.ones(len(first)), np.log1p(np.add.reduceat(token, first)), np.maximum.reduceat(token, first)
    ], axis=1)


def _fit_logistic(features: np.ndarray, toxic: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Newton's method with a small penalty, which keeps separable samples finite."""
    value = np.zeros(features.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(features @ value, -30, 30)))
        hessian = features.T @ (features * (p * (1 - p))[:, None]) + 0.01 * np.eye(len(value))
        value = value + np.linalg.solve(hessian, features.T @ (toxic - p) - 0.01 * value)
    return value


def _laid_out(ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Non-empty texts end to end, the marks of their first tokens, and their positions in ``ids``."""
    used = np.flatnonzero([len(x) > 0 for x in ids])
    lengths = np.array([len(ids[i]) for i in used], np.int64)
    starts = np.zeros(int(lengths.sum()), bool)
    starts[np.cumsum(lengths) - lengths] = True
    return np.concatenate([ids[i] for i in used]), starts, used


def labelled_sample(documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL):
    """Texts with their label for about ``per_label`` ids of each label, and how many ids have each label.

    ``labels`` has ``doc_id`` and ``toxic``.  The sample is drawn from the ids, so that only its texts are
    looked up; it is small enough to broadcast whatever the size of both tables.
    """
    rows = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(F.col("toxic").isin(0, 1)).distinct()
    drawn = persisted(bounded_sample(rows, "toxic", per_label, 2))
    texts = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic")
    return persisted(texts.dropDuplicates()), dict(rows.groupBy("toxic").count().collect())


def fit(labelled: DataFrame, text: str = "text", toxic: str = "toxic", per_label: int = SAMPLE_PER_LABEL,
        totals: Mapping[int, int] | None = None):
    """Learn from at most about ``per_label`` labelled texts of each label.

    ``totals`` says how common each label is, if ``labelled`` is a sample that doesn't tell.
    Without labelled texts every score is one half.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic")).dropna()
    rows = rows.where(F.col("toxic").isin(0, 1) & (F.length("text") <= SAMPLE_MAX_CHARS))
    totals = totals or dict(rows.groupBy("toxic").count().collect())
    sample = bounded_sample(rows, "toxic", per_label, 2).toPandas().drop_duplicates("text")
    sample = sample.sort_values("text", key=lambda t: t.map(hash_order))
    labels = sample["toxic"].to_numpy(int)
    texts = [list(map(str.lower, _TOKEN.findall(t))) for t in sample["text"]]
    seeds = _seed_words(texts, labels)
    if not any(texts):
        return ToxicityModel({}, np.zeros(1), np.zeros(2), np.zeros((2, 2)), np.zeros(3))
    chosen = np.concatenate([np.flatnonzero(labels == label)[: CHAIN_TEXTS // 2] for label in (0, 1)])
    counts = Counter(w for i in chosen for w in texts[i])
    words = {w: i + 1 for i, w in enumerate(sorted(w for w, n in counts.items() if n > 1 or w in seeds))}
    is_seed = np.array([False, *(w in seeds for w in words)])
    ids = [np.array([words.get(w, 0) for w in t], np.int32) for t in texts]
    joined, starts, used = _laid_out([ids[i] for i in chosen])
    in_toxic = labels[chosen][used][np.cumsum(starts) - 1] == 1
    chain = _fit_chain(joined, starts, (is_seed[joined] & in_toxic).astype(int), len(words) + 1)
    joined, starts, used = _laid_out(ids)
    token, _ = marginals(chain[0][joined], starts, *chain[1:])
    document = _fit_logistic(document_features(token, starts), labels[used])
    # the sample holds both labels about equally often, the table does not
    drawn = np.bincount(labels, minlength=2) + 0.5
    document[0] += np.log((totals.get(1, 0) + 0.5) / (totals.get(0, 0) + 0.5)) - np.log(drawn[1] / drawn[0])
    return ToxicityModel(words, *chain, document)


def _spans(text: str, token: np.ndarray) -> list[tuple[int, int]]:
    """Code point offsets of neighbouring toxic tokens, joined."""
    spans: list[tuple[int, int]] = []
    last = -2
    for i, match in enumerate(_TOKEN.finditer(text)):
        if token[i] >= SPAN_MARGINAL:
            spans = [*spans[:-1], (spans[-1][0], match.end())] if last == i - 1 else [*spans, match.span()]
            last = i
    return spans


def _score_texts(texts: list[str | None], model: ToxicityModel) -> list[tuple[float, list[tuple[int, int]]]]:
    without = 1 / (1 + np.exp(-model.document[0]))
    out: list[tuple[float, list[tuple[int, int]]]] = [(float(without), [])] * len(texts)
    ids = [word_ids(t, model.words) for t in texts]
    if not any(map(len, ids)):
        return out
    joined, starts, used = _laid_out(ids)
    token, _ = marginals(model.weights[joined], starts, model.start, model.transition)
    features = document_features(token, starts)
    scores = 1 / (1 + np.exp(-np.clip(features @ model.document, -30, 30)))
    bounds = [*np.flatnonzero(starts), len(joined)]
    for k, i in enumerate(used):
        spans = _spans(texts[i], token[bounds[k] : bounds[k + 1]]) if features[k, 2] >= SPAN_MARGINAL else []
        out[i] = (float(scores[k]), spans)
    return out


def score(df: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``df`` with ``score`` (0 to 1) and ``toxic_spans``, the offsets of its toxic passages.

    Columns of those names are replaced; all others are kept as they are.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, toxic_spans array<struct<start: int, end: int>>")
    def scored(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in series:
            rows, held, size = [], [], 0
            for value in batch:
                held.append(value)
                size += len(value or "") // 4
                if size >= TOKENS_AT_ONCE:
                    rows += _score_texts(held, shared.value)
                    held, size = [], 0
            rows += _score_texts(held, shared.value)
            spans = [[{"start": a, "end": b} for a, b in found] for _, found in rows]
            yield pd.DataFrame({"score": [s for s, _ in rows], "toxic_spans": spans})

    kept = [c for c in df.columns if c.lower() not in ("score", "toxic_spans")]
    found = df.withColumn("__toxicity", scored(F.col(text).cast("string")))
    return found.select(*[F.col(f"`{c}`") for c in kept], "__toxicity.score", "__toxicity.toxic_spans")

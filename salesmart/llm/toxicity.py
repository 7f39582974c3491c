"""Toxicity scores from a bag of subword embeddings.

A text is the sum of the vectors of its character n-grams over the square root of
their number, so that a few insults still show in a long text, and a linear softmax
reads it.  Vectors and softmax are trained together, so a misspelling that no
training text holds still lands near the word it imitates: the two share most of
their n-grams.

Few n-grams tell toxic texts from others, and the rest would only let the model
learn its texts by heart.  So it has vectors for those whose share of texts differs
most between the classes.  Models trained without a fifth of the texts score that
fifth, and those scores set the scale on which ``TOXIC_FROM`` is the best cut.

Training uses a bounded sample of labelled texts.  Scoring is one pass over the
table without a shuffle.  Since the softmax is linear, the trained vectors fold
into one number per n-gram bucket, and only that small table travels to the
executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM_LENGTHS = (3, 4, 5)
BUCKET_BITS = 18
CHUNK = 1 << 20
FOLDS = 5
BEYOND_CHANCE = 3
TOXIC_FROM = 0.7


def word_characters() -> np.ndarray:
    """For each code point of the basic plane, whether it can stand in a word."""
    return np.array([chr(i).isalnum() for i in range(1 << 16)])


def gram_buckets(text: str, in_word: np.ndarray) -> Iterator[np.ndarray]:
    """Bucket numbers of all n-grams of a text, in pieces of bounded size.

    Everything outside words counts as one boundary sign.  An n-gram may start
    or end with that sign but not contain it, so prefixes and suffixes of words
    differ from their insides.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.concatenate([[np.uint32(32)], codes, [np.uint32(32)]]).astype(np.uint32)
    for at in range(0, len(codes), CHUNK):
        part = codes[at : at + CHUNK + max(GRAM_LENGTHS) - 1]
        outside = ~in_word[np.minimum(part, 0xFFFF)]
        part = np.where(outside, np.uint32(32), part)
        gaps = np.cumsum(outside, dtype=np.int32)
        code = part
        for n in range(2, max(GRAM_LENGTHS) + 1):
            if len(part) < n:
                break
            code = code[: len(part) - n + 1] * np.uint32(0x01000193) + part[n - 1 :]
            if n in GRAM_LENGTHS:
                inside = gaps[n - 2 : len(gaps) - 1] == gaps[: len(gaps) - n + 1]
                found = code[:CHUNK][inside[:CHUNK]]
                yield (found * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)


@dataclass(frozen=True)
class ToxicityModel:
    """The trained classifier: a weight for each n-gram bucket, and a bias."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pd.Series) -> np.ndarray:
        """Probability of the toxic class for each text; a null text counts as empty."""
        in_word, logits = word_characters(), np.empty(len(texts))
        for row, text in enumerate(texts):
            total, grams = 0.0, 0
            for buckets in gram_buckets(text or "", in_word):
                total += float(self.weights[buckets].sum(dtype=np.float64))
                grams += len(buckets)
            logits[row] = self.bias + total / max(grams, 1) ** 0.5
        return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))


def telling_buckets(toxic: np.ndarray, clean: np.ndarray, texts: tuple[int, int], most: int) -> np.ndarray:
    """The at most ``most`` buckets whose share of texts differs most between the classes, for its chance spread.

    ``toxic`` and ``clean`` say how many texts of each class have a bucket, and
    ``texts`` how many there are.  Buckets in fewer than three texts tell nothing, nor do
    differences below ``BEYOND_CHANCE`` times their spread.
    """
    share = (toxic + clean) / sum(texts)
    spread = np.sqrt(share * (1 - share) * (1 / texts[0] + 1 / texts[1])) + 1e-9
    apart = np.where(toxic + clean >= 3, np.abs(toxic / texts[0] - clean / texts[1]) / spread, 0)
    best = np.argsort(-apart, kind="stable")[:most]
    return np.sort(best[apart[best] >= BEYOND_CHANCE])


def fit_vectors(
    rows: np.ndarray, labels: np.ndarray, dim: int, steps: int, rate: float, decay: float, seed: int
) -> tuple[np.ndarray, float]:
    """Weight of each column and bias, from vectors and softmax fitted together by full-batch Adam on cross-entropy.

    The step size falls to nothing over the second half of the steps.
    """
    # Give frequent and rare n-grams a like spread; the constant holds back the rarest.
    squares = np.einsum("ij,ij->j", rows, rows) / len(rows)
    scale = (1 / (np.sqrt(squares) + 3 * np.sqrt(squares.sum() / max(len(squares), 1)) + 1e-9)).astype(np.float32)[:, None]
    random, prior = np.random.default_rng(seed), labels.mean()
    params = {
        "vectors": random.normal(0, 0.01, (rows.shape[1], dim)).astype(np.float32),
        "softmax": random.normal(0, 0.5, (dim, 2)).astype(np.float32),
        "bias": np.log([1 - prior, prior]).astype(np.float32),
    }
    first = {k: np.zeros_like(v) for k, v in params.items()}
    second = {k: np.zeros_like(v) for k, v in params.items()}
    target = np.eye(2, dtype=np.float32)[labels]
    for step in range(1, steps + 1):
        pooled = rows @ (scale * params["vectors"])
        logits = pooled @ params["softmax"] + params["bias"]
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (odds / odds.sum(axis=1, keepdims=True) - target) / len(labels)
        slopes = {
            "vectors": scale * (rows.T @ (error @ params["softmax"].T)) + decay * params["vectors"],
            "softmax": pooled.T @ error + decay * params["softmax"],
            "bias": error.sum(axis=0),
        }
        for k, slope in slopes.items():
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope**2
            lead = first[k] / (1 - 0.9**step)
            params[k] -= rate * min(1, 2 - 2 * step / steps) * lead / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    toward = params["softmax"][:, 1] - params["softmax"][:, 0]
    return (scale * params["vectors"]) @ toward, float(params["bias"][1] - params["bias"][0])


def best_scale(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Factor and shift for logits of unseen texts that make ``TOXIC_FROM`` the cut with the best F1."""
    order = np.argsort(-logits, kind="stable")
    ranked, right = logits[order], np.cumsum(labels[order])
    quality = 2 * right / (np.arange(1, len(labels) + 1) + labels.sum())
    # No cut falls between equal scores.
    quality[:-1][ranked[:-1] == ranked[1:]] = 0
    last = int(quality.argmax())
    cut, at_cut = ranked[last : last + 2].mean(), np.log(TOXIC_FROM / (1 - TOXIC_FROM))
    factors = np.geomspace(0.1, 10, 41)
    losses = [np.logaddexp(0, np.where(labels > 0, -1, 1) * (f * (logits - cut) + at_cut)).mean() for f in factors]
    factor = float(factors[int(np.argmin(losses))])
    return factor, float(at_cut - factor * cut)


def train(
    texts: list[str | None],
    labels: np.ndarray,
    dim: int = 8,
    steps: int = 60,
    rate: float = 0.05,
    decay: float = 1e-2,
    seed: int = 7,
    most_buckets: int = 1000,
) -> ToxicityModel:
    """Fit the classifier, and set its scale on texts that the model scoring them had no part of.

    With no labels, or labels of a single class, the model returns the smoothed
    share of toxic labels for every text.  With fewer texts of a class than
    ``FOLDS``, the scale stays as trained.
    """
    labels = np.asarray(labels, dtype=np.int64)
    prior = (labels.sum() + 1) / (len(labels) + 10)
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), float(np.log(prior / (1 - prior))))
    in_word = word_characters()
    # Each class is dealt evenly over the folds.
    fold = np.where(labels > 0, np.cumsum(labels), np.cumsum(1 - labels)) % FOLDS
    held = np.zeros((FOLDS, 2, 1 << BUCKET_BITS), np.int32)
    for row, text in enumerate(texts):
        seen = np.zeros(1 << BUCKET_BITS, bool)
        for buckets in gram_buckets(text or "", in_word):
            seen[buckets] = True
        held[fold[row], labels[row]] += seen
    # The last part leaves nothing out and makes the model.
    parts = [fold != n for n in range(FOLDS)] if np.bincount(labels).min() >= FOLDS else []
    parts.append(np.ones(len(labels), bool))
    chosen = []
    for n, part in enumerate(parts):
        counts = held.sum(axis=0) - (held[n] if n < len(parts) - 1 else 0)
        sizes = np.bincount(labels[part])
        chosen.append(telling_buckets(counts[1], counts[0], (int(sizes[1]), int(sizes[0])), most_buckets))
    columns = np.unique(np.concatenate(chosen))
    # The second reading keeps only these columns, so memory does not follow the length of texts.
    rows = np.zeros((len(texts), len(columns)), np.float32)
    place = np.full(1 << BUCKET_BITS, len(columns))
    place[columns] = np.arange(len(columns))
    for row, text in enumerate(texts):
        grams = 0
        for buckets in gram_buckets(text or "", in_word):
            rows[row] += np.bincount(place[buckets], minlength=len(columns) + 1)[:-1]
            grams += len(buckets)
        rows[row] /= max(grams, 1) ** 0.5
    unseen = np.zeros(len(labels))
    for part, buckets in zip(parts, chosen):
        own = rows[:, np.searchsorted(columns, buckets)]
        found, bias = fit_vectors(own[part], labels[part], dim, steps, rate, decay, seed)
        unseen[~part] = own[~part] @ found + bias
    factor, shift = best_scale(unseen, labels) if len(parts) > 1 else (1.0, 0.0)
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    weights[chosen[-1]] = factor * found
    return ToxicityModel(weights, factor * bias + shift)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> tuple[list[str | None], np.ndarray]:
    """Texts and 0/1 labels of at most ``max_rows`` labelled rows, the same ones on every run.

    ``labels`` has a row per document with ``doc_id`` and ``toxic``; null labels
    are left out.  Rows are picked by a hash of their id before any text is read.
    """
    picked = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    rows = picked.join(docs.select("doc_id", "text"), "doc_id").orderBy("doc_id", "text").limit(max_rows).toPandas()
    return rows["text"].tolist(), rows["toxic"].to_numpy(dtype=np.int64)


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 2500) -> ToxicityModel:
    """Train on at most ``max_rows`` labelled documents, which bounds the driver's memory."""
    return train(*labelled_sample(docs, labels, max_rows))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to every row, from its whole text; a null text counts as empty.

    All columns and repeated rows stay; a column named ``toxicity`` is replaced.
    """
    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(texts))

    return docs.withColumn("toxicity", toxicity("text"))

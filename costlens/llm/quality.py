"""Document quality by a supervised subword model.

Hashed words, word pairs and character n-grams each have a learned vector; a
document is the mean of its vectors, and a softmax layer turns it into a
probability.  Training runs in numpy on a bounded sample of labelled rows.
Scoring needs one number per hashed feature and reads every text as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HASH_BITS = 18
DIMENSIONS = 8
EPOCHS = 6
LEARNING_RATE = 10.0
#: At most so many labelled documents are used for training, chosen by a hash of their id.
TRAINING_ROWS = 4000
ACCEPT = 0.7
_CHUNK = 1 << 20
_PRIME = np.uint32(16777619)
_POWERS = np.cumprod(np.full(_CHUNK + 2, _PRIME, dtype=np.uint32), dtype=np.uint32)
_INVERSES = np.cumprod(np.full(_CHUNK + 2, pow(int(_PRIME), -1, 1 << 32), dtype=np.uint32), dtype=np.uint32)

#: Letters by case, digits and other characters as they are: n-grams over this view see layout, not spelling.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[ord("a") : ord("z") + 1] = _SHAPE[128:] = ord("a")
_SHAPE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE[ord("0") : ord("9") + 1] = ord("0")


def _ngrams(data: np.ndarray, width: int, seed: int) -> np.ndarray:
    if len(data) < width:
        return np.empty(0, dtype=np.uint32)
    out = np.full(len(data) - width + 1, seed, dtype=np.uint32)
    for k in range(width):
        out *= _PRIME
        out += data[k : len(data) - width + 1 + k]
    return out


def _words(data: np.ndarray, begun: tuple[int, int]) -> tuple[np.ndarray, tuple[int, int]]:
    """A hash per word that ends in `data`, from differences of one running polynomial hash.

    `begun` is the hash and length of the unfinished word before `data`; that
    of the last word, if it is unfinished, is given back in the same way.
    """
    marks = np.concatenate(([False], data > 32, [False]))
    edges = np.flatnonzero(marks[1:] != marks[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate((np.zeros(1, np.uint32), np.cumsum(data * _POWERS[: len(data)], dtype=np.uint32)))
    words = (sums[ends] - sums[starts]) * _INVERSES[starts]
    lengths = ends - starts
    value, length = begun
    if length and marks[1]:
        words[0] = (value + int(words[0]) * pow(int(_PRIME), length, 1 << 32)) % (1 << 32)
        lengths[0] += length
    elif length:
        words, lengths = np.append(np.uint32(value), words), np.append(length, lengths)
    if marks[-2]:
        return words[:-1], (int(words[-1]), int(lengths[-1]))
    return words, (0, 0)


def features(text: str | None) -> Iterator[np.ndarray]:
    """Hashed features of a text, in parts for a long one: words, differences of neighbours and n-grams.

    A word pair is hashed by the difference of its words, so that all repeated
    words share one feature.  The parts together have the features of the whole.
    """
    whole = np.frombuffer(f" {text or ''} ".encode("utf-8", "replace"), dtype=np.uint8)
    last, begun = np.empty(0, dtype=np.uint32), (0, 0)
    for at in range(0, len(whole), _CHUNK):
        words, begun = _words(whole[at : at + _CHUNK].astype(np.uint32), begun)
        pairs = np.diff(np.concatenate((last, words)))
        last = words[-1:] if len(words) else last

        def ngrams(view: np.ndarray, width: int, seed: int) -> np.ndarray:
            return _ngrams(view[: _CHUNK + width - 1], width, seed)  # those that begin in this part

        data = whole[at : at + _CHUNK + 6]
        shape, wide = _SHAPE[data], data.astype(np.uint32)
        hashes = np.concatenate((words + np.uint32(1), pairs * np.uint32(3) + np.uint32(2), ngrams(wide, 3, 3),
                                 ngrams(wide, 5, 4), ngrams(shape, 4, 5), ngrams(shape, 7, 6)))
        hashes ^= hashes >> np.uint32(15)
        hashes *= np.uint32(2246822519)
        yield hashes >> np.uint32(32 - HASH_BITS)


def train(texts: list[str], labels: list[int]) -> np.ndarray:
    """Learn vectors and output layer by stochastic gradient descent; give each feature's share of the logit.

    The last element is the constant.  Without both labels the model knows
    only the share of the label it has seen (one half without any row).
    """
    rng = np.random.default_rng(7)
    vectors = rng.uniform(-1, 1, (1 << HASH_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    output, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    rows = []
    for text in texts:
        found, counts = np.unique(np.concatenate(list(features(text))), return_counts=True)
        rows.append((found, (counts / counts.sum()).astype(np.float32)))
    for epoch in range(EPOCHS):
        rate = LEARNING_RATE * (1 - epoch / EPOCHS)
        for k in rng.permutation(len(rows)):
            found, share = rows[k]
            mean = share @ vectors[found]
            logits = mean @ output + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[k]] -= 1
            step = output @ error
            output -= 0.01 * rate * np.outer(mean, error)
            bias -= 0.001 * rate * error
            vectors[found] -= rate * np.outer(share, step)
    return np.append(vectors @ (output[:, 1] - output[:, 0]), bias[1] - bias[0]).astype(np.float32)


def score(text: str | None, model: np.ndarray) -> float:
    """Probability of label 1."""
    total = count = 0
    for part in features(text):
        total += float(model[part].sum(dtype=np.float64))
        count += len(part)
    return float(1 / (1 + np.exp(-(total / max(count, 1) + float(model[-1])))))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Train on at most `rows` labelled documents that are not held out; unlabelled and null rows are left out."""
    known = (labels.select("doc_id", F.col("quality").cast("int").alias("label"))
             .where(F.col("label").isin(0, 1) & ~held_out(F.col("doc_id")))
             .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    sample = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
              .orderBy(F.xxhash64("doc_id"), "text").limit(rows).select("text", "label").collect())
    return train([r["text"] or "" for r in sample], [r["label"] for r in sample])


def scorer(model: np.ndarray):
    """A column function that scores texts with the model."""

    @F.pandas_udf("double")
    def quality(text: pd.Series) -> pd.Series:
        return pd.Series([score(t, model) for t in text], dtype="float64")

    return quality


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row of `docs`; null and empty texts are scored too."""
    quality = scorer(fit(docs, labels))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` that the classifier accepts."""
    return docs.where(scorer(fit(docs, labels))(docs["text"]) >= ACCEPT)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels table."""
    return score_quality(spark.read.parquet(f"{data_dir}/documents.parquet"),
                         spark.read.parquet(f"{data_dir}/labels.parquet"))

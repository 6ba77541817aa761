"""Document quality from a linear-chain conditional random field over lines.

Junk comes in runs: menus, shouting, symbols, word lists. The model therefore labels the lines of a
document as one sequence. What speaks for a line being good is a weighted sum of its own features and
those of the lines before and after it, and two more weights say how much neighbours agree. The
forward-backward algorithm gives each line's probability of being good, and their mean, weighted by
length, is the document's share of good text. A logistic curve turns that share into the score.

Only labels of whole documents are known. Training starts with each line labelled as its document.
The lines of bad documents that the first model finds good are then relabelled, and it is fitted again.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.text import documents
from encore.sources.tables import load_table

#: Labelled documents of each label that training uses, chosen by a hash of their ids.
SAMPLE_PER_LABEL = 1000
_STEPS = 100
_PUNCTUATION = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum())
_CLASSES = len(_PUNCTUATION) + 5
FEATURES = _CLASSES + 6
_CHUNK = 4096


def _byte_classes() -> np.ndarray:
    """Each punctuation mark is a class; the others are lower case, upper case, digits, white space, not ASCII."""
    classes = np.full(256, len(_PUNCTUATION) + 4)
    for byte in range(128):
        text = chr(byte)
        other = 0 if text.islower() else 1 if text.isupper() else 2 if text.isdigit() else 3
        classes[byte] = _PUNCTUATION.index(byte) if byte in _PUNCTUATION else len(_PUNCTUATION) + other
    return classes


_CLASS_OF = _byte_classes()


def line_features(lines: list[bytes], seen: set[int]) -> np.ndarray:
    """A row of features for each line. `seen` has hashes of the document's earlier lines, and gets these."""
    rows = np.zeros((len(lines), FEATURES))
    for row, line in zip(rows, lines):
        size, words, name = len(line), line.split(), hash(line)
        row[:_CLASSES] = np.bincount(_CLASS_OF[np.frombuffer(line, np.uint8)], minlength=_CLASSES) / (size or 1)
        row[_CLASSES:] = (log(size + 1), log(len(words) + 1), size / (len(words) + 1) / 10,
                          len(set(words)) / (len(words) or 1), name in seen, 1)
        seen.add(name)
    rows[:, :_CLASSES] **= 0.5  # rare marks count for more than their share
    return rows


def with_neighbours(rows: np.ndarray) -> np.ndarray:
    """Beside each line's features those of the line before and the line after; zeros at either end."""
    around = np.vstack([np.zeros(rows.shape[1]), rows, np.zeros(rows.shape[1])])
    return np.hstack([around[:-2], rows, around[2:]])


def marginals(good: np.ndarray, links: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected number of each pair of neighbouring labels.

    `good` says how much speaks for each line alone, for documents of `sizes` lines that stand one after
    the other; `links` has the weights of a label (row) before another (column). All documents advance
    together, one line at a time. Rescaling at each step keeps products of long documents in range.
    """
    half = np.clip(good, -30, 30) / 2
    emit = np.exp(np.stack([-half, half], axis=1))
    order = np.argsort(-sizes, kind="stable")
    first, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
    longer = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")  # documents with a line at each place
    ahead, behind, link, pairs = emit.copy(), np.ones_like(emit), np.exp(links), np.zeros((2, 2))
    for t in range(1, sizes[0]):
        at = first[:longer[t]] + t
        step = (ahead[at - 1] @ link) * emit[at]
        ahead[at] = step / step.sum(axis=1, keepdims=True)
    for t in range(sizes[0] - 1, 0, -1):
        at = first[:longer[t]] + t
        after = emit[at] * behind[at]
        both = ahead[at - 1][:, :, None] * link * after[:, None, :]
        pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        step = after @ link.T
        behind[at - 1] = step / step.sum(axis=1, keepdims=True)
    both = ahead * behind
    return both[:, 1] / both.sum(axis=1), pairs


@dataclass
class LineField:
    """A trained model."""

    weights: np.ndarray  # rows: the line before, the line, the line after; columns: features
    links: np.ndarray
    slope: float = 1.0
    middle: float = 0.5

    def good_shares(self, texts: list[bytes]) -> np.ndarray:
        """The share of good text in each document."""
        evidence, lengths = [], []
        for text in texts:
            lines, seen = text.split(b"\n"), set()
            votes = np.vstack([line_features(lines[i:i + _CHUNK], seen) @ self.weights.T for i in range(0, len(lines), _CHUNK)])
            good = votes[:, 1].copy()
            good[1:] += votes[:-1, 0]
            good[:-1] += votes[1:, 2]
            evidence.append(good)
            lengths.append(np.maximum(np.fromiter(map(len, lines), int, len(lines)), 1))
        sizes = np.array([len(x) for x in lengths])
        good, _ = marginals(np.concatenate(evidence), self.links, sizes)
        weight, starts = np.concatenate(lengths), np.cumsum(sizes) - sizes
        return np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """For each document, how likely its label is 1."""
        return _logistic(self.slope * (self.good_shares(texts) - self.middle))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _fit_lines(features: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> LineField:
    """Maximum likelihood with a small penalty, by gradient ascent with Adam's step sizes."""
    mean, scale, width = features.mean(axis=0), features.std(axis=0) + 1e-3, features.shape[1]
    constant = 2 * FEATURES - 1  # the last feature of the line itself is always 1
    mean[constant], scale[constant] = 0, 1
    scaled = (features - mean) / scale
    last = np.cumsum(sizes) - 1
    at = np.setdiff1d(np.arange(len(labels)), last)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[at], labels[at + 1]), 1)
    values, speed, power = np.zeros(width + 4), 0, 0
    for step in range(1, _STEPS + 1):
        good, pairs = marginals(scaled @ values[:width], values[width:].reshape(2, 2), sizes)
        slope = np.append(scaled.T @ (labels - good), seen - pairs) / len(labels) - 1e-4 * values
        speed, power = 0.9 * speed + 0.1 * slope, 0.99 * power + 0.01 * slope ** 2
        values += 0.1 * (speed / (1 - 0.9 ** step)) / (np.sqrt(power / (1 - 0.99 ** step)) + 1e-8)
    weights = values[:width] / scale
    weights[constant] -= mean @ weights
    return LineField(weights.reshape(3, -1), values[width:].reshape(2, 2))


def _fit_curve(shares: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the logistic curve from share to label, by Newton's method with a penalty."""
    x, values = np.stack([shares - 0.5, np.ones(len(shares))], axis=1), np.zeros(2)
    for _ in range(30):
        p = _logistic(x @ values)
        values += np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(2), x.T @ (labels - p) - 0.1 * values)
    slope = max(values[0], 1.0)  # more good text never lowers a score
    return slope, 0.5 - values[1] / slope


def fit(texts: list[bytes], labels: list[int]) -> LineField:
    """Train on whole documents and their labels (1 good, 0 bad). Without any, every score is 0.5."""
    if not texts:
        return LineField(np.zeros((3, FEATURES)), np.zeros((2, 2)))
    rows = [line_features(text.split(b"\n"), set()) for text in texts]
    features, sizes = np.vstack([with_neighbours(r) for r in rows]), np.array([len(r) for r in rows])
    of_lines = np.repeat(labels, sizes)
    first = _fit_lines(features, sizes, of_lines)
    good, _ = marginals(features @ first.weights.ravel(), first.links, sizes)
    field = _fit_lines(features, sizes, np.where(good > 0.5, 1, of_lines))
    field.slope, field.middle = _fit_curve(field.good_shares(texts), np.array(labels))
    return field


def train(docs: DataFrame, labels: DataFrame, usable: Column, per_label: int = SAMPLE_PER_LABEL) -> LineField:
    """Fit a model on labelled documents for which `usable`, a condition on doc_id, holds.

    `labels` has doc_id and quality; other values than 0 and 1 are ignored. At most `per_label`
    documents of each label are used, those whose ids have the smallest hashes.
    """
    known = labels.filter(usable).select("doc_id", "quality").distinct()
    bad, good = [known.filter(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
                 for label in (0, 1)]
    sample = bad.unionAll(good)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    rows = texts.join(F.broadcast(sample), "doc_id").select("text", "quality").toPandas()  # per_label rows of each label
    return fit(list(rows["text"]), list(rows["quality"]))


def quality_score(docs: DataFrame, field: LineField) -> Column:
    """Score of each document's `text`, from 0 to 1. A null text counts as an empty one, which is a single
    line without features; its score depends on the model like any other."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        texts = [text or b"" for text in texts]
        return pd.Series(np.concatenate([shared.value.scores(texts[i:i + 256]) for i in range(0, len(texts), 256)]))

    return score(docs["text"].cast("binary"))


def _held_out() -> Column:
    """A third of all documents, by id, that training never sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def drop_bad_documents(docs: DataFrame, labels: DataFrame, labelled_docs: DataFrame | None = None) -> DataFrame:
    """The documents that score 0.5 or more, with all their columns. The model learns from `labels` and the
    texts of `labelled_docs`, by default those of the documents themselves."""
    field = train(docs if labelled_docs is None else labelled_docs, labels, ~_held_out())
    return docs.filter(quality_score(docs, field) >= 0.5)


def run_quality_classifier(spark: SparkSession, location: str) -> DataFrame:
    """Quality of every document."""
    docs = documents(spark, location)
    field = train(docs, load_table(spark, location, "labels"), ~_held_out())
    return docs.select("doc_id", _held_out().alias("held_out"), quality_score(docs, field).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

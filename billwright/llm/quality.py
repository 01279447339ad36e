"""Quality classifier: a factorisation machine over words, text structure and metadata.

Each pair of features interacts through the product of two short vectors. The sum
over all pairs is half of (the square of the summed vectors minus the sum of
their squares), so scoring takes time in proportion to a text's features.

Words are hashed into a fixed number of features, once per distinct word. The
structure features describe repetition, letter case, symbols and line shape;
the metadata feature is the recorded length. The model is fitted on a bounded
sample of labelled rows and scores every text whole.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABELLED_SAMPLE = 6000
WORDS = 1 << 15
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
LETTERS = UPPER + UPPER.lower() + bytes(range(128, 256))
SPACES = b" \t\n\r\v\f"
STRUCTURE = 10
SCORED_AT_ONCE = 256


def features(text: bytes | None, recorded_length: float) -> tuple[np.ndarray, np.ndarray]:
    """(hashed distinct words, structure and metadata values) of one text; NULL is empty, an unknown length 0."""
    text = text or b""
    words = text.lower().split()
    distinct = set(words)
    size, count = max(len(text), 1), max(len(words), 1)
    lines = text.split(b"\n")
    symbols = len(text.translate(None, LETTERS + DIGITS + SPACES))
    values = (
        np.log1p(len(text)) / 10, len(distinct) / count, np.log1p(count / max(len(distinct), 1)), len(text) / count / 10,
        (size - len(text.translate(None, UPPER))) / size, symbols / size,
        (size - len(text.translate(None, DIGITS))) / size, len(set(lines)) / len(lines),
        np.log1p(len(lines)) / 5, np.log1p(recorded_length if recorded_length > 0 else 0) / 10,
    )
    hashed = np.fromiter(map(zlib.crc32, distinct), np.int64, len(distinct)) % WORDS
    return np.unique(hashed).astype(np.int32), np.array(values, np.float32)


@dataclass
class FactorisationMachine:
    """``weights`` has a row per word and then per structure feature: its own weight, then its vector."""

    bias: float
    weights: np.ndarray

    def scores(self, words: list[np.ndarray], values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each text."""
        return 1 / (1 + np.exp(-np.clip(self.sums(words, values)[0], -30, 30)))

    def sums(self, words: list[np.ndarray], values: np.ndarray) -> tuple:
        """(score before squashing, summed vectors) per text, and the word, text and value of each word feature."""
        sizes = np.array([len(w) for w in words], int)
        flat = np.concatenate([*words, np.zeros(0, np.int32)])
        owner = np.repeat(np.arange(len(words)), sizes)
        share = (1 / np.sqrt(np.maximum(sizes, 1)))[owner].astype(np.float32)
        picked = self.weights[flat] * share[:, None]
        picked = np.column_stack((picked, (picked[:, 1:] ** 2).sum(axis=1)))
        totals = np.zeros((len(words), picked.shape[1]), np.float32)
        filled = np.flatnonzero(sizes)
        if len(filled):
            totals[filled] = np.add.reduceat(picked, (np.cumsum(sizes) - sizes)[filled], axis=0)
        shape = self.weights[WORDS:]
        totals[:, :-1] += values @ shape
        squares = totals[:, -1] + (values**2) @ (shape[:, 1:] ** 2).sum(axis=1)
        summed = totals[:, 1:-1]
        return self.bias + totals[:, 0] + ((summed**2).sum(axis=1) - squares) / 2, summed, flat, owner, share


def fit(words: list[np.ndarray], values: np.ndarray, labels: np.ndarray, factors: int = 6, steps: int = 1200,
        batch: int = 64, rate: float = 0.05, decay: float = 1e-4, seed: int = 1) -> FactorisationMachine:
    """Fit by mini-batches with a step size per weight; without rows every text scores one half."""
    rng = np.random.default_rng(seed)
    size = WORDS + STRUCTURE
    weights = np.column_stack((np.zeros(size), rng.normal(0, 0.02, (size, factors)))).astype(np.float32)
    if not len(labels):
        return FactorisationMachine(0.0, weights * 0)
    share = np.clip(labels.mean(), 0.01, 0.99)
    model = FactorisationMachine(float(np.log(share / (1 - share))), weights)
    history = np.full(weights.shape, 1e-4, np.float32)
    batches = max(len(labels) // batch, 1)
    for _ in range(-(-steps // batches)):
        for rows in np.array_split(rng.permutation(len(labels)), batches):
            x = values[rows]
            raw, summed, flat, owner, value = model.sums([words[i] for i in rows], x)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[rows]).astype(np.float32) / len(rows)
            used, place = np.unique(flat, return_inverse=True)
            pull = (error[owner] * value)[:, None]
            slope = np.zeros((len(used) + STRUCTURE, factors + 1), np.float32)
            np.add.at(slope, place, pull * np.column_stack(
                (np.ones(len(flat), np.float32), summed[owner] - value[:, None] * weights[flat, 1:])))
            slope[len(used):, 0] = error @ x
            slope[len(used):, 1:] = (x * error[:, None]).T @ summed - ((x**2).T @ error)[:, None] * weights[WORDS:, 1:]
            used = np.append(used, np.arange(WORDS, size))
            slope += decay * weights[used]
            history[used] += slope**2
            weights[used] -= rate * slope / np.sqrt(history[used])
            model.bias -= rate * float(error.sum())
    return model


def _inputs(documents: DataFrame) -> list[Column]:
    length = F.col("n_chars") if "n_chars" in documents.columns else F.lit(0)
    return [F.col("text").cast("binary").alias("_text"), F.coalesce(length.cast("double"), F.lit(0.0)).alias("_length")]


def train(documents: DataFrame, labels: DataFrame, sample: int = LABELLED_SAMPLE) -> FactorisationMachine:
    """Fit on at most ``sample`` rows of ``labels`` (doc_id, label 0 or 1), spread over all ids.

    Rows with a NULL id or label, and labels without a document, teach nothing.
    """
    chosen = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(F.min("label").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [features(t, n) for t, n in zip(batch["_text"], batch["_length"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"].astype(float),
                                "words": [w.tobytes() for w, _ in pairs], "shape": [v.tobytes() for _, v in pairs]})

    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", *_inputs(documents)).join(chosen, "doc_id").mapInPandas(
        extract, f"doc_id {kind}, label double, words binary, shape binary").toPandas()  # at most ``sample`` documents
    rows = rows.sort_values(["doc_id", "words"], ignore_index=True)
    values = np.array([np.frombuffer(v, np.float32) for v in rows["shape"]]).reshape(-1, STRUCTURE)
    return fit([np.frombuffer(w, np.int32) for w in rows["words"]], values, rows["label"].to_numpy(float))


def score(documents: DataFrame, model: FactorisationMachine, into: str = "score") -> DataFrame:
    """``documents`` with the probability that a text is good as column ``into``; every row gets one."""
    columns = [c for c in documents.columns if c != into]
    schema = documents.select(*columns).withColumn(into, F.lit(0.0)).schema

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SCORED_AT_ONCE):
                part = batch.slice(start, SCORED_AT_ONCE)
                pairs = [features(t, n) for t, n in zip(*(part.column(i).to_pylist() for i in (-2, -1)))]
                values = np.array([v for _, v in pairs], np.float32).reshape(-1, STRUCTURE)
                scores = model.scores([w for w, _ in pairs], values).astype(float)
                yield pa.RecordBatch.from_arrays([*part.columns[:-2], pa.array(scores)], names=schema.names)

    return documents.select(*columns, *_inputs(documents)).mapInArrow(rated, schema)

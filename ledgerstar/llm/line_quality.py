"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its evidence are measures of itself and of both neighbours; a
transition table ties neighbouring labels together. Forward and backward passes give each
line's probability of being good, and their mean, weighted by line length, is the score of
the document. Labels exist for documents only, so in training all lines carry the label of
their document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

# The model is fitted on at most this many labelled documents, chosen by a hash of their ids.
TRAINING_DOCUMENTS = 4_000
STEPS, RATE, PENALTY = 250, 0.1, 1e-3
SLICE_ROWS = 256

_SYMBOLS, _MARKS, _DIGITS = b"#*$%&|<>{}[]=~^_\\/@", b"!?", b"0123456789"
_UPPER, _ENDS = bytes(range(65, 91)), b".,;:"


def _line(line: bytes, before: frozenset) -> tuple[list[float], frozenset]:
    """Measures of one line, given the words of the line before it."""
    words = line.split()
    kinds, n, size = frozenset(words), len(words) or 1, len(line) or 1
    short = sum(len(w) < 4 for w in kinds)

    def share(chars: bytes) -> float:
        return (len(line) - len(line.translate(None, chars))) / size

    return [
        1.0, np.log1p(len(words)) / 5, len(kinds) / n, short / n, min(len(line) / n, 30.0) / 10,
        4 * share(_SYMBOLS), 4 * share(_MARKS), share(_UPPER), 4 * share(_DIGITS), 4 * share(_ENDS),
        len(kinds & before) / (len(kinds) or 1), float(not words),
    ], kinds


WIDTH = 12


def line_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A row per line: its own measures, then those of the line before and after. Also the
    lines' lengths. An empty text is one empty line."""
    rows, before = [], frozenset()
    lines = text.split(b"\n")
    for line in lines:
        row, before = _line(line, before)
        rows.append(row)
    own = np.zeros((len(rows) + 2, WIDTH), np.float32)
    own[1:-1] = rows
    return np.concatenate([own[1:-1], own[:-2], own[2:]], 1), np.array([len(x) for x in lines], float)


@dataclass
class LineField:
    """Weights of the good label's evidence, and the transition table between labels."""

    weights: np.ndarray
    moves: np.ndarray

    def marginals(self, features: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of good for every line, and the expected uses of each transition per
        document. Documents lie one after another in ``features``, ``counts`` lines each;
        their chains are advanced together, longest first."""
        order = np.argsort(-counts, kind="stable")
        starts = (np.cumsum(counts) - counts)[order]
        counts = counts[order]
        evidence = np.stack([np.zeros(len(features)), features @ self.weights], 1)
        evidence = np.exp(evidence - evidence.max(1, keepdims=True)).clip(1e-30)
        table = np.exp(self.moves - self.moves.max())
        active = [int(np.searchsorted(-counts, -t, side="left")) for t in range(int(counts[0]))]
        forward, backward = np.ones((2, len(features), 2))
        for t, n in enumerate(active):
            at = starts[:n] + t
            f = evidence[at] * (forward[at - 1] @ table if t else 1.0)
            forward[at] = f / f.sum(1, keepdims=True)
        uses = np.zeros((len(counts), 2, 2))
        for t in range(len(active) - 1, 0, -1):
            at = starts[: active[t]] + t
            onward = evidence[at] * backward[at]
            pair = forward[at - 1][:, :, None] * table * onward[:, None, :]
            uses[: len(at)] += pair / pair.sum((1, 2), keepdims=True)
            b = onward @ table.T
            backward[at - 1] = b / b.sum(1, keepdims=True)
        both = forward * backward
        back = np.empty_like(uses)
        back[order] = uses
        return both[:, 1] / both.sum(1), back

    @classmethod
    def fit(cls, features: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> LineField:
        """Maximum likelihood by gradient ascent with momentum. Good and bad documents weigh the
        same in sum, and so do the documents of either kind, however many lines they have."""
        field = cls(np.zeros(features.shape[1]), np.zeros((2, 2)))
        shares = np.bincount(labels, minlength=2) * len(np.unique(labels))
        by_line = 1 / shares[labels] / counts
        weight, truth = np.repeat(by_line, counts), np.repeat(labels, counts)
        seen = np.diag([((labels == k) * (counts - 1) * by_line).sum() for k in (0, 1)])
        size = features.shape[1]
        first, second = np.zeros((2, size + 4))
        for step in range(1, STEPS + 1):
            good, uses = field.marginals(features, counts)
            slope = np.append(((truth - good) * weight) @ features, (seen - np.tensordot(by_line, uses, 1)).ravel())
            slope -= PENALTY * np.append(field.weights, field.moves.ravel())
            first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
            change = RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
            field = cls(field.weights + change[:size], field.moves + change[size:].reshape(2, 2))
        return field

    def scores(self, texts: list[bytes]) -> np.ndarray:
        rows, lengths = zip(*map(line_features, texts), strict=True)
        counts = np.array([len(r) for r in rows])
        good, _ = self.marginals(np.concatenate(rows), counts)
        heavy = np.concatenate(lengths) + 1e-6
        ends = np.cumsum(counts) - counts
        return np.add.reduceat(good * heavy, ends) / np.add.reduceat(heavy, ends)


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> LineField:
    """Fit the field on labelled documents (``labels``: ``doc_id``, ``quality`` 0 or 1).

    Only line measures of the bounded sample reach the driver. Without any label every line
    is as likely good as bad."""
    sample = labels.where("quality is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    # ``limit`` ids and labels: bounded, so the documents stay where they are.
    rows = docs.select("doc_id", "text").join(F.broadcast(sample.select("doc_id", "quality")), "doc_id")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [line_features(t or b"")[0].astype("<f4").tobytes() for t in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["quality"].cast(pa.int32()), pa.array(found, pa.binary())], names=["doc_id", "quality", "lines"])

    found = sorted(rows.mapInArrow(measure, "doc_id long, quality int, lines binary").collect())
    if not found:
        return LineField(np.zeros(3 * WIDTH), np.zeros((2, 2)))
    lines = [np.frombuffer(bytes(r["lines"]), "<f4").reshape(-1, 3 * WIDTH) for r in found]
    return LineField.fit(np.concatenate(lines), np.array([len(x) for x in lines]), np.array([r["quality"] for r in found]))


def score_documents(docs: DataFrame, field: LineField) -> DataFrame:
    """``docs`` with ``score`` from 0 to 1, higher for better text. Null texts are scored as
    empty ones; other columns are kept, and an existing ``score`` is replaced."""
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                found = shared.value.scores([t or b"" for t in part["text"].cast(pa.binary()).to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.float64())], names=[*part.schema.names, "score"])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("score", DoubleType())]))

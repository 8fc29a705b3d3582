"""Quality of texts as an ordered grade: a cumulative-link regression on hashed text.

All grades share one weight for each hashed feature; ordered thresholds cut the resulting score into
grades. That gives a text's expected grade, and the chance that its grade is at least a given one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nomina.llm.storage import labelled_sample
from nomina.llm.words import slices, word_hashes

SAMPLE_TEXTS = 3000  # most graded texts that the model is fitted on
BUCKETS = 1 << 12
ROUNDS = 300


def _features(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """For each text of a batch its hashed three-byte runs and, in the last bucket, words that repeat the word before."""
    words, offsets = word_hashes(batch.column("text"))
    for text, a, b in zip(batch.column("text"), offsets, offsets[1:]):
        data = np.frombuffer((text.as_py() or "").encode(), dtype=np.uint8).astype(np.uint32)
        runs = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
        hashed = (runs * np.uint32(0x9E3779B1)) >> np.uint32(20)
        repeats = int((words[a + 1 : b] == words[a : b - 1]).sum()) if b > a else 0
        counts = np.bincount(hashed, minlength=BUCKETS)[:BUCKETS].astype(np.float32) / max(1, len(hashed))
        counts[-1] = repeats / max(1, b - a)
        yield counts


def _feature_rows(label: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([f.tobytes() for f in _features(batch)], pa.binary()), batch.column(label)], ["features", "grade"])

    return rows


@dataclass
class GradeModel:
    """Shared weights and ordered thresholds; `grades` are the grades in order."""

    grades: list[int]
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: np.ndarray) -> np.ndarray:
        """For each text the chance that its grade is at least each grade but the lowest."""
        return _sigmoid((features @ self.weights)[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_grades(docs: DataFrame, ratings: DataFrame, column: str = "grade") -> GradeModel:
    """Fit on the texts of `docs` that `ratings` (doc_id and an integer grade) covers.

    At most about SAMPLE_TEXTS texts count, chosen by a hash of doc_id. With a single grade, or none,
    the model gives every text that grade (0 for none). Ratings without a text are left out.
    """
    sample = labelled_sample(docs, ratings.select("doc_id", F.col(column).cast("int").alias("grade")), "grade", SAMPLE_TEXTS)
    rows = sample.mapInArrow(_feature_rows("grade"), "features binary, grade int").toArrow()
    features = np.frombuffer(b"".join(rows.column("features").to_pylist()), dtype=np.float32).reshape(-1, BUCKETS)
    grades, ranks = np.unique(rows.column("grade").to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return GradeModel([int(g) for g in grades] or [0], np.zeros(BUCKETS, np.float32), np.zeros(0, np.float32))
    scale = 1 / np.sqrt(features.mean(axis=0) + 1e-5)  # rare features weigh as much as frequent ones
    weights, thresholds = _descend(features * scale, ranks, len(grades))
    return GradeModel([int(g) for g in grades], (weights * scale).astype(np.float32), thresholds)


def _descend(x: np.ndarray, ranks: np.ndarray, n_grades: int) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the mean negative log likelihood with Adam; thresholds stay ordered as sums of positive steps."""
    share = np.clip(np.cumsum(np.bincount(ranks, minlength=n_grades))[:-1] / len(ranks), 1e-3, 1 - 1e-3)
    start = np.log(share / (1 - share))
    values = np.concatenate([np.zeros(x.shape[1]), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    first, second = np.zeros_like(values), np.zeros_like(values)
    n = x.shape[1]
    for turn in range(1, ROUNDS + 1):
        steps = np.exp(values[n + 1 :])
        cuts = np.concatenate([[-np.inf], values[n] + np.concatenate([[0], np.cumsum(steps)]), [np.inf]])
        score = x @ values[:n].astype(np.float32)
        low, high = _sigmoid(cuts[ranks] - score), _sigmoid(cuts[ranks + 1] - score)
        low_slope, high_slope = low * (1 - low), high * (1 - high)
        chance = np.maximum(high - low, 1e-9)
        by_cut = np.bincount(ranks, -high_slope / chance, n_grades)[:-1] + np.bincount(ranks, low_slope / chance, n_grades)[1:]
        slope = np.concatenate([x.T @ ((high_slope - low_slope) / chance).astype(np.float32), [by_cut.sum()], np.cumsum(by_cut[::-1])[::-1][1:] * steps]) / len(ranks)
        slope[:n] += 1e-4 * values[:n]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        values -= 0.1 * (first / (1 - 0.9**turn)) / (np.sqrt(second / (1 - 0.999**turn)) + 1e-8)
    return values[:n], values[n] + np.concatenate([[0], np.cumsum(np.exp(values[n + 1 :]))])


def _grader(model: GradeModel):
    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                tails = np.concatenate([model.tails(f[None]) for f in _features(batch)])
                expected = model.grades[0] + tails @ np.diff(model.grades)
                lists = pa.ListArray.from_arrays(np.arange(batch.num_rows + 1, dtype=np.int32) * tails.shape[1], pa.array(tails.ravel().astype(float)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(expected.astype(float)), lists], ["doc_id", "expected_grade", "tail_chances"])

    return grade


def grade_texts(docs: DataFrame, model: GradeModel) -> DataFrame:
    """Grade every whole text: doc_id, expected_grade and tail_chances.

    tail_chances[k] is the chance that the grade is at least the (k + 2)th lowest one. A null text is
    graded as an empty one, which has no features and gets the chances of the thresholds alone. Columns
    other than doc_id and text are ignored; repeated rows are graded alike.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(_grader(model), "doc_id long, expected_grade double, tail_chances array<double>")

"""Small linear text classifiers: trained on a bounded sample, applied inside Spark tasks.

A model is a vocabulary with one weight per term, so scoring a text costs one
set intersection.  The vocabulary is chosen by a Spark aggregation over the
sample; only the chosen terms and the sample's 0/1 features reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Terms = Callable[[str], set]


def sample_labels(labels: DataFrame, id_col: str, columns: Sequence[str], max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled ids, the first ones in the order of a hash; rows with a null label or id are left out."""
    known = labels.select(F.col(id_col).alias("_id"), *(F.col(c).cast("int").alias(c) for c in columns)).dropna()
    return known.orderBy(F.xxhash64("_id"), "_id").limit(max_rows)


def term_rows(df: DataFrame, text_col: str, terms: Terms, keep: Sequence[str]) -> DataFrame:
    """``keep`` and the distinct ``terms`` of each text; a null text has none."""
    chosen = df.select(*keep, text_col)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in chosen.schema[:-1])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([sorted(terms(t or "")) for t in batch.column(len(keep)).to_pylist()], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], names=[*keep, "terms"])

    return chosen.mapInArrow(extract, f"{schema}, terms array<string>")


def choose_terms(rows: DataFrame, label: str, size: int) -> list[str]:
    """The ``size`` terms whose presence tells most about the label (chi-squared over the rows of ``term_rows``)."""
    total = rows.agg(F.count("*").alias("n"), F.sum(label).alias("pos")).first()
    n, pos = float(total["n"]), float(total["pos"] or 0)
    if not 0 < pos < n:
        return []
    seen = rows.select(label, F.explode("terms").alias("term")).groupBy("term").agg(
        F.count("*").cast("double").alias("df"), F.sum(label).cast("double").alias("tp"))
    expected = F.col("df") * pos / n
    strength = (F.col("tp") - expected) ** 2 / (expected * (1 - F.col("df") / (n + 1)) * (1 - pos / n))
    best = seen.where("df >= 3").orderBy(strength.desc(), "term").limit(size)
    return sorted(r["term"] for r in best.select("term").collect())


def presence(texts_terms: Iterable[Iterable[str]], vocabulary: dict[str, int]) -> np.ndarray:
    """One 0/1 row per text."""
    rows = list(texts_terms)
    out = np.zeros((len(rows), len(vocabulary)), dtype=np.float32)
    for i, terms in enumerate(rows):
        out[i, [vocabulary[t] for t in terms if t in vocabulary]] = 1
    return out


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 300) -> np.ndarray:
    """Weights and, last, the intercept of an L2-penalised logistic regression (accelerated gradient descent)."""
    x = np.hstack([x.astype(np.float32), np.ones((len(x), 1), np.float32)])
    shrink = np.full(x.shape[1], penalty, np.float32)
    shrink[-1] = 1e-3
    probe = np.ones(x.shape[1], np.float32)
    for _ in range(12):  # largest eigenvalue, which bounds the step
        probe = x.T @ (x @ probe)
        probe /= np.linalg.norm(probe) or 1
    rate = 1 / (np.linalg.norm(x @ probe) ** 2 * 0.275 + penalty)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        new = ahead - rate * (x.T @ (sigmoid(x @ ahead) - y).astype(np.float32) + shrink * ahead)
        ahead = new + k / (k + 3) * (new - w)
        w = new
    return w

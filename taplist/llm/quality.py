"""Document quality from two co-trained views: the text's content and the page's metadata."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taplist.llm.common import read, stored
from taplist.llm.linear import choose_terms, fit_logistic, presence, sample_labels, sigmoid, term_rows
from taplist.llm.toxicity import text_terms

LABELLED_ROWS = 8_000
TERMS = 512
ROUNDS = 3
CONFIDENT = 0.97
EXCHANGED = 400  # pseudo-labels that a view gives per class and round: the surest of all unlabelled documents
_BUCKETS = 16  # for languages, and again for sources
_FACTS = 7 + 2 * _BUCKETS

_UPPER, _DIGIT, _SYMBOL = np.zeros((3, 256))
_UPPER[65:91] = _DIGIT[48:58] = 1
_SYMBOL[[c for c in range(33, 127) if not chr(c).isalnum()]] = 1


def page_facts(text: str | None, lang: str | None, source: str | None, chars: int | None) -> list[float]:
    """Language, source and size as the crawl reports them, and the page's layout: shares of capitals, digits, symbols, lines and repeated words."""
    raw, words = (text or "").encode("utf-8", "replace"), (text or "").split()
    seen, size = np.bincount(np.frombuffer(raw, np.uint8), minlength=256), len(raw) + 1
    facts = [np.log1p(max(chars or 0, 0)) / 10, 4 * (seen @ _UPPER) / size, 4 * (seen @ _DIGIT) / size, 4 * (seen @ _SYMBOL) / size,
             10 * seen[10] / size, 1 - len(set(words)) / (len(words) or 1), float(not words)]
    places = [0.0] * (2 * _BUCKETS)
    for k, value in enumerate((lang, source)):
        places[k * _BUCKETS + zlib.crc32((value or "").encode()) % _BUCKETS] = 0.3
    facts[5] = max(0.0, facts[5] - 0.3) * 3
    return [*map(float, facts), *places]


def _logit(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return x @ w[:-1] + w[-1]


def _views(batch: pa.RecordBatch, terms: int) -> tuple[np.ndarray, np.ndarray]:
    """The content and page features of rows of ``document_features``."""
    bits = np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.uint8).reshape(batch.num_rows, -(-terms // 8))
    facts = np.asarray(batch.column("facts").flatten(), np.float32).reshape(-1, _FACTS)
    return np.unpackbits(bits, axis=1, count=terms).astype(np.float32), facts


def document_features(docs: DataFrame, vocabulary: dict[str, int]) -> DataFrame:
    """``row, doc_id, terms, facts`` of every document: which terms of the vocabulary it has, as bits, and its page facts."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                part = batch.slice(start, 2048)
                rows = list(zip(*(c.to_pylist() for c in part.columns[1:])))
                bits = np.packbits(presence((text_terms(r[0] or "") & vocabulary.keys() for r in rows), vocabulary).astype(bool), axis=1)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([b.tobytes() for b in bits], pa.binary()), pa.array([page_facts(*r) for r in rows], pa.list_(pa.float32()))],
                                                 names=["doc_id", "terms", "facts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text", "lang", "source", "n_chars").mapInArrow(extract, f"doc_id {kind}, terms binary, facts array<float>")
    return stored(found.withColumn("row", F.monotonically_increasing_id()), "quality-features")


def surest_rows(features: DataFrame, terms: int, models: list[np.ndarray], given: list[np.ndarray]) -> pa.Table:
    """``view, mark, row, terms, facts`` of the rows that each view is surest of, of each class, and has not given before.

    Every row is scored.  Each batch passes on its own surest rows only, and the surest of those are the surest of all.
    """
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row").to_numpy()
            for view, (x, model) in enumerate(zip(_views(batch, terms), models)):
                p = sigmoid(_logit(x, model)).astype(np.float64)
                for mark, sure in ((0, 1 - p), (1, p)):
                    free = np.flatnonzero((sure >= CONFIDENT) & ~np.isin(rows, given[view]))
                    chosen = free[np.lexsort((rows[free], -sure[free]))[:EXCHANGED]]
                    out = batch.take(pa.array(chosen))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(chosen), view, np.int32)), pa.array(np.full(len(chosen), mark, np.int32)), pa.array(sure[chosen]), *out.columns],
                                                     names=["view", "mark", "sure", "row", "terms", "facts"])

    found = features.select("row", "terms", "facts").mapInArrow(best, "view int, mark int, sure double, row long, terms binary, facts array<float>")
    place = F.row_number().over(Window.partitionBy("view", "mark").orderBy(F.desc("sure"), "row"))
    return found.withColumn("place", place).where(F.col("place") <= EXCHANGED).drop("place", "sure").orderBy("view", "mark", "row").toArrow()


def co_train(content: np.ndarray, page: np.ndarray, y: np.ndarray, surest: Callable[[list, list], pa.Table], rounds: int = ROUNDS) -> list[np.ndarray]:
    """Weights of the content view, the page view and their combination, from labelled rows and ``surest`` unlabelled ones.

    In each round a view labels the rows it is surest of for the other view.  A fifth of the
    labelled rows trains neither view; it calibrates and combines them.
    """
    views, held = (content, page), np.arange(len(y)) % 5 == 0
    taught = [(x[~held], y[~held]) for x in views]
    given = [np.zeros(0, np.int64)] * 2  # rows that each view has labelled
    for n in range(rounds + 1):
        models = [fit_logistic(x, marks, 0.3) if len(marks) else np.zeros(x.shape[1] + 1, np.float32) for x, marks in taught]
        if n < rounds:
            found = surest(models, given).combine_chunks()
            for batch in found.to_batches():
                view, marks, rows = (batch.column(c).to_numpy() for c in ("view", "mark", "row"))
                features = _views(batch, content.shape[1])
                for k in (0, 1):
                    x, known = taught[1 - k]
                    taught[1 - k] = np.concatenate([x, features[1 - k][view == k]]), np.concatenate([known, marks[view == k]])
                    given[k] = np.concatenate([given[k], rows[view == k]])
    logits = np.clip(np.stack([_logit(x[held], m) for x, m in zip(views, models)], axis=1), -12, 12)
    return [*models, fit_logistic(logits, y[held], 0.1) if held.any() else np.zeros(3, np.float32)]


def score_quality(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """``doc_id, quality, content, page`` of every document: the probability of good quality, and that of each view alone.

    The views are fitted on at most ``labelled_rows`` labelled documents and on the surest of all others.
    Documents need ``doc_id, text, lang, source, n_chars``; any of them may be null.  Without labels every score is one half.
    """
    known = sample_labels(labels, "doc_id", ["quality"], labelled_rows)
    facts = F.arrow_udf(lambda *c: pa.array([page_facts(*r) for r in zip(*(x.to_pylist() for x in c))], pa.list_(pa.float64())), "array<double>")
    rows = docs.select("doc_id", "text", "lang", "source", "n_chars").join(F.broadcast(known), F.col("doc_id") == F.col("_id"))
    rows = rows.select("_id", "quality", facts("text", "lang", "source", "n_chars").alias("facts"), "text")
    rows = stored(term_rows(rows, "text", text_terms, ["_id", "quality", "facts"]), "quality-terms")
    terms = choose_terms(rows, "quality", TERMS)
    wanted = F.array(*map(F.lit, terms)) if terms else F.lit(None).cast("array<string>")
    table = rows.withColumn("terms", F.array_intersect("terms", wanted)).orderBy("_id").toPandas()
    vocabulary = {t: i for i, t in enumerate(terms)}
    content = presence((t if t is not None else () for t in table["terms"]), vocabulary)
    page = np.array(table["facts"].tolist(), dtype=np.float32).reshape(len(table), _FACTS)

    features = document_features(docs, vocabulary)
    others = stored(features.join(labels.select(F.col("doc_id").alias("_id")), F.col("doc_id") == F.col("_id"), "left_anti"), "unlabelled-features")
    *models, combined = co_train(content, page, table["quality"].to_numpy(dtype=np.float64), lambda m, given: surest_rows(others, len(terms), m, given))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = np.stack([_logit(x, m) for x, m in zip(_views(batch, len(terms)), models)], axis=1).astype(np.float64)
            both = sigmoid(_logit(np.clip(logits, -12, 12), combined))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(p) for p in (both, *sigmoid(logits).T))], names=["doc_id", "quality", "content", "page"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return features.select("doc_id", "terms", "facts").mapInArrow(score, f"doc_id {kind}, quality double, content double, page double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: the combined probability, each view's own, and whether to keep it."""
    scored = score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return scored.select("doc_id", "quality", "content", "page", (F.col("quality") >= 0.5).alias("keep"))

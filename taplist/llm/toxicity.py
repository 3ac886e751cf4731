"""Toxicity scores from a chain of linear classifiers, one per category."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taplist.llm.common import read, stored
from taplist.llm.linear import choose_terms, fit_logistic, presence, sample_labels, sigmoid, term_rows

TRAINING_ROWS = 10_000
TERMS = 512  # per category
FOLDS = 5
CATEGORIES = ("low_quality", "toxic")
THRESHOLD = 0.35

_TOKEN = re.compile(r"[^\W_]+|[^\w\s]+")


def text_terms(text: str) -> set[str]:
    """Distinct words and runs of symbols, and how longer words begin (for compound and inflected forms).

    Beginnings are 5, 6 and 7 letters long and end in ``*``, or also in ``**`` if
    several distinct words share them: one may be chance, a family of words is not.
    """
    words = set(_TOKEN.findall(text.lower()))
    starts = Counter(w[:n] + "*" for w in words for n in (5, 6, 7) if len(w) > n)
    return words.union(starts, (s + "*" for s, n in starts.items() if n > 1))


class ToxicityChain:
    """Linear models in category order; each also reads the probabilities of the categories before it."""

    def __init__(self, categories: Sequence[str], vocabularies: Sequence[dict[str, int]], weights: Sequence[np.ndarray]):
        self.categories, self.vocabularies, self.weights = tuple(categories), list(vocabularies), list(weights)

    def probabilities(self, text: Column) -> Column:
        """A struct with one probability per category.

        Whole texts are read.  A null or empty text has no terms and gets the models' base rates.
        """
        tables = [{t: float(w[i]) for t, i in v.items()} for v, w in zip(self.vocabularies, self.weights)]
        tails = [[float(x) for x in w[len(v):]] for v, w in zip(self.vocabularies, self.weights)]
        names = self.categories

        @F.arrow_udf(", ".join(f"{c} double" for c in names))
        def score(texts: pa.Array) -> pa.Array:
            rows = np.zeros((len(texts), len(names)))
            for i, text in enumerate(texts.to_pylist()):
                terms = text_terms(text or "")
                for n, (table, (*chained, base)) in enumerate(zip(tables, tails)):
                    rows[i, n] = base + sum(table[t] for t in terms & table.keys())
                    rows[i, n] = sigmoid(rows[i, n] + np.dot(chained, rows[i, :n]))
            return pa.StructArray.from_arrays([pa.array(rows[:, n]) for n in range(len(names))], names=list(names))

        return score(text)


def fit_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str] = CATEGORIES,
              max_rows: int = TRAINING_ROWS) -> ToxicityChain:
    """Fit the chain on documents (``doc_id``, ``text``) whose ids have a 0/1 label for every category.

    At most ``max_rows`` labelled documents are used, so the training data fits
    in the memory of one process whatever the corpus size.  A later model is trained with
    earlier probabilities from models that did not see the row (``FOLDS``
    folds), so it does not trust a category more than unseen documents justify.
    Without labels every probability is one half.
    """
    known = F.broadcast(sample_labels(labels, "doc_id", categories, max_rows))
    marked = docs.select("doc_id", "text").join(known, F.col("doc_id") == F.col("_id"))
    rows = stored(term_rows(marked, "text", text_terms, ["_id", *categories]), "labelled-terms")
    vocabularies = [{t: i for i, t in enumerate(choose_terms(rows, c, TERMS))} for c in categories]
    wanted = F.array(*[F.lit(t) for t in sorted(set().union(*vocabularies))]) if any(vocabularies) else F.lit(None).cast("array<string>")
    table = rows.select("_id", *categories, F.array_intersect("terms", wanted).alias("terms")).orderBy("_id").toPandas()
    fold = np.arange(len(table)) % FOLDS
    earlier, weights = np.zeros((len(table), 0), np.float32), []
    for n, category in enumerate(categories):
        x = np.hstack([presence((t if t is not None else () for t in table["terms"]), vocabularies[n]), earlier])
        y = table[category].to_numpy(dtype=np.float32)
        weights.append(fit_logistic(x, y, 0.3) if len(y) else np.zeros(x.shape[1] + 1, np.float32))
        unseen = np.zeros(len(y), np.float32)
        for k in range(FOLDS if n + 1 < len(categories) else 0):
            if (fold != k).any():
                w = fit_logistic(x[fold != k], y[fold != k], 0.3)
                unseen[fold == k] = sigmoid(x[fold == k] @ w[:-1] + w[-1])
        earlier = np.hstack([earlier, unseen[:, None]])
    return ToxicityChain(categories, vocabularies, weights)


def quality_and_toxicity(labels: DataFrame) -> DataFrame:
    """The chain's categories from a table with ``quality`` and ``toxic`` marks."""
    return labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: a probability per category and whether a filter should reject it."""
    docs = read(spark, folder, "documents")
    chain = fit_chain(docs, quality_and_toxicity(read(spark, folder, "labels")))
    scored = docs.select("doc_id", chain.probabilities(F.col("text")).alias("p"))
    return scored.select("doc_id", *(F.col("p")[c].alias(f"p_{c}") for c in CATEGORIES), (F.col("p")["toxic"] >= THRESHOLD).alias("rejected"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the chain finds toxic; all columns stay as they are."""
    chain = fit_chain(docs, quality_and_toxicity(labels))
    return docs.where(chain.probabilities(docs["text"])["toxic"] < THRESHOLD)

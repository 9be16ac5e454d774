"""Document quality scores from a regularised quadratic discriminant.

Each text is described by a few transformed statistics.  Labelled documents
give one mean and one shrunken covariance per class; a score is the difference
of the two Gaussian log-densities, computed with cached Cholesky factors, as a
probability.
"""

from __future__ import annotations

import math
import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.llm.labelled import bounded_sample, remainder, usable_labels
from clientela.sources.tables import read_table

#: A document counts as good from this score on.
GOOD = 0.7
#: Share of each covariance that is given up for its diagonal.
SHRINKAGE = 0.05
#: Labelled documents used for training at most; the model has 130 numbers.
MAX_TRAINING_ROWS = 20_000

_SYMBOL = re.compile(r"[^\w\s.,;:'\"?()-]")
_UPPER = re.compile(r"[A-ZÀ-ÖØ-Þ]")
_DIGIT = re.compile(r"\d")


def text_statistics(text: str | None) -> list[float]:
    """Statistics of a whole text on scales where they are roughly normal.

    Size; word length; shares of capitals, symbols and digits; shares of
    repeated neighbours, words, sentences and lines; and how well the text
    compresses.  Totals are enlarged a little, so a few words never look
    extreme.  Null counts as empty.
    """
    text = text or ""
    words, data = text.split(), text.encode("utf-8", "replace")
    sentences = [s for s in text.replace("\n", ". ").split(". ") if s]
    lines = [line for line in text.split("\n") if line]

    def share(count: int, total: int, more: int) -> float:
        return math.log(count / (total + more) + 0.003)

    return [
        math.log1p(len(words)),
        math.log((len(text) + 60) / (len(words) + 10)),
        share(len(_UPPER.findall(text)), len(text), 60),
        share(len(_SYMBOL.findall(text)), len(text), 60),
        share(len(_DIGIT.findall(text)), len(text), 60),
        share(sum(map(str.__eq__, words, words[1:])), len(words), 20),
        math.log((len(set(words)) + 20) / (len(words) + 20)),
        share(len(sentences) - len(set(sentences)), len(sentences), 5),
        share(len(lines) - len(set(lines)), len(lines), 5),
        math.log((len(zlib.compress(data, 1)) + 60) / (len(data) + 120)),
    ]


@dataclass(frozen=True)
class Discriminant:
    """Class priors, means and inverse Cholesky factors, for classes 0 and 1."""

    log_priors: np.ndarray
    means: np.ndarray
    whiteners: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray, shrinkage: float = SHRINKAGE) -> Discriminant:
        """Estimate both classes; each needs at least one row."""
        spread, means, whiteners = rows.var(0), [], []
        for k in range(2):
            own = rows[labels == k]
            covariance = np.cov(own.T, bias=True)
            variance = np.diag(covariance) + 0.01 * spread + 1e-6
            covariance = (1 - shrinkage) * covariance
            np.fill_diagonal(covariance, variance)
            means.append(own.mean(0))
            whiteners.append(np.linalg.inv(np.linalg.cholesky(covariance)))
        shares = np.bincount(labels, minlength=2) / len(labels)
        return cls(np.log(shares), np.array(means), np.array(whiteners))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        density = [self.log_priors[k] + np.log(np.diag(self.whiteners[k])).sum()
                   - 0.5 * (((rows - self.means[k]) @ self.whiteners[k].T) ** 2).sum(1)
                   for k in range(2)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def train_quality(docs: DataFrame, labels: DataFrame,
                  max_rows: int = MAX_TRAINING_ROWS) -> Discriminant | float:
    """Fit the discriminant on labelled documents, ``labels`` being ``(doc_id, label)``.

    At most ``max_rows`` labels are used, chosen by the hash of the id; their
    documents are found by broadcasting those ids.  With only one class, or no
    labelled document at all, the result is a constant score instead.
    """
    chosen = F.broadcast(bounded_sample(labels, max_rows))

    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return texts.map(text_statistics, na_action=None)

    known = (docs.select("doc_id", "text").join(chosen, "doc_id")
             .select("doc_id", "label", statistics("text").alias("row")).toPandas()
             .sort_values("doc_id", kind="stable"))
    if known["label"].nunique() < 2:
        return float(known["label"].mean()) if len(known) else 0.5
    return Discriminant.fit(np.array(known["row"].tolist()), known["label"].to_numpy(np.int64))


def quality_score(text: Column | str, model: Discriminant | float) -> Column:
    """Probability, from 0 to 1, that a text is good; null texts count as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if isinstance(model, float) or not len(texts):
            return pd.Series(model if isinstance(model, float) else 0.0, texts.index, np.float64)
        return pd.Series(model.score(np.array([text_statistics(t) for t in texts])))

    return score(text)


def quality_labels(labels: DataFrame) -> DataFrame:
    """Labels open to training: a quarter of all documents is held out for checking."""
    return usable_labels(labels, "quality").filter(remainder("doc_id", 4) != 2)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it was held out of training.

    Every row of the table gives one row.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_quality(docs, quality_labels(read_table(spark, data_dir, "labels")))
    return (docs.select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"),
                        quality_score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))

"""Toxicity scores learnt from confirmed toxic documents and unlabelled text.

A linear classifier over the words of a document is trained with the
non-negative risk estimator for positive and unlabelled data: the loss on
unlabelled text, less the part that its toxic share explains, stands in for
the loss on clean text and is kept from falling below zero.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.llm.labelled import bounded_sample, remainder, usable_labels
from clientela.sources.tables import read_table

#: A document counts as toxic from this score on.
TOXIC = 0.7
#: Confirmed toxic and, as many again, unlabelled documents used for training at most.
MAX_TRAINING_ROWS = 8_000
#: Terms the classifier looks at.
MAX_TERMS = 1_024

_WORD = re.compile(r"[^\W\d_]+")


def text_terms(text: str | None, known: dict | None = None) -> set[str]:
    """Distinct words and word beginnings of a text, all of it, in lower case.

    A beginning of 5 or 7 letters is marked ``*``; ``*2`` and ``*4`` say that
    at least so many different words share it.  ``known`` restricts the result.
    """
    words = set(_WORD.findall((text or "").lower()))
    begins = Counter([w[:5] for w in words if len(w) > 5] + [w[:7] for w in words if len(w) > 7])
    terms = words if known is None else {w for w in words if w in known}
    for begin, count in begins.items():
        if known is None or begin + "*" in known:
            terms.add(begin + "*")
            terms.update(f"{begin}*{n}" for n in (2, 4)
                         if count >= n and (known is None or f"{begin}*{n}" in known))
    return terms


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each term and the bias."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic."""
        total = self.bias + sum(self.weights[t] for t in sorted(text_terms(text, self.weights)))
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, total))))


def fit_non_negative(positive: np.ndarray, unlabelled: np.ndarray, prior: float,
                     steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Weights (the last one is the bias) of the logistic classifier of least PU risk.

    ``prior`` is the toxic share of the unlabelled rows.  Where the estimated
    risk on clean text is negative, the step goes against its gradient, which
    undoes the overfitting that made it so.
    """
    positive, unlabelled = (np.column_stack([x, np.ones(len(x))]).astype(np.float32)
                            for x in (positive, unlabelled))
    weights = np.zeros(positive.shape[1], np.float32)
    weights[-1] = math.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        p, u = positive @ weights, unlabelled @ weights
        clean_risk = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        slope = (unlabelled.T @ _sigmoid(u) / len(u) - prior * (positive.T @ _sigmoid(p)) / len(p))
        if clean_risk < 0:
            slope = -slope
        else:
            slope = slope - prior * (positive.T @ _sigmoid(-p)) / len(p)
        slope[:-1] += decay * weights[:-1]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope ** 2
        weights = weights - rate * (mean / (1 - 0.9 ** step)) / (
            np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return weights


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -80, 80)))


def train_toxicity(docs: DataFrame, confirmed: DataFrame, unlabelled: DataFrame, prior: float,
                   max_rows: int = MAX_TRAINING_ROWS, max_terms: int = MAX_TERMS) -> ToxicityModel:
    """Learn from ids of ``confirmed`` toxic documents and ids of ``unlabelled`` ones.

    ``prior`` is the share of toxic documents among the unlabelled.  At most
    ``max_rows`` ids of either kind are used, chosen by their hash.  Terms are
    kept by how much commoner they are in toxic documents.  Without a toxic
    or an unlabelled document every text scores ``prior``.
    """
    chosen = bounded_sample(confirmed.select("doc_id"), max_rows).withColumn(
        "toxic", F.lit(1)).unionAll(bounded_sample(unlabelled.select("doc_id"), max_rows)
                                    .withColumn("toxic", F.lit(0)))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for toxic, text in zip(batch["toxic"], batch["text"]):
                counts[toxic].update(text_terms(text))
                counts[toxic][""] += 1
        yield pd.DataFrame([(t, counts[0][t], counts[1][t]) for t in counts[0] | counts[1]],
                           columns=["term", "unlabelled", "toxic"])

    counts = (texts.mapInPandas(counted, "term string, unlabelled long, toxic long")
              .groupBy("term").agg(F.sum("unlabelled").alias("u"), F.sum("toxic").alias("p")))
    totals = texts.groupBy("toxic").count().collect()
    rows = {r["toxic"]: r["count"] for r in totals}
    prior = min(max(prior, 0.001), 0.999)
    if len(rows) < 2:
        return ToxicityModel({}, math.log(prior / (1 - prior)))
    p, u = ((F.col(c) + 0.5) / (rows[k] + 1) for k, c in ((1, "p"), (0, "u")))
    terms = [r["term"] for r in counts.filter("term <> '' and p > 0")
             .orderBy((p * F.log(p / u)).desc(), "term").limit(max_terms).collect()]
    place = {t: k for k, t in enumerate(terms)}

    @F.pandas_udf("array<int>")
    def found(column: pd.Series) -> pd.Series:
        return column.map(lambda t: sorted(place[x] for x in text_terms(t, place)), na_action=None)

    sample = texts.select("toxic", found("text").alias("terms")).toPandas()
    sides = []
    for toxic in (1, 0):
        own = sample.loc[sample["toxic"] == toxic, "terms"]
        table = np.zeros((len(own), len(terms)), np.float32)
        for row, places in enumerate(own):
            table[row, places] = 1
        sides.append(table)
    weights = fit_non_negative(*sides, prior)
    return ToxicityModel(dict(zip(terms, map(float, weights))), float(weights[-1]))


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Probability, from 0 to 1, that a text is toxic; null texts count as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype=np.float64)

    return score(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether it was held out of training.

    A third of the documents is held out.  The toxic share of unlabelled text
    is taken to be that of the labels open to training.  Every row of the
    table gives one row.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = usable_labels(read_table(spark, data_dir, "labels"), "toxic").filter(
        remainder("doc_id", 3) != 1)
    prior = labels.agg(F.avg("label")).first()[0] or 0.0
    model = train_toxicity(docs, labels.filter("label = 1"),
                           docs.filter(remainder("doc_id", 3) != 1), prior)
    return (docs.select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"),
                        toxicity_score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC).cast("int")))

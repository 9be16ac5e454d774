"""Quality and toxicity classifiers: held-out accuracy, closed forms and odd tables."""

import zlib

import numpy as np
import pytest

from clientela.llm import quality as Q
from clientela.llm import toxicity as T


@pytest.mark.parametrize("job,column,divisor,out,least", [
    (Q.document_quality, "quality", 4, 2, 0.95), (T.document_toxicity, "toxic", 3, 1, 0.85)])
def test_held_out_accuracy(spark, data_root, job, column, divisor, out, least):
    folder = f"{data_root}/sf0.1"
    got = {r.doc_id: r for r in job(spark, folder).collect()}
    assert len(got) == spark.read.parquet(f"{folder}/documents.parquet").count()
    for doc_id, row in got.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % divisor == out)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= 0.7)
    held = [(got[r.doc_id], r[column]) for r in
            spark.read.parquet(f"{folder}/labels.parquet").collect() if got[r.doc_id].held_out]
    recall = [np.mean([row.predicted == k for row, label in held if label == k]) for k in (0, 1)]
    assert min(recall) > least, recall


def test_discriminant_equals_gaussian_densities():
    rng = np.random.default_rng(1)
    rows = np.concatenate([rng.normal(0, 1, (50, 3)), rng.normal(1, 2, (80, 3))])
    labels = np.repeat([0, 1], [50, 80])
    model = Q.Discriminant.fit(rows, labels)
    density = []
    for k in range(2):
        covariance = np.linalg.inv(model.whiteners[k].T @ model.whiteners[k])
        away = rows - rows[labels == k].mean(0)
        density.append((labels == k).mean() / np.sqrt(np.linalg.det(covariance)) * np.exp(
            -0.5 * np.einsum("ij,jk,ik->i", away, np.linalg.inv(covariance), away)))
    assert np.allclose(model.score(rows), density[1] / (density[0] + density[1]))


def test_unlabelled_learning_finds_the_toxic_feature():
    rng = np.random.default_rng(2)
    noise = rng.random((3000, 5)) < 0.3
    toxic = rng.random(3000) < 0.2
    unlabelled = np.column_stack([noise, toxic])
    positive = np.column_stack([rng.random((500, 5)) < 0.3, np.ones(500)])
    weights = T.fit_non_negative(positive, unlabelled, 0.2)
    score = unlabelled @ weights[:-1] + weights[-1]
    assert ((score > 0) == toxic).mean() > 0.99


def test_odd_and_empty_tables(spark, tmp_path):
    # Made-up documents, one of them insulting.
    docs = [(k, "plain words here " * k, "x") for k in range(12)] + [
        (20, None, None), (21, "", "y"), (21, "", "y"), (None, "you idiot", "z"), (22, "%% ## " * 30_000, "z")]
    labels = [(k, k % 2, k % 3 // 2) for k in range(12)] + [
        (1, 0, 1), (20, None, None), (None, 1, 1), (21, 1, 1), (22, 0, 0)]
    table = spark.createDataFrame(docs, "doc_id long, text string, score string")
    table.write.parquet(f"{tmp_path}/a/documents.parquet")
    table.limit(0).write.parquet(f"{tmp_path}/b/documents.parquet")
    for folder in "ab":
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
            f"{tmp_path}/{folder}/labels.parquet")
    for job in (Q.document_quality, T.document_toxicity):
        rows = job(spark, f"{tmp_path}/a").collect()
        assert len(rows) == len(docs) and all(0 <= r.score <= 1 for r in rows)
        assert job(spark, f"{tmp_path}/b").count() == 0

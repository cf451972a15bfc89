"""A quality score for whole texts: byte-level filters over overlapping chunks, one probability per text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marthouse.llm.byte_cnn import ByteCnn, sample_windows, window_logits
from marthouse.llm.storage import table

#: Bound of the training sample, in documents; every document is scored.
TRAIN_DOCS = 2500
#: Scores below it reject a text.
ACCEPT = 0.7


class QualityModel:
    """The network for chunks and the weights that combine a text's chunks."""

    def __init__(self, cnn: ByteCnn, weights: np.ndarray):
        self.cnn, self.weights = cnn, weights

    def scores(self, column: pa.Array) -> np.ndarray:
        """The probability of good quality for each text."""
        found = [chunk_features(values, first) for values, first in window_logits(self.cnn, column)]
        x = np.concatenate(found) if found else np.empty((0, len(self.weights)))
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))


def chunk_features(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text: a constant, and the mean, the smallest and the largest odds among its chunks."""
    odds = np.clip(values[:, 1] - values[:, 0], -12, 12).astype(float)
    at = first[:-1]
    mean = np.add.reduceat(odds, at) / np.diff(first)
    return np.stack([np.ones(len(at)), mean, np.minimum.reduceat(odds, at), np.maximum.reduceat(odds, at)], axis=1)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = x.T @ (x * (p * (1 - p))[:, None]) + ridge * np.eye(x.shape[1])
        weights += np.linalg.solve(curve, x.T @ (y - p) - ridge * weights)
    return weights


def train(docs: DataFrame, labels: DataFrame, label_col: str = "quality", train_docs: int = TRAIN_DOCS) -> QualityModel:
    """Fits the model on about ``train_docs`` documents, half of them from either label where they last.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and 0 or 1 (good) in ``label_col``.
    The sample is drawn by a hash of the id before any text is read.  Labels without a document and
    other labels are passed over; without any usable row every text scores one half.
    """
    marks = (labels.select("doc_id", labels[label_col].cast("int").alias("label")).where("label in (0, 1)")
             .groupBy("doc_id").agg(F.min("label").alias("label")))
    zeros, ones = (marks.where(F.col("label") == k).orderBy(F.xxhash64("doc_id")).limit(train_docs // 2) for k in (0, 1))
    drawn = (docs.select("doc_id", "text").join(F.broadcast(zeros.union(ones)), "doc_id")
             .select(F.coalesce("text", F.lit("")).alias("text"), "label").toPandas().sort_values(["label", "text"]))
    texts, labels = drawn.text.tolist(), drawn.label.to_numpy()
    cnn = ByteCnn(2)
    if not len(texts):
        return QualityModel(cnn, np.zeros(4))
    cnn.fit(*sample_windows(texts, labels, 4))
    model = QualityModel(cnn, np.zeros(4))
    x = np.concatenate([chunk_features(*found) for found in window_logits(cnn, pa.array(texts))])
    model.weights = _logistic(x, labels)
    return model


def _score(model: QualityModel, text_at: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.scores(batch.column(text_at)))
            columns = batch.columns if text_at + 1 < batch.num_columns else batch.columns[:-1]
            yield pa.RecordBatch.from_arrays([*columns, scores], names=[*batch.schema.names[:len(columns)], "__score"])
    return run


def score(docs: DataFrame, model: QualityModel, *keep: Column, text_col: str = "text") -> DataFrame:
    """The columns ``keep`` and a ``score`` from 0 to 1 for every row of ``docs``; null texts count as empty."""
    rows = docs.select(*keep, docs[text_col].alias("__text"))
    fields = T.StructType([*rows.schema.fields[:-1], T.StructField("__score", T.DoubleType())])
    return rows.mapInArrow(_score(model, len(keep)), fields).withColumnRenamed("__score", "score")


def accepted(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that the model accepts, with their columns as they are."""
    rows = docs.withColumn("__end", F.lit(True))
    fields = T.StructType([*rows.schema.fields, T.StructField("__score", T.DoubleType())])
    return rows.mapInArrow(_score(model, docs.columns.index(text_col)), fields).where(F.col("__score") >= ACCEPT).select(*docs.columns)


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from the labels of three quarters of the ids."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    scored = score(docs, train(docs, labels.where(~held_out)), F.col("doc_id"), held_out.alias("held_out"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))

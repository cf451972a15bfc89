"""Language identification by a byte-level convolutional network with softmax."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marthouse.llm.byte_cnn import ByteCnn, log_chances, sample_windows, window_logits
from marthouse.llm.storage import table

#: Bound of the training sample, in documents of each language; every document is scored.
TRAIN_DOCS = 500


def train(labelled: DataFrame, train_docs: int = TRAIN_DOCS) -> tuple[ByteCnn, list[str]]:
    """Fits the network on up to ``train_docs`` documents of each language in ``labelled`` (``doc_id``, ``text``, ``lang``).

    Rare languages are thus known however large the corpus is, and the sample grows with the number of
    languages only.  It is drawn by a hash of the id before any text is read.  Rows without an id, a
    language or text are passed over.  Without any usable row the model knows no language.
    """
    usable = labelled.where("doc_id is not null and lang is not null and length(text) > 0")
    by_lang = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    drawn = (labelled.where("doc_id is not null and lang is not null").select("doc_id", "lang").distinct()
             .withColumn("place", F.row_number().over(by_lang)).where(F.col("place") <= train_docs).drop("place"))
    rows = usable.join(F.broadcast(drawn), ["doc_id", "lang"]).select("text", "lang").toPandas().sort_values(["lang", "text"])
    names = sorted(rows.lang.unique())
    model = ByteCnn(max(1, len(names)))
    if names:
        model.fit(*sample_windows(rows.text.tolist(), np.searchsorted(names, rows.lang), 2))
    return model, names


def _predict(model: ByteCnn, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(batch.num_columns - 1)
            langs, scores = [], []
            for values, first in window_logits(model, text):
                if len(first) > 1:
                    total = np.add.reduceat(log_chances(values), first[:-1], axis=0) / np.diff(first)[:, None]
                    best = total.argmax(axis=1)
                    langs.append(best)
                    scores.append(np.exp(log_chances(total))[np.arange(len(best)), best])
            if not langs:
                continue
            known = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False)
            found = pa.array(names or ["und"], pa.string()).take(pa.array(np.concatenate(langs)))
            score = pa.array(np.concatenate(scores).astype(float))
            known = known if names else pa.array([False] * len(text))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pc.if_else(known, found, "und"), pc.if_else(known, score, 0.0)],
                names=[*batch.schema.names[:-1], "__lang", "__score"])
    return run


def identify(docs: DataFrame, model: ByteCnn, names: list[str], *keep: Column, text_col: str = "text") -> DataFrame:
    """The columns ``keep`` with ``lang_pred`` and ``score`` for every row.

    The windows of the whole text vote with their log probabilities.  ``und`` with score 0 stands for
    a text that is null or has no letter.
    """
    rows = docs.select(*keep, docs[text_col].alias("__text"))
    fields = T.StructType([*rows.schema.fields[:-1], T.StructField("__lang", T.StringType()), T.StructField("__score", T.DoubleType())])
    return rows.mapInArrow(_predict(model, names), fields).toDF(*rows.columns[:-1], "lang_pred", "score")


def languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third of the ids, chosen by checksum, is held out from training."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model, names = train(docs.where(~held_out))
    return identify(docs, model, names, F.col("doc_id"), held_out.alias("held_out"))

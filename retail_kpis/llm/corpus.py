"""Reading a text corpus and drawing bounded samples of its labelled documents."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from math import log
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Model = TypeVar("Model")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus: one row per document."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold for hold-out tests: CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def fit_on_sample(train: Callable[[list[str], list[int], float], Model], docs: DataFrame, labels: DataFrame, label: str,
                  per_class: int, folds: int, held_out: int) -> Model:
    """What ``train`` makes of the whole texts and 0/1 labels of at most ``per_class`` documents of each class, outside the held-out fold.

    Its third argument is what to add to log-odds learnt from the sample so that they hold
    for all labelled documents: a class that is sampled more thinly than the other is more common than it seems.

    The sample is drawn by a hash of the id from the labels alone, so at most ``2 * per_class`` ids are broadcast.
    One task trains on its texts, and only the model reaches the driver. Rows without an id, label or text are left
    out. Texts come in the order of that hash, so the model does not depend on partitioning.
    """
    usable = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
              .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & (fold(F.col("doc_id"), folds) != held_out))
              .withColumn("draw", F.xxhash64("doc_id")))
    sizes = dict(usable.groupBy("label").count().collect())
    shift = log(max(1, sizes.get(1, 0) / per_class)) - log(max(1, sizes.get(0, 0) / per_class))
    chosen = None
    for value in (0, 1):
        part = usable.where(F.col("label") == value).orderBy("draw", "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = (docs.select("doc_id", "text").where(F.col("text").isNotNull())
            .join(F.broadcast(chosen), "doc_id").select("draw", "doc_id", "label", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, known = [], []
        for batch in batches:
            texts += batch.column("text").to_pylist()
            known += batch.column("label").to_pylist()
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(train(texts, known, shift))]})

    fitted = rows.repartition(1).sortWithinPartitions("draw", "doc_id", "label", "text").mapInArrow(run, "model binary").first()
    return pickle.loads(fitted.model) if fitted else train([], [], shift)

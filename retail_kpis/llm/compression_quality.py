"""Quality scores from compression: good text compresses better with what good text taught the compressor.

Two Zstandard dictionaries are built, one from text labelled good and one from
text labelled bad. A document is compressed with both; the difference of the
two sizes, relative to their sum, says which kind it resembles. A logistic
curve fitted on other labelled documents turns that difference into a
probability. The curve also sees how far the text shrank at all, as endless
repetition looks alike to both dictionaries.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_kpis.llm.corpus import documents, fit_on_sample, fold

FOLDS, HELD_OUT = 3, 1
THRESHOLD = 0.5
#: Labelled documents of each class that the model is fitted on, at most.
SAMPLE_PER_CLASS = 3000
DICTIONARY_BYTES = 112 * 1024
#: Texts are compressed in blocks of this size, so that a long one can't learn from itself what the dictionaries lack.
BLOCK_BYTES = 2048
LEVEL = 3
#: A dictionary is distilled from so many times its size of sampled text.
SAMPLE_RATIO = 40


@dataclass(frozen=True)
class QualityModel:
    """Both dictionaries, and the curve over the standardised inputs: difference, shrinkage and its square."""

    good: bytes
    bad: bytes
    centre: tuple[float, float] = (0.0, 0.0)
    spread: tuple[float, float] = (1.0, 1.0)
    curve: tuple[float, float, float, float] = (0.0, 0.0, 0.0, 0.0)


def _blocks(text: str | None) -> list[bytes]:
    data = (text or "").encode("utf-8", "replace")
    return [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]


def _dictionary(texts: list[str]) -> bytes:
    """A Zstandard dictionary of the texts; their raw blocks where they are too few to train one."""
    blocks = [b for t in texts for b in _blocks(t) if len(b) >= 8]
    step = max(1, -(-sum(map(len, blocks)) // (SAMPLE_RATIO * DICTIONARY_BYTES)))
    blocks = blocks[::step]
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, blocks)) // 8), blocks, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[:DICTIONARY_BYTES] or b" " * 8


class Compressors:
    """Measures texts under the two dictionaries."""

    def __init__(self, good: bytes, bad: bytes):
        self.compress = []
        for content in (good, bad):
            known = zstandard.ZstdCompressionDict(content)
            known.precompute_compress(level=LEVEL)
            self.compress.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False,
                                                          write_dict_id=False).compress)

    def measure(self, texts) -> np.ndarray:
        """Per text: relative difference of the two compressed sizes, and the log of compressed over original size."""
        out = np.zeros((len(texts), 2))
        for i, text in enumerate(texts):
            blocks = _blocks(text)
            if blocks:
                good, bad = (sum(len(c(b)) for b in blocks) for c in self.compress)
                out[i] = (bad - good) / (bad + good), np.log((bad + good) / (2 * sum(map(len, blocks))))
        return out


def _inputs(measures: np.ndarray, centre, spread) -> np.ndarray:
    scaled = np.clip((measures - centre) / spread, -10, 10)
    return np.c_[scaled, scaled[:, 1] ** 2, np.ones(len(scaled))]


def train(texts: list[str], labels: list[int], shift: float = 0.0) -> QualityModel:
    """Build both dictionaries from every other sampled text of each class and calibrate on the rest.

    Without two texts of each class the model is constant at the smoothed share of good texts.
    ``shift`` is added to all log-odds, for texts that don't have the usual mix of classes.
    """
    share = (sum(labels) + 0.5) / (len(labels) + 1)
    good, bad = ([t for t, y in zip(texts, labels) if y == k and t] for k in (1, 0))
    if len(good) < 2 or len(bad) < 2:
        return QualityModel(b" " * 8, b" " * 8, curve=(0.0, 0.0, 0.0, float(np.log(share / (1 - share)) + shift)))
    dictionaries = _dictionary(good[::2]), _dictionary(bad[::2])
    measures = Compressors(*dictionaries).measure(good[1::2] + bad[1::2])
    target = np.r_[np.ones(len(good[1::2])), np.zeros(len(bad[1::2]))]
    centre, spread = measures.mean(0), measures.std(0) + 1e-9
    inputs = _inputs(measures, centre, spread)
    curve = np.zeros(4)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
        curvature = (inputs * (p * (1 - p) + 1e-3)[:, None]).T @ inputs + 0.1 * np.eye(4)
        curve += np.clip(np.linalg.solve(curvature, inputs.T @ (target - p) - 0.1 * curve), -1, 1)
    curve[-1] += shift
    return QualityModel(*dictionaries, tuple(centre), tuple(spread), tuple(curve))


def score_texts(model: QualityModel, texts, compressors: Compressors | None = None) -> np.ndarray:
    """Probability of being good text; empty texts and None count as measuring zero."""
    measures = (compressors or Compressors(model.good, model.bad)).measure(texts)
    logits = _inputs(measures, model.centre, model.spread) @ np.array(model.curve)
    return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))


def fit(docs: DataFrame, labels: DataFrame, folds: int = FOLDS, held_out: int = HELD_OUT,
        per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """A model of ``labels.quality``, fitted on a bounded sample of labelled documents outside the held-out fold."""
    return fit_on_sample(train, docs, labels, "quality", per_class, folds, held_out)


def quality(model: QualityModel, text: Column) -> Column:
    """Probability that a text is of good quality. Null counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compressors = Compressors(model.good, model.bad)
        for texts in batches:
            yield pd.Series(score_texts(model, texts, compressors), dtype="float64")

    return score(text)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality and whether its label was held out from fitting.

    Repeated ids give repeated rows; a null id gives a row that is not held out.
    Columns beside ``doc_id`` and ``text`` are not read.
    """
    docs = documents(spark, folder)
    model = fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    held_out = F.coalesce(fold(F.col("doc_id"), FOLDS) == HELD_OUT, F.lit(False))
    return (docs.select("doc_id", held_out.alias("held_out"), quality(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))

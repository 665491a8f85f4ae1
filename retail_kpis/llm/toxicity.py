"""Toxicity scores from subword embeddings.

Every word is the mean of the embeddings of its character n-grams and of the
word itself; a document is the mean of its words; a linear softmax turns that
mean into the probability of being toxic. Embeddings and softmax are trained
together, so a misspelt or newly coined word is judged by the n-grams that it
shares with known ones.

Because the softmax is linear in the mean, a trained model reduces to one
number per n-gram bucket, which is all that scoring needs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_kpis.llm.corpus import documents, fit_on_sample, fold
from retail_kpis.llm.memo import Memo, slices

FOLDS, HELD_OUT = 4, 2
THRESHOLD = 0.3
#: Labelled documents of each class that the model is fitted on, at most.
SAMPLE_PER_CLASS = 1500
#: Subwords of fewer sampled texts are ignored; log-odds are shrunk as if by so many texts of the usual mix.
MIN_TEXTS, PRIOR_TEXTS = 4, 5
BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS
SIZES = (3, 4, 5, 6)
EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "«»“”‘’…–—¡¿"


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of words and of their character n-grams, and for each bucket the index of its word.

    A word's ends count as characters. N-grams are hashed by polynomials that grow character by character.
    """
    marked = [f"<{w}>" for w in words]
    sizes = np.array([len(m) for m in marked])
    codes = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
    owners = np.repeat(np.arange(len(words)), sizes)
    starts = np.cumsum(sizes) - sizes
    left = np.repeat(starts + sizes, sizes) - np.arange(len(codes))
    base, spread = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)
    powers = np.cumprod(np.full(int(sizes.max()), base, np.uint64))
    hashes, found = [np.add.reduceat(codes * powers[np.arange(len(codes)) - starts[owners]], starts)], [np.arange(len(words))]
    grown = np.zeros(len(codes), np.uint64)
    for n in range(1, max(SIZES) + 1):
        grown = grown[:len(codes) - n + 1] * base + codes[n - 1:]
        if n in SIZES:
            inside = np.flatnonzero(left[:len(grown)] >= n)
            hashes.append(grown[inside] + np.uint64(n))
            found.append(owners[inside])
        if len(grown) == 1:
            break
    mixed = np.concatenate(hashes) * spread
    return ((mixed ^ (mixed >> np.uint64(29))) * spread >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), np.concatenate(found).astype(np.int32)


def words_of(text: str) -> list[str]:
    return text.lower().split()


@dataclass(frozen=True)
class ToxicityModel:
    """``weights``: what each subword bucket adds to a word's log-odds. ``bias``: log-odds of an empty text."""

    weights: np.ndarray
    bias: float


def word_scores(model: ToxicityModel) -> Memo:
    """Log-odds of words."""

    def compute(words: list[str]) -> list[float]:
        buckets, owners = subwords([w.strip(EDGES) for w in words])
        return (np.bincount(owners, model.weights[buckets]) / np.bincount(owners)).tolist()

    return Memo(compute)


def _weighted_sums(matrix: np.ndarray, rows: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Weighted sums of matrix rows between ``starts``, one column at a time to save memory."""
    return np.stack([np.add.reduceat(column[rows] * weights[:, 0], starts) for column in matrix.T], axis=1)


class _Mean:
    """Averages rows of a matrix by group, and sends gradients back; groups are never empty."""

    def __init__(self, members: np.ndarray, weights: np.ndarray, groups: np.ndarray, n_members: int):
        order = np.argsort(groups, kind="stable")
        self.members, self.weights = members[order].astype(np.int32), weights[order].astype(np.float32)[:, None]
        groups = groups[order].astype(np.int32)
        self.starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
        back = np.argsort(self.members, kind="stable")
        self.back_groups, self.back_weights = groups[back], self.weights[back]
        ordered = self.members[back]
        self.back_starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
        self.present, self.n_members = ordered[self.back_starts], n_members

    def forward(self, matrix: np.ndarray) -> np.ndarray:
        return _weighted_sums(matrix, self.members, self.weights, self.starts)

    def backward(self, gradient: np.ndarray) -> np.ndarray:
        out = np.zeros((self.n_members, gradient.shape[1]), np.float32)
        out[self.present] = _weighted_sums(gradient, self.back_groups, self.back_weights, self.back_starts)
        return out


def _shrunk_log_odds(toxic: np.ndarray, total: np.ndarray, share: float) -> np.ndarray:
    """How much more often than usual a subword's texts are toxic; few texts pull it to zero."""
    rate = (toxic + PRIOR_TEXTS * share) / (total + PRIOR_TEXTS)
    return np.log(rate / (1 - rate)) - np.log(share / (1 - share))


def _calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the logistic curve through scores of texts the model has not seen."""
    centre, spread = float(np.median(scores)), float(scores.std()) + 1e-12
    inputs = np.c_[(scores - centre) / spread, np.ones(len(scores))]
    fit = np.array([0.0, -1.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(inputs @ fit, -30, 30)))
        curvature = (inputs * (p * (1 - p) + 1e-3)[:, None]).T @ inputs + 0.1 * np.eye(2)
        fit += np.clip(np.linalg.solve(curvature, inputs.T @ (labels - p) - fit * (0.1, 0)), -1, 1)
    return fit[0] / spread, fit[1] - fit[0] * centre / spread


def train(texts: list[str], labels: list[int], shift: float = 0.0, dim: int = 2, steps: int = 30, rate: float = 0.1,
          seed: int = 7) -> ToxicityModel:
    """Fit embeddings and softmax jointly with Adam on whole texts.

    The first dimension starts from each subword's shrunken log-odds, squared
    with its sign, which spares most of the steps; subwords of fewer than
    ``MIN_TEXTS`` texts carry no weight. Every fourth text is kept back to
    calibrate the probabilities. Texts without words are left out. Without both
    classes the model is constant at the smoothed share of toxic texts. ``shift``
    is added to all log-odds, for texts that don't have the usual mix of classes.
    """
    overall = (sum(labels) + 0.5) / (len(labels) + 1)
    constant = ToxicityModel(np.zeros(BUCKETS, np.float32), float(np.log(overall / (1 - overall)) + shift))
    worded = [(t, y) for t, y in zip(texts, labels) if t and not t.isspace()]
    fitted = [x for i, x in enumerate(worded) if i % 4]
    kept_back = worded[::4]
    if len({y for _, y in fitted}) < 2:
        return constant
    target = np.array([y for _, y in fitted])

    index: dict[str, int] = {}
    words, shares = [], []
    for text, _ in fitted:
        ids = np.array([index.setdefault(w.strip(EDGES), len(index)) for w in words_of(text)])
        unique, counts = np.unique(ids, return_counts=True)
        words.append(unique)
        shares.append(counts / len(ids))
    buckets, owners = subwords(list(index))
    order = np.argsort(owners, kind="stable")
    buckets, owners = buckets[order], owners[order]
    sizes = np.bincount(owners)
    grams = np.split(buckets, np.cumsum(sizes)[:-1])
    total, toxic = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for unique, label in zip(words, target):
        present = np.unique(np.concatenate([grams[w] for w in unique]))
        total[present] += 1
        toxic[present] += label

    del grams
    common = total >= MIN_TEXTS
    parts = np.where(common[buckets], np.repeat((1 / sizes).astype(np.float32), sizes), np.float32(0))
    # each word keeps the place of its whole form, so that none is left without subwords
    kept = common[buckets] | np.r_[True, owners[1:] != owners[:-1]]
    buckets, owners, parts = buckets[kept], owners[kept], parts[kept]
    of_words = _Mean(buckets, parts, owners, BUCKETS)
    of_texts = _Mean(np.concatenate(words), np.concatenate(shares), np.repeat(np.arange(len(words)), [len(w) for w in words]),
                     len(index))

    start = _shrunk_log_odds(toxic, total, target.mean())
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.01, (BUCKETS, dim)).astype(np.float32)
    embeddings[:, 0] = start * np.abs(start)
    embeddings[~common] = 0
    first = of_texts.forward(of_words.forward(embeddings))[:, 0]
    slope, intercept = _calibrate(first, target)
    softmax, bias = np.zeros((dim, 2), np.float32), np.array([[-intercept / 2, intercept / 2]], np.float32)
    softmax[0] = -slope / 2, slope / 2
    params = [embeddings, softmax, bias]
    means, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    wanted = np.eye(2, dtype=np.float32)[target]
    for step in range(1, steps + 1):
        texts_at = of_texts.forward(of_words.forward(embeddings))
        logits = texts_at @ softmax + bias
        odds = np.exp(logits - logits.max(1, keepdims=True))
        error = ((odds / odds.sum(1, keepdims=True) - wanted) / len(wanted)).astype(np.float32)
        gradients = [of_words.backward(of_texts.backward(error @ softmax.T)), texts_at.T @ error, error.sum(0, keepdims=True)]
        for p, g, m, v in zip(params, gradients, means, squares):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    weights = (embeddings @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32)
    weights[~common] = 0
    model = ToxicityModel(weights, 0.0)
    if len({y for _, y in kept_back}) == 2:
        slope, intercept = _calibrate(score_logits(model, [t for t, _ in kept_back]), np.array([y for _, y in kept_back]))
        return ToxicityModel((weights * slope).astype(np.float32), float(intercept + shift))
    return ToxicityModel(weights, float(bias[0, 1] - bias[0, 0] + shift))


def score_logits(model: ToxicityModel, texts, scores: Memo | None = None) -> np.ndarray:
    """Log-odds of being toxic for each text; None and texts without words get the model's bias alone."""
    scores = word_scores(model) if scores is None else scores
    out = np.zeros(len(texts))
    for rows in slices(texts):
        split = [words_of(texts[i] or "") for i in rows]
        scores.learn(split)
        for i, words in zip(rows, split):
            if words:
                out[i] = sum(map(scores.__getitem__, words)) / len(words)
    return out + model.bias


def score_texts(model: ToxicityModel, texts, scores: Memo | None = None) -> np.ndarray:
    """Probability of being toxic for each text."""
    return 1 / (1 + np.exp(-np.clip(score_logits(model, texts, scores), -50, 50)))


def fit(docs: DataFrame, labels: DataFrame, folds: int = FOLDS, held_out: int = HELD_OUT,
        per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """A model of ``labels.toxic``, fitted on a bounded sample of labelled documents outside the held-out fold."""
    return fit_on_sample(train, docs, labels, "toxic", per_class, folds, held_out)


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Probability that a text is toxic. Null and empty texts get the model's constant."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scores = word_scores(model)
        for texts in batches:
            yield pd.Series(score_texts(model, texts.tolist(), scores), dtype="float64")

    return score(text)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity and whether its label was held out from fitting.

    Repeated ids give repeated rows; a null id gives a row that is not held out.
    Columns beside ``doc_id`` and ``text`` are not read.
    """
    docs = documents(spark, folder)
    model = fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    held_out = F.coalesce(fold(F.col("doc_id"), FOLDS) == HELD_OUT, F.lit(False))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))

"""Document quality from ordinal regression on graded ratings."""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lutetia.llm.sampling import bounded_sample

GRADES = ("toxic", "poor", "good")
BUCKETS = 1 << 18
WORDS = regex.compile(r"\p{L}+")
SYMBOLS = regex.compile(r"[^\p{L}\p{N}\s]{2,}|[|]")


def _level(name: str, share: float) -> int:
    """Hashed feature for one of twenty levels of a share between 0 and 1."""
    return zlib.crc32(f"{name}={min(int(share * 20), 19)}".encode()) % BUCKETS


def _amount(name: str, count: int) -> int:
    """Hashed feature for the size of a count, in powers of two."""
    return zlib.crc32(f"{name}#{count.bit_length()}".encode()) % BUCKETS


def text_features(text: str | None) -> list[int]:
    """Hashed features of a whole text.

    They are its distinct words, its runs of symbols with their counts, and the level of
    its repetition, capitals, letters and length.
    """
    text = text or ""
    tokens = text.split()
    words = WORDS.findall(text.lower())
    distinct = set(words)
    n, chars = max(len(tokens), 1), max(len(text), 1)
    runs = sum(map(eq, tokens, tokens[1:]))
    capitals = sum(map(str.isupper, tokens))
    found = {zlib.crc32(w.encode()) % BUCKETS for w in distinct}
    found |= {_amount(run, count) for run, count in Counter(SYMBOLS.findall(text)).items()}
    found |= {_amount("repeats", runs), _amount("capitals", capitals), _amount("words", len(words)),
              _level("repeats", runs / n), _level("capitals", capitals / n),
              _level("distinct", len(distinct) / max(len(words), 1)),
              _level("letters", sum(map(len, words)) / chars)}
    return sorted(found)


@dataclass
class QualityModel:
    """Weights shared by all grades, and the ordered thresholds between them."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Probability that the grade lies above each threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -30, 30)))


def fit(features: list[list[int]], grades: np.ndarray, rounds: int = 20, rate: float = 0.1,
        decay: float = 1e-4, least: int = 3, seed: int = 7) -> QualityModel:
    """Cumulative-link regression: P(grade > k) = sigmoid(w.x - threshold k), thresholds in order.

    Features found in fewer than ``least`` texts keep the weight 0.
    """
    weights = np.zeros(BUCKETS, np.float64)
    steps = np.array([-1.0, 1.0])
    if not len(features):
        return QualityModel(weights, steps)
    common = np.bincount(np.concatenate(features).astype(np.int64), minlength=BUCKETS) >= least
    rows = [np.array(f, np.int64)[common[f]] for f in features]
    above = (grades[:, None] > np.arange(len(GRADES) - 1)).astype(float)
    seen, shifted = np.full(BUCKETS, 1e-8), np.full(len(steps), 1e-8)
    model = QualityModel(weights, steps)
    rng = np.random.default_rng(seed)
    for _ in range(rounds):
        order = rng.permutation(len(rows))
        for i in range(0, len(order), 64):
            part = order[i:i + 64]
            sizes = np.array([len(rows[k]) for k in part])
            flat = np.concatenate([rows[k] for k in part])
            owner = np.repeat(np.arange(len(part)), sizes)
            scores = np.bincount(owner, weights[flat], len(part))
            gap = model.tails(scores) - above[part]
            touched, back = np.unique(flat, return_inverse=True)
            grad = np.bincount(back, gap.sum(axis=1)[owner]) / len(part) + decay * weights[touched]
            seen[touched] += grad ** 2
            weights[touched] -= rate * grad / np.sqrt(seen[touched])
            move = -gap.mean(axis=0)
            shifted += move ** 2
            steps -= rate * move / np.sqrt(shifted)
            steps[:] = np.maximum.accumulate(steps)
    return model


def features_column(text: Column) -> Column:
    @F.arrow_udf("array<int>")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t.as_py()) for t in texts], pa.list_(pa.int32()))

    return found(text)


def train_quality_model(docs: DataFrame, ratings: DataFrame, most: int = 16000, seed: int = 7) -> QualityModel:
    """Fit to about ``most`` rated documents; ``ratings`` has ``doc_id, quality, toxic`` with values 0 and 1.

    A toxic document has grade 0, another with quality 0 has grade 1, the rest grade 2. Ratings
    with a null are left out; a document rated more than once takes its lowest grade. The sample
    is at most 1.2 times ``most`` ids, which makes it safe to broadcast.
    """
    graded = ratings.filter("doc_id is not null and quality is not null and toxic is not null").groupBy("doc_id").agg(
        F.min(F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2)).alias("grade"))
    rows = (docs.select("doc_id", "text").join(F.broadcast(bounded_sample(graded, most, seed)), "doc_id")
            .select("doc_id", "grade", features_column(F.col("text")).alias("features")).toArrow())
    rows = rows.sort_by("doc_id")
    return fit(rows.column("features").to_pylist(), rows.column("grade").to_numpy())


def quality_column(text: Column, model: Broadcast) -> Column:
    """Struct ``expected_grade`` (0 to 2), ``p_not_toxic`` and ``p_good`` of a text; null counts as empty."""
    @F.arrow_udf("expected_grade double, p_not_toxic double, p_good double")
    def rate(texts: pa.Array) -> pa.Array:
        weights = model.value.weights
        scores = np.array([weights[text_features(t.as_py())].sum() for t in texts], float)
        tails = model.value.tails(scores)
        return pa.StructArray.from_arrays([pa.array(x) for x in (tails.sum(axis=1), tails[:, 0], tails[:, 1])],
                                          ["expected_grade", "p_not_toxic", "p_good"])

    return rate(text)


def rate_documents(spark: SparkSession, docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """Expected grade and tail probabilities of every row, and whether it is good enough to keep.

    A row is kept if its chance to be good is at least ``least``. Other columns are ignored; repeated rows stay.
    """
    found = quality_column(F.col("text"), spark.sparkContext.broadcast(model))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*").withColumn(
        "keep", F.col("p_good") >= least)


def keep_good(spark: SparkSession, docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The rows whose chance to be good is at least ``least``, with all their columns."""
    return docs.filter(quality_column(F.col("text"), spark.sparkContext.broadcast(model))["p_good"] >= least)

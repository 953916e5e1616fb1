"""Language of each document from a conditional random field over its words."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


UNDETERMINED = "und"
# Longer runs of letters, as in scripts without spaces, are several words.
LETTERS = regex.compile(r"\p{L}{1,40}")
BUCKETS = 1 << 16
MEMO_WORDS = 400_000
# The words and texts that are judged together; they bound the memory of a task.
BATCH_WORDS = 250_000
BATCH_TEXTS = 2_000


@lru_cache(maxsize=1 << 18)
def _bucket(name: str) -> int:
    return zlib.crc32(name.encode()) % BUCKETS


def word_features(word: str, lexicon: dict[str, int]) -> list[int]:
    """Hashed affixes and letter n-grams of a word, and the language whose lexicon has it.

    The word is closed by ``^`` and ``$``, so n-grams at its ends are its short affixes.
    """
    w = f"^{word}$"
    names = {w[i:i + 2] for i in range(len(w) - 1)} | {w[i:i + 3] for i in range(len(w) - 2)} | {w[:5], w[-5:]}
    found = sorted(map(_bucket, names))
    return found + ([BUCKETS + lexicon[word]] if word in lexicon else [])


def forward_backward(scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
                     ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scaled forward values, scaled backward values times emissions, and label probabilities of each word.

    Many sequences are passed at once. ``scores`` has one row of label scores per word; sequence i
    is rows ``starts[i]`` to ``starts[i] + lengths[i]``, with a length of at least 1.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    alive = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    emit = np.exp(scores - scores.max(axis=1, keepdims=True))
    step = np.exp(transitions - transitions.max()).astype(scores.dtype)
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    for t, k in enumerate(alive):
        rows = starts[:k] + t
        x = emit[rows] if t == 0 else (forward[rows - 1] @ step) * emit[rows]
        forward[rows] = x / x.sum(axis=1, keepdims=True)
    for t in range(len(alive) - 2, -1, -1):
        rows = starts[:alive[t + 1]] + t
        x = (backward[rows + 1] * emit[rows + 1]) @ step.T
        backward[rows] = x / x.sum(axis=1, keepdims=True)
    both = forward * backward
    return forward, backward * emit, both / both.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    """A fitted field: label names, feature weights, transition weights and word lexicon."""

    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: dict[str, int]
    memo: dict[str, int] = field(default_factory=dict, repr=False)
    rows: list[np.ndarray] = field(default_factory=list, repr=False)

    def __getstate__(self) -> dict:
        return {**self.__dict__, "memo": {}, "rows": []}

    def _scores(self, words: list[str]) -> np.ndarray:
        """Label scores of each word; the scores of words seen before are kept."""
        if len(self.memo) > MEMO_WORDS:
            self.memo, self.rows = {}, []
        memo = self.memo
        new = [w for w in dict.fromkeys(words) if w not in memo]
        if new:
            found = [word_features(w, self.lexicon) for w in new]
            ends = np.cumsum([0] + [len(f) for f in found[:-1]])
            self.rows.append(np.add.reduceat(self.weights[np.concatenate(found).astype(np.int64)], ends, axis=0))
            memo.update(zip(new, range(len(memo), len(memo) + len(new))))
            if len(self.rows) > 1:
                self.rows = [np.concatenate(self.rows)]
        return self.rows[0][np.fromiter(map(memo.__getitem__, words), np.int64, len(words))]

    def shares(self, texts: list[str | None]) -> np.ndarray:
        """Expected share of the words of each text in each language; zeros for a text without letters."""
        out = np.zeros((len(texts), len(self.labels)))
        words: list[str] = []
        spans: list[tuple[int, int, int]] = []

        def finish() -> None:
            if words and self.labels:
                at, starts, lengths = (np.array(x) for x in zip(*spans))
                _, _, found = forward_backward(self._scores(words), starts, lengths, self.transitions)
                out[at] = np.add.reduceat(found, starts, axis=0, dtype=np.float64) / lengths[:, None]
            words.clear()
            spans.clear()

        for i, text in enumerate(texts):
            if found := LETTERS.findall((text or "").lower()):
                spans.append((i, len(words), len(found)))
                words.extend(found)
                if len(words) >= BATCH_WORDS:
                    finish()
        finish()
        return out


def fit(texts: list[tuple[str, str]], length: int = 32, rounds: int = 4, rate: float = 0.3,
        seed: int = 7) -> LanguageModel:
    """Fit the field to ``(text, language)`` pairs.

    The words of a text carry its language. Half of the training sequences join runs of
    two texts, so that the transitions learn to change language in the middle.
    """
    labels = sorted({lang for _, lang in texts})
    counts: dict[str, Counter] = defaultdict(Counter)
    runs = []
    for text, lang in texts:
        words = LETTERS.findall(text.lower())
        y = labels.index(lang)
        for word in words:
            counts[word][y] += 1
        runs += [(words[i:i + length], y) for i in range(0, len(words), length)]
    lexicon = {w: c.most_common(1)[0][0] for w, c in counts.items()
               if sum(c.values()) >= 5 and c.most_common(1)[0][1] >= 0.8 * sum(c.values())}
    model = LanguageModel(labels, np.zeros((BUCKETS + len(labels), len(labels)), np.float32),
                          np.zeros((len(labels), len(labels)), np.float32), lexicon)
    if not runs:
        return model
    rng = np.random.default_rng(seed)
    ids = {w: i for i, w in enumerate(counts)}
    found = [word_features(w, lexicon) for w in counts]
    width = max(map(len, found))
    pad = len(model.weights)
    table = np.full((len(found), width), pad)
    for i, f in enumerate(found):
        table[i, :len(f)] = f
    n = len(labels)
    weights = np.zeros((pad + 1, n), np.float32)
    seen, moved = np.full((pad + 1, n), 1e-6, np.float32), np.full((n, n), 1e-6, np.float32)
    for _ in range(rounds):
        order = rng.permutation(len(runs))
        for i in range(0, len(order), 64):
            words, truth, lengths = [], [], []
            for k in order[i:i + 64]:
                part, y = runs[k]
                if rng.random() < 0.5:
                    more, z = runs[rng.integers(len(runs))]
                    cut = rng.integers(1, len(part) + 1)
                    part, ys = part[:cut] + more[cut:], [y] * cut + [z] * len(more[cut:])
                else:
                    ys = [y] * len(part)
                words += [ids[w] for w in part]
                truth += ys
                lengths.append(len(part))
            lengths, truth = np.array(lengths), np.array(truth)
            starts = np.cumsum(lengths) - lengths
            features = table[words]
            scores = weights[features].sum(axis=1)
            forward, ahead, gap = forward_backward(scores, starts, lengths, model.transitions)
            gap[np.arange(len(truth)), truth] -= 1
            inner = np.ones(len(truth), bool)
            inner[starts] = False
            right = np.flatnonzero(inner)
            both = forward[right - 1, :, None] * np.exp(model.transitions) * ahead[right, None, :]
            pairs = (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            np.subtract.at(pairs, (truth[right - 1], truth[right]), 1)
            pairs /= len(truth)
            grad = np.stack([np.bincount(features.ravel(), np.repeat(gap[:, y], width), pad + 1)
                             for y in range(n)], axis=1).astype(np.float32) / len(lengths)
            grad[pad] = 0
            seen += grad ** 2
            moved += pairs ** 2
            weights -= rate * grad / np.sqrt(seen)
            model.transitions -= (0.1 * rate * pairs / np.sqrt(moved)).astype(np.float32)
    model.weights = weights[:pad]
    return model


def train_language_model(docs: DataFrame, most: int = 4000, least: int = 200, window: int = 800, seed: int = 7) -> LanguageModel:
    """Fit the field to about ``most`` pieces of the rows of ``text, lang``, and about ``least`` of each language.

    Every whole text is cut into pieces of ``window`` characters. Those of one language all have the same chance, wherever
    they lie in a text; a language with fewer than ``least`` pieces gives all of them. Rows with a null text or language
    are left out. One count per language and the chosen pieces reach the driver.
    """
    pieces = F.greatest(F.ceil(F.length("text") / window), F.lit(1)).cast("int")
    known = docs.filter("text is not null and lang is not null").select("doc_id", "text", "lang", pieces.alias("pieces"))
    counts = {r["lang"]: r["pieces"] for r in known.groupBy("lang").agg(F.sum("pieces").alias("pieces")).collect()}
    if not counts:
        return fit([])
    total, scale = sum(counts.values()), 1 << 30
    shares = {lang: min(1.0, max(most / total, least / n)) for lang, n in counts.items()}
    limits = docs.sparkSession.createDataFrame([(lang, int(share * scale)) for lang, share in shares.items()], "lang string, below long")
    chosen = F.filter(F.sequence(F.lit(0), F.col("pieces") - 1),
                      lambda i: F.pmod(F.xxhash64("doc_id", i, F.lit(seed)), F.lit(scale)) < F.col("below"))
    # Rows that share a doc_id are chosen together, so the bound is kept by a limit as well.
    bound = int(1.2 * sum(shares[lang] * n for lang, n in counts.items())) + 100
    rows = (known.join(F.broadcast(limits), "lang").select("text", "lang", F.explode(chosen).alias("i"))
            .select(F.substring("text", F.col("i") * window + 1, F.lit(window)), "lang").limit(bound).collect())
    return fit(sorted((text, lang) for text, lang in rows))


def language_column(text: Column, model: Broadcast) -> Column:
    """Struct ``lang, score`` of a text: the language of most of its words, and their expected share.

    A null text, or one without a letter, is ``und`` with score 0.
    """
    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        shares = np.concatenate([model.value.shares(texts[i:i + BATCH_TEXTS].to_pylist())
                                 for i in range(0, len(texts) or 1, BATCH_TEXTS)])
        names = model.value.labels
        best = shares.argmax(axis=1) if names else np.zeros(len(shares), int)
        score = shares.max(axis=1) if names else np.zeros(len(shares))
        lang = [names[b] if s > 0 else UNDETERMINED for b, s in zip(best, score)]
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(np.clip(score, 0, 1))], ["lang", "score"])

    return predict(text)


def identify_languages(spark: SparkSession, docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row; other columns are ignored, repeated rows stay."""
    found = language_column(F.col("text"), spark.sparkContext.broadcast(model))
    return docs.select("doc_id", found.alias("found")).select(
        "doc_id", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def keep_identified(spark: SparkSession, docs: DataFrame, model: LanguageModel, least: float = 0.3) -> DataFrame:
    """Drop rows without a language, or with less than ``least`` of their words in one language."""
    return docs.filter(language_column(F.col("text"), spark.sparkContext.broadcast(model))["score"] >= least)

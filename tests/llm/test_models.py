import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from lutetia.llm import language, quality
from lutetia.llm.queries import held_out


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels")]


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(2)
    scores, transitions = rng.normal(size=(7, 2)), rng.normal(size=(2, 2))
    _, _, found = language.forward_backward(scores, np.array([0, 3]), np.array([3, 4]), transitions)
    for start, n in ((0, 3), (3, 4)):
        total = np.zeros((n, 2))
        for path in np.ndindex(*[2] * n):
            value = np.exp(sum(scores[start + t, y] for t, y in enumerate(path)) + sum(transitions[a, b] for a, b in zip(path, path[1:])))
            total[np.arange(n), path] += value
        assert np.allclose(found[start:start + n], total / total.sum(axis=1, keepdims=True))


def test_languages_of_held_out_documents(spark, tables):
    docs, _ = tables
    model = language.train_language_model(docs.filter(~held_out()))
    found = language.identify_languages(spark, docs, model).join(docs.select("doc_id", "lang"), "doc_id").filter(held_out())
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(1, None, 0.5), (2, "12 + 3", 0.5), (3, "", 0.5), (None, "the and of the and", 0.5)], "doc_id long, text string, score double")
    rows = {r["doc_id"]: r for r in language.identify_languages(spark, odd, model).collect()}
    assert [(rows[i]["lang_pred"], rows[i]["score"]) for i in (1, 2, 3)] == [("und", 0.0)] * 3
    assert rows[None]["lang_pred"] == "en"
    assert [r["doc_id"] for r in language.keep_identified(spark, odd, model).collect()] == [None]
    untrained = language.train_language_model(docs.limit(0))
    assert {r["lang_pred"] for r in language.identify_languages(spark, odd, untrained).collect()} == {"und"}


def test_grades_of_held_out_documents(spark, tables):
    docs, labels = tables
    model = quality.train_quality_model(docs, labels.filter(~held_out()))
    assert model.thresholds[0] <= model.thresholds[1]
    found = quality.rate_documents(spark, docs, model).join(labels, "doc_id").filter(held_out())
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    assert found.filter(good).agg(F.avg(F.col("keep").cast("int"))).first()[0] > 0.95
    means = found.groupBy(good.alias("good")).agg(F.avg("expected_grade").alias("mean")).collect()
    means = {r["good"]: r["mean"] for r in means}
    assert means[True] > means[False] + 0.2
    odd = spark.createDataFrame([(1, None, 1), (1, "", 1), (None, "x " * 50_000, 1)], "doc_id long, text string, keep int")
    assert quality.rate_documents(spark, odd, model).count() == 3
    assert quality.keep_good(spark, odd, model).columns == odd.columns
    quality.train_quality_model(docs, labels.limit(0))


def test_long_runs_count_to_their_end():
    run = "a" * 40 + "straße" * 30
    words = language.LETTERS.findall(run)
    assert "".join(words) == run and max(map(len, words)) == 40
    assert language.word_features(words[1], {}) != language.word_features(words[0], {})
    assert quality.text_features("so !!!!!!!!?") != quality.text_features("so !!!!!!!!%")


def test_rare_languages_and_late_parts_of_texts_are_learned(spark):
    # Made-up words: language c is rare, and the words of language b stand only at the end of a long text.
    rows = [(i, "alpha alto arbor " * 40, "a") for i in range(3000)] + [(5000 + i, "citron cable corde " * 3, "c") for i in range(5)]
    rows += [(6000 + i, "1 2 3 4 " * 2000 + "bravo bello bizet " * 300, "b") for i in range(40)]
    model = language.train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), most=300, least=60)
    texts = spark.createDataFrame([(1, "alto arbor"), (2, "bello bizet bravo"), (3, "corde citron")], "doc_id long, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(spark, texts, model).collect()} == {1: "a", 2: "b", 3: "c"}


def test_texts_are_judged_in_small_batches(monkeypatch):
    # Made-up words: 600,000 of them in 600 texts.
    model, judge, sizes = language.fit([("alpha alto", "a"), ("bravo bello", "b")]), language.forward_backward, []
    monkeypatch.setattr(language, "forward_backward", lambda scores, *rest: sizes.append(len(scores)) or judge(scores, *rest))
    shares = model.shares(["alpha alto " * 500, "bravo bello " * 500] * 300)
    assert sum(sizes) == 600_000 and max(sizes) <= 260_000
    assert (shares.argmax(axis=1) == [0, 1] * 300).all()

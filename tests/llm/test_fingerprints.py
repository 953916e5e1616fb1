import hashlib

import numpy as np
from pyspark.sql import functions as F

from lutetia.llm.fingerprints import fingerprint_edits, likeness, weighted_samples


def test_agreement_estimates_the_generalised_jaccard_similarity(spark):
    rng = np.random.default_rng(5)
    rows, expected = [], []
    for pair in range(150):
        a, b = rng.integers(1, 50, (2, 30)) * (rng.random((2, 30)) < 0.8)
        expected.append(np.minimum(a, b).sum() / np.maximum(a, b).sum())
        rows += [(pair, side, pair * 100 + t, int(w)) for side, x in enumerate((a, b)) for t, w in enumerate(x) if w]
    prints = weighted_samples(spark.createDataFrame(rows, "pair long, side int, term long, weight long"), ["pair", "side"])
    both = prints.filter("side = 0").alias("a").join(prints.filter("side = 1").alias("b"), "pair")
    found = both.select("pair", likeness(F.col("a.fingerprint"), F.col("b.fingerprint")).alias("x")).orderBy("pair").toPandas().x
    assert abs(found.mean() - np.mean(expected)) < 0.03
    assert np.abs(found - expected).mean() < 0.1


def test_texts_share_the_draws_of_their_terms(spark):
    rows = [(key, term, (key + term) % 3, term % 4) for key in range(5) for term in range(30)]
    terms = spark.createDataFrame(rows, "key long, term long, a long, b long")
    both = weighted_samples(terms, ["key"], {"a": "of_a", "b": "of_b"})
    for side in "ab":
        alone = weighted_samples(terms.filter(f"{side} > 0").select("key", "term", F.col(side).alias("weight")), ["key"])
        assert sorted(both.select("key", f"of_{side}").collect()) == sorted(alone.collect())


def test_edited_texts_follow_descending_ids(spark):
    texts = {i * 7: "".join(chr(97 + (i * k) % 26) + (", " if k % 5 == 0 else "") for k in range(i * 3)) for i in range(40)}
    texts[7] = texts[14]
    texts[21] = "é\U0001f600é" * 4
    rows = [(i, t or None, "x") for i, t in texts.items()] + [(None, "no id", "x"), (70, texts[70], "x")]
    found = fingerprint_edits(spark.createDataFrame(rows, "doc_id long, text string, n_chars string")).toPandas().set_index("doc_id")
    ids = sorted(texts, reverse=True)
    assert sorted(found.index, reverse=True) == ids
    for i, following in zip(ids, ids[1:] + ids[:1]):
        third = len(texts[i]) // 3
        edited = texts[i][:len(texts[i]) - third] + texts[following][:third]
        assert found.edited_sha256[i] == hashlib.sha256(edited.encode()).hexdigest()
        assert found.n_chars[i] == len(texts[i])
        if edited == texts[i]:
            assert found.near_edited[i] == 1
    assert found.fingerprint[7] == found.fingerprint[14] and found.near_next[14] == 1
    assert found.near_next.drop(14).mean() < 0.3 < found.near_edited.mean()


def test_edited_texts_stay_alike_without_punctuation_or_spaces(spark):
    # Made-up texts: random Chinese letters, and random Russian words without punctuation.
    rng = np.random.default_rng(3)
    chinese = ["".join(map(chr, rng.integers(0x4E00, 0x9000, 600))) for _ in range(20)]
    russian = [" ".join("".join(map(chr, rng.integers(0x430, 0x450, 6))) for _ in range(200)) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(chinese + russian)), "doc_id long, text string")
    found = fingerprint_edits(docs).toPandas()
    for side in (found[found.doc_id < 20], found[found.doc_id >= 20]):
        assert abs(side.near_edited.mean() - 0.5) < 0.07 and side.near_edited.min() > 0.15
        assert side.near_next.mean() < 0.05


def test_empty_table(spark):
    assert fingerprint_edits(spark.createDataFrame([], "doc_id long, text string")).count() == 0

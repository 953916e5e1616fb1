from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lutetia.llm.components import components
from lutetia.llm.simhash import close_links, drop_near_duplicates, near_duplicates, simhash

SCHEMA = "doc_id long, text string, component_id string"


def groups_of(values, linked):
    """Component of each index by brute force over all pairs."""
    root = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if linked(values[i], values[j]):
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def test_fingerprint_uses_the_hash_that_spark_has(spark):
    words = "one two three".split()
    expected = spark.sql("select xxhash64('one two three')").first()[0]
    assert np.uint64(simhash(" ".join(words).upper().encode(), 3)).view(np.int64) == expected
    assert simhash(None, 3) == simhash(b" \n", 3) == 0
    assert simhash("ÉTÉ".encode(), 3) != simhash("été".encode(), 3)


@pytest.mark.parametrize("spread", [3, 64])
def test_links_join_what_brute_force_joins(spark, spread):
    rng = np.random.default_rng(spread)
    seeds = rng.integers(0, 1 << 63, 60, np.uint64)
    flips = rng.integers(0, spread, (60, 8))
    values = np.unique(np.concatenate([seeds ^ (np.uint64(1) << flips[:, k].astype(np.uint64)) for k in range(8)] + [seeds, seeds ^ np.uint64(1 << 63)]))
    nodes = spark.createDataFrame([(i, int(v)) for i, v in enumerate(values.view(np.int64).tolist())], "node long, fingerprint long")
    found = {r["node"]: r["component"] for r in components(close_links(nodes, 3)).collect()}
    expected = groups_of(values, lambda a, b: int(a ^ b).bit_count() <= 3)
    assert [found.get(i, i) for i in range(len(values))] == expected


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(300)]
    hub = [(1000, 1000 + i) for i in range(1, 400)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(chain + hub, "a long, b long")).collect()}
    assert {found[i] for i in range(1, 301)} == {0} and {found[i] for i in range(1001, 1400)} == {1000}


def test_odd_rows(spark):
    text = "a b c d e f g h"
    rows = [(5, text, "x"), (3, text, None), (3, text, None), (None, text, None), (7, None, None), (8, "", None), (9, "z", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = defaultdict(list)
    for r in near_duplicates(docs).collect():
        found[r["doc_id"]].append(r["component_id"])
    assert found == {5: [3], 3: [3, 3], None: [None], 7: [7], 8: [7], 9: [9]}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["3", "7", "9", "None"]
    assert near_duplicates(docs.filter(F.lit(False))).count() == 0


def test_a_repeated_id_keeps_only_the_row_that_leads_its_group(spark):
    rows = [(3, "a b c d e f g h", "x"), (5, "a b c d e f g h", "copy of 3"), (5, "q r s t u v w x", "leads"), (6, "q r s t u v w x", "copy of 5")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string"))
    assert sorted((r["doc_id"], r["fingerprint"]) for r in kept.collect()) == [(3, "x"), (5, "leads")]

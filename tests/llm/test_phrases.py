"""Texts here are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from lutetia.llm import phrases
from lutetia.llm.phrases import BLOCK_BYTES, _scan, blocks, collocations, count_block, phrase_marks, read_words

SCHEMA = "doc_id long, lang string, text string, n long, rank string"


def all_phrases(rows, least, most):
    """The same ranking from a table of every phrase of every text."""
    counts, total = defaultdict(Counter), Counter()
    for _, lang, text, *_ in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(zip(*[words[i:] for i in range(size)]))
    found = set()
    for lang, n in counts.items():
        common = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in common.items():
            holds = [b for q, b in common.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if not holds or 100 * max(holds) < 80 * a:
                score, k = min((2_000_000 * a // (n[p[:k]] + n[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        found |= {(lang, i, p.decode(), -a, left, right, total[lang], -score)
                  for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:most], 1)}
    return found


@pytest.mark.parametrize("shards, filter_bits", [(1, 16), (3, 25), (3, 6), (4, 7)])
def test_equals_a_table_of_all_phrases(spark, shards, filter_bits):
    draw = random.Random(3)
    words = ["New", "york", "York", "city", "É", "é", "of", "the", "a", "\x1c", "中文", "&", "state\tof", "the  art", *(f"rare{i} rare{i + 1} rare{i + 2}" for i in range(60))]
    weights = [1 / (i + 1) for i in range(len(words))]
    rows = [(i, draw.choice(["en", "fr", None]), "".join(w + draw.choice([" "] * 9 + [". ", "\n", " "])
             for w in draw.choices(words, weights, k=draw.randrange(60))), 0, "x") for i in range(200)]
    rows += [(900, "en", None, 0, ""), (901, "en", "", 0, ""), (902, "de", " ,. ", 0, ""), rows[0], rows[0]]
    rows.append((903, "de", "lorem ipsum dolor sit " * 20_000, 0, ""))
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = collocations(table, least=12, most=40, shards=shards, filter_bits=filter_bits).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == all_phrases(rows, 12, 40)


def test_long_texts_are_cut_only_between_pieces():
    text = b"one two three. " * (BLOCK_BYTES // 6)
    parts = list(blocks([b"short", text, b"last"]))
    assert len(parts) > 2 and all(len(p) <= BLOCK_BYTES + 30 for p in parts)
    assert b"\n".join(parts).count(b"one two three") == text.count(b"one two three")
    assert list(blocks([b"x" * 2 * BLOCK_BYTES])) == [b"x" * 2 * BLOCK_BYTES]


def test_rare_phrases_of_full_length_are_not_listed():
    words = read_words(b"one two three. one two three", "en")
    cells = np.zeros(1 << 20, np.uint8)
    parts = phrase_marks(["en"] * 5, [b"one", b"two", b"three", b"one two", b"two three"])
    cells[parts >> np.uint64(44)] = 2
    assert not [size for size, *_ in count_block(words, cells, 3, 2, 3) if size == 3]
    cells[phrase_marks(["en"], [b"one two three"]) >> np.uint64(44)] = 1
    assert [(size, phrases, n.tolist()) for size, phrases, _, n in count_block(words, cells, 3, 2, 3) if size == 3] == [
        (3, [b"one two three"], [2])]


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def jobs_so_far(spark):
    group = f"mark-{random.random()}"
    spark.sparkContext.setJobGroup(group, "")
    spark.range(1).collect()
    return max(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_many_partitions_need_no_more_jobs_or_scan_tasks(spark, monkeypatch):
    settings = {"spark.sql.shuffle.partitions": "60", "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.files.maxPartitionBytes": "1k"}
    before, tasks = {name: spark.conf.get(name) for name in settings}, []

    def scan(docs, *rest):
        tasks.append(docs.rdd.getNumPartitions())
        return _scan(docs, *rest)

    monkeypatch.setattr(phrases, "_scan", scan)
    rows = [(i, "en", f"one two three. word{i} word{i}", 0, "") for i in range(80)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(40)
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        start = jobs_so_far(spark)
        assert {(row.phrase, row.n) for row in phrases.count_phrases(table).filter("size = 3").collect()} == {("one two three", 80)}
        assert jobs_so_far(spark) - start < 60
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert max(tasks) <= spark.sparkContext.defaultParallelism

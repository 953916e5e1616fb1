"""The main text of web pages, found by boosted trees over the elements of each page."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lutetia.llm.page_layouts import MAIN, compose_page
from lutetia.llm.page_tree import PageTree
from lutetia.llm.tokens import slices


class PageModel(NamedTuple):
    """What element names tell, and the trees as tables: per tree and node a feature, a threshold and a value.

    Node ``i`` has the children ``2 * i + 1`` and ``2 * i + 2``. Leaves are repeated down to the last level.
    """

    names: dict[str, float]
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray


def element_features(pages: list[PageTree], names: dict[str, float]) -> np.ndarray:
    """One row per element: names, density of its subtree, place, and how it compares with its siblings."""
    start = np.cumsum([0] + [len(p.parent) for p in pages])

    def column(name: str, moved: bool = False) -> np.ndarray:
        return np.concatenate([np.array(getattr(p, name), float) + (at if moved else 0) for p, at in zip(pages, start)])

    parent, last = column("parent", True).astype(int), column("last", True).astype(int)
    own, least, most, above = [], [], [], []
    for page in pages:
        at = len(above)
        for i, found in enumerate(page.names):
            told = [names.get(name, 0.0) for name in found[1:]]
            own.append(names.get(found[0], 0.0) if found else 0.0)
            least.append(min(told, default=0.0))
            most.append(max(told, default=0.0))
            # The most telling name against the text among the elements around this one.
            above.append(min(above[at + page.parent[i]], least[-1], own[-1]) if i else 0.0)
    above, here = np.array(above), np.arange(start[-1])

    def below(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(values)])
        return sums[last] - sums[here]

    letters, linked, stops = below(column("letters")), below(column("linked")), below(column("stops"))
    elements, fields = last - here, below(column("fields"))
    siblings = column("children")[parent]
    page = np.repeat(start[:-1], np.diff(start))
    before = np.concatenate([[0.0], np.cumsum(column("letters"))])
    return np.stack([
        own, least, most, above[parent], above, np.log1p(letters), linked / (letters + 1), stops / (letters + 1),
        letters / elements, np.log(elements), fields, column("depth"), np.log1p(siblings), column("order") / (siblings + 1),
        letters / (letters[parent] + 1), letters / (letters[parent] / np.maximum(siblings, 1) + 1),
        linked[parent] / (letters[parent] + 1), (before[here] - before[page]) / (letters[page] + 1), letters / (letters[page] + 1)], 1)


def _labels(page: PageTree) -> list[bool]:
    """An element is wanted if it or anything in it is marked."""
    wanted = list(page.labels)
    for i in range(len(wanted) - 1, 0, -1):
        wanted[page.parent[i]] |= wanted[i]
    return wanted


def _name_weights(pages: list[PageTree], wanted: list[list[bool]]) -> dict[str, float]:
    """How much more often each name stands on wanted elements than on others, as a logarithm."""
    yes, no = Counter(), Counter()
    for page, labels in zip(pages, wanted):
        for found, label in zip(page.names, labels):
            (yes if label else no).update(set(found))
    return {name: log((yes[name] + 1) / (no[name] + 1)) for name in yes | no}


def _tables(model: GBTClassificationModel, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    shape = (model.getNumTrees, 2 ** (depth + 1) - 1)
    feature, threshold, value = np.zeros(shape, int), np.full(shape, np.inf), np.zeros(shape)
    for t, (tree, weight) in enumerate(zip(model.trees, model.treeWeights)):
        waiting = [(0, tree._call_java("rootNode"))]
        for i, node in waiting:
            value[t, i] = weight * node.prediction()
            inner = node.subtreeDepth() > 0
            if inner:
                feature[t, i], threshold[t, i] = node.split().featureIndex(), node.split().threshold()
            if 2 * i + 2 < shape[1]:
                waiting += [(2 * i + 1, node.leftChild() if inner else node), (2 * i + 2, node.rightChild() if inner else node)]
    return feature, threshold, value


def train_page_model(spark: SparkSession, pages: int = 1500, trees: int = 30, depth: int = 5) -> PageModel:
    """Fit boosted trees to the elements of ``pages`` composed pages, whose main text is known."""
    made = [PageTree(compose_page(seed), MAIN) for seed in range(pages)]
    wanted = [_labels(page) for page in made]
    names = _name_weights(made, wanted)
    features = element_features(made, names)
    label = np.concatenate(wanted)
    judged = (features[:, 5] > 0) & (features[:, 11] > 0)
    rows = spark.createDataFrame(pd.DataFrame({"x": features[judged].tolist(), "label": label[judged].astype(float)}))
    fitted = GBTClassifier(featuresCol="features", maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1).fit(
        rows.select("label", array_to_vector("x").alias("features")).coalesce(2))
    return PageModel(names, *_tables(fitted, depth))


def element_scores(features: np.ndarray, model: PageModel) -> np.ndarray:
    """The trees' log-odds that an element holds main text."""
    total, rows = np.zeros(len(features)), np.arange(len(features))
    for feature, threshold, value in zip(model.feature, model.threshold, model.value):
        at = np.zeros(len(features), int)
        while 2 * at[0] + 2 < len(value):
            at = 2 * at + 1 + (features[rows, feature[at]] > threshold[at])
        total += value[at]
    return 2 * total


def keep_elements(page: PageTree, scores: np.ndarray, letters: np.ndarray) -> list[bool]:
    """The best choice in which every kept element lies in kept elements.

    An element's gain is its own score and the mean of what its children gain, weighted by their text; children
    that gain nothing are left out. From the top down, elements are kept while they gain.
    """
    gain, size, parent = scores.tolist(), letters.tolist(), page.parent
    for i in range(len(gain) - 1, 0, -1):
        if gain[i] > 0:
            gain[parent[i]] += gain[i] * size[i] / max(size[parent[i]], 1)
    kept = [True] * len(gain)
    for i in range(1, len(gain)):
        kept[i] = kept[parent[i]] and gain[i] > 0
    return kept


def page_texts(htmls: list[str | None], model: PageModel) -> list[str]:
    """The main text of each page."""
    pages = [PageTree(html or "") for html in htmls]
    features = element_features(pages, model.names)
    scores, letters = element_scores(features, model), np.expm1(features[:, 5])
    texts, at = [], 0
    for page in pages:
        n = len(page.parent)
        texts.append(page.text(keep_elements(page, scores[at:at + n], letters[at:at + n])))
        at += n
    return texts


def extract_main_text(pages: DataFrame, model: PageModel) -> DataFrame:
    """``page_id, url, text`` of every row of ``page_id, url, html``.

    ``text`` is the article without menus, headers, footers, sidebars, notices, adverts, forms and comments: one line
    per block, character references decoded, white space within a block turned into single spaces. It is empty
    for a null or empty page and where no element looks like main text. Text outside of any element is kept.
    Repeated rows give repeated results, pages of any length are read whole, other columns are ignored, and an
    empty table gives no rows. Pages are read in place; nothing is shuffled.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            htmls = batch.column(2).to_pylist()
            for a, b in slices(htmls, 2_000_000):
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(page_texts(htmls[a:b], model), pa.string())],
                                                 names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        extract, "page_id long, url string, text string")
